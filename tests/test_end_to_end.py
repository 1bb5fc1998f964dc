"""A refresh through the live fetch path, with an in-process stand-in for the API."""

import datetime as dt


from autowatch.operators import tracking
from autowatch.plans import daily, refresh, trackers
from autowatch.schemas import COMPLAINT_SCHEMA, TRACKER_SCHEMA
from autowatch.sources import api
from autowatch.sources.store import Store
from tests.conftest import normalize

AS_OF = dt.datetime(2026, 12, 31, 12, 0, 0)


class ScriptedApi:
    """Made-up API replies keyed by the requested model."""

    def __call__(self, request, timeout):
        model = request["model"]
        if model == "GOOD":
            body = ('{"count": 2, "results": ['
                    '{"odiNumber": 1, "crash": true, "summary": "made up text one", "products": []},'
                    '{"odiNumber": 2, "crash": false, "summary": "made up text two"}]}')
            return 200, body
        if model == "DOWN":
            return 500, "server error"
        raise TimeoutError("no reply")


def _tracker(spark):
    rows = [("complaints_download_tracker", "2026", "TESLA", m, None, None, None, 0, None, None)
            for m in ("GOOD", "DOWN", "SLOW")]
    return spark.createDataFrame(rows, TRACKER_SCHEMA)


def test_fetch_merge_and_stamp(spark, tmp_path):
    ft = _tracker(spark)
    store = Store(spark, str(tmp_path / "store"))
    reqs = daily.due_requests(ft, "complaints", AS_OF, "r1")
    assert reqs.count() == 3
    fetched = daily.land(store, "r1", "complaints",
                         api.fetch_by_key(reqs, ScriptedApi(), requests_per_second=0, retry_pause=0))
    got = {r.model: (r.status, r.attempts) for r in fetched.collect()}
    assert got == {"GOOD": (200, 1), "DOWN": (500, 1), "SLOW": (None, 3)}
    empty = spark.createDataFrame([], COMPLAINT_SCHEMA)
    out = refresh.refresh_complaints_run(store, "r1", empty, fetched, ft)
    rows = {r.odiNumber: r for r in out.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].make == "TESLA" and rows[1].model == "GOOD" and rows[2].products == "{}"
    t = {r.model: (r.last_updated is not None, r.item_count)
         for r in store.read("trackers/complaints_download_tracker", TRACKER_SCHEMA).collect()}
    assert t == {"GOOD": (True, 2), "DOWN": (False, 0), "SLOW": (False, 0)}
    # The failed keys are still due on the next run; the fetched one is not.
    stamped = store.read("trackers/complaints_download_tracker", TRACKER_SCHEMA)
    later = AS_OF + dt.timedelta(hours=1)
    due = tracking.select_due(stamped, tracking.policies()["complaints_download_tracker"], later)
    assert {r.model for r in due.collect()} == {"DOWN", "SLOW"}
    old = trackers.counting_fetches(fetched, "complaints", stamp_failures=True)
    assert old.count() == 3


def test_two_runs_equal_one_run(spark, small, tmp_path):
    from autowatch.sources.tables import read_table
    t = {n: read_table(spark, small, n) for n in ("complaints", "api_responses", "fetch_tracker")}
    a, b = t["api_responses"].randomSplit([0.5, 0.5], seed=3)
    two = Store(spark, str(tmp_path / "two"))
    refresh.refresh_complaints_run(two, "r1", t["complaints"], a, t["fetch_tracker"])
    got = refresh.refresh_complaints_run(two, "r2", t["complaints"], b, t["fetch_tracker"])
    one = Store(spark, str(tmp_path / "one"))
    want = refresh.refresh_complaints_run(one, "r1", t["complaints"], t["api_responses"], t["fetch_tracker"])
    assert normalize(map(tuple, got.collect())) == normalize(map(tuple, want.collect()))


def test_stamping_failures_on_request(spark, tmp_path):
    ft = _tracker(spark)
    store = Store(spark, str(tmp_path / "store"))
    reqs = daily.due_requests(ft, "complaints", AS_OF, "r1")
    fetched = daily.land(store, "r1", "complaints",
                         api.fetch_by_key(reqs, ScriptedApi(), requests_per_second=0, retry_pause=0))
    empty = spark.createDataFrame([], COMPLAINT_SCHEMA)
    refresh.refresh_complaints_run(store, "r1", empty, fetched, ft, stamp_failures=True)
    t = {r.model: (r.last_updated is not None, r.item_count)
         for r in store.read("trackers/complaints_download_tracker", TRACKER_SCHEMA).collect()}
    assert t == {"GOOD": (True, 2), "DOWN": (True, 0), "SLOW": (True, 0)}

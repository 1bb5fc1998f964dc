import pandas as pd
from pyspark.sql import functions as F

from autowatch.plans import refresh
from autowatch.sources import api
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table
from tests.conftest import assert_same, assert_same_json, normalize


def test_refresh_jobs_match_sql(spark, medium):
    assert_same_json(refresh.refresh_complaints(spark, medium), medium,
                     refresh.REFRESH_COMPLAINTS_SQL, ["products"])
    assert_same(refresh.refresh_recalls(spark, medium), medium, refresh.REFRESH_RECALLS_SQL)
    assert_same(refresh.refresh_ratings(spark, medium), medium, refresh.REFRESH_RATINGS_SQL)
    assert_same(refresh.refresh_catalog(spark, medium), medium, refresh.REFRESH_CATALOG_SQL)


def test_resume_equals_single_run_and_is_idempotent(spark, small, tmp_path):
    t = {n: read_table(spark, small, n) for n in ("complaints", "api_responses", "fetch_tracker")}
    one = Store(spark, str(tmp_path / "one"))
    a = refresh.refresh_complaints_run(one, "r1", t["complaints"], t["api_responses"], t["fetch_tracker"])
    two = Store(spark, str(tmp_path / "two"))
    try:
        refresh.refresh_complaints_run(two, "r1", t["complaints"], t["api_responses"],
                                       t["fetch_tracker"], stop_after_facts=True)
    except refresh.Interrupted:
        pass
    assert two.latest("trackers/complaints_download_tracker") is None
    b = refresh.refresh_complaints_run(two, "r1", t["complaints"], t["api_responses"], t["fetch_tracker"])
    assert normalize(map(tuple, a.collect())) == normalize(map(tuple, b.collect()))
    ta = spark.read.parquet(one.latest("trackers/complaints_download_tracker"))
    tb = spark.read.parquet(two.latest("trackers/complaints_download_tracker"))
    assert normalize(map(tuple, ta.collect())) == normalize(map(tuple, tb.collect()))
    c = refresh.refresh_complaints_run(one, "r2", t["complaints"], t["api_responses"], t["fetch_tracker"])
    assert normalize(map(tuple, a.collect())) == normalize(map(tuple, c.collect()))


class FakeTransport:
    """In-process stand-in for the API: scripted replies per URL."""

    def __init__(self, script):
        self.script = script

    def __call__(self, request, timeout):
        key = request["url"].rsplit("/", 1)[-1]
        step = self.script[key]
        n = self.calls.get(key, 0)
        self.calls[key] = n + 1
        reply = step[min(n, len(step) - 1)]
        if reply == "timeout":
            raise TimeoutError("timed out")
        return reply

    calls = {}


def test_fetch_by_key_retries_and_failures(spark):
    # Made-up replies standing in for the API.
    script = {
        "two": [(200, '{"results": [{"odiNumber": 1}, {"odiNumber": 2}]}')],
        "empty": [(200, '{"results": []}')],
        "bad": [(400, "")],
        "down": [(500, "oops")],
        "flaky": ["timeout", "timeout", (200, '{"results": [{"odiNumber": 3}]}')],
        "dead": ["timeout"],
    }
    reqs = spark.createDataFrame(pd.DataFrame({
        "response_id": list(range(len(script))), "endpoint": ["complaints"] * len(script),
        "url": [f"http://fake/{k}" for k in script]}))
    out = api.fetch_by_key(reqs, FakeTransport(script), requests_per_second=0, retry_pause=0,
                           partitions=2).collect()
    got = {r.url.rsplit("/", 1)[-1]: (r.status, r.attempts, r.error is None) for r in out}
    assert got == {"two": (200, 1, True), "empty": (200, 1, True), "bad": (400, 1, True),
                   "down": (500, 1, True), "flaky": (200, 3, True), "dead": (None, 3, False)}


def test_fetch_stamps_are_instants(spark):
    import datetime as dt
    fixed = dt.datetime(2026, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame(pd.DataFrame({"response_id": [1], "endpoint": ["complaints"],
                                               "url": ["http://fake/two"]}))
    script = {"two": [(200, '{"results": []}')]}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = api.fetch_by_key(reqs, FakeTransport(script), requests_per_second=0, retry_pause=0,
                               clock=lambda: fixed).select(
            F.unix_micros("fetched_at")
            .alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.us == int(fixed.timestamp()) * 1_000_000

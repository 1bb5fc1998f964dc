"""Live requests: landed in parts, resumed without asking twice, at one rate for all tasks."""

import os
import time

import pytest

from autowatch.plans import daily, live
from autowatch.plans.trackers import DEFAULT_AS_OF
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table


def stand_in(log, fail_after=None):
    """A made-up API that notes each request in the folder ``log``, and can break down after some."""
    def reply(request, timeout):
        if fail_after is not None and len(os.listdir(log)) >= fail_after:
            raise SystemExit("stopped")
        with open(f"{log}/{time.time_ns()}-{request['response_id']}", "w"):
            pass
        if request["response_id"] % 5 == 0:
            raise TimeoutError
        return (400, "no") if request["response_id"] % 5 == 1 else (200, '{"results": [{"odiNumber": 7}]}')
    return reply


def test_a_stopped_run_asks_for_no_landed_key_again(spark, medium, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    tracker, complaints = (read_table(spark, medium, n) for n in ("fetch_tracker", "complaints"))
    requests = daily.due_requests(tracker, "complaints", DEFAULT_AS_OF, "r").limit(24).cache()
    store = Store(spark, str(tmp_path / "store"))
    how = dict(requests_per_second=1000, retry_pause=0, part_size=6)
    with pytest.raises(Exception):
        live.live_refresh_run(store, "r", requests, complaints, tracker, transport=stand_in(str(log), 14), **how)
    landed = {r.response_id for p in store.of_run("responses/complaints", "r") for r in spark.read.parquet(p).collect()}
    assert landed and not store.versions("complaints")
    before = set(os.listdir(log))
    done = live.live_refresh_run(store, "r", requests, complaints, tracker, transport=stand_in(str(log)), **how).collect()
    assert len(done) == 24
    assert not landed & {int(f.split("-", 1)[1]) for f in set(os.listdir(log)) - before}
    for r in done:
        assert (r.status, r.attempts, r.records, r.done) in {(None, 3, 0, False), (400, 1, 0, True), (200, 1, 1, True)}
    assert len(store.versions("trackers/complaints_download_tracker")) == 1


def test_tasks_share_one_rate(spark, medium, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    requests = daily.due_requests(read_table(spark, medium, "fetch_tracker"), "complaints", DEFAULT_AS_OF, "r").filter(
        "response_id % 5 != 0").limit(24)
    live.fetch_in_parts(Store(spark, str(tmp_path / "store")), "r", requests, stand_in(str(log)), requests_per_second=8,
                        partitions=4).count()
    times = sorted(int(f.split("-")[0]) for f in os.listdir(log))
    # All tasks may start at once; after that the rate holds.
    assert len(times) == 24 and (len(times) - 4) / ((times[-1] - times[0]) / 1e9) <= 8.5

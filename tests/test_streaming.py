import os
from functools import partial

import pytest

from autowatch.plans import refresh, responses, trackers
from autowatch.streaming import due, jobs
from tests.conftest import assert_same, assert_same_json

NEW_DAILY_SQL = jobs.NEW_COMPLAINTS_DAILY_SQL
ALERTS_SQL = jobs.SEVERE_COMPLAINT_ALERTS_SQL
HEALTH_SQL = jobs.RESPONSE_HEALTH_TOTALS_SQL


@pytest.fixture(scope="module")
def split_root(spark, medium, tmp_path_factory):
    """The tables with the streamed ones split into several part files."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in os.listdir(medium):
        t = name[:-len(".parquet")]
        df = spark.read.parquet(os.path.join(medium, name))
        if t in ("api_responses", "complaints"):
            df.repartition(4).write.parquet(os.path.join(root, name))
        else:
            os.symlink(os.path.join(medium, name), os.path.join(root, name))
    return root


@pytest.mark.parametrize("which", ["single", "split", "batches"])
def test_streams_equal_batch_results(spark, medium, split_root, which, monkeypatch):
    root = medium if which == "single" else split_root
    if which == "batches":
        monkeypatch.setattr(jobs, "table_stream", partial(jobs.table_stream, files_per_batch=1))
    assert_same_json(jobs.stream_merge_complaints(spark, root), medium,
                     refresh.REFRESH_COMPLAINTS_SQL, ["products"])
    assert_same(jobs.stream_tracker_updates(spark, root), medium, trackers.RECORD_FETCH_SQL)
    assert_same(jobs.stream_dedup_responses(spark, root), medium, "SELECT DISTINCT * FROM api_responses")
    assert_same(jobs.stream_new_complaints_daily(spark, root), medium, NEW_DAILY_SQL)
    assert_same(jobs.stream_severe_complaint_alerts(spark, root), medium, ALERTS_SQL)
    assert_same(jobs.stream_response_health(spark, root), medium, HEALTH_SQL)


@pytest.mark.parametrize("module,query", [
    (jobs, "stream_merge_complaints"),
    (jobs, "stream_response_health"),
    (jobs, "stream_severe_complaint_alerts"),
    (jobs, "stream_new_complaints_daily"),
    (jobs, "stream_dedup_responses"),
    (due, "stream_due_keys"),
])
def test_files_landed_together_are_one_batch(spark, split_root, tmp_path, monkeypatch, module, query):
    monkeypatch.setattr(module, "new_run_dir", lambda spark, name: str(tmp_path))
    getattr(module, query)(spark, split_root)
    assert len(list(tmp_path.glob("*checkpoint/commits/[0-9]*"))) == 1


def test_merge_stream_restarts_from_its_checkpoint(spark, medium, tmp_path):
    from autowatch.sources.store import Store
    from autowatch.sources.tables import read_table
    src = str(tmp_path / "landing" / "api_responses.parquet")
    responses = read_table(spark, medium, "api_responses").repartition(4)
    parts = responses.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(src)
    store, complaints = Store(spark, str(tmp_path / "work")), read_table(spark, medium, "complaints")
    jobs.merge_complaints_stream(jobs.table_stream(spark, str(tmp_path / "landing"), "api_responses"), store, complaints)
    first = store.versions("complaints")
    parts[1].write.mode("append").parquet(src)
    jobs.merge_complaints_stream(jobs.table_stream(spark, str(tmp_path / "landing"), "api_responses"), store, complaints)
    after = store.versions("complaints")
    # A version per batch, and none made again.
    assert after[:len(first)] == first and len(after) > len(first)
    assert len(after) == len([d for d in os.listdir(f"{store.base}/stamp_log") if d.startswith("batch=")])
    assert_same_json(store.read("complaints"), medium, refresh.REFRESH_COMPLAINTS_SQL, ["products"])

"""Keys come out of the stream when they fall due, in any order of arrival and across restarts."""

import datetime as dt

from autowatch.schemas import RESPONSE_SCHEMA
from autowatch.sources.store import Store
from autowatch.streaming import due
from autowatch.streaming.jobs import table_stream
from tests.conftest import assert_same


def test_final_state_matches_sql(spark, medium):
    assert_same(due.stream_due_keys(spark, medium), medium, due.STREAM_DUE_KEYS_SQL)


def test_keys_come_out_in_time(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    # Made-up replies: (day, model, status), a file and so a batch each; the last is a late one.
    batches = [[(0, "A", 200), (0, "F", 500)], [(3, "B", 200)], [(5, "C", 200)], [(6, "B", 500), (5, "C", 200)], [(8, "C", 400)], [(2, "A", 200)]]
    store, seen, n = Store(spark, str(tmp_path / "store")), [], 0
    for i, batch in enumerate(batches):
        rows = [(n + j, "complaints", "2020", "X", m, None, "u", s, 1, "{}" if s == 200 else None, None, start + dt.timedelta(days=d))
                for j, (d, m, s) in enumerate(batch)]
        n += len(rows)
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "api_responses.parquet"))
        # Each round is a restart from the checkpoint.
        due.watch_due_keys(table_stream(spark, str(tmp_path), "api_responses"), store, 2019)
        out = spark.read.schema("model string, due_at timestamp").parquet(f"{store.base}/due").collect()
        new = sorted((r.model, (r.due_at - start).days) for r in out)
        seen.append([x for x in new if new.count(x) > sum(s.count(x) for s in seen)])
    # F never had a success; A is due on day 4, B on day 7; the late reply of A moves it to day 6.
    assert seen == [[("F", 0)], [], [("A", 4)], [], [("B", 7)], [("A", 6)]]

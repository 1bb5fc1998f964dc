import datetime as dt
import urllib.parse

import pytest

from autowatch.operators import tracking
from autowatch.plans import trackers
from autowatch.schemas import TRACKER_SCHEMA
from tests.conftest import assert_same

DUE = [
    (trackers.due_complaint_models, trackers.DUE_COMPLAINT_MODELS_SQL),
    (trackers.due_complaints, trackers.DUE_COMPLAINTS_SQL),
    (trackers.due_rating_models, trackers.DUE_RATING_MODELS_SQL),
    (trackers.due_rating_variants, trackers.DUE_RATING_VARIANTS_SQL),
    (trackers.due_ratings, trackers.DUE_RATINGS_SQL),
    (trackers.due_recall_models, trackers.DUE_RECALL_MODELS_SQL),
    (trackers.due_recalls, trackers.DUE_RECALLS_SQL),
]


@pytest.mark.parametrize("job,sql", DUE, ids=[j.__name__ for j, _ in DUE])
def test_due_lanes_match_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_tracker_jobs_match_sql(spark, medium):
    assert_same(trackers.init_tracker(spark, medium), medium, trackers.INIT_TRACKER_SQL)
    assert_same(trackers.register_keys(spark, medium), medium, trackers.REGISTER_KEYS_SQL)
    assert_same(trackers.record_fetch(spark, medium), medium, trackers.RECORD_FETCH_SQL)
    assert_same(trackers.record_rating(spark, medium), medium, trackers.RECORD_RATING_SQL)
    assert_same(trackers.tracker_state_summary(spark, medium), medium,
                trackers.TRACKER_STATE_SUMMARY_SQL)


def test_staleness_clocks(spark):
    as_of = dt.datetime(2024, 1, 31, 12, 0, 0)
    stamps = [dt.datetime(2024, 1, 30, 12, 0, 1), dt.datetime(2024, 1, 30, 12, 0, 0),
              dt.datetime(2024, 1, 27, 12, 0, 1), dt.datetime(2024, 1, 27, 12, 0, 0),
              dt.datetime(2024, 1, 24, 0, 0, 0), dt.datetime(2024, 1, 23, 23, 59, 59), None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, last_updated timestamp")
    got = df.select("i", tracking.stale_elapsed("last_updated", as_of, 0).alias("e0"),
                    tracking.stale_elapsed("last_updated", as_of, 3).alias("e3"),
                    tracking.stale_before("last_updated", as_of, 7).alias("c7")).orderBy("i").collect()
    assert [(r.e0, r.e3, r.c7) for r in got] == [
        (False, False, False), (True, False, False), (True, False, False), (True, True, False),
        (True, True, False), (True, True, True), (True, True, True)]


def test_rating_lanes(spark):
    as_of = dt.datetime(2024, 1, 31, 12, 0, 0)
    rows = [(1, "2019", False, False, None), (2, "2024", True, False, dt.datetime(2024, 1, 10)),
            (3, "2024", True, False, dt.datetime(2024, 1, 20)),
            (4, "2025", True, False, dt.datetime(2024, 1, 31)),
            (5, "2023", True, False, dt.datetime(2023, 1, 1)),
            (6, "2025", True, True, dt.datetime(2023, 1, 1)),
            (7, "9999", True, False, dt.datetime(2024, 1, 31))]
    df = spark.createDataFrame(
        [("ratings_download_tracker", y, None, None, v, None, t, None, f, r) for v, y, f, r, t in rows],
        TRACKER_SCHEMA)
    due = tracking.select_due(df, tracking.policies()["ratings_download_tracker"], as_of)
    assert sorted((r.VehicleId, r.lane) for r in due.collect()) == [(1, "a"), (2, "b"), (4, "c"), (7, "c")]


def test_null_keys_block_nothing(spark):
    tracker = spark.createDataFrame([("2020", None, "X", None, 0), ("2020", "A", "X", None, 0)],
                                    "modelYear string, make string, model string, last_updated timestamp, item_count int")
    cat = spark.createDataFrame([("2020", "A", "X"), ("2020", "B", "X"), ("2020", "B", "X"),
                                 ("2021", None, "Y")], "modelYear string, make string, model string")
    out = tracking.register_keys(tracker, cat, ["modelYear", "make", "model"], trackers.never_fetched())
    keys = sorted((r.modelYear, r.make or "", r.model) for r in out.collect())
    assert keys == [("2020", "", "X"), ("2020", "A", "X"), ("2020", "B", "X")]
    again = tracking.register_keys(out, cat, ["modelYear", "make", "model"], trackers.never_fetched())
    assert again.count() == out.count()


def test_request_urls_percent_encoding(spark, medium):
    got = trackers.request_urls(spark, medium).collect()
    assert got
    for r in got:
        q = lambda s: urllib.parse.quote(s, safe="-._~")
        assert r.url == (f"{trackers.API_BASE}/complaints/complaintsByVehicle?make={q(r.make)}"
                         f"&model={q(r.model)}&modelYear={q(r.modelYear)}")
    df = spark.createDataFrame([("2020", "A B", "X/Y & Z~*+")], "modelYear string, make string, model string")
    url = df.select(trackers.complaint_request_url().alias("u")).first().u
    assert url.endswith("make=A%20B&model=X%2FY%20%26%20Z~%2A%2B&modelYear=2020")


def test_clocks_ignore_the_session_zone(spark, medium):
    before = sorted(map(tuple, trackers.due_complaints(spark, medium).collect()))
    summary = sorted(map(tuple, trackers.tracker_state_summary(spark, medium).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, trackers.due_complaints(spark, medium).collect())) == before
        assert sorted(map(tuple, trackers.tracker_state_summary(spark, medium).collect())) == summary
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_state_summary_boundaries(spark, tmp_path):
    rows = [(None, 0), (dt.datetime(1970, 1, 1), 0), (dt.datetime(1999, 12, 31, 23, 59, 59), 1),
            (dt.datetime(2000, 1, 1), 1), (dt.datetime(2026, 12, 16, 23, 59, 59), 2),
            (dt.datetime(2026, 12, 17), None), (dt.datetime(2026, 12, 31, 11), 0)]
    df = spark.createDataFrame(
        [("complaints_download_tracker", "2026", "A", str(i), None, None, t, c, None, None)
         for i, (t, c) in enumerate(rows)], TRACKER_SCHEMA)
    root = str(tmp_path)
    df.write.parquet(f"{root}/fetch_tracker.parquet")
    got = trackers.tracker_state_summary(spark, root).collect()
    assert [tuple(r) for r in got] == [("complaints_download_tracker", 7, 3, 2, 2, 3)]

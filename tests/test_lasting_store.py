"""Runs that go on from each other on one store."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from autowatch.operators import analytics as A
from autowatch.operators import dedup, metrics
from autowatch.plans import analytics, daily, investigations, refresh
from autowatch.plans.trackers import DEFAULT_AS_OF, rating_fetches
from autowatch.schemas import COMPLAINT_SCHEMA
from autowatch.sources.responses import classify, parse_records
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table


def test_snapshots_count_in_commit_order(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = store.start("20261231")
    store.commit("t", spark.range(1), first, "registered")
    store.commit("t", spark.range(2), first, "stamped")
    assert store.start("20261231") == first  # not finished: the same run goes on
    store.commit("t", spark.range(9), first, "stamped")
    assert store.read("t").count() == 2
    store.finish(first)
    second = store.start("20261231")
    store.commit("t", spark.range(3), second)
    assert second != first and store.read("t").count() == 3
    store.commit("t", spark.range(4), store.start("20260101"))  # a backfill
    assert store.read("t").count() == 4 and len(store.versions("t")) == 4


def test_next_run_does_not_ask_again(spark, medium, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    daily.daily_refresh_run(spark, medium, store, str(tmp_path / "one")).collect()
    tracker = read_table(spark, medium, "fetch_tracker")
    later = DEFAULT_AS_OF + dt.timedelta(hours=2)
    names = daily.ENDPOINT_TRACKER
    now = refresh.current_trackers(store, tracker, names.values())
    keys = ["modelYear", "make", "model"]
    for endpoint in ("complaints", "recalls"):
        replies = spark.read.parquet(store.latest(f"responses/{endpoint}"))
        answered = replies.filter("status in (200, 400)").select(*keys).distinct()
        if endpoint == "complaints":
            assert answered.count() > 0
        stamped = now.filter((F.col("tracker") == names[endpoint]) & (F.col("last_updated") == F.lit(DEFAULT_AS_OF)))
        counted = classify(replies).filter("outcome in ('ok', 'client_error')").select(*keys).distinct()
        assert counted.join(stamped.select(*keys), keys, "left_anti").count() == 0
        again = daily.due_requests(now, endpoint, later, "later")
        assert again.join(counted, keys, "left_semi").count() == 0


def test_replayed_replies_keep_their_time(spark, small, tmp_path):
    run = "r"
    tracker = read_table(spark, small, "fetch_tracker")
    request = daily.due_requests(tracker, "complaints", DEFAULT_AS_OF, run).limit(1).cache()
    # A made-up recorded reply from before the stored complaint was fetched.
    old, new = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    landed = request.withColumns({"status": F.lit(200), "attempts": F.lit(1), "error": F.lit(None).cast("string"),
                                  "body": F.lit('{"results": [{"odiNumber": 1, "summary": "old"}, {"odiNumber": 2, "summary": "only"}]}'),
                                  "fetched_at": F.lit(old)})
    stored = spark.createDataFrame([{"odiNumber": 1, "summary": "new", "fetched_at": new}], COMPLAINT_SCHEMA)
    kept = []
    for name in ("one", "two"):
        store = Store(spark, str(tmp_path / name))
        replies = daily.replay_fetch(request, landed, DEFAULT_AS_OF, own_time=True)
        merged = refresh.refresh_complaints_run(store, run, stored, replies, tracker, stamp_at=DEFAULT_AS_OF)
        stamped = refresh.current_trackers(store, tracker, ["complaints_download_tracker"])
        kept.append((sorted((r.odiNumber, r.summary, r.fetched_at) for r in merged.collect()),
                     stamped.filter(F.col("last_updated") == F.lit(DEFAULT_AS_OF)).count()))
    assert kept[0] == kept[1] and kept[0][0] == [(1, "new", new), (2, "only", old)] and kept[0][1] > 0


def test_invalid_years_are_set_aside(spark, small, tmp_path):
    catalog = read_table(spark, small, "vehicle_catalog")
    odd = catalog.limit(2).withColumn("modelYear", F.lit("20x6"))
    found = A.invalid_year_rows({"vehicle_catalog": (catalog.unionByName(odd), "modelYear"), "more": (odd, "modelYear")}).collect()
    assert sorted((r.table_name, r.model_year) for r in found) == [("more", "20x6")] * 2 + [("vehicle_catalog", "20x6")] * 2
    assert all('"modelYear":"20x6"' in r.row for r in found)
    analytics.model_year_check(spark, small, str(tmp_path))
    assert Store(spark, str(tmp_path)).read("invalid_years").columns == ["table_name", "model_year", "row"]


def test_fields_of_a_line(spark):
    # Made-up lines: inch marks, a long quoted field, many doubled quotes.
    lines = {'A\t5" x\t6" y\tB': 4, 'A\t"' + "x\t" * 100_000 + '"\tB': 3, 'A\t"' + '""' * 50_000 + '\t"\tB': 3,
             '"a\tb"\t"c""d\te"\r': 2, "": 1, "\t": 2}
    df = spark.createDataFrame(list(lines.items()), "line string, n int")
    assert [r.n for r in df.filter(investigations.field_count(F.col("line")) != F.col("n")).collect()] == []
    names = ["a", "b", "c"]
    rows = investigations.parse_lines(df.filter("n = 3"), names).collect()
    assert sorted(len(r.b) for r in rows) == [50_001, 200_000]


def test_outcomes_and_records_follow_one_rule(spark):
    # Made-up reply bodies.
    bodies = {
        '{"results": [{"a": 1}, {"a": 2}]}': ("ok", 2), '{"results": [{"a": 1}]} trailing': ("bad_json", 0),
        '{"results": [{"a": 1}': ("bad_json", 0), '{"x": 1, "x": 2, "results": [{"a": 1}]}': ("ok", 1),
        '{"Results": [{"a": 1}]}': ("no_field", 0), "": ("bad_json", 0), '{"results": []}': ("ok", 0)}
    df = spark.createDataFrame([(i, "complaints", 200, 1, b) for i, b in enumerate(bodies)],
                               "response_id long, endpoint string, status int, attempts int, body string")
    got = {r.body: (r.outcome, r.records) for r in classify(df).collect()}
    assert got == bodies
    as_ratings = df.withColumn("endpoint", F.lit("ratings")).withColumn("VehicleId", F.col("response_id")).withColumn(
        "fetched_at", F.current_timestamp()).withColumn("body", F.replace(F.replace("body", F.lit('"results"'), F.lit('"Results"')), F.lit('"a": 1'), F.lit('"OverallRating": "Not Rated"')))
    rated = {r.VehicleId: r.first_rated for r in rating_fetches(as_ratings).collect()}
    assert rated == {0: False, 3: False, 4: False, 6: False}
    stars = as_ratings.withColumn("body", F.lit('{"Results": [{"OverallRating": "5", "x": 1, "x": 2}], "Count": 1, "Count": 1}'))
    assert all(r.first_rated for r in rating_fetches(stars).collect())
    parsed = parse_records(df, "complaints", "results", COMPLAINT_SCHEMA)
    counts = {r.response_id: r["count"] for r in parsed.groupBy("response_id").count().collect()}
    assert counts == {i: n for i, (_, n) in enumerate(bodies.values()) if n}


def test_counts_read_no_wide_columns(spark, small):
    complaints = read_table(spark, small, "complaints")
    plan = metrics.complaint_counts(complaints)._jdf.queryExecution().optimizedPlan().toString()
    assert "summary" not in plan.split("Relation")[0] and "products" not in plan.split("Relation")[0]
    whole = dedup.dedup_complaints(complaints).select("odiNumber", "make", "vin")
    part = dedup.dedup_complaints(complaints, needed=["vin"])
    assert "summary" not in part.columns
    assert whole.exceptAll(part.select(*whole.columns)).count() == 0


def test_versions_are_packed_tightly(spark, tmp_path):
    path = Store(spark, str(tmp_path)).commit("rows", spark.range(10).coalesce(1), "run")
    (file,) = Path(path).glob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"

from pyspark.sql import Row

from autowatch.operators import metrics
from autowatch.plans import rates
from tests.conftest import assert_same


def test_complaint_rate_matches_sql(spark, medium):
    assert_same(rates.complaint_rate(spark, medium), medium, rates.COMPLAINT_RATE_SQL)


def test_rate_family_matches_sql(spark, medium):
    assert_same(rates.complaint_counts(spark, medium), medium, rates.COMPLAINT_COUNTS_SQL)
    assert_same(rates.sales_members(spark, medium), medium, rates.SALES_MEMBERS_SQL)
    assert_same(rates.parent_complaint_totals(spark, medium), medium,
                rates.PARENT_COMPLAINT_TOTALS_SQL)
    assert_same(rates.complaint_rate_distinct(spark, medium), medium,
                rates.COMPLAINT_RATE_DISTINCT_SQL)
    assert_same(rates.complaint_rate_trend(spark, medium), medium,
                rates.COMPLAINT_RATE_TREND_SQL)


def _complaints(spark, rows):
    from autowatch.schemas import COMPLAINT_SCHEMA
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    full = []
    for i, (make, year) in enumerate(rows):
        full.append((i, None, None, None, None, None, None, None, None, None, None, None,
                     make, "M", year, ts))
    return spark.createDataFrame(full, COMPLAINT_SCHEMA)


def test_rate_edge_rows(spark):
    # Made-up sales rows covering a trailing comma, a repeated alias
    # spelling, a parent without complaints and a parent with zero sales.
    counts = [("ALPHA", "2023")] * 3 + [("BETA", "2023")] + [("alpha", "2023")] * 9 \
        + [("MERCEDES-BENZ", "2023")] * 2 + [("MERCEDES BENZ", "2023")] + [("EPSILON", "2023")]
    c = _complaints(spark, counts)
    sales = spark.createDataFrame([
        ("ALPHA,BETA,GAMMA,", "One", 2023, 1000, "x", 1),
        ("MERCEDES-BENZ,MERCEDES BENZ", "Two", 2023, 100, "x", 2),
        ("DELTA", "Three", 2023, 500, "x", 3),
        ("EPSILON", "Four", 2023, 0, "x", 4),
    ], "Automaker string, Umbrella string, Year int, Sold_Autos bigint, Status string, World_Rank int")
    got = sorted(tuple(r) for r in metrics.complaint_rate(c, sales).collect())
    assert got == [
        ("One", "ALPHA", 2023, 1000, 1, 4, 0.004),
        ("One", "BETA", 2023, 1000, 1, 4, 0.004),
        ("One", "GAMMA", 2023, 1000, 1, 4, 0.004),
        ("Two", "MERCEDES-BENZ", 2023, 100, 2, 3, 0.03),
        ("Two", "MERCEDES-BENZ", 2023, 100, 2, 3, 0.03),
    ]
    totals = {r.Umbrella: r for r in metrics.parent_complaint_totals(c, sales).collect()}
    assert totals["Three"].complaints == 0 and totals["Three"].ratio == 0.0
    assert totals["Four"].complaints == 1 and totals["Four"].ratio is None
    members = metrics.sales_members(spark.createDataFrame(
        [Row(Automaker=" A,,A,", Umbrella="U", Year=2020, Sold_Autos=1, Status="s", World_Rank=1)]))
    assert [(r.pos, r.member) for r in members.orderBy("pos").collect()] == [(1, " A"), (2, ""), (3, "A")]


def test_complaint_rate_replaces_the_car_sales_table(spark, small, tmp_path):
    from autowatch.sources.store import Store
    store = Store(spark, str(tmp_path / "store"))
    out = rates.complaint_rate(spark, small, store.base)
    # Made-up sales of one parent, from a file; the table of the first run stays as a version.
    (tmp_path / "sales.csv").write_text('Automaker,Umbrella,Year,Sold Autos,Status,World Rank\n"TESLA,",T,2020,1000,x,1\n')
    other = rates.complaint_rate(spark, small, store.base, str(tmp_path / "sales.csv"))
    assert {r.parent for r in store.read("car_sales").collect()} == {r.parent for r in other.collect()} == {"T"}
    assert len(store.versions("car_sales")) == 2
    assert out.count() == metrics.complaint_rate(
        spark.read.parquet(f"{small}/complaints.parquet"),
        spark.read.parquet(f"{small}/parent_sales.parquet")).count()

import datetime as dt

from autowatch.operators import dedup
from autowatch.plans import stores
from autowatch.schemas import RECALL_SCHEMA
from tests.conftest import assert_same


def test_store_dedups_match_sql(spark, medium):
    assert_same(stores.dedup_complaints(spark, medium), medium, stores.DEDUP_COMPLAINTS_SQL)
    assert_same(stores.latest_ratings(spark, medium), medium, stores.LATEST_RATINGS_SQL)
    assert_same(stores.dedup_recalls(spark, medium), medium, stores.DEDUP_RECALLS_SQL)
    assert_same(stores.dedup_recalls_linked(spark, medium), medium, stores.DEDUP_RECALLS_LINKED_SQL)
    assert_same(stores.dedup_catalog(spark, medium), medium, stores.DEDUP_CATALOG_SQL)
    assert_same(stores.duplicate_report(spark, medium), medium, stores.DUPLICATE_REPORT_SQL)


def _recall(campaign, component, action, ts=dt.datetime(2024, 1, 1)):
    return ("MFR", campaign, None, None, "01/01/2024", component, None, None, None, None,
            "2024", "MAKE", "MODEL", action, ts)


def test_recall_null_order(spark):
    rows = [_recall("C1", "BRAKES", None), _recall("C1", "BRAKES", "PE01"),
            _recall("C1", "STEERING", "PE02"), _recall("C2", "AIR BAGS", "EA01"),
            _recall("C2", "AIR BAGS", "PE09")]
    df = spark.createDataFrame(rows, RECALL_SCHEMA)
    pick = lambda d: sorted((r.NHTSACampaignNumber, r.Component, r.NHTSAActionNumber) for r in d.collect())
    assert pick(dedup.dedup_recalls(df)) == [("C1", "BRAKES", None), ("C2", "AIR BAGS", "PE09")]
    assert pick(dedup.dedup_recalls(df, prefer_linked=True)) == [
        ("C1", "STEERING", "PE02"), ("C2", "AIR BAGS", "PE09")]
    assert pick(dedup.recalls_export_rows(df)) == [
        ("C1", "BRAKES", "PE01"), ("C1", "STEERING", "PE02"), ("C2", "AIR BAGS", "EA01")]


def test_survivor_independent_of_partitioning(spark, small):
    from autowatch.sources.tables import read_table
    c = read_table(spark, small, "complaints")
    a = sorted(map(tuple, dedup.dedup_complaints(c).collect()), key=lambda r: r[0])
    b = sorted(map(tuple, dedup.dedup_complaints(c.repartition(7, "make")).collect()), key=lambda r: r[0])
    assert a == b


def test_merge_into_unique_equals_full_reduce(spark, small):
    from autowatch.sources.tables import read_table
    c = read_table(spark, small, "complaints")
    a, b = c.randomSplit([0.7, 0.3], seed=11)
    store = dedup.dedup_complaints(a)
    got = dedup.merge_into_unique(store, b, ["odiNumber"], dedup.dedup_complaints)
    want = dedup.dedup_complaints(c)
    key = lambda r: r[0]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
    r = read_table(spark, small, "recalls")
    ra, rb = r.randomSplit([0.5, 0.5], seed=5)
    from autowatch.schemas import RECALL_KEY
    got = dedup.merge_into_unique(dedup.dedup_recalls(ra), rb, RECALL_KEY, dedup.dedup_recalls)
    from tests.conftest import normalize
    assert normalize(map(tuple, got.collect())) == normalize(map(tuple, dedup.dedup_recalls(r).collect()))

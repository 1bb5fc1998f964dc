"""Properties of the dedup, registration and lane operators on generated rows."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from autowatch.functions.columns import asc, desc
from autowatch.operators import dedup, tracking
from autowatch.plans import trackers
from autowatch.schemas import TRACKER_SCHEMA
from tests.conftest import normalize

AS_OF = dt.datetime(2026, 12, 31, 12, 0, 0)
years = st.sampled_from(["2018", "2019", "2025", "2026", "2027", "9999", "20x6", None])
makes = st.sampled_from(["TESLA", "FORD", "ford", "KIA ", None])
stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 1),
                                           max_value=dt.datetime(2027, 1, 1)))


def _tracker_rows(rows, name):
    return [(name, y, m, md, None, None, t, c, None, None) for y, m, md, t, c in rows]


row = st.tuples(years, makes, st.sampled_from(["A", "B", None]), stamps,
                st.sampled_from([0, 1, None]))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=0, max_size=40))
def test_lanes_are_disjoint_and_budgeted(spark, rows):
    name = "complaints_download_tracker"
    df = spark.createDataFrame(_tracker_rows(rows, name), TRACKER_SCHEMA)
    policy = tracking.policies(complaint_budget=3)[name]
    due = [tuple(r) for r in tracking.select_due(df, policy, AS_OF).collect()]
    keys = [r[:3] for r in due]
    assert len(keys) == len(set(keys))
    assert sum(1 for r in due if r[3] == "b") <= 3
    assert all(None not in k for k in keys)
    assert all(r[3] == "a" and r[1] == "TESLA" or r[3] == "b" and r[1] != "TESLA" for r in due)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(years, makes, st.sampled_from(["A", "B", None])), max_size=30))
def test_registration_is_idempotent(spark, keys):
    cat = spark.createDataFrame(keys, "modelYear string, make string, model string")
    empty = spark.createDataFrame([], "modelYear string, make string, model string, "
                                      "last_updated timestamp, item_count int")
    k = ["modelYear", "make", "model"]
    once = tracking.register_keys(empty, cat, k, trackers.never_fetched())
    twice = tracking.register_keys(once, cat, k, trackers.never_fetched())
    assert normalize(map(tuple, once.collect())) == normalize(map(tuple, twice.collect()))
    assert once.count() == once.distinct().count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), years, makes, stamps), max_size=30),
       st.integers(1, 6))
def test_survivors_idempotent_and_partition_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, y string, m string, t timestamp")
    order = [desc("t"), asc("y")]
    once = dedup.keep_first(df, ["k"], order)
    again = dedup.keep_first(once, ["k"], order)
    shuffled = dedup.keep_first(df.repartition(parts), ["k"], order)
    a = normalize(map(tuple, once.collect()))
    assert a == normalize(map(tuple, again.collect())) == normalize(map(tuple, shuffled.collect()))
    assert len(a) == len({r[0] for r in rows})

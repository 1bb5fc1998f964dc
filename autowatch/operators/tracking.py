"""Refresh trackers: which keys are due, registration and stamping.

A tracker holds one row per request key (a model year and make, a vehicle,
a VehicleId) with the time of its last successful fetch and what that fetch
returned.  Each run refetches only a due, budgeted subset of keys, chosen by
a policy of disjoint lanes.  These are table-to-table operators: nothing
here schedules, sleeps or calls out.

Clocks are explicit: ``as_of`` is the run's timestamp (UTC).  Two staleness
clocks exist and are kept apart:

* cutoff d: last fetch strictly before midnight of as_of's date minus d days;
* elapsed > n: more than n whole days (24 h each) since the last fetch.

A null stamp means never fetched and is always stale.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autowatch.functions.columns import SortSpec, asc, desc, hash_rank, utc_instant, year_int
from autowatch.operators.dedup import keep_first


def _ts(as_of: dt.datetime) -> Column:
    return utc_instant(as_of)


def stale_before(ts: str, as_of: dt.datetime, days: int) -> Column:
    """Never fetched, or fetched before midnight of as_of's date minus ``days``."""
    cutoff = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    c = F.col(ts)
    return c.isNull() | (c < _ts(cutoff))


def stale_elapsed(ts: str, as_of: dt.datetime, days: int) -> Column:
    """Never fetched, or more than ``days`` whole days elapsed since."""
    c = F.col(ts)
    whole_days = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros(c)) / F.lit(86_400_000_000))
    return c.isNull() | (whole_days > days)


@dataclass(frozen=True)
class Lane:
    """One lane of a refresh policy.

    ``when`` builds the lane's predicate from (as_of, current model year).
    ``limit`` caps the lane; the capped keys are the first under ``order``:
    'hash' (a repeatable md5 sample seeded by the run date) or a list of
    sort terms.
    """

    name: str
    when: object
    limit: int | None = None
    order: object = "hash"


@dataclass(frozen=True)
class Policy:
    tracker: str
    keys: list
    lanes: list = field(default_factory=list)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Set aside keys with a null part; judge a repeated key on its newest row."""
    ok = rows
    for k in keys:
        ok = ok.filter(F.col(k).isNotNull())
    return keep_first(ok, keys, [desc("last_updated")])


def select_due(rows: DataFrame, policy: Policy, as_of: dt.datetime,
               seed: str | None = None) -> DataFrame:
    """Keys due for a refresh: ``keys + [lane]``, each key in at most one lane.

    ``rows`` are the tracker's rows.  Years that are not numeric are set
    aside; 9999 (unknown) passes every lower bound.  Each lane excludes the
    keys of the lanes before it.  A limited lane is a top-k
    (``TakeOrderedAndProject``: each task keeps k candidates, so the limit
    never gathers the tracker in one place).
    """
    seed = seed if seed is not None else as_of.date().isoformat()
    y = as_of.year
    base = latest_per_key(rows, policy.keys).withColumn("_year", year_int("modelYear"))
    base = base.filter(F.col("_year").isNotNull())
    out = None
    earlier = F.lit(False)
    for lane in policy.lanes:
        pred = lane.when(as_of, y)
        picked = base.filter(pred & ~earlier)
        if lane.limit is not None:
            if lane.order == "hash":
                sort = [hash_rank(seed, *policy.keys).asc()] + [F.col(k).asc() for k in policy.keys]
            else:
                sort = [_sort_col(s) for s in lane.order]
            picked = picked.orderBy(*sort).limit(lane.limit)
        picked = picked.select(*policy.keys, F.lit(lane.name).alias("lane"))
        out = picked if out is None else out.unionByName(picked)
        earlier = earlier | pred
    return out


def _sort_col(s: SortSpec) -> Column:
    c = F.col(s.col)
    if s.descending:
        return c.desc_nulls_last() if s.nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if s.nulls_last else c.asc_nulls_first()


COMPLAINT_PRIORITY_MAKE = "TESLA"
LOOKBACK_YEARS = 7


def policies(priority_make: str = COMPLAINT_PRIORITY_MAKE,
             lookback: int = LOOKBACK_YEARS,
             complaint_model_budget: int = 500,
             complaint_budget: int = 400,
             unrated_budget: int = 50,
             recall_budget: int = 750) -> dict[str, Policy]:
    """The refresh policy of each of the seven trackers.

    ``lookback`` sets how many past model years stay in the rolling window
    (Y - lookback); the budgets cap the sampled lanes.
    """
    lb = lookback
    ly = F.col("_year")
    return {
        "complaints_model_download_tracker": Policy(
            "complaints_model_download_tracker", ["modelYear", "make"], [
                Lane("a", lambda a, y: (ly >= y) & stale_before("last_updated", a, 7)),
                Lane("b", lambda a, y: (ly >= y - lb) & (ly < y) & stale_before("last_updated", a, 15)
                     & (F.col("item_count") == 0), complaint_model_budget),
            ]),
        "complaints_download_tracker": Policy(
            "complaints_download_tracker", ["modelYear", "make", "model"], [
                Lane("a", lambda a, y: (ly >= y - lb) & (F.col("make") == priority_make)
                     & stale_elapsed("last_updated", a, 0)),
                Lane("b", lambda a, y: (ly >= y - lb) & (F.col("make") != priority_make)
                     & stale_elapsed("last_updated", a, 3), complaint_budget),
            ]),
        "ratings_model_download_tracker": Policy(
            "ratings_model_download_tracker", ["modelYear", "make", "VehicleId"], [
                Lane("a", lambda a, y: (ly >= y - lb) & stale_before("last_updated", a, 15)),
            ]),
        "ratings_model_variants_download_tracker": Policy(
            "ratings_model_variants_download_tracker", ["modelYear", "make", "model", "VehicleId"], [
                Lane("a", lambda a, y: (ly >= y) & stale_before("last_updated", a, 7)),
            ]),
        "ratings_download_tracker": Policy(
            "ratings_download_tracker", ["VehicleId"], [
                Lane("a", lambda a, y: ~F.coalesce(F.col("fetched"), F.lit(False))
                     & ~F.coalesce(F.col("rated"), F.lit(False))),
                Lane("b", lambda a, y: F.coalesce(F.col("fetched"), F.lit(False))
                     & (F.col("rated") == F.lit(False)) & (ly == y)
                     & stale_before("last_updated", a, 14),
                     unrated_budget, [asc("last_updated", nulls_last=False), asc("VehicleId")]),
                Lane("c", lambda a, y: F.coalesce(F.col("fetched"), F.lit(False))
                     & (F.col("rated") == F.lit(False)) & (ly > y)),
            ]),
        "recalls_model_download_tracker": Policy(
            "recalls_model_download_tracker", ["modelYear", "make"], [
                Lane("a", lambda a, y: (ly >= y - lb) & stale_before("last_updated", a, 15)),
            ]),
        "recalls_download_tracker": Policy(
            "recalls_download_tracker", ["modelYear", "make", "model"], [
                Lane("a", lambda a, y: (ly >= y - lb) & stale_before("last_updated", a, 14),
                     recall_budget),
            ]),
    }


def tracker_rows(fetch_tracker: DataFrame, tracker: str) -> DataFrame:
    return fetch_tracker.filter(F.col("tracker") == tracker)


def exclude_rated(due: DataFrame, rating_tracker: DataFrame) -> DataFrame:
    """Drop keys whose VehicleId is already rated (anti-join, null-safe)."""
    rated = (rating_tracker.filter(F.col("rated") == F.lit(True))
             .filter(F.col("VehicleId").isNotNull()).select("VehicleId").distinct())
    return due.join(rated, "VehicleId", "left_anti").select(*due.columns)


def init_tracker(catalog_keys: DataFrame, keys: list[str], defaults: dict) -> DataFrame:
    """A new tracker: one row per distinct complete key, never fetched."""
    k = catalog_keys.select(*keys)
    for c in keys:
        k = k.filter(F.col(c).isNotNull())
    return k.distinct().withColumns(defaults)


def register_keys(tracker: DataFrame, catalog_keys: DataFrame, keys: list[str],
                  defaults: dict) -> DataFrame:
    """Add catalog keys the tracker lacks; existing rows are kept as they are.

    A left anti-join, not ``NOT IN``: a tracker row with a null key part
    matches nothing and so blocks nothing.
    """
    new = init_tracker(catalog_keys, keys, defaults).join(
        tracker.select(*keys).distinct(), keys, "left_anti")
    return tracker.unionByName(new.select(*tracker.columns))


def latest_counting(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the counting response with the latest fetched_at.

    Ties go to the greatest response_id.
    """
    return keep_first(responses.select(*keys, "fetched_at", "response_id", "records"), keys,
                      [desc("fetched_at"), desc("response_id")])


def record_fetch(tracker: DataFrame, outcomes: DataFrame, keys: list[str],
                 ts_col: str = "last_updated", count_col: str = "item_count") -> DataFrame:
    """Stamp tracker keys with their latest successful fetch.

    ``outcomes`` are classified responses already restricted to the ones
    that count (a 200 with a JSON body, or a 400).  Matching is exact; every
    tracker row is kept and no key is inserted.  A failed fetch leaves its
    key due.
    """
    latest = latest_counting(outcomes, keys).select(
        *keys, F.col("fetched_at").alias("_ts"), F.col("records").alias("_n"))
    j = tracker.join(latest, keys, "left")
    hit = F.col("_ts").isNotNull()
    return j.select(*[
        F.when(hit, F.col("_ts")).otherwise(F.col(c)).alias(c) if c == ts_col
        else F.when(hit, F.col("_n").cast("int")).otherwise(F.col(c)).alias(c) if c == count_col
        else F.col(c)
        for c in tracker.columns])


def record_rating(tracker: DataFrame, fetches: DataFrame) -> DataFrame:
    """Move vehicles from unfetched to unrated or rated.

    ``fetches`` holds one row per counting rating response: VehicleId,
    fetched_at, response_id and ``first_rated`` (false only when the first
    record is missing or rated exactly 'Not Rated').  Rated is final.
    """
    latest = keep_first(fetches.select("VehicleId", "fetched_at", "response_id", "first_rated"),
                        ["VehicleId"], [desc("fetched_at"), desc("response_id")])
    latest = latest.select("VehicleId", F.col("fetched_at").alias("_ts"),
                           F.col("first_rated").alias("_r"))
    j = tracker.join(latest, "VehicleId", "left")
    hit = F.col("_ts").isNotNull()
    cols = []
    for c in tracker.columns:
        if c == "last_updated":
            cols.append(F.when(hit, F.col("_ts")).otherwise(F.col(c)).alias(c))
        elif c == "fetched":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "rated":
            cols.append(F.when(hit, F.coalesce(F.col(c), F.lit(False)) | F.col("_r"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)

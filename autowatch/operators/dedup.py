"""Deduplication: whole-row distinct and one survivor per key.

The stores are append logs: a complaint, recall or rating is appended every
time it is fetched, so the same key appears many times.  Every survivor rule
here is a total order, so the result does not depend on row order, retries
or partitioning.

``keep_first`` is one aggregate, ``min`` over a struct that encodes the sort
order followed by the row.  Unlike ``row_number`` over a window it combines
map-side before the shuffle, so a hot key (one complaint re-fetched
thousands of times, or one make holding a third of the rows) never has to
fit in one task: each map task ships at most one row per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.functions.columns import SortSpec, asc, desc, ordering_struct
from autowatch.schemas import COMPLAINT_COLUMNS, RECALL_COLUMNS, RECALL_KEY


def keep_first(df: DataFrame, keys: list[str], order: list[SortSpec]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    Columns not named in ``order`` are appended to it ascending, nulls last,
    in column order, so ties always break the same way.  Null key parts form
    their own group.  A column sorted ascending is carried once, as its own
    sort term; only the others ride along in a separate row struct, so the
    shuffle moves each value once.
    """
    named = {s.col for s in order if isinstance(s.col, str)}
    full = list(order) + [asc(c) for c in df.columns if c not in keys and c not in named]
    terms = ordering_struct(df, full)
    carried = {s.col: i for i, s in enumerate(full)
               if isinstance(s.col, str) and not s.descending}
    rest = [c for c in df.columns if c not in keys and c not in carried]
    packed = F.struct(*terms, F.struct(*[F.col(c) for c in rest]).alias("_row"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in carried:
            out.append(F.col(f"_m._v{carried[c]}").alias(c))
        else:
            out.append(F.col(f"_m._row.{c}").alias(c))
    return df.groupBy(*keys).agg(F.min(packed).alias("_m")).select(*out)


def merge_batch(table: DataFrame, batch: DataFrame, reduce=None) -> DataFrame:
    """Append ``batch`` to ``table`` and reduce the result.

    ``reduce`` is the table's dedup rule (whole-row distinct by default).
    Rows missing from a later batch are never removed: a fetch only adds.
    """
    merged = table.unionByName(batch.select(*table.columns))
    return (reduce or dedup_rows)(merged)


def merge_into_unique(stored: DataFrame, batch: DataFrame, keys: list[str], reduce) -> DataFrame:
    """Merge ``batch`` into a store that already holds one row per key.

    Only keys present in the batch can change, so the store is split by the
    batch's distinct keys: untouched rows pass straight through (an anti-join
    that adaptive execution broadcasts when the batch is small, leaving the
    store unshuffled) and only the touched rows are reduced together with the
    batch.  The result equals ``reduce(stored ∪ batch)``.  Key parts match
    null-safely, as in the reduction's grouping.
    """
    touched = batch.select(*keys).distinct()
    t = touched.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = [stored[k].eqNullSafe(t[f"_t_{k}"]) for k in keys]
    untouched = stored.join(t, cond, "left_anti")
    affected = stored.join(t, cond, "left_semi")
    return untouched.unionByName(reduce(affected.unionByName(batch.select(*stored.columns))))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal."""
    return df.distinct()


def complaint_survivor_order() -> list[SortSpec]:
    """Latest fetch first, then the smallest vehicle, then the other columns."""
    return [desc("fetched_at"), asc("modelYear"), asc("make"), asc("model")]


def _up_to(columns: list[str], always: set[str], needed: Iterable[str] | None) -> list[str]:
    """``always`` and the other columns up to the last needed one; all without ``needed``.

    Ties go by column order, so columns after the last needed one cannot
    change the others' values, and need not be read.
    """
    if needed is None:
        return columns
    rest = [c for c in columns if c not in always]
    last = max((rest.index(c) for c in needed if c not in always), default=-1)
    return [c for c in columns if c in always or c in rest[:last + 1]]


def dedup_complaints(complaints: DataFrame, needed: Iterable[str] | None = None) -> DataFrame:
    """One row per odiNumber, the latest fetch winning.

    With ``needed``, only the columns that decide these columns' values stay.

    The vehicle columns come from the request, so a complaint fetched under
    two vehicles keeps only its survivor's vehicle.
    """
    cols = _up_to(COMPLAINT_COLUMNS + ["fetched_at"], {"odiNumber", "fetched_at", "modelYear", "make", "model"}, needed)
    return keep_first(complaints.select(*cols), ["odiNumber"], complaint_survivor_order())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Newest stored rating version per VehicleId."""
    return keep_first(ratings, ["VehicleId"], [desc("rating_updated_on")])


def ratings_export_rows(ratings: DataFrame) -> DataFrame:
    """Newest rating per (ModelYear, Make, Model, VehicleId)."""
    return keep_first(ratings, ["ModelYear", "Make", "Model", "VehicleId"],
                      [desc("rating_updated_on")])


def dedup_recalls(recalls: DataFrame, prefer_linked: bool = False) -> DataFrame:
    """One recall per campaign and vehicle.

    By default a row with a null action number wins, else the greatest
    action number (the stored table's historical rule, which loses the
    investigation link).  ``prefer_linked=True`` prefers the greatest
    non-null action number instead.  Then the latest fetch, then the other
    columns.  Components of a campaign and vehicle collapse to the
    survivor's.
    """
    cols = RECALL_COLUMNS + ["fetched_at"]
    order = [desc("NHTSAActionNumber", nulls_last=prefer_linked), desc("fetched_at")]
    return keep_first(recalls.select(*cols), RECALL_KEY, order)


def recalls_export_rows(recalls: DataFrame) -> DataFrame:
    """One recall per campaign, received date, component and vehicle.

    The smallest non-null action number wins (null only when all are).
    """
    keys = ["NHTSACampaignNumber", "ReportReceivedDate", "Component", "ModelYear", "Make", "Model"]
    cols = RECALL_COLUMNS + ["fetched_at"]
    return keep_first(recalls.select(*cols), keys,
                      [asc("NHTSAActionNumber"), desc("fetched_at")])


def dedup_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct catalog keys; fetched_at is ignored."""
    return catalog.select("source", "modelYear", "make", "model",
                          "VehicleId", "VehicleDescription").distinct()


def duplicate_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows, distinct rows and distinct keys of each stored table.

    ``tables`` maps a table name to its frame and key columns.  Whole rows
    are grouped once: the group count gives the distinct rows and the sum of
    group sizes the rows.  Keys are grouped once more.  The per-table
    figures are stacked and folded by table name, so no step joins.
    """
    parts = []
    for name, (df, key) in tables.items():
        by_row = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
                    .agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                    .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                            F.lit(None).cast("bigint").alias("distinct_keys")))
        by_key = (df.select(*key).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
                    .select(F.lit(name).alias("table_name"),
                            F.lit(None).cast("bigint").alias("rows"),
                            F.lit(None).cast("bigint").alias("distinct_rows"),
                            "distinct_keys"))
        parts += [by_row, by_key]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("table_name")
               .agg(F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce(F.max("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                    F.coalesce(F.max("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys")))

"""Complaints per vehicle sold, by parent company and year.

The sales file lists, per parent company and year, the units sold and a
comma list of member makes.  A parent's complaint count is the sum, over its
listed members, of the deduplicated complaints filed for that make and model
year.  The list is used exactly as written: one trailing comma is dropped,
nothing is trimmed, a make listed twice counts twice, and the alias
``MERCEDES BENZ`` -> ``MERCEDES-BENZ`` is applied to the output only (aliasing
first would count that parent's complaints twice).

Shape of the plan: complaints are deduplicated (one shuffle on odiNumber)
and counted per (make, model year) (one more, map-side combined); the count
table is bounded by the vehicle catalog, not by the complaint volume, so the
join with the tiny member list is broadcast by adaptive execution from its
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autowatch.functions.columns import member_list
from autowatch.operators.dedup import dedup_complaints

# Make spellings rewritten in the rate output (whole value, exact match).
MAKE_ALIASES = {"MERCEDES BENZ": "MERCEDES-BENZ"}


def apply_aliases(col, mapping: dict[str, str] = MAKE_ALIASES):
    c = F.col(col) if isinstance(col, str) else col
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def complaint_counts(complaints: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct complaints per (make, modelYear), keys compared exactly."""
    survivors = complaints if deduplicated else dedup_complaints(complaints, needed=())
    return survivors.groupBy("make", "modelYear").agg(F.count(F.lit(1)).alias("n"))


def sales_members(sales: DataFrame) -> DataFrame:
    """One row per listed member make of each parent-year sales row."""
    return (sales.select("Umbrella", "Year", "Sold_Autos", "World_Rank",
                         F.posexplode(member_list("Automaker")).alias("pos0", "member"))
                 .select("Umbrella", "Year", (F.col("pos0") + 1).cast("int").alias("pos"),
                         "member", "Sold_Autos", "World_Rank"))


def _member_counts(complaints: DataFrame, sales: DataFrame) -> DataFrame:
    counts = complaint_counts(complaints)
    m = sales_members(sales)
    return (m.join(counts, (m.member == counts.make)
                   & (m.Year.cast("string") == counts.modelYear), "left")
             .select(m["*"], F.coalesce(counts.n, F.lit(0)).alias("n")))


def _ratio(n, sold):
    return F.when(sold != 0, n.cast("double") / sold.cast("double"))


def parent_complaint_totals(complaints: DataFrame, sales: DataFrame) -> DataFrame:
    """Complaints and complaints per unit sold for every sales row, zeros kept."""
    mc = _member_counts(complaints, sales)
    per_row = (mc.groupBy("Umbrella", "Year", "Sold_Autos")
                 .agg(F.sum("n").cast("bigint").alias("complaints")))
    return per_row.select("Umbrella", "Year", "Sold_Autos", "complaints",
                          _ratio(F.col("complaints"), F.col("Sold_Autos")).alias("ratio"))


def complaint_rate(complaints: DataFrame, sales: DataFrame) -> DataFrame:
    """The car_sales table: one row per member make of each parent-year.

    Parent measures repeat on every member row, so they must never be summed
    over the output.  Rows whose ratio is zero or undefined (no sales) are
    dropped.
    """
    mc = _member_counts(complaints, sales)
    w = Window.partitionBy("Umbrella", "Year")
    total = F.sum("n").over(w).cast("bigint")
    ratio = _ratio(F.col("parent_modelYear_complaints"), F.col("parent_autos_sold"))
    return (mc.select("Umbrella", "Year", "member", "Sold_Autos", "World_Rank",
                      total.alias("parent_modelYear_complaints"))
              .withColumnRenamed("Sold_Autos", "parent_autos_sold")
              .withColumn("parent_modelYear_percentage", ratio)
              .filter(F.col("parent_modelYear_percentage") > 0)
              .select(F.col("Umbrella").alias("parent"),
                      apply_aliases("member").alias("make"),
                      F.col("Year").alias("modelYear"),
                      "parent_autos_sold",
                      F.col("World_Rank").alias("world_rank"),
                      "parent_modelYear_complaints",
                      "parent_modelYear_percentage"))


def complaint_rate_distinct(complaints: DataFrame, sales: DataFrame) -> DataFrame:
    """``complaint_rate`` with identical rows collapsed (the alias makes some)."""
    return complaint_rate(complaints, sales).distinct()


def complaint_rate_trend(complaints: DataFrame, sales: DataFrame) -> DataFrame:
    """Year-over-year change of each parent's complaints per unit sold.

    The previous year is matched by value (Year - 1), not by position, so a
    gap in the sales file gives a null rather than a two-year change.
    """
    t = parent_complaint_totals(complaints, sales).select("Umbrella", "Year", "ratio")
    prev = t.select("Umbrella", (F.col("Year") + 1).alias("Year"),
                    F.col("ratio").alias("prev_ratio"))
    return (t.join(prev, ["Umbrella", "Year"], "left")
             .select("Umbrella", "Year", "ratio", "prev_ratio",
                     (F.col("ratio") - F.col("prev_ratio")).alias("change")))

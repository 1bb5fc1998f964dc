"""Complaint rate jobs: complaints per vehicle sold by parent company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.operators import metrics, spellings
from autowatch.plans.oracle import SURVIVING_COMPLAINTS_SQL
from autowatch.session import new_run_dir
from autowatch.sources.csv import read_sales_csv
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "complaints"), read_table(spark, root, "parent_sales")


def complaint_rate(spark: SparkSession, root: str, store: str | None = None, sales: str | None = None) -> DataFrame:
    """Build the car_sales table, make it the current one in the store and return what was stored.

    ``sales`` is a CSV file of units sold per parent company, which then counts
    instead of the stored table.
    """
    complaints, stored_sales = _inputs(spark, root)
    built = metrics.complaint_rate(complaints, read_sales_csv(spark, sales) if sales else stored_sales)
    return Store(spark, store or new_run_dir(spark, "store")).replace("car_sales", built)


def make_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of makes that probably mean the same make, with how often each is used."""
    uses = [read_table(spark, root, name).select(F.col(column).alias("make")) for name, column in (
        ("complaints", "make"), ("recalls", "Make"), ("ratings", "Make"), ("vehicle_catalog", "make"))]
    uses.append(metrics.sales_members(read_table(spark, root, "parent_sales")).select(F.col("member").alias("make")))
    return spellings.alias_candidates(reduce(DataFrame.unionByName, uses))


def complaint_rate_distinct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.complaint_rate_distinct(*_inputs(spark, root))


def complaint_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.complaint_counts(read_table(spark, root, "complaints"))


def sales_members(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sales_members(read_table(spark, root, "parent_sales"))


def parent_complaint_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.parent_complaint_totals(*_inputs(spark, root))


def complaint_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.complaint_rate_trend(*_inputs(spark, root))


COMPLAINT_COUNTS_SQL = f"""
SELECT make, modelYear, count(*) AS n FROM ({SURVIVING_COMPLAINTS_SQL}) GROUP BY ALL
"""

SALES_MEMBERS_SQL = """
SELECT Umbrella, Year, CAST(pos AS INTEGER) AS pos, members[pos] AS member, Sold_Autos, World_Rank
FROM (SELECT *, string_split(regexp_replace(Automaker, ',$', ''), ',') AS members FROM parent_sales),
     LATERAL (SELECT unnest(range(1, len(members) + 1)) AS pos)
"""

_MEMBER_COUNTS_SQL = f"""
SELECT m.*, coalesce(c.n, 0) AS n
FROM ({SALES_MEMBERS_SQL}) m
LEFT JOIN ({COMPLAINT_COUNTS_SQL}) c ON c.make = m.member AND c.modelYear = CAST(m.Year AS VARCHAR)
"""

PARENT_COMPLAINT_TOTALS_SQL = f"""
SELECT Umbrella, Year, Sold_Autos, CAST(sum(n) AS BIGINT) AS complaints,
       CASE WHEN Sold_Autos <> 0 THEN sum(n) / Sold_Autos END AS ratio
FROM ({_MEMBER_COUNTS_SQL}) GROUP BY Umbrella, Year, Sold_Autos
"""

COMPLAINT_RATE_SQL = f"""
SELECT Umbrella AS parent,
       CASE WHEN member = 'MERCEDES BENZ' THEN 'MERCEDES-BENZ' ELSE member END AS make,
       Year AS modelYear, Sold_Autos AS parent_autos_sold, World_Rank AS world_rank,
       CAST(t AS BIGINT) AS parent_modelYear_complaints,
       t / Sold_Autos AS parent_modelYear_percentage
FROM (SELECT *, sum(n) OVER (PARTITION BY Umbrella, Year) AS t FROM ({_MEMBER_COUNTS_SQL}))
WHERE Sold_Autos <> 0 AND t > 0
"""

COMPLAINT_RATE_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({COMPLAINT_RATE_SQL})"

COMPLAINT_RATE_TREND_SQL = f"""
WITH t AS ({PARENT_COMPLAINT_TOTALS_SQL})
SELECT a.Umbrella, a.Year, a.ratio, b.ratio AS prev_ratio, a.ratio - b.ratio AS change
FROM t a LEFT JOIN t b ON a.Umbrella = b.Umbrella AND b.Year = a.Year - 1
"""

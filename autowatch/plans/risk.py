"""Jobs that set complaints against recalls, investigations, safety ratings and sales lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autowatch.operators import dedup, risk
from autowatch.plans.investigations import load_investigations
from autowatch.plans.oracle import LATEST_RATINGS_SQL, SURVIVING_COMPLAINTS_SQL
from autowatch.sources.tables import read_table


def _complaints(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_complaints(read_table(spark, root, "complaints"), needed=["components"])


def recall_early_warning(spark: SparkSession, root: str) -> DataFrame:
    """How many complaints came in before each recall, and how early."""
    return risk.recall_early_warning(_complaints(spark, root), read_table(spark, root, "recalls"))


def open_investigation_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Complaints on the vehicles and components of each open investigation."""
    return risk.open_investigation_complaints(_complaints(spark, root), load_investigations(spark, root))


def investigation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each investigation led to recalls, and how soon."""
    return risk.investigation_outcomes(load_investigations(spark, root), read_table(spark, root, "recalls"))


def complaints_by_star_rating(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per model for each overall safety rating."""
    return risk.complaints_by_star_rating(_complaints(spark, root), dedup.latest_ratings(read_table(spark, root, "ratings")))


def sales_list_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Makes that the complaint rate leaves out, as no sales list names them."""
    return risk.sales_list_gaps(read_table(spark, root, "complaints"), read_table(spark, root, "parent_sales"))


# ---- SQL stating the results -------------------------------------------------

def _date(column: str, pattern: str, form: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST(try_strptime({column}, '{form}') AS DATE) END"


_FILED = _date("dateComplaintFiled", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")
_RECEIVED = _date("ReportReceivedDate", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")

RECALL_EARLY_WARNING_SQL = f"""
WITH c AS (SELECT *, {_FILED} AS filed, list_transform(string_split(components, ','), lambda x: trim(x)) AS items
           FROM ({SURVIVING_COMPLAINTS_SQL})),
r AS (SELECT NHTSACampaignNumber, min({_RECEIVED}) AS received FROM recalls GROUP BY 1 HAVING received IS NOT NULL),
m AS (SELECT DISTINCT r.NHTSACampaignNumber, odiNumber, filed, crash
      FROM r JOIN recalls v USING (NHTSACampaignNumber)
      JOIN c ON c.modelYear = v.ModelYear AND c.make = v.Make AND c.model = v.Model AND list_contains(items, v.Component)
      WHERE filed < received)
SELECT NHTSACampaignNumber, received, count(odiNumber) AS complaints_before, count(*) FILTER (WHERE crash) AS crashes_before,
       min(filed) AS first_filed, date_diff('day', min(filed), received) AS lead_days
FROM r LEFT JOIN m USING (NHTSACampaignNumber) GROUP BY NHTSACampaignNumber, received
"""

COMPLAINTS_BY_STAR_RATING_SQL = f"""
WITH m AS (SELECT DISTINCT OverallRating, CAST(ModelYear AS VARCHAR) AS y, Make AS mk, Model AS md
           FROM ({LATEST_RATINGS_SQL}) WHERE OverallRating IS NOT NULL)
SELECT OverallRating, count(DISTINCT (y, mk, md)) AS models, count(odiNumber) AS complaints,
       count(*) FILTER (WHERE crash) AS crash_complaints, CAST(coalesce(sum(numberOfInjuries), 0) AS BIGINT) AS injuries,
       count(odiNumber) / count(DISTINCT (y, mk, md)) AS complaints_per_model
FROM m LEFT JOIN ({SURVIVING_COMPLAINTS_SQL}) c ON c.modelYear = y AND c.make = mk AND c.model = md GROUP BY 1
"""

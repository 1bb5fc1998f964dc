"""Safety analytics jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autowatch.operators import analytics as A
from autowatch.operators import dedup
from autowatch.plans.exports import car_models_export_rows
from autowatch.plans.oracle import (LATEST_RATINGS_SQL, SURVIVING_COMPLAINTS_SQL,
                                    recalls_survivors_sql)
from autowatch.session import new_run_dir
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table


def _survivors(spark, root):
    # No report here reads summaries or products, the widest columns.
    return dedup.dedup_complaints(read_table(spark, root, "complaints"), needed=["components"])


def vehicle_safety_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.vehicle_safety_profile(_survivors(spark, root),
                                    dedup.dedup_recalls(read_table(spark, root, "recalls")))


def repeat_vin_complaints(spark: SparkSession, root: str) -> DataFrame:
    return A.repeat_vin_complaints(_survivors(spark, root))


def models_without_complaints(spark: SparkSession, root: str) -> DataFrame:
    return A.models_without_complaints(
        car_models_export_rows(read_table(spark, root, "vehicle_catalog")),
        read_table(spark, root, "complaints"))


def complaint_review_sample(spark: SparkSession, root: str) -> DataFrame:
    return A.complaint_review_sample(_survivors(spark, root))


def top_models_by_complaints(spark: SparkSession, root: str) -> DataFrame:
    return A.top_models_by_complaints(_survivors(spark, root))


def complaints_by_component(spark: SparkSession, root: str) -> DataFrame:
    return A.complaints_by_component(_survivors(spark, root))


def injury_death_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.injury_death_totals(_survivors(spark, root))


def filing_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.filing_lag_stats(_survivors(spark, root))


def approx_filing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_filing_lag_quantiles(_survivors(spark, root))


def monthly_complaint_filings(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_complaint_filings(_survivors(spark, root))


def complaint_spike_months(spark: SparkSession, root: str) -> DataFrame:
    return A.complaint_spike_months(_survivors(spark, root))


def approx_distinct_vins(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_vins(read_table(spark, root, "complaints"))


def ratings_distribution(spark: SparkSession, root: str) -> DataFrame:
    return A.ratings_distribution(dedup.latest_ratings(read_table(spark, root, "ratings")))


def recall_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.recall_campaign_summary(read_table(spark, root, "recalls"))


def model_year_check(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Model years per table and kind; rows with an invalid one are set aside in the store's ``invalid_years``."""
    tables = {
        "complaints": (read_table(spark, root, "complaints"), "modelYear"),
        "recalls": (read_table(spark, root, "recalls"), "ModelYear"),
        "vehicle_catalog": (read_table(spark, root, "vehicle_catalog"), "modelYear"),
        "fetch_tracker": (read_table(spark, root, "fetch_tracker"), "modelYear"),
    }
    Store(spark, store or new_run_dir(spark, "quarantine")).replace("invalid_years", A.invalid_year_rows(tables))
    return A.model_year_check(tables)


def rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles whose overall star rating changed from one stored version to the next."""
    return A.rating_changes(read_table(spark, root, "ratings"))


def recalled_vehicle_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Complaints filed on the vehicles each recall campaign covers."""
    return A.recalled_vehicle_complaints(_survivors(spark, root), read_table(spark, root, "recalls"))


def recall_component_trends(spark: SparkSession, root: str) -> DataFrame:
    """Recall campaigns per component and report month."""
    return A.recall_component_trends(read_table(spark, root, "recalls"))


# ---- SQL stating the results -------------------------------------------------

_S = f"({SURVIVING_COMPLAINTS_SQL})"
_US_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            "THEN TRY_CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")
_FILED = _US_DATE.format(c="dateComplaintFiled")
_INCIDENT = _US_DATE.format(c="dateOfIncident")

VEHICLE_SAFETY_PROFILE_SQL = f"""
WITH c AS (SELECT modelYear, make, model, 1 AS c, CASE WHEN crash THEN 1 ELSE 0 END AS cr,
                  NULL::VARCHAR AS camp, NULL::VARCHAR AS park FROM {_S}
           UNION ALL
           SELECT ModelYear, Make, Model, 0, 0, NHTSACampaignNumber,
                  CASE WHEN parkIt OR parkOutSide THEN NHTSACampaignNumber END
           FROM ({recalls_survivors_sql(False)}))
SELECT modelYear, make, model, CAST(sum(c) AS BIGINT) AS complaints,
       CAST(sum(cr) AS BIGINT) AS crash_complaints, count(DISTINCT camp) AS campaigns,
       count(DISTINCT park) AS park_it_campaigns
FROM c WHERE modelYear IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL GROUP BY ALL
"""

REPEAT_VIN_COMPLAINTS_SQL = f"""
SELECT vin, count(*) AS n, min({_FILED}) AS first_filed, max({_FILED}) AS last_filed
FROM {_S} WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) >= 2
"""

MODELS_WITHOUT_COMPLAINTS_SQL = """
SELECT DISTINCT modelYear, make, model FROM vehicle_catalog v
WHERE source = 'complaints' AND regexp_full_match(modelYear, '[0-9]{1,9}')
  AND CAST(modelYear AS INTEGER) >= 2019 AND make IS NOT NULL AND model IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM complaints c WHERE c.modelYear = v.modelYear
                  AND c.make = v.make AND c.model = v.model)
"""

COMPLAINT_REVIEW_SAMPLE_SQL = f"""
SELECT make, odiNumber, CAST(pick AS INTEGER) AS pick FROM (
  SELECT make, odiNumber, row_number() OVER (PARTITION BY make
         ORDER BY md5(CAST(odiNumber AS VARCHAR)), odiNumber) AS pick FROM {_S})
WHERE pick <= 100
"""

TOP_MODELS_BY_COMPLAINTS_SQL = f"""
SELECT modelYear, CAST(rank AS INTEGER) AS rank, make, model, n FROM (
  SELECT *, row_number() OVER (PARTITION BY modelYear ORDER BY n DESC, make ASC NULLS LAST,
                               model ASC NULLS LAST) AS rank
  FROM (SELECT modelYear, make, model, count(*) AS n FROM {_S} GROUP BY ALL))
WHERE rank <= 10
"""

COMPLAINTS_BY_COMPONENT_SQL = f"""
SELECT component, modelYear, count(*) AS n FROM (
  SELECT DISTINCT odiNumber, modelYear,
         regexp_replace(unnest(string_split(components, ',')), '^\\s+|\\s+$', '', 'g') AS component
  FROM {_S} WHERE components IS NOT NULL)
WHERE component <> '' GROUP BY ALL
"""

INJURY_DEATH_TOTALS_SQL = f"""
SELECT make, modelYear, count(*) AS complaints, count(*) FILTER (WHERE crash) AS crashes,
       count(*) FILTER (WHERE fire) AS fires,
       CAST(coalesce(sum(numberOfInjuries), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(numberOfDeaths), 0) AS BIGINT) AS deaths
FROM {_S} GROUP BY ALL
"""

_LAGS = f"""(SELECT make, lag FROM (SELECT make, datediff('day', {_INCIDENT}, {_FILED}) AS lag FROM {_S})
            WHERE lag IS NOT NULL AND lag >= 0)"""

FILING_LAG_STATS_SQL = f"""
SELECT make, count(*) AS n, avg(lag) AS mean_days,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_days, CAST(max(lag) AS INTEGER) AS max_days
FROM {_LAGS} GROUP BY make
"""

MONTHLY_COMPLAINT_FILINGS_SQL = f"""
SELECT strftime({_FILED}, '%Y-%m') AS month, make, count(*) AS n FROM {_S}
WHERE {_FILED} IS NOT NULL GROUP BY ALL
"""

COMPLAINT_SPIKE_MONTHS_SQL = f"""
WITH m AS (SELECT make, model, year({_FILED}) * 12 + month({_FILED}) - 1 AS mi, count(*) AS n
           FROM {_S} WHERE {_FILED} IS NOT NULL GROUP BY ALL)
SELECT make, model, printf('%04d-%02d', mi // 12, mi % 12 + 1) AS month, n, baseline FROM (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY make, model ORDER BY mi
                     RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) / 6.0 AS baseline FROM m)
WHERE n >= 10 AND n > 3 * baseline
"""

RATINGS_DISTRIBUTION_SQL = f"""
SELECT ModelYear, OverallRating, vehicles, vehicles / sum(vehicles) OVER (PARTITION BY ModelYear) AS share
FROM (SELECT ModelYear, OverallRating, count(*) AS vehicles FROM ({LATEST_RATINGS_SQL}) GROUP BY ALL)
"""

RECALL_CAMPAIGN_SUMMARY_SQL = """
SELECT NHTSACampaignNumber,
       count(DISTINCT CASE WHEN ModelYear IS NOT NULL AND Make IS NOT NULL AND Model IS NOT NULL
                      THEN (ModelYear, Make, Model) END) AS vehicles,
       array_to_string(list_sort(list_distinct(list(Component) FILTER (WHERE Component IS NOT NULL))), '; ')
         AS components,
       count(DISTINCT Make) AS makes,
       coalesce(bool_or(NHTSAActionNumber IS NOT NULL), FALSE) AS linked,
       coalesce(bool_or(parkIt IS TRUE), FALSE) AS park_it
FROM recalls GROUP BY NHTSACampaignNumber
"""


def _class(col):
    return (f"CASE WHEN {col} IS NULL THEN 'null' WHEN {col} = '9999' THEN 'unknown' "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN 'valid' ELSE 'invalid' END")


MODEL_YEAR_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_class(c)} AS year_class, count(*) AS rows FROM {t} GROUP BY ALL"
    for t, c in (("complaints", "modelYear"), ("recalls", "ModelYear"),
                 ("vehicle_catalog", "modelYear"), ("fetch_tracker", "modelYear")))

_RATING_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "OverallRating", "OverallFrontCrashRating", "FrontCrashDriversideRating",
    "FrontCrashPassengersideRating", "OverallSideCrashRating", "SideCrashDriversideRating",
    "SideCrashPassengersideRating", "combinedSideBarrierAndPoleRating_Front",
    "combinedSideBarrierAndPoleRating_Rear", "sideBarrierRating_Overall", "RolloverRating",
    "RolloverRating2", "RolloverPossibility", "RolloverPossibility2", "dynamicTipResult",
    "SidePoleCrashRating", "NHTSAElectronicStabilityControl", "NHTSAForwardCollisionWarning",
    "NHTSALaneDepartureWarning", "ModelYear", "Make", "Model", "VehicleDescription"))

RATING_CHANGES_SQL = f"""
WITH v AS (SELECT * EXCLUDE (_rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY VehicleId, rating_updated_on
                                          ORDER BY {_RATING_TIES}) AS _rn FROM ratings)
           WHERE _rn = 1),
l AS (SELECT VehicleId, ModelYear, Make, Model, rating_updated_on,
             lag(OverallRating) OVER (PARTITION BY VehicleId ORDER BY rating_updated_on) AS previous_rating,
             OverallRating AS overall_rating,
             row_number() OVER (PARTITION BY VehicleId ORDER BY rating_updated_on) AS _pos
      FROM v)
SELECT * EXCLUDE (_pos) FROM l
WHERE _pos > 1 AND previous_rating IS DISTINCT FROM overall_rating
"""

RECALLED_VEHICLE_COMPLAINTS_SQL = f"""
WITH pv AS (SELECT modelYear, make, model, count(*) AS n, count(*) FILTER (WHERE crash) AS c
            FROM {_S} GROUP BY ALL),
cv AS (SELECT DISTINCT NHTSACampaignNumber, ModelYear, Make, Model FROM recalls
       WHERE NHTSACampaignNumber IS NOT NULL AND ModelYear IS NOT NULL AND Make IS NOT NULL
         AND Model IS NOT NULL)
SELECT NHTSACampaignNumber, count(*) AS vehicles, CAST(coalesce(sum(n), 0) AS BIGINT) AS complaints,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS crash_complaints
FROM cv LEFT JOIN pv ON pv.modelYear = cv.ModelYear AND pv.make = cv.Make AND pv.model = cv.Model
GROUP BY NHTSACampaignNumber
"""

RECALL_COMPONENT_TRENDS_SQL = """
SELECT Component AS component, strftime(d, '%Y-%m') AS month,
       count(DISTINCT NHTSACampaignNumber) AS campaigns
FROM (SELECT *, CASE WHEN regexp_full_match(ReportReceivedDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN TRY_CAST(try_strptime(ReportReceivedDate, '%d/%m/%Y') AS DATE) END AS d
      FROM recalls)
WHERE Component IS NOT NULL AND d IS NOT NULL
GROUP BY ALL
"""

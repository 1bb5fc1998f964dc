"""The five CSV exports and a lossless round trip of the largest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autowatch.functions.columns import year_int
from autowatch.operators import dedup
from autowatch.plans.oracle import SURVIVING_COMPLAINTS_SQL
from autowatch.schemas import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, RATING_SCHEMA, RECALL_COLUMNS
from autowatch.session import new_run_dir
from autowatch.sources.csv import export_csv, read_csv
from autowatch.sources.tables import read_table

EXPORT_FROM_YEAR = 2019


def complaints_export_rows(complaints: DataFrame) -> DataFrame:
    return dedup.dedup_complaints(complaints).select(*COMPLAINT_COLUMNS)


def car_models_export_rows(catalog: DataFrame, from_year: int = EXPORT_FROM_YEAR) -> DataFrame:
    """Complaint catalog vehicles from ``from_year`` (9999, unknown, passes)."""
    return (catalog.filter((F.col("source") == "complaints") & (year_int("modelYear") >= from_year))
                   .select("modelYear", "make", "model").distinct())


RATINGS_ORDER = ["ModelYear", "Make", "Model", "VehicleId"]
RECALLS_ORDER = ["NHTSACampaignNumber", "ReportReceivedDate", "Component", "ModelYear", "Make", "Model",
                 "NHTSAActionNumber"]


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    return rows.orderBy(*[F.col(k).asc_nulls_last() for k in order])


def _rating_rows(ratings: DataFrame) -> DataFrame:
    return dedup.ratings_export_rows(ratings).select(*RATING_SCHEMA.fieldNames())


def _recall_rows(recalls: DataFrame) -> DataFrame:
    return dedup.recalls_export_rows(recalls).select(*RECALL_COLUMNS)


def ratings_export(ratings: DataFrame) -> DataFrame:
    return _in_order(_rating_rows(ratings), RATINGS_ORDER)


def recalls_export(recalls: DataFrame) -> DataFrame:
    return _in_order(_recall_rows(recalls), RECALLS_ORDER)


def _write(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
           order: list[str] | None = None) -> DataFrame:
    """Write the export and return its rows, which are computed once and kept as Parquet."""
    folder = new_run_dir(spark, "exports")
    df.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    if order:
        rows = _in_order(rows, order)
    export_csv(rows, f"{out_dir or folder}/{name}")
    return rows


def export_complaints(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write(spark, complaints_export_rows(read_table(spark, root, "complaints")),
                  "complaints.csv", out_dir)


def export_car_models(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write(spark, car_models_export_rows(read_table(spark, root, "vehicle_catalog")),
                  "car_models.csv", out_dir)


def export_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write(spark, _rating_rows(read_table(spark, root, "ratings")), "ratings.csv", out_dir, RATINGS_ORDER)


def export_recalls(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write(spark, _recall_rows(read_table(spark, root, "recalls")), "recalls.csv", out_dir, RECALLS_ORDER)


def export_investigations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the investigations export: the whole parsed flat file."""
    from autowatch.plans.investigations import load_investigations
    return _write(spark, load_investigations(spark, root), "investigations.csv", out_dir)


EXPORT_COMPLAINT_SCHEMA = T.StructType([f for f in COMPLAINT_SCHEMA.fields if f.name != "fetched_at"])


def export_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the complaints export and read it back with its schema."""
    path = f"{new_run_dir(spark, 'exports')}/complaints.csv"
    export_csv(complaints_export_rows(read_table(spark, root, "complaints")), path)
    return read_csv(spark, path, EXPORT_COMPLAINT_SCHEMA)


# ---- SQL stating the results -------------------------------------------------

_CC = ", ".join(f'"{c}"' for c in COMPLAINT_COLUMNS)
EXPORT_COMPLAINTS_SQL = f"SELECT {_CC} FROM ({SURVIVING_COMPLAINTS_SQL})"
EXPORT_CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" if t == T.StringType() else c
    for c, t in [(f.name, f.dataType) for f in EXPORT_COMPLAINT_SCHEMA.fields]
) + f" FROM ({EXPORT_COMPLAINTS_SQL})"
EXPORT_CAR_MODELS_SQL = """
SELECT DISTINCT modelYear, make, model FROM vehicle_catalog
WHERE source = 'complaints' AND regexp_full_match(modelYear, '[0-9]{1,9}')
  AND CAST(modelYear AS INTEGER) >= 2019
"""
EXPORT_RATINGS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ModelYear, Make, Model, VehicleId
    ORDER BY rating_updated_on DESC NULLS LAST, """ + ", ".join(
    f"{c} ASC NULLS LAST" for c in RATING_SCHEMA.fieldNames()
    if c not in ("ModelYear", "Make", "Model", "VehicleId", "rating_updated_on")) + """) AS _rn
  FROM ratings) WHERE _rn = 1
ORDER BY ModelYear NULLS LAST, Make NULLS LAST, Model NULLS LAST, VehicleId NULLS LAST
"""
EXPORT_RECALLS_SQL = """
SELECT """ + ", ".join(RECALL_COLUMNS) + """ FROM (
  SELECT *, row_number() OVER (
    PARTITION BY NHTSACampaignNumber, ReportReceivedDate, Component, ModelYear, Make, Model
    ORDER BY NHTSAActionNumber ASC NULLS LAST, fetched_at DESC NULLS LAST, """ + ", ".join(
    f"{c} ASC NULLS LAST" for c in RECALL_COLUMNS
    if c not in ("NHTSACampaignNumber", "ReportReceivedDate", "Component", "ModelYear", "Make",
                 "Model", "NHTSAActionNumber")) + """) AS _rn
  FROM recalls) WHERE _rn = 1
ORDER BY NHTSACampaignNumber NULLS LAST, ReportReceivedDate NULLS LAST, Component NULLS LAST,
         ModelYear NULLS LAST, Make NULLS LAST, Model NULLS LAST, NHTSAActionNumber NULLS LAST
"""

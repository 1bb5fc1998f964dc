"""Deduplicated views of the append-only stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autowatch.operators import dedup
from autowatch.plans.oracle import (LATEST_RATINGS_SQL, SURVIVING_COMPLAINTS_SQL,
                                    recalls_survivors_sql)
from autowatch.schemas import CATALOG_KEY, RECALL_KEY
from autowatch.sources.tables import read_table


def dedup_complaints(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_complaints(read_table(spark, root, "complaints"))


def dedup_catalog(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_catalog(read_table(spark, root, "vehicle_catalog"))


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    return dedup.latest_ratings(read_table(spark, root, "ratings"))


def dedup_recalls(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_recalls(read_table(spark, root, "recalls"))


def dedup_recalls_linked(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_recalls(read_table(spark, root, "recalls"), prefer_linked=True)


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in
         ("complaints", "recalls", "ratings", "vehicle_catalog", "api_responses")}
    return dedup.duplicate_report({
        "complaints": (t["complaints"], ["odiNumber"]),
        "recalls": (t["recalls"], RECALL_KEY),
        "ratings": (t["ratings"], ["VehicleId"]),
        "vehicle_catalog": (t["vehicle_catalog"], CATALOG_KEY[:5]),
        "api_responses": (t["api_responses"], ["response_id"]),
    })


DEDUP_COMPLAINTS_SQL = SURVIVING_COMPLAINTS_SQL
LATEST_RATINGS_SQL = LATEST_RATINGS_SQL
DEDUP_RECALLS_SQL = recalls_survivors_sql(prefer_linked=False)
DEDUP_RECALLS_LINKED_SQL = recalls_survivors_sql(prefer_linked=True)
DEDUP_CATALOG_SQL = """
SELECT DISTINCT source, modelYear, make, model, VehicleId, VehicleDescription FROM vehicle_catalog
"""


def _report_sql(name: str, key: list[str]) -> str:
    k = ", ".join(f'"{c}"' for c in key)
    return f"""
SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {name})) AS distinct_keys
"""


DUPLICATE_REPORT_SQL = " UNION ALL ".join([
    _report_sql("complaints", ["odiNumber"]),
    _report_sql("recalls", RECALL_KEY),
    _report_sql("ratings", ["VehicleId"]),
    _report_sql("vehicle_catalog", CATALOG_KEY[:5]),
    _report_sql("api_responses", ["response_id"]),
])

"""Jobs over the landed API responses: flatten, classify, monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autowatch.functions.columns import utc_date, year_int
from autowatch.schemas import (COMPLAINT_FIELDS, RATING_DASHED_NAMES, RATING_FIELDS,
                               RECALL_FIELDS)
from autowatch.session import new_run_dir
from autowatch.sources.responses import FAILED_OUTCOMES, classify, parse_records, unique_responses
from autowatch.sources.tables import read_table

# Record schemas as the API sends them.  Nested 'products' is declared as
# text so it keeps its JSON; years are read as text (the API sends numbers
# or strings) and cast afterwards.
COMPLAINT_RECORD = T.StructType([T.StructField(n, t) for n, t in COMPLAINT_FIELDS])
RECALL_RECORD = T.StructType([T.StructField(n, t) for n, t in RECALL_FIELDS])
_DASHED = {v: k for k, v in RATING_DASHED_NAMES.items()}
RATING_RECORD = T.StructType([
    T.StructField(_DASHED.get(n, n), T.StringType() if n == "ModelYear" else t)
    for n, t in RATING_FIELDS])
CATALOG_RECORD = T.StructType([
    T.StructField("modelYear", T.StringType()), T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("VehicleDescription", T.StringType()),
    T.StructField("VehicleId", T.LongType())])


def complaint_records(responses: DataFrame) -> DataFrame:
    """Complaint rows of landed complaint responses, keyed by the request."""
    recs = parse_records(responses, "complaints", "results", COMPLAINT_RECORD,
                         keep=["make", "model", "modelYear", "fetched_at"])
    cols = [n for n, _ in COMPLAINT_FIELDS]
    return recs.select(
        "response_id", "pos",
        *[F.coalesce(F.col(c), F.lit("{}")).alias(c) if c == "products" else F.col(c) for c in cols],
        "make", "model", "modelYear", "fetched_at")


def recall_records(responses: DataFrame) -> DataFrame:
    """Recall rows projected to the 14 stored columns (drifted payloads ok)."""
    recs = parse_records(responses, "recalls", "results", RECALL_RECORD, keep=["fetched_at"])
    return recs.select("response_id", "pos", *[n for n, _ in RECALL_FIELDS], "fetched_at")


def rating_records(responses: DataFrame) -> DataFrame:
    """Whitelisted rating rows and the response's rated flag."""
    recs = parse_records(responses, "ratings", "Results", RATING_RECORD, keep=["fetched_at"])
    cols = []
    for n, _ in RATING_FIELDS:
        src = F.col(f"`{_DASHED.get(n, n)}`")
        cols.append((year_int(src) if n == "ModelYear" else src).alias(n))
    # The rows are already hash-partitioned by response_id (the copy
    # removal), so this window adds no shuffle.
    first = F.min(F.when(F.col("pos") == 1, F.col("OverallRating"))).over(
        Window.partitionBy("response_id"))
    out = recs.select("response_id", "pos", *cols, "fetched_at")
    return out.withColumn("rated", ~F.coalesce(first == F.lit("Not Rated"), F.lit(False)))


def catalog_records(responses: DataFrame) -> DataFrame:
    """Catalog rows from model-list and variant-list responses.

    Model lists carry their own year, make and model; a variant list holds
    VehicleDescription and VehicleId under the request's year, make, model.
    """
    parts = []
    for endpoint, source in (("complaint_models", "complaints"), ("recall_models", "recalls")):
        r = parse_records(responses, endpoint, "results", CATALOG_RECORD)
        parts.append(r.select(F.lit(source).alias("source"), "modelYear", "make", "model",
                              F.lit(None).cast("bigint").alias("VehicleId"),
                              F.lit(None).cast("string").alias("VehicleDescription")))
    variant = T.StructType([T.StructField("VehicleDescription", T.StringType()),
                            T.StructField("VehicleId", T.LongType())])
    v = parse_records(responses, "rating_variants", "Results", variant,
                      keep=["modelYear", "make", "model"])
    parts.append(v.select(F.lit("ratings").alias("source"), "modelYear", "make", "model",
                          "VehicleId", "VehicleDescription"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def parse_complaint_responses(spark: SparkSession, root: str) -> DataFrame:
    return complaint_records(read_table(spark, root, "api_responses"))


def parse_recall_responses(spark: SparkSession, root: str) -> DataFrame:
    return recall_records(read_table(spark, root, "api_responses"))


def parse_rating_responses(spark: SparkSession, root: str) -> DataFrame:
    return rating_records(read_table(spark, root, "api_responses"))


def outcomes(responses: DataFrame) -> DataFrame:
    """One classified row per distinct response."""
    return classify(unique_responses(responses)).select(
        "response_id", "endpoint", "status", "outcome", "records", "retried", "fetched_at")


def quarantine_failures(classified: DataFrame, path: str) -> None:
    """Write failed responses (no reply, 5xx, invalid JSON) aside for review."""
    classified.filter(F.col("outcome").isin(*FAILED_OUTCOMES)).write.mode("errorifexists").parquet(path)


def response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed response; failures also go to a quarantine table."""
    resp = read_table(spark, root, "api_responses")
    quarantine_failures(classify(unique_responses(resp)),
                        f"{new_run_dir(spark, 'quarantine')}/failed_responses.parquet")
    return outcomes(resp)


def health_daily(o: DataFrame) -> DataFrame:
    def n(p):
        return F.count(F.when(p, F.lit(1)))

    oc = F.col("outcome")
    return (o.groupBy("endpoint", utc_date("fetched_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("responses"),
                  n(oc.isin("ok", "no_field")).alias("ok"),
                  n(oc == "client_error").alias("client_errors"),
                  n(oc.isin(*FAILED_OUTCOMES)).alias("failed"),
                  n(F.col("retried")).alias("retried"),
                  F.sum("records").cast("bigint").alias("records")))


def response_health_daily(spark: SparkSession, root: str) -> DataFrame:
    return health_daily(outcomes(read_table(spark, root, "api_responses")))


# ---- SQL stating the results -------------------------------------------------

_UNIQUE = "(SELECT DISTINCT * FROM api_responses)"


def _flatten_sql(endpoint: str, field: str, select: str, keep: str) -> str:
    return f"""
SELECT response_id, CAST(i + 1 AS INTEGER) AS pos, {select}, {keep}
FROM (SELECT *, json_extract(body, '$.{field}') AS _l FROM {_UNIQUE}
      WHERE endpoint = '{endpoint}' AND status = 200 AND json_valid(body)
        AND json_type(json_extract(body, '$.{field}')) = 'ARRAY') r,
     LATERAL (SELECT unnest(range(0, CAST(json_array_length(r._l) AS BIGINT))) AS i)
"""


def _f(name, typ):
    e = f"json_extract(_l, '$[' || i || '].\"{name}\"')"
    s = f"json_extract_string(_l, '$[' || i || '].\"{name}\"')"
    if typ == "json":
        return f"coalesce(CASE WHEN json_type({e}) = 'NULL' THEN NULL ELSE CAST({e} AS VARCHAR) END, '{{}}')"
    return f"TRY_CAST({s} AS {typ})"


_SQLT = {T.LongType(): "BIGINT", T.StringType(): "VARCHAR", T.BooleanType(): "BOOLEAN",
         T.DoubleType(): "DOUBLE", T.IntegerType(): "INTEGER"}

PARSE_COMPLAINT_RESPONSES_SQL = _flatten_sql(
    "complaints", "results",
    ", ".join(f"{_f(n, 'json' if n == 'products' else _SQLT[t])} AS {n}" for n, t in COMPLAINT_FIELDS),
    "make, model, modelYear, fetched_at")

PARSE_RECALL_RESPONSES_SQL = _flatten_sql(
    "recalls", "results",
    ", ".join(f"{_f(n, _SQLT[t])} AS {n}" for n, t in RECALL_FIELDS), "fetched_at")

PARSE_RATING_RESPONSES_SQL = f"""
SELECT *, NOT coalesce(first_value(OverallRating) OVER (PARTITION BY response_id ORDER BY pos)
                       = 'Not Rated', FALSE) AS rated
FROM ({_flatten_sql(
    "ratings", "Results",
    ", ".join(f"{_f(_DASHED.get(n, n), _SQLT[t])} AS {n}" for n, t in RATING_FIELDS),
    "fetched_at")})
"""

RESPONSE_OUTCOMES_SQL = f"""
SELECT response_id, endpoint, status,
  CASE WHEN status IS NULL THEN 'no_response'
       WHEN status >= 500 THEN 'server_error'
       WHEN status >= 400 THEN 'client_error'
       WHEN NOT coalesce(json_valid(body), FALSE) THEN 'bad_json'
       WHEN json_type(json_extract(body, CASE WHEN endpoint IN ('ratings', 'rating_variants')
            THEN '$.Results' ELSE '$.results' END)) IS DISTINCT FROM 'ARRAY' THEN 'no_field'
       WHEN status = 200 THEN 'ok' ELSE 'other' END AS outcome,
  CAST(CASE WHEN status = 200 AND json_valid(body)
        AND json_type(json_extract(body, CASE WHEN endpoint IN ('ratings', 'rating_variants')
            THEN '$.Results' ELSE '$.results' END)) = 'ARRAY'
       THEN json_array_length(json_extract(body, CASE WHEN endpoint IN ('ratings', 'rating_variants')
            THEN '$.Results' ELSE '$.results' END)) ELSE 0 END AS INTEGER) AS records,
  attempts > 1 AS retried, fetched_at
FROM {_UNIQUE}
"""

RESPONSE_HEALTH_DAILY_SQL = f"""
SELECT endpoint, CAST(fetched_at AS DATE) AS day, count(*) AS responses,
  count(*) FILTER (WHERE outcome IN ('ok', 'no_field')) AS ok,
  count(*) FILTER (WHERE outcome = 'client_error') AS client_errors,
  count(*) FILTER (WHERE outcome IN ('no_response', 'server_error', 'bad_json')) AS failed,
  count(*) FILTER (WHERE retried) AS retried,
  CAST(sum(records) AS BIGINT) AS records
FROM ({RESPONSE_OUTCOMES_SQL}) GROUP BY ALL
"""

"""Tracker jobs: due keys per policy, registration, stamping, summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.functions.columns import percent_encode, utc_instant
from autowatch.operators import tracking
from autowatch.sources.responses import classify, envelope
from autowatch.sources.tables import read_table

# The run date the stored tables were taken at (UTC); jobs accept another.
DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 12, 0, 0)

COMPLAINT_TRACKER = "complaints_download_tracker"
RATING_TRACKER = "ratings_download_tracker"
COMPLAINT_TRACKER_COLUMNS = ["modelYear", "make", "model", "last_updated", "item_count"]
RATING_TRACKER_COLUMNS = ["VehicleId", "modelYear", "VehicleDescription", "last_updated",
                          "fetched", "rated"]


def never_fetched() -> dict:
    """Column defaults of a newly registered complaint tracker key."""
    return {"last_updated": F.lit(None).cast("timestamp"), "item_count": F.lit(0).cast("int")}

API_BASE = "https://api.vehicle-safety.example"


def _due(tracker: str):
    def job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
            seed: str | None = None) -> DataFrame:
        ft = read_table(spark, root, "fetch_tracker")
        policy = tracking.policies()[tracker]
        due = tracking.select_due(tracking.tracker_rows(ft, tracker), policy, as_of, seed)
        if tracker == "ratings_model_variants_download_tracker":
            due = tracking.exclude_rated(due, tracking.tracker_rows(ft, RATING_TRACKER))
        return due
    job.__name__ = f"due_{tracker}"
    job.__doc__ = f"Keys of {tracker} due for a refresh, with their lane."
    return job


due_complaint_models = _due("complaints_model_download_tracker")
due_complaints = _due("complaints_download_tracker")
due_rating_models = _due("ratings_model_download_tracker")
due_rating_variants = _due("ratings_model_variants_download_tracker")
due_ratings = _due("ratings_download_tracker")
due_recall_models = _due("recalls_model_download_tracker")
due_recalls = _due("recalls_download_tracker")


def complaint_catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("source") == "complaints").select("modelYear", "make", "model")


def init_tracker(spark: SparkSession, root: str) -> DataFrame:
    """A fresh complaint tracker built from the complaint catalog."""
    cat = read_table(spark, root, "vehicle_catalog")
    return tracking.init_tracker(complaint_catalog_keys(cat), ["modelYear", "make", "model"],
                                 never_fetched())


def complaint_tracker(fetch_tracker: DataFrame) -> DataFrame:
    return (tracking.tracker_rows(fetch_tracker, COMPLAINT_TRACKER)
            .select(*COMPLAINT_TRACKER_COLUMNS))


def register_keys(spark: SparkSession, root: str) -> DataFrame:
    ft = read_table(spark, root, "fetch_tracker")
    cat = read_table(spark, root, "vehicle_catalog")
    return tracking.register_keys(complaint_tracker(ft), complaint_catalog_keys(cat),
                                  ["modelYear", "make", "model"], never_fetched())


def counting_fetches(responses: DataFrame, endpoint: str, stamp_failures: bool = False,
                     stamp_at: dt.datetime | None = None) -> DataFrame:
    """Responses that stamp a tracker: a 200 with a JSON body, or a 400.

    A failed fetch (no reply, 5xx, invalid JSON) leaves its key due.
    ``stamp_failures=True`` stamps those too, with zero records, which
    reproduces the behaviour of the original single-machine refresh.
    With ``stamp_at``, all count as fetched then.
    """
    c = classify(responses.filter(F.col("endpoint") == endpoint))
    if stamp_at is not None:
        c = c.withColumn("fetched_at", utc_instant(stamp_at))
    if stamp_failures:
        return c
    return c.filter(F.col("outcome").isin("ok", "no_field") | (F.col("status") == 400))


def record_fetch(spark: SparkSession, root: str) -> DataFrame:
    ft = read_table(spark, root, "fetch_tracker")
    resp = read_table(spark, root, "api_responses")
    return tracking.record_fetch(complaint_tracker(ft), counting_fetches(resp, "complaints"),
                                 ["modelYear", "make", "model"])


def rating_fetches(responses: DataFrame) -> DataFrame:
    """Counting rating responses with the rated flag of their first record."""
    c = classify(responses.filter(F.col("endpoint") == "ratings"))
    c = c.filter(F.col("outcome").isin("ok", "no_field"))
    first = F.get(F.get(envelope("Results"), F.lit(0))["Results"], F.lit(0))
    overall = F.from_json(first, "OverallRating string")["OverallRating"]
    return c.select("VehicleId", "fetched_at", "response_id",
                    ((F.col("records") > 0) & ~overall.eqNullSafe("Not Rated")).alias("first_rated"))


def record_rating(spark: SparkSession, root: str) -> DataFrame:
    ft = read_table(spark, root, "fetch_tracker")
    resp = read_table(spark, root, "api_responses")
    t = tracking.tracker_rows(ft, RATING_TRACKER).select(*RATING_TRACKER_COLUMNS)
    return tracking.record_rating(t, rating_fetches(resp))


def tracker_state_summary(spark: SparkSession, root: str,
                          as_of: dt.datetime = DEFAULT_AS_OF, stale_days: int = 14) -> DataFrame:
    """Per tracker: rows, never fetched, stale, fresh and zero-count keys."""
    ft = read_table(spark, root, "fetch_tracker")
    lu = F.col("last_updated")
    never = lu.isNull() | (lu < utc_instant(dt.datetime(2000, 1, 1)))
    cutoff = dt.datetime.combine(as_of.date() - dt.timedelta(days=stale_days), dt.time())
    stale = ~never & (lu < utc_instant(cutoff))

    def n(p):
        return F.count(F.when(p, F.lit(1))).alias

    return ft.groupBy("tracker").agg(
        F.count(F.lit(1)).alias("rows"), n(never)("never"), n(stale)("stale"),
        n(~never & ~stale)("fresh"), n(F.col("item_count") == 0)("zero_count"))


def complaint_request_url(base: str = API_BASE):
    return F.concat(F.lit(f"{base}/complaints/complaintsByVehicle?make="), percent_encode("make"),
                    F.lit("&model="), percent_encode("model"),
                    F.lit("&modelYear="), percent_encode("modelYear"))


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """The complaint request URL of every tracked vehicle key."""
    keys = complaint_tracker(read_table(spark, root, "fetch_tracker")).select(
        "modelYear", "make", "model")
    keys = keys.dropna().distinct()
    return keys.withColumn("url", complaint_request_url())


# ---- SQL stating the results -------------------------------------------------

_AS_OF_SQL = "TIMESTAMP '2026-12-31 12:00:00'"


def _cutoff(d: int) -> str:
    day = (DEFAULT_AS_OF.date() - dt.timedelta(days=d)).isoformat()
    return f"(last_updated IS NULL OR last_updated < TIMESTAMP '{day} 00:00:00')"


def _elapsed(n: int) -> str:
    return (f"(last_updated IS NULL OR floor((epoch_us({_AS_OF_SQL}) - epoch_us(last_updated))"
            f" / 86400000000) > {n})")


def _due_sql(tracker: str, keys: list[str], lanes: list[tuple]) -> str:
    k = ", ".join(keys)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    base = f"""
WITH r AS (SELECT * FROM fetch_tracker WHERE tracker = '{tracker}' AND {notnull}),
l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {k}
        ORDER BY last_updated DESC NULLS LAST, model NULLS LAST, VehicleId NULLS LAST,
                 VehicleDescription NULLS LAST, item_count NULLS LAST, fetched NULLS LAST,
                 rated NULLS LAST) AS _rn FROM r) WHERE _rn = 1),
b AS (SELECT *, CAST(modelYear AS INTEGER) AS y FROM l WHERE regexp_full_match(modelYear, '[0-9]{{1,9}}'))
"""
    parts = []
    prev = "FALSE"
    for name, cond, limit, order in lanes:
        sel = f"SELECT {k}, '{name}' AS lane FROM b WHERE ({cond}) AND NOT ({prev})"
        if limit:
            if order == "hash":
                h = "md5(concat_ws(':', '2026-12-31', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in keys) + "))"
                sel += f" ORDER BY {h}, {k} LIMIT {limit}"
            else:
                sel += f" ORDER BY {order} LIMIT {limit}"
        parts.append(f"SELECT * FROM ({sel})")
        prev = f"{prev} OR ({cond})"
    return base + " UNION ALL ".join(parts)


DUE_COMPLAINT_MODELS_SQL = _due_sql("complaints_model_download_tracker", ["modelYear", "make"], [
    ("a", f"y >= 2026 AND {_cutoff(7)}", None, None),
    ("b", f"y >= 2019 AND y < 2026 AND {_cutoff(15)} AND item_count = 0", 500, "hash"),
])
DUE_COMPLAINTS_SQL = _due_sql("complaints_download_tracker", ["modelYear", "make", "model"], [
    ("a", f"y >= 2019 AND make = 'TESLA' AND {_elapsed(0)}", None, None),
    ("b", f"y >= 2019 AND make <> 'TESLA' AND {_elapsed(3)}", 400, "hash"),
])
DUE_RATING_MODELS_SQL = _due_sql("ratings_model_download_tracker", ["modelYear", "make", "VehicleId"], [
    ("a", f"y >= 2019 AND {_cutoff(15)}", None, None),
])
DUE_RATING_VARIANTS_SQL = f"""
SELECT * FROM ({_due_sql("ratings_model_variants_download_tracker",
                          ["modelYear", "make", "model", "VehicleId"],
                          [("a", f"y >= 2026 AND {_cutoff(7)}", None, None)])}) d
WHERE NOT EXISTS (SELECT 1 FROM fetch_tracker t WHERE t.tracker = 'ratings_download_tracker'
                  AND t.rated AND t.VehicleId = d.VehicleId)
"""
DUE_RATINGS_SQL = _due_sql("ratings_download_tracker", ["VehicleId"], [
    ("a", "fetched IS NOT TRUE AND rated IS NOT TRUE", None, None),
    ("b", f"fetched AND rated = FALSE AND y = 2026 AND {_cutoff(14)}", 50,
     "last_updated ASC NULLS FIRST, VehicleId"),
    ("c", "fetched AND rated = FALSE AND y > 2026", None, None),
])
DUE_RECALL_MODELS_SQL = _due_sql("recalls_model_download_tracker", ["modelYear", "make"], [
    ("a", f"y >= 2019 AND {_cutoff(15)}", None, None),
])
DUE_RECALLS_SQL = _due_sql("recalls_download_tracker", ["modelYear", "make", "model"], [
    ("a", f"y >= 2019 AND {_cutoff(14)}", 750, "hash"),
])

INIT_TRACKER_SQL = """
SELECT DISTINCT modelYear, make, model, CAST(NULL AS TIMESTAMP) AS last_updated, 0 AS item_count
FROM vehicle_catalog
WHERE source = 'complaints' AND modelYear IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
"""

REGISTER_KEYS_SQL = f"""
WITH t AS (SELECT modelYear, make, model, last_updated, item_count FROM fetch_tracker
           WHERE tracker = 'complaints_download_tracker')
SELECT * FROM t
UNION ALL
SELECT * FROM ({INIT_TRACKER_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.modelYear = c.modelYear AND t.make = c.make
                  AND t.model = c.model)
"""

RECORD_FETCH_SQL = """
WITH t AS (SELECT modelYear, make, model, last_updated, item_count FROM fetch_tracker
           WHERE tracker = 'complaints_download_tracker'),
r AS (SELECT modelYear, make, model, fetched_at, response_id,
             CASE WHEN status = 200 THEN coalesce(json_array_length(json_extract(body, '$.results')), 0)
                  ELSE 0 END AS records
      FROM api_responses
      WHERE endpoint = 'complaints'
        AND ((status = 200 AND json_valid(body)) OR status = 400)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY modelYear, make, model
                     ORDER BY fetched_at DESC, response_id DESC) AS rn FROM r) WHERE rn = 1)
SELECT t.modelYear, t.make, t.model,
       CASE WHEN l.fetched_at IS NOT NULL THEN l.fetched_at ELSE t.last_updated END,
       CASE WHEN l.fetched_at IS NOT NULL THEN CAST(l.records AS INTEGER) ELSE t.item_count END
FROM t LEFT JOIN l ON t.modelYear = l.modelYear AND t.make = l.make AND t.model = l.model
"""

RECORD_RATING_SQL = """
WITH t AS (SELECT VehicleId, modelYear, VehicleDescription, last_updated, fetched, rated
           FROM fetch_tracker WHERE tracker = 'ratings_download_tracker'),
r AS (SELECT VehicleId, fetched_at, response_id,
             json_extract(body, '$.Results[0]') IS NOT NULL
             AND (json_extract_string(body, '$.Results[0].OverallRating') IS DISTINCT FROM 'Not Rated')
             AS first_rated
      FROM api_responses WHERE endpoint = 'ratings' AND status = 200 AND json_valid(body)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY VehicleId
                     ORDER BY fetched_at DESC, response_id DESC) AS rn FROM r) WHERE rn = 1)
SELECT t.VehicleId, t.modelYear, t.VehicleDescription,
       CASE WHEN l.fetched_at IS NOT NULL THEN l.fetched_at ELSE t.last_updated END,
       CASE WHEN l.fetched_at IS NOT NULL THEN TRUE ELSE t.fetched END,
       CASE WHEN l.fetched_at IS NOT NULL THEN coalesce(t.rated, FALSE) OR l.first_rated
            ELSE t.rated END
FROM t LEFT JOIN l ON t.VehicleId = l.VehicleId
"""

TRACKER_STATE_SUMMARY_SQL = """
SELECT tracker, count(*) AS rows,
  count(*) FILTER (WHERE last_updated IS NULL OR last_updated < TIMESTAMP '2000-01-01') AS never,
  count(*) FILTER (WHERE last_updated >= TIMESTAMP '2000-01-01'
                     AND last_updated < TIMESTAMP '2026-12-17 00:00:00') AS stale,
  count(*) FILTER (WHERE last_updated >= TIMESTAMP '2026-12-17 00:00:00') AS fresh,
  count(*) FILTER (WHERE item_count = 0) AS zero_count
FROM fetch_tracker GROUP BY tracker
"""

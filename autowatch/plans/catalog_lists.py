"""The upper catalog levels: model years, the makes of a year, and the rating models of a make.

Each level's lists say what the next level is asked for.  A job merges the
landed lists into its stored table first and registers new keys in the refresh
trackers afterwards, so a stopped run never leaves keys without their table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autowatch.functions.columns import year_int
from autowatch.operators import tracking
from autowatch.plans.refresh import current_trackers, run_id_for
from autowatch.plans.trackers import DEFAULT_AS_OF, counting_fetches, never_fetched
from autowatch.schemas import CATALOG_KEY, TRACKER_KEYS, TRACKER_SCHEMA
from autowatch.session import new_run_dir
from autowatch.sources.responses import envelope, parse_records
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table

#: First model year whose makes and models are followed; 9999 (unknown) passes.
FROM_YEAR = {"complaints": 2016, "recalls": 2019, "ratings": 2019}
MAKE_TRACKERS = {"complaints": "complaints_model_download_tracker", "recalls": "recalls_model_download_tracker"}
RATING_MAKES, RATING_MODELS = "ratings_model_download_tracker", "ratings_model_variants_download_tracker"


def _followed(source: str, year: str = "modelYear") -> F.Column:
    return F.coalesce(F.col(year).rlike(r"^[0-9]{4}\z") & (year_int(year) >= FROM_YEAR[source]), F.lit(False))


def newest_years(responses: DataFrame, source: str) -> DataFrame:
    """``source, modelYear, fetch_makes`` of the feed's newest list that is not empty."""
    field, name = ("Results", "ModelYear") if source == "ratings" else ("results", "modelYear")
    years = F.get(envelope(field), F.lit(0)).getField(field)
    record = F.from_json("element", T.StructType([T.StructField(name, T.StringType())]))
    return (responses.filter((F.col("endpoint") == f"{source.rstrip('s')}_years") & (F.col("status") == 200))
                     .select("fetched_at", "response_id", years.alias("years")).filter(F.size("years") > 0)
                     .agg(F.max_by("years", F.struct("fetched_at", "response_id")).alias("years"))
                     .select(F.explode("years").alias("element")).select(record.getField(name).alias("modelYear"))
                     .dropna().distinct()
                     .select(F.lit(source).alias("source"), "modelYear", _followed(source).alias("fetch_makes")))


def refresh_model_years_run(store: Store, run_id: str, responses: DataFrame) -> DataFrame:
    """Replace each feed's year list by its newest one; a feed without a usable reply keeps the list it has."""
    lists = []
    for source in FROM_YEAR:
        table, newest = f"model_years/{source}", newest_years(responses, source)
        if not newest.isEmpty():
            store.commit(table, newest, run_id)
        lists.append(store.read(table, fallback=newest))
    return lists[0].unionByName(lists[1]).unionByName(lists[2])


def _add_keys(store: Store, fetch_tracker: DataFrame, name: str, keys: DataFrame) -> DataFrame:
    """The tracker with the keys that it lacks, which count as never fetched."""
    columns = TRACKER_KEYS[name]
    unset = {c.name: F.lit(None).cast(c.dataType) for c in TRACKER_SCHEMA if c.name not in columns}
    return tracking.register_keys(current_trackers(store, fetch_tracker, [name]), keys, columns,
                                  {**unset, **never_fetched(), "tracker": F.lit(name)})


def refresh_catalog_makes_run(store: Store, run_id: str, catalog: DataFrame, responses: DataFrame,
                              fetch_tracker: DataFrame) -> DataFrame:
    """Merge make lists into the make-level catalog, then register new (year, make) keys.

    ``registered`` marks the keys that this run adds to the source's tracker.
    """
    record = T.StructType([T.StructField(c, T.StringType()) for c in ("modelYear", "make")])
    stored, parts = store.read("catalog_makes", fallback=catalog), []
    for source, name in MAKE_TRACKERS.items():
        listed = parse_records(responses, f"{source.rstrip('s')}_makes", "results", record)
        makes = (stored.filter(F.col("source") == source).select("modelYear", "make")
                       .unionByName(listed.select("modelYear", "make")).dropna().filter(_followed(source)).distinct())
        known = (current_trackers(store, fetch_tracker, [name]).select("modelYear", "make").distinct()
                 .withColumn("known", F.lit(True)))
        parts.append(makes.join(known, ["modelYear", "make"], "left").select(
            F.lit(source).alias("source"), "modelYear", "make", F.col("known").isNull().alias("registered")))
    store.commit("catalog_makes", parts[0].unionByName(parts[1]), run_id)
    merged = store.read("catalog_makes")
    for source, name in MAKE_TRACKERS.items():
        new = merged.filter((F.col("source") == source) & F.col("registered"))
        store.commit(f"trackers/{name}", _add_keys(store, fetch_tracker, name, new), run_id, "makes")
    return merged


def refresh_rating_models_run(store: Store, run_id: str, catalog: DataFrame, responses: DataFrame,
                              fetch_tracker: DataFrame, stage: str = "rating_models") -> DataFrame:
    """Merge rating make and model lists, register their keys and stamp the makes whose models were fetched."""
    record = T.StructType([T.StructField("ModelYear", T.StringType()), T.StructField("Make", T.StringType()),
                           T.StructField("Model", T.StringType()), T.StructField("VehicleId", T.LongType())])

    def listed(endpoint: str) -> DataFrame:
        return (parse_records(responses, endpoint, "Results", record)
                .select(F.col("ModelYear").alias("modelYear"), F.col("Make").alias("make"),
                        F.col("Model").alias("model"), "VehicleId")
                .filter(year_int("modelYear") >= FROM_YEAR["ratings"]))

    models = listed("rating_models").dropna()
    stored = store.read("vehicle_catalog", fallback=catalog).select(*CATALOG_KEY)
    store.commit("vehicle_catalog", stored.unionByName(models.select(
        F.lit("ratings").alias("source"), "*", F.lit(None).cast("string").alias("VehicleDescription"))).distinct(),
        run_id, stage)
    makes = _add_keys(store, fetch_tracker, RATING_MAKES, listed("rating_makes"))
    stamped = tracking.record_fetch(makes, counting_fetches(responses, "rating_models"), ["modelYear", "make"])
    variants = _add_keys(store, fetch_tracker, RATING_MODELS, models)
    store.commit(f"trackers/{RATING_MAKES}", stamped, run_id, stage)
    store.commit(f"trackers/{RATING_MODELS}", variants, run_id, stage)
    return current_trackers(store, fetch_tracker, [RATING_MAKES, RATING_MODELS]).select(
        "tracker", "modelYear", "make", "model", "VehicleId", "last_updated", "item_count")


def _start(spark: SparkSession, store: str | None, as_of: dt.datetime) -> tuple[Store, str]:
    lasting = Store(spark, store or new_run_dir(spark, "store"))
    return lasting, lasting.start(run_id_for(as_of))


def refresh_model_years(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        store: str | None = None) -> DataFrame:
    """Each feed's current model years, and whether their makes are fetched next."""
    lasting, run = _start(spark, store, as_of)
    years = refresh_model_years_run(lasting, run, read_table(spark, root, "catalog_responses"))
    lasting.finish(run)
    return years


def refresh_catalog_makes(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """The make-level catalog of complaints and recalls, with the keys that are new to the trackers."""
    lasting, run = _start(spark, store, as_of)
    tables = (read_table(spark, root, n) for n in ("vehicle_catalog", "catalog_responses", "fetch_tracker"))
    makes = refresh_catalog_makes_run(lasting, run, *tables)
    lasting.finish(run)
    return makes


def refresh_rating_models(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """The two rating list trackers after the landed make and model lists."""
    lasting, run = _start(spark, store, as_of)
    tables = (read_table(spark, root, n) for n in ("vehicle_catalog", "catalog_responses", "fetch_tracker"))
    trackers = refresh_rating_models_run(lasting, run, *tables)
    lasting.finish(run)
    return trackers


# ---- SQL stating the results -------------------------------------------------

_REPLIES = "(SELECT DISTINCT * FROM catalog_responses WHERE status = 200 AND json_valid(body))"


def _elements(endpoint: str, field: str) -> str:
    return f"""(SELECT response_id, unnest(CAST(json_extract(body, '$.{field}') AS JSON[])) AS e FROM {_REPLIES}
                WHERE endpoint = '{endpoint}' AND json_type(json_extract(body, '$.{field}')) = 'ARRAY')"""


def _years_sql(source: str, endpoint: str, field: str, name: str, floor: int) -> str:
    return f"""
SELECT DISTINCT '{source}' AS source, json_extract_string(e, '$.{name}') AS modelYear,
       coalesce(TRY_CAST(json_extract_string(e, '$.{name}') AS INTEGER) >= {floor}, FALSE) AS fetch_makes
FROM {_elements(endpoint, field)}
WHERE response_id = (SELECT response_id FROM {_REPLIES} WHERE endpoint = '{endpoint}'
                       AND json_array_length(json_extract(body, '$.{field}')) > 0
                     ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
  AND json_extract_string(e, '$.{name}') IS NOT NULL"""


REFRESH_MODEL_YEARS_SQL = " UNION ALL ".join([
    _years_sql("complaints", "complaint_years", "results", "modelYear", 2016),
    _years_sql("recalls", "recall_years", "results", "modelYear", 2019),
    _years_sql("ratings", "rating_years", "Results", "ModelYear", 2019)])


def _makes_sql(source: str, endpoint: str, tracker: str, floor: int) -> str:
    return f"""
SELECT DISTINCT '{source}' AS source, modelYear, make,
       NOT EXISTS (SELECT 1 FROM fetch_tracker t WHERE t.tracker = '{tracker}'
                   AND t.modelYear = m.modelYear AND t.make = m.make) AS registered
FROM (SELECT modelYear, make FROM vehicle_catalog WHERE source = '{source}' UNION ALL
      SELECT json_extract_string(e, '$.modelYear'), json_extract_string(e, '$.make')
      FROM {_elements(endpoint, 'results')}) m
WHERE regexp_full_match(modelYear, '[0-9]{{4}}') AND TRY_CAST(modelYear AS INTEGER) >= {floor} AND make IS NOT NULL"""


REFRESH_CATALOG_MAKES_SQL = " UNION ALL ".join([
    _makes_sql("complaints", "complaint_makes", "complaints_model_download_tracker", 2016),
    _makes_sql("recalls", "recall_makes", "recalls_model_download_tracker", 2019)])

REFRESH_RATING_MODELS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT tracker, json_extract_string(e, '$.ModelYear') AS modelYear, json_extract_string(e, '$.Make') AS make,
         CASE WHEN tracker = '{RATING_MODELS}' THEN json_extract_string(e, '$.Model') END AS model,
         TRY_CAST(json_extract_string(e, '$.VehicleId') AS BIGINT) AS VehicleId
  FROM (SELECT '{RATING_MAKES}' AS tracker, e FROM {_elements("rating_makes", "Results")} UNION ALL
        SELECT '{RATING_MODELS}', e FROM {_elements("rating_models", "Results")})),
added AS (
  SELECT * FROM listed l
  WHERE TRY_CAST(modelYear AS INTEGER) >= 2019 AND make IS NOT NULL AND VehicleId IS NOT NULL
    AND (tracker = '{RATING_MAKES}' OR model IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM fetch_tracker t WHERE t.tracker = l.tracker AND t.modelYear = l.modelYear
                    AND t.make = l.make AND t.VehicleId = l.VehicleId
                    AND (l.tracker = '{RATING_MAKES}' OR t.model = l.model))),
rows AS (
  SELECT tracker, modelYear, make, model, VehicleId, last_updated, item_count FROM fetch_tracker
  WHERE tracker IN ('{RATING_MAKES}', '{RATING_MODELS}')
  UNION ALL SELECT *, NULL, 0 FROM added),
fetched AS (
  SELECT modelYear, make, fetched_at,
         CAST(CASE WHEN status = 200 THEN coalesce(json_array_length(json_extract(body, '$.Results')), 0) ELSE 0 END AS INTEGER) AS n
  FROM catalog_responses WHERE endpoint = 'rating_models' AND (status = 400 OR status = 200 AND json_valid(body))
  QUALIFY row_number() OVER (PARTITION BY modelYear, make ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT r.tracker, r.modelYear, r.make, r.model, r.VehicleId, coalesce(f.fetched_at, r.last_updated) AS last_updated,
       CASE WHEN f.fetched_at IS NULL THEN r.item_count ELSE f.n END AS item_count
FROM rows r LEFT JOIN fetched f ON r.tracker = '{RATING_MAKES}' AND r.modelYear = f.modelYear AND r.make = f.make
"""

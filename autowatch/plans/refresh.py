"""Refresh jobs: merge landed responses into the stores, stamp trackers.

Each job reads the current store snapshot (or the given tables on a first
run), merges the parsed records with a total-order survivor rule, writes the
merged store as a new snapshot, and only then writes the tracker stamps.  A
run stopped between the two writes is resumed by running it again with the
same run id: the committed facts are kept and the tracker is written; since
the merge is idempotent nothing is doubled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.functions.columns import utc_instant
from autowatch.operators import dedup, tracking
from autowatch.plans.responses import catalog_records, complaint_records, rating_records, recall_records
from autowatch.plans.trackers import DEFAULT_AS_OF, counting_fetches, rating_fetches
from autowatch.schemas import (CATALOG_KEY, COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, RATING_SCHEMA,
                               RECALL_COLUMNS, RECALL_KEY, RECALL_SCHEMA, TRACKER_SCHEMA)
from autowatch.session import new_run_dir
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table

VEHICLE_KEY = ["modelYear", "make", "model"]


class Interrupted(RuntimeError):
    """Raised when a run is told to stop after writing its facts."""


def run_id_for(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def _tracker(store: Store, root_tracker: DataFrame, name: str) -> DataFrame:
    return store.read(f"trackers/{name}", TRACKER_SCHEMA,
                      fallback=root_tracker.filter(F.col("tracker") == name))


def current_trackers(store: Store, fetch_tracker: DataFrame, names: Iterable[str]) -> DataFrame:
    """The named trackers' rows as the store has them now, from ``fetch_tracker`` where it has none."""
    return reduce(DataFrame.unionByName,
                  (_tracker(store, fetch_tracker, n).select(*TRACKER_SCHEMA.fieldNames()) for n in names))


def _merge(store: Store, table: str, stored: DataFrame, parsed: DataFrame, keys: list[str],
           survivor) -> DataFrame:
    """Stored rows plus parsed records, reduced to one survivor per key.

    A store snapshot written by an earlier run is already unique per key,
    so only the keys in this batch are re-decided; the first run starts
    from the raw append log and reduces it all.
    """
    if store.latest(table) is not None:
        return dedup.merge_into_unique(stored, parsed, keys, survivor)
    return survivor(stored.unionByName(parsed))


def merge_complaints(store: Store, run_id: str, complaints: DataFrame, records: DataFrame) -> None:
    """Commit the complaint store with ``records`` merged in; ``complaints`` are its rows if it is new."""
    cols = COMPLAINT_COLUMNS + ["fetched_at"]
    stored = store.read("complaints", COMPLAINT_SCHEMA, fallback=complaints).select(*cols)
    store.commit("complaints", _merge(store, "complaints", stored, records.select(*cols), ["odiNumber"],
                                      dedup.dedup_complaints), run_id)


def refresh_complaints_run(store: Store, run_id: str, complaints: DataFrame,
                           responses: DataFrame, fetch_tracker: DataFrame,
                           stop_after_facts: bool = False, stamp_failures: bool = False,
                           stamp_at: dt.datetime | None = None, numbered_only: bool = False) -> DataFrame:
    """Merge complaint responses into the complaint store; stamp the tracker.

    Failed fetches leave their keys due unless ``stamp_failures`` is set.
    Answered keys are stamped with their reply's time, or with ``stamp_at``
    where recorded replies answer a later run.  With ``numbered_only``, records
    without a complaint number are left out.
    """
    parsed = complaint_records(responses)
    if numbered_only:
        parsed = parsed.filter(F.col("odiNumber").isNotNull())
    merge_complaints(store, run_id, complaints, parsed)
    if stop_after_facts:
        raise Interrupted("stopped after writing complaints")
    name = "complaints_download_tracker"
    stamped = tracking.record_fetch(_tracker(store, fetch_tracker, name),
                                    counting_fetches(responses, "complaints", stamp_failures, stamp_at),
                                    VEHICLE_KEY)
    store.commit(f"trackers/{name}", stamped, run_id, "stamped")
    return store.read("complaints", COMPLAINT_SCHEMA)


def refresh_recalls_run(store: Store, run_id: str, recalls: DataFrame, responses: DataFrame,
                        fetch_tracker: DataFrame, stamp_failures: bool = False,
                        stamp_at: dt.datetime | None = None) -> DataFrame:
    """Merge recall responses into the recall store; stamp the tracker.

    Only the 14 recall columns (plus the fetch time) are stored; the raw
    responses stay as they were landed.
    """
    cols = RECALL_COLUMNS + ["fetched_at"]
    stored = store.read("recalls", RECALL_SCHEMA, fallback=recalls).select(*cols)
    parsed = recall_records(responses).select(*cols)
    merged = _merge(store, "recalls", stored, parsed, RECALL_KEY, dedup.dedup_recalls)
    store.commit("recalls", merged, run_id)
    name = "recalls_download_tracker"
    stamped = tracking.record_fetch(_tracker(store, fetch_tracker, name),
                                    counting_fetches(responses, "recalls", stamp_failures, stamp_at),
                                    VEHICLE_KEY)
    store.commit(f"trackers/{name}", stamped, run_id, "stamped")
    return store.read("recalls", RECALL_SCHEMA)


def refresh_ratings_run(store: Store, run_id: str, as_of: dt.datetime, ratings: DataFrame,
                        responses: DataFrame, fetch_tracker: DataFrame) -> DataFrame:
    """Merge rating responses (stamped with the run time) into the rating store."""
    stored = store.read("ratings", RATING_SCHEMA, fallback=ratings)
    cols = [c for c in RATING_SCHEMA.fieldNames() if c != "rating_updated_on"]
    parsed = rating_records(responses).select(
        *cols, utc_instant(as_of).alias("rating_updated_on"))
    merged = _merge(store, "ratings", stored.select(*RATING_SCHEMA.fieldNames()), parsed,
                    ["VehicleId"], dedup.latest_ratings)
    store.commit("ratings", merged, run_id)
    name = "ratings_download_tracker"
    stamped = tracking.record_rating(_tracker(store, fetch_tracker, name), rating_fetches(responses))
    store.commit(f"trackers/{name}", stamped, run_id, "stamped")
    return store.read("ratings", RATING_SCHEMA)


def refresh_catalog_run(store: Store, run_id: str, catalog: DataFrame, responses: DataFrame,
                        fetch_tracker: DataFrame) -> DataFrame:
    """Merge landed model and variant lists into the catalog; register new keys."""
    stored = store.read("vehicle_catalog", fallback=catalog.select(*CATALOG_KEY))
    merged = stored.select(*CATALOG_KEY).unionByName(catalog_records(responses)).distinct()
    store.commit("vehicle_catalog", merged, run_id)
    cat = store.read("vehicle_catalog")
    never = {"last_updated": F.lit(None).cast("timestamp"), "item_count": F.lit(0).cast("int")}
    for source, name, keys, defaults in (
            ("complaints", "complaints_download_tracker", VEHICLE_KEY, never),
            ("recalls", "recalls_download_tracker", VEHICLE_KEY, never),
            ("ratings", "ratings_download_tracker", ["VehicleId"],
             {"last_updated": F.lit(None).cast("timestamp"), "fetched": F.lit(False),
              "rated": F.lit(False)})):
        t = _tracker(store, fetch_tracker, name)
        src = cat.filter(F.col("source") == source)
        if keys == ["VehicleId"]:
            src = src.select("VehicleId", "modelYear", "VehicleDescription")
            defaults = {**defaults, "tracker": F.lit(name)}
            new = (tracking.init_tracker(src.select("VehicleId"), keys, defaults)
                   .join(t.select("VehicleId").distinct(), "VehicleId", "left_anti")
                   .join(dedup.keep_first(src, ["VehicleId"], []), "VehicleId", "left"))
            for c in TRACKER_SCHEMA.fieldNames():
                if c not in new.columns:
                    new = new.withColumn(c, F.lit(None).cast(TRACKER_SCHEMA[c].dataType))
            registered = t.unionByName(new.select(*TRACKER_SCHEMA.fieldNames()))
        else:
            full = {**defaults, "tracker": F.lit(name)}
            for c in TRACKER_SCHEMA.fieldNames():
                if c not in keys and c not in full:
                    full[c] = F.lit(None).cast(TRACKER_SCHEMA[c].dataType)
            registered = tracking.register_keys(t, src, keys, full)
        store.commit(f"trackers/{name}", registered, run_id, "registered")
    return cat


def _store(spark: SparkSession) -> Store:
    return Store(spark, new_run_dir(spark, "store"))


def refresh_complaints(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("complaints", "api_responses", "fetch_tracker")}
    return refresh_complaints_run(_store(spark), run_id_for(as_of), t["complaints"],
                                  t["api_responses"], t["fetch_tracker"])


def refresh_recalls(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("recalls", "api_responses", "fetch_tracker")}
    return refresh_recalls_run(_store(spark), run_id_for(as_of), t["recalls"],
                               t["api_responses"], t["fetch_tracker"])


def refresh_ratings(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("ratings", "api_responses", "fetch_tracker")}
    return refresh_ratings_run(_store(spark), run_id_for(as_of), as_of, t["ratings"],
                               t["api_responses"], t["fetch_tracker"])


def refresh_catalog(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("vehicle_catalog", "api_responses", "fetch_tracker")}
    return refresh_catalog_run(_store(spark), run_id_for(as_of), t["vehicle_catalog"],
                               t["api_responses"], t["fetch_tracker"])


def resume_interrupted_refresh(spark: SparkSession, root: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stop a complaint refresh after its facts, then finish it by rerunning.

    Returns the complaint store after the resumed run; it equals the store a
    single uninterrupted run writes, and the tracker is stamped once.
    """
    t = {n: read_table(spark, root, n) for n in ("complaints", "api_responses", "fetch_tracker")}
    store, run = _store(spark), run_id_for(as_of)
    try:
        refresh_complaints_run(store, run, t["complaints"], t["api_responses"],
                               t["fetch_tracker"], stop_after_facts=True)
    except Interrupted:
        pass
    return refresh_complaints_run(store, run, t["complaints"], t["api_responses"], t["fetch_tracker"])


# ---- SQL stating the results -------------------------------------------------

def _refresh_sql():
    from autowatch.plans.oracle import SURVIVING_COMPLAINTS_SQL, recalls_survivors_sql, LATEST_RATINGS_SQL
    from autowatch.plans.responses import (PARSE_COMPLAINT_RESPONSES_SQL, PARSE_RATING_RESPONSES_SQL,
                                           PARSE_RECALL_RESPONSES_SQL)
    cc = ", ".join(COMPLAINT_COLUMNS + ["fetched_at"])
    rc = ", ".join(RECALL_COLUMNS + ["fetched_at"])
    rt = ", ".join(c for c in RATING_SCHEMA.fieldNames() if c != "rating_updated_on")
    complaints = SURVIVING_COMPLAINTS_SQL.replace(
        "FROM complaints", f"FROM (SELECT {cc} FROM complaints UNION ALL "
                           f"SELECT {cc} FROM ({PARSE_COMPLAINT_RESPONSES_SQL}))")
    recalls = recalls_survivors_sql(False).replace(
        "FROM recalls", f"FROM (SELECT {rc} FROM recalls UNION ALL "
                        f"SELECT {rc} FROM ({PARSE_RECALL_RESPONSES_SQL}))")
    ratings = LATEST_RATINGS_SQL.replace(
        "FROM ratings", f"FROM (SELECT * FROM ratings UNION ALL SELECT {rt}, "
                        f"TIMESTAMPTZ '2026-12-31 12:00:00+00' FROM ({PARSE_RATING_RESPONSES_SQL}))")
    return complaints, recalls, ratings


REFRESH_COMPLAINTS_SQL, REFRESH_RECALLS_SQL, REFRESH_RATINGS_SQL = _refresh_sql()

REFRESH_CATALOG_SQL = """
SELECT DISTINCT * FROM (
  SELECT source, modelYear, make, model, VehicleId, VehicleDescription FROM vehicle_catalog
  UNION ALL
  SELECT CASE WHEN endpoint = 'complaint_models' THEN 'complaints' ELSE 'recalls' END,
         json_extract_string(e, '$.modelYear'), json_extract_string(e, '$.make'),
         json_extract_string(e, '$.model'), NULL, NULL
  FROM (SELECT endpoint, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS e
        FROM (SELECT DISTINCT * FROM api_responses)
        WHERE endpoint IN ('complaint_models', 'recall_models') AND status = 200 AND json_valid(body)
          AND json_type(json_extract(body, '$.results')) = 'ARRAY')
  UNION ALL
  SELECT 'ratings', modelYear, make, model, TRY_CAST(json_extract_string(e, '$.VehicleId') AS BIGINT),
         json_extract_string(e, '$.VehicleDescription')
  FROM (SELECT *, unnest(CAST(json_extract(body, '$.Results') AS JSON[])) AS e
        FROM (SELECT DISTINCT * FROM api_responses)
        WHERE endpoint = 'rating_variants' AND status = 200 AND json_valid(body)
          AND json_type(json_extract(body, '$.Results')) = 'ARRAY'))
"""

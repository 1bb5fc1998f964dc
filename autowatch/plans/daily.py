"""The daily refresh: fetch due keys, merge, measure, load and export.

Every stage reads the current snapshots of one store and commits new ones;
facts are committed before the trackers that describe them.  Live requests run
on the executors through ``sources.api.fetch_by_key``; the jobs here replay the
landed responses (a join of due keys with what was recorded) so a run can be
repeated, tested and audited without calling the API again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.functions.columns import percent_encode, utc_instant
from autowatch.operators import metrics, tracking
from autowatch.plans import catalog_lists, exports, refresh
from autowatch.plans.investigations import load_investigations_from
from autowatch.plans.trackers import DEFAULT_AS_OF, API_BASE, complaint_request_url, counting_fetches
from autowatch.schemas import (COMPLAINT_SCHEMA, RATING_SCHEMA, RECALL_SCHEMA, RESPONSE_SCHEMA,
                               TRACKER_SCHEMA)
from autowatch.session import new_run_dir
from autowatch.sources.api import attach_recorded
from autowatch.sources.csv import export_csv
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table


# Request URL of each endpoint, from the request's key columns.
def request_url(endpoint: str, base: str = API_BASE) -> F.Column:
    y, mk, md = percent_encode("modelYear"), percent_encode("make"), percent_encode("model")
    if endpoint == "complaints":
        return complaint_request_url(base)
    if endpoint == "recalls":
        return F.concat(F.lit(f"{base}/recalls/recallsByVehicle?make="), mk, F.lit("&model="), md,
                        F.lit("&modelYear="), y)
    if endpoint in ("complaint_models", "recall_models"):
        kind = "c" if endpoint == "complaint_models" else "r"
        return F.concat(F.lit(f"{base}/products/vehicle/models?modelYear="), y, F.lit("&make="), mk,
                        F.lit(f"&issueType={kind}"))
    if endpoint == "rating_variants":
        return F.concat(F.lit(f"{base}/SafetyRatings/modelyear/"), y, F.lit("/make/"), mk,
                        F.lit("/model/"), md)
    if endpoint == "ratings":
        return F.concat(F.lit(f"{base}/SafetyRatings/VehicleId/"), F.col("VehicleId").cast("string"))
    if endpoint in ("complaint_years", "recall_years"):
        kind = "c" if endpoint == "complaint_years" else "r"
        return F.lit(f"{base}/products/vehicle/modelYears?issueType={kind}")
    if endpoint in ("complaint_makes", "recall_makes"):
        kind = "c" if endpoint == "complaint_makes" else "r"
        return F.concat(F.lit(f"{base}/products/vehicle/makes?modelYear="), y,
                        F.lit(f"&issueType={kind}"))
    if endpoint == "rating_years":
        return F.lit(f"{base}/SafetyRatings")
    if endpoint == "rating_makes":
        return F.concat(F.lit(f"{base}/SafetyRatings/modelyear/"), y)
    if endpoint == "rating_models":
        return F.concat(F.lit(f"{base}/SafetyRatings/modelyear/"), y, F.lit("/make/"), mk)
    raise ValueError(endpoint)


ENDPOINT_TRACKER = {
    "complaints": "complaints_download_tracker",
    "recalls": "recalls_download_tracker",
    "ratings": "ratings_download_tracker",
    "complaint_models": "complaints_model_download_tracker",
    "recall_models": "recalls_model_download_tracker",
    "rating_models": "ratings_model_download_tracker",
    "rating_variants": "ratings_model_variants_download_tracker",
}
REQUEST_KEYS = ["modelYear", "make", "model", "VehicleId"]


def due_requests(fetch_tracker: DataFrame, endpoint: str, as_of: dt.datetime,
                 run_id: str) -> DataFrame:
    """One request row per due key of the endpoint's tracker."""
    name = ENDPOINT_TRACKER[endpoint]
    policy = tracking.policies()[name]
    rows = tracking.tracker_rows(fetch_tracker, name)
    due = tracking.select_due(rows, policy, as_of)
    if name == "ratings_model_variants_download_tracker":
        due = tracking.exclude_rated(due, tracking.tracker_rows(fetch_tracker, "ratings_download_tracker"))
    if endpoint == "rating_models":
        # The tracker has a row for each listed vehicle; the list is asked for once a make.
        due = due.select("modelYear", "make").distinct()
    return _requests(due, endpoint, run_id)


def _requests(keys: DataFrame, endpoint: str, run_id: str) -> DataFrame:
    """A request of ``endpoint`` for each row of ``keys``; key parts that it lacks are null."""
    for c in REQUEST_KEYS:
        if c not in keys.columns:
            keys = keys.withColumn(c, F.lit(None).cast(TRACKER_SCHEMA[c].dataType))
    rid = F.xxhash64(F.lit(run_id), F.lit(endpoint), *[F.col(c) for c in REQUEST_KEYS])
    return keys.select(rid.alias("response_id"), F.lit(endpoint).alias("endpoint"), *REQUEST_KEYS,
                       request_url(endpoint).alias("url"))


def replay_fetch(requests: DataFrame, landed: DataFrame, as_of: dt.datetime, retries: int = 3,
                 own_time: bool = False) -> DataFrame:
    """Answer each request by the latest landed reply of its key.

    A key without a recorded status is a request that failed ``retries`` times.
    Replies count as fetched at ``as_of`` or, with ``own_time``, when they were
    recorded, so that facts in them never replace newer ones.
    """
    answered = attach_recorded(requests, landed, ["endpoint"] + REQUEST_KEYS)
    failed, now = F.col("_rec_status").isNull(), utc_instant(as_of)
    return answered.select(
        "response_id", "endpoint", *REQUEST_KEYS, "url", F.col("_rec_status").alias("status"),
        F.when(failed, retries).otherwise(1).alias("attempts"), F.when(~failed, F.col("_rec_body")).alias("body"),
        F.when(failed, F.coalesce("_rec_error", F.lit("no reply recorded"))).alias("error"),
        (F.coalesce("_rec_fetched_at", now) if own_time else now).alias("fetched_at"))


def land(store: Store, run_id: str, endpoint: str, responses: DataFrame) -> DataFrame:
    """Write raw responses once, before anything parses them, and read them back."""
    store.commit(f"responses/{endpoint}", responses, run_id)
    return store.read(f"responses/{endpoint}", RESPONSE_SCHEMA)


def fetch_by_key(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fetch one response per due complaint key and land the raw responses."""
    store, run = Store(spark, new_run_dir(spark, "store")), refresh.run_id_for(as_of)
    ft, landed = read_table(spark, root, "fetch_tracker"), read_table(spark, root, "api_responses")
    return land(store, run, "complaints",
                replay_fetch(due_requests(ft, "complaints", as_of, run), landed, as_of))


def discover_lists_run(store: Store, run_id: str, as_of: dt.datetime, catalog: DataFrame,
                       landed: DataFrame, fetch_tracker: DataFrame) -> None:
    """Fetch the model years, the makes of the years followed, and due rating model lists; register their keys."""
    landed = landed.select("*", *[F.lit(None).cast(TRACKER_SCHEMA[c].dataType).alias(c)
                                  for c in REQUEST_KEYS if c not in landed.columns])

    def fetched(endpoint: str, keys: DataFrame) -> DataFrame:
        return land(store, run_id, endpoint, replay_fetch(_requests(keys, endpoint, run_id), landed, as_of))

    feeds = {"complaints": "complaint", "recalls": "recall", "ratings": "rating"}
    once = store.spark.range(1)
    replies = [fetched(f"{feed}_years", once) for feed in feeds.values()]
    years = catalog_lists.refresh_model_years_run(store, run_id, reduce(DataFrame.unionByName, replies))
    makes = {source: fetched(f"{feed}_makes", years.filter((F.col("source") == source) & F.col("fetch_makes")))
             for source, feed in feeds.items()}
    catalog_lists.refresh_catalog_makes_run(store, run_id, catalog, makes["complaints"].unionByName(makes["recalls"]),
                                            fetch_tracker)
    # The makes registered first are asked for their models in the same run.
    catalog_lists.refresh_rating_models_run(store, run_id, catalog, makes["ratings"], fetch_tracker)
    trackers = refresh.current_trackers(store, fetch_tracker, [catalog_lists.RATING_MAKES])
    models = land(store, run_id, "rating_models",
                  replay_fetch(due_requests(trackers, "rating_models", as_of, run_id), landed, as_of))
    catalog_lists.refresh_rating_models_run(store, run_id, catalog, models, fetch_tracker, stage="rating_variants")


def discover_catalog_run(store: Store, run_id: str, as_of: dt.datetime, catalog: DataFrame,
                         landed: DataFrame, fetch_tracker: DataFrame, lists: DataFrame) -> DataFrame:
    """Fetch all levels, from model years (landed in ``lists``) down to variants; merge them and register new keys."""
    discover_lists_run(store, run_id, as_of, catalog, lists, fetch_tracker)
    got = []
    trackers = refresh.current_trackers(store, fetch_tracker, ENDPOINT_TRACKER.values())
    for endpoint in ("complaint_models", "recall_models", "rating_variants"):
        reqs = due_requests(trackers, endpoint, as_of, run_id)
        got.append(land(store, run_id, endpoint, replay_fetch(reqs, landed, as_of)))
    fresh = got[0].unionByName(got[1]).unionByName(got[2])
    cat = refresh.refresh_catalog_run(store, run_id, catalog, fresh, fetch_tracker)
    for endpoint, keys in (("complaint_models", ["modelYear", "make"]),
                           ("recall_models", ["modelYear", "make"]),
                           ("rating_variants", ["modelYear", "make", "model", "VehicleId"])):
        name = ENDPOINT_TRACKER[endpoint]
        t = refresh._tracker(store, fetch_tracker, name)
        store.commit(f"trackers/{name}",
                     tracking.record_fetch(t, counting_fetches(fresh, endpoint), keys), run_id, "stamped")
    return cat


def discover_catalog(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Walk the API's lists from model years to makes, models and variants into the vehicle catalog."""
    store, run = Store(spark, new_run_dir(spark, "store")), refresh.run_id_for(as_of)
    t = {n: read_table(spark, root, n) for n in ("vehicle_catalog", "api_responses", "fetch_tracker", "catalog_responses")}
    return discover_catalog_run(store, run, as_of, t["vehicle_catalog"], t["api_responses"],
                                t["fetch_tracker"], t["catalog_responses"])


def _count(df: DataFrame, step: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "rows")


def daily_refresh_run(spark: SparkSession, root: str, store: Store, out_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All stages in order; returns the rows written by each stage."""
    run = store.start(refresh.run_id_for(as_of))
    t = {n: read_table(spark, root, n) for n in (
        "complaints", "recalls", "ratings", "api_responses", "vehicle_catalog", "fetch_tracker",
        "parent_sales", "investigation_lines", "dictionary_docs", "catalog_responses")}
    landed = t["api_responses"]
    cat = discover_catalog_run(store, run, as_of, t["vehicle_catalog"], landed, t["fetch_tracker"],
                               t["catalog_responses"])
    # Keys registered just now are due, and keys stamped by earlier runs are not.
    trackers = refresh.current_trackers(store, t["fetch_tracker"], ENDPOINT_TRACKER.values())
    fetched = {e: land(store, run, e, replay_fetch(due_requests(trackers, e, as_of, run), landed, as_of,
                                                   own_time=e != "ratings"))
               for e in ("complaints", "ratings", "recalls")}
    complaints = refresh.refresh_complaints_run(store, run, t["complaints"], fetched["complaints"],
                                                t["fetch_tracker"], stamp_at=as_of)
    store.commit("car_sales", metrics.complaint_rate(complaints, t["parent_sales"]), run)
    ratings = refresh.refresh_ratings_run(store, run, as_of, t["ratings"], fetched["ratings"],
                                          t["fetch_tracker"])
    recalls = refresh.refresh_recalls_run(store, run, t["recalls"], fetched["recalls"],
                                          t["fetch_tracker"], stamp_at=as_of)
    store.commit("investigations", load_investigations_from(t["investigation_lines"],
                                                            t["dictionary_docs"]), run)
    outputs = {
        "complaints.csv": exports.complaints_export_rows(complaints),
        "car_models.csv": exports.car_models_export_rows(cat),
        "ratings.csv": exports.ratings_export(ratings),
        "recalls.csv": exports.recalls_export(recalls),
        "investigations.csv": store.read("investigations"),
    }
    for name, df in outputs.items():
        export_csv(df, f"{out_dir}/{name}")
    store.finish(run)
    counts = [_count(store.read("complaints", COMPLAINT_SCHEMA), "complaints"),
              _count(store.read("car_sales"), "car_sales"),
              _count(store.read("ratings", RATING_SCHEMA), "ratings"),
              _count(store.read("recalls", RECALL_SCHEMA), "recalls"),
              _count(store.read("vehicle_catalog"), "vehicle_catalog"),
              _count(store.read("investigations"), "investigations")]
    counts += [_count(spark.read.option("header", "true").option("multiLine", "true")
                      .csv(f"{out_dir}/{n}"), n) for n in outputs]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def daily_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  store: str | None = None) -> DataFrame:
    """Run all stages on the store in folder ``store``, where the next run goes on.

    Without one, a new store starts from the tables in ``root``.  The exports go
    to a new folder of the session's work folder.
    """
    base = new_run_dir(spark, "daily")
    return daily_refresh_run(spark, root, Store(spark, store or f"{base}/store"), f"{base}/exports", as_of)

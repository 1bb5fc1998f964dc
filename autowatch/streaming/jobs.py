"""Streaming jobs over landed responses and complaint rows.

Each job reads a stored table folder as a file stream and runs with
``trigger(availableNow=True)``: it processes everything landed so far, then
stops, and a later run continues from its checkpoint.  All files that landed
since the last run make one batch.  Each batch rewrites a store or visits every
partition of the state, so the cost of a run does not depend on how many files
its rows came in.

Two sink patterns are used:

* ``foreachBatch`` into per-batch folders ``<sink>/batch=<id>`` or versions of
  a store.  A replayed batch rewrites only its own folder or keeps the version
  that it committed, so replays never double rows.  Facts are written before
  tracker stamps within a batch.
* streaming aggregations (running totals, first sightings) whose state lives
  in the RocksDB state store under the checkpoint, emitted in update mode.

Results do not depend on arrival order or batching: every merge is a
min/max under a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.functions.columns import desc, utc_date
from autowatch.operators import dedup, tracking
from autowatch.plans.refresh import merge_complaints
from autowatch.plans.responses import complaint_records
from autowatch.plans.trackers import COMPLAINT_TRACKER_COLUMNS, complaint_tracker, counting_fetches
from autowatch.schemas import COMPLAINT_SCHEMA, RESPONSE_SCHEMA, TABLE_SCHEMAS
from autowatch.session import new_run_dir
from autowatch.sources.responses import classify
from autowatch.sources.store import Store
from autowatch.sources.tables import filesystem, path_exists, read_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VEHICLE_KEY = ["modelYear", "make", "model"]


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of stored table ``name`` under ``root``, all new ones in one batch unless told otherwise.

    The table is either a folder of part files (each file a new arrival) or
    a single file, which a file stream picks out of its folder by name.
    """
    fs, p = filesystem(spark, f"{root.rstrip('/')}/{name}.parquet")
    r = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return r.option("pathGlobFilter", "*.parquet").parquet(str(p))
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink}/batch={batch_id:012d}"


def run_available(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop.

    State lives in RocksDB (on executor disk, snapshotted to the
    checkpoint), so large keyed state does not sit on the JVM heap.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read_log(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All batch folders of a sink; the ``batch`` partition column is the batch id."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


# ---- complaint store and tracker -------------------------------------------

STAMP_SCHEMA = "modelYear string, make string, model string, fetched_at timestamp, response_id bigint, records int"


def _write_stamps(batch: DataFrame, batch_id: int, work: str) -> None:
    latest = tracking.latest_counting(counting_fetches(batch, "complaints"), VEHICLE_KEY)
    latest.write.mode("overwrite").parquet(batch_folder(f"{work}/stamp_log", batch_id))


def merge_complaints_stream(responses: DataFrame, store: Store, complaints: DataFrame) -> None:
    """Commit a version of the complaint store per batch, then the batch's tracker stamps.

    Started again, the stream goes on after the last batch that it finished; a
    batch that was stopped in between keeps the version that it committed.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_complaints(store, f"batch{batch_id:012d}", complaints, complaint_records(batch))
        _write_stamps(batch, batch_id, store.base)

    run_available(responses.sparkSession, responses.writeStream.foreachBatch(each), f"{store.base}/checkpoint")


def stream_merge_complaints(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The complaint store after merging every complaint response streamed since the store's last run."""
    kept = Store(spark, store or new_run_dir(spark, "stream-complaints"))
    merge_complaints_stream(table_stream(spark, root, "api_responses"), kept, read_table(spark, root, "complaints"))
    return kept.read("complaints", COMPLAINT_SCHEMA)


def stream_tracker_updates(spark: SparkSession, root: str) -> DataFrame:
    """The complaint tracker after stamping every streamed complaint response.

    Late responses never overwrite newer stamps: the final stamp per key is
    the latest over all batches, ties to the greatest response_id.
    """
    work = new_run_dir(spark, "stream-tracker")
    responses = table_stream(spark, root, "api_responses")
    run_available(spark, responses.writeStream.foreachBatch(lambda batch, i: _write_stamps(batch, i, work)), f"{work}/checkpoint")
    stamps = _read_log(spark, f"{work}/stamp_log", STAMP_SCHEMA)
    tracker = complaint_tracker(read_table(spark, root, "fetch_tracker"))
    latest = dedup.keep_first(stamps.select(*VEHICLE_KEY, "fetched_at", "response_id", "records"),
                              VEHICLE_KEY, [desc("fetched_at"), desc("response_id")])
    return tracking.record_fetch(tracker, latest, VEHICLE_KEY).select(*COMPLAINT_TRACKER_COLUMNS)


# ---- response streams --------------------------------------------------------

def write_batches(sink: str):
    """A ``foreachBatch`` function writing each batch to its own folder."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sink, batch_id))
    return each


def stream_dedup_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses with re-landed copies dropped, however late they come.

    A streaming ``dropDuplicates`` without a watermark keeps every seen
    response_id in the state store, so no late copy can slip through and no
    late original is dropped; each batch only looks up its own ids.
    """
    work = new_run_dir(spark, "stream-responses")
    sink = f"{work}/responses"
    unique = table_stream(spark, root, "api_responses").dropDuplicates(["response_id"])
    run_available(spark, unique.writeStream.outputMode("append").foreachBatch(write_batches(sink)),
                  f"{work}/checkpoint")
    return _read_log(spark, sink, RESPONSE_SCHEMA).select(*RESPONSE_SCHEMA.fieldNames())


def stream_response_health(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of outcomes per endpoint (each response counted once)."""
    work = new_run_dir(spark, "stream-health")
    s = classify(table_stream(spark, root, "api_responses").dropDuplicates(["response_id"]))
    totals = s.groupBy("endpoint", "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("records").cast("bigint").alias("records"))
    sink = f"{work}/totals"
    run_available(spark, totals.writeStream.outputMode("update").foreachBatch(write_batches(sink)),
                  f"{work}/checkpoint")
    log = _read_log(spark, sink, "endpoint string, outcome string, responses bigint, records bigint, "
                                 "batch bigint")
    # Update mode re-emits a changed group; its newest emission is its total.
    return (dedup.keep_first(log, ["endpoint", "outcome"], [desc("batch")])
            .select("endpoint", "outcome", "responses", "records"))


# ---- complaint streams --------------------------------------------------------

FIRST_SCHEMA = "odiNumber bigint, first struct<fetched_at: timestamp, make: string, model: string, modelYear: string>"


def _first_sightings(spark: SparkSession, complaints: DataFrame, work: str) -> DataFrame:
    """Per odiNumber, the earliest (fetched_at, make, model, modelYear) seen."""
    first = complaints.groupBy("odiNumber").agg(
        F.min(F.struct("fetched_at", "make", "model", "modelYear")).alias("first"))
    sink = f"{work}/first"
    run_available(spark, first.writeStream.outputMode("update").foreachBatch(write_batches(sink)),
                  f"{work}/checkpoint")
    log = _read_log(spark, sink, FIRST_SCHEMA)
    # A minimum only ever decreases, so the minimum over all emissions is final.
    return log.groupBy("odiNumber").agg(F.min("first").alias("first"))


def stream_new_complaints_daily(spark: SparkSession, root: str) -> DataFrame:
    """Complaints first seen per UTC day and make, from the complaint stream."""
    work = new_run_dir(spark, "stream-new")
    first = _first_sightings(spark, table_stream(spark, root, "complaints"), work)
    return (first.groupBy(utc_date("first.fetched_at").alias("day"), F.col("first.make").alias("make"))
            .agg(F.count(F.lit(1)).alias("n")))


def is_severe() -> F.Column:
    return (F.coalesce(F.col("crash"), F.lit(False)) | F.coalesce(F.col("fire"), F.lit(False))
            | (F.coalesce(F.col("numberOfInjuries"), F.lit(0)) > 0)
            | (F.coalesce(F.col("numberOfDeaths"), F.lit(0)) > 0))


def stream_severe_complaint_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per complaint with a crash, fire, injury or death, at first sighting."""
    work = new_run_dir(spark, "stream-alerts")
    first = _first_sightings(spark, table_stream(spark, root, "complaints").filter(is_severe()), work)
    return first.select("odiNumber", F.col("first.fetched_at").alias("first_seen"),
                        F.col("first.make").alias("make"), F.col("first.model").alias("model"),
                        F.col("first.modelYear").alias("modelYear"))


# ---- SQL stating the final results ------------------------------------------

def _sql():
    from autowatch.plans.responses import RESPONSE_OUTCOMES_SQL
    return f"""
SELECT endpoint, outcome, count(*) AS responses, CAST(sum(records) AS BIGINT) AS records
FROM ({RESPONSE_OUTCOMES_SQL}) GROUP BY ALL
"""


DEDUP_RESPONSES_SQL = "SELECT DISTINCT * FROM api_responses"
NEW_COMPLAINTS_DAILY_SQL = """
SELECT CAST(f.fetched_at AS DATE) AS day, f.make, count(*) AS n
FROM (SELECT odiNumber, min(struct_pack(fetched_at := fetched_at, make := make)) AS f
      FROM complaints GROUP BY odiNumber)
GROUP BY ALL
"""
SEVERE_COMPLAINT_ALERTS_SQL = """
SELECT odiNumber, f.fetched_at AS first_seen, f.make, f.model, f.modelYear FROM (
  SELECT odiNumber, min(struct_pack(fetched_at := fetched_at, make := make, model := model,
                                    modelYear := modelYear)) AS f
  FROM complaints
  WHERE crash OR fire OR numberOfInjuries > 0 OR numberOfDeaths > 0 GROUP BY odiNumber)
"""
RESPONSE_HEALTH_TOTALS_SQL = _sql()

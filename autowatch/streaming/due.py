"""Letting vehicles out of the response stream when their next fetch falls due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.functions.columns import utc_instant, year_int
from autowatch.operators.tracking import COMPLAINT_PRIORITY_MAKE, LOOKBACK_YEARS
from autowatch.plans.trackers import DEFAULT_AS_OF, counting_fetches
from autowatch.session import new_run_dir
from autowatch.sources.store import Store
from autowatch.streaming.jobs import VEHICLE_KEY, batch_folder, run_available, table_stream

STATE = ("modelYear string, make string, model string, first_seen timestamp, last_seen timestamp, "
         "last_fetched timestamp, let_out timestamp")


def due_at(priority_make: str = COMPLAINT_PRIORITY_MAKE) -> Column:
    """A day after the last successful fetch for the priority make, four days for others; at once without any."""
    wait = F.when(F.col("make") == priority_make, F.expr("INTERVAL 24 HOURS")).otherwise(F.expr("INTERVAL 96 HOURS"))
    return F.coalesce(F.col("last_fetched") + wait, F.col("first_seen"))


def _merged(state: DataFrame, batch: DataFrame, least_year: int) -> DataFrame:
    """The state of all keys after a batch; copies and late replies can only confirm or add to it."""
    asked = batch.filter((F.col("endpoint") == "complaints") & (year_int("modelYear") >= least_year)).dropna(subset=VEHICLE_KEY)
    never = F.lit(None).cast("timestamp")
    seen = asked.select(*VEHICLE_KEY, F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
                        never.alias("last_fetched"), never.alias("let_out"))
    done = counting_fetches(asked, "complaints").select(
        *VEHICLE_KEY, F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
        F.col("fetched_at").alias("last_fetched"), never.alias("let_out"))
    return state.unionByName(seen).unionByName(done).groupBy(*VEHICLE_KEY).agg(
        F.min("first_seen").alias("first_seen"), *(F.max(c).alias(c) for c in ("last_seen", "last_fetched", "let_out")))


def watch_due_keys(responses: DataFrame, store: Store, least_year: int) -> None:
    """Follow the stream and write each key to ``<store>/due/batch=<id>`` once its time has come.

    The clock is the latest reply seen of any key, so a key comes out without a
    reply of its own.  Its state is one row, in a version of the store for each
    batch.  What a batch lets out is written before its state, and a batch whose
    state is there is not done again: after a stop nothing is lost or repeated.
    """
    spark = responses.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        run = f"batch{batch_id:012d}"
        if store.of_run("due_state", run):
            return
        state = _merged(store.read("due_state", fallback=spark.createDataFrame([], STATE)), batch, least_year)
        # The merged rows are used three times, so they are written first.
        store.commit("due_merged", state, run)
        state = spark.read.schema(STATE).parquet(*store.of_run("due_merged", run))
        clock = state.agg(F.unix_micros(F.max("last_seen"))).first()[0] or 0
        due = (due_at() <= F.timestamp_micros(F.lit(clock))) & ~(F.col("let_out") >= due_at()).eqNullSafe(True)
        state.filter(due).select(*VEHICLE_KEY, "last_fetched", due_at().alias("due_at")).write.mode("overwrite").parquet(
            batch_folder(f"{store.base}/due", batch_id))
        store.commit("due_state", state.withColumn("let_out", F.when(due, due_at()).otherwise(F.col("let_out"))), run)

    run_available(spark, responses.writeStream.foreachBatch(each), f"{store.base}/due_checkpoint")


def stream_due_keys(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The vehicles whose next complaint fetch is due at ``as_of``, by all responses streamed so far."""
    kept = Store(spark, store or new_run_dir(spark, "stream-due"))
    watch_due_keys(table_stream(spark, root, "api_responses"), kept, as_of.year - LOOKBACK_YEARS)
    return kept.read("due_state").select(*VEHICLE_KEY, "last_fetched", due_at().alias("due_at")).filter(
        F.col("due_at") <= utc_instant(as_of))


STREAM_DUE_KEYS_SQL = """
WITH r AS (SELECT modelYear, make, model, min(fetched_at) AS first_seen,
                  max(fetched_at) FILTER (WHERE (status = 200 AND json_valid(body)) OR status = 400) AS last_fetched
           FROM api_responses WHERE endpoint = 'complaints' AND regexp_full_match(modelYear, '[0-9]{1,9}')
             AND CAST(modelYear AS INTEGER) >= 2019 AND make IS NOT NULL AND model IS NOT NULL GROUP BY ALL),
d AS (SELECT modelYear, make, model, last_fetched, coalesce(last_fetched + CASE WHEN make = 'TESLA' THEN INTERVAL 24 HOURS
             ELSE INTERVAL 96 HOURS END, first_seen) AS due_at FROM r)
SELECT * FROM d WHERE due_at <= TIMESTAMPTZ '2026-12-31 12:00:00+00'
"""

"""Refreshing complaints with live requests, resumable and under one request rate."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.plans import daily, refresh
from autowatch.plans.trackers import COMPLAINT_TRACKER, DEFAULT_AS_OF
from autowatch.schemas import RESPONSE_SCHEMA
from autowatch.session import new_run_dir
from autowatch.sources.api import Transport, fetch_by_key, http_get
from autowatch.sources.responses import classify
from autowatch.sources.store import Store
from autowatch.sources.tables import read_table


def fetch_in_parts(store: Store, run_id: str, requests: DataFrame, transport: Transport = http_get,
                   requests_per_second: float = 1.0, partitions: int = 4, retry_pause: float = 5.0,
                   part_size: int = 500, carry: Sequence[str] = ()) -> DataFrame:
    """Make each request once and land the raw replies, ``part_size`` requests at a time.

    A run that was stopped and is started again goes on with the first part that
    it did not land.  The tasks of a part share ``requests_per_second``.
    """
    store.commit("requests/complaints", requests, run_id)
    asked = store.spark.read.schema(requests.schema).parquet(*store.of_run("requests/complaints", run_id))
    parts = max(1, math.ceil(asked.count() / part_size))
    for part in range(parts):
        mine = asked.filter(F.pmod(F.xxhash64("response_id"), F.lit(parts)) == part)
        store.commit("responses/complaints", fetch_by_key(
            mine, transport, requests_per_second=requests_per_second, partitions=partitions, retry_pause=retry_pause,
            carry=carry), run_id, f"part{part}")
    return store.spark.read.schema(RESPONSE_SCHEMA).parquet(*store.of_run("responses/complaints", run_id))


def live_refresh_run(store: Store, run_id: str, requests: DataFrame, complaints: DataFrame, fetch_tracker: DataFrame,
                     **fetching) -> DataFrame:
    """Fetch, land, merge and stamp; returns what became of each requested key.

    ``fetching`` goes to ``fetch_in_parts``.  Keys without a usable reply are not
    stamped, so they stay due.
    """
    landed = fetch_in_parts(store, run_id, requests, **fetching)
    refresh.refresh_complaints_run(store, run_id, complaints, landed, fetch_tracker)
    return classify(landed).select(
        "modelYear", "make", "model", "status", "attempts", "records",
        (F.col("outcome").isin("ok", "no_field") | F.col("status").eqNullSafe(400)).alias("done"))


def live_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, store: str | None = None,
                 requests_per_second: float = 1.0) -> DataFrame:
    """Request the complaints of every vehicle that is due from the API and merge the replies into the store."""
    kept = Store(spark, store or new_run_dir(spark, "live"))
    run = kept.start(refresh.run_id_for(as_of))
    tracker = read_table(spark, root, "fetch_tracker")
    requests = daily.due_requests(refresh.current_trackers(kept, tracker, [COMPLAINT_TRACKER]), "complaints", as_of, run)
    done = live_refresh_run(kept, run, requests, read_table(spark, root, "complaints"), tracker,
                            requests_per_second=requests_per_second)
    kept.finish(run)
    return done

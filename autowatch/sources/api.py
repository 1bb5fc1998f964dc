"""Fetching API responses per key, on the executors.

``fetch_by_key`` enriches a table of requests (one URL per row) with one GET
each.  It runs in ``mapInPandas`` so requests spread over tasks, and every
task paces itself: with p partitions and a total budget of r requests per
second each task waits p / r seconds between requests.  A request that
raises is tried again (3 attempts in all, 5 s apart); a reply with a non-200
status is final.  The output is the raw response table, which must be
written once before anything parses it: a retried task or a second action
would otherwise repeat the requests.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.schemas import RESPONSE_SCHEMA

# A transport takes one request (a dict of the request row) and a timeout in
# seconds and returns (status, body); it raises when no reply came.
Transport = Callable[[dict, float], tuple]

def http_get(request: dict, timeout: float) -> tuple:
    """GET the request's URL; returns (status, body).  Raises on a transport failure."""
    url = request["url"]
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def _fetch_partition(transport: Transport, retries: int, timeout: float, pause: float,
                     retry_pause: float, clock) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches):
        first = True
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                row = {k: (None if isinstance(v, float) and v != v else v) for k, v in row.items()}
                if not first and pause > 0:
                    time.sleep(pause)
                first = False
                status = body = error = None
                attempts = 0
                while attempts < retries:
                    attempts += 1
                    try:
                        status, body = transport(row, timeout)
                        error = None
                        break
                    except Exception as e:  # a failed request is data, not a crash
                        error = f"{type(e).__name__}: {e}"
                        if attempts < retries and retry_pause > 0:
                            time.sleep(retry_pause)
                d = dict(row, status=status, attempts=attempts, body=body, error=error,
                         fetched_at=clock())
                out.append(d)
            yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames()).astype(
                {"response_id": "Int64", "VehicleId": "Int64", "status": "Int64", "attempts": "Int64"})
    return run


def fetch_by_key(requests: DataFrame, transport: Transport = http_get, retries: int = 3,
                 timeout: float = 30.0, requests_per_second: float = 1.0,
                 partitions: int = 1, retry_pause: float = 5.0, carry: Sequence[str] = (),
                 clock=lambda: dt.datetime.now(dt.timezone.utc)) -> DataFrame:
    """One response row per request row.

    ``clock`` stamps each response; it returns a timezone-aware instant so
    the stamp does not depend on the session's time zone.

    ``requests`` holds the response table's key columns: response_id,
    endpoint, modelYear, make, model, VehicleId and url.  ``partitions``
    bounds the parallelism, and so the request rate, independently of the
    data's partitioning.  ``carry`` names further columns that the transport
    sees and the result leaves out.
    """
    from autowatch.session import ship_package
    ship_package(requests.sparkSession)
    pause = partitions / requests_per_second if requests_per_second else 0.0
    keyed = requests.select(*[F.col(c) if c in requests.columns else F.lit(None).cast(t).alias(c)
                              for c, t in (("response_id", "bigint"), ("endpoint", "string"),
                                           ("modelYear", "string"), ("make", "string"),
                                           ("model", "string"), ("VehicleId", "bigint"),
                                           ("url", "string"))], *carry)
    return keyed.repartition(partitions).mapInPandas(
        _fetch_partition(transport, retries, timeout, pause, retry_pause, clock), RESPONSE_SCHEMA)


def attach_recorded(requests: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    """Carry the latest landed reply for each request's key onto the request.

    The reply's columns are ``_rec_status``, ``_rec_body``, ``_rec_error`` and ``_rec_fetched_at``.
    """
    from autowatch.functions.columns import desc
    from autowatch.operators.dedup import keep_first
    latest = keep_first(landed.select(*keys, "response_id", "status", "body", "error", "fetched_at"),
                        keys, [desc("fetched_at"), desc("response_id")])
    rec = latest.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                        F.col("status").alias("_rec_status"), F.col("body").alias("_rec_body"),
                        F.col("error").alias("_rec_error"), F.col("fetched_at").alias("_rec_fetched_at"))
    # Unused key parts are null on both sides (a rating request has no
    # model), so keys match null-safely.
    cond = [requests[k].eqNullSafe(rec[f"_rk_{k}"]) for k in keys]
    j = requests.join(rec, cond, "left")
    return j.drop(*[f"_rk_{k}" for k in keys])

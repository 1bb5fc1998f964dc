"""What successive replies of one key tell: withdrawn records, and how often a list changes.

A reply to a complaint request is the key's complete list at that time, so what
the last reply lacks has gone, and two replies that list other numbers show a
change.  Failed replies say nothing.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autowatch.functions.columns import hash_rank, utc_date
from autowatch.schemas import UPPER_RESULTS_ENDPOINTS
from autowatch.sources.responses import classify, envelope, unique_responses

VEHICLE_KEY = ["modelYear", "make", "model"]
#: Days in which a list whose changes were never watched is as likely to change as not.
UNKNOWN_DAYS = 30.0


def complete_lists(responses: DataFrame) -> DataFrame:
    """The complaint numbers that each successful reply lists: key, ``fetched_at``, ``response_id``, ``numbers``."""
    texts = F.get(envelope("results"), F.lit(0))["results"]
    numbers = F.transform(texts, lambda t: F.from_json(t, "odiNumber bigint")["odiNumber"])
    usable = unique_responses(responses.filter((F.col("endpoint") == "complaints") & (F.col("status") == 200)))
    return (classify(usable).filter(F.col("outcome") == "ok").dropna(subset=VEHICLE_KEY)
            .select(*VEHICLE_KEY, "fetched_at", "response_id",
                    F.array_sort(F.array_distinct(F.array_compact(numbers))).alias("numbers")))


def beside(rows: DataFrame, keys: list[str], at: str, tie: str, value: Column, name: str, later: bool) -> DataFrame:
    """Add ``value`` of the key's next row (``later``) or of the one before, by ``at`` and then ``tie``; null at the end.

    Rows are ordered within each day first and the days of a key after that, so
    that a key with very many rows is spread over its days.
    """
    day, held = F.col("_day"), F.struct(value.alias("value"))
    rows = rows.withColumn("_day", utc_date(at))
    pick, step = (F.min_by, F.lead) if later else (F.max_by, F.lag)
    edges = rows.groupBy(*keys, "_day").agg(pick(held, F.struct(at, tie)).alias("_edge"))
    edges = edges.select(*keys, "_day", step("_edge").over(Window.partitionBy(*keys).orderBy(day)).alias("_beyond"))
    inner = step(held).over(Window.partitionBy(*keys, "_day").orderBy(at, tie))
    return (rows.join(edges, [*keys, "_day"]).withColumn(name, F.coalesce(inner, "_beyond")["value"])
            .drop("_day", "_beyond"))


def withdrawn(lists: DataFrame) -> DataFrame:
    """Complaints that a key's replies listed and its last reply does not.

    ``last_seen`` is the last reply with the complaint, ``missing_since`` the
    next one of the key.  ``moved`` tells that another key lists it now.
    """
    reply = F.struct("fetched_at", "response_id")
    last = lists.groupBy(*VEHICLE_KEY).agg(F.max(reply).alias("last"))
    seen = (lists.select(*VEHICLE_KEY, reply.alias("reply"), F.explode("numbers").alias("odiNumber"))
            .groupBy(*VEHICLE_KEY, "odiNumber").agg(F.max("reply").alias("seen")).join(last, VEHICLE_KEY))
    listed_now = seen.filter(F.col("seen") == F.col("last")).select("odiNumber", F.lit(True).alias("listed")).distinct()
    following = beside(lists.drop("numbers"), VEHICLE_KEY, "fetched_at", "response_id", F.col("fetched_at"),
                       "missing_since", later=True).select("response_id", "missing_since")
    gone = seen.filter(F.col("seen") < F.col("last")).withColumn("response_id", F.col("seen.response_id"))
    return gone.join(following, "response_id").join(listed_now, "odiNumber", "left").select(
        *VEHICLE_KEY, "odiNumber", F.col("seen.fetched_at").alias("last_seen"), "missing_since",
        F.coalesce("listed", F.lit(False)).alias("moved"))


def change_rates(keys: DataFrame, lists: DataFrame) -> DataFrame:
    """For each key its ``replies``, how many list other numbers than the one before, and changes per day.

    A list can change more than once between two replies, which the rate allows
    for: with n intervals of which x brought a change, it is
    ``-ln((n - x + 0.5) / (n + 1))`` per mean interval, above 0 even without any.
    """
    sets = lists.select(*VEHICLE_KEY, "fetched_at", "response_id", F.xxhash64("numbers").alias("held"))
    before = beside(sets, VEHICLE_KEY, "fetched_at", "response_id", F.col("held"), "before", later=False)
    seconds = F.max(F.unix_micros("fetched_at")) - F.min(F.unix_micros("fetched_at"))
    watched = before.groupBy(*VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.col("held") != F.col("before")).alias("changes"),
        (seconds / 86_400_000_000).alias("days"))
    intervals = F.greatest(F.col("replies") - 1, F.lit(0))
    # Replies closer together than an hour count as an hour apart.
    days = F.when(intervals > 0, F.greatest(F.col("days") / intervals, F.lit(1 / 24))).otherwise(UNKNOWN_DAYS)
    rate = -F.log((intervals - F.col("changes") + 0.5) / (intervals + 1)) / days
    return (keys.join(watched, VEHICLE_KEY, "left").fillna(0, ["replies", "changes"])
            .select(*VEHICLE_KEY, "replies", "changes", rate.alias("rate")))


def weighted_sample(rows: DataFrame, keys: list[str], weight: str, n: int, seed: str) -> DataFrame:
    """``n`` different rows, drawn one by one with chances in proportion to ``weight``; all if there are fewer.

    Each row waits for an exponential time whose rate is its weight, and the
    first ``n`` are taken: a top-k, repeatable for one ``seed`` in any order of rows.
    """
    # 52 bits of a hash of the key, as a number between 0 and 1.
    even = (F.conv(F.substring(hash_rank(seed, *keys), 1, 13), 16, 10).cast("double") + 0.5) / float(1 << 52)
    return rows.orderBy(-F.log(even) / F.col(weight), *keys).limit(n)


def field_counts(responses: DataFrame) -> DataFrame:
    """How many records of each endpoint and month carry each field with each JSON type.

    A null ``field`` counts all records.  JSON types, and the last value of a
    field that one record names twice, need a JSON parser of one's own, so
    bodies are read in Python; each batch sends only its counts.
    """
    upper = set(UPPER_RESULTS_ENDPOINTS)
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for endpoint, month, body in zip(*(batch.column(c).to_pylist() for c in ("endpoint", "month", "body"))):
                try:
                    reply = json.loads(body)
                except (ValueError, RecursionError):
                    continue
                found = reply.get("Results" if endpoint in upper else "results") if isinstance(reply, dict) else None
                for record in found if isinstance(found, list) else ():
                    if isinstance(record, dict):
                        counts[endpoint, month, None, None] += 1
                        counts.update((endpoint, month, k, kinds.get(type(v), "number")) for k, v in record.items())
            rows = [(*k, n) for k, n in counts.items()]
            types = [pa.string()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["endpoint", "month", "field", "type", "n"])

    usable = unique_responses(responses.filter((F.col("status") == 200) & F.col("body").isNotNull()))
    month = F.date_format(utc_date("fetched_at"), "yyyy-MM").alias("month")
    return usable.select("endpoint", month, "body").mapInArrow(
        count, "endpoint string, month string, field string, type string, n long")


def payload_fields(counts: DataFrame) -> DataFrame:
    """Per endpoint, month and field: records, share with the field, its JSON types and the month it first appeared."""
    fields = counts.groupBy("endpoint", "month", "field").agg(
        F.sum("n").alias("present"), F.array_join(F.array_sort(F.collect_set("type")), ",").alias("types"))
    # These windows run over counts: a row per field, not per record.
    total = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("endpoint", "month"))
    first = F.min("month").over(Window.partitionBy("endpoint", "field"))
    return (fields.withColumn("records", total).withColumn("first_month", first).filter(F.col("field").isNotNull())
            .select("endpoint", "month", "field", "records", "present", (F.col("present") / F.col("records")).alias("share"),
                    "types", "first_month"))

"""Landed API responses: classification and flattening of JSON envelopes.

A response row holds the request keys, the HTTP status, the number of
attempts and the raw body.  Bodies are parsed with ``from_json`` against a
declared element schema: a field the payload lacks is null, an unknown field
is dropped, names are case-sensitive, and a field that does not fit its type
is null without losing the rest of the record.  Nested values declared as
``STRING`` keep their JSON text.

Re-landed copies of one response are identical, response_id included, so
they are dropped by response_id before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autowatch.schemas import UPPER_RESULTS_ENDPOINTS

FAILED_OUTCOMES = ("no_response", "server_error", "bad_json")


def result_field(endpoint_col="endpoint"):
    """Name of the envelope's list field for each endpoint."""
    e = F.col(endpoint_col) if isinstance(endpoint_col, str) else endpoint_col
    return F.when(e.isin(*UPPER_RESULTS_ENDPOINTS), F.lit("Results")).otherwise(F.lit("results"))


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (copies are identical)."""
    return responses.dropDuplicates(["response_id"])


def envelope(field: str, body="body"):
    """The body's envelope with its ``field`` list as JSON texts; null if the body is not one JSON value.

    Parsed inside brackets, a body that is cut off or followed by other text
    gives no array of one element.
    """
    one = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")),
                      T.ArrayType(T.StructType([T.StructField(field, T.ArrayType(T.StringType()))])))
    return F.when(F.size(one) == 1, one)


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``records`` and ``retried`` to each response row.

    outcome is 'no_response' (no status), 'server_error' (5xx),
    'client_error' (4xx), or for 200: 'bad_json' (body is not JSON),
    'no_field' (the envelope lacks its list field) and 'ok'.  records is the
    list length for 'ok', else 0.
    """
    v = F.when(result_field() == "Results", F.transform(envelope("Results"), lambda e: e["Results"])
               ).otherwise(F.transform(envelope("results"), lambda e: e["results"]))
    lst = F.get(F.col("_v"), F.lit(0))
    status = F.col("status")
    outcome = (F.when(status.isNull(), "no_response")
                .when(status >= 500, "server_error")
                .when((status >= 400) & (status < 500), "client_error")
                .when(F.col("_v").isNull(), "bad_json")
                .when(F.col("_list").isNull(), "no_field")
                .when(status == 200, "ok")
                .otherwise("other"))
    return (responses.withColumn("_v", v)
                     .withColumn("_list", lst)
                     .withColumn("outcome", outcome)
                     .withColumn("records", F.when(F.col("outcome") == "ok", F.size("_list"))
                                 .otherwise(F.lit(0)).cast("int"))
                     .withColumn("retried", F.col("attempts") > 1)
                     .drop("_v", "_list"))


def parse_records(responses: DataFrame, endpoint: str, field: str,
                  element: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Flatten the list field of 200 responses of one endpoint.

    One row per list element, with ``response_id``, its 1-based ``pos``,
    the element's fields and the response columns named in ``keep``.
    Responses whose body is not JSON or lacks the list give no rows.
    """
    keep = keep or []
    record = F.from_json("_text", element).alias("_rec")
    return (unique_responses(responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == 200)))
            .select("response_id", *keep, F.get(envelope(field), F.lit(0)).getField(field).alias("_list"))
            .select("response_id", *keep, F.posexplode("_list").alias("_pos", "_text"))
            .select("response_id", (F.col("_pos") + 1).cast("int").alias("pos"), *keep, record)
            .select("response_id", "pos", *keep, "_rec.*"))

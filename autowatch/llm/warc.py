"""Web captures in WARC files: writing them, and assembling them again.

A capture is three records: the request, the response (or a revisit, if an
equal payload is stored elsewhere) and metadata.  Request and metadata name the
response that they belong to as concurrent; readers join the three through that
identifier into one nested row.

Files are written by Spark's own text writer, whose line separator is the end
of a WARC record, so they can go to any store that Spark reaches and appear
only when their task has succeeded.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autowatch.session import new_run_dir

_END = "\r\n\r\n"
#: Captures in a file, at most; a file is read by one task.
FILE_CAPTURES = 4096
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("type string, record_id string, concurrent_to string, refers_to string, refers_to_uri string, uri string, date string, "
           "digest string, head string, content binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a value in upper-case base 32: five hexadecimal digits make four characters."""
    hexa = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexa, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column | None]], block: Column) -> Column:
    """A whole record but for its end; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:"), record_id, F.lit(">\r\n"),
                    *(F.coalesce(line, F.lit("")) for line in lines),
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_captures(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html",
                   least_bytes: int = 0, file_captures: int = FILE_CAPTURES) -> None:
    """Write one capture per row to gzipped WARC files in ``folder``, which must not exist.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest key is stored as the response and the others revisit it, naming its
    target and date; rows without a key, and those that repeat that largest key,
    are all responses.  A key with several payloads is one capture for each.  A null page has an empty payload; a null
    url leaves out the target.  Line breaks in a url are percent-encoded.
    """
    uri = F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = (pages.select(F.col(key).alias("id"), uri.alias("uri"), F.coalesce(page, F.lit("")).alias("payload"))
                 .withColumn("digest", base32_sha1(F.col("payload"))))
    keys = rows.filter(F.col("id").isNotNull() & (F.octet_length("payload") >= least_bytes)).select("id", "digest", "uri")
    # Copies as a table have a known size: Spark broadcasts them only while they are few.
    table = new_run_dir(pages.sparkSession, "revisits") + "/copies"
    first = (keys.groupBy("digest").agg(F.max(F.struct("id", "uri")).alias("first"), F.count("*").alias("n")).filter("n > 1")
                 .select("digest", F.col("first.id").alias("original"), F.col("first.uri").alias("original_uri")))
    (keys.select("id", "digest").join(first, "digest").filter("id <> original").distinct().write.parquet(table))
    rows = rows.join(pages.sparkSession.read.parquet(table), ["id", "digest"], "left")

    captures = rows.select("*", F.expr("uuid()").alias("response"), F.expr("uuid()").alias("request"),
                           F.expr("uuid()").alias("metadata"),
                           F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                         "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    common = [("WARC-Target-URI", F.col("uri")), ("WARC-Date", F.col("date"))]
    beside = ("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), "response", F.lit(">")))
    sha = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = ("Content-Type", F.lit("application/http"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END))
    target = F.regexp_extract(F.coalesce("uri", F.lit("")), r"^[^/?#]*//([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract(F.coalesce("uri", F.lit("")), r"^[^/?#]*//([^/?#]*)([^#]*)", 1)
    fields = F.concat(F.coalesce(F.concat(F.lit("key: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")),
                      F.coalesce(F.concat(F.lit("revisits-key: "), F.col("original").cast("string"), F.lit("\r\n")), F.lit("")))
    records = F.array(
        _record("request", F.col("request"), [*common, beside, http],
                F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_END))),
        F.when(F.col("original").isNull(), _record("response", F.col("response"), [*common, sha, http], F.concat(head, "payload")))
         .otherwise(_record("revisit", F.col("response"), [*common, sha, ("WARC-Refers-To-Target-URI", F.col("original_uri")),
                                                             ("WARC-Refers-To-Date", F.col("date")),
                                                             ("WARC-Profile", F.lit(_REVISIT)), http], head)),
        _record("metadata", F.col("metadata"), [*common, beside, ("Content-Type", F.lit("application/warc-fields"))], fields))
    captures.select(F.explode(records)).write.option("maxRecordsPerFile", 3 * file_captures).text(
        folder, compression="gzip", lineSep=_END)


def _parse(file: BinaryIO) -> Iterator[tuple]:
    """The records of a WARC file; bodies are read by their stated length, whatever they hold."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should begin")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError("a WARC record ends early")
        head = b""
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(_END.encode())
        yield (headers.get("warc-type"), *((headers.get(f"warc-{h}") or "").strip("<>") or None for h in
               ("record-id", "concurrent-to", "refers-to", "refers-to-target-uri", "target-uri", "date")),
               (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None, head.decode("utf-8", "replace"), block)


def read_records(spark: SparkSession, folder: str, batch_bytes: int = 8_000_000) -> DataFrame:
    """Every record of the WARC files in ``folder``, gzipped or not.

    ``head`` has the HTTP headers and ``content`` what follows them; other
    records have it all in ``content``.
    """
    names = [part.split()[0] for part in _RECORD.split(", ")]
    kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = pa.BufferReader(content.as_buffer())
                zipped = data.read(2) == b"\x1f\x8b"
                data.seek(0)
                rows, size = [], 0
                for row in _parse(io.BufferedReader(gzip.GzipFile(fileobj=data)) if zipped else io.BufferedReader(data)):
                    rows.append(row)
                    size += len(row[-1])
                    if size > batch_bytes:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _RECORD)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and its metadata.

    A response without the others has nulls for them; a request or metadata
    record whose response is missing makes no row.
    """
    records = read_records(spark, folder)
    whole = F.struct("type", "record_id", "refers_to_uri", "uri", "date", "digest", "head", "content")
    part = F.struct("record_id", "date", "head", "content")
    return (records.filter(F.col("type").isin("request", "response", "revisit", "metadata"))
                   .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
                   .agg(F.any_value(F.when(F.col("type").isin("response", "revisit"), whole), True).alias("response"),
                        F.any_value(F.when(F.col("type") == "request", part), True).alias("request"),
                        F.any_value(F.when(F.col("type") == "metadata", part), True).alias("metadata"))
                   .filter("response is not null"))


def field(block: Column, name: str) -> Column:
    """The value of a ``name: value`` line, or null."""
    found = F.regexp_extract(block.cast("string"), f"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)

"""ZIP archives of flat files: packing lines into archives and unpacking them.

Unpacking reads each archive with the ``binaryFile`` source (one row, and so
one task, per archive; Spark caps a binary file at 2 GB) and streams every
member out in batches of lines, so no member is ever held as one Python
string.  Lines split at LF only; a CR
before it stays part of the line.

Packing streams rows that Spark has partitioned by archive and sorted by
line order into one ZIP per archive, written straight to the shared folder;
a task holds one batch of lines at a time, never a whole archive.
"""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PACKED_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("lines", T.LongType()),
])


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _unzip(batch_lines: int):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                archive = os.path.basename(_local(path))
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        out, n, rest = [], 0, b""
                        with zf.open(info) as f:
                            while True:
                                chunk = f.read(1 << 20)
                                if not chunk:
                                    break
                                pieces = (rest + chunk).split(b"\n")
                                rest = pieces.pop()
                                for p in pieces:
                                    n += 1
                                    out.append((archive, info.filename, n, p.decode("utf-8")))
                                if len(out) >= batch_lines:
                                    yield pd.DataFrame(out, columns=LINES_SCHEMA.fieldNames())
                                    out = []
                        n += 1
                        out.append((archive, info.filename, n, rest.decode("utf-8")))
                        yield pd.DataFrame(out, columns=LINES_SCHEMA.fieldNames())
    return run


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip",
                  batch_lines: int = 50_000) -> DataFrame:
    """One row per line of every member of every ZIP under ``path``."""
    from autowatch.session import ship_package
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", "content").mapInPandas(_unzip(batch_lines), LINES_SCHEMA)


def _zip_writer(out_dir: str):
    def run(batches):
        zf = member_f = None
        current = None
        count = 0
        done = []

        def close():
            nonlocal zf, member_f
            if member_f is not None:
                member_f.close()
                zf.close()
                done.append((current[0], current[1], os.path.join(out_dir, current[0]), count))
            zf = member_f = None

        for pdf in batches:
            for archive, member, line in zip(pdf["archive"], pdf["member"], pdf["line"]):
                if (archive, member) != current:
                    if current is None or archive != current[0]:
                        close()
                        zf = zipfile.ZipFile(os.path.join(out_dir, archive), "w",
                                             compression=zipfile.ZIP_DEFLATED)
                    elif member_f is not None:
                        member_f.close()
                        done.append((current[0], current[1], os.path.join(out_dir, archive), count))
                    member_f = zf.open(member, "w", force_zip64=True)
                    current, count = (archive, member), 0
                else:
                    member_f.write(b"\n")
                member_f.write(line.encode("utf-8"))
                count += 1
        close()
        yield pd.DataFrame(done, columns=PACKED_SCHEMA.fieldNames())
    return run


def write_archives(lines: DataFrame, out_dir: str, partitions: int = 8) -> DataFrame:
    """Pack ``archive, member, line_id, line`` rows into ``out_dir/<archive>``.

    Each member's text is its lines in line_id order joined by LF.  Returns
    one row per member written, with its line count.  ``out_dir`` must be a
    folder every executor can write to.
    """
    from autowatch.session import ship_package
    ship_package(lines.sparkSession)
    os.makedirs(_local(out_dir), exist_ok=True)
    ordered = (lines.repartition(partitions, "archive")
                    .sortWithinPartitions("archive", "member", "line_id"))
    return ordered.mapInPandas(_zip_writer(_local(out_dir)), PACKED_SCHEMA)

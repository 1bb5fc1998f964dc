"""Reading and writing the stored tables.

Stores are Parquet folders.  Reads always use the declared schema (no
inference, and only the selected columns are read).  Writes never replace the
folder being read: every change is a new snapshot folder, and a snapshot is
only ever read once Spark has committed it (``_SUCCESS`` present), so a
stopped run leaves the previous snapshot intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autowatch.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one snapshot folder; fails rather than replace an existing one."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Append rows to a Parquet table, creating it on first use.

    An empty payload writes nothing (so it never creates an empty table with
    a guessed schema).  Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("append").parquet(path)
    return True


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table with a full snapshot, refusing to overwrite its own input.

    Spark reads lazily, so overwriting a folder the plan still reads would
    delete the input before it is read; such a plan must be written to a new
    folder instead.
    """
    import re

    def norm(p: str) -> str:
        return re.sub(r"^file:/*", "/", p).rstrip("/")

    target = norm(path)
    for f in df.inputFiles():
        local = norm(f)
        if local.startswith(target + "/") or local == target:
            raise ValueError(f"{path} is read by the plan being written; write a new snapshot")
    df.write.mode("overwrite").parquet(path)

"""Spark session settings and the shared work folder.

The settings here are the ones every job relies on: UTC session time (the
stores hold UTC instants), adaptive execution (coalesces the many small
shuffle partitions of narrow daily increments and splits skewed join
partitions, since one make can hold a third of all complaints) and Arrow for
the few pandas steps.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Side effects (API requests) must not be duplicated by speculative tasks.
    "spark.speculation": "false",
    # Target shuffle partitions of ~128 MB after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def cluster_conf(executors: int, cores_per_executor: int) -> dict:
    """Settings sized for a cluster run over large stores.

    Shuffles start with three partitions per core and adaptive execution
    coalesces them towards the advisory size, so small daily increments and
    full-store merges both get sensible task sizes; streaming state lives in
    RocksDB (on local disk, checkpointed to the shared folder) instead of
    the executor heap.
    """
    cores = max(1, executors * cores_per_executor)
    return {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def get_spark(app: str = "autowatch", master: str | None = None,
              shuffle_partitions: int | None = None,
              extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in BASE_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, checkpoints and quarantine tables.

    On a cluster this is ``spark.checkpoint.dir`` as the cluster sets it (a
    shared file system every executor can reach).  Only when the session has
    none (a laptop, a unit test) is a fresh local folder created and set.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = tempfile.mkdtemp(prefix="autowatch-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    if d.startswith("file:"):
        d = d[len("file:"):]
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one job run."""
    root = work_dir(spark)
    if "://" in root:
        import uuid
        return f"{root}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per context).

    Steps that run Python on executors (``mapInPandas``) pickle functions by
    reference to their module, so the workers must be able to import it.
    Where the package is installed on the workers this is harmless; elsewhere
    a zip of it is written to the work folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = new_run_dir(spark, "pyfiles")
    if "://" in out:
        out = tempfile.mkdtemp(prefix="autowatch-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "autowatch"), "zip",
                                  root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

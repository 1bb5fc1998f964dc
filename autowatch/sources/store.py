"""A versioned table store on a shared file system.

Parquet has no in-place update, so every change to a store table is a new
snapshot folder ``<base>/<table>/v=<number>.<run>.<stage>``.  Snapshots are
numbered in the order in which they are committed, whatever time their run
stands for, so a backfill becomes current as well.  A snapshot counts only once
Spark committed it (``_SUCCESS`` written), so a run stopped half-way leaves
the previous snapshot as the current one.

One run may change a table in several stages, such as registering keys in a
tracker and then stamping them.  A run that was stopped keeps its name when it
is started again: it finds the stages that it committed and goes on after them,
so nothing is lost or doubled.  Once finished, its name is not used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autowatch.sources.tables import is_committed, list_dirs


class Store:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def start(self, as_of: str) -> str:
        """A name for a run at ``as_of``: that of a stopped run, if there is one, else a new one."""
        done = [r for r in self._folders("runs") if r.startswith(f"{as_of}-")]
        return f"{as_of}-{len(done)}"

    def finish(self, run_id: str) -> None:
        """Mark a run as complete: the next run at the same time is a new one."""
        self.spark.range(1).write.mode("ignore").parquet(f"{self.base}/runs/{run_id}")

    def _folders(self, table: str) -> list[str]:
        return [d for d in list_dirs(self.spark, f"{self.base}/{table}")
                if is_committed(self.spark, f"{self.base}/{table}/{d}")]

    def versions(self, table: str) -> list[str]:
        """Committed snapshots, oldest first."""
        found = [d for d in self._folders(table) if d.startswith("v=")]
        return sorted(found, key=lambda d: int(d[2:].partition(".")[0]))

    def latest(self, table: str) -> str | None:
        v = self.versions(table)
        return f"{self.base}/{table}/{v[-1]}" if v else None

    def of_run(self, table: str, run_id: str) -> list[str]:
        """Paths of all snapshots that one run committed, oldest first."""
        return [f"{self.base}/{table}/{d}" for d in self.versions(table) if d.partition(".")[2].startswith(f"{run_id}.")]

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's current snapshot and read it back; earlier ones stay."""
        run = self.start(table)
        path = self.commit(table, df, run)
        self.finish(run)
        return self.spark.read.schema(df.schema).parquet(path)

    def around(self, table: str, run_id: str) -> tuple[str | None, str]:
        """Paths of the version before a run's first one (null if there is none), and of its last one."""
        found = self.versions(table)
        own = [i for i, d in enumerate(found) if d.partition(".")[2].startswith(f"{run_id}.")]
        before = f"{self.base}/{table}/{found[own[0] - 1]}" if own[0] else None
        return before, f"{self.base}/{table}/{found[own[-1]]}"

    def read(self, table: str, schema=None, fallback: DataFrame | None = None) -> DataFrame:
        """The current snapshot, or ``fallback`` when the table has none yet."""
        p = self.latest(table)
        if p is None:
            if fallback is None:
                raise FileNotFoundError(f"no committed snapshot of {table} under {self.base}")
            return fallback
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(p)

    def commit(self, table: str, df: DataFrame, run_id: str, stage: str = "merged") -> str:
        """Write ``df`` as the table's next snapshot, once per run and stage.

        Returns the snapshot path.  If this run already committed this stage
        (a resumed run), the existing snapshot is kept.
        """
        mark = f".{run_id}.{stage}"
        for d in self.versions(table):
            if d.endswith(mark):
                return f"{self.base}/{table}/{d}"
        # Numbers of attempts that were stopped are not used again.
        taken = [int(d[2:].partition(".")[0]) for d in list_dirs(self.spark, f"{self.base}/{table}") if d.startswith("v=")]
        p = f"{self.base}/{table}/v={max(taken, default=0) + 1}{mark}"
        # A version repeats most rows of the one before, so its size counts once for each run.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(p)
        return p

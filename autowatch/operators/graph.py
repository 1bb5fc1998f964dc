"""Connected components of an undirected edge list, as DataFrame joins.

Each node starts labelled with itself; every round, a node takes the
smallest label among itself and its neighbours, and then jumps to its
label's label (pointer jumping), which shortens long chains quickly.  Rounds
repeat until no label changes.  Each round's labels are checkpointed to the
session's checkpoint folder, so the plan stays one round deep and a lost
executor recomputes one round, not the whole history.  The per-node
minimum is a partially aggregated ``groupBy``: a hub node linked to
millions of others is combined map-side, not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int | None = None) -> DataFrame:
    """``node, group_id``: group_id is the smallest node of its component.

    Rounds repeat until no label changes; a ``max_rounds`` bound, when
    given, raises instead of returning unfinished groups.
    """
    from autowatch.session import work_dir

    work_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")) \
                 .select(F.col("a").alias("node"), "label").checkpoint()
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        nb = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                  .groupBy("a").agg(F.min("nl").alias("m")))
        step = (labels.join(nb, labels.node == nb.a, "left")
                      .select("node", F.least("label", F.coalesce("m", "label")).alias("label")))
        jump = (step.alias("s").join(step.select(F.col("node").alias("ln"), F.col("label").alias("ll")),
                                     F.col("s.label") == F.col("ln"), "left")
                    .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        new = jump.checkpoint()
        changed = (new.join(labels.select("node", F.col("label").alias("old")), "node")
                      .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("group_id"))

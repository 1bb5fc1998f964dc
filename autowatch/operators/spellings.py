"""Pairs of spellings that differ by a few characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def close_pairs(words: DataFrame, column: str, share: int = 5) -> DataFrame:
    """All pairs of different values at most one edit per ``share`` characters of the longer one apart.

    Returns ``a`` before ``b`` and their ``distance`` (characters to insert,
    delete or replace).  Values that are far apart are never compared: an edit
    changes two pairs of neighbouring characters at most, so close values have
    most of these in common, and one at least among the few rarest of each.
    ``share`` is 2 or more, as otherwise they need not have any in common.
    """
    if share < 2:
        raise ValueError("share must be 2 or more")
    value = F.col("value")
    values = words.select(F.col(column).alias("value")).distinct()
    # Both ends count as characters; a pair that occurs again is another one.
    ends = F.concat(F.lit("\u0002"), value, F.lit("\u0003"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(value) + 1), lambda i: ends.substr(i, F.lit(2)))
    nth = F.row_number().over(Window.partitionBy("value", "pair").orderBy("at"))
    grams = values.select("value", F.posexplode(pairs).alias("at", "pair")).select("value", F.struct("pair", nth.alias("nth")).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # The longest value near one of length l has l * share / (share - 1) characters, and one edit per ``share`` of them.
    edits = F.floor(F.char_length(value) / (share - 1))
    place = F.row_number().over(Window.partitionBy("value").orderBy("n", "gram"))
    rare = grams.join(counts, "gram").withColumn("place", place).filter(F.col("place") <= 2 * edits + 1)
    a, b = (rare.select("gram", value.alias(side)) for side in "ab")
    longer = F.greatest(F.char_length("a"), F.char_length("b"))
    near = F.abs(F.char_length("a") - F.char_length("b")) * share <= longer
    return (a.join(b, "gram").filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
            .withColumn("distance", F.levenshtein("a", "b")).filter(F.col("distance") * share <= longer))


def alias_candidates(uses: DataFrame, column: str = "make", share: int = 5) -> DataFrame:
    """Pairs of spellings that may mean the same, with how often each is used.

    ``uses`` has a row for each use.  Surrounding spaces and case do not count
    as differences, so spellings that differ in nothing else have distance 0.
    """
    spelled = (uses.select(F.col(column).alias("spelling")).dropna().groupBy("spelling").agg(F.count(F.lit(1)).alias("uses"))
               .withColumn("form", F.upper(F.trim("spelling"))))
    pairs = close_pairs(spelled, "form", share)
    same = spelled.select(F.col("form").alias("a"), F.col("form").alias("b"), F.lit(0).alias("distance")).distinct()
    both = pairs.unionByName(same).unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
    left, right = (spelled.select(F.col("form").alias(side), F.col("spelling").alias(f"make_{side}"),
                                  F.col("uses").alias(f"uses_{side}")) for side in "ab")
    return (both.join(left, "a").join(right, "b").filter(F.col("make_a") < F.col("make_b"))
            .select("make_a", "make_b", "distance", "uses_a", "uses_b"))

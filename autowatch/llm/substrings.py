"""Removal of passages that occur more than once in a corpus.

Every window of ``length`` consecutive words gets a Rabin-Karp hash, and Spark
counts the hashes of all documents together: a window whose word sequence also
starts anywhere else, in the same text or another, is repeated.  Overlapping
repeated windows merge into maximal intervals of words, which are cut out.
All windows are judged on the input, so each copy of a passage goes.

Windows are known by 64 bits and by their bucket, which comes from a second
hash; the buckets grow with the corpus, and so do the bits that tell windows
apart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm import blocks
from autowatch.llm.words import Words, mix, stretch_hashes

_SECOND_BASE = 0xC2B2AE3D27D4EB4F


def _texts(table: pa.Table) -> tuple[pa.Table, Words]:
    """A block's rows in a fixed order, however they arrived, and their words."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    return table, Words(table.column("text"))


def _windows(words: Words, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window hashes in bucket order, the windows' first words, and the buckets' bounds."""
    at, hashes = words.windows(length)
    second = mix(stretch_hashes(words.hashes, at, at + length, _SECOND_BASE))
    order, bounds = blocks.cut(blocks.bucket_of(second, buckets), buckets)
    return hashes[order], at[order], bounds


def _marked(hashes: np.ndarray, bounds: list[int]) -> list[bytes]:
    """One bit per hash, set where it occurs more than once, for each stretch between bounds."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return [np.packbits(repeated[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35,
                   one_space: bool = True, others: Sequence[str] = ()) -> DataFrame:
    """Each document without the passages of ``length`` words or more that occur again elsewhere.

    Returns ``key``, ``n_words``, ``n_removed``, ``removed`` (maximal intervals
    of removed words, first and past-last position), ``kept`` (the other words,
    joined by one space or, without ``one_space``, spaced as they were) and the
    columns that ``others`` names, one row per input row.  A null or empty text
    has no words and an empty ``kept``; rows that repeat, with the same id or
    not, are copies of each other and lose all windows that they have.
    """
    dealt, size = blocks.deal(docs, key, text, others)
    buckets = blocks.buckets_for(size)

    def ask(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        hashes, _, bounds = _windows(_texts(table)[1], length, buckets)
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), block), pa.int32()),
            "hashes": pa.array([hashes[bounds[b]:bounds[b + 1]].tobytes() for b in full], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        marks = _marked(np.concatenate(parts), np.cumsum([0, *map(len, parts)]).tolist())
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"),
                         "marks": pa.array(marks, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words = _texts(table)
        _, at, bounds = _windows(words, length, buckets)
        edges = np.zeros(len(words) + 1, np.int32)
        for bucket, marks in zip(answers.column("bucket").to_pylist(), answers.column("marks")):
            mine = at[bounds[bucket]:bounds[bucket + 1]]
            hit = mine[np.unpackbits(np.frombuffer(marks.as_buffer(), np.uint8), count=len(mine)).astype(bool)]
            edges[hit] += 1
            edges[hit + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        kept = words.text_of(~gone) if one_space else words.text_without(gone)
        return pa.table({"id": table.column("id"), "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                         **_intervals(gone, words.bounds), "kept": kept,
                         **({"rest": table.column("rest")} if others else {})})

    asked = dealt.groupBy("block").applyInArrow(ask, "bucket int, block int, hashes binary")
    answers = asked.groupBy("bucket").applyInArrow(count, "bucket int, block int, marks binary")
    kind = docs.schema[key].dataType.simpleString()
    rest = f", rest {dealt.schema['rest'].dataType.simpleString()}" if others else ""
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"id {kind}, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept string{rest}")
    return found.select(F.col("id").alias(key), "n_words", "n_removed", "removed", "kept",
                        *(F.col("rest")[c].alias(c) for c in others))


def _intervals(gone: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Per text, how many words are gone, and the maximal runs of them."""
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~gone[:-1]
    last[:-1] &= ~gone[1:]
    inner = bounds[(bounds > 0) & (bounds < len(gone))]
    first[inner] = gone[inner]
    last[inner - 1] = gone[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    of = np.searchsorted(starts, bounds)
    base = np.repeat(bounds[:-1], np.diff(of))
    runs = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())],
                                      ["start", "end"])
    total = np.concatenate([[0], np.cumsum(gone)])
    return {"n_removed": pa.array(total[bounds[1:]] - total[bounds[:-1]], pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(of, pa.int32()), runs)}

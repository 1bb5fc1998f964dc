"""Ranked search for the documents that share the most telling terms with given texts.

Documents are indexed as a grid of terms by documents, whose cells hold a term's
impact: how much it adds to the document's score, before the term's own weight.
A K2-treap keeps the grid as a quadtree without its empty quarters: one bit per
quarter, in breadth-first order, so that counting the bits before a quarter gives
its place, and the greatest impact in each cell.

A search goes down the rows of all terms of a text together, over ever smaller
ranges of documents.  The greatest impacts bound what a range's best document can
score; the most promising ranges are opened first, and those that cannot reach
the best documents known are never opened.  Scores are whole numbers, so ties are
exact.

Every task indexes the documents that it reads, some megabytes at a time, and
sends the best of each for every text; Spark ranks these.  The texts searched for
come in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autowatch.llm.words import BETWEEN_TERMS, Words, in_pieces

#: Terms in one index, and bytes of the texts searched for at once.
_INDEX_TERMS, _BLOCK_BYTES = 1_000_000, 1_000_000


def _spread(x: np.ndarray) -> np.ndarray:
    """Bits of numbers below 2**32, moved apart by one place each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class K2Treap:
    """Values of a sparse grid and their maxima over every quarter, quarter of a quarter and so on.

    ``rows`` and ``columns`` give each value's place, no place twice.  Cells are
    numbered from the whole grid (0) down, level by level.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, best = codes[order], values[order].astype(np.int32)
        maxima, quarters = [best], [np.zeros(len(codes), np.uint8)]
        for _ in range(self.height):
            above = codes >> np.uint64(2)
            heads = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            bits = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            quarters.append(np.bitwise_or.reduceat(bits, heads))
            best = np.maximum.reduceat(best, heads)
            maxima.append(best)
            codes = above[heads]
        self.maxima, self._quarters = np.concatenate(maxima[::-1]), np.concatenate(quarters[::-1])
        # Bits before every 64th cell, and from there on: at most 252, so one byte.
        counts = _ONES[self._quarters]
        padded = np.zeros(-(-len(counts) // 64) * 64, np.int64)
        padded[:len(counts)] = counts
        before = np.cumsum(padded) - padded
        self._far = before[::64]
        self._near = (before - np.repeat(self._far, 64)).astype(np.uint8)[:len(counts)]

    def quarter(self, cells: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which cells have a value in their quarter (0 to 3) ``which``, and these quarters' cells."""
        bits = self._quarters[cells]
        full = np.flatnonzero(bits >> which & 1)
        cells, bits, which = cells[full], bits[full], which[full]
        return full, 1 + self._far[cells >> 6] + self._near[cells] + _ONES[bits & (1 << which) - 1]


_ONES = np.array([i.bit_count() for i in range(16)], np.int64)


def _members(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ..`` of each of several stretches, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _cut(item: np.ndarray, column: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Places of each item's ``top`` best scores, ties by lowest column; in order of item."""
    order = np.lexsort((column, -score, item))
    own = item[order]
    heads = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
    return order[np.arange(len(own)) - np.repeat(heads, np.diff(np.append(heads, len(own)))) < top]


def best_columns(treap: K2Treap, item: np.ndarray, row: np.ndarray, weight: np.ndarray, least: np.ndarray,
                 top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's ``top`` columns by the weighted sum of its rows, where that is above 0 and not below ``least``.

    ``item``, ``row`` and ``weight`` list the items' rows, in order of item;
    ``least`` holds a bound per item, which rises to the worst of its best
    columns once there are ``top``.  Returns items, columns and sums.
    """
    found = np.zeros((3, 0), np.int64)
    # Open ranges: item, level, first column, greatest sum possible, and how many of the cells are theirs.
    heads = np.flatnonzero(np.append(True, item[1:] != item[:-1])[:len(item)])
    if not len(heads):
        return found[0], found[1], found[2]
    nothing = np.zeros(len(heads), np.int64)
    ranges = np.stack([item[heads], nothing, nothing, np.add.reduceat(weight * int(treap.maxima[0]), heads),
                       np.diff(np.append(heads, len(item)))])
    term, cell = np.arange(len(item)), np.zeros(len(item), np.int64)
    width = 4
    while ranges.shape[1]:
        # The most promising ranges of each item go first, twice as many in every round.
        starts = np.cumsum(ranges[4]) - ranges[4]
        opened = np.zeros(ranges.shape[1], bool)
        opened[_cut(ranges[0], ranges[2], ranges[3], width)] = True
        width *= 2
        now, sizes = ranges[:, opened], ranges[4][opened]
        own = _members(starts[opened], sizes)
        own_term, own_cell, of = term[own], cell[own], np.repeat(np.arange(len(sizes)), sizes)
        row_half = row[own_term] >> (treap.height - 1 - now[1][of]) & 1
        kept = _members(starts[~opened], ranges[4][~opened])
        parts, terms, cells = [ranges[:, ~opened]], [term[kept]], [cell[kept]]
        for half in (0, 1):
            full, below = treap.quarter(own_cell, (2 * row_half + half).astype(np.uint8))
            if not len(full):
                continue
            group = of[full]
            heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            mine = now[:, group[heads]]
            parts.append(np.stack([
                mine[0], mine[1] + 1, mine[2] * 2 + half,
                np.add.reduceat(weight[own_term[full]] * treap.maxima[below].astype(np.int64), heads),
                np.diff(np.append(heads, len(group)))]))
            terms.append(own_term[full])
            cells.append(below)
        ranges, term, cell = np.concatenate(parts, 1), np.concatenate(terms), np.concatenate(cells)
        # Ranges of one column are answers, with their exact sums.
        single = ranges[1] == treap.height
        if single.any():
            found = np.concatenate([found, ranges[:, single][[0, 2, 3]]], 1)
            found = found[:, _cut(found[0], found[1], found[2], top)]
            items, first, count = np.unique(found[0], return_index=True, return_counts=True)
            filled = count == top
            least[items[filled]] = np.maximum(least[items[filled]], found[2][first[filled] + top - 1])
        hopeful = ~single & (ranges[3] >= np.maximum(least[ranges[0]], 1))
        starts = np.cumsum(ranges[4]) - ranges[4]
        kept = _members(starts[hopeful], ranges[4][hopeful])
        ranges, term, cell = ranges[:, hopeful], term[kept], cell[kept]
    return tuple(found[:, (found[2] > 0) & (found[2] >= least[found[0]])])


def _terms(column: pa.Array | pa.ChunkedArray) -> Words:
    return Words(column, lower=True, between=BETWEEN_TERMS)


def _statistics(docs: DataFrame, text: str, asked: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms with repeats, and how many documents hold each asked term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(2, np.int64), np.zeros(len(asked), np.int64)
        for batch in in_pieces(batches, text):
            terms = _terms(batch.column(text))
            total += [np.count_nonzero(np.diff(terms.bounds)), len(terms)]
            at = np.minimum(np.searchsorted(asked, terms.hashes), max(0, len(asked) - 1))
            hit = np.flatnonzero(asked[at] == terms.hashes) if len(asked) else at[:0]
            doc = np.searchsorted(terms.bounds, hit, "right")
            held += np.bincount(np.unique(doc * len(asked) + at[hit]) % max(1, len(asked)), minlength=len(asked))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], used)), pa.array(np.append(total, held[used]))],
                                         ["term", "n"])

    counted = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # As many rows as there are asked terms, and two.
    found = {r["term"]: r["n"] for r in counted.collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(asked))], np.int64)


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of documents: their keys in order, each term's hash and document, and the documents' lengths."""
    keys, hashes, lengths, size = [], [], [], 0
    for batch in in_pieces(batches, "text"):
        terms = _terms(batch.column("text"))
        keys.append(batch.column("id"))
        hashes.append(terms.hashes)
        lengths.append(np.diff(terms.bounds))
        size += len(terms)
        if size >= _INDEX_TERMS:
            yield _in_order(keys, hashes, lengths)
            keys, hashes, lengths, size = [], [], [], 0
    if size:
        yield _in_order(keys, hashes, lengths)


def _in_order(keys: list, hashes: list, lengths: list) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    keys, length = pa.concat_arrays(keys), np.concatenate(lengths)
    order = pc.sort_indices(keys, null_placement="at_start").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return keys.take(pa.array(order)), np.concatenate(hashes), np.repeat(place, length), length[order]


def _search_block(docs: DataFrame, key: str, text: str, texts: list[str], top: int) -> DataFrame:
    """The best documents of every stretch for each text: ``item`` (its place in ``texts``), ``id`` and ``score``."""
    words = _terms(pa.array(texts, pa.string()))
    rows = sorted((i, h, n) for i in range(len(texts))
                  for h, n in Counter(words.hashes[words.bounds[i]:words.bounds[i + 1]].tolist()).items())
    item, asked, repeats = (np.array([r[k] for r in rows], t) for k, t in enumerate((np.int64, np.uint64, np.int64)))
    known, which = np.unique(asked, return_inverse=True)
    given = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    n_docs, n_terms, held = _statistics(given, "text", known)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    weight = repeats * weights[which]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(texts), np.int64)
        for keys, hashes, doc, length in _indexes(batches):
            # Frequent terms get the first rows, so that full cells lie together.
            terms, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
            row_of = np.empty(len(terms), np.int64)
            row_of[np.argsort(-times, kind="stable")] = np.arange(len(terms))
            places, tf = np.unique(row_of[at] * len(keys) + doc, return_counts=True)
            row, column = np.divmod(places, len(keys))
            norm = 75 + 25 * length * n_docs // n_terms
            treap = K2Treap(row, column, 1_000_000_000 * tf // (1000 * tf + 12 * norm[column]))
            mine = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
            here = np.flatnonzero(terms[mine] == asked)
            items, columns, scores = best_columns(treap, item[here], row_of[mine[here]], weight[here], least, top)
            yield pa.RecordBatch.from_arrays([pa.array(items), keys.take(pa.array(columns)), pa.array(scores)],
                                             ["item", "id", "score"])

    return given.mapInArrow(search, f"item long, id {given.schema['id'].dataType.simpleString()}, score long")


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
           item_text: str = "text", top: int = 20) -> DataFrame:
    """Each item's ``top`` documents with the highest scores above 0, by the terms of its text.

    Terms are runs of ASCII letters (in lower case), digits and other characters
    beyond ASCII.  Returns ``item_key``, ``rank`` (from 1), ``key`` and ``score``;
    equal scores rank by ascending ``key``, null first.  Rows that repeat a key
    are documents of their own.  Items with equal keys and texts count once, and
    those with equal keys and other texts are ranked apart.  A null or empty text
    holds no terms, so it is never found, and finds nothing.
    """
    spark, wanted = docs.sparkSession, items.select(F.col(item_key).alias("key"), F.col(item_text).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / _BLOCK_BYTES))
    parts = []
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).distinct().collect()
        names = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(rows)],
                                      f"item long, key {wanted.schema['key'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("id"))
        ranked = (_search_block(docs, key, text, [r["text"] or "" for r in rows], top)
                  .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
        parts.append(ranked.join(names, "item").select(F.col("key").alias(item_key), "rank", F.col("id").alias(key), "score"))
    return reduce(DataFrame.unionByName, parts)

"""Periodic runs in texts: stretches of words that repeat themselves over and over.

A run is a maximal stretch of consecutive words with a smallest period q: words
that stand q apart are the same.  Every run holds a Lyndon word of length q for
one of the two alphabet orders, so the longest Lyndon words that start at each
position, in both orders, are the only candidates; each is extended in both
directions as far as the period holds.  How far that is comes from Ukkonen's
suffix trees of the words and of their reversal: the longest common extension of
two positions is the depth of their leaves' lowest common ancestor, found in
constant time as a range minimum over the Euler tour.

The trees are built where runs can be.  In a run of four periods or more (six
words at least) each three words in a row occur three times, so a stretch of
words without such repeats holds no run, and needs no tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm.words import Words, in_pieces, mix

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: So many words in a row occur so many times in any such run, wherever they stand in it.
_REPEATED, _TIMES = 3, 3
#: Words that one tree holds, if no single stretch is longer.
_TREE_WORDS = 100_000
_BLOCK = 16


class RangeMinimum:
    """Least value between two places of an array, both included, in constant time and linear space."""

    def __init__(self, values: np.ndarray):
        blocks = np.full((-(-len(values) // _BLOCK), _BLOCK), np.iinfo(values.dtype).max, values.dtype)
        blocks.reshape(-1)[:len(values)] = values
        self.values = blocks.reshape(-1)
        self.up_to = np.minimum.accumulate(blocks, 1).reshape(-1)
        self.onwards = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
        self.table = [blocks.min(1)]
        while (step := 1 << len(self.table) - 1) * 2 <= len(blocks):
            self.table.append(np.minimum(self.table[-1][:-step], self.table[-1][step:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        a, b = first // _BLOCK, last // _BLOCK
        out = np.minimum(self.onwards[first], self.up_to[last])
        between = b - a - 1
        level = np.frexp(np.maximum(between, 1))[1] - 1
        for k in np.unique(level[between > 0]):
            at = np.flatnonzero((between > 0) & (level == k))
            whole = self.table[k]
            out[at] = np.minimum(out[at], np.minimum(whole[a[at] + 1], whole[b[at] - (1 << int(k))]))
        at = np.flatnonzero(a == b)
        inner = self.values[first[at]]
        for step in range(1, _BLOCK):
            inner = np.minimum(inner, self.values[np.minimum(first[at] + step, last[at])])
        out[at] = inner
        return out


def _grow(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of symbols that end in one found nowhere else.

    Returns the child that each node (times 2**32) and first symbol lead to, the
    length of the text down to each node, and the leaf of each suffix.
    """
    n = len(symbols)
    child: dict[int, int] = {}
    # Where a node's edge starts in the text; its depth and suffix link.  Leaves' edges end with the text.
    starts, ends, depths, links = [0], [0], [0], [0]
    leaves: list[int] = []
    node = edge = length = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            key = node << 32 | symbols[edge]
            below = child.get(key)
            if below is not None:
                start = starts[below]
                span = ends[below] - start
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if symbols[start + length] == symbol:
                    if unlinked:
                        links[unlinked] = node
                    length += 1
                    break
                # The edge is cut in two where the texts part.
                top = len(starts)
                starts.append(start)
                ends.append(start + length)
                depths.append(pending - 1)
                links.append(0)
                child[key] = top
                child[top << 32 | symbols[start + length]] = below
                starts[below] = start + length
                key = top << 32 | symbol
            else:
                top = node
            leaf = len(starts)
            starts.append(i)
            ends.append(n + 1)
            depths.append(n - len(leaves))
            links.append(0)
            leaves.append(leaf)
            child[key] = leaf
            if unlinked:
                links[unlinked] = top
            unlinked = top if below is not None else 0
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return child, depths, leaves


class SuffixTree:
    """Suffixes of symbols, the last of which is unique, with their common beginnings and their orders."""

    def __init__(self, symbols: np.ndarray):
        child, depths, leaves = _grow(symbols.tolist())
        keys = np.fromiter(child.keys(), np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        self._above, self._first = np.zeros(len(depths), np.int64), np.zeros(len(depths), np.int64)
        self._above[below], self._first[below] = keys >> 32, keys & 0xFFFFFFFF
        self.depths = np.array(depths, np.int64)
        self.leaves = np.array(leaves, np.int64)
        self._downwards = np.argsort(self.depths, kind="stable")[1:].tolist()
        sizes, above = [1] * len(depths), self._above.tolist()
        for v in reversed(self._downwards):
            sizes[above[v]] += sizes[v]
        self._sizes, self._parents = np.array(sizes, np.int64), above
        tour = self._tour(self._first)
        # Between two nodes, the tour comes back up to their lowest common ancestor.
        turns = np.zeros(len(depths), np.int64)
        turns[tour] = self.depths[self._above]
        self._at, self._lowest = tour[self.leaves], RangeMinimum(turns)

    def _tour(self, order: np.ndarray) -> np.ndarray:
        """When a tour that takes children by ``order`` of their first symbol enters each node."""
        nodes = np.lexsort((order[1:], self._above[1:])) + 1
        sizes, above = self._sizes[nodes], self._above[nodes]
        before = np.cumsum(sizes) - sizes
        heads = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        before -= np.repeat(before[heads], np.diff(np.append(heads, len(nodes))))
        later = np.zeros(len(order), np.int64)
        later[nodes] = before + 1
        times, parents = later.tolist(), self._parents
        for v in self._downwards:
            times[v] += times[parents[v]]
        return np.array(times, np.int64)

    def ranks(self, order: np.ndarray) -> np.ndarray:
        """Numbers that sort the suffixes when ``order`` gives each symbol's place in the alphabet."""
        return self._tour(order[self._first])[self.leaves]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (never the same) share from their starts."""
        a, b = self._at[a], self._at[b]
        return self._lowest(np.minimum(a, b) + 1, np.maximum(a, b))


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix, the next one to its right that sorts before it: there its longest Lyndon word ends."""
    values = ranks.tolist()
    out = [len(values)] * len(values)
    waiting: list[int] = []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return np.array(out, np.int64)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of each run in sequences ``words[bounds[i]:bounds[i + 1]]``, in order of start and period.

    ``words`` are any integers that are equal for equal words; a run never leaves its sequence.
    """
    count = len(bounds) - 1
    # After each sequence comes a symbol of its own, lower than all words.
    total = len(words) + count
    symbols = np.empty(total, np.int64)
    stops = bounds[1:] + np.arange(count)
    inside = np.ones(total, bool)
    inside[stops] = False
    symbols[stops] = np.arange(count)
    symbols[inside] = np.unique(words, return_inverse=True)[1] + count
    forwards, backwards = SuffixTree(symbols), SuffixTree(np.append(symbols[:-1][::-1], symbols[-1]))
    rising = np.arange(symbols.max() + 1)
    falling = np.where(rising < count, rising, len(rising) + count - rising)
    found = []
    for order in (rising, falling):
        start = np.flatnonzero(inside)
        end = _next_smaller(forwards.ranks(order))[start]
        period = end - start
        after = forwards.common(start, end)
        # Words before a place are words after its mirror image.
        before = np.zeros(len(start), np.int64)
        inner = np.flatnonzero(start > 0)
        before[inner] = backwards.common(total - 1 - start[inner], total - 1 - end[inner])
        length = before + period + after
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start - before, period, length])[:, long])
    start, period, length = np.unique(np.concatenate(found, 1), axis=1)
    return start - np.searchsorted(stops, start), length, period


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of words that can hold runs; none crosses texts."""
    at, hashes = words.windows(_REPEATED)
    part = np.searchsorted(words.bounds, at, "right").astype(np.uint64)
    while len(at):
        own = hashes ^ mix(part)
        order = np.argsort(own)
        heads = np.flatnonzero(np.append(True, own[order][1:] != own[order][:-1]))
        times = np.diff(np.append(heads, len(at)))
        often = np.empty(len(at), bool)
        often[order] = np.repeat(times >= _TIMES, times)
        at, hashes, part = at[often], hashes[often], part[often]
        # What is left falls apart into stretches, in which words must repeat again.
        parted = np.append(True, (np.diff(at) > 1) | (part[1:] != part[:-1]))[:len(at)]
        part = np.cumsum(parted).astype(np.uint64)
        sizes = np.bincount(part.astype(np.int64))[part.astype(np.int64)] + _REPEATED - 1
        long = sizes >= LEAST_WORDS
        if often.all() and long.all():
            break
        at, hashes, part = at[long], hashes[long], part[long]
    heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(at)])
    return at[heads], at[np.append(heads[1:], len(at))[:len(heads)] - 1] + _REPEATED


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a batch of texts."""
    starts, ends = _stretches(words)
    sizes = ends - starts
    group = np.cumsum(sizes) // _TREE_WORDS
    found = [np.zeros((3, 0), np.int64)]
    for g in np.unique(group):
        mine = group == g
        bounds = np.concatenate([[0], np.cumsum(sizes[mine])])
        shift = starts[mine] - bounds[:-1]
        start, length, period = find_runs(words.hashes[np.arange(bounds[-1]) + np.repeat(shift, sizes[mine])], bounds)
        found.append(np.stack([start + shift[np.searchsorted(bounds, start, "right") - 1], length, period]))
    start, length, period = np.concatenate(found, 1)
    return start, length, period


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Each text's periodic runs, and the text with each run cut down to its first period.

    Returns ``key``, ``runs`` (start, length and period in words, by start and
    then period), ``collapsed`` (the words outside runs and each run's first
    period, joined by one space) and the columns that ``others`` names, one row
    per input row.  A word that one run would keep and another drop is dropped.
    A null or empty text has no runs and an empty ``collapsed``; a null key is
    kept, and rows that repeat are each answered alike.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            words = Words(batch.column("text"))
            start, length, period = _runs(words)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            own = words.bounds[np.searchsorted(words.bounds, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(start - own), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.bounds), pa.int32()), runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists, words.text_of(np.cumsum(edges[:-1]) == 0),
                 *([batch.column("rest")] if others else [])], ["id", "runs", "collapsed", *(["rest"] if others else [])])

    given = docs.select(F.col(key).alias("id"), F.col(text).alias("text"),
                        *([F.struct(*others).alias("rest")] if others else []))
    rest = f", rest {given.schema['rest'].dataType.simpleString()}" if others else ""
    found = given.mapInArrow(
        collapse, f"id {given.schema['id'].dataType.simpleString()}, "
                  f"runs array<struct<start:long,length:long,period:long>>, collapsed string{rest}")
    return found.select(F.col("id").alias(key), "runs", "collapsed", *(F.col("rest")[c].alias(c) for c in others))

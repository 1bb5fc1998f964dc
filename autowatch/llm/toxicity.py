"""Toxicity of texts by two Kneser-Ney language models of words' spelling.

One model learns from toxic texts and one from ordinary ones.  Both predict
each character of a word from the characters before it and fall back on one
shared set of counts, so a spelling that neither class has seen often speaks
for neither, while stems and endings carry over to words not seen before.  A
text's score compares its log-likelihoods under both, divided by its length.

Models are fitted on a bounded sample of labelled texts: their size, and the
tables that every task gets, do not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autowatch.llm.words import Words, in_pieces

#: Labelled texts that are learned from, at most.
SAMPLE_TEXTS = 20_000
#: Bytes in a character sequence, the predicted one included (at most 7).
ORDER = 4
_DISCOUNT = 0.75
_WORD_START, _WORD_END = 1, 2


def _spellings(words: Words, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte sequences of a batch's distinct words.

    Returns the sequences as integers (the predicted byte lowest, earlier ones
    above it), each distinct word's bounds among them, and for every word of
    the batch which distinct word it is.
    """
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    sizes = words.ends[first] - words.starts[first]
    bounds = np.concatenate([[0], np.cumsum(sizes + 2)])
    chars = np.full(bounds[-1], _WORD_END, np.uint64)
    depth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes + 2)
    source = np.repeat(words.starts[first] - 1, sizes + 2) + depth
    inner = (depth > 0) & (depth <= np.repeat(sizes, sizes + 2))
    chars[inner] = words.data[source[inner]]
    chars[bounds[:-1]] = _WORD_START
    grams = chars.copy()
    for back in range(1, order):
        grams[back:] |= np.where(depth[back:] >= back, chars[:-back] << np.uint64(8 * back), np.uint64(0))
    return grams[depth > 0], bounds - np.arange(len(bounds)), which


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, and the sum of each value over the rows of a key."""
    distinct, which = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(which, v, len(distinct)) for v in values)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among sorted keys, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _shared(grams: np.ndarray, order: int) -> np.ndarray:
    """Kneser-Ney probability of each sequence's last byte by its shorter histories, over both classes.

    A sequence counts once for every different byte that occurs before it.
    """
    levels, longer = [], grams
    for j in range(order - 1, 0, -1):
        levels.append(_sums(longer & np.uint64((1 << 8 * j) - 1), np.ones(len(longer))))
        longer = levels[-1][0]
    chance, below = np.full(1, 1 / 256), np.zeros(1, np.uint64)
    for j, (keys, n) in enumerate(reversed(levels)):
        lower = chance[_find(below, keys & np.uint64((1 << 8 * j) - 1))[0]]
        histories, total, kinds = _sums(keys >> np.uint64(8), n, np.ones(len(keys)))
        at = _find(histories, keys >> np.uint64(8))[0]
        chance = (np.maximum(n - _DISCOUNT, 0) + _DISCOUNT * kinds[at] * lower) / total[at]
        below = keys
    return chance[_find(below, grams & np.uint64((1 << 8 * (order - 1)) - 1))[0]]


class _Places:
    """Finds values among sorted distinct keys by a hash table, many times faster than by bisection.

    A slot holds one key; of keys that share a slot, the others are found by bisection.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - (8 * len(keys)).bit_length())
        self.slots = np.full(1 << 64 - int(self.shift), -1, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_find``; the place of a value that is no key means nothing."""
        at = self.slots[self._slot(wanted)]
        found = self.keys[at] == wanted
        rest = np.flatnonzero(~found & (at >= 0))
        at[rest], found[rest] = _find(self.keys, wanted[rest])
        return at, found


@dataclass
class SpellingModels:
    """Log-likelihood ratios (toxic to ordinary) of seen byte sequences and of seen histories."""

    order: int
    grams: np.ndarray
    ratios: np.ndarray
    histories: np.ndarray
    history_ratios: np.ndarray
    scale: float = 1.0
    middle: float = 0.0

    @classmethod
    def fit(cls, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int) -> SpellingModels:
        """``grams`` (sorted and distinct) occurred so often in toxic and in ordinary texts."""
        shared = _shared(grams, order) if len(grams) else np.zeros(0)
        histories, total_t, total_o, kinds_t, kinds_o = _sums(
            grams >> np.uint64(8), toxic, ordinary, toxic > 0, ordinary > 0)
        at = _find(histories, grams >> np.uint64(8))[0]

        def chance(n: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
            seen = total[at] > 0
            own = (np.maximum(n - _DISCOUNT, 0) + _DISCOUNT * kinds[at] * shared) / np.where(seen, total[at], 1)
            return np.where(seen, own, shared)

        def rest(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
            return np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1)

        return cls(order, grams, np.log(chance(toxic, total_t, kinds_t) / chance(ordinary, total_o, kinds_o)),
                   histories, np.log(rest(total_t, kinds_t) / rest(total_o, kinds_o)))

    @cached_property
    def _places(self) -> tuple[_Places, _Places]:
        return _Places(self.grams), _Places(self.histories)

    def compare(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Per text, the difference of its log-likelihoods over its number of characters; 0 without words."""
        words = Words(texts, lower=True)
        if not len(words) or not len(self.grams):
            return np.zeros(len(words.bounds) - 1)
        grams, bounds, which = _spellings(words, self.order)
        of_grams, of_histories = self._places
        at, seen = of_grams.find(grams)
        ratio = self.ratios[at]
        at, known = of_histories.find(grams[~seen] >> np.uint64(8))
        ratio[~seen] = np.where(known, self.history_ratios[at], 0)
        total = np.concatenate([[0], np.cumsum(ratio)])
        of_word = (total[bounds[1:]] - total[bounds[:-1]])[which]
        total = np.concatenate([[0], np.cumsum(of_word)])
        size = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
        a, b = words.bounds[:-1], words.bounds[1:]
        return (total[b] - total[a]) / np.maximum(size[b] - size[a], 1)

    def score(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The chance that each text is toxic, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.scale * (self.compare(texts) - self.middle), -60, 60)))


def _calibrate(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and middle of the logistic curve that fits labels best, by Newton steps with a weak prior."""
    spread = x.std() or 1.0
    mean = x.mean() if len(x) else 0.0
    a = np.stack([(x - mean) / spread, np.ones(len(x))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (p - toxic) + 0.01 * w)
        w -= step
        if abs(step).max() < 1e-8:
            break
    slope = max(w[0], 1e-6)
    return slope / spread, mean - w[1] * spread / slope


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample: int = SAMPLE_TEXTS, order: int = ORDER) -> SpellingModels:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 or 0.

    With more than ``sample`` labelled ids, those with the smallest hashes are
    taken.  A fifth of them only sets the score's scale.  Null labels and ids
    teach nothing; with no text of one class every text scores alike.
    """
    marked = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
                    .filter("id is not null and toxic in (0, 1)").dropDuplicates(["id"])
                    .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
                 .join(F.broadcast(marked), "id")
                 .withColumn("tunes", F.pmod(F.xxhash64("id", F.lit("tune")), F.lit(5)) == 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            words = Words(batch.column("text"), lower=True)
            if not len(words):
                continue
            grams, bounds, which = _spellings(words, order)
            toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(words.bounds))
            sizes = np.diff(bounds)
            seen = [np.repeat(np.bincount(which, toxic == k, len(sizes)), sizes) for k in (1, 0)]
            keys, *n = _sums(grams, *seen)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.array(x.astype(np.int64)) for x in n)],
                                             ["gram", "toxic", "ordinary"])

    counts = (texts.filter("not tunes").select("text", "toxic")
                   .mapInArrow(count, "gram long, toxic long, ordinary long")
                   .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))).toArrow()
    grams = counts.column("gram").to_numpy().view(np.uint64)
    at = np.argsort(grams)
    models = SpellingModels.fit(grams[at], *(counts.column(c).to_numpy()[at].astype(float) for c in ("toxic", "ordinary")), order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.compare(batch.column("text"))),
                                              batch.column("toxic")], ["x", "toxic"])

    shared = docs.sparkSession.sparkContext.broadcast(models)
    tuned = texts.filter("tunes").select("text", "toxic").mapInArrow(compare, "x double, toxic int").toArrow()
    x, toxic = (tuned.column(c).to_numpy().astype(float) for c in ("x", "toxic"))
    shared.unpersist()
    models.scale, models.middle = _calibrate(x, toxic) if 0 < toxic.sum() < len(toxic) else (1.0, 0.0)
    return models


def score(docs: DataFrame, models: SpellingModels, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row; a null or empty text scores as one without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kind = docs.schema[key].dataType.simpleString()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(shared.value.score(batch.column("text")))], ["id", "score"])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        scores, f"id {kind}, score double").withColumnRenamed("id", key)


def without_toxic(docs: DataFrame, models: SpellingModels, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows, as they are, whose text scores below ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text):
            yield batch.filter(pa.array(shared.value.score(batch.column(text)) < least))

    return docs.mapInArrow(ordinary, docs.schema)

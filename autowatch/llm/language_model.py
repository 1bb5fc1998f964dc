"""Log-probabilities of texts under a bigram model of the corpus itself.

Word counts and the words that follow each word are gathered over all texts.
Followers stand in tries, one per shard of contexts: a level of contexts, a
level of their successors, and monotone pointers between them, all Elias-Fano
coded, with smoothed probabilities quantised to a byte.  A query finds the
context, then searches for the successor within that context's range.

Texts are read once and kept as blocks of numbered tokens.  Blocks ask for each
of their sequences once, and are answered in the order in which they asked.  The successors of a very frequent word are dealt over several
shards, so no word makes a shard larger than others.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autowatch.llm import blocks
from autowatch.llm.words import Words, in_pieces, mix, seeds
from autowatch.session import new_run_dir

#: The token at the end of every text; it is also the context of a first word.
_END = seeds(1, 23)[0]
#: Weight of the word's own frequency against what follows its context, in occurrences.
PRIOR = 30.0
#: Bytes of text in a block: the larger, the fewer words and pairs are asked for again.
BLOCK_BYTES = 12_000_000
#: Steps of a quantised probability per halving.
_STEPS = 8


class EliasFano:
    """A non-decreasing sequence of integers in about two bits each plus their low bits."""

    def __init__(self, size: int, low_bits: int, lows: np.ndarray, highs: np.ndarray):
        self.size, self.low_bits, self.lows = size, low_bits, lows
        ones = np.flatnonzero(np.unpackbits(highs, bitorder="little"))[:size]
        self.high = (ones - np.arange(size)).astype(np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Header, packed low bits and the unary high parts of ``values`` (unsigned)."""
        size = len(values)
        top = int(values[-1]) if size else 0
        low_bits = min(56, max(0, (top // max(1, size)).bit_length() - 1 if top < 1 << 63 else 64 - size.bit_length()))
        low_bits = max(low_bits, top.bit_length() - size.bit_length() - 2, 0)
        lows = [np.packbits(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low_bits].ravel(),
                            bitorder="little") for part in np.split(values, range(1 << 17, size, 1 << 17))]
        lows = np.concatenate([*lows, np.zeros(9, np.uint8)])
        high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros(int(high[-1]) + 1 if size else 0, np.uint8)
        bits[high] = 1
        return np.array([size, low_bits], np.int64), lows, np.packbits(bits, bitorder="little")

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        bit = at * self.low_bits
        first, out = bit >> 3, np.zeros(len(at), np.uint64)
        for i in range((self.low_bits + 14) // 8):
            part = self.lows[np.minimum(first + i, len(self.lows) - 1)].astype(np.uint64)
            shift = 8 * i - (bit & 7)
            out |= np.where(shift >= 0, part << np.maximum(shift, 0).astype(np.uint64), part >> np.maximum(-shift, 0).astype(np.uint64))
        out &= np.uint64((1 << self.low_bits) - 1)
        return out | (self.high[at].astype(np.uint64) << np.uint64(self.low_bits))

    def successor(self, wanted: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where the first value that is not less than each wanted one stands in ``start:end``, and whether it is equal.

        The high part leaves a short range; a binary search over its low bits decides.
        """
        end = self.size if end is None else end
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        low = np.maximum(np.searchsorted(self.high, high), start)
        limit = np.maximum(np.minimum(np.searchsorted(self.high, high, "right"), end), low)
        top = limit.copy()
        going = np.flatnonzero(low < top)
        while len(going):
            middle = (low[going] + top[going]) >> 1
            less = self.get(middle) < wanted[going]
            low[going[less]] = middle[less] + 1
            top[going[~less]] = middle[~less]
            going = going[low[going] < top[going]]
        found = np.zeros(len(low), bool)
        inside = np.flatnonzero(low < limit)
        found[inside] = self.get(low[inside]) == wanted[inside]
        return low, found


class SuccessorTrie:
    """Contexts, their successors and the successors' quantised probabilities, over one flat file."""

    def __init__(self, data: np.ndarray):
        sizes = data[:80].view(np.int64)
        parts, at = [], 80
        for size in sizes.tolist():
            parts.append(data[at:at + size])
            at += size
        self.contexts, self.pointers, self.successors = (
            EliasFano(*parts[i].view(np.int64).tolist(), parts[i + 1], parts[i + 2]) for i in (0, 3, 6))
        self.chances = parts[9]

    @staticmethod
    def save(file: BinaryIO, contexts: np.ndarray, of: np.ndarray, successors: np.ndarray, chances: np.ndarray) -> None:
        """Write sorted ``contexts`` and, ordered by context number ``of`` and then by value, their 32-bit ``successors``."""
        parts = [*EliasFano.encode(contexts), *EliasFano.encode(np.searchsorted(of, np.arange(len(contexts) + 1)).astype(np.uint64)),
                 *EliasFano.encode(of.astype(np.uint64) << np.uint64(32) | successors), quantise(chances)]
        file.write(np.array([p.nbytes for p in parts], np.int64).tobytes())
        for part in parts:
            file.write(part.tobytes())
        file.flush()

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The quantised probability of each successor after its context; 0 if it never came."""
        context, known = self.contexts.successor(contexts)
        out = np.zeros(len(contexts), np.uint8)
        at = np.flatnonzero(known)
        context = context[at]
        start, end = (self.pointers.get(context + i).astype(np.int64) for i in (0, 1))
        place, found = self.successors.successor(context.astype(np.uint64) << np.uint64(32) | successors[at], start, end)
        out[at[found]] = self.chances[place[found]]
        return out


def quantise(chance: np.ndarray) -> np.ndarray:
    """Probabilities in a byte each, in equal steps of their logarithm; 0 stands for none."""
    return (1 + np.minimum(254, np.round(-np.log2(chance) * _STEPS))).astype(np.uint8)


_CHANCES = np.concatenate([[0.0], 2.0 ** (-np.arange(255) / _STEPS)])


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed by planes of bytes: small ones leave the upper planes empty."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _number_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their distinct words, most frequent first, and each text's words and end by number."""
    first, made = TaskContext.get().partitionId() << 32, 0
    ids, tokens, sizes, learn, held = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        size, chosen = np.concatenate(sizes), np.concatenate(learn)
        words, word, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        word = rank[word]
        learned = np.bincount(word, np.repeat(chosen, size), len(words)).astype(np.uint32)
        keys = pa.concat_arrays(ids)
        row = {"block": pa.array([first + made], pa.int64()), "ids": pa.ListArray.from_arrays([0, len(keys)], keys),
               **{c: pa.array([x], pa.binary()) for c, x in (
                   ("sizes", size.tobytes()), ("learn", chosen.tobytes()), ("words", words[order].tobytes()),
                   ("counts", learned.tobytes()), ("tokens", _packed(word)))}}
        return pa.RecordBatch.from_arrays(list(row.values()), list(row))

    for batch in in_pieces(batches, "text"):
        words = Words(batch.column("text"), lower=True)
        ids.append(batch.column("id"))
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END))
        sizes.append(np.diff(words.bounds) + 1)
        learn.append(batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False))
        held += len(words.data)
        if held >= BLOCK_BYTES:
            yield block()
            ids, tokens, sizes, learn, held, made = [], [], [], [], 0, made + 1
    if ids:
        yield block()


class _Block:
    """A block's tokens by the numbers of its distinct words, and its distinct pairs."""

    def __init__(self, table: pa.Table):
        row = {c: table.column(c)[0] for c in table.column_names}
        sizes, learn, words = (np.frombuffer(row[c].as_buffer(), t) for c, t in (("sizes", np.int64), ("learn", bool), ("words", np.uint64)))
        self.ids, self.sizes, self.words = row["ids"].values, sizes, words
        self.learn = np.repeat(learn, sizes)
        self.word = _unpacked(row["tokens"].as_buffer(), len(self.learn))

    def pairs(self, totals: np.ndarray, shards: int, most: int) -> None:
        """Number the distinct pairs and deal them to shards, a frequent context's over several."""
        end = np.flatnonzero(self.words == _END)[0]
        before = np.concatenate([[end], self.word[:-1]])
        keys, self.pair = np.unique(before * len(self.words) + self.word, return_inverse=True)
        self.before, self.word_after = keys // len(self.words), keys % len(self.words)
        self.after = self.words[self.word_after] >> np.uint64(32)
        spread = 1 + totals[self.before].astype(np.int64) // most
        share = self.words[self.word_after] % spread.astype(np.uint64)
        shard = blocks.bucket_of(mix(self.words[self.before] + share), shards)
        self.order, self.bounds = blocks.cut(shard, shards)
        self.pair_counts = np.bincount(self.pair, self.learn, len(keys)).astype(np.uint32)


def _by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return blocks.cut(blocks.bucket_of(words, buckets), buckets)


def _joined(rows: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in rows]


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", prior: float = PRIOR) -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``learn`` is true.

    Texts are lower-cased (A-Z); their tokens are their words and one end.
    Returns ``key, n_tokens, n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (by add-one word frequencies) and ``score`` (by the model),
    one row per input row.  A null or empty text is an end alone.  Words never
    seen count as one more word.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), learn.alias("learn"))
    # Texts are read once; all later steps work on their numbered tokens, a fraction of the size.
    table = new_run_dir(docs.sparkSession, "numbered-tokens") + "/blocks"
    rows.mapInArrow(_number_tokens, f"block long, ids array<{kind}>, sizes binary, learn binary, words binary, counts binary, tokens binary"
                    ).write.option("maxRecordsPerFile", 16).parquet(table)
    numbered = docs.sparkSession.read.parquet(table)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = blocks.buckets_for(size)
    answer = "kind int, bucket int, block long, data binary, tokens long, kinds long, ones long, twos long"

    def replies(kind: int, table: pa.Table, data: list[bytes], stats: tuple = (0, 0, 0, 0)) -> pa.Table:
        n = table.num_rows
        return pa.table({"kind": pa.array(np.full(n, kind), pa.int32()), "bucket": table.column("bucket"), "block": table.column("block"),
                         "data": pa.array(data, pa.binary()),
                         **{c: pa.array([s] + [0] * (n - 1), pa.int64()) for c, s in zip(("tokens", "kinds", "ones", "twos"), stats)}})

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *data in zip(*(batch.column(c) for c in ("block", "words", "counts"))):
                words, counts = (np.frombuffer(x.as_buffer(), t) for x, t in zip(data, (np.uint64, np.uint32)))
                order, bounds = _by_bucket(words, shards)
                full = np.flatnonzero(np.diff(bounds))
                parts = [pa.array([x[order[bounds[i]:bounds[i + 1]]].tobytes() for i in full], pa.binary()) for x in (words, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([block.as_py()] * len(full), pa.int64()), *parts], ["bucket", "block", "words", "counts"])

    def count_words(table: pa.Table) -> pa.Table:
        words, counts = _joined(table.column("words"), np.uint64), np.concatenate(_joined(table.column("counts"), np.uint32))
        distinct, which = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(which, counts, len(distinct)).astype(np.int64)
        found = np.split(total[which].astype(np.uint32), np.cumsum([len(w) for w in words])[:-1])
        return replies(1, table, [f.tobytes() for f in found], (int(total.sum()), *(int(x.sum()) for x in (total > 0, total == 1, total == 2))))

    def totals_of(b: _Block, answers: pa.Table) -> np.ndarray:
        mine = answers.filter(pc.equal(answers.column("kind"), 1)).sort_by("bucket")
        totals = np.empty(len(b.words), np.uint32)
        totals[_by_bucket(b.words, shards)[0]] = np.concatenate(_joined(mine.column("data"), np.uint32))
        return totals

    def ask_pairs(table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table)
        totals = totals_of(b, answers)
        b.pairs(totals, shards, most)
        out = {c: [] for c in ("contexts", "totals", "sizes", "after", "counts")}
        full = np.flatnonzero(np.diff(b.bounds))
        for i in full:
            at = b.order[b.bounds[i]:b.bounds[i + 1]]
            context, sizes = np.unique(b.before[at], return_counts=True)
            for c, x in zip(out, (b.words[context], totals[context], sizes.astype(np.uint32), b.after[at].astype(np.uint32), b.pair_counts[at])):
                out[c].append(x.tobytes())
        return pa.table({"bucket": pa.array(full, pa.int32()),
                         "block": pa.array(np.full(len(full), table.column("block")[0].as_py()), pa.int64()),
                         **{c: pa.array(x, pa.binary()) for c, x in out.items()}})

    def look_up(table: pa.Table) -> pa.Table:
        contexts, totals, sizes, after, counts = (
            _joined(table.column(c), t) for c, t in (("contexts", np.uint64), *((c, np.uint32) for c in ("totals", "sizes", "after", "counts"))))
        ends = np.cumsum([len(a) for a in after])[:-1]
        distinct, first, number = np.unique(np.concatenate(contexts), return_index=True, return_inverse=True)
        total = np.concatenate(totals)[first]
        of = np.repeat(number, np.concatenate(sizes)).astype(np.uint64)
        keys, which = np.unique(of << np.uint64(32) | np.concatenate(after), return_inverse=True)
        count = np.bincount(which, np.concatenate(counts), len(keys))
        keys, count = keys[count > 0], count[count > 0]
        context = (keys >> np.uint64(32)).astype(np.int64)
        if not len(keys):
            return replies(2, table, [bytes(len(a)) for a in after])
        with tempfile.TemporaryFile() as file:
            SuccessorTrie.save(file, distinct, context, keys & np.uint64(0xFFFFFFFF), count / (total[context] + prior))
            trie = SuccessorTrie(np.memmap(file, np.uint8, "r"))
            found = trie.find(distinct[of.astype(np.int64)], np.concatenate(after).astype(np.uint64))
            del trie
        return replies(2, table, [x.tobytes() for x in np.split(found, ends)])

    def total_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table)
        totals = totals_of(b, answers)
        b.pairs(totals, shards, most)
        mine = answers.filter(pc.equal(answers.column("kind"), 2)).sort_by("bucket")
        chances = np.zeros(len(b.before))
        chances[b.order] = _CHANCES[np.concatenate(_joined(mine.column("data"), np.uint8))]
        count = totals.astype(float)
        alone = np.where(count > 0, np.maximum(count - discount, 0.0), discount * max(1, kinds)) / max(1, tokens)
        context = count[b.before]
        chance = chances + prior / (context + prior) * alone[b.word_after]
        bounds = np.concatenate([[0], np.cumsum(b.sizes)])
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (
            (count > 0)[b.word], np.log10((count + 1) / (tokens + kinds + 1))[b.word], np.log10(chance)[b.pair])]
        known, base, own = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
        return pa.table({"id": b.ids, "n_tokens": b.sizes, "n_known": known.astype(np.int64),
                         "train_tokens": np.full(len(known), tokens), "base_score": base, "score": own})

    asked = numbered.select("block", "words", "counts").mapInArrow(ask_words, "bucket int, block long, words binary, counts binary")
    words = asked.groupBy("bucket").applyInArrow(count_words, answer).checkpoint()
    tokens, kinds, ones, twos = (x or 0 for x in words.agg(*(F.sum(c) for c in ("tokens", "kinds", "ones", "twos"))).first())
    discount = min(0.9, max(0.1, ones / max(1, ones + 2 * twos)))
    most = max(1000, tokens // (8 * shards))
    numbered = numbered.drop("counts")
    pairs = numbered.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        ask_pairs, "bucket int, block long, contexts binary, totals binary, sizes binary, after binary, counts binary")
    found = pairs.groupBy("bucket").applyInArrow(look_up, answer)
    return numbered.groupBy("block").cogroup(words.unionByName(found).groupBy("block")).applyInArrow(
        total_up, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnRenamed("id", key)

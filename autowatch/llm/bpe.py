"""Byte-pair encoding with word ends, and decoding, in batched numpy rounds.

The symbols of many words stand in one flat array.  In each round every word
merges its lowest-ranked pair; ranks are found by binary search over the
sorted pair keys, and only pairs next to a merge are looked up again.  A word
is encoded once per task, however often it occurs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm.tokens import byte_symbols
from autowatch.llm.words import in_pieces

_NO_PAIR = np.iinfo(np.int32).max
#: Distinct words that a task remembers before it starts afresh.
_REMEMBERED = 300_000


class _Codes(dict):
    """Numbers for words, given out as they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordBpe:
    """A tokenizer file whose words end in a suffix, read into arrays.

    Texts are normalised (NFC, lower case) and split by the file's pattern, as
    the file's own library does; special tokens in a text keep their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, splits = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if (steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]
                or not model["end_of_word_suffix"] or spec["decoder"] or spec["post_processor"]):
            raise ValueError(f"{path} is not a lower-case byte-pair vocabulary with word ends")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.tokens = np.array([""] * (1 + max([*vocab.values(), *self.special.values()])), object)
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.inner[byte], self.last[byte] = vocab[symbol], vocab[symbol + suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        # The suffix of a pair's first half never stays inside a word.
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.codes, self.known = _Codes(), 0
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR).astype(np.int32)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-empty words, and each word's bounds among them."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(symbols), _NO_PAIR, np.int32)
        ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
        ranks[ends] = _NO_PAIR
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            over = np.repeat(lowest == _NO_PAIR, sizes)
            done.append((word[over], symbols[over]))
            going = ~over
            lowest = np.repeat(lowest, sizes)[going]
            symbols, word, ranks = symbols[going], word[going], ranks[going]
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                break
            # Of pairs that overlap, as in a run of one letter, every other one is merged.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            at -= np.arange(len(at))
            near = np.unique(np.concatenate([at, at[at > 0] - 1]))
            near = near[near < len(symbols) - 1]
            ranks[-1] = _NO_PAIR
            ranks[near] = np.where(word[near] == word[near + 1], self._rank(symbols[near], symbols[near + 1]), _NO_PAIR)
        of, ids = (np.concatenate([d[i] for d in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
        order = np.argsort(of, kind="stable")
        return ids[order].astype(np.uint32), np.searchsorted(of[order], np.arange(len(words) + 1))

    def _words(self, text: str) -> list[str]:
        # Every character is lowered by itself, so a sigma has one form wherever it stands.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.codes) > _REMEMBERED:
            self._forget()
        coded = []
        for text in texts:
            if "<" in text and (found := list(self.special_pattern.finditer(text))):
                words, start = [], 0
                for m in found:
                    words += [*self._words(text[start:m.start()]), m[0]]
                    start = m.end()
                words += self._words(text[start:])
            else:
                words = self._words(text)
            coded.append(np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)))
        new = list(self.codes)[self.known:] if len(self.codes) > self.known else []
        if new:
            # A special token holds the place of one symbol.
            ids, bounds = self.merge([b"!" if w in self.special else w.encode() for w in new])
            for i, w in enumerate(new):
                if w in self.special:
                    ids[bounds[i]] = self.special[w]
            self.bounds = np.concatenate([self.bounds, bounds[1:] + self.bounds[-1]])
            self.ids, self.known = np.concatenate([self.ids, ids]), len(self.codes)
        return [self._gather(c) for c in coded]

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        first, sizes = self.bounds[codes], self.bounds[codes + 1] - self.bounds[codes]
        places = np.cumsum(sizes) - sizes
        return self.ids[np.arange(sizes.sum()) + np.repeat(first - places, sizes)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own spelling, separated by spaces, as a file without a decoder has it."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordBpe:
    return WordBpe(path)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens`` and ``token_ids`` (unsigned 32-bit, little-endian) of every row; null counts as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer)
        for batch in in_pieces(batches, "text"):
            found = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, found), pa.int64()),
                 pa.array([ids.astype("<u4").tobytes() for ids in found], pa.binary())], ["id", "n_tokens", "token_ids"])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        encode, f"id {kind}, n_tokens long, token_ids binary").withColumnRenamed("id", key)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """The rows with one more column, ``text``: what ``ids`` spell; a null stays null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                texts = [bpe.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, `{text}` string")

"""Words of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which never
occur inside a UTF-8 sequence.  Words and word sequences are known by 64-bit
polynomial (Rabin-Karp) hashes: one running sum over a batch gives the hash of
any stretch by a subtraction, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from autowatch.functions.hashing import mix, seeds

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
#: Bytes between terms, where only letters, digits and characters beyond ASCII belong to one.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Odd multipliers of the byte and the word polynomials.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_MASK = (1 << 64) - 1
_BYTE_CODE = seeds(256, 7)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return _powers(base, 1 << max(10, int(n).bit_length()))[:n]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of each ``values[start:end]``, equal wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte positions, ``bounds[i]:bounds[i + 1]`` the
    words of text ``i`` and ``hashes`` one 64-bit value per word.  ``between``
    marks the bytes that belong to no word.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False, between: np.ndarray = _IS_SPACE):
        self.data, self.offsets = text_bytes(column)
        if lower:
            self.data = _LOWER[self.data]
        data, offsets = self.data, self.offsets
        solid = ~between[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[heads] = solid[heads]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        last[tails] = solid[tails]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = mix(stretch_hashes(_BYTE_CODE[data], self.starts, self.ends, _BYTE_BASE)
                          + (self.ends - self.starts).astype(np.uint64))

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the first word of every window of ``size`` words of one text, and its hash."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))
        at = np.flatnonzero(room >= size)
        return at, mix(stretch_hashes(self.hashes, at, at + size, _WORD_BASE))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-word shingles and their bounds per text.

        A text with fewer words has its whole sequence as its one shingle; one
        without words has none.
        """
        counts = np.diff(self.bounds)
        made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(made)])
        starts = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], made)
        ends = starts + np.repeat(np.minimum(counts, size), made)
        return mix(stretch_hashes(self.hashes, starts, ends, _WORD_BASE) + (ends - starts).astype(np.uint64)), bounds

    def text_of(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        at = np.flatnonzero(keep)
        bounds = np.searchsorted(at, self.bounds)
        sizes = self.ends[at] - self.starts[at] + 1
        places = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(places[-1]) + np.repeat(self.starts[at] - places[:-1], sizes)
        out = np.full(places[-1], 32, np.uint8)
        solid = np.ones(places[-1], bool)
        solid[places[1:] - 1] = False
        out[solid] = self.data[source[solid]]
        # A text's last space is left out.
        ends = np.unique(places[bounds[1:][bounds[1:] > bounds[:-1]]]) - 1
        out = np.delete(out, ends)
        offsets = places[bounds] - np.searchsorted(ends, places[bounds])
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())

    def text_without(self, gone: np.ndarray) -> pa.Array:
        """Each text without the words marked ``gone`` and the white space after them; the rest as it was."""
        ends = np.append(self.starts[1:], len(self.data))
        last = self.bounds[1:][self.bounds[1:] > self.bounds[:-1]] - 1
        ends[last] = self.offsets[1:][self.bounds[1:] > self.bounds[:-1]]
        edges = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(edges, self.starts[gone], 1)
        np.add.at(edges, ends[gone], -1)
        solid = np.cumsum(edges[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(solid)])[self.offsets]
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[solid])).cast(pa.string())


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, so that arrays over them stay small."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end

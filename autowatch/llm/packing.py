"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut into pieces of its length; pieces go,
longest first, into the open sequence that they fill most tightly.  A segment
tree over the remaining capacities finds that sequence in logarithmic time.

Pieces are dealt at random into groups of some ten thousand, each packed in one
task.  A group leaves at most its last few sequences unfilled, so the total is
within a fraction of a percent of what one group of all pieces would need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm.tokens import array_encoder
from autowatch.llm.words import in_pieces

#: Pieces packed together, on average.
GROUP_PIECES = 50_000


def cut_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids, with ``end_id`` after them, in pieces of at most ``length``.

    Returns ``key, piece, start, length`` and ``token_ids`` (unsigned 32-bit,
    little-endian).  Only the first piece may be shorter than ``length``.  A
    null or empty text is one piece that holds the end token alone.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = array_encoder(tokenizer)
        for batch in in_pieces(batches, "text"):
            rows, numbers, starts, sizes, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4", copy=False)
                start, end = 0, len(found) % length or length
                for number in range(math.ceil(len(found) / length)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    sizes.append(end - start)
                    ids.append(found[start:end].tobytes())
                    start, end = end, end + length
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        pieces, f"id {kind}, piece int, start long, length long, token_ids binary").withColumnRenamed("id", key)


class OpenSequences:
    """The open sequences by remaining capacity, in a segment tree.

    Leaf ``c`` counts the sequences with room for exactly ``c`` tokens and
    each inner node the sequences below it, so the tightest fit for a piece is
    the first non-empty leaf from its length on.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.members: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.members[room].append(sequence)
        node = room + self.leaves
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``size``, and its room."""
        counts, node = self.counts, size + self.leaves
        while not counts[node]:
            while node & 1:
                node >>= 1
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not counts[2 * node])
        room = node - self.leaves
        while node:
            counts[node] -= 1
            node >>= 1
        return self.members[room].pop(), room


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, by best fit, longest piece first."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree, opened = OpenSequences(capacity), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > size:
            tree.add(found[1] - size, found[0])
    return sequence, offset


def expected_pieces(docs: DataFrame, length: int, text: str = "text") -> int:
    """About how many pieces texts are cut into, at some four bytes a token."""
    found = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.col(text))).alias("bytes")).first()
    return found["rows"] + (found["bytes"] or 0) // (4 * length)


def pack(pieces: DataFrame, expected: int, capacity: int, size: str = "length",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; all other columns stay.

    ``expected`` (about how many pieces there are) sets the number of groups of
    ``group_pieces``, each of which is held in one task: fewer for pieces that
    carry their tokens.  Sequences have no gaps from offset 0 on and hold at most
    ``capacity`` tokens; a null or longer ``size`` is an error.
    """
    groups = max(1, round(expected / group_pieces))
    taken = set(pieces.columns)
    group = next(n for n in ("group", "_group", "__group") if n not in taken)

    def packed(table: pa.Table) -> pa.Table:
        number = table.column(group)[0].as_py()
        table = table.drop_columns([group])
        sizes = table.column(size).to_numpy()
        if len(sizes) and not (sizes.min() >= 1 and sizes.max() <= capacity):
            raise ValueError(f"pieces must have 1 to {capacity} tokens")
        sequence, offset = best_fit(sizes, capacity)
        return (table.append_column("sequence_id", pa.array(sequence + (number << 32), pa.int64()))
                     .append_column("offset", pa.array(offset, pa.int64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(packed, schema + ", sequence_id long, offset long")

"""Questions about all documents' word sequences, asked and answered in packed form.

Documents are dealt into blocks of a few megabytes by a hash of their id.  A
block sends each of its hashed keys once, as numpy arrays cut by a second hash
into buckets; a bucket sees one key's entries from all blocks together, and
answers each block in the order in which it asked.  So a key that occurs in a
third of all rows adds one entry per block, not one per row, no group grows
beyond its share, and only bytes that are needed cross the network.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and keys in a bucket, on average.
BLOCK_BYTES = 3_000_000
BUCKET_KEYS = 1_000_000


def deal(docs: DataFrame, key: str, text: str, others: Sequence[str] = (),
         block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``block, id, text`` of every row, and the bytes of all texts.

    ``others`` names columns that travel along, in a struct ``rest``.

    The block comes from a hash of id and text length, so that rows which
    repeat one id are dealt out as well.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    return docs.select(
        F.pmod(F.xxhash64(F.col(key), F.octet_length(F.col(text))), F.lit(blocks)).cast("int").alias("block"),
        F.col(key).alias("id"), F.col(text).alias("text"),
        *([F.struct(*others).alias("rest")] if others else [])), size


def buckets_for(text_size: int, bucket_keys: int = BUCKET_KEYS) -> int:
    """A power of two of buckets for texts of ``text_size`` bytes (six bytes a word)."""
    return 1 << max(0, math.ceil(math.log2(max(1, text_size / 6 / bucket_keys))))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key, from the top bits of its hash."""
    if buckets == 1:
        return np.zeros(len(keys), np.int64)
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    return (keys >> shift).astype(np.int64)


def cut(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts rows by bucket and keeps their order within it, and each bucket's bounds there."""
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.int64), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

"""Near-duplicate vectors by randomised-rotation binary codes.

A vector's code is the signs of its coordinates after a random rotation; with
one stored correction factor it gives an unbiased estimate of the vector's
inner product with any other, and a bound on the estimate's error.  Pairs whose
estimate cannot reach the least cosine are passed over; all others are computed
again from the vectors themselves.

Which vectors meet is decided by the codes too.  Within a label, tables group
vectors by a few of their signs: none while the label is small, more as it
grows, with as many tables as the recall needs.  Large groups are compared in
tiles.  Equal vectors count as one, and a tile returns numbers of links and one
link per vector, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm.words import seeds
from autowatch.operators.graph import connected_components
from autowatch.session import work_dir

#: Signs in a code; vectors are padded to as many coordinates before the rotation.
CODE_BITS = 256
#: Error bound in standard deviations of the estimate.
_BOUND = 4.0
#: Share of all links that the tables find.
RECALL = 0.999
#: Vectors of a group that all its members are compared with, on average, and in one tile.
_GROUP, _TILE = 8192, 2048


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size``-dimensional vectors into the code's space."""
    bits = max(CODE_BITS, size)
    return np.linalg.qr(np.random.default_rng(17).standard_normal((bits, size)))[0].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors, and the inner product of each vector with its own code."""
    turned = vectors @ _rotation(vectors.shape[1]).T
    return turned > 0, np.abs(turned).sum(1) / math.sqrt(turned.shape[1])


def estimate(signs: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) with unit vectors (columns), and each row's error bound."""
    bits = signs.shape[1]
    turned = others @ _rotation(others.shape[1]).T
    codes = (2 * signs.astype(np.float32) - 1) / math.sqrt(bits)
    bound = _BOUND * np.sqrt(np.maximum(1 / factors ** 2 - 1, 0) / (bits - 1))
    return (codes @ turned.T) / factors[:, None], bound


def _tables(bits: int, least: float) -> int:
    """Tables of ``bits`` signs that bring together vectors of cosine ``least`` with the recall wanted."""
    meet = (1 - math.acos(least) / math.pi) ** bits
    return 1 if bits == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - meet))


def _keys(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Each vector's group in each table, from signs that the table draws."""
    out = np.zeros((tables, len(signs)), np.int64)
    for t, seed in enumerate(seeds(tables, 19) if bits else ()):
        drawn = np.random.default_rng(int(seed)).choice(signs.shape[1], bits, replace=False)
        out[t] = signs[:, drawn] @ (1 << np.arange(bits))
    return out


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links lead to, for each of ``n`` rows."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.93) -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more, in double precision.

    Returns ``key, n_links`` (other vectors linked directly), ``component_id``
    (the smallest key that links lead to, its own included) and ``kept`` (it is
    its own component's smallest), one row per input row.  Vectors that are
    null, empty, zero or hold null or non-finite numbers, and those with a null
    label, are linked with nothing; so are vectors of different length.  A row
    without a key can be linked but never names a component of others.
    """
    work_dir(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()
    values = F.col("vector")
    named = rows.select(F.col(key).alias("id"), F.col(label).alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & values.isNotNull()
             & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(values, lambda x: x != 0))
    group = ["label", "one", "two"]
    keyed = named.select("id", F.when(sound, F.col("label")).alias("label"), F.xxhash64("vector").alias("one"),
                         F.xxhash64("vector", F.lit(1)).alias("two"), "vector")
    classes = (keyed.filter("label is not null").groupBy(*group)
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                    .withColumn("size", F.size("vector"))).checkpoint()
    bits = F.greatest(F.lit(0), F.round(F.log2(F.col("n") / _GROUP))).cast("int")
    counts = classes.groupBy("label", "size").agg(F.count("*").alias("n")).select("label", "size", bits.alias("bits"))
    sized = classes.join(counts, ["label", "size"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, size = (batch.column(c).to_numpy() for c in ("bits", "size"))
            for b, d in sorted(set(zip(bits.tolist(), size.tolist()))):
                part = batch.filter(pa.array((bits == b) & (size == d)))
                x = part.column("vector").flatten().to_numpy().reshape(-1, d)
                signs, _ = encode((x / np.abs(x).max(1, keepdims=True)).astype(np.float32))
                for table, keys in enumerate(_keys(signs, b, _tables(b, least))):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("label"), part.column("size"), part.column("bits"),
                         pa.array(np.full(len(x), table), pa.int32()), pa.array(keys), *(part.column(c) for c in own)],
                        ["label", "size", "bits", "table", "key", *own])

    own = ["one", "two", "copies", "vector"]
    label_kind = rows.schema[label].dataType.simpleString()
    place = ["label", "size", "table", "key"]
    members = sized.select("label", "size", "bits", *own).mapInArrow(
        code, f"label {label_kind}, size int, bits int, table int, key long, one long, two long, copies long, vector array<double>")
    tiles = members.groupBy(*place).agg(F.ceil(F.count("*") / _TILE).cast("int").alias("tiles"))
    # Every two tiles of a group meet once; a row goes to each meeting of its own tile.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = (members.join(tiles, place).withColumn("tile", F.pmod("one", "tiles").cast("int")).withColumn("other", other)
                    .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("one", "ascending"), ("two", "ascending")]).combine_chunks()
        size, bits, at, low, high = (table.column(c)[0].as_py() for c in ("size", "bits", "table", "low", "high"))
        x = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        x = x / np.abs(x).max(1, keepdims=True)
        x /= np.sqrt((x * x).sum(1, keepdims=True))
        signs, factors = encode(x.astype(np.float32))
        earlier = _keys(signs, bits, at + 1)[:at]
        tile = table.column("tile").to_numpy()
        copies = table.column("copies").to_numpy()
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, n, linked = [], np.zeros(len(x), np.int64), []
        for i in range(0, len(left), 256):
            rows = left[i:i + 256]
            guess, bound = estimate(signs[rows], factors[rows], x[right].astype(np.float32))
            a, b = np.nonzero(guess + bound[:, None] >= least)
            a, b = rows[a], right[b]
            pairs = (a < b) if low == high else np.ones(len(a), bool)
            for keys in earlier:  # a pair counts in the first table where it meets
                pairs &= keys[a] != keys[b]
            a, b = a[pairs], b[pairs]
            for j in range(0, len(a), 50_000):
                p, q = a[j:j + 50_000], b[j:j + 50_000]
                true = np.einsum("ij,ij->i", x[p], x[q]) >= least
                links.append((p[true], q[true]))
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*links) if links else ((), ())))
        n = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        root = _roots(len(x), a, b)
        linked = np.flatnonzero(n)
        one, two = table.column("one").to_numpy(), table.column("two").to_numpy()
        return pa.table({"label": table.column("label").take(pa.array(linked)), "one": one[linked], "two": two[linked],
                         "n": n[linked].astype(np.int64), "root_one": one[root[linked]], "root_two": two[root[linked]]})

    found = (dealt.groupBy(*place, "low", "high").applyInArrow(
        compare, f"label {label_kind}, one long, two long, n long, root_one long, root_two long")).checkpoint()
    links = found.groupBy(*group).agg(F.sum("n").alias("n"))
    ids = classes.select(*group, "id")
    roots = ids.select("label", F.col("one").alias("root_one"), F.col("two").alias("root_two"), F.col("id").alias("root"))
    edges = (found.filter("one <> root_one or two <> root_two").select(*group, "root_one", "root_two").distinct()
                  .join(ids, group).join(roots, ["label", "root_one", "root_two"]).select("id", "root"))
    components = connected_components(edges, "id", "root").select(F.col("node").alias("id"), "group_id")
    answers = (classes.select(*group, "id", "copies").join(links, group, "left").join(components, "id", "left")
                      .select(*group, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("group_id", "id").alias("component_id")))
    return (keyed.drop("vector").join(answers, group, "left")
                 .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "id").alias("component_id"))
                 .withColumn("kept", F.col("component_id").eqNullSafe(F.col(key))))

"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles, and a sketch of minwise
tokens stands for the set: two sketches agree in a token as often as the sets'
Jaccard similarity.  In each of several independent trees a document descends
from the root by a few tokens that the node selects, into the child named by
each token's value.  Similar documents meet in some leaf of some tree, and the
number of trees is set by the recall wanted.  Leaves are compared exhaustively;
a large one is first branched further, and one too large for a task is dealt into
parts of which every two are compared.  Links found on sketches are confirmed
on the full sets, and linked documents form groups.

Documents with equal sets count as one throughout, so thousands of copies cost
no more than one text.  A leaf sends on only its strongest links, as a spanning
forest, never all its pairs.  Where a link of a forest is not confirmed, weaker
ones may have been left out because of it: the groups at its ends are compared
again by fresh sketches, whose forests join whole groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autowatch.llm.words import Words, in_pieces, mix, seeds
from autowatch.operators.graph import connected_components
from autowatch.session import new_run_dir, work_dir

#: Minwise tokens in a sketch.
TOKENS = 128
#: Share of all true links that the trees find, at the least similarity.
RECALL = 0.999
#: Tokens that a node selects: one, and a second one in this share of nodes.
_SECOND = 0.25
#: How far below the least similarity a sketch's estimate may lie (three standard deviations).
_MARGIN = 0.1
#: Documents of a leaf that are compared in one task, and below which none are branched.
_LEAF, _SMALL = 4096, 256
_BUCKET_ROWS = 20_000
#: Shingles that are sketched at a time, so that they stay in a processor's cache.
_CACHED = 32_000
#: How often groups are compared again where unconfirmed links kept them apart.
_AGAIN = 2


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and their bounds."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([hashes[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _sketches(hashes: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """The minwise tokens of each non-empty set, one row per set."""
    full = bounds[:-1][bounds[:-1] < bounds[1:]]
    out = np.empty((len(full), TOKENS), np.uint32)
    factors = seeds(TOKENS, seed) | np.uint64(1)
    firsts = np.flatnonzero(np.diff(full // _CACHED, prepend=-1))
    for a, b in zip(firsts, np.append(firsts[1:], len(full))):
        part = hashes[full[a]:full[b] if b < len(full) else None]
        products = np.empty_like(part)
        for j, factor in enumerate(factors):
            np.multiply(part, factor, out=products)
            out[a:b, j] = np.minimum.reduceat(products, full[a:b] - full[a]) >> np.uint64(32)
    return out


def _leaves(sketches: np.ndarray, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the leaves that each row reaches in the trees."""
    rows, leaves = [], []
    everyone = np.arange(len(sketches))
    for root in seeds(trees, 13):
        at, node = everyone, np.full(len(sketches), root)
        for _ in range(depth):
            more = np.flatnonzero((node >> np.uint64(40)) % np.uint64(1000) < int(1000 * _SECOND))
            first = (node % np.uint64(TOKENS)).astype(int)
            second = (first[more] + 1 + ((node[more] >> np.uint64(20)) % np.uint64(TOKENS - 1)).astype(int)) % TOKENS
            token = np.concatenate([first, second])
            at, node = np.concatenate([at, at[more]]), np.concatenate([node, node[more]])
            node = mix(node ^ mix((sketches[at, token].astype(np.uint64) << np.uint64(8)) + token.astype(np.uint64)))
        rows.append(at)
        leaves.append(node)
    return np.concatenate(rows), np.concatenate(leaves)


def _agreements(sketches: np.ndarray) -> np.ndarray:
    """In how many tokens each two rows agree."""
    out = np.empty((len(sketches), len(sketches)), np.uint8)
    step = max(1, 8_000_000 // (sketches.size or 1))
    for i in range(0, len(sketches), step):
        out[i:i + step] = (sketches[i:i + step, None] == sketches[None]).sum(2, dtype=np.uint8)
    return out


def strongest_links(alike: np.ndarray, least: int) -> list[tuple[int, int]]:
    """A maximum spanning forest over the links of at least ``least``, by Prim's method."""
    best, parent = np.zeros(len(alike), np.int32), np.full(len(alike), -1)
    links, node = [], 0
    for _ in range(len(alike)):
        if best[node] >= least:
            links.append((int(parent[node]), node))
        best[node] = -1
        closer = (best >= 0) & (alike[node] > best)
        best[closer], parent[closer] = alike[node][closer], node
        node = int(best.argmax())
    return links


def links_between(alike: np.ndarray, group: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The strongest links that join whole groups, as a spanning forest over these."""
    joined = np.where(group[:, None] == group[None], np.uint8(255), alike)
    return [(a, b) for a, b in strongest_links(joined, least) if group[a] != group[b]]


def _compare(sketches: np.ndarray, rows: np.ndarray, choose: Callable, node: int, level: int = 0) -> Iterator[tuple[int, int]]:
    """Links that ``choose`` takes among ``rows``: branch a large and varied node by selected tokens, else compare all."""
    own = sketches[rows]
    if len(rows) > _SMALL and level < 8:
        tokens = [(node >> 8 * i) % TOKENS for i in range(3)]
        agree = np.mean([(np.bincount(own[:, t]) ** 2.0).sum() for t in range(0, TOKENS, 8)]) / len(rows) ** 2
        if agree < 0.5:
            for t in set(tokens):
                order = np.argsort(own[:, t], kind="stable")
                for part in np.split(rows[order], np.flatnonzero(np.diff(own[order, t])) + 1):
                    if len(part) > 1:
                        yield from _compare(sketches, part, choose, int(mix(np.array([node + t], np.uint64))[0]), level + 1)
            return
    for a, b in choose(_agreements(own), rows):
        yield int(rows[a]), int(rows[b])


def _candidates(classes: DataFrame, kind: str, similarity: float) -> DataFrame:
    """``a, b``: pairs of classes whose sketches agree in about ``similarity`` of their tokens.

    With a column ``group_id``, only links between groups count.
    """
    carried = [c for c in ("id", "group_id") if c in classes.columns]
    count = classes.count()
    depth = max(1, round(math.log(max(2, count)) / math.log(64)))
    meet = (1 - (1 - similarity) * (1 - _SECOND * similarity)) ** depth
    trees = math.ceil(math.log(1 - RECALL) / math.log(1 - min(meet, 0.999)))
    least = int((similarity - _MARGIN) * TOKENS)

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("sketch")])
            rows, leaves = _leaves(sketches, trees, depth)
            short = pa.array([x.tobytes() for x in mix(sketches.astype(np.uint64)).astype(np.uint8)], pa.binary())
            for i in range(0, len(rows), 50_000):
                at = pa.array(rows[i:i + 50_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves[i:i + 50_000].view(np.int64)), short.take(at), *(batch.column(c).take(at) for c in carried)],
                    ["leaf", "sketch", *carried])

    members = classes.select("sketch", *carried).mapInArrow(
        branch, ", ".join(["leaf long, sketch binary", *(f"{c} {kind}" for c in carried)]))
    large = members.groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") > _LEAF)
    # A leaf too large for one task is dealt into parts of half a task's size, and every two parts meet in one task.
    parts = F.ceil(F.col("n") / (_LEAF // 2)).cast("int")
    own = F.pmod(F.xxhash64("leaf", "id"), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda other: other != own)
    part = F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(others, lambda other: F.least(own, other) * parts + F.greatest(own, other)))
    buckets = max(1, round(count * trees * (1 + _SECOND) ** depth / _BUCKET_ROWS))
    dealt = (members.join(large, "leaf", "left").withColumn("part", F.explode(part))
                    .select(F.when(F.col("n").isNull(), F.pmod(F.xxhash64("leaf", "part"), F.lit(buckets)))
                             .otherwise(F.xxhash64("leaf", "part")).alias("bucket"),
                            F.xxhash64("leaf", "part").alias("node"), "sketch", *carried))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("id", "ascending")]).combine_chunks()
        node = table.column("node").to_numpy()
        sketches = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("sketch")])
        edges = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
        sizes = np.diff(edges)
        group = table.column(carried[-1]).dictionary_encode().combine_chunks().indices.to_numpy()

        def choose(alike: np.ndarray, rows: np.ndarray) -> list[tuple[int, int]]:
            return links_between(alike, group[rows], least)

        twos = edges[:-1][sizes == 2]
        twos = twos[((sketches[twos] == sketches[twos + 1]).sum(1) >= least) & (group[twos] != group[twos + 1])]
        links = [np.stack([twos, twos + 1], 1)]
        for a, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if found := list(_compare(sketches, np.arange(a, a + n), choose, int(node[a]) & (1 << 62) - 1)):
                links.append(np.array(found))
        a, b = (table.column("id").take(pa.array(x)) for x in np.concatenate(links).T)
        return pa.table({"a": a, "b": b})

    found = dealt.groupBy("bucket").applyInArrow(compare, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                          similarity: float = 0.8) -> DataFrame:
    """The near-duplicate group of each document.

    Texts are lower-cased (A-Z) and cut into ``shingle``-word shingles; two are
    linked if their sets' Jaccard similarity is ``similarity`` or more.  Returns
    ``key, n_shingles, component_id`` (the smallest id that can be reached by
    links, its own included) and ``kept`` (it is its own group's smallest).

    A text with fewer words is one shingle.  Without words (null, empty) it is
    linked with nothing.  Rows that repeat one id count as one document; a row
    without an id can be linked but is never the smallest of others.
    """
    kind = docs.schema[key].dataType.simpleString()
    share = Fraction(str(similarity))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch], seed: int = 11) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            hashes, bounds = _distinct(*Words(batch.column("text"), lower=True).shingles(shingle))
            sizes = np.diff(bounds)
            sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]) for x in (hashes, mix(hashes))]
            one, two = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
            rows = iter(_sketches(hashes, bounds, seed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(one, mask=sizes == 0),
                 pa.array(two, mask=sizes == 0), pa.array([next(rows).tobytes() if n else None for n in sizes], pa.binary())],
                ["id", "n_shingles", "one", "two", "sketch"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            hashes, bounds = _distinct(*Words(batch.column("text"), lower=True).shingles(shingle))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["id", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(share.denominator * common >= share.numerator * (len(both) - common))
            yield batch.select(["a", "b"]).append_column("linked", pa.array(linked, pa.bool_()))

    def written(ids: DataFrame) -> DataFrame:
        """``ids`` as a table, whose size Spark knows: while it is small, no text is shuffled to find them."""
        path = f"{new_run_dir(docs.sparkSession, 'near-duplicates')}/ids"
        ids.write.parquet(path)
        return docs.sparkSession.read.schema(ids.schema).parquet(path)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``linked``: whether their full sets are similar enough."""
        pairs = pairs.checkpoint()
        wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        shingles = texts.join(wanted, "id", "left_semi").mapInArrow(sets, f"id {kind}, shingles binary")
        return (pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                     .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                     .select("a", "b", "x", "y").mapInArrow(confirm, f"a {kind}, b {kind}, linked boolean")).checkpoint()

    def grouped(links: DataFrame) -> DataFrame:
        """``id, group_id`` of every class."""
        groups = connected_components(links, "a", "b").select(F.col("node").alias("id"), "group_id")
        return classes.select("id").join(groups, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))

    work_dir(docs.sparkSession)
    # The set of a text is known by its size and two sums over its shingles.
    of_set = ["n_shingles", "one", "two"]
    columns = f"id {kind}, n_shingles long, one long, two long, sketch binary"
    sketched = texts.mapInArrow(sketch, columns).checkpoint()
    classes = (sketched.filter("n_shingles > 0").groupBy(*of_set)
                       .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))).filter("id is not null").checkpoint()
    checked = confirmed(_candidates(classes, kind, similarity))
    links = checked.filter("linked").select("a", "b")
    groups = grouped(links)
    for seed in range(1, _AGAIN + 1):
        # Only groups that an unconfirmed pair keeps apart can have links that a forest left out.
        apart = (checked.filter("not linked").join(groups.toDF("a", "of_a"), "a").join(groups.toDF("b", "of_b"), "b")
                        .filter("of_a <> of_b").select(F.explode(F.array("of_a", "of_b")).alias("group_id")).distinct())
        again = groups.join(apart, "group_id", "left_semi").select("id", "group_id")
        again = written(again)
        if again.isEmpty():
            break
        fresh = (texts.join(again, "id", "left_semi").mapInArrow(partial(sketch, seed=100 + seed), columns)
                      .groupBy("id").agg(F.first("sketch").alias("sketch")).join(again, "id").checkpoint())
        checked = confirmed(_candidates(fresh, kind, similarity))
        links = links.union(checked.filter("linked").select("a", "b"))
        groups = grouped(links)
    named = (classes.join(groups, "id", "left")
                    .select(*of_set, F.col("group_id").alias("component_id")))
    return (sketched.drop("sketch").join(named, of_set, "left")
                    .select(F.col("id").alias(key), "n_shingles",
                            F.coalesce("component_id", "id").alias("component_id"))
                    .withColumn("kept", F.col("component_id").eqNullSafe(F.col(key))))

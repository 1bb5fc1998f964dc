"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from autowatch.llm import lexical_search
from autowatch.llm.lexical_search import K2Treap, best_columns, search

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER)))


def plain_search(docs, items, top):
    held = [(key, terms(text)) for key, text in docs]
    held = [(key, t) for key, t in held if t]
    n, total = len(held), sum(t.total() for _, t in held)
    df = Counter(term for _, t in held for term in t)
    found = []
    for item, text in set(items):
        scores = []
        for key, t in held:
            m = 75 + 25 * t.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                        * (1_000_000_000 * t[term] // (1000 * t[term] + 12 * m)) for term, times in terms(text).items() if t[term])
            if score > 0:
                scores.append((-score, key is not None, key or 0, key))
        found += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block_bytes", [1_000_000, 150])
def test_best_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(2)
    texts = [None, "", "--", "Été-no 7", "a_b A"] + [
        " ".join(f"W{w}" for w in rng.geometric(.05, rng.integers(1, 60))) for _ in range(150)]
    # Repeated and missing keys, exact copies, and columns named like the operator's.
    docs = [(None if i % 40 == 9 else i // 2 if i % 3 else i, t) for i, t in enumerate(texts + texts[60:90] * 4)]
    items = [(i, texts[j]) for i, j in enumerate((0, 1, 3, 4, 70, 71, 72))] + [(6, texts[72]), (3, "w1 w1 W1, w2"), (None, "w3")]
    found = search(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, id long, score long").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_search(docs, items, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(none, item).collect() == []
    assert search(none.withColumnRenamed("doc_id", "x"), item.limit(0), key="x").collect() == []
    assert search(item.withColumnRenamed("item_id", "doc_id"), item.limit(0)).collect() == []


def test_best_columns_of_a_sparse_grid():
    rng = np.random.default_rng(8)
    grid = rng.integers(1, 1000, (37, 300)) * (rng.random((37, 300)) < .2)
    treap = K2Treap(*np.nonzero(grid), grid[np.nonzero(grid)])
    item, row = np.nonzero(rng.random((9, 37)) < .3)
    weight = rng.integers(0, 50, len(item))
    sums = np.zeros((9, 300), np.int64)
    np.add.at(sums, item, weight[:, None] * grid[row])
    least = np.zeros(9, np.int64)
    least[4] = sums[4].max()
    found = list(zip(*(x.tolist() for x in best_columns(treap, item, row, weight, least, 12))))
    expected = [(i, c, s) for i in range(9) for s, c in sorted(((int(s), c) for c, s in enumerate(sums[i]) if s > 0),
                                                               key=lambda x: (-x[0], x[1]))[:12]
                if i != 4 or s == sums[4].max()]
    assert sorted(found) == sorted(expected)

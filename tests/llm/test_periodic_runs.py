"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest

from autowatch.llm.periodic_runs import RangeMinimum, SuffixTree, collapse_runs


def plain_runs(w):
    """Every maximal stretch with four periods or more and six words or more: start, length, smallest period."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "x " + "a b c " * 4, "é  é\té\né é é é", "a " * 3000,
            ("p q r s t " * 9 + "a b " * 7) * 5]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(5, 80):
            root = rng.choices("abc", k=rng.randint(1, 6))
            words += (root * 8)[:rng.randint(1, len(root) * 7)]
        made.append(" ".join(words))
    return made


def test_runs_and_collapsed_texts(spark, texts):
    # Repeated and missing keys, and columns named like those that the operator makes.
    rows = [(None if i % 7 == 0 else i // 2, t, i, f"r{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, runs string").repartition(3)
    found = collapse_runs(docs.withColumnRenamed("runs", "rest"), others=["id", "rest"]).collect()
    assert sorted(r.id for r in found) == list(range(len(texts)))
    for r in found:
        words = (texts[r.id] or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, texts[r.id]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.doc_id == rows[r.id][0] and r.rest == f"r{r.id}"


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_tree_finds_common_beginnings_and_orders():
    rng = np.random.default_rng(3)
    for n in (1, 2, 40, 700):
        symbols = np.append(rng.integers(1, 4, n), 0)
        tree = SuffixTree(symbols)
        suffixes = [tuple(symbols[i:]) for i in range(n + 1)]
        assert np.argsort(tree.ranks(np.arange(4))).tolist() == sorted(range(n + 1), key=suffixes.__getitem__)
        a, b = rng.integers(0, n + 1, (2, 300))
        a, b = a[a != b], b[a != b]
        expected = [next(k for k in range(n + 1) if suffixes[i][k] != suffixes[j][k]) for i, j in zip(a, b)]
        assert tree.common(a, b).tolist() == expected


def test_range_minimum():
    values = np.random.default_rng(4).integers(0, 1000, 333)
    first, last = np.triu_indices(len(values))
    assert (RangeMinimum(values)(first, last) == [values[a:b + 1].min() for a, b in zip(first, last)]).all()

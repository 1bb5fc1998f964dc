"""Licence phrases and notices against a plain comparison of every block with every wording."""

import random
import re

import pytest

from autowatch.llm.licenses import NOTICES, PHRASES, find_notices, label_documents
from autowatch.llm.queries import licensed_documents

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def plain_notices(text, share):
    found = set()
    words = split(text)
    for label, notice in NOTICES:
        own = split(notice)
        span = 8
        while span < len(own):
            span *= 2
        for start in range(0, max(1, len(words) - span), span):
            block = words[start:start + 2 * span]
            part = len(set(own) & set(block)) / len(set(own))
            if part >= share:
                found.add((label, start, len(block), round(part, 9)))
    return found


def plain_places(text):
    words = split(text)
    return [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
            if words[i:i + len(phrase.split())] == phrase.split()]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    filler = [w for _, notice in NOTICES for w in notice.split()] + [f"w{i}" for i in range(60)]
    made = [None, "", "...", "MIT License", "The MIT\nLICENSE, or the GNU General Public License; MIT license", "É mit licenses",
            "CC BY-NC 4.0", "Licensed under CC BY-NC 4.0."]
    for _ in range(120):
        label, notice = rng.choice(NOTICES)
        words = notice.split()
        kept = [w for w in words if rng.random() < rng.choice([1, .9, .8, .7])]
        made.append(" ".join(rng.choices(filler, k=rng.randint(0, 90)) + kept + rng.choices(filler, k=rng.randint(0, 90))))
    return made


@pytest.mark.parametrize("share", [0.6, 0.8, 1.0])
def test_every_block_over_the_share_is_found(spark, texts, share):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.label, r.start, r.length, round(r.share, 9)) for r in find_notices(docs, share=share).collect()}
    assert found == {(i, *hit) for i, t in enumerate(texts) for hit in plain_notices(t, share)}


def test_one_row_for_each_row(spark, texts):
    # Missing and repeated keys with different texts, and columns that clash with the operator's.
    rows = [(None if i % 5 == 0 else i // 3, t, i, "x") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, words long, text_hash string").repartition(3)
    found = [(r.doc_id, r.n_words, [tuple(p) for p in r.places], r.labels, round(r.score, 9))
             for r in label_documents(docs).collect()]
    expected = []
    for key, text, *_ in rows:
        places, notices = plain_places(text), plain_notices(text, 0.8)
        expected.append((key, len(split(text)), places, sorted({x[1] for x in places} | {x[0] for x in notices}),
                         1.0 if places else max((x[3] for x in notices), default=0.0)))
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_query_counts_places(spark, tmp_path):
    rows = [(1, "MIT License and Apache License, MIT license"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in licensed_documents(spark, str(tmp_path)).collect()}
    assert found == {1: (7, 3, 0, 5, "apache,mit", "apache,mit", 1.0), 2: (0, 0, None, None, "", "", 0.0)}

"""Each operator on small rows made up for the test, odd ones included, against a plain version of its rule."""

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from autowatch.llm import (bpe, language_model, near_duplicates, packing, substrings, toxicity, vectors,
                           warc, web_text)
from autowatch.llm.tokens import encoder, tokenizer_file
from autowatch.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed, kinds=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, kinds, n))


@pytest.fixture(scope="module")
def texts():
    passage, long = words(60, 1), words(3000, 2)
    rows = [None, "", " \n\t ", "one", "one", "A b", "a B", words(40, 3) + " " + passage, passage + "\n\n" + words(30, 4),
            long, long, long + " more", "é ü " * 50, "x" * 5000, words(200, 5), words(200, 6)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 7, i, "c", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, id long, bucket string, rest string").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_words_are_cut_at_ascii_space():
    column = pa.chunked_array([["a b", None, ""], [" é x \v y", "Ab"]])
    found = Words(column, lower=True)
    assert np.diff(found.bounds).tolist() == [2, 0, 0, 2, 1]
    assert found.text_of(np.ones(5, bool)).to_pylist() == ["a b", "", "", "é x y", "ab"]
    assert found.hashes[0] != found.hashes[1]


def test_repeated_passages(docs, texts):
    got = by_id(substrings.remove_repeats(docs, length=35, others=["rest", "id"]))
    split = {k: WORD.findall(t or "") for k, t in texts.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    assert len(got) == len(texts)
    for k, w in split.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        assert got[k].kept == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[k].n_words, got[k].n_removed, got[k].id) == (len(w), len(gone), k)
        assert {i for r in got[k].removed for i in range(r.start, r.end)} == gone
    spaced = by_id(substrings.remove_repeats(docs, length=35, one_space=False))
    assert all(spaced[k].kept == (t or "") for k, t in texts.items() if not got[k].n_removed)


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    assert substrings.remove_repeats(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert language_model.score(none, F.lit(True)).count() == 0
    assert bpe.encode_texts(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    pieces = packing.cut_documents(none, tokenizer_file("byte_bpe_50k.json"), 16, 2)
    assert packing.pack(pieces, 0, 16).count() == 0


def test_packing_has_no_gaps(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    got = packing.pack(packing.cut_documents(docs, path, 64, 2), len(texts), 64).collect()
    whole, own = Tokenizer.from_file(path), {}
    for r in sorted(got, key=lambda r: r.piece):
        assert r.start == len(own.get(r.doc_id, [])) and (r.piece == 0 or r.length == 64)
        own.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    assert own == {k: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for k, t in texts.items()}
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1 + sum(ends.values()) / 64 * 1.05


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_encoders_match_the_library(docs, texts):
    odd = ["<|endoftext|>a<|endoftext|", "İ ΑΣ ΣΑΣ", "don't 12", "\x1c\x85　a", "aaaaaaa", "é", ""]
    for name, ids in (("byte_bpe_50k.json", encoder(tokenizer_file("byte_bpe_50k.json"))),
                      ("word_bpe_49k.json", lambda t: bpe.vocabulary(tokenizer_file("word_bpe_49k.json")).encode([t])[0].tolist())):
        library = Tokenizer.from_file(tokenizer_file(name))
        assert [ids(t) for t in odd] == [library.encode(t, add_special_tokens=False).ids for t in odd]
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(bpe.decode_ids(bpe.encode_texts(docs, path), path))
    for k, t in texts.items():
        want = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k].token_ids, "<u4").tolist() == want
        assert got[k].decoded == library.decode(want, skip_special_tokens=False)


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [None, "", "x", "X", "only two", "a b c"]
    for group in range(12):
        base = words(120, group, 5000).split()
        for copy in range(6):
            own = list(base)
            for at in rng.choice(len(own), copy * 2, replace=False):
                own[at] = f"edit{group}-{copy}-{at}"
            rows.append(" ".join(own))
    rows += [rows[8]] * 40
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    split = [WORD.findall((t or "").lower()) for t in rows]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for w in split]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    got = by_id(near_duplicates.group_near_duplicates(df, shingle=2))
    assert [got[i].component_id for i in range(len(rows))] == label
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert all(got[i].kept == (label[i] == i) for i in range(len(rows)))


def test_links_join_whole_groups_by_the_strongest():
    alike = np.array([[9, 8, 7, 6], [8, 9, 5, 1], [7, 5, 9, 3], [6, 1, 3, 9]], np.uint8)
    links = near_duplicates.links_between(alike, np.array([0, 1, 2, 2]), 5)
    assert {frozenset(x) for x in links} == {frozenset((0, 1)), frozenset((0, 2))}


def test_weaker_links_beside_unconfirmed_ones_are_found(spark):
    # Each text keeps another part of one passage, so most pairs lie just above or below the threshold.
    base, rng = words(300, 77, 10**6).split(), np.random.default_rng(8)
    rows = [" ".join(w if keep else f"own{i}-{j}" for j, (w, keep) in enumerate(zip(base, rng.random(300) > 0.055)))
            for i in range(60)]
    sets = [set(zip(w, w[1:])) for w in map(str.split, rows)]
    label = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    assert 1 < len(set(label)) < 60
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(near_duplicates.group_near_duplicates(df, shingle=2))
    assert [got[i].component_id for i in range(60)] == label


def test_pairs_are_found_in_leaves_too_large_for_a_task(spark, monkeypatch):
    # Made-up sketches that share a template; every two neighbours are near-duplicates.
    monkeypatch.setattr(near_duplicates, "_LEAF", 256)
    rng, size = np.random.default_rng(4), (1000, near_duplicates.TOKENS)
    own = np.where(rng.random(size) < 0.775, rng.integers(0, 2**32, size[1]), rng.integers(0, 2**32, size)).astype(np.uint32)
    twin = np.where(rng.random(size) < 0.12, rng.integers(0, 2**32, size), own).astype(np.uint32)
    rows = [(2 * i + j, x[i].tobytes()) for i in range(1000) for j, x in enumerate((own, twin))]
    classes = spark.createDataFrame(rows, "id long, sketch binary")
    found = {(r.a, r.b) for r in near_duplicates._candidates(classes, "bigint", 0.8).collect()}
    assert sum((2 * i, 2 * i + 1) in found for i in range(1000)) >= 998


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    rows = [[float(x) for x in b + rng.standard_normal(16) * 0.12] for b in base for _ in range(5)]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0] * 8, rows[0], rows[0], [2 * x for x in rows[0]]]
    labels = [i % 3 if i < 200 else 0 for i in range(len(rows))]
    labels[1] = None
    df = spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(zip(rows, labels))], "vec_id long, embedding array<double>, label int")
    good = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v) and n is not None
            for v, n in zip(rows, labels)]
    unit = [np.array(v) / np.linalg.norm(v) if g else None for v, g in zip(rows, good)]
    linked = [[j for j in range(len(rows)) if j != i and good[i] and good[j] and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93]
              for i in range(len(rows))]
    monkeypatch.setattr(vectors, "_TILE", 16)
    for group in (8192, 16):
        monkeypatch.setattr(vectors, "_GROUP", group)
        got = by_id(vectors.link_vectors(df), "vec_id")
        wrong = sum(got[i].n_links != len(linked[i]) for i in range(len(rows)))
        assert wrong <= (0 if group == 8192 else 0.05 * len(rows))
        assert all(got[i].component_id <= min([i, *linked[i]]) for i in range(len(rows))) or group == 16


def test_captures_come_back(spark, tmp_path):
    # Made-up pages; one holds what looks like a record.
    html = [None, "", "same", "same", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n\r\n", "é" * 1000, "same"]
    urls = ["http://a.example/x?y#z", None, "", "no url", "http://b.example/\r\nX: y", "//c.example", "http://d.example"]
    df = spark.createDataFrame(list(zip(range(7), urls, html)), "page_id long, url string, html string")
    warc.write_captures(df, f"{tmp_path}/w", file_captures=2)
    got = {int(r.key): r for r in warc.read_captures(spark, f"{tmp_path}/w").select(
        "*", warc.field(F.col("metadata.content"), "key").alias("key"), warc.field(F.col("metadata.content"), "revisits-key").alias("to")).collect()}
    assert {k: r.to for k, r in got.items()} == {0: "1", 1: None, 2: "6", 3: "6", 4: None, 5: None, 6: None}
    for k, r in got.items():
        body = (html[k] or "").encode()
        assert r.response.digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert bytes(r.response.content) == (b"" if r.to else body) and r.request.head.startswith("GET ")
        assert r.response.refers_to_uri == (got[int(r.to)].response.uri if r.to else None)


def test_pages_with_one_key_stay_apart(spark, tmp_path):
    # Made-up rows: key 1 with two payloads, each of which a later key repeats; key 3 twice over.
    rows = [(1, "http://a.example", "x"), (1, "http://a.example", "y"), (2, "http://b.example", "x"), (3, "http://c.example", "y"),
            (3, "http://c.example", "y")]
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = warc.read_captures(spark, f"{tmp_path}/w").select("response.type", "response.uri", "response.refers_to_uri").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("revisit", "http://a.example", "http://b.example"), ("revisit", "http://a.example", "http://c.example"),
        ("response", "http://b.example", None), *[("response", "http://c.example", None)] * 2], key=str)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_captures(none, f"{tmp_path}/none")
    assert warc.read_captures(spark, f"{tmp_path}/none").count() == 0


def test_main_text_without_the_rest(spark):
    # Made-up pages of one host, one without a host, and broken ones.
    page = ('<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="post p{0}"><h1>Head {0}</h1>'
            '<p>One &amp; two<br>three <b>bold</b></p><script>var a="</p>"</script><div class="ad">buy</div><p>Last {1}</p></div>'
            '<div class="comments"><p>me too, and much more than the article has to say about it</p></div><footer>f</footer>')
    rows = [(1, "http://h.example/1", page.format(1, "a")), (2, "http://h.example/2", page.format(2, "b")),
            (3, None, page.format(3, "c")), (4, "http://h.example/4", None), (5, "::", "<p>loose"), (6, "http://h.example/", "<div class='x")]
    got = by_id(web_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    for i, last in ((1, "a"), (2, "b"), (3, "c")):
        assert got[i].text == f"Head {i}\nOne & two three bold\nLast {last}"
    assert got[4].text == "" and got[6].text == ""


def page_text(page, path=None):
    return web_text.text_at(web_text.read_blocks(page), path)


def test_main_text_is_whole():
    # Made-up pages with text beside the largest container.
    long = "<p>" + "Body text. " * 40 + "</p>"
    body = ("Body text. " * 40).strip()
    parts = f'<h1>Title</h1><div class="lead">Lead</div><div class="body">{long}</div>'
    page = f"<body><div>Site name</div><article>{parts}</article></body>"
    assert page_text(page) == page_text(page, "page>body>article>div.body") == page_text(page, "page>body>article>div.lead") == f"Title\nLead\n{body}"
    assert page_text(f"<body><div class=post><p>Before</p><ul><li>{long}</ul><p>After</p></div></body>") == f"Before\n{body}\nAfter"
    assert page_text(f"<p>Before<div class=a>{long}</div><div class=b>After</div>") == f"Before\n{body}\nAfter"


def test_parts_named_after_their_subject_stay():
    # Made-up pages with icons, sections named after what they tell of, and adverts in paragraphs.
    page = ('<body><div>Site name</div><article><h1 id="search">Search</h1><svg class=i /><p>One<svg viewBox="0 0 1 1"/> two, and more of it.</p>'
            '<svg><text>drawn</text></svg><section class="share-prices"><p>Prices rose.</p></section><section id="related-work"><p>Others did too.'
            '</p></section><p class="advert">Buy<p>Last.</p><div class="share-buttons">Share</div><div class="related-posts">More</div></article></body>')
    want = "Search\nOne two, and more of it.\nPrices rose.\nOthers did too.\nLast."
    assert page_text(page) == page_text(page, "page>body") == want
    assert page_text("<body><div>Site name</div><div><p>No article here.</p></div></body>", "page>body") == "Site name\nNo article here."


def test_wrappers_keep_their_article():
    # Made-up pages whose wrappers are named after what stands beside the article.
    long = "<p>" + "Body text. " * 40 + "</p>"
    body = ("Body text. " * 40).strip()
    parts = f'<h1>Title</h1><div class="lead">Lead</div><div class="body">{long}</div>'
    comments = '<div id="comments" class="comments-area"><article class="comment-body">' + long * 3 + "</article></div>"
    for name in ("content-sidebar-wrap", "with-sidebar", "no-comments", "has-header"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{name}"><{tag}>{parts}</{tag}><div class="sidebar">Ads</div></div>{comments}</body>'
            assert page_text(page) == f"Title\nLead\n{body}"
    assert page_text(f"<body><form id=page><div>{long}</div><div class=site-footer>end</div></form></body>") == body


def test_places_of_sequences_match_bisection():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 5000):
        keys = np.unique(rng.integers(0, 4 * n, n).astype(np.uint64) << np.uint64(20))
        wanted = np.concatenate([keys, rng.integers(0, 4 * n, 1000).astype(np.uint64) << np.uint64(20)])
        (at, found), (true_at, true) = toxicity._Places(keys).find(wanted), toxicity._find(keys, wanted)
        assert (found == true).all() and (at[true] == true_at[true]).all()


def test_sketches_in_parts_match_the_definition(monkeypatch):
    rng = np.random.default_rng(4)
    sizes = np.array([0, 3, 40, 0, 1, 9, 200, 5, 0])
    hashes, bounds = rng.integers(0, 2**63, sizes.sum()).astype(np.uint64), np.concatenate([[0], np.cumsum(sizes)])
    factors = near_duplicates.seeds(near_duplicates.TOKENS, 11) | np.uint64(1)
    want = [[int((hashes[a:b] * f).min()) >> 32 for f in factors] for a, b in zip(bounds, bounds[1:]) if a < b]
    for cached in (1, 16, 10**6):
        monkeypatch.setattr(near_duplicates, "_CACHED", cached)
        assert near_duplicates._sketches(hashes, bounds, 11).tolist() == want


def test_toxic_texts_are_told_apart(spark):
    # Made-up words stand for insults: stems with changing endings.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        own = words(80, i, 300).split()
        if i % 4 == 0:
            for at in rng.choice(80, 5, replace=False):
                own[at] = "grobix" + "aeiou"[rng.integers(5)] + "nrst"[rng.integers(4)]
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (600, None, None), (601, "", 1)], "doc_id long, text string, toxic int")
    models = toxicity.fit(df, df.filter("doc_id % 5 <> 0"))
    got = by_id(toxicity.score(df, models))
    held = [(got[i].score >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]
    assert np.mean(held) > 0.95 and 0 <= got[600].score == got[601].score <= 1
    left = toxicity.without_toxic(df, models)
    assert left.schema == df.schema and 420 <= left.count() <= 480


def test_log_probabilities_match_counts(docs, texts):
    got = by_id(language_model.score(docs, F.col("doc_id") % 3 != 0, prior=30.0))
    low = {k: [*WORD.findall((t or "").lower()), None] for k, t in texts.items()}
    counts = Counter(w for k, v in low.items() if k % 3 for w in v)
    pairs = Counter(p for k, v in low.items() if k % 3 for p in zip([None, *v], v))
    n, kinds = sum(counts.values()), len(counts)
    once, twice = (sum(c == i for c in counts.values()) for i in (1, 2))
    cut = min(0.9, max(0.1, once / (once + 2 * twice)))
    for k, v in low.items():
        base = sum(np.log10((counts[w] + 1) / (n + kinds + 1)) for w in v)
        alone = [(counts[w] - cut if counts[w] else cut * kinds) / n for w in v]
        own = sum(np.log10((pairs[a, w] + 30 * p) / (counts[a] + 30)) for a, w, p in zip([None, *v], v, alone))
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(v), sum(counts[w] > 0 for w in v), n)
        assert abs(got[k].base_score - base) < 1e-6 * len(v) and abs(got[k].score - own) < 0.02 * len(v)


def test_corpus_pipeline_keeps_columns(spark, tmp_path):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.count() > 0 and docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024


def test_one_copy_stays_whole_without_usable_ids(spark, tmp_path):
    import corpus_pipeline

    # Made-up documents, each stored several times: under one id, without an id, and both.
    a, b, c, d = (words(80, 900 + i, 10**6) for i in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (5, c), (4, c), (4, c), (1, d), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    kept.write.parquet(f"{tmp_path}/kept")
    left = corpus_pipeline.cut_repeats(spark, spark.read.parquet(f"{tmp_path}/kept"), "").collect()
    assert Counter((r.doc_id, r.text or "") for r in left) == Counter([(1, a), (None, b), (4, c), (1, d), (None, "")])

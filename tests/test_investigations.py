import csv
import io
from collections import Counter, defaultdict

import pytest

from autowatch.operators.graph import connected_components
from autowatch.plans import investigations as inv
from autowatch.sources.dictionary import extract_dictionary
from autowatch.sources.tables import read_table
from tests.conftest import assert_same


def test_dictionary_matches_sql(spark, medium):
    assert_same(inv.extract_dictionary(spark, medium), medium, inv.EXTRACT_DICTIONARY_SQL)


@pytest.mark.parametrize("eol", ["\n", "\r\n"])
def test_dictionary_rules(spark, eol):
    text = eol.join([
        "Free text before the table.",
        "Field#  Name         Type/Size  Description",
        "------  ----------   ---------  -------------------------------",
        "1       CASE NUMBER  CHAR(10)   Identifier of the case",
        "2       MAKE         CHAR(25)   Maker of the vehicle,",
        "                                continued on a second line",
        "3       NOTE         CHAR(80)   Has a  double space", ""])
    docs = spark.createDataFrame([(1, "X.txt", text), (2, "Y.txt", "no table here")],
                                 "doc_id bigint, doc_name string, text string")
    got = [(r.doc_id, r.pos, r.name) for r in extract_dictionary(docs).orderBy("doc_id", "pos").collect()]
    assert got == [(1, 1, "CASE NUMBER"), (1, 2, "MAKE")]
    lines = spark.createDataFrame([(1, "a\tb\tc")], "line_id bigint, line string")
    with pytest.raises(inv.DictionaryError):
        inv.parse_lines(lines, [])


def _python_fields(line):
    return next(csv.reader(io.StringIO(line.rstrip("\r")), delimiter="\t", quotechar='"'))


def test_width_check_against_python(spark):
    from tests.conftest import data_dir
    large = data_dir("sf0.1")
    width = 11
    lines = read_table(spark, large, "investigation_lines").collect()
    want = sorted((r.line_id, len(_python_fields(r.line)), width) for r in lines
                  if len(_python_fields(r.line)) != width)
    got = sorted(tuple(r) for r in inv.investigation_width_check(spark, large).collect())
    assert got == want and got


def test_load_against_python(spark, medium):
    names = [r.name for r in inv.extract_dictionary(spark, medium).filter("doc_id = 1").orderBy("pos").collect()]
    lines = read_table(spark, medium, "investigation_lines").collect()
    want = []
    for r in lines:
        f = _python_fields(r.line)
        f = (f + [None] * len(names))[:len(names)]
        want.append(tuple(None if v in inv.NULL_TOKENS else v for v in f))
    got = [tuple(r) for r in inv.load_investigations(spark, medium).collect()]
    key = lambda t: tuple("" if v is None else v for v in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_zip_round_trip(spark, medium):
    got = sorted((r.archive, r.member, r.line_no, r.line)
                 for r in inv.investigations_zip_round_trip(spark, medium).collect())
    lines = sorted(read_table(spark, medium, "investigation_lines").collect(), key=lambda r: r.line_id)
    n = defaultdict(int)
    want = []
    for r in lines:
        n[(r.archive, r.member)] += 1
        want.append((r.archive, r.member, n[(r.archive, r.member)], r.line))
    assert got == sorted(want)


def test_links_and_durations_against_python(spark, medium):
    import datetime as dt
    rows = [r.asDict() for r in inv.load_investigations(spark, medium).collect()]
    cases = defaultdict(set)
    for r in rows:
        try:
            o = dt.datetime.strptime(r["ODATE"], "%Y%m%d").date()
            c = dt.datetime.strptime(r["CDATE"], "%Y%m%d").date()
        except (TypeError, ValueError):
            continue
        if c >= o and r["COMPNAME"] is not None and len(r["ODATE"]) == 8 and len(r["CDATE"]) == 8:
            cases[r["COMPNAME"]].add((r[inv.ACTION], r["ODATE"], r["CDATE"], (c - o).days))
    want = {k: (len(v), sum(x[3] for x in v) / len(v), max(x[3] for x in v)) for k, v in cases.items()}
    got = {r.COMPNAME: (r.cases, r.mean_days, r.max_days)
           for r in inv.investigation_durations(spark, medium).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 and got[k][2] == want[k][2]
    recalls = read_table(spark, medium, "recalls").collect()
    per_campaign = Counter(r.NHTSACampaignNumber for r in recalls)
    pairs = {(r[inv.ACTION], r["CAMPNO"]) for r in rows if r[inv.ACTION] and r["CAMPNO"]}
    got = {(r.action, r.campaign): r.recall_rows
           for r in inv.campaign_investigation_links(spark, medium).collect()}
    assert got == {p: per_campaign.get(p[1], 0) for p in pairs}


def test_components_against_union_find(spark, medium):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "g")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.group_id for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "h": "a", "d": "d", "e": "d", "f": "f"}
    groups = inv.case_link_groups(spark, medium).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    recalls = read_table(spark, medium, "recalls").collect()
    rows = [r.asDict() for r in inv.load_investigations(spark, medium).collect()]
    es = [("C:" + r.NHTSACampaignNumber, "A:" + r.NHTSAActionNumber) for r in recalls
          if r.NHTSACampaignNumber and r.NHTSAActionNumber]
    es += [("A:" + r[inv.ACTION], "C:" + r["CAMPNO"]) for r in rows if r[inv.ACTION] and r["CAMPNO"]]
    for a, b in es:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in list(parent):
        comp[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}
    assert {r.node: (r.group_id, r.group_size) for r in groups} == want


def test_load_fails_on_a_width_mismatch(spark):
    # Made-up dictionary naming two fields, and three-field lines.
    text = "\n".join([
        "Field#  Name         Type/Size  Description",
        "------  ----------   ---------  -------------------------------",
        "1       CASE NUMBER  CHAR(10)   Identifier of the case",
        "2       MAKE         CHAR(25)   Maker of the vehicle", ""])
    docs = spark.createDataFrame([(1, "INV.txt", text)], "doc_id bigint, doc_name string, text string")
    lines = spark.createDataFrame([(1, "a\tb\tc"), (2, "d\te\tf")], "line_id bigint, line string")
    with pytest.raises(inv.DictionaryError):
        inv.load_investigations_from(lines, docs)
    ok = spark.createDataFrame([(1, "a\tb"), (2, "c\td"), (3, "e")], "line_id bigint, line string")
    assert sorted(tuple("" if v is None else v for v in r)
                  for r in inv.load_investigations_from(ok, docs).collect()) == [
        ("a", "b"), ("c", "d"), ("e", "")]

"""Shared fixtures: one local Spark session and the table folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
_REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, _REPO)
# Python workers must import the library and the test modules (test doubles
# are pickled by reference).
os.environ["PYTHONPATH"] = os.pathsep.join(
    [_REPO, os.path.join(_REPO, "tests")] + [p for p in [os.environ.get("PYTHONPATH")] if p])


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from autowatch.session import get_spark
    s = get_spark("autowatch-tests", master="local[4]", shuffle_partitions=8,
                  extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="autowatch-test-"))
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duck_rows(root: str, sql: str, tables=None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(root) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(df, root: str, sql: str):
    got = normalize([tuple(r) for r in df.collect()])
    want = normalize(duck_rows(root, sql))
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)


def assert_same_json(df, root: str, sql: str, json_cols):
    """Like assert_same, with the named columns compared as JSON values."""
    import json

    idx = [df.columns.index(c) for c in json_cols]

    def fix(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in idx:
                if r[i] is not None:
                    r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
            out.append(tuple(r))
        return out

    got = normalize(fix([tuple(r) for r in df.collect()]))
    want = normalize(fix(duck_rows(root, sql)))
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)

"""Jobs over time, on stored tables against SQL and on small rows made up for the test."""

import datetime as dt
import json
import random

import pytest

from autowatch.operators import replies, spellings
from autowatch.plans import rates
from autowatch.schemas import RESPONSE_SCHEMA
from tests.conftest import  normalize


def reply(i, at, numbers, model="M", status=200, endpoint="complaints"):
    body = json.dumps({"results": [{"odiNumber": n, "summary": "s"} for n in numbers]}) if status == 200 else None
    return (i, endpoint, "2020", "A", model, None, "u", status, 1, body, None, at)


def day(n, hour=0):
    return dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_changing_keys_are_drawn_more_often(spark):
    # Key i of 40 changed at i of its 39 later replies.
    rows = [reply(100 * i + t, day(t), [min(i, t)], f"K{i:02}") for i in range(40) for t in range(40)]
    keys = spark.createDataFrame([("2020", "A", f"K{i:02}") for i in range(41)], "modelYear string, make string, model string")
    found = replies.change_rates(keys, replies.complete_lists(spark.createDataFrame(rows, RESPONSE_SCHEMA).repartition(5))).cache()
    by_key = {r.model: r for r in found.collect()}
    assert [(by_key[f"K{i:02}"].replies, by_key[f"K{i:02}"].changes) for i in (0, 7, 39, 40)] == [(40, 0), (40, 7), (40, 39), (0, 0)]
    rising = [by_key[f"K{i:02}"].rate for i in range(40)]
    assert rising == sorted(set(rising)) and rising[0] > 0 and by_key["K40"].rate > 0

    def draw(seed, rows=found):
        return {r.model for r in replies.weighted_sample(rows, replies.VEHICLE_KEY, "rate", 8, seed).collect()}

    assert draw("a") == draw("a", found.repartition(7)) and len(draw("a")) == 8
    drawn = [m for seed in range(25) for m in draw(str(seed))]
    assert sum(m >= "K20" for m in drawn) > 2 * sum(m < "K20" for m in drawn)
    assert len(replies.weighted_sample(found, replies.VEHICLE_KEY, "rate", 99, "a").collect()) == 41


def test_added_and_retyped_fields_show(spark):
    bodies = {1: '{"results": [{"a": 1, "o": {"x": 1, "x": 2}}, {"a": "1", "A": null}, 7, "{}"]}', 2: '{"results": [{"a": 1, "a": true}]}',
              3: '{"results": [{"b": []}]}', 4: '{"Results": [{"c": 1}]}', 5: "cut {"}
    rows = [(i, "recalls", 200, b, day(0 if i == 1 else 40)) for i, b in bodies.items()]
    df = spark.createDataFrame(rows + rows[:1], "response_id long, endpoint string, status int, body string, fetched_at timestamp")
    found = {(r.month, r.field): (r.records, r.present, r.types, r.first_month)
             for r in replies.payload_fields(replies.field_counts(df)).collect()}
    assert found == {("2026-01", "a"): (2, 2, "number,string", "2026-01"), ("2026-01", "A"): (2, 1, "null", "2026-01"),
                     ("2026-01", "o"): (2, 1, "object", "2026-01"), ("2026-02", "a"): (2, 1, "boolean", "2026-01"),
                     ("2026-02", "b"): (2, 1, "array", "2026-02")}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("share", [2, 5])
def test_no_close_spelling_is_missing(spark, share):
    rng = random.Random(share)
    made = {"", " ", "A", "a", "MERCEDES BENZ", "MERCEDES-BENZ", "mercedes-benz ", "AAAAAAAAAA", "AAAAABAAAA", "É1"}
    for _ in range(60):
        word = rng.choices("ABÉ", k=rng.randint(1, 14))
        for _ in range(3):
            made.add("".join(word))
            word[rng.randrange(len(word))] = rng.choice(["", "A", "b", "BA"])
            word = word or ["A"]
    uses = spark.createDataFrame([(w,) for w in sorted(made)] * 2 + [("A",), (None,)], "make string")
    found = {tuple(r) for r in spellings.alias_candidates(uses, share=share).collect()}
    expected = set()
    for a in made:
        for b in made:
            x, y = a.strip(" ").upper(), b.strip(" ").upper()
            if a.encode() < b.encode() and abs(len(x) - len(y)) * share <= max(len(x), len(y)):
                if (d := edits(x, y)) * share <= max(len(x), len(y)):
                    expected.add((a, b, d, 2 + (a == "A"), 2 + (b == "A")))
    assert found == expected


def test_makes_of_all_tables_are_compared(spark, medium):
    pairs = {(r.make_a, r.make_b): r.distance for r in rates.make_alias_candidates(spark, medium).collect()}
    assert pairs["MERCEDES BENZ", "MERCEDES-BENZ"] == 1

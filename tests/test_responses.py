import datetime as dt

from autowatch.plans import responses
from autowatch.schemas import RESPONSE_SCHEMA
from autowatch.sources.responses import classify
from tests.conftest import assert_same, assert_same_json


def test_parsers_match_sql(spark, medium):
    assert_same_json(responses.parse_complaint_responses(spark, medium), medium,
                     responses.PARSE_COMPLAINT_RESPONSES_SQL, ["products"])
    assert_same(responses.parse_recall_responses(spark, medium), medium,
                responses.PARSE_RECALL_RESPONSES_SQL)
    assert_same(responses.parse_rating_responses(spark, medium), medium,
                responses.PARSE_RATING_RESPONSES_SQL)


def test_outcomes_match_sql(spark, medium):
    assert_same(responses.response_outcomes(spark, medium), medium, responses.RESPONSE_OUTCOMES_SQL)
    assert_same(responses.response_health_daily(spark, medium), medium,
                responses.RESPONSE_HEALTH_DAILY_SQL)


def test_drifted_and_failed_payloads(spark):
    ts = dt.datetime(2024, 1, 31)
    rows = [
        (1, "recalls", "2024", "A", "M", None, "u", 200, 1,
         '{"results": [{"NHTSACampaignNumber": "24V1", "Surprise": 1, "parkOutSide": true}]}', None, ts),
        (2, "recalls", "2024", "A", "M", None, "u", 200, 1, '{"results": []}', None, ts),
        (3, "recalls", "2024", "A", "M", None, "u", 200, 1, '{"Count": 0}', None, ts),
        (4, "recalls", "2024", "A", "M", None, "u", 200, 3, 'not json', None, ts),
        (5, "recalls", "2024", "A", "M", None, "u", 500, 1, None, "boom", ts),
        (6, "recalls", "2024", "A", "M", None, "u", None, 3, None, "timeout", ts),
        (7, "ratings", None, None, None, 9, "u", 200, 1, '{"results": [{"OverallRating": "5"}]}', None, ts),
        (1, "recalls", "2024", "A", "M", None, "u", 200, 1,
         '{"results": [{"NHTSACampaignNumber": "24V1", "Surprise": 1, "parkOutSide": true}]}', None, ts),
    ]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    got = {r.response_id: (r.outcome, r.records) for r in classify(df).collect()}
    assert got == {1: ("ok", 1), 2: ("ok", 0), 3: ("no_field", 0), 4: ("bad_json", 0),
                   5: ("server_error", 0), 6: ("no_response", 0), 7: ("no_field", 0)}
    recs = responses.recall_records(df).collect()
    assert len(recs) == 1
    assert recs[0].NHTSACampaignNumber == "24V1" and recs[0].parkIt is None and recs[0].parkOutSide is True
    assert "Surprise" not in recs[0].asDict()

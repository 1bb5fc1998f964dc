import math
from collections import defaultdict

import pytest

from autowatch.plans import analytics as J
from tests.conftest import assert_same, data_dir, duck_rows

CASES = [
    (J.vehicle_safety_profile, J.VEHICLE_SAFETY_PROFILE_SQL),
    (J.repeat_vin_complaints, J.REPEAT_VIN_COMPLAINTS_SQL),
    (J.models_without_complaints, J.MODELS_WITHOUT_COMPLAINTS_SQL),
    (J.complaint_review_sample, J.COMPLAINT_REVIEW_SAMPLE_SQL),
    (J.top_models_by_complaints, J.TOP_MODELS_BY_COMPLAINTS_SQL),
    (J.complaints_by_component, J.COMPLAINTS_BY_COMPONENT_SQL),
    (J.injury_death_totals, J.INJURY_DEATH_TOTALS_SQL),
    (J.filing_lag_stats, J.FILING_LAG_STATS_SQL),
    (J.monthly_complaint_filings, J.MONTHLY_COMPLAINT_FILINGS_SQL),
    (J.complaint_spike_months, J.COMPLAINT_SPIKE_MONTHS_SQL),
    (J.ratings_distribution, J.RATINGS_DISTRIBUTION_SQL),
    (J.recall_campaign_summary, J.RECALL_CAMPAIGN_SUMMARY_SQL),
    (J.model_year_check, J.MODEL_YEAR_CHECK_SQL),
    (J.rating_changes, J.RATING_CHANGES_SQL),
    (J.recalled_vehicle_complaints, J.RECALLED_VEHICLE_COMPLAINTS_SQL),
    (J.recall_component_trends, J.RECALL_COMPONENT_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analytics_match_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_approximations_within_bounds(spark, medium):
    exact = dict(duck_rows(medium, "SELECT make, count(DISTINCT vin) FROM complaints "
                                   "WHERE vin IS NOT NULL GROUP BY make"))
    got = {r.make: r.vins for r in J.approx_distinct_vins(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for m, e in exact.items():
        assert (got[m] == e) if e < 50 else abs(got[m] - e) <= 0.05 * e
    lags = defaultdict(list)
    for make, lag in duck_rows(medium, f"SELECT * FROM {J._LAGS}"):
        lags[make].append(lag)
    for r in J.approx_filing_lag_quantiles(spark, medium).collect():
        xs = sorted(lags[r.make])
        assert r.n == len(xs)
        tol = max(1, 0.01 * len(xs))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= tol

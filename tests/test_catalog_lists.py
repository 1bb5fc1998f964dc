"""Model years, makes and rating models: against SQL, and on replies made up for the test."""

import datetime as dt

import pytest

from autowatch.plans import catalog_lists as lists
from autowatch.schemas import CATALOG_RESPONSE_SCHEMA
from autowatch.sources.store import Store
from tests.conftest import assert_same, data_dir

CASES = [
    (lists.refresh_model_years, lists.REFRESH_MODEL_YEARS_SQL),
    (lists.refresh_catalog_makes, lists.REFRESH_CATALOG_MAKES_SQL),
    (lists.refresh_rating_models, lists.REFRESH_RATING_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lists_match_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_failed_or_empty_replies_keep_the_years(spark, tmp_path):
    def replies(*rows):
        return spark.createDataFrame(
            [(i, "complaint_years", None, None, "u", status, 1, body, None, dt.datetime(2026, 1, day))
             for i, (day, status, body) in enumerate(rows)], CATALOG_RESPONSE_SCHEMA)

    store = Store(spark, str(tmp_path))
    first = replies((1, 200, '{"results": [{"modelYear": "2014"}]}'),
                    (2, 200, '{"results": [{"modelYear": "2015"}, {"modelYear": "9999"}, {"modelYear": null}]}'),
                    (3, 200, '{"results": []}'), (4, 500, None), (5, 200, "not JSON"))
    want = [("complaints", "2015", False), ("complaints", "9999", True)]
    assert sorted(map(tuple, lists.refresh_model_years_run(store, "one", first).collect())) == want
    later = replies((6, 200, '{"results": []}'))
    assert sorted(map(tuple, lists.refresh_model_years_run(store, "two", later).collect())) == want

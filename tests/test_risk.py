"""Complaints against recalls, investigations, ratings and sales; rows are made up for the test."""

import datetime as dt

import pytest

from autowatch.operators import risk
from autowatch.plans import risk as jobs
from tests.conftest import assert_same, data_dir

CASES = [(jobs.recall_early_warning, jobs.RECALL_EARLY_WARNING_SQL),
         (jobs.complaints_by_star_rating, jobs.COMPLAINTS_BY_STAR_RATING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


@pytest.fixture(scope="module")
def investigations(spark):
    rows = [("PE1", "FORD", "F", "2020", "BRAKES", "20200105", None, None),
            ("PE1", "FORD", "F", "2020", "STEERING", "20200110", None, "20V1"),
            ("PE2", "FORD", "F", "2020", "BRAKES", "20200105", "20200301", None),
            ("PE3", "KIA", "K", "2021", None, "20200230", None, None),
            (None, "KIA", "K", "2021", "BRAKES", "20200105", None, "20V1")]
    return spark.createDataFrame(rows, "`NHTSA ACTION NUMBER` string, MAKE string, MODEL string, YEAR string, "
                                       "COMPNAME string, ODATE string, CDATE string, CAMPNO string")


def test_open_investigations_count_each_complaint_once(spark, investigations):
    complaints = spark.createDataFrame(
        [(1, "2020", "FORD", "F", "BRAKES, STEERING", "01/05/2020", True, 2),
         (2, "2020", "FORD", "F", "STEERING", "01/04/2020", False, None),
         (3, "2020", "Ford", "F", "BRAKES", "02/04/2020", True, 1), (4, "2020", "FORD", "F", None, None, True, 1)],
        "odiNumber long, modelYear string, make string, model string, components string, dateComplaintFiled string, "
        "crash boolean, numberOfInjuries int")
    got = risk.open_investigation_complaints(complaints, investigations).collect()
    assert [tuple(r) for r in got] == [("PE1", dt.date(2020, 1, 5), 2, 1, 1, 2)]


def test_investigations_are_linked_from_either_side(spark, investigations):
    recalls = spark.createDataFrame(
        [("20V1", None, "01/01/2020"), ("20V1", None, "09/01/2020"), ("20V2", "PE1", "06/01/2020"), ("20V3", "PE3", "06/01/2020")],
        "NHTSACampaignNumber string, NHTSAActionNumber string, ReportReceivedDate string")
    got = {r.action: tuple(r)[1:] for r in risk.investigation_outcomes(investigations, recalls).collect()}
    opened = dt.date(2020, 1, 5)
    assert got == {"PE1": (opened, None, 2, dt.date(2020, 1, 6), 1), "PE2": (opened, dt.date(2020, 3, 1), 0, None, None),
                   "PE3": (None, None, 1, None, None)}


def test_gaps_and_members_add_up(spark, medium):
    from autowatch.operators.metrics import complaint_counts, sales_members
    from autowatch.sources.tables import read_table
    sales, complaints = read_table(spark, medium, "parent_sales"), read_table(spark, medium, "complaints")
    gaps = jobs.sales_list_gaps(spark, medium).collect()
    members = {(str(r.Year), r.member) for r in sales_members(sales).collect()}
    years = {y for y, _ in members}
    rest = {(r.modelYear, r.make): r.n for r in complaint_counts(complaints).collect()
            if r.modelYear in years and (r.modelYear, r.make) not in members}
    assert rest == {(r.modelYear, r.make): r.complaints for r in gaps} and rest
    for r in gaps:
        alike = [m for y, m in members if y == r.modelYear and m.strip(" ").upper() == r.make.strip(" ").upper()]
        assert r.likely_member == (min(alike) if alike else None)

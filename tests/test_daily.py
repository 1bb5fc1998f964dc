
from autowatch.operators import tracking
from autowatch.plans import daily, trackers
from autowatch.sources.tables import read_table


def test_fetch_by_key_answers_every_due_key_once(spark, medium):
    due = trackers.due_complaints(spark, medium)
    got = daily.fetch_by_key(spark, medium)
    assert got.count() == due.count()
    assert got.select("response_id").distinct().count() == due.count()
    keys = {(r.modelYear, r.make, r.model) for r in due.collect()}
    assert {(r.modelYear, r.make, r.model) for r in got.collect()} == keys
    landed = read_table(spark, medium, "api_responses").filter("endpoint = 'complaints'")
    recorded = {(r.modelYear, r.make, r.model) for r in landed.collect()}
    for r in got.collect():
        if (r.modelYear, r.make, r.model) not in recorded:
            assert r.status is None and r.attempts == 3 and r.error


def test_discover_registers_new_keys(spark, medium, tmp_path):
    from autowatch.plans.refresh import run_id_for
    from autowatch.plans.trackers import DEFAULT_AS_OF
    from autowatch.schemas import TRACKER_SCHEMA
    from autowatch.sources.store import Store
    t = {n: read_table(spark, medium, n) for n in ("vehicle_catalog", "api_responses", "fetch_tracker", "catalog_responses")}
    store = Store(spark, str(tmp_path / "store"))
    cat = daily.discover_catalog_run(store, run_id_for(DEFAULT_AS_OF), DEFAULT_AS_OF,
                                     t["vehicle_catalog"], t["api_responses"], t["fetch_tracker"],
                                     t["catalog_responses"])
    assert cat.count() == cat.distinct().count()
    before = t["vehicle_catalog"].select(*cat.columns)
    assert before.subtract(cat).count() == 0
    tracker = store.read("trackers/complaints_download_tracker", TRACKER_SCHEMA)
    keys = cat.filter("source = 'complaints'").select("modelYear", "make", "model").dropna()
    assert keys.subtract(tracker.select("modelYear", "make", "model")).count() == 0
    model_tracker = store.read("trackers/complaints_model_download_tracker", TRACKER_SCHEMA)
    before = tracking.tracker_rows(t["fetch_tracker"], "complaints_model_download_tracker").count()
    makes = store.read("catalog_makes")
    assert model_tracker.count() == before + makes.filter("source = 'complaints' and registered").count()
    # Each level asks for what the level above it listed.
    years = store.read("model_years/complaints").filter("fetch_makes").select("modelYear")
    asked = spark.read.parquet(store.latest("responses/complaint_makes"))
    assert years.count() > 0 and sorted(asked.select("modelYear").collect()) == sorted(years.collect())
    ratings = store.read("trackers/ratings_model_download_tracker", TRACKER_SCHEMA)
    answered = spark.read.parquet(store.latest("responses/rating_models")).filter("status in (200, 400)")
    assert answered.count() > 0
    assert answered.join(ratings.filter("last_updated is null"), ["modelYear", "make"], "left_semi").count() == 0


def test_daily_refresh_outputs_agree(spark, medium):
    rows = {r.step: r.rows for r in daily.daily_refresh(spark, medium).collect()}
    assert rows["complaints"] == rows["complaints.csv"]
    assert rows["ratings"] == rows["ratings.csv"]
    assert rows["investigations"] == rows["investigations.csv"]
    assert rows["car_sales"] > 0 and rows["vehicle_catalog"] > 0

import os

from autowatch.plans import exports
from autowatch.sources.csv import export_csv, read_csv
from tests.conftest import assert_same, assert_same_json


def test_exports_match_sql(spark, medium, tmp_path):
    out = str(tmp_path)
    assert_same_json(exports.export_complaints(spark, medium, out), medium,
                     exports.EXPORT_COMPLAINTS_SQL, ["products"])
    assert_same(exports.export_car_models(spark, medium, out), medium, exports.EXPORT_CAR_MODELS_SQL)
    assert_same(exports.export_ratings(spark, medium, out), medium, exports.EXPORT_RATINGS_SQL)
    assert_same(exports.export_recalls(spark, medium, out), medium, exports.EXPORT_RECALLS_SQL)
    for name in ("complaints.csv", "car_models.csv", "ratings.csv", "recalls.csv"):
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))


def test_round_trip_matches_sql(spark, medium):
    assert_same_json(exports.export_csv_round_trip(spark, medium), medium,
                     exports.EXPORT_CSV_ROUND_TRIP_SQL, ["products"])


def test_csv_dialect_edge_values(spark, tmp_path):
    # Made-up rows with commas, quotes, newlines, leading spaces, non-ASCII
    # text, null tokens and leading zeros.
    rows = [(1, "A, B", True, None, 0, None, "01/02/2024", None, "007", 'say "hi"',
             "line one\nline two", "{}", " LEAD", "Ünïcode", "N/A")]
    schema = exports.EXPORT_COMPLAINT_SCHEMA
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "c.csv")
    export_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert '"say ""hi"""' in text and ",True," in text
    back = read_csv(spark, path, schema).collect()
    assert [tuple(r) for r in back] == rows


def test_investigations_export(spark, medium, tmp_path):
    from autowatch.plans.investigations import load_investigations
    out = exports.export_investigations(spark, medium, str(tmp_path))
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"') \
        .csv(str(tmp_path / "investigations.csv"))
    assert back.count() == out.count() == load_investigations(spark, medium).count()
    assert back.columns == out.columns


def test_single_file_keeps_order(spark, medium, tmp_path):
    out = str(tmp_path / "r.csv")
    from autowatch.sources.tables import read_table
    rows = exports.ratings_export(read_table(spark, medium, "ratings"))
    export_csv(rows, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_csv(spark, out, rows.schema).select("ModelYear", "Make", "Model", "VehicleId").collect()
    keys = [(r.ModelYear, r.Make, r.Model, r.VehicleId) for r in back]
    assert keys == [(r.ModelYear, r.Make, r.Model, r.VehicleId) for r in
                    rows.select("ModelYear", "Make", "Model", "VehicleId").collect()]

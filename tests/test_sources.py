import zipfile

from autowatch.operators import dedup
from autowatch.plans import daily
from autowatch.plans import investigations as inv
from autowatch.sources.csv import read_delimited, read_sales_csv
from autowatch.sources.tables import read_table


def test_sales_csv(spark, tmp_path):
    # Made-up sales rows in the published layout.
    p = tmp_path / "car_sales.csv"
    p.write_text('Automaker,Umbrella,Year,Sold Autos,Status,World Rank\n'
                 '"TOYOTA,LEXUS,",Toyota Group,2023,100,"↑ 5%",1\n'
                 'TESLA,Tesla,2023,50,"↓ 2%",2\n', encoding="utf-8")
    rows = [tuple(r) for r in read_sales_csv(spark, str(p)).collect()]
    assert rows == [("TOYOTA,LEXUS,", "Toyota Group", 2023, 100, "↑ 5%", 1),
                    ("TESLA", "Tesla", 2023, 50, "↓ 2%", 2)]


def test_delimited_files(spark, tmp_path):
    # Made-up tab-separated lines: a quoted tab, a null token, a short row.
    p = tmp_path / "flat.txt"
    p.write_text('A1\t"x\ty"\tN/A\nA2\tz\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in read_delimited(spark, str(p), ["a", "b", "c"]).collect())
    assert rows == [("A1", "x\ty", None), ("A2", "z", None)]


def test_investigations_from_archives(spark, medium, tmp_path):
    lines = sorted(read_table(spark, medium, "investigation_lines").collect(), key=lambda r: r.line_id)
    with zipfile.ZipFile(tmp_path / "FLAT_INV.zip", "w") as zf:
        zf.writestr("FLAT_INV.txt", "\n".join(r.line for r in lines))
    docs = read_table(spark, medium, "dictionary_docs")
    got = inv.load_investigations_from_archives(spark, str(tmp_path), docs)
    want = inv.load_investigations(spark, medium)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_batch_only_adds(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in dedup.merge_batch(t, b).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_endpoint_urls(spark):
    df = spark.createDataFrame([("2024", "A B", "M/1", 7)],
                               "modelYear string, make string, model string, VehicleId bigint")
    urls = {e: df.select(daily.request_url(e)).first()[0] for e in (
        "complaint_years", "complaint_makes", "complaint_models", "complaints", "rating_years",
        "rating_makes", "rating_models", "rating_variants", "ratings", "recall_years",
        "recall_makes", "recall_models", "recalls")}
    assert urls["complaint_models"].endswith("models?modelYear=2024&make=A%20B&issueType=c")
    assert urls["rating_variants"].endswith("/modelyear/2024/make/A%20B/model/M%2F1")
    assert urls["ratings"].endswith("/SafetyRatings/VehicleId/7")
    assert urls["recall_makes"].endswith("makes?modelYear=2024&issueType=r")
    assert all(" " not in u for u in urls.values())


def test_append_and_replace(spark, tmp_path):
    from autowatch.sources.tables import append_table, replace_table
    import pytest
    p = str(tmp_path / "t")
    empty = spark.createDataFrame([], "k int")
    assert append_table(empty, p) is False
    assert append_table(spark.createDataFrame([(1,)], "k int"), p)
    assert append_table(spark.createDataFrame([(2,)], "k int"), p)
    assert sorted(r.k for r in spark.read.parquet(p).collect()) == [1, 2]
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(p).filter("k > 1"), p)
    q = str(tmp_path / "u")
    replace_table(spark.read.parquet(p).filter("k > 1"), q)
    assert [r.k for r in spark.read.parquet(q).collect()] == [2]

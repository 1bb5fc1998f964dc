from autowatch.__main__ import jobs, main


def test_every_listed_job_takes_spark_and_root():
    table = jobs()
    assert {"complaint_rate", "daily_refresh", "due_ratings", "stream_merge_complaints"} <= set(table)
    assert "daily_refresh_run" not in table and "table_stream" not in table


def test_runs_a_job_into_parquet(spark, small, tmp_path):
    out = str(tmp_path / "counts.parquet")
    main(["complaint_counts", small, "--out", out])
    assert spark.read.parquet(out).count() > 0

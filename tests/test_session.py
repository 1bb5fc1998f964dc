from autowatch.session import cluster_conf, new_run_dir, work_dir


def test_work_dir_is_the_sessions_checkpoint_dir(spark):
    d = spark.sparkContext.getCheckpointDir()
    assert d and work_dir(spark) == d.replace("file:", "", 1).rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(work_dir(spark))


def test_cluster_conf_scales_with_cores():
    c = cluster_conf(1000, 8)
    assert c["spark.sql.shuffle.partitions"] == "24000"
    assert c["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")

from propline.session import sizing


def test_sizing_for_a_large_input():
    conf = sizing(100 << 40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_sizing_keeps_two_waves_for_small_inputs():
    assert sizing(1 << 20, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_catalog_root(spark, sf001):
    from propline.plans import workorders as W

    for name in ("work_orders", "wo_history"):
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = W.pm_extract(spark, "catalog:global_temp")
    from_files = W.pm_extract(spark, sf001)
    assert from_catalog.exceptAll(from_files).count() == 0 and from_files.exceptAll(from_catalog).count() == 0

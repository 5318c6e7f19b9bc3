"""Quality jobs write their tables; reruns give the same rows."""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from propline.operators.quality import check_columns, check_lengths
from propline.plans import monitoring as M
from propline.plans import quality as Q


def test_dedup_rerun_is_identical(spark, odd):
    first, second = Q.wo_history_dedup(spark, odd), Q.wo_history_dedup(spark, odd)
    assert first.count() == first.select("WoHistoryId").distinct().count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    raw = spark.read.parquet(f"{odd}/wo_history.parquet")
    assert first.count() == raw.select("WoHistoryId").distinct().count()


def test_checks_on_built_rows(spark):
    # Made-up staging rows: one too long, one with a bad number and a missing key.
    df = spark.createDataFrame([("A" * 51, "12", "k1"), ("ok   ", "x", None)], "name string, qty string, key string")
    long_rows = check_lengths(df, {"name": 50}).collect()
    assert len(long_rows) == 1 and long_rows[0].ErrorReason == "name longer than 50"
    schema = StructType([StructField("name", StringType()), StructField("qty", IntegerType()),
                         StructField("key", StringType(), nullable=False)])
    got = {r.column_name: (r.bad_type, r.null_violations) for r in check_columns(df, schema).collect()}
    assert got == {"name": (0, 0), "qty": (1, 0), "key": (0, 1)}


def test_job_by_id(spark, sf001):
    status = M.job_status(spark, sf001)
    some = status.where(F.col("LastRunDateTime").isNotNull()).first()
    one = M.job_by_id(status, some.job_id).collect()
    assert len(one) == 1 and one[0].job_id == some.job_id


def test_open_work_order_aging_edges(spark, scratch_dir):
    import datetime as dt
    import os

    from propline.plans.reports import open_work_order_aging

    as_of = dt.datetime(2026, 10, 1)
    never = dt.datetime(1900, 1, 1)

    def d(days):
        return as_of - dt.timedelta(days=days)

    rows = [
        (1, 7, "PM", d(7), never, None, never),                      # open, 7 days -> 0-7
        (2, 7, "pm ", d(8), as_of + dt.timedelta(days=1), never, None),  # completed later -> open, 8-30
        (3, 7, "TR", d(400), never, d(1), never),                    # closed before -> not open
        (4, 7, "TR", as_of + dt.timedelta(hours=1), None, None, None),  # created later -> not open
        (5, 7, "TR", d(366), None, None, as_of),                    # cancelled exactly then -> not open
        (6, 7, "TR", d(365), None, None, None),                      # 365 days -> 91-365
    ]
    schema = ("WorkOrderId bigint, CompanyId bigint, WoType string, DateCreated timestamp_ntz, "
              "DateWorkCompleted timestamp_ntz, DateClosed timestamp_ntz, DateCancelled timestamp_ntz")
    root = os.path.join(scratch_dir, "aging_tables")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/work_orders.parquet")
    got = {(r.wo_type, r.age_bucket): r.open_orders for r in open_work_order_aging(spark, root, as_of).collect()}
    assert got == {("PM", "0-7"): 1, ("PM", "8-30"): 1, ("TR", "91-365"): 1}

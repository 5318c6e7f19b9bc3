"""The company-partitioned layout gives the same extracts and prunes partitions."""

import os

from propline.plans import extracts as X
from propline.plans import workorders as W
from propline.plans.layout import organize_tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioned_layout(spark, odd, scratch_dir):
    out = organize_tables(spark, odd, os.path.join(scratch_dir, "by_company"))
    assert same_rows(W.pm_extract(spark, out), W.pm_extract(spark, odd))
    cols = X.TR_COLUMNS
    assert same_rows(X.tr_extract(spark, out).select(*cols), X.tr_extract(spark, odd).select(*cols))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = X.tr_extract(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(CompanyId" in plan and "(CompanyId#" in plan

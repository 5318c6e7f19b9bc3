"""Company-partitioned layout of the operational tables.

The extracts select one company; when the work orders and their event log
are partitioned by company, Spark reads only that company's files (partition
pruning) instead of the whole log.  ``organize_tables`` rewrites a table root
that way: work orders partitioned by ``CompanyId``, event-log rows tagged with
their order's company and partitioned the same way (rows of unknown orders go
to the NULL-company partition), other tables copied unchanged.  Spark
splits a company's rows by size, so one that holds half of all orders is written
by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.sources.tables import TABLES, read_table, table_path


def organize_tables(spark: SparkSession, root: str, out_root: str) -> str:
    """Write every table of ``root`` under ``out_root``, the work orders and
    their event log partitioned by company; returns ``out_root``."""
    wo = read_table(spark, root, "work_orders")
    wo.hint("rebalance", "CompanyId").write.partitionBy("CompanyId") \
        .parquet(table_path(out_root, "work_orders"))
    companies = wo.select("WorkOrderId", "CompanyId")
    hist = read_table(spark, root, "wo_history").join(companies, "WorkOrderId", "left")
    hist.hint("rebalance", "CompanyId").write.partitionBy("CompanyId") \
        .parquet(table_path(out_root, "wo_history"))
    for name in TABLES:
        if name not in ("work_orders", "wo_history"):
            read_table(spark, root, name).write.parquet(table_path(out_root, name))
    return out_root


def company_history(history: DataFrame, company_id: int | None) -> DataFrame:
    """The event log of one company's orders when the log carries the company
    (a partitioned layout), else the whole log."""
    if company_id is not None and "CompanyId" in history.columns:
        return history.where(F.col("CompanyId") == company_id)
    return history

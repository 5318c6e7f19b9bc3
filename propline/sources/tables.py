"""Operational tables: one Parquet dataset per table under a root folder, or
tables of a catalog database when the root is written ``catalog:<database>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "work_orders", "wo_history", "bill_lines", "estimates", "tenants", "areas", "contacts",
    "leases", "feed_lines", "employees", "agent_jobs", "agent_history",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table.  Column pruning and filter push-down reach the scan
    because callers select and filter on the returned DataFrame."""
    if root.startswith(CATALOG_PREFIX):
        return spark.table(f"{root[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=TABLES) -> None:
    """Register each table as a temporary view under its own name, for SQL users."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)

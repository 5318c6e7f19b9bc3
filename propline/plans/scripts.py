"""Run a user-supplied Spark SQL script in a named database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propline.sources.tables import register_views


class DatabaseNotFound(RuntimeError):
    """The target database does not exist."""


def run_sql_script(spark: SparkSession, script: str, database: str) -> DataFrame:
    """Check that ``database`` exists, then run ``script`` with it as the
    current database.  The script is one Spark SQL statement or a compound
    ``BEGIN ... END`` script; the result of its last statement is returned.
    The previous current database is restored afterwards."""
    if not spark.catalog.databaseExists(database):
        raise DatabaseNotFound(f"database {database} does not exist")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(script)
    finally:
        spark.catalog.setCurrentDatabase(previous)


# A compound script: order counts per company and type since a start date.
ORDER_COUNTS_SCRIPT = """
BEGIN
  DECLARE since TIMESTAMP_NTZ = TIMESTAMP_NTZ '2017-01-01 00:00:00';
  SELECT CompanyId, upper(rtrim(WoType)) AS wo_type, count(*) AS orders
  FROM work_orders
  WHERE DateScheduled >= since
  GROUP BY ALL;
END
"""


def run_order_counts_script(spark: SparkSession, root: str, database: str = "default") -> DataFrame:
    """Run the order-count script against the work-order table in ``database``."""
    register_views(spark, root, ["work_orders"])
    return run_sql_script(spark, ORDER_COUNTS_SCRIPT, database)

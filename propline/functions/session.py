"""The extracts' text and date functions for SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    # Each double quote becomes two apostrophes; each line feed, carriage return and tab one space.
    "clean_text(value STRING)": r"""translate(replace(value, '"', "''"), '\n\r\t', '   ')""",
    # yyyy-MM-dd HH:mm:ss without fractions; times that aren't set print as nothing.
    "export_timestamp(value TIMESTAMP_NTZ)":
        "CASE WHEN value = TIMESTAMP_NTZ'1900-01-01 00:00:00' THEN '' ELSE substring(CAST(value AS STRING), 1, 19) END",
}


def register_functions(spark: SparkSession) -> None:
    """Make ``clean_text`` and ``export_timestamp`` known to every SQL query of the
    session.  Spark expands them like built-in expressions."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}")

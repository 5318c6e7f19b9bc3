import pytest

from propline.plans.scripts import DatabaseNotFound, run_sql_script


def test_missing_database_fails(spark):
    with pytest.raises(DatabaseNotFound):
        run_sql_script(spark, "SELECT 1", "no_such_database_here")


def test_compound_script_runs_in_database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS scripts_test")
    out = run_sql_script(spark, "BEGIN DECLARE x INT = 2; SELECT x * 21 AS y, current_database() AS db; END",
                         "scripts_test").collect()
    assert out[0].y == 42 and out[0].db == "scripts_test"
    assert spark.catalog.currentDatabase() == "default"

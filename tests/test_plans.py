"""Physical plans: pushdown, pruning, no Python evaluation, few log scans."""

import pytest

from propline.plans import extracts as X
from propline.plans import workorders as W
from tests.jobs import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_pm_extract_filters_reach_the_scan(spark, sf001):
    plan = plan_of(W.pm_extract(spark, sf001))
    assert "EqualTo(CompanyId,500001)" in plan
    assert "GreaterThanOrEqual(DateScheduled" in plan
    assert "WoDetail" not in plan


def test_tr_extract_scans_the_log_at_most_twice(spark, sf001):
    plan = plan_of(X.tr_extract(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "wo_history" in line]
    assert 1 <= len(scans) <= 2, scans


def test_notes_of_a_busy_order_are_not_held_by_the_task_that_joins_them(spark, sf001):
    plan = plan_of(X.work_order_notes_export(spark, sf001))
    assert "SortMergeJoin" not in plan
    copies, spread, join = (plan.index(x) for x in ("HashAggregate", "hashpartitioning(WoHistoryId", "ShuffledHashJoin"))
    assert copies < spread < join
    assert "HashAggregate" not in plan[spread:]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(JOBS[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name

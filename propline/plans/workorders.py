"""Work-order jobs: the PM and TR extracts and their per-order roll-ups.

The extracts filter the orders on bare columns (company, type, scheduled
date) so the predicates reach the Parquet scan, aggregate every child table
per order first (``propline.operators.rollups``), and only then join, so each
join sees at most one child row per order.  The TR extract multiplies its
rows by inspections, billed lease codes and estimate events on purpose: that
fan-out is part of the published layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.functions.dates import ntz_literal
from propline.functions.labels import period_type_label, yes_no
from propline.functions.text import fold_key
from propline.operators import rollups as R
from propline.plans import params as P
from propline.plans.layout import company_history
from propline.sources.tables import read_table


def ts_literal(value: dt.datetime) -> Column:
    return ntz_literal(value)


def of_company(company_id: int | None) -> Column:
    """Rows of one company; None stands for all companies."""
    return F.lit(True) if company_id is None else F.col("CompanyId") == company_id


def is_type(c: Column, wo_type: str) -> Column:
    """Order type compared ignoring case and trailing spaces."""
    return fold_key(c) == wo_type


# ---------------------------------------------------------------- selections

def pm_orders(work_orders: DataFrame, company_id: int | None, since: dt.datetime) -> DataFrame:
    """One company's PM orders scheduled since a date that have equipment."""
    return work_orders.where(of_company(company_id)
                             & (F.col("DateScheduled") >= ts_literal(since))
                             & is_type(F.col("WoType"), "PM")
                             & F.col("Equipment").isNotNull())


def tr_orders(work_orders: DataFrame, company_id: int | None, as_of: dt.datetime, days: int) -> DataFrame:
    """One company's TR orders scheduled on or after ``as_of`` minus ``days``
    (time of day kept, no upper bound) whose request source is known."""
    since = as_of - dt.timedelta(days=days)
    return work_orders.where(of_company(company_id)
                             & (F.col("DateScheduled") >= ts_literal(since))
                             & is_type(F.col("WoType"), "TR")
                             & F.col("RequestSourceDescription").isNotNull())


def requested_by() -> Column:
    """The requesting employee for proactive orders, else the contact."""
    return F.when(F.col("IsProactive") == 1, F.col("EmployeeRequestedFullName")) \
        .otherwise(F.col("ContactName"))


# ---------------------------------------------------------------- PM extract

def pm_extract_typed(work_orders: DataFrame, history: DataFrame, company_id: int | None = P.COMPANY_ID,
                     since: dt.datetime = P.PM_SINCE) -> DataFrame:
    """Typed PM extract: the selected orders with every extract column typed.

    Minutes worked and the closure note are rolled up per order over the
    whole log, then left-joined; the task figures come from the order's own
    task list."""
    orders = pm_orders(work_orders, company_id, since)
    # Only the selected orders' events are de-duplicated and shuffled.
    history = company_history(history, company_id).join(orders.select("WorkOrderId"), "WorkOrderId", "left_semi")
    worked = R.time_worked(history, "ActTime")
    notes = R.latest_note_columns(history, {R.EV_PM_CLOSURE: "ClosureNotes"})
    return (orders
            .join(worked, "WorkOrderId", "left")
            .join(notes, "WorkOrderId", "left")
            .select("*",
                    R.estimated_minutes(F.col("Tasks")).alias("EstTime"),
                    R.task_count(F.col("Tasks")).alias("NumTasks"),
                    F.coalesce(F.col("Schedule.Period"), F.lit(0)).alias("Period"),
                    period_type_label(F.col("Schedule.PeriodType")).alias("PeriodType"),
                    F.col("Equipment.IsActiveEquipment").alias("IsActiveEquipment"),
                    F.col("Schedule.ScheduleDescription").alias("ScheduleDescription"))
            .withColumn("ActTime", F.coalesce(F.col("ActTime"), F.lit(0).cast("bigint"))))


PM_EXTRACT_COLUMNS = ["WorkOrderId", "DisplayId", "PropertyName", "BuildingName", "EstTime",
                      "NumTasks", "ActTime", "ClosureNotes", "Period", "PeriodType",
                      "IsActiveEquipment"]


def pm_extract(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
               since: dt.datetime = P.PM_SINCE) -> DataFrame:
    """Typed core of the PM extract: one row per selected PM order with its
    equipment, schedule, task and labour figures."""
    typed = pm_extract_typed(read_table(spark, root, "work_orders"),
                             read_table(spark, root, "wo_history"), company_id, since)
    return typed.select(*PM_EXTRACT_COLUMNS)


# ---------------------------------------------------------------- roll-up jobs

def time_worked_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Minutes worked per order over all its events, copies counted once."""
    return R.time_worked(read_table(spark, root, "wo_history"))


def tr_labour_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Labour per order from delay, closure and labour events."""
    return R.labour_rollup(read_table(spark, root, "wo_history"),
                           read_table(spark, root, "employees"))


def billed_by_lease(spark: SparkSession, root: str) -> DataFrame:
    return R.billed_by_lease(read_table(spark, root, "bill_lines"))


def billable_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.billable_totals(read_table(spark, root, "bill_lines"))


def estimate_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.estimate_totals(read_table(spark, root, "estimates"))


def first_dispatch_and_delay(spark: SparkSession, root: str) -> DataFrame:
    return R.first_event_times(read_table(spark, root, "wo_history"))


def latest_closure_notes(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-blank note per order for delay, TR and PM closure events."""
    return R.latest_notes(read_table(spark, root, "wo_history"))


def estimate_milestones(spark: SparkSession, root: str) -> DataFrame:
    return R.estimate_milestones(read_table(spark, root, "estimates"))


def pm_task_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.task_rollup(read_table(spark, root, "work_orders"))


def inspection_rows(orders: DataFrame) -> DataFrame:
    """One row per inspection task of each order; an order without any keeps
    one row with NULL inspection fields."""
    return (orders.select("*", F.explode_outer("Inspections").alias("_insp"))
            .withColumn("InspectionId", F.col("_insp.InspectionId"))
            .withColumn("TemplateName", F.col("_insp.TemplateName"))
            .drop("_insp"))


def tr_inspection_rows(spark: SparkSession, root: str) -> DataFrame:
    """TR orders expanded to one row per inspection task with its template name."""
    wo = read_table(spark, root, "work_orders").where(is_type(F.col("WoType"), "TR"))
    return inspection_rows(wo.select("WorkOrderId", "Inspections")) \
        .select("WorkOrderId", "InspectionId", "TemplateName")


def tr_orders_in_window(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
                        as_of: dt.datetime = P.AS_OF, days: int = P.TR_WINDOW_DAYS) -> DataFrame:
    """One company's TR orders of the window with source, bulletin and requester resolved."""
    wo = tr_orders(read_table(spark, root, "work_orders"), company_id, as_of, days)
    return wo.select("WorkOrderId", "DisplayId", "DateScheduled",
                     yes_no(F.col("IsProactive")).alias("Proactive"),
                     requested_by().alias("RequestedBy"),
                     F.col("RequestSourceDescription").alias("RequestSource"),
                     "BulletinType")


def tr_extract_row_counts(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
                          as_of: dt.datetime = P.AS_OF, days: int = P.TR_WINDOW_DAYS) -> DataFrame:
    """Rows the TR extract holds per order, from its fan-out factors."""
    wo = tr_orders(read_table(spark, root, "work_orders"), company_id, as_of, days) \
        .select("WorkOrderId", "RequestId", "Inspections")
    lines = read_table(spark, root, "bill_lines")
    leases = (lines.where(F.col("Kind") == "billed")
              .join(wo.select("WorkOrderId"), "WorkOrderId", "left_semi")
              .groupBy("WorkOrderId")
              .agg((F.count_distinct("ExternalLeaseCode")
                    + F.max(F.col("ExternalLeaseCode").isNull().cast("int"))).alias("lease_groups")))
    events = R.estimate_event_counts(
        read_table(spark, root, "estimates").join(wo.select("RequestId"), "RequestId", "left_semi"))
    out = (wo.join(leases, "WorkOrderId", "left")
           .join(events, "RequestId", "left")
           .select("WorkOrderId",
                   F.when(F.size("Inspections") > 0, F.size("Inspections")).otherwise(1)
                   .cast("bigint").alias("inspection_rows"),
                   F.coalesce("lease_groups", F.lit(1)).cast("bigint").alias("lease_groups"),
                   F.coalesce("generated", F.lit(0)).cast("bigint").alias("generated"),
                   F.coalesce("approved", F.lit(0)).cast("bigint").alias("approved")))
    return out.withColumn("extract_rows",
                          F.col("inspection_rows") * F.col("lease_groups")
                          * F.greatest("generated", F.lit(1)) * F.greatest("approved", F.lit(1)))

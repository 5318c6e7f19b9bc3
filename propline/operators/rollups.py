"""Per-order roll-ups of the event log, task lists, billing lines and estimates.

Every roll-up aggregates a child table *before* it is joined to the orders, so
each child contributes one row per key to the join.  Two facts about the data
shape the plans:

* Re-delivered event-log and billing rows are identical copies of one id.
  Sums therefore drop copies first, de-duplicating on (order, row id): that
  shuffle spreads even the hottest order evenly over the cluster, and the
  per-order sum that follows pre-aggregates on the map side, so the one order
  that holds a large share of the log never lands whole in one task.
* Minima, maxima and "latest row" picks do not change under copies, so those
  roll-ups skip de-duplication and go straight to a partially aggregated
  ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propline.functions.text import max_folded

# Event-log codes.
EV_DELAY = 10
EV_TR_CLOSURE = 14
EV_PM_CLOSURE = 16
EV_DISPATCH = 106
EV_LABOUR = 136
LABOUR_EVENTS = (EV_DELAY, EV_TR_CLOSURE, EV_LABOUR)
NOTE_EVENTS = (EV_DELAY, EV_TR_CLOSURE, EV_PM_CLOSURE)

# Estimate-history codes.
EST_GENERATED = 10
EST_APPROVED = 40

MONEY = "decimal(38,4)"


def dedup_history(history: DataFrame) -> DataFrame:
    """One row per history id (copies of an id are identical)."""
    return history.dropDuplicates(["WorkOrderId", "WoHistoryId"])


def dedup_bill_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["WorkOrderId", "LineId"])


# ---------------------------------------------------------------- task lists

def estimated_minutes(tasks: Column) -> Column:
    """Sum of non-null MinutesEstimated of a task list; 0 when none."""
    return F.aggregate(F.coalesce(tasks, F.array()), F.lit(0).cast("bigint"),
                       lambda acc, t: acc + F.coalesce(t["MinutesEstimated"].cast("bigint"), F.lit(0)))


def task_count(tasks: Column) -> Column:
    """Number of task elements; NULL when the list is NULL or empty."""
    return F.when(F.size(tasks) > 0, F.size(tasks)).cast("int")


def task_rollup(work_orders: DataFrame) -> DataFrame:
    """Estimated minutes and task count per order with a non-empty task list.

    Works inside each row on the folded task list, so it needs no shuffle."""
    tasks = F.col("Tasks")
    minutes = F.filter(F.transform(tasks, lambda t: t["MinutesEstimated"].cast("bigint")),
                       lambda m: m.isNotNull())
    return (work_orders
            .where(F.size(tasks) > 0)
            .select("WorkOrderId",
                    F.when(F.size(minutes) > 0, F.aggregate(minutes, F.lit(0).cast("bigint"),
                                                            lambda a, m: a + m)).alias("TimeEst"),
                    F.size(F.filter(tasks, lambda t: t["WoTaskId"].isNotNull()))
                    .cast("bigint").alias("NumTasks")))


# ---------------------------------------------------------------- event log

def time_worked(history: DataFrame, name: str = "TimeTaken") -> DataFrame:
    """Minutes worked per order over all events; copies of a history id count once."""
    return (dedup_history(history.select("WorkOrderId", "WoHistoryId", "MinutesWorked"))
            .groupBy("WorkOrderId")
            .agg(F.sum(F.col("MinutesWorked").cast("bigint")).alias(name)))


def latest_notes(history: DataFrame, events=NOTE_EVENTS) -> DataFrame:
    """Latest non-blank detail per order and event, latest meaning highest history id.

    Only candidate rows carry their (possibly long) detail into the shuffle;
    ``max`` over (id, detail) keeps one row per key and partition map-side."""
    cand = (history
            .where(F.col("WoHistoryEvent").isin(list(events))
                   & F.col("WoHistoryDetail").isNotNull()
                   & (F.rtrim("WoHistoryDetail") != ""))
            .select("WorkOrderId", "WoHistoryEvent",
                    F.struct("WoHistoryId", "WoHistoryDetail").alias("n")))
    return (cand.groupBy("WorkOrderId", "WoHistoryEvent")
            .agg(F.max("n").alias("n"))
            .select("WorkOrderId", "WoHistoryEvent",
                    F.col("n.WoHistoryId").alias("WoHistoryId"),
                    F.col("n.WoHistoryDetail").alias("Detail")))


def latest_note_columns(history: DataFrame, names: dict[int, str]) -> DataFrame:
    """Latest notes of several events as columns, one row per order, from a
    single per-order aggregation."""
    ev = F.col("WoHistoryEvent")
    cand = (history
            .where(ev.isin(list(names)) & F.col("WoHistoryDetail").isNotNull()
                   & (F.rtrim("WoHistoryDetail") != ""))
            .select("WorkOrderId", "WoHistoryEvent", F.struct("WoHistoryId", "WoHistoryDetail").alias("n")))
    return (cand.groupBy("WorkOrderId")
            .agg(*[F.max(F.when(ev == code, F.col("n"))).alias(col) for code, col in names.items()])
            .select("WorkOrderId", *[F.col(f"{col}.WoHistoryDetail").alias(col) for col in names.values()]))


def first_event_times(history: DataFrame) -> DataFrame:
    """Earliest dispatch (106) and delay (10) time per order; late rows count by their date."""
    ev = F.col("WoHistoryEvent")
    return (history.where(ev.isin(EV_DISPATCH, EV_DELAY))
            .groupBy("WorkOrderId")
            .agg(F.min(F.when(ev == EV_DISPATCH, F.col("WoHistoryDate"))).alias("DateDispatched"),
                 F.min(F.when(ev == EV_DELAY, F.col("WoHistoryDate"))).alias("DateDelayed")))


def tr_event_rollup(history: DataFrame) -> DataFrame:
    """First dispatch and delay times with the latest closure and delay notes,
    per order, from one scan and one aggregation of the event log."""
    ev = F.col("WoHistoryEvent")
    has_note = F.col("WoHistoryDetail").isNotNull() & (F.rtrim("WoHistoryDetail") != "")
    note = F.struct("WoHistoryId", "WoHistoryDetail")
    agg = (history.where(ev.isin(EV_DISPATCH, EV_DELAY, EV_TR_CLOSURE))
           .groupBy("WorkOrderId")
           .agg(F.min(F.when(ev == EV_DISPATCH, F.col("WoHistoryDate"))).alias("FirstDispatch"),
                F.min(F.when(ev == EV_DELAY, F.col("WoHistoryDate"))).alias("FirstDelay"),
                F.max(F.when((ev == EV_TR_CLOSURE) & has_note, note)).alias("_closure"),
                F.max(F.when((ev == EV_DELAY) & has_note, note)).alias("_delay")))
    return agg.select("WorkOrderId", "FirstDispatch", "FirstDelay",
                      F.col("_closure.WoHistoryDetail").alias("ClosureNote"),
                      F.col("_delay.WoHistoryDetail").alias("DelayNote"))


def labour_rows(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Labour events (10, 14, 136) of known employees, one row per vendor code.

    The employee table is a small dimension; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a sort-merge join otherwise."""
    lab = dedup_history(history.where(F.col("WoHistoryEvent").isin(list(LABOUR_EVENTS)))
                        .select("WorkOrderId", "WoHistoryId", "EmployeeId", "MinutesWorked"))
    emp = employees.select("EmployeeId", "IsVendor", "VendorCodes")
    return (lab.join(emp, "EmployeeId", "inner")
            .select("WorkOrderId", "WoHistoryId", "EmployeeId", "MinutesWorked", "IsVendor",
                    F.explode_outer("VendorCodes").alias("VendorCode")))


def labour_rollup(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Minutes, distinct employees, vendor flag and vendor code per order.

    Minutes repeat once per vendor code of the employee, as the extract
    defines them."""
    rows = labour_rows(history, employees)
    return (rows.groupBy("WorkOrderId")
            .agg(F.sum(F.col("MinutesWorked").cast("bigint")).alias("TimeTaken"),
                 F.count_distinct("EmployeeId").alias("NumEmployees"),
                 F.max("IsVendor").cast("int").alias("IsVendor"),
                 max_folded(F.col("VendorCode")).alias("VendorCode")))


# ---------------------------------------------------------------- billing

def billed_by_lease(bill_lines: DataFrame) -> DataFrame:
    """Amount billed and last extraction date per order and exact lease code."""
    billed = dedup_bill_lines(bill_lines.where(F.col("Kind") == "billed")
                              .select("WorkOrderId", "LineId", "ExternalLeaseCode", "Total",
                                      "DateExtracted"))
    return (billed.groupBy("WorkOrderId", "ExternalLeaseCode")
            .agg(F.sum("Total").cast(MONEY).alias("TotalAmountBilled"),
                 F.max("DateExtracted").alias("DateInvoiced")))


def billable_totals(bill_lines: DataFrame) -> DataFrame:
    """Billable service amount per order."""
    billable = dedup_bill_lines(bill_lines.where(F.col("Kind") == "billable")
                                .select("WorkOrderId", "LineId", "Total"))
    return (billable.groupBy("WorkOrderId")
            .agg(F.sum("Total").cast(MONEY).alias("TotalAmountBillable")))


def bill_totals_by_kind(bill_lines: DataFrame) -> DataFrame:
    """Billed and billable sums per order in one pass."""
    lines = dedup_bill_lines(bill_lines.select("WorkOrderId", "LineId", "Kind", "Total"))
    kind = F.col("Kind")
    return (lines.groupBy("WorkOrderId")
            .agg(F.sum(F.when(kind == "billed", F.col("Total"))).cast(MONEY).alias("Billed"),
                 F.sum(F.when(kind == "billable", F.col("Total"))).cast(MONEY).alias("Billable")))


# ---------------------------------------------------------------- estimates

def estimate_lines(estimates: DataFrame) -> DataFrame:
    """One row per service line with its amount (NULL when any part is NULL)."""
    s = F.col("s")
    amount = (s["LabourAmount"] + s["MaterialAmount"] + s["MarkupAmount"] + s["AdminAmount"])
    return (estimates.select("RequestId", F.explode("Services").alias("s"))
            .select("RequestId", amount.alias("Amount")))


def estimate_totals(estimates: DataFrame) -> DataFrame:
    """Estimated amount per request over all its estimates' service lines."""
    return (estimate_lines(estimates).groupBy("RequestId")
            .agg(F.sum("Amount").cast(MONEY).alias("TotalAmountEstimated")))


def estimate_events(estimates: DataFrame) -> DataFrame:
    return (estimates.select("RequestId", F.explode("Events").alias("e"))
            .select("RequestId", F.col("e.EstimateHistoryEvent").alias("Event"),
                    F.col("e.EstimateHistoryDate").alias("EventDate")))


def estimate_milestones(estimates: DataFrame) -> DataFrame:
    """Generated and approved dates per request as the unaggregated pairs.

    Expressed as an equi-join on RequestId of the generated events with the
    approved events (full outer, so a request with only one kind keeps its
    rows with the other side NULL).  The join multiplies rows only within one
    request's own estimate events."""
    ev = estimate_events(estimates)
    gen = (ev.where(F.col("Event") == EST_GENERATED)
           .select("RequestId", F.col("EventDate").alias("DateEstimateGenerated")))
    app = (ev.where(F.col("Event") == EST_APPROVED)
           .select(F.col("RequestId").alias("ApprovedRequestId"),
                   F.col("EventDate").alias("DateEstimateApproved")))
    return (gen.join(app, gen.RequestId == app.ApprovedRequestId, "full_outer")
            .select(F.coalesce("RequestId", "ApprovedRequestId").alias("RequestId"),
                    "DateEstimateGenerated", "DateEstimateApproved"))


def estimate_event_counts(estimates: DataFrame) -> DataFrame:
    ev = F.col("Event")
    return (estimate_events(estimates).where(ev.isin(EST_GENERATED, EST_APPROVED))
            .groupBy("RequestId")
            .agg(F.count(F.when(ev == EST_GENERATED, 1)).alias("generated"),
                 F.count(F.when(ev == EST_APPROVED, 1)).alias("approved")))

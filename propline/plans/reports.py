"""Operational reports over the work-order, lease and area tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propline.functions.dates import blank_not_set, elapsed, is_set, month_start, not_set_literal
from propline.functions.text import fold_key, quote_text, scrub_text, truncate_text
from propline.operators import rollups as R
from propline.operators.sequences import max_consecutive_gap, transitions
from propline.plans import params as P
from propline.plans.workorders import is_type, ts_literal
from propline.sources.tables import read_table


def company_work_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Order counts per company, normalised order type and status."""
    wo = read_table(spark, root, "work_orders")
    return (wo.groupBy("CompanyId", fold_key(F.col("WoType")).alias("wo_type"), "WoStatusDescription")
            .agg(F.count(F.lit(1)).alias("orders")))


def employee_labour_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Events, minutes and distinct orders per employee and month."""
    h = R.dedup_history(read_table(spark, root, "wo_history")
                        .where(F.col("EmployeeId").isNotNull())
                        .select("WorkOrderId", "WoHistoryId", "EmployeeId", "MinutesWorked",
                                "WoHistoryDate"))
    return (h.groupBy("EmployeeId", month_start(F.col("WoHistoryDate")).alias("month"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.col("MinutesWorked").cast("bigint")).alias("minutes"),
                 F.count_distinct("WorkOrderId").alias("orders")))


def technician_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` employees by minutes worked per company and month.

    Minutes are summed per (order, employee, month) before the company is
    looked up, so the join sees one row per such triple and the hottest order
    is already collapsed; the ranking window then holds one row per employee
    of a company-month."""
    h = R.dedup_history(read_table(spark, root, "wo_history")
                        .where(F.col("EmployeeId").isNotNull())
                        .select("WorkOrderId", "WoHistoryId", "EmployeeId", "MinutesWorked",
                                "WoHistoryDate"))
    per_order = (h.groupBy("WorkOrderId", "EmployeeId", month_start(F.col("WoHistoryDate")).alias("month"))
                 .agg(F.sum(F.col("MinutesWorked").cast("bigint")).alias("minutes")))
    wo = read_table(spark, root, "work_orders").select("WorkOrderId", "CompanyId")
    per_emp = (per_order.join(wo, "WorkOrderId", "inner")
               .groupBy("CompanyId", "month", "EmployeeId")
               .agg(F.sum("minutes").alias("minutes"))
               .where(F.col("minutes").isNotNull()))
    w = Window.partitionBy("CompanyId", "month").orderBy(F.desc("minutes"), "EmployeeId")
    return (per_emp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("CompanyId", "month", "rank", "EmployeeId", "minutes"))


def lease_expiry_schedule(spark: SparkSession, root: str, as_of: dt.datetime = P.AS_OF,
                          horizon_days: int = P.LEASE_HORIZON_DAYS) -> DataFrame:
    """Active leases ending within the horizon, with tenant name and whole days left."""
    start = ts_literal(as_of)
    leases = read_table(spark, root, "leases").where(
        (F.col("IsActiveLease") == 1) & (F.col("DateEnd") >= start)
        & (F.col("DateEnd") < ts_literal(as_of + dt.timedelta(days=horizon_days))))
    tenants = read_table(spark, root, "tenants").select("TenantId", "TenantName")
    return (leases.join(tenants, "TenantId", "left")
            .select("LeaseId", "TenantId", "TenantName", "ExternalLeaseCode", "DateEnd",
                    (elapsed(start, F.col("DateEnd")) / 86400).cast("int").alias("days_left")))


def current_leased_areas(leases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct area ids under an active link of an active lease running at ``as_of``."""
    t = ts_literal(as_of)
    cur = leases.where((F.col("IsActiveLease") == 1) & (F.col("DateStart") <= t) & (F.col("DateEnd") >= t))
    links = cur.select(F.explode("AreaLinks").alias("l"))
    return (links.where(F.col("l.IsActiveTenantAreaLease") == 1)
            .select(F.col("l.AreaId").alias("AreaId")).distinct())


def area_occupancy(spark: SparkSession, root: str, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Share of each building's active areas under a current active lease."""
    areas = read_table(spark, root, "areas").select("AreaId", "BuildingId", "IsActiveArea")
    leased = current_leased_areas(read_table(spark, root, "leases"), as_of) \
        .withColumn("leased", F.lit(1))
    a = areas.join(leased, "AreaId", "left")
    active = F.col("IsActiveArea") == 1
    out = (a.groupBy("BuildingId")
           .agg(F.count(F.when(active, 1)).alias("active_areas"),
                F.count(F.when(active & (F.col("leased") == 1), 1)).alias("leased_areas")))
    return out.withColumn("occupancy", F.when(F.col("active_areas") > 0,
                                              F.col("leased_areas") / F.col("active_areas")))


def pm_compliance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled, completed and on-time PM orders per company and scheduled month."""
    wo = read_table(spark, root, "work_orders")
    pm = wo.where(is_type(F.col("WoType"), "PM")
                  & (F.col("DateCancelled").isNull() | (F.col("DateCancelled") == not_set_literal())))
    done = is_set(F.col("DateWorkCompleted"))
    return (pm.groupBy("CompanyId", month_start(F.col("DateScheduled")).alias("month"))
            .agg(F.count(F.lit(1)).alias("scheduled"),
                 F.count(F.when(done, 1)).alias("completed"),
                 F.count(F.when(done & (F.col("DateWorkCompleted") <= F.col("DateScheduled")), 1))
                 .alias("on_time")))


def tr_response_times(spark: SparkSession, root: str) -> DataFrame:
    """TR orders, dispatched orders and mean minutes to first dispatch per
    company and property."""
    wo = read_table(spark, root, "work_orders").where(is_type(F.col("WoType"), "TR")) \
        .select("WorkOrderId", "CompanyId", "ExternalPropertyCode", "DateCreated")
    first = (read_table(spark, root, "wo_history").where(F.col("WoHistoryEvent") == R.EV_DISPATCH)
             .groupBy("WorkOrderId").agg(F.min("WoHistoryDate").alias("first_dispatch")))
    minutes = elapsed(F.col("DateCreated"), F.col("first_dispatch")) / 60
    return (wo.join(first, "WorkOrderId", "left")
            .groupBy("CompanyId", "ExternalPropertyCode")
            .agg(F.count(F.lit(1)).alias("tr_orders"),
                 F.count("first_dispatch").alias("dispatched"),
                 F.avg(minutes).alias("avg_minutes_to_dispatch")))


def vendor_labour_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and orders per company and vendor code from vendor labour events."""
    emp = read_table(spark, root, "employees").where(F.col("IsVendor") == 1)
    rows = R.labour_rows(read_table(spark, root, "wo_history"), emp).where(F.col("VendorCode").isNotNull())
    per_order = (rows.groupBy("WorkOrderId", "VendorCode")
                 .agg(F.sum(F.col("MinutesWorked").cast("bigint")).alias("minutes")))
    wo = read_table(spark, root, "work_orders").select("WorkOrderId", "CompanyId")
    return (per_order.join(wo, "WorkOrderId", "inner")
            .groupBy("CompanyId", "VendorCode")
            .agg(F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("orders")))


def work_order_event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Event count, first and last event time and longest quiet gap per order."""
    h = R.dedup_history(read_table(spark, root, "wo_history")
                        .select("WorkOrderId", "WoHistoryId", "WoHistoryDate"))
    stats = (h.groupBy("WorkOrderId")
             .agg(F.count(F.lit(1)).alias("events"), F.min("WoHistoryDate").alias("first_event"),
                  F.max("WoHistoryDate").alias("last_event")))
    gaps = max_consecutive_gap(h, "WorkOrderId", "WoHistoryDate")
    return (stats.join(gaps, "WorkOrderId", "left")
            .select("WorkOrderId", "events", "first_event", "last_event", "max_gap_seconds"))


def estimate_to_bill_variance(spark: SparkSession, root: str) -> DataFrame:
    """Estimated, billed and billable amounts per TR order, and billed minus estimated."""
    wo = read_table(spark, root, "work_orders").where(is_type(F.col("WoType"), "TR")) \
        .select("WorkOrderId", "RequestId")
    est = R.estimate_totals(read_table(spark, root, "estimates"))
    bills = R.bill_totals_by_kind(read_table(spark, root, "bill_lines"))
    return (wo.join(est, "RequestId", "left").join(bills, "WorkOrderId", "left")
            .select("WorkOrderId", F.col("TotalAmountEstimated").alias("Estimated"), "Billed", "Billable",
                    (F.col("Billed") - F.col("TotalAmountEstimated")).cast(R.MONEY).alias("Variance")))


def wo_cycle_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile hours from creation to completion
    per company and order type (mergeable sketches, partial aggregation)."""
    wo = read_table(spark, root, "work_orders").where(is_set(F.col("DateWorkCompleted")))
    hours = elapsed(F.col("DateCreated"), F.col("DateWorkCompleted")) / 3600
    pct = F.percentile_approx(hours, [0.5, 0.9], 10000)
    return (wo.groupBy("CompanyId", fold_key(F.col("WoType")).alias("wo_type"))
            .agg(F.count(F.lit(1)).alias("n_orders"), pct.alias("p"))
            .select("CompanyId", "wo_type", "n_orders", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90")))


DATE_COLUMNS = ["DateCreated", "DateUpdated", "DateScheduled", "DateDispatched", "DateAccepted",
                "DateWorkStarted", "DateWorkCompleted", "DateClosed", "DateVerified", "DateCancelled",
                "DateEscalated1", "DateEscalated2", "DateEscalated3"]


def sentinel_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Not-set sentinel and NULL counts of each work-order date column, in one scan."""
    wo = read_table(spark, root, "work_orders")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in DATE_COLUMNS:
        aggs += [F.count(F.when(F.col(c) == not_set_literal(), 1)).alias(f"s_{c}"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}")]
    one = wo.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s_{c}").alias("sentinel_rows"),
                               F.col(f"n_{c}").alias("null_rows")) for c in DATE_COLUMNS])
    return (one.select("rows", F.inline(pairs))
            .select("column_name", "rows", "sentinel_rows", "null_rows"))


def work_order_date_rendering(spark: SparkSession, root: str) -> DataFrame:
    """Order dates as extract text, the not-set sentinel blanked."""
    wo = read_table(spark, root, "work_orders")
    return wo.select("WorkOrderId",
                     blank_not_set(F.col("DateCreated")).alias("DateOpened"),
                     blank_not_set(F.col("DateScheduled")).alias("DateDue"),
                     blank_not_set(F.col("DateDispatched")).alias("DateDispatched"),
                     blank_not_set(F.col("DateWorkCompleted")).alias("DateCompleted"),
                     blank_not_set(F.col("DateCancelled")).alias("DateCancelled"),
                     blank_not_set(F.col("DateUpdated")).alias("StatusDate"))


def work_order_text_rendering(spark: SparkSession, root: str) -> DataFrame:
    """Order free text as the extracts print it: scrubbed, cut and quoted."""
    wo = read_table(spark, root, "work_orders")
    return wo.select(
        "WorkOrderId",
        quote_text(scrub_text(F.col("WoDescription"))).alias("WOTitle"),
        quote_text(scrub_text(F.coalesce(F.col("Schedule.ScheduleDescription"), F.lit("")))).alias("SchedTitle"),
        quote_text(truncate_text(scrub_text(F.col("WoDetail")), 250)).alias("Detail"),
        quote_text(scrub_text(F.col("EmployeeAssignedFullName"))).alias("AssignedTo"))


# Age buckets of open orders, in days since creation: (label, lowest age, highest age or None).
AGE_BUCKETS = [("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("366+", 366, None)]


def open_work_order_aging(spark: SparkSession, root: str, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Orders still open at ``as_of`` per company, order type and age bucket.

    Open means created by then and not yet completed, closed or cancelled by
    then (a not-set or NULL date counts as not yet).  Age is whole days from
    creation to ``as_of``."""
    t = ts_literal(as_of)

    def not_yet(c):
        return ~is_set(F.col(c)) | (F.col(c) > t)

    wo = read_table(spark, root, "work_orders").where(
        (F.col("DateCreated") <= t) & not_yet("DateWorkCompleted") & not_yet("DateClosed") & not_yet("DateCancelled"))
    age = (elapsed(F.col("DateCreated"), t) / 86400).cast("bigint")
    bucket = None
    for label, low, high in AGE_BUCKETS:
        cond = (age >= low) if high is None else age.between(low, high)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return (wo.groupBy("CompanyId", fold_key(F.col("WoType")).alias("wo_type"), bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("open_orders"), F.min("DateCreated").alias("oldest_created")))


def work_order_backlog_by_month(spark: SparkSession, root: str, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Orders opened and finished per company and month, and those still open at
    its end, from the company's first month to the last full one before ``as_of``.

    An order is finished when it was first completed, closed or cancelled, but not
    before it was created.  Orders are counted per month first; the running total
    then sees one row per company and month."""
    t = ts_literal(as_of)
    ends = [F.when(is_set(F.col(c)), F.col(c)) for c in ("DateWorkCompleted", "DateClosed", "DateCancelled")]
    orders = (read_table(spark, root, "work_orders").where(is_set(F.col("DateCreated")) & (F.col("DateCreated") < t))
              .select("CompanyId", "DateCreated", F.least(*ends).alias("ended")))
    finished = F.when(F.col("ended").isNotNull(), F.greatest("ended", "DateCreated"))
    steps = orders.select("CompanyId", F.explode(F.array(
        F.struct(month_start(F.col("DateCreated")).alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("finished")),
        F.struct(month_start(finished).alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("finished")))).alias("s"))
    last = month_start(t - F.expr("INTERVAL 1 MICROSECOND"))
    counts = (steps.select("CompanyId", "s.*").where(F.col("month") <= last).groupBy("CompanyId", "month")
              .agg(F.sum("opened").alias("opened"), F.sum("finished").alias("finished")))
    months = counts.groupBy("CompanyId").agg(F.min("month").alias("first")).select(
        "CompanyId", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("CompanyId").orderBy("month")
    return (months.join(counts, ["CompanyId", "month"], "left").fillna(0, ["opened", "finished"])
            .withColumn("open_at_end", F.sum(F.col("opened") - F.col("finished")).over(so_far)))


def event_transition_times(spark: SparkSession, root: str) -> DataFrame:
    """How often one event follows another per company, and after how many hours.

    Transitions are added up per order before its company is looked up."""
    history = R.dedup_history(read_table(spark, root, "wo_history")
                              .select("WorkOrderId", "WoHistoryId", "WoHistoryEvent", "WoHistoryDate"))
    per_order = (transitions(history, "WorkOrderId", "WoHistoryDate", "WoHistoryId", "WoHistoryEvent")
                 .groupBy("WorkOrderId", F.col("from_value").alias("from_event"), F.col("to_value").alias("to_event"))
                 .agg(F.count("*").alias("n"), F.sum("micros").alias("micros")))
    orders = read_table(spark, root, "work_orders").select("WorkOrderId", "CompanyId")
    return (per_order.join(orders, "WorkOrderId").groupBy("CompanyId", "from_event", "to_event")
            .agg(F.sum("n").alias("transitions"), (F.sum("micros") / (F.sum("n") * 3.6e9)).alias("mean_hours")))


def due_dates(scheduled: str, period: str, kind: str, since: dt.datetime, until: dt.datetime) -> F.Column:
    """Array of the times from ``since`` until before ``until`` at which an order comes
    up again, every ``period`` days, weeks or months (``kind`` D, W or M) after
    ``scheduled``.  Arguments are column names."""
    months = "(12 * (year({0}) - year({1})) + month({0}) - month({1}))"
    first, end = (f"TIMESTAMP_NTZ '{t:%Y-%m-%d %H:%M:%S}'" for t in (since, until))

    def repeated(distance: str, step: str, interval: str) -> str:
        # Times are counted off from the first that may fall in the period.
        lo = f"greatest(1, CAST(ceil({distance.format(first, scheduled)} / ({step})) AS BIGINT))"
        hi = f"CAST(floor({distance.format(end, scheduled)} / ({step})) AS BIGINT)"
        return f"if({lo} <= {hi}, transform(sequence({lo}, {hi}), n -> {scheduled} + {interval.format(f'CAST(n * {step} AS INT)')}), array())"

    days = "datediff({0}, {1})"
    due = (f"CASE WHEN {period} >= 1 THEN CASE upper({kind}) WHEN 'D' THEN {repeated(days, f'CAST({period} AS BIGINT)', 'make_dt_interval({0})')} "
           f"WHEN 'W' THEN {repeated(days, f'7L * {period}', 'make_dt_interval({0})')} "
           f"WHEN 'M' THEN {repeated(months, f'CAST({period} AS BIGINT)', 'make_ym_interval(0, {0})')} END END")
    return F.expr(f"filter({due}, t -> t >= {first} AND t < {end})")


def pm_workload_forecast(spark: SparkSession, root: str, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """PM orders that come due in the next twelve months, and their estimated minutes,
    per company and month.  The latest order of each schedule is repeated."""
    orders = read_table(spark, root, "work_orders").where(
        is_type(F.col("WoType"), "PM") & F.col("ScheduleId").isNotNull() & F.col("Schedule").isNotNull()
        & is_set(F.col("DateScheduled")))
    latest = (orders.groupBy("CompanyId", "ScheduleId")
              .agg(F.max(F.struct("DateScheduled", "WorkOrderId", "Schedule.Period", "Schedule.PeriodType",
                                  R.estimated_minutes(F.col("Tasks")).alias("minutes"))).alias("o"))
              .select("CompanyId", "o.*"))
    due = latest.select("CompanyId", "minutes", F.explode(due_dates(
        "DateScheduled", "Period", "PeriodType", as_of, as_of.replace(year=as_of.year + 1))).alias("due"))
    return (due.groupBy("CompanyId", month_start(F.col("due")).alias("month"))
            .agg(F.count("*").alias("due_orders"), F.sum("minutes").alias("estimated_minutes")))

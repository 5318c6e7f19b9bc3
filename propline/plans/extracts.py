"""The three published extracts: contacts, PM work orders, TR work orders.

Each extract has a *typed* form for analysis and a *rendered* form whose
columns print exactly as the delivered CSV: text quoted without escaping,
free text scrubbed and cut to 250 characters, not-set dates blank, missing
roll-ups as 0.  PM and TR extracts are sorted by property, building and
display id compared ignoring case and trailing spaces; the contact extract
is de-duplicated after rendering, so contacts that were re-created with the
same details print once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.functions.dates import blank_not_set, date_only, format_timestamp_or_blank, is_set
from propline.functions.labels import yes_no
from propline.functions.session import register_functions
from propline.functions.text import clean_text, flatten_whitespace, quote_text, scrub_text, truncate_text
from propline.operators import rollups as R
from propline.plans import params as P
from propline.plans.contacts import lease_codes_by_area, locate_contacts
from propline.plans.layout import company_history
from propline.plans.workorders import inspection_rows, pm_extract_typed, requested_by, tr_orders
from propline.sources import store
from propline.sources.sinks import (dated_path, numbered_lines, read_extract, read_snapshot, write_error_file, write_extract,
                                    write_snapshot)
from propline.sources.tables import read_table, register_views

SORT_COLUMNS = ("_s_property", "_s_building", "_s_display", "_s_order")


def col(name: str) -> Column:
    return F.col(name)


def q(c: Column) -> Column:
    return quote_text(c)


def qe(c: Column) -> Column:
    """Quoted, NULL printed as ""."""
    return quote_text(F.coalesce(c, F.lit("")))


def note(c: Column) -> Column:
    """Free-text note: cleaned, first 250 characters, quoted."""
    return quote_text(truncate_text(clean_text(c), 250))


def zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def folded(name: str) -> Column:
    return F.lower(F.rtrim(F.col(name)))


def sort_columns() -> list[Column]:
    """Property, building, display id ignoring case and trailing spaces; the
    order id keeps the order of equal keys stable."""
    return [folded("PropertyName").alias("_s_property"), folded("BuildingName").alias("_s_building"),
            folded("DisplayId").alias("_s_display"), col("WorkOrderId").alias("_s_order")]


# ---------------------------------------------------------------- PM

def pm_rendered(typed: DataFrame) -> DataFrame:
    """The 34 columns of the PM extract as printed, plus the sort columns."""
    b = blank_not_set
    return typed.select(
        q(col("PropertyName")).alias("PropertyName"), q(col("BuildingName")).alias("BuildingName"),
        q(col("ExternalBuildingCode")).alias("BuildingCode"), q(col("DisplayId")).alias("DisplayId"),
        q(col("WoStatusDescription")).alias("STATUS"), b(col("DateUpdated")).alias("StatusDate"),
        b(col("DateCreated")).alias("DateOpened"), b(col("DateScheduled")).alias("DateDue"),
        b(col("DateDispatched")).alias("DateDispatched"), b(col("DateWorkCompleted")).alias("DateCompleted"),
        q(scrub_text(col("EmployeeAssignedFullName"))).alias("AssignedTo"),
        q(clean_text(col("Floor"))).alias("Floor"), q(clean_text(col("Suite"))).alias("Suite"),
        col("IsOnDemand").alias("OnDemand"), q(scrub_text(col("EquipmentClassDescription"))).alias("System"),
        q(scrub_text(col("EquipmentDescription"))).alias("Equipment"), col("Priority"), col("ScheduleId"),
        q(scrub_text(col("WoDescription"))).alias("WOTitle"),
        q(scrub_text(F.coalesce(col("ScheduleDescription"), F.lit("")))).alias("SchedTitle"),
        col("TradeDescription").alias("Trade"), col("EstTime"), col("ActTime"),
        note(col("ClosureNotes")).alias("ClosureNotes"), col("IsCallAttention").alias("NotifySupervisor"),
        col("IsMissingValues").alias("MissingValues"), b(col("DateCancelled")).alias("DateCancelled"),
        col("IsAutoCancelled"), col("Period"), col("PeriodType"), col("IsActiveEquipment"), col("NumTasks"),
        col("EquipmentId"), q(col("ExternalPropertyCode")).alias("PropertyCode"),
        *sort_columns())


def pm_extract_file(spark: SparkSession, root: str, out_dir: str | None = None,
                    company_id: int = P.COMPANY_ID, since: dt.datetime = P.PM_SINCE,
                    as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Publish the 34-column PM extract as a dated CSV with header, sorted.
    Returns the published lines."""
    out_dir = out_dir or store.new_run_dir(spark, "exports")
    typed = pm_extract_typed(read_table(spark, root, "work_orders"), read_table(spark, root, "wo_history"),
                             company_id, since)
    path = write_extract(pm_rendered(typed), dated_path(out_dir, "PMFull", as_of), sort_by=SORT_COLUMNS)
    return read_extract(spark, path)


def pm_extract_lines(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
                     since: dt.datetime = P.PM_SINCE) -> DataFrame:
    """The lines of the PM extract with their numbers, the header being line 1,
    for readers that want a table instead of files."""
    typed = pm_extract_typed(read_table(spark, root, "work_orders"), read_table(spark, root, "wo_history"),
                             company_id, since)
    return numbered_lines(pm_rendered(typed), SORT_COLUMNS)


# ---------------------------------------------------------------- TR

TR_COLUMNS = [
    "WorkOrderId", "PropertyName", "BuildingName", "BuildingCode", "DisplayId", "Proactive", "RequestedBy",
    "STATUS", "StatusDate", "DateDue", "DateOpened", "DateDispatched", "DateAccepted", "DateWorkStarted",
    "DateEstimateGenerated", "DateEstimateApproved", "DateCompleted", "DateClosed", "DateVerified",
    "DateInvoiced", "TenantName", "TenantID", "AssignedTo", "Floor", "Suite", "RequestType", "Priority",
    "Trade", "ContactName", "ContactEmailAddress", "OWNER", "ScheduleId", "WoDetail", "TimeTaken",
    "TotalAmountBilled", "TotalAmountEstimated", "LeaseIdBilled", "TotalAmountBillable", "QRSRating",
    "QRSComment", "ClosureNotes", "RequestSource", "TimeAcceptance", "TimeResponse", "TimeCompletion",
    "NumEmployees", "IsVendor", "VendorCode", "InspectionSchedule", "BulletinType", "InspectionId",
    "DateEscalated1", "DateEscalated2", "DateEscalated3", "DateDelayed", "DelayComment", "PropertyCode",
]


def tr_extract_typed(work_orders: DataFrame, history: DataFrame, employees: DataFrame,
                     bill_lines: DataFrame, estimates: DataFrame, company_id: int | None = P.COMPANY_ID,
                     as_of: dt.datetime = P.AS_OF, days: int = P.TR_WINDOW_DAYS,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed TR extract: one row per order x inspection x billed lease code x
    generated estimate event x approved estimate event, with every roll-up.

    ``keep`` names columns of the order to put in front.

    The window selects a small slice of the orders, so the event log, the
    billing lines and the estimates are first restricted to those orders with a semi-join (a
    broadcast filter when the slice is small), then rolled up per order."""
    orders = tr_orders(work_orders, company_id, as_of, days)
    keys = orders.select("WorkOrderId")
    hist = company_history(history, company_id).join(keys, "WorkOrderId", "left_semi")
    lines = bill_lines.join(keys, "WorkOrderId", "left_semi")
    events = R.tr_event_rollup(hist).select(
        "WorkOrderId", col("FirstDispatch").alias("_first_dispatch"), col("FirstDelay").alias("_first_delay"),
        col("ClosureNote").alias("_closure"), col("DelayNote").alias("_delay_note"))
    labour = R.labour_rollup(hist, employees).select(
        "WorkOrderId", col("TimeTaken").alias("_time"), col("NumEmployees").alias("_employees"),
        col("IsVendor").alias("_vendor"), col("VendorCode").alias("_vendor_code"))
    estimates = estimates.join(orders.select("RequestId"), "RequestId", "left_semi")
    billed = R.billed_by_lease(lines)
    billable = R.billable_totals(lines)
    est_total = R.estimate_totals(estimates)
    miles = R.estimate_milestones(estimates)
    rows = (inspection_rows(orders)
            .join(billed, "WorkOrderId", "left")
            .join(miles, "RequestId", "left")
            .join(events, "WorkOrderId", "left")
            .join(labour, "WorkOrderId", "left")
            .join(billable, "WorkOrderId", "left")
            .join(est_total, "RequestId", "left"))
    return rows.select(
        *keep, "WorkOrderId", "PropertyName", "BuildingName", col("ExternalBuildingCode").alias("BuildingCode"),
        "DisplayId", yes_no(col("IsProactive")).alias("Proactive"), requested_by().alias("RequestedBy"),
        col("WoStatusDescription").alias("STATUS"), col("DateUpdated").alias("StatusDate"),
        col("DateScheduled").alias("DateDue"), col("DateCreated").alias("DateOpened"),
        col("_first_dispatch").alias("DateDispatched"), "DateAccepted", "DateWorkStarted",
        "DateEstimateGenerated", "DateEstimateApproved", col("DateWorkCompleted").alias("DateCompleted"),
        "DateClosed", "DateVerified", "DateInvoiced", "TenantName", col("ExternalTenantCode").alias("TenantID"),
        col("EmployeeAssignedFullName").alias("AssignedTo"), "Floor", "Suite",
        col("RequestTypeDescription").alias("RequestType"), "Priority", col("TradeDescription").alias("Trade"),
        "ContactName", "ContactEmailAddress", col("EmployeeOwnerFullName").alias("OWNER"), "ScheduleId",
        "WoDetail", col("_time").alias("TimeTaken"), "TotalAmountBilled", "TotalAmountEstimated",
        col("ExternalLeaseCode").alias("LeaseIdBilled"), "TotalAmountBillable", "QRSRating", "QRSComment",
        col("_closure").alias("ClosureNotes"), col("RequestSourceDescription").alias("RequestSource"),
        "TimeAcceptance", "TimeResponse", "TimeCompletion", col("_employees").alias("NumEmployees"),
        col("_vendor").alias("IsVendor"), col("_vendor_code").alias("VendorCode"),
        col("TemplateName").alias("InspectionSchedule"), "BulletinType", "InspectionId",
        "DateEscalated1", "DateEscalated2", "DateEscalated3", col("_first_delay").alias("DateDelayed"),
        col("_delay_note").alias("DelayComment"), col("ExternalPropertyCode").alias("PropertyCode"))


def tr_extract(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
               as_of: dt.datetime = P.AS_OF, days: int = P.TR_WINDOW_DAYS) -> DataFrame:
    """Typed TR extract of one company's orders of the last ``days`` days."""
    tables = {n: read_table(spark, root, n)
              for n in ("work_orders", "wo_history", "employees", "bill_lines", "estimates")}
    return tr_extract_typed(tables["work_orders"], tables["wo_history"], tables["employees"],
                            tables["bill_lines"], tables["estimates"], company_id, as_of, days)


ORDER_DATES = ("StatusDate", "DateDue", "DateOpened", "DateAccepted", "DateWorkStarted", "DateCompleted", "DateClosed",
               "DateVerified", "DateEscalated1", "DateEscalated2", "DateEscalated3")
ZERO_IF_NULL = ("TimeTaken", "TotalAmountBilled", "TotalAmountEstimated", "TotalAmountBillable", "NumEmployees", "IsVendor",
                "InspectionId")
EMPTY_IF_NULL = ("LeaseIdBilled", "VendorCode", "InspectionSchedule", "BulletinType")


def with_tr_defaults(typed: DataFrame) -> DataFrame:
    """The typed TR extract with what its readers expect for missing values:
    NULL for dates not set, 0 for figures and empty text for codes."""
    types = dict(typed.dtypes)
    return typed.withColumns({
        **{c: F.when(is_set(col(c)), col(c)) for c in ORDER_DATES},
        **{c: F.coalesce(col(c), F.lit(0).cast(types[c])) for c in ZERO_IF_NULL},
        **{c: F.coalesce(col(c), F.lit("")) for c in EMPTY_IF_NULL}})


def tr_extract_typed_rows(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
                          as_of: dt.datetime = P.AS_OF, days: int = P.TR_WINDOW_DAYS) -> DataFrame:
    """The typed TR extract of one company with missing values filled in."""
    return with_tr_defaults(tr_extract(spark, root, company_id, as_of, days))


def tr_rendered(typed: DataFrame) -> DataFrame:
    """The 56 columns of the TR extract as printed, plus the sort columns."""
    v, n = blank_not_set, format_timestamp_or_blank
    text = {"PropertyName": q, "BuildingName": q, "BuildingCode": q, "DisplayId": q, "Proactive": q,
            "RequestedBy": q, "STATUS": q, "TenantName": lambda c: q(clean_text(c)), "TenantID": q,
            "AssignedTo": lambda c: q(clean_text(c)), "Floor": lambda c: q(clean_text(c)),
            "Suite": lambda c: q(clean_text(c)), "RequestType": q, "Trade": q,
            "ContactName": lambda c: q(clean_text(c)), "ContactEmailAddress": q, "OWNER": q,
            "WoDetail": note, "QRSComment": note, "ClosureNotes": note, "RequestSource": q,
            "LeaseIdBilled": qe, "VendorCode": qe, "InspectionSchedule": qe, "BulletinType": qe,
            "DelayComment": note, "PropertyCode": q}
    dates_n = {"DateDispatched", "DateEstimateGenerated", "DateEstimateApproved", "DateInvoiced", "DateDelayed"}
    out = []
    for name in TR_COLUMNS[1:]:
        c = col(name)
        if name in text:
            c = text[name](c)
        elif name in ORDER_DATES:
            c = v(c)
        elif name in dates_n:
            c = n(c)
        elif name in ZERO_IF_NULL:
            c = zero(c)
        out.append(c.alias(name))
    return typed.select(*out, *sort_columns())


def tr_extract_file(spark: SparkSession, root: str, out_dir: str | None = None,
                    company_id: int = P.COMPANY_ID, as_of: dt.datetime = P.AS_OF,
                    days: int = P.TR_WINDOW_DAYS) -> DataFrame:
    """Publish the 56-column TR extract as a dated CSV with header, sorted.
    Returns the published lines."""
    out_dir = out_dir or store.new_run_dir(spark, "exports")
    typed = tr_extract(spark, root, company_id, as_of, days)
    path = write_extract(tr_rendered(typed), dated_path(out_dir, "TRFull", as_of), sort_by=SORT_COLUMNS)
    return read_extract(spark, path)


# ---------------------------------------------------------------- contacts

def contact_rendered(contacts: DataFrame, tenants: DataFrame, areas: DataFrame, leases: DataFrame,
                     company_id: int, as_of: dt.datetime) -> DataFrame:
    """The 44 columns of the contact extract as printed, de-duplicated."""
    located = locate_contacts(contacts, tenants, areas, company_id)
    codes = lease_codes_by_area(leases, tenants, company_id, as_of)
    rows = located.join(codes, ["CompanyId", "AreaId"], "left")

    def u(name: str) -> Column:
        return q(clean_text(col(name)))

    return rows.select(
        q(col("PropertyName")).alias("PropertyName"), q(col("BuildingName")).alias("BuildingName"),
        q(col("ExternalBuildingCode")).alias("PropertyId"), q(col("TenantName")).alias("TenantName"),
        q(col("ExternalTenantCode")).alias("TenantId"), col("IsActiveTenant"),
        u("ContactName").alias("ContactName"), u("ContactTitle").alias("ContactTitle"),
        u("ExternalContactCode").alias("ContactId_1"), col("IsActiveContact"), u("Username").alias("Username"),
        date_only(col("DateUpdatedUtc")).alias("Updated"), u("Floor").alias("Floor"), u("Suite").alias("Suite"),
        qe(col("LeaseCode")).alias("LeaseCode"), qe(col("ExternalFloorCode")).alias("FloorCode"),
        qe(col("ExternalSuiteCode")).alias("SuiteCode"), q(col("LocaleCode")).alias("LocaleCode"),
        date_only(col("LastLoginDate")).alias("LastLoginDate"),
        q(col("ContactEmailAddress")).alias("EmailAddress"),
        q(col("AlternateEmailAddress")).alias("AlternateEmailAddress"),
        q(col("ContactPhoneNumber")).alias("PhoneNumber"), q(col("ContactFaxNumber")).alias("FaxNumber"),
        q(col("EmergencyPhone1")).alias("PrimaryEmergencyPhone"),
        q(col("EmergencyPhone2")).alias("SecondaryEmergencyPhone"),
        q(col("EmergencyEmail")).alias("EmergencyEmail"), q(col("EmergencySms")).alias("EmergencySMS"),
        q(truncate_text(flatten_whitespace(clean_text(col("ContactNotes"))), 250)).alias("Notes"),
        *[col(p) for p in PERMISSIONS], col("ContactFirstName"), col("ContactLastName")).distinct()


PERMISSIONS = ["IsRequester", "IsAuthorizer", "IsHost", "IsReserver", "IsAdministrator", "IsTenantAuthorizer",
               "IsCOISubscribed", "CanViewColleaguesRequests", "CanViewColleaguesReservations", "CanViewColleaguesVisits",
               "CanGrantColleaguesRequests", "CanGrantColleaguesReservations", "CanGrantColleaguesVisits",
               "CanAccessTenantGroupProperties"]


def contact_extract_typed(contacts: DataFrame, tenants: DataFrame, areas: DataFrame, leases: DataFrame,
                          company_id: int | None, as_of: dt.datetime) -> DataFrame:
    """The contact extract before quoting: ``CompanyId``, then the smallest id of
    the contacts that a row stands for, then its 44 columns, which are distinct
    within a company."""
    codes = lease_codes_by_area(leases, tenants, company_id, as_of)
    rows = locate_contacts(contacts, tenants, areas, company_id).join(codes, ["CompanyId", "AreaId"], "left")
    cleaned = {name: clean_text(col(name)) for name in ("ContactName", "ContactTitle", "Username", "Floor", "Suite")}
    columns = {
        "PropertyName": col("PropertyName"), "BuildingName": col("BuildingName"), "PropertyId": col("ExternalBuildingCode"),
        "TenantName": col("TenantName"), "TenantId": col("ExternalTenantCode"), "IsActiveTenant": col("IsActiveTenant"),
        "ContactName": cleaned["ContactName"], "ContactTitle": cleaned["ContactTitle"],
        "ContactId_1": clean_text(col("ExternalContactCode")), "IsActiveContact": col("IsActiveContact"),
        "Username": cleaned["Username"], "Updated": col("DateUpdatedUtc").cast("date"), "Floor": cleaned["Floor"],
        "Suite": cleaned["Suite"], "LeaseCode": F.coalesce("LeaseCode", F.lit("")),
        "FloorCode": F.coalesce("ExternalFloorCode", F.lit("")), "SuiteCode": F.coalesce("ExternalSuiteCode", F.lit("")),
        "LocaleCode": col("LocaleCode"), "LastLoginDate": col("LastLoginDate").cast("date"),
        "EmailAddress": col("ContactEmailAddress"), "AlternateEmailAddress": col("AlternateEmailAddress"),
        "PhoneNumber": col("ContactPhoneNumber"), "FaxNumber": col("ContactFaxNumber"),
        "PrimaryEmergencyPhone": col("EmergencyPhone1"), "SecondaryEmergencyPhone": col("EmergencyPhone2"),
        "EmergencyEmail": col("EmergencyEmail"), "EmergencySMS": col("EmergencySms"),
        "Notes": truncate_text(clean_text(col("ContactNotes")), 250), **{p: col(p) for p in PERMISSIONS},
        "ContactFirstName": col("ContactFirstName"), "ContactLastName": col("ContactLastName")}
    return (rows.select("CompanyId", col("ContactId").alias("_id"), *[c.alias(name) for name, c in columns.items()])
            .groupBy("CompanyId", *columns).agg(F.min("_id").alias("FirstContactId"))
            .select("CompanyId", "FirstContactId", *columns))


def contact_extract(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
                    as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """The typed contact extract of one company."""
    tables = [read_table(spark, root, n) for n in ("contacts", "tenants", "areas", "leases")]
    return contact_extract_typed(*tables, company_id, as_of).drop("CompanyId")


def contact_extract_file(spark: SparkSession, root: str, out_dir: str | None = None,
                         company_id: int = P.COMPANY_ID, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Publish the 44-column de-duplicated contact extract as a dated CSV.
    Returns the published lines."""
    out_dir = out_dir or store.new_run_dir(spark, "exports")
    tables = {n: read_table(spark, root, n) for n in ("contacts", "tenants", "areas", "leases")}
    rendered = contact_rendered(tables["contacts"], tables["tenants"], tables["areas"], tables["leases"],
                                company_id, as_of)
    path = write_extract(rendered, dated_path(out_dir, "Contact", as_of))
    return read_extract(spark, path)


# ---------------------------------------------------------------- parameterised export

# A company's open work orders, as a parameterised Spark SQL export query.
COMPANY_ORDERS_QUERY = """
SELECT WorkOrderId, DisplayId, upper(rtrim(WoType)) AS WoType, PropertyName, BuildingName,
       WoStatusDescription, DateCreated, DateScheduled
FROM work_orders
WHERE CompanyId = :company_id
"""


def export_query(spark: SparkSession, sql: str, args: dict, out_dir: str, name: str,
                 as_of: dt.datetime) -> str | None:
    """Run a parameterised Spark SQL query and publish it as a dated, gzip
    CSV snapshot.  On failure, a dated error file records the message and
    None is returned; nothing is re-raised, so a scheduler sees the file."""
    try:
        return write_snapshot(spark.sql(sql, args=args), f"{out_dir}/{name}", as_of)
    except Exception as exc:
        write_error_file(spark, out_dir, name, as_of, f"{type(exc).__name__}: {exc}")
        return None


def export_query_to_csv(spark: SparkSession, root: str, out_dir: str | None = None,
                        company_id: int = P.COMPANY_ID, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Publish one company's work orders through the parameterised export and
    return the snapshot read back."""
    out_dir = out_dir or store.new_run_dir(spark, "exports")
    register_views(spark, root, ["work_orders"])
    path = export_query(spark, COMPANY_ORDERS_QUERY, {"company_id": company_id}, out_dir, "CompanyOrders", as_of)
    if path is None:
        raise RuntimeError(f"export failed; see {out_dir}/errors")
    return read_snapshot(spark, path)


# All work orders of a company with their full text.
COMPANY_TEXTS_QUERY = """
SELECT WorkOrderId, DisplayId, PropertyName, WoStatusDescription, WoDetail, DateScheduled
FROM work_orders
WHERE CompanyId = :company_id
"""


def company_order_snapshot(spark: SparkSession, root: str, out_dir: str | None = None,
                           company_id: int = P.COMPANY_ID, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Publish a company's work orders with their full text as a dated snapshot,
    and return its rows with their types, NULL text as empty text."""
    out_dir = out_dir or store.new_run_dir(spark, "exports")
    register_views(spark, root, ["work_orders"])
    path = export_query(spark, COMPANY_TEXTS_QUERY, {"company_id": company_id}, out_dir, "CompanyTexts", as_of)
    if path is None:
        raise RuntimeError(f"export failed; see {out_dir}/errors")
    texts = ["DisplayId", "PropertyName", "WoStatusDescription", "WoDetail"]
    return read_snapshot(spark, path).select(
        F.lit(as_of.date()).alias("export_date"), col("WorkOrderId").cast("bigint").alias("WorkOrderId"),
        *[F.coalesce(col(t), F.lit("")).alias(t) for t in texts], col("DateScheduled").cast("timestamp_ntz").alias("DateScheduled"))


# Notes of a company's work orders, with the functions that ``register_functions`` offers.
# One order may hold a large share of all events.  The join therefore keeps only orders in memory
# and lets events pass; copies are removed after the notes are spread evenly by their id.
ORDER_NOTES_QUERY = """
SELECT DISTINCT * FROM (
    SELECT /*+ SHUFFLE_HASH(o), REPARTITION(WoHistoryId) */
           h.WoHistoryId, h.WorkOrderId, o.DisplayId, h.WoHistoryEvent,
           export_timestamp(h.WoHistoryDate) AS EventDate, export_timestamp(o.DateWorkCompleted) AS DateCompleted,
           clean_text(h.WoHistoryDetail) AS Note
    FROM wo_history h JOIN work_orders o ON o.WorkOrderId = h.WorkOrderId
    WHERE o.CompanyId = :company_id AND rtrim(h.WoHistoryDetail) != '')
"""


def work_order_notes_export(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID) -> DataFrame:
    """All notes in a company's event log, as its SQL users export them."""
    register_functions(spark)
    register_views(spark, root, ["work_orders", "wo_history"])
    return spark.sql(ORDER_NOTES_QUERY, args={"company_id": company_id})

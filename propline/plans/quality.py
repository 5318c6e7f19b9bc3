"""Data-quality jobs over the operational tables.

Reports are written to the quality area of the workspace as a new version of
their table, then read back, so every run leaves an auditable result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propline.operators.hierarchy import hierarchy_roots
from propline.operators.quality import column_profile, declared_violations, duplicate_keys, orphan_keys
from propline.sources.store import publish, workspace
from propline.sources.tables import read_table

# Declared primary keys checked for repeats: (table, key column).
PRIMARY_KEYS = [
    ("work_orders", "WorkOrderId"), ("wo_history", "WoHistoryId"), ("bill_lines", "LineId"),
    ("estimates", "EstimateId"), ("contacts", "ContactId"), ("tenants", "TenantId"),
    ("areas", "AreaId"), ("leases", "LeaseId"),
]

# Declared relationships: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("wo_history", "WorkOrderId", "work_orders", "WorkOrderId"),
    ("bill_lines", "WorkOrderId", "work_orders", "WorkOrderId"),
    ("estimates", "RequestId", "work_orders", "RequestId"),
    ("wo_history", "EmployeeId", "employees", "EmployeeId"),
    ("contacts", "BaseTenantId", "tenants", "TenantId"),
    ("contacts", "BaseAreaId", "areas", "AreaId"),
    ("tenants", "TenantIdParent", "tenants", "TenantId"),
    ("leases", "TenantId", "tenants", "TenantId"),
    ("agent_history", "job_id", "agent_jobs", "job_id"),
]


# Documented column declarations of the tenant, area, contact and lease tables:
# (column, declared SQL type, text width, nullable), for the columns these tables carry.
DECLARED_COLUMNS = {
    "areas": [
        ("AreaId", "int", None, False), ("BuildingId", "int", None, False), ("IsActiveArea", "int", None, False),
        ("Floor", "varchar(50)", 50, False), ("Suite", "varchar(50)", 50, False),
        ("ExternalFloorCode", "varchar(50)", 50, False), ("ExternalSuiteCode", "varchar(50)", 50, False),
        ("DateUpdatedUtc", "datetime", None, False),
    ],
    "contacts": [
        ("ContactId", "int", None, False), ("BaseTenantId", "int", None, False), ("BaseAreaId", "int", None, False),
        ("IsActiveContact", "int", None, False), ("IsRequester", "int", None, False),
        ("IsAuthorizer", "int", None, False), ("IsHost", "int", None, False), ("IsReserver", "int", None, False),
        ("IsAdministrator", "int", None, False), ("IsTenantAuthorizer", "int", None, False),
        ("IsCOISubscribed", "int", None, False), ("CanViewColleaguesRequests", "int", None, False),
        ("CanViewColleaguesReservations", "int", None, False), ("CanViewColleaguesVisits", "int", None, False),
        ("CanGrantColleaguesRequests", "int", None, False), ("CanGrantColleaguesReservations", "int", None, False),
        ("CanGrantColleaguesVisits", "int", None, False), ("CanAccessTenantGroupProperties", "int", None, False),
        ("LocaleCode", "char(5)", 5, False), ("Username", "varchar(50)", 50, False),
        ("ExternalContactCode", "varchar(50)", 50, False), ("ContactTitle", "varchar(50)", 50, False),
        ("ContactFirstName", "varchar(50)", 50, False), ("ContactLastName", "varchar(50)", 50, False),
        ("ContactEmailAddress", "varchar(128)", 128, False), ("AlternateEmailAddress", "varchar(128)", 128, False),
        ("ContactPhoneNumber", "varchar(128)", 128, False), ("ContactFaxNumber", "varchar(128)", 128, True),
        ("EmergencyPhone1", "varchar(128)", 128, True), ("EmergencyPhone2", "varchar(128)", 128, True),
        ("EmergencyEmail", "varchar(128)", 128, True), ("EmergencySms", "varchar(128)", 128, True),
        ("LastLoginDate", "smalldatetime", None, False), ("ContactNotes", "varchar(2048)", 2048, False),
        ("DateUpdatedUtc", "datetime", None, False), ("ContactName", "varchar(101)", 101, False),
    ],
    "leases": [
        ("LeaseId", "int", None, False), ("TenantId", "int", None, False), ("IsActiveLease", "int", None, False),
        ("DateStart", "smalldatetime", None, False), ("DateEnd", "smalldatetime", None, False),
        ("ExternalLeaseCode", "varchar(50)", 50, False), ("LeaseTenantName", "varchar(50)", 50, False),
    ],
    "tenants": [
        ("TenantId", "int", None, False), ("BasePropertyId", "int", None, False),
        ("TenantIdParent", "int", None, False), ("IsActiveTenant", "int", None, False),
        ("TenantName", "varchar(50)", 50, False), ("ExternalTenantCode", "varchar(50)", 50, False),
        ("Notes", "varchar(2048)", 2048, False), ("DateUpdatedUtc", "datetime", None, False),
    ],
}


def _write_report(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = publish(df, workspace(spark, "quality", name))
    return spark.read.parquet(path)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values held by more than one row, per keyed table."""
    parts = [duplicate_keys(read_table(spark, root, t).select(k), k, t) for t, k in PRIMARY_KEYS]
    return _write_report(reduce(DataFrame.unionByName, parts), "duplicate_keys")


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values pointing to no parent row, per declared relationship."""
    parts = [orphan_keys(read_table(spark, root, ct).select(cc), cc,
                         read_table(spark, root, pt).select(pc), pc, f"{ct}.{cc}->{pt}.{pc}")
             for ct, cc, pt, pc in FOREIGN_KEYS]
    return _write_report(reduce(DataFrame.unionByName, parts), "orphan_references")


def declared_column_check(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in NOT NULL columns and text wider than declared, per documented
    column of the tenant, area, contact and lease tables, so loads into the
    documented tables can be checked before they fail."""
    parts = [declared_violations(read_table(spark, root, t), t, cols) for t, cols in DECLARED_COLUMNS.items()]
    return _write_report(reduce(DataFrame.unionByName, parts), "declared_columns")


def wo_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The event log with re-delivered copies removed, one row per history id,
    written as a new version of the de-duplicated table."""
    h = read_table(spark, root, "wo_history").dropDuplicates(["WoHistoryId"])
    path = publish(h, workspace(spark, "tables", "wo_history_dedup"))
    return spark.read.parquet(path)


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of each plain column of the
    work-order tables."""
    return reduce(DataFrame.unionByName,
                  [column_profile(read_table(spark, root, t), t) for t in ("work_orders", "wo_history")])


def frequent_work_orders_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most history rows (copies included).

    Counts are exact: a partially aggregated count per order collapses even
    the hottest order map-side, and the top ``k`` is taken per partition
    before the final merge."""
    counts = (read_table(spark, root, "wo_history").groupBy("WorkOrderId")
              .agg(F.count(F.lit(1)).alias("est_rows")))
    top = counts.orderBy(F.desc("est_rows"), "WorkOrderId").limit(k)
    # At most k rows remain, so one ranking partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("est_rows"), "WorkOrderId")))
    return ranked.select(F.col("rank").cast("int"), "WorkOrderId", "est_rows")


def tenant_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    """Every tenant resolved to the top of its parent chain."""
    t = read_table(spark, root, "tenants").select("TenantId", "TenantIdParent")
    return hierarchy_roots(t, "TenantId", "TenantIdParent")

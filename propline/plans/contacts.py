"""Contact and lease jobs: contact locations, probable duplicates, current and
overlapping leases per area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.functions.dates import month_start
from propline.functions.text import max_folded
from propline.operators.components import components
from propline.plans import params as P
from propline.plans.workorders import of_company, ts_literal
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

LOCATION_COLUMNS = ["ContactId", "TenantId", "PropertyName", "TenantName", "ExternalTenantCode",
                    "IsActiveTenant", "AreaId", "BuildingId", "BuildingName", "ExternalBuildingCode",
                    "Floor", "Suite", "ExternalFloorCode", "ExternalSuiteCode"]


def locate_contacts(contacts: DataFrame, tenants: DataFrame, areas: DataFrame,
                    company_id: int | None) -> DataFrame:
    """Contacts joined to their tenant (one company, active property) and
    area (active building).  Inactive contacts and tenants stay."""
    t = tenants.where(of_company(company_id) & (F.col("IsActiveProperty") == 1)) \
        .drop("DateUpdatedUtc")
    a = areas.where(F.col("IsActiveBuilding") == 1).drop("DateUpdatedUtc")
    return (contacts.join(t, contacts.BaseTenantId == t.TenantId, "inner")
            .join(a, contacts.BaseAreaId == a.AreaId, "inner"))


def contact_locations(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID) -> DataFrame:
    """Each contact of one company with its tenant, property, area and building."""
    c = read_table(spark, root, "contacts").select("ContactId", "BaseTenantId", "BaseAreaId")
    return locate_contacts(c, read_table(spark, root, "tenants"), read_table(spark, root, "areas"),
                           company_id).select(*LOCATION_COLUMNS)


def lease_codes_by_area(leases: DataFrame, tenants: DataFrame, company_id: int | None,
                        as_of: dt.datetime) -> DataFrame:
    """Greatest current lease code per company and area, compared ignoring case and
    trailing spaces (exact text breaks ties), among links of active,
    unexpired leases to a company's active tenants."""
    cur = leases.where((F.col("IsActiveLease") == 1) & (F.col("DateEnd") >= ts_literal(as_of)))
    links = cur.select("ExternalLeaseCode", F.explode("AreaLinks").alias("l")) \
        .select("ExternalLeaseCode", F.col("l.TenantId").alias("TenantId"), F.col("l.AreaId").alias("AreaId"))
    active = tenants.where(of_company(company_id) & (F.col("IsActiveTenant") == 1)).select("TenantId", "CompanyId")
    return (links.join(active, "TenantId")
            .groupBy("CompanyId", "AreaId").agg(max_folded(F.col("ExternalLeaseCode")).alias("LeaseCode")))


def current_lease_by_area(spark: SparkSession, root: str, company_id: int = P.COMPANY_ID,
                          as_of: dt.datetime = P.AS_OF) -> DataFrame:
    codes = lease_codes_by_area(read_table(spark, root, "leases"), read_table(spark, root, "tenants"),
                                company_id, as_of)
    return codes.select("AreaId", "LeaseCode")


def shared_identifiers(contacts: DataFrame) -> DataFrame:
    """``ContactId`` beside each ``identifier`` of the contact: its e-mail addresses
    in small letters, and the digits of its phone number."""
    mail = [F.concat(F.lit("mail "), F.lower(F.nullif(F.trim(c), F.lit(""))))
            for c in ("ContactEmailAddress", "AlternateEmailAddress")]
    digits = F.regexp_replace("ContactPhoneNumber", "[^0-9]", "")
    phone = F.when(digits != "", F.concat(F.lit("phone "), digits))
    return (contacts.select("ContactId", F.explode(F.array_distinct(F.array(*mail, phone))).alias("identifier"))
            .where(F.col("identifier").isNotNull()))


def duplicate_contact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that share an e-mail address or phone number, directly or through others.

    Each contact is linked to the smallest one with the same identifier, so a
    number that very many contacts share gives one link for each, not one a pair."""
    checkpoint_dir(spark)
    found = shared_identifiers(read_table(spark, root, "contacts")).checkpoint()
    hubs = (found.groupBy("identifier").agg(F.min("ContactId").alias("b"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    groups = components(found.join(hubs, "identifier").select(F.col("ContactId").alias("a"), "b")).checkpoint()
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("ContactId"), F.col("root").alias("GroupId"), "group_size")


def double_let_areas(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active leases that cover the same area at the same time.

    The later lease of a pair is looked up in the month it starts, among the months
    that the other one spans.  So leases of an area meet only if they run in the same
    month, and each pair once."""
    leases = read_table(spark, root, "leases").where("IsActiveLease = 1 AND DateStart < DateEnd")
    last = leases.agg(F.max("DateStart").cast("date").alias("d")).first().d
    let = (leases.select("LeaseId", "TenantId", "DateStart", "DateEnd", F.explode("AreaLinks").alias("l"))
           .where("l.IsActiveTenantAreaLease = 1 AND l.AreaId IS NOT NULL")
           .select("LeaseId", "TenantId", "DateStart", "DateEnd", F.col("l.AreaId").alias("AreaId")).distinct())
    later = let.withColumn("month", month_start(F.col("DateStart")))
    # Nothing starts after the last start, so an open end isn't followed any further.
    end = F.least(F.col("DateEnd").cast("date"), F.lit(last).cast("date"))
    earlier = let.select(
        "AreaId", F.col("LeaseId").alias("other"), F.col("TenantId").alias("other_tenant"), F.col("DateStart").alias("since"),
        F.col("DateEnd").alias("until"),
        F.explode(F.sequence(month_start(F.col("DateStart")), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (later.join(earlier, ["AreaId", "month"])
            .where("struct(since, other) < struct(DateStart, LeaseId) AND other != LeaseId AND DateStart < until")
            .select("AreaId", F.least("LeaseId", "other").alias("LeaseId1"), F.greatest("LeaseId", "other").alias("LeaseId2"),
                    F.col("DateStart").alias("overlap_start"), F.least("DateEnd", "until").alias("overlap_end"),
                    F.col("TenantId").eqNullSafe(F.col("other_tenant")).alias("same_tenant")))

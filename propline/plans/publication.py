"""Nightly publication: the three extracts of every company in one run.

Each extract is computed once for all companies, so every table is read once
however many companies there are.  Its files lie in
``<out_dir>/export_date=<day>/<extract>/<version>/CompanyId=<id>``; a repeated run
publishes a new version of that day and leaves other days alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.plans import params as P
from propline.plans.extracts import contact_extract_typed, tr_extract_typed, with_tr_defaults
from propline.plans.workorders import PM_EXTRACT_COLUMNS, pm_extract_typed
from propline.sources import store
from propline.sources.single_files import write_single_files
from propline.sources.sinks import write_by_company
from propline.sources.tables import read_table


def publish_company_extracts(spark: SparkSession, root: str, out_dir: str | None = None,
                             as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Write all extracts; returns the rows published per company and extract.
    A company without rows for an extract gets a file with the header alone."""
    store.checkpoint_dir(spark)
    out_dir = (out_dir or store.new_run_dir(spark, "exports")).rstrip("/")
    t = {n: read_table(spark, root, n) for n in ("work_orders", "wo_history", "employees", "bill_lines", "estimates",
                                                 "contacts", "tenants", "areas", "leases")}
    companies = t["work_orders"].select("CompanyId").union(t["tenants"].select("CompanyId")).distinct().checkpoint()
    extracts = {
        "contact": contact_extract_typed(t["contacts"], t["tenants"], t["areas"], t["leases"], None, as_of),
        "pm": pm_extract_typed(t["work_orders"], t["wo_history"], None).select("CompanyId", *PM_EXTRACT_COLUMNS),
        "tr": with_tr_defaults(tr_extract_typed(t["work_orders"], t["wo_history"], t["employees"], t["bill_lines"],
                                                t["estimates"], None, as_of, keep=("CompanyId",))),
    }
    published = None
    for name, rows in extracts.items():
        counts = write_by_company(rows, companies, f"{out_dir}/export_date={as_of:%Y-%m-%d}/{name}").select(
            "CompanyId", F.lit(name).alias("extract"), F.lit(as_of.date()).alias("export_date"), "row_count")
        published = counts if published is None else published.union(counts)
    return published


BARE = ("ContactFirstName", "ContactLastName")


def deliver_contact_files(spark: SparkSession, root: str, out_dir: str | None = None, as_of: dt.datetime = P.AS_OF) -> DataFrame:
    """Each company's contact extract as the one CSV file that the customer gets:
    header, then a line per row by ``FirstContactId``.  Text is quoted, first and last
    names aside, and never escaped.  Returns the lines of all files.

    The files lie in a version folder below ``<out_dir>/export_date=<day>``, which counts
    once it is marked as published."""
    store.checkpoint_dir(spark)
    out_dir = (out_dir or store.new_run_dir(spark, "deliveries")).rstrip("/")
    t = {n: read_table(spark, root, n) for n in ("contacts", "tenants", "areas", "leases")}
    typed = contact_extract_typed(t["contacts"], t["tenants"], t["areas"], t["leases"], None, as_of)
    names = [c for c in typed.columns if c not in ("CompanyId", "FirstContactId")]
    quoted = {name for name, kind in typed.dtypes if kind == "string"} - set(BARE)
    values = [F.concat(F.lit('"'), F.col(c), F.lit('"')) if c in quoted else F.col(c).cast("string") for c in names]
    rows = typed.select("CompanyId", "FirstContactId", F.concat_ws(",", *[F.coalesce(v, F.lit("")) for v in values]).alias("line"))
    headers = t["tenants"].select("CompanyId").distinct().select(
        "CompanyId", F.lit(None).cast("long").alias("FirstContactId"), F.lit(",".join(names)).alias("line"))
    file = F.concat(F.lit("Contact_"), "CompanyId", F.lit(f"_{as_of:%Y-%m-%d}.csv"))
    version = store.new_version(f"{out_dir}/export_date={as_of:%Y-%m-%d}")
    lines = write_single_files(headers.union(rows).withColumn("file", file), ["FirstContactId"], version)
    store.mark_published(spark, version)
    return lines.select(F.regexp_extract("file", "_([0-9-]+)_", 1).cast("long").alias("CompanyId"), "line_no", "line")

"""Published extracts: layout, order, fan-out and the export error path."""

import datetime as dt
import os

from pyspark.sql import functions as F

from propline.plans import extracts as X
from propline.plans import workorders as W
from propline.sources.sinks import write_extract


def lines_of(path):
    out = []
    path = os.path.join(path, max(v for v in os.listdir(path) if v.startswith("v")))
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), newline="") as f:
                out += f.read().split("\r\n")[:-1]
    return out


def test_pm_extract_file_layout_and_order(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "pm_out")
    X.pm_extract_file(spark, sf001, out_dir=out)
    lines = lines_of(os.path.join(out, "PMFull_2026-10-01.csv"))
    header = lines[0].split(",")
    assert len(header) == 34 and header[:4] == ["PropertyName", "BuildingName", "BuildingCode", "DisplayId"]
    assert len(lines) - 1 == W.pm_extract(spark, sf001).count()
    typed = W.pm_extract_typed(spark.read.parquet(f"{sf001}/work_orders.parquet"),
                               spark.read.parquet(f"{sf001}/wo_history.parquet"))
    keys = [(r.p, r.b, r.d, r.w) for r in typed.select(
        F.lower(F.rtrim("PropertyName")).alias("p"), F.lower(F.rtrim("BuildingName")).alias("b"),
        F.lower(F.rtrim("DisplayId")).alias("d"), F.col("WorkOrderId").alias("w")).collect()]
    expected = [f'"{d}"' for _, _, d, _ in sorted(keys)]
    got = [line.split('","')[3].split('"')[0] for line in lines[1:]]
    assert [g.lower() for g in got] == [e.strip('"') for e in expected]


def test_tr_extract_fan_out_matches_row_counts(spark, odd):
    typed = X.tr_extract(spark, odd)
    assert len(typed.columns) == 57
    per_order = {r.WorkOrderId: r["count"] for r in typed.groupBy("WorkOrderId").count().collect()}
    expected = {r.WorkOrderId: r.extract_rows for r in W.tr_extract_row_counts(spark, odd).collect()}
    assert per_order == expected


def test_tr_extract_file_columns(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "tr_out")
    X.tr_extract_file(spark, sf001, out_dir=out)
    lines = lines_of(os.path.join(out, "TRFull_2026-10-01.csv"))
    assert len(lines[0].split(",")) == 56
    assert len(lines) - 1 == X.tr_extract(spark, sf001).count()


def test_contact_extract_is_distinct(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "contact_out")
    X.contact_extract_file(spark, odd, out_dir=out)
    lines = lines_of(os.path.join(out, "Contact_2026-10-01.csv"))
    assert len(lines[0].split(",")) == 44
    assert len(set(lines[1:])) == len(lines) - 1
    assert lines[1:] == sorted(lines[1:])


def test_write_extract_keeps_text_exact(spark, scratch_dir):
    # Made-up values with commas, quotes and NULLs.
    df = spark.createDataFrame([('"a, b"', None, 1), ('"x"', "y", None)], "s string, t string, n int")
    path = os.path.join(scratch_dir, "exact")
    write_extract(df, path)
    assert lines_of(path) == ["s,t,n", '"a, b",,1', '"x",y,']


def test_export_query_error_file(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export_err")
    got = X.export_query(spark, "SELECT * FROM no_such_table_here", {}, out, "Broken", dt.date(2026, 10, 1))
    assert got is None
    errors = os.listdir(os.path.join(out, "errors"))
    assert any(e.startswith("Broken_error_2026-10-01") for e in errors)


def test_export_query_snapshot(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "export_ok")
    df = X.export_query_to_csv(spark, sf001, out_dir=out)
    expected = spark.read.parquet(f"{sf001}/work_orders.parquet").where("CompanyId = 500001").count()
    assert df.count() == expected
    assert os.path.isdir(os.path.join(out, "CompanyOrders", "export_date=2026-10-01"))


def test_tr_extract_values_agree_with_rollups(spark, odd):
    typed = X.tr_extract(spark, odd).select(
        "WorkOrderId", "DateDispatched", "DateDelayed", "ClosureNotes", "DelayComment", "TimeTaken",
        "NumEmployees", "VendorCode", "TotalAmountBillable").distinct()
    firsts = W.first_dispatch_and_delay(spark, odd)
    notes = W.latest_closure_notes(spark, odd)
    closure = notes.where("WoHistoryEvent = 14").select("WorkOrderId", F.col("Detail").alias("c"))
    delay = notes.where("WoHistoryEvent = 10").select("WorkOrderId", F.col("Detail").alias("d"))
    labour = W.tr_labour_rollup(spark, odd).select("WorkOrderId", F.col("TimeTaken").alias("t"),
                                                   F.col("NumEmployees").alias("e"), F.col("VendorCode").alias("v"))
    billable = W.billable_totals(spark, odd).select("WorkOrderId", F.col("TotalAmountBillable").alias("b"))
    joined = (typed.join(firsts.select("WorkOrderId", F.col("DateDispatched").alias("fd"),
                                       F.col("DateDelayed").alias("fl")), "WorkOrderId", "left")
              .join(closure, "WorkOrderId", "left").join(delay, "WorkOrderId", "left")
              .join(labour, "WorkOrderId", "left").join(billable, "WorkOrderId", "left"))
    bad = joined.where(
        ~F.col("DateDispatched").eqNullSafe(F.col("fd")) | ~F.col("DateDelayed").eqNullSafe(F.col("fl"))
        | ~F.col("ClosureNotes").eqNullSafe(F.col("c")) | ~F.col("DelayComment").eqNullSafe(F.col("d"))
        | ~F.col("TimeTaken").eqNullSafe(F.col("t")) | ~F.col("NumEmployees").eqNullSafe(F.col("e"))
        | ~F.col("VendorCode").eqNullSafe(F.col("v"))
        | ~F.col("TotalAmountBillable").eqNullSafe(F.col("b")))
    assert typed.count() > 0 and bad.count() == 0

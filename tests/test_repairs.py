"""Cases that once went wrong: late files, repeated runs, clocks and spellings."""

import datetime as dt
import io
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from propline.functions.dates import elapsed
from propline.functions.matching import matches_wildcard
from propline.plans import extracts, imports, matching, monitoring, workorders
from propline.sources import audit, sinks, store
from propline.sources.workbooks import first_sheet_rows
from propline.streaming import monitors


@pytest.mark.parametrize("job, table", [
    (monitors.stream_time_worked, "wo_history"),
    (monitors.stream_latest_job_run, "agent_history"), (monitors.stream_job_failure_alerts, "agent_history")])
def test_files_stamped_long_ago_are_streamed(spark, odd, tmp_path, job, table):
    rows = spark.read.parquet(f"{odd}/{table}.parquet").withColumn("half", F.pmod(F.hash(*["line_no"] if table == "feed_lines"
                                                                                      else [F.col(rows_id(table))]), F.lit(2)))
    for half in (0, 1):
        part = f"{tmp_path}/source/part{half}"
        rows.where(f"half = {half}").drop("half").coalesce(1).write.parquet(part)
        if half:
            old = time.time() - 30 * 86400
            for name in os.listdir(part):
                os.utime(os.path.join(part, name), (old, old))
        got = job(spark, odd, source=f"{tmp_path}/source/part*", target=f"{tmp_path}/table", checkpoint=f"{tmp_path}/checkpoint")
    want = job(spark, odd)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def rows_id(table):
    return {"wo_history": "WoHistoryId", "agent_history": "instance_id"}[table]


def test_partly_committed_ledger_loads_each_delivery_once(spark, sf001, tmp_path):
    target = str(tmp_path)
    want = imports.incremental_feed_ingest(spark, sf001, target).count()
    ledger = spark.read.parquet(imports.ledger_dir(target))
    half = ledger.orderBy("file_path", "modified_at").limit(ledger.count() // 2).collect()
    # A second folder has the same rows, but the ledger of a run that was stopped midway.
    other = f"{target}/stopped"
    spark.read.parquet(f"{target}/staged").write.partitionBy("batch_id").parquet(f"{other}/staged")
    spark.createDataFrame(half, ledger.schema).write.parquet(imports.ledger_dir(other))
    assert imports.incremental_feed_ingest(spark, sf001, other).count() == want


def test_extract_is_replaced_on_the_same_day(spark, sf001, tmp_path):
    frame = spark.range(1000).selectExpr("id", "id AS _key").repartition(5)
    path = str(tmp_path / "extract")
    for rows in (frame.where("id < 10"), frame):
        sinks.write_extract(rows, path, sort_by=("_key",))
    lines = [r.value for r in sinks.read_extract(spark, path).collect()]
    assert lines == ["id", *map(str, range(1000))]
    for company in (500001, -1):  # the second company has no orders
        got = extracts.export_query_to_csv(spark, sf001, out_dir=str(tmp_path / "export"), company_id=company)
        assert (got.count() > 0) == (company > 0) and "WorkOrderId" in got.columns


def test_scheduled_load_keeps_its_table(spark, sf001, tmp_path):
    spark.conf.set("spark.propline.tables", str(tmp_path))
    try:
        for job in (imports.import_units, imports.incremental_feed_ingest, monitors.stream_latest_job_run):
            first = job(spark, sf001).count()
            assert job(spark, sf001).count() == first > 0
    finally:
        spark.conf.unset("spark.propline.tables")


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        store.checkpoint_dir(Session())


def test_only_selected_orders_children_are_rolled_up(spark, sf001):
    for job in (workorders.pm_extract, extracts.tr_extract, workorders.tr_extract_row_counts):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftSemi") >= {"pm_extract": 1, "tr_extract": 3, "tr_extract_row_counts": 2}[job.__name__]


def test_time_differences_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 01:30:00' a, TIMESTAMP_NTZ'2026-03-08 03:30:00.5' b")
        assert times.select(elapsed(F.col("a"), F.col("b"))).first()[0] == 7200.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_wildcards_ignore_the_case_of_accented_letters(spark):
    assert spark.createDataFrame([("CAFÉ",)], "name string").where(matches_wildcard(F.col("name"), "caf?")).count() == 1
    assert spark.createDataFrame([("CAFÉ",)], "name string").where(matches_wildcard(F.col("name"), "*café*")).count() == 1


def test_workbook_cells_may_leave_out_their_reference():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    doc = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{doc}"><sheets><sheet r:id="a"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="{package}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row><c><v>1</v></c><c r="C1"><v>3</v></c>'
                                                  "<c><v>4</v></c></row></sheetData></worksheet>")
    assert first_sheet_rows(data.getvalue()) == [["1", "", "3", "4"]]


def test_last_client_message_goes_by_id(spark):
    # Made-up messages; the clock of run 1 was set back before its last one.
    late, early = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 1)
    rows = [(1, 1, late, "client", "first"), (1, 2, early, "client", ""), (1, 3, late, "technical", "x"), (2, 4, late, "technical", "y")]
    frame = spark.createDataFrame(rows, "run_id long, message_id long, logged_at timestamp_ntz, level string, message string")
    assert [tuple(r) for r in audit.last_client_message(frame, "message_id").collect()] == [(1, 2, early, "")]


def test_one_job_is_the_one_asked_for(spark, sf001):
    ids = sorted(r.job_id for r in spark.read.parquet(f"{sf001}/agent_jobs.parquet").select("job_id").collect())
    assert [r.job_id for r in monitoring.one_job_status(spark, sf001).collect()] == ids[:1]
    assert [r.job_id for r in monitoring.one_job_status(spark, sf001, ids[3]).collect()] == [ids[3]]
    assert monitoring.one_job_status(spark, sf001, "no such job").count() == 0


def test_units_match_one_area_or_say_why_not(spark):
    areas = spark.createDataFrame([(1, 10, "B1", "F ", "s1"), (2, 10, "b1", "F", "S2"), (3, 10, "B1", "F", "s2 "), (4, 10, "B1", "F", None)],
                                  "AreaId long, BuildingId long, ExternalBuildingCode string, ExternalFloorCode string, "
                                  "ExternalSuiteCode string").selectExpr("*", "'1' AS Floor", "'1a' AS Suite")
    units = spark.createDataFrame([(1, "b1 ", "f", "S1"), (2, "B1", "F", "S2"), (3, "B1", "F", ""), (4, None, "F", "S1"), (1, "b1 ", "f", "S1")],
                                  "StagedUnitId long, Property_Code string, Floor_code string, Unit_Code string")
    got = sorted((r.StagedUnitId, r.areaid, r.ExternalFloorCode, r.ErrorReason) for r in matching.match_units(units, areas).collect())
    assert got == [(1, 1, "F ", ""), (1, 1, "F ", ""), (2, None, None, "several areas"), (3, None, None, "no area"), (4, None, None, "no area")]


def test_snapshot_keeps_text_exact(spark, tmp_path):
    # Made-up text with everything that CSV has rules for.
    rows = [(1, 'a, "b"', " x\t"), (2, "line\r\nbreak\n", None), (3, "\\", '"'), (4, "é\u00a0", ",")]
    frame = spark.createDataFrame(rows, "id int, a string, b string")
    path = sinks.write_snapshot(frame, str(tmp_path), dt.date(2026, 1, 1))
    assert sorted(map(tuple, sinks.read_snapshot(spark, path).collect())) == [(str(i), a, b) for i, a, b in rows]


def test_company_snapshot_and_typed_contacts(spark, odd):
    orders = spark.read.parquet(f"{odd}/work_orders.parquet").where("CompanyId = 500001")
    want = orders.selectExpr("WorkOrderId", "coalesce(WoDetail, '') AS WoDetail", "date_trunc('second', DateScheduled) AS DateScheduled")
    want = want.withColumn("DateScheduled", F.col("DateScheduled").cast("timestamp_ntz"))
    got = extracts.company_order_snapshot(spark, odd).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    contacts = extracts.contact_extract(spark, odd)
    assert len(contacts.columns) == 45 and contacts.count() == contacts.drop("FirstContactId").distinct().count() > 0

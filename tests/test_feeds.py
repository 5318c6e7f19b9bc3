"""Load guarantees of the feed imports and the incremental ingest."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from propline.operators.cleaning import UNITS, clean_line, split_fields
from propline.plans import imports as IM
from propline.sources import store
from propline.sources.feeds import read_feed_files
from propline.sources.tables import read_table

LINE_SCHEMA = "file_path string, file_size bigint, modified_at timestamp_ntz, line_no int, line string"


def unit_lines(spark, path="inbox/CommUnits_1.csv", when=dt.datetime(2026, 1, 1), rows=None):
    rows = rows if rows is not None else ["P1,1,U1,100,N", "P2,2,\"U2, Jr.\",200,Y"]
    lines = ["Property,Floor,Unit,SQFT,Exclude"] + rows
    return spark.createDataFrame([(path, 100, when, i + 1, t) for i, t in enumerate(lines)], LINE_SCHEMA)


def test_rerun_finds_files_retired_and_keeps_rows(spark, scratch_dir):
    target = os.path.join(scratch_dir, "units_rerun")
    first = IM.import_feed(spark, unit_lines(spark), UNITS, target).collect()
    assert [r.Unit_Code for r in first] == ["U1", "U2 Jr."]
    with pytest.raises(IM.FeedNotFound):
        IM.import_feed(spark, unit_lines(spark), UNITS, target)
    assert store.read_current(spark, target).count() == 2


def test_failed_load_leaves_previous_rows(spark, scratch_dir):
    target = os.path.join(scratch_dir, "units_fail")
    IM.import_feed(spark, unit_lines(spark), UNITS, target)
    # A later delivery holding only its header and a blank line loads no rows.
    empty = unit_lines(spark, path="inbox/CommUnits_2.csv", rows=["   "])
    with pytest.raises(IM.NoRowsLoaded):
        IM.import_feed(spark, empty, UNITS, target)
    assert sorted(r.Unit_Code for r in store.read_current(spark, target).collect()) == ["U1", "U2 Jr."]
    audit = spark.read.parquet(f"{target}/_audit").where(F.col("outcome") == "failed").count()
    assert audit >= 1


def test_no_matching_file_fails(spark, scratch_dir):
    other = unit_lines(spark, path="inbox/Other.csv")
    with pytest.raises(IM.FeedNotFound):
        IM.import_feed(spark, other, UNITS, os.path.join(scratch_dir, "units_none"))


def test_latest_delivery_of_a_path_wins(spark, scratch_dir):
    old = unit_lines(spark, when=dt.datetime(2026, 1, 1), rows=["OLD,1,U0,1,N"])
    new = unit_lines(spark, when=dt.datetime(2026, 2, 1), rows=["NEW,1,U9,1,N"])
    got = IM.import_feed(spark, old.unionByName(new), UNITS, os.path.join(scratch_dir, "units_latest"))
    assert [r.Property_Code for r in got.collect()] == ["NEW"]


def test_incremental_rerun_and_restart(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "feed_lines")
    target = os.path.join(scratch_dir, "incremental")
    # First run sees only the older half of the deliveries.
    cut = lines.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    assert IM.ingest_increment(spark, lines.where(F.col("modified_at") < cut), target) > 0
    part = IM.read_staged(spark, target).count()
    # A stopped run: its rows were written but its ledger entries were not.
    orphan = IM.staged_rows(lines).drop("file_size").withColumn("batch_id", F.lit("b_stopped"))
    orphan.write.mode("append").partitionBy("batch_id").parquet(f"{target}/staged")
    assert IM.read_staged(spark, target).count() == part
    IM.ingest_increment(spark, lines, target)
    full = IM.read_staged(spark, target)
    assert IM.ingest_increment(spark, lines, target) == 0
    expected = IM.staged_rows(lines).drop("file_size")
    assert full.count() == expected.count()
    assert full.exceptAll(expected).count() == 0 and expected.exceptAll(full).count() == 0


def test_read_feed_files_skips_each_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(folder, exist_ok=True)
    for i in range(3):
        with open(os.path.join(folder, f"CommUnits_{i}.csv"), "w") as f:
            f.write("Property_Code,Floor,Unit,SQFT,Exclude\r\n")
            f.write(f"P{i},1,\"U{i}, Jr.\",10,N\r\n\r\n")
            f.write(f"Q{i},2,O'Neil,20,Y  \r\n")
    df = read_feed_files(spark, os.path.join(folder, "CommUnits_*.csv"))
    got = IM.import_feed(spark, df, UNITS, os.path.join(scratch_dir, "units_files")).collect()
    assert sorted(r.Property_Code for r in got) == ["P0", "P1", "P2", "Q0", "Q1", "Q2"]
    assert {r.Unit_Code for r in got if r.Property_Code.startswith("Q")} == {"O Neil"}
    assert {r.Exclude for r in got if r.Property_Code.startswith("Q")} == {"Y"}


def model_clean(line: str) -> list[str]:
    line = line.replace("'", " ").rstrip()
    parts = line.split('"')
    parts = [p.replace(",", "") if i % 2 == 1 else p for i, p in enumerate(parts)]
    return "".join(parts).split(",")


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab ,\"'\t ", max_size=14), min_size=1, max_size=20))
def test_clean_line_matches_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(split_fields(clean_line(F.col("line"))).alias("f")).collect()]
    assert got == [model_clean(x) for x in lines]


def test_lossless_reader_keeps_quoted_text(spark, scratch_dir):
    from propline.sources.feeds import read_feed_records
    folder = os.path.join(scratch_dir, "lossless")
    os.makedirs(folder, exist_ok=True)
    # Made-up unit rows: a quoted comma, an apostrophe, a doubled quote and a short row.
    with open(os.path.join(folder, "CommUnits_1.csv"), "w") as f:
        f.write('Property,Floor,Unit,SQFT,Exclude\n"P1, East",1,O\'Neil,"10 ""sq""",N\nP2,2\n')
    got = read_feed_records(spark, os.path.join(folder, "CommUnits_*.csv"), UNITS).collect()
    assert [(r.Property_Code, r.Unit_Code, r.SQFT, r.Exclude, r.ErrorReason) for r in got] == [
        ("P1, East", "O'Neil", '10 "sq"', "N", ""), ("P2", "", "", "", "")]

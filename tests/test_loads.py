"""Loads that overlap, tables that are read while they load, and typed rows."""

import datetime as dt
import threading
from collections import Counter

import pytest

from propline.plans import imports
from propline.sources import commits


def test_overlapping_loads_take_each_delivery_once(spark, odd, tmp_path):
    want = imports.incremental_feed_ingest(spark, odd, str(tmp_path / "single"))
    got = imports.overlapping_feed_loads(spark, odd, str(tmp_path / "two")).collect()
    assert {r.ledger_entries for r in got} == {1} and sum(r.staged_rows for r in got) == want.count() > 0
    staged = imports.read_staged(spark, str(tmp_path / "two"))
    assert staged.exceptAll(want).isEmpty() and want.exceptAll(staged).isEmpty()


def test_a_late_run_keeps_what_is_left(spark, odd, tmp_path):
    lines, target = spark.read.parquet(f"{odd}/feed_lines.parquet"), str(tmp_path)
    early = imports.Increment(spark, lines.where("file_path LIKE '%Units%'"), target)
    late = imports.Increment(spark, lines, target)
    stopped = imports.Increment(spark, lines, target)  # never commits
    assert stopped.count == late.count > early.count > 0
    assert imports.read_staged(spark, target).count() == 0
    assert early.commit() == (early.count, 0)
    total = late.count
    assert late.commit() == (total - early.count, early.count)
    assert imports.ingest_increment(spark, lines, target) == 0
    assert Counter(r.ledger_entries for r in imports.read_loaded(spark, target).groupBy(*imports.DELIVERY).count()
                   .withColumnRenamed("count", "ledger_entries").collect()) == {1: total}


def test_one_of_many_commits_wins(spark, tmp_path):
    won = []
    threads = [threading.Thread(target=lambda i=i: won.append((i, commits.try_commit(spark, f"{tmp_path}/log", 1, f"b{i}")))) for i in range(8)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    winner = [i for i, ok in won if ok]
    assert len(won) == 8 and len(winner) == 1 and commits.committed(spark, f"{tmp_path}/log") == [f"b{winner[0]}"]


def test_sql_users_see_old_rows_until_the_load_ends(spark, odd):
    seen = [{r.Property_Code: r.row_count for r in imports.staging_during_refresh(spark, odd).where(f"moment = {m}").collect()} for m in (1, 2, 3, 4)]
    assert seen[0] == seen[1] and seen[2] == seen[3] and sum(seen[0].values()) < sum(seen[2].values())
    assert sum(seen[2].values()) == imports.import_units(spark, odd).count()


@pytest.mark.parametrize("column, text, value", [
    ("SQFT", " 0042 ", 42), ("SQFT", "2147483647", 2147483647), ("SQFT", "2147483648", ...), ("SQFT", "9" * 60, ...), ("SQFT", "-1", ...),
    ("SQFT", "1.0", ...), ("SQFT", "\t1", ...), ("SQFT", "", None), ("SQFT", "٣", ...), ("SQFT", "0" * 50 + "7", 7), ("Exclude", "y", True), ("Exclude", "N ", False),
    ("Exclude", "Yes", ...), ("Unit_Code", "  a b ", "a b"), ("Unit_Code", "x" * 51, ...), ("Unit_Code", None, None)])
def test_typed_values(spark, column, text, value):
    row = {c: "1" if c != "Exclude" else "Y" for c in imports.UNIT_TYPES} | {column: text}
    frame = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    got = imports.typed_columns(frame, imports.UNIT_TYPES).first()
    assert got[column] == (None if value is ... else value) and got.failed_columns == ([column] if value is ... else [])
    assert got.original[column] == text


def test_typed_unit_rows_keep_every_row(spark, odd):
    got = imports.typed_unit_rows(spark, odd)
    assert got.count() == imports.incremental_feed_ingest(spark, odd).where("feed = 'units'").count() > 0
    assert 0 < got.where("size(failed_columns) > 0").count() < got.count() and dict(got.dtypes)["SQFT"] == "int"

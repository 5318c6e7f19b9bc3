"""Single files written by many tasks, and SQL functions of the extracts."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from propline.functions.dates import export_timestamp
from propline.functions.session import register_functions
from propline.functions.text import clean_text
from propline.plans import extracts
from propline.plans.publication import deliver_contact_files
from propline.sources.single_files import write_single_files


@pytest.mark.parametrize("positional", [True, False])
def test_many_tasks_write_one_file(spark, tmp_path, positional):
    want = {"a/one.csv": ["head"] + [f"é{i}\nx" if i % 7 == 0 else f"line {i}" for i in range(5000)], "two.csv": ["head"], "three.csv": ["", "x"]}
    rows = [(name, i, line) for name, lines in want.items() for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file string, n int, line string").repartition(7)
    got = write_single_files(frame, ["n"], str(tmp_path), positional=positional)
    assert sorted(map(tuple, got.collect())) == sorted((name, i + 1, line) for name, i, line in rows)
    files = {p[len(str(tmp_path)) + 1:]: open(p, newline="").read() for p in glob.glob(f"{tmp_path}/**/*.*", recursive=True)}
    assert {n: t for n, t in files.items() if not n.endswith(".crc")} == {n: "".join(f"{x}\r\n" for x in lines) for n, lines in want.items()}


def test_each_company_gets_one_contact_file(spark, odd, tmp_path):
    lines = deliver_contact_files(spark, odd, str(tmp_path)).collect()
    by_company = {}
    for r in sorted(lines):
        by_company.setdefault(r.CompanyId, []).append(r.line)
        assert r.line_no == len(by_company[r.CompanyId])
    files = glob.glob(f"{tmp_path}/export_date=2026-10-01/v*/Contact_*.csv")
    assert len(files) == len(by_company) == spark.read.parquet(f"{odd}/tenants.parquet").select("CompanyId").distinct().count()
    for path in files:
        company = int(path.split("Contact_")[1].split("_")[0])
        assert open(path, newline="").read() == "".join(f"{x}\r\n" for x in by_company[company])
    assert len(by_company[500001]) == extracts.contact_extract(spark, odd).count() + 1


def test_sql_functions_print_what_the_extracts_print(spark, odd):
    register_functions(spark)
    rows = [('a "b"\r\n\tc', dt.datetime(2026, 3, 8, 2, 30, 1, 999999)), ("", dt.datetime(1900, 1, 1)), (None, None)]
    frame = spark.createDataFrame(rows, "t string, d timestamp_ntz")
    frame.createOrReplaceTempView("printed")
    own = frame.select(clean_text(F.col("t")), export_timestamp(F.col("d"))).collect()
    assert list(map(tuple, spark.sql("SELECT clean_text(t), export_timestamp(d) FROM printed").collect())) == list(map(tuple, own)) \
        == [("a ''b''   c", "2026-03-08 02:30:01"), ("", ""), (None, None)]
    notes = extracts.work_order_notes_export(spark, odd)
    assert notes.count() == notes.select("WoHistoryId").distinct().count() > 0

"""Column functions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from propline.functions.dates import (blank_not_set, format_packed_duration, format_packed_timestamp,
                                      packed_date, packed_duration_seconds, packed_timestamp)
from propline.functions.labels import period_type_label
from propline.functions.matching import error_codes, matches_wildcard, request_label
from propline.functions.text import max_folded, quote_text, scrub_text, trim_trailing_whitespace, truncate_text
from propline.operators.cleaning import clean_line, feed_name, file_name


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_packed_times(spark):
    rows = [(20260428, 235944, 13005), (20260230, 120000, 1000000), (0, 0, 0), (20260101, 235960, 5),
            (20261345, 10101, 995959), (-1, 5, 60)]
    df = spark.createDataFrame(rows, "d int, t int, dur int")
    got = df.select(packed_timestamp(F.col("d"), F.col("t")).alias("ts"),
                    format_packed_timestamp(F.col("d"), F.col("t")).alias("text"),
                    format_packed_duration(F.col("dur")).alias("dur"),
                    packed_duration_seconds(F.col("dur")).alias("secs"),
                    packed_date(F.col("d")).alias("day")).collect()
    assert got[0].ts == dt.datetime(2026, 4, 28, 23, 59, 44) and got[0].text == "2026-04-28 23:59:44"
    assert got[0].dur == "01:30:05" and got[0].secs == 5405
    assert got[1].ts is None and got[1].text == "20260230 120000" and got[1].day is None
    assert got[1].dur == "100:00:00" and got[1].secs == 360000
    assert got[2].ts is None and got[2].text == "" and got[2].dur == "00:00:00"
    assert got[3].ts is None and got[3].text == "20260101 235960"
    assert got[4].ts is None and got[4].dur == "99:59:59"
    assert got[5].text == "" and got[5].day is None


def test_text_rendering(spark):
    # Made-up free text with quotes, line breaks, tabs and multi-byte characters.
    values = ['say "hi"\r\nnow\tok', "", None, "é" * 300, "ab   \t "]
    got = one_col(spark, values, "string").select(
        quote_text(scrub_text(F.col("v"))).alias("q"),
        truncate_text(F.col("v"), 250).alias("t"),
        trim_trailing_whitespace(F.col("v")).alias("trim")).collect()
    assert got[0].q == "\"say ''hi''  now ok\""
    assert got[1].q == '""' and got[2].q is None
    assert got[3].t == "é" * 250
    assert got[4].trim == "ab"


def test_trailing_white_space_is_unicode(spark):
    """Every character that regular expressions take for white space in Unicode mode is trimmed, and no other."""
    chars = spark.range(0x110000).where("id NOT BETWEEN 55296 AND 57343").selectExpr(
        "concat(' a', decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')) AS v")
    trimmed = chars.select("v", trim_trailing_whitespace(F.col("v")).alias("trim"))
    assert trimmed.where(r"trim != regexp_replace(v, r'(?U)\s+\z', '')").isEmpty() and trimmed.where("trim = ' a'").count() == 26


def test_file_names_and_line_cleaning(spark):
    paths = {"/in/a/CommUnits_1.csv": "CommUnits_1.csv", "C:\\in\\CommUnits_1.csv": "CommUnits_1.csv", "a\\b/c": "c", "a/b\\c": "c",
             "plain.csv": "plain.csv", "/in/": "", "/in/x\n": "x\n", "": "", None: None}
    got = one_col(spark, list(paths), "string").select("v", file_name(F.col("v")).alias("name"))
    assert {r.v: r.name for r in got.collect()} == paths
    # Paths and lines are long and many: no step may search them with a regular expression.
    cleaned = one_col(spark, ["O'Neil,\"1,2\" \xa0", " ' ", "", None], "string").select(clean_line(F.col("v")).alias("line"), feed_name(F.col("v")))
    assert [r.line for r in cleaned.collect()] == ["O Neil,12", "", "", None]
    assert "regexp" not in cleaned._jdf.queryExecution().toString()


def test_not_set_dates(spark):
    values = [dt.datetime(1900, 1, 1), None, dt.datetime(2026, 3, 8, 2, 30, 0, 123456)]
    got = [r.s for r in one_col(spark, values, "timestamp_ntz").select(blank_not_set(F.col("v")).alias("s")).collect()]
    assert got == ["", None, "2026-03-08 02:30:00"]


def test_wildcards_and_rules(spark):
    names = ["Export PMFull weekly", "export_trfull", "EXPORT 50% [x]", "Import area", "exp", None]
    df = one_col(spark, names, "string")
    def hits(p):
        return [r.v for r in df.where(matches_wildcard(F.col("v"), p)).collect()]

    assert hits("export*full") == ["Export PMFull weekly", "export_trfull"]
    assert hits("e?port_") == ["export_trfull"]
    assert hits("50%") == ["EXPORT 50% [x]"]
    assert hits("[i-j]mport") == ["Import area"]
    assert hits("[x") == ["EXPORT 50% [x]"]
    labels = [r.l for r in one_col(spark, ["please import", "Export the PMFULL", "import Area now", "hello", None],
                                   "string").select(request_label(F.col("v")).alias("l")).collect()]
    assert labels == ["import_lease", "export_pmfull", "import_area", None, None]


def test_error_codes(spark):
    msgs = ["CSV FILE NOT FOUND; no data inserted into table", "all good", "MainScriptStart failed to execute SQL script"]
    got = [r.c for r in one_col(spark, msgs, "string").select(error_codes(F.col("v")).alias("c")).collect()]
    assert got == [["file_missing", "no_rows"], ["other"], ["script_failed", "script_start"]]


def test_folded_maximum_and_period_labels(spark):
    df = spark.createDataFrame([("a", "L9"), ("a", "L10"), ("a", "l9 "), ("b", "a2"), ("b", "B1"), ("c", None)],
                               "k string, code string")
    got = {r.k: r.m for r in df.groupBy("k").agg(max_folded(F.col("code")).alias("m")).collect()}
    assert got == {"a": "l9 ", "b": "B1", "c": None}
    labels = [r.p for r in one_col(spark, ["d", "W", "Q", None, "m"], "string")
              .select(period_type_label(F.col("v")).alias("p")).collect()]
    assert labels == ["Day", "Week", "", "", "Month"]


def test_literals_ignore_the_session_time_zone(spark):
    from propline.functions.dates import ntz_literal
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = [dt.datetime(1900, 1, 1), dt.datetime(2026, 3, 8, 2, 30)]
        df = one_col(spark, values, "timestamp_ntz")
        got = [r.s for r in df.select(blank_not_set(F.col("v")).alias("s")).collect()]
        assert got == ["", "2026-03-08 02:30:00"]
        assert df.where(F.col("v") >= ntz_literal(dt.datetime(2026, 3, 8, 2, 30))).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

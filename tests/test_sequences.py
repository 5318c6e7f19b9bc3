"""Bucketed sequence operators against brute force on random small inputs."""

import datetime as dt
import threading

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from propline.operators.sequences import max_consecutive_gap, next_marker, streaks

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.booleans()), min_size=1, max_size=40)


@SETTINGS
@given(rows_st, st.integers(min_value=1, max_value=6))
def test_next_marker(spark, rows, bucket_size):
    data = [(k, i, m) for i, (k, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, id long, marker boolean")
    got = {r.id: r.run_id for r in next_marker(df, "k", "id", F.col("marker"),
                                               F.floor(F.col("id") / bucket_size)).collect()}
    want = {}
    for k, i, _ in data:
        later = [j for kk, j, m in data if kk == k and m and j >= i]
        want[i] = min(later) if later else None
    assert got == want


def test_next_marker_of_one_large_group(spark):
    """The work grows with the rows of a group, not with their square, which would take many minutes here."""
    rows = spark.range(150_000).selectExpr("'a' AS k", "id", "id % 10 = 9 AS marker")
    limit = threading.Timer(60, spark.sparkContext.cancelAllJobs)
    limit.start()
    try:
        marked = next_marker(rows, "k", "id", F.col("marker"), F.lit(0))
        assert marked.where("run_id = id - id % 10 + 9").count() == 150_000
    finally:
        limit.cancel()


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4), st.booleans()), min_size=1,
                max_size=40))
def test_streaks(spark, rows):
    data = [(k, day, i, h) for i, (k, day, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, day int, id long, hit boolean")
    got = {r.k: (r.n, r.longest, r.current)
           for r in streaks(df, "k", ["day", "id"], F.col("hit"), F.col("day")).collect()}
    want = {}
    for k in {r[0] for r in data}:
        seq = [h for _, _, _, h in sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))]
        best = cur = 0
        for h in seq:
            cur = cur + 1 if h else 0
            best = max(best, cur)
        want[k] = (len(seq), best, cur)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 5000)), min_size=1, max_size=40))
def test_max_gap(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(k, base + dt.timedelta(minutes=m)) for k, m in rows]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz")
    got = {r.k: r.max_gap_seconds for r in max_consecutive_gap(df, "k", "t").collect()}
    want = {}
    for k in {r[0] for r in data}:
        ts = sorted(t for kk, t in data if kk == k)
        want[k] = max((int((b - a).total_seconds()) for a, b in zip(ts, ts[1:])), default=None)
    assert got == want

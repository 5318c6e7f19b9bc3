"""Pairs of rows, leases, runs and due dates at their limits, over made-up rows."""

import datetime as dt

from propline.operators.components import components
from propline.operators.sequences import transitions
from propline.plans import contacts, monitoring, reports

T = dt.datetime


def test_next_rows_are_found_across_hours(spark):
    rows = [(1, T(2026, 1, 1, 9, 0), 3, 30), (1, T(2026, 1, 1, 9, 0), 2, 20), (1, T(2026, 1, 1, 9, 59), 1, 10),
            (1, T(2026, 1, 4), 4, 40), (2, T(2026, 1, 1), 5, 50)]
    frame = spark.createDataFrame(rows, "key int, at timestamp_ntz, id int, event int")
    got = sorted(map(tuple, transitions(frame, "key", "at", "id", "event").collect()))
    minute = 60_000_000
    assert got == [(1, 10, 40, (62 * 60 + 1) * minute), (1, 20, 30, 0), (1, 30, 10, 59 * minute)]


def test_chains_are_one_group(spark):
    """A chain of 300 links, a star, a ring, and a link to itself."""
    links = [(i, i + 1) for i in range(300)] + [(1000 + i, 1000) for i in range(50)] + [(2002, 2001), (2001, 2003), (2003, 2002), (7000, 7000)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(50)} | {i: 2001 for i in (2001, 2002, 2003)}


def test_due_dates_count_from_the_first(spark):
    """Month ends come back, old daily orders reach the period, and odd periods give nothing."""
    rows = [(1, T(2026, 8, 31, 7), 1, "m"), (2, T(1995, 3, 1), 100, "D"), (3, T(2026, 9, 24), 1, "W"), (4, T(2026, 9, 1), 0, "D"),
            (5, T(2026, 9, 1), None, "D"), (6, T(2026, 9, 1), 1, "Y"), (7, T(2026, 9, 1), 2_000_000_000, "W"), (8, T(2027, 5, 1), 1, "D"),
            (9, T(2026, 9, 1), 1, None)]
    since, until = T(2026, 10, 1), T(2026, 12, 1)
    frame = spark.createDataFrame(rows, "id int, at timestamp_ntz, period int, kind string")
    got = {r.id: r.due or [] for r in frame.select("id", reports.due_dates("at", "period", "kind", since, until).alias("due")).collect()}
    hundreds = [T(1995, 3, 1) + dt.timedelta(100 * n) for n in range(200)]
    weeks = [T(2026, 10, 1) + dt.timedelta(7 * n) for n in range(9)]
    assert got == {1: [T(2026, 10, 31, 7), T(2026, 11, 30, 7)], 2: [t for t in hundreds if since <= t < until], 3: weeks} | {
        i: [] for i in range(4, 10)}


def test_runs_at_once(spark, tmp_path):
    """A run over two midnights, one that starts as another ends, and ones that don't count."""
    rows = [("a", 0, 20260101, 230000, 250000), ("b", 0, 20260102, 0, 10000), ("b", 0, 20260102, 10000, 10000), ("c", 0, 20260102, 5, 0),
            ("c", 1, 20260102, 5, 100), ("c", 0, 20260231, 5, 100), ("c", 0, 20260104, 236000, 100), ("d", 0, 20260110, 230000, 10000)]
    spark.createDataFrame(rows, "job_id string, step_id int, run_date int, run_time int, run_duration int").write.parquet(
        f"{tmp_path}/agent_history.parquet")
    got = sorted(map(tuple, monitoring.concurrent_job_runs(spark, str(tmp_path)).collect()))
    assert got == [(dt.date(2026, 1, 1), 1, 1, T(2026, 1, 1, 23)), (dt.date(2026, 1, 2), 3, 2, T(2026, 1, 2)),
                   (dt.date(2026, 1, 10), 1, 1, T(2026, 1, 10, 23))]


def test_leases_that_touch_do_not_overlap(spark, tmp_path):
    day = lambda m, d=1: T(2026, m, d)
    lease = "LeaseId long, TenantId long, IsActiveLease int, DateStart timestamp_ntz, DateEnd timestamp_ntz, AreaLinks " \
            "array<struct<AreaId: bigint, IsActiveTenantAreaLease: int>>"
    one = [(7, 1), (7, 1), (None, 1), (8, 0)]
    rows = [(3, 1, 1, day(1), day(3), one), (2, 1, 1, day(3), day(6), one), (1, 2, 1, day(5, 9), T(9999, 12, 31), one),
            (4, 2, 1, day(5, 9), day(5, 10), one), (5, 2, 0, day(1), day(9), one), (6, 2, 1, day(6), day(5), one), (9, 1, 1, day(1), day(9), None)]
    spark.createDataFrame(rows, lease).write.parquet(f"{tmp_path}/leases.parquet")
    got = sorted(map(tuple, contacts.double_let_areas(spark, str(tmp_path)).collect()))
    assert got == [(7, 1, 2, day(5, 9), day(6), False), (7, 1, 4, day(5, 9), day(5, 10), True), (7, 2, 4, day(5, 9), day(5, 10), False)]
    spark.read.parquet(f"{tmp_path}/leases.parquet").where("false").write.parquet(f"{tmp_path}/none/leases.parquet")
    assert contacts.double_let_areas(spark, f"{tmp_path}/none").count() == 0

"""Date rendering and packed job-time expressions.

Work-order tables mark a date that was never set with the sentinel
1900-01-01 00:00:00; extracts print it as an empty string.  The job history
packs dates as yyyymmdd integers, times as hhmmss and durations as hhmmss
where the hours are every digit above the last four (1000000 is 100 hours).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The "not set" marker of the work-order date columns.
NOT_SET = dt.datetime(1900, 1, 1, 0, 0, 0)


def ntz_literal(value: dt.datetime) -> Column:
    """An exact timestamp-without-time-zone literal.  Built from text, so no
    driver-local or session time zone can shift it."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def not_set_literal() -> Column:
    return ntz_literal(NOT_SET)


def is_set(c: Column) -> Column:
    """True when the timestamp is neither NULL nor the not-set sentinel."""
    return c.isNotNull() & (c != not_set_literal())


def format_timestamp(c: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss with fractions dropped; NULL stays NULL.

    Casting a timestamp without time zone to text never consults the session
    zone, so no daylight-saving gap can shift the value."""
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def format_timestamp_or_blank(c: Column) -> Column:
    """As ``format_timestamp`` with NULL printed as ''."""
    return F.coalesce(format_timestamp(c), F.lit(""))


def blank_not_set(c: Column) -> Column:
    """As ``format_timestamp``; the not-set sentinel prints as ''."""
    return F.when(c == not_set_literal(), F.lit("")).otherwise(format_timestamp(c))


# Extract timestamp columns print with the sentinel blanked.
export_timestamp = blank_not_set


def date_only(c: Column) -> Column:
    return c.cast("date")


def month_start(c: Column) -> Column:
    return F.trunc(c.cast("date"), "month")


def packed_duration_seconds(d: Column) -> Column:
    """Seconds of an hhmmss-packed duration (hours: all digits above the last four)."""
    d = d.cast("bigint")
    return F.floor(d / 10000) * 3600 + F.floor(d / 100) % 100 * 60 + d % 100


def format_packed_duration(d: Column) -> Column:
    """HH:MM:SS with at least two digits each: 13005 -> 01:30:05, 1000000 -> 100:00:00."""
    d = d.cast("bigint")
    return F.format_string("%02d:%02d:%02d", F.floor(d / 10000), F.floor(d / 100) % 100, d % 100)


def packed_timestamp(d: Column, t: Column) -> Column:
    """Timestamp from yyyymmdd and hhmmss integers.

    NULL when the date is not above 0 or the pair is not a valid date and time
    (a 60th second or minute is invalid, not rolled over)."""
    d = d.cast("bigint")
    t = t.cast("bigint")
    valid_time = (t >= 0) & (t < 240000) & (F.floor(t / 100) % 100 < 60) & (t % 100 < 60)
    ts = F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"), (F.floor(d / 100) % 100).cast("int"), (d % 100).cast("int"),
        F.floor(t / 10000).cast("int"), (F.floor(t / 100) % 100).cast("int"), (t % 100).cast("int"))
    return F.when((d > 0) & valid_time, ts)


def packed_date(d: Column) -> Column:
    """Date from a yyyymmdd integer; NULL when 0 or impossible."""
    d = d.cast("bigint")
    return F.when(d > 0, F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"), (F.floor(d / 100) % 100).cast("int"), (d % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0))).cast("date")


def format_packed_timestamp(d: Column, t: Column) -> Column:
    """Display text of a packed date and time.

    '' when there is no date (<= 0); the timestamp as yyyy-MM-dd HH:mm:ss when
    valid; otherwise the two integers joined by a space."""
    ts = packed_timestamp(d, t)
    return (F.when(d <= 0, F.lit(""))
            .when(ts.isNotNull(), format_timestamp(ts))
            .otherwise(F.concat_ws(" ", d.cast("string"), t.cast("string"))))


def elapsed(since: Column, until: Column) -> Column:
    """Seconds between two timestamps without time zone, fractions included.
    The session's time zone, with its hour changes, plays no part."""
    return (until - since).cast("interval second").cast("decimal(20,6)").cast("double")

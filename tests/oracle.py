"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from propline.sources.tables import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str):
    rel = con.sql(sql)
    return [d[0] for d in rel.description], [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows_of_spark(df):
    return list(df.columns), [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, con, sql: str, ordered: bool = False):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if ordered:
        assert srows == drows
        return
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        extra = list((cs - cd).elements())[:5]
        missing = list((cd - cs).elements())[:5]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} oracle rows\n"
                             f"only in spark: {extra}\nonly in oracle: {missing}")

"""Data-quality checks stated as DataFrame reductions.

Declared keys, foreign keys, column types, NOT NULL and width limits are
checked where the data lives; every check returns the offending keys or
rows, never a sample, so a data team can quarantine exactly what failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint"), "copies"))


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                relation: str) -> DataFrame:
    """Non-null child values with no equal parent value, with the number of
    child rows holding each.  The child side is counted per value before the
    anti-join, so the join sees one row per distinct value."""
    counts = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("k")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias("k"))
    return (counts.join(parents, "k", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("k").cast("string").alias("key_value"),
                    "child_rows"))


def check_lengths(df: DataFrame, limits: dict[str, int], reason_col: str = "ErrorReason") -> DataFrame:
    """Rows with a text value longer than its column limit (trailing spaces
    not counted), with the reasons joined into one column."""
    reasons = [F.when(F.length(F.rtrim(F.col(c))) > n, F.lit(f"{c} longer than {n}")) for c, n in limits.items()]
    r = F.array_compact(F.array(*reasons))
    return df.withColumn(reason_col, F.array_join(r, "; ")).where(F.size(r) > 0)


def check_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Per declared column: values that fail to convert to the declared type
    and NULLs in NOT NULL columns, counted in a single pass."""
    aggs = []
    for f in schema.fields:
        c = F.col(f.name)
        bad_type = F.count_if(c.isNotNull() & c.try_cast(f.dataType).isNull()) \
            if f.name in df.columns else F.lit(None)
        nulls = F.count_if(c.isNull()) if not f.nullable else F.lit(0)
        aggs.append(F.struct(F.lit(f.name).alias("column_name"), bad_type.cast("bigint").alias("bad_type"),
                             nulls.cast("bigint").alias("null_violations")))
    return df.agg(F.array(*aggs).alias("c")).select(F.inline("c"))


def column_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every plain (non-struct,
    non-list) column, from one scan.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs and
    aggregated per column, so every group keeps one HyperLogLog++ sketch
    (relative standard deviation ``rsd``) and the partial aggregation stays
    small however many columns the table has.  Equal values hash equally, so
    distinctness follows the exact value."""
    plain = [f.name for f in df.schema.fields
             if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    pairs = ", ".join(
        f"named_struct('column_name', {_sql_text(c)}, 'h', "
        f"CASE WHEN {_sql_name(c)} IS NOT NULL THEN xxhash64({_sql_name(c)}) END)" for c in plain)
    cells = df.select(F.inline(F.expr(f"array({pairs})")))
    return (cells.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("h").isNull()).alias("nulls"),
                 F.approx_count_distinct("h", rsd).alias("approx_distinct"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "approx_distinct"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def declared_violations(df: DataFrame, table_name: str, declared: list[tuple[str, str, int | None, bool]]) -> DataFrame:
    """Per declared column (name, SQL type, text width or None, nullable):
    NULLs in a NOT NULL column and text longer than its width (trailing
    spaces not counted), from one scan.  Each row is unpivoted into one small
    flag pair per declared column and summed per column.  The unpivot is one
    generated SQL expression, however many columns are declared."""
    cells = []
    for name, sql_type, width, nullable in declared:
        col = _sql_name(name)
        null_bad = "false" if nullable else f"{col} IS NULL"
        width_bad = f"coalesce(length(rtrim(CAST({col} AS STRING))) > {width}, false)" if width else "false"
        cells.append(f"named_struct('column_name', {_sql_text(name)}, 'declared_type', {_sql_text(sql_type)}, "
                     f"'null_bad', CAST({null_bad} AS INT), 'width_bad', CAST({width_bad} AS INT))")
    return (df.select(F.inline(F.expr(f"array({', '.join(cells)})")))
            .groupBy("column_name", "declared_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("null_bad").alias("null_violations"),
                 F.sum("width_bad").alias("width_violations"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "declared_type", "rows",
                    "null_violations", "width_violations"))

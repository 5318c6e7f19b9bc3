"""Ordered-sequence measures that stay balanced when one key is very large.

A window partitioned by a key sorts all of that key's rows in one task.  When
one work order or job holds a large share of the rows, that task becomes the
whole job.  These operators split each key's sequence into time buckets,
work inside (key, bucket) groups, and then combine the per-bucket summaries,
whose count per key is bounded by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propline.functions.dates import elapsed


def max_consecutive_gap(df: DataFrame, key: str, ts: str, bucket: str = "HOUR") -> DataFrame:
    """Per key: the greatest difference in whole seconds between consecutive
    values of ``ts`` in sorted order (NULL for a single row).

    The answer is the larger of the gaps inside each ``date_trunc(bucket)``
    group and the gaps between neighbouring non-empty groups (next group's
    first value minus this group's last)."""
    b = df.select(key, F.col(ts).alias("_t"), F.date_trunc(bucket, F.col(ts)).alias("_b"))
    inner_w = Window.partitionBy(key, "_b").orderBy("_t")
    inner = (b.withColumn("_prev", F.lag("_t").over(inner_w))
             .groupBy(key, "_b")
             .agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"),
                  F.max(elapsed(F.col("_prev"), F.col("_t")).cast("bigint")).alias("_gap")))
    outer_w = Window.partitionBy(key).orderBy("_b")
    between = elapsed(F.lag("_hi").over(outer_w), F.col("_lo")).cast("bigint")
    return (inner.withColumn("_between", between)
            .groupBy(key)
            .agg(F.greatest(F.max("_gap"), F.max("_between")).cast("bigint").alias("max_gap_seconds")))


def transitions(df: DataFrame, key: str, ts: str, tie: str, value: str, bucket: str = "HOUR") -> DataFrame:
    """``key``, ``from_value``, ``to_value`` and ``micros`` (whole microseconds between them) of each row
    and the next one of its key, ordered by ``ts``, then ``tie``.

    Rows are paired inside each ``date_trunc(bucket)`` group; the last row of a
    group is paired with the first one of the key's next group."""
    at = F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"), F.col(value).alias("value"))
    b = df.select(key, at.alias("_at"), F.date_trunc(bucket, F.col(ts)).alias("_b"))
    inner = b.select(key, "_at", F.lead("_at").over(Window.partitionBy(key, "_b").orderBy("_at")).alias("_next"))
    ends = b.groupBy(key, "_b").agg(F.min("_at").alias("_lo"), F.max("_at").alias("_at"))
    outer = ends.select(key, "_at", F.lead("_lo").over(Window.partitionBy(key).orderBy("_b")).alias("_next"))
    return (inner.union(outer).where(F.col("_next").isNotNull())
            .select(key, F.col("_at.value").alias("from_value"), F.col("_next.value").alias("to_value"),
                    F.round(elapsed(F.col("_at.ts"), F.col("_next.ts")) * 1_000_000).cast("bigint").alias("micros")))


def next_marker(df: DataFrame, key: str, order_col: str, is_marker: Column, bucket: Column,
                out: str = "run_id") -> DataFrame:
    """Add ``out``: the smallest ``order_col`` value greater than or equal to
    the row's own among *marker* rows of the same key (NULL when none).

    Inside each (key, bucket) group a window finds the next marker; a row
    whose bucket has no later marker takes the first marker of the key's
    next bucket that has one, found over the per-bucket summary.  Both windows
    run from the greatest value down and so keep a running minimum; a frame
    reaching to the end would be added up anew for every row."""
    d = df.withColumn("_b", bucket).withColumn("_m", F.when(is_marker, F.col(order_col)))
    inner = (Window.partitionBy(key, "_b").orderBy(F.desc(order_col))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    firsts = d.groupBy(key, "_b").agg(F.min("_m").alias("_first"))
    d = d.withColumn("_local", F.min("_m").over(inner))
    later = Window.partitionBy(key).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    after = firsts.withColumn("_after", F.min("_first").over(later)).select(key, "_b", "_after")
    return (d.join(after, [key, "_b"], "left")
            .withColumn(out, F.coalesce("_local", "_after"))
            .drop("_b", "_m", "_local", "_after"))


def streaks(df: DataFrame, key: str, order: list[str], hit: Column, bucket: Column) -> DataFrame:
    """Per key: ``n`` rows, ``longest`` run of consecutive ``hit`` rows and
    ``current`` run ending at the last row, in ``order``.

    Each (key, bucket) group is summarised by its length, leading and
    trailing hit runs, longest inner run and whether every row is a hit;
    the summaries are then chained in bucket order."""
    d = df.withColumn("_b", bucket).withColumn("_h", hit.cast("int"))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    d = d.withColumn("_island", F.sum(1 - F.col("_h")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    islands = d.groupBy(key, "_b", "_island").agg(F.sum("_h").alias("_hits"))
    per_bucket = (islands.groupBy(key, "_b")
                  .agg(F.max("_hits").alias("inner"),
                       F.max(F.when(F.col("_island") == 0, F.col("_hits"))).alias("prefix"),
                       F.max_by("_hits", "_island").alias("suffix"),
                       F.max("_island").alias("misses"))
                  .join(d.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("n")), [key, "_b"]))
    per_bucket = per_bucket.withColumn("prefix", F.coalesce("prefix", F.lit(0))) \
        .withColumn("all_hit", F.col("misses") == 0)
    # Run ending at bucket k: trailing run of the last bucket with a miss, plus
    # every all-hit bucket after it.
    wb = Window.partitionBy(key).orderBy("_b")
    run = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pb = per_bucket.withColumn("_grp", F.sum((~F.col("all_hit")).cast("int")).over(run))
    wg = Window.partitionBy(key, "_grp").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pb = pb.withColumn("_n_in_grp", F.sum(F.when(F.col("all_hit"), F.col("n")).otherwise(0)).over(wg))
    pb = pb.withColumn("_head", F.first(F.when(~F.col("all_hit"), F.col("suffix")), ignorenulls=True).over(wg))
    pb = pb.withColumn("end", F.coalesce("_head", F.lit(0)) + F.col("_n_in_grp"))
    pb = pb.withColumn("_prev_end", F.lag("end").over(wb))
    cross = F.when(F.col("all_hit"), F.col("end")).otherwise(F.coalesce("_prev_end", F.lit(0)) + F.col("prefix"))
    return (pb.groupBy(key)
            .agg(F.sum("n").alias("n"), F.greatest(F.max("inner"), F.max(cross)).alias("longest"),
                 F.max_by("end", "_b").alias("current")))

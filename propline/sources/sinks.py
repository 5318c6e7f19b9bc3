"""Extract writers.

A rendered extract already holds its quoting, so it is written as exact text
lines (header first, values joined by commas, NULL printed as nothing) with
the text writer, which never re-quotes or trims.  Sorted extracts are range
partitioned by the sort keys, so part files are in order and each is written
by its own task; ``single_file`` narrows to one task only when asked.
Snapshots for delivery are standard gzip CSV under an ``export_date=``
folder, so each day's copy is kept beside the others.

Each run writes a version folder of its own below the dated path and marks it
as published last.  A run repeated on the same day thus replaces the file for
readers, also when it has no rows, and a failed one leaves no trace for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propline.sources import store


def csv_line(columns: list[str]) -> Column:
    """Values joined by commas; NULL prints as nothing, so columns never shift."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_extract(df: DataFrame, path: str, sort_by: tuple[str, ...] = (), single_file: bool = False,
                  line_sep: str = "\r\n") -> str:
    """Write header plus comma-joined values as text lines under ``path``.

    Columns named in ``sort_by`` order the lines (NULLs first) and are not
    printed.  Without them the lines are ordered by their own text, which
    keeps the output deterministic and the range partitions even."""
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in sort_by]
    body = df.select(F.lit(1).alias("_part"), *sort_by, csv_line(columns).alias("value"))
    if not sort_by:
        body = body.withColumn("_line", F.col("value"))
        df = body
        sort_by = ("_line",)
    header = spark.createDataFrame([(",".join(columns),)], "value string").select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in sort_by], "value")
    lines = (header.unionByName(body)
             .orderBy("_part", *[F.col(k).asc_nulls_first() for k in sort_by]).select("value"))
    if single_file:
        lines = lines.coalesce(1)
    store.publish(lines, path, "text", lineSep=line_sep)
    return path


def numbered_lines(df: DataFrame, sort_by: tuple[str, ...]) -> DataFrame:
    """Header and comma-joined values as ``line``, in the order of ``sort_by``
    (not printed), with ``line_no`` from 1.

    Rows are numbered within the sorted partitions, then shifted by the sizes of
    the partitions before, so no task sees them all."""
    store.checkpoint_dir(df.sparkSession)
    columns = [c for c in df.columns if c not in sort_by]
    place = F.monotonically_increasing_id()  # partition number, then 33 bits for the row
    lines = (df.select(*sort_by, csv_line(columns).alias("line"))
             .orderBy(*[F.col(k).asc_nulls_first() for k in sort_by])
             .select(F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row"), "line")
             .checkpoint())
    before = (lines.groupBy("part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n"))
    header = df.sparkSession.createDataFrame([(1, ",".join(columns))], "line_no bigint, line string")
    return header.union(lines.join(before, "part").select(F.expr("before + row + 2").alias("line_no"), "line"))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The published lines, header first, in the order of the files."""
    lines = spark.read.text(store.published_version(spark, path)).select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    return lines.orderBy("file", "block", "line").select("value")


def dated_path(out_dir: str, name: str, as_of: dt.date | dt.datetime) -> str:
    day = as_of.strftime("%Y-%m-%d")
    return f"{out_dir.rstrip('/')}/{name}_{day}.csv"


# Quotes are doubled, and no space or line break of a value is lost.
EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_snapshot(df: DataFrame, out_dir: str, as_of: dt.date | dt.datetime) -> str:
    """Standard CSV with header, gzip-compressed, under ``export_date=<day>``;
    returns the path of the new version."""
    day = as_of.strftime("%Y-%m-%d")
    return store.publish(df, f"{out_dir.rstrip('/')}/export_date={day}", "csv", compression="gzip",
                         timestampNTZFormat=TIME_FORMAT, **EXACT_CSV)


def write_by_company(df: DataFrame, companies: DataFrame, path: str) -> DataFrame:
    """Publish standard gzip CSV below ``CompanyId=<id>`` for each of the
    ``companies``; returns how many rows each then has, as ``row_count``.

    Every file has a header.  A company without rows gets a file with nothing
    else.  Spark splits a company's rows by size."""
    spark = df.sparkSession
    columns = [c for c in df.columns if c != "CompanyId"]
    version = store.new_version(path)
    (df.hint("rebalance", "CompanyId").write.partitionBy("CompanyId")
     .options(compression="gzip", timestampNTZFormat=TIME_FORMAT, **EXACT_CSV).csv(version))
    schema = ", ".join(f"`{c}` string" for c in columns) + ", CompanyId bigint"
    written = (spark.read.schema(schema).csv(version, multiLine=True, **EXACT_CSV)
               .groupBy("CompanyId").agg(F.count("*").alias("row_count")).checkpoint())
    (companies.join(written, "CompanyId", "left_anti").select("CompanyId", F.lit(",".join(columns)).alias("value"))
     .write.mode("append").partitionBy("CompanyId").text(version, compression="gzip"))
    store.mark_published(spark, version)
    return companies.join(written, "CompanyId", "left").select("CompanyId", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot's rows as text, just as they were; NULL text reads as NULL."""
    return spark.read.csv(path, multiLine=True, **EXACT_CSV)


def write_error_file(spark, out_dir: str, name: str, as_of: dt.date | dt.datetime, message: str) -> str:
    day = as_of.strftime("%Y-%m-%d")
    path = f"{out_dir.rstrip('/')}/errors/{name}_error_{day}_{dt.datetime.now():%H%M%S%f}"
    spark.createDataFrame([(f"{dt.datetime.now():%Y-%m-%d %H:%M:%S}:{message}",)], "value string") \
        .coalesce(1).write.text(path)
    return path

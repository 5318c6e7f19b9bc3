"""Feed sources: the drop-folder line table, or CSV files read directly.

Both produce rows of (file_path, file_size, modified_at, line_no, line), with
which ``data_lines`` skips the header of every file and lines that are empty
after trailing white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.operators.cleaning import FeedSpec, feed_name, file_name, is_blank_line
from propline.sources.encodings import MARKS, file_lines


def feed_deliveries_of(lines: DataFrame, spec: FeedSpec | None = None, csv_only: bool = False) -> DataFrame:
    """Lines of the known feeds, tagged with their feed name."""
    tagged = lines.withColumn("feed", feed_name(F.col("file_path")))
    tagged = tagged.where(F.col("feed").isNotNull())
    if spec is not None:
        tagged = tagged.where(F.col("feed") == spec.name)
    if csv_only:
        tagged = tagged.where(file_name(F.col("file_path")).endswith(".csv"))
    return tagged


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each delivery's header (line 1) and blank lines.  Lines without a
    number, which some tables hold, are no headers."""
    body = F.coalesce(F.col("line_no") > 1, F.lit(True))
    return lines.where(body & ~is_blank_line(F.col("line")))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep only the newest delivery (modified_at) of each path.

    The per-path maximum is one row per path, so the semi-join that applies
    it is small on its build side."""
    newest = lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    return lines.join(newest, ["file_path", "modified_at"], "left_semi")


def list_feed_files(spark: SparkSession, glob: str) -> DataFrame:
    """The text files matching ``glob`` that have a line.  Only the shortest files are
    read for that: they may be empty or hold nothing but a byte order mark."""
    files = spark.read.format("binaryFile").load(glob)
    marks = ", ".join(f"X'{mark.hex()}'" for mark in (b"", *MARKS))
    return _listed(files.where("length > 3")).union(_listed(files.where(f"length <= 3 AND content NOT IN ({marks})")))


def read_feed_files(spark: SparkSession, glob: str, most: int | None = None) -> DataFrame:
    """All lines of the text files matching ``glob``, or the first ``most`` of each,
    numbered from 1 and with the ``encoding`` found for their file.

    Files are read in parallel.  No quote or separator handling is applied, so
    cleaning sees the raw line."""
    return file_lines(_listed(spark.read.format("binaryFile").load(glob)), most)


def stream_feed_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The same lines as a stream of files arriving anywhere below ``folder``,
    whatever their time stamp."""
    reader = (spark.readStream.option("recursiveFileLookup", True).option("maxFileAge", "36500d")
              .schema("path string, modificationTime timestamp, length bigint, content binary"))
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    return file_lines(_listed(reader.format("binaryFile").load(folder)))


def _listed(files: DataFrame) -> DataFrame:
    """The files themselves; Spark doesn't read what isn't selected, their content."""
    return files.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("file_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_feed_records(spark: SparkSession, glob: str, spec) -> DataFrame:
    """Lossless alternative to line cleaning: parse feed files with the
    standard CSV reader (quoted commas, apostrophes and quoted line breaks are
    kept, doubled quotes unescaped) and map the feed's fields to its staging
    columns.  Missing fields load as '' and extra fields are ignored."""
    names = [f"_f{i + 1}" for i in range(spec.n_fields)]
    raw = (spark.read.schema(", ".join(f"{n} string" for n in names))
           .option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").csv(glob))
    return raw.select(*[F.coalesce(F.col(f"_f{spec.positions[c]}"), F.lit("")).alias(c)
                        if c in spec.positions else F.lit("").alias(c) for c in spec.columns])

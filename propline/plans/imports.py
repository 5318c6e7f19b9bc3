"""Feed loads: clean, split and load unit, contact and lease feeds.

A full-refresh import validates before it publishes: it fails when no
matching file is waiting or when no row loads, and it writes the new staging
rows to a new version folder that becomes current only after the write has
committed, so a failed run leaves the previous rows in place.  Loaded
deliveries, keyed by (path, size, modification time), go to a ledger so a
rerun does not load them again.  Incremental loads may overlap: they commit
through a log, and a run leaves out what another one loaded meanwhile.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from propline.operators.cleaning import (CONTACTS, FEEDS, LEASES, UNITS, FeedSpec, clean_cell, clean_line,
                                         feed_name, file_name, declared_fields, is_blank_line, pad_or_cut, split_fields,
                                         to_staging)
from propline.operators.quality import check_lengths
from propline.sources import commits, store
from propline.sources.audit import RunAudit, read_audit
from propline.sources.feeds import data_lines, feed_deliveries_of, latest_deliveries, list_feed_files, read_feed_files
from propline.sources.tables import read_table

DELIVERY = ["file_path", "file_size", "modified_at"]


class FeedNotFound(RuntimeError):
    """No feed file matching the pattern is waiting."""


class NoRowsLoaded(RuntimeError):
    """The feed files held no data rows."""


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the cleaned line split on commas."""
    return lines.withColumn("fields", split_fields(clean_line(F.col("line"))))


def feed_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every delivery of the three feeds, cleaned and split."""
    lines = data_lines(feed_deliveries_of(read_table(spark, root, "feed_lines")))
    return (with_fields(lines)
            .select("file_path", "modified_at", "line_no", "feed", "fields",
                    F.size("fields").alias("n_fields")))


def feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered feed file: data, blank, short and over-long rows."""
    lines = feed_deliveries_of(read_table(spark, root, "feed_lines"))
    body = F.col("line_no") > 1
    blank = body & is_blank_line(F.col("line"))
    data = body & ~is_blank_line(F.col("line"))
    n = F.size(split_fields(clean_line(F.col("line"))))
    declared = declared_fields(F.col("feed"))
    return (lines.groupBy("file_path", "modified_at", "feed")
            .agg(F.max("file_size").alias("file_size"),
                 F.count(F.when(data, 1)).alias("data_rows"),
                 F.count(F.when(blank, 1)).alias("blank_lines"),
                 F.count(F.when(data & (n < declared), 1)).alias("short_rows"),
                 F.count(F.when(data & (n > declared), 1)).alias("extra_rows"))
            .select("file_path", "modified_at", "feed", "file_size", "data_rows", "blank_lines",
                    "short_rows", "extra_rows"))


def long_fields(fields_df: DataFrame, limit: int) -> DataFrame:
    """Declared fields longer than ``limit`` (trailing spaces not counted)."""
    pos = (fields_df.select("file_path", "modified_at", "line_no", "feed",
                            F.posexplode("fields").alias("i", "value"))
           .where(F.col("i") < declared_fields(F.col("feed"))))
    out = pos.select("file_path", "modified_at", "line_no", (F.col("i") + 1).cast("int").alias("field_position"),
                     F.length(F.rtrim("value")).cast("int").alias("field_length"), "value")
    return check_lengths(out.withColumnRenamed("value", "field_value"), {"field_value": limit})


def feed_field_length_check(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Feed fields over the staging width; the offending rows, with their
    reason, go to the quarantine table before any load."""
    bad = long_fields(feed_line_fields(spark, root), limit)
    path = store.publish(bad, store.workspace(spark, "quality", "feed_quarantine"))
    return spark.read.parquet(path).select("file_path", "modified_at", "line_no", "field_position",
                                           "field_length")


# ---------------------------------------------------------------- full-refresh imports

def ledger_dir(target: str) -> str:
    return f"{target}/_ledger"


def read_ledger(spark: SparkSession, target: str) -> DataFrame | None:
    path = ledger_dir(target)
    return spark.read.parquet(path) if store.path_exists(spark, path) else None


def new_deliveries(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Lines of deliveries the ledger has not seen."""
    ledger = read_ledger(spark, target)
    if ledger is None:
        return lines
    return lines.join(ledger.select(*DELIVERY), DELIVERY, "left_anti")


def import_feed(spark: SparkSession, lines: DataFrame, spec: FeedSpec, target: str,
                audit_dir: str | None = None, run_id: str | None = None, name: str | None = None,
                reload: bool = False, on_written: Callable[[], None] | None = None) -> DataFrame:
    """Load one feed into its staging table as a full refresh.

    With ``name``, SQL users find the table under that name in the catalog; see
    ``store.point_name``.  ``reload`` takes deliveries that were loaded before, too.
    ``on_written`` is called when the rows are written but not yet published.

    ``lines``: raw feed lines (file_path, file_size, modified_at, line_no, line).
    Only the newest delivery of each path counts; the header of each file and
    blank lines are skipped.  Returns the published staging table."""
    audit = RunAudit(spark, audit_dir or f"{target}/_audit", f"import_{spec.name}", run_id)
    audit.started(f"start {spec.name} import into {target}")
    try:
        feed = feed_deliveries_of(lines, spec, csv_only=True)
        feed = latest_deliveries(feed) if reload else new_deliveries(spark, latest_deliveries(feed), target)
        # One pass counts the waiting files' lines (headers included) and the
        # data rows while it writes the new version.
        seen = Observation(f"load_{spec.name}_{time.time_ns()}")
        observed = feed.observe(seen, F.count(F.lit(1)).alias("lines"),
                                F.count_if(F.coalesce(F.col("line_no") > 1, F.lit(True))
                                           & ~is_blank_line(F.col("line"))).alias("rows"))
        rows = to_staging(with_fields(data_lines(observed)), spec)
        version = f"{target}/v{time.time_ns():020d}"
        rows.write.parquet(version)
        metrics = seen.get
        if metrics["lines"] == 0:
            store.remove_own(spark, version)
            raise FeedNotFound(f"no {spec.prefix}*.csv file waiting")
        loaded = metrics["rows"]
        if loaded == 0:
            store.remove_own(spark, version)
            raise NoRowsLoaded(f"no data rows in the {spec.prefix} files")
        if on_written:
            on_written()
        deliveries = feed.select(*DELIVERY).distinct()
        store.mark_published(spark, version)
        if name:
            store.point_name(spark, name, version)
        (deliveries.withColumn("loaded_at", F.lit(time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
         .write.mode("append").parquet(ledger_dir(target)))
        audit.succeeded(loaded)
        return spark.read.parquet(version)
    except Exception as exc:
        audit.failed(exc)
        raise
    finally:
        audit.flush()


def _import(spark: SparkSession, root: str, spec: FeedSpec, target: str | None) -> DataFrame:
    """A scheduled load without new files leaves the published table as it is."""
    target = target or store.table_dir(spark, f"staging_{spec.name}")
    try:
        return import_feed(spark, read_table(spark, root, "feed_lines"), spec, target)
    except FeedNotFound:
        if store.current_version(spark, target) is None:
            raise
        return store.read_current(spark, target)


def import_units(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Unit feed -> 13-column area staging table, full refresh."""
    return _import(spark, root, UNITS, target)


def import_contacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Contact feed -> 33-column contact staging table, full refresh."""
    return _import(spark, root, CONTACTS, target)


def import_leases(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Lease feed -> 12-column lease staging table, full refresh."""
    return _import(spark, root, LEASES, target)


def staging_during_refresh(spark: SparkSession, root: str, name: str | None = None, target: str | None = None,
                           since: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """What a SQL user who counts the unit staging table by name sees while it is
    loaded: after a first load of the deliveries before ``since``, during and after a
    load of all, and after one that finds no file and fails."""
    target = target or store.new_run_dir(spark, "named_staging")
    name = name or f"staging_units_{uuid.uuid4().hex[:8]}"
    lines = read_table(spark, root, "feed_lines")
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in UNITS.columns))
    store.point_name(spark, name, store.publish(empty, target))
    seen = []

    def look() -> None:
        counts = spark.sql(f"SELECT Property_Code, count(*) AS row_count FROM {name} GROUP BY Property_Code")
        seen.append(counts.select(F.lit(len(seen) + 1).alias("moment"), "*").checkpoint())

    store.checkpoint_dir(spark)
    for some, during in ((lines.where(F.col("modified_at") < F.lit(since)), None), (lines, look), (lines.where("false"), None)):
        try:
            import_feed(spark, some, UNITS, target, name=name, reload=True, on_written=during)
        except (FeedNotFound, NoRowsLoaded):
            pass  # the table stays as it was
        look()
    result = seen[0]
    for counts in seen[1:]:
        result = result.union(counts)
    return result


# ---------------------------------------------------------------- incremental ingest

STAGED_COLUMNS = ["feed", "file_path", "modified_at", "line_no", "fields"]


def staged_rows(lines: DataFrame) -> DataFrame:
    """Data lines of the three feeds, cleaned, split and cut or padded to the
    declared field count."""
    tagged = data_lines(feed_deliveries_of(lines))
    return (with_fields(tagged)
            .withColumn("fields", pad_or_cut(F.col("fields"), declared_fields(F.col("feed"))))
            .select(*STAGED_COLUMNS, "file_size"))


def commit_log(target: str) -> str:
    return f"{target}/_commits"


def read_batches(spark: SparkSession, folder: str, batches: list[str], columns: str) -> DataFrame:
    """The rows of these batches of a folder, which is partitioned by ``batch_id``."""
    paths = [f"{folder}/batch_id={b}" for b in batches]
    if not paths:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("basePath", folder).parquet(*paths)


STAGED_SCHEMA = "feed string, file_path string, modified_at timestamp_ntz, line_no int, fields array<string>"
LEDGER_SCHEMA = "file_path string, file_size bigint, modified_at timestamp_ntz, loaded_at timestamp_ntz"


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """Rows of all committed batches."""
    return read_batches(spark, f"{target}/staged", commits.committed(spark, commit_log(target)), STAGED_SCHEMA).select(*STAGED_COLUMNS)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The deliveries of all committed batches."""
    return read_batches(spark, ledger_dir(target), commits.committed(spark, commit_log(target)), LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


LEDGER_COLUMNS = [*DELIVERY, "loaded_at"]


class Increment:
    """One run of an incremental load: the rows of deliveries that weren't loaded
    when it began.  They are written at once and become visible with ``commit``;
    a run that stops before leaves no trace for readers.

    A delivery counts as loaded even if it has no data lines.  ``files`` may name the
    deliveries of ``lines``, so that those needn't be read to find them."""

    def __init__(self, spark: SparkSession, lines: DataFrame, target: str, files: DataFrame | None = None):
        self.spark, self.target = spark, target
        store.checkpoint_dir(spark)
        loaded = commits.committed(spark, commit_log(target))
        self.seen = len(loaded)
        known = read_batches(spark, ledger_dir(target), loaded, LEDGER_SCHEMA).select(*DELIVERY)
        feeds = feed_deliveries_of(lines if files is None else files)
        deliveries = feeds.select(*DELIVERY).distinct().join(known, DELIVERY, "left_anti")
        self._write(deliveries, staged_rows(lines))

    def _write(self, deliveries: DataFrame, rows: DataFrame) -> None:
        self.batch = f"b{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        now = F.lit(time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        self.deliveries = deliveries.select(*DELIVERY).checkpoint()
        self.count = self.deliveries.count()
        if self.count:
            self.deliveries.withColumn("loaded_at", now).write.parquet(f"{ledger_dir(self.target)}/batch_id={self.batch}")
            # Spark knows the size of written files: it broadcasts a short ledger instead of shuffling all rows.
            taken = read_batches(self.spark, ledger_dir(self.target), [self.batch], LEDGER_SCHEMA).select(*DELIVERY)
            rows.join(taken, DELIVERY, "left_semi").write.parquet(f"{self.target}/staged/batch_id={self.batch}")

    def commit(self) -> tuple[int, int]:
        """Make the rows visible; returns how many deliveries this run loaded and
        how many of its own another run had loaded meanwhile."""
        late = 0
        while self.count:
            if commits.try_commit(self.spark, commit_log(self.target), self.seen + 1, self.batch):
                break
            # Another run was faster: leave its deliveries out and try the next number.
            news = commits.committed(self.spark, commit_log(self.target), self.seen)
            self.seen += len(news)
            theirs = read_batches(self.spark, ledger_dir(self.target), news, LEDGER_SCHEMA).select(*DELIVERY)
            left = self.deliveries.join(theirs, DELIVERY, "left_anti").checkpoint()
            taken = self.count - left.count()
            if taken:
                late += taken
                old = [f"{folder}/batch_id={self.batch}" for folder in (f"{self.target}/staged", ledger_dir(self.target))]
                self._write(left, self.spark.read.schema(f"{STAGED_SCHEMA}, file_size bigint").parquet(old[0]))
                for path in old:
                    store.remove_own(self.spark, path)
        return self.count, late


def ingest_increment(spark: SparkSession, lines: DataFrame, target: str, files: DataFrame | None = None) -> int:
    """Append the rows of deliveries not loaded before; returns how many
    deliveries this run loaded.  Runs may overlap: each delivery loads once."""
    return Increment(spark, lines, target, files).commit()[0]


def incremental_feed_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append each feed delivery not loaded before into one staged table."""
    target = target or store.table_dir(spark, "staged_feeds")
    ingest_increment(spark, read_table(spark, root, "feed_lines"), target)
    return read_staged(spark, target)


def overlapping_feed_loads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Two loads of the same deliveries that both begin before either ends.  Per
    delivery: its rows in the staged table, and how often the ledger names it."""
    target = target or store.new_run_dir(spark, "overlapping_loads")
    lines = read_table(spark, root, "feed_lines")
    runs = [Increment(spark, lines, target), Increment(spark, lines, target)]
    for run in runs:
        run.commit()
    staged = read_staged(spark, target).groupBy("file_path", "modified_at").agg(F.count("*").alias("staged_rows"))
    ledger = read_loaded(spark, target).groupBy(*DELIVERY).agg(F.count("*").alias("ledger_entries"))
    return ledger.join(staged, ["file_path", "modified_at"], "left").select(
        feed_name(F.col("file_path")).alias("feed"), *DELIVERY, F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"), "ledger_entries")


# ---------------------------------------------------------------- typed rows

# Spaces around values are dropped and empty ones are NULL.  Per column its type, what
# its text must match, and the value that it stands for.
UNIT_TYPES = {
    **{code: ("string", f"length({code}) <= 50", code) for code in ("Property_Code", "Floor_code", "Unit_Code")},
    "SQFT": ("int", "SQFT RLIKE '^0*[0-9]{1,10}$' AND CAST(SQFT AS DECIMAL(38,0)) <= 2147483647", "SQFT"),
    "Exclude": ("boolean", "upper(Exclude) IN ('Y', 'N')", "upper(Exclude) = 'Y'"),
}


def typed_columns(rows: DataFrame, types: dict[str, tuple[str, str, str]]) -> DataFrame:
    """All-text columns by their declared types.  A value that breaks its rule is
    NULL and ``failed_columns`` names its column; ``original`` keeps the row's text."""
    others = [F.col(c) for c in rows.columns if c not in types]
    texts = rows.select(*others, F.struct(*types).alias("original"),
                        *[F.expr(f"nullif(trim(BOTH ' ' FROM {c}), '')").alias(c) for c in types])
    failed = ", ".join(f"CASE WHEN NOT ({rule}) THEN '{c}' END" for c, (_, rule, _) in types.items())
    return texts.select(*others, "original", *[F.expr(f"CASE WHEN {rule} THEN CAST({value} AS {kind}) END").alias(c)
                                               for c, (kind, rule, value) in types.items()],
                        F.expr(f"array_compact(array({failed}))").alias("failed_columns"))


def typed_unit_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The unit feed's rows with typed columns.  Rows with failed columns also go to
    the quarantine table, with their original text."""
    keys = ["file_path", "modified_at", "line_no"]
    names = list(UNIT_TYPES)
    staged = incremental_feed_ingest(spark, root, target).where(F.col("feed") == UNITS.name)
    typed = typed_columns(staged.select(*keys, *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(names)]), UNIT_TYPES)
    store.publish(typed.where("size(failed_columns) > 0").select(*keys, "original.*", "failed_columns"),
                  store.workspace(spark, "quality", "rejected_units"))
    return typed.select(*keys, *names, "failed_columns")


CSV_COLUMNS = ["feed", "file_name", "fields"]


def import_csv_folder(spark: SparkSession, files: str, target: str | None = None) -> DataFrame:
    """Load the CSV files matching ``files``, of all three feeds, into one staged
    table.  The ledger keeps files from loading twice.

    Fails when no file matches, and when the first load finds no data row."""
    target = target or store.table_dir(spark, "staged_csv_files")
    audit = RunAudit(spark, f"{target}/_audit", "import_csv_folder")
    audit.started(f"load {files} into {target}")
    try:
        try:
            # Listed first: a file that arrives before the lines are read waits for the next load.
            waiting, lines = list_feed_files(spark, files), read_feed_files(spark, files)
        except AnalysisException as exc:
            raise FeedNotFound(f"no file matches {files}") from exc
        before = read_staged(spark, target).count()
        ingest_increment(spark, lines, target, waiting)
        staged = read_staged(spark, target)
        after = staged.count()
        if after == 0:
            raise NoRowsLoaded(f"no data rows in {files}")
        audit.succeeded(after - before)
        return staged.withColumn("file_name", file_name(F.col("file_path"))).select(*CSV_COLUMNS)
    except Exception as exc:
        audit.failed(exc)
        raise
    finally:
        audit.flush()


def import_mixed_folder(spark: SparkSession, files: str, target: str | None = None) -> DataFrame:
    """As ``import_csv_folder`` for files in different text encodings; adds the
    ``encoding`` found for each row's file."""
    target = target or store.table_dir(spark, "staged_csv_files")
    import_csv_folder(spark, files, target)
    found = store.publish(read_feed_files(spark, files, most=1).select("file_path", "encoding"),
                          store.new_run_dir(spark, "file_encodings"))
    return read_staged(spark, target).join(spark.read.parquet(found), "file_path").withColumn("file_name", file_name(F.col("file_path"))) \
        .select("feed", "file_name", "encoding", "fields")


def run_audit_log(spark: SparkSession, root: str, workspace_dir: str | None = None) -> DataFrame:
    """Run the three imports into one workspace and return its run audit.

    A second import of the unit feed finds its files retired; the audit keeps
    that failed run as well.  The runs' ids are their numbers, from 1."""
    base = workspace_dir or store.new_run_dir(spark, "audited_runs")
    audit_dir = f"{base}/_audit"
    lines = read_table(spark, root, "feed_lines")
    for number, spec in enumerate([*FEEDS, UNITS], 1):
        try:
            import_feed(spark, lines, spec, f"{base}/{spec.name}", audit_dir, str(number))
        except (FeedNotFound, NoRowsLoaded):
            pass  # the audit says so
    return read_audit(spark, audit_dir)


def run_audit_rows(spark: SparkSession, root: str, workspace_dir: str | None = None) -> DataFrame:
    """The audit of those four runs, a row per run, level and event."""
    return run_audit_log(spark, root, workspace_dir).select(
        F.col("run_id").cast("int").alias("run_no"), "job", "level", "event", "outcome", "row_count", "logged_at", "message")


def workbook_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of the workbooks below ``folder``, cell by cell: ``feed``,
    ``file_path``, ``row_no`` in the sheet, and the feed's ``fields``, cleaned.
    The header and rows without any value are left out."""
    from propline.sources.workbooks import read_workbook_cells
    rows = (read_workbook_cells(spark, folder).withColumn("feed", feed_name(F.col("file_path")))
            .where("feed IS NOT NULL AND row_no > 1"))
    fields = F.transform(pad_or_cut(F.col("cells"), declared_fields(F.col("feed"))), clean_cell)
    return (rows.select("feed", "file_path", "row_no", fields.alias("fields"))
            .where(F.exists("fields", lambda f: f != "")))


def workbook_feed_rows(spark: SparkSession, glob: str) -> DataFrame:
    """Staged rows of spreadsheet feed deliveries: the first sheet of every
    workbook matching ``glob``, cleaned and split like a CSV feed."""
    from propline.sources.workbooks import read_workbooks
    return staged_rows(read_workbooks(spark, glob)).select(*STAGED_COLUMNS)

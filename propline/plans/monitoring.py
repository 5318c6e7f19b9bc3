"""Scheduled-job monitoring: status dashboard, health categories, run history.

The job catalogue (one row per job, schedules and steps folded in as lists)
is small; the run history grows with time.  Every report reduces the history
first (latest outcome per job, daily sums, percentiles) with partially
aggregated ``groupBy``s, then joins the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propline.functions.dates import (format_packed_duration, format_packed_timestamp,
                                      packed_date, packed_duration_seconds, packed_timestamp)
from propline.functions.labels import (FREQUENCY_LABELS, JOB_CATEGORIES, LAST_RUN_STATUS_LABELS,
                                       RUN_STATUS_LABELS, decode)
from propline.functions.matching import equals_ignore_case, error_codes, matches_wildcard, request_label
from propline.operators.sequences import next_marker, streaks
from propline.plans import params as P
from propline.sources.tables import read_table


def outcome_rows(history: DataFrame) -> DataFrame:
    """A run's outcome row is its ``step_id = 0`` row, logged after its steps."""
    return history.where(F.col("step_id") == 0)


def latest_run(history: DataFrame) -> DataFrame:
    """Newest outcome row per job: greatest run_date, then run_time, then instance_id.

    A ``max`` over a struct ordered that way is a plain aggregate, so each
    map task keeps one candidate per job before the shuffle, however many
    runs a single job has."""
    best = F.max(F.struct("run_date", "run_time", "instance_id", "run_status")).alias("b")
    return (outcome_rows(history).groupBy("job_id").agg(best)
            .select("job_id", F.col("b.instance_id").alias("instance_id"),
                    F.col("b.run_status").alias("run_status"),
                    F.col("b.run_date").alias("run_date"), F.col("b.run_time").alias("run_time")))


def job_schedule_rows(jobs: DataFrame) -> DataFrame:
    """One row per job and schedule; a job without schedules keeps one row."""
    return (jobs.select("job_id", "name", "enabled", F.explode_outer("schedules").alias("s"))
            .select("job_id", "name", "enabled",
                    F.col("s.schedule_id").alias("schedule_id"),
                    F.col("s.name").alias("ScheduleName"),
                    F.col("s.enabled").alias("schedule_enabled"),
                    F.col("s.freq_type").alias("freq_type"),
                    F.col("s.next_run_date").alias("next_run_date"),
                    F.col("s.next_run_time").alias("next_run_time"),
                    F.col("s").isNotNull().cast("int").alias("HasSchedule")))


def categorize(enabled, has_schedule, last_status):
    """Health category, first match wins; enabled jobs whose last outcome is
    retry, canceled or in progress fall in no category (NULL)."""
    return (F.when((enabled == 1) & (has_schedule == 1) & (last_status == 1), "Active_wSchedule_Successful")
            .when((enabled == 1) & (has_schedule == 1) & (last_status == 0), "Active_wSchedule_Failure")
            .when((enabled == 1) & (has_schedule == 0) & (last_status == 1), "Active_Manual_Successful")
            .when((enabled == 1) & (has_schedule == 0) & (last_status == 0), "Active_Manual_Failure")
            .when((enabled == 1) & last_status.isNull(), "Active_Never_Executed")
            .when((enabled == 0) & (has_schedule == 1), "Inactive_Scheduled")
            .when((enabled == 0) & (has_schedule == 0), "Inactive_Manual"))


def job_category_rows(jobs: DataFrame, history: DataFrame) -> DataFrame:
    last = latest_run(history).select("job_id", F.col("run_status").alias("last_status"),
                                      F.col("run_date").alias("last_run_date"),
                                      F.col("run_time").alias("last_run_time"))
    rows = job_schedule_rows(jobs).join(last, "job_id", "left")
    return rows.withColumn("Category", categorize(F.col("enabled"), F.col("HasSchedule"),
                                                  F.col("last_status")))


def job_category(spark: SparkSession, root: str) -> DataFrame:
    """Health category of every job and each of its schedules."""
    rows = job_category_rows(read_table(spark, root, "agent_jobs"),
                             read_table(spark, root, "agent_history"))
    return rows.select("job_id", F.col("name").alias("JobName"), "schedule_id", "HasSchedule",
                       "last_status", "Category")


def job_status(spark: SparkSession, root: str, server_name: str = P.SERVER_NAME) -> DataFrame:
    """Dashboard rows: every job and schedule with labels and last / next run times,
    newest last run first."""
    rows = job_category_rows(read_table(spark, root, "agent_jobs"),
                             read_table(spark, root, "agent_history"))
    last_at = packed_timestamp(F.col("last_run_date"), F.col("last_run_time"))
    out = rows.select(
        F.lit(server_name).alias("ServerName"),
        F.col("name").alias("JobName"), "job_id", "Category", "ScheduleName",
        F.when(F.col("HasSchedule") == 1, "Yes").otherwise("No").alias("HasSchedule"),
        decode(F.col("schedule_enabled"), {1: "Enabled", 0: "Disabled"}, "N/A").alias("ScheduleStatus"),
        decode(F.col("freq_type"), FREQUENCY_LABELS, "Unknown").alias("Frequency"),
        F.when(F.col("enabled") == 1, "Enabled").otherwise("Disabled").alias("JobStatus"),
        F.when(F.col("last_status").isNull(), "Never Executed")
        .otherwise(decode(F.col("last_status"), LAST_RUN_STATUS_LABELS, "Unknown")).alias("LastRunStatus"),
        last_at.alias("LastRunDateTime"),
        packed_timestamp(F.col("next_run_date"), F.col("next_run_time")).alias("NextRunDateTime"),
        F.col("schedule_id").alias("_sid"))
    return out.orderBy(F.desc_nulls_last("LastRunDateTime"), "job_id", "_sid").drop("_sid")


def latest_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Newest outcome row per job id, known to the catalogue or not."""
    return latest_run(read_table(spark, root, "agent_history"))


def job_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Job-and-schedule rows per category; all seven categories, zeros included."""
    cats = spark.createDataFrame([(i + 1, c) for i, c in enumerate(JOB_CATEGORIES)],
                                 "ordinal int, Category string")
    counts = (job_category(spark, root).where(F.col("Category").isNotNull())
              .groupBy("Category").agg(F.count(F.lit(1)).alias("job_count")))
    return (F.broadcast(cats).join(counts, "Category", "left")
            .select("ordinal", "Category", F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"))
            .orderBy("ordinal"))


def jobs_in_category(spark: SparkSession, root: str,
                     category: str = "active_wschedule_failure") -> DataFrame:
    """Rows of one category, compared ignoring case."""
    return (job_category(spark, root)
            .where(equals_ignore_case(F.col("Category"), category))
            .select("job_id", "JobName", "schedule_id", "Category"))


def search_jobs(spark: SparkSession, root: str, pattern: str = "export*full",
                exact: bool = False) -> DataFrame:
    """Jobs whose name equals the pattern (exact) or contains a match of the
    shell-style wildcard pattern, ignoring case."""
    jobs = read_table(spark, root, "agent_jobs").select("job_id", "name")
    cond = equals_ignore_case(F.col("name"), pattern) if exact else matches_wildcard(F.col("name"), pattern)
    return jobs.where(cond)


def job_steps(jobs: DataFrame) -> DataFrame:
    return (jobs.select("job_id", F.explode("steps").alias("st"))
            .select("job_id", F.col("st.step_id").alias("step_id"),
                    F.col("st.step_name").alias("step_name"), F.col("st.command").alias("command")))


def job_history_report(spark: SparkSession, root: str, job_id: str | None = None) -> DataFrame:
    """Run history of catalogued jobs with job and step names, newest first."""
    jobs = read_table(spark, root, "agent_jobs")
    hist = read_table(spark, root, "agent_history")
    if job_id is not None:
        hist = hist.where(F.col("job_id") == job_id)
        jobs = jobs.where(F.col("job_id") == job_id)
    steps = job_steps(jobs).select("job_id", "step_id", "step_name")
    out = (hist.join(jobs.select("job_id", F.col("name").alias("JobName")), "job_id", "inner")
           .join(steps, ["job_id", "step_id"], "left"))
    return (out.select("instance_id", "job_id", "JobName", "run_date", "run_time", "run_duration",
                       "run_status", "message", "sql_severity", "step_id", "step_name")
            .orderBy(F.desc("run_date"), F.desc("run_time"), F.desc("instance_id")))


def job_runs_with_steps(spark: SparkSession, root: str) -> DataFrame:
    return runs_with_steps(read_table(spark, root, "agent_history"))


def runs_with_steps(hist: DataFrame) -> DataFrame:
    """Runs: each outcome row with the step rows that belong to it.

    A step row belongs to the job's next outcome row (smallest greater
    instance id).  Steps after the last outcome row have no run yet and are
    dropped."""
    runs = assign_to_next_outcome(hist)
    steps = (runs.where(F.col("step_id") != 0).where(F.col("run_id").isNotNull())
             .groupBy("run_id")
             .agg(F.sort_array(F.collect_list(F.struct("instance_id", "step_id", "run_status", "message")))
                  .alias("steps")))
    outcomes = outcome_rows(hist)
    return (outcomes.join(steps, outcomes.instance_id == steps.run_id, "left")
            .select("instance_id", "job_id", "run_status",
                    decode(F.col("run_status"), RUN_STATUS_LABELS, "Unknown").alias("status_label"),
                    "run_date", "run_time",
                    packed_duration_seconds(F.col("run_duration")).alias("duration_seconds"),
                    F.coalesce("steps", F.array().cast(
                        "array<struct<instance_id:bigint,step_id:int,run_status:int,message:string>>"))
                    .alias("steps")))


def assign_to_next_outcome(hist: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``run_id``: the smallest outcome-row instance id of the same job
    that is not below the row's own (for an outcome row, itself).

    Instance ids are bucketed by range, so even a job holding most of the
    history is worked on in bounded (job, id range) groups."""
    return next_marker(hist, "job_id", "instance_id", F.col("step_id") == 0,
                       F.floor(F.col("instance_id") / bucket_size))


def classify_job_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error codes of every failed history row; every matching rule fires."""
    hist = read_table(spark, root, "agent_history").where(F.col("run_status") == 0)
    return hist.select("instance_id", error_codes(F.col("message")).alias("codes"))


def classify_job_commands(spark: SparkSession, root: str) -> DataFrame:
    """Import or export asked for by each job step's free-text command."""
    steps = job_steps(read_table(spark, root, "agent_jobs")).where(F.col("command").isNotNull())
    return steps.select("job_id", "step_id", "command", request_label(F.col("command")).alias("label"))


def recipients(emails):
    """Non-null addresses joined with ';' in ascending exact-text order, repeats kept."""
    kept = F.filter(emails, lambda e: e.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(F.array_sort(kept), ";"))


def alert_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Each job's alert list as one string (one catalogue row per job, so no shuffle)."""
    jobs = read_table(spark, root, "agent_jobs")
    return (jobs.select("job_id", recipients(F.col("notify_emails")).alias("recipients"))
            .where(F.col("recipients").isNotNull()))


def job_time_formats(spark: SparkSession, root: str) -> DataFrame:
    """Packed run dates, times and durations as timestamps and display text."""
    h = read_table(spark, root, "agent_history")
    return h.select("instance_id",
                    packed_timestamp(F.col("run_date"), F.col("run_time")).alias("run_at"),
                    format_packed_timestamp(F.col("run_date"), F.col("run_time")).alias("run_at_text"),
                    format_packed_duration(F.col("run_duration")).alias("duration_text"))


def outcome_durations(history: DataFrame) -> DataFrame:
    return outcome_rows(history).withColumn("duration_seconds",
                                            packed_duration_seconds(F.col("run_duration")))


def job_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile outcome duration per job.

    ``percentile_approx`` keeps a mergeable sketch per job, so the
    aggregation is partial on the map side."""
    d = outcome_durations(read_table(spark, root, "agent_history"))
    pct = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], 10000)
    return (d.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_runs"), pct.alias("p"))
            .select("job_id", "n_runs", F.col("p")[0].cast("bigint").alias("p50"),
                    F.col("p")[1].cast("bigint").alias("p90"), F.col("p")[2].cast("bigint").alias("p99")))


def job_runs_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures and busy seconds per job and valid run day."""
    d = (outcome_durations(read_table(spark, root, "agent_history"))
         .withColumn("run_day", packed_date(F.col("run_date")))
         .where(F.col("run_day").isNotNull()))
    return (d.groupBy("job_id", "run_day")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("run_status") == 0, 1)).alias("failures"),
                 F.sum("duration_seconds").cast("bigint").alias("total_seconds")))


def long_running_jobs(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Outcome rows lasting more than ``factor`` times their job's lower median.

    The exact lower median (``percentile_disc``) keeps value counts per job,
    so its memory follows the number of distinct durations, not of runs."""
    d = outcome_durations(read_table(spark, root, "agent_history"))
    med = (d.groupBy("job_id")
           .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)")
                .cast("bigint").alias("median_seconds")))
    return (d.join(med, "job_id")
            .where((F.col("median_seconds") > 0)
                   & (F.col("duration_seconds") > factor * F.col("median_seconds")))
            .select("instance_id", "job_id", "duration_seconds", "median_seconds"))


def job_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current run of consecutive failed outcomes per job, in
    run_date, run_time, instance_id order.  Outcomes are chained per run day,
    so no single task orders a whole job's history."""
    d = outcome_rows(read_table(spark, root, "agent_history"))
    s = streaks(d, "job_id", ["run_date", "run_time", "instance_id"], F.col("run_status") == 0,
                F.col("run_date"))
    return s.select("job_id", F.col("n").alias("outcomes"),
                    F.col("longest").cast("bigint").alias("longest_failure_streak"),
                    F.col("current").cast("bigint").alias("current_failure_streak"))


def job_by_id(status: DataFrame, job_id: str) -> DataFrame:
    """The first dashboard row of one job (newest last run first)."""
    return status.where(F.col("job_id") == job_id).limit(1)


def one_job_status(spark: SparkSession, root: str, job_id: str | None = None,
                   server_name: str = P.SERVER_NAME) -> DataFrame:
    """Dashboard row of one job, by default the first of the catalogue by id."""
    if job_id is None:
        job_id = read_table(spark, root, "agent_jobs").agg(F.min("job_id")).first()[0]
    return job_by_id(job_status(spark, root, server_name), job_id)


def runs_of_busy_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Whole runs of a server on which one job makes most of the history."""
    return runs_with_steps(read_table(spark, root, "busy_job_history")).select(
        "instance_id", "job_id", "run_status", F.coalesce("steps", F.array()).alias("steps"))


def concurrent_job_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs in progress per day, the most at one moment, and when that was first reached.

    Runs are cut at midnight and added up by second before they are ordered, so a day
    has at most 86,400 rows, however many runs it saw."""
    runs = (outcome_rows(read_table(spark, root, "agent_history"))
            .select(packed_timestamp(F.col("run_date"), F.col("run_time")).alias("start"),
                    packed_duration_seconds(F.col("run_duration")).alias("seconds"))
            .where("start IS NOT NULL AND seconds > 0")
            .selectExpr("start", "start + make_dt_interval(0, 0, 0, seconds) AS end"))
    days = runs.selectExpr("*", "explode(sequence(CAST(start AS DATE), CAST(end - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS day")
    changes = (days.selectExpr("day", "inline(array(struct(greatest(start, CAST(day AS TIMESTAMP_NTZ)) AS at, 1 AS began, 0 AS ended), "
                               "struct(end AS at, 0 AS began, 1 AS ended)))")
               .where("CAST(at AS DATE) = day")
               .groupBy("day", "at").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended")))
    so_far = Window.partitionBy("day").orderBy("at")
    return (changes.withColumn("n", F.sum(F.col("began") - F.col("ended")).over(so_far))
            .groupBy("day").agg(F.sum("began").alias("runs"), F.max("n").alias("most_at_once"),
                                F.min_by("at", F.struct(-F.col("n"), "at")).alias("first_at")))

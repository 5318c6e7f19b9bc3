"""Streaming monitors over the event log and the job run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.functions.matching import error_codes
from propline.operators.rollups import EV_DISPATCH
from propline.plans.monitoring import recipients
from propline.sources import store
from propline.sources.tables import read_table, table_path
from propline.streaming.common import (COMPACT_EVERY, append_epochs, read_epochs, read_newest, run_available,
                                       stream_table, upsert_epochs)


def _dirs(spark: SparkSession, name: str, target: str | None, checkpoint: str | None):
    base = store.table_dir(spark, name) if target is None or checkpoint is None else None
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"


def time_worked_stream(history: DataFrame) -> DataFrame:
    """Minutes per order from a stream of events; a history id delivered
    again, in the same or a later batch, counts once.

    Both steps are stateful and partitioned by their key in the state store,
    so state grows with distinct ids and orders, spread over the cluster."""
    events = history.select("WorkOrderId", "WoHistoryId", "MinutesWorked").dropDuplicates(["WoHistoryId"])
    return events.groupBy("WorkOrderId").agg(F.sum(F.col("MinutesWorked").cast("bigint")).alias("TimeTaken"))


def stream_time_worked(spark: SparkSession, root: str, source: str | None = None, target: str | None = None,
                       checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep minutes worked per order current as history events arrive."""
    target, checkpoint = _dirs(spark, "stream_time_worked", target, checkpoint)
    schema = read_table(spark, root, "wo_history").schema
    src = stream_table(spark, source or table_path(root, "wo_history"), schema, max_files)
    writer = time_worked_stream(src).writeStream.outputMode("update") \
        .foreachBatch(upsert_epochs(target, ["WorkOrderId"]))
    run_available(writer, checkpoint)
    return read_newest(spark, target, ["WorkOrderId"], "WorkOrderId bigint, TimeTaken bigint")


def order_board_stream(history: DataFrame) -> DataFrame:
    """Latest event, number of events and first dispatch of every order.  Maxima and
    minima are kept by date, so late events count whenever they arrive."""
    dispatched = F.expr(f"CASE WHEN WoHistoryEvent = {EV_DISPATCH} THEN WoHistoryDate END")
    events = history.select("WorkOrderId", "WoHistoryId", "WoHistoryEvent", "WoHistoryDate").dropDuplicates(["WoHistoryId"])
    return (events.groupBy("WorkOrderId")
            .agg(F.max(F.struct("WoHistoryDate", "WoHistoryId", "WoHistoryEvent")).alias("latest"),
                 F.count("*").alias("events"), F.min(dispatched).alias("first_dispatch"))
            .select("WorkOrderId", "latest.WoHistoryId", "latest.WoHistoryEvent", "latest.WoHistoryDate", "events", "first_dispatch"))


BOARD_SCHEMA = ("WorkOrderId bigint, WoHistoryId bigint, WoHistoryEvent int, WoHistoryDate timestamp_ntz, events bigint, "
                "first_dispatch timestamp_ntz")


def stream_work_order_board(spark: SparkSession, root: str, source: str | None = None, target: str | None = None,
                            checkpoint: str | None = None, max_files: int | None = None, every: int = COMPACT_EVERY) -> DataFrame:
    """Keep a board of all orders current as history events arrive; it is compacted
    after ``every`` batches."""
    target, checkpoint = _dirs(spark, "stream_work_order_board", target, checkpoint)
    schema = read_table(spark, root, "wo_history").schema
    src = stream_table(spark, source or table_path(root, "wo_history"), schema, max_files)
    writer = order_board_stream(src).writeStream.outputMode("update").foreachBatch(upsert_epochs(target, ["WorkOrderId"], every))
    run_available(writer, checkpoint)
    return read_newest(spark, target, ["WorkOrderId"], BOARD_SCHEMA)


def latest_run_stream(history: DataFrame) -> DataFrame:
    best = F.max(F.struct("run_date", "run_time", "instance_id", "run_status")).alias("b")
    return (history.where(F.col("step_id") == 0).groupBy("job_id").agg(best)
            .select("job_id", F.col("b.instance_id").alias("instance_id"), F.col("b.run_status").alias("run_status"),
                    F.col("b.run_date").alias("run_date"), F.col("b.run_time").alias("run_time")))


def stream_latest_job_run(spark: SparkSession, root: str, source: str | None = None, target: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep each job's newest outcome current; an older late row never
    replaces a newer one, because the state keeps the maximum."""
    target, checkpoint = _dirs(spark, "stream_latest_job_run", target, checkpoint)
    schema = read_table(spark, root, "agent_history").schema
    src = stream_table(spark, source or table_path(root, "agent_history"), schema, max_files)
    writer = latest_run_stream(src).writeStream.outputMode("update") \
        .foreachBatch(upsert_epochs(target, ["job_id"]))
    run_available(writer, checkpoint)
    return read_newest(spark, target, ["job_id"], "job_id string, instance_id bigint, run_status int, run_date int, run_time int")


ALERT_SCHEMA = ("instance_id bigint, job_id string, JobName string, run_date int, run_time int, "
                "recipients string, codes array<string>")


def failure_alerts(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """One alert per failed run outcome, with the job's recipients and the
    message's error codes.  The catalogue is a static side of the join."""
    failed = history.where((F.col("step_id") == 0) & (F.col("run_status") == 0))
    catalogue = jobs.select("job_id", F.col("name").alias("JobName"),
                            recipients(F.col("notify_emails")).alias("recipients"))
    return (failed.join(catalogue, "job_id", "left")
            .select("instance_id", "job_id", "JobName", "run_date", "run_time", "recipients",
                    error_codes(F.col("message")).alias("codes")))


def stream_job_failure_alerts(spark: SparkSession, root: str, source: str | None = None,
                              target: str | None = None, checkpoint: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Raise one alert per failed job run as history rows arrive."""
    target, checkpoint = _dirs(spark, "stream_job_failure_alerts", target, checkpoint)
    schema = read_table(spark, root, "agent_history").schema
    src = stream_table(spark, source or table_path(root, "agent_history"), schema, max_files)
    writer = failure_alerts(src, read_table(spark, root, "agent_jobs")).writeStream.outputMode("append") \
        .foreachBatch(append_epochs(target))
    run_available(writer, checkpoint)
    return read_epochs(spark, target, ALERT_SCHEMA)

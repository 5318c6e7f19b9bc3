"""Run audit: an append-only table of timestamped run messages.

Every run says that it started, to its operators (technical) and to its client.
When it has finished, operators get the outcome and the number of rows loaded;
the client hears of failures only.  The table is partitioned by run
date and never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.sources.tables import read_table

AUDIT_SCHEMA = ("run_id string, job string, logged_at timestamp_ntz, level string, event string, message string, "
                "row_count bigint, outcome string")


class RunAudit:
    """Collects one run's messages and appends them to the audit table."""

    def __init__(self, spark: SparkSession, audit_dir: str, job: str, run_id: str | None = None):
        self.spark = spark
        self.audit_dir = audit_dir
        self.job = job
        self.run_id = run_id or f"{job}-{uuid.uuid4().hex[:12]}"
        self.rows: list[tuple] = []

    def log(self, level: str, event: str, message: str, row_count: int | None = None, outcome: str | None = None):
        self.rows.append((self.run_id, self.job, dt.datetime.now(), level, event, message, row_count, outcome))

    def started(self, message: str):
        self.log("technical", "started", message)
        self.log("client", "started", f"{self.job} started")

    def succeeded(self, row_count: int):
        self.log("technical", "finished", f"loaded {row_count} rows", row_count, "succeeded")

    def failed(self, exc: Exception):
        self.log("technical", "finished", f"{type(exc).__name__}: {exc}", 0, "failed")
        self.log("client", "finished", f"{self.job} failed", 0, "failed")

    def flush(self) -> None:
        if not self.rows:
            return
        df = self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)
        (df.withColumn("run_date", F.to_date("logged_at")).coalesce(1)
         .write.mode("append").partitionBy("run_date").parquet(self.audit_dir))
        self.rows = []


def read_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    return spark.read.parquet(audit_dir)


def last_client_message(messages: DataFrame, order: str = "logged_at") -> DataFrame:
    """The client message of each run that was written last, by ``order``."""
    rest = [c for c in messages.columns if c not in ("run_id", "level")]
    client = messages.where(F.col("level") == "client")
    return client.groupBy("run_id").agg(F.max_by(F.struct(*rest), order).alias("last")).select("run_id", "last.*")


def latest_client_message(spark: SparkSession, root: str) -> DataFrame:
    """What each run last told its client; clocks may be set back, ids are not."""
    messages = read_table(spark, root, "run_messages").select("run_id", "message_id", "logged_at", "level", "message")
    return last_client_message(messages, "message_id")

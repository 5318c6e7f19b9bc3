"""Streaming jobs restarted between arriving files end with the batch result."""

import os

from pyspark.sql import functions as F
from propline.plans import monitoring as M
from propline.plans import workorders as W
from propline.streaming import monitors as SM


def split_source(spark, root, table, folder, key, parts=3):
    """Write ``table`` as ``parts`` files arriving one by one; re-delivered
    copies of a row can land in different files."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    chunks = [df.where(F.abs(F.hash(key, F.monotonically_increasing_id())) % parts == i) for i in range(parts)]
    return chunks


def run_in_steps(spark, chunks, folder, job, root, scratch, name):
    target, checkpoint = f"{scratch}/{name}_table", f"{scratch}/{name}_ckpt"
    result = None
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
        # Each run is a separate start of the query on the same checkpoint.
        result = job(spark, root, source=f"{folder}/part*", target=target, checkpoint=checkpoint)
    return result


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_time_worked_restarts(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "hist_src")
    chunks = split_source(spark, odd, "wo_history", folder, "WoHistoryId")
    got = run_in_steps(spark, chunks, folder, SM.stream_time_worked, odd, scratch_dir, "tw")
    assert same_rows(got, W.time_worked_per_order(spark, odd))


def test_latest_run_restarts(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "runs_src")
    chunks = split_source(spark, odd, "agent_history", folder, "instance_id")
    got = run_in_steps(spark, chunks, folder, SM.stream_latest_job_run, odd, scratch_dir, "lr")
    assert same_rows(got, M.latest_job_run(spark, odd))


def test_failure_alerts_restart(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "alerts_src")
    chunks = split_source(spark, odd, "agent_history", folder, "instance_id")
    got = run_in_steps(spark, chunks, folder, SM.stream_job_failure_alerts, odd, scratch_dir, "fa")
    expected = spark.read.parquet(f"{odd}/agent_history.parquet").where("step_id = 0 AND run_status = 0")
    assert got.count() == expected.count() and got.select("instance_id").distinct().count() == got.count()

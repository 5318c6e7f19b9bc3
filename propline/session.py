"""Spark session settings suited to these jobs.

The jobs only need a plain SparkSession; this helper sets the options they
were tuned with: adaptive execution (runtime broadcast decisions, partition
coalescing and skew-join splitting), a UTC session clock so that timestamps
without time zone never shift, and the RocksDB state store for the streaming
monitors, whose de-duplication state grows with the event log.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every Column operation costs
    # milliseconds each; the wide generated projections make hundreds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` on ``cores`` task slots.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    enough partitions for the whole input at that size (at least two waves of
    the cluster) and adaptive execution coalesces small ones back to the same
    target, or splits skewed join partitions above five times the median."""
    parts = max(2 * cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(app_name: str = "propline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """Return a session with the settings above; ``extra`` overrides them.
    Given the input size and the cluster's task slots, partition settings
    come from ``sizing``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        conf["spark.driver.memory"] = "12g"
    if input_bytes and cores:
        conf.update(sizing(input_bytes, cores))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

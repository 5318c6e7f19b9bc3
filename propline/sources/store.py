"""Where jobs keep their outputs, and how a table is replaced safely.

Jobs write under a *workspace*: the ``spark.propline.workspace`` setting when given,
otherwise a ``propline`` folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only when neither is set and Spark runs on one
machine, as in a local test session, does the job choose a temporary folder and
make it the checkpoint folder; on a cluster it fails instead.

Scheduled loads, ledgers and streams must find what earlier runs left.  They
keep it under ``spark.propline.tables``, a lasting folder; without that setting
each call starts afresh in the workspace.

A replaced table ("full refresh") is never deleted first.  Each load writes a
new version folder; once the write has committed, a marker file makes it the
current version.  A failed load therefore leaves the previous rows readable.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_PUBLISHED"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a temporary one is chosen only when a
    session on one machine has none."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="propline-checkpoint-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    base = spark.conf.get("spark.propline.workspace", None) or f"{checkpoint_dir(spark)}/propline"
    return "/".join([base.rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job."""
    return workspace(spark, kind, f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def table_dir(spark: SparkSession, kind: str) -> str:
    """Where a job keeps its table between runs; a fresh folder if
    ``spark.propline.tables`` isn't set."""
    lasting = spark.conf.get("spark.propline.tables", None)
    return f"{lasting.rstrip('/')}/{kind}" if lasting else new_run_dir(spark, kind)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never an input path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest published version, or None."""
    for name in reversed(list_dirs(spark, table_dir)):
        if name.startswith("v") and is_published(spark, f"{table_dir}/{name}"):
            return f"{table_dir}/{name}"
    return None


def new_version(table_dir: str) -> str:
    """Path for the next version of a table; readers see it once it is marked."""
    return f"{table_dir.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def mark_published(spark: SparkSession, version: str) -> None:
    touch(spark, f"{version}/{_MARKER}")


def is_published(spark: SparkSession, version: str) -> bool:
    return path_exists(spark, f"{version}/{_MARKER}")


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table and make it current."""
    path = new_version(table_dir)
    df.write.format(fmt).options(**options).save(path)
    mark_published(df.sparkSession, path)
    return path


def published_version(spark: SparkSession, table_dir: str) -> str:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return path


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(published_version(spark, table_dir))


def point_name(spark: SparkSession, name: str, version: str) -> None:
    """Let SQL queries find this version of a table under ``name``: a view in the
    session's catalog, replaced in one step.  Queries that have begun go on
    reading the version they began with."""
    path = version.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")

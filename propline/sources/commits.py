"""A commit log for tables that several runs may load at once.

A run writes its rows to a batch folder of its own, which nobody reads yet.  It
commits by creating the next numbered entry of the log, which holds the batch's
name.  An entry is created whole and never replaced, so of two runs that try the
same number one succeeds; the other learns that it was late, looks at what was
committed meanwhile, and tries again with what is left to load.

Readers list the log once and read the batches it names: all rows of a commit or
none.  The log has one short entry per load.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from propline.sources import store


def _entries(spark: SparkSession, log: str) -> list[str]:
    fs, path = store._fs(spark, log)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().isdigit())


def _text(spark: SparkSession, file: str) -> str:
    fs, path = store._fs(spark, file)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def committed(spark: SparkSession, log: str, after: int = 0) -> list[str]:
    """Batches in the order of their commits, from entry ``after`` + 1 on."""
    return [_text(spark, f"{log}/{name}") for name in _entries(spark, log)[after:]]


def try_commit(spark: SparkSession, log: str, number: int, batch: str) -> bool:
    """Create entry ``number``; False if another run has done so."""
    entry, draft = f"{log}/{number:012d}", f"{log}/_{uuid.uuid4().hex}"
    fs, path = store._fs(spark, draft)
    stream = fs.create(path, False)
    stream.write(bytearray(batch.encode()))
    stream.close()
    try:
        local = urlparse(str(fs.makeQualified(path).toString()))
        if local.scheme == "file":
            # A link can't replace a file, and shows the whole text at once.
            folder = os.path.dirname(unquote(local.path))
            try:
                os.link(unquote(local.path), f"{folder}/{number:012d}")
                return True
            except FileExistsError:
                return False
        context = spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        rename = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(path, store._fs(spark, entry)[1], rename)
            return True
        except Exception:
            if store.path_exists(spark, entry):
                return False
            raise
    finally:
        store.remove_own(spark, draft)

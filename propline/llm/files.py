"""Files that tasks write and read themselves, on any storage that all
executors share: a local or mounted folder, HDFS, S3 or GCS."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from propline.sources.store import new_run_dir


def output_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder of this run, in the shared workspace."""
    return new_run_dir(spark, kind)


def create(folder: str, suffix: str):
    """A new file in ``folder``: (its address, the open stream).  The name is
    unique, so an attempt that failed leaves no file that a later one reads."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(posixpath.join(path, name), compression=None)


def open_input(address: str):
    """The file as a seekable stream."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)

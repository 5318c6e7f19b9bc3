"""Single files that many tasks write together.

Customers get one file, lines in order, however many rows it has.  Lines are range
partitioned by file and order, so no task sorts a whole file.  Their lengths give
every line its place in bytes, and each task writes its lines there.  Writing the same
bytes again does no harm, so lost tasks may be repeated.

Storage that can't write in the middle of a file gets the tasks' pieces as files of
their own, which are then copied one after the other, a file per task.
"""

from __future__ import annotations

import os
import posixpath
import sys
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propline.sources import store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPIED_AT_ONCE = 1 << 23


def placed_lines(lines: DataFrame, order: list[str], line_sep: str) -> DataFrame:
    """``file``, ``line_no`` (from 1), ``at`` (the line's first byte) and ``line``."""
    def within(batches):
        file, at, number = None, 0, 0
        for batch in batches:
            places, numbers = [], []
            for name, size in zip(batch.column("file").to_pylist(), batch.column("size").to_pylist()):
                if name != file:
                    file, at, number = name, 0, 0
                places.append(at)
                numbers.append(number)
                at, number = at + size, number + 1
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("file"), pa.array(places, pa.int64()),
                                              pa.array(numbers, pa.int64()), batch.column("size"), batch.column("line")],
                                             ["part", "file", "place", "number", "size", "line"])

    store.checkpoint_dir(lines.sparkSession)
    keys = ["file", *[F.col(c).asc_nulls_first() for c in order]]
    sized = (lines.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .select(F.spark_partition_id().alias("part"), "file", (F.octet_length("line") + len(line_sep.encode())).cast("long").alias("size"), "line"))
    parts = sized.mapInArrow(within, "part int, file string, place bigint, number bigint, size bigint, line string").checkpoint()
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("file", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("file", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier")))
    return parts.join(starts, ["file", "part"]).select(
        "file", F.expr("earlier + number + 1").alias("line_no"), F.expr("first + place").alias("at"), "line")


def write_single_files(lines: DataFrame, order: list[str], folder: str, line_sep: str = "\r\n", positional: bool | None = None) -> DataFrame:
    """Write ``lines`` (``file``, ``line`` and the columns of ``order``, NULLs first)
    below ``folder``, one file per name; returns them with their ``line_no``.

    ``positional`` tells whether tasks can write in the middle of a file; by default
    they do in local and mounted folders."""
    if positional is None:
        positional = isinstance(fs.FileSystem.from_uri(folder)[0], fs.LocalFileSystem)
    placed = placed_lines(lines, order, line_sep).checkpoint()

    def runs(batches):
        """(file, first byte, bytes) of neighbouring lines, a few MB at most."""
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("file", "at", "line")))
            for name, some in groupby(rows, lambda r: r[0]):
                first, held, size = None, [], 0
                for _, at, line in some:
                    if held and at != first + size:
                        yield name, first, b"".join(held)
                        held, size = [], 0
                    if not held:
                        first = at
                    held.append(f"{line}{line_sep}".encode())
                    size += len(held[-1])
                yield name, first, b"".join(held)

    def write(batches):
        system, base = fs.FileSystem.from_uri(folder)
        for name, first, data in runs(batches):
            path = posixpath.join(base, name)
            system.create_dir(posixpath.dirname(path), recursive=True)
            if positional:
                target = os.open(path, os.O_WRONLY | os.O_CREAT, 0o644)
                try:
                    while data:
                        done = os.pwrite(target, data, first)
                        data, first = data[done:], first + done
                finally:
                    os.close(target)
            else:
                with system.open_output_stream(f"{path}.piece-{first:020d}", compression=None) as out:
                    out.write(data)
                yield pa.RecordBatch.from_pydict({"file": [name], "first": [first]})

    def join_pieces(batches):
        system, base = fs.FileSystem.from_uri(folder)
        pieces = ((name, first) for b in batches for name, first in zip(*(b.column(i).to_pylist() for i in (0, 1))))
        for name, own in groupby(pieces, lambda p: p[0]):
            path = posixpath.join(base, name)
            with system.open_output_stream(path, compression=None) as out:
                for _, first in own:
                    with system.open_input_stream(f"{path}.piece-{first:020d}", compression=None) as piece:
                        while data := piece.read(COPIED_AT_ONCE):
                            out.write(data)
            yield pa.RecordBatch.from_pydict({"file": [name]})

    written = placed.sortWithinPartitions("file", "at").mapInArrow(write, "file string, first bigint").checkpoint()
    if not positional:
        (written.distinct().repartition("file").sortWithinPartitions("file", "first").mapInArrow(join_pieces, "file string").count())
        # The pieces are files of this run, named by what it wrote.
        for row in written.distinct().toLocalIterator():
            store.remove_own(lines.sparkSession, f"{folder}/{row.file}.piece-{row.first:020d}")
    return placed.select("file", "line_no", "line")

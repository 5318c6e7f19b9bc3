"""Shared helpers: rows that pass through Python workers untouched, and
broadcasts whose size is checked first."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROWS = 200_000


def annotate(df: DataFrame, text_col: str, keep: list[str],
             worker: Callable[[Iterator[tuple[pa.RecordBatch, pa.Array]]], Iterator[tuple[pa.RecordBatch, pa.Array]]],
             result: T.DataType) -> DataFrame:
    """Rows of ``df`` as ``row`` (a struct of the ``keep`` columns) beside
    ``found``, what ``worker`` made of their text.

    ``worker`` gets an iterator of (rows, texts) and yields the same rows, in
    order, with an array of results; ``values`` reads the texts.  Column names of
    ``df`` cannot clash with the result, because they stay in ``row``."""
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct(F.lit(0).alias("none"))
    frame = df.select(kept.alias("row"))
    schema = T.StructType([frame.schema["row"], T.StructField("found", result)])
    # A text that is kept anyway isn't sent twice.
    inside = keep.index(text_col) if text_col in keep else None
    if inside is None:
        frame = df.select(kept.alias("row"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((pa.RecordBatch.from_arrays([b.column(0)], ["row"]),
                  b.column(1) if inside is None else b.column(0).field(inside)) for b in batches)
        for rows, found in worker(pairs):
            yield pa.RecordBatch.from_arrays([rows.column(0), found], ["row", "found"])

    return frame.mapInArrow(run, schema)


def values(texts: pa.Array, at_once: int = 256) -> Iterator[bytes | None]:
    """The texts as UTF-8 bytes, or None; few of them are copied at a time."""
    for at in range(0, len(texts), at_once):
        yield from texts.slice(at, at_once).cast(pa.binary()).to_pylist()


def per_text(make: Callable[[], Callable[[Iterator[bytes | None]], pa.Array]]):
    """A worker for ``annotate`` that treats each batch of texts alone.
    ``make`` runs once per task and returns the function of a batch."""
    def worker(pairs):
        function = make()
        for rows, texts in pairs:
            yield rows, function(values(texts))
    return worker


class PerWorker:
    """An object that each Python worker makes once from broadcast data and
    keeps for all its tasks."""

    def __init__(self, spark: SparkSession, data, make: Callable):
        self.shared, self.make = spark.sparkContext.broadcast({"data": data}), make

    def get(self):
        held = self.shared.value
        if "made" not in held:
            held["made"] = self.make(held["data"])
        return held["made"]


def with_small(df: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join with a table that is usually small: broadcast if it is proven to
    hold at most ``BROADCAST_ROWS`` rows, an ordinary join beyond that.
    ``small`` should be checkpointed, as its rows are counted."""
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return df.join(small, on, how)

"""SimHash near-duplicates: fingerprints that differ in few bits, linked into
components.

A fingerprint bit is the majority vote of the XXH64 hashes of a text's word
shingles.  Of fingerprints that differ in at most ``radius`` bits, two of
``radius + 2`` bit bands must be equal; so every link lies in a bucket of such
a band pair, and none is missed.  Inside a bucket, bit planes are stored
vertically: one machine word holds a bit of 64 fingerprints, carry-save
counters add up 64 distances at once, and a word is abandoned as soon as all 64
exceed the radius.

Equal fingerprints are compared once.  Buckets larger than ``CHUNK`` are split,
and each pair of chunks is a task's piece of its own.  A piece returns the links
that keep its members connected, at most one per member, not all pairs.

Defined results: a NULL text, or one without words, has fingerprint 0 and is
linked like any other; a text shorter than a shingle is one shingle; repeated
rows have equal fingerprints; documents with a NULL id take part, and a component of
only such documents has a NULL id.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from propline.llm.rows import annotate, per_text, with_small
from propline.operators.components import components
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

CHUNK = 1024
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        texts = [b" ".join(words)]
    else:
        texts = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.array([xxh64_intdigest(t, 42) for t in texts], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3,
                      keep: list[str] | None = None) -> DataFrame:
    """Rows as ``row`` beside ``found``, the 64 fingerprint bits as a long."""
    def make():
        return lambda texts: pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))
    return annotate(docs, text_col, list(docs.columns) if keep is None else keep, per_text(make), T.LongType())


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(64, n / 64) words: bit b of the fingerprints 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_pairs(prints: np.ndarray, stop: np.ndarray, radius: int, at_once: int = 1 << 17):
    """Yield arrays (i, j), i < j < stop[i], of fingerprints at most ``radius``
    bits apart.  ``stop`` is where the bucket of each fingerprint ends."""
    planes, n = bit_planes(prints), np.arange(len(prints))
    first = (n + 1) // 64
    words = np.where(stop > n + 1, (stop - 1) // 64 - first + 1, 0)
    total = np.cumsum(words)
    counters = max(1, radius.bit_length())
    begin = 0
    while begin < len(n):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + at_once, side="right")))
        size = words[begin:end]
        i = np.repeat(n[begin:end], size)
        word = np.arange(len(i)) - np.repeat(np.cumsum(size) - size, size) + first[i]
        low = np.maximum(i + 1 - 64 * word, 0).astype(np.uint64)
        high = np.minimum(stop[i] - 64 * word, 64).astype(np.uint64)
        over = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))  # lanes outside the bucket count as too far
        # Counters start so that they overflow just beyond the radius.
        offset = (1 << counters) - 1 - radius
        count = [np.full(len(i), ALL if offset >> c & 1 else 0, np.uint64) for c in range(counters)]
        for bit in range(64):
            own = np.uint64(0) - (prints[i] >> np.uint64(bit) & np.uint64(1))
            carry = planes[bit][word] ^ own
            for c in count:
                both = c & carry
                c ^= carry
                carry = both
            over |= carry
            if bit % 8 == 7:
                left = over != ALL
                if left.sum() < 0.7 * len(left):
                    i, word, over, count = i[left], word[left], over[left], [c[left] for c in count]
        lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(lanes)
        if len(row):
            yield i[row], 64 * word[row] + lane
        begin = end


def joined(n: int, pairs) -> np.ndarray:
    """Per member the smallest member it is connected to by the pairs."""
    label = np.arange(n)
    for i, j in pairs:
        while True:
            low = np.minimum(label[i], label[j])
            if (label[i] == low).all() and (label[j] == low).all():
                break
            np.minimum.at(label, label[i], low)
            np.minimum.at(label, label[j], low)
            while not np.array_equal(up := label[label], label):
                label = up
    while not np.array_equal(up := label[label], label):
        label = up
    return label


def bucket_links(radius: int) -> Callable:
    """Tasks get whole pieces, sorted; a piece at the end of a batch waits for
    the next one."""
    def links(batches):
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            rows = np.concatenate([rest, new], 1)
            if not rows.shape[1]:
                continue
            edge = np.flatnonzero((np.diff(rows[:2]) != 0).any(0)) + 1
            last = edge[-1] if len(edge) else 0
            rest = rows[:, last:]
            if last:
                yield pieces(rows[:, :last], edge)
        if rest.shape[1]:
            yield pieces(rest, np.array([rest.shape[1]]))

    def pieces(rows, edge):
        prints = np.ascontiguousarray(rows[2]).view(np.uint64)
        n = np.arange(len(prints))
        stop = edge[np.searchsorted(edge, n, side="right")]
        label = joined(len(prints), near_pairs(prints, stop, radius))
        tied = label != n
        return pa.RecordBatch.from_arrays([pa.array(rows[2][tied]), pa.array(rows[2][label[tied]])], ["a", "b"])

    return links


def near_links(prints: DataFrame, radius: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``radius`` bits
    apart; ``prints`` has distinct ``fingerprint`` values."""
    bands = radius + 2
    cuts = [round(64 * b / bands) for b in range(bands + 1)]
    masks = []
    for pair in combinations(range(bands), 2):
        mask = sum(((1 << cuts[b + 1]) - (1 << cuts[b])) for b in pair)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("k")).select("fingerprint", "k.pair", "k.bits")
    sizes = keyed.groupBy("pair", "bits").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(7)), parts).cast("int")
    pieces = (keyed.join(sizes, ["pair", "bits"])
              .select("pair", "bits", "fingerprint", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
              .selectExpr("xxhash64(pair, bits) AS bucket",
                          "shiftleft(CAST(least(own, other) AS BIGINT), 32) + greatest(own, other) AS piece",
                          "fingerprint"))
    return (pieces.repartition("bucket", "piece").sortWithinPartitions("bucket", "piece", "fingerprint")
            .mapInArrow(bucket_links(radius), "a bigint, b bigint"))


def near_duplicates(prints: DataFrame, id_col: str = "doc_id", radius: int = 3) -> DataFrame:
    """``prints`` with ``component_id`` added, the smallest id that links
    reach, and ``root``, the smallest fingerprint.

    ``prints`` has an id and a ``fingerprint`` column; it is read several
    times, so it should be checkpointed."""
    checkpoint_dir(prints.sparkSession)
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = components(near_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = (distinct.join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")).checkpoint())
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    checkpoint_dir(spark)
    prints = with_fingerprints(read_table(spark, root, "documents"), keep=["doc_id"])
    prints = prints.select("row.doc_id", F.col("found").alias("fingerprint")).checkpoint()
    return near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """One document of each component stays: the one with the smallest id, and one
    such row if several have it.  ``docs`` should be read straight from Parquet
    files; see ``placed``."""
    checkpoint_dir(docs.sparkSession)
    rows = placed(docs)
    prints = with_fingerprints(
        rows.select("file", "number", F.col(f"whole.`{id_col}`").alias("id"), F.col(f"whole.`{text_col}`").alias("text")),
        shingle=shingle, keep=["file", "number", "id"])
    prints = prints.select("row.*", F.col("found").alias("fingerprint")).checkpoint()
    kept = (near_duplicates(prints, "id", radius).where("id <=> component_id")
            .groupBy("root").agg(F.min(F.struct("file", "number")).alias("place")).select("place.*"))
    dropped = prints.select("file", "number").join(kept, ["file", "number"], "left_anti").checkpoint()
    return with_small(rows, dropped, ["file", "number"], "left_anti").select("whole.*")


def placed(docs: DataFrame) -> DataFrame:
    """Rows as ``whole`` with their place, ``file`` and ``number``.

    The rows are read twice, maybe by other executors in other splits, so numbers
    given out by partition could differ.  A row's place in its Parquet file can't.
    Rows that come from elsewhere are written first."""
    whole = F.struct("*").alias("whole")
    try:
        origin = docs.metadataColumn("_metadata")
        return docs.select(whole, F.xxhash64(origin["file_path"]).alias("file"), origin["row_index"].alias("number"))
    except AnalysisException:
        return docs.select(whole, F.lit(0).alias("file"), F.monotonically_increasing_id().alias("number")).checkpoint()

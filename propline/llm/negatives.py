"""Hard-negative mining: for anchors and their closest rows of the same label,
the highest-scoring rows of other labels within a window below that score.

Both searches are threshold joins.  A task indexes a chunk of rows by dimension;
a row leaves out the last dimensions once the norm of what it leaves out can't
reach the threshold by itself.  Partial scores are accumulated over the indexed
dimensions, pairs that the remaining norms can't lift over the threshold are
pruned, and the rest are scored in full.  Thresholds start high and are lowered
for those anchors whose windows aren't full yet, down to the end of the window.

Anchors grow with the data, so they lie in files of ``BLOCK`` anchors each, which
tasks read one after the other.  A chunk returns its best rows per window only.

Components are scaled and rounded down to whole numbers, so scores are exact and
ties are real; the smaller id wins them.

Defined results: rows with a NULL id, label or vector, or with a NULL or
non-finite component take no part, nor do those whose squared norm passes 2^52,
beyond which scores aren't exact; a shorter vector ends in zeros; repeated rows
count each, but an anchor never matches its own id and is answered once.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propline.llm.files import create, open_input, output_folder
from propline.llm.rows import PerWorker
from propline.sources.store import checkpoint_dir

SCALE = 256
CHUNK, BLOCK = 1 << 18, 4096
SLAB = 16  # rows index a multiple of so many dimensions
# How far thresholds go down the window, round by round; the last one is its end.
STEPS = (0.5, 0.75, 1.0)
EXACT = 2.0 ** 52
LOWEST = -2 ** 53
ANCHOR = "anchor_id bigint, label string, vector array<double>"


def scaled(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-numbered vectors of the rows that take part."""
    ids, labels, lists = (batch.column(i) for i in range(3))
    there = np.logical_and.reduce([c.is_valid().to_numpy(zero_copy_only=False) for c in (ids, labels, lists)])
    ids, labels, lists = (c.filter(pa.array(there)) for c in (ids, labels, lists))
    length = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    matrix = np.zeros((len(length), max(length, default=0)))
    matrix[row, at] = lists.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        matrix = np.floor(scale * matrix)
        good = (matrix ** 2).sum(1) <= EXACT  # NaN and infinity are not
    return ids.to_numpy()[good], labels.to_numpy(zero_copy_only=False)[good], matrix[good]


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def top(key: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` of each key, by descending score and ascending id."""
    order = np.lexsort((ids, -scores, key))
    key, ids, scores = key[order], ids[order], scores[order]
    first = np.arange(len(key)) - np.searchsorted(key, key) < k
    return key[first], ids[first], scores[first]


class Index:
    """A chunk of rows in groups that index equally many dimensions.

    ``least`` is the lowest threshold of all anchors, each divided by its norm."""

    def __init__(self, parts: list, least: float):
        width = max(m.shape[1] for *_, m in parts)
        ids, labels = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        rows = np.concatenate([widened(m, width) for *_, m in parts])
        self.codes = {label: code for code, label in enumerate(dict.fromkeys(labels.tolist()))}
        labels = np.fromiter(map(self.codes.__getitem__, labels.tolist()), np.int64, len(labels))
        self.width, self.order = width, np.argsort(-(rows ** 2).sum(0), kind="stable")
        rows = rows[:, self.order]
        # Norm of what a row leaves out if it indexes 0, SLAB, 2 * SLAB ... dimensions.
        rest = np.sqrt(np.cumsum((rows ** 2)[:, ::-1], 1)[:, ::-1])
        rest = np.concatenate([rest[:, ::SLAB], np.zeros((len(rows), 1))], 1)
        self.largest = float(rest[:, 0].max(initial=0))
        slabs = (rest >= max(least, 0)).sum(1) if least > 0 else np.full(len(rows), rest.shape[1] - 1)
        self.groups = []
        for n in np.unique(slabs):
            some = slabs == n
            self.groups.append((min(width, n * SLAB), ids[some], labels[some], rows[some], rest[some, n]))

    def search(self, block: dict, k: int, step: float):
        """(anchor, window, id, score) of the best rows in each anchor's windows."""
        width = max(self.width, block["vectors"].shape[1])
        order = np.concatenate([self.order, np.arange(self.width, width)])
        anchors = widened(block["vectors"], width)[:, order][:, :self.width]
        wanted = np.array([self.codes.get(label, -1) for label in block["labels"]])
        low, high = thresholds(block, step), block["high"]
        norm = np.sqrt((anchors ** 2).sum(1))
        # Sums of whole numbers are exact in single precision up to 2^24.
        kind = np.float32 if self.largest * norm.max(initial=0) < 2 ** 24 else np.float64
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        low = low.copy()
        for indexed, ids, labels, rows, rest in self.groups:
            left = np.sqrt((anchors[:, indexed:] ** 2).sum(1))
            for at in range(0, len(ids), 1 << 14):
                part = slice(at, at + (1 << 14))
                lists = np.ascontiguousarray(rows[part, :indexed].T, kind)
                for a in range(0, len(anchors), 256):
                    some = slice(a, a + 256)
                    score = anchors[some, :indexed].astype(kind) @ lists
                    reach = low[some].min(1)[:, None] - 1  # room for rounding
                    if indexed < self.width:
                        reach = reach - np.outer(left[some], rest[part])
                    able = (score >= reach) & ((labels[part] == wanted[some, None]) == block["same"])
                    i, j = np.nonzero(able)
                    full = score[i, j].astype(np.float64)
                    i, j = i + a, j + at
                    full += np.einsum("ij,ij->i", anchors[i, indexed:], rows[j, indexed:])
                    within = (full[:, None] >= low[i]) & (full[:, None] <= high[i]) & (ids[j] != block["ids"][i])[:, None]
                    pair, window = np.nonzero(within)
                    if not len(pair):
                        continue
                    key = i[pair] * high.shape[1] + window
                    best = top(*[np.concatenate(b) for b in zip(best, (key, ids[j[pair]], full[pair]))], k)
                    # What a chunk already has k better rows than can't be among the first.
                    last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
                    low.reshape(-1)[best[0][last]] = best[2][last]
        anchor, window = np.divmod(best[0], high.shape[1])
        return block["ids"][anchor], window, best[1], best[2].astype(np.int64)


def thresholds(block: dict, step: float) -> np.ndarray:
    """The lowest score looked for in each window in this round."""
    highest = np.minimum(block["high"], (block["vectors"] ** 2).sum(1)[:, None])
    return block["low"] if step == 1 else np.maximum(block["low"], highest - step * (highest - np.maximum(block["low"], 0)))


def write_blocks(anchors: DataFrame, folder: str, same: bool, step: float) -> list:
    """Anchors in files; returns their addresses, a row for ``BLOCK`` anchors,
    with the lowest threshold per unit of norm."""
    def write(batches):
        rows = [r for batch in batches for r in batch.to_pylist()]
        if rows:
            width = max(len(r["vector"]) for r in rows)
            n_windows = max(len(r["windows"]) for r in rows)
            block = {"ids": np.array([r["anchor_id"] for r in rows]), "labels": [r["label"] for r in rows], "same": same,
                     "vectors": np.array([r["vector"] + [0.0] * (width - len(r["vector"])) for r in rows]).reshape(len(rows), width)}
            # Windows that an anchor lacks are empty.
            for name, none in (("low", 1.0), ("high", 0.0)):
                block[name] = np.array([[float(w[name]) for w in r["windows"]] + [none] * (n_windows - len(r["windows"]))
                                        for r in rows]).reshape(len(rows), n_windows)
            norm = np.sqrt((block["vectors"] ** 2).sum(1))
            least = (thresholds(block, step).min(1) / np.maximum(norm, 1)).min()
            address, stream = create(folder, ".anchors")
            with stream:
                stream.write(pickle.dumps(block))
            yield pa.RecordBatch.from_pydict({"address": [address], "least": [float(least)]})

    blocks = max(1, -(-anchors.count() // BLOCK))
    return anchors.repartition(blocks, "anchor_id").mapInArrow(write, "address string, least double").checkpoint().collect()


def read_block(address: str) -> dict:
    with open_input(address) as source:
        return pickle.loads(source.read())


def best_in_windows(rows: DataFrame, anchors: DataFrame, same: bool, k: int, scale: int) -> DataFrame:
    """``anchor_id``, ``window`` (from 0), ``rank`` (from 1), ``id`` and ``score``
    of the first ``k`` rows in each of the anchors' ``windows``, of the ``same``
    label or of others."""
    spark = rows.sparkSession
    folder, left, done = output_folder(spark, "anchors"), anchors, []
    reader = PerWorker(spark, None, lambda _: lru_cache(4)(read_block))
    for step in STEPS:
        blocks = write_blocks(left, folder, same, step)
        if not blocks:
            break
        least = min(b.least for b in blocks)

        def search(batches, addresses=[b.address for b in blocks], least=least, step=step):
            def results(parts):
                index = Index(parts, least)
                for address in addresses:
                    columns = index.search(reader.get()(address), k, step)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     ["anchor_id", "window", "id", "score"])
            held, size = [], 0
            for batch in batches:
                held.append(scaled(batch, scale))
                size += len(held[-1][0])
                if size >= CHUNK:
                    yield from results(held)
                    held, size = [], 0
            if size:
                yield from results(held)

        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        found = (rows.mapInArrow(search, "anchor_id bigint, window bigint, id bigint, score bigint")
                 .withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").checkpoint())
        if step == 1:
            done.append(found)
            break
        full = (left.select("anchor_id", F.size("windows").alias("n"))
                .join(found.groupBy("anchor_id").agg(F.count("*").alias("found")), "anchor_id")
                .where(f"found = {k} * n").select("anchor_id").checkpoint())
        done.append(found.join(full, "anchor_id", "left_semi"))
        left = left.join(full, "anchor_id", "left_anti").checkpoint()
    empty = spark.createDataFrame([], "anchor_id bigint, window bigint, id bigint, score bigint, rank int")
    for some in done:
        empty = empty.unionByName(some)
    return empty


def divided(value: str, by: int) -> str:
    """SQL for a whole number divided and rounded down."""
    return f"(({value}) - pmod({value}, {by})) DIV {by}"


def mine_negatives(vectors: DataFrame, anchors: str = "id % 50 = 0", id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", n_positives: int = 5, n_negatives: int = 3, lowest: int = 50, highest: int = 95,
                   scale: int = SCALE) -> DataFrame:
    """For each anchor (rows that meet the condition ``anchors`` on ``id``) and each
    of its first ``n_positives`` rows of the same label, the first ``n_negatives``
    rows of other labels that score between ``lowest`` and ``highest`` percent of
    the positive."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))

    def chosen(batches):
        for batch in batches:
            ids, labels, matrix = scaled(batch, scale)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()),
                                              pa.array(list(matrix), pa.list_(pa.float64()))], ["anchor_id", "label", "vector"])

    asked = (rows.where(anchors).mapInArrow(chosen, ANCHOR).groupBy("anchor_id")
             .agg(F.min(F.struct("label", "vector")).alias("a")).select("anchor_id", "a.*").checkpoint())
    everything = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(-LOWEST).alias("high")))
    positives = best_in_windows(rows, asked.withColumn("windows", everything), True, n_positives, scale).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    low = f"-({divided(f'-{lowest} * positive_score', 100)})"
    windows = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.expr(
        f"struct(window, {low} AS low, {divided(f'{highest} * positive_score', 100)} AS high)"))).alias("windows"))
    negatives = best_in_windows(rows, asked.join(windows, "anchor_id").checkpoint(), False, n_negatives, scale)
    return positives.join(negatives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

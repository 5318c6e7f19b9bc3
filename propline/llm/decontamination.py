"""Benchmark decontamination: test phrases found in training text.

A phrase is a window of 13 consecutive words of a benchmark item (an item with
fewer words is one phrase).  Every shard of documents gets an FM-index over
its words: the suffix array's last column in a wavelet tree, searched backwards
for all phrases at once.  Sampled suffix positions turn matches into places,
and overlapping places merge into the spans to remove.

Only words of the phrases enter the index; all others can't be part of a match
and separate the runs between them.  The index of a shard covers a few
megabytes of text, and the phrases lie in files of bounded size that tasks search
one after the other, so memory depends on neither table's size.

Defined results: a NULL or empty text has no words and no spans; an item
without words has no phrases; items that share an id count as one; an item with
a NULL id marks words but isn't listed; repeated documents are judged each for
itself.
"""

from __future__ import annotations

import pickle
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propline.llm.files import create, open_input, output_folder
from propline.llm.rows import PerWorker, annotate, values
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHARD_BYTES = 8 << 20
PHRASE_BLOCK_BYTES = 8 << 20
SAMPLE = 8

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class Phrases:
    """The distinct phrases of some items, as word numbers, and who uses them."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.words: dict[bytes, int] = {}
        self.items = sorted({item for item, _ in items if item is not None})
        number = {item: i for i, item in enumerate(self.items)}
        phrases, owners = [np.zeros((0, window), np.int32)], [np.zeros(0, np.int64)]
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(text.encode().lower())]
            if ids:
                # Reversed, as the search goes backwards; zeros fill up short ones.
                padded = np.array([0] * (window - len(ids)) + ids, np.int32)
                phrases.append(np.lib.stride_tricks.sliding_window_view(padded, window)[:, ::-1])
                owners.append(np.full(len(phrases[-1]), number.get(item, -1)))
        self.reversed, which = np.unique(np.concatenate(phrases), axis=0, return_inverse=True)
        self.length = (self.reversed > 0).sum(1)
        pairs = np.unique(np.stack([which.reshape(-1), np.concatenate(owners)], 1), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        self.users, self.first_user = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.length) + 1))

    def items_of(self, phrases: list[int]) -> list[str]:
        """Ids of the items that use any of the phrases, in order."""
        users = {int(u) for p in phrases for u in self.users[self.first_user[p]:self.first_user[p + 1]]}
        return [self.items[u] for u in sorted(users)]


class WaveletTree:
    """Ranks of symbols in a sequence, one bit level after the other."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for bit, before in self.levels:
            zeros = len(before) - 1 - before[-1]
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by prefix doubling.  Zeros separate runs and
    differ from each other, so no comparison goes past one."""
    n, zero = len(text), text == 0
    rank = np.where(zero, np.cumsum(zero) - 1, text + zero.sum())
    step = 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + follow
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2
        if step >= n:
            return order


class FmIndex:
    """Search and locate phrases in a text of word numbers that ends in 0."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = suffix_array(text)
        self.last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        self.tree = WaveletTree(self.last, max(1, int(n_symbols).bit_length()))
        # Each run's first word is sampled too: no walk crosses a separator.
        sampled = (order % SAMPLE == 0) | (self.last == 0)
        self.sample_no = np.where(sampled, np.cumsum(sampled) - 1, -1)
        self.samples = order[sampled]

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        n = len(phrases.length)
        low, high = np.zeros(n, np.int64), np.full(n, len(self.last), np.int64)
        alive = np.arange(n)
        for step in range(phrases.reversed.shape[1]):
            alive = alive[high[alive] > low[alive]]
            now = alive[phrases.length[alive] > step]
            symbol = phrases.reversed[now, step]
            low[now], high[now] = self.back(symbol, low[now]), self.back(symbol, high[now])
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(n), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
        return which, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        position, todo, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(todo):
            sample = self.sample_no[row]
            there = sample >= 0
            position[todo[there]] = self.samples[sample[there]] + steps
            todo, row = todo[~there], row[~there]
            row = self.back(self.last[row], row)
            steps += 1
        return position


class Shard:
    """Documents gathered for one index."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.shortest = phrases, int(phrases.length.min(initial=1 << 30))
        self.symbols, self.places, self.sizes, self.n_words = [], [], [], 0

    def add(self, text: bytes | None) -> None:
        words = WORD.findall(text.lower()) if text else []
        self.sizes.append(len(words))
        if len(words) >= self.shortest:
            known = self.phrases.words.get
            ids = np.fromiter((known(w, 0) for w in words), np.int64, len(words))
            edge = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
            start, end = edge[::2], edge[1::2]
            long = end - start >= self.shortest
            if long.any():
                size = end[long] - start[long] + 1  # with the separator behind it
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start[long], size)
                symbols = np.append(ids, 0)[at]
                symbols[np.cumsum(size) - 1] = 0
                self.symbols.append(symbols)
                self.places.append(at + self.n_words)
        self.n_words += len(words)

    def results(self) -> list[dict]:
        """Per document: its words, merged spans and items."""
        out = [{"n_words": n, "spans": [], "items": []} for n in self.sizes]
        if not self.symbols:
            return out
        places = np.concatenate(self.places)
        index = FmIndex(np.concatenate(self.symbols), len(self.phrases.words))
        phrase, position = index.search(self.phrases)
        if not len(phrase):
            return out
        order = np.argsort(places[position], kind="stable")
        phrase, start = phrase[order], places[position][order]
        ends = np.cumsum(self.sizes)
        document = np.searchsorted(ends, start, side="right")
        found: dict[int, list[int]] = {}
        for doc, p in np.unique(np.stack([document, phrase], 1), axis=0).tolist():
            found.setdefault(doc, []).append(p)
        for doc, phrases in found.items():
            out[doc]["items"] = self.phrases.items_of(phrases)
        # A span goes on while places overlap or touch in the same document.
        reach = np.maximum.accumulate(start + self.phrases.length[phrase])
        first = np.flatnonzero(np.concatenate([[True], (start[1:] > reach[:-1]) | (document[1:] != document[:-1])]))
        last = np.append(first[1:], len(start)) - 1
        for doc, a, b in zip(document[first].tolist(), start[first].tolist(), reach[last].tolist()):
            begin = int(ends[doc]) - self.sizes[doc]
            out[doc]["spans"].append({"start": a - begin, "end": b - begin})
        return out


def find_phrases(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row`` (its ``keep`` columns, default all) and ``found``:
    ``n_words``, ``spans`` (merged word ranges, end exclusive) and ``items``
    (ids of the benchmark items found, as strings)."""
    spark, keep = docs.sparkSession, list(docs.columns) if keep is None else keep
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")) \
                     .where("text IS NOT NULL")
    blocks = write_phrases(items, output_folder(spark, "phrases"), window)
    # A worker keeps the block it read last; most benchmarks have just one.
    reader = PerWorker(spark, None, lambda _: lru_cache(1)(read_phrases))

    def worker(pairs):
        held, size = [], 0
        for rows, texts in pairs:
            held.append((rows, texts))
            size += texts.nbytes
            if size >= SHARD_BYTES:
                yield from finish(held)
                held, size = [], 0
        if held:
            yield from finish(held)

    def finish(held):
        results = None
        for phrases in map(reader.get(), blocks) if blocks else [Phrases([], window)]:
            shard = Shard(phrases)
            for _, texts in held:
                for text in values(texts):
                    shard.add(text)
            found = shard.results()
            for mine, more in zip(results or [], found):
                mine["items"] = sorted({*mine["items"], *more["items"]})
                mine["spans"] = merged(mine["spans"] + more["spans"])
            results = results or found
        at = 0
        for rows, _ in held:
            yield rows, pa.array(results[at:at + len(rows)], FOUND_ARROW)
            at += len(rows)

    return annotate(docs, text_col, keep, worker, FOUND)


def write_phrases(items: DataFrame, folder: str, window: int) -> list[str]:
    """Write the phrases of ``item`` and ``text`` in blocks of about
    ``PHRASE_BLOCK_BYTES`` of text; returns their addresses."""
    checkpoint_dir(items.sparkSession)
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0]
    if size is None:
        return []

    def write(batches):
        rows = [(r["item"], r["text"]) for batch in batches for r in batch.to_pylist()]
        if rows:
            address, stream = create(folder, ".phrases")
            with stream:
                stream.write(pickle.dumps(vars(Phrases(rows, window))))
            yield pa.RecordBatch.from_pydict({"address": [address]})

    written = items.repartition(-(-size // PHRASE_BLOCK_BYTES)).mapInArrow(write, "address string").checkpoint()
    return [r.address for r in written.collect()]  # a row per block


def read_phrases(address: str) -> Phrases:
    phrases = Phrases.__new__(Phrases)
    with open_input(address) as source:
        vars(phrases).update(pickle.loads(source.read()))
    return phrases


FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


HIT_WORDS = "aggregate(found.spans, 0L, (n, s) -> n + s.end - s.start)"
CONTAMINATED = f"{HIT_WORDS} > 0 AND 20 * {HIT_WORDS} >= found.n_words"


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words benchmark phrases cover, which items
    they come from, and whether they make up a twentieth of it or more."""
    found = find_phrases(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.selectExpr(
        "row.doc_id", "found.n_words", f"{HIT_WORDS} AS n_hit", "CAST(size(found.items) AS BIGINT) AS n_items",
        "sha2(array_join(found.items, ','), 256) AS items_sha256", f"{CONTAMINATED} AS contaminated", "found.spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which phrases cover less than a twentieth, unchanged."""
    return find_phrases(docs, benchmark).where(f"NOT ({CONTAMINATED})").select("row.*")

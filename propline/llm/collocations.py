"""Phrase collocations: word pairs and longer phrases that occur together far more
often than their parts do apart.

Counting goes by prefix-free parsing.  Texts are cut into chunks at trigger words,
which are chosen by a hash of the word, so equal passages are cut alike wherever
they stand.  Neighbouring chunks overlap by as many words as a phrase has less one.
The distinct chunks and how often each occurs are the dictionary; phrases are
counted inside it, weighted by the chunks' frequencies.  A phrase belongs to the chunk
in which it starts before the overlap, so overlaps count once.

Phrases grow word by word.  One that is frequent enough consists of shorter ones that
are as well, so before a longer phrase is counted, its parts are looked up in a filter
of all frequent ones.  The filter has a fixed size; it may let a rare phrase pass, which
is then counted and dropped, but never stops a frequent one.

Defined results: a NULL text is empty; a NULL language is ``und``; repeated documents
count each time; phrases never reach over punctuation or line breaks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from propline.llm.rows import PerWorker, values
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

LONGEST, LEAST, FIRST = 3, 10, 2000
TRIGGER = 24          # one word in so many ends a chunk, on average
PART_BYTES = 1 << 22  # so much of a text is split into words at once
WORDS_AT_ONCE = 1 << 21
MARKS, MOST_COUNTED = "slice bigint, entries binary", 4095
FILTER_BITS, FILTER_SLICE = 27, 20
BORDER = b"."         # stands for punctuation between words
# Capitals become small, punctuation and line breaks end a piece, tabs are spaces.
PREPARED = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Triggers(dict):
    """Whether a word ends a chunk."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > 500_000:
            self.clear()
        self[word] = chosen = word != BORDER and xxh64_intdigest(word) % TRIGGER == 0
        return chosen


def chunks(text: bytes, triggers: Triggers, overlap: int):
    """(words, how many phrases start in the chunk) of the whole text, which is split
    part by part.  A part without any trigger is a chunk of its own."""
    held: list[bytes] = []
    at, text = 0, text.translate(PREPARED)
    while at < len(text):
        end = at + PART_BYTES
        while end < len(text) and text[end] not in b" \n":
            end += 1
        words = held + text[at:end].replace(b"\n", b" " + BORDER + b" ").split()
        at, start = end, 0
        for i in [i for i, chosen in enumerate(map(triggers.__getitem__, words)) if chosen]:
            if start < i and i + overlap <= len(words):
                yield words[start:i + overlap], i - start
                start = i
        held = words[start:]
        if len(held) > WORDS_AT_ONCE and at < len(text):
            cut = len(held) - overlap
            yield held, cut
            held = held[cut:]
    if held:
        yield held, len(held)


def parse(docs: DataFrame, text_col: str, lang_col: str, overlap: int) -> DataFrame:
    """The dictionary: ``lang``, ``chunk`` (its words), ``own`` (phrases that start in
    it) and ``times``."""
    def run(batches):
        triggers = Triggers()
        for batch in batches:
            out, size = ([], [], []), 0
            for lang, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                for words, own in chunks(text or b"", triggers, overlap):
                    chunk = b" ".join(words)
                    for column, value in zip(out, (lang, chunk, own)):
                        column.append(value)
                    size += len(chunk)
                    if size > 1 << 24:
                        yield table(out)
                        out, size = ([], [], []), 0
            yield table(out)

    def table(out):
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.binary()).cast(pa.string()),
                                           pa.array(out[2], pa.int64())], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.col(f"`{text_col}`").alias("text"))
    found = texts.mapInArrow(run, "lang string, chunk string, own bigint")
    return found.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in order."""
    h = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


def hashes(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, texts), np.uint64, len(texts))


def places(h: np.ndarray) -> np.ndarray:
    """The filter's bits of each phrase."""
    return np.stack([h >> np.uint64(64 - FILTER_BITS), h & np.uint64((1 << FILTER_BITS) - 1)])


def marks(at: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Places in the filter and how often each was met, packed by slice."""
    code, distinct = pd.factorize(at)
    times = np.minimum(np.bincount(code, times, len(distinct)), MOST_COUNTED).astype(np.uint32)
    order = np.argsort(distinct)
    at, times = distinct[order], times[order]
    entries = ((at & np.uint64((1 << FILTER_SLICE) - 1)).astype(np.uint32) | times << np.uint32(FILTER_SLICE)).astype("<u4")
    slices = (at >> np.uint64(FILTER_SLICE)).astype(np.int64)
    parts = np.unique(slices)
    cuts = [*np.searchsorted(slices, parts).tolist(), len(slices)]
    return pa.RecordBatch.from_arrays([pa.array(parts), pa.array([entries[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())],
                                      ["slice", "entries"])


def bit_table(marked: DataFrame, least: int) -> np.ndarray:
    """Places met ``least`` times or more, as bits.  Slices are added up apart; the
    size of the whole is fixed, 16 MB."""
    least = min(least, MOST_COUNTED)

    def added(batches):
        now, total = None, None
        for batch in batches:
            for part, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != now:
                    if now is not None:
                        yield packed(now, total)
                    now, total = part, np.zeros(1 << FILTER_SLICE, np.int64)
                entries = np.frombuffer(entries.as_py(), "<u4")
                total[entries & np.uint32((1 << FILTER_SLICE) - 1)] += entries >> np.uint32(FILTER_SLICE)
        if now is not None:
            yield packed(now, total)

    def packed(part, total):
        return pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int64()), "bits": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    slices = marked.repartition("slice").sortWithinPartitions("slice").mapInArrow(added, "slice bigint, bits binary")
    found = np.zeros((1 << (FILTER_BITS - FILTER_SLICE), 1 << (FILTER_SLICE - 3)), np.uint8)
    for row in slices.toLocalIterator():
        found[row["slice"]] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bit table of the ``phrases`` (``lang``, ``phrase``)."""
    def run(batches):
        for batch in batches:
            langs, words = batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            h, parts = hashes(langs), [w.split(b" ") for w in words]
            for i in range(max(map(len, parts), default=0)):
                h = mixed(h, hashes([p[i] for p in parts]))
            at = places(h).reshape(-1)
            yield marks(at, np.ones(len(at)))

    return bit_table(phrases.select("lang", "phrase").mapInArrow(run, MARKS), 1)


def contains(table: np.ndarray, h: np.ndarray, n_places: int = 2) -> np.ndarray:
    found = np.ones(len(h), bool)
    for at in places(h)[:n_places]:
        found &= (table[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & np.uint8(1)).astype(bool)
    return found


def counted(dictionary: DataFrame, n: int, known: PerWorker | None = None, likely: PerWorker | None = None,
            mark: bool = False) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the phrases of ``n`` words; those whose first
    or last words aren't in the filter ``known`` are left out, and those not in
    ``likely``.  With ``mark``, they are counted by their place in a filter instead."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(1).nbytes
            if size > 6 * WORDS_AT_ONCE:
                yield count(pa.Table.from_batches(held).combine_chunks())
                held, size = [], 0
        if held:
            yield count(pa.Table.from_batches(held).combine_chunks())

    def count(table):
        lang, chunk, own, times = (table.column(i).combine_chunks() for i in range(4))
        split = pc.split_pattern(chunk, " ")
        length = pc.list_value_length(split).to_numpy().astype(np.int64)
        flat, langs = split.flatten().dictionary_encode(), lang.dictionary_encode()
        words, ids = flat.dictionary.cast(pa.binary()).to_pylist(), flat.indices.to_numpy().astype(np.int64)
        del split, flat
        row = np.repeat(np.arange(len(length)), length)
        at = np.arange(len(ids)) - np.repeat(np.cumsum(length) - length, length)
        # Phrases start where the chunk owns them, has enough words left, and no punctuation comes.
        start = np.flatnonzero((at < own.to_numpy()[row]) & (at + n <= length[row]))
        border = ids == (words.index(BORDER) if BORDER in words else -1)
        for i in range(n):
            start = start[~border[start + i]]
        own_lang = langs.indices.to_numpy().astype(np.int64)[row[start]]
        if known is not None:
            filter_, word_hash, lang_hash = known.get(), hashes(words), hashes([x.encode() for x in langs.dictionary.to_pylist()])
            for skip in (0, 1):
                h = lang_hash[own_lang]
                for i in range(n - 1):
                    h = mixed(h, word_hash[ids[start + skip + i]])
                good = contains(filter_, h)
                start, own_lang = start[good], own_lang[good]
            if mark or likely:
                h = lang_hash[own_lang]
                for i in range(n):
                    h = mixed(h, word_hash[ids[start + i]])
                if mark:
                    return marks(places(h)[0], times.to_numpy()[row[start]])
                good = contains(likely.get(), h, 1)
                start, own_lang = start[good], own_lang[good]
        # Languages and words become one number per phrase, step by step.
        key, size = own_lang, len(langs.dictionary)
        for i in range(n):
            if size * len(words) >= 1 << 62:
                key, distinct = pd.factorize(key)
                size = len(distinct)
            key, size = key * len(words) + ids[start + i], size * len(words)
        phrase, distinct = pd.factorize(key)
        first = np.zeros(len(distinct), np.int64)
        first[phrase[::-1]] = np.arange(len(phrase))[::-1]
        total = np.bincount(phrase, times.to_numpy()[row[start]], len(distinct)).astype(np.int64)
        parts = [pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(ids[start[first] + i])) for i in range(n)]
        return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(own_lang[first])), pc.binary_join_element_wise(*parts, " "),
                                           pa.array(total)], ["lang", "phrase", "f"])

    parts = dictionary.select("lang", "chunk", "own", "times")
    if mark:
        return parts.mapInArrow(run, MARKS)
    found = parts.mapInArrow(run, "lang string, phrase string, f bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 first: int = FIRST) -> DataFrame:
    """Per ``lang`` the ``first`` phrases of 2 to ``longest`` words by score.

    A phrase that occurs ``a`` times, at least ``least``, is cut into two parts that
    occur ``l`` and ``r`` times; its score is a * a / (l * r) in millionths, for
    the cut that makes it lowest.  Phrases that stand inside a longer one half of the
    time or more are left out.  ``n`` is the number of words in the language."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    dictionary = parse(docs, text_col, lang_col, longest - 1).checkpoint()
    words = counted(dictionary, 1).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [words.where(f"f >= {least}").withColumn("length", F.lit(1))]
    for length in range(2, longest + 1):
        known = PerWorker(spark, frequent_filter(levels[-1]), lambda table: table)
        # Most pairs of frequent words are rare; counts by hash keep them out of the shuffle.
        likely = PerWorker(spark, bit_table(counted(dictionary, length, known, mark=True), least), lambda table: table)
        levels.append(counted(dictionary, length, known, likely).where(f"f >= {least}").withColumn("length", F.lit(length)).checkpoint())
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.union(level)
    frequent = frequent.checkpoint()

    candidates = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))
    some = "array_join(slice(words, {}, {}), ' ')"
    cuts = candidates.selectExpr("*", "explode(sequence(1, length - 1)) AS k").selectExpr(
        "lang", "phrase", "f AS a", "k", f"{some.format(1, 'k')} AS head", f"{some.format('k + 1', 'length - k')} AS tail")
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    wide = "CAST({} AS DECIMAL(19,0))"
    score = f"({wide.format('a')} * {wide.format('a')} * 1000000) DIV ({wide.format('l')} * {wide.format('r')})"
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", F.expr(score))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = candidates.where("length > 2").selectExpr(
        "lang", "f", "explode(flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), "
                     f"i -> {some.format('i', 'm')})))) AS phrase").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The first of every part of a language are found before those of the whole.
    part, whole = Window.partitionBy("lang", F.expr("pmod(xxhash64(phrase), 32)")).orderBy(*order), Window.partitionBy("lang").orderBy(*order)
    return (scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(part)).where(f"rank <= {first}")
            .withColumn("rank", F.row_number().over(whole)).where(f"rank <= {first}")
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))

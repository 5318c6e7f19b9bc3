"""Language identification by words first, then by parts of words.

A known word is scored by how often each language uses it.  An unseen word falls
back to character n-grams, with its ends marked: the longest length of which any
n-gram is known decides, from five characters down to one.  The language
with the highest sum of log frequencies wins.

The model is fitted on a bounded sample of labelled documents, up to about
``per_language`` of each language, and keeps the ``most`` most frequent words
and n-grams, so it fits into every worker whatever the corpus.

Defined results: ``und`` with score 0 for a NULL text, one without a letter, or
when there was nothing to learn from; ties go to the first language by name.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propline.llm.rows import PerWorker, annotate, values
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
PER_LANGUAGE, MOST = 2_500, 100_000
CACHED_WORDS = 300_000
FOUND = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def frequencies(counts: DataFrame, languages: list[str], most: int) -> dict:
    """The most frequent items of (``lang``, ``item``, ``n``), at most ``most``:
    their texts by line, and a column of counts per language."""
    items = (counts.groupBy("item").agg(F.sum("n").alias("total"), *[
        F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}")
        for i, lang in enumerate(languages)]).checkpoint())
    least, more = 1, 0
    for total, n in items.groupBy("total").count().orderBy(F.desc("total")).toLocalIterator():
        more += n
        if more > most:
            least = total + 1
            break
    table = items.where(F.col("total") >= least).drop("total").toArrow()
    return {"items": "\n".join(table.column("item").to_pylist()),
            "counts": np.column_stack([table.column(f"n{i}").to_numpy() for i in range(len(languages))])}


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = PER_LANGUAGE, most: int = MOST) -> dict:
    """Word and n-gram frequencies of a sample of the labelled documents."""
    checkpoint_dir(labelled.sparkSession)
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                               F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()  # a row per language
    if not sizes:
        return {"languages": []}
    languages = sorted(r["lang"] for r in sizes)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = (sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("item"))
             .groupBy("lang", "item").agg(F.count("*").alias("n")).checkpoint())
    marked = words.selectExpr("lang", "n", "concat('^', item, '$') AS word")
    grams = (marked.select("lang", "n", F.explode(F.expr(
        f"flatten(transform(sequence(1, {LONGEST}), k -> transform(sequence(1, greatest(length(word) - k + 1, 1)), "
        "i -> substring(word, i, k))))")).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n")))
    return {"languages": languages, "words": frequencies(words.where("n > 1"), languages, most),
            "grams": frequencies(grams, languages, most)}


class Scorer:
    def __init__(self, model: dict):
        self.languages = model["languages"]
        if self.languages:
            self.words, words = self.table(**model["words"])
            self.grams, self.gram_logs = self.table(**model["grams"])
            self.n_known, self.n = len(words), len(words)
            self.logs = np.concatenate([words, np.zeros((CACHED_WORDS, len(self.languages)))])
            self.met: dict[str, int] = {}

    @staticmethod
    def table(items: str, counts: np.ndarray) -> tuple[dict[str, int], np.ndarray]:
        """Each item's row, and the log frequencies of all."""
        rows = {item: row for row, item in enumerate(items.split("\n"))} if items else {}
        return rows, np.log((counts + 0.5) / (counts.sum(0) + 1))

    def backoff(self, word: str) -> np.ndarray:
        word = f"^{word}$"
        for size in range(LONGEST, 0, -1):
            known = [self.grams[g] for i in range(len(word) - size + 1) if (g := word[i:i + size]) in self.grams]
            if known:
                return self.gram_logs[known].mean(0)
        return np.zeros(len(self.languages))

    def row(self, word: str) -> int:
        """Where an unseen word's score is kept until there is no more room."""
        if self.n == len(self.logs):
            self.met.clear()
            self.n = self.n_known
        self.logs[self.n] = self.backoff(word)
        self.met[word] = self.n
        self.n += 1
        return self.n - 1

    def predict(self, text: bytes | None) -> tuple[str, float]:
        words = WORD.findall(text.decode(errors="replace").lower()) if text else []
        if not self.languages or not any(map(str.isalpha, words)):
            return "und", 0.0
        total = np.zeros(len(self.languages))
        # In parts that leave room for the rows of all their words.
        for at in range(0, len(words), CACHED_WORDS // 4):
            part = words[at:at + CACHED_WORDS // 4]
            if self.n + len(part) > len(self.logs):
                self.met.clear()
                self.n = self.n_known
            rows = list(map(self.words.get, part))
            for i, found in enumerate(rows):
                if found is None:
                    met = self.met.get(part[i])
                    rows[i] = self.row(part[i]) if met is None else met
            total += self.logs[rows].sum(0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def predict(docs: DataFrame, model: dict, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Rows as ``row`` beside ``found``: the language and its probability."""
    scorers = PerWorker(docs.sparkSession, model, Scorer)

    def worker(pairs):
        scorer = scorers.get()
        for rows, texts in pairs:
            langs, scores = zip(*map(scorer.predict, values(texts))) if len(texts) else ((), ())
            yield rows, pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                   ["lang", "score"])
    return annotate(docs, text_col, list(docs.columns) if keep is None else keep, worker, FOUND)


HELD_OUT = "coalesce(crc32(CAST({0} AS STRING)) % 5 = 0, false)"


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.where(f"NOT {HELD_OUT.format('doc_id')}"))
    return predict(docs, model, keep=["doc_id"]).selectExpr(
        "row.doc_id", f"{HELD_OUT.format('row.doc_id')} AS held_out", "found.lang AS lang_pred", "found.score")

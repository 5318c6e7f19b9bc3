"""Quality rules whose thresholds follow the data.

Documents are measured, and each measure's distribution is summed up in one
mergeable quantile sketch (KLL) per language and source.  A document is
rejected where a measure lies far above what is usual in its group: beyond the
median by ``REACH`` times its distance to the lower quartile and a margin.  Neither
quantile is out of place while junk makes up less than half of a group; what more
than half of a large group has counts as its style.

Most texts have no symbols and no repeated lines, so those quantiles are 0 and say
nothing.  There the margin is what the language's sources usually reach (the median over
sources of their ``HIGH`` quantile, which junk in a few sources doesn't move), and as much
again as its texts have punctuation marks or lines.

The fewer documents a group has, the more the limits of its language count, whose
sketch is merged from those of its sources; at ``EVEN`` documents both count alike.

Fixed rules come first: documents under 10 words, or with more than a fifth of
their words in repeated 5-word windows, are rejected whatever the group, and
don't count towards its thresholds.

Defined results: a NULL or empty text has no words and is rejected; NULL
languages and sources are groups of their own; repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propline.llm.rows import annotate, per_text, with_small
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

SPACE = b"\x20\t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
WINDOW = 5
REACH, EVEN, HIGH = 7.0, 200, 0.85

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]
# Measure, and the margin above the quantiles that is always allowed.  A symbol or repeated
# line in 20 words is never too many.
MEASURES = {
    "symbol_share": ("n_symbols / n_words", "symbol_share_usual + mark_share_middle + 0.05D"),
    "mark_share": ("n_marks / n_words", "0.5D"),
    "capital_share": ("n_capitals / word_chars", "0.3D"),
    "word_length": ("word_chars / n_words", "3D"),
    "dup_line_share": ("n_dup_lines * 20 / n_words", "dup_line_share_usual + line_share_middle + 0.05D"),
    "line_share": ("n_lines * 20 / n_words", None),  # measured for the margin above only
}
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def repeated_words(words: list[bytes]) -> int:
    """Words inside 5-word windows that occur twice or more."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(ids) - WINDOW + 1
    window = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
        window ^= window >> np.uint64(29)
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    change = np.zeros(len(ids) + 1, np.int64)
    start = np.flatnonzero(np.isin(window, twice))
    change[start] += 1
    change[start + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    full = [line for line in text.split(b"\n") if line.strip(SPACE)]
    visible = text.translate(None, SPACE)
    without = len(visible) - np.array([len(visible.translate(None, some)) for some in (SYMBOLS, CAPITALS, MARKS)])
    return (len(words), len(visible.decode(errors="replace")), int(without[0]), len(full) - len(set(full)),
            repeated_words(words), int(without[1]), int(without[2]), len(full))


def with_counts(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Rows as ``row`` beside ``found``, a struct of ``COUNTS``."""
    def make():
        def function(texts):
            columns = np.array([measure(t) for t in texts], np.int64).reshape(-1, len(COUNTS)).T
            return pa.StructArray.from_arrays([pa.array(c) for c in columns], COUNTS)
        return function
    found = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    return annotate(docs, text_col, list(docs.columns) if keep is None else keep, per_text(make), found)


def thresholds(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` the highest value allowed of each measure."""
    shares = measured.where(f"NOT ({BASE_FAILED})").selectExpr(
        "lang", "source", *[f"CAST({how} AS DOUBLE) AS {name}" for name, (how, _) in MEASURES.items()])
    sketches = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]).checkpoint()
    quantile = "kll_sketch_get_quantile_double({}, {}D)"
    merged = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES],
        *[F.percentile(F.expr(quantile.format(m, HIGH)), 0.5).alias(f"{m}_usual") for m in MEASURES])
    merged = merged.select(F.col("lang").alias("of"), *merged.columns[1:],
                           *[F.expr(quantile.format(f"{m}_all", 0.5)).alias(f"{m}_middle") for m in MEASURES])
    sketches = (sketches.join(merged, F.expr("lang <=> of"))
                .withColumn("own", F.expr(f"1 - 1 / (1 + power(n / {EVEN}, 2))")))
    limits = []
    for name, (_, margin) in MEASURES.items():
        own, common = (f"({middle} + {REACH} * ({middle} - {low}))" for low, middle in (
            [quantile.format(sketch, at) for at in (0.25, 0.5)] for sketch in (name, f"{name}_all")))
        if margin:
            limits.append(f"own * {own} + (1 - own) * {common} + {margin} AS {name}_limit")
    return sketches.selectExpr("lang AS of_lang", "source AS of_source", *limits).checkpoint()


def judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept``."""
    same = F.expr("lang <=> of_lang AND source <=> of_source")
    within = " AND ".join(f"{how} <= {name}_limit" for name, (how, margin) in MEASURES.items() if margin)
    return (with_small(measured, limits, same).withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", F.expr(f"CASE WHEN {BASE_FAILED} THEN false ELSE coalesce({within}, true) END")))


GROUP = ["row.lang AS lang", "row.source AS source"]


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    checkpoint_dir(spark)
    measured = (with_counts(read_table(spark, root, "documents"), keep=["doc_id", "lang", "source"])
                .selectExpr("row.doc_id", *GROUP, "found.*").checkpoint())
    return judged(measured, thresholds(measured)).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", *COUNTS[5:])


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, unchanged."""
    checkpoint_dir(docs.sparkSession)
    limits = thresholds(with_counts(docs, keep=["lang", "source"]).selectExpr(*GROUP, "found.*"))
    return judged(with_counts(docs).selectExpr("row", *GROUP, "found.*"), limits).where("kept").select("row.*")

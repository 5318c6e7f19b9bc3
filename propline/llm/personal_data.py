"""Personal data: e-mail and IP addresses, card and phone numbers, and other
identifiers that stand where such data stands.

Fixed forms come first.  They are the seeds of a bootstrapped extraction: the two
words before an entity are a pattern, and a pattern is reliable if, of all places
where its words stand, most are followed by entities of one kind.  Reliable patterns
vouch for unknown identifiers behind them (codes with digits); these count as
entities with the confidence that their patterns give them, and may make further
patterns reliable.  After ``ROUNDS`` rounds, or once nothing new is found, identifiers
behind reliable patterns are reported with the pattern's kind.

All of it is Spark SQL.  Texts are scanned row by row; only entities, identifiers and
the counts of word pairs are shuffled, pre-aggregated by pattern and identifier.

Defined results: a NULL text is empty; repeated documents are searched each; a match
that fails its check (numbers up to 255, check digit, number of digits) is dropped
whole; positions count code points, and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.llm.rows import with_small
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

ROUNDS = 4
SUPPORT, CONFIDENCE = 3, 0.7
DIGITS = "regexp_replace(m.text, '[^0-9]', '')"
PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
LOCAL = "[A-Za-z0-9._%+-]"
HAS_DIGIT = "{} RLIKE '[0-9]'"
# Form of each kind, what a text needs to have one, and its check.  Quantifiers are
# possessive and matches begin where a run of characters does, so that long runs take
# linear time.
KINDS = {
    "email": (rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "contains({}, '@')", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", HAS_DIGIT, rf"m.text RLIKE r'^{PART}(\.{PART}){{3}}$'"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", HAS_DIGIT, f"length({DIGITS}) BETWEEN 14 AND 19 AND luhn_check({DIGITS})"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "contains({}, '+')", f"length({DIGITS}) BETWEEN 10 AND 15"),
}
# Codes of five characters or more with a digit among them.
CODE = "[A-Za-z0-9@._%+/-]"
IDENTIFIER = rf"(?<!{CODE})(?=[A-Za-z@._%+/-]*+[0-9]){CODE}{{4,}}[A-Za-z0-9]"
WORD = r"[\p{L}]+|[=:#]"


def matches(text: str, form: str, needs: str = HAS_DIGIT) -> str:
    """SQL for all matches in a text: ``start``, ``end``, ``text`` and ``pattern``, the
    two words before it.

    Most texts have none.  Only those that meet ``needs``, which every text with a match
    does, are searched, and only those with matches are split at them.

    A text is what lies between matches and the matches in turn, so their lengths
    add up to positions; they are added in blocks, as a text may have many."""
    size = "(t, x) -> t + x.gap + x.size"
    starts = (f"flatten(transform(sequence(0, size(s) DIV 256), b -> transform(array(struct("
              f"aggregate(slice(s, 1, 256 * b), 0L, {size}) AS base, slice(s, 256 * b + 1, 256) AS part)), p -> "
              f"transform(p.part, (y, i) -> p.base + y.gap + aggregate(slice(p.part, 1, i), 0L, {size})))[0]))")
    words = f"slice(regexp_extract_all(lower(right(v.gaps[i], 60)), r'{WORD}', 0), -2, 2)"
    return (f"flatten(transform(transform(filter(array(IF({needs.format(text)}, regexp_extract_all({text}, r'{form}', 0), array())), "
            f"f -> size(f) > 0), f -> struct(f AS found, split({text}, r'{form}', -1) AS gaps)), v -> "
            "transform(array(transform(v.found, (m, i) -> struct(CAST(length(v.gaps[i]) AS BIGINT) AS gap, CAST(length(m) AS BIGINT) AS size))), "
            f"s -> transform(array({starts}), at -> transform(v.found, (m, i) -> struct(at[i] AS start, at[i] + s[i].size AS end, "
            f"m AS text, array_join({words}, ' ') AS pattern)))[0])[0]))")


def fixed_forms(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row its ``id``, the entities of fixed form as ``base``, and other
    identifiers as ``codes``; ``row`` numbers the rows."""
    text = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    entities = ", ".join(
        f"transform(filter({matches('text', form, needs)}, m -> {check}), m -> struct(m.start AS start, {rank} AS rank, '{kind}' AS kind, "
        "m.end AS end, m.text AS text, m.pattern AS pattern))" for rank, (kind, (form, needs, check)) in enumerate(KINDS.items()))
    found = text.selectExpr("id", f"array_sort(concat({entities})) AS base", f"{matches('text', IDENTIFIER)} AS codes")
    return found.selectExpr("monotonically_increasing_id() AS row", "id", "base",
                            "filter(codes, c -> c.pattern LIKE '% %' AND NOT exists(base, b -> b.start < c.end AND c.start < b.end)) AS codes"
                            ).checkpoint()


def reliable_patterns(found: DataFrame, texts: DataFrame) -> DataFrame | None:
    """``pattern``, ``kind`` and ``confidence`` of patterns behind which entities of
    one kind stand most of the time."""
    seeds = found.selectExpr("explode(base) AS m").selectExpr("m.pattern", "m.text AS entity", "m.kind").where("pattern LIKE '% %'")
    others = found.selectExpr("explode(codes) AS m").selectExpr("m.pattern", "m.text AS entity", "CAST(NULL AS STRING) AS kind")
    edges = seeds.union(others).groupBy("pattern", "entity", "kind").agg(F.count("*").alias("n")).checkpoint()
    known = edges.groupBy("pattern").agg(F.count("*").alias("entities")).where(f"entities >= {SUPPORT}").select("pattern").checkpoint()
    if known.isEmpty():
        return None
    words = texts.selectExpr(f"regexp_extract_all(lower(text), r'{WORD}', 0) AS w").where("size(w) > 1")
    pairs = (words.selectExpr("inline(arrays_zip(slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1))) AS (a, b)")
             .selectExpr("concat(a, ' ', b) AS pattern"))
    total = with_small(pairs, known, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("total")).checkpoint()
    edges = with_small(edges, total, "pattern", "inner").checkpoint()

    # Confidence that an entity is of a kind: 1 for fixed forms, else from its patterns.
    sure = edges.where("kind IS NOT NULL").select("entity", "kind").distinct().withColumn("score", F.lit(1.0)).checkpoint()
    scores, n_before = sure, 0
    for _ in range(ROUNDS):
        by_pattern = (edges.drop("kind").join(scores, "entity").groupBy("pattern", "kind", "total")
                      .agg(F.sum(F.col("n") * F.col("score")).alias("hits"), F.count_distinct("entity").alias("support")))
        reliable = (by_pattern.withColumn("confidence", F.expr("least(hits / total, 0.999D)"))
                    .where(f"support >= {SUPPORT} AND confidence >= {CONFIDENCE}")
                    .select("pattern", "kind", "confidence").checkpoint())
        n = reliable.count()
        if n == n_before:
            break
        n_before = n
        vouched = (with_small(edges.where("kind IS NULL").drop("kind"), reliable, "pattern", "inner").groupBy("entity", "kind")
                   .agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score")))
        scores = sure.union(vouched.join(sure, ["entity", "kind"], "left_anti")).checkpoint()
    return reliable.groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, ``base`` (entities of fixed form) and ``spans`` (those and
    what patterns found), both arrays of ``start``, ``rank``, ``kind``, ``end``, ``text``."""
    checkpoint_dir(docs.sparkSession)
    found = fixed_forms(docs, id_col, text_col)
    base = "transform(base, b -> struct(b.start, b.rank, b.kind, b.end, b.text))"
    patterns = reliable_patterns(found, docs.select(F.col(f"`{text_col}`").alias("text")))
    if patterns is None:
        return found.selectExpr("id", f"{base} AS base", f"{base} AS spans")
    ranks = "CASE kind " + " ".join(f"WHEN '{kind}' THEN {rank}" for rank, kind in enumerate(KINDS)) + " END"
    added = (with_small(found.selectExpr("row", "explode(codes) AS m").selectExpr("row", "m.*"), patterns.checkpoint(), "pattern", "inner")
             .groupBy("row").agg(F.collect_list(F.expr(f"struct(start, {ranks} AS rank, kind, end, text)")).alias("more")).checkpoint())
    return with_small(found, added, "row").selectExpr(
        "id", f"{base} AS base", f"array_sort(concat({base}, coalesce(more, array()))) AS spans")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """What personal data each document holds, and where."""
    places = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(base, b -> b.kind = '{kind}')) AS BIGINT) AS n_{kind}" for kind in KINDS]
    return find_personal_data(read_table(spark, root, "documents")).selectExpr(
        "id AS doc_id", *counts, f"sha2({places.format('base')}, 256) AS base_sha256", f"{places.format('spans')} AS spans")

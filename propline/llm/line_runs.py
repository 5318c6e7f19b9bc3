"""Line dedup: runs of lines that repeat, of which later copies are deleted.

The lines of all documents, as ids, form one sequence each.  Prefix doubling
sorts the suffixes of these sequences: after k rounds, a suffix's rank orders it
by its first 2^k lines.  Suffixes that share their first n lines are neighbours
in that order, an interval whose longest common prefix is n or more, and two
ranks tell which interval a suffix is in.  Its first member in the order of
documents is the copy that stays; the n lines of the others are deleted.

A run counts from ``MIN_WORDS`` words on.  For each line, the shortest such run
that begins there and the one that ends there are looked up; together they
cover every longer run, so doubling ends when runs of ``MIN_WORDS`` lines are
ranked.  Lines that occur once can't be part of a run and are left out before
the first round, and so are suffixes that no other shares.

Defined results: lines without a word belong to no run and don't end one; a NULL
text has no lines; repeated documents are copies like any other, and of equal
ids the one read first stays; a run that overlaps its own repetition keeps its
first part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propline.llm.rows import with_small
from propline.llm.simhash import placed
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

MIN_WORDS = 30
WORD = r"[^\\x20\\x09-\\x0D]+"


def repeated_lines(texts: DataFrame) -> DataFrame:
    """Lines of ``texts`` (``doc``, which tells rows apart, ``doc_id`` and ``text``) that
    occur twice or more: ``doc``, ``doc_id``, ``line`` (from 0), ``at`` (the same among
    lines with a word), ``words`` and ``id``.  Stretches of neighbours have one ``island``."""
    numbered = texts.where("text IS NOT NULL")
    # In one expression per row, so that no text is shuffled.
    full = ("filter(transform(split(text, '\\n'), (t, i) -> struct(CAST(i AS BIGINT) AS line, "
            f"CAST(regexp_count(t, '{WORD}') AS BIGINT) AS words, xxhash64(t) AS id)), s -> s.words > 0)")
    lines = numbered.select("doc", "doc_id", F.posexplode(F.expr(full)).alias("at", "l")).select(
        "doc", "doc_id", F.col("at").cast("bigint").alias("at"), "l.*").checkpoint()
    known = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id").checkpoint()
    stretch = Window.partitionBy("doc").orderBy("at")
    return (with_small(lines, known, "id", "left_semi")
            .withColumn("island", F.col("at") - F.row_number().over(stretch)))


def ranked_pairs(suffixes: DataFrame, first: str, second: str) -> DataFrame:
    """Adds ``rank``: the place of (first, second) among all such pairs that
    occur twice or more, in ascending order; others get NULL."""
    pairs = suffixes.where(f"{second} IS NOT NULL").groupBy(first, second).agg(F.count("*").alias("n")).where("n > 1")
    ordered = (pairs.select(F.col(first).alias("a"), F.col(second).alias("b")).repartitionByRange("a", "b")
               .sortWithinPartitions("a", "b").withColumn("rank", F.monotonically_increasing_id()).checkpoint())
    return suffixes.join(ordered, (F.col(first) == F.col("a")) & (F.col(second) == F.col("b")), "left").drop("a", "b")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete, a row for each stretch: ``doc_id``, ``first_line`` and
    ``last_line`` (from 0), ``n_words``, and ``copy_of``, the smallest id of a
    document that keeps a copy of some of them."""
    return later_copies(docs.select(F.monotonically_increasing_id().alias("doc"), F.col(f"`{id_col}`").alias("doc_id"),
                                    F.col(f"`{text_col}`").alias("text")), min_words).drop("doc")


def later_copies(texts: DataFrame, min_words: int) -> DataFrame:
    """``repeated_runs`` of ``texts`` (``doc``, ``doc_id``, ``text``), with their ``doc``."""
    checkpoint_dir(texts.sparkSession)
    island = Window.partitionBy("doc", "island")
    lines = (repeated_lines(texts)
             .withColumn("total", F.sum("words").over(island)).where(f"total >= {min_words}")
             .withColumn("upto", F.sum("words").over(island.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.expr("upto - words")).withColumn("end", F.max("at").over(island)).checkpoint())

    # The shortest runs of enough words: from each line on, and up to each line.
    onwards = island.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)
    back = island.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)
    runs = (lines.withColumn("next", F.min("at").over(onwards)).withColumn("previous", F.max("at").over(back))
            .withColumn("start", F.min("at").over(island))
            .select("doc", "doc_id", F.explode(F.expr(f"""filter(array(
                struct(at AS at, coalesce(next, CASE WHEN total - before >= {min_words} THEN end + 1 END) - at AS n),
                struct(coalesce(previous + 1, CASE WHEN upto >= {min_words} THEN start END) AS at,
                       at + 1 - coalesce(previous + 1, CASE WHEN upto >= {min_words} THEN start END) AS n)
                ), r -> r.n IS NOT NULL)""")).alias("r"))
            .select("doc", "doc_id", "r.at", "r.n").distinct()
            .withColumn("level", F.expr("CAST(floor(log2(n) + 1e-9) AS INT)")).checkpoint())

    longest = runs.agg(F.max("level")).first()[0] or 0
    ranks = lines.select("doc", "at", F.col("id").alias("r0")).checkpoint()
    for level in range(1, longest + 1):
        step = 2 ** (level - 1)
        ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(step, step)
        ranks = (ranked_pairs(ranks.withColumn("next", F.max(f"r{level - 1}").over(ahead)), f"r{level - 1}", "next")
                 .drop("next").withColumnRenamed("rank", f"r{level}").checkpoint())

    rank = F.expr("CASE level " + " ".join(f"WHEN {k} THEN r{k}" for k in range(longest + 1)) + " END")
    head = runs.join(ranks, ["doc", "at"]).select(*runs.columns, rank.alias("head"))
    tail = (head.withColumn("tail_at", F.expr("at + n - CAST(power(2, level) AS BIGINT)"))
            .join(ranks.withColumnRenamed("at", "tail_at"), ["doc", "tail_at"])
            .select(*runs.columns, "head", rank.alias("tail")).where("head IS NOT NULL AND tail IS NOT NULL").checkpoint())
    place = F.struct("doc_id", "doc", "at")
    kept = tail.groupBy("n", "head", "tail").agg(F.min(place).alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies").checkpoint()
    later = (with_small(tail, kept, ["n", "head", "tail"], "inner").where(place > F.col("kept"))
             .select("doc", F.explode(F.expr("sequence(at, at + n - 1)")).alias("at"), F.col("kept.doc_id").alias("copy_of"))
             .groupBy("doc", "at").agg(F.min("copy_of").alias("copy_of")))
    deleted = (later.join(lines.select("doc", "doc_id", "at", "line", "words"), ["doc", "at"])
               .withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("doc").orderBy("at"))))
    return deleted.groupBy("doc", "stretch").agg(
        F.first("doc_id").alias("doc_id"), F.min("line").alias("first_line"), F.max("line").alias("last_line"),
        F.sum("words").alias("n_words"), F.min("copy_of").alias("copy_of")).drop("stretch")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs, other columns unchanged.

    Lines without a word between two deleted ones go as well; a document may be left
    with an empty text."""
    checkpoint_dir(docs.sparkSession)
    rows = placed(docs)
    texts = rows.select(F.struct("file", "number").alias("doc"), F.col(f"whole.`{id_col}`").alias("doc_id"),
                        F.col(f"whole.`{text_col}`").alias("text"))
    cuts = (later_copies(texts, min_words).groupBy("doc")
            .agg(F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("cuts"))
            .select("doc.file", "doc.number", "cuts").checkpoint())
    # What stays lies between neighbouring cuts.
    text = f"whole.`{text_col}`"
    left = (f"transform(array(split({text}, '\\n', -1)), l -> array_join(flatten(transform(sequence(0, size(cuts)), i -> transform(array("
            "CASE WHEN i = 0 THEN 0 ELSE CAST(get(cuts, i - 1).last_line AS INT) + 1 END), a -> "
            "slice(l, a + 1, coalesce(CAST(get(cuts, i).first_line AS INT), size(l)) - a))[0])), '\n'))[0]")
    return with_small(rows, cuts, ["file", "number"]).select(*[
        F.expr(f"CASE WHEN cuts IS NULL THEN {text} ELSE {left} END").alias(c) if c == text_col else F.col(f"whole.`{c}`").alias(c)
        for c in docs.columns])


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Lines to delete from the documents, as later copies of runs of 30 words
    or more."""
    return repeated_runs(read_table(spark, root, "documents"))

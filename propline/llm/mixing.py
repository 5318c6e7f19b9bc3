"""Mixing sources to target weights.

Each source gets a target: its share, by weight, of ``SHARE`` times all words.
No target exceeds ``MOST`` times the source's own words; what is cut off there
goes to the other sources by weight.

The words of a source are packed into fixed-length blocks.  The source draws as
many blocks as its target needs, and each draw falls on an output shard, so
that the source counts of a shard are multinomial while the total of a source
is exact.  Draw k takes block p(k) of the source, where p is a pseudorandom
permutation of its blocks, with another key each time all have come: every block
comes once before any comes again.  The permutation mixes two halves of the index by
a keyed hash, several times in turn (a Feistel network).  Draws and blocks are joined
by source and index.

Packing works in bins: a source has as many as its words need, so a source
that holds most of the data is spread like the others.

Defined results: a NULL or empty text has size 0 and nothing is taken from it; a
NULL source comes last in the order of weights; documents with equal ids are
packed side by side.  Nothing depends on partitions or on the order of rows, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propline.llm.rows import with_small
from propline.sources.store import checkpoint_dir
from propline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE, MOST = 1.5, 2
BLOCK_WORDS = 64
BIN_WORDS = 1 << 16
SHARDS = 64
DRAWS_AT_ONCE = 1 << 16
SPACE = r"\\x20\\x09-\\x0D"
N_WORDS = f"CAST(coalesce(regexp_count({{0}}, '[^{SPACE}]+'), 0) AS BIGINT)"
# Of the permutation: hashes added, and how often a number is permuted again at most.  Up to
# 1,000 blocks that is always enough; beyond, one in 16 or fewer needs each further time.
ROUNDS, MOST_AGAIN = 4, 70
RANGE_BINS = 4096


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source: ``number`` (its rank), ``source_size`` and ``target``.

    ``sized`` has ``source`` and ``size``.  The windows run over one row per
    source."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = (ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("number") % len(WEIGHTS) + 1))
               .withColumn("most", F.col("source_size") * float(MOST))
               .withColumn("level", F.col("most") / F.col("weight")))
    # Sources reach their limit in the order of most / weight.  The common level
    # of the rest is what remains for them, by weight.
    rising = Window.orderBy("level", "number")
    before, onwards = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    levels = (weighed.withColumn("total", F.sum("source_size").over(Window.partitionBy()) * SHARE)
              .withColumn("rest", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onwards))
              .withColumn("common", F.max(F.expr("CASE WHEN rest <= level THEN rest END")).over(Window.partitionBy())))
    return levels.select("source", "number", "source_size", "n_docs",
                         F.least("most", F.expr("coalesce(common * weight, most)")).alias("target"))


def draws(sources: DataFrame, shards: int) -> DataFrame:
    """Blocks drawn: ``number`` (of the source), ``index`` (of the block),
    ``draw`` and ``shard``.  ``sources`` has ``number``, ``n_blocks``, ``n_draws``."""
    groups = sources.where("n_draws > 0").select(
        "number", "n_blocks", "n_draws",
        F.explode(F.expr(f"sequence(0L, (n_draws - 1) DIV {DRAWS_AT_ONCE})")).alias("part"))
    # A group is one row here but thousands below, so groups must not be gathered in few tasks.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = groups.repartition(tasks, "number", "part").select("number", "n_blocks", F.explode(F.expr(
        f"sequence(part * {DRAWS_AT_ONCE}, least(n_draws, (part + 1) * {DRAWS_AT_ONCE}) - 1)")).alias("draw"))
    return each.selectExpr("number", f"{permuted('draw % n_blocks', 'n_blocks', 'number, draw DIV n_blocks')} AS index", "draw",
                           f"pmod(xxhash64(number, draw, 'shard'), {shards}) AS shard")


def permuted(index: str, size: str, key: str) -> str:
    """SQL for the place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1.

    A number of two digits in base b is permuted by adding a hash of one digit to the
    other, in turn.  With b just above the root of ``size``, few results are beyond
    ``size``; those are permuted again until they aren't, which keeps all places distinct."""
    def once(value: str) -> str:
        pair = f"struct({value} DIV b AS high, {value} % b AS low)"
        for i in range(ROUNDS):
            pair = (f"transform(array({pair}), p -> struct(p.low AS high, "
                    f"(p.high + pmod(xxhash64(p.low, {i}, {key}), b)) % b AS low))[0]")
        return f"transform(array({pair}), p -> p.high * b + p.low)[0]"
    again = f"aggregate(sequence(1, {MOST_AGAIN}), {once(f'({index})')}, (v, i) -> CASE WHEN v < {size} THEN v ELSE {once('v')} END)"
    return f"transform(array(CAST(sqrt({size}) AS BIGINT) + 1), b -> {again})[0]"


def mixed(sized: DataFrame, sources: DataFrame, block: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """``sized`` (``id``, ``source``, ``size`` and any others) with its place in
    its bin, ``start`` to ``stop``, and ``times``: how often each block of the
    bin is taken, with the shards it goes to."""
    bins = f"ceil((source_size + n_docs) / {BIN_WORDS})"
    binned = (with_small(sized, sources.withColumnRenamed("source", "of"), F.expr("source <=> of")).drop("of")
              .withColumn("bin", F.expr(f"pmod(xxhash64(id), greatest({bins}, 1))")))
    order = Window.partitionBy("number", "bin").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = binned.withColumn("stop", F.sum("size").over(order)).withColumn("start", F.expr("stop - size"))

    slim = with_small(sized.select("id", "source", "size"), sources.withColumnRenamed("source", "of"),
                      F.expr("source <=> of")).withColumn("bin", F.expr(f"pmod(xxhash64(id), greatest({bins}, 1))"))
    filled = (slim.groupBy("number", "bin").agg(F.sum("size").alias("words"))
              .withColumn("blocks", F.expr(f"CAST(ceil(words / {block}) AS BIGINT)")).where("blocks > 0")
              .withColumn("range", F.expr(f"bin DIV {RANGE_BINS}")).checkpoint())
    # Blocks are numbered within ranges of bins; those of the ranges before are added.
    upto = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    ranges = filled.groupBy("number", "range").agg(F.sum("blocks").alias("own")).select(
        "number", "range", (F.sum("own").over(upto("number", by="range")) - F.col("own")).alias("earlier"))
    filled = (filled.withColumn("before", F.sum("blocks").over(upto("number", "range", by="bin")) - F.col("blocks"))
              .join(ranges, ["number", "range"]).withColumn("before", F.expr("before + earlier"))
              .select("number", "bin", "words", "blocks", "before").checkpoint())
    per_source = filled.groupBy("number").agg(F.sum("blocks").alias("n_blocks"))
    wanted = (sources.join(per_source, "number")
              .withColumn("n_draws", F.expr("CAST(round(target * n_blocks / source_size) AS BIGINT)")))
    drawn = draws(wanted, shards).groupBy("number", "index").agg(
        F.count("*").cast("int").alias("times"), F.array_sort(F.collect_list("shard")).alias("shards"))
    blocks = filled.select("number", "bin", F.posexplode(F.expr("sequence(before, before + blocks - 1)")).alias("at", "index"))
    taken = (blocks.join(drawn, ["number", "index"], "left")
             .groupBy("number", "bin")
             .agg(F.array_sort(F.collect_list(F.expr("struct(at, coalesce(times, 0) AS times, shards)"))).alias("times")))
    return placed.join(taken, ["number", "bin"], "left")


SPAN = "sequence(start DIV {0}, (stop - 1) DIV {0})"


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, and how
    many output shards they go to."""
    checkpoint_dir(spark)
    sized = read_table(spark, root, "documents").selectExpr(
        "doc_id AS id", "source", f"{N_WORDS.format('text')} AS size").checkpoint()
    blocks, inside = SPAN.format(BLOCK_WORDS), f"least(stop, (i + 1) * {BLOCK_WORDS}) - greatest(start, i * {BLOCK_WORDS})"
    taken = f"aggregate({blocks}, 0L, (n, i) -> n + times[CAST(i AS INT)].times * ({inside}))"
    spread = f"size(array_distinct(flatten(transform({blocks}, i -> coalesce(times[CAST(i AS INT)].shards, array())))))"
    return mixed(sized, source_targets(sized).checkpoint()).selectExpr(
        "id AS doc_id", "size", "source_size", "target", f"CASE WHEN size > 0 THEN {taken} ELSE 0L END AS taken",
        f"CASE WHEN size > 0 THEN {spread} ELSE 0 END AS n_shards")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  length_col: str = "n_chars", shard_col: str | None = "shard") -> DataFrame:
    """The mix as documents: what an output shard takes of a text in one piece is
    a row, with the document's other columns and the shard as ``shard_col``; a
    text taken twice gives its words twice.

    Without ``shard_col`` the mix isn't dealt to shards, and blocks that follow
    each other in a text stay in one piece.  A column of ``docs`` with that name
    gives way to it."""
    checkpoint_dir(docs.sparkSession)
    text = f"row.`{text_col}`"
    sized = docs.select(F.struct("*").alias("row")).selectExpr(
        f"row.`{id_col}` AS id", f"row.`{source_col}` AS source", f"{N_WORDS.format(text)} AS size", "row")
    sources = source_targets(sized.select("source", "size")).checkpoint()
    blocks = SPAN.format(BLOCK_WORDS)
    has = "coalesce(times[CAST({0} AS INT)].times, 0) >= t"
    shard = "get(times[CAST({0} AS INT)].shards, t - 1)"
    # Neighbouring blocks are one piece where this is equal.
    same = shard if shard_col else f"({has})"
    first, last = f"i = start DIV {BLOCK_WORDS}", f"i = (stop - 1) DIV {BLOCK_WORDS}"
    starts = f"filter({blocks}, i -> {has.format('i')} AND ({first} OR NOT {same.format('i')} <=> {same.format('greatest(i - 1, 0)')}))"
    ends = f"filter({blocks}, i -> {has.format('i')} AND ({last} OR NOT {same.format('i')} <=> {same.format('least(i + 1, size(times) - 1)')}))"
    runs = (f"flatten(transform(sequence(1, {MOST}), t -> zip_with({starts}, {ends}, (a, b) -> struct("
            f"CAST(greatest(start, a * {BLOCK_WORDS}) - start AS INT) AS skip, "
            f"CAST(least(stop, (b + 1) * {BLOCK_WORDS}) - greatest(start, a * {BLOCK_WORDS}) AS INT) AS n, "
            f"{shard.format('a')} AS shard))))")
    # The words, each with the space behind it, are split off once per text.
    words = f"regexp_extract_all({text}, '[^{SPACE}]+[{SPACE}]*', 0)"
    cut = (f"flatten(transform(array({words}), w -> transform(runs, r -> "
           f"struct(array_join(slice(w, r.skip + 1, r.n), '') AS text, r.shard AS shard))))")
    pieces = (mixed(sized, sources).where("size > 0").selectExpr("row", "size", f"{runs} AS runs")
              .selectExpr("row", f"explode(CASE WHEN forall(runs, r -> r.n = size) THEN transform(runs, r -> "
                                 f"struct({text} AS text, r.shard AS shard)) "
                                 f"ELSE {cut} END) AS piece"))
    replaced = {text_col: F.col("piece.text"), length_col: F.length("piece.text").cast("bigint")}
    return pieces.select(*[replaced.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != shard_col],
                         *([F.col("piece.shard").alias(shard_col)] if shard_col else []))

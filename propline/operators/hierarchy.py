"""Roots of a parent-pointer hierarchy by pointer doubling.

Each node points to its parent, or to itself when the parent is NULL, itself
or unknown.  Doubling the pointers (``p <- p(p)``) reaches the end of every
chain in about log2 of the longest chain joins (never more than ceil(log2 n)),
however deep the chains are; no task ever holds more than one row per node.  Chains may end in a cycle: the minimum node id
seen along the doubled walk identifies the cycle by its smallest member.
Each level is checkpointed to cut the lineage the doubling would otherwise
grow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propline.sources.store import checkpoint_dir


def hierarchy_roots(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per node: ``root_id``, ``depth`` (links followed until the root is first
    reached) and ``group_size`` (nodes sharing the root).

    The root of a chain ending in a cycle of two or more nodes is the
    smallest id on the cycle."""
    checkpoint_dir(nodes.sparkSession)

    ids = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = ids.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    step = (ids.join(known, "parent", "left")
            .select("id", F.when(F.col("_known") & (F.col("parent") != F.col("id")), F.col("parent"))
                    .otherwise(F.col("id")).alias("p")))
    n = step.count()
    levels = max(1, math.ceil(math.log2(max(n, 2))))

    # Level k: p = node 2^k links ahead, m = smallest id among those 2^k nodes.
    lvl = step.select("id", "p", F.col("p").alias("m")).checkpoint()
    ptrs = [lvl.select("id", "p")]
    image = lvl.select("p").distinct().count()
    cycle_bound = None
    for k in range(1, levels + 1):
        nxt = lvl.select(F.col("id").alias("p"), F.col("p").alias("p2"), F.col("m").alias("m2"))
        lvl = (lvl.join(nxt, "p").select("id", F.col("p2").alias("p"), F.least("m", "m2").alias("m"))
               .checkpoint())
        ptrs.append(lvl.select("id", "p"))
        if cycle_bound is None:
            # The pointer image only shrinks; once it stops, the previous
            # level's pointers all sit on terminal nodes or cycles.  The
            # cycles are then among the image's nodes that do not point to
            # themselves, which bounds their length.
            now = lvl.select("p").distinct().count()
            if now == image:
                terminal = lvl.select(F.col("p").alias("id")).distinct()
                cycle_bound = terminal.join(step, "id").where(F.col("p") != F.col("id")).count()
            image = now
        if cycle_bound is not None and 2 ** k >= cycle_bound:
            break

    # Every walk has now reached its terminal node or cycle, and that node's
    # m covers the whole cycle.
    ends = lvl.select(F.col("id").alias("p"), F.col("m").alias("root_id"))
    root = lvl.join(ends, "p").select("id", "root_id").checkpoint()

    # Distance to the first arrival at the root, doubling again over the saved
    # pointer levels: d_{k+1}(x) = d_k(x), else 2^k + d_k(p_k(x)).
    dist = root.select("id", "root_id",
                       F.when(F.col("id") == F.col("root_id"), F.lit(0)).alias("d")).checkpoint()
    # Once every node has its distance, further levels change nothing.
    for k, ptr in enumerate(ptrs):
        if dist.where(F.col("d").isNull()).isEmpty():
            break
        ahead = dist.select(F.col("id").alias("p"), F.col("d").alias("d_ahead"))
        dist = (dist.join(ptr, "id").join(ahead, "p")
                .select("id", "root_id",
                        F.coalesce("d", F.lit(2 ** k) + F.col("d_ahead")).alias("d"))
                .checkpoint())

    sizes = dist.groupBy("root_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (dist.join(sizes, "root_id")
            .select(F.col("id").alias(id_col), "root_id", F.col("d").cast("int").alias("depth"),
                    "group_size"))

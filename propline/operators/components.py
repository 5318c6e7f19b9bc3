"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propline.sources.store import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Per linked ``node`` the smallest node reachable, as ``root``.

    ``links`` has the columns ``a`` and ``b``.  Rounds alternate between
    hanging each node's larger neighbours and its smaller neighbours under the
    smallest one, until only stars are left; each round is checkpointed.  The minima
    are pre-aggregated and written before they are joined, so that Spark can split
    the rows of a node with very many neighbours."""
    checkpoint_dir(links.sparkSession)
    tree = links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    before = None
    while True:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low").checkpoint()
        # Larger neighbours go under the smallest neighbour ...
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.checkpoint()
        # ... then smaller ones, with the node itself.
        low = large.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        tree = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low).distinct().checkpoint())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                tree.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now

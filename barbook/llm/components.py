"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the lowest of itself and its partners ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest(down)
    return down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of the links (a, b): the root is the lowest node that it reaches.

    A node without links isn't listed. Each step sums up a node's links before they
    are shuffled, so a node may have any number of them; no step depends on the order
    of rows.
    """
    proper = lambda rows: rows.where("a != b").distinct()
    now, before = stored(proper(edges), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before, now = mark, stored(proper(_small_star(proper(_large_star(now)))), "links")

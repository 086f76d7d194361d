"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is the smallest node reachable.

    Alternating star contraction: each pass hangs every neighbour of a node under the smallest node that it can see,
    until only stars are left. The number of passes grows with the logarithm of the longest chain. Minima are taken
    by aggregation, and joins back to a node with very many links are split by Spark.
    """
    edges = saved(_oriented(links.select("a", "b")))
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each larger neighbour of a node under the node's smallest neighbour, or under the node itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _oriented(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(low.select("a", F.col("low").alias("b"))))

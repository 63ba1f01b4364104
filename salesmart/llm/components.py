"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node.

    Alternates large and small stars: each step ties a node's neighbours to the smallest of them,
    until every component is one star. A step is an aggregation and a join, so no
    node's neighbours need to fit in one task.
    """
    edges = cut_lineage(_down(edges))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Keep each node tied to its smallest neighbour, so that no part comes loose.
        tied = least.where("low < a").select("a", F.col("low").alias("b"))
        edges = _down(large.unionByName(tied))
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        small = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(_down(small.unionByName(least.select("a", F.col("low").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.frames import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node if that is smaller."""
    both = edges.union(edges.select("other", "node"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = both.join(smallest, "node").where("other > node")
    return larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    smaller = edges.join(smallest, "node").where("other > least").select(F.col("other").alias("node"), "least")
    return smaller.union(smallest.select("node", "least")).toDF("node", "other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (its first two columns) but the smallest of each component: ``node``, ``component``.

    ``component`` is the smallest node that can be reached. Loops and repeated edges
    change nothing; edges with a null end are left out. Each pair of steps is stored,
    so a lost executor costs one step at most.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    ends = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges = stored(ends.where("node > other"), "edges")  # both ends are the same where one is null
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "stars")
    return edges.select("node", F.col("other").alias("component"))

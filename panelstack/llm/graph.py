"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstack.llm.store import keep


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie each node's neighbours (only the smaller ones, or only the larger ones) to its smallest neighbour."""
    pairs = edges if smaller_only else _both_ways(edges)
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = pairs.join(least, "a")
    if smaller_only:
        tied = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    else:
        tied = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node of an edge.

    ``edges`` has two columns of one type, in any order and direction; null
    ends and loops are ignored. Alternating stars need about log(n) rounds, and
    each round shuffles no more rows than there are edges. A node with very
    many neighbours is reduced to its minimum before the shuffle.
    """
    first, second = (F.col(name) for name in edges.columns)
    edges = edges.where(first != second).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = keep(edges.distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = keep(_star(_star(edges, smaller_only=False), smaller_only=True), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())

"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle


def _to_least(edges: DataFrame, purpose: str) -> DataFrame:
    """Every edge ``(a, b)`` with the least ``b`` of its ``a``, and ``a`` itself, as ``least``.

    The minima are stored first: both sides of the join are then plain shuffles, which
    adaptive execution splits where one node has very many edges.
    """
    least = settle(edges.groupBy("a").agg(F.min("b").alias("least")), purpose)
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the least node it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the least node it knows. The edges shrink to one star per component
    in a number of rounds that grows with the logarithm of its size. An empty table gives an
    empty table; loops and repeated edges change nothing.
    """
    edges = settle(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both, "least").where("b > a").select(F.col("b").alias("a"),
                                                               F.col("least").alias("b"))
        large = settle(large.where("a <> b").distinct(), "edges")
        small = _to_least(large, "least")
        small = small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))
        edges = settle(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())

"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.operators.joins import checkpointed


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of an undirected edge list ``(a, b)`` with the smallest id in its component.

    Every round first links the larger neighbours of each vertex to its
    smallest neighbour, then its smaller ones.  Paths shorten by a factor each
    round, so the number of rounds grows with the logarithm of the longest one.
    The loop ends when a round changes nothing; each vertex then has one edge,
    to its label.  Edges with a null end or equal ends link nothing; their
    vertices appear only if another edge holds them.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = checkpointed(edges)
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        others = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(others.union(smallest).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    labels = edges.select(F.col("a").alias("v"), F.col("b").alias("label"))
    return labels.union(edges.select("b", "b").distinct())

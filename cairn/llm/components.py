"""Connected components by alternating large-star and small-star steps.

Both steps replace edges by edges to the smallest neighbour, found with an
aggregate and a join, so no task ever holds a node's neighbours and the
number of edges never grows. The steps end in one star per component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.stores import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to its smallest neighbour
    (or the node itself). ``edges`` have a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with ``edges`` (a, b): one row per node that
    is not the smallest of its component, with ``component``, the smallest
    node that it reaches. Loops, repeated and reversed edges do no harm;
    edges with a null end are ignored."""
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before, now = None, _state(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)), "edges")
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

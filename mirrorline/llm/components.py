"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step towards stars: link a node's neighbours to the smallest node around it.

    The large step links the neighbours above a node, the small one the node
    and its neighbours below it.
    """
    directed = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        directed = directed.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = directed.join(least, "u")
    if large:
        linked = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node on an edge (``a``, ``b``).

    Alternates large-star and small-star steps until the edges no longer
    change, which takes a number of steps near the logarithm of the longest
    chain. Loops and repeated edges change nothing; a node whose only edges are
    loops is not returned.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = written(_star(_star(edges, large=True), large=False), label)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

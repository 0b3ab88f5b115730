"""Connected components of a link table, by alternating star contraction.

Each round points every node's larger neighbours at its smallest one, then
every node and its smaller neighbours at the smallest of them, until each
component is a star around its smallest node. Rounds grow with the logarithm
of the longest chain. All work is aggregations and joins on narrow rows; the
adjacency of a node is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from techpulse.llm.tables import Scratch


def _point_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """For every node u take m, the smallest of u and its neighbours, and link
    u's other neighbours to m: the larger ones, or u and the smaller ones."""
    if both_ways:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label the linked nodes with the smallest node of their component.

    ``links`` has columns ``a`` and ``b`` (bigint), in any order, repeats and
    loops allowed; a link with a null end is ignored. Returns ``node`` and
    ``component`` for every node that has a link to another one; a component's
    smallest node is in it too.
    """
    edges = scratch.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        new = scratch.save(_point_to_smallest(_point_to_smallest(edges, True), False))
        scratch.drop(edges)
        edges = new
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

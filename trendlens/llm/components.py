"""Connected components of a graph whose edges are rows, by alternating star operations.

Each round points every node's larger neighbours at its smallest neighbour
(large star), then does the same for smaller neighbours (small star), until
every component is one star around its smallest node. All state stays in
stored tables, and a hub's edges are only ever grouped by a minimum, so no
task holds a whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.storage import store_table


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star operation on edges (node, other), node > other."""
    if larger:
        pairs = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        pairs = edges
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node"), F.least("node", "least").alias("least"))
    moved = pairs.where(F.col("other") > F.col("node")) if larger else pairs
    moved = moved.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not larger:
        moved = moved.unionByName(least.select("node", F.col("least").alias("other")))
    return moved.where(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a bigint, b bigint) but each component's smallest.

    component is the smallest node that can be reached. Edges with a null
    end or from a node to itself have no effect.
    """
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    before, stars = None, store_table(pairs, "components")
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("other").alias("component"))
        before, stars = state, store_table(_star(_star(stars, True), False), "components")

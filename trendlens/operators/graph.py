"""Ranking countries by how much they lead trends, by PageRank.

The graph is built with Spark from the per-video first trending dates
(`trend_propagation`): its nodes are countries and its edges country pairs,
so it has at most MAX_COUNTRIES nodes and MAX_COUNTRIES squared edges
however much data produced it. That bounded edge list (checked) is the only
thing brought to the driver, where the power iteration runs on a dense
matrix; the scores go back out as a small DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.dimension import MAX_COUNTRIES

DAMPING = 0.85


def pagerank(nodes: list[str], edges: list[tuple[str, str, float]], damping: float = DAMPING,
             tol: float = 1e-12, max_iter: int = 1000) -> dict[str, float]:
    """PageRank of a weighted directed graph; dangling nodes spread evenly over all nodes."""
    n = len(nodes)
    if n == 0:
        return {}
    index = {c: i for i, c in enumerate(nodes)}
    w = np.zeros((n, n))
    for src, dst, weight in edges:
        w[index[src], index[dst]] += weight
    out = w.sum(axis=1)
    dangling = out == 0
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=~dangling[:, None])
    score = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        nxt = (1 - damping) / n + damping * (score @ trans + score[dangling].sum() / n)
        done = np.abs(nxt - score).sum() < tol
        score = nxt
        if done:
            break
    score = score / score.sum()
    return {c: float(score[index[c]]) for c in nodes}


def country_lead_rank(propagation: DataFrame, countries: DataFrame) -> DataFrame:
    """Countries scored by PageRank over edges to_country -> from_country weighted by n_videos."""
    spark = propagation.sparkSession
    node_rows = countries.select("country").distinct().limit(MAX_COUNTRIES + 1).collect()
    if len(node_rows) > MAX_COUNTRIES:
        raise ValueError(f"more than {MAX_COUNTRIES} countries")
    nodes = sorted(r["country"] for r in node_rows)
    edge_rows = propagation.select("to_country", "from_country", "n_videos").collect()
    scores = pagerank(nodes, [(r[0], r[1], float(r[2])) for r in edge_rows])
    schema = T.StructType([T.StructField("country", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    scored = spark.createDataFrame(sorted(scores.items()), schema)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("country")))
    return scored.select("country", "score", rank.alias("rank"))

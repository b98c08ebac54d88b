"""Distributed analysis of daily trending-video snapshots on Spark.

The package turns raw per-country snapshot exports and nested category
documents into a typed video table and answers questions about it
(engagement correlation, category and publish-hour counts, leaderboards,
tag-word frequencies, trends across countries) entirely with DataFrame
operations, so every step scales out with the cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

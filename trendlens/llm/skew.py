"""Joining rows to groups of which some may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], n: str, total: int) -> DataFrame:
    """`rows` joined to `groups` (one row per `keys`) where `n` counts a group's rows, of `total` in all.

    Fewer than SHARE groups can hold over 1/SHARE of the rows each. These are
    broadcast, so their rows stay where they are; all others are dealt out by
    key. Both inputs are read twice and should be stored.
    """
    large = F.col(n) * SHARE > total
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, keys).unionByName(
        rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti").join(groups.where(~large), keys))

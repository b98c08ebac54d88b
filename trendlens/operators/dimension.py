"""Joining small dimension tables to large fact tables.

A broadcast hash join avoids shuffling the fact side, but it is only safe
when the dimension is known to be small. `broadcast_if_bounded` counts the
dimension first (a cheap job on a small table) and broadcasts it only under
a row bound; past the bound the join is left to Catalyst and adaptive
execution, which pick a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Category lookups hold a few dozen ids per country, and stop lists a few
# hundred words; 100,000 rows of a few short strings stay far below the
# default broadcast size.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_bounded(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Marks `dim` for broadcast if it has at most `max_rows` rows."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


# Country codes are two ASCII letters, so a table keyed by country alone
# has at most 26 * 26 rows.
MAX_COUNTRIES = 26 * 26


def broadcast_per_country(per_country: DataFrame) -> DataFrame:
    """Broadcasts a table with one row per two-letter country code.

    Such a table can never exceed MAX_COUNTRIES rows, so no count is needed.
    """
    return F.broadcast(per_country)

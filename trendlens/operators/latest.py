"""Keeping one latest snapshot per video.

`latest_per_key` filters on `row_number() == 1` over a window partitioned by
the key. Catalyst plans this with a partial WindowGroupLimit before the
shuffle, so each map task forwards at most one row per key: a video that
trends everywhere every day (a third of all rows, say) still sends one row
per task, not all of its rows, to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import parsing as P
from trendlens.operators.prepare import PREPARED_COLUMNS

# Which snapshot of a video is the latest: newest publish time, then newest
# trending day, then most views, each with nulls lowest; then the smallest
# country, then the remaining columns ascending, so the choice never
# depends on row order.
def latest_order() -> list[Column]:
    return [
        F.col("publish_time").desc_nulls_last(),
        F.col("trending_date").desc_nulls_last(),
        F.col("views").desc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ] + [
        F.col(c).asc_nulls_last()
        for c in ["title", "channel_title", "category_id", "category", "tags",
                  "likes", "dislikes", "comment_count", "thumbnail_link"]
    ]

VIDEO_COLUMNS = ["video_id", "country", "trending_date", "title", "channel_title",
                 "category_id", "category", "publish_time", "tags", "views", "likes",
                 "dislikes", "comment_count", "thumbnail_link", "likes_ratio",
                 "dislikes_ratio", "publish_date", "publish_clock", "publish_hour"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """The first row of each `keys` group under `order` (by default `latest_order()`)."""
    w = Window.partitionBy(*keys).orderBy(*(order or latest_order()))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def add_publish_parts(df: DataFrame) -> DataFrame:
    """Adds publish_date, publish_clock and publish_hour from the UTC wall time."""
    return df.withColumns({
        "publish_date": P.publish_date("publish_time"),
        "publish_clock": P.publish_clock("publish_time"),
        "publish_hour": P.publish_hour("publish_time"),
    })


def build_video_table(prepared: DataFrame) -> DataFrame:
    """One row per video_id across countries: the table every analysis reads."""
    latest = latest_per_key(prepared.select(*PREPARED_COLUMNS), ["video_id"])
    return add_publish_parts(latest).select(*VIDEO_COLUMNS)


def country_latest_videos(prepared: DataFrame) -> DataFrame:
    """One row per (country, video_id), chosen within the country."""
    latest = latest_per_key(prepared.select(*PREPARED_COLUMNS), ["country", "video_id"])
    cols = ["country", "video_id"] + [c for c in VIDEO_COLUMNS if c not in ("country", "video_id")]
    return add_publish_parts(latest).select(*cols)


def video_table_changes(prepared: DataFrame) -> DataFrame:
    """What each day's load changed in the video table, from prepared snapshots with their `load_date`.

    One row per load date and video whose row is new or differs from that of
    the day before: load_date, change (insert or update), changed (the
    columns that differ) and the new row. Rows without a load date are left
    out. A video first comes down to its best row per load date; the table's
    row changes on dates whose best row ranks before all earlier ones.
    """
    best = latest_per_key(prepared.where("load_date is not null"), ["video_id", "load_date"])
    by_date = Window.partitionBy("video_id").orderBy("load_date")
    # Rows of one rank are equal in every column.
    ranked = best.withColumn("_rank", F.rank().over(Window.partitionBy("video_id").orderBy(*latest_order())))
    earlier = F.min("_rank").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    new = ranked.withColumn("_earlier", earlier).where("_earlier is null or _rank < _earlier")
    rows = add_publish_parts(new).select("load_date", *VIDEO_COLUMNS)
    rows = rows.withColumn("_before", F.lag(F.struct(*VIDEO_COLUMNS)).over(by_date))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in VIDEO_COLUMNS]
    first = F.col("_before").isNull()
    return rows.select(
        "load_date", F.when(first, "insert").otherwise("update").alias("change"),
        F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed"),
        *VIDEO_COLUMNS)

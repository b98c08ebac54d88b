"""What was known when a video first trended, and what bears on how long it trends."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_per_country
from trendlens.operators.latest import latest_per_key
from trendlens.sources.storage import store_table


def _earlier_videos(firsts: DataFrame, column: str) -> DataFrame:
    """Per country, value of `column` and day: how many videos first trended there on earlier days, and their mean views.

    Videos are added up by day first, so the running sums see one row per day however many videos share a value.
    """
    by_day = firsts.groupBy("country", column, "first_date").agg(
        F.count(F.lit(1)).alias("n"), F.count("views").alias("n_views"), F.sum("views").alias("views"))
    earlier = Window.partitionBy("country", column).orderBy("first_date").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.try_divide(F.sum("views").over(earlier), F.sum("n_views").over(earlier))
    return by_day.select("country", column, "first_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_videos"),
                         mean.alias("_mean_views"))


def trend_training_table(prepared: DataFrame) -> DataFrame:
    """One row per video and country: what was known on its first trending day, and how many days it trended.

    Everything but n_days and ended comes from that day or earlier ones, so a
    model trained on the table learns nothing that a forecast could not know.
    `ended` is false if the video trended on the country's last day.
    """
    keys = ["country", "video_id"]
    dated = prepared.where("trending_date is not null").select(
        *keys, "trending_date", "publish_time", "channel_title", "category", "views", "likes_ratio")
    first = latest_per_key(dated, keys, [
        F.col("trending_date"), F.col("views").desc_nulls_last(), F.col("publish_time").desc_nulls_last(),
        *(F.col(c).asc_nulls_last() for c in ("channel_title", "category", "likes_ratio"))])
    spans = dated.groupBy(*keys).agg(F.count_distinct("trending_date").alias("n_days"), F.max("trending_date").alias("last_date"))
    # A video has one row per country, so its rank among them counts the countries before.
    countries = F.rank().over(Window.partitionBy("video_id").orderBy("first_date")) - 1
    firsts = store_table(first.withColumnRenamed("trending_date", "first_date").join(spans, keys)
                         .withColumn("countries_before", countries.cast("bigint")), "first-trending-days")
    channels = _earlier_videos(firsts, "channel_title").withColumnsRenamed(
        {"_videos": "channel_videos", "_mean_views": "channel_mean_views"})
    categories = _earlier_videos(firsts, "category").drop("_videos").withColumnRenamed("_mean_views", "category_mean_views")
    last_days = firsts.groupBy("country").agg(F.max("last_date").alias("_last_day"))
    return (firsts.join(channels, ["country", "channel_title", "first_date"])
            .join(categories, ["country", "category", "first_date"])
            .join(broadcast_per_country(last_days), "country")
            .select(*keys, "first_date", "channel_title", "category", "views", "likes_ratio", "countries_before",
                    "channel_videos", "channel_mean_views", "category_mean_views", "n_days",
                    (F.col("last_date") < F.col("_last_day")).alias("ended")))


def trending_time_effects(videos: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """How publish hour, weekday, category and like ratio each bear on the logarithm of a video's days on the list.

    A linear model with all of them at once, fitted by least squares plus the
    sum of the squared effects, which makes the effects unique. Spark adds up
    the sums of each combination of hour, weekday and category. These cells,
    168 per category title at most whatever the number of videos, are all
    that the equations need.
    """
    factors = ["publish_hour", "weekday", "category"]
    schema = "factor string, level string, n_videos bigint, effect double"
    measured = videos.where("publish_time is not null and likes_ratio is not null").select(
        "video_id", F.col("publish_hour").cast("string").alias("publish_hour"),
        (F.weekday("publish_date") + 1).cast("string").alias("weekday"), "category", (F.col("likes_ratio") * 100).alias("x"))
    rows = measured.join(lifecycle.select("video_id", F.ln("n_trending_days").alias("y")), "video_id")
    cells = rows.groupBy(*factors).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy")).orderBy(*factors).collect()
    if not cells:
        return videos.sparkSession.createDataFrame([], schema)

    levels = [("all", "constant"), ("likes_ratio", "slope"),
              *sorted({(f, c[f]) for c in cells for f in factors})]
    place = {level: i for i, level in enumerate(levels)}
    left, right, counts = np.eye(len(levels)), np.zeros(len(levels)), np.zeros(len(levels), dtype=int)
    left[0, 0] = 0  # the constant may be of any size
    for c in cells:
        held = [0, *(place[f, c[f]] for f in factors)]
        left[np.ix_(held, held)] += c["n"]
        left[1, held] += c["x"]
        left[held, 1] += c["x"]
        left[1, 1] += c["xx"]
        right[held] += c["y"]
        right[1] += c["xy"]
        counts[[1, *held]] += c["n"]
    effects = np.linalg.solve(left, right)
    return videos.sparkSession.createDataFrame(
        [(*level, int(n), float(e)) for level, n, e in zip(levels, counts, effects)], schema)

"""Approximate answers for dashboards: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), whose sketches
are merged map-side, so a hot group costs one small sketch per task. Small
groups, where a sketch is least reliable, are recounted exactly: a group
whose estimate is below `exact_below` is known to be small, so recounting
its distinct values touches little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.operators.terms import tag_term_counts

# Groups whose sketch estimate falls below this are counted exactly. With a
# relative error of 1%, a group of 100 or more values never estimates below 200.
EXACT_BELOW = 200


def approx_distinct(df: DataFrame, keys: list[str], value: str, name: str,
                    rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per `keys` group, an estimate of distinct non-null `value`s, exact for small groups."""
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = (
        df.join(broadcast_if_bounded(small), keys, "left_semi")
        .where(F.col(value).isNotNull())
        .select(*keys, value).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias(name)
    )


def approx_distinct_videos_per_day(prepared: DataFrame) -> DataFrame:
    dated = prepared.where(F.col("trending_date").isNotNull())
    return approx_distinct(dated, ["country", "trending_date"], "video_id", "approx_videos")


def approx_distinct_channels(prepared: DataFrame) -> DataFrame:
    dated = prepared.where(F.col("trending_date").isNotNull()).withColumn(
        "month", F.trunc("trending_date", "month")
    )
    return approx_distinct(dated, ["country", "month"], "channel_title", "approx_channels", rsd=0.02)


def approx_like_ratio_quantiles(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: quartiles and the 95th percentile of likes_ratio, by a mergeable sketch.

    `percentile_approx` keeps a bounded summary per group (its size grows
    with `accuracy`, not with the group), and every answer is a value that
    occurs in the data, within rank n / accuracy of the exact quantile.
    """
    q = F.percentile_approx("likes_ratio", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = videos.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count("likes_ratio").alias("_n"),
        q.alias("_q"),
    ).where(F.col("_n") > 0)
    return agg.select(
        "category", "n_videos",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )


def approx_frequent_tag_terms(videos: DataFrame, stop_terms: DataFrame,
                              support: float = 0.001) -> DataFrame:
    """Tag words whose share of all word occurrences is at least `support`.

    Counting is one partially aggregated pass over the words (map-side
    combining absorbs hot words), so approx_n is the exact count; the total
    is a scalar subquery over the per-term counts, evaluated once.
    """
    counts = tag_term_counts(videos, stop_terms)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select(
        "term", F.col("n").alias("approx_n")
    )

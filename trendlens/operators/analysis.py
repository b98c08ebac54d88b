"""Questions answered over the video table.

All answers are aggregations with map-side partial aggregation or
distributed top-k (`orderBy` next to `limit`), so hot categories, hours or
channels are combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.parsing import flag_set
from trendlens.functions.text import all_letters_upper, has_non_latin_letter, normalized_title
from trendlens.operators.categories import attach_category
from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.operators.ordering import exact_medians, with_global_position

ENGAGEMENT_MEASURES = ["views", "likes", "dislikes", "comment_count", "likes_ratio", "dislikes_ratio"]
DISPLAY_COLUMNS = ["thumbnail_link", "title", "views", "likes_ratio", "dislikes_ratio", "category"]


def correlation_matrix(df: DataFrame, columns: list[str] = ENGAGEMENT_MEASURES,
                       group_by: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of `columns`, nulls skipped pair by pair.

    Each row is unpivoted into one (pair, x, y) row per unordered pair, and
    one groupBy computes the co-moments with `regr_sxy`, `regr_sxx` and
    `regr_syy` (numerically stable, over rows where both values are present),
    partially aggregated in every task. Three small aggregates keep the
    generated code compact, where one aggregate per pair would not. r is
    null for fewer than two rows or a constant column; the mirrored half
    reuses the computed half, so r(x, y) = r(y, x) exactly. With `group_by`,
    one matrix per group; without it, all pairs are returned even for an
    empty input.
    """
    keys = group_by or []
    pairs = list(combinations_with_replacement(columns, 2))
    unpivoted = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pair"), F.col(x).cast("double").alias("_x"),
                 F.col(y).cast("double").alias("_y"))
        for i, (x, y) in enumerate(pairs)
    ])))
    paired = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    moments = unpivoted.groupBy(*keys, "_pair").agg(
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.regr_syy("_y", "_x").alias("_syy"),
        # Rounding can leave a constant column with a tiny variance.
        (F.min(F.when(paired, F.col("_x"))) < F.max(F.when(paired, F.col("_x")))).alias("_x_varies"),
        (F.min(F.when(paired, F.col("_y"))) < F.max(F.when(paired, F.col("_y")))).alias("_y_varies"),
    )
    spark = df.sparkSession
    cells = spark.createDataFrame(
        [(i, x, y, x == y) for i, (x, y) in enumerate(pairs)]
        + [(i, y, x, False) for i, (x, y) in enumerate(pairs) if x != y],
        "_pair int, col_x string, col_y string, _diag boolean",
    )
    raw_r = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    # Clamp rounding overshoot into [-1, 1]; greatest/least would turn a null into a bound.
    clamped = F.when(raw_r.isNotNull(), F.least(F.greatest(raw_r, F.lit(-1.0)), F.lit(1.0)))
    r = F.when(F.col("_x_varies") & F.col("_y_varies"), F.when(F.col("_diag"), F.lit(1.0)).otherwise(clamped))
    if keys:
        joined = moments.join(F.broadcast(cells), "_pair")
    else:
        joined = cells.join(F.broadcast(moments), "_pair", "left")
    return joined.select(*keys, "col_x", "col_y", r.alias("r"))


def count_by(df: DataFrame, keys: list[str], name: str = "n_videos") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def category_counts(videos: DataFrame) -> DataFrame:
    """Videos per category title (exact text); ids sharing a title count together."""
    return count_by(videos, ["category"])


def publish_hour_counts(videos: DataFrame) -> DataFrame:
    """Videos per UTC publish hour; unparsed times form one null-hour row."""
    return count_by(videos, ["publish_hour"])


def category_publish_hour_profile(videos: DataFrame) -> DataFrame:
    """Per category title, the share of its videos published in each UTC hour.

    One row per (category, publish_hour) held by a video; unparsed times
    form a null-hour row, so each category's shares sum to 1. The window
    that totals a category runs over at most 25 pre-counted rows.
    """
    counts = count_by(videos, ["category", "publish_hour"])
    total = F.sum("n_videos").over(Window.partitionBy("category"))
    return counts.select("category", "publish_hour", "n_videos",
                         (F.col("n_videos") / total).alias("share"))


def top_k(videos: DataFrame, metric: str, k: int = 10, columns: list[str] = DISPLAY_COLUMNS,
          rank_name: str = "rank") -> DataFrame:
    """The k rows with the largest `metric` (nulls last), ties by smaller video_id.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows.
    The rank is numbered over those k rows only.
    """
    order = [F.col(metric).desc_nulls_last(), F.col("video_id").asc()]
    best = videos.select("video_id", *dict.fromkeys([metric] + columns)).orderBy(*order).limit(k)
    ranked = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, "video_id", *columns)


def top_by_like_ratio(videos: DataFrame, k: int = 10) -> DataFrame:
    return top_k(videos, "likes_ratio", k)


def top_by_views(videos: DataFrame, k: int = 10) -> DataFrame:
    return top_k(videos, "views", k)


def exclude_category(videos: DataFrame, category: str) -> DataFrame:
    """Leaves out videos whose category equals `category` exactly; null categories stay."""
    return videos.where(~F.col("category").eqNullSafe(F.lit(category)))


def only_category(videos: DataFrame, category: str) -> DataFrame:
    return videos.where(F.col("category") == F.lit(category))


def top_per_group(df: DataFrame, keys: list[str], metric: str, columns: list[str],
                  k: int = 10) -> DataFrame:
    """Per group, the k rows with the largest `metric`, ties by smaller video_id.

    `rank() <= k` plans a partial WindowGroupLimit before the shuffle, so a
    hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(metric).desc_nulls_last(), F.col("video_id").asc())
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "video_id", *columns)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its type name, the row count and its non-null count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t).alias("data_type"),
            F.col("_rows").alias("n_rows"),
            F.col(f"_nn{i}").alias("n_non_null"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def videos_ranked_by_views(videos: DataFrame) -> DataFrame:
    """The whole video table in view order with a gapless position.

    The position comes from a distributed sort, not from a single-task window.
    """
    order = [F.col("views").desc_nulls_last(), F.col("video_id").asc()]
    cols = ["video_id", "title", "channel_title", "category", "views", "likes_ratio"]
    ranked = with_global_position(videos.select(*cols), order, "position")
    return ranked.select("position", *cols)


def channel_summary(videos: DataFrame) -> DataFrame:
    """Per channel title (exact text): volume, reach and reception."""
    return videos.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").alias("total_views"),
        F.avg("likes_ratio").alias("mean_likes_ratio"),
        F.countDistinct("category").alias("n_categories"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def with_share(df: DataFrame, count: str, keys: list[str], name: str = "share") -> DataFrame:
    """Adds count / total of `count` within `keys` (all rows if empty).

    Used on aggregated results only, so each window holds at most one row
    per distinct value of the grouping.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn(name, F.col(count) / F.sum(count).over(w))


def publish_weekday_hour_counts(videos: DataFrame) -> DataFrame:
    """Videos by UTC weekday (1 Monday to 7 Sunday) and hour of publishing."""
    counted = (
        videos.where(F.col("publish_time").isNotNull())
        .select((F.weekday("publish_date") + 1).alias("weekday"), "publish_hour")
        .groupBy("weekday", "publish_hour")
        .agg(F.count(F.lit(1)).alias("n_videos"))
    )
    return with_share(counted, "n_videos", [])


def category_engagement_summary(videos: DataFrame) -> DataFrame:
    """Per category: counts, exact medians, mean comments and total views.

    The three measures are unpivoted into (category, measure, value) rows so
    one distributed sort yields all three medians.
    """
    measures = ["views", "likes_ratio", "dislikes_ratio"]
    base = videos.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.avg("comment_count").alias("mean_comment_count"),
        F.sum("views").alias("total_views"),
    )
    long = videos.select(
        "category",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])),
    )
    med = exact_medians(long, ["category", "measure"], "value", "median")
    wide = med.groupBy("category").pivot("measure", measures).agg(F.first("median"))
    return base.join(wide, "category", "left").select(
        "category", "n_videos",
        F.col("views").alias("median_views"),
        F.col("likes_ratio").alias("median_likes_ratio"),
        F.col("dislikes_ratio").alias("median_dislikes_ratio"),
        "mean_comment_count", "total_views",
    )


def engagement_outliers(videos: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Videos whose like ratio has a robust z-score of at least `threshold` in its category.

    z = (x - median) / (1.4826 * MAD), with the median and the median
    absolute deviation computed exactly per category.
    """
    vals = videos.select("video_id", "category", "likes_ratio").where(
        F.col("likes_ratio").isNotNull() & F.col("category").isNotNull()
    )
    med = exact_medians(vals, ["category"], "likes_ratio", "median_ratio")
    dev = vals.join(broadcast_if_bounded(med), "category").withColumn(
        "abs_dev", F.abs(F.col("likes_ratio") - F.col("median_ratio"))
    )
    mad = exact_medians(dev, ["category"], "abs_dev", "mad")
    scored = dev.join(broadcast_if_bounded(mad), "category").withColumn(
        "z",
        F.when(F.col("mad") != 0,
               (F.col("likes_ratio") - F.col("median_ratio")) / (F.lit(1.4826) * F.col("mad"))),
    )
    return scored.where(F.abs("z") >= threshold).select(
        "video_id", "category", "likes_ratio", "median_ratio", "z"
    )


def reupload_candidates(videos: DataFrame) -> DataFrame:
    """Groups of different video ids sharing a channel and a normalized title.

    The normalized title is trimmed, lower-cased, white-space runs collapsed
    to one space, in Unicode NFC.
    """
    norm = normalized_title("title")
    grouped = videos.select("channel_title", norm.alias("norm_title"), "video_id", "publish_time").groupBy(
        "channel_title", "norm_title"
    ).agg(
        F.countDistinct("video_id").alias("n_videos"),
        F.array_sort(F.collect_set("video_id")).alias("video_ids"),
        F.min("publish_time").alias("first_publish"),
    )
    return grouped.where("n_videos >= 2").select(
        "channel_title", "norm_title", "n_videos", "video_ids", "first_publish"
    )


def title_script_share(country_videos: DataFrame) -> DataFrame:
    """Per country: titles using a non-Latin script, and titles written all in capitals."""
    return country_videos.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count(F.when(has_non_latin_letter("title"), F.lit(1))).alias("n_non_latin"),
        F.count(F.when(all_letters_upper("title"), F.lit(1))).alias("n_upper_titles"),
    ).select(
        "country", "n_videos", "n_non_latin",
        (F.col("n_non_latin") / F.col("n_videos")).alias("share"),
        "n_upper_titles",
    )


def disabled_engagement_share(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country and category: videos with comments or ratings off, or flagged as removed.

    A (country, video) carries a flag if any of its categorised rows sets it;
    it then counts under every category its rows carry. The first groupBy
    folds a video's rows (a hot video's rows are combined map-side), the
    second counts videos per (country, category).
    """
    rows = attach_category(
        raw.select("country", "video_id", "category_id", "comments_disabled",
                   "ratings_disabled", "video_error_or_removed"),
        lookup,
    ).where(F.col("category").isNotNull())
    per_video = rows.groupBy("country", "video_id").agg(
        F.collect_set("category").alias("categories"),
        F.bool_or(flag_set("comments_disabled")).alias("c"),
        F.bool_or(flag_set("ratings_disabled")).alias("r"),
        F.bool_or(flag_set("video_error_or_removed")).alias("x"),
    )
    return (
        per_video.select("country", F.explode("categories").alias("category"), "c", "r", "x")
        .groupBy("country", "category")
        .agg(
            F.count(F.lit(1)).alias("n_videos"),
            F.count(F.when(F.col("c"), F.lit(1))).alias("n_comments_disabled"),
            F.count(F.when(F.col("r"), F.lit(1))).alias("n_ratings_disabled"),
            F.count(F.when(F.col("x"), F.lit(1))).alias("n_removed"),
        )
    )

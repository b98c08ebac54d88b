"""Per-day views of the trending lists: one snapshot per video, country and day.

Everything here starts from `daily_snapshots`, which keeps one prepared row
per (country, video_id, trending_date). Those keys are bounded by the days
a video trends, so windows partitioned by (country, video_id) stay small
even for a video that trends everywhere every day: its rows are spread
over one window partition per country, each holding at most one row per
calendar day. Cross-country work groups by video_id, whose groups hold at
most one row per country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_per_country
from trendlens.operators.latest import latest_per_key
from trendlens.operators.prepare import PREPARED_COLUMNS

DAILY_KEY = ["country", "video_id", "trending_date"]

# Which prepared row stands for a video on one day in one country: the most
# views, then the latest publish time (nulls lowest), then the remaining
# columns ascending so the choice never depends on row order.
def daily_order() -> list[Column]:
    return [
        F.col("views").desc_nulls_last(),
        F.col("publish_time").desc_nulls_last(),
    ] + [
        F.col(c).asc_nulls_last()
        for c in ["title", "channel_title", "category_id", "category", "tags", "likes",
                  "dislikes", "comment_count", "thumbnail_link"]
    ]


def daily_snapshots(prepared: DataFrame) -> DataFrame:
    """One prepared row per (country, video_id, trending_date); undated rows are left out."""
    dated = prepared.select(*PREPARED_COLUMNS).where(F.col("trending_date").isNotNull())
    return latest_per_key(dated, DAILY_KEY, daily_order())


def _pair_window() -> Window:
    return Window.partitionBy("country", "video_id").orderBy("trending_date")


def daily_view_gains(daily: DataFrame) -> DataFrame:
    """Views gained since the previous trending day of the same video and country."""
    w = _pair_window()
    prev_date = F.lag("trending_date").over(w)
    prev_views = F.lag("views").over(w)
    return daily.select(
        "country",
        "video_id",
        "trending_date",
        "views",
        prev_date.alias("prev_date"),
        (F.col("views") - prev_views).alias("views_gain"),
        F.datediff("trending_date", prev_date).alias("days_gap"),
        F.row_number().over(w).alias("day_index"),
    )


def first_trending_dates(daily: DataFrame) -> DataFrame:
    """(video_id, country, first_date): the first trending day of each video per country."""
    return daily.groupBy("video_id", "country").agg(F.min("trending_date").alias("first_date"))


def multi_country_videos(daily: DataFrame) -> DataFrame:
    """Videos trending in two or more countries, with where and when they trended first."""
    firsts = first_trending_dates(daily)
    per_video = firsts.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.min(F.struct("first_date", "country")).alias("_first"),
        F.max("first_date").alias("last_first_date"),
    )
    return per_video.where("n_countries >= 2").select(
        "video_id",
        "n_countries",
        "countries",
        F.col("_first.country").alias("first_country"),
        F.col("_first.first_date").alias("first_date"),
        "last_first_date",
    )


def _country_pairs(items: Column, make) -> Column:
    """All ordered pairs (a, b), a != b, of an array, mapped through `make(a, b)`.

    The array holds one entry per country, so a row yields at most C * (C - 1)
    pairs, C being the number of countries, whatever the data volume.
    """
    return F.flatten(F.transform(
        items,
        lambda a: F.transform(F.filter(items, lambda b: b != a), lambda b: make(a, b)),
    ))


def trend_propagation(daily: DataFrame) -> DataFrame:
    """Per ordered country pair, how many videos trended in b strictly after a, and the lag."""
    firsts = first_trending_dates(daily)
    per_video = firsts.groupBy("video_id").agg(
        F.collect_list(F.struct("country", "first_date")).alias("firsts")
    )
    moves = per_video.select(F.inline(F.filter(
        _country_pairs(
            F.col("firsts"),
            lambda a, b: F.struct(
                a["country"].alias("from_country"),
                b["country"].alias("to_country"),
                F.datediff(b["first_date"], a["first_date"]).alias("lag_days"),
            ),
        ),
        lambda m: m["lag_days"] > 0,
    )))
    return moves.groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def country_overlap_matrix(prepared: DataFrame) -> DataFrame:
    """Shared videos and Jaccard similarity of every ordered pair of countries.

    Each video contributes its own set of countries (bounded by the country
    count), pairs are counted with a partially aggregated groupBy, and pairs
    without a shared video are filled in from the small country list.
    """
    presence = prepared.select("video_id", "country").distinct()
    sizes = presence.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        presence.groupBy("video_id")
        .agg(F.collect_list("country").alias("cs"))
        .select(F.inline(_country_pairs(
            F.col("cs"), lambda a, b: F.struct(a.alias("country_a"), b.alias("country_b"))
        )))
        .groupBy("country_a", "country_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    grid = sizes.agg(F.collect_list(F.struct("country", "n")).alias("cs")).select(
        F.inline(_country_pairs(
            F.col("cs"),
            lambda a, b: F.struct(
                a["country"].alias("country_a"), b["country"].alias("country_b"),
                a["n"].alias("n_a"), b["n"].alias("n_b"),
            ),
        ))
    )
    joined = grid.join(shared, ["country_a", "country_b"], "left").withColumn(
        "n_shared", F.coalesce("n_shared", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "country_a",
        "country_b",
        "n_shared",
        (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
    )


def daily_top_viewed_per_country(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k most-viewed videos of each country on each trending day."""
    w = Window.partitionBy("country", "trending_date").orderBy(
        F.col("views").desc_nulls_last(), F.col("video_id").asc()
    )
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "trending_date", "rank", "video_id", "title", "category", "views")
    )


def video_trending_lifecycle(daily: DataFrame) -> DataFrame:
    """Per video: first and last trending day, day and country counts, peak views.

    One groupBy on video_id; its buffers hold at most one entry per country
    (collect_set) or per calendar day (the distinct day count).
    """
    return daily.groupBy("video_id").agg(
        F.min("trending_date").alias("first_trending"),
        F.max("trending_date").alias("last_trending"),
        F.count_distinct("trending_date").alias("n_trending_days"),
        F.count(F.lit(1)).alias("n_country_days"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.max("views").alias("peak_views"),
        # Largest views first, then the earliest day reaching them.
        F.max_by("trending_date", F.struct(F.col("views"), F.negative(F.unix_date("trending_date"))))
        .alias("_peak_date"),
    ).select(
        "video_id", "first_trending", "last_trending", "n_trending_days", "n_country_days",
        "countries", "peak_views",
        F.when(F.col("peak_views").isNotNull(), F.col("_peak_date")).alias("peak_date"),
    )


def publish_to_trend_lag(daily: DataFrame) -> DataFrame:
    """Per country, how many videos first trended a given number of days after publishing."""
    per_pair = daily.groupBy("country", "video_id").agg(
        F.min("trending_date").alias("first_date"),
        F.min("publish_time").alias("first_publish"),
    ).where(F.col("first_publish").isNotNull())
    lag = F.datediff("first_date", F.col("first_publish").cast("date")).alias("lag_days")
    return per_pair.groupBy("country", lag).agg(F.count(F.lit(1)).alias("n_videos"))


def fastest_growing_videos(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per country, the k videos with the largest mean daily view gain while trending."""
    per_pair = daily.groupBy("country", "video_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("views", "trending_date").alias("_first_views"),
        F.max_by("views", "trending_date").alias("_last_views"),
        F.min("trending_date").alias("_first"),
        F.max("trending_date").alias("_last"),
    ).where(
        (F.col("n_days") >= 2) & F.col("_first_views").isNotNull() & F.col("_last_views").isNotNull()
    )
    growth = (F.col("_last_views") - F.col("_first_views")) / F.datediff("_last", "_first")
    w = Window.partitionBy("country").orderBy(F.col("growth").desc_nulls_last(), F.col("video_id"))
    return (
        per_pair.withColumn("growth", growth)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "rank", "video_id", "growth", "n_days")
    )


def daily_category_share(daily: DataFrame) -> DataFrame:
    """Per country, day and category title: distinct videos and their share of the day."""
    counts = daily.groupBy("country", "trending_date", "category").agg(
        F.count(F.lit(1)).alias("n_videos")
    )
    day_total = F.sum("n_videos").over(Window.partitionBy("country", "trending_date"))
    return counts.withColumn("share", F.col("n_videos") / day_total)


def rolling_category_share_7d(shares: DataFrame, days: int = 7) -> DataFrame:
    """Moving `days`-day category share of trending slots per country.

    Each (country, day, category) count is spread forward to the `days`
    calendar dates whose window contains it, which fills missing days with
    zero without building a dense calendar; the spread stays within the
    country's trending span.
    """
    span = shares.groupBy("country").agg(
        F.min("trending_date").alias("_start"), F.max("trending_date").alias("_end")
    )
    spread = (
        shares.join(broadcast_per_country(span), "country")
        .select(
            "country", "category", "n_videos", "_end",
            F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_offset"),
            "trending_date",
        )
        .withColumn("date", F.date_add("trending_date", F.col("_offset")))
        .where(F.col("date") <= F.col("_end"))
    )
    slots = spread.groupBy("country", "date", "category").agg(
        F.sum("n_videos").cast("bigint").alias("slots_7d")
    )
    total = F.sum("slots_7d").over(Window.partitionBy("country", "date"))
    return (
        slots.withColumn("total_7d", total.cast("bigint"))
        .where(F.col("slots_7d") > 0)
        .select(
            "country", "date", "category", "slots_7d", "total_7d",
            F.try_divide(F.col("slots_7d"), F.col("total_7d")).cast("double").alias("share_7d"),
        )
    )


def trending_streaks(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive trending days of each video in each country.

    Within a run, date minus day index is constant, so it labels the run.
    """
    w = _pair_window()
    labelled = daily.select(
        "country", "video_id", "trending_date",
        F.date_sub("trending_date", F.row_number().over(w)).alias("_run"),
    )
    runs = labelled.groupBy("country", "video_id", "_run").agg(
        F.min("trending_date").alias("start_date"),
        F.max("trending_date").alias("end_date"),
    )
    streak_no = F.row_number().over(Window.partitionBy("country", "video_id").orderBy("start_date"))
    return runs.select(
        "country", "video_id", streak_no.alias("streak_no"), "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("n_days"),
    )


def daily_new_trending_videos(daily: DataFrame) -> DataFrame:
    """Per country and day: videos trending, those trending there for the first time, the rest."""
    first = F.min("trending_date").over(Window.partitionBy("country", "video_id"))
    flagged = daily.select("country", "trending_date", (F.col("trending_date") == first).alias("_new"))
    return flagged.groupBy("country", "trending_date").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count(F.when(F.col("_new"), F.lit(1))).alias("n_new"),
        F.count(F.when(~F.col("_new"), F.lit(1))).alias("n_returning"),
    )


def trending_duration_distribution(daily: DataFrame) -> DataFrame:
    """Per country and number of trending days: videos with exactly that many, share with at least."""
    per_pair = daily.groupBy("country", "video_id").agg(F.count(F.lit(1)).cast("int").alias("days"))
    counts = per_pair.groupBy("country", "days").agg(F.count(F.lit(1)).alias("n_videos"))
    at_least = F.sum("n_videos").over(
        Window.partitionBy("country").orderBy(F.col("days").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("n_videos").over(Window.partitionBy("country"))
    return counts.withColumn("share_at_least", at_least / total)


def views_growth_exponent(gains: DataFrame, min_points: int = 3) -> DataFrame:
    """Per (country, video_id), the least-squares power-law fit of views on trending day."""
    pts = gains.where(F.col("views") > 0).select(
        "country", "video_id",
        F.ln(F.col("day_index").cast("double")).alias("x"),
        F.ln("views").alias("y"),
    )
    fit = pts.groupBy("country", "video_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope("y", "x").alias("exponent"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxy("y", "x").alias("_sxy"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
    ).where(F.col("n_points") >= min_points)
    r2 = F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy"))
    return fit.select(
        "country", "video_id", "n_points", "exponent", "intercept",
        F.when((F.col("_syy") > 0) & r2.isNotNull(), F.least(r2, F.lit(1.0))).alias("r2"),
    )


def republished_videos(prepared: DataFrame) -> DataFrame:
    """Videos with two or more distinct publish times over all their rows."""
    per_video = prepared.groupBy("video_id").agg(
        F.count_distinct("publish_time").alias("n_publish_times"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
        F.count(F.lit(1)).alias("n_rows"),
    ).where(F.col("n_publish_times") >= 2)
    spread = F.timestamp_diff("MICROSECOND", "first_publish", "last_publish") / F.lit(3_600_000_000.0)
    return per_video.select(
        "video_id", "n_publish_times", "first_publish", "last_publish",
        spread.alias("spread_hours"), "n_rows",
    )


def channel_country_reach(daily: DataFrame) -> DataFrame:
    """Per channel title: its trending videos, the countries they reached, and when.

    Columns: channel_title (exact text), n_videos (distinct video ids),
    n_countries, countries (sorted), first_trending, last_trending, and
    n_video_days (daily snapshots of its videos over all countries). The
    distinct count is partially aggregated per (channel, video), so a
    channel with a huge catalogue is combined map-side.
    """
    return daily.groupBy("channel_title").agg(
        F.count_distinct("video_id").alias("n_videos"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.min("trending_date").alias("first_trending"),
        F.max("trending_date").alias("last_trending"),
        F.count(F.lit(1)).alias("n_video_days"),
    ).select(
        "channel_title", "n_videos", F.size("countries").cast("bigint").alias("n_countries"),
        "countries", "first_trending", "last_trending", "n_video_days",
    )


def category_trend_spread(videos: DataFrame, daily: DataFrame) -> DataFrame:
    """Per category title of the video table: how far its videos spread across countries.

    Columns: category, n_videos, n_multi_country (videos trending in two or
    more countries), share_multi_country, mean_countries (countries per
    video), mean_spread_days (over multi-country videos: days from the
    first country's first trending day to the last country's). Videos
    without a dated snapshot count with zero countries.
    """
    firsts = first_trending_dates(daily)
    per_video = firsts.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.datediff(F.max("first_date"), F.min("first_date")).alias("_spread"),
    )
    joined = videos.select("video_id", "category").join(per_video, "video_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    multi = n >= 2
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count(F.when(multi, F.lit(1))).alias("n_multi_country"),
        F.avg(n.cast("double")).alias("mean_countries"),
        F.avg(F.when(multi, F.col("_spread").cast("double"))).alias("mean_spread_days"),
    ).select(
        "category", "n_videos", "n_multi_country",
        (F.col("n_multi_country") / F.col("n_videos")).alias("share_multi_country"),
        "mean_countries", "mean_spread_days",
    )


def channel_trending_streaks(daily: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a channel had a trending video in a country.

    The daily snapshots are first reduced to one row per (channel title,
    country, day) with that day's video count, so the run window holds at
    most one row per calendar day of a channel and country, however many
    videos a hot channel has. Within a run, date minus day index is
    constant and labels the run. Columns: channel_title (exact text, null
    kept as its own channel), country, streak_no (1 for the pair's earliest
    run), start_date, end_date, n_days, and n_video_days (daily snapshots of
    the channel's videos in the country during the run).
    """
    days = daily.groupBy("channel_title", "country", "trending_date").agg(
        F.count(F.lit(1)).alias("_n"))
    pair = Window.partitionBy("channel_title", "country")
    labelled = days.select(
        "channel_title", "country", "trending_date", "_n",
        F.date_sub("trending_date", F.row_number().over(pair.orderBy("trending_date"))).alias("_run"),
    )
    runs = labelled.groupBy("channel_title", "country", "_run").agg(
        F.min("trending_date").alias("start_date"),
        F.max("trending_date").alias("end_date"),
        F.sum("_n").alias("n_video_days"),
    )
    return runs.select(
        "channel_title", "country",
        F.row_number().over(pair.orderBy("start_date")).alias("streak_no"),
        "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("n_days"),
        "n_video_days",
    )

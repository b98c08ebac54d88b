"""Rising tag words, what successful videos share, how videos were relabelled, and gaps in deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.latest import latest_per_key
from trendlens.operators.ordering import exact_medians
from trendlens.operators.terms import video_terms
from trendlens.sources.storage import store_table

DESCRIBED_BY = ["title", "channel_title", "category", "tags"]
_DELIVERY = r"\A[A-Z]{2}/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\.resend)?\.csv\z"


def missing_export_days(raw: DataFrame) -> DataFrame:
    """Runs of days on which no file of a country arrived, though some country's did before and after.

    The day is the one in the file's name. Each country is one row with its
    distinct days, so gaps are found without listing the calendar.
    """
    day = F.regexp_extract("source_file", _DELIVERY, 1).try_cast("date")
    days = raw.select("country", day.alias("day")).where("day is not null").groupBy("country").agg(
        F.array_sort(F.collect_set("day")).alias("days"))
    everywhere = Window.partitionBy()
    first, last = F.min(F.col("days")[0]).over(everywhere), F.max(F.element_at("days", -1)).over(everywhere)
    marked = days.select("country", F.concat(F.array(F.date_sub(first, 1)), "days", F.array(F.date_add(last, 1))).alias("days"))
    between = F.transform(F.slice("days", F.lit(2), F.size("days") - 1), lambda d, i: F.struct(
        F.date_add(F.get("days", i), 1).alias("first_day"), F.date_sub(d, 1).alias("last_day")))
    return marked.select("country", F.inline(between)).where("first_day <= last_day").withColumn(
        "n_days", F.datediff("last_day", "first_day") + 1)


def _with_week_before(counts: DataFrame, keys: list[str], n: str, before: str) -> DataFrame:
    """Each week's count `n` beside that of the week before, without joining the counts to themselves."""
    both = F.inline(F.array(
        F.struct(F.col("week_start"), F.col("n").alias(n), F.lit(0).cast("bigint").alias(before)),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("bigint").alias(n), F.col("n").alias(before))))
    return counts.select(*keys, both).groupBy(*keys, "week_start").agg(F.sum(n).alias(n), F.sum(before).alias(before))


def rising_tag_terms(prepared: DataFrame, stop_terms: DataFrame, k: int = 20) -> DataFrame:
    """Per country and week, the k words whose share of trending videos grew most since the week before.

    Weeks start on Monday. A week after one without videos has no rows.
    """
    dated = prepared.where("trending_date is not null").select(
        "country", F.trunc("trending_date", "week").alias("week_start"), "video_id", "tags").distinct()
    keys = ["country", "week_start"]
    videos = dated.groupBy(*keys).agg(F.count_distinct("video_id").alias("n"))
    videos = _with_week_before(videos, ["country"], "all_now", "all_before").where("all_now > 0 and all_before > 0")
    carried = video_terms(dated, [*keys, "video_id"], stop_terms).distinct().groupBy(*keys, "term").agg(
        F.count(F.lit(1)).alias("n"))
    words = _with_week_before(carried, ["country", "term"], "n_videos", "n_before").where("n_videos > 0")
    # The difference of the two shares times the product of the weeks' totals, a whole number.
    exact = F.col("n_videos").cast("decimal(19,0)") * F.col("all_before") - F.col("n_before").cast("decimal(19,0)") * F.col("all_now")
    best = Window.partitionBy(*keys).orderBy(F.col("exact").desc(), F.col("term"))
    top = (words.join(videos, keys).withColumn("exact", exact).where("exact > 0")
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    share, before = F.col("n_videos") / F.col("all_now"), F.col("n_before") / F.col("all_before")
    return top.select(*keys, "rank", "term", "n_videos", share.alias("share"), before.alias("prev_share"),
                      (share - before).alias("growth"))


def success_factors(videos: DataFrame, lifecycle: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Reach, reception and days on the list of videos by publish hour, category and tag word, and of all."""
    days = lifecycle.select("video_id", "n_trending_days")
    measured = videos.select("video_id", "publish_hour", "category", "tags", "views", "likes_ratio").join(days, "video_id", "left")
    measures = ["views", "likes_ratio", "n_trending_days"]
    levels = F.inline(F.array(*(F.struct(F.lit(name).alias("factor"), level.alias("level")) for name, level in (
        ("publish_hour", F.col("publish_hour").cast("string")), ("category", F.col("category")), ("all", F.lit("all"))))))
    words = video_terms(measured, ["video_id", *measures], stop_terms).distinct()
    # Means and medians are taken in separate passes; stored, the rows are made from videos and days only once.
    rows = store_table(measured.select(levels, *measures).where("level is not null").unionByName(
        words.select(F.lit("tag_term").alias("factor"), F.col("term").alias("level"), *measures)), "factor-levels")
    keys = ["factor", "level"]
    means = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_videos"), F.avg("likes_ratio").alias("mean_likes_ratio"),
                                    F.avg("n_trending_days").alias("mean_trending_days"))
    medians = exact_medians(rows.where("views is not null").select(*keys, F.col("views").cast("double").alias("views")),
                            keys, "views", "median_views")
    return means.join(medians, keys, "left").select(
        *keys, "n_videos", "median_views", "mean_likes_ratio", "mean_trending_days")


def video_metadata_history(prepared: DataFrame) -> DataFrame:
    """Each version of a video's title, channel name, category and tags in a country, and when it was valid.

    A day counts with its most viewed row. valid_to is when the next version
    began, null for the latest; `changed` names what differs from the one before.
    """
    keys = ["country", "video_id"]
    daily = latest_per_key(prepared.where("trending_date is not null").select(*keys, "trending_date", "views", *DESCRIBED_BY),
                           [*keys, "trending_date"], [F.col("views").desc_nulls_last(), *map(F.col, DESCRIBED_BY)])
    by_day = Window.partitionBy(*keys).orderBy("trending_date")
    differs = F.filter(F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_day)), F.lit(c)) for c in DESCRIBED_BY)),
                       lambda c: c.isNotNull())
    first = F.row_number().over(by_day) == 1
    versions = (daily.withColumns({"first": first, "changed": differs}).where("first or size(changed) > 0")
                .withColumn("changed", F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.col("changed"))))
    return versions.select(
        *keys, F.row_number().over(by_day).alias("version_no"), F.col("trending_date").alias("valid_from"),
        F.lead("trending_date").over(by_day).alias("valid_to"), *DESCRIBED_BY, "changed")

"""Jobs on exports, tag words and versions, against rows worked out by hand. All videos are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trendlens.operators import insights as N
from trendlens.operators.latest import build_video_table
from trendlens.operators.prepare import prepare_snapshots

HEADER = ["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags", "views", "likes",
          "dislikes", "comment_count", "thumbnail_link"]
DAY = dt.date


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_missing_days_are_found_inside_before_and_after_a_countrys_files(spark):
    names = [("US", "US/2018-01-01.csv"), ("US", "US/2018-01-06.csv"), ("US", "US/2018-01-06.csv"),
             ("CA", "CA/2018-01-03.resend.csv"), ("CA", "CA/2018-02-30.csv"), ("CA", "CA/2019-01-01.csv\n"), ("GB", "other")]
    found = N.missing_export_days(spark.createDataFrame(names, "country string, source_file string"))
    assert _rows(found, "country", "first_day") == [
        ("CA", DAY(2018, 1, 1), DAY(2018, 1, 2), 2), ("CA", DAY(2018, 1, 4), DAY(2018, 1, 6), 3),
        ("US", DAY(2018, 1, 2), DAY(2018, 1, 5), 4)]


def test_rising_words_compare_shares_with_the_week_before(spark):
    week1, week2, week4 = DAY(2018, 1, 3), DAY(2018, 1, 8), DAY(2018, 1, 22)
    rows = [("US", "a", week1, '"cats"'), ("US", "b", week1, "[none]"),
            ("US", "a", week2, '"cats"|"dogs"'), ("US", "a", DAY(2018, 1, 14), '"dogs dogs"'), ("US", "c", week2, '"cats"|"the"'),
            ("US", "a", week4, '"birds"')]
    stops = spark.createDataFrame([("the",), ("none",)], "term string")
    found = N.rising_tag_terms(spark.createDataFrame(rows, "country string, video_id string, trending_date date, tags string"), stops)
    assert _rows(found, "rank") == [("US", week2, 1, "cats", 2, 1.0, 0.5, 0.5), ("US", week2, 2, "dogs", 1, 0.5, 0.0, 0.5)]


def test_versions_last_until_a_day_with_another_state(spark):
    def row(day, views, title, tags="x"):
        return "US", "a", DAY(2018, 1, day), views, title, "channel", "Music", tags

    rows = [row(1, 5, "one"), row(1, 4, "less viewed"), row(3, 6, "one"), row(4, 7, "two", "y"), row(4, 7, "two", "y"), row(9, 8, "one", "y")]
    prepared = spark.createDataFrame(rows, "country string, video_id string, trending_date date, views bigint, title string, "
                                           "channel_title string, category string, tags string")
    found = N.video_metadata_history(prepared).select("version_no", "valid_from", "valid_to", "title", "changed")
    assert _rows(found, "version_no") == [
        (1, DAY(2018, 1, 1), DAY(2018, 1, 4), "one", []), (2, DAY(2018, 1, 4), DAY(2018, 1, 9), "two", ["title", "tags"]),
        (3, DAY(2018, 1, 9), None, "one", ["title"])]


def test_factors_take_each_video_once_per_word(spark):
    videos = spark.createDataFrame(
        [("a", 7, "Music", '"cats cats"', 10, 0.5), ("b", None, "Music", '"cats"', 20, None), ("c", 7, "News", None, None, 0.1)],
        "video_id string, publish_hour int, category string, tags string, views bigint, likes_ratio double")
    days = spark.createDataFrame([("a", 3), ("b", 1)], "video_id string, n_trending_days bigint")
    found = N.success_factors(videos, days, spark.createDataFrame([("the",)], "term string"))
    assert _rows(found, "factor", "level") == [
        ("all", "all", 3, 15.0, 0.3, 2.0), ("category", "Music", 2, 15.0, 0.5, 2.0), ("category", "News", 1, None, 0.1, None),
        ("publish_hour", "7", 2, 10.0, 0.3, 3.0), ("tag_term", "cats", 2, 15.0, 0.5, 2.0)]


def test_factors_join_days_to_videos_in_one_pass(spark):
    """Means and medians both need the joined rows; working them out for each would repeat all that `days` takes."""
    videos = spark.createDataFrame([(None, 7, "Music", "cats", 10, 0.5), ("b", 7, "Music", "cats dogs", 20, 0.1), ("b", 7, "Music", "cats dogs", 20, 0.1)],
                                   "video_id string, publish_hour int, category string, tags string, views bigint, likes_ratio double")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(n):
        seen.add(1)
        return n

    days = spark.createDataFrame([("a", 3), ("b", 1)], "video_id string, n bigint").select("video_id", counted("n").alias("n_trending_days"))
    found = N.success_factors(videos, days, spark.createDataFrame([("the",)], "term string"))
    made = seen.value
    # A word counts once for equal rows of a video; without an id there are no days.
    assert _rows(found, "factor", "level") == [
        ("all", "all", 3, 20.0, pytest.approx(0.7 / 3), 1.0), ("category", "Music", 3, 20.0, pytest.approx(0.7 / 3), 1.0),
        ("publish_hour", "7", 3, 20.0, pytest.approx(0.7 / 3), 1.0), ("tag_term", "cats", 2, 15.0, 0.3, 1.0),
        ("tag_term", "dogs", 1, 20.0, 0.1, 1.0)]
    assert seen.value == made > 0

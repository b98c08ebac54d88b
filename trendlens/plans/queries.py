"""One job per question: each takes (spark, data_dir) and returns a DataFrame.

data_dir holds the raw Parquet tables (trending_snapshots, category_docs,
stop_terms, export_lines). Jobs that produce a table others build on write
it under the session's shared folder (see `trendlens.sources.storage`) and
return the stored table read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import analysis as A
from trendlens.operators import approx as AP
from trendlens.operators import categories as C
from trendlens.operators import daily as D
from trendlens.operators import forecasting as FC
from trendlens.operators import insights as N
from trendlens.operators import latest as L
from trendlens.operators import prepare as P
from trendlens.operators import terms as T
from trendlens.operators.graph import country_lead_rank as lead_rank
from trendlens.operators.repair import repair_snapshots as repaired_rows
from trendlens.operators.similarity import near_duplicate_titles as similar_titles
from trendlens.plans import history as H
from trendlens.plans import inputs as I
from trendlens.plans import sql_parts as SQ
from trendlens.plans import tables as TB
from trendlens.streaming import snapshots as S
from trendlens.sources.storage import new_folder, record_result, write_result


def _write(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
           partition_by: list[str] | None = None) -> DataFrame:
    path = new_folder(spark, name)
    result = write_result(df, path, partition_by)
    record_result(spark, name, data_dir, path)
    return result


# Preparation and the tables every analysis reads.

def load_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country-by-category dimension, written as a table."""
    return _write(spark, data_dir, "category_lookup", I.lookup(spark, data_dir))


LOAD_CATEGORY_LOOKUP_SQL = SQ.with_ctes(SQ.LOOKUP, "SELECT country, category_id, category, assignable FROM lookup")


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_coverage(I.docs(spark, data_dir))


CATEGORY_COVERAGE_SQL = SQ.with_ctes(SQ.LOOKUP, """,
all_countries AS (SELECT list_sort(list(DISTINCT country)) AS cs FROM category_docs),
shared AS (SELECT category FROM lookup WHERE category IS NOT NULL GROUP BY category
           HAVING count(DISTINCT category_id) > 1)
SELECT category_id, count(DISTINCT country) AS n_countries,
       list_sort(coalesce(list(DISTINCT category) FILTER (WHERE category IS NOT NULL), [])) AS titles,
       list_sort(list_filter((SELECT cs FROM all_countries), lambda c: NOT list_contains(list(DISTINCT country), c)))
         AS countries_missing,
       list_sort(coalesce(list(DISTINCT country) FILTER (WHERE category IS NULL), [])) AS null_title_countries,
       coalesce(bool_or(category IN (SELECT category FROM shared)), false) AS shared_title
FROM lookup GROUP BY category_id""")


def unknown_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unknown_category_rows(I.raw(spark, data_dir), I.lookup(spark, data_dir))


UNKNOWN_CATEGORY_ROWS_SQL = SQ.with_ctes(SQ.LOOKUP, """
SELECT r.country, r.category_id, count(*) AS n_rows, count(DISTINCT r.video_id) AS n_videos,
       r.category_id IN (SELECT category_id FROM lookup) AS in_other_country
FROM trending_snapshots r
WHERE r.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lookup l WHERE l.country = r.country AND l.category_id = r.category_id)
GROUP BY ALL""")


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without exact re-delivered copies, written as a table."""
    return _write(spark, data_dir, "deduped_snapshots", P.dedupe_snapshots(I.raw(spark, data_dir)))


DEDUPE_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM trending_snapshots"


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of raw rows failing a preparation rule, written as a table."""
    failing = P.validate_snapshots(I.raw(spark, data_dir), I.lookup(spark, data_dir))
    return _write(spark, data_dir, "snapshot_quarantine", failing)


VALIDATE_SNAPSHOTS_SQL = SQ.with_ctes(SQ.LOOKUP, """,
known AS (SELECT DISTINCT country, category_id FROM lookup WHERE category IS NOT NULL),
checked AS (
  SELECT r.video_id, r.country, r.source_file, r.ingest_ts, [
    CASE WHEN r.video_id IS NULL OR r.trending_date IS NULL OR r.title IS NULL OR r.channel_title IS NULL
           OR r.category_id IS NULL OR r.publish_time IS NULL OR r.tags IS NULL OR r.views IS NULL
           OR r.likes IS NULL OR r.dislikes IS NULL OR r.comment_count IS NULL OR r.thumbnail_link IS NULL
         THEN 'missing_field' END,
    CASE WHEN r.category_id IS NOT NULL AND k.category_id IS NULL THEN 'unknown_category' END,
    CASE WHEN r.trending_date IS NOT NULL AND NOT (""" + SQ.TRENDING_OK.format(c="r.trending_date") + """)
         THEN 'bad_trending_date' END,
    CASE WHEN r.publish_time IS NOT NULL AND NOT (""" + SQ.PUBLISH_OK.format(c="r.publish_time") + """)
         THEN 'bad_publish_time' END,
    CASE WHEN """ + " OR ".join(f"(r.{c} IS NOT NULL AND NOT coalesce({SQ.MEASURE_OK.format(c='r.' + c)}, false))"
                                for c in ["views", "likes", "dislikes", "comment_count"]) + """
         THEN 'bad_measure' END] AS codes
  FROM trending_snapshots r
  LEFT JOIN known k ON k.country = r.country AND k.category_id = r.category_id)
SELECT video_id, country, source_file, ingest_ts, list_filter(codes, lambda x: x IS NOT NULL) AS reasons
FROM checked WHERE len(list_filter(codes, lambda x: x IS NOT NULL)) > 0""")


def prepare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete typed snapshots, written as a table."""
    return _write(spark, data_dir, "prepared_snapshots", I.prepared(spark, data_dir))


PREPARE_SNAPSHOTS_SQL = SQ.with_ctes(SQ.PREPARED, """
SELECT country, video_id, trending_date, title, channel_title, category_id, category, publish_time,
       tags, views, likes, dislikes, comment_count, thumbnail_link, likes_ratio, dislikes_ratio
FROM prepared""")


def build_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest row per video, written as the table every analysis reads."""
    return I.videos(spark, data_dir)


BUILD_VIDEO_TABLE_SQL = SQ.with_ctes(SQ.VIDEOS, "SELECT * FROM videos")


def country_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest row per (country, video), written as the per-country video table."""
    return _write(spark, data_dir, "country_videos", I.country_videos(spark, data_dir))


COUNTRY_LATEST_VIDEOS_SQL = SQ.with_ctes(SQ.VIDEOS, "SELECT country, video_id, * EXCLUDE (country, video_id) FROM country_videos")


def completeness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.completeness_counts(I.raw(spark, data_dir), I.lookup(spark, data_dir))


COMPLETENESS_COUNTS_SQL = SQ.with_ctes(SQ.PREPARED, SQ.completeness_sql())


def earliest_arrived_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.earliest_arrived_snapshot(I.raw(spark, data_dir))


EARLIEST_ARRIVED_SNAPSHOT_SQL = f"SELECT * FROM trending_snapshots ORDER BY {SQ.RAW_ORDER} LIMIT 1"


# Questions over the video table.

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.profile_columns(I.videos(spark, data_dir))


COLUMN_PROFILE_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT column_name, data_type, n_rows, n_non_null FROM (
  SELECT unnest([""" + ", ".join(
        f"{{'column_name': '{c}', 'data_type': '{t}', 'n_rows': count(*), 'n_non_null': count({c})}}"
        for c, t in [("video_id", "string"), ("country", "string"), ("trending_date", "date"),
                     ("title", "string"), ("channel_title", "string"), ("category_id", "string"),
                     ("category", "string"), ("publish_time", "timestamp_ntz"), ("tags", "string"),
                     ("views", "double"), ("likes", "double"), ("dislikes", "double"),
                     ("comment_count", "double"), ("thumbnail_link", "string"),
                     ("likes_ratio", "double"), ("dislikes_ratio", "double"), ("publish_date", "date"),
                     ("publish_clock", "string"), ("publish_hour", "int")]
    ) + """], recursive := true) FROM videos)""")


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_matrix(I.videos(spark, data_dir))


ENGAGEMENT_CORRELATION_SQL = SQ.with_ctes(SQ.VIDEOS, SQ.correlation_sql("videos", []))


def category_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_counts(I.videos(spark, data_dir))


CATEGORY_VIDEO_COUNTS_SQL = SQ.with_ctes(SQ.VIDEOS, "SELECT category, count(*) AS n_videos FROM videos GROUP BY category")


def publish_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.publish_hour_counts(I.videos(spark, data_dir))


PUBLISH_HOUR_COUNTS_SQL = SQ.with_ctes(SQ.VIDEOS,
                                 "SELECT publish_hour, count(*) AS n_videos FROM videos GROUP BY publish_hour")


def top_like_ratio_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_by_like_ratio(I.videos(spark, data_dir))


TOP_LIKE_RATIO_VIDEOS_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY likes_ratio DESC NULLS LAST, video_id)::INTEGER AS rank, video_id,
         thumbnail_link, title, views, likes_ratio, dislikes_ratio, category
  FROM videos)
WHERE rank <= 10""")


def top_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_by_views(I.videos(spark, data_dir))


TOP_VIEWED_VIDEOS_SQL = SQ.with_ctes(SQ.VIDEOS, SQ.top_viewed_sql("videos"))


def top_viewed_outside_category(spark: SparkSession, data_dir: str,
                                category: str = "Music") -> DataFrame:
    return A.top_by_views(A.exclude_category(I.videos(spark, data_dir), category))


TOP_VIEWED_OUTSIDE_CATEGORY_SQL = SQ.with_ctes(SQ.VIDEOS, SQ.top_viewed_sql("videos", "WHERE category IS DISTINCT FROM 'Music'"))


def videos_ranked_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.videos_ranked_by_views(I.videos(spark, data_dir))


VIDEOS_RANKED_BY_VIEWS_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, video_id) AS position, video_id, title,
       channel_title, category, views, likes_ratio
FROM videos""")


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.channel_summary(I.videos(spark, data_dir))


CHANNEL_SUMMARY_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT channel_title, count(*) AS n_videos, sum(views) AS total_views, avg(likes_ratio) AS mean_likes_ratio,
       count(DISTINCT category) AS n_categories, min(publish_time) AS first_publish,
       max(publish_time) AS last_publish
FROM videos GROUP BY channel_title""")


def publish_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.publish_weekday_hour_counts(I.videos(spark, data_dir))


PUBLISH_WEEKDAY_HOUR_COUNTS_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT weekday, publish_hour, n_videos, n_videos / sum(n_videos) OVER () AS share
FROM (SELECT isodow(publish_date)::INTEGER AS weekday, publish_hour, count(*) AS n_videos
      FROM videos WHERE publish_time IS NOT NULL GROUP BY ALL)""")


def category_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_engagement_summary(I.videos(spark, data_dir))


CATEGORY_ENGAGEMENT_SUMMARY_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT category, count(*) AS n_videos, median(views) AS median_views,
       median(likes_ratio) AS median_likes_ratio, median(dislikes_ratio) AS median_dislikes_ratio,
       avg(comment_count) AS mean_comment_count, sum(views) AS total_views
FROM videos GROUP BY category""")


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.engagement_outliers(I.videos(spark, data_dir))


ENGAGEMENT_OUTLIERS_SQL = SQ.with_ctes(SQ.VIDEOS, """,
vals AS (SELECT video_id, category, likes_ratio FROM videos
         WHERE likes_ratio IS NOT NULL AND category IS NOT NULL),
med AS (SELECT category, median(likes_ratio) AS m FROM vals GROUP BY category),
mad AS (SELECT v.category, median(abs(v.likes_ratio - med.m)) AS mad
        FROM vals v JOIN med USING (category) GROUP BY v.category),
scored AS (
  SELECT v.video_id, v.category, v.likes_ratio, med.m AS median_ratio,
         CASE WHEN mad.mad <> 0 THEN (v.likes_ratio - med.m) / (1.4826 * mad.mad) END AS z
  FROM vals v JOIN med USING (category) JOIN mad USING (category))
SELECT * FROM scored WHERE abs(z) >= 3.5""")


def reupload_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.reupload_candidates(I.videos(spark, data_dir))


REUPLOAD_CANDIDATES_SQL = SQ.with_ctes(SQ.VIDEOS, """,
normed AS (
  SELECT channel_title,
         nfc_normalize(lower(regexp_replace(regexp_replace(title, '\\s+', ' ', 'g'), '^ | $', '', 'g')))
           AS norm_title, video_id, publish_time
  FROM videos)
SELECT channel_title, norm_title, count(DISTINCT video_id) AS n_videos,
       list_sort(list(DISTINCT video_id)) AS video_ids, min(publish_time) AS first_publish
FROM normed GROUP BY ALL HAVING count(DISTINCT video_id) >= 2""")


# Tag words.

def tag_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tag_term_counts(I.videos(spark, data_dir), I.stops(spark, data_dir))


TAG_TERM_COUNTS_SQL = SQ.with_ctes(SQ.TERMS.replace("{source}", "videos"), "SELECT term, count(*) AS n FROM words GROUP BY term")


def tag_cloud_weights(spark: SparkSession, data_dir: str, k: int = 3000) -> DataFrame:
    return T.tag_cloud_weights(I.videos(spark, data_dir), I.stops(spark, data_dir), k)


TAG_CLOUD_WEIGHTS_SQL = SQ.with_ctes(SQ.TERMS.replace("{source}", "videos"), """,
counts AS (SELECT term, count(*) AS n FROM words GROUP BY term),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, term)::INTEGER AS rank, term, n FROM counts)
SELECT rank, term, n, n / max(n) OVER () AS weight FROM ranked WHERE rank <= 3000""")


def category_tag_cloud(spark: SparkSession, data_dir: str, category: str = "Comedy",
                       k: int = 3000) -> DataFrame:
    return T.category_tag_cloud(I.videos(spark, data_dir), I.stops(spark, data_dir), category, k)


CATEGORY_TAG_CLOUD_SQL = SQ.with_ctes(SQ.TERMS.replace("{source}", "videos"), """,
counts AS (SELECT term, count(*) AS n FROM words WHERE category = 'Comedy' GROUP BY term),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, term)::INTEGER AS rank, term, n FROM counts)
SELECT rank, term, n, n / max(n) OVER () AS weight FROM ranked WHERE rank <= 3000""")


def tag_pair_counts(spark: SparkSession, data_dir: str, min_videos: int = 5) -> DataFrame:
    return T.tag_pair_counts(I.videos(spark, data_dir), I.stops(spark, data_dir), min_videos)


TAG_PAIR_COUNTS_SQL = SQ.with_ctes(SQ.TERMS.replace("{source}", "videos"), """,
sets AS (SELECT DISTINCT video_id, term FROM words)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_videos
FROM sets a JOIN sets b ON a.video_id = b.video_id AND a.term < b.term
GROUP BY ALL HAVING count(*) >= 5""")


def category_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return T.category_distinctive_terms(I.videos(spark, data_dir), I.stops(spark, data_dir), k)


CATEGORY_DISTINCTIVE_TERMS_SQL = SQ.with_ctes(SQ.TERMS.replace("{source}", "videos"), """,
counts AS (SELECT category, term, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT category, sum(n) AS total FROM counts GROUP BY category),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
scored AS (
  SELECT c.category, c.term, (c.n / t.total) * ln((SELECT count(*) FROM totals) / d.df) AS score
  FROM counts c JOIN totals t USING (category) JOIN dfs d USING (term))
SELECT category, rank, term, score FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY score DESC, term)::INTEGER AS rank
  FROM scored WHERE score > 0)
WHERE rank <= 20""")


def country_tag_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.country_tag_term_counts(I.country_videos(spark, data_dir), I.stops(spark, data_dir))


COUNTRY_TAG_TERM_COUNTS_SQL = SQ.with_ctes(SQ.TERMS.replace("{source}", "country_videos"),
                                     "SELECT country, term, count(*) AS n FROM words GROUP BY country, term")


# Per-country questions.

def country_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = A.count_by(I.country_videos(spark, data_dir), ["country", "category"])
    return A.with_share(counts, "n_videos", ["country"])


COUNTRY_CATEGORY_COUNTS_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT country, category, n_videos, n_videos / sum(n_videos) OVER (PARTITION BY country) AS share
FROM (SELECT country, category, count(*) AS n_videos FROM country_videos GROUP BY ALL)""")


def country_top_viewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return A.top_per_group(I.country_videos(spark, data_dir), ["country"], "views",
                           ["title", "category", "views", "likes_ratio"], k)


COUNTRY_TOP_VIEWED_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT * FROM (
  SELECT country, row_number() OVER (PARTITION BY country ORDER BY views DESC NULLS LAST, video_id)::INTEGER
           AS rank, video_id, title, category, views, likes_ratio
  FROM country_videos)
WHERE rank <= 10""")


def country_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.correlation_matrix(I.country_videos(spark, data_dir), group_by=["country"])


COUNTRY_ENGAGEMENT_CORRELATION_SQL = SQ.with_ctes(SQ.VIDEOS, SQ.correlation_sql("country_videos", ["country"]))


def title_script_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.title_script_share(I.country_videos(spark, data_dir))


def disabled_engagement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.disabled_engagement_share(I.raw(spark, data_dir), I.lookup(spark, data_dir))


DISABLED_ENGAGEMENT_SHARE_SQL = SQ.with_ctes(SQ.PREPARED, """,
flagged AS (
  SELECT country, video_id,
         bool_or(coalesce(lower(regexp_replace(comments_disabled, '^\\s+|\\s+$', '', 'g')) = 'true', false)) AS c,
         bool_or(coalesce(lower(regexp_replace(ratings_disabled, '^\\s+|\\s+$', '', 'g')) = 'true', false)) AS r,
         bool_or(coalesce(lower(regexp_replace(video_error_or_removed, '^\\s+|\\s+$', '', 'g')) = 'true', false)) AS x
  FROM attached WHERE category IS NOT NULL GROUP BY ALL),
cats AS (SELECT DISTINCT country, video_id, category FROM attached WHERE category IS NOT NULL)
SELECT cats.country, cats.category, count(*) AS n_videos, count(*) FILTER (WHERE c) AS n_comments_disabled,
       count(*) FILTER (WHERE r) AS n_ratings_disabled, count(*) FILTER (WHERE x) AS n_removed
FROM cats JOIN flagged USING (country, video_id) GROUP BY ALL""")


def country_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.country_overlap_matrix(I.prepared(spark, data_dir))


COUNTRY_OVERLAP_MATRIX_SQL = SQ.with_ctes(SQ.VIDEOS, """,
sets AS (SELECT DISTINCT country, video_id FROM prepared),
sizes AS (SELECT country, count(*) AS n FROM sets GROUP BY country),
shared AS (SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_shared
           FROM sets a JOIN sets b ON a.video_id = b.video_id AND a.country <> b.country GROUP BY ALL)
SELECT a.country AS country_a, b.country AS country_b, coalesce(s.n_shared, 0) AS n_shared,
       coalesce(s.n_shared, 0) / (a.n + b.n - coalesce(s.n_shared, 0)) AS jaccard
FROM sizes a JOIN sizes b ON a.country <> b.country
LEFT JOIN shared s ON s.country_a = a.country AND s.country_b = b.country""")


def republished_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.republished_videos(I.prepared(spark, data_dir))


REPUBLISHED_VIDEOS_SQL = SQ.with_ctes(SQ.PREPARED, """
SELECT video_id, count(DISTINCT publish_time) AS n_publish_times, min(publish_time) AS first_publish,
       max(publish_time) AS last_publish,
       epoch_us(max(publish_time) - min(publish_time)) / 3600000000.0::DOUBLE AS spread_hours, count(*) AS n_rows
FROM prepared GROUP BY video_id HAVING count(DISTINCT publish_time) >= 2""")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.late_arrival_report(I.raw(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH dated AS (
  SELECT country,
         CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}')
              THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS trending_date,
         ingest_ts::DATE AS loaded
  FROM trending_snapshots)
SELECT country, trending_date, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded - trending_date > 1) AS n_late,
       max(loaded - trending_date)::INTEGER AS max_delay_days
FROM dated WHERE trending_date IS NOT NULL GROUP BY ALL"""


# Questions over the daily snapshots.

def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_view_gains(I.daily(spark, data_dir))


DAILY_VIEW_GAINS_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT country, video_id, trending_date, views,
       lag(trending_date) OVER w AS prev_date,
       views - lag(views) OVER w AS views_gain,
       (trending_date - lag(trending_date) OVER w)::INTEGER AS days_gap,
       row_number() OVER w::INTEGER AS day_index
FROM daily WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_date)""")


def multi_country_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.multi_country_videos(I.daily(spark, data_dir))


MULTI_COUNTRY_VIDEOS_SQL = SQ.with_ctes(SQ.VIDEOS, """,
firsts AS (SELECT video_id, country, min(trending_date) AS first_date FROM daily GROUP BY ALL)
SELECT video_id, count(*) AS n_countries, list_sort(list(country)) AS countries,
       arg_min(country, strftime(first_date, '%Y-%m-%d') || country) AS first_country, min(first_date) AS first_date,
       max(first_date) AS last_first_date
FROM firsts GROUP BY video_id HAVING count(*) >= 2""")


def trend_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.trend_propagation(I.daily(spark, data_dir))


TREND_PROPAGATION_SQL = SQ.with_ctes(SQ.VIDEOS, """,
firsts AS (SELECT video_id, country, min(trending_date) AS first_date FROM daily GROUP BY ALL)
SELECT a.country AS from_country, b.country AS to_country, count(*) AS n_videos,
       avg(b.first_date - a.first_date) AS mean_lag_days, max(b.first_date - a.first_date)::INTEGER AS max_lag_days
FROM firsts a JOIN firsts b ON a.video_id = b.video_id AND a.first_date < b.first_date
GROUP BY ALL""")


def daily_top_viewed_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return D.daily_top_viewed_per_country(I.daily(spark, data_dir), k)


DAILY_TOP_VIEWED_PER_COUNTRY_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT * FROM (
  SELECT country, trending_date,
         row_number() OVER (PARTITION BY country, trending_date ORDER BY views DESC NULLS LAST, video_id)::INTEGER
           AS rank, video_id, title, category, views
  FROM daily)
WHERE rank <= 10""")


def video_trending_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.video_trending_lifecycle(I.daily(spark, data_dir))


VIDEO_TRENDING_LIFECYCLE_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT video_id, min(trending_date) AS first_trending, max(trending_date) AS last_trending,
       count(DISTINCT trending_date) AS n_trending_days, count(*) AS n_country_days,
       list_sort(list(DISTINCT country)) AS countries, max(views) AS peak_views,
       min(trending_date) FILTER (WHERE views = (SELECT max(views) FROM daily d2 WHERE d2.video_id = daily.video_id))
         AS peak_date
FROM daily GROUP BY video_id""")


def publish_to_trend_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.publish_to_trend_lag(I.daily(spark, data_dir))


PUBLISH_TO_TREND_LAG_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT country, (first_date - first_publish::DATE)::INTEGER AS lag_days, count(*) AS n_videos
FROM (SELECT country, video_id, min(trending_date) AS first_date, min(publish_time) AS first_publish
      FROM daily GROUP BY ALL)
WHERE first_publish IS NOT NULL GROUP BY ALL""")


def fastest_growing_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return D.fastest_growing_videos(I.daily(spark, data_dir), k)


FASTEST_GROWING_VIDEOS_SQL = SQ.with_ctes(SQ.VIDEOS, """,
pairs AS (
  SELECT country, video_id, count(*) AS n_days,
         arg_min(views, trending_date) AS first_views, arg_max(views, trending_date) AS last_views,
         min(trending_date) AS first_day, max(trending_date) AS last_day
  FROM daily GROUP BY ALL),
growth AS (
  SELECT country, video_id, n_days, (last_views - first_views) / (last_day - first_day) AS growth
  FROM pairs WHERE n_days >= 2 AND first_views IS NOT NULL AND last_views IS NOT NULL)
SELECT country, rank, video_id, growth, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY growth DESC NULLS LAST, video_id)::INTEGER AS rank
  FROM growth)
WHERE rank <= 10""")


def daily_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_category_share(I.daily(spark, data_dir))


DAILY_CATEGORY_SHARE_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT country, trending_date, category, n_videos,
       n_videos / sum(n_videos) OVER (PARTITION BY country, trending_date) AS share
FROM (SELECT country, trending_date, category, count(DISTINCT video_id) AS n_videos FROM daily GROUP BY ALL)""")


def rolling_category_share_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.rolling_category_share_7d(D.daily_category_share(I.daily(spark, data_dir)))


ROLLING_CATEGORY_SHARE_7D_SQL = SQ.with_ctes(SQ.VIDEOS, """,
shares AS (SELECT country, trending_date, category, count(DISTINCT video_id) AS n_videos FROM daily GROUP BY ALL),
span AS (SELECT country, min(trending_date) AS s, max(trending_date) AS e FROM daily GROUP BY country),
dates AS (SELECT country, unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
          FROM span),
cats AS (SELECT DISTINCT country, category FROM shares),
slots AS (
  SELECT d.country, d.date, c.category, sum(s.n_videos)::BIGINT AS slots_7d
  FROM dates d JOIN cats c USING (country)
  JOIN shares s ON s.country = d.country AND s.category = c.category
    AND s.trending_date BETWEEN d.date - 6 AND d.date
  GROUP BY ALL)
SELECT country, date, category, slots_7d, sum(slots_7d) OVER (PARTITION BY country, date)::BIGINT AS total_7d,
       slots_7d / sum(slots_7d) OVER (PARTITION BY country, date) AS share_7d
FROM slots WHERE slots_7d > 0""")


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.trending_streaks(I.daily(spark, data_dir))


TRENDING_STREAKS_SQL = SQ.with_ctes(SQ.VIDEOS, """,
runs AS (
  SELECT country, video_id, trending_date,
         trending_date - (row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date))::INTEGER
           AS run
  FROM daily),
streaks AS (SELECT country, video_id, min(trending_date) AS start_date, max(trending_date) AS end_date
            FROM runs GROUP BY country, video_id, run)
SELECT country, video_id,
       row_number() OVER (PARTITION BY country, video_id ORDER BY start_date)::INTEGER AS streak_no,
       start_date, end_date, (end_date - start_date + 1)::INTEGER AS n_days
FROM streaks""")


def daily_new_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_new_trending_videos(I.daily(spark, data_dir))


DAILY_NEW_TRENDING_VIDEOS_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT country, trending_date, count(*) AS n_videos, count(*) FILTER (WHERE is_new) AS n_new,
       count(*) FILTER (WHERE NOT is_new) AS n_returning
FROM (SELECT country, trending_date,
             trending_date = min(trending_date) OVER (PARTITION BY country, video_id) AS is_new
      FROM daily)
GROUP BY ALL""")


def trending_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.trending_duration_distribution(I.daily(spark, data_dir))


TRENDING_DURATION_DISTRIBUTION_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT country, days, n_videos,
       sum(n_videos) OVER (PARTITION BY country ORDER BY days DESC)
         / sum(n_videos) OVER (PARTITION BY country) AS share_at_least
FROM (SELECT country, days::INTEGER AS days, count(*) AS n_videos
      FROM (SELECT country, video_id, count(*) AS days FROM daily GROUP BY ALL) GROUP BY ALL)""")


def views_growth_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.views_growth_exponent(D.daily_view_gains(I.daily(spark, data_dir)))


VIEWS_GROWTH_EXPONENT_SQL = SQ.with_ctes(SQ.VIDEOS, """,
pts AS (
  SELECT country, video_id, ln(row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date)) AS x,
         views
  FROM daily),
fit AS (
  SELECT country, video_id, count(*) AS n_points, regr_slope(ln(views), x) AS exponent,
         regr_intercept(ln(views), x) AS intercept, regr_sxy(ln(views), x) AS sxy,
         regr_sxx(ln(views), x) AS sxx, regr_syy(ln(views), x) AS syy
  FROM pts WHERE views > 0 GROUP BY ALL)
SELECT country, video_id, n_points, exponent, intercept,
       CASE WHEN syy > 0 AND sxx > 0 THEN least(1.0, sxy * sxy / (sxx * syy)) END AS r2
FROM fit WHERE n_points >= 3""")


# Export files delivered as text lines.


def missing_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.missing_export_days(I.raw(spark, data_dir))


def rising_tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.rising_tag_terms(I.prepared(spark, data_dir), I.stops(spark, data_dir))


def success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.success_factors(I.videos(spark, data_dir), D.video_trending_lifecycle(I.daily(spark, data_dir)),
                             I.stops(spark, data_dir))


def video_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of each video's description data, written as a table."""
    return _write(spark, data_dir, "video_metadata_history", N.video_metadata_history(I.prepared(spark, data_dir)))


def country_lead_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = I.prepared(spark, data_dir)
    return lead_rank(D.trend_propagation(D.daily_snapshots(prepared)), prepared)


# Approximate answers.

def approx_distinct_videos_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_videos_per_day(I.prepared(spark, data_dir))


def approx_distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_channels(I.prepared(spark, data_dir))


def approx_like_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_like_ratio_quantiles(I.videos(spark, data_dir))


def approx_frequent_tag_terms(spark: SparkSession, data_dir: str,
                              support: float = 0.001) -> DataFrame:
    return AP.approx_frequent_tag_terms(I.videos(spark, data_dir), I.stops(spark, data_dir), support)


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_titles(I.videos(spark, data_dir))


# Stored tables.

def write_partitioned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared snapshots written partitioned by country and trending day."""
    path = new_folder(spark, "partitioned_snapshots")
    counts = TB.write_partitioned_snapshots(I.prepared(spark, data_dir), path)
    record_result(spark, "partitioned_snapshots", data_dir, path)
    return counts


def upsert_video_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video table kept current by merging each load date's rows, resumable."""
    store = TB.input_store(spark, "upserted_videos", data_dir)
    return TB.upsert_video_table(I.raw(spark, data_dir), I.lookup(spark, data_dir), store)


def video_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's load changed in the video table, written as a table of its own by every run."""
    load_date = F.to_date("ingest_ts").alias("load_date")
    prepared = P.prepare_snapshots(I.raw(spark, data_dir), I.lookup(spark, data_dir), [load_date])
    return _write(spark, data_dir, "video_table_changes", L.video_table_changes(prepared))


def run_trending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis, each result written under its name."""
    root = new_folder(spark, "trending_report")
    counts = TB.run_trending_report(I.raw(spark, data_dir), I.lookup(spark, data_dir), I.stops(spark, data_dir), root)
    record_result(spark, "trending_report", data_dir, root)
    return counts


# Streams over the arriving snapshot rows.

def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_table_stream(spark, f"{data_dir}/trending_snapshots.parquet")


def stream_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TB.input_store(spark, "stream_video_table", data_dir)
    videos, _ = S.maintain_video_table(_stream(spark, data_dir), I.lookup(spark, data_dir),
                                       I.stops(spark, data_dir), store)
    return videos


def stream_tag_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TB.input_store(spark, "stream_video_table", data_dir)
    _, terms = S.maintain_video_table(_stream(spark, data_dir), I.lookup(spark, data_dir),
                                      I.stops(spark, data_dir), store)
    return terms


def stream_dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TB.input_store(spark, "stream_deduped_snapshots", data_dir)
    return S.dedupe_stream(_stream(spark, data_dir), store)


def stream_country_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TB.input_store(spark, "stream_country_day_counts", data_dir)
    return S.country_day_counts_stream(_stream(spark, data_dir), I.lookup(spark, data_dir), store)


def stream_hourly_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TB.input_store(spark, "stream_hourly_ingest_counts", data_dir)
    return S.hourly_ingest_counts_stream(_stream(spark, data_dir), store)


# Learned views of the data.


# Reach across countries, by channel and by category.

def channel_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.channel_country_reach(I.daily(spark, data_dir))


CHANNEL_COUNTRY_REACH_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT channel_title, count(DISTINCT video_id) AS n_videos, count(DISTINCT country) AS n_countries,
       list_sort(list(DISTINCT country)) AS countries, min(trending_date) AS first_trending,
       max(trending_date) AS last_trending, count(*) AS n_video_days
FROM daily GROUP BY channel_title""")


def category_trend_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = I.prepared(spark, data_dir)
    return D.category_trend_spread(L.build_video_table(prepared), D.daily_snapshots(prepared))


CATEGORY_TREND_SPREAD_SQL = SQ.with_ctes(SQ.VIDEOS, """,
firsts AS (SELECT video_id, country, min(trending_date) AS first_date FROM daily GROUP BY ALL),
per_video AS (SELECT video_id, count(*) AS n, max(first_date) - min(first_date) AS spread
              FROM firsts GROUP BY video_id),
joined AS (SELECT v.category, coalesce(p.n, 0) AS n, p.spread FROM videos v LEFT JOIN per_video p USING (video_id))
SELECT category, count(*) AS n_videos, count(*) FILTER (WHERE n >= 2) AS n_multi_country,
       count(*) FILTER (WHERE n >= 2) / count(*) AS share_multi_country, avg(n) AS mean_countries,
       avg(spread) FILTER (WHERE n >= 2) AS mean_spread_days
FROM joined GROUP BY category""")


def channel_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.channel_trending_streaks(I.daily(spark, data_dir))


CHANNEL_TRENDING_STREAKS_SQL = SQ.with_ctes(SQ.VIDEOS, """,
days AS (SELECT channel_title, country, trending_date, count(*) AS n FROM daily GROUP BY ALL),
runs AS (
  SELECT *, trending_date - (row_number() OVER (PARTITION BY channel_title, country
                                                ORDER BY trending_date))::INTEGER AS run
  FROM days),
streaks AS (SELECT channel_title, country, min(trending_date) AS start_date, max(trending_date) AS end_date,
                   sum(n)::BIGINT AS n_video_days
            FROM runs GROUP BY channel_title, country, run)
SELECT channel_title, country,
       row_number() OVER (PARTITION BY channel_title, country ORDER BY start_date)::INTEGER AS streak_no,
       start_date, end_date, (end_date - start_date + 1)::INTEGER AS n_days, n_video_days
FROM streaks""")


def category_publish_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_publish_hour_profile(I.videos(spark, data_dir))


CATEGORY_PUBLISH_HOUR_PROFILE_SQL = SQ.with_ctes(SQ.VIDEOS, """
SELECT category, publish_hour, n_videos, n_videos / sum(n_videos) OVER (PARTITION BY category) AS share
FROM (SELECT category, publish_hour, count(*) AS n_videos FROM videos GROUP BY category, publish_hour)""")


# Repairs, the report over time, forecasts and suggestions.

def repair_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with wrong days and missing texts repaired, written as a table that preparation can read."""
    return _write(spark, data_dir, "repaired_snapshots", repaired_rows(I.raw(spark, data_dir), I.lookup(spark, data_dir)))


_FILLED = ["title", "channel_title", "category_id", "publish_time", "tags", "thumbnail_link"]
_REPAIRED = ["trending_date", "title", "channel_title", "category_id", "publish_time", "tags", "thumbnail_link"]

REPAIR_SNAPSHOTS_SQL = SQ.with_ctes(SQ.LOOKUP, """,
known AS (SELECT DISTINCT country, category_id AS id FROM lookup WHERE category IS NOT NULL),
present AS (
  SELECT r.* REPLACE (k.id AS category_id), r.category_id AS old_id
  FROM trending_snapshots r LEFT JOIN known k ON k.country = r.country AND k.id = trim(r.category_id, ' ')),
latest AS (
  SELECT country, video_id, """ + ", ".join(
    f"first({c} ORDER BY ingest_ts DESC, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _FILLED) + """
  FROM present GROUP BY ALL),
filled AS (
  SELECT p.* REPLACE (
    CASE WHEN regexp_full_match(source_file, '[A-Z]{2}/20[0-9]{2}-[0-9]{2}-[0-9]{2}(\\.resend)?\\.csv')
           AND try_cast(substr(source_file, 4, 10) AS DATE) IS NOT NULL
         THEN strftime(try_cast(substr(source_file, 4, 10) AS DATE), '%y.%d.%m') ELSE trending_date END AS trending_date,
    """ + ", ".join(f"coalesce(p.{c}, l.{c}{', trim(old_id, chr(32))' if c == 'category_id' else ''}) AS {c}"
                    for c in _FILLED) + """),
    p.trending_date AS old_trending_date, """ + ", ".join(f"p.{c} AS old_{c}" for c in _FILLED if c != "category_id") + """,
    p.old_id AS old_category_id
  FROM present p LEFT JOIN latest l ON l.country = p.country AND l.video_id = p.video_id)
SELECT video_id, country, trending_date, title, channel_title, category_id, publish_time, tags, views, likes, dislikes,
       comment_count, thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description,
       source_file, ingest_ts,
       list_filter([""" + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _REPAIRED) + """],
                   lambda c: c IS NOT NULL) AS repaired
FROM filled""")


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six answers as they stood at the end of each month of loading, written as a table."""
    return _write(spark, data_dir, "report_history",
                  H.report_history(I.raw(spark, data_dir), I.lookup(spark, data_dir), I.stops(spark, data_dir)))


def trend_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known when each video first trended in a country and how long it trended, written as a table."""
    return _write(spark, data_dir, "trend_training_table", FC.trend_training_table(I.prepared(spark, data_dir)))


TREND_TRAINING_TABLE_SQL = SQ.with_ctes(SQ.PREPARED, """,
days AS (
  SELECT * FROM prepared WHERE trending_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY country, video_id, trending_date
    ORDER BY views DESC NULLS LAST, publish_time DESC NULLS LAST, channel_title, category, likes_ratio NULLS LAST) = 1),
firsts AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date) = 1)
SELECT f.country, f.video_id, f.trending_date AS first_date, f.channel_title, f.category, f.views, f.likes_ratio,
       (SELECT count(*) FROM firsts o WHERE o.video_id = f.video_id AND o.trending_date < f.trending_date) AS countries_before,
       (SELECT count(*) FROM firsts o WHERE o.country = f.country AND o.channel_title = f.channel_title
          AND o.trending_date < f.trending_date) AS channel_videos,
       (SELECT avg(o.views) FROM firsts o WHERE o.country = f.country AND o.channel_title = f.channel_title
          AND o.trending_date < f.trending_date) AS channel_mean_views,
       (SELECT avg(o.views) FROM firsts o WHERE o.country = f.country AND o.category = f.category
          AND o.trending_date < f.trending_date) AS category_mean_views,
       (SELECT count(*) FROM days d WHERE d.country = f.country AND d.video_id = f.video_id) AS n_days,
       (SELECT max(trending_date) FROM days d WHERE d.country = f.country AND d.video_id = f.video_id)
         < (SELECT max(trending_date) FROM days d WHERE d.country = f.country) AS ended
FROM firsts f""")


def trending_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.trending_time_effects(I.videos(spark, data_dir), D.video_trending_lifecycle(I.daily(spark, data_dir)))

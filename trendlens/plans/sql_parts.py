"""Shared pieces of the DuckDB SQL that states what the jobs return.

Each job in `trendlens.plans.queries` that has a plain-SQL statement of its
result keeps it beside its code, as a constant named after the job with a
`_SQL` suffix. The statements run over views named after the raw tables
(trending_snapshots, category_docs, stop_terms, export_lines) and are
written from the rules the jobs follow, independently of the Spark code;
the tests compare each job with its statement. The steps many statements
share (the lookup, the prepared snapshots, the video tables, the daily
snapshots, the tag words) are common table expressions defined here and
put in front of each statement with `with_ctes`.
"""

from __future__ import annotations

# Ratios rounded half-up from the shortest decimal text of the quotient,
# which is how Spark rounds a double.
RATIO = "round(({x} / nullif(views, 0))::VARCHAR::DECIMAL(38,20), 4)::DOUBLE"

LOOKUP = """
lookup AS (
  SELECT country, it.id AS category_id, it.snippet.title AS category,
         it.snippet.assignable AS assignable
  FROM (SELECT country, unnest(items) AS it FROM category_docs)
)"""

MEASURE = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "AND isfinite(try_cast({c} AS DOUBLE)) THEN try_cast({c} AS DOUBLE) END")

PREPARED = LOOKUP + """,
attached AS (
  SELECT r.*, l.category
  FROM trending_snapshots r LEFT JOIN lookup l
    ON r.country = l.country AND r.category_id = l.category_id
),
complete AS (
  SELECT * FROM attached
  WHERE video_id IS NOT NULL AND trending_date IS NOT NULL AND title IS NOT NULL
    AND channel_title IS NOT NULL AND publish_time IS NOT NULL AND tags IS NOT NULL
    AND views IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL
    AND comment_count IS NOT NULL AND thumbnail_link IS NOT NULL AND category IS NOT NULL
),
typed AS (
  SELECT country, video_id,
    CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}')
         THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS trending_date,
    title, channel_title, category_id, category,
    CASE WHEN regexp_full_match(publish_time,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?')
         THEN try_cast(regexp_replace(publish_time, 'Z$', '') AS TIMESTAMP) END AS publish_time,
    tags, """ + ", ".join(MEASURE.format(c=c) + f" AS {c}"
                          for c in ["views", "likes", "dislikes", "comment_count"]) + """,
    thumbnail_link
  FROM complete
),
prepared AS (
  SELECT *, """ + RATIO.format(x="likes") + """ AS likes_ratio,
         """ + RATIO.format(x="dislikes") + """ AS dislikes_ratio
  FROM typed
)"""

VIDEO_ORDER = """publish_time DESC NULLS LAST, trending_date DESC NULLS LAST, views DESC NULLS LAST,
    country ASC NULLS LAST, title ASC NULLS LAST, channel_title ASC NULLS LAST,
    category_id ASC NULLS LAST, category ASC NULLS LAST, tags ASC NULLS LAST,
    likes ASC NULLS LAST, dislikes ASC NULLS LAST, comment_count ASC NULLS LAST,
    thumbnail_link ASC NULLS LAST"""

VIDEO_COLUMNS = """video_id, country, trending_date, title, channel_title, category_id, category,
    publish_time, tags, views, likes, dislikes, comment_count, thumbnail_link, likes_ratio,
    dislikes_ratio, publish_time::DATE AS publish_date,
    strftime(publish_time, '%H:%M:%S') AS publish_clock, hour(publish_time)::INTEGER AS publish_hour"""

VIDEOS = PREPARED + """,
videos AS (
  SELECT """ + VIDEO_COLUMNS + """
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY """ + VIDEO_ORDER + """) AS rn
        FROM prepared)
  WHERE rn = 1
),
country_videos AS (
  SELECT """ + VIDEO_COLUMNS + """
  FROM (SELECT *, row_number() OVER (PARTITION BY country, video_id ORDER BY """ + VIDEO_ORDER + """) AS rn
        FROM prepared)
  WHERE rn = 1
),
daily AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (
          PARTITION BY country, video_id, trending_date
          ORDER BY views DESC NULLS LAST, publish_time DESC NULLS LAST, title ASC NULLS LAST,
            channel_title ASC NULLS LAST, category_id ASC NULLS LAST, category ASC NULLS LAST,
            tags ASC NULLS LAST, likes ASC NULLS LAST, dislikes ASC NULLS LAST,
            comment_count ASC NULLS LAST, thumbnail_link ASC NULLS LAST) AS rn
        FROM prepared WHERE trending_date IS NOT NULL)
  WHERE rn = 1
)"""

# Tag words: ASCII letter runs of the lower-cased tags, six informal
# contractions split after the third letter, stop words (split the same
# way) and words under three letters removed.
TERMS = VIDEOS + """,
runs AS (
  SELECT v.video_id, v.country, v.category, w.word
  FROM {source} v,
       unnest(string_split(trim(regexp_replace(lower(v.tags), '[^a-z]+', ' ', 'g')), ' ')) AS w(word)
  WHERE v.tags IS NOT NULL AND w.word <> ''
),
split_words AS (
  SELECT video_id, country, category, word AS term FROM runs
  WHERE word NOT IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
  UNION ALL
  SELECT video_id, country, category, substr(word, 1, 3) FROM runs
  WHERE word IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
  UNION ALL
  SELECT video_id, country, category, substr(word, 4) FROM runs
  WHERE word IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
),
stops AS (
  SELECT DISTINCT w.word AS term
  FROM stop_terms s,
       unnest(string_split(trim(regexp_replace(lower(s.term), '[^a-z]+', ' ', 'g')), ' ')) AS w(word)
  WHERE w.word <> ''
),
words AS (
  SELECT * FROM split_words
  WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM stops)
)"""

MEASURES = ["views", "likes", "dislikes", "comment_count", "likes_ratio", "dislikes_ratio"]


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


def correlation_sql(source: str, keys: list[str]) -> str:
    key_cols = "".join(f"{k}, " for k in keys)
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    parts = []
    for x in MEASURES:
        for y in MEASURES:
            r = f"corr({y}, {x})" if x != y else f"CASE WHEN var_pop({x}) > 0 THEN 1.0 END"
            parts.append(
                f"SELECT {key_cols}'{x}' AS col_x, '{y}' AS col_y, "
                f"CASE WHEN {r} IS NULL OR isnan({r}) THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END AS r "
                f"FROM {source}{group}"
            )
    return "\nUNION ALL\n".join(parts)


def top_viewed_sql(source: str, where: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY views DESC NULLS LAST, video_id)::INTEGER AS rank, video_id,
         thumbnail_link, title, views, likes_ratio, dislikes_ratio, category
  FROM {source} {where})
WHERE rank <= 10"""


def completeness_sql() -> str:
    cols = ["country", "video_id", "trending_date", "title", "channel_title", "publish_time",
            "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link", "category"]
    parts = []
    for stage, table in (("before", "attached"), ("after", "complete")):
        for c in cols:
            parts.append(f"SELECT '{stage}' AS stage, '{c}' AS column_name, count({c}) AS n_non_null, "
                         f"count(*) AS n_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


RAW_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "ingest_ts", "video_id", "country", "source_file", "trending_date", "title", "channel_title",
    "category_id", "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
])

TRENDING_OK = ("regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
               "AND try_strptime('20' || {c}, '%Y.%d.%m') IS NOT NULL")
PUBLISH_OK = ("regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
              "(\\.[0-9]+)?Z?') AND try_cast(regexp_replace({c}, 'Z$', '') AS TIMESTAMP) IS NOT NULL")
MEASURE_OK = ("(regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
              "AND isfinite(try_cast({c} AS DOUBLE)))")

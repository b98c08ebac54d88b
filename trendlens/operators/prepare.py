"""From raw snapshot rows to complete, typed snapshots.

The order of the cleaning steps matters and is kept: attach the category,
drop incomplete rows, then type. So an empty string or a null description
never removes a row, a row in a category its country does not list is
removed, and a counter that fails to parse becomes null without removing
its row. Every step is a narrow transformation except the broadcast join
to the category lookup, so preparation never shuffles the snapshot rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import parsing as P
from trendlens.operators.categories import attach_category
from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.sources.tables import RAW_COLUMNS

# Fields that must all be present for a snapshot row to be kept.
REQUIRED_FIELDS = [
    "video_id", "trending_date", "title", "channel_title", "publish_time",
    "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "category",
]

MEASURES = ["views", "likes", "dislikes", "comment_count"]

# Columns a completeness count reports, in order.
PROFILED_FIELDS = [
    "country", "video_id", "trending_date", "title", "channel_title",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "category",
]

PREPARED_COLUMNS = [
    "country", "video_id", "trending_date", "title", "channel_title",
    "category_id", "category", "publish_time", "tags", "views", "likes",
    "dislikes", "comment_count", "thumbnail_link", "likes_ratio",
    "dislikes_ratio",
]


def dedupe_snapshots(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, comparing every column, nulls equal.

    Map-side partial aggregation removes most copies before the shuffle.
    """
    return raw.select(*RAW_COLUMNS).dropDuplicates()


def is_complete(fields: list[str] = REQUIRED_FIELDS) -> F.Column:
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, fields: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keeps rows with every field in `fields` non-null; empty strings stay."""
    return df.where(is_complete(fields))


def type_snapshots(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Types the text fields and adds the two engagement ratios."""
    typed = df.withColumns({
        "trending_date": P.parse_trending_date("trending_date"),
        "publish_time": P.parse_publish_time("publish_time"),
        **{m: P.parse_measure(m) for m in MEASURES},
    })
    return typed.withColumns({
        "likes_ratio": P.engagement_ratio("likes", "views"),
        "dislikes_ratio": P.engagement_ratio("dislikes", "views"),
    }).select(*PREPARED_COLUMNS, *(keep or []))


def prepare_snapshots(raw: DataFrame, lookup: DataFrame, extra: list | None = None) -> DataFrame:
    """Complete, typed snapshots with category names and engagement ratios.

    Repeated raw rows stay; text is kept exactly. `extra` columns computed
    from the raw row are carried along after the prepared ones.
    """
    extra = extra or []
    attached = attach_category(raw.select(*RAW_COLUMNS[:13], *extra), lookup)
    return type_snapshots(drop_incomplete(attached), [c for c in attached.columns if c not in RAW_COLUMNS
                                                      and c != "category"])


def completeness_counts(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Non-null counts per column before and after incomplete rows are removed.

    Both stages come from one aggregation over one scan: the 'after' count
    of a column only counts rows that pass the completeness rule. Returns
    26 rows of (stage, column_name, n_non_null, n_rows).
    """
    attached = attach_category(raw.select(*RAW_COLUMNS[:13]), lookup)
    complete = is_complete()
    aggs = [F.count(F.lit(1)).alias("before__rows"),
            F.count(F.when(complete, F.lit(1))).alias("after__rows")]
    for name in PROFILED_FIELDS:
        aggs.append(F.count(name).alias(f"before__{name}"))
        aggs.append(F.count(F.when(complete, F.col(name))).alias(f"after__{name}"))
    counts = attached.agg(*aggs)
    rows = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.col(f"{stage}__{name}").alias("n_non_null"),
            F.col(f"{stage}__rows").alias("n_rows"),
        )
        for stage in ("before", "after")
        for name in PROFILED_FIELDS
    ]
    return counts.select(F.inline(F.array(*rows)))


def validate_snapshots(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw rows failing a preparation rule, with the reasons, in rule order.

    Reasons: missing_field, unknown_category (no titled lookup row for the
    row's own country and exact id), bad_trending_date, bad_publish_time,
    bad_measure (a counter present but not a finite decimal number).
    Repeated raw rows repeat.
    """
    titled = broadcast_if_bounded(
        lookup.where(F.col("category").isNotNull())
        .select("country", "category_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    joined = raw.join(titled, ["country", "category_id"], "left")

    def present(name: str) -> F.Column:
        return F.col(name).isNotNull()

    missing = ~is_complete([f for f in REQUIRED_FIELDS if f != "category"] + ["category_id"])
    unknown = present("category_id") & F.col("known").isNull()
    bad_date = present("trending_date") & ~P.valid_trending_date("trending_date")
    bad_time = present("publish_time") & P.parse_publish_time("publish_time").isNull()
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | (present(m) & P.parse_measure(m).isNull())

    checks = [
        ("missing_field", missing),
        ("unknown_category", unknown),
        ("bad_trending_date", bad_date),
        ("bad_publish_time", bad_time),
        ("bad_measure", bad_measure),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return (
        joined.select("video_id", "country", "source_file", "ingest_ts", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def earliest_arrived_snapshot(raw: DataFrame) -> DataFrame:
    """The raw row with the smallest ingest_ts, ties by the other columns.

    `orderBy` next to `limit` plans as a distributed top-k: each task keeps
    its own best row and only those reach the final merge.
    """
    order = [F.col("ingest_ts").asc_nulls_last(), F.col("video_id").asc_nulls_last(),
             F.col("country").asc_nulls_last(), F.col("source_file").asc_nulls_last()]
    rest = [c for c in RAW_COLUMNS if c not in ("ingest_ts", "video_id", "country", "source_file")]
    order += [F.col(c).asc_nulls_last() for c in rest]
    return raw.select(*RAW_COLUMNS).orderBy(*order).limit(1)


def late_arrival_report(raw: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per country and trending day: raw rows, rows arriving late, and the largest delay.

    The delay is the load date minus the trending day; a row is late when it
    exceeds `late_after_days`. Rows whose trending_date does not parse are
    left out.
    """
    dated = raw.select(
        "country",
        P.parse_trending_date("trending_date").alias("trending_date"),
        F.to_date("ingest_ts").alias("_loaded"),
    ).where(F.col("trending_date").isNotNull())
    delay = F.datediff("_loaded", "trending_date")
    return dated.withColumn("_delay", delay).groupBy("country", "trending_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > late_after_days, F.lit(1))).alias("n_late"),
        F.max("_delay").alias("max_delay_days"),
    )

"""Jobs that maintain stored tables: partitioned snapshots, the incremental
video table, and the end-to-end report.

All of them are safe to rerun and never remove what another run wrote. A
rerun within the same application replaces what the first attempt wrote
(for partitioned tables, only the partitions present in the new data). The
incremental job adds what each run merges to a `ChangeStore` in one commit,
so a stop at any point is resumed by redoing at most the run that was in
progress.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators import analysis as A
from trendlens.operators import terms as TM
from trendlens.operators.latest import (
    VIDEO_COLUMNS, add_publish_parts, build_video_table, latest_per_key,
)
from trendlens.operators.prepare import PREPARED_COLUMNS, completeness_counts, prepare_snapshots
from trendlens.sources.changes import ChangeStore
from trendlens.sources.storage import mark_written, save_mode, store_root, store_table, write_result


# Bumped whenever the layout of a stored table or stream state changes, so a
# store written by an older layout is never resumed.
STORE_LAYOUT = 5


def input_store(spark: SparkSession, name: str, data_dir: str, root: str | None = None) -> str:
    """A folder for job `name` over input `data_dir`, stable across reruns of the same input."""
    key = f"{STORE_LAYOUT}:{data_dir if '://' in data_dir else os.path.abspath(data_dir)}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(store_root(spark, root), name, tag)


def write_partitioned_snapshots(prepared: DataFrame, path: str) -> DataFrame:
    """Writes prepared rows partitioned by country and trending_date; returns rows per partition.

    `path` must be new or written earlier by this application; a rerun then
    replaces exactly the partitions present in `prepared` (dynamic partition
    overwrite), so it leaves the same table and never doubles rows. Rows
    without a trending date go to the default (null) partition.
    """
    spark = prepared.sparkSession
    # Without this, every task would write a file per country and day; large days are still split.
    rows = prepared.select(*PREPARED_COLUMNS).hint("rebalance", F.col("country"), F.col("trending_date"))
    (rows.write.mode(save_mode(spark, path)).option("partitionOverwriteMode", "dynamic")
     .partitionBy("country", "trending_date").parquet(path))
    mark_written(spark, path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.groupBy("country", "trending_date").agg(F.count(F.lit(1)).alias("n_rows"))


def upsert_video_table(raw: DataFrame, lookup: DataFrame, store: str) -> DataFrame:
    """Merges raw rows by load date into the video table kept in `store`; returns the table.

    The store also has the number of raw rows merged for each load date, null
    included. Dates that have more rows now, or are new, are pending: their
    best row per video is added together with the new numbers. So a run
    writes in proportion to what arrived, and rows that come later for a date
    that was merged before are not missed. The best of all stored rows is the
    video table; merging a date again changes nothing. A run that stops before
    its commit leaves its dates pending.
    """
    load_date = F.to_date("ingest_ts")
    kept = ChangeStore(raw.sparkSession, store, {
        "videos": lambda df: latest_per_key(df, ["video_id"]),
        "merged": lambda df: df.groupBy("batch_date").agg(F.max("n_rows").alias("n_rows"))})
    pending = store_table(raw.groupBy(load_date.alias("batch_date")).agg(F.count(F.lit(1)).alias("n_rows")), "arrived")
    merged = kept.read("merged")
    if merged is not None:
        done = merged.withColumnsRenamed({"batch_date": "_date", "n_rows": "_n"})
        pending = pending.join(done, F.col("batch_date").eqNullSafe(F.col("_date")) & (F.col("_n") >= F.col("n_rows")), "left_anti")
    dates = [r["batch_date"] for r in pending.select("batch_date").collect()]  # one row per calendar day
    if dates:
        arrived = load_date.isin([d for d in dates if d])
        rows = raw.where((arrived | load_date.isNull()) if None in dates else arrived)
        best = latest_per_key(prepare_snapshots(rows, lookup).select(*PREPARED_COLUMNS), ["video_id"])
        kept.commit(kept.last_batch() + 1, {"videos": best, "merged": pending})
    best = kept.read("videos")
    if best is None:
        return build_video_table(prepare_snapshots(raw, lookup).select(*PREPARED_COLUMNS))
    return add_publish_parts(latest_per_key(best, ["video_id"])).select(*VIDEO_COLUMNS)


# The results of the end-to-end report, in the order they are written.
REPORT_RESULTS = [
    "prepare_snapshots", "build_video_table", "completeness_counts", "engagement_correlation",
    "category_video_counts", "publish_hour_counts", "top_like_ratio_videos", "top_viewed_videos",
    "tag_cloud_weights",
]


def run_trending_report(raw: DataFrame, lookup: DataFrame, stop_terms: DataFrame,
                        root: str) -> DataFrame:
    """Runs the whole analysis and writes each result under `root/<result name>`.

    The prepared snapshots and the video table are written first and every
    later result reads the stored video table, so the raw data is prepared
    once. `root` must be new or written earlier by this application.
    Returns (result, n_rows) per result.
    """
    spark = raw.sparkSession

    def path(name: str) -> str:
        return os.path.join(root, name)

    prepared = write_result(prepare_snapshots(raw, lookup), path("prepare_snapshots"))
    videos = write_result(build_video_table(prepared), path("build_video_table"))
    results = {
        "completeness_counts": completeness_counts(raw, lookup),
        "engagement_correlation": A.correlation_matrix(videos),
        "category_video_counts": A.category_counts(videos),
        "publish_hour_counts": A.publish_hour_counts(videos),
        "top_like_ratio_videos": A.top_by_like_ratio(videos),
        "top_viewed_videos": A.top_by_views(videos),
        "tag_cloud_weights": TM.tag_cloud_weights(videos, stop_terms),
    }
    for name, df in results.items():
        write_result(df, path(name))
    counts = [(name, spark.read.parquet(path(name)).count()) for name in REPORT_RESULTS]
    schema = T.StructType([T.StructField("result", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def answers_in_one_table(videos: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """The six answers over a video table as rows (answer, item, value)."""
    answers = {
        "engagement_correlation": (A.correlation_matrix(videos), F.concat_ws(",", "col_x", "col_y"), "r"),
        "category_video_counts": (A.category_counts(videos), F.col("category"), "n_videos"),
        "publish_hour_counts": (A.publish_hour_counts(videos), F.col("publish_hour").cast("string"), "n_videos"),
        "top_like_ratio_videos": (A.top_by_like_ratio(videos), F.col("video_id"), "likes_ratio"),
        "top_viewed_videos": (A.top_by_views(videos), F.col("video_id"), "views"),
        "tag_cloud_weights": (TM.tag_cloud_weights(videos, stop_terms), F.col("term"), "weight"),
    }
    parts = [df.select(F.lit(name).alias("answer"), item.alias("item"), F.col(value).cast("double").alias("value"))
             for name, (df, item, value) in answers.items()]
    return reduce(DataFrame.unionByName, parts)

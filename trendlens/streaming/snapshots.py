"""Structured Streaming jobs over arriving snapshot rows.

Raw snapshot files land in a folder; `read_snapshot_stream` reads them as a
file stream. Every job keeps its state in a checkpoint under its own store
folder, so a stopped job restarts from its last committed micro-batch.

Each micro-batch adds its own changes to a `ChangeStore` inside
`foreachBatch`. A batch replayed after a failure finds its number in the
store and is skipped, or, if it was never committed, is computed again, so
results are exact across restarts. Results are merged on reading. No state is forgotten, so a row counts however late
it arrives.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.latest import VIDEO_COLUMNS, add_publish_parts, latest_per_key
from trendlens.operators.prepare import PREPARED_COLUMNS, dedupe_snapshots, prepare_snapshots
from trendlens.operators.terms import term_frequencies, video_terms
from trendlens.sources.changes import ChangeStore
from trendlens.sources.storage import store_table
from trendlens.sources.tables import RAW_COLUMNS, RAW_SCHEMA


def read_snapshot_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw snapshot rows of the Parquet files in `folder` matching `file_glob`, as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Raw snapshot rows of the Parquet table at `path`, a file or a folder of part files, as a stream."""
    # A stream takes a plain path for a folder; a pattern matches a single file too.
    return spark.readStream.schema(RAW_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


Merge = Callable[[DataFrame], DataFrame]


def _run(stream: DataFrame, kept: ChangeStore, changes: Callable[[DataFrame], dict[str, DataFrame]], store: str) -> None:
    """Runs the stream over everything that has arrived, adding what `changes` makes of each batch to `kept`."""

    def add(batch: DataFrame, batch_id: int) -> None:
        if kept.last_batch() < batch_id:
            kept.commit(batch_id, changes(batch))

    query = (stream.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(store, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _sums(keys: list[str], count: str) -> Merge:
    return lambda df: df.groupBy(*keys).agg(F.sum(count).alias(count))


def maintain_video_table(stream: DataFrame, lookup: DataFrame, stop_terms: DataFrame,
                         store: str) -> tuple[DataFrame, DataFrame]:
    """Keeps the video table and its tag-word counts current as snapshot rows arrive.

    Each micro-batch stores its best row per video. The best of those under
    the video table's ordering is the table, whatever order rows came in.
    Word counts are kept as signed changes: if a video's row is replaced, the
    words of its old tags are withdrawn and those of the new tags added, so
    only the videos of a batch are counted. A batch uses the lookup and the
    stop words as they are when it runs. Returns (videos, term counts) as of
    the end of the run.
    """
    spark = stream.sparkSession
    kept = ChangeStore(spark, os.path.join(store, "tables"), {
        "videos": lambda df: latest_per_key(df, ["video_id"]), "terms": _sums(["term"], "n")})

    def words(videos: DataFrame, sign: int) -> DataFrame:
        return term_frequencies(video_terms(videos, [], stop_terms)).withColumn("n", F.col("n") * sign)

    def changes(batch: DataFrame) -> dict[str, DataFrame]:
        best = store_table(latest_per_key(prepare_snapshots(batch, lookup).select(*PREPARED_COLUMNS), ["video_id"]), "batch-videos")
        stored = kept.read("videos")
        if stored is None:
            return {"videos": best, "terms": words(best, 1)}
        before = store_table(latest_per_key(stored.join(best.select("video_id"), "video_id", "left_semi")
                                            .select(*PREPARED_COLUMNS), ["video_id"]), "videos-before")
        now = latest_per_key(before.unionByName(best), ["video_id"])
        return {"videos": best, "terms": _sums(["term"], "n")(words(now, 1).unionByName(words(before, -1))).where("n != 0")}

    _run(stream, kept, changes, store)
    best, terms = kept.read("videos"), kept.read("terms")
    if best is None or terms is None:
        best = prepare_snapshots(spark.createDataFrame([], RAW_SCHEMA), lookup).select(*PREPARED_COLUMNS)
        terms = words(best, 1)
    videos = add_publish_parts(latest_per_key(best, ["video_id"])).select(*VIDEO_COLUMNS)
    return videos, _sums(["term"], "n")(terms).where("n != 0")


def _load_day() -> Column:
    return F.coalesce(F.unix_date(F.to_date("ingest_ts")), F.lit(-1)).alias("_day")


def _keyed(df: DataFrame) -> DataFrame:
    """Adds `_day`, the number of the load day, and `_row`, a hash of all columns."""
    # As text, the load time keeps its microseconds.
    row = F.struct(*(F.col(c).cast("string").alias(c) for c in RAW_COLUMNS))
    return df.withColumns({"_day": _load_day(), "_row": F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256)})


def unstored_rows(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The distinct rows of `batch` that are not in `stored`, with `_day` and `_row`."""
    if stored is None:
        # With nothing to join by the hash, copies are found by the columns themselves, which needs no sort.
        return _keyed(dedupe_snapshots(batch))
    # Load times alone give the days, so the rows are hashed and compared only once.
    days = [r["_day"] for r in batch.select(_load_day()).distinct().collect()]  # one row per calendar day
    new = _keyed(batch.select(*RAW_COLUMNS)).dropDuplicates(["_row"])
    return new.join(stored.where(F.col("_day").isin(days)).select("_row"), "_row", "left_anti")


def dedupe_stream(stream: DataFrame, store: str) -> DataFrame:
    """Stores each distinct raw row once, however late a copy comes.

    Copies share their load time. Stored rows lie in a folder per load day,
    and a batch is compared only with those of its own days, by a hash of all
    columns. Returns the stored table.
    """
    spark = stream.sparkSession
    kept = ChangeStore(spark, os.path.join(store, "tables"), {"raw": lambda df: df}, {"raw": "_day"})
    _run(stream, kept, lambda batch: {"raw": unstored_rows(batch, kept.read("raw"))}, store)
    stored = kept.read("raw")
    return spark.createDataFrame([], RAW_SCHEMA) if stored is None else stored.select(*RAW_COLUMNS)


def country_day_counts_stream(stream: DataFrame, lookup: DataFrame, store: str) -> DataFrame:
    """Distinct videos and prepared rows per (country, trending_date), late rows included.

    Each micro-batch stores its row count per (country, day, video).
    """
    keys = ["country", "trending_date", "video_id"]

    def changes(batch: DataFrame) -> dict[str, DataFrame]:
        dated = prepare_snapshots(batch, lookup).where(F.col("trending_date").isNotNull())
        return {"keys": dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))}

    kept = ChangeStore(stream.sparkSession, os.path.join(store, "tables"), {"keys": _sums(keys, "n_rows")})
    _run(stream, kept, changes, store)
    stored = kept.read("keys")
    if stored is None:
        return stream.sparkSession.createDataFrame(
            [], "country string, trending_date date, n_videos bigint, n_rows bigint")
    return stored.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows")).groupBy("country", "trending_date").agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum("n_rows").cast("bigint").alias("n_rows"))


def hourly_ingest_counts_stream(stream: DataFrame, store: str) -> DataFrame:
    """Raw rows, resent rows and distinct files per country in each whole hour of load time.

    Each micro-batch stores its row count per (country, hour, file). Load
    times have no time zone, so hours are cut without regard to the session's.
    """
    parts = (part("ingest_ts") for part in (F.year, F.month, F.day, F.hour))
    hour = F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0)).alias("window_start")

    def changes(batch: DataFrame) -> dict[str, DataFrame]:
        return {"files": batch.groupBy("country", hour, "source_file").agg(F.count(F.lit(1)).alias("n"))}

    kept = ChangeStore(stream.sparkSession, os.path.join(store, "tables"), {
        "files": _sums(["country", "window_start", "source_file"], "n")})
    _run(stream, kept, changes, store)
    stored = kept.read("files")
    if stored is None:
        return stream.sparkSession.createDataFrame(
            [], "country string, window_start timestamp_ntz, n_rows bigint, n_resend bigint, n_files bigint")
    resent = F.when(F.col("source_file").endswith(".resend.csv"), F.col("n")).otherwise(F.lit(0))
    return stored.groupBy("country", "window_start").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.sum(resent).cast("bigint").alias("n_resend"),
        F.count_distinct("source_file").alias("n_files"))

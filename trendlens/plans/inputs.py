"""Loading the inputs shared by the jobs.

Each job takes (spark, data_dir) where data_dir holds the raw Parquet
tables. The video table and the split export records take a shuffle of all
rows, so an application stores them and uses them again while the input files
stay the same.
Other derived inputs (the category lookup, prepared snapshots, the daily
snapshots) are built lazily, so Catalyst sees the whole plan and prunes
columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.categories import load_category_lookup
from trendlens.operators.daily import daily_snapshots
from trendlens.operators.exports import split_records
from trendlens.operators.latest import build_video_table, country_latest_videos
from trendlens.operators.prepare import prepare_snapshots
from trendlens.sources import tables
from trendlens.sources.storage import stored_once


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trending_snapshots(spark, data_dir)


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.category_docs(spark, data_dir)


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_category_lookup(docs(spark, data_dir))


def stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stop_terms(spark, data_dir)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.export_lines(spark, data_dir)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_snapshots(raw(spark, data_dir), lookup(spark, data_dir))


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video table, which most analyses read; it is prepared once per application for the same input files."""
    files = [tables.table_path(data_dir, name) for name in ("trending_snapshots", "category_docs")]
    return stored_once(spark, "videos", files, lambda: build_video_table(prepared(spark, data_dir)))


def split_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines as CSV records, split once per application for the same input files."""
    return stored_once(spark, "split-exports", [tables.table_path(data_dir, "export_lines")],
                       lambda: split_records(lines(spark, data_dir)))


def country_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_latest_videos(prepared(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_snapshots(prepared(spark, data_dir))

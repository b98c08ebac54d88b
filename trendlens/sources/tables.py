"""Readers for the raw tables.

Every reader returns a lazy DataFrame; nothing is collected. Parquet inputs
keep Spark's column pruning and predicate pushdown, so a query that needs
three columns reads three columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators import exports
from trendlens.sources.storage import store_table

# The nineteen columns of a raw snapshot row, in delivery order.
RAW_COLUMNS = [
    "video_id", "country", "trending_date", "title", "channel_title",
    "category_id", "publish_time", "tags", "views", "likes", "dislikes",
    "comment_count", "thumbnail_link", "comments_disabled",
    "ratings_disabled", "video_error_or_removed", "description",
    "source_file", "ingest_ts",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[:-1]]
    + [T.StructField("ingest_ts", T.TimestampNTZType())]
)

SNIPPET_TYPE = T.StructType([
    T.StructField("channelId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("assignable", T.BooleanType()),
])

ITEM_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET_TYPE),
])

CATEGORY_DOC_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM_TYPE)),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def trending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_snapshots")


def category_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_docs")


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_terms")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file_name, line_no, line): the numbered lines of text files; file_name is the whole path.

    Spark cuts large files into splits and reads them in parallel. Lines are
    numbered within their split, after all lines of the splits before it.
    """
    place = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split")]
    lines = store_table(spark.read.option("lineSep", "\n").text(path).select(
        *place, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), "csv-lines")
    splits = lines.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    nth = F.row_number().over(Window.partitionBy("file_name", "split").orderBy("at"))
    return lines.withColumn("nth", nth).join(splits.withColumn("before", before).drop("n"), ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("nth")).alias("line_no"), "line")


def scan_csv(spark: SparkSession, path: str | list[str], types: dict[str, str] | None = None,
             infer: bool = False, drop_malformed: bool = False) -> DataFrame:
    """Reads CSV exports with a header; quoted fields may hold newlines, commas and doubled quotes.

    The files of `path` may list their columns in different orders or lack
    some. Columns come in the order in which the files, by path, first name
    them. All are text unless `types` names types for them, or `infer` is set
    and the values of a column allow a type; a value that does not have the
    form of its column's type becomes null. Unquoted empty fields are null, and
    a carriage return before a line end is dropped.
    A malformed record makes reading fail, or is left out on request. Large
    files are read and parsed in parallel.
    """
    split = store_table(exports.split_records(csv_lines(spark, path)), "csv-records")
    headers = split.where("line_no = 1").groupBy("header").agg(F.min("file_name").alias("file")).orderBy("file").collect()
    names = list(dict.fromkeys(name for row in headers for name in row["header"]))  # one row per layout
    if not drop_malformed:
        at = F.concat_ws(" ", F.lit("Malformed CSV record in"), "file_name", F.lit("at line"), "line_no")
        split = split.where(F.when(~F.col("well_formed"), F.raise_error(at).cast("boolean")).otherwise(True))
    records = split.where("well_formed and line_no > 1").select(*map(exports.column_of, names))
    if infer:
        types = exports.inferred_types(records, names) | (types or {})
    return exports.typed_records(records, types).drop("misfits") if types else records


def scan_json(spark: SparkSession, path: str, schema: T.StructType = CATEGORY_DOC_SCHEMA) -> DataFrame:
    """Reads multi-line category documents, one row per file.

    A declared schema avoids an inference pass and lets Spark prune the
    nested fields that are never used.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def union_regions(frames_by_region: dict[str, DataFrame], column: str = "country") -> DataFrame:
    """Appends per-region frames by column name, labelling each row with its region.

    A column missing from some frames is null there, so exports whose
    header layouts drifted still combine. Repeated rows are kept.
    """
    labelled = [df.withColumn(column, F.lit(region)) for region, df in frames_by_region.items()]
    if not labelled:
        raise ValueError("no frames to combine")
    out = labelled[0]
    for df in labelled[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

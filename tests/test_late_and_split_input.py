"""Arriving rows in any order and file layout, constant columns, and text that ends in a line break."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from trendlens.operators.analysis import correlation_matrix
from trendlens.operators.latest import build_video_table
from trendlens.plans import inputs as I
from trendlens.plans import queries as Q
from trendlens.plans import tables as TB
from trendlens.sources.storage import current_result
from trendlens.sources.tables import RAW_SCHEMA


@pytest.fixture(scope="module")
def late_dir(spark, data_root, tmp_path_factory):
    """The odd tables with the snapshots in part files, newest loads first, and two late rows."""
    source, folder = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("tables"))
    for table in ("category_docs", "stop_terms"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{source}/trending_snapshots.parquet")
    last = raw.where("category_id = '10' and views > '0' and country = 'US'").orderBy(
        F.col("ingest_ts").desc(), "video_id").limit(1).withColumn("video_id", F.lit("made-up-id1"))
    very_late = last.withColumns({"trending_date": F.lit("18.01.01"), "ingest_ts": F.lit(dt.datetime(2018, 2, 1)).cast("timestamp_ntz")})
    rows = raw.unionByName(very_late).unionByName(last)
    rows.repartitionByRange(5, F.col("ingest_ts").desc()).write.parquet(f"{folder}/trending_snapshots.parquet")
    return folder


def test_streams_read_a_folder_of_part_files_and_keep_late_rows(spark, late_dir):
    raw = I.raw(spark, late_dir)
    hours = Q.stream_hourly_ingest_counts(spark, late_dir)
    assert hours.agg(F.sum("n_rows")).first()[0] == raw.count()
    days = Q.stream_country_day_counts(spark, late_dir).where("country = 'US' and trending_date = '2018-01-01'").collect()
    want = I.prepared(spark, late_dir).where("country = 'US' and trending_date = '2018-01-01'")
    assert [r.n_rows for r in days] == [want.count()] and want.where("video_id = 'made-up-id1'").count() == 1
    for stream, batch in ((Q.stream_dedupe_snapshots, Q.dedupe_snapshots), (Q.stream_latest_videos, Q.build_video_table),
                          (Q.stream_tag_term_counts, Q.tag_term_counts)):
        ok, message = same_rows(stream(spark, late_dir).collect(), batch(spark, late_dir).collect())
        assert ok, message


def test_upsert_merges_rows_that_come_later_for_a_merged_date(spark, late_dir, tmp_path):
    raw, lookup, store = I.raw(spark, late_dir), I.lookup(spark, late_dir), str(tmp_path / "store")
    TB.upsert_video_table(raw.where("video_id != 'made-up-id1'"), lookup, store)
    got = TB.upsert_video_table(raw, lookup, store)
    assert got.where("video_id = 'made-up-id1'").count() == 1
    ok, message = same_rows(got.collect(), build_video_table(I.prepared(spark, late_dir)).collect())
    assert ok, message


def test_results_of_two_inputs_stay_apart(spark, late_dir, data_root):
    other = os.path.join(data_root, "odd")
    first, second = (Q.write_partitioned_snapshots(spark, d) for d in (late_dir, other))
    for result, data_dir in ((first, late_dir), (second, other)):
        n = I.prepared(spark, data_dir).count()
        assert result.agg(F.sum("n_rows")).first()[0] == n
        assert spark.read.parquet(current_result(spark, "partitioned_snapshots", data_dir)).count() == n


def test_constant_columns_have_no_correlation(spark):
    rows = spark.range(0, 400, 1, 7).selectExpr("cast(id as double) a", "if(id % 5 = 0, null, 1.1d) b", "id * 2.0d c")
    got = {(r.col_x, r.col_y): r.r for r in correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert [got[k] for k in (("a", "b"), ("b", "a"), ("b", "b"), ("c", "b"))] == [None] * 4
    assert got["a", "a"] == 1.0 and got["a", "c"] == pytest.approx(1.0)

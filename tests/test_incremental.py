"""Incremental and streaming jobs end where the batch jobs are, across restarts."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from trendlens.operators.categories import load_category_lookup
from trendlens.operators.latest import build_video_table
from trendlens.operators.prepare import dedupe_snapshots, prepare_snapshots
from trendlens.operators.terms import tag_term_counts
from trendlens.plans import tables as TB
from trendlens.sources.tables import RAW_COLUMNS
from trendlens.streaming import snapshots as S


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def inputs(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "trending_snapshots.parquet"))
    lookup = load_category_lookup(spark.read.parquet(os.path.join(odd, "category_docs.parquet")))
    stops = spark.read.parquet(os.path.join(odd, "stop_terms.parquet"))
    return raw, lookup, stops


@pytest.fixture(scope="module")
def split_folder(odd, tmp_path_factory):
    """The odd raw table cut into four files by load time, oldest first."""
    folder = tmp_path_factory.mktemp("arrivals")
    src = os.path.join(odd, "trending_snapshots.parquet")
    bounds = duckdb.sql(
        f"SELECT quantile_disc(ingest_ts, [0.25, 0.5, 0.75]) FROM read_parquet('{src}')"
    ).fetchall()[0][0]
    edges = [None, *bounds, None]
    for i in range(4):
        cond = []
        if edges[i] is not None:
            cond.append(f"ingest_ts >= TIMESTAMP '{edges[i]}'")
        if edges[i + 1] is not None:
            cond.append(f"ingest_ts < TIMESTAMP '{edges[i + 1]}'")
        where = " AND ".join(cond)
        out = os.path.join(folder, f"part_{i}.parquet")
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {where} ORDER BY ingest_ts) "
                   f"TO '{out}' (FORMAT parquet)")
        os.utime(out, (1_000_000_000 + i, 1_000_000_000 + i))
    return str(folder)


def _stream(spark, folder):
    return S.read_snapshot_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


def test_split_keeps_every_row(spark, inputs, split_folder):
    raw, _, _ = inputs
    assert spark.read.parquet(split_folder).count() == raw.count()


def test_stream_video_table_and_terms_equal_batch(spark, inputs, split_folder, tmp_path):
    raw, lookup, stops = inputs
    store = str(tmp_path / "store")
    videos, terms = S.maintain_video_table(_stream(spark, split_folder), lookup, stops, store)
    want = build_video_table(prepare_snapshots(raw, lookup))
    ok, msg = same_rows(videos.collect(), want.collect())
    assert ok, msg
    ok, msg = same_rows(terms.collect(), tag_term_counts(want, stops).collect())
    assert ok, msg
    # A restart over the same files changes nothing.
    again, again_terms = S.maintain_video_table(_stream(spark, split_folder), lookup, stops, store)
    assert same_rows(again.collect(), want.collect())[0]
    assert same_rows(again_terms.collect(), terms.collect())[0]


def test_stream_dedupe_equals_batch(spark, inputs, split_folder, tmp_path):
    raw, _, _ = inputs
    store = str(tmp_path / "store")
    got = S.dedupe_stream(_stream(spark, split_folder), store)
    want = dedupe_snapshots(raw)
    assert got.columns == RAW_COLUMNS
    ok, msg = same_rows(got.collect(), want.collect())
    assert ok, msg
    assert same_rows(S.dedupe_stream(_stream(spark, split_folder), store).collect(), want.collect())[0]


def test_stream_country_day_counts_equal_batch(spark, inputs, split_folder, tmp_path):
    raw, lookup, _ = inputs
    got = S.country_day_counts_stream(_stream(spark, split_folder), lookup, str(tmp_path / "s"))
    prepared = prepare_snapshots(raw, lookup).where(F.col("trending_date").isNotNull())
    want = prepared.groupBy("country", "trending_date").agg(
        F.count_distinct("video_id").alias("n_videos"), F.count(F.lit(1)).alias("n_rows")
    )
    ok, msg = same_rows(got.collect(), want.collect())
    assert ok, msg


def test_stream_hourly_counts_equal_batch(spark, inputs, split_folder, tmp_path):
    raw, _, _ = inputs
    got = S.hourly_ingest_counts_stream(_stream(spark, split_folder), str(tmp_path / "s"))
    want = raw.groupBy("country", F.date_trunc("hour", "ingest_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("source_file").endswith(".resend.csv"), 1)).alias("n_resend"),
        F.count_distinct("source_file").alias("n_files"),
    )
    ok, msg = same_rows(got.collect(), want.collect())
    assert ok, msg


def test_upsert_resumes_and_equals_batch(spark, inputs, tmp_path):
    raw, lookup, _ = inputs
    store = str(tmp_path / "upsert")
    cut = raw.select(F.percentile_approx(F.to_date("ingest_ts"), 0.5)).first()[0]
    # A first run that stopped after the batches up to `cut`.
    TB.upsert_video_table(raw.where(F.to_date("ingest_ts") <= F.lit(cut)), lookup, store)
    got = TB.upsert_video_table(raw, lookup, store)
    want = build_video_table(prepare_snapshots(raw, lookup))
    ok, msg = same_rows(got.collect(), want.collect())
    assert ok, msg
    again = TB.upsert_video_table(raw, lookup, store)
    assert same_rows(again.collect(), want.collect())[0]


def test_partitioned_write_is_rerun_safe(spark, inputs, tmp_path):
    raw, lookup, _ = inputs
    prepared = prepare_snapshots(raw, lookup)
    path = str(tmp_path / "parts")
    first = TB.write_partitioned_snapshots(prepared, path).collect()
    second = TB.write_partitioned_snapshots(prepared, path).collect()
    assert same_rows(first, second)[0]
    stored = spark.read.parquet(path)
    assert stored.count() == prepared.count()
    assert sum(r.n_rows for r in first) == prepared.count()
    assert stored.where(F.col("trending_date").isNull()).count() == prepared.where(
        F.col("trending_date").isNull()).count()


def test_report_matches_its_parts(spark, inputs, tmp_path):
    raw, lookup, stops = inputs
    root = str(tmp_path / "report")
    first = {r.result: r.n_rows for r in TB.run_trending_report(raw, lookup, stops, root).collect()}
    second = {r.result: r.n_rows for r in TB.run_trending_report(raw, lookup, stops, root).collect()}
    assert first == second
    assert set(first) == set(TB.REPORT_RESULTS)
    videos = build_video_table(prepare_snapshots(raw, lookup))
    assert first["build_video_table"] == videos.count()
    assert first["engagement_correlation"] == 36
    assert first["tag_cloud_weights"] == min(3000, tag_term_counts(videos, stops).count())
    stored = spark.read.parquet(os.path.join(root, "category_video_counts"))
    assert stored.agg(F.sum("n_videos")).first()[0] == videos.count()

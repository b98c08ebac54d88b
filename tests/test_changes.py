"""The change store over many batches, interrupted merges, and streams with odd load times."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from trendlens.operators.latest import VIDEO_COLUMNS, build_video_table, video_table_changes
from trendlens.operators.ordering import exact_medians
from trendlens.operators.prepare import prepare_snapshots
from trendlens.operators.terms import tag_term_counts
from trendlens.plans import inputs as I
from trendlens.plans import tables as TB
from trendlens.sources import changes
from trendlens.sources.changes import ChangeStore
from trendlens.sources.storage import current_result, new_folder, record_result, stored_once
from trendlens.streaming import snapshots as S


def _sum(df):
    return df.groupBy("key").agg(F.sum("n").alias("n"))


def _total(store) -> dict:
    return {r.key: r.n for r in _sum(store.read("counts")).collect()}


def test_many_batches_are_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FAN_IN", 3)
    store = ChangeStore(spark, str(tmp_path), {"counts": _sum})
    assert store.read("counts") is None and store.last_batch() == -1
    for batch in range(20):
        added = spark.createDataFrame([("all", 1), (f"b{batch % 4}", batch)], "key string, n bigint")
        store.commit(batch, {"counts": added})
        store.commit(batch, {"counts": added})  # run again after a failure
        assert len(store.folders()) <= 2 * 3
    assert _total(store) == {"all": 20, **{f"b{k}": sum(range(k, 20, 4)) for k in range(4)}}


def test_a_stop_during_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FAN_IN", 2)

    def stop(df):
        raise RuntimeError("stopped")

    row = spark.createDataFrame([("all", 1)], "key string, n bigint")
    ChangeStore(spark, str(tmp_path), {"counts": _sum}).commit(0, {"counts": row})
    with pytest.raises(RuntimeError):
        ChangeStore(spark, str(tmp_path), {"counts": stop}).commit(1, {"counts": row})
    store = ChangeStore(spark, str(tmp_path), {"counts": _sum})
    assert store.last_batch() == 1 and _total(store) == {"all": 2}
    store.commit(2, {"counts": row})
    assert _total(store) == {"all": 3} and len(store.folders()) == 2


@pytest.fixture(scope="module")
def odd_loads(spark, data_root):
    """The odd snapshots; some have no load time, and some copies were loaded a microsecond later."""
    source = os.path.join(data_root, "odd")
    raw = I.raw(spark, source)
    later = raw.where("ingest_ts is not null").limit(20).withColumn("ingest_ts", F.expr("ingest_ts + interval 1 microsecond"))
    no_time = F.when(F.xxhash64("video_id") % 3 == 0, F.lit(None)).otherwise(F.col("ingest_ts"))
    return raw.withColumn("ingest_ts", no_time).unionByName(later), I.lookup(spark, source), I.stops(spark, source)


def test_upsert_merges_rows_without_load_time_once(spark, odd_loads, tmp_path):
    raw, lookup, _ = odd_loads
    store = str(tmp_path / "videos")
    TB.upsert_video_table(raw.where("views > '5'"), lookup, store)
    for _ in range(2):
        got = TB.upsert_video_table(raw, lookup, store)
    ok, message = same_rows(got.collect(), build_video_table(prepare_snapshots(raw, lookup)).collect())
    assert ok, message
    assert len(os.listdir(tmp_path / "videos")) == 3  # two runs that found new rows, and the manifests


def test_streams_keep_rows_a_microsecond_apart_and_withdraw_old_words(spark, odd_loads, tmp_path):
    raw, lookup, stops = odd_loads
    folder = str(tmp_path / "arrivals")
    raw.repartition(6, F.xxhash64("views", "title")).write.parquet(folder)

    def stream():
        return S.read_snapshot_stream(spark, folder, max_files_per_trigger=1)

    ok, message = same_rows(S.dedupe_stream(stream(), str(tmp_path / "raw")).collect(), raw.distinct().collect())
    assert ok, message
    want = build_video_table(prepare_snapshots(raw, lookup))
    videos, terms = S.maintain_video_table(stream(), lookup, stops, str(tmp_path / "videos"))
    for got, expected in ((videos, want), (terms, tag_term_counts(want, stops))):
        ok, message = same_rows(got.collect(), expected.collect())
        assert ok, message


def test_a_later_batch_is_compared_in_one_pass(spark, odd_loads):
    """Finding the load days to compare with must not work out the other columns once more."""
    raw, _, _ = odd_loads
    batch = S.unstored_rows(raw, None).localCheckpoint().select(*S.RAW_COLUMNS)
    stored = S.unstored_rows(batch.where("views < '5'"), None).localCheckpoint()
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        seen.add(1)
        return title

    got = S.unstored_rows(batch.withColumn("title", counted("title")), stored).select(*S.RAW_COLUMNS).collect()
    assert seen.value == batch.count()
    ok, message = same_rows(got, batch.exceptAll(stored.select(*S.RAW_COLUMNS)).collect())
    assert ok, message


def test_load_hours_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    """02:30 on 11 March 2018 does not exist in New York."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    time = dt.datetime(2018, 3, 11, 2, 30)
    row = {c: "x" for c in S.RAW_COLUMNS} | {"ingest_ts": time}
    spark.createDataFrame([row], S.RAW_SCHEMA).write.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stream = S.read_snapshot_stream(spark, str(tmp_path / "rows"))
        got = S.hourly_ingest_counts_stream(stream, str(tmp_path / "hours")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.window_start for r in got] == [time.replace(minute=0)]


def test_results_are_stored_once_per_state_of_the_input(spark, tmp_path):
    source, calls = str(tmp_path / "numbers"), []

    def build():
        calls.append(1)
        return spark.read.parquet(source).selectExpr("sum(id) as total")

    spark.range(10).coalesce(1).write.parquet(source)
    totals = [stored_once(spark, "test-total", [source], build).first()[0] for _ in range(2)]
    spark.range(5).coalesce(1).write.mode("append").parquet(source)
    totals.append(stored_once(spark, "test-total", [source], build).first()[0])
    assert totals == [45, 45, 55] and len(calls) == 2


def test_a_failed_job_leaves_the_previous_result_current(spark):
    path = new_folder(spark, "test-result")
    here = path  # a name that no earlier run has used
    assert current_result(spark, "test-result", here) is None
    spark.range(3).write.parquet(path)
    record_result(spark, "test-result", here, path)
    with pytest.raises(Exception):
        stored_once(spark, "test-result", ["/no/such/folder"], lambda: spark.range(1))
    assert current_result(spark, "test-result", here) == path


def test_change_feed_leads_to_the_table_of_every_load_date(spark, odd_loads):
    raw, lookup, _ = odd_loads
    loaded = raw.withColumn("load_date", F.to_date("ingest_ts")).where("load_date is not null")
    feed = video_table_changes(prepare_snapshots(loaded, lookup, [F.col("load_date")])).collect()
    dates = sorted(r.load_date for r in loaded.select("load_date").distinct().collect())
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        want = build_video_table(prepare_snapshots(loaded.where(F.col("load_date") <= date), lookup)).collect()
        rows = {}
        for r in sorted((r for r in feed if r.load_date <= date), key=lambda r: r.load_date):
            row, before = tuple(r)[3:], rows.get(r.video_id)
            assert (r.change == "insert") == (before is None)
            assert r.changed == ([c for c, x, y in zip(VIDEO_COLUMNS, row, before) if x != y] if before else [])
            assert before is None or r.changed
            rows[r.video_id] = row
        assert rows == {r.video_id: tuple(r) for r in want}


def test_medians_of_values_that_most_rows_share(spark):
    values = {"tied": [2.0] * 500 + [1.0, 3.0, None], "even": [1.0] * 3 + [4.0] * 3, "one": [7.5], None: [5.0, 1.0, 9.0], "none": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, v double")
    got = {r.key: r.median for r in exact_medians(rows.repartition(5), ["key"], "v", "median").collect()}
    assert got == {k: statistics.median(x for x in vs if x is not None) for k, vs in values.items() if k != "none"}

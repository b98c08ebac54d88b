"""Properties of the core operators and shape checks of their physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from trendlens.operators import analysis as A
from trendlens.operators.categories import attach_category, load_category_lookup
from trendlens.operators.latest import build_video_table, latest_per_key
from trendlens.operators.prepare import PREPARED_COLUMNS, prepare_snapshots


@pytest.fixture(scope="module")
def base(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(d, "trending_snapshots.parquet"))
    lookup = load_category_lookup(spark.read.parquet(os.path.join(d, "category_docs.parquet")))
    prepared = prepare_snapshots(raw, lookup)
    return d, raw, lookup, prepared, build_video_table(prepared)


def test_latest_row_is_idempotent(base):
    _, _, _, prepared, _ = base
    once = latest_per_key(prepared.select(*PREPARED_COLUMNS), ["video_id"])
    twice = latest_per_key(once, ["video_id"])
    assert same_rows(once.collect(), twice.collect())[0]
    assert once.count() == prepared.select("video_id").distinct().count()


def test_counts_sum_to_videos(base):
    _, _, _, _, videos = base
    n = videos.count()
    assert A.category_counts(videos).agg(F.sum("n_videos")).first()[0] == n
    assert A.publish_hour_counts(videos).agg(F.sum("n_videos")).first()[0] == n


def test_correlation_is_symmetric_and_bounded(base):
    _, _, _, _, videos = base
    cells = {(r.col_x, r.col_y): r.r for r in A.correlation_matrix(videos).collect()}
    assert len(cells) == 36
    for (x, y), r in cells.items():
        assert cells[(y, x)] == r
        assert r is None or -1.0 <= r <= 1.0
        if x == y:
            assert r in (None, 1.0)


def test_attaching_categories_keeps_rows(base):
    _, raw, lookup, _, _ = base
    # Each (country, id) is listed once in these lookups, so no row is repeated or lost.
    assert lookup.groupBy("country", "category_id").count().where("count > 1").count() == 0
    assert attach_category(raw.select("country", "category_id", "video_id"), lookup).count() == raw.count()


def test_empty_input_gives_empty_or_zero_answers(spark, base):
    _, raw, lookup, _, _ = base
    empty = raw.limit(0)
    videos = build_video_table(prepare_snapshots(empty, lookup))
    assert videos.count() == 0
    assert A.category_counts(videos).count() == 0
    assert {r.r for r in A.correlation_matrix(videos).collect()} == {None}
    profile = A.profile_columns(videos).collect()
    assert len(profile) == 19 and all(r.n_rows == 0 and r.n_non_null == 0 for r in profile)


def test_constant_column_gives_null_correlations(spark):
    # Made-up rows: views never changes, so nothing correlates with it.
    rows = [(100.0, float(i), float(i % 3), float(i * 2), 0.1 * i, 0.2) for i in range(6)]
    df = spark.createDataFrame(rows, "views double, likes double, dislikes double, comment_count double, "
                                     "likes_ratio double, dislikes_ratio double")
    cells = {(r.col_x, r.col_y): r.r for r in A.correlation_matrix(df).collect()}
    for m in ["views", "likes", "dislikes", "comment_count", "likes_ratio", "dislikes_ratio"]:
        assert cells[("views", m)] is None and cells[(m, "views")] is None
    assert cells[("dislikes_ratio", "dislikes_ratio")] is None
    assert cells[("likes", "comment_count")] == pytest.approx(1.0)
    assert cells[("likes", "likes")] == 1.0


def test_channel_streaks_against_brute_force(spark):
    import datetime as dt
    from trendlens.operators.daily import channel_trending_streaks
    d = dt.date(2018, 1, 1)
    # Made-up daily rows: a gap ends a run, two videos on one day count once as a day,
    # a null channel is its own channel, and the same days in another country form their own runs.
    rows = [("A", "US", "v1", 0), ("A", "US", "v2", 0), ("A", "US", "v1", 1), ("A", "US", "v3", 3),
            ("A", "US", "v3", 4), ("A", "GB", "v1", 0), (None, "US", "v9", 5), (None, "US", "v8", 6),
            ("B", "US", "v4", 10)]
    daily = spark.createDataFrame(
        [(c, k, v, d + dt.timedelta(days=o)) for c, k, v, o in rows],
        "channel_title string, country string, video_id string, trending_date date")
    got = channel_trending_streaks(daily).collect()

    days: dict = {}
    for c, k, _, o in rows:
        days.setdefault((c, k), {}).setdefault(o, 0)
        days[(c, k)][o] += 1
    want = []
    for (c, k), per_day in days.items():
        offs = sorted(per_day)
        runs, cur = [], [offs[0]]
        for o in offs[1:]:
            if o == cur[-1] + 1:
                cur.append(o)
            else:
                runs.append(cur)
                cur = [o]
        runs.append(cur)
        for i, run in enumerate(runs, 1):
            want.append((c, k, i, d + dt.timedelta(days=run[0]), d + dt.timedelta(days=run[-1]),
                         len(run), sum(per_day[o] for o in run)))
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_hour_profile_shares_sum_to_one(base):
    _, _, _, _, videos = base
    prof = A.category_publish_hour_profile(videos)
    sums = prof.groupBy("category").agg(F.sum("share").alias("s"), F.sum("n_videos").alias("n")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)
    assert sum(r.n for r in sums) == videos.count()

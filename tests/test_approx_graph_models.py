"""Approximate answers within their error bounds, near-duplicates and PageRank
against brute force, model outputs that hold together, and answers that do
not depend on the session time zone or on partitioning."""

from __future__ import annotations

import itertools
import os
import random

import pytest
import regex
from pyspark.sql import functions as F

from compare import same_rows
from trendlens.operators import approx as AP
from trendlens.operators.analysis import publish_hour_counts
from trendlens.operators.categories import load_category_lookup
from trendlens.operators.daily import daily_snapshots, daily_view_gains, trend_propagation
from trendlens.operators.graph import country_lead_rank, pagerank
from trendlens.operators.latest import build_video_table
from trendlens.operators.prepare import prepare_snapshots
from trendlens.operators.similarity import near_duplicate_titles
from trendlens.operators.terms import tag_term_counts
from trendlens.plans import inputs as I
from trendlens.plans import queries as Q


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(os.path.join(d, "trending_snapshots.parquet"))
    lookup = load_category_lookup(spark.read.parquet(os.path.join(d, "category_docs.parquet")))
    stops = spark.read.parquet(os.path.join(d, "stop_terms.parquet"))
    prepared = prepare_snapshots(raw, lookup).cache()
    videos = build_video_table(prepared).cache()
    return prepared, videos, stops


def _check_distinct(got, exact, tol):
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= tol * n, k


def test_distinct_videos_per_day(tables):
    prepared, _, _ = tables
    got = {(r[0], r[1]): r[2] for r in AP.approx_distinct_videos_per_day(prepared).collect()}
    exact = {(r[0], r[1]): r[2] for r in prepared.where(F.col("trending_date").isNotNull())
             .groupBy("country", "trending_date").agg(F.count_distinct("video_id")).collect()}
    _check_distinct(got, exact, 0.10)


def test_distinct_channels(tables):
    prepared, _, _ = tables
    got = {(r[0], r[1]): r[2] for r in AP.approx_distinct_channels(prepared).collect()}
    exact = {(r[0], r[1]): r[2] for r in prepared.where(F.col("trending_date").isNotNull())
             .groupBy("country", F.trunc("trending_date", "month")).agg(F.count_distinct("channel_title"))
             .collect()}
    _check_distinct(got, exact, 0.05)


def test_like_ratio_quantiles(tables):
    _, videos, _ = tables
    values = {}
    for r in videos.where(F.col("likes_ratio").isNotNull()).select("category", "likes_ratio").collect():
        values.setdefault(r[0], []).append(r[1])
    counts = {r[0]: r[1] for r in videos.groupBy("category").count().collect()}
    got = AP.approx_like_ratio_quantiles(videos).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.n_videos == counts[r.category]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert v in vals
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1


def test_frequent_terms(tables):
    _, videos, stops = tables
    counts = {r.term: r.n for r in tag_term_counts(videos, stops).collect()}
    total = sum(counts.values())
    got = {r.term: r.approx_n for r in AP.approx_frequent_tag_terms(videos, stops).collect()}
    for t, n in counts.items():
        if n >= 0.001 * total:
            assert t in got
    for t, a in got.items():
        assert counts[t] >= 0.0005 * total
        assert counts[t] - 0.0005 * total <= a <= counts[t]


def _words(title: str) -> frozenset:
    return frozenset(regex.findall(r"[\p{L}\p{N}]+", title.lower()))


def _brute_pairs(rows, threshold=0.8):
    out = {}
    sets = [(v, _words(t)) for v, t in rows if t is not None]
    sets = [(v, s) for v, s in sets if len(s) >= 3]
    for (va, a), (vb, b) in itertools.combinations(sets, 2):
        j = len(a & b) / len(a | b)
        if j >= threshold:
            out[tuple(sorted((va, vb)))] = j
    return out


def test_near_duplicates_made_up(spark):
    # Made-up titles: two near copies, one exact copy, one unrelated title.
    rows = [
        ("v1", "Top ten goals of the season 2018"),
        ("v2", "Top ten goals of the season 2018!!"),
        ("v3", "top TEN goals of the season"),
        ("v4", "Cooking pasta at home tonight"),
        ("v5", "Top ten goals of the season 2018"),
        ("v6", "two words"),
    ]
    df = spark.createDataFrame(rows, "video_id string, title string")
    got = {(r.video_a, r.video_b): r.jaccard for r in near_duplicate_titles(df).collect()}
    want = _brute_pairs(rows)
    assert set(got) == set(want)
    for k, j in want.items():
        assert got[k] == pytest.approx(j)


def test_near_duplicates_recall(spark, data_root):
    videos = Q.build_video_table(spark, os.path.join(data_root, "odd"))
    rows = [(r.video_id, r.title) for r in videos.select("video_id", "title").collect()]
    want = _brute_pairs(rows, 0.8)
    got = {(r.video_a, r.video_b): r.jaccard for r in near_duplicate_titles(videos).collect()}
    for k, j in got.items():
        assert j >= 0.8 and k[0] < k[1]
    if want:
        assert len(set(got) & set(want)) >= 0.95 * len(want)


def test_near_duplicates_miss_no_pair(spark):
    # Made-up titles of nine words out of few, each with a copy in which one word is another.
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(700):
        words = draw.sample(vocabulary, 10)
        rows += [(f"a{i}", " ".join(words[:9])), (f"b{i}", " ".join(words[1:]))]
    videos = spark.createDataFrame(rows, "video_id string, title string")
    got = [(r.video_a, r.video_b) for r in near_duplicate_titles(videos).collect()]
    assert len(got) == len(set(got)) and set(got) == set(_brute_pairs(rows))


def _plain_pagerank(nodes, edges, d=0.85, rounds=2000):
    n = len(nodes)
    out = {v: 0.0 for v in nodes}
    for s, _, w in edges:
        out[s] += w
    score = {v: 1 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(score[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, t, w in edges:
            nxt[t] += d * score[s] * w / out[s]
        score = nxt
    return score


def test_pagerank_against_plain_iteration():
    nodes = ["AA", "BB", "CC", "DD"]
    edges = [("AA", "BB", 3.0), ("BB", "CC", 1.0), ("CC", "AA", 2.0), ("AA", "CC", 1.0)]
    got = pagerank(nodes, edges)
    want = _plain_pagerank(nodes, edges)
    assert sum(got.values()) == pytest.approx(1.0)
    for v in nodes:
        assert got[v] == pytest.approx(want[v], abs=1e-9)


def test_country_lead_rank(tables):
    prepared, _, _ = tables
    prop = trend_propagation(daily_snapshots(prepared))
    ranked = country_lead_rank(prop, prepared).collect()
    countries = {r.country for r in prepared.select("country").distinct().collect()}
    assert {r.country for r in ranked} == countries
    assert sum(r.score for r in ranked) == pytest.approx(1.0)
    assert sorted(r.rank for r in ranked) == list(range(1, len(countries) + 1))
    edges = [(r.to_country, r.from_country, float(r.n_videos)) for r in prop.collect()]
    want = _plain_pagerank(sorted(countries), edges)
    for r in ranked:
        assert r.score == pytest.approx(want[r.country], abs=1e-9)


@pytest.mark.parametrize("tz", ["America/New_York", "Asia/Kolkata"])
def test_results_ignore_session_time_zone(spark, data_root, tz):
    d = os.path.join(data_root, "odd")


    def videos():  # the jobs would use the table stored before
        return build_video_table(I.prepared(spark, d))

    before = videos().collect()
    hours = publish_hour_counts(videos()).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        assert same_rows(videos().collect(), before)[0]
        assert same_rows(publish_hour_counts(videos()).collect(), hours)[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_ignore_partitioning(spark, tables):
    prepared, videos, _ = tables
    shuffled = build_video_table(prepared.repartition(13, "title"))
    assert same_rows(shuffled.collect(), videos.collect())[0]


_LATIN = [(0x0000, 0x024F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF),
          (0xAB30, 0xAB6F), (0x10780, 0x107BF), (0x1DF00, 0x1DFFF)]


def _non_latin(title: str) -> bool:
    return any(regex.match(r"\p{L}", ch) and not any(a <= ord(ch) <= b for a, b in _LATIN)
               for ch in title)


def _all_upper(title: str) -> bool:
    letters = [ch for ch in title if regex.match(r"\p{L}", ch)]
    return bool(letters) and not any(regex.match(r"\p{Ll}", ch) for ch in letters)


def test_title_script_share(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = Q.country_latest_videos(spark, d).select("country", "title").collect()
    want = {}
    for r in rows:
        n, nl, up = want.get(r.country, (0, 0, 0))
        want[r.country] = (n + 1, nl + _non_latin(r.title), up + _all_upper(r.title))
    got = {r.country: r for r in Q.title_script_share(spark, d).collect()}
    assert set(got) == set(want)
    for c, (n, nl, up) in want.items():
        assert (got[c].n_videos, got[c].n_non_latin, got[c].n_upper_titles) == (n, nl, up)
        assert got[c].share == pytest.approx(nl / n)


def test_cluster_settings_scale_with_input():
    from trendlens.plans.settings import cluster_settings

    small = cluster_settings(10 * 1024**2, total_cores=8)
    big = cluster_settings(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    medium = cluster_settings(4 * 1024**4, total_cores=1000)
    assert int(medium["spark.sql.shuffle.partitions"]) == 4 * 1024**4 // (256 * 1024**2)
    # Beyond 30,000 partitions they grow in size instead of number.
    assert int(big["spark.sql.shuffle.partitions"]) == 30_000
    counted = cluster_settings(100 * 1024**4, total_cores=8000, shuffled_bytes=5 * 1024**4)
    assert int(counted["spark.sql.shuffle.partitions"]) == 5 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

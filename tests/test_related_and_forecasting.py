"""Related videos, effects on trending time, repairs and the report over time. All videos are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import same_rows
from trendlens.operators.forecasting import trending_time_effects
from trendlens.operators.latest import build_video_table
from trendlens.operators.prepare import prepare_snapshots
from trendlens.operators.repair import repair_snapshots
from trendlens.plans.history import report_history
from trendlens.plans.tables import answers_in_one_table
from trendlens.sources.tables import RAW_COLUMNS

LOOKUP = [("US", "10", "Music"), ("US", "1", "Film"), ("US", "99", None), ("CA", "10", "Music")]
RAW_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'ingest_ts' else 'string'}" for c in RAW_COLUMNS)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "country string, category_id string, category string")


def _raw(video_id, ingested, **columns):
    row = dict.fromkeys(RAW_COLUMNS, "1") | {
        "country": "US", "category_id": "10", "trending_date": "18.02.01", "publish_time": "2018-01-01T10:00:00.000Z",
        "source_file": "US/2018-01-02.csv", "tags": "guitar|song", "views": "100"} | columns
    return tuple({**row, "video_id": video_id, "ingest_ts": ingested}[c] for c in RAW_COLUMNS)


def _most_similar(words: dict[str, set[str]], n_videos: int, k: int) -> dict[str, list[tuple[float, str]]]:
    n = Counter(w for ws in words.values() for w in ws)
    weight = {w: math.log(n_videos / n[w]) ** 2 for w in n}
    total = {v: sum(weight[w] for w in ws) for v, ws in words.items()}
    found = defaultdict(list)
    for a in words:
        for b in words:
            shared = sum(weight[w] for w in words[a] & words[b])
            if a != b and shared > 0:
                found[a].append((-round(shared / math.sqrt(total[a] * total[b]), 9), b))
    return {v: sorted(others)[:k] for v, others in found.items()}


def _stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_effects_are_those_of_penalised_least_squares(spark):
    draw = random.Random(5)
    rows = [(f"v{i}", draw.choice([0, 9, 17]), dt.date(2018, 1, draw.randint(1, 20)), draw.choice(["Music", "Film", "Pets"]),
             draw.random() / 10, draw.randint(1, 30)) for i in range(200)]
    videos = spark.createDataFrame(
        [(v, h, d, dt.datetime(2018, 1, 1), c, r) for v, h, d, c, r, _ in rows] + [("x", None, None, None, "Music", 0.1)],
        "video_id string, publish_hour int, publish_date date, publish_time timestamp_ntz, category string, likes_ratio double")
    days = spark.createDataFrame([(r[0], r[5]) for r in rows], "video_id string, n_trending_days bigint")
    got = {(r["factor"], r["level"]): (r["n_videos"], r["effect"]) for r in trending_time_effects(videos, days).collect()}

    held = [{("all", "constant"): 1.0, ("likes_ratio", "slope"): 100 * r, ("publish_hour", str(h)): 1.0,
             ("weekday", str(d.isoweekday())): 1.0, ("category", c): 1.0} for _, h, d, c, r, _ in rows]
    levels = sorted({level for row in held for level in row})
    # The penalty as one more row for each effect but the constant's.
    x = np.array([[row.get(level, 0.0) for level in levels] for row in held]
                 + [[float(level == other) for other in levels] for level in levels if level[0] != "all"])
    y = np.r_[[math.log(r[5]) for r in rows], np.zeros(len(levels) - 1)]
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    assert set(got) == set(levels)
    for level, effect in zip(levels, effects):
        assert got[level] == (sum(level in row for row in held), pytest.approx(effect, abs=1e-9))
    assert trending_time_effects(videos.limit(0), days).collect() == []


def test_repairs_take_the_latest_value_and_settle_at_once(spark, lookup):
    day = dt.datetime
    rows = [
        _raw("a", day(2018, 1, 2), title=None, category_id=" 10 ", trending_date="bad"),
        _raw("a", day(2018, 1, 3), title="zebra", category_id="99", source_file="US/2018-01-03.resend.csv"),
        _raw("a", day(2018, 1, 3), title="ant", category_id=None, source_file="US/2018-02-30.csv"),
        _raw("a", day(2018, 1, 1), title="old", country="CA", category_id="1"),
        _raw("a", day(2018, 1, 1), title="old", country="CA", category_id="1"),
    ]
    fixed = repair_snapshots(spark.createDataFrame(rows, RAW_SCHEMA), lookup)
    found = sorted((r["country"], r["title"], r["category_id"], r["trending_date"], r["repaired"]) for r in fixed.collect())
    assert found == [
        ("CA", "old", "1", "18.02.01", []), ("CA", "old", "1", "18.02.01", []),
        ("US", "ant", "10", "18.02.01", ["category_id"]),
        ("US", "ant", "10", "18.02.01", ["trending_date", "title", "category_id"]),
        ("US", "zebra", "10", "18.03.01", ["trending_date", "category_id"])]
    again = repair_snapshots(fixed, lookup).collect()
    assert all(r["repaired"] == [] for r in again)
    assert same_rows([tuple(r)[:-1] for r in again], [tuple(r)[:-1] for r in fixed.collect()])[0]


def test_each_month_is_the_report_over_the_rows_loaded_until_then(spark, lookup):
    draw = random.Random(9)
    rows = [_raw(f"v{draw.randint(1, 15)}", dt.datetime(2018, draw.choice([1, 2, 4]), draw.randint(1, 28), 23, 59),
                 views=str(draw.randint(1, 900)), likes=str(draw.randint(1, 50)), category_id=draw.choice(["10", "1", "99"]),
                 trending_date=f"18.{draw.randint(1, 28):02}.01", tags=draw.choice(["guitar|song", "cats", "song", ""]),
                 publish_time=f"2018-01-01T{draw.randint(10, 13)}:00:00.000Z") for _ in range(60)]
    # The first month has rows, but none that can be prepared.
    rows.append(_raw("early", dt.datetime(2017, 12, 31, 23, 59, 59), title=None))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    stops = spark.createDataFrame([("the",)], "term string")
    got = defaultdict(list)
    for r in report_history(raw, lookup, stops).collect():
        got[r["month"]].append(tuple(r)[1:])
    assert sorted(got) == [dt.date(2017, 12, 1)] + [dt.date(2018, m, 1) for m in (1, 2, 3, 4)]
    for month, end in zip(sorted(got), ["2018-01-01", "2018-02-01", "2018-03-01", "2018-04-01", "2018-05-01"]):
        videos = build_video_table(prepare_snapshots(raw.where(f"ingest_ts < timestamp_ntz'{end}'"), lookup))
        ok, msg = same_rows(got[month], answers_in_one_table(videos, stops).collect())
        assert ok, f"{month}: {msg}"

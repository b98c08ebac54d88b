"""The file readers: CSV exports and JSON category documents read from real files."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from csv_brute import STANDARD, parse_file
from trendlens.operators.categories import load_category_lookup
from trendlens.sources.tables import scan_csv, scan_json, union_regions


def test_csv_exports_read_back(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01", "export_lines.parquet")
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{src}')").fetchall()
    files = collections.defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    # Files whose records are all well formed and whose header has no byte-order mark.
    picked = {}
    for f in sorted(files):
        lines = sorted(files[f])
        good, bad = parse_file(lines)
        if not bad and not lines[0][1].startswith("\ufeff") and good:
            picked[f] = (lines, good)
        if len(picked) == 6:
            break
    frames = {}
    want = []
    for f, (lines, good) in picked.items():
        path = tmp_path / f
        path.write_text("\n".join(line.rstrip("\r") for _, line in lines) + "\n", encoding="utf-8")
        frames[f] = scan_csv(spark, str(path))
        want += [(f, *v) for v in good.values()]
    got = union_regions(frames, "file_name").select("file_name", *STANDARD)
    ok, msg = same_rows(got.collect(), want)
    assert ok, msg


def test_one_large_file_and_other_layouts_are_read_in_parallel_pieces(spark, tmp_path):
    """Made-up exports; splits of 1 KB cut quoted fields apart."""
    text = "".join(f'{i},"title ""{i}""\n\nof, many\r\nlines",{i * 2}\r\n' for i in range(400))
    (tmp_path / "a.csv").write_text("\ufeffid,title,views\r\n" + text, encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text('views,id,extra\n7,x,"2018-01-02 03:04:05"\n', encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = scan_csv(spark, str(tmp_path), infer=True)
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows.dtypes == [("id", "string"), ("title", "string"), ("views", "bigint"), ("extra", "timestamp_ntz")]
    assert {tuple(r) for r in rows.collect()} == {
        (str(i), f'title "{i}"\n\nof, many\nlines', i * 2, None) for i in range(400)} | {
        ("x", None, 7, dt.datetime(2018, 1, 2, 3, 4, 5))}


def test_malformed_records_are_not_lost_in_silence(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,n\n1,2\n3\n', encoding="utf-8")
    with pytest.raises(Exception, match="Malformed CSV record in .*a.csv at line 3"):
        scan_csv(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path), {"n": "double"}, drop_malformed=True).collect()] == [("1", 2.0)]


def test_json_documents_read_back(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "category_docs.parquet"))
    frames = {}
    for row in docs.collect():
        doc = row.asDict(recursive=True)
        country = doc.pop("country")
        path = tmp_path / f"{country}_category_id.json"
        path.write_text(json.dumps(doc, indent=2), encoding="utf-8")
        frames[country] = scan_json(spark, str(path))
    from_files = load_category_lookup(union_regions(frames))
    ok, msg = same_rows(from_files.collect(), load_category_lookup(docs).collect())
    assert ok, msg
    assert from_files.where(F.col("category").isNull()).count() == 1

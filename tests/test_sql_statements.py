"""Each job against its DuckDB statement, on sf0.01 and on the odd copy.

A job's statement is the constant named after it with a `_SQL` suffix,
kept beside the job in `trendlens.plans.queries`.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import same_rows
from trendlens.plans import queries as Q

TABLES = ["trending_snapshots", "category_docs", "stop_terms", "export_lines"]
STATEMENTS = sorted(n.removesuffix("_SQL").lower() for n in vars(Q) if n.endswith("_SQL"))


def duck(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_every_statement_names_a_job():
    assert len(STATEMENTS) >= 50
    for name in STATEMENTS:
        assert callable(getattr(Q, name)), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(Q, name)(spark, data_dir)
    want = duck(data_dir, getattr(Q, name.upper() + "_SQL"))
    ok, msg = same_rows(got.collect(), want)
    assert ok, f"{name} on {folder}: {msg}"

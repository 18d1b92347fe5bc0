"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["org_units", "positions", "job_catalog", "pay_bands", "market_survey", "staff_master",
          "hr_extract", "review_extract", "assessment_inbox", "pay_history", "tetrad_results",
          "holland_results", "incentive_plans", "kpi_results"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, f"{v:.6f}" if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, exclude=(), tol: float = 1e-9):
    """Order-insensitive multiset comparison of a Spark DataFrame and SQL."""
    sql_columns, sql_rows = duckdb_rows(tables_dir, sql)
    columns = [c for c in spark_df.columns if c not in exclude]
    assert sorted(columns) == sorted(c for c in sql_columns if c not in exclude), (columns, sql_columns)
    index = [sql_columns.index(c) for c in columns]
    want = sorted((tuple(_norm(r[i]) for i in index) for r in sql_rows), key=_sort_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.select(*columns).collect()), key=_sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"

"""Comparing Spark results with DuckDB over the same tables."""

import math
import os
from datetime import date, datetime
from decimal import Decimal

TABLES = ("quote_rows", "index_rows", "landed_files", "sector_master", "market_holidays")


def data_dir(name: str) -> str:
    """A folder of test tables below $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(
        (x is None, x if isinstance(x, (int, float)) and not isinstance(x, bool) else 0, str(x)) for x in r
    ))


def assert_same_rows(spark_df, root, sql, columns=None):
    """Spark result and DuckDB result hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = sorted_rows(tuple(r) for r in spark_df.select(*cols).collect())
    names, exp_rows = duckdb_rows(root, sql)
    idx = [names.index(c) for c in cols]
    expected = sorted_rows(tuple(r[i] for i in idx) for r in exp_rows)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"

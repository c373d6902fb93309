"""Comparison of a Spark result with a SQL statement run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("meter_readings", "uploads", "meters", "sites", "site_assignments")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if hasattr(v, "hour"):
            return ts.strftime("%Y-%m-%d %H:%M:%S")
        return ts.strftime("%Y-%m-%d")
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("float"):
        f = float(v)
        return None if math.isnan(f) else f
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in records]


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple], keys: list[int] | None = None):
    """Order-insensitive equality with float tolerance; rows are matched by
    the key positions (default: every non-float position)."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    if keys is None:
        keys = [i for i, v in enumerate(expected[0]) if not isinstance(v, float)]

    def key(r):
        return tuple((x is None, "" if x is None else str(x)) for x in (r[i] for i in keys))

    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        assert all(_close(x, y) for x, y in zip(ra, re)), f"{ra} != {re}"


def compare_with_sql(df, sql: str, base_dir: str, keys: list[str] | None = None):
    """Run `sql` on DuckDB over the same tables and compare with `df`."""
    con = duck(base_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert list(df.columns) == cols, f"{df.columns} != {cols}"
    actual = rows_of(df.collect())
    idx = [cols.index(k) for k in keys] if keys else None
    assert_rows_equal(actual, expected, idx)

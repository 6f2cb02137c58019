"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("reviews", "review_json", "item_meta", "kcore_splits", "category_catalog")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(left, right) -> tuple[bool, str]:
    """Compare two row collections as multisets, floats to 1e-9 relative."""
    lrows = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(lrows) != len(rrows):
        return False, f"row counts differ: {len(lrows)} vs {len(rrows)}"
    for a, b in zip(lrows, rrows):
        if not _close(a, b):
            return False, f"first differing rows:\n  spark:  {a}\n  duckdb: {b}"
    return True, ""


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    ok, msg = rows_equal(df.collect(), expected)
    assert ok, msg

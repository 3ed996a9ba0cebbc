"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("wage_estimates", "skill_ratings", "landed_files")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _sort_key(row, digits: int):
    return tuple("" if v is None else (f"{v:.{digits}f}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """Same columns and the same multiset of rows (or the same sequence when ``ordered``).

    Floats match within a relative 1e-9 (absolute 1e-6), so results that only
    differ in summation order compare equal.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, 12) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, 12) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(r, 2))
        exp = sorted(exp, key=lambda r: _sort_key(r, 2))
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row differs: got {g}, expected {e}")


def assert_frames_close(actual, expected) -> None:
    """Two DataFrames hold the same rows, floats within a relative 1e-9 (absolute 1e-6)."""
    cols = actual.columns
    got = sorted(([_norm(v, 12) for v in r] for r in actual.select(*cols).collect()), key=lambda r: _sort_key(r, 2))
    exp = sorted(([_norm(v, 12) for v in r] for r in expected.select(*cols).collect()), key=lambda r: _sort_key(r, 2))
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row differs: got {g}, expected {e}")

"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flights", "airports", "airlines", "zones", "feed_msgs", "feed_payloads"]


def data_folder(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_views(folder: str, files: str = "") -> duckdb.DuckDBPyConnection:
    """The tables of a folder as views; ``files`` is the pattern within a table that is a folder itself."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{files}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif _norm(x) != _norm(y):
            return False
    return True


def compare(spark_df, con, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and a DuckDB reference (empty when equal)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        if not rows_equal(g, w):
            problems.append(f"got {g}\n  want {w}")
            if len(problems) > 5:
                break
    return problems

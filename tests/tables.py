"""The tables that tests read, and comparisons of results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders.
DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
# Small copy of the tables with nulls, repeated rows and repeated keys.
ODD = os.path.join(DATA_ROOT, "odd")


def duck(sql: str, data_dir: str) -> list[tuple]:
    """Run reference SQL over the Parquet tables of ``data_dir``."""
    con = duckdb.connect()
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def _plain(v):
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    # Non-float values first (exact), then floats rounded coarsely.
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 4) if v == v else "nan" for v in row if isinstance(v, float))
    return exact + approx


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (a != a and b != b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected_rows, columns=None):
    """The DataFrame's rows equal the expected rows as a multiset (floats
    compared with a relative tolerance of 1e-9)."""
    got = df.select(*columns).collect() if columns else df.collect()
    a = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} expected"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"

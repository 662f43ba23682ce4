"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from stocksight.sources.tables import SCHEMAS, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every extract of ``base_dir`` as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(base_dir, name)}'")
    return con


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.6g}") if math.isfinite(v) else repr(v)
        out.append((v is None, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int, decimal.Decimal)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Multiset equality of row tuples; doubles compared relatively."""
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), (
            f"{context}: {x} != {y}")

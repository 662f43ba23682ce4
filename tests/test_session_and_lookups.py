"""Shared folder handling and size-checked broadcasts."""

from __future__ import annotations

import contextlib
import io

from stocksight.operators.labels import bounded_broadcast
from stocksight.session import fresh_dir, shared_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_small_lookup_is_broadcast_and_large_one_is_not(spark):
    facts = spark.range(50_000).selectExpr("id % 5 AS k", "id AS v")
    small = spark.range(5).selectExpr("id AS k", "concat('s', id) AS name")
    large = spark.range(5).selectExpr("id AS k", "concat('s', id) AS name")
    joined_small = facts.join(bounded_broadcast(small, max_rows=10), "k")
    assert "broadcast" in _plan(joined_small).lower()
    assert bounded_broadcast(large, max_rows=3) is large
    wide = spark.range(5).selectExpr("id AS k", "repeat('long text', 1000) AS name")
    assert bounded_broadcast(wide, max_bytes=40_000) is wide
    assert joined_small.count() == facts.join(large, "k").count() == 50_000

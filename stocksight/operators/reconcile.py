"""Reconciling two aggregates side by side.

Reports such as "stock in beside stock out" or "orders beside payments"
aggregate each side first and then full-outer-join the results.
Aggregating first keeps the join small and is also what makes the totals
right: joining raw orders to raw payments would multiply both sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_join(left: DataFrame, right: DataFrame, keys: list[str],
              left_prefix: str = "l_", right_prefix: str = "r_") -> DataFrame:
    """Full outer equi-join on ``keys``; NULL keys never match.

    Key columns come out once, as the first non-NULL of both sides.  The
    other columns are renamed with ``left_prefix`` / ``right_prefix`` so the
    caller can pick or combine them.  Rows of either side without a partner
    appear once with the other side's columns NULL.
    """
    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, *[F.col(c).alias(prefix + c)
                                  for c in df.columns if c not in keys])
    return prefixed(left, left_prefix).join(
        prefixed(right, right_prefix), keys, "full")


def first_present(*cols: str) -> Column:
    """The first non-NULL of several columns."""
    return F.coalesce(*[F.col(c) for c in cols])


def zero_if_missing(c: str, type_name: str | None = None) -> Column:
    """A total that is 0 where its side is absent or the total is NULL."""
    col = F.coalesce(F.col(c), F.lit(0))
    return col.cast(type_name) if type_name else col

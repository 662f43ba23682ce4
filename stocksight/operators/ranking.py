"""Top-k, previews and ranks.

A top-k is planned as ``TakeOrderedAndProject``: every task keeps its own
k best rows and only those reach the final merge, so no global sort of the
input happens.  Ranks are numbered after the limit, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int,
          rank: str = "Rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in column ``rank``.

    ``order`` should be a total order (add a unique tie-breaker) so the
    ranks are reproducible.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(
        rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *df.columns)


def preview_rows(df: DataFrame, n: int = 5, order: list[str] | None = None,
                 rank: str = "Rank") -> DataFrame:
    """The first ``n`` rows under an explicit total order, numbered from 1.

    By default the order is every column in table order, ascending with
    NULLs first, so repeated rows may fill several places.
    """
    cols = order or df.columns
    return top_k(df, [F.col(c).asc_nulls_first() for c in cols], n, rank)

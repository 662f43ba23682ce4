"""Aggregation building blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def conditional_counts(col: str, labels: dict, count_col: str) -> list[Column]:
    """One count column per listed value of ``col``.

    ``labels`` maps a value to its output column; each column counts the
    non-NULL ``count_col`` of rows whose ``col`` equals that value (0 when
    none).  Rows with other values count nowhere.  All columns come from
    one pass, as ``COUNT(CASE WHEN col = v THEN count_col END)`` would.
    """
    c = F.col(col)
    return [F.count(F.when(c == F.lit(value), F.col(count_col))).alias(name)
            for value, name in labels.items()]

"""Building small source tables inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stocksight.sources.tables import SCHEMAS


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.000000001"))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tables(spark, **rows) -> dict:
    """Every source table, from lists of dicts (missing tables are empty)."""
    out = {}
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, schema)
    return out

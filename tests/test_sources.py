"""Extract loading and JDBC arguments."""

from __future__ import annotations

import os
import tempfile

import pytest

from stocksight.sources import database, extracts
from stocksight.sources.tables import SCHEMAS, SchemaMismatch, read_table


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_load_raw_extracts_checks_before_writing(spark, smallest):
    root = _tmp()
    bad = os.path.join(root, "bad")
    for name in SCHEMAS:
        df = read_table(spark, smallest, name)
        if name == "pack":
            df = df.drop("UpdatedDate")
        df.coalesce(1).write.parquet(os.path.join(bad, f"{name}.parquet"))
    store = os.path.join(root, "store")
    with pytest.raises(SchemaMismatch, match="pack"):
        extracts.load_raw_extracts(spark, bad, store)
    assert not os.path.exists(store)


def test_every_file_of_an_extract_is_checked(spark, smallest):
    folder = os.path.join(_tmp(), "customer_payment.parquet")
    payments = read_table(spark, smallest, "customer_payment")
    payments.write.parquet(folder)
    payments.repartition(3).write.mode("append").parquet(folder)
    whole = read_table(spark, os.path.dirname(folder), "customer_payment")
    assert whole.count() == 2 * payments.count()
    payments.drop("AppliedAmount").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="customer_payment.*AppliedAmount"):
        read_table(spark, os.path.dirname(folder), "customer_payment")


def test_a_load_can_be_repeated_and_feeds_reports(spark, smallest):
    store = os.path.join(_tmp(), "store")
    for _ in range(2):
        extracts.load_raw_extracts(spark, smallest, store, ("pack", "item"))
    assert read_table(spark, store, "pack").count() == read_table(spark, smallest, "pack").count()


def test_load_raw_extracts_counts(spark, smallest):
    from tests.oracle import duck
    rows = dict(map(tuple, extracts.load_raw_extracts(
        spark, smallest, os.path.join(_tmp(), "store")).collect()))
    expected = dict(duck(smallest).execute(extracts.LOAD_RAW_EXTRACTS_SQL).fetchall())
    assert rows == expected


def test_jdbc_slices_cover_every_row():
    assert database.slice_plan(10, 1, 4) == (1, 11, 4)
    assert database.slice_plan(5, 6, 8) == (5, 7, 2)
    with pytest.raises(ValueError):
        database.slice_plan(0, 1, 0)


def test_jdbc_custom_schema_text():
    text = database.custom_schema(SCHEMAS["customer_payment"])
    assert text == "PaymentID BIGINT, CustomerID BIGINT, AppliedAmount DECIMAL(19,9)"


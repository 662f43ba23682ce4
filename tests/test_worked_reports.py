"""Order reports on one small case whose expected rows are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from stocksight.operators.distribution import kernel_density
from stocksight.plans import approx, forecast, quality
from tests.tables import D, tables, ts

JAN, FEB = ts("2024-01-10 09:00:00"), ts("2024-02-02 10:00:00")


@pytest.fixture(scope="module")
def case(spark):
    """Two customers, two orders of one item; the second order buys two thousand million packs."""
    return tables(
        spark,
        customer_master=[dict(CustomerID=1, CustomerCode="C1"), dict(CustomerID=2, CustomerCode="C2")],
        employee=[dict(EmployeeID=5, EmployeeCode="E5", EmployeeTypeID=3)],
        item=[dict(ItemID=1, ItemCode="I-1", ItemCategoryID=7)],
        pack=[dict(PackID=10, ItemID=1, Quantity=D(6), UpdatedDate=JAN)],
        language_text=[dict(LabelKind="ItemCategory", LabelID=7, LanguageID=2, Description="Food"),
                       dict(LabelKind="Item", LabelID=1, LanguageID=2, Description="Rice"),
                       dict(LabelKind="EmployeeType", LabelID=3, LanguageID=2, Description="Sales")],
        warehouse_stock=[dict(WarehouseID=1, PackID=10, Quantity=D(8))],
        sales_order=[
            dict(OrderID=100, CustomerID=1, EmployeeID=5, OrderStatusID=1, OrderDate=JAN, GrossTotal=D(9)),
            dict(OrderID=101, CustomerID=1, EmployeeID=5, OrderStatusID=4, OrderDate=FEB, GrossTotal=D(4)),
            dict(OrderID=None, CustomerID=2, EmployeeID=5, OrderStatusID=1, OrderDate=FEB, GrossTotal=D(2))],
        sales_order_detail=[
            dict(OrderID=100, PackID=10, CustomerID=1, Quantity=D("1.5"), Price=D("2.000000001")),
            dict(OrderID=101, PackID=10, CustomerID=1, Quantity=D(2_000_000_000), Price=D("0.000000003"))],
        customer_payment=[dict(PaymentID=1, CustomerID=2, AppliedAmount=D(3), PaymentDate=FEB)])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_constant_column_has_no_density(spark):
    constant = spark.createDataFrame([(0.1,)] * 3, "x double")
    assert kernel_density(constant, "x", 20).count() == 0


def test_stock_to_reorder(spark):
    out = dict(WarehouseID=1, TransactionID=1)
    t = tables(
        spark, item=[dict(ItemID=i, ItemCode=f"I-{i}") for i in (1, 2, 3)],
        pack=[dict(PackID=10 * i, ItemID=i, Quantity=D(6)) for i in (1, 2, 3, 4)],
        stock_transaction=[dict(TransactionID=1, TransactionDate=JAN)],
        stock_history_arc=[dict(StockHistoryID=1, PackID=10, QuantityChange=D(-9), **out)],
        warehouse_stock=[dict(WarehouseID=1, PackID=10, Quantity=D(4)),
                         dict(WarehouseID=2, PackID=10, Quantity=None),
                         dict(WarehouseID=1, PackID=20, Quantity=D(7)),
                         dict(WarehouseID=1, PackID=40, Quantity=D(7))])
    assert rows(forecast.replenishment_plan(t)) == [
        (1, "I-1", "2024-02", 9.0, D(4), 5.0), (2, "I-2", "2024-02", 0.0, D(7), 0.0)]


def test_quantiles_keep_every_digit(spark):
    price = D("1234567890.123456789")
    t = tables(spark, sales_order_detail=[dict(OrderID=1, PackID=1, CustomerID=1, Quantity=D(1), Price=price)],
               sales_order=[dict(OrderID=1, OrderDate=JAN, GrossTotal=price)])
    assert {r.Value for r in approx.approx_pack_price_quantiles(t).collect()} == {price}
    assert rows(approx.approx_gross_total_median_monthly(t)) == [("2024-01", price)]


def test_more_lines_are_checked_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_LINES", 10, raising=False)
    lines = [dict(OrderID=i, PackID=1, CustomerID=1, Quantity=D(1), Price=D(2)) for i in range(400)]
    checked = quality.validated_order_lines(tables(
        spark, sales_order_detail=lines, sales_order=[dict(OrderID=i) for i in range(0, 400, 2)],
        pack=[dict(PackID=1)]))
    rows = checked.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("lines"), F.count("Reason").alias("rejected")).collect()
    assert sum(r.lines for r in rows) == 400 and sum(r.rejected for r in rows) == 200
    assert max(r.lines for r in rows) < 60

"""Hand-worked cases for the reports' edge rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stocksight.operators import cleaning
from stocksight.operators.distribution import histogram, kernel_density
from tests.tables import D, tables, ts


def _stock_case(spark, identical_texts=False):
    texts = ["Food", "Food"] if identical_texts else ["Food", "طعام"]
    return tables(
        spark,
        item=[dict(ItemID=1, ItemCode="I-1", ItemCategoryID=7)],
        pack=[dict(PackID=10, ItemID=1, Quantity=D(1), UpdatedDate=ts("2024-01-15 08:00:00"))],
        language_text=[dict(LabelKind="ItemCategory", LabelID=7, LanguageID=i + 1,
                            Description=d) for i, d in enumerate(texts)],
        warehouse_stock=[dict(WarehouseID=1, PackID=10, Quantity=D(7)),
                         dict(WarehouseID=1, PackID=10, Quantity=D(3))],
        stock_transaction=[dict(TransactionID=1, TransactionTypeID=1,
                                TransactionDate=ts("2024-01-20 10:00:00")),
                           dict(TransactionID=2, TransactionTypeID=1,
                                TransactionDate=ts("2024-02-03 10:00:00"))],
        stock_history_arc=[
            dict(StockHistoryID=1, WarehouseID=1, PackID=10, TransactionID=1, QuantityChange=D(-4)),
            dict(StockHistoryID=2, WarehouseID=1, PackID=10, TransactionID=1, QuantityChange=D(5)),
            dict(StockHistoryID=3, WarehouseID=1, PackID=10, TransactionID=2, QuantityChange=D(-2)),
            dict(StockHistoryID=4, WarehouseID=1, PackID=10, TransactionID=99, QuantityChange=D(-1))])


def test_zero_coordinates_blank_only_in_pairs(spark):
    df = spark.createDataFrame(
        [(Decimal(0), Decimal(0)), (Decimal(0), Decimal(31)), (None, Decimal(0))],
        "GPSLatitude decimal(19,9), GPSLongitude decimal(19,9)")
    rows = [tuple(r) for r in cleaning.null_zero_coordinates(
        df, "GPSLatitude", "GPSLongitude").collect()]
    assert rows == [(None, None), (0.0, 31.0), (None, 0.0)]


LINE_SCHEMA = ("OrderID bigint, PackID bigint, PackQuantity decimal(19,9), "
               "PackPrice decimal(19,9), ItemQuantityForOnePack decimal(19,9), "
               "ProductName string, CustomerID bigint, CustomerCode string")


def test_placeholders_are_blanked_before_trimming(spark):
    names = ["item", "صنف", " item ", "Item", None]
    df = spark.createDataFrame(
        [(i, 1, D(1), D(1), D(1), n, 5, "c") for i, n in enumerate(names)], LINE_SCHEMA)
    kept = sorted(r.ProductName for r in cleaning.clean_order_lines(df).collect())
    assert kept == ["Item", "item"]


def test_dedup_happens_before_truncation(spark):
    df = spark.createDataFrame(
        [(1, 1, D(q), D(10), D(1), "P", 5, "c") for q in ("2.75", "2.75", "2.25")],
        LINE_SCHEMA)
    rows = cleaning.clean_order_lines(df).collect()
    assert [(r.PackQuantity, r.TotalValue) for r in rows] == [(2, 20.0), (2, 20.0)]


def test_trim_removes_unicode_white_space(spark):
    # Made-up names padded with tab, no-break space, ideographic space and
    # an information separator.
    df = spark.createDataFrame(
        [(1, 1, D(1), D(1), D(1), "\t\xa0Tea　", 5, "\x1c code \t")], LINE_SCHEMA)
    (row,) = cleaning.clean_order_lines(df).collect()
    assert (row.ProductName, row.CustomerCode, row.CustomerID) == ("Tea", "code", "5")


def test_text_dates_are_parsed_value_by_value(spark):
    from stocksight.functions import coerce_timestamp
    values = ["2024-01-05 10:00:00", "2024-01-06", "2024-02-30 00:00:00", "junk"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r.t for r in df.select(coerce_timestamp("d").alias("t")).collect()]
    assert got[:2] == [ts("2024-01-05 10:00:00"), ts("2024-01-06 00:00:00")]
    assert got[2:] == [None, None]


def test_money_rounding_matches_numpy(spark):
    import numpy as np
    from stocksight.functions import round_money
    values = [0.125, 0.545, 0.575, 1.015]
    df = spark.createDataFrame([(D(v),) for v in values], "x decimal(19,9)")
    got = [r.r for r in df.select(round_money("x").alias("r")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.01]
    assert got == list(np.round(np.array(values), 2))


def test_quantities_truncate_toward_zero(spark):
    from stocksight.functions import truncate_to_int
    df = spark.createDataFrame([(D("2.7"),), (D("-2.7"),)], "q decimal(19,9)")
    assert [r.q for r in df.select(truncate_to_int("q").alias("q")).collect()] == [2, -2]


def test_histogram_bins_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 1, 4)], "v double")
    rows = histogram(df, "v", 4).orderBy("Bin").collect()
    assert [r.Frequency for r in rows] == [1, 2, 0, 1]
    assert rows[-1].Upper == 4.0
    const = histogram(spark.createDataFrame([(1.0,), (1.0,)], "v double"), "v", 2)
    rows = const.orderBy("Bin").collect()
    assert [(r.Lower, r.Upper, r.Frequency) for r in rows] == [(0.5, 1.0, 0), (1.0, 1.5, 2)]


def test_histogram_and_density_of_nothing(spark):
    empty = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert histogram(empty, "v", 5).count() == 0
    assert kernel_density(empty, "v", 5).count() == 0
    const = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert kernel_density(const, "v", 2).count() == 0


def test_density_matches_direct_formula(spark):
    import math
    import numpy as np
    xs = np.array([1.0, 2.0, 2.0, 3.5, 7.25, 9.0])
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    rows = kernel_density(df, "v", bins=5, grid=11).orderBy("Point").collect()
    n, h = len(xs), xs.std(ddof=1) * len(xs) ** -0.2
    for r in rows:
        x = xs.min() + r.Point * (xs.max() - xs.min()) / 10
        d = np.exp(-0.5 * ((x - xs) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.X, x, rel_tol=1e-12)
        assert math.isclose(r.Density, d, rel_tol=1e-12)
        assert math.isclose(r.ScaledFrequency, d * n * (xs.max() - xs.min()) / 5, rel_tol=1e-12)


def test_repeated_rows_are_dealt_out_before_they_are_merged(spark):
    found = cleaning.drop_duplicate_rows(spark.range(90).selectExpr("id % 3 AS `a.b`", "CAST(NULL AS int) AS c").repartition(5))
    assert sorted(map(tuple, found.collect())) == [(0, None), (1, None), (2, None)]
    assert "REPARTITION_BY_COL" in found._jdf.queryExecution().executedPlan().toString()


def test_more_rows_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10, raising=False)
    rows = spark.range(1_200).selectExpr("nullif(id % 400, 0) AS `a.b`", "'x' AS c").repartition(5)
    found = cleaning.drop_duplicate_rows(rows)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((i or None, "x") for i in range(400)), key=str)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) < 40

"""Cleaned exports: the order header and order line reports, cleaned.

The project exports two reports (order headers and order lines) and
cleans each one before charting it.  Here the cleaning runs directly on
the report DataFrames, so no spreadsheet hop re-infers types in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocksight.operators import cleaning
from stocksight.operators.numbering import number_rows
from stocksight.plans import orders

Tables = dict[str, DataFrame]

# Sort order of the gap-free line numbering: every column that identifies
# a cleaned line (TotalValue follows from PackQuantity and PackPrice).
LINE_NUMBER_ORDER = ["OrderID", "PackID", "CustomerID", "ProductName",
                     "CustomerCode", "PackQuantity", "PackPrice",
                     "ItemQuantityForOnePack"]

# Exported reports that can be cleaned from workbooks: their columns, the
# cleaning steps and the sheet that the cleaned rows are written to.
EXPORTED = {
    "order_headers": (
        "OrderID bigint, OrderDate timestamp_ntz, Customer string, "
        "DesiredDeliveryDate timestamp_ntz, OrderSatus string, GrossTotal decimal(19,9), "
        "GPSLatitude decimal(19,9), GPSlongitude decimal(19,9), CreatedBy string, "
        "CreatedDate timestamp_ntz, UpdatedBy bigint, UpdatedDate timestamp_ntz",
        cleaning.clean_order_headers, "Sheet1"),
    "order_lines": (
        "OrderID bigint, PackID bigint, PackQuantity decimal(19,9), PackPrice decimal(19,9), "
        "ItemQuantityForOnePack decimal(19,9), ProductName string, CustomerID bigint, "
        "CustomerCode string",
        cleaning.clean_order_lines, "Cleaned Data"),
}


def cleaned_order_headers(t: Tables, language_id: int = 2) -> DataFrame:
    """The order header report (one language) after header cleaning."""
    return cleaning.clean_order_headers(
        orders.order_headers(t, language_id, sort=False), t["sales_order"].count())


def cleaned_order_lines(t: Tables, language_id: int = 2) -> DataFrame:
    """The order line report (one language) after line cleaning."""
    return cleaning.clean_order_lines(
        orders.order_lines(t, language_id, sort=False), t["sales_order_detail"].count())


def numbered_order_lines(t: Tables, language_id: int = 2) -> DataFrame:
    """Cleaned order lines with a gap-free RowIndex from 0."""
    return number_rows(cleaned_order_lines(t, language_id), LINE_NUMBER_ORDER)


CLEAN_ORDER_HEADERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({orders.ORDER_HEADERS_UNSORTED_SQL}))
SELECT OrderID, OrderDate, Customer, DesiredDeliveryDate, OrderSatus AS OrderStatus,
       round_even(CAST(GrossTotal AS DOUBLE) * 100, 0) / 100 AS GrossTotal,
       CASE WHEN GPSLatitude = 0 AND GPSlongitude = 0 THEN NULL
            ELSE CAST(GPSLatitude AS DOUBLE) END AS GPSLatitude,
       CASE WHEN GPSLatitude = 0 AND GPSlongitude = 0 THEN NULL
            ELSE CAST(GPSlongitude AS DOUBLE) END AS GPSLongitude,
       CreatedBy, CreatedDate, UpdatedBy, UpdatedDate
FROM d
"""

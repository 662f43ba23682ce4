"""Operational reports: delivery lead times, sales against warehouse
outflow, and the month's leading order takers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import TOTAL_TYPE, exact_difference, month_key, total
from stocksight.operators.reconcile import full_join, zero_if_missing
from stocksight.plans.orders import order_dates

Tables = dict[str, DataFrame]

_DAY_US = 86_400_000_000


def order_lead_time_monthly(t: Tables) -> DataFrame:
    """Promised delivery lead time of dated orders per order month.

    Each distinct (OrderID, OrderDate, DesiredDeliveryDate) with all three
    present counts once, so order versions with the same dates collapse.
    LeadDays is the exact time from order to desired delivery in days.
    Output: OrderMonth, Orders, AvgLeadDays, MinLeadDays, MaxLeadDays and
    EarlyPromises, the orders whose desired delivery precedes the order.
    """
    lead = F.expr("timestampdiff(MICROSECOND, OrderDate, DesiredDeliveryDate)")
    days = lead / F.lit(float(_DAY_US))
    rows = (t["sales_order"]
            .filter(F.col("OrderID").isNotNull() & F.col("OrderDate").isNotNull()
                    & F.col("DesiredDeliveryDate").isNotNull())
            .select("OrderID", "OrderDate", "DesiredDeliveryDate").dropDuplicates())
    return (rows.groupBy(month_key("OrderDate").alias("OrderMonth"))
            .agg(F.count(F.lit(1)).alias("Orders"),
                 F.avg(days).alias("AvgLeadDays"),
                 F.min(days).alias("MinLeadDays"),
                 F.max(days).alias("MaxLeadDays"),
                 F.count(F.when(lead < 0, F.lit(1))).alias("EarlyPromises")))


def pack_sales_vs_stock_out_monthly(t: Tables) -> DataFrame:
    """Packs sold on order lines against packs leaving the warehouse.

    Sales side: lines whose order has a date (the latest among its header
    rows), summed per order month and pack.  Warehouse side: negative
    movements with a dated transaction, summed (as a positive quantity) per
    transaction month and pack.  One row per (Month, PackID) on either
    side, missing sides 0; Gap is Packs_Sold minus Stock_Out.  Both sides
    are aggregated to months x packs before the full join.
    """
    sold = (t["sales_order_detail"].filter(F.col("OrderID").isNotNull())
            .groupBy("OrderID", "PackID").agg(F.sum("Quantity").alias("q"))
            .join(order_dates(t), "OrderID")
            .groupBy(month_key("OrderDate").alias("Month"), "PackID")
            .agg(total("q").alias("Packs_Sold")))
    out = (t["stock_history_arc"].filter(F.col("QuantityChange") < 0)
           .select("TransactionID", "PackID", "QuantityChange")
           .join(t["stock_transaction"].filter(F.col("TransactionDate").isNotNull())
                 .select("TransactionID", month_key("TransactionDate").alias("Month")),
                 "TransactionID")
           .groupBy("Month", "PackID")
           .agg((-F.sum("QuantityChange")).cast(TOTAL_TYPE).alias("Stock_Out")))
    both = full_join(sold, out, ["Month", "PackID"], "s_", "o_")
    sold_, out_ = zero_if_missing("s_Packs_Sold", TOTAL_TYPE), zero_if_missing("o_Stock_Out", TOTAL_TYPE)
    return both.select("Month", "PackID", sold_.alias("Packs_Sold"),
                       out_.alias("Stock_Out"),
                       exact_difference(sold_, out_, 9).alias("Gap"))


def top_order_takers_monthly(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` order takers with the largest gross value in each month.

    Dated orders with a known employee are summed per (Month, EmployeeID)
    first, so the ranking window only sees one row per employee and month;
    ties break by EmployeeID.  Output: Month, Rank, EmployeeID,
    EmployeeCode, Orders, Gross_Amount.
    """
    per = (t["sales_order"].filter(F.col("OrderDate").isNotNull())
           .groupBy(month_key("OrderDate").alias("Month"), "EmployeeID")
           .agg(F.count("OrderID").alias("Orders"),
                F.coalesce(total("GrossTotal"), F.lit(0).cast(TOTAL_TYPE))
                .alias("Gross_Amount"))
           .join(t["employee"].select("EmployeeID", "EmployeeCode"), "EmployeeID"))
    rank = F.row_number().over(Window.partitionBy("Month").orderBy(
        F.col("Gross_Amount").desc(), F.col("EmployeeID").asc()))
    return (per.withColumn("Rank", rank.cast("int")).filter(F.col("Rank") <= k)
            .select("Month", "Rank", "EmployeeID", "EmployeeCode", "Orders",
                    "Gross_Amount"))


ORDER_LEAD_TIME_MONTHLY_SQL = """
WITH d AS (SELECT DISTINCT OrderID, OrderDate, DesiredDeliveryDate FROM sales_order
           WHERE OrderID IS NOT NULL AND OrderDate IS NOT NULL AND DesiredDeliveryDate IS NOT NULL),
l AS (SELECT *, (epoch_us(DesiredDeliveryDate) - epoch_us(OrderDate)) AS us FROM d)
SELECT strftime(OrderDate, '%Y-%m') AS OrderMonth, COUNT(*) AS Orders,
       AVG(us / 86400000000.0) AS AvgLeadDays, MIN(us / 86400000000.0) AS MinLeadDays,
       MAX(us / 86400000000.0) AS MaxLeadDays, COUNT(*) FILTER (WHERE us < 0) AS EarlyPromises
FROM l GROUP BY 1
"""

PACK_SALES_VS_STOCK_OUT_MONTHLY_SQL = """
WITH od AS (SELECT OrderID, MAX(OrderDate) AS OrderDate FROM sales_order
            WHERE OrderID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY OrderID),
s AS (SELECT strftime(od.OrderDate, '%Y-%m') AS Month, d.PackID, SUM(d.Quantity) AS q
      FROM sales_order_detail d JOIN od ON d.OrderID = od.OrderID GROUP BY ALL),
o AS (SELECT strftime(tr.TransactionDate, '%Y-%m') AS Month, m.PackID, -SUM(m.QuantityChange) AS q
      FROM stock_history_arc m JOIN stock_transaction tr ON m.TransactionID = tr.TransactionID
      WHERE m.QuantityChange < 0 AND tr.TransactionDate IS NOT NULL GROUP BY ALL)
SELECT COALESCE(s.Month, o.Month) AS Month, COALESCE(s.PackID, o.PackID) AS PackID,
       CAST(COALESCE(s.q, 0) AS DECIMAL(38,9)) AS Packs_Sold,
       CAST(COALESCE(o.q, 0) AS DECIMAL(38,9)) AS Stock_Out,
       CAST(COALESCE(s.q, 0) - COALESCE(o.q, 0) AS DECIMAL(38,9)) AS Gap
FROM s FULL OUTER JOIN o ON s.Month = o.Month AND s.PackID = o.PackID
"""

TOP_ORDER_TAKERS_MONTHLY_SQL = """
WITH p AS (
  SELECT strftime(so.OrderDate, '%Y-%m') AS Month, so.EmployeeID, e.EmployeeCode,
         COUNT(so.OrderID) AS Orders,
         CAST(COALESCE(SUM(so.GrossTotal), 0) AS DECIMAL(38,9)) AS Gross_Amount
  FROM sales_order so JOIN employee e ON so.EmployeeID = e.EmployeeID
  WHERE so.OrderDate IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY Month ORDER BY Gross_Amount DESC,
             EmployeeID) AS INTEGER) AS Rank FROM p)
SELECT Month, Rank, EmployeeID, EmployeeCode, Orders, Gross_Amount FROM r WHERE Rank <= 3
"""

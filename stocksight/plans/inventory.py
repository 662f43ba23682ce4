"""What the stock is worth, how old it is, and how demand for it has moved."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import AMOUNT_TYPE, TOTAL_TYPE, day_key, line_amount, month_key, total
from stocksight.plans.forecast import filled_series, monthly_outflow
from stocksight.plans.orders import order_dates

Tables = dict[str, DataFrame]


def _dated_movements(t: Tables, kind: str) -> DataFrame:
    """Movements that satisfy ``kind``, copies once, with their transaction's date (NULL if unknown)."""
    moves = t["stock_history_arc"].filter(kind).dropDuplicates(["StockHistoryID"])
    dates = t["stock_transaction"].select("TransactionID", "TransactionDate")
    return moves.join(dates, "TransactionID", "left").select("PackID", "QuantityChange", "TransactionDate")


def stock_age(t: Tables) -> DataFrame:
    """Stock on hand per pack and day of receipt, the oldest stock leaving first.

    What is on hand came with the latest receipts, so each pack's days are
    filled from the newest back.  Stock beyond all dated receipts has a NULL
    ReceivedDate.  Receipts are summed by day first, which bounds a pack's rows
    by the calendar.
    """
    held = (t["warehouse_stock"].groupBy("PackID")
            .agg(total("Quantity").alias("OnHand")).filter("OnHand > 0"))
    received = (_dated_movements(t, "QuantityChange > 0").filter("TransactionDate IS NOT NULL")
                .groupBy("PackID", day_key("TransactionDate").alias("ReceivedDate"))
                .agg(total("QuantityChange").alias("Received")))
    # An endless receipt before all others takes the stock that no day explains.
    undated = held.select("PackID", F.lit(None).cast("date").alias("ReceivedDate"),
                          F.col("OnHand").alias("Received"))
    newest_first = Window.partitionBy("PackID").orderBy(F.col("ReceivedDate").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("OnHand") - F.coalesce(F.sum("Received").over(newest_first), F.lit(0))
    last_day = t["stock_transaction"].agg(F.max(day_key("TransactionDate"))).scalar()
    return (received.unionByName(undated).join(held, "PackID")
            .withColumn("left", left.cast(TOTAL_TYPE)).filter("left > 0")
            .select("PackID", "ReceivedDate", F.date_diff(last_day, "ReceivedDate").alias("AgeDays"),
                    F.least("left", "Received").cast(TOTAL_TYPE).alias("Quantity")))


def stock_out_value_monthly(t: Tables) -> DataFrame:
    """Outgoing stock per month and pack, each movement at the pack's latest earlier sales price.

    An as-of join: movements and prices are sorted together, and the last price
    seen counts.  That happens within each pack's months, so a best-selling
    pack is spread over many tasks; the price a month begins with comes from a
    small table of every month's last price.
    """
    prices = (t["sales_order_detail"].filter("Price > 0 AND OrderID IS NOT NULL")
              .groupBy("OrderID", "PackID").agg(F.max("Price").alias("Price"))
              .join(order_dates(t), "OrderID")
              .groupBy("PackID", F.col("OrderDate").alias("At")).agg(F.max("Price").alias("Price")))
    moves = _dated_movements(t, "QuantityChange < 0").select(
        "PackID", F.col("TransactionDate").alias("At"), (-F.col("QuantityChange")).alias("Quantity"))
    both = prices.unionByName(moves.filter("At IS NOT NULL"), allowMissingColumns=True).withColumn(
        "Month", month_key("At"))
    ends = both.groupBy("PackID", "Month").agg(F.max(F.when(
        F.col("Price").isNotNull(), F.struct("At", "Price")))["Price"].alias("Price"))
    before = Window.partitionBy("PackID").orderBy("Month").rowsBetween(Window.unboundedPreceding, -1)
    begins = ends.select("PackID", "Month", F.last("Price", ignorenulls=True).over(before).alias("Begin"))
    # Prices of the same moment come first (they have no Quantity).
    so_far = Window.partitionBy("PackID", "Month").orderBy("At", F.col("Quantity").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    priced = (both.withColumn("Price", F.last("Price", ignorenulls=True).over(so_far))
              .filter("Quantity IS NOT NULL").join(begins, ["PackID", "Month"])
              .select("Month", "PackID", "Quantity", F.coalesce("Price", "Begin").alias("Price")))
    undated = moves.filter("At IS NULL").select(
        F.lit(None).cast("string").alias("Month"), "PackID", "Quantity", F.lit(None).cast("decimal(19,9)").alias("Price"))
    zero = F.lit(0)
    return (priced.unionByName(undated).groupBy("Month", "PackID").agg(
        total("Quantity").alias("Quantity"),
        F.coalesce(F.sum(line_amount("Quantity", "Price")), zero).cast(AMOUNT_TYPE).alias("Value"),
        F.coalesce(F.sum(F.when(F.col("Price").isNull(), F.col("Quantity"))), zero).cast(TOTAL_TYPE)
        .alias("UnpricedQuantity")))


def demand_levels(values: list[float]) -> list[tuple[int, int, float]]:
    """``(first, last, mean)`` of the stretches that ``values`` are best cut into.

    The cost to be least is the squared distance from each stretch's mean plus,
    per stretch, 3 ln(n) times half the mean squared step between neighbours.
    Ties go to the fewest stretches, then to the earliest cuts.
    """
    n = len(values)
    exact = [round(v * 1_000_000_000) for v in values]     # nine decimal places, as quantities have
    sums, squares = [0], [0]
    for v in exact:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    steps = sum((a - b) ** 2 for a, b in zip(exact, exact[1:], strict=False))
    penalty = 3 * math.log(n) * steps / (2 * (n - 1)) if n > 1 else 0.0
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)   # cost, stretches, next cut from here on
    for first in range(n - 1, -1, -1):
        for cut in range(first + 1, n + 1):
            apart = (cut - first) * (squares[cut] - squares[first]) - (sums[cut] - sums[first]) ** 2
            cost = apart / (cut - first) + penalty + best[cut][0]
            option = cost, best[cut][1] + 1, cut
            if cut == first + 1 or cost < best[first][0] * (1 - 1e-12) or (
                    cost <= best[first][0] * (1 + 1e-12) and option[1] < best[first][1]):
                best[first] = option
    levels, first = [], 0
    while first < n:
        cut = best[first][2]
        levels.append((first, cut - 1, (sums[cut] - sums[first]) / (cut - first) / 1_000_000_000))
        first = cut
    return levels


def item_demand_levels(t: Tables) -> DataFrame:
    """Stretches of months over which an item's demand kept one level, and that level."""
    series = (filled_series(monthly_outflow(t)).groupBy("ItemID")
              .agg(F.array_sort(F.collect_list(F.struct("Month", "Outgoing"))).alias("h"))
              .select("ItemID", "h.Month", "h.Outgoing"))
    search = demand_levels

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item, months[first], months[last], level)
                    for item, months, values in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for first, last, level in search(values)]
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows, strict=True))),
                                      names=["ItemID", "FromMonth", "ToMonth", "Level"])

    return series.mapInArrow(cut, "ItemID bigint, FromMonth string, ToMonth string, Level double")


# Reference SQL (DuckDB) of the reports above.
STOCK_AGE_SQL = """
WITH held AS (SELECT PackID, SUM(Quantity) AS s FROM warehouse_stock GROUP BY 1 HAVING SUM(Quantity) > 0),
d AS (SELECT m.PackID, CAST(x.TransactionDate AS DATE) AS day, SUM(m.QuantityChange) AS q
      FROM (SELECT DISTINCT * FROM stock_history_arc WHERE QuantityChange > 0) m
      JOIN stock_transaction x USING (TransactionID) WHERE x.TransactionDate IS NOT NULL GROUP BY 1, 2),
r AS (SELECT PackID, day, q, s, COALESCE((SELECT SUM(q) FROM d n WHERE n.PackID = d.PackID AND n.day > d.day), 0) AS newer
      FROM d JOIN held USING (PackID))
SELECT PackID, day, CAST((SELECT MAX(CAST(TransactionDate AS DATE)) FROM stock_transaction) - day AS INT),
       LEAST(q, s - newer) FROM r WHERE s > newer
UNION ALL
SELECT PackID, NULL, NULL, s - COALESCE((SELECT SUM(q) FROM d WHERE d.PackID = held.PackID), 0) FROM held
WHERE s > COALESCE((SELECT SUM(q) FROM d WHERE d.PackID = held.PackID), 0)
"""

STOCK_OUT_VALUE_MONTHLY_SQL = """
WITH o AS (SELECT OrderID, MAX(OrderDate) AS ts FROM sales_order WHERE OrderDate IS NOT NULL GROUP BY 1),
p AS (SELECT PackID, ts, MAX(Price) AS price FROM sales_order_detail JOIN o USING (OrderID) WHERE Price > 0 GROUP BY 1, 2),
m AS (SELECT h.PackID, x.TransactionDate AS ts, -h.QuantityChange AS q
      FROM (SELECT DISTINCT * FROM stock_history_arc WHERE QuantityChange < 0) h
      LEFT JOIN stock_transaction x USING (TransactionID))
SELECT strftime(m.ts, '%Y-%m'), m.PackID, SUM(q),
       CAST(SUM(COALESCE(CAST(q AS DECIMAL(19,9)) * CAST(price AS DECIMAL(18,9)), 0)) AS DECIMAL(38,18)),
       COALESCE(SUM(q) FILTER (price IS NULL), 0)
FROM m ASOF LEFT JOIN p ON m.PackID = p.PackID AND m.ts >= p.ts GROUP BY 1, 2
"""

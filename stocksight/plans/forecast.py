"""Next month's outgoing stock per item from the monthly stock-out series.

The series is each item's outgoing quantity per transaction month
(negative movements, sign flipped), with months in which the item did not
move filled with 0 from its first active month to the last month of the
data.  The forecast fits a least-squares trend line to the last
``history`` months with Spark's built-in regression aggregates
(``regr_slope`` / ``regr_intercept``), one group per item, and projects it
one month ahead, never below 0.  Items with a single month fall back to
that month's quantity.

The series is per item and month (catalogue x calendar), so the fitting
groups are small and the whole job is two aggregations and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.functions import TOTAL_TYPE, month_key, total

Tables = dict[str, DataFrame]


def monthly_outflow(t: Tables) -> DataFrame:
    """``(ItemID, Month, Outgoing)``: outgoing quantity per item and month.

    Movements need a dated transaction and a pack of a known item; each
    movement counts once (category texts do not multiply it).
    """
    moves = (t["stock_history_arc"].filter(F.col("QuantityChange") < 0)
             .select("TransactionID", "PackID", "QuantityChange"))
    dates = (t["stock_transaction"].filter(F.col("TransactionDate").isNotNull())
             .select("TransactionID", month_key("TransactionDate").alias("Month")))
    per_pack = (moves.join(dates, "TransactionID")
                .groupBy("Month", "PackID")
                .agg(F.sum("QuantityChange").alias("q")))
    items = (t["pack"].select("PackID", "ItemID")
             .join(t["item"].select("ItemID"), "ItemID"))
    return (per_pack.join(items, "PackID").groupBy("ItemID", "Month")
            .agg((-F.sum("q")).cast("double").alias("Outgoing")))


def _first_of(month):
    return F.to_date(F.concat(month, F.lit("-01")))


def filled_series(series: DataFrame) -> DataFrame:
    """Add zero months between each item's first month and the last month.

    The last month of the whole series is a scalar subquery, referenced
    once and carried along as a column.
    """
    last = series.agg(F.max("Month")).scalar()
    spans = (series.groupBy("ItemID").agg(F.min("Month").alias("first"))
             .withColumn("LastMonth", last))
    months = spans.select("ItemID", "LastMonth", F.explode(F.sequence(
        _first_of(F.col("first")), _first_of(F.col("LastMonth")),
        F.expr("INTERVAL 1 MONTH"))).alias("d"))
    grid = months.select("ItemID", month_key("d").alias("Month"), "LastMonth")
    return (grid.join(series, ["ItemID", "Month"], "left")
            .select("ItemID", "Month",
                    F.coalesce("Outgoing", F.lit(0.0)).alias("Outgoing"),
                    "LastMonth"))


def forecast_next_month(series: DataFrame, history: int = 12) -> DataFrame:
    """Trend forecast one month past the series end, per item."""
    filled = filled_series(series)
    age = F.months_between(_first_of(F.col("LastMonth")), _first_of(F.col("Month")))
    recent = (filled.withColumn("_age", age.cast("int"))
              .filter(F.col("_age") < history)
              .withColumn("_t", F.lit(history - 1) - F.col("_age")))
    fit = recent.groupBy("ItemID", "LastMonth").agg(
        F.regr_slope("Outgoing", "_t").alias("Trend"),
        F.regr_intercept("Outgoing", "_t").alias("_b"),
        F.count(F.lit(1)).alias("Months"),
        F.max(F.when(F.col("_age") == 0, F.col("Outgoing"))).alias("LastMonthQty"))
    projected = F.col("_b") + F.col("Trend") * F.lit(history)
    return fit.select(
        "ItemID",
        month_key(F.add_months(_first_of(F.col("LastMonth")), 1)).alias("ForecastMonth"),
        F.greatest(F.coalesce(projected, F.col("LastMonthQty")), F.lit(0.0))
        .alias("Forecast"),
        F.coalesce("Trend", F.lit(0.0)).alias("Trend"),
        "Months", "LastMonthQty")


def item_demand_forecast(t: Tables, history: int = 12) -> DataFrame:
    """Forecast of next month's outgoing stock per item, with its item code."""
    return (forecast_next_month(monthly_outflow(t), history)
            .join(t["item"].select("ItemID", "ItemCode"), "ItemID")
            .select("ItemID", "ItemCode", "ForecastMonth", "Forecast", "Trend",
                    "Months", "LastMonthQty"))


def replenishment_plan(t: Tables, history: int = 12) -> DataFrame:
    """What to reorder: next month's forecast demand beside the stock on hand.

    One row per known item with a forecast or any stock row, largest
    Shortfall (Forecast minus OnHand, never below 0) first.  Holdings are
    summed per pack before they meet the catalogue.
    """
    series = monthly_outflow(t)
    demand = forecast_next_month(series, history).select("ItemID", "Forecast")
    zero = F.lit(0).cast(TOTAL_TYPE)
    held = (t["warehouse_stock"].groupBy("PackID").agg(total("Quantity").alias("q"))
            .join(t["pack"].select("PackID", "ItemID"), "PackID")
            .groupBy("ItemID")
            .agg(F.coalesce(F.sum("q"), zero).cast(TOTAL_TYPE).alias("OnHand")))
    both = (demand.join(held, "ItemID", "full")
            .join(t["item"].select("ItemID", "ItemCode"), "ItemID"))
    # All forecasts are for the month after the last one with movements.
    month = month_key(F.add_months(_first_of(series.agg(F.max("Month")).scalar()), 1))
    forecast, on_hand = F.coalesce("Forecast", F.lit(0.0)), F.coalesce("OnHand", zero)
    return (both.select(
        "ItemID", "ItemCode", month.alias("Month"), forecast.alias("Forecast"),
        on_hand.alias("OnHand"),
        F.greatest(forecast - on_hand.cast("double"), F.lit(0.0)).alias("Shortfall"))
        .orderBy(F.col("Shortfall").desc(), "ItemID"))

"""Approximate statistics: distinct counts, quantiles, medians, heavy hitters.

Spark's sketch aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for percentiles) keep a small fixed-size state
per group, merge partial states across tasks and never sort or collect
the values themselves, so they cost one pass and one small shuffle at any
scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.functions import month_key

Tables = dict[str, DataFrame]

PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Relative rank error of the percentile sketches is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month (HyperLogLog++).

    ``rsd`` is the target relative standard deviation of the estimate.
    """
    return (t["sales_order"].filter(F.col("OrderDate").isNotNull())
            .groupBy(month_key("OrderDate").alias("OrderMonth"))
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("double")
                 .alias("DistinctCustomers")))


def _stored_values(values: DataFrame, estimates: DataFrame, keys: list[str],
                   column: str, name: str) -> DataFrame:
    """The value of ``column`` behind each estimate ``e`` of the sketch.

    The sketch works on doubles, which drop a long decimal's last digits;
    the smallest stored value with the same double takes its place.
    ``estimates`` has a few rows per group of ``keys``.
    """
    same = [k for k in keys if k in values.columns]
    found = (values.withColumn("e", F.col(column).cast("double"))
             .join(F.broadcast(estimates), [*same, "e"]))
    return found.groupBy(*keys).agg(F.min(column).alias(name))


def approx_pack_price_quantiles(t: Tables, quantiles=PRICE_QUANTILES,
                                accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of non-NULL line prices: Quantile, Value.

    Each Value is an actual price whose rank is within n / accuracy of the
    exact rank.  No rows when there are no prices.
    """
    prices = t["sales_order_detail"].filter(F.col("Price").isNotNull()).select("Price")
    summary = prices.agg(F.percentile_approx(
        F.col("Price").cast("double"), list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    estimates = (summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v"))).alias("e"))
                 .select(F.col("e.q").alias("Quantile"), F.col("e.v").alias("e")))
    return _stored_values(prices, estimates, ["Quantile"], "Price", "Value").orderBy("Quantile")


def approx_gross_total_median_monthly(t: Tables,
                                      accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median gross total of dated orders per order month."""
    totals = (t["sales_order"]
              .filter(F.col("OrderDate").isNotNull() & F.col("GrossTotal").isNotNull())
              .select(month_key("OrderDate").alias("OrderMonth"), "GrossTotal"))
    estimates = totals.groupBy("OrderMonth").agg(F.percentile_approx(
        F.col("GrossTotal").cast("double"), 0.5, accuracy).alias("e"))
    return _stored_values(totals, estimates, ["OrderMonth"], "GrossTotal", "Median")


def approx_top_packs_by_lines(t: Tables, share: float = 0.01) -> DataFrame:
    """Packs on at least ``share`` of all order lines, with their line counts.

    Line counts per pack are exact: the pack catalogue bounds the number of
    groups and partial aggregation absorbs the best-selling pack, so exact
    counting costs no more than a sketch.  The total line count is a scalar
    subquery evaluated once.
    """
    lines = t["sales_order_detail"]
    total = lines.agg(F.count(F.lit(1))).scalar()
    return (lines.groupBy("PackID").agg(F.count(F.lit(1)).alias("EstimatedLines"))
            .filter(F.col("EstimatedLines") >= F.lit(share) * total))

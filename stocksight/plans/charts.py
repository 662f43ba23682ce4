"""Chart datasets over the cleaned exports.

Each function takes a cleaned frame (see ``operators.cleaning``) and
returns the small table a chart would draw: product rankings, creator
counts, histograms and density curves.  Grouping is by display name, so
products or creators sharing a name merge; NULL names are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.operators.distribution import histogram, kernel_density
from stocksight.operators.ranking import top_k
from stocksight.plans.exports import CLEAN_ORDER_HEADERS_SQL

# Line values are doubles.  They are summed as exact decimals and the total
# converted back once, so a product's total does not depend on how rows
# were spread over partitions or in which order they were added.
_EXACT_SUM_TYPE = "decimal(38,18)"


def product_sales(lines: DataFrame) -> DataFrame:
    """Total line value per product name: ProductName, TotalValue.

    A product whose values are all NULL totals 0.
    """
    value = F.col("TotalValue").cast(_EXACT_SUM_TYPE)
    return (lines.filter(F.col("ProductName").isNotNull())
            .groupBy("ProductName")
            .agg(F.coalesce(F.sum(value).cast("double"), F.lit(0.0))
                 .alias("TotalValue")))


def top_products_by_sales(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the largest total value; ties by name."""
    return top_k(product_sales(lines),
                 [F.col("TotalValue").desc(), F.col("ProductName").asc()], k)


def top_products_by_frequency(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names on the most lines (lines, not orders)."""
    counts = (lines.filter(F.col("ProductName").isNotNull())
              .groupBy("ProductName").agg(F.count(F.lit(1)).alias("LineCount")))
    return top_k(counts, [F.col("LineCount").desc(), F.col("ProductName").asc()], k)


def orders_per_creator(headers: DataFrame) -> DataFrame:
    """Header rows per creator name, most first, then by name."""
    return (headers.filter(F.col("CreatedBy").isNotNull())
            .groupBy("CreatedBy").agg(F.count(F.lit(1)).alias("Orders"))
            .orderBy(F.col("Orders").desc(), F.col("CreatedBy").asc()))


def pack_price_histogram(lines: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(lines, "PackPrice", bins)


def gross_total_histogram(headers: DataFrame, bins: int = 20) -> DataFrame:
    return histogram(headers, "GrossTotal", bins)


def pack_price_density(lines: DataFrame, bins: int = 30,
                       grid: int = 200) -> DataFrame:
    return kernel_density(lines, "PackPrice", bins, grid)


def gross_total_density(headers: DataFrame, bins: int = 20,
                        grid: int = 200) -> DataFrame:
    return kernel_density(headers, "GrossTotal", bins, grid)


# Reference SQL (DuckDB) over the cleaned exports.

def _histogram_sql(source: str, col: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS x FROM ({source})
           WHERE {col} IS NOT NULL AND isfinite(CAST({col} AS DOUBLE))),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             count(*) AS n FROM v),
e AS (SELECT CAST(b.range AS INTEGER) AS Bin, s.lo + b.range * ((s.hi - s.lo) / {bins}) AS Lower,
             CASE WHEN b.range = {bins - 1} THEN s.hi
                  ELSE s.lo + (b.range + 1) * ((s.hi - s.lo) / {bins}) END AS Upper
      FROM range({bins}) b, s WHERE s.n > 0)
SELECT Bin, Lower, Upper,
       (SELECT count(*) FROM v WHERE x >= e.Lower
          AND (x < e.Upper OR (e.Bin = {bins - 1} AND x <= e.Upper))) AS Frequency
FROM e
"""


def _density_sql(source: str, col: str, bins: int, grid: int = 200) -> str:
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS val FROM ({source})
           WHERE {col} IS NOT NULL AND isfinite(CAST({col} AS DOUBLE))),
s AS (SELECT count(*) AS n, stddev_samp(val) AS sd, min(val) AS lo, max(val) AS hi FROM v),
p AS (SELECT CAST(g.range AS INTEGER) AS Point, s.lo + g.range * (s.hi - s.lo) / {grid - 1} AS X,
             s.sd * pow(s.n, -0.2) AS h, s.n, s.lo, s.hi
      FROM range({grid}) g, s WHERE s.n >= 2 AND s.sd > 0)
SELECT Point, X, SUM(exp(-0.5 * ((X - v.val) / h) * ((X - v.val) / h))) / (n * h * sqrt(2 * pi())) AS Density,
       SUM(exp(-0.5 * ((X - v.val) / h) * ((X - v.val) / h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / {bins}
         AS ScaledFrequency
FROM p, v GROUP BY Point, X, h, n, lo, hi
"""


_HEADERS = CLEAN_ORDER_HEADERS_SQL

ORDERS_PER_CREATOR_SQL = f"""
SELECT CreatedBy, COUNT(*) AS Orders FROM ({_HEADERS})
WHERE CreatedBy IS NOT NULL GROUP BY CreatedBy ORDER BY Orders DESC, CreatedBy
"""

GROSS_TOTAL_HISTOGRAM_SQL = _histogram_sql(_HEADERS, "GrossTotal", 20)
GROSS_TOTAL_DENSITY_SQL = _density_sql(_HEADERS, "GrossTotal", 20)

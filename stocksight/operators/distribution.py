"""Distribution datasets: equal-width histograms and kernel density curves.

These are the tables behind histogram charts.  Both start from the value
counts of a column: the finite values grouped with their multiplicity
(partial aggregation, so repeated prices collapse inside each task),
checkpointed to the shared folder.  The input pipeline therefore runs once;
the summary statistics (a handful of numbers) and the binning or kernel
sums then read only the counted values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.functions import is_finite
from stocksight.session import shared_dir

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("Bin", T.IntegerType()), T.StructField("Lower", T.DoubleType()),
    T.StructField("Upper", T.DoubleType()), T.StructField("Frequency", T.LongType())])
DENSITY_SCHEMA = T.StructType([
    T.StructField("Point", T.IntegerType()), T.StructField("X", T.DoubleType()),
    T.StructField("Density", T.DoubleType()),
    T.StructField("ScaledFrequency", T.DoubleType())])


def finite_values(df: DataFrame, col: str) -> DataFrame:
    """Column ``x``: the finite values of ``col`` as doubles."""
    x = F.col(col).cast("double")
    return df.select(x.alias("x")).filter(is_finite("x"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``(x, c)``: each finite value of ``col`` with its count, checkpointed."""
    shared_dir(df.sparkSession)
    return (finite_values(df, col).groupBy("x")
            .agg(F.count(F.lit(1)).alias("c")).checkpoint())


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of the finite values of ``col``.

    Bins span the minimum ``lo`` to the maximum ``hi`` (``lo - 0.5`` to
    ``hi + 0.5`` for a constant column); bin b covers
    ``[lo + b*w, lo + (b+1)*w)`` with ``w = (hi - lo) / bins`` and the last
    bin also holds ``hi``.  Output: Bin, Lower, Upper, Frequency, one row
    per bin with empty bins at 0; no rows without values.

    The bin index is first estimated by division and then moved by one
    where floating error put a value outside its bin's computed edges, so
    membership always agrees with the reported Lower and Upper.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    spark = df.sparkSession
    counts = value_counts(df, col)
    lo, hi = counts.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    lo_, w_, last = F.lit(lo), F.lit(width), F.lit(bins - 1)
    x = F.col("x")
    guess = F.least(F.greatest(F.floor((x - lo_) / w_), F.lit(0)), last)
    b = (F.when(x < lo_ + guess * w_, guess - 1)
         .when((guess < last) & (x >= lo_ + (guess + 1) * w_), guess + 1)
         .otherwise(guess))
    per_bin = counts.groupBy(b.cast("int").alias("Bin")).agg(
        F.sum("c").alias("Frequency"))
    bin_ = F.col("Bin")
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("Bin"))
    # per_bin has at most ``bins`` rows, a bound set by the parameter.
    return (all_bins.join(F.broadcast(per_bin), "Bin", "left")
            .select("Bin", (lo_ + bin_ * w_).alias("Lower"),
                    F.when(bin_ == last, F.lit(hi))
                    .otherwise(lo_ + (bin_ + 1) * w_).alias("Upper"),
                    F.coalesce("Frequency", F.lit(0)).cast("bigint")
                    .alias("Frequency")))


def kernel_density(df: DataFrame, col: str, bins: int,
                   grid: int = 200) -> DataFrame:
    """Gaussian kernel density of the finite values of ``col``.

    Bandwidth by Scott's rule, ``h = stddev_samp * n^(-1/5)``; the curve is
    evaluated at ``grid`` evenly spaced points from min to max and scaled to
    a ``bins``-bin histogram of the same values.  Output: Point, X,
    Density, ScaledFrequency; no rows when n < 2 or the variance is 0.

    The sample variance is computed in two passes over the counted values
    (mean first, then squared deviations), which is as accurate as a
    one-pass streaming update.  Work is (distinct values) x grid terms:
    each distinct value fans out to the grid points inside its task and
    the per-point sums aggregate partially, so each task sends at most
    ``grid`` rows to the final merge.
    """
    spark = df.sparkSession
    counts = value_counts(df, col)
    n, total, lo, hi = counts.agg(F.sum("c"), F.sum(F.col("c") * F.col("x")),
                                  F.min("x"), F.max("x")).first()
    if not n or n < 2 or lo == hi:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    mean = total / n
    m2 = counts.agg(F.sum(F.col("c") * F.pow(F.col("x") - F.lit(mean), 2))).first()[0]
    if not m2 or m2 <= 0:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    h = math.sqrt(m2 / (n - 1)) * n ** -0.2
    point = F.col("Point")
    at = F.lit(lo) + point * F.lit(hi - lo) / F.lit(float(grid - 1))
    z = (at - F.col("x")) / F.lit(h)
    sums = (counts.withColumn("Point", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
            .groupBy("Point")
            .agg(F.sum(F.col("c") * F.exp(F.lit(-0.5) * z * z)).alias("k")))
    density = F.col("k") / F.lit(n * h * math.sqrt(2 * math.pi))
    return sums.select(point.cast("int").alias("Point"), at.alias("X"),
                       density.alias("Density"),
                       (density * F.lit(n * (hi - lo) / bins))
                       .alias("ScaledFrequency"))

"""Delivery areas: k-means clustering of cleaned order coordinates.

Coordinates are projected locally (longitude scaled by the cosine of the
point's latitude), so Euclidean distance approximates ground distance in a
delivery region.  Spark ML's k-means runs each Lloyd iteration as a
distributed job: points stay in their partitions and only the k partial
centre sums travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.plans import exports

Tables = dict[str, DataFrame]


def order_points(headers: DataFrame) -> DataFrame:
    """Distinct (OrderID, GPSLatitude, GPSLongitude) with usable coordinates.

    Versions of an order share its location, so each order counts once.
    Points with a missing or zero coordinate are not locations and are left
    out.
    """
    lat, lon = F.col("GPSLatitude"), F.col("GPSLongitude")
    return (headers.filter(lat.isNotNull() & lon.isNotNull()
                           & (lat != 0) & (lon != 0))
            .select("OrderID", "GPSLatitude", "GPSLongitude").distinct())


def assign_delivery_areas(points: DataFrame, k: int = 8, seed: int = 7,
                          max_iter: int = 30) -> DataFrame:
    """Each point with the AreaID of its nearest k-means centre."""
    projected = points.withColumns({
        "_y": F.col("GPSLatitude").cast("double"),
        "_x": F.col("GPSLongitude").cast("double")
        * F.cos(F.radians(F.col("GPSLatitude").cast("double")))})
    features = VectorAssembler(inputCols=["_y", "_x"], outputCol="_features")
    vectors = features.transform(projected)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="AreaID").fit(vectors)
    return (model.transform(vectors)
            .select(*points.columns, F.col("AreaID").cast("int")))


def delivery_areas(points: DataFrame, k: int = 8, seed: int = 7,
                   max_iter: int = 30) -> DataFrame:
    """One row per delivery area: centre, order count and spread.

    Output: AreaID, CenterLatitude, CenterLongitude, Orders, and
    MeanDistanceKm, the average great-circle distance of the area's orders
    from its centre.
    """
    assigned = assign_delivery_areas(points, k, seed, max_iter)
    centres = assigned.groupBy("AreaID").agg(
        F.avg("GPSLatitude").alias("CenterLatitude"),
        F.avg("GPSLongitude").alias("CenterLongitude"),
        F.count(F.lit(1)).alias("Orders"))
    lat1, lon1 = F.radians("GPSLatitude"), F.radians("GPSLongitude")
    lat2, lon2 = F.radians("CenterLatitude"), F.radians("CenterLongitude")
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    km = F.lit(2 * 6371.0088) * F.asin(F.sqrt(a))
    spread = (assigned.join(F.broadcast(centres), "AreaID")
              .groupBy("AreaID").agg(F.avg(km).alias("MeanDistanceKm")))
    return centres.join(spread, "AreaID").orderBy("AreaID")


def order_location_clusters(t: Tables, k: int = 8, language_id: int = 2) -> DataFrame:
    """Delivery areas of the cleaned order headers."""
    return delivery_areas(order_points(exports.cleaned_order_headers(t, language_id)), k)

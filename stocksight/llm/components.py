"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.storage import stored


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Every ``b`` next to ``a`` points to the smallest node next to ``a``.

    Aggregate and join instead of collecting neighbours, so a node with very
    many neighbours is counted in parts and its join partition can be split.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least.withColumn("least", F.least("a", "least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges(a, b)``; component: smallest node reachable.

    Alternates two steps that keep components whole: link larger neighbours,
    then smaller ones, to the smallest node around.  The edges end as stars
    around each component's smallest node after a logarithmic number of
    rounds.  Each round is stored in the shared folder.  Self-links and
    nulls are ignored; no edges give no rows.
    """
    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.where("a > b").distinct()

    edges = stored(distinct(edges.select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b"))), "edges")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _towards_smallest(both).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        near = _towards_smallest(distinct(large))
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            near.select("a", "least"))
        edges = stored(distinct(small), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())

"""Records that belong together: customers entered twice, orders due near each other."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import day_key
from stocksight.functions.expressions import strip_text
from stocksight.operators.labels import account_names
from stocksight.session import ship_package
from stocksight.sources.stored import stored_once

Tables = dict[str, DataFrame]

# Longest name that is looked up by all ways of leaving characters out.
SHORT_NAME = 32


def _with_characters_left_out(name: Column, number: int) -> Column:
    """All texts that are left when ``number`` characters are taken out of ``name``."""
    texts = F.array(name)
    for _ in range(number):
        texts = F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, F.length(t)))))))
    return texts


def _pieces(size: Column, most: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of ``most + 1`` pieces that make up a name of ``size`` characters."""
    starts = [F.floor(size * i / (most + 1)).cast("int") for i in range(most + 2)]
    return [(a + 1, b - a) for a, b in zip(starts, starts[1:], strict=False)]


def similar_customer_names(t: Tables, language_id: int = 2, max_edits: int = 2) -> DataFrame:
    """Pairs of customer names at most ``max_edits`` character edits apart, and names used twice.

    Two names that close become equal when the longer loses that many
    characters, and the shorter as many fewer as it is shorter.  Short names are
    joined on such remainders, so names that only share a common word never meet.
    A long name is cut into pieces, one more than the edits allowed: one piece
    must occur unchanged, and shifted by no more than the edits, in any name
    that close.
    """
    names = account_names(t["account_owner"], t["language_text"], "CustomerID", "Name", language_id)
    names = stored_once(
        names.select("CustomerID", F.lower(strip_text("Name")).alias("Name")).filter("Name != ''")
        .groupBy("Name").agg(F.count_distinct("CustomerID").alias("Customers")), "customer-names")
    size = F.length("Name")

    def remainders(longer: int) -> Column:
        return F.transform(_with_characters_left_out(F.col("Name"), max_edits - longer),
                           lambda v: F.struct((size + longer).alias("size"), F.xxhash64(v).alias("text")))

    # The names are small, their remainders many: all cores are to work them out.
    spread = names.repartition(4 * names.sparkSession.sparkContext.defaultParallelism)
    short = spread.filter(size <= SHORT_NAME + max_edits).select(
        "Name", "Customers", F.explode(F.flatten(F.array(*map(remainders, range(max_edits + 1))))).alias("key"))

    long = names.filter(size > SHORT_NAME)
    cut = long.select("Name", "Customers", F.explode(F.array(*[
        F.struct(size.alias("size"), F.lit(i).alias("piece"), F.xxhash64(F.substring("Name", at, length)).alias("text"))
        for i, (at, length) in enumerate(_pieces(size, max_edits))])).alias("key"))
    places = [F.struct((size + longer).alias("size"), F.lit(i).alias("piece"),
                       F.xxhash64(F.substring("Name", at + shift, length)).alias("text"))
              for longer in range(-max_edits, max_edits + 1)
              for i, (at, length) in enumerate(_pieces(size + longer, max_edits))
              for shift in range(-max_edits, max_edits + 1)]
    found = long.select("Name", "Customers", F.explode(F.array_distinct(F.array(*places))).alias("key"))

    def near(some: DataFrame, others: DataFrame, met: Column) -> DataFrame:
        # Spark sizes the many keys of a name as if they were one, and would broadcast them.
        pairs = some.alias("a").join(others.alias("b").hint("merge"), (F.col("a.key") == F.col("b.key")) & met)
        first = F.col("a.Name") < F.col("b.Name")
        return pairs.select(*[F.when(first, F.col(f"{x}.{c}")).otherwise(F.col(f"{y}.{c}")).alias(alias)
                              for x, y, c, alias in (("a", "b", "Name", "Name"), ("b", "a", "Name", "OtherName"),
                                                     ("a", "b", "Customers", "Customers"),
                                                     ("b", "a", "Customers", "OtherCustomers"))]
                            ).withColumn("Edits", F.levenshtein("Name", "OtherName", max_edits)).filter("Edits >= 0")

    longest = F.greatest(F.length("a.Name"), F.length("b.Name"))
    pairs = near(short, short, (F.col("a.Name") < F.col("b.Name")) & (longest == F.col("a.key.size"))).union(
        near(cut, found, F.col("a.Name") != F.col("b.Name"))).distinct()
    twice = names.filter("Customers > 1").select(
        "Name", F.col("Name").alias("OtherName"), F.lit(0).alias("Edits"), "Customers",
        F.col("Customers").alias("OtherCustomers"))
    return pairs.select(twice.columns).union(twice)


EARTH = 6_371_000
# Orders that lie near each other and are searched together.
BLOCK_ORDERS = 512


def _spread_bits(number: Column) -> Column:
    """The lowest 32 bits of ``number`` with a zero bit before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def _along_the_map(lat: Column, lon: Column) -> Column:
    """A number that is mostly close for places close to each other (Z-order)."""
    part = lambda angle, whole: F.floor((angle / whole + 0.5) * (2**31 - 1)).cast("bigint")
    return F.shiftleft(_spread_bits(part(lat, math.pi)), 1).bitwiseOR(_spread_bits(part(lon, 2 * math.pi)))


def _nearest(wanted: pa.Table, orders: pa.Table, k: int) -> pa.Table:
    """The ``k`` of ``orders`` nearest to each place ``wanted``, on its day and within its ``Reach``.

    Places without any are left out.
    """
    point = lambda lat, lon: (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
    half = lambda a, b: np.sin((a - b) / 2) ** 2
    day, lat, lon, reach = (wanted[c].to_numpy() for c in ("DeliveryDay", "Lat", "Lon", "Reach"))
    due, to_lat, to_lon, ids = (orders[c].to_numpy() for c in ("DeliveryDay", "Lat", "Lon", "OrderID"))
    there, found = point(to_lat, to_lon), []
    for start in range(0, len(day), BLOCK_ORDERS):
        some = slice(start, start + BLOCK_ORDERS)
        square = sum((a[:, None] - b) ** 2 for a, b in zip(point(lat[some], lon[some]), there, strict=True))
        square[day[some, None] != due] = np.inf
        last = np.sqrt(np.partition(square, k - 1)[:, k - 1]) if len(ids) >= k else np.inf
        # Whole metres count, so an order up to one metre farther may be as near.
        row, col = np.nonzero(square <= np.minimum(last + 1.01 / EARTH, reach[some])[:, None] ** 2)
        row += start
        angle = 2 * np.arcsin(np.sqrt(np.minimum(1, half(to_lat[col], lat[row]) + np.cos(to_lat[col]) * np.cos(
            lat[row]) * half(to_lon[col], lon[row]))))
        metres = np.floor(angle * EARTH + 0.5).astype("int64")
        by_distance = np.lexsort((ids[col], metres, row))
        row = row[by_distance]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best], metres[by_distance][best], ids[col][by_distance][best]))
    row, metres, ids = map(np.concatenate, zip(*found, strict=True)) if found else np.zeros((3, 0), "int64")
    places, sizes = np.unique(row, return_counts=True)
    ends = pa.array(np.append(0, np.cumsum(sizes)), "int32")
    near = wanted.select(["DeliveryDay", "Lat", "Lon", "Block"]).take(pa.array(places))
    for name, values in (("Metres", metres), ("NeighbourID", ids)):
        near = near.append_column(name, pa.ListArray.from_arrays(ends, pa.array(values, "int64")))
    return near


NEAR = "DeliveryDay date, Lat double, Lon double, Block bigint, Metres array<bigint>, NeighbourID array<bigint>"


def nearest_deliveries(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` nearest other orders due on the same day, for every order with a place.

    Orders are sorted along the map and cut into blocks of equal size, however
    dense they lie.  A place is first compared with its own block.  Only if
    another block begins within the distance found is the place sent there too.
    Orders at one place are searched for together, and only the ``k + 1``
    smallest ids of a place can be anybody's neighbours.
    """
    ship_package(t["sales_order"].sparkSession)
    order = ["UpdatedDate", "DesiredDeliveryDate", "GPSLatitude", "GPSlongitude"]
    latest = (t["sales_order"].filter("OrderID IS NOT NULL").groupBy("OrderID")
              .agg(F.max(F.struct(*order)).alias("o")).select("OrderID", "o.*")
              .filter("DesiredDeliveryDate IS NOT NULL AND GPSLatitude IS NOT NULL AND GPSlongitude IS NOT NULL "
                      "AND NOT (GPSLatitude = 0 AND GPSlongitude = 0)"))
    place = ["DeliveryDay", "Lat", "Lon"]
    orders = stored_once(latest.select("OrderID", day_key("DesiredDeliveryDate").alias("DeliveryDay"),
                                       F.radians(F.col("GPSLatitude").cast("double")).alias("Lat"),
                                       F.radians(F.col("GPSlongitude").cast("double")).alias("Lon")), "deliveries")
    number = F.row_number().over(Window.partitionBy(*place).orderBy("OrderID"))
    lat, lon = F.col("Lat"), F.col("Lon")
    along = ["DeliveryDay", _along_the_map(lat, lon)]
    blocks = stored_once(
        orders.withColumn("n", number).filter(F.col("n") <= k + 1).repartitionByRange(*along)
        .sortWithinPartitions(*along)
        .withColumn("Block", F.floor(F.monotonically_increasing_id() / BLOCK_ORDERS)), "delivery-blocks")

    # Distances are parts of the Earth's radius; no two places are 3 apart.
    own = blocks.withColumn("Reach", F.lit(3.0)).groupBy("Block").applyInArrow(
        lambda block: _nearest(block.filter(pc.equal(block["n"], 1)), block, k + 1), NEAR)
    reach = F.when(F.size("Metres") > k, (F.element_at("Metres", -1) + 1) / EARTH).otherwise(3.0)
    own = stored_once(own.withColumn("Reach", reach), "nearest-in-block")

    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    in_space = lambda df: df.select(*place, "Block", "Reach", *[c.alias(a) for a, c in axes.items()])
    places = in_space(own)
    # Orders at one place may lie in two blocks, so boxes are drawn around all orders.
    everything = places.union(in_space(blocks.withColumn("Reach", F.lit(0.0))))
    boxes = stored_once(everything.groupBy("DeliveryDay", "Block").agg(
        F.max("Reach").alias("Farthest"), *[f(a).alias(f"{a}{end}") for a in axes for f, end in (
            (F.min, "From"), (F.max, "To"))]), "delivery-boxes")
    others = boxes.drop("Farthest").withColumnsRenamed({"Block": "Other"} | {
        f"{a}{end}": f"{a}Other{end}" for a in axes for end in ("From", "To")})

    def within(distance: str, first: str, last: str) -> Column:
        """Whether the other block's box begins within ``distance``."""
        gaps = [F.greatest(F.lit(0.0), F.col(f"{a}OtherFrom") - F.col(a + last),
                           F.col(a + first) - F.col(f"{a}OtherTo")) for a in axes]
        return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= F.col(distance) * F.col(distance)

    beside = boxes.join(others, "DeliveryDay").filter("Block != Other").filter(within("Farthest", "From", "To")).select(
        "DeliveryDay", "Block", *others.columns[1:])
    asked = places.join(beside, ["DeliveryDay", "Block"]).filter(within("Reach", "", "")).select(
        *place, "Reach", F.col("Other").alias("Block"))
    beyond = asked.groupBy("Block").cogroup(blocks.groupBy("Block")).applyInArrow(
        lambda wanted, block: _nearest(wanted, block, k + 1), NEAR)

    near = F.arrays_zip("Metres", "NeighbourID")
    beyond = beyond.groupBy(*place).agg(F.flatten(F.collect_list(near)).alias("Beyond"))
    found = own.select(*place, near.alias("Near")).join(beyond, place, "left").select(
        *place, F.array_sort(F.concat("Near", F.coalesce("Beyond", F.array()))).alias("Near"))
    nearest = F.slice(F.filter("Near", lambda n: n.NeighbourID != F.col("OrderID")), 1, k)
    return (orders.join(found, place)
            .select("OrderID", "DeliveryDay", F.posexplode(nearest).alias("Rank", "o"))
            .select("OrderID", "DeliveryDay", (F.col("Rank") + 1).alias("Rank"), "o.NeighbourID", "o.Metres"))


# Reference SQL (DuckDB): all pairs of a day.
NEAREST_DELIVERIES_SQL = """
WITH o AS (SELECT OrderID, CAST(DesiredDeliveryDate AS DATE) AS day, radians(CAST(GPSLatitude AS DOUBLE)) AS lat,
                  radians(CAST(GPSlongitude AS DOUBLE)) AS lon
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY OrderID ORDER BY UpdatedDate DESC NULLS LAST,
                   DesiredDeliveryDate DESC NULLS LAST, GPSLatitude DESC NULLS LAST, GPSlongitude DESC NULLS LAST) AS rn
                 FROM sales_order WHERE OrderID IS NOT NULL)
           WHERE rn = 1 AND DesiredDeliveryDate IS NOT NULL AND GPSLatitude IS NOT NULL AND GPSlongitude IS NOT NULL
             AND NOT (GPSLatitude = 0 AND GPSlongitude = 0)),
m AS (SELECT a.OrderID, a.day, b.OrderID AS other, CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))))) AS BIGINT) AS metres
      FROM o a JOIN o b ON a.day = b.day AND a.OrderID != b.OrderID)
SELECT OrderID, day, CAST(ROW_NUMBER() OVER w AS INT) AS rank, other, metres FROM m
WINDOW w AS (PARTITION BY OrderID ORDER BY metres, other) QUALIFY rank <= 3
"""

"""Cleaning steps for exported order headers and order lines.

The two pipelines apply their steps in a fixed order, and the order shows
in the output: placeholders are blanked before names are trimmed (so
``" item "`` survives as ``"item"``), and duplicates are dropped before
casts and rounding (so rows that only become equal later are all kept).
Neither pipeline is idempotent.  Each pipeline costs two shuffles: the
whole-row deduplication deals rows out, aggregates, and merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.functions import (coerce_timestamp, id_to_string, line_value,
                                  parse_price, round_money, strip_text,
                                  truncate_to_int)

# Header columns the export misspells, with their corrected names.
HEADER_RENAMES = {"OrderSatus": "OrderStatus", "GPSlongitude": "GPSLongitude"}
# Product names that stand for "no name" in the Arabic item texts: the
# Arabic word for "item" and the English word, matched as whole values.
PLACEHOLDER_NAMES = ("صنف", "item")
HEADER_DATES = ("OrderDate", "DesiredDeliveryDate", "CreatedDate", "UpdatedDate")
LINE_REQUIRED = ("OrderID", "PackID", "ProductName")
# Rows that one task compares at once when repeated ones are dropped.
TASK_ROWS = 1_000_000
LINE_COLUMNS = ["OrderID", "PackID", "PackQuantity", "PackPrice",
                "ItemQuantityForOnePack", "ProductName", "CustomerID",
                "CustomerCode", "TotalValue"]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items()
                                  if k in df.columns})


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove white space around every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_duplicate_rows(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Whole-row distinct; NULLs compare equal.

    A task that reads a large part of a file would hold all its different rows,
    so rows are dealt out first.  The part they come from counts too: copies of
    a row found in many parts don't meet in one task before they are merged.

    ``rows`` is about the number of rows, counted if not given.  Where the
    session's shuffle partitions would hold more than ``TASK_ROWS`` each, there
    are as many tasks as the rows need.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    tasks = (df.count() if rows is None else rows) // TASK_ROWS + 1
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(F.spark_partition_id(), *columns).dropDuplicates()
    place = f"{max(df.columns, key=len)}_place"  # longer than any column's name
    for part in ([F.spark_partition_id()], []):
        df = (df.withColumn(place, F.xxhash64(*part, *columns)).repartition(tasks, F.col(f"`{place}`"))
              .dropDuplicates().drop(place))
    return df


def null_placeholders(df: DataFrame, col: str,
                      values=PLACEHOLDER_NAMES) -> DataFrame:
    """Whole-value, case-sensitive placeholders in ``col`` become NULL."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isin(list(values)), F.lit(None))
                         .otherwise(c))


def drop_incomplete_rows(df: DataFrame, cols) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def null_zero_coordinates(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Both coordinates become NULL where *both* are 0; both become double.

    One ``withColumns`` evaluates both conditions on the original values; a
    second, separate step would see the first one's NULL.
    """
    both_zero = (F.col(lat) == 0) & (F.col(lon) == 0)
    return df.withColumns({
        c: F.when(both_zero, F.lit(None)).otherwise(F.col(c)).cast("double")
        for c in (lat, lon)})


def clean_order_headers(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Clean exported order headers, about ``rows`` of them.

    In order: fix the two misspelled names, drop whole-row duplicates,
    blank coordinates that are both 0, type the four dates (text is parsed
    value by value, failures become NULL), and round GrossTotal to cents
    in double arithmetic with ties to even.
    """
    out = rename_columns(df, HEADER_RENAMES)
    out = drop_duplicate_rows(out, rows)
    out = null_zero_coordinates(out, "GPSLatitude", "GPSLongitude")
    out = out.withColumns({c: coerce_timestamp(c) for c in HEADER_DATES
                           if c in out.columns})
    return out.withColumn("GrossTotal", round_money("GrossTotal"))


def clean_order_lines(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Clean exported order lines, about ``rows`` of them, and add each line's value.

    In order: placeholder product names become NULL; rows missing OrderID,
    PackID or ProductName drop; whole-row duplicates drop; PackPrice
    becomes double, the two quantities bigint (truncated), CustomerID
    text; names are stripped of surrounding white space, and TotalValue is
    the truncated PackQuantity times PackPrice.
    """
    out = null_placeholders(df, "ProductName")
    out = drop_incomplete_rows(out, LINE_REQUIRED)
    out = drop_duplicate_rows(out, rows)
    out = out.withColumns({
        "PackPrice": parse_price("PackPrice"),
        "PackQuantity": truncate_to_int("PackQuantity"),
        "ItemQuantityForOnePack": truncate_to_int("ItemQuantityForOnePack"),
        "CustomerID": id_to_string("CustomerID"),
        "CustomerCode": F.col("CustomerCode").cast("string"),
    })
    out = strip_column_names(out)
    out = out.withColumns({"ProductName": strip_text("ProductName"),
                           "CustomerCode": strip_text("CustomerCode")})
    return out.withColumn("TotalValue",
                          line_value("PackQuantity", "PackPrice")
                          ).select(*LINE_COLUMNS)

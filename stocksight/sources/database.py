"""Extracting from the source database over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller.  A table is read in parallel slices over a numeric column: each
slice is one task running its own range query in the database, so the
extract never funnels through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stocksight.sources.tables import SCHEMAS, check_schema


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text that makes JDBC use declared types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}"
                     for f in schema.fields if not isinstance(f.dataType, T.TimestampNTZType))


def split_bounds(spark: SparkSession, url: str, table: str, column: str,
                 properties: dict) -> tuple[int, int] | None:
    """Minimum and maximum of ``column`` computed inside the database."""
    bounds = (spark.read.format("jdbc").options(**properties)
              .option("url", url)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return None
    return int(bounds["lo"]), int(bounds["hi"])


def slice_plan(lower: int, upper: int, slices: int) -> tuple[int, int, int]:
    """Bounds and slice count for Spark's column partitioning.

    Spark's first slice also takes NULL split values and values below
    ``lower``, and its last slice values at or above the last stride, so
    every row is read exactly once whatever the bounds.  A range narrower
    than the slice count gets fewer slices.
    """
    if slices < 1:
        raise ValueError("slices must be positive")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower + 1
    return lower, upper + 1, max(1, min(slices, span))


def read_database_table(spark: SparkSession, url: str, table: str,
                        schema: T.StructType | None = None,
                        split_column: str | None = None, slices: int = 8,
                        lower: int | None = None, upper: int | None = None,
                        properties: dict | None = None,
                        declared_name: str | None = None) -> DataFrame:
    """Read a whole table in parallel slices under its declared schema.

    ``schema`` defaults to the declared schema of ``declared_name`` (or of
    ``table``).  Column types come from the schema (``customSchema`` and
    zone-less timestamps), and the result is checked against it.  Without
    bounds they are computed in the database first; rows with a NULL split
    value or outside the bounds are still read once.
    """
    name = declared_name or table
    schema = schema or SCHEMAS[name]
    props = dict(properties or {})
    reader = (spark.read.format("jdbc").options(**props).option("url", url)
              .option("dbtable", table).option("preferTimestampNTZ", "true")
              .option("customSchema", custom_schema(schema)))
    if split_column:
        if lower is None or upper is None:
            found = split_bounds(spark, url, table, split_column, props)
            lower, upper = found if found else (0, 0)
        lo, hi, n = slice_plan(lower, upper, slices)
        reader = (reader.option("partitionColumn", split_column)
                  .option("lowerBound", str(lo)).option("upperBound", str(hi))
                  .option("numPartitions", str(n)))
    return check_schema(reader.load(), name, schema)


def read_database_query(spark: SparkSession, url: str, sql: str,
                        properties: dict | None = None,
                        prepare: str | None = None) -> DataFrame:
    """Run ``sql`` inside the database; columns are named from its metadata.

    ``prepare`` is sent ahead of the query; T-SQL needs it for a leading
    ``WITH`` clause, which cannot be wrapped in a subquery.  Sort in Spark
    after reading, not in ``sql``.
    """
    reader = (spark.read.format("jdbc").options(**(properties or {}))
              .option("url", url).option("query", sql)
              .option("preferTimestampNTZ", "true"))
    if prepare:
        reader = reader.option("prepareQuery", prepare)
    return reader.load()

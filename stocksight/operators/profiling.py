"""Column profiles of a table, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: Position, ColumnName, DataType, NonNullCount, RowCount.

    All non-NULL counts come from a single aggregation pass (partial counts
    per task, one merged row), which is then turned into one row per
    column.  DataType is Spark's short type name, e.g. ``decimal(19,9)``.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(df[f.name]).alias(f"_c{i}")
                      for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i).cast("int").alias("Position"),
                 F.lit(f.name).alias("ColumnName"),
                 F.lit(f.dataType.simpleString()).alias("DataType"),
                 F.col(f"_c{i}").cast("bigint").alias("NonNullCount"))
        for i, f in enumerate(fields)])
    return (counts.select(F.explode(entries).alias("e"), "_rows")
            .select("e.*", F.col("_rows").cast("bigint").alias("RowCount")))

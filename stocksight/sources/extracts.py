"""Loading raw extracts into the report store.

Each source table arrives as a Parquet extract.  Loading checks every
table against its declared schema *before* anything is written, so a bad
extract stops the job with an error naming the table and leaves the store
untouched; then each table is stored unchanged in its own folder, in place of
what an earlier load stored there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.sources.tables import SCHEMAS, checked_extract, table_path
from stocksight.sources.stored import write_table


def load_raw_extracts(spark: SparkSession, source_dir: str, store_dir: str,
                      tables=tuple(SCHEMAS)) -> DataFrame:
    """Check and store every extract; returns (TableName, Rows) per table.

    Rows are counted from the stored copies (Parquet footers), so the
    result also confirms what was written.  Every row is kept, repeats
    included; nothing is cast or dropped.
    """
    checked = {name: checked_extract(spark, table_path(source_dir, name), name)
               for name in tables}
    store_dir = store_dir.rstrip("/")
    counts = [write_table(df, f"{store_dir}/{name}")
              .agg(F.count(F.lit(1)).alias("Rows"))
              .select(F.lit(name).alias("TableName"), "Rows")
              for name, df in checked.items()]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB): the row count of every stored extract.
LOAD_RAW_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS TableName, COUNT(*) AS \"Rows\" FROM {name}" for name in SCHEMAS)

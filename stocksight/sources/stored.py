"""Stored results: plain Parquet folders that any tool can read.

A result takes the place of the one before it, which moves to ``_earlier``
beside it; nothing is deleted.  Results that a stream keeps up to date are
folders of changes: each batch adds its changed rows, and reading picks the
newest rows of every key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.session import fresh_dir

BATCH = "_batch"


def _hadoop(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, path = _hadoop(spark, path)
    return files.exists(path)


def new_folder(folder: str) -> str:
    """A path beside ``folder`` for what will replace it."""
    return f"{folder.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"


def replace_folder(spark: SparkSession, new: str, folder: str) -> None:
    """Move ``new`` to ``folder``; what was there moves to ``_earlier`` beside it."""
    files, target = _hadoop(spark, folder.rstrip("/"))
    if files.exists(target):
        _, earlier = _hadoop(spark, f"{target.getParent()}/_earlier/{target.getName()}-{uuid.uuid4().hex[:12]}")
        files.mkdirs(earlier.getParent())
        if not files.rename(target, earlier):
            raise OSError(f"{folder} could not be moved")
    if not files.rename(_hadoop(spark, new)[1], target):
        raise OSError(f"{new} could not be moved to {folder}")


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Store ``df`` as the Parquet folder ``folder`` and read it back.

    ``df`` may read the folder's earlier rows: they stay until all new ones
    are written.
    """
    spark, new = df.sparkSession, new_folder(folder)
    df.write.parquet(new)
    replace_folder(spark, new, folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    For results that a report needs several times.  Spark then knows their true
    size and broadcasts the small ones by itself.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_changes(changed: DataFrame, folder: str, batch: int) -> None:
    """Add the complete new rows of all keys that ``batch`` changed."""
    changed.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(folder)


def read_changes(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest rows of every key; a batch that was written twice counts once."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(folder)
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).select(
        *schema.names).distinct()

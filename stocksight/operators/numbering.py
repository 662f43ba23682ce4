"""Row multiplicities: expanding counted rows and gap-free numbering.

Identical rows are handled as one row with a count.  Counting is a
partially aggregated ``groupBy``, so even a group of copies holding a large
share of the table is reduced inside each task.  Turning counts back into
rows is spread over tasks in fixed-size chunks, so no single task has to
produce a huge group on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.session import shared_dir

CHUNK_ROWS = 10_000


def expand_counts(df: DataFrame, count_col: str, index_col: str,
                  chunk: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering copies in ``index_col``.

    Copies are numbered 0 .. count-1 and ``count_col`` is dropped.  Rows
    with a count above ``chunk`` are first split into chunk rows that are
    hash-distributed over the cluster, then each chunk is expanded where it
    lands; smaller counts are expanded in place without a shuffle.
    """
    n = F.col(count_col)
    small = (df.filter(n <= chunk)
             .withColumn(index_col, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                         n - 1))))
    big = df.filter(n > chunk)
    first = F.col("_chunk") * F.lit(chunk)
    chunks = (big.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))))
        .repartition(*[F.col(c) for c in big.columns], F.col("_chunk")))
    spread = (chunks.withColumn(index_col, F.explode(F.sequence(
        first, F.least(first + F.lit(chunk), n) - 1)))
        .drop("_chunk"))
    return small.unionByName(spread).drop(count_col)


def number_rows(df: DataFrame, order: list[str], name: str = "RowIndex",
                partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2 ... in ``order`` without gaps or repeats.

    ``order`` lists columns sorted ascending with NULLs first; the
    remaining columns break ties, and identical rows take consecutive
    numbers.  Distributed, never a single-partition window:

    1. identical rows are counted (partial aggregation) and expanded back
       into numbered copies, spread in chunks when a group is large;
    2. the copies are range-partitioned and sorted by the order plus the
       copy number, so even a huge group of identical rows is split over
       several partitions;
    3. each row's position inside its sorted partition comes from
       ``monotonically_increasing_id`` (partition number in the high bits,
       position in the low 33 bits); the result is checkpointed so a
       recomputation after an executor loss cannot move rows;
    4. partition sizes (one row per partition) give each partition's
       offset, broadcast back by partition id.
    """
    shared_dir(df.sparkSession)
    keys = list(order) + [c for c in df.columns if c not in order]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    copies = expand_counts(counted, "_n", "_copy")
    sort = [F.col(c).asc_nulls_first() for c in keys] + [F.col("_copy").asc()]
    n_parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    located = (copies.repartitionByRange(int(n_parts), *sort)
               .sortWithinPartitions(*sort)
               .select(*keys, F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_id"))
               .checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .select("_part", "_offset"))
    position: Column = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (located.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + position).cast("bigint").alias(name),
                    *df.columns))

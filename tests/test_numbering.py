"""Gap-free row numbers and chunked expansion of counted rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from stocksight.operators.numbering import expand_counts, number_rows


def test_number_rows_is_gap_free_and_ordered(spark):
    rows = [(k % 7, None if k % 5 == 0 else f"s{k % 3}") for k in range(200)]
    rows += [(3, "s1")] * 50
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    out = number_rows(df, ["a", "b"], partitions=4).orderBy("RowIndex").collect()
    assert [r.RowIndex for r in out] == list(range(len(rows)))
    keys = [((r.a is not None, r.a), (r.b is not None, r.b or "")) for r in out]
    assert keys == sorted(keys)
    def key(r):
        return (r[0], r[1] is not None, r[1] or "")
    assert sorted(((r.a, r.b) for r in out), key=key) == sorted(rows, key=key)


def test_number_rows_does_not_depend_on_partitioning(spark):
    df = spark.range(300).select((F.col("id") % 11).alias("k"), (F.col("id") % 4).alias("v"))
    a = number_rows(df.repartition(7), ["k", "v"], partitions=3).collect()
    b = number_rows(df.coalesce(1), ["k", "v"], partitions=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_expand_counts_small_and_chunked(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1), ("z", 25)], "k string, n long")
    small = expand_counts(df, "n", "i").collect()
    chunked = expand_counts(df, "n", "i", chunk=4).collect()
    expected = sorted([("x", i) for i in range(3)] + [("y", 0)] + [("z", i) for i in range(25)])
    assert sorted(map(tuple, small)) == expected
    assert sorted(map(tuple, chunked)) == expected


def test_number_rows_splits_a_hot_group_of_copies(spark):
    hot = spark.range(25_000).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    rest = spark.range(100).select((F.col("id") % 13).cast("int").alias("k"),
                                   F.lit("other").alias("v"))
    df = hot.unionByName(rest)
    out = number_rows(df, ["k", "v"], partitions=6)
    rows = out.select("RowIndex").orderBy("RowIndex").collect()
    assert [r.RowIndex for r in rows] == list(range(25_100))
    parts = out.filter((F.col("k") == 7) & (F.col("v") == "same")).select(
        F.min("RowIndex"), F.max("RowIndex")).first()
    assert parts[1] - parts[0] == 25_000 - 1

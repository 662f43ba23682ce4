"""Benchmark items hidden in documents, found by containment.

A document is far longer than a test item, so their similarity as sets is
near zero; what counts is the share of the item's shingles that the document
holds.  Items are partitioned by size.  The smallest hashes of an item's
shingles are its MinHash sketch, as long as its size class needs: a document
that holds the wanted share of the shingles lacks too few to miss all of the
sketch.  Documents that meet a sketch are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksight.llm.storage import stored


def words_of(text: str) -> Column:
    """Lower-cased runs of letters and digits; null gives none."""
    found = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.filter(found, lambda w: w != "")


def shingles(length: int | Column, made) -> Column:
    """``made(words)`` for every run of ``length`` words of the column ``words``."""
    length = F.lit(length) if isinstance(length, int) else length
    count = F.size("words") - length + 1
    return F.when((count > 0) & (length > 0), F.transform(
        F.sequence(F.lit(1), count), lambda at: made(F.slice("words", at, length)))
    ).otherwise(F.array().cast("array<bigint>" if made is F.xxhash64 else "array<string>"))


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
                 shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment`` for every item a document holds.

    Counts are of an item's distinct shingles of ``shingle`` words, letter
    case and punctuation aside.  An item with fewer words is one shingle of
    all its words; one without words is found nowhere, and neither is
    anything in null or empty texts.  Documents with the same id count as one;
    those without an id are left out, as nothing could name them.  Items are
    told apart by id and words, so one id, or null, may name several.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"))
    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(item_text).alias("words"))
    items = items.withColumns({"item": F.xxhash64("item_id", "words"),
                               "span": F.least(F.size("words"), F.lit(shingle))})
    items = stored(items.select("item", "item_id", "span", F.explode(F.array_distinct(
        shingles(F.col("span"), _text))).alias("shingle")).distinct(), "benchmark-shingles")
    sizes = items.groupBy("item", "item_id").agg(F.count("*").alias("n_shingles"))
    # A size class holds sizes from 2^k to 2^(k+1) - 1; its largest size fixes the sketch length.
    largest = F.pow(2.0, F.floor(F.log2("n_shingles")) + 1) - 1
    needed = F.floor((1 - containment) * largest + 1e-9) + 1
    hashed = items.join(sizes.drop("item_id"), "item").select(
        "item", "span", F.xxhash64(F.split("shingle", " ")).alias("hash"), needed.alias("needed"))
    sketch = stored(hashed.withColumn("place", F.row_number().over(
        Window.partitionBy("item").orderBy("hash"))).where("place <= needed").select(
        "item", "hash"), "benchmark-sketches")
    spans = [r.span for r in items.select("span").distinct().collect()]  # at most `shingle` rows
    if not spans:
        spans = [shingle]

    met = docs.select("doc_id", words_of("body").alias("words")).select("doc_id", F.explode(
        F.concat(*(shingles(n, F.xxhash64) for n in spans))).alias("hash"))
    pairs = stored(met.join(sketch, "hash").select("doc_id", "item").distinct(), "candidates")

    held = (docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", words_of("body").alias("words"))
            .select("doc_id", F.explode(F.array_distinct(F.concat(
                *(shingles(n, _text) for n in spans)))).alias("shingle"))
            .join(items.drop("span", "item_id"), "shingle").join(pairs, ["doc_id", "item"]))
    found = held.groupBy("doc_id", "item").agg(F.countDistinct("shingle").alias("n_found"))
    return found.join(sizes, "item").withColumn(
        "containment", F.col("n_found") / F.col("n_shingles")).where(
        F.col("containment") >= containment - 1e-9).select(
        "doc_id", "item_id", "n_shingles", "n_found", "containment")

"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, the last one their places in training sequences.  ``run`` stores each
stage's result in the shared folder and hands it to the next.

Documents without an id take part like any other.  Rows with the same id
count as one document where a whole document is judged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocksight.llm import contamination, fingerprints, packing, shared_passages, toxicity
from stocksight.llm.queries import TOXIC, table, toxicity_of
from stocksight.llm.storage import stored


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: the id, or for rows without one a high number made from the text."""
    stand_in = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text", "lang", "source"), 2)
    return docs.withColumn("_row", F.coalesce(F.col("doc_id").cast("long"), stand_in))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below their language's threshold."""
    rows = named(docs)
    scores, model = toxicity_of(rows, table(spark, base_dir, "labels"), "_row")
    rejected = scores.where(toxicity.is_toxic("score", "lang", model, TOXIC)).select(F.col("doc_id").alias("_row"))
    # Rejected ids grow with the corpus, so they are not broadcast, however few a small table has.
    return rows.join(rejected.hint("merge"), "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Of rows with that id, one with each text stays.
    """
    rows = named(docs)
    groups = fingerprints.near_duplicate_groups(rows, id_col="_row", shingle=3, distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    # The join has dealt the rows by id, so numbering repeats needs no further shuffle.
    repeat = F.row_number().over(Window.partitionBy("_row", F.xxhash64("text")).orderBy("_row"))
    return rows.join(first, "_row", "left_semi").withColumn("_repeat", repeat).where(
        "_repeat = 1").select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; emptied ones are dropped."""
    rows = named(docs).withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = shared_passages.remove_shared_passages(rows, id_col="_row", whole_characters=True).where(
        "n_removed > 0").select(F.col("doc_id").alias("_row"), F.col("text_hash").alias("_hash"),
                                F.col("kept").cast("string").alias("_kept"))
    text = F.coalesce("_kept", "text")
    return rows.join(kept.dropDuplicates(["_row", "_hash"]), ["_row", "_hash"], "left").withColumns(
        {"text": text, "n_chars": F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(
            F.length("_kept").cast("long"))}).where(
        F.col("_kept").isNull() | (F.trim("_kept") != "")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = named(docs)
    found = contamination.contaminated(rows, table(spark, base_dir, "benchmark"), id_col="_row")
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(
        docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places of the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs

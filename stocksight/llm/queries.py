"""Ready-made jobs over a folder of tables: ``job(spark, base_dir)``.

Each reads whole tables (``documents``, ``labels``, ``pages``, ``benchmark``)
from ``<base_dir>/<table>.parquet`` and runs one operator with its production
parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm import (byte_model, contamination, fingerprints, licenses, main_text, packing,
                            periodic_runs, repetition, shared_passages, toxicity, warc)
from stocksight.session import fresh_dir

TOXIC = 0.7


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repetition_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures and verdict per document."""
    return repetition.repetition_rules(table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability per document, learnt from four fifths of the documents."""
    scores = byte_model.byte_model_scores(table(spark, base_dir, "documents"), _fold(5) != 1)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group per document."""
    return fingerprints.near_duplicate_groups(table(spark, base_dir, "documents"), shingle=3,
                                              distance=3)


def shared_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return shared_passages.remove_shared_passages(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_of(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, toxicity.TextCNN]:
    """Scores by a classifier fitted to two thirds of the labels, and the classifier; the other labels measure it."""
    return toxicity.learn_and_score(docs, labels.where(_fold(3) != 1), id_col, decision=TOXIC)


def toxicity_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision per document."""
    scores, _ = toxicity_of(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return scores.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contamination.contaminated(table(spark, base_dir, "documents"),
                                      table(spark, base_dir, "benchmark"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.license_notices(table(spark, base_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives, read the archives back and list their records."""
    folder = fresh_dir(spark, "warc")
    manifest = warc.write_warc(table(spark, base_dir, "pages"), folder)
    return warc.read_warc(manifest, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, without the parts around it."""
    return main_text.main_texts(table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of repeated patterns per document: their number, the strongest one, and digests.

    The strongest run holds its pattern most often (ties: the first, then the
    shortest pattern); without runs its columns are null.
    """
    def stronger(a: Column, b: Column) -> Column:
        more = a.length * b.period - b.length * a.period
        return F.when(more != 0, -F.signum(more)).when(
            a.start != b.start, F.signum(a.start - b.start)).otherwise(
            F.signum(a.period - b.period)).cast("int")

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in (
        "start", "length", "period"))), F.lit("\n")))
    best = F.col("best")
    return periodic_runs.periodic_runs(docs).withColumn("best", F.get(F.array_sort("runs", stronger), F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"),
        best.length.alias("length"), best.period.alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Intermediate results in the shared folder, and documents packed in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.session import fresh_dir, ship_package

BLOCK_BYTES = 16 << 20
BLOCK_SCHEMA = "block long, documents binary"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The two named columns as ``doc_id`` and ``text`` (null: empty), then ``more``."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack rows of ``doc_id, text`` and further columns into compressed blocks, one row each.

    Jobs that must meet the same documents several times read and shuffle
    these rows instead of the texts.  A block ends once it holds
    ``block_bytes`` of text, so one task's memory does not grow with the
    corpus; its number is unique because the packed rows are stored once.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        held: list[pa.RecordBatch] = []
        size = number = 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as out:
                for batch in held:
                    out.write_batch(batch)
            return pa.record_batch([pa.array([(task << 32) | number], pa.int64()),
                                    pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                   names=["block", "documents"])

        for batch in batches:
            step = max(1, int(batch.num_rows * block_bytes / 4 / max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, step):
                held.append(part := batch.slice(at, step))
                size += part.get_total_buffer_size() if step >= batch.num_rows else sum(
                    map(len, part.column(1).cast(pa.binary()).to_pylist()))
                if size >= block_bytes:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    return stored(docs.mapInArrow(pack, BLOCK_SCHEMA), "blocks")


def documents_of(packed: bytes) -> Iterator[tuple]:
    """``(doc_id, text as UTF-8, further columns ...)`` of one packed block, in stored order."""
    for batch in pa.ipc.open_stream(packed):
        texts = batch.column(1).cast(pa.binary())
        yield from zip(batch.column(0).to_pylist(), texts.to_pylist(),
                       *(c.to_pylist() for c in batch.columns[2:]), strict=True)


def batch_of(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                           schema=schema)

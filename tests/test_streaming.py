"""Streaming jobs: final results, restarts and replays.

Each test lands the ``odd`` extract as several files in a fresh folder
(the rows split by a hash, so every file holds a mix of old and new
periods), processes part of them, stops, lands the rest and restarts from
the same checkpoint.  The final result must equal the batch report.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stocksight import jobs
from stocksight.sources.tables import read_table
from stocksight.sources.tables import SCHEMAS, read_tables
from stocksight.sources.stored import read_changes
from stocksight.streaming import jobs as stream_jobs
from tests.oracle import assert_same_rows, duck

PIECES = 4


def _land(spark, odd, table):
    """Write ``table`` as PIECES files into staging folders; returns their paths."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = read_table(spark, odd, table)
    bucket = F.abs(F.hash(*df.columns)) % PIECES
    staged = []
    for i in range(PIECES):
        path = os.path.join(root, f"staged-{i}")
        df.filter(bucket == i).coalesce(1).write.parquet(path)
        staged.append(path)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return root, landing, staged


def _move_in(staged, landing, pieces):
    for i in pieces:
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged[i], name),
                          os.path.join(landing, f"piece-{i}-{name}"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


CASES = [
    ("sales_order", "incremental_order_ingest", "file",
     stream_jobs.INCREMENTAL_ORDER_INGEST_SQL),
    ("sales_order", "order_status_monthly_stream", "keyed",
     None),
    ("sales_order", "daily_order_intake_stream", "keyed",
     stream_jobs.DAILY_ORDER_INTAKE_STREAM_SQL),
    ("sales_order", "late_order_alerts_stream", "file",
     stream_jobs.LATE_ORDER_ALERTS_STREAM_SQL),
    ("sales_order_detail", "order_lines_stream_dedup", "file",
     stream_jobs.ORDER_LINES_STREAM_DEDUP_SQL),
    ("customer_payment", "collections_monthly_stream", "keyed",
     None),
    ("stock_history_arc", "stock_out_monthly_stream", "keyed",
     None),
]


KEYED = {
    "order_status_monthly_stream": (["OrderMonth"], stream_jobs.ORDER_STATUS_SCHEMA),
    "daily_order_intake_stream": (["Day"], stream_jobs.DAILY_INTAKE_SCHEMA),
    "collections_monthly_stream": (["Month", "CustomerID"], stream_jobs.COLLECTIONS_SCHEMA),
    "stock_out_monthly_stream": (["Month", "ItemID"], stream_jobs.STOCK_OUT_SCHEMA),
}


def _start(spark, odd, name, landing, out, ckpt):
    fn = getattr(stream_jobs, name)
    if name == "stock_out_monthly_stream":
        static = read_tables(spark, odd, ("stock_transaction", "pack", "item", "language_text"))
        return fn(spark, landing, static, out, ckpt, max_files_per_trigger=1)
    if name == "collections_monthly_stream":
        master = read_table(spark, odd, "customer_master")
        return fn(spark, landing, master, out, ckpt, max_files_per_trigger=1)
    return fn(spark, landing, out, ckpt, max_files_per_trigger=1)


@pytest.mark.parametrize("table,name,kind,sql", CASES, ids=[c[1] for c in CASES])
def test_stream_survives_restart(spark, odd, table, name, kind, sql):
    root, landing, staged = _land(spark, odd, table)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    _move_in(staged, landing, [0, 1])
    _run(_start(spark, odd, name, landing, out, ckpt))
    _move_in(staged, landing, [2, 3])
    _run(_start(spark, odd, name, landing, out, ckpt))
    _run(_start(spark, odd, name, landing, out, ckpt))
    if kind == "file":
        result = spark.read.parquet(out)
    else:
        result = read_changes(spark, out, *KEYED[name])
    # Without reference SQL the stream must end at what the batch report gives.
    expected = (duck(odd).execute(sql).fetchall() if sql
                else getattr(jobs, name.removesuffix("_stream"))(spark, odd).collect())
    cols = [c for c in result.columns]
    assert_same_rows(result.select(*cols).collect(), expected, name)


def test_silences_and_matches_survive_a_restart(spark, odd):
    root, landing, orders = _land(spark, odd, "sales_order")
    _, other, payments = _land(spark, odd, "customer_payment")
    silent, matched = os.path.join(root, "silent"), os.path.join(root, "matched")
    for pieces, paid in (([3], [0, 1]), ([0, 1, 2], []), ([], [2, 3])):
        _move_in(orders, landing, pieces)
        _move_in(payments, other, paid)
        _run(stream_jobs.customer_silence_alerts_stream(spark, landing, silent, f"{root}/a"))
        _run(stream_jobs.payment_order_match_stream(spark, landing, matched, f"{root}/b", other,
                                                    "*.parquet", "*.parquet"))
    con = duck(odd)
    assert_same_rows(stream_jobs.silence_alerts(spark, silent).collect(),
                     con.execute(stream_jobs.CUSTOMER_SILENCE_ALERTS_STREAM_SQL).fetchall(), "silences")
    assert_same_rows(stream_jobs.payment_matches(spark, matched).collect(),
                     con.execute(stream_jobs.PAYMENT_ORDER_MATCH_STREAM_SQL).fetchall(), "matches")


def test_upsert_stream_keeps_latest_version_whatever_the_order(spark, odd):
    root, landing, staged = _land(spark, odd, "sales_order")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    for piece in ([3], [1, 2], [0]):
        _move_in(staged, landing, piece)
        _run(stream_jobs.order_header_upsert_stream(spark, landing, out, ckpt,
                                                     max_files_per_trigger=1))
    merged = stream_jobs.current_order_headers(spark, out)
    batch = jobs.order_header_latest(spark, odd, os.path.join(root, "batch"))
    keys = ["OrderID", "UpdatedDate", "OrderStatusID", "CreatedDate"]
    assert_same_rows(merged.select(*keys).collect(), batch.select(*keys).collect(),
                     "upsert stream")
    assert merged.select("OrderID").distinct().count() == merged.count()


STREAMS = ["incremental_order_ingest", "order_header_upsert_stream", "order_status_monthly_stream",
           "stock_out_monthly_stream", "collections_monthly_stream", "order_lines_stream_dedup",
           "daily_order_intake_stream", "late_order_alerts_stream"]


def test_streams_read_extracts_stored_as_folders(spark, smallest):
    """Three files in a folder give the rows that one file gives."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in SCHEMAS:
        read_table(spark, smallest, table).repartition(3).write.parquet(f"{root}/{table}.parquet")
    for name in STREAMS:
        one, many = (getattr(jobs, name)(spark, base) for base in (smallest, root))
        if name == "order_header_upsert_stream":  # equal versions of an order may differ elsewhere
            one, many = one.select("OrderID", "UpdatedDate"), many.select("OrderID", "UpdatedDate")
        assert one.count() > 0
        assert_same_rows(many.collect(), one.collect(), name)

"""The command line runs reports, exports and streams."""

from __future__ import annotations

import os
import tempfile

from stocksight import cli, jobs
from stocksight.sources.stored import read_changes
from stocksight.streaming import jobs as stream_jobs
from tests.oracle import assert_same_rows


def test_report_command_writes_parquet(spark, smallest):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "status")
    assert cli.main(["report", "order_status_monthly", "--source", smallest, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert_same_rows(rows, jobs.order_status_monthly(spark, smallest).collect(),
                     "report command")


def test_report_parameters_and_export(spark, smallest):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert cli.main(["report", "late_entered_orders", "--source", smallest,
                     "--out", os.path.join(root, "late"), "--param", "days=60"]) == 0
    late = spark.read.parquet(os.path.join(root, "late"))
    assert late.filter("DelayDays < 60").count() == 0
    assert cli.main(["export", "order_headers", "--source", smallest,
                     "--out", os.path.join(root, "exports")]) == 0
    assert spark.read.parquet(os.path.join(root, "exports", "order_headers")).count() > 0


def test_stream_command_with_static_tables(spark, smallest):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(root, "collections")
    # The extract folder holds every table; the pattern picks the payments.
    args = ["stream", "collections_monthly_stream", "--source", smallest,
            "--pattern", "customer_payment.parquet", "--out", out,
            "--checkpoint", os.path.join(root, "ckpt"), "--static", smallest]
    assert cli.main(args) == 0
    rows = read_changes(spark, out, ["Month", "CustomerID"], stream_jobs.COLLECTIONS_SCHEMA).collect()
    expected = jobs.collections_monthly(spark, smallest).collect()
    assert_same_rows(rows, expected, "stream command")


def test_load_command_stores_every_extract(spark, smallest):
    from stocksight.sources.tables import SCHEMAS
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    assert cli.main(["load", "--source", smallest, "--out", store]) == 0
    assert sorted(os.listdir(store)) == sorted(SCHEMAS)

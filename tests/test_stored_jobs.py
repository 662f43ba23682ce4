"""Jobs that store their results: validation, cleaned exports, exports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stocksight import jobs
from stocksight.plans import quality
from stocksight.sources import stored, workbooks
from stocksight.sources.tables import read_tables


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_validation_splits_lines_without_loss(spark, odd):
    t = read_tables(spark, odd, ("sales_order_detail", "sales_order", "pack"))
    checked = quality.validated_order_lines(t).persist()
    accepted = checked.filter("Reason IS NULL").drop("Reason")
    quarantined = checked.filter("Reason IS NOT NULL")
    lines = t["sales_order_detail"]
    both = accepted.unionByName(quarantined.drop("Reason"))
    assert both.exceptAll(lines).count() == 0 and lines.exceptAll(both).count() == 0
    assert accepted.count() == accepted.distinct().count()
    reasons = {r.Reason for r in quarantined.select("Reason").distinct().collect()}
    assert reasons <= set(quality.LINE_REASONS)


def test_validation_job_stores_both_sides(spark, smallest):
    out = os.path.join(_tmp(), "validated")
    quarantined = jobs.validate_order_lines(spark, smallest, out)
    accepted = spark.read.parquet(f"{out}/accepted")
    total = read_tables(spark, smallest, ("sales_order_detail",))["sales_order_detail"].count()
    assert accepted.count() + quarantined.count() == total


def test_clean_headers_stores_profile_of_uncleaned_input(spark, smallest):
    out = os.path.join(_tmp(), "headers")
    cleaned = jobs.clean_order_headers(spark, smallest, out)
    profile = spark.read.parquet(f"{out}/profile")
    names = [r.ColumnName for r in profile.orderBy("Position").collect()]
    assert "OrderSatus" in names and "GPSlongitude" in names
    assert "OrderStatus" in cleaned.columns and "GPSLongitude" in cleaned.columns
    assert dict(cleaned.dtypes)["GrossTotal"] == "double"


def test_clean_lines_writes_cleaned_data_sheet(spark, smallest):
    out = os.path.join(_tmp(), "lines")
    stored = jobs.clean_order_lines(spark, smallest, out)
    back = workbooks.read_workbooks(spark, f"{out}/workbooks", stored.schema, "Cleaned Data")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_export_replaces_earlier_export_for_readers(spark, smallest):
    out = os.path.join(_tmp(), "exports")
    first = sorted(jobs.export_report(spark, smallest, "order_status_monthly", out).collect())
    second = jobs.export_report(spark, smallest, "order_status_monthly", out)
    assert sorted(second.collect()) == first
    assert sorted(spark.read.parquet(f"{out}/order_status_monthly").collect()) == first
    assert len(os.listdir(f"{out}/_earlier")) == 1


def test_merge_is_idempotent(spark, odd):
    table = os.path.join(_tmp(), "latest")
    so = read_tables(spark, odd, ("sales_order",))["sales_order"]
    once = jobs.merge_order_headers(spark, table, so.filter(F.col("OrderStatusID") <= 3))
    assert once.count() > 0
    full = jobs.merge_order_headers(spark, table, so).collect()
    again = jobs.merge_order_headers(spark, table, so).collect()
    assert sorted(map(str, again)) == sorted(map(str, full))
    assert len({r.OrderID for r in full}) == len(full)


def test_changes_written_twice_count_once(spark, tmp_path):
    folder, schema = str(tmp_path / "changes"), spark.createDataFrame([], "k long, v long").schema
    assert stored.read_changes(spark, folder, ["k"], schema).count() == 0
    for batch, rows in ((0, [(1, 1), (None, 5)]), (1, [(1, 2), (1, 3)]), (1, [(1, 2), (1, 3)])):
        stored.append_changes(spark.createDataFrame(rows, schema), folder, batch)
    found = stored.read_changes(spark, folder, ["k"], schema).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2), (1, 3), (None, 5)]


def test_every_report_name_can_be_exported(spark, smallest):
    from stocksight import cli
    for name in ("read_workbooks", "clean_exported_workbooks"):
        stored_rows = jobs.export_report(spark, smallest, name, _tmp())
        assert stored_rows.count() > 0
    public = {n for n in dir(jobs) if n in cli.STREAMS or n.startswith(("stock_", "order_", "customer_", "clean_"))}
    assert public - {"stock"} <= set(jobs.REPORTS)


def test_exported_workbooks_clean_like_the_report(spark, odd):
    for report, clean in (("order_headers", jobs.cleaned_order_headers),
                          ("order_lines", jobs.cleaned_order_lines)):
        out = _tmp()
        for _ in range(2):  # the second export replaces the first
            jobs.export_report_workbooks(spark, odd, report, out)
        back = jobs.clean_exported_workbooks(spark, f"{out}/{report}", report, f"{out}/clean")
        expected = clean(spark, odd)
        assert back.dtypes == expected.dtypes
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
        assert workbooks.read_workbooks(spark, f"{out}/clean/workbooks", back.schema).count() == back.count()

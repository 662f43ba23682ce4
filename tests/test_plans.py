"""Physical plan shape: pruning, pushdown, no Python and no cross joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from stocksight import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = ["stock_movement_monthly", "customer_orders_vs_payments", "order_headers",
           "order_lines", "sales_by_order_taker", "monthly_overview",
           "reference_integrity_report", "monthly_sales_by_item",
           "order_total_reconciliation", "customer_code_duplicates"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, smallest, name):
    plan = _plan(getattr(jobs, name)(spark, smallest))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name}: {marker}"


def test_filters_and_columns_reach_the_scan(spark, smallest):
    df = jobs.order_status_monthly(spark, smallest)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(OrderDate)]" in plan
    assert "ReadSchema: struct<OrderID:bigint,OrderStatusID:int,OrderDate:timestamp_ntz>" in plan
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def test_order_headers_shuffle_only_for_customer_names(spark, smallest):
    plan = _plan(jobs.order_headers(spark, smallest))
    initial = plan.split("== Initial Plan ==")[-1] if "Initial Plan" in plan else plan
    assert initial.count("SortMergeJoin") <= 1
    assert initial.count("BroadcastHashJoin") >= 3


def test_stock_reports_aggregate_once_per_side(spark, smallest):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.stock_out_monthly(spark, smallest).explain()
    plan = out.getvalue()
    # One partial and one final aggregate for the movements, the same for
    # the small count of identical category texts; no other shuffle.
    assert plan.count("HashAggregate(") == 4
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan

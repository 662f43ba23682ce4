"""Properties checked on generated inputs."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stocksight.functions import UNICODE_WHITESPACE, round_money, strip_text
from stocksight.operators.distribution import histogram

FAST = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6)),
                min_size=0, max_size=40),
       st.integers(1, 12))
def test_histogram_counts_every_finite_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = histogram(df, "v", bins).orderBy("Bin").collect()
    finite = [v for v in values if v is not None and math.isfinite(v)]
    if not finite:
        assert rows == []
        return
    assert len(rows) == bins and sum(r.Frequency for r in rows) == len(finite)
    for r in rows:
        inside = [v for v in finite if r.Lower <= v < r.Upper
                  or (r.Bin == bins - 1 and v == r.Upper)]
        assert len(inside) == r.Frequency


@FAST
@given(st.lists(st.text(alphabet=st.sampled_from(list(UNICODE_WHITESPACE) + list("ab ي")),
                        max_size=8), min_size=1, max_size=10))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.s for r in df.select(strip_text("s").alias("s")).collect()]
    assert got == [t.strip() for t in texts]


@FAST
@given(st.lists(st.decimals(min_value=-1000, max_value=1000, places=3,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=20))
def test_money_rounding_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(19,9)")
    got = [r.r for r in df.select(round_money("x").alias("r")).collect()]
    assert got == [float(np.round(float(v), 2)) for v in values]


def test_orders_vs_payments_conserve_totals(spark, smallest):
    from stocksight import jobs
    both = jobs.customer_orders_vs_payments(spark, smallest)
    pays = jobs.customer_payment_totals(spark, smallest)
    ords = jobs.customer_order_totals(spark, smallest)

    def s(df, c):
        return df.groupBy().sum(c).first()[0] or 0
    assert s(both, "Total_Payment") == s(pays, "Total_Payment")
    assert s(both, "Total_Order_Amount") == s(ords, "Total_Order_Amount")


def test_reports_do_not_depend_on_partitioning(spark, smallest):
    from stocksight import jobs
    from tests.oracle import assert_same_rows
    a = jobs.stock_movement_monthly(spark, smallest).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = jobs.stock_movement_monthly(spark, smallest).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert_same_rows(a, b, "partitioning")


@FAST
@given(st.lists(st.tuples(
    st.decimals(min_value=-10_000, max_value=10_000, places=9,
                allow_nan=False, allow_infinity=False),
    st.integers(min_value=-(2 ** 62), max_value=2 ** 62)), min_size=1, max_size=20))
def test_casts_agree_with_pandas(spark, rows):
    import pandas as pd
    from stocksight.functions import id_to_string, parse_price, truncate_to_int
    df = spark.createDataFrame(rows, "q decimal(19,9), i bigint")
    got = df.select(parse_price("q").alias("p"), truncate_to_int("q").alias("t"),
                    id_to_string("i").alias("s")).collect()
    frame = pd.DataFrame(rows, columns=["q", "i"])
    assert [r.p for r in got] == list(frame["q"].astype(float))
    assert [r.t for r in got] == list(frame["q"].astype(float).astype("int64"))
    assert [r.s for r in got] == list(frame["i"].astype(str))

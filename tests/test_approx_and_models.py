"""Approximate statistics within their bounds; clustering and forecast checks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from stocksight import jobs
from stocksight.plans import clusters, forecast
from stocksight.sources.tables import read_tables
from tests.oracle import duck


def test_distinct_customers_within_five_percent(spark, smallest):
    got = {r.OrderMonth: r.DistinctCustomers
           for r in jobs.approx_distinct_customers_monthly(spark, smallest).collect()}
    exact = dict(duck(smallest).execute(
        "SELECT strftime(OrderDate, '%Y-%m'), COUNT(DISTINCT CustomerID) FROM sales_order "
        "WHERE OrderDate IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values, value, q, tol):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_price_quantiles_within_rank_error(spark, odd):
    prices = [r[0] for r in duck(odd).execute(
        "SELECT Price FROM sales_order_detail WHERE Price IS NOT NULL").fetchall()]
    rows = jobs.approx_pack_price_quantiles(spark, odd).collect()
    assert [r.Quantile for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(_rank_ok(prices, r.Value, r.Quantile, 0.01 * len(prices)) for r in rows)


def test_monthly_median_within_rank_error(spark, smallest):
    rows = jobs.approx_gross_total_median_monthly(spark, smallest).collect()
    data = duck(smallest).execute(
        "SELECT strftime(OrderDate, '%Y-%m'), GrossTotal FROM sales_order "
        "WHERE OrderDate IS NOT NULL AND GrossTotal IS NOT NULL").fetchall()
    by_month = {}
    for m, v in data:
        by_month.setdefault(m, []).append(v)
    assert {r.OrderMonth for r in rows} == set(by_month)
    for r in rows:
        vals = by_month[r.OrderMonth]
        assert _rank_ok(vals, r.Median, 0.5, max(1, 0.01 * len(vals)))


def test_top_packs_threshold(spark, odd):
    got = {r.PackID: r.EstimatedLines
           for r in jobs.approx_top_packs_by_lines(spark, odd).collect()}
    con = duck(odd)
    n = con.execute("SELECT COUNT(*) FROM sales_order_detail").fetchone()[0]
    counts = dict(con.execute("SELECT PackID, COUNT(*) FROM sales_order_detail GROUP BY 1").fetchall())
    for p, c in counts.items():
        if c >= 0.011 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_kmeans_finds_separated_areas(spark):
    # Made-up delivery points scattered around three made-up centres.
    rng = np.random.default_rng(3)
    centres = [(30.0, 31.0), (24.5, 33.0), (27.0, 27.5)]
    pts = [(i, float(c[0] + rng.normal(0, 0.05)), float(c[1] + rng.normal(0, 0.05)))
           for i, c in enumerate(c for c in centres for _ in range(60))]
    df = spark.createDataFrame(pts, "OrderID long, GPSLatitude double, GPSLongitude double")
    areas = clusters.delivery_areas(df, k=3).collect()
    assert sorted(a.Orders for a in areas) == [60, 60, 60]
    found = sorted((round(a.CenterLatitude, 1), round(a.CenterLongitude, 1)) for a in areas)
    assert found == sorted(centres)
    # Brute force: every point's nearest true centre agrees with its area.
    assigned = clusters.assign_delivery_areas(df, k=3).collect()
    groups = {}
    for r in assigned:
        nearest = min(range(3), key=lambda j: (r.GPSLatitude - centres[j][0]) ** 2
                      + (r.GPSLongitude - centres[j][1]) ** 2)
        groups.setdefault(r.AreaID, set()).add(nearest)
    assert all(len(s) == 1 for s in groups.values())


def test_forecast_extends_a_linear_series(spark):
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    rows = [(1, m, 10.0 + 2.0 * i) for i, m in enumerate(months)]
    rows += [(2, m, 5.0) for m in months[::2]]
    series = spark.createDataFrame(rows, "ItemID long, Month string, Outgoing double")
    out = {r.ItemID: r for r in forecast.forecast_next_month(series, history=12).collect()}
    assert out[1].ForecastMonth == "2025-01"
    assert math.isclose(out[1].Forecast, 10.0 + 2.0 * 12, rel_tol=1e-9)
    assert math.isclose(out[1].Trend, 2.0, rel_tol=1e-9)
    ys = np.array([5.0 if i % 2 == 0 else 0.0 for i in range(12)])
    slope, intercept = np.polyfit(np.arange(12), ys, 1)
    assert math.isclose(out[2].Forecast, max(0.0, intercept + slope * 12), rel_tol=1e-9)


def test_forecast_holds_out_last_month(spark, smallest):
    t = read_tables(spark, smallest, jobs.STOCK_OUT)
    series = forecast.monthly_outflow(t)
    last = series.agg(F.max("Month")).first()[0]
    held = series.filter(F.col("Month") < last)
    fc = forecast.forecast_next_month(held).select("ItemID", "ForecastMonth", "Forecast")
    assert fc.filter(F.col("ForecastMonth") != last).count() == 0
    assert fc.filter(F.col("Forecast") < 0).count() == 0

"""Reports on fitted models and clusters, checked against brute force on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillwise.operators import forecasting, pricing
from tillwise.plans import modelling


def test_errors_per_product_and_model_type(spark):
    # Two model types share a product; one product has a single test day.
    rows = [("A", "linear", 3.0, 1.0), ("A", "linear", 0.0, 2.0), ("A", "linear", 5.0, 5.0),
            ("A", "trees", 3.0, 3.5), ("A", "trees", 0.0, -1.0), ("A", "trees", 5.0, 4.0),
            ("B", "linear", 7.0, 7.0)]
    df = spark.createDataFrame(rows, "stock_code string, model_type string, actual double, "
                                     "predicted double")
    got = {(r.stock_code, r.model_type): r for r in
           forecasting.forecast_errors(df, key=["stock_code", "model_type"]).collect()}
    assert set(got) == {("A", "linear"), ("A", "trees"), ("B", "linear")}
    for key in got:
        e = np.array([a - p for c, m, a, p in rows if (c, m) == key])
        assert got[key].test_days == len(e)
        assert math.isclose(got[key].mae, np.abs(e).mean(), abs_tol=1e-12)
        assert math.isclose(got[key].rmse, math.sqrt((e * e).mean()), abs_tol=1e-12)


def _curve_rows():
    """Three products' revenue over the 20-price grid (current price 10)."""
    rows = []
    prices = [10.0 * (0.8 + 0.4 * i / 19) for i in range(20)]
    for i, p in enumerate(prices):
        peak = 100.0 - 3.0 * abs(i - 14)
        rows.append(("peak", i, p, peak, p * peak))
        rows.append(("flat", i, p, 50.0 / p, 50.0))
        dead = 4.0 if i == 3 else 0.0
        rows.append(("dead", i, p, dead, p * dead))
    return rows


def test_recommend_prices_matches_brute_force(spark):
    rows = _curve_rows()
    curve = spark.createDataFrame(rows, "stock_code string, grid_index int, price double, quantity double, revenue double")
    grid = spark.createDataFrame([(c, 10.0) for c in ("peak", "flat", "dead")],
                                 "stock_code string, current_price double")
    got = {r.stock_code: r for r in modelling.recommend_prices(curve, grid).collect()}
    base = pricing.baseline_index()
    for code in ("peak", "flat", "dead"):
        mine = [r for r in rows if r[0] == code]
        best = max(mine, key=lambda r: (round(r[4], 9), -r[1]))
        baseline = next(r for r in mine if r[1] == base)
        row = got[code]
        assert math.isclose(row.best_price, best[2], rel_tol=1e-12)
        assert math.isclose(row.expected_revenue, best[4], rel_tol=1e-12)
        assert math.isclose(row.uplift, best[4] - baseline[4], abs_tol=1e-9)
        change = (best[2] - 10.0) / 10.0 * 100
        assert math.isclose(row.change_pct, change, abs_tol=1e-9)
        assert row.action == ("increase" if change > 0 else "decrease")
        expected_pct = (best[4] - baseline[4]) / baseline[4] * 100 if baseline[4] > 0 else 0.0
        assert math.isclose(row.uplift_pct, expected_pct, abs_tol=1e-9)
    # Equal revenue at every price goes to the lowest candidate.
    assert got["flat"].best_price == pytest.approx(8.0)
    # A zero baseline gives a zero percentage, not a division by zero.
    assert got["dead"].uplift_pct == 0.0


def _planted_metrics(spark):
    rng = np.random.default_rng(7)
    centers = [(5.0, 20.0, 5000.0), (200.0, 2.0, 300.0), (400.0, 1.0, 50.0)]
    rows, truth = [], []
    for g, (r, f, m) in enumerate(centers):
        for j in range(30):
            rows.append((f"c{g}-{j:02d}", float(r + rng.normal(0, 1)), float(f + rng.normal(0, 0.1)),
                         float(m + rng.normal(0, 5))))
            truth.append(g)
    df = spark.createDataFrame(rows, "customer_id string, recency double, frequency double, "
                                     "monetary double")
    return df, np.array([r[1:] for r in rows]), np.array(truth)

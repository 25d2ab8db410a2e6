"""Demand models against NumPy, one product at a time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import demand_models, features, pricing

FIRST = dt.date(2022, 1, 1)


@pytest.fixture(scope="module")
def made(spark):
    """Units with a weekly pattern that fall as the price rises; one short and one constant product."""
    rng = np.random.default_rng(2)
    rows = []
    for code, length in (("A", 300), ("B", 220), ("short", 96), ("flat", 120)):
        for day in range(length):
            price = 2.0 if code == "flat" else float(rng.choice([4.0, 5.0, 6.0]))
            units = 3 if code == "flat" else int(60 - 8 * price + 10 * (day % 7 == 5) + rng.integers(0, 4))
            rows.append((code, FIRST + dt.timedelta(days=day), units, price))
    series = spark.createDataFrame(rows, "stock_code string, date date, quantity long, our_price double")
    table = features.forecast_features(series, None, None, spark.createDataFrame([], "date date"))
    return table.withColumns({name: F.lit(0.0) for name in features.COMPETITOR_COLUMNS}).cache()


def product(rows, code):
    table = rows.where(F.col("stock_code") == code).orderBy("date").toPandas()
    return table, np.column_stack([np.ones(len(table)), table[demand_models.INPUTS[1:]].to_numpy(float)])


def solved(x, y):
    squares = x.T @ x
    return np.linalg.solve(squares + np.diag(np.diag(squares) * demand_models.RIDGE + 1e-9), x.T @ y)


def test_coefficients_equal_least_squares_and_days_those_of_the_windows(spark, made):
    days = demand_models.target_days(made)
    models = {row["stock_code"]: row for row in demand_models.fit_models(days).collect()}
    assert set(models) == {"A", "B", "flat"}
    windows = features.time_split(features.training_windows(made)).where("stock_code != 'short'")
    assert {tuple(r) for r in days.groupBy("stock_code", "split").count().collect()} == {
        tuple(r) for r in windows.groupBy("stock_code", "split").count().collect()}
    for code in ("A", "B"):
        table, x = product(days, code)
        train = (table["split"] == "train").to_numpy()
        y = table["quantity"].to_numpy(float)
        assert models[code]["coefficients"] == pytest.approx(solved(x, y), rel=1e-6, abs=1e-6)
        assert models[code]["training_coefficients"] == pytest.approx(solved(x[train], y[train]), rel=1e-6, abs=1e-6)


def test_backtest_learns_from_training_days_only(spark, made):
    days = demand_models.target_days(made)
    got = demand_models.backtest(days, demand_models.fit_models(days))
    changed = days.withColumn("quantity", F.when(F.col("split") == "test", 1e6).otherwise(F.col("quantity")))
    again = demand_models.backtest(days, demand_models.fit_models(changed))
    assert got.exceptAll(again).count() == again.exceptAll(got).count() == 0
    table, x = product(days, "A")
    test = (table["split"] == "test").to_numpy()
    mine = got.where("stock_code = 'A'").orderBy("date").toPandas()
    assert mine["date"].tolist() == table["date"][test].tolist()
    error = np.abs(mine["actual"] - mine["predicted"]).mean()
    assert error < np.abs(mine["actual"] - table["quantity"][~test].mean()).mean()


def walk(coefficients, price, units, steps):
    known = list(map(float, units))
    for _ in range(steps):
        known.append(float(np.dot(coefficients, [1, price, known[-1], known[-7], known[-14], np.mean(known[-7:]),
                                                 np.mean(known[-30:])])))
    return known[-steps:]


def test_forecast_and_prices_equal_a_walk_day_by_day(spark, made):
    days = demand_models.target_days(made)
    models = demand_models.fit_models(days).cache()
    own = models.where("stock_code = 'B'").first()["coefficients"]
    table, _ = product(days, "B")
    price = table["our_price"].iloc[-1]
    forecast = demand_models.future_forecast(days, models, 40).where("stock_code = 'B'").orderBy("step").toPandas()
    assert forecast["date"].tolist() == [table["date"].iloc[-1] + dt.timedelta(days=n) for n in range(1, 41)]
    assert forecast["forecast"].tolist() == pytest.approx(walk(own, price, table["quantity"][-30:], 40))
    grid = pricing.price_grid(days)
    curve = demand_models.score_prices(days, models, grid, 9).where("stock_code = 'B'").orderBy("grid_index").toPandas()
    want = [sum(max(0, units) for units in walk(own, price * (0.8 + 0.4 * at / 19), table["quantity"][-30:], 9))
            for at in range(20)]
    assert curve["quantity"].tolist() == pytest.approx(want)
    assert curve["revenue"].tolist() == pytest.approx((curve["price"] * curve["quantity"]).tolist())
    assert want[0] > want[-1]
    flat = demand_models.future_forecast(days, models).where("stock_code = 'flat'").toPandas()
    assert flat["forecast"].tolist() == pytest.approx([3.0] * 30, abs=0.05)


def test_training_stops_on_validation_days(spark, made):
    report = demand_models.training_report(demand_models.target_days(made), iterations=6).orderBy("iteration").toPandas()
    assert report["iteration"].tolist() == list(range(1, len(report) + 1)) and len(report) <= 6
    assert report["training_loss"].is_monotonic_decreasing
    assert report["kept"].tolist() == [False] * (len(report) - 1) + [True]
    assert demand_models.training_report(demand_models.target_days(made.where("stock_code = 'short'"))).count() == 0

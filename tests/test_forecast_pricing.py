"""Seasonal-naive forecasts and linear stand-in pricing: exact cases and DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck_frame
from tillwise.operators import forecasting, pricing
from tillwise.plans import forecast


def test_errors_of_a_tiny_backtest(spark):
    bt = spark.createDataFrame([("P", dt.date(2010, 1, 1), 10.0, 13.0),
                                ("P", dt.date(2010, 1, 2), 10.0, 6.0)],
                               "stock_code string, date date, actual double, predicted double")
    row = forecasting.forecast_errors(bt).first()
    assert (row.mae, round(row.rmse, 6)) == (3.5, 3.535534)


def test_units_round_half_to_even(spark):
    fc = spark.createDataFrame([("P", dt.date(2010, 1, d), v) for d, v in
                                [(1, 0.5), (2, 1.5), (3, 2.5), (4, -0.6)]],
                               "stock_code string, date date, forecast double")
    assert [r.units for r in forecasting.forecast_units(fc).orderBy("date").collect()] == [0, 2, 2, -1]


@pytest.mark.parametrize("past, future, outlook", [(100, 106, "growth"), (100, 105, "stable"),
                                                   (100, 94, "dip"), (0, 9, "stable")])
def test_growth_outlook(spark, past, future, outlook):
    df = spark.createDataFrame([("P", float(past), float(future))],
                               "stock_code string, past_avg double, future_avg double")
    assert forecasting.growth_outlook(df).first().outlook == outlook


def test_linear_demand_recommendation(spark):
    features = spark.createDataFrame([("P", dt.date(2010, 1, 1), 10.0)],
                                     "stock_code string, date date, our_price double")
    grid = pricing.price_grid(features)
    pvf = spark.createDataFrame([("P", 60.0, 60.0)], "stock_code string, past_avg double, future_avg double")
    curve = pricing.linear_demand_curve(grid, pvf, days=7)
    best = pricing.best_price(curve).first()
    assert best.grid_index == 14
    assert (round(best.price, 6), round(best.quantity, 6), round(best.revenue, 6)) == \
        (10.947368, 386.842105, 4234.903047)
    up = pricing.price_uplift(curve, pricing.best_price(curve)).first()
    assert up.baseline_index == 9
    assert (round(up.uplift, 6), round(up.uplift_pct, 6)) == (42.65928, 1.017576)
    act = pricing.price_action(pricing.best_price(curve), grid).first()
    assert act.action == "increase"


def test_negative_demand_gives_zero_revenue_and_lowest_index(spark):
    features = spark.createDataFrame([("P", dt.date(2010, 1, 1), 10.0)],
                                     "stock_code string, date date, our_price double")
    grid = pricing.price_grid(features)
    pvf = spark.createDataFrame([("P", -5.0, 1.0)], "stock_code string, past_avg double, future_avg double")
    curve = pricing.linear_demand_curve(grid, pvf)
    assert {r.revenue for r in curve.collect()} == {0.0}
    best = pricing.best_price(curve).first()
    assert best.grid_index == 0
    assert pricing.price_uplift(curve, pricing.best_price(curve)).first().uplift_pct == 0.0


CASES = [("backtest_standin", forecasting), ("forecast_errors_standin", forecasting),
         ("forecast_standin", forecasting), ("forecast_timeline_standin", forecasting),
         ("forecast_by_weekday", forecasting), ("past_vs_future", forecasting),
         ("forecast_units", forecasting), ("inventory_plan", forecasting),
         ("peak_and_slow_days", forecasting), ("growth_outlook", forecasting),
         ("price_grid", pricing), ("price_curve_standin", pricing), ("best_price_standin", pricing),
         ("price_uplift_standin", pricing), ("price_action_standin", pricing)]


@pytest.mark.parametrize("name, module", CASES)
def test_forecasts_match_sql(spark, odd_dir, name, module):
    assert_same_rows(getattr(forecast, name)(spark, odd_dir),
                     duck_frame(odd_dir, getattr(module, name.upper() + "_SQL")))

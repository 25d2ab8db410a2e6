"""Forecast and pricing jobs with the seasonal-naive and linear stand-in models.

The daily series (one row per product and day) is checkpointed once per job,
so the cleaning runs once however many reports read the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import features, forecasting, pricing
from tillwise.plans.demand import feature_table, series
from tillwise.session import checkpoint_dir


def fixed_series(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return series(spark, folder).checkpoint(eager=True)


def _standin(spark: SparkSession, folder: str, horizon: int = 30):
    daily = fixed_series(spark, folder)
    eligibility = features.forecast_eligibility(daily)
    forecast = forecasting.forecast_standin(daily, eligibility, horizon)
    return daily, eligibility, forecast


def backtest_standin(spark: SparkSession, folder: str) -> DataFrame:
    daily = fixed_series(spark, folder)
    return forecasting.backtest_standin(daily, features.forecast_eligibility(daily))


def forecast_errors_standin(spark: SparkSession, folder: str) -> DataFrame:
    daily = fixed_series(spark, folder)
    return forecasting.forecast_errors(
        forecasting.backtest_standin(daily, features.forecast_eligibility(daily)))


def forecast_standin(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    return _standin(spark, folder, horizon)[2]


def forecast_timeline_standin(spark: SparkSession, folder: str) -> DataFrame:
    daily, eligibility, forecast = _standin(spark, folder)
    back = forecasting.backtest_standin(daily, eligibility)
    return forecasting.forecast_timeline(daily, back, forecast, eligibility)


def forecast_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.forecast_by_weekday(_standin(spark, folder)[2])


def past_vs_future(spark: SparkSession, folder: str) -> DataFrame:
    daily, _, forecast = _standin(spark, folder)
    return forecasting.past_vs_future(daily, forecast)


def forecast_units(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.forecast_units(_standin(spark, folder)[2])


def inventory_plan(spark: SparkSession, folder: str) -> DataFrame:
    daily, eligibility, forecast = _standin(spark, folder)
    errors = forecasting.forecast_errors(forecasting.backtest_standin(daily, eligibility))
    return forecasting.inventory_plan(errors, forecast)


def peak_and_slow_days(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.peak_and_slow_days(
        forecasting.forecast_by_weekday(_standin(spark, folder)[2]))


def growth_outlook(spark: SparkSession, folder: str) -> DataFrame:
    daily, _, forecast = _standin(spark, folder)
    return forecasting.growth_outlook(forecasting.past_vs_future(daily, forecast))


def price_grid(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.price_grid(feature_table(spark, folder))


def _curve(spark: SparkSession, folder: str, days: int = 7):
    daily, _, forecast = _standin(spark, folder)
    grid = pricing.price_grid(feature_table(spark, folder, daily))
    curve = pricing.linear_demand_curve(grid, forecasting.past_vs_future(daily, forecast), days)
    return grid, curve


def price_curve_standin(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return _curve(spark, folder, days)[1]


def best_price_standin(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.best_price(_curve(spark, folder)[1])


def price_uplift_standin(spark: SparkSession, folder: str) -> DataFrame:
    _, curve = _curve(spark, folder)
    return pricing.price_uplift(curve, pricing.best_price(curve))


def price_action_standin(spark: SparkSession, folder: str) -> DataFrame:
    grid, curve = _curve(spark, folder)
    return pricing.price_action(pricing.best_price(curve), grid)

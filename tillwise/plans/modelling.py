"""Model jobs: fit the demand models of all products, backtest them, forecast and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import demand_models, forecasting, pricing
from tillwise.plans.demand import feature_table
from tillwise.session import checkpoint_dir, output_dir


def fitted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Target days and models; the days are fixed first, as all later steps read them."""
    checkpoint_dir(spark)
    days = demand_models.target_days(feature_table(spark, folder)).checkpoint()
    return days, demand_models.fit_models(days)


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    return demand_models.backtest(*fitted(spark, folder))


def model_backtest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute and root mean squared error of each product's backtest."""
    return forecasting.forecast_errors(backtest(spark, folder))


def future_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    return demand_models.future_forecast(*fitted(spark, folder), horizon)


def training_report(spark: SparkSession, folder: str) -> DataFrame:
    return demand_models.training_report(demand_models.target_days(feature_table(spark, folder)))


def score_prices(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    days, models = fitted(spark, folder)
    return demand_models.score_prices(days, models, pricing.price_grid(days), horizon)


def recommend_prices(curve: DataFrame, grid: DataFrame) -> DataFrame:
    """Best candidate per product, with the change from today's price and the uplift."""
    best = pricing.best_price(curve)
    uplift = pricing.price_uplift(curve, best).select("stock_code", "baseline_revenue", "uplift", "uplift_pct")
    return pricing.price_action(best, grid).join(uplift, "stock_code")


def price_recommendation(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    days, models = fitted(spark, folder)
    grid = pricing.price_grid(days)
    curve = demand_models.score_prices(days, models, grid, horizon).checkpoint()
    return recommend_prices(curve, grid)


def write_forecast_catalogue(spark: SparkSession, folder: str, out_dir: str, horizon: int = 30) -> dict[str, str]:
    """Features, models, backtest and forecast of every product, each written as a table."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}"
             for name in ("forecast_features", "models", "backtest", "future_forecast")}

    def kept(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(paths[name])
        return spark.read.parquet(paths[name])

    days = demand_models.target_days(kept("forecast_features", feature_table(spark, folder)))
    models = kept("models", demand_models.fit_models(days))
    kept("backtest", demand_models.backtest(days, models))
    kept("future_forecast", demand_models.future_forecast(days, models, horizon))
    return paths


def forecast_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole forecast job into a new folder and return the future forecast."""
    paths = write_forecast_catalogue(spark, folder, output_dir(spark, "forecast-catalogue"))
    return spark.read.parquet(paths["future_forecast"])

"""Demand-feature jobs: daily series, feeds, calendar, lags, rolling statistics,
holidays, scaling, training windows and eligibility, for every product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import features
from tillwise.plans.sales import clean_lines
from tillwise.sources import feeds, tables


def series(spark: SparkSession, folder: str) -> DataFrame:
    return features.daily_series(clean_lines(spark, folder, ["stock_code"]))


def competitor_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_competitor_feed(tables.read_competitor_quotes(spark, folder))


def segment_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_segment_feed(tables.read_segment_rows(spark, folder))


def holiday_dates(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.nationwide_holidays(tables.read_holidays(spark, folder))


def feature_table(spark: SparkSession, folder: str, daily: DataFrame | None = None, quotes: bool = True,
                  segments: bool = True, shop_wide: bool = False) -> DataFrame:
    """The forecast feature table of every product, built from the folder's tables.

    ``daily`` passes a daily series the caller already holds (for example a
    checkpointed one), so the sales lines are not cleaned a second time.
    Without ``quotes`` or ``segments`` that feed isn't read and needn't exist;
    ``shop_wide`` takes the quotes that name no product, for every product.
    """
    return features.forecast_features(
        daily if daily is not None else series(spark, folder),
        features.daily_competitor_prices(competitor_feed(spark, folder)) if quotes else None,
        features.segment_demand(segment_feed(spark, folder)) if segments else None,
        holiday_dates(spark, folder), shop_wide=shop_wide)


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return series(spark, folder)


def read_competitor_feed(spark: SparkSession, folder: str) -> DataFrame:
    return competitor_feed(spark, folder)


def read_segment_feed(spark: SparkSession, folder: str) -> DataFrame:
    return segment_feed(spark, folder)


def daily_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    return features.daily_competitor_prices(competitor_feed(spark, folder))


def join_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    return features.join_competitor_prices(
        series(spark, folder), features.daily_competitor_prices(competitor_feed(spark, folder)))


def segment_demand(spark: SparkSession, folder: str) -> DataFrame:
    return features.segment_demand(segment_feed(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(series(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.lag_features(series(spark, folder))


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_features(series(spark, folder))


def holiday_flag(spark: SparkSession, folder: str) -> DataFrame:
    return features.holiday_flag(series(spark, folder), holiday_dates(spark, folder))


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table(spark, folder)


def shopwide_feed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features from a competitor feed without product codes and no segment feed."""
    return feature_table(spark, folder, segments=False, shop_wide=True)


def competitor_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    return features.competitor_price_gap(features.daily_competitor_prices(competitor_feed(spark, folder)))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return features.minmax_scale(feature_table(spark, folder))


def training_windows(spark: SparkSession, folder: str) -> DataFrame:
    return features.training_windows(feature_table(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.time_split(features.training_windows(feature_table(spark, folder)))


def forecast_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return features.forecast_eligibility(series(spark, folder))

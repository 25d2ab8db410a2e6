"""Segment moves, repeat purchases and product suggestions over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import lifecycle, suggestions
from tillwise.plans.sales import clean_lines


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.segment_migration(clean_lines(spark, folder, ["invoice", "customer_id"]))


def repurchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.repurchase_forecast(clean_lines(spark, folder, ["invoice", "customer_id"]))


def customer_product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.customer_product_suggestions(clean_lines(spark, folder, ["invoice", "stock_code", "customer_id"]))

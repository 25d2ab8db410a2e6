"""Retention, returns and price response over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import trends
from tillwise.plans.demand import daily_series
from tillwise.plans.sales import clean_lines
from tillwise.sources.tables import distinct_lines, read_invoice_lines


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return trends.customer_cohort_retention(clean_lines(spark, folder, ["customer_id"]))


def returns_rate(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_invoice_lines(spark, folder).select(
        "line_no", "invoice", "stock_code", "quantity", "invoice_date", "price")
    return trends.returns_rate(distinct_lines(lines))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return trends.price_elasticity(daily_series(spark, folder))

"""Product jobs over a folder of tables: returns, margins, names and stock classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import assortment, margins, pricing, returns, trends
from tillwise.plans import demand
from tillwise.plans.sales import clean_lines
from tillwise.session import checkpoint_dir, output_dir
from tillwise.sources.tables import distinct_lines, read_invoice_lines, read_table


def write_net_sales(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Match cancellations with sales once; write the net sales and the cancellations left over."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("settled", "net_sales", "unmatched_cancellations")}
    lines = distinct_lines(read_invoice_lines(spark, folder).drop("description", "country"))
    returns.match_returns(returns.sold_and_cancelled(lines)).write.parquet(paths["settled"])
    settled = spark.read.parquet(paths["settled"])
    returns.net_sales(settled).write.parquet(paths["net_sales"])
    returns.unmatched_cancellations(settled).write.parquet(paths["unmatched_cancellations"])
    return paths


def net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(write_net_sales(spark, folder, output_dir(spark, "net-sales"))["net_sales"])


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    return margins.product_margins(clean_lines(spark, folder, ["stock_code"]), read_table(spark, folder, "product_costs"))


def most_profitable_price(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    checkpoint_dir(spark)
    series = demand.series(spark, folder).checkpoint()
    return margins.most_profitable_price(
        pricing.price_grid(demand.feature_table(spark, folder, daily=series)), series, trends.price_elasticity(series),
        read_table(spark, folder, "product_costs"), days)


def product_names(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.product_names(clean_lines(spark, folder, ["stock_code", "description"]))


def stock_classes(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.stock_classes(clean_lines(spark, folder, ["stock_code"]))

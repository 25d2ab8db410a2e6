"""Report jobs: each cleans the folder's invoice lines and runs one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.operators import reports
from tillwise.plans.sales import clean_lines, clean_sales
from tillwise.session import output_dir


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_month(clean_lines(spark, folder, []))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_weekday(clean_lines(spark, folder, []))


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_hour(clean_lines(spark, folder, []))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_country(clean_lines(spark, folder, ["country"]))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_products(clean_lines(spark, folder, ["stock_code", "description"]), n)


def bottom_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.bottom_products(clean_lines(spark, folder, ["stock_code", "description"]), n)


def bottom_countries(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.bottom_countries(clean_lines(spark, folder, ["country"]), n)


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning(clean_lines(spark, folder, ["invoice", "customer_id"]))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value(clean_lines(spark, folder, ["invoice"]))


def most_frequent_products(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return reports.most_frequent_products(clean_lines(spark, folder, ["stock_code", "description"]), n)


def basket_cooccurrence(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return reports.basket_cooccurrence(clean_lines(spark, folder, ["invoice", "stock_code", "description"]), n)


def sales_highlights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_highlights(clean_lines(spark, folder))


def product_highlights(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_highlights(clean_lines(spark, folder, ["stock_code", "description", "country"]))


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_kpis(clean_lines(spark, folder, ["stock_code", "description", "country"]))


def business_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Write the overview and its companion reports; return the overview."""
    paths = write_business_overview(spark, folder, output_dir(spark, "business-overview"))
    return spark.read.parquet(paths["business_overview"])


def product_drilldown(spark: SparkSession, folder: str, description: str | None = None) -> DataFrame:
    """Drill into one description; without one, the best-selling description.

    The default is found by the same job (a one-value subquery), so no value
    passes through the driver.
    """
    clean = clean_lines(spark, folder, ["stock_code", "description", "country"])
    if description is None:
        best = reports.top_products(clean, 1).select("description").scalar()
        return reports.product_drilldown(clean, best)
    return reports.product_drilldown(clean, description)


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_products(clean_lines(spark, folder, ["stock_code", "description"]))


def product_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_monthly_revenue(clean_lines(spark, folder, ["stock_code", "description"]))


def write_business_overview(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the overview and its companion reports, each as its own Parquet table."""
    clean = clean_sales(spark, folder)
    tables = {
        "business_overview": reports.business_overview(clean),
        "top_products": reports.top_products(clean),
        "bottom_products": reports.bottom_products(clean),
        "bottom_countries": reports.bottom_countries(clean),
        "new_vs_returning": reports.new_vs_returning(clean),
        "average_order_value": reports.average_order_value(clean),
        "basket_cooccurrence": reports.basket_cooccurrence(clean),
    }
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths

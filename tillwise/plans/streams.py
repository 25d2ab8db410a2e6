"""Stream jobs over a folder's tables, run until every file present is processed.

Each call streams into a new folder under the session's checkpoint folder and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import output_dir
from tillwise.sources.tables import table_path
from tillwise.streaming import clean_stream, sales_stream


def _glob(folder: str, name: str) -> str:
    return table_path(folder, name)[:-1] + "*"


def _run_sales(spark: SparkSession, folder: str) -> str:
    out = output_dir(spark, "sales-stream")
    sales_stream.run_sales_stream(spark, _glob(folder, "invoice_lines"), out).awaitTermination()
    return out


def stream_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_stream.read_valid_lines(spark, _run_sales(spark, folder))


def stream_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales_stream.read_revenue_by_day(spark, _run_sales(spark, folder))


def stream_product_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    return sales_stream.read_product_daily_units(spark, _run_sales(spark, folder))


def stream_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "clean-stream")
    clean_stream.run_clean_stream(spark, _glob(folder, "invoice_lines"), out).awaitTermination()
    return clean_stream.read_clean_sales(spark, out)


def stream_segment_demand(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "segment-stream")
    sales_stream.run_segment_stream(spark, _glob(folder, "segment_feed"), out).awaitTermination()
    return sales_stream.read_segment_demand(spark, out)


def stream_competitor_daily(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "quote-stream")
    sales_stream.run_competitor_stream(spark, _glob(folder, "competitor_quotes"), out) \
        .awaitTermination()
    return sales_stream.read_competitor_daily(spark, out)

"""Typed readers for the Parquet tables a sales folder holds.

Every reader takes the folder as an argument and names only the columns it
needs, so the scan reads just those columns and filters written on top reach
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.llm import bloom
from tillwise.session import checkpoint_dir

#: Columns of the raw invoice-line table, in their stored order.
RAW_LINE_COLUMNS = ["line_no", "invoice", "stock_code", "description", "quantity",
                    "invoice_date", "price", "customer_id", "country"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines as delivered, copies included."""
    return read_table(spark, folder, "invoice_lines").select(*RAW_LINE_COLUMNS)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``line_no``.

    A batch delivered twice repeats lines as identical rows under the same
    ``line_no``, so dropping exact copies restores the upload. Only the numbers
    of all lines are shuffled, to find those that come more than once. Rows that
    a Bloom filter of these clears stay where they are; the others are compared.
    """
    checkpoint_dir(raw.sparkSession)
    # Numbers compress so well that adaptive execution would put too many of them into one task.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = (raw.select("line_no").repartition(parts, "line_no").groupBy("line_no")
                .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.xxhash64("line_no")).checkpoint())
    marked = bloom.with_filter(raw, repeated, "_repeated")
    suspect = F.expr(bloom.might_contain("_repeated", "xxhash64(line_no)"))
    return (marked.where(~suspect).drop("_repeated")
            .union(marked.where(suspect).drop("_repeated").repartition("line_no").distinct()))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines, one row per line number."""
    return distinct_lines(read_invoice_lines(spark, folder))


def read_competitor_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "competitor_quotes")


def read_segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_feed")


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holidays")


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_files")


def read_sales_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_workbooks")

"""Jobs that read raw invoice lines and clean them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.operators import cleaning
from tillwise.plans import clean_table
from tillwise.session import output_dir
from tillwise.sources.tables import distinct_lines, read_invoice_lines, read_lines, table_path

#: Columns of a line that reports can do without.
TEXT_COLUMNS = ("invoice", "stock_code", "description", "customer_id", "country")


def clean_lines(spark: SparkSession, folder: str, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Clean sales lines of the folder's invoice lines, from a table that all reports of a session share.

    ``columns`` names the text columns that are needed beside the line's number,
    time and amounts; no other is read or shuffled. Descriptions need stock codes.
    """
    table, inside = clean_table.table_for(spark, table_path(folder, "invoice_lines"), read_invoice_lines(spark, folder))
    return clean_table.read_clean(spark, table, list(columns), inside)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table and the lines set aside; return the clean table."""
    paths = write_clean_sales(spark, folder, output_dir(spark, "clean-sales"))
    return read_clean_sales(spark, paths["clean_sales"])


def _columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """These columns of the raw lines, one row per line number."""
    return distinct_lines(read_invoice_lines(spark, folder).select(*columns))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return (cleaning.parse_timestamps(_columns(spark, folder, "line_no", "invoice_date"))
            .select("line_no", "invoice_date", "invoice_ts", "valid"))


def drop_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_invalid_lines(read_lines(spark, folder))


def drop_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    valid = cleaning.drop_invalid_lines(_columns(spark, folder, "line_no", "quantity", "price"))
    return cleaning.drop_iqr_outliers(valid).select("line_no", "quantity", "price")


def fill_description(spark: SparkSession, folder: str) -> DataFrame:
    return (cleaning.fill_description(_columns(spark, folder, "line_no", "stock_code", "description"))
            .select("line_no", "stock_code", "description"))


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_losses(read_invoice_lines(spark, folder))


def preview_lines(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines in file order: their numbers are found first, then their rows."""
    first = _columns(spark, folder, "line_no").orderBy("line_no").limit(n)
    rows = read_invoice_lines(spark, folder).join(F.broadcast(first), "line_no", "left_semi")
    return distinct_lines(rows).orderBy("line_no")


def write_clean_sales(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the clean lines and the set-aside lines with unparseable dates as Parquet.

    The clean table is partitioned by month, so reports over a date range read
    only their months.
    """
    lines = read_invoice_lines(spark, folder)
    clean_path = f"{out_dir.rstrip('/')}/clean_sales"
    rejected_path = f"{out_dir.rstrip('/')}/unparseable_lines"
    clean_lines(spark, folder).write.mode("overwrite").partitionBy("year_month").parquet(clean_path)
    cleaning.unparseable_lines(lines).distinct().write.mode("overwrite").parquet(rejected_path)
    return {"clean_sales": clean_path, "unparseable_lines": rejected_path}


def read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table written by :func:`write_clean_sales`, columns in order."""
    return spark.read.parquet(path).select(*cleaning.CLEAN_COLUMNS) \
        .withColumn("hour", F.col("hour").cast("int"))


# DuckDB statement for the preview: the five smallest line numbers, each once.
PREVIEW_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines ORDER BY line_no LIMIT 5"

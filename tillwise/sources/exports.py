"""CSV exports: headed UTF-8 text that reads back to the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "quoteAll": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "emptyValue": '""', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_folder(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV files, one per partition, into ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write a small, bounded ``df`` as one headed CSV file into ``path``, rows in order.

    Only for report tables with a known small row count; a global sort's
    output keeps its order through ``coalesce(1)``.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back an export with its declared schema (ids stay text)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)

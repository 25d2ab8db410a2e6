"""From folders of uploaded sales files to clean sales lines and demand features."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.operators import cleaning, features
from tillwise.sources import csv_files as csv_source, uploads

#: What tells uploaded lines apart, in the order in which they follow each other.
LINE_KEY = ("file_name", "file_type", "line_no")


def write_clean_uploads(spark: SparkSession, csv_files: str, workbooks: str, out_dir: str) -> dict[str, str]:
    """Clean the sales lines of all CSV files and workbooks together and write them as tables.

    ``csv_files`` and ``workbooks`` are folders or globs of plain files. CSV files
    of any size are read in blocks. All rows are stored once and everything else reads those.
    Files that can't be read or lack a column go to ``quarantine``, lines whose
    date doesn't parse to ``unparseable_lines``. Returns the tables' paths.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}"
             for name in ("rows", "quarantine", "unparseable_lines", "clean_sales")}
    lines, rejected = [], []
    for file_type, kind, files in (("csv", "csv", csv_files), ("workbook", "xlsx", workbooks)):
        stored = f"{paths['rows']}/{file_type}"
        (csv_source.read_csv_rows(spark, files) if kind == "csv" else
         uploads.upload_rows(uploads.read_upload_folder(spark, files), kind)).write.parquet(stored)
        rows = spark.read.parquet(stored)
        lines.append(uploads.typed_lines(rows, kind).withColumn("file_type", F.lit(file_type)))
        rejected.append(uploads.missing_columns(uploads.headers(rows)).withColumn("file_type", F.lit(file_type)))
    every_line = functools.reduce(DataFrame.unionByName, lines)
    functools.reduce(DataFrame.unionByName, rejected).write.parquet(paths["quarantine"])
    cleaning.unparseable_lines(every_line).write.parquet(paths["unparseable_lines"])
    cleaning.clean_sales(every_line, key=LINE_KEY).write.parquet(paths["clean_sales"])
    return paths


def read_clean_uploads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("file_type", "file_name", *cleaning.CLEAN_COLUMNS)


def demand_features(clean: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Daily demand features of every product from its sales alone, without any feed."""
    return features.forecast_features(features.daily_series(clean), None, None, holiday_dates)

"""Upload ingest jobs over a folder's ``sales_files`` and ``sales_workbooks`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import checkpoint_dir, output_dir
from tillwise.sources import tables, uploads
from tillwise.streaming import uploads_stream


def _glob(folder: str, name: str) -> str:
    return tables.table_path(folder, name)[:-1] + "*"


def ingest_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the restartable CSV ingest over the folder's uploads; return the typed lines."""
    out = output_dir(spark, "csv-ingest")
    uploads_stream.run_upload_ingest(spark, _glob(folder, "sales_files"), out, "csv") \
        .awaitTermination()
    return uploads_stream.read_ingested_lines(spark, out)


def ingest_sales_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the restartable workbook ingest over the folder's uploads; return the typed lines."""
    checkpoint_dir(spark)
    out = output_dir(spark, "xlsx-ingest")
    uploads_stream.run_upload_ingest(spark, _glob(folder, "sales_workbooks"), out, "xlsx") \
        .awaitTermination()
    return uploads_stream.read_ingested_lines(spark, out)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.check_columns(tables.read_sales_files(spark, folder))


def read_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of the folder's CSV uploads, as one batch job."""
    return uploads.read_sales_csv(tables.read_sales_files(spark, folder))


def read_sales_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of the folder's workbook uploads, as one batch job."""
    return uploads.read_sales_workbooks(tables.read_sales_workbooks(spark, folder))

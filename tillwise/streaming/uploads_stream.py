"""Restartable ingest of raw sales uploads (CSV files or workbooks stored as rows).

The uploads folder is read as a file stream of ``(file_name, body)`` rows.
An upload name seen before is dropped (streaming ``dropDuplicates``), so a
re-delivered upload loads once. Each micro-batch writes, into folders named
after its batch id (overwritten if the batch runs again):

* ``lines``: typed sales lines of the uploads that have every required column;
* ``column_report``: every required column of every upload, present or not;
* ``quarantine``: uploads missing a required column, with the missing names.

The checkpoint's source log records which files each batch read, so a restart
after a stop neither loads an upload twice nor skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.session import checkpoint_dir
from tillwise.sources import uploads

UPLOAD_SCHEMA = "file_name string, body binary"


def _folder(base: str, name: str, batch_id: int) -> str:
    return f"{base}/{name}/batch_id={batch_id}"


def run_upload_ingest(spark: SparkSession, source: str, out_dir: str, kind: str = "csv",
                      checkpoint: str | None = None, max_files_per_trigger: int = 64,
                      available_now: bool = True):
    """Stream uploads from ``source`` (folder or glob of Parquet files) into ``out_dir``."""
    if kind not in ("csv", "xlsx"):
        raise ValueError("kind is 'csv' or 'xlsx'")
    base = out_dir.rstrip("/")
    checkpoint_dir(spark)
    files = (spark.readStream.schema(UPLOAD_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
             .filter(F.col("file_name").isNotNull() & F.col("body").isNotNull())
             .dropDuplicates(["file_name"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = uploads.upload_rows(batch, kind).checkpoint()
        heads = uploads.headers(rows)
        uploads.typed_lines(rows, kind).write.mode("overwrite").parquet(_folder(base, "lines", batch_id))
        uploads.column_report(heads).write.mode("overwrite").parquet(
            _folder(base, "column_report", batch_id))
        uploads.missing_columns(heads).write.mode("overwrite").parquet(
            _folder(base, "quarantine", batch_id))

    writer = files.writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint or f"{base}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/lines").select(*uploads.LINE_COLUMNS)


def read_column_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/column_report").select(
        "file_name", "column_name", "present")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").select("file_name", "missing")

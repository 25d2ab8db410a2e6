"""The clean sales table kept up to date while raw lines arrive.

Every micro-batch becomes a delivery of the growing clean table, which leaves
out lines that it has already. So it doesn't matter how lines are split into
batches, in which order they come or whether a batch runs twice. Fences and
filled descriptions follow from all lines so far whenever the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning
from tillwise.plans import clean_table
from tillwise.streaming.sales_stream import RAW_LINE_SCHEMA


def run_clean_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str | None = None,
                     max_files_per_trigger: int = 64, available_now: bool = True):
    """Stream raw lines from ``source`` (a folder or glob of Parquet files) into the clean table of ``out_dir``.

    Lines whose date doesn't parse are set aside per batch. Returns the started query.
    """
    base = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        (cleaning.unparseable_lines(batch).write.mode("overwrite")
         .parquet(f"{base}/unparseable_lines/batch_id={batch_id}"))
        clean_table.add_lines(f"{base}/clean_sales", batch)

    writer = (spark.readStream.schema(RAW_LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint or f"{base}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_clean_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean lines among all lines that have arrived; may be read between batches."""
    return clean_table.read_clean(spark, f"{out_dir.rstrip('/')}/clean_sales")


def read_unparseable_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines set aside, each once."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(f"{out_dir.rstrip('/')}/unparseable_lines").distinct()

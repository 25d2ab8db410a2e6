"""RFM segmentation jobs: the customer segment table, its reports and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.operators import rfm
from tillwise.plans.sales import TEXT_COLUMNS, clean_lines
from tillwise.session import output_dir
from tillwise.sources.exports import write_csv_folder, write_single_csv


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segmentation(clean_lines(spark, folder, ["invoice", "customer_id"]))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_metrics(clean_lines(spark, folder, ["invoice", "customer_id"]))


def rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segmentation job with its exports; return the customer table."""
    paths = write_segmentation(spark, folder, output_dir(spark, "segmentation"))
    return spark.read.parquet(paths["customer_segments"])


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.label_sizes(customer_segments(spark, folder))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.label_revenue(customer_segments(spark, folder))


def segment_shares(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.label_shares(customer_segments(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.label_summary(customer_segments(spark, folder))


def segment_highlights(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.label_highlights(customer_segments(spark, folder))


def action_table(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.action_table(customer_segments(spark, folder))


def _labelled(spark: SparkSession, folder: str, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Clean lines with their customer's segment.

    Segments are stored first: their size is then known, so that no line is
    shuffled as long as the customers fit into every task.
    """
    path = output_dir(spark, "segments")
    customer_segments(spark, folder).select("customer_id", "segment").write.parquet(path)
    return rfm.label_lines(clean_lines(spark, folder, columns), spark.read.parquet(path))


def label_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).select(*rfm.LABELLED_COLUMNS, "segment")


def segment_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_revenue_by_month(_labelled(spark, folder, ["invoice", "customer_id"]))


def revenue_by_country_segment(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.revenue_by_country_segment(_labelled(spark, folder, ["invoice", "customer_id", "country"]))


def top_products_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.top_products_by_segment(_labelled(
        spark, folder, ["invoice", "stock_code", "description", "customer_id"]))


def segment_summary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.segment_summary_by_country(clean_lines(spark, folder, ["invoice", "customer_id", "country"]))


def export_segment_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the segment summary as one headed UTF-8 CSV file and return its rows.

    Without ``out_dir`` the file goes to a new folder under the session's
    checkpoint folder. The summary has at most ten rows, so writing it
    through one task is safe.
    """
    summary = segment_summary(spark, folder)
    target = out_dir or output_dir(spark, "export")
    write_single_csv(summary, f"{target.rstrip('/')}/segment_summary")
    return summary


def export_labelled_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every clean line with its segment as headed UTF-8 CSV files and return the lines.

    Without ``out_dir`` the files go to a new folder under the session's
    checkpoint folder; each task writes its own file.
    """
    stored = output_dir(spark, "labelled-sales")
    label_sales(spark, folder).write.parquet(stored)
    labelled = spark.read.parquet(stored)
    target = out_dir or output_dir(spark, "export")
    write_csv_folder(labelled, f"{target.rstrip('/')}/labelled_sales")
    return labelled


def write_segmentation(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """The full segmentation job: customer table, summary CSV and labelled-lines CSV.

    The customer table is written once and read back for the exports, so the
    cleaning and scoring run once.
    """
    base = out_dir.rstrip("/")
    customers_path = f"{base}/customer_segments"
    customer_segments(spark, folder).write.mode("overwrite").parquet(customers_path)
    customers = spark.read.parquet(customers_path)
    write_single_csv(rfm.label_summary(customers), f"{base}/segment_summary")
    labelled = rfm.label_lines(clean_lines(spark, folder), customers).select(*rfm.LABELLED_COLUMNS, "segment")
    write_csv_folder(labelled, f"{base}/labelled_sales")
    return {"customer_segments": customers_path, "segment_summary": f"{base}/segment_summary",
            "labelled_sales": f"{base}/labelled_sales"}

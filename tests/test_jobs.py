"""Jobs that write their tables: the written tables read back to the same rows."""

from __future__ import annotations

from tests.conftest import assert_same_rows, duck_frame
from tillwise.operators import cleaning, reports, rfm
from tillwise.plans import reports as report_jobs
from tillwise.plans import sales, segmentation


def test_clean_table_and_set_aside_lines(spark, small_dir, tmp_path):
    paths = sales.write_clean_sales(spark, small_dir, str(tmp_path))
    assert_same_rows(sales.read_clean_sales(spark, paths["clean_sales"]),
                     duck_frame(small_dir, cleaning.CLEAN_SALES_SQL), key=["line_no"])
    rejected = spark.read.parquet(paths["unparseable_lines"])
    parsed = duck_frame(small_dir, cleaning.PARSE_TIMESTAMPS_SQL)
    assert rejected.count() == int((~parsed["valid"]).sum())


def test_segmentation_job_writes_all_outputs(spark, small_dir, tmp_path):
    paths = segmentation.write_segmentation(spark, small_dir, str(tmp_path))
    customers = spark.read.parquet(paths["customer_segments"]).drop("action")
    assert_same_rows(customers, duck_frame(small_dir, rfm.RFM_SCORES_SQL))
    summary = spark.read.option("header", True).csv(paths["segment_summary"])
    assert summary.count() == customers.select("segment").distinct().count()
    labelled = spark.read.option("header", True).csv(paths["labelled_sales"])
    assert labelled.count() == len(duck_frame(small_dir, cleaning.CLEAN_SALES_SQL))


def test_overview_job_writes_each_report(spark, small_dir, tmp_path):
    paths = report_jobs.write_business_overview(spark, small_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(paths["basket_cooccurrence"]),
                     duck_frame(small_dir, reports.BASKET_COOCCURRENCE_SQL))
    assert_same_rows(spark.read.parquet(paths["business_overview"]),
                     duck_frame(small_dir, reports.BUSINESS_OVERVIEW_SQL))

"""RFM segmentation: scoring rules on hand-sized customers and the DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tests.test_reports import clean_rows
from tillwise.functions.ranking import exclusive_prefix_sum
from tillwise.operators import rfm
from tillwise.plans import segmentation as jobs

METRICS_SCHEMA = "customer_id string, recency long, frequency long, monetary double"


def test_recency_counts_whole_days(spark):
    rows = [("1", "a", "A", 1, dt.datetime(2010, 1, 10, 9, 0)),
            ("2", "a", "B", 1, dt.datetime(2010, 1, 9, 18, 0)),
            ("3", "a", "C", 1, dt.datetime(2010, 1, 9, 8, 0))]
    got = {r.customer_id: r.recency for r in rfm.rfm_metrics(clean_rows(spark, rows)).collect()}
    assert got == {"A": 1, "B": 1, "C": 2}


def test_recency_and_monetary_bins_are_right_closed(spark):
    metrics = spark.createDataFrame(
        [(f"c{i}", i, 1, float(i)) for i in range(1, 8)], METRICS_SCHEMA)
    got = {r.recency: (r.r_score, r.m_score) for r in rfm.rfm_scores(metrics).collect()}
    assert [got[i][0] for i in range(1, 8)] == [5, 5, 4, 3, 2, 1, 1]
    assert [got[i][1] for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_equal_values_share_a_bin(spark):
    metrics = spark.createDataFrame(
        [(f"c{i}", 3, 1, 5.0) for i in range(6)] + [("z", 9, 1, 50.0)], METRICS_SCHEMA)
    scores = {r.customer_id: (r.r_score, r.m_score) for r in rfm.rfm_scores(metrics).collect()}
    assert len({scores[f"c{i}"] for i in range(6)}) == 1


def test_frequency_ties_rank_by_customer_text(spark):
    ids = ["1", "10", "2", "3", "4", "5", "9"]  # text order: '10' sorts before '2'
    metrics = spark.createDataFrame([(c, 1, 4, 1.0) for c in ids], METRICS_SCHEMA)
    got = {r.customer_id: r.f_score for r in rfm.rfm_scores(metrics).collect()}
    assert [got[c] for c in ids] == [1, 1, 2, 3, 4, 5, 5]


def test_single_customer_scores(spark):
    metrics = spark.createDataFrame([("only", 4, 2, 9.0)], METRICS_SCHEMA)
    row = rfm.rfm_scores(metrics).first()
    assert (row.r_score, row.f_score, row.m_score) == (5, 1, 1)


def test_segment_grid(spark):
    grid = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    got = {(x.r, x.f): x.s for x in grid.select(
        "r", "f", rfm.segment_name(F.col("r"), F.col("f")).alias("s")).collect()}
    expected_rows = {
        5: ["New Customers", "Potential Loyalists", "Potential Loyalists", "Champions", "Champions"],
        4: ["Promising", "Potential Loyalists", "Potential Loyalists", "Loyal Customers",
            "Loyal Customers"],
        3: ["Fading", "Fading", "Need Attention", "Loyal Customers", "Loyal Customers"],
        2: ["Sleeping", "Sleeping", "At Risk", "At Risk", "Can't Lose Them"],
        1: ["Sleeping", "Sleeping", "At Risk", "At Risk", "Can't Lose Them"],
    }
    for r, names in expected_rows.items():
        assert [got[(r, f)] for f in range(1, 6)] == names


def test_prefix_sums_match_a_local_cumsum(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.randint(1, 5)) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(rows)), "id long, kv struct<k:int,w:int>") \
        .select("id", "kv.k", "kv.w")
    got = {r.id: r.p for r in exclusive_prefix_sum(df, ["k", "id"], "w", "p", partitions=7).collect()}
    running = 0
    for i, (k, w) in sorted(enumerate(rows), key=lambda t: (t[1][0], t[0])):
        assert got[i] == running
        running += w


CASES = [
    ("rfm_metrics", rfm.RFM_METRICS_SQL),
    ("rfm_segmentation", rfm.RFM_SEGMENTATION_SQL),
    ("segment_sizes", rfm.SEGMENT_SIZES_SQL),
    ("segment_revenue", rfm.SEGMENT_REVENUE_SQL),
    ("segment_shares", rfm.SEGMENT_SHARES_SQL),
    ("segment_summary", rfm.SEGMENT_SUMMARY_SQL),
    ("segment_highlights", rfm.SEGMENT_HIGHLIGHTS_SQL),
    ("action_table", rfm.ACTION_TABLE_SQL),
    ("label_sales", rfm.LABEL_SALES_SQL),
    ("segment_revenue_by_month", rfm.SEGMENT_REVENUE_BY_MONTH_SQL),
    ("revenue_by_country_segment", rfm.REVENUE_BY_COUNTRY_SEGMENT_SQL),
    ("top_products_by_segment", rfm.TOP_PRODUCTS_BY_SEGMENT_SQL),
    ("segment_summary_by_country", rfm.SEGMENT_SUMMARY_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("name, sql", CASES)
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_segmentation_matches_sql(spark, request, name, sql, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_frame(folder, sql))


def test_exports_round_trip(spark, small_dir, tmp_path):
    from tillwise.sources.exports import read_csv_folder
    summary = jobs.export_segment_summary(spark, small_dir, str(tmp_path))
    back = read_csv_folder(spark, str(tmp_path / "segment_summary"),
                           ",".join(f"{f.name} {f.dataType.simpleString()}"
                                    for f in summary.schema.fields))
    assert back.collect() == summary.collect()
    labelled = jobs.export_labelled_sales(spark, small_dir, str(tmp_path))
    back = read_csv_folder(spark, str(tmp_path / "labelled_sales"),
                           ",".join(f"{f.name} {f.dataType.simpleString()}"
                                    for f in labelled.schema.fields))
    assert sorted(back.collect()) == sorted(labelled.collect())


def test_labelled_lines_are_stored_as_a_table(spark, small_dir, tmp_path):
    labelled = jobs.export_labelled_sales(spark, small_dir, str(tmp_path))
    assert labelled.inputFiles()

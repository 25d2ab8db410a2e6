"""Cleaning: hand-sized cases and the DuckDB statements on sample tables."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tillwise.operators import cleaning
from tillwise.plans import sales
from tillwise.sources.tables import distinct_lines

RAW_SCHEMA = ("line_no long, invoice string, stock_code string, description string, "
              "quantity long, invoice_date string, price double, customer_id string, "
              "country string")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_invalid_lines_drop_zero_negative_null_and_nan(spark):
    rows = [(i, "1", "A", "x", q, "1/2/2022 9:05", p, "c", "UK")
            for i, (q, p) in enumerate([(1, 2.0), (0, 2.0), (-1, 2.0), (1, 0.0),
                                        (None, 2.0), (1, float("nan"))])]
    kept = cleaning.drop_invalid_lines(raw(spark, rows)).collect()
    assert [(r.quantity, r.price) for r in kept] == [(1, 2.0)]


def test_fences_apply_in_turn(spark):
    pairs = [(1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4), (4, 7), (100, 9)]
    df = spark.createDataFrame([(i, q, float(p)) for i, (q, p) in enumerate(pairs)],
                               "line_no long, quantity long, price double")
    kept = cleaning.drop_iqr_outliers(df).orderBy("line_no").collect()
    assert [(r.quantity, int(r.price)) for r in kept] == pairs[:6]
    assert cleaning.fence_bounds(df, "quantity") == (-1.0, 7.0)


def test_lines_that_come_once_stay_where_they_are(spark):
    lines = spark.range(4000, numPartitions=4).select(
        (F.col("id") % 3990).alias("line_no"), F.repeat(F.lit("x"), 50).alias("description"))
    lines = lines.withColumn("part", F.when(F.col("line_no") < 10, -1).otherwise(F.spark_partition_id()))
    got = distinct_lines(lines).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(row.line_no for row in got) == list(range(3990))
    assert all(row.part in (-1, row.now) for row in got)


def test_description_fill_takes_latest_described_line(spark):
    rows = [(1, "1", "A", "old", 1, "1/2/2022 9:05", 1.0, "c", "UK"),
            (2, "1", "A", None, 1, "1/2/2022 9:05", 1.0, "c", "UK"),
            (3, "1", "A", "new", 1, "1/2/2022 9:05", 1.0, "c", "UK"),
            (4, "1", "B", None, 1, "1/2/2022 9:05", 1.0, "c", "UK"),
            (5, "1", None, "none-code", 1, "1/2/2022 9:05", 1.0, "c", "UK"),
            (6, "1", None, None, 1, "1/2/2022 9:05", 1.0, "c", "UK")]
    filled = cleaning.fill_description(raw(spark, rows)).orderBy("line_no").collect()
    assert [r.description for r in filled] == ["old", "new", "new", "Unknown",
                                               "none-code", "none-code"]


def test_date_texts_parse_strictly(spark):
    texts = ["12/2/2021 8:05", "01/02/2022 09:05", "2023-11-28 12:54:00", "2/30/2022 10:00",
             "N/A", "20/7/2023 12:33h", "2023-11-28", "", None, "1/2/2022 24:00"]
    df = raw(spark, [(i, "1", "A", "x", 1, t, 1.0, "c", "UK") for i, t in enumerate(texts)])
    got = [r.invoice_ts for r in cleaning.parse_timestamps(df).orderBy("line_no").collect()]
    assert got[:3] == [dt.datetime(2021, 12, 2, 8, 5), dt.datetime(2022, 1, 2, 9, 5),
                       dt.datetime(2023, 11, 28, 12, 54)]
    assert got[3:] == [None] * 7


def test_parsing_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2:30 on the spring-forward day does not exist in New York local time.
        df = raw(spark, [(1, "1", "A", "x", 1, "3/13/2022 2:30", 1.0, "c", "UK")])
        got = cleaning.parse_timestamps(df).first().invoice_ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2022, 3, 13, 2, 30)


def test_clean_sales_keeps_copies_under_new_numbers(spark):
    rows = [(i, "1", "A", "x", 2, "1/2/2022 9:05", 1.0, None, "UK") for i in range(1, 6)]
    rows.append(rows[0])  # a re-delivered line
    clean = cleaning.clean_sales(distinct_lines(raw(spark, rows)))
    got = clean.orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4, 5]
    assert {r.customer_id for r in got} == {"Unknown"}
    assert got[0].weekday == "Sunday" and got[0].year_month == "2022-01" and got[0].hour == 9


@pytest.mark.parametrize("name, job, sql", [
    ("clean_sales", sales.clean_sales, cleaning.CLEAN_SALES_SQL),
    ("parse_timestamps", sales.parse_timestamps, cleaning.PARSE_TIMESTAMPS_SQL),
    ("drop_invalid_lines", sales.drop_invalid_lines, cleaning.DROP_INVALID_LINES_SQL),
    ("drop_iqr_outliers", sales.drop_iqr_outliers, cleaning.DROP_IQR_OUTLIERS_SQL),
    ("fill_description", sales.fill_description, cleaning.FILL_DESCRIPTION_SQL),
    ("preview_lines", sales.preview_lines, sales.PREVIEW_LINES_SQL),
])
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_cleaning_matches_sql(spark, request, name, job, sql, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_frame(folder, sql), key=["line_no"])


def test_select_products_by_list_and_table(spark):
    rows = [(i, "1", code, desc, 1, "1/2/2022 9:05", 1.0, "c", "UK")
            for i, (code, desc) in enumerate([("A", "red mug"), ("B", "RED MUG"), ("C", None)])]
    df = raw(spark, rows)
    assert [r.line_no for r in cleaning.select_products(df, ["red mug"]).collect()] == [0]
    table = spark.createDataFrame([("B",), ("C",)], "stock_code string")
    got = sorted(r.line_no for r in cleaning.select_products(df, table, by="stock_code").collect())
    assert got == [1, 2]


def test_losses_name_the_step_that_drops_each_line(spark):
    amounts = [(n, "1/5/2022 9:00", 2, 1.0) for n in range(1, 9)]
    rows = [*amounts, amounts[0], amounts[0], (9, "N/A", 2, 3.0), (10, "1/5/2022 9:00", -4, 2.0),
            (11, "1/5/2022 9:00", 2, float("nan")), (12, "1/5/2022 9:00", 900, 1.0),
            (13, "1/5/2022 9:00", 2, 50.0), (14, "1/5/2022 9:00", None, 2.0)]
    lines = spark.createDataFrame(rows, "line_no long, invoice_date string, quantity long, price double")
    got = sorted(tuple(row) for row in cleaning.cleaning_losses(lines).collect())
    assert got == [(1, "repeated", 2, 4.0), (2, "invalid date", 1, 6.0), (3, "not a sale", 3, -8.0),
                   (4, "quantity outlier", 1, 900.0), (5, "price outlier", 1, 100.0), (6, "kept", 8, 16.0)]
    empty = cleaning.cleaning_losses(lines.limit(0)).collect()
    assert len(empty) == 6 and {(row.lines, row.revenue) for row in empty} == {(0, 0.0)}


def test_copies_meet_before_they_are_counted(spark, small_dir, capsys):
    sales.cleaning_losses(spark, small_dir).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out

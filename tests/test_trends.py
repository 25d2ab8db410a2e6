"""Retention, returns and elasticity on small hand-worked tables."""

import datetime as dt

from tillwise.operators import trends


def rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_cohorts_list_every_later_month(spark):
    clean = spark.createDataFrame(
        [("a", "2022-11"), ("a", "2022-11"), ("a", "2023-01"), ("b", "2022-11"), ("b", "2022-12"), ("c", "2023-01"),
         ("Unknown", "2023-02")], "customer_id string, year_month string")
    assert rows(trends.customer_cohort_retention(clean)) == [
        ("2022-11", "2022-12", 2, 1, 0.5), ("2022-11", "2023-01", 2, 1, 0.5), ("2022-11", "2023-02", 2, 0, 0.0),
        ("2023-01", "2023-02", 1, 0, 0.0)]


def test_returns_count_in_their_own_month(spark):
    lines = spark.createDataFrame(
        [(1, "1", "A", 4, "1/5/2022 9:00", 2.0), (2, "C1", "A", -6, "1/9/2022 9:00", 2.0), (3, "C2", "A", -1, "2/1/2022 9:00", 2.0),
         (4, None, "A", 4, "1/5/2022 9:00", 2.0), (5, "C3", "A", 5, "3/1/2022 9:00", 2.0), (6, "2", "A", -5, "3/1/2022 9:00", 2.0),
         (7, "2", "B", 5, "3/1/2022 9:00", float("nan")), (8, "2", None, 5, "3/1/2022 9:00", 1.0), (9, "2", "B", 5, "N/A", 1.0)],
        "line_no long, invoice string, stock_code string, quantity long, invoice_date string, price double")
    assert rows(trends.returns_rate(lines)) == [("A", "2022-01", 8, 6, 0.75), ("A", "2022-02", 0, 1, None)]


def test_elasticity_uses_days_with_a_new_price(spark):
    days = [("A", 1, 1.0, 99), ("A", 2, 2.0, 8), ("A", 3, 2.0, 50), ("A", 4, 4.0, 2), ("B", 1, 1.0, 5), ("B", 2, 3.0, 5)]
    series = spark.createDataFrame([(code, dt.date(2022, 1, day), price, units) for code, day, price, units in days],
                                   "stock_code string, date date, our_price double, quantity long")
    assert rows(trends.price_elasticity(series)) == [("A", 2, -2.0), ("B", 1, None)]

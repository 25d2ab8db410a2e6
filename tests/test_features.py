"""Demand features: hand-made series and the DuckDB statements on sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tests.test_reports import CLEAN_SCHEMA
from tillwise.operators import features
from tillwise.plans import demand


def jan(day, hour=10):
    return dt.datetime(2010, 1, day, hour, 0)


def clean_for(spark, sales):
    """sales: (day, units, price) for one product 'P' in January 2010."""
    rows = [(i, "1", "P", "x", q, jan(d), p, "c", "UK", q * p, "2010-01", "Friday", 10)
            for i, (d, q, p) in enumerate(sales)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


SERIES = [(1, 5, 2.0), (4, 4, 3.0), (8, 6, 2.5)]


def test_daily_series_fills_gaps(spark):
    got = features.daily_series(clean_for(spark, SERIES)).orderBy("date").collect()
    assert [r.quantity for r in got] == [5, 0, 0, 4, 0, 0, 0, 6]
    assert [r.our_price for r in got] == [2, 2, 2, 3, 3, 3, 3, 2.5]


def test_competitor_prices_fill_only_inside_the_series(spark):
    series = features.daily_series(clean_for(spark, SERIES))
    quotes = spark.createDataFrame(
        [("P", dt.date(2009, 12, 31), None, 9.0, None, None),
         ("P", dt.date(2010, 1, 3), None, 1.5, None, None)],
        "stock_code string, quote_day date, our_price double, competitor_a double, "
        "competitor_b double, competitor_c double")
    got = features.join_competitor_prices(series, quotes).orderBy("date").collect()
    assert [r.competitor_a for r in got] == [1.5] * 8
    assert all(r.competitor_b is None for r in got)


def test_calendar_iso_weeks(spark):
    df = spark.createDataFrame([("P", dt.date(2010, 1, 1)), ("P", dt.date(2010, 1, 4))],
                               "stock_code string, date date")
    got = features.calendar_features(df).orderBy("date").collect()
    assert [(r.day_of_week, r.week_of_year) for r in got] == [(4, 53), (0, 1)]


def test_lags_and_rolling_statistics(spark):
    series = features.daily_series(clean_for(spark, SERIES))
    lags = features.lag_features(series).orderBy("date").collect()
    rolling = features.rolling_features(series).orderBy("date").collect()
    assert (lags[7].lag_1, lags[7].lag_7) == (0, 5)
    assert rolling[7].rolling_mean_7 == pytest.approx(9 / 7)
    assert rolling[7].rolling_std_7 == pytest.approx(2.214670, abs=1e-6)
    assert all(r.rolling_mean_7 is None for r in rolling[:7])


def test_minmax_scale_per_product(spark):
    df = spark.createDataFrame([("A", dt.date(2010, 1, d), float(v), 3.0)
                                for d, v in [(1, 2), (2, 4), (3, 6)]],
                               "stock_code string, date date, quantity double, our_price double")
    got = features.minmax_scale(df, columns=["quantity", "our_price"]).orderBy("feature", "date")
    rows = got.collect()
    assert [r.scaled for r in rows if r.feature == "quantity"] == [0, 0.5, 1]
    assert [r.scaled for r in rows if r.feature == "our_price"] == [0, 0, 0]


@pytest.mark.parametrize("days, split", [(96, (4, 0, 2)), (97, (4, 1, 2)), (180, (62, 13, 15)),
                                         (374, (198, 42, 44))])
def test_split_sizes_and_eligibility(spark, days, split):
    start = dt.date(2010, 1, 1)
    series = spark.createDataFrame([("P", start + dt.timedelta(days=i), 1) for i in range(days)],
                                   "stock_code string, date date, quantity long")
    row = features.forecast_eligibility(series).first()
    assert (row.train, row.validation, row.test) == split
    assert row.status == ("ok" if split[1] >= 1 and split[2] >= 1 else "insufficient_history")


def test_segment_units_cover_every_name(spark, small_dir):
    table = demand.feature_table(spark, small_dir)
    sizes = table.select(F.size("segment_units").alias("n")).distinct().collect()
    assert len(sizes) == 1 and sizes[0].n > 0


CASES = ["daily_series", "read_competitor_feed", "read_segment_feed", "daily_competitor_prices",
         "join_competitor_prices", "segment_demand", "calendar_features", "lag_features",
         "rolling_features", "holiday_flag", "forecast_features", "training_windows",
         "time_split", "forecast_eligibility"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_features_match_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(demand, name)(spark, folder)
    if name == "forecast_features":
        df = df.drop("segment_units")
    assert_same_rows(df, duck_frame(folder, getattr(features, name.upper() + "_SQL")))


def test_zero_prices_fill_forward_then_backward(spark):
    rows = [("P", dt.date(2010, 1, d), 1, p) for d, p in [(1, 0.0), (2, 0.0), (3, 4.0), (4, 0.0), (5, 5.0)]]
    rows += [("Q", dt.date(2010, 1, 1), 1, 0.0)]
    df = spark.createDataFrame(rows, "stock_code string, date date, quantity long, our_price double")
    got = [(r.stock_code, r.our_price) for r in features.fill_prices(df).orderBy("stock_code", "date").collect()]
    assert got == [("P", 4.0), ("P", 4.0), ("P", 4.0), ("P", 4.0), ("P", 5.0), ("Q", 0.0)]


def test_gaps_are_filled_in_one_sort_order(spark, capsys):
    rows = [("P", dt.date(2010, 1, d), 1, p) for d, p in [(1, None), (2, 4.0), (3, None)]]
    df = spark.createDataFrame(rows, "stock_code string, date date, quantity long, our_price double")
    features.fill_prices(df).explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_shop_wide_quotes_reach_every_product_by_date(spark):
    days = [dt.date(2022, 1, d) for d in (1, 2, 3)]
    series = spark.createDataFrame([(code, day, 1, 5.0) for code in "AB" for day in days],
                                   "stock_code string, date date, quantity long, our_price double")
    quotes = spark.createDataFrame(
        [(None, days[1], 4.0, 3.0, None, None), ("A", days[0], 9.0, 9.0, 9.0, 9.0)],
        "stock_code string, quote_day date, our_price double, competitor_a double, competitor_b double,"
        " competitor_c double")
    holidays = spark.createDataFrame([(days[2],)], "date date")
    table = features.forecast_features(series, quotes, None, holidays, shop_wide=True)
    got = sorted(tuple(row) for row in table.select(
        "stock_code", "our_price", "competitor_a", "competitor_b", "is_holiday", F.dayofmonth("date")).collect())
    assert got == sorted((code, 4.0 if day == 2 else 5.0, 3.0, 0.0, int(day == 3), day)
                         for code in "AB" for day in (1, 2, 3))
    alone = features.forecast_features(series, None, None, holidays)
    assert "competitor_a" not in alone.columns and "segment_units" not in alone.columns and alone.count() == 6


def test_price_gap_takes_the_cheapest_competitor(spark):
    nan = float("nan")
    daily = spark.createDataFrame(
        [("A", dt.date(2022, 1, 1), 6.0, 5.0, nan, 0.0), ("A", dt.date(2022, 1, 2), 4.0, None, 8.0, 5.0),
         ("A", dt.date(2022, 1, 3), None, 5.0, 5.0, 5.0), ("A", dt.date(2022, 2, 1), 4.0, None, nan, -1.0),
         (None, dt.date(2022, 1, 1), 6.0, 5.0, 5.0, 5.0)],
        "stock_code string, quote_day date, our_price double, competitor_a double, competitor_b double,"
        " competitor_c double")
    [row] = features.competitor_price_gap(daily).collect()
    assert tuple(row)[:4] == ("A", "2022-01", 2, 1) and abs(row.mean_gap_pct) < 1e-9


def test_products_are_spread_over_tasks_however_small_their_days_are(spark):
    series = features.daily_series(clean_for(spark, SERIES))
    quotes = spark.createDataFrame([], "stock_code string, quote_day date, our_price double, competitor_a double,"
                                       " competitor_b double, competitor_c double")
    joined = features.join_competitor_prices(series, quotes)
    assert joined.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert joined.count() == 8

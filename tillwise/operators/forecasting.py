"""Backtests, forecasts and forecast reports.

The seasonal-naive model here (tomorrow equals the same weekday last week)
has an exact definition, so every report built on it can be checked row for
row; the fitted models produce tables of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillwise.functions.numbers import round_half_even
from tillwise.functions.timestamps import weekday_name
from tillwise.operators.features import (DAILY_SERIES_SQL, FORECAST_ELIGIBILITY_SQL,
                                         TIME_SPLIT_SQL, TRAINING_WINDOWS_SQL)


def eligible_series(series: DataFrame, eligibility: DataFrame, key: str = "stock_code") -> DataFrame:
    ok = eligibility.filter(F.col("status") == "ok").select(key)
    return series.join(ok, key, "left_semi")


def test_days(series: DataFrame, eligibility: DataFrame, key: str = "stock_code") -> DataFrame:
    """The target days of each eligible product's test windows: its last ``test`` days.

    Window i of a gap-free series targets day i + L, and the test windows are
    the last ones, so their targets are the series' last ``test`` days.
    """
    counts = eligibility.filter(F.col("status") == "ok").select(key, "test")
    recent = Window.partitionBy(key).orderBy(F.col("date").desc())
    return (series.join(counts, key)
            .withColumn("_from_end", F.row_number().over(recent))
            .filter(F.col("_from_end") <= F.col("test"))
            .select(key, "date"))


def backtest_standin(series: DataFrame, eligibility: DataFrame, key: str = "stock_code",
                     season: int = 7) -> DataFrame:
    """Seasonal-naive one-step predictions (the units ``season`` days earlier) on test days."""
    days = Window.partitionBy(key).orderBy("date")
    naive = eligible_series(series, eligibility, key).select(
        key, "date", F.col("quantity").cast("double").alias("actual"),
        F.lag("quantity", season).over(days).cast("double").alias("predicted"))
    return naive.join(test_days(series, eligibility, key), [key, "date"]) \
        .select(key, "date", "actual", "predicted")


def forecast_errors(backtest: DataFrame, key: str | list[str] = "stock_code") -> DataFrame:
    """Test days, mean absolute error and root mean squared error per key (one or more columns)."""
    keys = [key] if isinstance(key, str) else list(key)
    err = F.col("actual") - F.col("predicted")
    return backtest.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_days"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


def forecast_standin(series: DataFrame, eligibility: DataFrame, horizon: int = 30,
                     key: str = "stock_code", season: int = 7) -> DataFrame:
    """Repeat each eligible product's last ``season`` days for ``horizon`` days.

    Step s (dated d + s for last date d) takes the units of day
    d + s - season * ceil(s / season). Each of the last days is expanded to
    its own steps, so no product's history leaves its partition.
    """
    if not 7 <= horizon <= 90:
        raise ValueError("horizon must be between 7 and 90 days")
    whole = Window.partitionBy(key)
    tail = (eligible_series(series, eligibility, key)
            .withColumn("_last", F.max("date").over(whole))
            .filter(F.col("date") > F.date_sub("_last", season)))
    cycles = -(-horizon // season)
    steps = (tail.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(cycles))))
             .withColumn("step", (F.datediff("date", "_last") + F.lit(season) * F.col("_k"))
                         .cast("int"))
             .filter((F.col("step") >= 1) & (F.col("step") <= horizon)))
    return steps.select(key, F.date_add("_last", F.col("step")).alias("date"), "step",
                        F.col("quantity").cast("double").alias("forecast"))


def forecast_timeline(series: DataFrame, backtest: DataFrame, forecast: DataFrame,
                      eligibility: DataFrame, key: str = "stock_code") -> DataFrame:
    actual = eligible_series(series, eligibility, key).select(
        key, "date", F.lit("actual").alias("kind"), F.col("quantity").cast("double").alias("value"))
    back = backtest.select(key, "date", F.lit("backtest").alias("kind"),
                           F.col("predicted").alias("value"))
    fut = forecast.select(key, "date", F.lit("forecast").alias("kind"),
                          F.col("forecast").alias("value"))
    return actual.unionByName(back).unionByName(fut)


def forecast_by_weekday(forecast: DataFrame, key: str = "stock_code") -> DataFrame:
    per_day = forecast.groupBy(key, weekday_name(F.col("date")).alias("weekday")).agg(
        F.sum("forecast").alias("total"))
    whole = F.sum("total").over(Window.partitionBy(key))
    return per_day.withColumn("share", F.when(whole != 0, F.col("total") / whole * 100))


def past_vs_future(series: DataFrame, forecast: DataFrame, key: str = "stock_code",
                   past_days: int = 30) -> DataFrame:
    """Mean units of the last ``past_days`` series days against the mean forecast."""
    recent = Window.partitionBy(key).orderBy(F.col("date").desc())
    past = (series.join(forecast.select(key).distinct(), key, "left_semi")
            .withColumn("_r", F.row_number().over(recent))
            .filter(F.col("_r") <= past_days)
            .groupBy(key).agg(F.avg("quantity").alias("past_avg")))
    future = forecast.groupBy(key).agg(F.avg("forecast").alias("future_avg"))
    return past.join(future, key)


def forecast_units(forecast: DataFrame, key: str = "stock_code") -> DataFrame:
    return forecast.select(key, "date", F.rint("forecast").cast("long").alias("units"))


def inventory_plan(errors: DataFrame, forecast: DataFrame, key: str = "stock_code") -> DataFrame:
    next_week = forecast.groupBy(key).agg(
        F.sum(F.when(F.col("step") <= 7, F.col("forecast"))).alias("next_7_days"))
    return errors.join(next_week, key).select(
        key, F.rint("mae").cast("long").alias("safety_stock"),
        F.coalesce(F.col("next_7_days"), F.lit(0.0)).alias("next_7_days"))


def peak_and_slow_days(by_weekday: DataFrame, key: str = "stock_code") -> DataFrame:
    return by_weekday.groupBy(key).agg(
        F.min_by("weekday", F.struct((-F.col("total")).alias("t"), F.col("weekday").alias("w")))
        .alias("peak_day"),
        F.min_by("weekday", F.struct(F.col("total").alias("t"), F.col("weekday").alias("w")))
        .alias("slow_day"))


def growth_outlook(past_future: DataFrame, key: str = "stock_code", band: float = 5.0) -> DataFrame:
    pct = F.when(F.col("past_avg") > 0,
                 (F.col("future_avg") - F.col("past_avg")) / F.col("past_avg") * 100) \
        .otherwise(F.lit(0.0))
    out = past_future.select(key, pct.alias("growth_pct"))
    return out.withColumn("outlook", F.when(F.col("growth_pct") > band, "growth")
                          .when(F.col("growth_pct") < -band, "dip").otherwise("stable"))


# DuckDB statements for the seasonal-naive forecasts and their reports.

BACKTEST_STANDIN_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), e AS ({FORECAST_ELIGIBILITY_SQL}),
t AS (SELECT * FROM ({TIME_SPLIT_SQL}) WHERE split = 'test'),
w AS ({TRAINING_WINDOWS_SQL}),
n AS (SELECT stock_code, date, CAST(quantity AS DOUBLE) AS actual,
             CAST(lag(quantity, 7) OVER (PARTITION BY stock_code ORDER BY date) AS DOUBLE) AS predicted
      FROM s WHERE stock_code IN (SELECT stock_code FROM e WHERE status = 'ok'))
SELECT n.stock_code, n.date, n.actual, n.predicted
FROM n JOIN w ON w.stock_code = n.stock_code AND w.target_date = n.date
JOIN t ON t.stock_code = w.stock_code AND t.window_index = w.window_index
"""

FORECAST_ERRORS_STANDIN_SQL = f"""
SELECT stock_code, count(*) AS test_days, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse
FROM ({BACKTEST_STANDIN_SQL}) GROUP BY stock_code
"""

FORECAST_STANDIN_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), e AS ({FORECAST_ELIGIBILITY_SQL}),
ok AS (SELECT s.*, max(date) OVER (PARTITION BY s.stock_code) AS last
       FROM s WHERE stock_code IN (SELECT stock_code FROM e WHERE status = 'ok')),
steps AS (SELECT stock_code, last, CAST(unnest(range(1, 31)) AS INTEGER) AS step
          FROM (SELECT DISTINCT stock_code, last FROM ok))
SELECT st.stock_code, CAST(st.last + st.step * INTERVAL 1 DAY AS DATE) AS date, st.step,
       CAST(ok.quantity AS DOUBLE) AS forecast
FROM steps st JOIN ok ON ok.stock_code = st.stock_code
 AND ok.date = CAST(st.last + (st.step - 7 * ceil(st.step / 7.0)) * INTERVAL 1 DAY AS DATE)
"""

FORECAST_TIMELINE_STANDIN_SQL = f"""
WITH e AS ({FORECAST_ELIGIBILITY_SQL})
SELECT stock_code, date, 'actual' AS kind, CAST(quantity AS DOUBLE) AS value
FROM ({DAILY_SERIES_SQL}) WHERE stock_code IN (SELECT stock_code FROM e WHERE status = 'ok')
UNION ALL SELECT stock_code, date, 'backtest', predicted FROM ({BACKTEST_STANDIN_SQL})
UNION ALL SELECT stock_code, date, 'forecast', forecast FROM ({FORECAST_STANDIN_SQL})
"""

FORECAST_BY_WEEKDAY_SQL = f"""
SELECT stock_code, dayname(date) AS weekday, sum(forecast) AS total,
       CASE WHEN sum(sum(forecast)) OVER (PARTITION BY stock_code) <> 0
            THEN sum(forecast) / sum(sum(forecast)) OVER (PARTITION BY stock_code) * 100 END AS share
FROM ({FORECAST_STANDIN_SQL}) GROUP BY 1, 2
"""

PAST_VS_FUTURE_SQL = f"""
WITH f AS ({FORECAST_STANDIN_SQL}),
p AS (SELECT stock_code, avg(quantity) AS past_avg FROM (
        SELECT stock_code, quantity, row_number() OVER (PARTITION BY stock_code ORDER BY date DESC) AS r
        FROM ({DAILY_SERIES_SQL}) WHERE stock_code IN (SELECT stock_code FROM f)) WHERE r <= 30
      GROUP BY 1)
SELECT p.stock_code, p.past_avg, x.future_avg
FROM p JOIN (SELECT stock_code, avg(forecast) AS future_avg FROM f GROUP BY 1) x USING (stock_code)
"""

FORECAST_UNITS_SQL = f"""
SELECT stock_code, date, CAST(round_even(forecast, 0) AS BIGINT) AS units FROM ({FORECAST_STANDIN_SQL})
"""

INVENTORY_PLAN_SQL = f"""
SELECT e.stock_code, CAST(round_even(e.mae, 0) AS BIGINT) AS safety_stock, f.next_7_days
FROM ({FORECAST_ERRORS_STANDIN_SQL}) e
JOIN (SELECT stock_code, coalesce(sum(forecast) FILTER (WHERE step <= 7), 0) AS next_7_days
      FROM ({FORECAST_STANDIN_SQL}) GROUP BY 1) f USING (stock_code)
"""

PEAK_AND_SLOW_DAYS_SQL = f"""
SELECT stock_code, arg_min(weekday, (-total, weekday)) AS peak_day,
       arg_min(weekday, (total, weekday)) AS slow_day
FROM ({FORECAST_BY_WEEKDAY_SQL}) GROUP BY stock_code
"""

GROWTH_OUTLOOK_SQL = f"""
SELECT stock_code, g AS growth_pct,
       CASE WHEN g > 5 THEN 'growth' WHEN g < -5 THEN 'dip' ELSE 'stable' END AS outlook
FROM (SELECT stock_code, CASE WHEN past_avg > 0 THEN (future_avg - past_avg) / past_avg * 100
                              ELSE 0 END AS g FROM ({PAST_VS_FUTURE_SQL}))
"""

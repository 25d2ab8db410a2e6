"""Customer retention, returns and price response over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillwise.functions.numbers import round_half_even
from tillwise.operators.cleaning import UNKNOWN
from tillwise.operators.returns import sold_and_cancelled


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    Every later month up to the last one with any sale is listed, with 0 where
    nobody came back.
    """
    first = Window.partitionBy("customer_id")
    months = (clean.filter(F.col("customer_id") != UNKNOWN).select("customer_id", "year_month").distinct()
              .withColumn("cohort_month", F.min("year_month").over(first))
              .groupBy("cohort_month", "year_month").agg(F.count(F.lit(1)).alias("returning")))
    day = F.to_date(F.concat("cohort_month", F.lit("-01")))
    last = clean.agg(F.to_date(F.concat(F.max("year_month"), F.lit("-01"))).alias("_last"))
    later = F.sequence(F.add_months(day, 1), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    cohorts = (months.filter("year_month = cohort_month").select("cohort_month", F.col("returning").alias("cohort_size"))
               .join(F.broadcast(last), F.lit(True)).filter(day < F.col("_last"))
               .select("cohort_month", "cohort_size", F.explode(later).alias("_month"))
               .select("cohort_month", F.date_format("_month", "yyyy-MM").alias("year_month"), "cohort_size"))
    returning = F.coalesce("returning", F.lit(0)).cast("long")
    return cohorts.join(months, ["cohort_month", "year_month"], "left").select(
        "cohort_month", "year_month", "cohort_size", returning.alias("returning"),
        (returning / F.col("cohort_size")).alias("retention"))


def returns_rate(lines: DataFrame) -> DataFrame:
    """Units cancelled against units sold, per product and month of the line's own date.

    ``lines`` are raw lines, one row per line number. The rate is null in
    months without sales and can exceed 1, as a return counts when it comes in.
    """
    sold, back = F.sum(F.when(~F.col("cancelled"), F.col("quantity"))), F.sum(F.when(F.col("cancelled"), -F.col("quantity")))
    return (sold_and_cancelled(lines).groupBy("stock_code", F.date_format("invoice_ts", "yyyy-MM").alias("year_month"))
            .agg(sold.alias("_sold"), back.alias("_back"))
            .select("stock_code", "year_month", F.coalesce("_sold", F.lit(0)).alias("units_sold"),
                    F.coalesce("_back", F.lit(0)).alias("units_cancelled"),
                    (F.coalesce("_back", F.lit(0)) / F.col("_sold")).alias("rate")))


def price_elasticity(series: DataFrame) -> DataFrame:
    """Slope of log units against log price over the days on which a product's price changed.

    ``series`` is a daily series. Changes below one part in a billion don't
    count; with fewer than two such days the slope is null.
    """
    before = F.lag("our_price").over(Window.partitionBy("stock_code").orderBy("date"))
    changed = F.coalesce(F.abs(F.col("our_price") - before) > 1e-9 * F.abs(before), F.lit(False))
    x, y = (F.when(F.col("_changed"), F.ln(column)) for column in ("our_price", "quantity"))
    days = F.count(F.when(F.col("_changed"), 1))
    return series.withColumn("_changed", changed).groupBy("stock_code").agg(
        days.alias("price_change_days"),
        F.when(days >= 2, round_half_even(F.regr_slope(y, x), 6)).alias("elasticity"))

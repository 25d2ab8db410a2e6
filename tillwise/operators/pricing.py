"""Candidate prices and their scoring.

Each product gets twenty candidate prices around its current price; a demand
model scores every candidate, and the candidate with the most revenue wins.
The linear stand-in demand model has an exact definition so that the whole
recommendation chain can be checked; fitted models fill the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillwise.operators.features import FORECAST_FEATURES_SQL
from tillwise.operators.forecasting import PAST_VS_FUTURE_SQL

GRID_SIZE = 20
LOW, HIGH = 0.8, 1.2


def current_prices(features: DataFrame, key: str = "stock_code") -> DataFrame:
    """Each product's ``our_price`` on its last feature day."""
    return features.groupBy(key).agg(F.max_by("our_price", "date").alias("current_price"))


def price_grid(features: DataFrame, key: str = "stock_code", size: int = GRID_SIZE) -> DataFrame:
    """``size`` evenly spaced prices from 80% to 120% of the current price, ends included."""
    current = current_prices(features, key).filter(F.col("current_price") > 0)
    grid = current.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    step = F.col("grid_index").cast("double") / F.lit(float(size - 1))
    return grid.select(key, F.col("grid_index").cast("int"), "current_price",
                       (F.col("current_price") * (F.lit(LOW) + F.lit(HIGH - LOW) * step))
                       .alias("price"))


def linear_demand_curve(grid: DataFrame, past_future: DataFrame, days: int = 7,
                        key: str = "stock_code") -> DataFrame:
    """Stand-in demand m * (11 - 5p/c) / 6 per day, floored at 0, over ``days`` days."""
    if not 1 <= days <= 90:
        raise ValueError("days must be between 1 and 90")
    joined = grid.join(past_future.select(key, "past_avg"), key)
    per_day = F.greatest(F.lit(0.0), F.col("past_avg") * (
        F.lit(11.0) - F.lit(5.0) * F.col("price") / F.col("current_price")) / F.lit(6.0))
    quantity = F.lit(float(days)) * per_day
    return joined.select(key, "grid_index", "price", quantity.alias("quantity"),
                         (F.col("price") * quantity).alias("revenue"))


def best_price(curve: DataFrame, key: str = "stock_code") -> DataFrame:
    """The highest-revenue candidate; ties go to the lowest grid index."""
    pick = F.min_by(F.struct("grid_index", "price", "quantity", "revenue"),
                    F.struct((-F.col("revenue")).alias("r"), F.col("grid_index").alias("i")))
    return curve.groupBy(key).agg(pick.alias("b")).select(
        key, "b.grid_index", "b.price", "b.quantity", "b.revenue")


def baseline_index(size: int = GRID_SIZE) -> int:
    """Grid index nearest the current price, measured in grid steps; the lower one on a tie."""
    position = (1.0 - LOW) / (HIGH - LOW) * (size - 1)
    return int(position) if position - int(position) <= 0.5 else int(position) + 1


def price_uplift(curve: DataFrame, best: DataFrame, key: str = "stock_code",
                 size: int = GRID_SIZE) -> DataFrame:
    base = curve.filter(F.col("grid_index") == baseline_index(size)).select(
        key, F.col("grid_index").alias("baseline_index"), F.col("revenue").alias("baseline_revenue"))
    joined = best.join(base, key)
    uplift = F.col("revenue") - F.col("baseline_revenue")
    return joined.select(key, "baseline_index", "baseline_revenue", uplift.alias("uplift"),
                         F.when(F.col("baseline_revenue") > 0,
                                uplift / F.col("baseline_revenue") * 100)
                         .otherwise(F.lit(0.0)).alias("uplift_pct"))


def price_action(best: DataFrame, grid: DataFrame, key: str = "stock_code") -> DataFrame:
    current = grid.select(key, "current_price").distinct()
    joined = best.join(current, key)
    change = (F.col("price") - F.col("current_price")) / F.col("current_price") * 100
    return joined.select(key, "current_price", F.col("price").alias("best_price"),
                         change.alias("change_pct"),
                         F.when(change > 0, "increase").otherwise("decrease").alias("action"),
                         F.col("quantity").alias("expected_units"),
                         F.col("revenue").alias("expected_revenue"))


# DuckDB statements for the price grid and the linear stand-in recommendation.

PRICE_GRID_SQL = f"""
WITH c AS (SELECT stock_code, arg_max(our_price, date) AS current_price
           FROM ({FORECAST_FEATURES_SQL}) GROUP BY 1)
SELECT stock_code, CAST(i AS INTEGER) AS grid_index, current_price,
       current_price * (0.8 + 0.4 * CAST(i AS DOUBLE) / 19.0) AS price
FROM c, range(0, 20) r(i) WHERE current_price > 0
"""

PRICE_CURVE_STANDIN_SQL = f"""
SELECT g.stock_code, g.grid_index, g.price,
       7 * greatest(0, p.past_avg * (11 - 5 * g.price / g.current_price) / 6) AS quantity,
       g.price * 7 * greatest(0, p.past_avg * (11 - 5 * g.price / g.current_price) / 6) AS revenue
FROM ({PRICE_GRID_SQL}) g JOIN ({PAST_VS_FUTURE_SQL}) p USING (stock_code)
"""

BEST_PRICE_STANDIN_SQL = f"""
SELECT stock_code, grid_index, price, quantity, revenue FROM ({PRICE_CURVE_STANDIN_SQL})
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY revenue DESC, grid_index) = 1
"""

PRICE_UPLIFT_STANDIN_SQL = f"""
SELECT b.stock_code, c.grid_index AS baseline_index, c.revenue AS baseline_revenue,
       b.revenue - c.revenue AS uplift,
       CASE WHEN c.revenue > 0 THEN (b.revenue - c.revenue) / c.revenue * 100 ELSE 0 END AS uplift_pct
FROM ({BEST_PRICE_STANDIN_SQL}) b
JOIN (SELECT * FROM ({PRICE_CURVE_STANDIN_SQL}) WHERE grid_index = 9) c USING (stock_code)
"""

PRICE_ACTION_STANDIN_SQL = f"""
SELECT b.stock_code, g.current_price, b.price AS best_price,
       (b.price - g.current_price) / g.current_price * 100 AS change_pct,
       CASE WHEN b.price > g.current_price THEN 'increase' ELSE 'decrease' END AS action,
       b.quantity AS expected_units, b.revenue AS expected_revenue
FROM ({BEST_PRICE_STANDIN_SQL}) b
JOIN (SELECT DISTINCT stock_code, current_price FROM ({PRICE_GRID_SQL})) g USING (stock_code)
"""

"""What products earn once their cost prices are taken off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillwise.functions.numbers import is_positive, round_half_even
from tillwise.operators.cleaning import CLEAN_SALES_SQL
from tillwise.operators.pricing import baseline_index

#: Profits this close, relative to the highest one, count as equal.
TIE = 1e-9


def cost_changes(costs: DataFrame) -> DataFrame:
    """The cost price that holds from each day on: of several entries for a day, the last one made.

    Entries without a day, or without a finite cost above zero, are passed over.
    """
    usable = F.col("valid_from").isNotNull() & is_positive(F.col("unit_cost")) & (F.col("unit_cost") < float("inf"))
    return (costs.filter(usable).groupBy("stock_code", F.col("valid_from").alias("date"))
            .agg(F.max_by("unit_cost", "cost_no").alias("unit_cost")))


def add_unit_cost(days: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the ``unit_cost`` in force to each row of ``days`` (``stock_code``, ``date``); null before the first.

    Costs and days of a product are sorted together once. ``days`` should have
    one row per product and day, so that no product brings more rows than the
    calendar has days.
    """
    so_far = Window.partitionBy("stock_code").orderBy("date", F.col("day").isNotNull())
    rows = days.select("stock_code", "date", F.struct("*").alias("day"))
    return (rows.unionByName(cost_changes(costs), allowMissingColumns=True)
            .withColumn("unit_cost", F.last("unit_cost", ignorenulls=True).over(so_far))
            .filter("day IS NOT NULL").select("day.*", "unit_cost"))


def product_margins(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost of the goods sold and gross margin per product and month.

    Each sale costs what the product cost on its day. Sales from before the
    first cost price count in ``revenue`` only.
    """
    days = (clean.filter(F.col("stock_code").isNotNull())
            .groupBy("stock_code", F.to_date("invoice_ts").alias("date"), "year_month")
            .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    costed = F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("revenue")))
    margin = round_half_even(F.col("costed_revenue") - F.col("cost"), 4)
    return (add_unit_cost(days, costs).groupBy("stock_code", "year_month")
            .agg(F.sum("revenue").alias("revenue"), F.coalesce(costed, F.lit(0.0)).alias("costed_revenue"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0.0)).alias("cost"))
            .withColumn("margin", margin)
            .withColumn("margin_pct", F.when(F.col("costed_revenue") > 0, F.col("margin") / F.col("costed_revenue") * 100)))


def recent_demand(series: DataFrame, days: int = 30) -> DataFrame:
    """Each product's last day of a daily series and its mean units over the last ``days`` days."""
    latest = Window.partitionBy("stock_code").orderBy(F.desc("date"))
    return (series.withColumn("_age", F.row_number().over(latest)).filter(F.col("_age") <= days)
            .groupBy("stock_code").agg(F.max("date").alias("date"), F.avg("quantity").alias("mean_units")))


def most_profitable_price(grid: DataFrame, series: DataFrame, elasticity: DataFrame, costs: DataFrame,
                          days: int = 7, steepest: float = 10.0) -> DataFrame:
    """The candidate price of each product that earns the most over the coming ``days`` days.

    Demand follows the product's own elasticity from its recent mean. Products
    without candidates, cost price or elasticity are left out, and so are those
    whose elasticity is beyond ``steepest`` either way.
    """
    if not 1 <= days <= 90:
        raise ValueError("days must be between 1 and 90")
    demand = (add_unit_cost(recent_demand(series), costs).filter("unit_cost IS NOT NULL")
              .join(elasticity.filter(F.abs("elasticity") <= steepest).select("stock_code", "elasticity"), "stock_code"))
    units = days * F.col("mean_units") * F.pow(F.col("price") / F.col("current_price"), F.col("elasticity"))
    scored = (grid.join(demand, "stock_code").withColumn("units", units)
              .withColumn("profit", (F.col("price") - F.col("unit_cost")) * F.col("units")))
    # As many candidates per product as the grid has steps.
    curves = scored.groupBy("stock_code", "current_price", "unit_cost", "elasticity").agg(
        F.array_sort(F.collect_list(F.struct("grid_index", "price", "units", "profit"))).alias("curve"),
        F.max("profit").alias("top"))
    good = F.filter("curve", lambda at: at.profit >= F.col("top") - TIE * F.abs("top"))
    return (curves.withColumn("best", good[0]).select(
        "stock_code", "current_price", "unit_cost", "elasticity", "best.*",
        (F.col("best.profit") - F.col("curve")[baseline_index()].profit).alias("uplift")))


# DuckDB statement for the margins over the raw tables.
PRODUCT_MARGINS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
changes AS (
  SELECT stock_code, valid_from, arg_max(unit_cost, cost_no) AS unit_cost FROM product_costs
  WHERE valid_from IS NOT NULL AND isfinite(unit_cost) AND unit_cost > 0 GROUP BY ALL),
costed AS (
  SELECT c.*, h.unit_cost FROM clean c ASOF LEFT JOIN changes h
  ON c.stock_code = h.stock_code AND CAST(c.invoice_ts AS DATE) >= h.valid_from
  WHERE c.stock_code IS NOT NULL),
sums AS (
  SELECT stock_code, year_month, sum(revenue) AS revenue,
         coalesce(sum(revenue) FILTER (unit_cost IS NOT NULL), 0) AS costed_revenue,
         coalesce(sum(quantity * unit_cost), 0) AS cost
  FROM costed GROUP BY ALL)
SELECT *, round(costed_revenue - cost, 4) AS margin,
       CASE WHEN costed_revenue > 0 THEN round(costed_revenue - cost, 4) / costed_revenue * 100 END AS margin_pct
FROM sums
"""

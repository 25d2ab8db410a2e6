"""The products themselves: the names they were sold under and how much they matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillwise.functions.numbers import round_half_even
from tillwise.functions.ranking import exclusive_prefix_sum
from tillwise.operators.cleaning import CLEAN_SALES_SQL, UNKNOWN

#: Values this close to a limit, relative to it, count as equal to it.
NEAR = 1e-9


def product_names(clean: DataFrame) -> DataFrame:
    """Every name of each product, with spellings that differ in case or white space merged.

    A name is shown in its commonest spelling. The current one is that of the
    product's latest line. Lines without a real description are left out.
    """
    plain = F.lower(F.trim(F.regexp_replace("description", r"(?U)\s+", " ")))
    day = F.to_date("invoice_ts")
    spellings = (clean.filter(F.col("stock_code").isNotNull() & (F.col("description") != UNKNOWN))
                 .groupBy("stock_code", "description").agg(
                     F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"),
                     F.min(day).alias("first_sold"), F.max(day).alias("last_sold"),
                     F.max(F.struct("invoice_ts", "line_no")).alias("latest"))
                 .withColumn("plain", plain).filter("plain != ''"))
    names = spellings.groupBy("stock_code", "plain").agg(
        F.min_by("description", F.struct(-F.col("lines"), "description")).alias("name"),
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"), F.max("latest").alias("latest"))
    current = spellings.groupBy("stock_code").agg(F.max("latest").alias("newest"))
    return names.join(current, "stock_code").select(
        "stock_code", "name", "spellings", "lines", "revenue", "first_sold", "last_sold",
        (F.col("latest") == F.col("newest")).alias("is_current"))


def _class(value: Column, limits: tuple[float, float], names: str, inclusive: bool) -> Column:
    """The first name up to the first limit, the second up to the second, else the third."""
    slack = 1 + NEAR if inclusive else 1 - NEAR
    return (F.when(value <= limits[0] * slack, names[0]).when(value <= limits[1] * slack, names[1])
            .when(value.isNotNull(), names[2]))


def stock_classes(clean: DataFrame, revenue_limits: tuple[float, float] = (0.8, 0.95),
                  variation_limits: tuple[float, float] = (0.5, 1.0)) -> DataFrame:
    """Class products by revenue (A, B, C) and by how steady their monthly demand is (X, Y, Z).

    A product is an A while the better ones bring less than the first share of
    all revenue. Demand is judged over every month from the first sale to the
    last month with any; a single month gives no class.
    """
    months = (clean.filter(F.col("stock_code").isNotNull()).groupBy("stock_code", "year_month")
              .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")))

    def number(month: Column) -> Column:
        return F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 6, 2).cast("long")

    units = F.col("units").cast("double")
    products = months.groupBy("stock_code").agg(
        round_half_even(F.sum("revenue"), 4).alias("revenue"), F.min(number(F.col("year_month"))).alias("_first"),
        F.sum(units).alias("_sum"), F.sum(units * units).alias("_squares"))
    last = months.agg(F.max(number(F.col("year_month"))).alias("_last"))
    span = F.col("_last") - F.col("_first") + 1
    spread = F.sqrt(F.greatest(F.lit(0.0), span * F.col("_squares") - F.col("_sum") * F.col("_sum"))) / F.col("_sum")
    varied = (products.withColumn("_last", last.scalar()).withColumn("variation", F.when(span > 1, spread))
              .withColumn("_order", -F.col("revenue")).withColumn("_exact", F.col("revenue").cast("decimal(28,4)"))
              .withColumn("_one", F.lit(1)))
    order = ["_order", "stock_code"]
    ranked = exclusive_prefix_sum(exclusive_prefix_sum(varied, order, "_exact", "_before", total="_total_revenue"), order, "_one", "_better")
    return (ranked.withColumn("share_before", F.col("_before").cast("double") / F.col("_total_revenue").cast("double")).select(
        "stock_code", "revenue", (F.col("_better") + 1).cast("long").alias("rank"), "share_before",
        _class(F.col("share_before"), revenue_limits, "ABC", inclusive=False).alias("revenue_class"),
        "variation", _class(F.col("variation"), variation_limits, "XYZ", inclusive=True).alias("demand_class")))


# DuckDB statements for the same tables over the raw lines.

PRODUCT_NAMES_SQL = f"""
WITH spelled AS (
  SELECT *, lower(trim(regexp_replace(description, '\\s+', ' ', 'g'))) AS plain FROM ({CLEAN_SALES_SQL})
  WHERE stock_code IS NOT NULL AND description != 'Unknown' AND trim(description) != ''),
counted AS (SELECT stock_code, plain, description, count(*) AS n FROM spelled GROUP BY ALL),
named AS (
  SELECT stock_code, plain, first(description ORDER BY n DESC, description) AS name, count(*) AS spellings
  FROM counted GROUP BY ALL),
newest AS (SELECT stock_code, first(plain ORDER BY invoice_ts DESC, line_no DESC) AS plain FROM spelled GROUP BY ALL)
SELECT s.stock_code, any_value(n.name) AS name, any_value(n.spellings) AS spellings, count(*) AS lines,
       sum(s.revenue) AS revenue, CAST(min(s.invoice_ts) AS DATE) AS first_sold,
       CAST(max(s.invoice_ts) AS DATE) AS last_sold, any_value(w.plain) = s.plain AS is_current
FROM spelled s JOIN named n USING (stock_code, plain) JOIN newest w ON w.stock_code = s.stock_code
GROUP BY s.stock_code, s.plain
"""

STOCK_CLASSES_SQL = f"""
WITH sold AS (SELECT *, CAST(year_month || '-01' AS DATE) AS month FROM ({CLEAN_SALES_SQL}) WHERE stock_code IS NOT NULL),
products AS (SELECT stock_code, round(sum(revenue), 4) AS revenue, min(month) AS first_month FROM sold GROUP BY ALL),
calendar AS (
  SELECT stock_code, unnest(generate_series(first_month, (SELECT max(month) FROM sold), INTERVAL 1 MONTH)) AS month
  FROM products),
units AS (SELECT stock_code, month, sum(quantity) AS units FROM sold GROUP BY ALL),
steady AS (
  SELECT stock_code, CASE WHEN count(*) > 1 THEN stddev_pop(coalesce(units, 0)) / avg(coalesce(units, 0)) END AS variation
  FROM calendar LEFT JOIN units USING (stock_code, month) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER best AS rank,
         coalesce(sum(revenue) OVER (best ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           / sum(revenue) OVER () AS share_before
  FROM products WINDOW best AS (ORDER BY revenue DESC, stock_code))
SELECT stock_code, revenue, rank, share_before,
       CASE WHEN share_before < 0.8 * (1 - 1e-9) THEN 'A' WHEN share_before < 0.95 * (1 - 1e-9) THEN 'B' ELSE 'C' END
         AS revenue_class,
       variation,
       CASE WHEN variation <= 0.5 * (1 + 1e-9) THEN 'X' WHEN variation <= 1 + 1e-9 THEN 'Y'
            WHEN variation IS NOT NULL THEN 'Z' END AS demand_class
FROM ranked JOIN steady USING (stock_code)
"""

"""Sales reports over clean sales lines.

Each report is an aggregate that returns a table. Null group keys are left
out where a report says so (countries, invoices); ties in rankings go to the
smallest key in code point order, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwise.functions.timestamps import weekday_index
from tillwise.operators.cleaning import CLEAN_SALES_SQL

UNKNOWN = "Unknown"


def revenue_by_month(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year_month").agg(F.sum("revenue").alias("revenue"))


def revenue_by_weekday(clean: DataFrame) -> DataFrame:
    """Revenue per weekday name across all dates; ``weekday_index`` 0 is Monday."""
    return (clean.groupBy(weekday_index(F.col("invoice_ts")).alias("weekday_index"), "weekday")
            .agg(F.sum("revenue").alias("revenue"))
            .select(F.col("weekday_index").cast("int"), "weekday", "revenue"))


def revenue_by_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hour").agg(F.sum("revenue").alias("revenue"))


def revenue_by_country(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("country").isNotNull())
            .groupBy("country").agg(F.sum("revenue").alias("revenue")))


def ranked(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy(...).limit(n)`` plans a per-partition top-n, so only n rows per
    task reach the final ordering.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    by_desc = clean.groupBy("description").agg(F.sum("revenue").alias("revenue"))
    return ranked(by_desc, n, [F.col("revenue").desc(), F.col("description").asc()]) \
        .select("rank", "description", "revenue")


def bottom_products(clean: DataFrame, n: int = 10) -> DataFrame:
    by_desc = (clean.filter(F.col("description") != F.lit(UNKNOWN))
               .groupBy("description").agg(F.sum("revenue").alias("revenue")))
    return ranked(by_desc, n, [F.col("revenue").asc(), F.col("description").asc()]) \
        .select("rank", "description", "revenue")


def bottom_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    return ranked(revenue_by_country(clean), n,
                  [F.col("revenue").asc(), F.col("country").asc()]) \
        .select("rank", "country", "revenue")


def most_frequent_products(clean: DataFrame, n: int = 15) -> DataFrame:
    counts = clean.groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
    return ranked(counts, n, [F.col("lines").desc(), F.col("description").asc()]) \
        .select("rank", "description", "lines")


def new_vs_returning(clean: DataFrame) -> DataFrame:
    """Revenue of one-invoice customers against all others, known customers only.

    Two aggregates (per customer, then per class); nothing is joined back to
    the lines.
    """
    per_customer = (clean.filter(F.col("customer_id") != F.lit(UNKNOWN))
                    .groupBy("customer_id")
                    .agg(F.count_distinct("invoice").alias("invoices"),
                         F.sum("revenue").alias("revenue")))
    classed = per_customer.withColumn(
        "customer_class",
        F.when(F.col("invoices") == 1, "New Customers").otherwise("Returning Customers"))
    per_class = classed.groupBy("customer_class").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_class.withColumn("share", F.col("revenue") / total * 100)


def average_order_value(clean: DataFrame) -> DataFrame:
    per_order = (clean.filter(F.col("invoice").isNotNull())
                 .groupBy("year_month", "invoice").agg(F.sum("revenue").alias("order_value")))
    return per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_value").alias("avg_order_value"))


def basket_cooccurrence(clean: DataFrame, n: int = 15) -> DataFrame:
    """Invoices holding both products, for every ordered pair of the top ``n`` products.

    Each invoice is reduced to a bit mask of the top products it holds, and
    invoices are counted per distinct mask; pairs are read off the masks, so
    the work per invoice is one aggregate update whatever its size.
    """
    top = most_frequent_products(clean, n).select(
        "description", (F.col("rank") - 1).alias("idx"))
    masks = (clean.filter(F.col("invoice").isNotNull())
             .join(F.broadcast(top), "description")          # n rows: bounded by n
             .groupBy("invoice")
             .agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), idx)")).alias("mask"))
             .groupBy("mask").agg(F.count(F.lit(1)).alias("invoices")))
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    pairs = (masks
             .withColumn("a", F.explode(idx))
             .filter(F.expr("shiftright(mask, a) & 1") == 1)
             .withColumn("b", F.explode(idx))
             .filter((F.expr("shiftright(mask, b) & 1") == 1) & (F.col("a") != F.col("b")))
             .groupBy("a", "b").agg(F.sum("invoices").alias("invoices")))
    grid = (top.select(F.col("description").alias("product_a"), F.col("idx").alias("a"))
            .withColumn("b", F.explode(idx)))
    names_b = top.select(F.col("description").alias("product_b"), F.col("idx").alias("b"))
    return (grid.join(names_b, "b")
            .join(pairs, ["a", "b"], "left")
            .select("product_a", "product_b",
                    F.coalesce(F.col("invoices"), F.lit(0)).cast("long").alias("invoices")))


def basket_pairs(clean: DataFrame, min_invoices: int = 20, block: int = 1024) -> DataFrame:
    """Every unordered pair of stock codes bought together in at least ``min_invoices`` invoices.

    A pair can only reach the threshold if both codes do, so codes below it
    are dropped first. Each invoice then becomes its sorted set of remaining
    codes, identical baskets are counted once with a weight, and pairs are
    read off each distinct basket; a basket of k frequent codes yields
    k(k-1)/2 pairs, summed map-side before the shuffle.

    Baskets are cut into blocks of ``block`` codes (a wholesale invoice may span
    much of the catalogue), and every pair of blocks becomes its own row, shuffled across tasks: no task pairs more than ``block`` x
    ``block`` codes of one basket, however long the basket is.
    """
    held = (clean.filter(F.col("invoice").isNotNull() & F.col("stock_code").isNotNull())
            .select("invoice", "stock_code").distinct())
    total = held.select(F.count_distinct("invoice")).scalar()
    frequent = (held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_invoices).select("stock_code"))
    baskets = (held.join(frequent, "stock_code", "left_semi")
               .groupBy("invoice").agg(F.array_sort(F.collect_list("stock_code")).alias("items"))
               .filter(F.size("items") >= 2)
               .groupBy("items").agg(F.count(F.lit(1)).alias("weight")))
    last = ((F.size("items") - 1) / block).cast("int")
    blocks = (baskets
              .select("weight", "items", F.explode(F.sequence(F.lit(0), last)).alias("a"))
              .select("weight", "items", "a", F.explode(F.sequence(F.col("a"), last)).alias("b"))
              .select("weight", (F.col("a") == F.col("b")).alias("same"),
                      F.slice("items", F.col("a") * block + 1, block).alias("left"),
                      F.slice("items", F.col("b") * block + 1, block).alias("right"))
              .repartition(clean.sparkSession.sparkContext.defaultParallelism,
                           F.xxhash64("left", "right")))
    partners = F.when(F.col("same"), F.slice("left", F.col("i") + 2, F.size("left"))) \
        .otherwise(F.col("right"))
    pairs = (blocks.select("weight", "same", "left", "right",
                           F.posexplode("left").alias("i", "product_a"))
             .select("weight", "product_a", F.explode(partners).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("weight").alias("invoices")))
    return (pairs.filter(F.col("invoices") >= min_invoices)
            .withColumn("support", F.col("invoices") / total))


def _dimension_items(clean: DataFrame, dims: list[str]) -> DataFrame:
    """One row per line and dimension: ``(dimension, item, sort_key, revenue)``.

    The rows are made inside the scan's stage and aggregated map-side right
    after, so the table is read once for all dimensions.
    """
    exprs = {
        "month": (F.col("year_month"), F.col("year_month")),
        "weekday": (F.col("weekday"), F.col("weekday")),
        "hour": (F.col("hour").cast("string"), F.lpad(F.col("hour").cast("string"), 2, "0")),
        "product": (F.col("description"), F.col("description")),
        "country": (F.col("country"), F.col("country")),
    }
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), exprs[d][0].alias("item"),
                                 exprs[d][1].alias("sort_key")) for d in dims])
    keep = ["revenue"] + (["description"] if "description" in clean.columns else [])
    return (clean.select(F.explode(entries).alias("e"), *keep)
            .select("e.dimension", "e.item", "e.sort_key", *keep)
            .filter(F.col("item").isNotNull()))


def business_overview(clean: DataFrame) -> DataFrame:
    """Revenue by month, weekday, hour and country in one long table, from one scan."""
    items = _dimension_items(clean, ["month", "weekday", "hour", "country"])
    return (items.groupBy(F.col("dimension").alias("report"), "item")
            .agg(F.sum("revenue").alias("revenue")))


def _best_item(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the item with the largest revenue; ties to the smallest sort key."""
    pick = F.min_by(F.struct("item", "revenue"),
                    F.struct((-F.col("revenue")).alias("r"), F.col("sort_key").alias("k")))
    return sums.groupBy(*keys).agg(pick.alias("best")).select(
        *keys, F.col("best.item").alias("item"), F.col("best.revenue").alias("revenue"))


def sales_highlights(clean: DataFrame) -> DataFrame:
    items = _dimension_items(clean, ["month", "weekday", "hour", "product", "country"])
    sums = items.groupBy("dimension", "item", "sort_key").agg(F.sum("revenue").alias("revenue"))
    return _best_item(sums, ["dimension"])


def product_highlights(clean: DataFrame) -> DataFrame:
    """For every description, its best month, weekday, hour and country by revenue."""
    items = _dimension_items(clean, ["month", "weekday", "hour", "country"])
    sums = (items.groupBy("description", "dimension", "item", "sort_key")
            .agg(F.sum("revenue").alias("revenue")))
    return _best_item(sums, ["description", "dimension"])


def product_kpis(clean: DataFrame, by: str = "description") -> DataFrame:
    return clean.groupBy(by).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.avg("price").alias("mean_price"),
        F.count_distinct("country").alias("countries"),
        F.count(F.lit(1)).alias("lines"))


def product_drilldown(clean: DataFrame, description: str | Column) -> DataFrame:
    """Revenue, units, mean price and countries of one description by month,
    weekday and country, plus a 'total' row."""
    target = description if isinstance(description, Column) else F.lit(description)
    lines = clean.filter(F.col("description") == target)
    views = F.array(
        F.struct(F.lit("month").alias("view"), F.col("year_month").alias("item")),
        F.struct(F.lit("weekday").alias("view"), F.col("weekday").alias("item")),
        F.struct(F.lit("country").alias("view"), F.col("country").alias("item")),
        F.struct(F.lit("total").alias("view"), F.lit("all").alias("item")))
    return (lines.select(F.explode(views).alias("v"), "revenue", "quantity", "price", "country")
            .filter(F.col("v.item").isNotNull())
            .groupBy(F.col("v.view").alias("view"), F.col("v.item").alias("item"))
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("quantity").alias("units"),
                 F.avg("price").alias("mean_price"),
                 F.count_distinct("country").alias("countries")))


def list_products(clean: DataFrame) -> DataFrame:
    """Distinct descriptions with the first line number carrying each (first-seen order)."""
    return clean.groupBy("description").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("lines"))


def product_monthly_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy("description", "year_month").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))


# DuckDB statements stating what each report returns, over the raw tables.

_CLEAN = f"WITH clean AS ({CLEAN_SALES_SQL})\n"

REVENUE_BY_MONTH_SQL = _CLEAN + "SELECT year_month, sum(revenue) AS revenue FROM clean GROUP BY year_month"

REVENUE_BY_WEEKDAY_SQL = _CLEAN + """
SELECT CAST(isodow(invoice_ts) - 1 AS INTEGER) AS weekday_index, weekday, sum(revenue) AS revenue
FROM clean GROUP BY 1, 2"""

REVENUE_BY_HOUR_SQL = _CLEAN + "SELECT hour, sum(revenue) AS revenue FROM clean GROUP BY hour"

REVENUE_BY_COUNTRY_SQL = _CLEAN + """
SELECT country, sum(revenue) AS revenue FROM clean WHERE country IS NOT NULL GROUP BY country"""

TOP_PRODUCTS_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description) AS INTEGER) AS rank, description, revenue
FROM (SELECT description, sum(revenue) AS revenue FROM clean GROUP BY description)
QUALIFY rank <= 10"""

BOTTOM_PRODUCTS_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY revenue, description) AS INTEGER) AS rank, description, revenue
FROM (SELECT description, sum(revenue) AS revenue FROM clean
      WHERE description <> 'Unknown' GROUP BY description)
QUALIFY rank <= 10"""

BOTTOM_COUNTRIES_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY revenue, country) AS INTEGER) AS rank, country, revenue
FROM (SELECT country, sum(revenue) AS revenue FROM clean WHERE country IS NOT NULL GROUP BY country)
QUALIFY rank <= 10"""

MOST_FREQUENT_PRODUCTS_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, description) AS INTEGER) AS rank, description, lines
FROM (SELECT description, count(*) AS lines FROM clean GROUP BY description)
QUALIFY rank <= 15"""

NEW_VS_RETURNING_SQL = _CLEAN + """
, per_customer AS (
  SELECT customer_id, count(DISTINCT invoice) AS invoices, sum(revenue) AS revenue
  FROM clean WHERE customer_id <> 'Unknown' GROUP BY customer_id),
per_class AS (
  SELECT CASE WHEN invoices = 1 THEN 'New Customers' ELSE 'Returning Customers' END AS customer_class,
         count(*) AS customers, sum(revenue) AS revenue
  FROM per_customer GROUP BY 1)
SELECT customer_class, customers, revenue, revenue / sum(revenue) OVER () * 100 AS share FROM per_class"""

AVERAGE_ORDER_VALUE_SQL = _CLEAN + """
SELECT year_month, count(*) AS orders, avg(order_value) AS avg_order_value
FROM (SELECT year_month, invoice, sum(revenue) AS order_value FROM clean
      WHERE invoice IS NOT NULL GROUP BY year_month, invoice)
GROUP BY year_month"""

BASKET_COOCCURRENCE_SQL = _CLEAN + """
, top AS (
  SELECT description FROM (SELECT description, count(*) AS lines FROM clean GROUP BY description)
  ORDER BY lines DESC, description LIMIT 15),
held AS (
  SELECT DISTINCT invoice, description FROM clean
  WHERE invoice IS NOT NULL AND description IN (SELECT description FROM top)),
pairs AS (
  SELECT a.description AS product_a, b.description AS product_b, count(*) AS invoices
  FROM held a JOIN held b ON a.invoice = b.invoice AND a.description <> b.description
  GROUP BY 1, 2)
SELECT ta.description AS product_a, tb.description AS product_b, coalesce(p.invoices, 0) AS invoices
FROM top ta CROSS JOIN top tb
LEFT JOIN pairs p ON p.product_a = ta.description AND p.product_b = tb.description"""

_ITEMS = """
, items AS (
  SELECT 'month' AS dimension, year_month AS item, year_month AS sort_key, revenue{extra} FROM clean
  UNION ALL SELECT 'weekday', weekday, weekday, revenue{extra} FROM clean
  UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), lpad(CAST(hour AS VARCHAR), 2, '0'), revenue{extra} FROM clean
  {product}
  UNION ALL SELECT 'country', country, country, revenue{extra} FROM clean WHERE country IS NOT NULL)
"""

SALES_HIGHLIGHTS_SQL = _CLEAN + _ITEMS.format(
    extra="", product="UNION ALL SELECT 'product', description, description, revenue FROM clean") + """
SELECT dimension, item, revenue FROM (
  SELECT dimension, item, sort_key, sum(revenue) AS revenue FROM items GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, sort_key) = 1"""

PRODUCT_HIGHLIGHTS_SQL = _CLEAN + _ITEMS.format(extra=", description", product="") + """
SELECT description, dimension, item, revenue FROM (
  SELECT description, dimension, item, sort_key, sum(revenue) AS revenue FROM items GROUP BY 1, 2, 3, 4)
QUALIFY row_number() OVER (PARTITION BY description, dimension ORDER BY revenue DESC, sort_key) = 1"""

BUSINESS_OVERVIEW_SQL = _CLEAN + _ITEMS.format(extra="", product="") + """
SELECT dimension AS report, item, sum(revenue) AS revenue FROM items GROUP BY 1, 2"""

PRODUCT_KPIS_SQL = _CLEAN + """
SELECT description, sum(revenue) AS revenue, sum(quantity) AS units, avg(price) AS mean_price,
       count(DISTINCT country) AS countries, count(*) AS lines
FROM clean GROUP BY description"""

PRODUCT_DRILLDOWN_SQL = _CLEAN + """
, chosen AS (
  SELECT description FROM (SELECT description, sum(revenue) AS revenue FROM clean GROUP BY description)
  ORDER BY revenue DESC, description LIMIT 1),
lines AS (SELECT * FROM clean WHERE description = (SELECT description FROM chosen)),
views AS (
  SELECT 'month' AS view, year_month AS item, revenue, quantity, price, country FROM lines
  UNION ALL SELECT 'weekday', weekday, revenue, quantity, price, country FROM lines
  UNION ALL SELECT 'country', country, revenue, quantity, price, country FROM lines WHERE country IS NOT NULL
  UNION ALL SELECT 'total', 'all', revenue, quantity, price, country FROM lines)
SELECT view, item, sum(revenue) AS revenue, sum(quantity) AS units, avg(price) AS mean_price,
       count(DISTINCT country) AS countries
FROM views GROUP BY 1, 2"""

LIST_PRODUCTS_SQL = _CLEAN + """
SELECT description, min(line_no) AS first_line_no, count(*) AS lines FROM clean GROUP BY description"""

PRODUCT_MONTHLY_REVENUE_SQL = _CLEAN + """
SELECT description, year_month, sum(revenue) AS revenue, sum(quantity) AS units
FROM clean GROUP BY description, year_month"""

BASKET_PAIRS_ALL_SQL = _CLEAN + """
, held AS (SELECT DISTINCT invoice, stock_code FROM clean
           WHERE invoice IS NOT NULL AND stock_code IS NOT NULL),
pairs AS (SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS invoices
          FROM held a JOIN held b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
          GROUP BY 1, 2)
SELECT product_a, product_b, invoices,
       invoices / (SELECT count(DISTINCT invoice) FROM held) AS support
FROM pairs WHERE invoices >= 20"""

"""Cleaning raw invoice lines into sales lines.

The steps run in a fixed order, and the order matters: lines with
unparseable dates go first; then non-positive and missing amounts; then
outliers by interquartile fences, quantity first and price over the lines
the quantity fence kept; then missing customers and descriptions are filled
from the surviving lines only; finally revenue and time parts are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tillwise.functions.numbers import is_positive
from tillwise.functions.selection import order_statistics
from tillwise.functions.timestamps import parse_sales_timestamp, weekday_name
from tillwise.session import checkpoint_dir

UNKNOWN = "Unknown"

#: Columns of a clean sales line, in order.
CLEAN_COLUMNS = ["line_no", "invoice", "stock_code", "description", "quantity",
                 "invoice_ts", "price", "customer_id", "country", "revenue",
                 "year_month", "weekday", "hour"]


def parse_timestamps(lines: DataFrame, text_col: str = "invoice_date",
                     out: str = "invoice_ts") -> DataFrame:
    """Add the parsed sale time and a ``valid`` flag that is true when it parsed."""
    return (lines.withColumn(out, parse_sales_timestamp(F.col(text_col)))
            .withColumn("valid", F.col(out).isNotNull()))


def drop_invalid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0; null, NaN, zero and negatives drop."""
    return lines.filter(is_positive(F.col("quantity")) & is_positive(F.col("price")))


def fence_bounds(df: DataFrame, column: str, whisker: float = 1.5,
                 weight: str | None = None) -> tuple[float | None, float | None]:
    """Lower and upper fence of ``column`` from its exact quartiles; both None without values.

    The k-th quartile lies at place k(n-1)/4, counted from 0, interpolated
    between the two values next to it. With ``weight``, each row stands for
    that many values (a histogram).
    """
    parts = []

    def neighbours(n: int) -> list[int]:
        parts.extend(k * (n - 1) % 4 / 4 for k in (1, 3))
        return [place for k in (1, 3) for place in (k * (n - 1) // 4, (k * (n - 1) + 3) // 4)]

    found = order_statistics(df, [column], neighbours, weight)[column]
    if not found:
        return None, None
    q1, q3 = (left if left == right else (1 - part) * left + part * right
              for part, left, right in zip(parts, found[::2], found[1::2]))
    return q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)


def histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows (``lines``) per distinct combination of ``columns``, checkpointed to be read several times."""
    checkpoint_dir(df.sparkSession)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("lines")).checkpoint()


def bounds_in_turn(hist: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> list[tuple]:
    """Fences of each column of a histogram, over the rows that those before it keep."""
    bounds = []
    for column in columns:
        bounds.append(fence_bounds(hist, column, whisker, "lines"))
        hist = hist.filter(between_bounds(column, bounds[-1]))
    return bounds


def amount_bounds(valid: DataFrame, key: Sequence[str] = ("line_no",)) -> list[tuple]:
    """The fences of quantity, and those of price over the lines that the first ones keep.

    Each line counts once however often it was delivered. Both fences are read
    from a small histogram, without scanning the lines again.
    """
    amounts = ["quantity", "price"]
    return bounds_in_turn(histogram(valid.select(*key, *amounts).distinct(), amounts), amounts)


def between_bounds(column: str, bounds: tuple[float | None, float | None]) -> Column:
    """Inclusive range test against literal fences; no fences (empty input) keeps nothing."""
    lower, upper = bounds
    if lower is None or upper is None:
        return F.lit(False)
    return (F.col(column) >= F.lit(float(lower))) & (F.col(column) <= F.lit(float(upper)))


def drop_iqr_outliers(df: DataFrame, columns: tuple[str, ...] = ("quantity", "price"),
                      whisker: float = 1.5) -> DataFrame:
    """Fence each column in turn, each over the rows the previous fence kept.

    All fences come from one histogram and enter the plan as literals, which
    Parquet scans can use to skip row groups.
    """
    for column, bounds in zip(columns, bounds_in_turn(histogram(df, columns), columns, whisker)):
        df = df.filter(between_bounds(column, bounds))
    return df


def fill_customer(df: DataFrame) -> DataFrame:
    return df.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(UNKNOWN)))


def description_fills(df: DataFrame, key: Sequence[str] = ("line_no",)) -> DataFrame:
    """Per stock code (null codes together), the description of its latest described line."""
    place = F.col(key[0]) if len(key) == 1 else F.struct(*key)
    # The last line of each description first: few rows are left for max_by, which must sort.
    return (df.filter(F.col("description").isNotNull())
            .groupBy("stock_code", "description").agg(F.max(place).alias("_place"))
            .groupBy("stock_code")
            .agg(F.max_by("description", "_place").alias("_fill")))


def fill_description(df: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Fill a null description from the product's last described line, else 'Unknown'.

    ``fills`` may give the table of :func:`description_fills`, which is
    otherwise taken from ``df``. It has one row per product; adaptive execution broadcasts it
    when its measured size allows and otherwise shuffles both sides, splitting
    a hot product's partition.
    """
    fills = (description_fills(df) if fills is None else fills).withColumnRenamed("stock_code", "_code")
    joined = df.join(fills, df["stock_code"].eqNullSafe(fills["_code"]), "left")
    return (joined.withColumn("description",
                              F.coalesce(F.col("description"), F.col("_fill"), F.lit(UNKNOWN)))
            .drop("_code", "_fill"))


def add_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("quantity") * F.col("price"))


def add_time_parts(df: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    return (df.withColumn("year_month", F.date_format(F.col(ts), "yyyy-MM"))
            .withColumn("weekday", weekday_name(F.col(ts)))
            .withColumn("hour", F.hour(F.col(ts)).cast("int")))


def select_products(df: DataFrame, products: DataFrame | list[str], by: str = "description") -> DataFrame:
    """Lines whose ``by`` value is one of ``products`` (exact match).

    A list is matched with ``isin``; a table of values (one column named
    ``by``) with a semi join, so the selection can be as large as the data.
    """
    if isinstance(products, list):
        return df.filter(F.col(by).isin(products))
    return df.join(products.select(by).distinct(), by, "left_semi")


def unparseable_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside because their date text is not a valid sale time."""
    return parse_timestamps(lines).filter(~F.col("valid")).drop("valid", "invoice_ts")


def clean_sales(lines: DataFrame, key: Sequence[str] = ("line_no",)) -> DataFrame:
    """Clean sales lines from raw lines; copies of a line (same ``line_no``) count once.

    The full rows are de-duplicated once, after every filter, so only
    surviving lines are shuffled. The fences are computed first, from a
    histogram of distinct ``(quantity, price)`` pairs over de-duplicated
    lines, and enter the plan as literal bounds. Description fills read the fenced rows with
    their copies: identical copies cannot change a product's latest described
    line, so no de-duplication is needed there.

    ``lines`` may lack any of invoice, stock code, description, customer and
    country; the result then lacks them too, and no work is done for them.

    ``key`` names the columns that tell lines apart and put them in order, for
    lines from several files whose numbers start anew; they come first in the result.
    """
    parsed = parse_timestamps(lines).filter(F.col("valid")).drop("valid", "invoice_date")
    valid = drop_invalid_lines(parsed)
    q_bounds, p_bounds = amount_bounds(valid, key)
    kept = valid.filter(between_bounds("quantity", q_bounds) & between_bounds("price", p_bounds))
    return finish_lines(kept.distinct(), kept, key)


def finish_lines(rows: DataFrame, kept: DataFrame | None = None, key: Sequence[str] = ("line_no",)) -> DataFrame:
    """Fill and extend the lines ``rows`` that have passed all filters.

    Descriptions are filled from ``kept``, all such lines, which may hold copies; without it, they stay.
    """
    if "customer_id" in rows.columns:
        rows = fill_customer(rows)
    if kept is not None and "description" in rows.columns:
        rows = fill_description(rows, description_fills(kept, key))
    clean = add_time_parts(add_revenue(rows))
    return clean.select(*key, *(name for name in CLEAN_COLUMNS if name in clean.columns and name not in key))


#: What can become of a raw line, in the order of the cleaning steps.
OUTCOMES = ["repeated", "invalid date", "not a sale", "quantity outlier", "price outlier", "kept"]


def cleaning_losses(lines: DataFrame) -> DataFrame:
    """Raw lines and their revenue by the cleaning step that takes them out, or 'kept'.

    Each further copy of a line counts as repeated. All outcomes are listed; a
    missing or NaN amount brings no revenue.
    """
    # Copies meet first: counting before the shuffle would hold a task's whole input in memory.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen = parse_timestamps(lines.select("line_no", "invoice_date", "quantity", "price").repartition(parts, "line_no")
                            .groupBy("line_no", "invoice_date", "quantity", "price")
                            .agg((F.count(F.lit(1)) - 1).alias("copies")))
    sale = F.coalesce(is_positive(F.col("quantity")) & is_positive(F.col("price")), F.lit(False))
    q_bounds, p_bounds = amount_bounds(seen.filter(F.col("valid") & sale))
    step = (F.when(~F.col("valid"), 2).when(~sale, 3).when(~between_bounds("quantity", q_bounds), 4)
            .when(~between_bounds("price", p_bounds), 5).otherwise(6))
    revenue = F.coalesce(F.nanvl(F.col("quantity") * F.col("price"), F.lit(0.0)), F.lit(0.0))
    sums = seen.withColumn("revenue", revenue).groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.sum("copies").alias("copies"),
        F.sum(F.col("revenue") * F.col("copies")).alias("copied"))
    counted = sums.select(F.inline(F.array(
        F.struct("step", "lines", "revenue"),
        F.struct(F.lit(1).alias("step"), F.col("copies").alias("lines"), F.col("copied").alias("revenue")))))
    listed = lines.sparkSession.createDataFrame(list(enumerate(OUTCOMES, 1)), "step int, outcome string")
    return listed.join(counted, "step", "left").groupBy("step", "outcome").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


# DuckDB statements over the raw tables stating what the cleaning returns.
# Later statements reuse them as common table expressions.

DISTINCT_LINES_SQL = "SELECT DISTINCT ON (line_no) * FROM invoice_lines"

PARSED_LINES_SQL = f"""
SELECT *, CASE
    WHEN regexp_full_match(invoice_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
      THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(invoice_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
      THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
  END AS invoice_ts
FROM ({DISTINCT_LINES_SQL})
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT line_no, invoice_date, invoice_ts, invoice_ts IS NOT NULL AS valid
FROM ({PARSED_LINES_SQL})
"""

DROP_INVALID_LINES_SQL = f"""
SELECT * FROM ({DISTINCT_LINES_SQL})
WHERE quantity > 0 AND price > 0 AND (isfinite(price) OR isinf(price))
"""

IQR_KEPT_SQL_TEMPLATE = """
WITH valid AS ({source}),
qf AS (SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM valid),
qkept AS (
  SELECT valid.* FROM valid, qf
  WHERE valid.quantity BETWEEN qf.q1 - 1.5 * (qf.q3 - qf.q1) AND qf.q3 + 1.5 * (qf.q3 - qf.q1)),
pf AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM qkept)
SELECT qkept.* FROM qkept, pf
WHERE qkept.price BETWEEN pf.q1 - 1.5 * (pf.q3 - pf.q1) AND pf.q3 + 1.5 * (pf.q3 - pf.q1)
"""

DROP_IQR_OUTLIERS_SQL = "SELECT line_no, quantity, price FROM (" + IQR_KEPT_SQL_TEMPLATE.format(
    source=DROP_INVALID_LINES_SQL) + ")"

FILL_DESCRIPTION_SQL = f"""
WITH lines AS ({DISTINCT_LINES_SQL}),
fills AS (
  SELECT stock_code, arg_max(description, line_no) AS fill
  FROM lines WHERE description IS NOT NULL GROUP BY stock_code)
SELECT l.line_no, l.stock_code, coalesce(l.description, f.fill, 'Unknown') AS description
FROM lines l LEFT JOIN fills f ON l.stock_code IS NOT DISTINCT FROM f.stock_code
"""

CLEAN_SALES_SQL = f"""
WITH kept AS ({IQR_KEPT_SQL_TEMPLATE.format(source=f'''
  SELECT * FROM ({PARSED_LINES_SQL})
  WHERE invoice_ts IS NOT NULL AND quantity > 0 AND price > 0 AND (isfinite(price) OR isinf(price))''')}),
fills AS (
  SELECT stock_code, arg_max(description, line_no) AS fill
  FROM kept WHERE description IS NOT NULL GROUP BY stock_code)
SELECT k.line_no, k.invoice, k.stock_code,
       coalesce(k.description, f.fill, 'Unknown') AS description,
       k.quantity, k.invoice_ts, k.price,
       coalesce(k.customer_id, 'Unknown') AS customer_id, k.country,
       k.quantity * k.price AS revenue,
       strftime(k.invoice_ts, '%Y-%m') AS year_month,
       dayname(k.invoice_ts) AS weekday,
       CAST(hour(k.invoice_ts) AS INTEGER) AS hour
FROM kept k LEFT JOIN fills f ON k.stock_code IS NOT DISTINCT FROM f.stock_code
"""

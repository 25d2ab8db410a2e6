"""Streaming ingest of invoice lines, the segment feed and competitor quotes.

Each job reads its source folder as a file stream and handles every
micro-batch with ``foreachBatch``:

* rows of the batch go to a folder named after the batch id, overwritten if
  the batch runs again, so a restart after a failure never repeats a row and
  the checkpoint's source log guarantees none is skipped;
* each batch also stores its partial sums per day (and per invoice, product or
  segment) by month. The running tables are combined from those sums, for the
  months the batch touched, and written with dynamic partition overwrite. No
  stored line is read again, late rows update their own day exactly, and
  distinct counts stay exact without keeping sets in streaming state.

Invoice lines that come again are told by their ``line_no``: copies within a
batch are dropped, and so are lines that an earlier batch has stored. The stored
tables are the only memory of them, so no state grows with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillwise.functions.numbers import is_positive
from tillwise.functions.timestamps import parse_feed_day, parse_sales_timestamp
from tillwise.operators.cleaning import unparseable_lines
from tillwise.sources.feeds import PRICE_COLUMNS
from tillwise.sources.tables import distinct_lines

RAW_LINE_SCHEMA = ("line_no bigint, invoice string, stock_code string, description string, "
                   "quantity bigint, invoice_date string, price double, customer_id string, "
                   "country string")
SEGMENT_ROW_SCHEMA = "feed_ts timestamp_ntz, segment string, quantity bigint"
QUOTE_SCHEMA = ("stock_code string, quote_date string, our_price double, competitor_a double, "
                "competitor_b double, competitor_c double")

#: Columns of the stored tables, beside their month.
VALID_SCHEMA = ("line_no bigint, invoice string, stock_code string, description string, quantity bigint, "
                "invoice_ts timestamp_ntz, price double, customer_id string, country string, revenue double, "
                "sale_date date, batch_id bigint")
QUOTE_ROW_SCHEMA = ("stock_code string, quote_day date, our_price double, competitor_a double, "
                    "competitor_b double, competitor_c double")
REVENUE_SCHEMA = "date date, revenue double, lines bigint, invoices bigint"
UNITS_SCHEMA = "stock_code string, date date, units bigint, lines bigint, mean_price double"
DEMAND_SCHEMA = "date date, segment string, quantity bigint"

VALID_COLUMNS = ["line_no", "invoice", "stock_code", "description", "quantity", "invoice_ts",
                 "price", "customer_id", "country", "revenue"]


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _dynamic_overwrite(df: DataFrame, path: str, day: str) -> None:
    """Replace only the month partitions present in ``df``; large months are split over tasks."""
    with_month = df.withColumn("month", _month(F.col(day)))
    (with_month.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def _store(df: DataFrame, path: str, day: str) -> None:
    """Write a batch's sums partitioned by month; large months are split over tasks."""
    with_month = df.withColumn("month", _month(F.col(day)))
    with_month.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows stored under a folder; none if all batches so far were empty."""
    return spark.read.schema(f"{schema}, month string").parquet(path)


def _touched(stored: DataFrame, batch_id: int) -> DataFrame:
    """Stored rows of the months the batch wrote to (pruned by the month partitions)."""
    months = stored.filter(F.col("batch_id") == batch_id).select("month").distinct()
    return stored.join(months, "month", "left_semi")


def _update(spark: SparkSession, base: str, table: str, batch_id: int, parts: DataFrame, combine,
            day: str = "date") -> None:
    """Store a batch's partial sums and combine those of the months it touched into ``table``."""
    _store(parts, _batch_folder(base, f"{table}_parts", batch_id), day)
    fields = ", ".join(f"{name} {kind}" for name, kind in parts.dtypes)
    stored = _read(spark, f"{base}/{table}_parts", f"{fields}, batch_id bigint")
    _dynamic_overwrite(combine(_touched(stored, batch_id)), f"{base}/{table}", day)


def _new_lines(lines: DataFrame, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Those of the batch's ``lines`` whose number no earlier batch has stored under ``path``."""
    if batch_id == 0:
        return lines
    first, last = batch.agg(F.min("line_no"), F.max("line_no")).first()
    # Numbers rise from one delivery to the next, so few stored files hold any of this range.
    earlier = _read(lines.sparkSession, path, "line_no bigint, batch_id bigint").where(
        (F.col("batch_id") < batch_id) & F.col("line_no").between(F.lit(first), F.lit(last)))
    if earlier.isEmpty():  # The usual case: a join would shuffle the whole batch for nothing.
        return lines
    return lines.join(earlier.select("line_no"), "line_no", "left_anti")


def _batch_folder(base: str, name: str, batch_id: int) -> str:
    return f"{base}/{name}/batch_id={batch_id}"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, keep: bool = True):
    def kept(batch: DataFrame, batch_id: int) -> None:
        """Read the batch once for all its tables."""
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(kept if keep else handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def valid_line_columns(lines: DataFrame) -> DataFrame:
    """Valid lines with their sale time, filled customer and revenue (no fences, no fills)."""
    parsed = lines.withColumn("invoice_ts", parse_sales_timestamp(F.col("invoice_date")))
    valid = parsed.filter(F.col("invoice_ts").isNotNull()
                          & is_positive(F.col("quantity")) & is_positive(F.col("price")))
    return valid.select(
        "line_no", "invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
        F.coalesce(F.col("customer_id"), F.lit("Unknown")).alias("customer_id"), "country",
        (F.col("quantity") * F.col("price")).alias("revenue"),
        F.to_date("invoice_ts").alias("sale_date"))


def invoice_days(valid: DataFrame) -> DataFrame:
    return valid.groupBy(F.col("sale_date").alias("date"), "invoice").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def revenue_by_day(parts: DataFrame) -> DataFrame:
    """Daily revenue, lines and invoices from the sums of :func:`invoice_days`."""
    return parts.groupBy("date").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"),
        F.count_distinct("invoice").alias("invoices"))


def product_days(valid: DataFrame) -> DataFrame:
    return (valid.filter(F.col("stock_code").isNotNull())
            .groupBy("stock_code", F.col("sale_date").alias("date"))
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
                 F.sum("price").alias("prices")))


def product_daily_units(parts: DataFrame) -> DataFrame:
    """Daily units, lines and mean price per product from the sums of :func:`product_days`."""
    return parts.groupBy("stock_code", "date").agg(
        F.sum("units").alias("units"), F.sum("lines").alias("lines"),
        (F.sum("prices") / F.sum("lines")).alias("mean_price"))


def run_sales_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str | None = None,
                     max_files_per_trigger: int = 64, available_now: bool = True):
    """Stream invoice lines from ``source`` (a folder or glob of Parquet files) into ``out_dir``.

    Writes ``valid_lines`` and ``unparseable_lines`` (per batch) and keeps
    ``revenue_by_day`` and ``product_daily_units`` (per date partition) up to
    date. Returns the started query; with ``available_now`` it stops once
    every file present at start is processed.
    """
    base = out_dir.rstrip("/")
    lines = (spark.readStream.schema(RAW_LINE_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected = _new_lines(unparseable_lines(batch).distinct(), batch, f"{base}/unparseable_lines", batch_id)
        rejected.write.mode("overwrite").parquet(_batch_folder(base, "unparseable_lines", batch_id))
        new = _new_lines(valid_line_columns(distinct_lines(batch)), batch, f"{base}/valid_lines", batch_id)
        # Reports read the daily sums by month; lines stay as they arrive, without a shuffle.
        new.write.mode("overwrite").parquet(_batch_folder(base, "valid_lines", batch_id))
        valid = _read(spark, _batch_folder(base, "valid_lines", batch_id), VALID_SCHEMA)
        _update(spark, base, "revenue_by_day", batch_id, invoice_days(valid), revenue_by_day)
        _update(spark, base, "product_daily_units", batch_id, product_days(valid), product_daily_units)

    return _start(lines, handle, checkpoint or f"{base}/_checkpoint", available_now, keep=False)


def segment_day_sums(rows: DataFrame) -> DataFrame:
    """Units per day and segment, of feed rows or of such sums."""
    return (rows.filter(F.col("date").isNotNull() & F.col("segment").isNotNull())
            .groupBy("date", "segment")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))


def run_segment_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str | None = None,
                       max_files_per_trigger: int = 64, available_now: bool = True):
    """Stream segment-feed rows; keep daily units per segment name in ``segment_demand``."""
    base = out_dir.rstrip("/")
    rows = (spark.readStream.schema(SEGMENT_ROW_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(F.to_date("feed_ts").alias("date"), "segment", "quantity")
        _update(spark, base, "segment_demand", batch_id, segment_day_sums(dated), segment_day_sums)

    return _start(rows, handle, checkpoint or f"{base}/_checkpoint", available_now)


def quote_days(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("stock_code", "quote_day").agg(
        *[F.sum(c).alias(c) for c in PRICE_COLUMNS], *[F.count(c).alias(f"{c}_quotes") for c in PRICE_COLUMNS])


def quote_day_means(parts: DataFrame) -> DataFrame:
    """Mean prices per product and day from the sums of :func:`quote_days`."""
    return parts.groupBy("stock_code", "quote_day").agg(
        *[F.try_divide(F.sum(c), F.sum(f"{c}_quotes")).alias(c) for c in PRICE_COLUMNS])


def run_competitor_stream(spark: SparkSession, source: str, out_dir: str,
                          checkpoint: str | None = None, max_files_per_trigger: int = 64,
                          available_now: bool = True):
    """Stream competitor quotes; keep daily means per product in ``competitor_daily``."""
    base = out_dir.rstrip("/")
    quotes = (spark.readStream.schema(QUOTE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select("stock_code", parse_feed_day(F.col("quote_date")).alias("quote_day"),
                             "our_price", "competitor_a", "competitor_b", "competitor_c")
        _update(spark, base, "competitor_daily", batch_id,
                quote_days(typed.filter(F.col("quote_day").isNotNull())), quote_day_means, "quote_day")

    return _start(quotes, handle, checkpoint or f"{base}/_checkpoint", available_now)


def read_valid_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir.rstrip('/')}/valid_lines", VALID_SCHEMA).select(*VALID_COLUMNS)


def read_revenue_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir.rstrip('/')}/revenue_by_day", REVENUE_SCHEMA).select(
        F.col("date").cast("date"), "revenue", "lines", "invoices")


def read_product_daily_units(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir.rstrip('/')}/product_daily_units", UNITS_SCHEMA).select(
        "stock_code", F.col("date").cast("date"), "units", "lines", "mean_price")


def read_segment_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir.rstrip('/')}/segment_demand", DEMAND_SCHEMA).select(
        F.col("date").cast("date"), "segment", F.col("quantity").cast("long"))


def read_competitor_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir.rstrip('/')}/competitor_daily", QUOTE_ROW_SCHEMA).select(
        "stock_code", F.col("quote_day").cast("date"), "our_price", "competitor_a",
        "competitor_b", "competitor_c")


# DuckDB statements stating the final tables of the streams (whole table at once).

STREAM_VALID_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (line_no) * FROM invoice_lines),
p AS (SELECT *, CASE
    WHEN regexp_full_match(invoice_date, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}')
      THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(invoice_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_ts FROM l)
SELECT line_no, invoice, stock_code, description, quantity, invoice_ts, price,
       coalesce(customer_id, 'Unknown') AS customer_id, country, quantity * price AS revenue
FROM p WHERE invoice_ts IS NOT NULL AND quantity > 0 AND price > 0 AND (isfinite(price) OR isinf(price))
"""

STREAM_REVENUE_BY_DAY_SQL = f"""
SELECT CAST(invoice_ts AS DATE) AS date, sum(revenue) AS revenue, count(*) AS lines,
       count(DISTINCT invoice) AS invoices
FROM ({STREAM_VALID_LINES_SQL}) GROUP BY 1
"""

STREAM_PRODUCT_DAILY_UNITS_SQL = f"""
SELECT stock_code, CAST(invoice_ts AS DATE) AS date, sum(quantity) AS units, count(*) AS lines,
       avg(price) AS mean_price
FROM ({STREAM_VALID_LINES_SQL}) WHERE stock_code IS NOT NULL GROUP BY 1, 2
"""

STREAM_SEGMENT_DEMAND_SQL = """
SELECT CAST(feed_ts AS DATE) AS date, segment, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM segment_feed WHERE feed_ts IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2
"""

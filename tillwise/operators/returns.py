"""Cancellations set against the sales that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillwise.functions.numbers import is_positive
from tillwise.llm import bloom
from tillwise.operators.cleaning import parse_timestamps
from tillwise.session import checkpoint_dir

PAIR = ["customer_id", "stock_code"]


def sold_and_cancelled(lines: DataFrame) -> DataFrame:
    """The raw lines that sell or cancel units, told apart by ``cancelled``.

    Cancellations have an invoice starting with ``C`` and a negative quantity.
    Both need a valid date, a stock code and a positive price.
    """
    cancelled = F.coalesce(F.col("invoice").startswith("C"), F.lit(False))
    return (parse_timestamps(lines).withColumn("cancelled", cancelled)
            .filter(F.col("valid") & F.col("stock_code").isNotNull() & is_positive(F.col("price")))
            .filter(F.when(F.col("cancelled"), F.col("quantity") < 0).otherwise(F.col("quantity") > 0)).drop("valid"))


def match_returns(moves: DataFrame) -> DataFrame:
    """Add ``matched``: the units of a sale that came back, or of a cancellation that a sale covers.

    A cancellation takes units back from the customer's latest earlier sales of
    the product first. So a customer's units of a product behave like a stack,
    and its height over time (the running sum of quantities) says it all: a sale
    has lost what the height later falls below its own top, and a cancellation
    is uncovered as far as it brings the sum to a new low below zero.

    Sums and lows are taken within days and then over the days of each customer
    and product, so a wholesale account's lines spread over many tasks. Lines
    without a customer match nothing, nor do those of a customer who never
    cancelled the product. A Bloom filter of the cancelled pairs leaves these,
    most of all lines, where they are.
    """
    checkpoint_dir(moves.sparkSession)
    moves = moves.withColumn("_day", F.to_date("invoice_ts"))
    cancelled = (moves.filter(F.col("cancelled") & F.col("customer_id").isNotNull())
                 .select(F.xxhash64(*PAIR)).distinct().checkpoint())
    marked = bloom.with_filter(moves, cancelled, "_cancelled")
    open_to_match = F.col("customer_id").isNotNull() & F.expr(
        bloom.might_contain("_cancelled", f"xxhash64({', '.join(PAIR)})"))
    known, day = marked.filter(open_to_match).drop("_cancelled").checkpoint(), Window.partitionBy(*PAIR, "_day")
    order = [F.col("invoice_ts"), F.col("cancelled"), F.col("line_no")]
    onward = day.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = day.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    backward = day.orderBy(*(column.desc() for column in order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = known.withColumn("_height", F.sum("quantity").over(onward))

    days_before = Window.partitionBy(*PAIR).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days_after = Window.partitionBy(*PAIR).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (heights.groupBy(*PAIR, "_day").agg(F.sum("quantity").alias("_change"), F.min("_height").alias("_low"))
            .withColumn("_start", F.coalesce(F.sum("_change").over(days_before), F.lit(0)))
            .withColumn("_low", F.col("_start") + F.col("_low"))
            .select(*PAIR, "_day", "_start", F.least(F.lit(0), F.min("_low").over(days_before)).alias("_low_before"),
                    F.min("_low").over(days_after).alias("_low_after")))

    height = F.col("_start") + F.col("_height")
    low_before = F.least("_low_before", F.col("_start") + F.col("_earlier_low"))
    low_after = F.least("_low_after", F.col("_start") + F.col("_later_low"))
    matched = (F.when(F.col("cancelled"), -F.col("quantity") - F.greatest(F.lit(0), low_before - height))
               .otherwise(F.least("quantity", height - low_after)))
    settled = (heights.withColumn("_earlier_low", F.min("_height").over(earlier))
               .withColumn("_later_low", F.min("_height").over(backward))
               .join(days, [*PAIR, "_day"]).withColumn("matched", matched))
    others = marked.filter(~open_to_match).drop("_cancelled").withColumn("matched", F.lit(0).cast("long"))
    return settled.select(others.columns).union(others).drop("_day")


def net_sales(settled: DataFrame) -> DataFrame:
    """Each sale with the units taken back from it and what the customer kept, at the sale's own price."""
    kept = F.col("quantity") - F.col("matched")
    return settled.filter(~F.col("cancelled")).select(
        "line_no", "invoice", "stock_code", "customer_id", "invoice_ts", "quantity", "price",
        F.col("matched").alias("returned"), kept.alias("net_quantity"), (kept * F.col("price")).alias("net_revenue"))


def unmatched_cancellations(settled: DataFrame) -> DataFrame:
    """Cancellations that no sale covers in full, and how many units remain."""
    left = -F.col("quantity") - F.col("matched")
    return settled.filter(F.col("cancelled") & (left > 0)).select(
        "line_no", "invoice", "stock_code", "customer_id", "invoice_ts", "quantity", "price", left.alias("unmatched"))

"""Readers for the competitor price feed, the segment feed and the holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillwise.functions.timestamps import parse_feed_day

PRICE_COLUMNS = ["our_price", "competitor_a", "competitor_b", "competitor_c"]


def read_competitor_feed(quotes: DataFrame, date_col: str | None = None) -> DataFrame:
    """Typed competitor quotes: ``quote_day`` parsed from the date text, undated rows kept.

    The date column may be named ``quote_date``, ``Date`` or ``InvoiceDate``;
    a feed without a product column quotes for the whole shop (null code).
    """
    if date_col is None:
        date_col = next(c for c in ("quote_date", "Date", "InvoiceDate") if c in quotes.columns)
    code = F.col("stock_code") if "stock_code" in quotes.columns else F.lit(None).cast("string")
    prices = [F.col(c).cast("double").alias(c.lower()) for c in quotes.columns
              if c.lower() in PRICE_COLUMNS]
    return quotes.select(code.alias("stock_code"),
                         parse_feed_day(F.col(date_col).cast("string")).alias("quote_day"),
                         *prices)


def read_segment_feed(rows: DataFrame) -> DataFrame:
    """Units per segment with the calendar day of the sale time; names are kept exactly."""
    ts = "feed_ts" if "feed_ts" in rows.columns else "InvoiceDate"
    segment = "segment" if "segment" in rows.columns else "Segment"
    quantity = "quantity" if "quantity" in rows.columns else "Quantity"
    return rows.select(F.to_date(F.col(ts)).alias("feed_day"),
                       F.col(segment).alias("segment"),
                       F.col(quantity).cast("long").alias("quantity"))


def nationwide_holidays(holidays: DataFrame) -> DataFrame:
    """Distinct dates with a holiday observed everywhere (null region)."""
    return (holidays.filter(F.col("region").isNull() & F.col("holiday_date").isNotNull())
            .select(F.col("holiday_date").alias("date")).distinct())

"""Numeric helpers: half-to-even rounding and NaN-safe positivity."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even, on the binary value.

    ``x * 10**places`` is rounded with ``rint``, as array libraries do, so a
    value such as 2.675 (stored just below the half) rounds down.
    """
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def is_positive(col: Column) -> Column:
    """True when the value is a number above zero; null and NaN give false.

    Spark orders NaN above every number, so ``NaN > 0`` alone would be true.
    """
    return F.coalesce((col > 0) & ~F.isnan(col.cast("double")), F.lit(False))

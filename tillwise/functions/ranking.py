"""Exact global ranks without moving every row into one task.

A window with an ``orderBy`` and no ``partitionBy`` sorts the whole table in
a single task. Here the table is range-partitioned on the ordering columns
(Spark samples the keys to pick balanced boundaries), each range computes a
running sum locally, and each range's offset comes from a table with one row
per range. Equal ordering keys always land in one range, so ties see the
same offsets however many ranges there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwise.session import checkpoint_dir


def exclusive_prefix_sum(df: DataFrame, order_by: list[str], weight: str,
                         out: str, total: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row.

    With ``total``, also add the sum of ``weight`` over the whole table.
    Rows are ordered by ``order_by``; when that order has ties, tied rows are
    ordered arbitrarily among themselves, so callers pass a unique key (or
    pre-aggregate ties into one weighted row).

    The ranged table is checkpointed to the session's shared checkpoint
    folder, so the local sums and the per-range totals read one fixed set of
    range boundaries, and a lost executor cannot re-split the ranges.
    """
    spark = df.sparkSession
    # Without a fixed count, adaptive execution sizes the ranges by bytes;
    # it only merges neighbouring ranges, so the order across ranges holds.
    ranged_input = (df.repartitionByRange(partitions, *order_by) if partitions
                    else df.repartitionByRange(*order_by))
    local_frame = (Window.partitionBy("_range").orderBy(*order_by)
                   .rowsBetween(Window.unboundedPreceding, -1))
    ranged = (ranged_input
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_local", F.coalesce(F.sum(weight).over(local_frame), F.lit(0))))
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    # One row per range: bounded by the number of ranges, so broadcasting it is safe.
    offsets = (ranged.groupBy("_range").agg(F.sum(weight).alias("_total"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_total").over(Window.orderBy("_range").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_all", F.sum("_total").over(Window.partitionBy()))
               .select("_range", "_offset", "_all"))
    out_df = (ranged.join(F.broadcast(offsets), "_range")
              .withColumn(out, F.col("_offset") + F.col("_local")))
    if total:
        out_df = out_df.withColumn(total, F.col("_all"))
    return out_df.drop("_range", "_local", "_offset", "_all")


def grouped_prefix_sum(df: DataFrame, by: list[str], order_by: list[str], weight: str,
                       out: str, total: str) -> DataFrame:
    """Like :func:`exclusive_prefix_sum`, restarted within each group of ``by``.

    ``total`` receives the group's summed weight. Groups are ranked in one
    pass ordered by ``by + order_by``; each group's start is its smallest
    prefix, taken from a table with one row per group.
    """
    ranked = exclusive_prefix_sum(df, by + order_by, weight, "_prefix", total="_grand")
    if not by:
        return (ranked.withColumnRenamed("_prefix", out).withColumnRenamed("_grand", total))
    starts = ranked.groupBy(*by).agg(F.min("_prefix").alias("_start"),
                                     F.sum(weight).alias(total))
    return (ranked.join(starts, by)
            .withColumn(out, F.col("_prefix") - F.col("_start"))
            .drop("_prefix", "_start", "_grand"))


def count_below(values: DataFrame, by: list[str], value_col: str, out: str,
                total: str) -> DataFrame:
    """For each group and distinct ``value_col``: rows of the group with a smaller value.

    Ties are first collapsed into one weighted row, so a value held by a third
    of all rows costs one row here. ``total`` receives the group's row count.
    """
    hist = values.groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("_w"))
    return grouped_prefix_sum(hist, by, [value_col], "_w", out, total).drop("_w")


def quintile_bin(below: Column, n: Column) -> Column:
    """Bin 1 to 5 against the 20/40/60/80% quantiles, interpolated at (n-1)p.

    A value is above the k-th interpolated edge exactly when more than
    (n-1)k/5 values are smaller than it, so the bin is one plus the number of
    k in 1..4 with ``k(n-1) < 5 * below``. Integer arithmetic keeps it exact.
    """
    terms = [F.when(F.lit(k) * (n - 1) < F.lit(5) * below, 1).otherwise(0) for k in range(1, 5)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return (F.lit(1) + total).cast("int")


def quintile_places(n: int) -> list[int]:
    """Places, from 0, of the values that part the bins of :func:`quintile_bin` among ``n``."""
    return [k * (n - 1) // 5 for k in range(1, 5)]


def above_edges(value: Column, edges: Sequence[float]) -> Column:
    """The bin of :func:`quintile_bin` from the values at :func:`quintile_places`.

    More than k(n-1)/5 values are smaller than a value exactly when the one at
    the place below that number is.
    """
    return sum(((value > edge).cast("int") for edge in edges), F.lit(1))


def rank_quintile(rank: Column, n: Column) -> Column:
    """``max(1, ceil(5(r-1)/(n-1)))`` for 1-based rank r of n, and 1 when n = 1."""
    num = F.lit(5) * (rank - 1)
    den = n - 1
    ceil_div = F.floor((num + den - 1) / F.greatest(den, F.lit(1)))
    return F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), ceil_div)).cast("int")

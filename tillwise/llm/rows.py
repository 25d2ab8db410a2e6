"""Helpers the corpus operators share: materialising, ASCII folding, running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def materialise(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    Later steps that read them several times neither repeat the work before
    nor depend on executors that may be lost.
    """
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stretches(batch: pa.RecordBatch, text: str | int, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of the column ``text``, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def pack(data: bytes) -> bytes:
    """Compress what Python tasks send each other."""
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True) if data else b""


def unpack(packed: pa.Buffer) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read() if len(packed) else b""


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone; other capitals stay. ASCII texts take the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def running_totals(rows: DataFrame, within: list[str], spread: str, order: list[str],
                   value: Column, name: str, slices: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and those before it in its group.

    ``spread`` is a column of evenly distributed longs. A group's rows are
    ordered by slices of that range and by ``order`` inside a slice, so even a
    group holding most rows is summed slice by slice in separate tasks; only
    one sum per group and slice is accumulated in one place. ``rows`` is read
    twice and should be materialised.
    """
    bits = slices.bit_length() - 1
    rows = rows.withColumn("_slice", F.shiftrightunsigned(spread, 64 - bits))
    keys = [*within, "_slice"]
    before = Window.partitionBy(*within).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
            .drop("_sum"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.join(sums, keys)
            .withColumn(name, F.col("_before") + F.sum(value).over(inside))
            .drop("_slice", "_before"))

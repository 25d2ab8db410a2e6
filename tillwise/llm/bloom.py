"""A blocked Bloom filter in Spark expressions.

The filter is one array of longs. A key's hash picks one long (its block) and a
few bits in it, so a test reads a single element. The array grows with the
number of keys up to 16 MB, enough for some 30 million keys, so it can always be
handed to every task. Beyond that it passes more keys on to the exact join that
must follow, which costs time but no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each key sets KEY_BITS bits of a block; a block of 64 bits should serve KEYS_PER_BLOCK keys.
KEY_BITS, KEYS_PER_BLOCK = 2, 4
#: Fewest and most blocks, as powers of two: a quarter of a megabyte and 16 MB.
MIN_BLOCKS, MAX_BLOCKS = 1 << 15, 1 << 21


def blocks_for(keys: int) -> int:
    """The power of two of blocks that holds this many keys."""
    return min(MAX_BLOCKS, max(MIN_BLOCKS, 1 << max(0, keys // KEYS_PER_BLOCK).bit_length()))


def _block(key: str, blocks: str) -> str:
    """The top bits of the hash; those of :func:`_mask` are at the other end."""
    return f"int(shiftrightunsigned({key}, 33)) & ({blocks} - 1)"


def _mask(key: str) -> str:
    return " | ".join(f"shiftleft(1L, int(shiftright({key}, {6 * k}) & 63))" for k in range(KEY_BITS))


def build(keys: DataFrame) -> DataFrame:
    """The filter of the hashes in the only column of ``keys``, as one row and column."""
    keys = keys.toDF("key").where("key IS NOT NULL")
    size = blocks_for(keys.agg(F.approx_count_distinct("key")).first()[0])
    blocks = (keys.selectExpr(f"{_block('key', str(size))} AS block", f"{_mask('key')} AS mask")
              .groupBy("block").agg(F.bit_or("mask").alias("mask")))
    return (keys.sparkSession.range(size).selectExpr("int(id) AS block")
            .join(blocks, "block", "left")
            .agg(F.sort_array(F.collect_list(F.struct("block", F.coalesce("mask", F.lit(0)).alias("mask"))))
                 .getField("mask").alias("filter")))


def might_contain(filter: str, key: str) -> str:
    """SQL: whether the filter column passes the hash ``key``, a column or lambda variable."""
    return f"{filter}[{_block(key, f'size({filter})')}] & ({_mask(key)}) = ({_mask(key)})"


def with_filter(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add the filter of ``keys`` to each row as a scalar subquery."""
    return rows.withColumn(name, build(keys).scalar())

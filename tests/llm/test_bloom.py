"""The Bloom filter passes all its keys and few others, however many keys there are."""

from __future__ import annotations

import pytest

from tillwise.llm import bloom


@pytest.mark.parametrize("count", [0, 100, 2_000_000])
def test_few_other_keys_pass(spark, count):
    keys = spark.range(count).selectExpr("xxhash64(id) AS key")
    tried = bloom.with_filter(spark.range(count + 50_000).selectExpr("id", "xxhash64(id) AS key"), keys, "listed")
    passed = dict(tried.where(bloom.might_contain("listed", "key")).groupBy((tried.id < count).alias("known")).count().collect())
    assert passed.get(True, 0) == count
    assert passed.get(False, 0) < 0.02 * 50_000


def test_the_filter_is_bounded():
    assert bloom.blocks_for(0) == bloom.MIN_BLOCKS
    assert bloom.blocks_for(5_000_000) * bloom.KEYS_PER_BLOCK >= 5_000_000
    assert bloom.blocks_for(10 ** 12) == bloom.MAX_BLOCKS

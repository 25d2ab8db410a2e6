"""SimHash fingerprints, anchors and components against brute force."""

import random

import numpy as np
import xxhash

from tillwise.llm.components import components
from tillwise.llm.simhash import (anchors, drop_near_duplicates, fingerprint, fingerprint_links,
                                  near_duplicates)

DOCS = "doc_id long, text string, component_id int"


def slow_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_counting_bit_by_bit():
    for text in ("one", "One two", "a b c d a b c", "é\u00a0x  y\nz " * 30, "w " * 70_000):
        assert fingerprint(text) & (1 << 64) - 1 == slow_fingerprint(text)
    assert fingerprint(" \n") == fingerprint("") == 0


def test_every_close_pair_shares_an_anchor_that_is_home_to_one(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            b ^= 1 << bit
        pairs.append(tuple(int(np.array(x, dtype=np.uint64).astype(np.int64)) for x in (a, b)))
    values = {x for pair in pairs for x in pair}
    placed = {}
    for row in anchors(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect():
        placed.setdefault(row["fingerprint"], {})[row["anchor"]] = row["home"]
    for a, b in pairs:
        assert any(placed[a][x] or placed[b][x] for x in placed[a].keys() & placed[b].keys())


def test_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(3)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    drawn = rng.integers(0, 1 << 64, 58, dtype=np.uint64)
    near = drawn[:8, None] ^ rng.choice(bits, (8, 40)) ^ rng.choice(bits, (8, 40))
    # Two pairs that differ in the sign bit and in one or two others.
    signs = drawn[8:10] ^ bits[63] ^ np.array([1, 6], dtype=np.uint64)
    values = np.unique(np.concatenate([near.ravel(), drawn[8:], signs]).view(np.int64))
    root = {int(v): int(v) for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values[np.bitwise_count((values ^ a).view(np.uint64)) <= 3]:
            low, high = sorted((find(int(a)), find(int(b))))
            root[high] = low
    links = fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"))
    found = {row["node"]: row["root"] for row in components(links).collect()}
    assert {v: found.get(v, v) for v in root} == {v: find(v) for v in root}


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 70), (70, 90), (5, 5)], "a long, b long")
    found = {row["node"]: row["root"] for row in components(chain).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {90: 70}
    assert components(chain.limit(0)).count() == 0


def test_null_empty_and_repeated_documents(spark):
    docs = spark.createDataFrame(
        [(4, None, 9), (3, "", 9), (7, "same words here again", 9), (7, "same words here again", 9),
         (8, "same words here again", 9), (None, "same words here again", 9), (9, "quite other words", 9)], DOCS)
    found = sorted((row["doc_id"] or -1, row["component_id"]) for row in near_duplicates(docs).collect())
    assert found == [(-1, 7), (3, 3), (4, 3), (7, 7), (7, 7), (8, 7), (9, 9)]
    kept = drop_near_duplicates(docs.where("doc_id IS NOT NULL"))
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 7, 9]
    # Texts without an id, or with that of another text, are no copies of each other.
    odd = spark.createDataFrame([(None, "first text without id", 1), (None, "second one lacks it too", 2),
                                 (5, "third text here", 3), (5, "a fourth with its id", 4)], DOCS)
    assert sorted(row["component_id"] for row in drop_near_duplicates(odd.union(odd)).collect()) == [1, 2, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0

"""SimHash near-duplicates: fingerprints that differ in a few bits share a component.

Candidates come from anchor points. A 64-bit fingerprint is read as two halves
of 31 bits (the top bit of each half is left out, which only adds candidates).
Fingerprints within three bits of each other differ by at most one bit in one
of the halves. The codewords of the (31, 26) Hamming code are the anchors of a
half: every value has exactly one within one bit, its home. A fingerprint goes
to all anchors within that covering radius plus the threshold of one, two bits,
so two linked fingerprints meet at the home of either one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tillwise.llm.components import components
from tillwise.llm.rows import materialise

SHINGLE, MAX_BITS, SEED = 3, 3, 42
#: Fingerprints compared at once: larger anchors are compared block by block.
BLOCK = 2048
#: Shingles hashed at once.
HASHED = 1 << 16


def fingerprint(text: str) -> int:
    """SimHash of a text's 3-word shingles, as a signed 64-bit value; 0 without words."""
    import xxhash

    # Bytes split at and lower-case ASCII only.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (zip(*(itertools.islice(words, k, None) for k in range(SHINGLE)))
                if len(words) >= SHINGLE else [words])
    hashes = (xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles)
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - SHINGLE + 1)
    while part := list(itertools.islice(hashes, HASHED)):
        octets = np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def anchors(fingerprints: DataFrame) -> DataFrame:
    """All anchors of each fingerprint: ``anchor, fingerprint, home``.

    The syndrome of a half names the bit (from 1) that leads to its home, or 0
    if it is a codeword. The other anchors within two bits are reached by
    flipping two bits whose numbers give the syndrome by exclusive or.
    """
    parity = " + ".join(
        f"((bit_count(half & {sum(1 << (bit - 1) for bit in range(1, 32) if bit >> k & 1)}L) & 1)"
        f" << {k})" for k in range(5))
    flip = "CASE WHEN {0} = 0 THEN 0L ELSE shiftleft(1L, {0} - 1) END"
    return (fingerprints
            .selectExpr("fingerprint", "inline(array(struct(0L AS side, fingerprint & 2147483647L"
                        " AS half), struct(1L AS side, shiftrightunsigned(fingerprint, 32)"
                        " & 2147483647L AS half)))")
            .withColumn("syndrome", F.expr(f"int({parity})"))
            .selectExpr(
                "fingerprint", "side", "half", "syndrome",
                "explode(filter(sequence(0, 31), i -> i < (i ^ syndrome) OR syndrome = 0"
                " AND i = 0)) AS i")
            .selectExpr(
                f"side << 31 | (half ^ {flip.format('i')} ^ {flip.format('(i ^ syndrome)')})"
                " AS anchor", "fingerprint", "i = 0 AS home"))


def linked(left: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect all fingerprints within MAX_BITS of each other, a tree for each group."""
    a, b = [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            # Of signed values, the bits of the absolute value would be counted.
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= MAX_BITS
            if near.any():
                found, left = left[near].tolist(), left[~near]
                reached += found
                a += [int(root)] * len(found)
                b += found
    return a, b


@F.pandas_udf(StructType().add("a", ArrayType(LongType())).add("b", ArrayType(LongType())))
def links_among(members: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in members:
        yield pd.DataFrame([linked(np.asarray(each)) for each in batch], columns=["a", "b"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the close ones among distinct fingerprints.

    An anchor of many fingerprints is cut into blocks, and each pair of blocks
    is compared by itself, so none has to fit one task. Only links that join
    something new within such a comparison are returned.
    """
    placed = anchors(distinct)
    shared = (placed.groupBy("anchor").agg(F.count("*").alias("n"), F.max("home").alias("home"))
              .where("n > 1 AND home").selectExpr("anchor", f"int(ceil(n / {BLOCK})) AS blocks"))
    groups = (placed.join(shared, "anchor")
              .withColumn("block", F.expr("int(pmod(xxhash64(fingerprint), blocks))"))
              .selectExpr("anchor", "fingerprint", "explode(transform(sequence(0, blocks - 1),"
                          " o -> struct(least(o, block) AS low, greatest(o, block) AS high))) AS pair")
              .groupBy("anchor", "pair").agg(F.sort_array(F.collect_list("fingerprint")).alias("near"))
              .where("size(near) > 1").select("near").distinct())
    return (groups.select(links_among("near").alias("found"))
            .selectExpr("inline(arrays_zip(found.a, found.b))").distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is a signed long and ``component_id`` the smallest doc_id
    among the documents that links reach, the document itself included. Null
    and empty texts have fingerprint 0. A component with null ids only has a
    null component_id; repeated rows are returned each.
    """
    marked = materialise(documents.select(
        "doc_id", fingerprints(F.coalesce("text", F.lit(""))).alias("fingerprint")))
    distinct = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(fingerprint_links(distinct))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each component: that with the smallest doc_id.

    Null ids count as the smallest. Different texts may share an id or lack
    one: each component keeps its own document. Of equal rows, one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    kept = (near_duplicates(documents.select(key.alias("doc_id"), "text"))
            .where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct())
    return (documents.select(F.struct("*").alias("row"), key.alias("key")).join(kept, "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))

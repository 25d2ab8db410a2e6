"""Shards of nearly equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go to
the least-loaded shard. Groups of the same size are interchangeable, so the
schedule needs only how many groups have each size. Groups of n distinct sizes
hold at least n * n / 2 bytes, which bounds that table by the square root of
twice the corpus; the rows themselves never leave the executors.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.rows import materialise, running_totals

#: Bytes that a document takes beside its text.
ROW_OVERHEAD = 8


def schedule(runs: list[tuple[int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Deal out ``(size, count)`` runs of equal groups, largest size first.

    Returns, for each size, how many of its groups the shards 0, 1, ... take,
    as cumulative counts. The loads are those of handing out the groups one by
    one to the least-loaded shard: a level is found up to which the shards fill
    by whole groups, and a heap hands out the fewer than ``shards`` that remain.
    """
    loads = [0] * shards
    dealt = []
    for size, count in sorted(runs, reverse=True):
        def taken(level: int) -> list[int]:
            return [max(0, -((load - level) // size)) for load in loads]

        low, high = min(loads), max(loads) + size * (count + 1)
        while low < high:
            level = (low + high + 1) // 2
            low, high = (level, high) if sum(taken(level)) <= count else (low, level - 1)
        counts = taken(low)
        heap = [(load + size * n, shard) for shard, (load, n) in enumerate(zip(loads, counts))]
        heapq.heapify(heap)
        for _ in range(count - sum(counts)):
            load, shard = heap[0]
            counts[shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
        loads = [load + size * n for load, n in zip(loads, counts)]
        total = 0
        dealt.append((size, [total := total + n for n in counts]))
    return dealt


def assign_shards(documents: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Shard of each distinct text: rows of ``text_hash`` and ``shard``.

    ``text_hash`` is ``xxhash64`` of the text with null read as empty, so null
    and empty texts share a group. Two texts with the same hash would merely
    stay together. An empty table gives an empty result.
    """
    text_column = F.coalesce(F.col(text), F.lit(""))
    groups = materialise(
        documents.select(F.xxhash64(text_column).alias("text_hash"),
                         (F.octet_length(text_column) + ROW_OVERHEAD).cast("long").alias("size"))
        .groupBy("text_hash").agg(F.sum("size").alias("size")))
    runs = [(row["size"], row["count"]) for row in groups.groupBy("size").count().collect()]
    dealt = documents.sparkSession.createDataFrame(
        schedule(runs, shards), "size long, up_to array<long>")
    ranked = running_totals(groups, ["size"], "text_hash", ["text_hash"], F.lit(1), "_rank")
    return ranked.join(dealt, "size").select(
        "text_hash",
        F.size(F.filter("up_to", lambda end: end < F.col("_rank"))).alias("shard"))


def shard_documents(documents: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Add ``shard`` to the documents, replacing a column of that name."""
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns if name != "shard")).alias("row"),
                            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"))
    return rows.join(assign_shards(documents, shards, text), "text_hash").select("row.*", "shard")


def shard_layout(documents: DataFrame, shards: int) -> DataFrame:
    """Where every document goes: its shard and its gapless place in it, from 0.

    Returns ``doc_id, size, text_crc32, shard, slot``, a row for each input row.
    Repeated rows and null ids keep their own slots; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = materialise(
        shard_documents(documents.select(
            "doc_id", F.col("text"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32")), shards)
        .select("doc_id", "size", "text_crc32", "shard",
                F.xxhash64("doc_id", "text_crc32").alias("_spread")))
    order = ["_spread", "doc_id", "text_crc32", "size"]
    return running_totals(placed, ["shard"], "_spread", order, F.lit(1), "_place").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_place") - 1).alias("slot"))


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write the documents as Parquet with one folder for each shard."""
    shard_documents(documents, shards).write.partitionBy("shard").parquet(path)

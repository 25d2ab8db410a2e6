"""The prefix trie of conversations: every shared beginning is one node.

A burst trie. All conversations start in one container. A container of too many
different conversations bursts: the turns they share become trie heads, and the
next turn decides the new container. What remains is small: each container is
sorted and swept in one go, so that a node closes as soon as the sweep has left
it. Containers are spread over the cluster, and heads add up what lies below.

A turn is named by 16 bytes of the digest of its role and text, and a
conversation by the names of its turns in a row, its path. So the beginning of
a path names a node, and sorting paths puts a node's conversations together.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.rows import materialise

#: Different conversations in a container before it bursts.
BURST = 4096
#: Bytes that name a turn.
NAME = 16
#: Members that are digested together: ids that share all but their last bits.
ID_BITS = 16
EMPTY = hashlib.sha256().hexdigest()
ROWS = 10_000

DISTINCT = "path binary, words array<int>, n_convs long, conv_id long, ends_sha256 string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
         " saved_tokens long, ends_sha256 string, head binary")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the named turns of each conversation and their numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.struct(
        "turn", F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256),
                            1, 2 * NAME).alias("name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (said.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.name", "")).alias("path"), F.col("said.words")))


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal paths, which come one after the other with their members in order, as one row."""
    rows, digest = [], None
    for batch in batches:
        for row in batch.to_pylist():
            members = row.pop("members").encode()
            if rows and rows[-1]["path"] == row["path"]:
                digest.update(b"," + members)
                rows[-1]["n_convs"] += row["n_convs"]
            else:
                if len(rows) >= ROWS:
                    yield pa.RecordBatch.from_pylist(rows, DISTINCT_ARROW)
                    rows = []
                digest = hashlib.sha256(members)
                rows.append(row)
            rows[-1]["ends_sha256"] = digest.hexdigest()
    yield pa.RecordBatch.from_pylist(rows, DISTINCT_ARROW)


DISTINCT_ARROW = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()),
                            ("conv_id", pa.int64()), ("ends_sha256", pa.string())])


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """One row per path, with the number, the smallest and the digest of its conversations.

    The ids of a very common conversation are joined slice by slice before one
    task digests the slices in order.
    """
    piece = F.shiftright("conv_id", ID_BITS)
    slices = conversations.groupBy("path", piece.alias("slice")).agg(
        F.first("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"))
    return (slices.repartition("path").sortWithinPartitions("path", "slice").drop("slice")
            .mapInArrow(_merge_slices, DISTINCT))


def burst(distinct: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Containers of at most ``limit`` paths, and the trie heads above them.

    Containers are the rows of ``distinct`` with the ``depth`` of the node that
    holds them all and the smallest conversation of the head above, ``parent``.
    A head reaches as deep as all its paths agree, so long shared beginnings
    take one round.
    """
    open_rows = distinct.withColumns({"depth": F.lit(0), "parent": F.lit(None).cast("long")})
    closed, heads = None, None
    key = F.expr(f"substring(path, 1, {NAME} * depth)")
    while True:
        open_rows = materialise(open_rows)
        full = (open_rows.groupBy(key.alias("key"), "depth", "parent")
                .agg(F.count("*").alias("n"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                     F.min_by(F.struct("path", "words", "ends_sha256"), "path").alias("low"),
                     F.max("path").alias("high"))
                .where(F.col("n") > limit)
                .withColumn("reach", F.expr(
                    "CASE WHEN length(low.path) = 0 THEN 0 ELSE size(filter("
                    f"sequence(1, length(low.path) div {NAME}), i ->"
                    f" substring(low.path, 1, {NAME} * i) = substring(high, 1, {NAME} * i))) END")))
        full = materialise(full)
        if full.isEmpty():
            return open_rows if closed is None else closed.unionByName(open_rows), heads
        found = full.selectExpr(
            "low", "n_convs", "conv_id", "parent", "depth AS first", "reach",
            "explode(sequence(depth, reach)) AS depth").selectExpr(
            f"substring(low.path, 1, {NAME} * depth) AS key", "depth", "n_convs", "conv_id",
            "CASE WHEN depth = first THEN parent ELSE conv_id END AS parent_conv_id",
            "CASE WHEN depth = 0 THEN 0 ELSE low.words[depth - 1] END AS words",
            f"CASE WHEN length(low.path) = {NAME} * depth THEN low.ends_sha256 ELSE '{EMPTY}' END AS ends_sha256")
        heads = found if heads is None else heads.unionByName(found)
        marked = open_rows.withColumn("key", key).join(
            full.select("key", "reach", F.col("conv_id").alias("above")), "key", "left").drop("key")
        rest = marked.where("reach IS NULL").drop("reach", "above")
        closed = rest if closed is None else closed.unionByName(rest)
        open_rows = (marked.where(f"length(path) > {NAME} * reach")
                     .withColumns({"depth": F.col("reach") + 1, "parent": F.col("above")}).drop("reach", "above"))


class Node:
    """A node while the sweep is below it."""

    __slots__ = ("depth", "words", "conv_id", "n_convs", "leaves", "saved", "ends", "children")

    def __init__(self, depth: int, words: int, conv_id: int):
        self.depth, self.words, self.conv_id = depth, words, conv_id
        self.n_convs = self.leaves = self.saved = 0
        self.ends, self.children = EMPTY, []


class Sweep:
    """Goes through sorted paths and collects nodes that are complete."""

    def __init__(self):
        self.stack: list[Node] = []
        self.done: list[tuple] = []
        self.path, self.depth, self.parent = b"", 0, None

    def close(self, depth: int) -> None:
        """Complete the nodes deeper than ``depth``. Children wait for their parent's smallest member."""
        while self.stack and self.stack[-1].depth > depth:
            node = self.stack.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n_convs - 1) * node.words
            self.done += [self.row(child, node.conv_id, None) for child in node.children]
            if self.stack:
                above = self.stack[-1]
                above.children.append(node)
                above.conv_id = min(above.conv_id, node.conv_id)
                above.n_convs += node.n_convs
                above.leaves += node.leaves
                above.saved += node.saved
            else:
                self.done.append(self.row(node, self.parent, self.path[:NAME * (node.depth - 1)] if node.depth else None))

    @staticmethod
    def row(node: Node, parent: int | None, head: bytes | None) -> tuple:
        return (node.conv_id, node.depth, parent, node.n_convs, len(node.children), node.leaves, node.saved,
                node.ends, head)

    def add(self, path: bytes, words: list[int], n_convs: int, conv_id: int, ends: str, depth: int,
            parent: int | None) -> None:
        shared = len(os.path.commonprefix([self.path, path])) // NAME
        # Another container, unless its top is shared.
        self.close(shared if self.stack and shared >= depth == self.depth else -1)
        self.path, self.depth, self.parent = path, depth, parent
        for at in range(self.stack[-1].depth + 1 if self.stack else depth, len(path) // NAME + 1):
            self.stack.append(Node(at, words[at - 1] if at else 0, conv_id))
        end = self.stack[-1]
        end.n_convs, end.ends = end.n_convs + n_convs, ends
        end.conv_id = min(end.conv_id, conv_id)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in NODES.split(", ")]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary()]

    def taken() -> pa.RecordBatch:
        columns = list(zip(*going.done)) or [()] * len(names)
        going.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    going = Sweep()
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in
                         ("path", "words", "n_convs", "conv_id", "ends_sha256", "depth", "parent"))):
            going.add(*row)
            if len(going.done) >= ROWS:
                yield taken()
    going.close(-1)
    yield taken()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = BURST) -> DataFrame:
    """Every node of the trie, with what its conversations share.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name, as
    ``conv_id``, conversations that have no turn. Turns are in the order of
    ``turn``, nulls first, and of a digest where that is equal. Null roles and
    texts are empty; repeated rows are turns of their own; rows without a
    conv_id are no conversation. Ids are whole numbers. Without conversations
    there is no node; other columns are ignored.

    Columns: ``conv_id`` (the smallest member names the node together with
    ``depth``, its number of turns), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the whole subtree, and
    ``ends_sha256``, the digest of the members that end here. A conversation is
    held as one row of 20 bytes a turn, whatever the length of its texts.
    """
    containers, heads = burst(distinct_paths(paths(turns, conversations)), limit)
    nodes = (containers.withColumn("key", F.expr(f"substring(path, 1, {NAME} * depth)"))
             .repartition("key").sortWithinPartitions("path").drop("key").mapInArrow(sweep, NODES))
    columns = [field.split()[0] for field in NODES.split(", ")][:-1]
    if heads is None:
        return nodes.select(columns)
    nodes, heads = materialise(nodes), materialise(heads)
    above = F.expr(f"substring(key, 1, {NAME} * (depth - 1))")
    below = (nodes.where("head IS NOT NULL").select("head", "n_leaves", "saved_tokens")
             .unionByName(heads.where("depth > 0").select(above.alias("head"), F.lit(0).alias("n_leaves"),
                                                          F.lit(0).alias("saved_tokens")))
             .groupBy("head").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                  F.sum("saved_tokens").alias("saved_tokens")))
    full = materialise(heads.join(below, heads["key"] == below["head"]).drop("head"))
    # What a head has of its own counts for all heads above it, too.
    sums = (full.withColumn("saved_tokens", F.expr("saved_tokens + (n_convs - 1) * words"))
            .selectExpr("n_leaves", "saved_tokens", "key", "explode(sequence(0, depth)) AS up")
            .groupBy(F.expr(f"substring(key, 1, {NAME} * up)").alias("key"))
            .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    return nodes.select(columns).unionByName(
        full.drop("n_leaves", "saved_tokens", "words").join(sums, "key")
        .withColumn("depth", F.col("depth").cast("long")).select(columns))

"""Mixing sources to target weights.

Leaves (such as a source within a language within a domain) share a token
budget by the weights of the tree above them. A branch gives at most what its
leaves hold in all allowed epochs. What it lacks goes to its siblings by their
weights, and to the branches beside its parent only when the siblings are used
up as well. Each leaf then gives whole epochs and, of one more, the documents
that come first in that epoch's seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import materialise, running_totals


def count_words(text: Column) -> Column:
    """Words parted by ASCII white space, as a measure of tokens; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: DataFrame, budget: float) -> DataFrame:
    """Add ``budget`` to ``leaves`` (``levels`` and ``capacity``), level by level from the top.

    ``weights`` has ``path`` (the names from the top down to a branch) and a
    positive ``weight``; branches without a row weigh 1. Siblings are taken in
    the order of capacity by weight: those that hold less than their fair share
    of what is left give all, and the others share the rest by weight.
    """
    top = [F.lit(0).alias("_top")]
    leaves = leaves.select(*top, *levels, "capacity")
    given = leaves.groupBy("_top").agg(F.least(F.sum("capacity"), F.lit(budget)).alias("given"))
    for depth in range(1, len(levels) + 1):
        parent, path = ["_top", *levels[:depth - 1]], ["_top", *levels[:depth]]
        nodes = (leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("path", F.array(*levels[:depth])).join(weights, "path", "left").drop("path")
                 .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(1.0)))
                 .join(given, parent))
        siblings = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), path[-1])
        earlier = F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1))
        heavier = F.sum("weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        level = F.when(F.col("capacity") >= F.col("fair") * F.col("weight"), F.col("fair"))
        given = (nodes.withColumn("fair", (F.col("given") - F.coalesce(earlier, F.lit(0))) / heavier)
                 .withColumn("fair", F.max(level).over(Window.partitionBy(*parent)))
                 .select(*path, F.least("capacity", F.col("fair") * F.col("weight")).alias("given")))
    return leaves.join(given, ["_top", *levels]).drop("_top").withColumnRenamed("given", "budget")


def choose_documents(documents: DataFrame, levels: Sequence[str], weights: DataFrame, share: float,
                     max_epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The chosen documents: ``doc_id``, the levels, ``n_tokens`` and ``epoch``, from 0.

    ``tokens`` gives each document's number of tokens, such as a column of
    stored counts; without it, words are counted.
    The budget is ``share`` of all tokens; no document comes more than
    ``max_epochs`` times. A leaf stays below its budget by less than the next
    document in its order. Null names of levels are empty ones; documents
    without words take no tokens and come with the first that the order keeps.
    """
    counted = materialise(documents.select(
        "doc_id", *(F.coalesce(F.col(level).cast("string"), F.lit("")).alias(level) for level in levels),
        (count_words(F.col("text")) if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")).alias("n_tokens")))
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("held"))
    total = leaves.agg(F.sum("held")).first()[0] or 0
    budgets = share_budget(leaves.withColumn("capacity", F.col("held") * max_epochs), levels, weights,
                           total * share)
    # A leaf without tokens gives its documents once.
    plan = (leaves.join(budgets, list(levels))
            .withColumn("whole", F.when(F.col("held") == 0, 1).otherwise(
                F.floor((F.col("budget") + 0.001) / F.greatest("held", F.lit(1)))).cast("int"))
            .withColumn("rest", F.col("budget") + 0.001 - F.col("whole") * F.col("held"))
            .select(*levels, "whole", "rest"))
    ordered = materialise(counted.join(plan, list(levels)).withColumn(
        "_order", F.xxhash64(F.lit(seed), "whole", "doc_id")))
    placed = running_totals(ordered, list(levels), "_order", ["_order", "doc_id", "n_tokens"],
                            F.col("n_tokens"), "_total")
    last = F.when((F.col("_total") <= F.col("rest")) & (F.col("whole") < max_epochs), 0).otherwise(-1)
    return (placed.withColumn("_last", F.col("whole") + last).where("_last >= 0")
            .select("doc_id", *levels, "n_tokens", F.explode(F.sequence(F.lit(0), "_last")).alias("epoch")))


def mix_documents(documents: DataFrame, levels: dict[str, Column], weights: DataFrame, share: float,
                  max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The chosen documents with all their columns, once for each epoch.

    ``levels`` gives the tree's levels as expressions on the documents. Rows
    that repeat an id are chosen together; null ids count as one id.
    """
    key = F.struct("doc_id").alias("key")
    chosen = (choose_documents(documents.select("doc_id", "text", *(c.alias(k) for k, c in levels.items())),
                               list(levels), weights, share, max_epochs, seed)
              .groupBy(key).agg(F.max("epoch").alias("last")))
    return (documents.select(F.struct("*").alias("row"), key).join(chosen, "key")
            .select("row", F.explode(F.sequence(F.lit(0), "last"))).select("row.*"))

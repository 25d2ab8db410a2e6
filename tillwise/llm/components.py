"""Connected components of a link table, by repeated joins.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger neighbours, then to its smaller ones. Each component
ends as a star around its smallest node, after a number of rounds that grows
with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.rows import materialise


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) that isn't its own root.

    The root is the smallest node of the component. Links may repeat or run
    either way; a link of a node to itself has no effect.
    """
    edges = materialise(_downward(links))
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = materialise(_to_smallest(_to_smallest(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one."""
    if larger:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("hub"), F.least("a", "least").alias("least"))
        passed = edges.join(smallest, edges["b"] == smallest["hub"]).select("a", "least")
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        passed = edges.join(smallest, "a").select("b", "least").union(smallest)
    return _downward(passed.toDF("a", "b"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

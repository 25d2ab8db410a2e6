"""Products to suggest to customers, from what sells together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tillwise.functions.ranking import exclusive_prefix_sum
from tillwise.operators.cleaning import UNKNOWN
from tillwise.operators.reports import basket_pairs
from tillwise.session import checkpoint_dir

#: Most purchases and most links between products that one task should hold.
PURCHASES, LINKS = 5_000_000, 4_000_000


def customer_product_suggestions(clean: DataFrame, min_invoices: int = 20, n: int = 10) -> DataFrame:
    """Up to ``n`` products per known customer that they haven't bought but that go with those they have.

    Each product bought adds, to every product it sells with, the share of its
    invoices that hold both. Pairs on fewer than ``min_invoices`` invoices don't
    count, and neither does how often or how much the customer bought.

    A customer's scores reach most of the catalogue, so they are never rows: each
    task adds them up for some customers and some products and returns the best.
    """
    spark = clean.sparkSession
    checkpoint_dir(spark)
    held = (clean.filter(F.col("invoice").isNotNull() & F.col("stock_code").isNotNull())
            .select("customer_id", "invoice", "stock_code").distinct().checkpoint(eager=True))
    sold = held.groupBy("stock_code").agg(F.count_distinct("invoice").alias("held"), F.lit(1).alias("one"))
    # Numbers in the order of codes, so that ties go to the lower one.
    products = exclusive_prefix_sum(sold, ["stock_code"], "one", "product").select("stock_code", "product", "held")
    bought = held.filter(F.col("customer_id") != UNKNOWN).select("customer_id", "stock_code").distinct()
    baskets = (bought.join(products, "stock_code").groupBy("customer_id")
               .agg(F.array_sort(F.collect_list("product")).alias("basket")).checkpoint())
    pairs = basket_pairs(held, min_invoices).select("product_a", "product_b", "invoices")
    for side in "ab":
        pairs = pairs.join(products.toDF(f"product_{side}", side, f"held_{side}"), f"product_{side}")
    links = pairs.select(F.inline(F.array(*(
        F.struct(F.col(one).alias("product"), F.col(other).alias("other"),
                 (F.col("invoices") / F.col(f"held_{one}")).alias("share")) for one, other in ("ab", "ba"))))).checkpoint()

    purchases = baskets.agg(F.sum(F.size("basket"))).first()[0] or 0
    groups = max(2 * spark.sparkContext.defaultParallelism, purchases // PURCHASES + 1)
    blocks = links.count() // LINKS + 1
    linked = (links.groupBy("product", (F.col("other") % blocks).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("other", "share"))).alias("links"))
              .select("product", "block", F.col("links.other").alias("others"), F.col("links.share").alias("shares"),
                      F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    asked = baskets.select("customer_id", "basket", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("group"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def best(key: tuple, asked: pd.DataFrame, linked: pd.DataFrame) -> pd.DataFrame:
        found = best_in_block(asked, linked, int(key[1]), blocks, n) if len(linked) else ()
        return pd.DataFrame(found, columns=["customer_id", "product", "score"])

    tasks = groups * blocks
    found = (asked.repartition(tasks, "group", "block").groupBy("group", "block")
             .cogroup(linked.repartition(tasks, "group", "block").groupBy("group", "block"))
             .applyInPandas(best, "customer_id string, product long, score double"))
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .join(products, "product").select("customer_id", "rank", "stock_code", "score"))


def best_in_block(asked: pd.DataFrame, linked: pd.DataFrame, block: int, blocks: int,
                  n: int) -> Iterator[tuple[str, int, float]]:
    """For each basket, the ``n`` best products among those whose number leaves ``block`` when divided by ``blocks``."""
    linked = linked.sort_values("product")
    products = linked["product"].to_numpy()
    starts = np.concatenate([[0], np.cumsum(linked["others"].map(len))])
    others = np.concatenate(linked["others"].to_list()).astype(np.intp) // blocks
    shares = np.concatenate(linked["shares"].to_list())
    for customer, basket in zip(asked["customer_id"], asked["basket"]):
        rows = np.flatnonzero(np.isin(products, basket))
        if not len(rows):
            continue
        spans = [slice(starts[row], starts[row + 1]) for row in rows]
        scores = np.bincount(np.concatenate([others[span] for span in spans]),
                             np.concatenate([shares[span] for span in spans]))
        own = basket[basket % blocks == block] // blocks
        scores[own[own < len(scores)]] = 0
        scores = np.rint(scores * 1e6) / 1e6
        least = np.partition(scores, -n)[-n] if len(scores) > n else 0
        best = np.flatnonzero((scores > 0) & (scores >= least))
        for at in best[np.argsort(-scores[best], kind="stable")][:n]:
            yield customer, int(at) * blocks + block, float(scores[at])

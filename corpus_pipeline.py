"""From raw documents to training shards, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns documents; ``folder``
holds the labels and the benchmark. Stages are written as Parquet and read
again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from tillwise.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly toxic go."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_examples(spark, folder), into="_toxicity")
    return scored.where("_toxicity.score < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a passage of the benchmark go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are cut to the target weights; no document comes twice."""
    return mixing.mix_documents(docs, queries.mixing_levels(), queries.mixing_weights(spark),
                                queries.MIX_SHARE, max_epochs=1, seed=queries.MIX_SEED)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document gets the shard it is to be written to."""
    return sharding.shard_documents(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the sharded ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs

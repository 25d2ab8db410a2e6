"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (decontamination, mixing, quality_rules, repeated_passages, secret_scan, sharding, simhash,
                          token_alignment, token_counts, toxicity)
from tillwise.llm.rows import documents

SHARDS = 24
#: Every document that can teach is kept out of the labels once in five, by its id.
FOLDS = 5

#: Domains by the sources they hold; all other sources are forums.
DOMAINS = {"crawl": ["src0"],
           "reference": ["src1", "src2", "src3", "src4", "src5", "src6", "src7", "src8", "src9"]}
#: Branches that don't weigh 1 beside their siblings.
WEIGHTS = [(["crawl"], 3.0), (["reference"], 4.0), (["forum"], 3.0), (["crawl", "en"], 4.0),
           (["crawl", "de"], 2.0), (["reference", "en"], 4.0), (["forum", "en"], 4.0)]
MIX_SHARE, MIX_EPOCHS, MIX_SEED = 0.9, 2, 7


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    return sharding.shard_layout(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents; ``tokenizers`` is the folder of tokenizer files."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(documents(spark, folder), path)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and component of all documents."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in all documents."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.contamination_report(documents(spark, folder), benchmark)


def mixing_levels() -> dict[str, Column]:
    """The mixing tree: domain, language, source."""
    domain = F.coalesce(*(F.when(F.col("source").isin(held), name) for name, held in DOMAINS.items()), F.lit("forum"))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixing_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(WEIGHTS, "path array<string>, weight double")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mix of nine tenths of all tokens takes, by epoch."""
    levels = mixing_levels()
    rows = documents(spark, folder).select("doc_id", "text", *(level.alias(name) for name, level in levels.items()))
    return mixing.choose_documents(rows, list(levels), mixing_weights(spark), MIX_SHARE, MIX_EPOCHS, MIX_SEED)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of all documents."""
    ledger = quality_rules.apply_policy(quality_rules.ledger(documents(spark, folder)), version=2)
    base = quality_rules.bits(*quality_rules.POLICIES[1])
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failed").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def toxicity_examples(spark: SparkSession, folder: str) -> toxicity.Examples:
    """Examples from the labels, but for the fifth of all ids that is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out(F.col("doc_id")))
    return toxicity.fit_examples(documents(spark, folder), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, with the nearest labelled examples."""
    scored = toxicity.score_toxicity(documents(spark, folder).select("doc_id", "text"),
                                     toxicity_examples(spark, folder))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.evidence")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.secret_report(documents(spark, folder))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents that repeat an earlier passage, and a digest of the rest."""
    texts = documents(spark, folder).select("doc_id", "text")
    return repeated_passages.cut_repeats(texts).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents by two tokenizers, and a digest of how they group."""
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.align_tokens(documents(spark, folder), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))

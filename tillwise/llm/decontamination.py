"""Benchmark passages in training texts, found by runs of ten words.

Every run of ten words of a benchmark item (or the whole of a shorter item) is
a window. Any window of ten words, wherever it starts in a document, holds one
of the document's 5-word runs that start at every sixth word. Only the hashes of
those runs are tested, against a Bloom filter of all 5-word runs inside windows.
The windows around a run that passes are joined with those of the benchmark by
their words, so a hit is always a literal match.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import bloom
from tillwise.llm.rows import lower_ascii, materialise

WINDOW = 10
#: Anything in ASCII but digits and letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words with A-Z in lower case; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def probe(length: int) -> tuple[int, int]:
    """Run length and step of the probes that no window of ``length`` words can slip through."""
    run = max(1, length // 2)
    return run, length - run + 1


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, length, run`` (the words, space-joined) of every window."""
    return (benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
            .withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
            .selectExpr("item_id", "length", "explode(transform(sequence(0, size(words) - length),"
                        " i -> array_join(slice(words, i + 1, length), ' '))) AS run")
            .distinct())


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words of every document.

    Returns a row for each input row: ``doc_id, text_hash, n_words``, ``spans``
    (start and length, in words, of each distinct hit) and ``item_ids``, both
    null without a hit. Null and empty texts have no words; rows that repeat
    get the same result each.
    """
    windows = materialise(benchmark_windows(benchmark))
    lengths = [row["length"] for row in windows.select("length").distinct().orderBy("length").collect()]
    scanned = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                words(F.col("text")).alias("words"))
               .withColumn("n_words", F.size("words").cast("long")))
    found = []
    if lengths:
        parts = [windows.where(F.col("length") == length).select(F.split("run", " ").alias("words"))
                 .selectExpr(f"explode(transform(sequence(0, {length - probe(length)[0]}),"
                             f" i -> xxhash64(slice(words, i + 1, {probe(length)[0]})))) AS key")
                 for length in lengths]
        scanned = bloom.with_filter(scanned, functools.reduce(DataFrame.union, parts), "listed")
        for length in lengths:
            run, step = probe(length)
            scanned = scanned.withColumn(f"probes_{length}", F.expr(
                f"CASE WHEN n_words < {length} THEN array() ELSE transform(sequence(0, int(n_words)"
                f" - {run}, {step}), i -> xxhash64(slice(words, i + 1, {run}))) END"))
            starts = (f"array_distinct(flatten(array_compact(transform(probes_{length}, (key, i) -> CASE"
                      f" WHEN {bloom.might_contain('listed', 'key')} THEN sequence("
                      f"greatest(0, i * {step} - {length - run}),"
                      f" least(i * {step}, int(n_words) - {length})) END))))")
            found.append(f"transform({starts}, i -> struct(i AS start, {length} AS length,"
                         f" array_join(slice(words, i + 1, {length}), ' ') AS run))")
    scanned = materialise(scanned.select(
        "doc_id", "text_hash", "n_words",
        F.expr(f"concat({', '.join(found)})" if found else
               "CAST(array() AS array<struct<start: int, length: int, run: string>>)").alias("runs")))
    key = F.struct("doc_id", "text_hash").alias("key")
    hits = (scanned.where("size(runs) > 0").select(key, F.explode("runs").alias("at"))
            .select("key", "at.*").join(windows, ["length", "run"])
            .groupBy("key").agg(
                F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return scanned.drop("runs").withColumn("key", key).join(hits, "key", "left").drop("key")


def hit_words(spans: str = "spans") -> Column:
    """Number of words inside any of the sorted spans; 0 for null."""
    return F.expr(
        f"coalesce(aggregate({spans}, struct(0L AS n, 0 AS until), (done, span) -> struct("
        " done.n + greatest(0, span.start + span.length - greatest(span.start, done.until)) AS n,"
        " greatest(done.until, span.start + span.length) AS until), done -> done.n), 0L)")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    ``items_sha256`` digests the ids of the items found, sorted as strings and
    comma-joined.
    """
    items = F.coalesce(F.sort_array(F.col("item_ids").cast("array<string>")), F.array().cast("array<string>"))
    return find_passages(documents, benchmark).select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark window; all columns stay."""
    hit = find_passages(documents, benchmark).where("spans IS NOT NULL").select(
        F.struct("doc_id", "text_hash").alias("key"))
    return (documents.select(F.struct("*").alias("row"),
                             F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
            .join(hit, "key", "left_anti").select("row.*"))

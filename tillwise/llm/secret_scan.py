r"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names like ``password``, access keys and long
hexadecimal runs. Other candidates are unbroken strings of one character class;
a window slides over each and its Shannon entropy is updated from the counts of
the character that enters and the one that leaves. Strings with a window above
their class's threshold are reported unless the allow-list knows them. Windows
are as long as the shortest string of their class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import materialise

#: Kinds in the order they are listed at the same start, with the patterns of whole strings.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random_hex": r"[0-9A-Fa-f]{16,}",
    "random_key": r"[0-9A-Za-z]{16,}",
    "random_text": r"[A-Za-z0-9+/_=-]{24,}",
}
BASE = ("assign", "access", "hex")
#: Characters that an assigned value has at least.
MIN_ASSIGNED = 12
#: For each class, the characters in a window and the bits per character that mark it as random.
WINDOWS = {"random_hex": (16, 2.8), "random_key": (16, 3.2), "random_text": (24, 4.0)}
#: Short windows can't tell these classes from long words and numbers, so letters and digits must both occur.
MIXED = ("random_hex", "random_key")
#: Strings that only look random: placeholders and plain sequences.
ALLOWED = r"(?i)example|placeholder|x{6}|0123456789|abcdefghij"


def highest_entropy(codes: str, window: str) -> Column:
    """Bits per character in the window that has most of them, over an array of characters.

    ``window`` names the column with the window's length w. The entropy is
    log2(w) - sum(c * log2(c)) / w for the counts c of the characters in the
    window; a step changes two terms of the sum, those of the characters that
    leave and enter. Null for strings shorter than the window.
    """
    def gain(character: str) -> str:
        """What one more of a character adds to the sum, beside those that stay in the window."""
        count = f"size(filter(stay, x -> x = {codes}[{character}]))"
        return f"element_at(transform(array({count}), n -> (n + 1) * log2(n + 1) - n * log2(greatest(n, 1))), 1)"

    stay = f"slice({codes}, greatest(i - {window} + 1, 0) + 1, least(i, {window} - 1))"
    step = (f"struct(state.total - CASE WHEN i >= {window} THEN {gain(f'i - {window}')} ELSE 0D END + {gain('i')} AS total,"
            f" CASE WHEN i >= {window} THEN least(state.lowest, state.total) ELSE state.lowest END AS lowest)")
    return F.expr(
        f"CASE WHEN size({codes}) >= {window} THEN aggregate(sequence(0, size({codes}) - 1),"
        f" struct(0D AS total, double({window} * {window}) AS lowest),"
        f" (state, i) -> element_at(transform(array({stay}), stay -> {step}), 1),"
        f" state -> log2({window}) - least(state.lowest, state.total) / {window}) END")


def _matches(kind: str) -> Column:
    """Each match with its length and the length of the text between it and the one before."""
    text, pattern = F.col("text"), F.lit(PATTERNS[kind])
    between = F.split(text, PATTERNS[kind], -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else found
    least = MIN_ASSIGNED if kind == "assign" else 0
    zipped = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"),
                          value.alias("value"))
    return F.when(text.rlike(PATTERNS[kind]), F.transform(zipped, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(x["between"]).alias("gap"),
        F.length(x["found"]).alias("length"), (F.length(x["value"]) >= least).alias("valid"),
        (F.lit(None).cast("string") if kind in BASE else x["found"]).alias("string"))))


def find_secrets(documents: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document, in the order of the text.

    Each secret has ``start`` and ``end`` (code points, end exclusive), ``rank``
    (the place of its kind in PATTERNS) and ``kind``. Null and empty texts have
    an empty array; repeated rows get the same result each.
    """
    key = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_id"), F.col("text_hash").alias("_hash")]
    scanned = materialise(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.flatten(F.array_compact(F.array(*map(_matches, PATTERNS)))).alias("matches")))
    before = Window.partitionBy("_id", "_hash", "kind").orderBy("place")
    limits = F.create_map(*(F.lit(x) for kind, (window, bits) in WINDOWS.items()
                            for x in (kind, F.struct(F.lit(window).alias("window"), F.lit(bits).alias("bits")))))
    plain = F.col("kind").isin(*MIXED) & F.col("string").rlike("^([0-9]+|[A-Za-z]+)$")
    # Strings are judged where they were read; what is shuffled after that is only places.
    judged = (scanned.where("size(matches) > 0").select(*key, F.explode("matches").alias("match"))
              .select("_id", "_hash", "match.*")
              .withColumns({"codes": F.expr("transform(split(string, ''), x -> ascii(x))"),
                            "window": limits[F.col("kind")]["window"]})
              .withColumn("valid", F.when(F.col("string").isNull(), F.col("valid")).when(
                  plain | F.col("string").rlike(allowed), False).otherwise(
                  highest_entropy("codes", "window") >= limits[F.col("kind")]["bits"]))
              .drop("string", "codes", "window").distinct())
    placed = judged.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).where("valid")
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    secrets = (placed.groupBy("_id", "_hash").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("end") - F.col("length")).alias("start"), rank.alias("rank"), "end", "kind"))).alias("secrets")))
    return (scanned.select("doc_id", *key).join(secrets, ["_id", "_hash"], "left")
            .select("doc_id", F.coalesce("secrets", F.array()).alias("secrets")))


def secret_report(documents: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every document.

    Spans read ``kind:start:end`` and are comma-joined; ``base_sha256`` digests
    those of the known forms, ``spans`` lists all.
    """
    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE))
    counts = [F.expr(f"bigint(size(filter(secrets, x -> x.kind = '{kind}'))) AS n_{kind}") for kind in BASE]
    return find_secrets(documents).select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))

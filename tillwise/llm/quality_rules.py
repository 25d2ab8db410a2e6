r"""Quality rules as a ledger of failure bits.

Every rule is measured once for each document. Its failure sets one bit, and
the ledger keeps the bits beside the measurements. A policy is a mask of the
rules that count, so policies can be versioned and compared, and rules left
out, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rules in the order of their bits: name and failing condition on the measurements.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: Policies by version: the rules that reject a document.
POLICIES = {
    1: ("too_few_words", "repeated_words"),
    2: ("too_few_words", "repeated_words", "word_length", "symbols", "repeated_lines"),
}
SYMBOLS = "#*$%&|<>"
SPACE = r"[\x20\x09-\x0D]+"


def bits(*rules: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every document; null and empty texts have no words.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to
    an earlier line, and ``n_repeat_words`` the words inside 3-word windows
    found at least twice in the text.
    """
    windows = ("CASE WHEN size(words) < 3 THEN array() ELSE transform(sequence(0, size(words) - 3),"
               " i -> xxhash64(words[i], words[i + 1], words[i + 2])) END")
    # Windows that repeat are neighbours once sorted. The low bits of each hash make room for its
    # place, so that plain longs are sorted; the whole hashes are compared after that.
    packed = ("CASE WHEN size(array_distinct(windows)) < size(windows) THEN sort_array(transform("
              "windows, (key, i) -> shiftleft(shiftright(key, bits), bits) | i)) ELSE array() END")
    repeats = ("filter(transform(packed, at -> int(at & (shiftleft(1L, bits) - 1))),"
               " (at, i) -> windows[at] = get(windows, int(get(packed, i - 1) & (shiftleft(1L, bits) - 1)))"
               " OR windows[at] = get(windows, int(get(packed, i + 1) & (shiftleft(1L, bits) - 1))))")
    text = F.coalesce("text", F.lit(""))
    lines = F.expr(r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE '[^\\x20\\x09-\\x0D]')")
    return (documents
            .select("doc_id", F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
                    (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
            .selectExpr("doc_id", "bigint(size(words)) AS n_words",
                        "bigint(length(array_join(words, ''))) AS word_chars", "n_symbols",
                        "bigint(size(lines)) AS n_lines",
                        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
                        f"{windows} AS windows", "length(bin(size(words))) AS bits")
            .withColumn("packed", F.expr(packed))
            # A repeated window covers its three words, less those before the end of the last one.
            .withColumn("n_repeat_words", F.expr(
                f"aggregate(sort_array({repeats}), struct(0L AS n, 0 AS until), (done, at) -> struct("
                "done.n + at + 3 - greatest(at, done.until) AS n, at + 3 AS until), done -> done.n)"))
            .drop("windows", "bits", "packed"))


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements with ``failed``: bit k is set if rule k of RULES fails."""
    failed = " | ".join(f"CASE WHEN {rule} THEN {1 << k} ELSE 0 END"
                        for k, rule in enumerate(RULES.values()))
    return measure(documents).withColumn("failed", F.expr(failed))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """Add ``kept``: no rule of the policy fails."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(bits(*POLICIES[version])) == 0)


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failed, n_only`` (rejected by it alone)."""
    policy = bits(*POLICIES[version])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(policy).alias("failed")).count()
    rules = ledger.sparkSession.createDataFrame(
        [(rule, bits(rule)) for rule in POLICIES[version]], "rule string, bit int")
    return (rules.join(counts, F.expr("failed & bit != 0"), "left").groupBy("rule").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only")))

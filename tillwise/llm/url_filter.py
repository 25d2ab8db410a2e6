r"""URL verdicts from host and path rules and a list of known pages.

Rules and listed pages go into one table of keys. A URL has a key for every
rule that could fit it (a suffix of its host with a prefix of its path, in the
lengths that rules have) and one for its canonical form. A blocked Bloom filter
drops the keys that are in neither list; the few that pass are joined with the
table, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import bloom
from tillwise.llm.rows import LOWER, UPPER

#: Query parameters that name a campaign, not a page.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*&?"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and the rest from ``?`` or ``#``; all empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    rest = F.regexp_extract(after, r"^[^?#]*(?s:(.*))", 1)
    return F.translate(host, UPPER, LOWER), path, rest


def canonical(host: Column, path: Column, rest: Column) -> Column:
    """One spelling of a page's address: no scheme, ``www.``, closing slash, fragment or tracking."""
    query = F.regexp_replace(F.regexp_extract(rest, r"^(\?[^#]*)", 1), TRACKING, "")
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""),
                    F.regexp_replace(query, r"[?&]+$", ""))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains if the page's path starts with the rule's;
    the longest one that fits decides. Without any, pages whose canonical URL
    is that of a row of ``listed`` (column ``url``) are blocked and all others
    allowed. A null URL, or one without ``://``, has an empty host and path and
    is allowed.
    """
    entries = (rules.select(
        F.concat(F.lit("rule "), "host", F.lit(" "), "path").alias("key"), F.concat("host", "path").alias("rule"),
        "verdict").union(_with_parts(listed.select("url")).where("host != ''").select(
            F.concat(F.lit("page "), "page"), F.lit(None).cast("string"), F.lit("block")).distinct()))
    shapes = (rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
              .distinct().collect())
    keys = F.array(F.concat(F.lit("page "), "page"), *(
        F.when(F.length("path") >= shape["length"], F.concat(
            F.lit("rule "), F.substring_index("host", ".", -shape["labels"]), F.lit(" "),
            F.substring("path", 1, shape["length"]))) for shape in shapes))
    # Each URL is judged once, however many pages have it.
    urls = _with_parts(pages.select("url").distinct()).where("host != ''").select("url", keys.alias("keys"))
    passed = (bloom.with_filter(urls, entries.select(F.xxhash64("key")), "listed")
              .selectExpr("url", "explode(filter(array_distinct(array_compact(keys)), key -> exists(array("
                          f"xxhash64(key)), hash -> {bloom.might_contain('listed', 'hash')}))) AS key"))
    judged = (passed.join(entries, "key").groupBy("url")
              .agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)).alias("length"), "rule", "verdict")).alias("best"))
              .select("url", "best.rule", "best.verdict"))
    return (pages.select("page_id", "url").join(judged, "url", "left").transform(_with_parts)
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))


def _with_parts(rows: DataFrame) -> DataFrame:
    """Add host, path and the canonical ``page`` of column ``url``."""
    host, path, rest = split_url(F.col("url"))
    return rows.withColumns({"host": host, "path": path, "_rest": rest}).withColumn(
        "page", canonical(F.col("host"), F.col("path"), F.col("_rest"))).drop("_rest")

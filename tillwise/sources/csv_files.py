"""Plain CSV files of any size as upload rows, each file read by many tasks.

Spark hands out a file in blocks, cut at line breaks. But a line break inside
quotes doesn't end a row, and whether a line starts inside quotes depends on all
lines before it. So each line first tells what it does to that state: it leaves
it as it is, turns it round, or sets it. Such steps add up, within blocks and
then from block to block, and so do the numbers of the rows that end.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, StringType

from tillwise.session import checkpoint_dir

#: Text that starts outside quotes and also ends there. Quotes count at the start of a field only.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
CLOSED = rf"\A(?:{_FIELD},)*+{_FIELD}\z"
#: A line that holds no row.
BLANK = r'\A(?: *+|" *+")[\r\n]*+\z'

LINE = ["row", "part"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their ends, by file, block and place; a lone carriage return ends a line, too."""
    # The name comes percent-encoded, but with plus signs as they are.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    text = F.concat(F.decode(F.col("value").cast("binary"), "ISO-8859-1"), F.lit("\n"))
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), name.alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
                    F.split(text, r"(?<=\r)(?!\n)", -1).alias("parts"))
            .select("file", "file_name", "block", "row", F.posexplode("parts").alias("part", "text")))


def _odd(number: Column) -> Column:
    return number % 2


def _quote_steps(lines: DataFrame) -> DataFrame:
    """Add what the lines of a block up to each one do to the state: ``turns``, and ``base`` once it was set."""
    from_outside = (F.contains("text", F.lit('"')) & ~F.col("text").rlike(CLOSED)).cast("int")
    from_inside = (~F.contains("text", F.lit('"')) | ~F.concat(F.lit('"'), "text").rlike(CLOSED)).cast("int")
    so_far = Window.partitionBy("file", "block").orderBy(*LINE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lines.withColumns({"outside": from_outside, "inside": from_inside})
            .withColumn("turns", F.sum(F.when(F.col("outside") > F.col("inside"), 1).otherwise(0)).over(so_far))
            .withColumn("base", F.last(F.when(F.col("outside") == F.col("inside"), _odd(F.col("outside") + F.col("turns"))),
                                       ignorenulls=True).over(so_far))
            .drop("outside", "inside"))


def _numbered(steps: DataFrame) -> DataFrame:
    """Lines that belong to a row, with its ``line_no`` and whether they start and end inside quotes."""
    blocks_before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lines_before = Window.partitionBy("file", "block").orderBy(*LINE)
    states = (steps.groupBy("file", "block").agg(F.max("turns").alias("turned"), F.max_by("base", F.struct(*LINE)).alias("set"))
              .withColumn("turned_before", F.coalesce(F.sum("turned").over(blocks_before), F.lit(0)))
              .withColumn("base_before", F.coalesce(F.last(_odd(F.col("set") + F.col("turned_before")), ignorenulls=True)
                                                    .over(blocks_before), F.lit(0)))
              .select("file", "block", "turned_before", "base_before"))
    base = F.coalesce(_odd(F.col("base") + F.col("turned_before")), F.col("base_before"))
    lines = (steps.join(states, ["file", "block"])
             .withColumn("ends_open", _odd(base + F.col("turned_before") + F.col("turns")) == 1)
             .withColumn("starts_open", F.coalesce(F.lag("ends_open").over(lines_before),
                                                   _odd(F.col("base_before") + F.col("turned_before")) == 1))
             .filter(F.col("starts_open") | ~F.col("text").rlike(BLANK)))
    ended = F.when(F.col("ends_open"), 0).otherwise(1)
    rows = (lines.groupBy("file", "block").agg(F.sum(ended).alias("rows"))
            .select("file", "block", F.coalesce(F.sum("rows").over(blocks_before), F.lit(0)).alias("rows_before")))
    earlier = F.sum(ended).over(lines_before.rowsBetween(Window.unboundedPreceding, -1))
    return (lines.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(rows, ["file", "block"])
            .select("file", "file_name", (F.col("rows_before") + F.col("earlier")).alias("line_no"), *LINE, "block", "text",
                    "starts_open", "ends_open"))


@F.pandas_udf(ArrayType(StringType()))
def _fields(texts: pd.Series) -> pd.Series:
    csv.field_size_limit(sys.maxsize)
    return pd.Series([next(csv.reader(io.StringIO(text, newline=""))) for text in texts], dtype=object)


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, fields)`` of every row of the Latin-1 CSV files under a folder or glob.

    The header has number 0 and blank lines have none. A file of blank
    lines gets an empty header; Spark passes over files of no bytes. Only a row that spans lines is put together from
    several of them; a quote that is never closed makes the rest of its file one row.
    """
    checkpoint_dir(spark)
    lines = _numbered(_quote_steps(_lines(spark, path)).checkpoint()).checkpoint()
    whole = ~F.col("starts_open") & ~F.col("ends_open")
    joined = (lines.filter(~whole).groupBy("file", "file_name", "line_no")
              .agg(F.array_join(F.sort_array(F.collect_list(F.struct("block", *LINE, "text"))).getField("text"), "").alias("text")))
    rows = (lines.filter(whole).select(joined.columns).union(joined)
            .select("file_name", F.col("line_no").cast("long"), _fields("text").alias("fields")))
    # Names alone are read here, no contents.
    names = spark.read.format("binaryFile").load(path).select(F.substring_index("path", "/", -1).alias("file_name"))
    empty = names.join(lines.select("file_name").distinct(), "file_name", "left_anti")
    return rows.union(empty.select("file_name", F.lit(0).cast("long"), F.array().cast("array<string>")))

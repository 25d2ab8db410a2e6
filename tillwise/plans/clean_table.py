"""A clean sales table that grows with new lines instead of being built again.

Of each delivery, the valid lines that the table doesn't have yet are stored,
together with how many of them have each quantity and price. These counts can be
added up, so the outlier fences of the whole table follow from them without a
look at older lines. Fences apply when the table is read: a line that was an
outlier yesterday may well belong to it today, and the other way round.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillwise.operators import cleaning
from tillwise.session import output_dir
from tillwise.sources.tables import distinct_lines

LINES = ("line_no long, invoice string, stock_code string, description string, quantity long,"
         " invoice_ts timestamp_ntz, price double, customer_id string, country string")
COUNTS = "quantity long, price double, lines long"

#: Tables built for reports in this process, with their fences, by session and source files.
_built: dict[tuple, tuple[str, Column]] = {}


def add_lines(table: str, lines: DataFrame) -> None:
    """Add raw invoice lines to the table in the folder ``table``, which needn't exist yet.

    Lines that are there already, by ``line_no``, are left out, so a delivery
    can be repeated. A delivery counts once its counts are written, as the last
    step; what a stopped one leaves behind is never read.
    """
    spark, delivery = lines.sparkSession, f"delivery=d{uuid.uuid4().hex}"
    parsed = cleaning.parse_timestamps(distinct_lines(lines)).where("valid")
    new = cleaning.drop_invalid_lines(parsed).select(*(field.split()[0] for field in LINES.split(", ")))
    if not _is_new(spark, table):
        first, last = lines.agg(F.min("line_no"), F.max("line_no")).first()
        # Numbers rise from one delivery to the next, so few stored files hold any of this range.
        known = stored_lines(spark, table).where(F.col("line_no").between(F.lit(first), F.lit(last)))
        if not known.isEmpty():  # Else a join would shuffle the whole delivery for nothing.
            new = new.join(known.select("line_no"), "line_no", "left_anti")
    new.write.parquet(f"{table}/lines/{delivery}")
    (spark.read.schema(LINES).parquet(f"{table}/lines/{delivery}").groupBy("quantity", "price")
     .agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{table}/counts/{delivery}"))


def _is_new(spark: SparkSession, table: str) -> bool:
    try:
        stored_counts(spark, table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return True
    return False


def stored_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{COUNTS}, delivery string").parquet(f"{table}/counts")


def stored_lines(spark: SparkSession, table: str) -> DataFrame:
    """All valid lines of complete deliveries, outliers included."""
    complete = [row["delivery"] for row in stored_counts(spark, table).select("delivery").distinct().collect()]
    return (spark.read.schema(f"{LINES}, delivery string").parquet(f"{table}/lines")
            .where(F.col("delivery").isin(complete)).drop("delivery"))


def fences(spark: SparkSession, table: str) -> Column:
    """The condition that a stored line is no outlier, from the counts alone."""
    quantity, price = cleaning.bounds_in_turn(stored_counts(spark, table), ["quantity", "price"])
    return cleaning.between_bounds("quantity", quantity) & cleaning.between_bounds("price", price)


def read_clean(spark: SparkSession, table: str, columns: list[str] | None = None,
               inside: Column | None = None) -> DataFrame:
    """The clean lines. ``columns`` names the text columns that are needed; no other is read.

    ``inside`` may give the table's :func:`fences`, if they are known.
    """
    kept = stored_lines(spark, table).where(fences(spark, table) if inside is None else inside)
    if columns is not None:
        kept = kept.select("line_no", "quantity", "invoice_ts", "price", *columns)
    if "description" not in kept.columns:
        return cleaning.finish_lines(kept)
    # Only lines without a description, few as they are, have to meet their product's.
    missing = F.col("description").isNull()
    return cleaning.finish_lines(kept.where(~missing)).union(cleaning.finish_lines(kept.where(missing), kept))


def table_for(spark: SparkSession, path: str, lines: DataFrame) -> tuple[str, Column]:
    """The clean table of a source that can't hold one itself, and its fences.

    It is built under the checkpoint folder when a report first asks for it, and
    again once the source's files have changed.
    """
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size",
                                            "_metadata.file_modification_time").distinct()
    stamp = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    source = (spark.sparkContext.applicationId, path, *stamp)
    if source not in _built:
        table = output_dir(spark, "clean-table")
        add_lines(table, lines)
        _built[source] = table, fences(spark, table)
    return _built[source]

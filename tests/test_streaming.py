"""Streams: any batching and a restart give the same final tables as the whole table at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tillwise.operators import cleaning, features
from tillwise.sources.tables import read_table
from tillwise.streaming import clean_stream, sales_stream, uploads_stream


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, late rows mixed into later files."""
    chunks = df.withColumn("_part", (F.abs(F.hash("*")) % parts)).cache()
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        chunks.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    chunks.unpersist()
    return paths


def move_in(paths, source):
    """Publish staged files into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_sales_stream_with_restart_equals_batch(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "invoice_lines")
    # Re-deliver a slice of lines in a later file, as a duplicated batch would.
    redelivered = lines.filter(F.col("line_no") % 17 == 0)
    staged = split_into_files(spark, lines.unionByName(redelivered), str(tmp_path / "stage"), 4)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    move_in(staged[:2], source)
    sales_stream.run_sales_stream(spark, source, out).awaitTermination()
    move_in(staged[2:], source)
    sales_stream.run_sales_stream(spark, source, out).awaitTermination()
    assert_same_rows(sales_stream.read_valid_lines(spark, out),
                     duck_frame(odd_dir, sales_stream.STREAM_VALID_LINES_SQL), key=["line_no"])
    assert_same_rows(sales_stream.read_revenue_by_day(spark, out),
                     duck_frame(odd_dir, sales_stream.STREAM_REVENUE_BY_DAY_SQL))
    assert_same_rows(sales_stream.read_product_daily_units(spark, out),
                     duck_frame(odd_dir, sales_stream.STREAM_PRODUCT_DAILY_UNITS_SQL))


def test_segment_and_quote_streams_equal_batch(spark, odd_dir, tmp_path):
    for name, run, read, sql in [
            ("segment_feed", sales_stream.run_segment_stream, sales_stream.read_segment_demand,
             sales_stream.STREAM_SEGMENT_DEMAND_SQL),
            ("competitor_quotes", sales_stream.run_competitor_stream,
             sales_stream.read_competitor_daily, features.DAILY_COMPETITOR_PRICES_SQL)]:
        staged = split_into_files(spark, read_table(spark, odd_dir, name), str(tmp_path / name), 3)
        source, out = str(tmp_path / f"{name}-src"), str(tmp_path / f"{name}-out")
        move_in(staged[:1], source)
        run(spark, source, out).awaitTermination()
        move_in(staged[1:], source)
        run(spark, source, out).awaitTermination()
        assert_same_rows(read(spark, out), duck_frame(odd_dir, sql))


@pytest.mark.parametrize("kind, table", [("csv", "sales_files"), ("xlsx", "sales_workbooks")])
def test_upload_ingest_loads_each_upload_once(spark, small_dir, tmp_path, kind, table):
    uploads_df = read_table(spark, small_dir, table)
    staged = split_into_files(spark, uploads_df.unionByName(uploads_df), str(tmp_path / "stage"), 2)
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    move_in(staged[:1], source)
    uploads_stream.run_upload_ingest(spark, source, out, kind).awaitTermination()
    move_in(staged[1:], source)
    uploads_stream.run_upload_ingest(spark, source, out, kind).awaitTermination()
    from tillwise.sources import uploads
    batch = (uploads.read_sales_csv(uploads_df) if kind == "csv"
             else uploads.read_sales_workbooks(uploads_df))
    streamed = uploads_stream.read_ingested_lines(spark, out)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_streams_go_on_after_a_first_batch_without_valid_rows(spark, tmp_path):
    def stream(run, schema, first, later):
        source, out = str(tmp_path / f"{run.__name__}-in"), str(tmp_path / run.__name__)
        for rows in (first, later):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
            run(spark, source, out).awaitTermination()
            yield out

    line = ("1", "A", "a", 2)
    runs = stream(sales_stream.run_sales_stream, sales_stream.RAW_LINE_SCHEMA,
                  [(1, *line, "N/A", 1.5, None, "UK")], [(2, *line, "12/1/2022 9:05", 1.5, None, "UK")])
    assert sales_stream.read_valid_lines(spark, next(runs)).count() == 0
    out = next(runs)
    assert [r.line_no for r in sales_stream.read_valid_lines(spark, out).collect()] == [2]
    assert [r.revenue for r in sales_stream.read_revenue_by_day(spark, out).collect()] == [3.0]
    quotes = stream(sales_stream.run_competitor_stream, sales_stream.QUOTE_SCHEMA,
                    [("A", None, 1.0, 1.0, 1.0, 1.0)], [("A", "2022-12-01", 2.0, 1.0, 1.0, 1.0)])
    assert sales_stream.read_competitor_daily(spark, next(quotes)).count() == 0
    assert [r.our_price for r in sales_stream.read_competitor_daily(spark, next(quotes)).collect()] == [2.0]


def test_clean_stream_equals_cleaning_all_lines_after_every_restart(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "invoice_lines")
    parts = split_into_files(spark, lines.union(lines.filter("line_no % 17 = 0")), str(tmp_path / "staged"), 4)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for published in (parts[:2], parts[2:]):
        move_in(published, source)
        clean_stream.run_clean_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
        arrived = spark.read.parquet(source)
        want = cleaning.clean_sales(arrived).toPandas()
        assert_same_rows(clean_stream.read_clean_sales(spark, out), want, key=["line_no"])
    assert clean_stream.read_unparseable_lines(spark, out).count() == cleaning.unparseable_lines(lines).distinct().count()


def test_sales_stream_keeps_no_state_and_stores_lines_once(spark, tmp_path):
    """Lines come again within a file, in the next file and after a restart."""
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    good, bad = ("A", "a", "b", 2, "12/1/2022 9:05", 1.5, None, "UK"), ("A", "a", "b", 2, "N/A", 1.5, None, "UK")
    for numbers in ([1, 1, 2], [2, 3], [1, 4]):
        rows = [(n + shift, *line) for n in numbers for shift, line in ((0, good), (10, bad))]
        spark.createDataFrame(rows, sales_stream.RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = sales_stream.run_sales_stream(spark, source, out)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert sorted(r.line_no for r in sales_stream.read_valid_lines(spark, out).collect()) == [1, 2, 3, 4]
    assert sorted(r.line_no for r in spark.read.parquet(f"{out}/unparseable_lines").collect()) == [11, 12, 13, 14]
    assert [r.lines for r in sales_stream.read_revenue_by_day(spark, out).collect()] == [4]


def test_a_batch_of_many_months_is_stored_as_it_arrives(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(month, "A", "a", "b", 2, f"{month}/1/2022 9:05", 1.5, None, "UK") for month in range(1, 13)]
    spark.createDataFrame(rows, sales_stream.RAW_LINE_SCHEMA).coalesce(1).write.parquet(source)
    sales_stream.run_sales_stream(spark, source, out).awaitTermination()
    stored = spark.read.parquet(f"{out}/valid_lines").select("line_no", "_metadata.file_path")
    assert stored.count() == 12 and stored.select("file_path").distinct().count() == 1
    assert sales_stream.read_revenue_by_day(spark, out).count() == 12


def test_only_batches_that_may_repeat_stored_lines_are_joined_with_them(spark, tmp_path, capsys):
    path = str(tmp_path / "valid_lines")
    spark.range(1, 5).toDF("line_no").write.parquet(f"{path}/batch_id=0")
    for numbers, joined in [((5, 8), False), ((3, 8), True)]:
        batch = spark.range(*numbers).toDF("line_no")
        found = sales_stream._new_lines(batch, batch, path, 1)
        capsys.readouterr()
        found.explain()
        assert ("LeftAnti" in capsys.readouterr().out) == joined
        assert sorted(row.line_no for row in found.collect()) == [5, 6, 7]

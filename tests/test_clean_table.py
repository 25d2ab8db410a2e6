"""The growing clean table against cleaning all lines at once."""

from __future__ import annotations

import random

from tillwise.operators import cleaning
from tillwise.plans import clean_table

RAW = ("line_no long, invoice string, stock_code string, description string, quantity long, invoice_date string,"
       " price double, customer_id string, country string")


def made_lines():
    """Amounts spread more widely from delivery to delivery, so fences move and old outliers come back."""
    rng = random.Random(3)
    rows = []
    for n in range(900):
        spread = 1 + n // 300 * 4
        price = rng.choice([1.0, 2.5, 3.0 * spread, float("nan"), -1.0, 40.0])
        date = rng.choice(["3/4/2023 9:05", "2023-05-06 10:00:00", "N/A"])
        rows.append((n, f"i{n // 5}", rng.choice(["a", "b", "c", None]), rng.choice([None, f"name {n // 100}"]),
                     rng.choice([None, 0, 1, 2, 3 * spread, 30]), date, price, rng.choice([None, "7"]), "Land"))
    return rows


def test_any_order_of_deliveries_gives_the_table_of_all_lines(spark, tmp_path):
    rows = made_lines()
    want = sorted(map(tuple, cleaning.clean_sales(spark.createDataFrame(rows, RAW)).collect()))
    parts = [rows[:300], rows[250:600] + rows[290:310], rows[600:], rows[100:200], rows[:0]]
    for number, order in enumerate([(0, 1, 2, 3, 4), (4, 2, 3, 1, 0)]):
        table, fences = str(tmp_path / str(number)), set()
        for part in order:
            clean_table.add_lines(table, spark.createDataFrame(parts[part], RAW))
            fences.add(str(clean_table.fences(spark, table)))
        assert len(fences) > 1
        assert sorted(map(tuple, clean_table.read_clean(spark, table).collect())) == want


def test_a_stopped_delivery_is_not_read(spark, tmp_path):
    table, lines = str(tmp_path / "t"), spark.createDataFrame(made_lines(), RAW)
    clean_table.add_lines(table, lines.where("line_no < 500"))
    before = clean_table.read_clean(spark, table).count()
    stored = clean_table.stored_lines(spark, table)
    stored.selectExpr("line_no + 5000 AS line_no", *stored.columns[1:]).write.parquet(f"{table}/lines/delivery=dstopped")
    assert clean_table.read_clean(spark, table).count() == before


def test_a_source_is_cleaned_again_once_its_files_change(spark, tmp_path):
    path, rows = str(tmp_path / "lines.parquet"), made_lines()
    counts = []
    for end in (300, 900):
        spark.createDataFrame(rows[:end], RAW).write.mode("overwrite").parquet(path)
        lines = spark.read.parquet(path)
        table, inside = clean_table.table_for(spark, path, lines)
        assert clean_table.table_for(spark, path, lines)[0] == table
        counts.append(clean_table.read_clean(spark, table, ["country"], inside).count())
    assert counts[0] < counts[1] == cleaning.clean_sales(spark.createDataFrame(rows, RAW)).count()

"""Returns, margins, names and stock classes: worked examples, brute force and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tillwise.operators import assortment, margins, returns
from tillwise.plans import products

LINES = ("line_no long, invoice string, stock_code string, quantity long, invoice_date string, price double,"
         " customer_id string")


def match_one_by_one(rows):
    """Apply cancellations in order, each to the latest earlier sales that have units left."""
    sales = {row[0]: row for row in rows if not row[1].startswith("C")}
    returned, unmatched = dict.fromkeys(sales, 0), {}
    for number, _, code, quantity, when, _, customer in sorted(
            (row for row in rows if row[1].startswith("C")), key=lambda row: (row[4], row[0])):
        need = -quantity
        fitting = [sale for sale in sales.values() if customer and sale[6] == customer and sale[2] == code and sale[4] <= when]
        for sale in sorted(fitting, key=lambda row: (row[4], row[0]), reverse=True):
            taken = min(need, sale[3] - returned[sale[0]])
            returned[sale[0]] += taken
            need -= taken
        if need:
            unmatched[number] = need
    return returned, unmatched


@pytest.mark.parametrize("seed", range(3))
def test_cancellations_take_back_the_latest_sales(spark, seed):
    rng = random.Random(seed)
    rows = []
    for number in range(600):
        cancelled = rng.random() < 0.45
        when = f"2023-01-{rng.randint(1, 9):02} {rng.randint(8, 10):02}:00:00"
        rows.append((number, f"{'C' if cancelled else ''}{number}", rng.choice("ab"),
                     rng.randint(1, 9) * (-1 if cancelled else 1), when, 2.0, rng.choice(["7", "8", "9", None])))
    settled = returns.match_returns(returns.sold_and_cancelled(spark.createDataFrame(rows, LINES))).cache()
    returned, unmatched = match_one_by_one(rows)
    sales = returns.net_sales(settled).collect()
    assert {row.line_no: row.returned for row in sales} == returned and len(sales) == len(returned)
    assert all(row.net_revenue == 2.0 * row.net_quantity == 2.0 * (row.quantity - row.returned) for row in sales)
    assert {row.line_no: row.unmatched for row in returns.unmatched_cancellations(settled).collect()} == unmatched


def test_sales_never_cancelled_stay_in_their_partitions(spark):
    lines = spark.range(0, 90, 1, 3).selectExpr(
        "id AS line_no", "string(id) AS invoice", "string(id % 4) AS stock_code", "5L AS quantity",
        "'2023-01-02 08:00:00' AS invoice_date", "2D AS price", "string(id % 7) AS customer_id")
    settled = returns.match_returns(returns.sold_and_cancelled(lines))
    assert settled.where("matched = 0").count() == 90
    parts = settled.select("line_no", F.spark_partition_id().alias("part")).groupBy("part").agg(
        F.sort_array(F.collect_list("line_no")).alias("numbers")).collect()
    assert sorted(row.numbers for row in parts) == [list(range(start, start + 30)) for start in (0, 30, 60)]


def test_written_net_sales_account_for_every_cancelled_unit(spark, odd_dir, tmp_path):
    paths = products.write_net_sales(spark, odd_dir, str(tmp_path))
    cancelled = spark.read.parquet(paths["settled"]).where("cancelled").selectExpr("sum(-quantity)").first()[0]
    returned = spark.read.parquet(paths["net_sales"]).selectExpr("sum(returned)").first()[0]
    unmatched = spark.read.parquet(paths["unmatched_cancellations"]).selectExpr("sum(unmatched)").first()[0]
    assert returned + unmatched == cancelled > returned


@pytest.mark.parametrize("name,sql,key", [
    ("product_margins", margins.PRODUCT_MARGINS_SQL, ["stock_code", "year_month"]),
    ("product_names", assortment.PRODUCT_NAMES_SQL, ["stock_code", "name"]),
    ("stock_classes", assortment.STOCK_CLASSES_SQL, ["stock_code"])])
@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_product_tables_match_their_statements(spark, request, name, sql, key, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(products, name)(spark, path), duck_frame(path, sql), key=key)


def test_a_correction_counts_from_its_own_day(spark):
    day = dt.date(2023, 1, 1)
    costs = spark.createDataFrame(
        [(1, "a", day, 2.0), (2, "a", dt.date(2023, 1, 5), 3.0), (9, "a", day, 2.5), (10, "a", day, float("nan")),
         (11, "a", None, 1.0), (12, None, day, 1.0), (13, "a", dt.date(2023, 1, 6), 0.0)],
        "cost_no long, stock_code string, valid_from date, unit_cost double")
    days = spark.createDataFrame([("a", dt.date(2022, 12, 31)), ("a", day), ("a", dt.date(2023, 1, 7)), ("b", day)],
                                 "stock_code string, date date")
    assert [row.unit_cost for row in margins.add_unit_cost(days, costs).orderBy("stock_code", "date").collect()] == [
        None, 2.5, 3.0, None]


def test_the_price_with_the_most_profit_wins(spark):
    day = dt.date(2023, 1, 1)
    codes = ["a", "steep", "no cost", "unknown"]
    grid = spark.createDataFrame([(code, step, 10.0, 10 * (0.8 + 0.4 * step / 19)) for code in codes for step in range(20)],
                                 "stock_code string, grid_index int, current_price double, price double")
    series = spark.createDataFrame([(code, day + dt.timedelta(n), 5 if n >= 10 else 900) for code in codes for n in range(40)],
                                   "stock_code string, date date, quantity long")
    elasticity = spark.createDataFrame([("a", -2.0), ("steep", -10.5), ("no cost", -2.0), ("unknown", None)],
                                       "stock_code string, elasticity double")
    costs = spark.createDataFrame([(n, code, day, 6.0) for n, code in enumerate(codes) if code != "no cost"],
                                  "cost_no long, stock_code string, valid_from date, unit_cost double")
    [best] = margins.most_profitable_price(grid, series, elasticity, costs).collect()
    assert (best.stock_code, best.grid_index, best.unit_cost) == ("a", 19, 6.0)
    assert [round(value, 6) for value in (best.price, best.units, best.profit)] == [12.0, 24.305556, 145.833333]
    base = 10 * (0.8 + 0.4 * 9 / 19)
    assert best.uplift == pytest.approx(best.profit - (base - 6) * 35 * (base / 10) ** -2)

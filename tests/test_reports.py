"""Reports: hand-sized cases and the DuckDB statements on sample tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck_frame
from tillwise.operators import reports
from tillwise.plans import reports as jobs

CLEAN_SCHEMA = ("line_no long, invoice string, stock_code string, description string, "
                "quantity long, invoice_ts timestamp_ntz, price double, customer_id string, "
                "country string, revenue double, year_month string, weekday string, hour int")


def clean_rows(spark, rows):
    """rows: (invoice, description, customer, revenue, ts)."""
    out = []
    for i, (inv, desc, cust, rev, ts) in enumerate(rows):
        ts = ts or dt.datetime(2022, 1, 3, 10, 0)
        out.append((i, inv, "S", desc, 1, ts, float(rev), cust, "UK", float(rev),
                    ts.strftime("%Y-%m"), ts.strftime("%A"), ts.hour))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def test_new_vs_returning_leaves_out_unknown(spark):
    df = clean_rows(spark, [("1", "a", "X", 10, None), ("1", "b", "X", 5, None),
                            ("2", "a", "Y", 20, None), ("3", "a", "Y", 30, None),
                            ("4", "a", "Unknown", 99, None)])
    got = {r.customer_class: (r.customers, r.revenue) for r in reports.new_vs_returning(df).collect()}
    assert got == {"New Customers": (1, 15.0), "Returning Customers": (1, 50.0)}


def test_average_order_value_sums_invoices_first(spark):
    df = clean_rows(spark, [("1", "a", "X", 10, None), ("1", "b", "X", 20, None),
                            ("2", "a", "Y", 50, None)])
    row = reports.average_order_value(df).first()
    assert (row.orders, row.avg_order_value) == (2, 40.0)


def test_basket_matrix_counts_each_invoice_once(spark):
    df = clean_rows(spark, [("1", "A", "X", 1, None), ("1", "A", "X", 1, None),
                            ("1", "B", "X", 1, None), ("2", "A", "X", 1, None),
                            ("2", "B", "X", 1, None), ("3", "C", "X", 1, None)])
    got = {(r.product_a, r.product_b): r.invoices
           for r in reports.basket_cooccurrence(df).collect()}
    assert len(got) == 9
    assert got[("A", "B")] == got[("B", "A")] == 2
    assert all(v == 0 for k, v in got.items() if k not in {("A", "B"), ("B", "A")})


def test_highlights_break_ties_by_smallest_item(spark):
    monday = dt.datetime(2022, 1, 3, 9, 0)
    friday = dt.datetime(2022, 1, 7, 10, 0)
    df = clean_rows(spark, [("1", "b", "X", 5, monday), ("2", "a", "X", 5, friday)])
    got = {r.dimension: r.item for r in reports.sales_highlights(df).collect()}
    assert got["weekday"] == "Friday" and got["product"] == "a" and got["hour"] == "9"


CASES = [
    ("revenue_by_month", reports.REVENUE_BY_MONTH_SQL, None),
    ("revenue_by_weekday", reports.REVENUE_BY_WEEKDAY_SQL, None),
    ("revenue_by_hour", reports.REVENUE_BY_HOUR_SQL, None),
    ("revenue_by_country", reports.REVENUE_BY_COUNTRY_SQL, None),
    ("top_products", reports.TOP_PRODUCTS_SQL, ["rank"]),
    ("bottom_products", reports.BOTTOM_PRODUCTS_SQL, ["rank"]),
    ("bottom_countries", reports.BOTTOM_COUNTRIES_SQL, ["rank"]),
    ("most_frequent_products", reports.MOST_FREQUENT_PRODUCTS_SQL, ["rank"]),
    ("new_vs_returning", reports.NEW_VS_RETURNING_SQL, None),
    ("average_order_value", reports.AVERAGE_ORDER_VALUE_SQL, None),
    ("basket_cooccurrence", reports.BASKET_COOCCURRENCE_SQL, None),
    ("sales_highlights", reports.SALES_HIGHLIGHTS_SQL, None),
    ("product_highlights", reports.PRODUCT_HIGHLIGHTS_SQL, None),
    ("business_overview", reports.BUSINESS_OVERVIEW_SQL, None),
    ("product_kpis", reports.PRODUCT_KPIS_SQL, None),
    ("product_drilldown", reports.PRODUCT_DRILLDOWN_SQL, None),
    ("list_products", reports.LIST_PRODUCTS_SQL, None),
    ("product_monthly_revenue", reports.PRODUCT_MONTHLY_REVENUE_SQL, None),
]


@pytest.mark.parametrize("name, sql, key", CASES)
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, name, sql, key, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_frame(folder, sql), key=key)

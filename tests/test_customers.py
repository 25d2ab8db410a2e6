"""Segment moves, repeat purchases and suggestions: hand-worked rows and laws on sample tables."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tillwise.operators import lifecycle, suggestions
from tillwise.plans import customers, sales, segmentation

LINES = "customer_id string, invoice string, stock_code string, invoice_ts timestamp_ntz, revenue double"


def test_states_carry_on_and_count_an_invoice_once(spark):
    day = lambda month, d: dt.datetime(2022, month, d)
    clean = spark.createDataFrame(
        [("a", "1", "X", day(1, 31), 5.0), ("a", "1", "Y", day(2, 1), 1.0), ("a", None, "X", day(4, 2), 2.0),
         ("b", "2", "X", day(3, 3), 4.0)], LINES)
    states = lifecycle.states_by_period(lifecycle.purchases(clean), F.month("invoice_ts"), F.lit(5))
    got = sorted(tuple(row) for row in states.select(
        "customer_id", "period", "frequency", "monetary", "bought").collect())
    assert got == [("a", 1, 1, 5.0, True), ("a", 2, 1, 6.0, True), ("a", 3, 1, 6.0, False),
                   ("a", 4, 1, 8.0, True), ("a", 5, 1, 8.0, False),
                   ("b", 3, 1, 4.0, True), ("b", 4, 1, 4.0, False), ("b", 5, 1, 4.0, False)]


def test_months_of_segment_moves_follow_from_each_other(spark, small_dir):
    moves = customers.segment_migration(spark, small_dir).toPandas()
    months = sorted(moves.year_month.unique())
    for before, month in zip(months, months[1:]):
        left = moves[(moves.year_month == month) & (moves.from_segment != "Unknown Customer")]
        assert (left.groupby("from_segment").customers.sum().to_dict()
                == moves[moves.year_month == before].groupby("to_segment").customers.sum().to_dict())
    sizes = {row.segment: row.customers for row in segmentation.segment_sizes(spark, small_dir).collect()}
    assert moves[moves.year_month == months[-1]].groupby("to_segment").customers.sum().to_dict() == sizes


def test_repurchase_chances_beat_the_average(spark, mid_dir):
    earlier = customers.repurchase_forecast(spark, mid_dir).toPandas().dropna(subset="bought_again")
    outcome = earlier.bought_again.astype(float)
    assert 0 < outcome.mean() < 1 and earlier.probability.between(0, 1).all()
    assert ((earlier.probability - outcome) ** 2).mean() < ((outcome.mean() - outcome) ** 2).mean()


def test_empty_sales_have_no_forecast(spark):
    assert lifecycle.repurchase_forecast(spark.createDataFrame([], LINES)).count() == 0


def test_suggestions_weigh_shared_invoices(spark):
    baskets = {"1": "AB", "2": "AB", "3": "AC", "4": "BCD", "5": "A", "6": "BC"}
    buyers = {"1": "u", "2": "u", "3": "v", "4": "Unknown", "5": "w", "6": "Unknown"}
    clean = spark.createDataFrame(
        [(buyers[invoice], invoice, code, dt.datetime(2022, 1, 1), 1.0)
         for invoice, codes in baskets.items() for code in codes], LINES)
    got = {(row.customer_id, row["rank"], row.stock_code, row.score)
           for row in suggestions.customer_product_suggestions(clean, min_invoices=2).collect()}
    # A is on four invoices and B on four; A and B share two, B and C two.
    assert got == {("u", 1, "C", 0.5), ("v", 1, "B", 1.166667), ("w", 1, "B", 0.5)}


def test_suggestions_do_not_depend_on_how_the_work_is_split(spark, mid_dir, monkeypatch):
    clean = sales.clean_lines(spark, mid_dir, ["invoice", "stock_code", "customer_id"])
    held = clean.select("customer_id", "invoice", "stock_code").dropna().distinct().toPandas()
    together = {}
    for _, codes in held.drop_duplicates(["invoice", "stock_code"]).groupby("invoice").stock_code:
        for pair in itertools.permutations(codes, 2):
            together[pair] = together.get(pair, 0) + 1
    invoices = held.groupby("stock_code").invoice.nunique()
    want = set()
    for customer, codes in held[held.customer_id != "Unknown"].groupby("customer_id").stock_code:
        bought = sorted(set(codes))
        scores = {p: round(sum(together[q, p] / invoices[q] for q in bought if together.get((q, p), 0) >= 5), 6)
                  for p in invoices.index if p not in bought}
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:10]
        want |= {(customer, rank, p, -score) for rank, (score, p) in enumerate(best, 1)}
    monkeypatch.setattr(suggestions, "LINKS", 100)
    got = {tuple(row) for row in suggestions.customer_product_suggestions(clean, min_invoices=5).collect()}
    assert len(want) > 100 and got == want

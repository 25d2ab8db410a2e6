"""Approximate statistics stay within their stated tolerances of the exact values."""

from __future__ import annotations
from tillwise.operators import reports


def _brute_force_pairs(rows, min_invoices):
    from collections import Counter
    from itertools import combinations
    baskets = {}
    for invoice, code in rows:
        if invoice is not None and code is not None:
            baskets.setdefault(invoice, set()).add(code)
    counts = Counter(c for codes in baskets.values() for c in codes)
    pairs = Counter()
    for codes in baskets.values():
        pairs.update(combinations(sorted(c for c in codes if counts[c] >= min_invoices), 2))
    return {p: (n, n / len(baskets)) for p, n in pairs.items() if n >= min_invoices}


def test_long_baskets_are_paired_in_blocks(spark):
    # Invoices built for the test: two long baskets holding every code, repeated
    # codes within an invoice, identical baskets, a one-code invoice, null codes
    # and a code too rare to pair.
    codes = [f"P{i:02d}" for i in range(11)]
    rows = [("big", c) for c in codes] + [("big", "P03"), ("big", None)]
    rows += [("big2", c) for c in reversed(codes)]
    rows += [(f"mid{j}", c) for j in range(3) for c in codes[:6]]
    rows += [("same1", "P07"), ("same1", "P08"), ("same2", "P08"), ("same2", "P07"),
             ("one", "P01"), (None, "P02"), ("rare", "Z99"), ("rare", "P00")]
    df = spark.createDataFrame(rows, "invoice string, stock_code string")
    want = _brute_force_pairs(rows, 2)
    assert len(want) == 55
    for block in (2, 3, 4, 1024):
        got = {(r.product_a, r.product_b): (r.invoices, r.support)
               for r in reports.basket_pairs(df, 2, block=block).collect()}
        assert set(got) == set(want), block
        for pair, (n, support) in want.items():
            assert got[pair][0] == n and abs(got[pair][1] - support) < 1e-12, (block, pair)

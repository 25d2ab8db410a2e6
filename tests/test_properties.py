"""Property tests: random small inputs against plain NumPy computations."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tillwise.functions.ranking import exclusive_prefix_sum, quintile_bin
from tillwise.operators import cleaning

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=200), min_size=1, max_size=60))
def test_fences_match_linear_percentiles(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, quantity long")
    lower, upper = cleaning.fence_bounds(df, "quantity")
    q1, q3 = np.percentile(values, [25, 75])
    assert np.isclose(lower, q1 - 1.5 * (q3 - q1)) and np.isclose(upper, q3 + 1.5 * (q3 - q1))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=2, max_size=50))
def test_quintile_bins_match_interpolated_edges(spark, values):
    n = len(values)
    edges = np.percentile(values, [20, 40, 60, 80])
    want = [1 + int(np.sum(edges < v)) for v in values]
    below = [sum(1 for w in values if w < v) for v in values]
    df = spark.createDataFrame([(b, n) for b in below], "below long, n long")
    got = [r.b for r in df.select(quintile_bin(F.col("below"), F.col("n")).alias("b")).collect()]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=9))
def test_prefix_sums_do_not_depend_on_partitions(spark, weights, parts):
    df = spark.createDataFrame(list(enumerate(weights)), "id long, w long")
    got = {r.id: r.p for r in exclusive_prefix_sum(df, ["id"], "w", "p", partitions=parts).collect()}
    assert [got[i] for i in range(len(weights))] == list(np.cumsum([0] + weights[:-1]))

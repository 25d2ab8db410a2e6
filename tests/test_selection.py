"""Order statistics found by narrowing ranges, against sorted lists."""

from __future__ import annotations

import math
import random

from tillwise.functions.selection import order_statistics


def test_every_place_equals_the_sorted_list(spark):
    rng = random.Random(3)
    few = [rng.choice([0, 1, 1, 1, 7]) for _ in range(300)]
    tails = [rng.choice([-1, 1]) * math.exp(rng.uniform(-600, 600)) for _ in range(298)] + [float("inf"), -math.inf]
    close = [1e9 + n * 1e-7 for n in rng.sample(range(1000), 300)]
    rows = [*zip(few, tails, close), (None, None, None), (5, None, float("nan"))]
    frame = spark.createDataFrame(rows, "few long, tails double, close double")
    found = order_statistics(frame, frame.columns, lambda n: range(0, n, 13))
    assert found["few"] == sorted([*few, 5])[::13]
    assert found["tails"] == sorted(tails)[::13]
    assert found["close"] == sorted(close)[::13]
    assert math.isnan(order_statistics(frame, ["close"], lambda n: [n - 1])["close"][0])


def test_weights_stand_for_repeated_values(spark):
    frame = spark.createDataFrame([(2.0, 3), (1.0, 1), (2.0, 2), (9.5, 1), (3.0, 0)], "value double, times long")
    assert order_statistics(frame, ["value"], range, "times") == {"value": [1.0] + [2.0] * 5 + [9.5]}
    assert order_statistics(frame.limit(0), ["value"], range) == {"value": []}

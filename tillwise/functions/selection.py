"""Exact order statistics of whole tables without sorting them.

Each pass counts the values in every part of the ranges that still hold a wanted
place, for all columns at once, and goes on with the parts found. The first pass
parts the number line by magnitude, so heavy tails cost no extra passes; each
further one divides a range by :data:`PARTS`. Only counts per part are shuffled,
and a value that a third of all rows share is a single part from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Parts of a factor of e in the first pass, and of each range in those that follow.
MAGNITUDES, PARTS = 32, 1024

#: Lowest and highest value of a range, and the wanted place in it, from 0.
Range = tuple[float, float, int]


def order_statistics(rows: DataFrame, columns: Sequence[str], places: Callable[[int], Sequence[int]],
                     weight: str | None = None) -> dict[str, list[float]]:
    """The values of each column at the given places of its ascending order, counted from 0.

    ``places`` gets the number of values and names those that are wanted. With
    ``weight``, a row stands for that many values. Nulls don't count, and NaN is
    the largest value. A column without values has an empty list.

    The rows are read once for each pass, typically two to four times.
    """
    value = F.explode(F.array(*(F.struct(F.lit(at).alias("range"), F.col(column).cast("double").alias("value"))
                                for at, column in enumerate(columns)))).alias("each")
    values = (rows.select(value, (F.col(weight) if weight else F.lit(1)).alias("weight"))
              .select("each.*", "weight").where("value IS NOT NULL"))
    parts = _count_parts(values, F.col("range"), _magnitude(F.col("value")))
    found: dict[tuple[int, int], Range] = {}
    for at in parts:
        for nth, place in enumerate(places(sum(count for count, _, _ in parts[at]))):
            found[at, nth] = _locate(parts[at], place)
    while ranges := sorted({(at, low, high) for (at, _), (low, high, _) in found.items() if low < high}):
        numbered, part = F.lit(None), F.lit(None)
        for number, (at, low, high) in enumerate(ranges):
            inside = (F.col("range") == at) & F.col("value").between(low, high)
            numbered = F.when(inside, number).otherwise(numbered)
            part = F.when(inside, F.floor((F.col("value") - low) / (high - low) * PARTS)).otherwise(part)
        parts = _count_parts(values, numbered, part)
        for (at, nth), (low, high, place) in found.items():
            if low < high:
                found[at, nth] = _locate(parts[ranges.index((at, low, high))], place)
    return {column: [low for (of, _), (low, _, _) in sorted(found.items()) if of == at]
            for at, column in enumerate(columns)}


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as the value rises; infinities and NaN have their own."""
    beyond = 1 << 20
    return (F.when(F.isnan(value), 2 * beyond).when(value == float("inf"), beyond)
            .when(value == float("-inf"), -beyond)
            .otherwise(F.floor(F.signum(value) * F.log1p(F.abs(value)) * MAGNITUDES)))


def _count_parts(values: DataFrame, number: Column, part: Column) -> dict[int, list[tuple[int, float, float]]]:
    """By range, its parts in order: how many values each holds, the lowest and the highest.

    There are at most 2 x 710 x MAGNITUDES parts for a column, and PARTS + 1 for a range.
    """
    counted = (values.select(number.alias("number"), part.alias("part"), "value", "weight").where("number IS NOT NULL")
               .groupBy("number", "part").agg(F.sum("weight"), F.min("value"), F.max("value")))
    parts: dict[int, list[tuple[int, float, float]]] = {}
    for number, _, *rest in sorted(counted.collect(), key=lambda row: row[:2]):
        parts.setdefault(number, []).append(tuple(rest))
    return parts


def _locate(parts: list[tuple[int, float, float]], place: int) -> Range:
    for count, low, high in parts:
        if place < count:
            return low, high, place
        place -= count
    raise ValueError("the place lies beyond the last value")

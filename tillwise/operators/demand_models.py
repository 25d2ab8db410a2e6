"""Demand models of all products, fitted, tested and applied by Spark expressions.

A product's units on a day are a linear function of its price, its units one,
seven and fourteen days earlier and its mean units over the last 7 and 30 days.
The coefficients follow from sums of products of these inputs, which one
aggregate collects for the whole catalogue; sums of different days can be added,
so the model of the training days and that of all days share it. Forecasts go
day by day, each feeding the next, inside one array per product.

Boosted trees over all products at once show how far a model that isn't linear
would go, and when its training should stop.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwise.operators.features import FEATURE_COLUMNS, split_sizes
from tillwise.session import checkpoint_dir

INPUTS = ["one", "our_price", "lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_30"]
#: Days before a product's first target day, and days a forecast looks back.
SEQ_LENGTH, MEMORY = 90, 30
#: Share by which squares are raised, so that constant or equal inputs can be solved for.
RIDGE = 1e-3


def target_days(features: DataFrame, key: str = "stock_code", seq_length: int = SEQ_LENGTH) -> DataFrame:
    """The feature rows that are a window's target, with ``split``, of products with enough history.

    The split is that of the training windows: train, validation and test in
    order of time.
    """
    whole = Window.partitionBy(key)
    windows = F.count(F.lit(1)).over(whole) - seq_length
    train, validation = split_sizes(F.col("_windows"))
    at = F.col("_day") - seq_length
    return (features.withColumns({"_windows": windows, "_day": F.row_number().over(whole.orderBy("date")) - 1})
            .where((validation >= 1) & (F.col("_windows") > train + validation) & (at >= 0))
            .withColumn("split", F.when(at < train, "train").when(at < train + validation, "validation")
                        .otherwise("test"))
            .drop("_windows", "_day"))


def fit_models(days: DataFrame, key: str = "stock_code") -> DataFrame:
    """Coefficients per product, of its training days and of all days.

    Columns: ``coefficients`` and ``training_coefficients``, in the order of
    ``INPUTS``. Both minimise the squared error with a small penalty.
    """
    rows = days.withColumn("one", F.lit(1.0))
    size = len(INPUTS)
    sums = rows.groupBy(key, "split").agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{i}_{j}")
          for i, a in enumerate(INPUTS) for j, b in enumerate(INPUTS) if i <= j],
        *[F.sum(F.col(a) * F.col("quantity")).alias(f"s_{i}_{size}") for i, a in enumerate(INPUTS)])
    names = [name for name in sums.columns if name.startswith("s_")]
    added = sums.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in names],
        *[F.sum(F.when(F.col("split") == "train", F.col(name))).alias(f"t{name}") for name in names])
    return added.select(key, solve("s").alias("coefficients"), solve("ts").alias("training_coefficients"))


def solve(prefix: str) -> Column:
    """Solution of the symmetric equations in columns ``prefix_i_j``, by elimination row after row."""
    size = len(INPUTS)

    def cell(i: int, j: int) -> Column:
        value = F.col(f"{prefix}_{min(i, j)}_{max(i, j)}")
        return value * (1 + RIDGE) + 1e-9 if i == j else value

    system = F.array(*[F.array(*[cell(i, j) for j in range(size + 1)]) for i in range(size)])

    def eliminate(rows: Column, pivot: Column) -> Column:
        top = F.get(rows, pivot)
        scaled = F.transform(top, lambda value: value / F.get(top, pivot))
        return F.transform(rows, lambda row, i: F.when(i == pivot, scaled).otherwise(
            F.zip_with(row, scaled, lambda value, own: value - F.get(row, pivot) * own)))

    return F.transform(F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), system, eliminate),
                       lambda row: F.get(row, F.lit(size)))


def dot(coefficients: Column, inputs: list[Column]) -> Column:
    return sum(F.get(coefficients, F.lit(i)) * value for i, value in enumerate(inputs))


def backtest(days: DataFrame, models: DataFrame, key: str = "stock_code") -> DataFrame:
    """One-step predictions on the test days by the models of the training days, beside actual units."""
    predicted = dot(F.col("training_coefficients"), [F.lit(1.0), *map(F.col, INPUTS[1:])])
    return (days.where("split = 'test'").join(models.select(key, "training_coefficients"), key)
            .select(key, "date", F.col("quantity").cast("double").alias("actual"), predicted.alias("predicted")))


def last_days(days: DataFrame, key: str = "stock_code") -> DataFrame:
    """``last_date``, ``current_price`` and the units of the last MEMORY days in order, per product."""
    recent = Window.partitionBy(key).orderBy(F.col("date").desc())
    return (days.withColumn("_back", F.row_number().over(recent)).where(F.col("_back") <= MEMORY)
            .groupBy(key).agg(
                F.max("date").alias("last_date"), F.max_by("our_price", "date").alias("current_price"),
                F.sort_array(F.collect_list(F.struct("date", "quantity"))).getField("quantity").alias("units")))


def recursion(coefficients: Column, price: Column, units: Column, steps: int) -> Column:
    """Units of the next ``steps`` days at a fixed price; each day's forecast is an input of the later ones."""
    def mean(known: Column, days: int) -> Column:
        return F.aggregate(F.slice(known, -days, days), F.lit(0.0), lambda total, value: total + value) / days

    def following(known: Column, _: Column) -> Column:
        inputs = [F.lit(1.0), price, *(F.element_at(known, -lag) for lag in (1, 7, 14)), mean(known, 7), mean(known, 30)]
        return F.concat(known, F.array(dot(coefficients, inputs)))

    return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), units, following), MEMORY + 1, steps)


def future_forecast(days: DataFrame, models: DataFrame, horizon: int = 30, key: str = "stock_code") -> DataFrame:
    """Daily units of the ``horizon`` days after each product's last, at its current price.

    Forecasts can be negative: reports decide what to make of that.
    """
    if not 7 <= horizon <= 90:
        raise ValueError("horizon must be between 7 and 90 days")
    path = recursion(F.col("coefficients"), F.col("current_price"), F.col("units"), horizon)
    return (last_days(days, key).join(models, key).select(key, "last_date", F.posexplode(path).alias("_at", "forecast"))
            .select(key, F.date_add("last_date", F.col("_at") + 1).alias("date"),
                    (F.col("_at") + 1).alias("step"), "forecast"))


def score_prices(days: DataFrame, models: DataFrame, grid: DataFrame, horizon: int = 7,
                 key: str = "stock_code") -> DataFrame:
    """Units and revenue of the next days at every price of ``grid``, as ``grid_index, price, quantity, revenue``.

    All prices of a product run through the recursion as one array. A day below
    zero sells nothing, but goes on into the later days as it is.
    """
    if not 1 <= horizon <= 90:
        raise ValueError("horizon must be between 1 and 90 days")
    prices = grid.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("grid_index", "price"))).alias("prices"))

    def sold(candidate: Column) -> Column:
        path = recursion(F.col("coefficients"), candidate["price"], F.col("units"), horizon)
        return F.struct(candidate["grid_index"].alias("grid_index"), candidate["price"].alias("price"), F.aggregate(
            path, F.lit(0.0), lambda total, units: total + F.greatest(units, F.lit(0.0))).alias("quantity"))

    scored = last_days(days, key).join(models, key).join(prices, key).select(
        key, F.explode(F.transform("prices", sold)).alias("at"))
    return scored.select(key, "at.*", (F.col("at.price") * F.col("at.quantity")).alias("revenue"))


def training_report(days: DataFrame, iterations: int = 20, seed: int = 0) -> DataFrame:
    """Mean squared error of boosted trees on training and validation days after every iteration.

    One model learns from the training days of all products and stops once the
    validation days gain no more. ``kept`` marks the iteration that it keeps.
    """
    checkpoint_dir(days.sparkSession)
    inputs = [name for name in FEATURE_COLUMNS if name != "quantity"]
    rows = (VectorAssembler(inputCols=inputs, outputCol="inputs")
            .transform(days.where("split != 'test'").withColumn("held", F.col("split") == "validation"))
            .select("inputs", "quantity", "held").checkpoint())
    spark, schema = days.sparkSession, "iteration int, training_loss double, validation_loss double, kept boolean"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    model: GBTRegressionModel = GBTRegressor(
        featuresCol="inputs", labelCol="quantity", maxIter=iterations, maxDepth=4, seed=seed,
        validationIndicatorCol="held", validationTol=0.0).fit(rows)
    losses = [model.evaluateEachIteration(rows.where(held), "squared") for held in ("NOT held", "held")]
    return spark.createDataFrame([(at, *pair, at == len(losses[0])) for at, pair in enumerate(zip(*losses), 1)], schema)

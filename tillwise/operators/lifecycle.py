"""How customers move between segments, and how likely they are to buy again.

Both look at every customer at several points in time. The lines are reduced to
one row per customer, invoice and sale time first; a customer's totals at the
end of each period are then running sums over those rows, so no line is read
once per point in time.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwise.operators.cleaning import UNKNOWN
from tillwise.operators.rfm import UNKNOWN_CUSTOMER, rfm_scores, segment_name
from tillwise.session import checkpoint_dir


def purchases(clean: DataFrame) -> DataFrame:
    """Revenue per customer, invoice and sale time, checkpointed so the lines are cleaned once."""
    checkpoint_dir(clean.sparkSession)
    return (clean.groupBy("customer_id", "invoice", "invoice_ts")
            .agg(F.sum("revenue").alias("revenue")).checkpoint(eager=True))


def states_by_period(bought: DataFrame, period: Column, last: Column) -> DataFrame:
    """Each customer's totals at the end of every period from their first purchase to ``last``.

    ``period`` numbers the periods in time order. ``bought`` tells whether the
    customer bought in the period itself; invoices count once, when first seen.
    """
    first = F.min("period").over(Window.partitionBy("customer_id", "invoice"))
    active = (bought.withColumn("period", period.cast("int"))
              .groupBy("customer_id", "invoice", "period")
              .agg(F.max("invoice_ts").alias("last_purchase"), F.sum("revenue").alias("revenue"))
              .withColumn("_new", F.col("invoice").isNotNull() & (first == F.col("period")))
              .groupBy("customer_id", "period")
              .agg(F.max("last_purchase").alias("last_purchase"), F.count_if("_new").alias("invoices"),
                   F.sum("revenue").alias("revenue")))
    so_far = Window.partitionBy("customer_id").orderBy("period")
    until = F.coalesce(F.lead("period").over(so_far) - 1, last)
    return (active.select("customer_id", F.col("period").alias("_from"), until.alias("_until"),
                          F.max("last_purchase").over(so_far).alias("last_purchase"),
                          F.sum("invoices").over(so_far).alias("frequency"),
                          F.sum("revenue").over(so_far).alias("monetary"))
            .withColumn("period", F.explode(F.sequence("_from", "_until")))
            .withColumn("bought", F.col("period") == F.col("_from")).drop("_from", "_until"))


def segment_migration(clean: DataFrame) -> DataFrame:
    """Customers by their RFM segment in each month and in the month before.

    A month's segments follow from all lines up to its end. Customers who are
    new in a month come from 'Unknown Customer'. Months without lines are left out.
    """
    bought = purchases(clean)
    number = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    months = bought.groupBy(number.alias("period")).agg(F.max("invoice_ts").alias("_latest"))
    last = months.agg(F.max("period")).scalar()
    recency = F.timestamp_diff("DAY", F.col("last_purchase"), F.col("_latest") + F.expr("INTERVAL 1 DAY"))
    # One row per month: bounded by the calendar.
    metrics = (states_by_period(bought, number, last).join(F.broadcast(months), "period")
               .select("period", "customer_id", recency.alias("recency"), "frequency", "monetary")
               .checkpoint(eager=True))
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("period"))
    month = F.format_string("%04d-%02d", F.floor(F.col("period") / 12), F.col("period") % 12 + 1)
    return (rfm_scores(metrics, ["period"])
            .select("period", "customer_id", segment_name(F.col("r_score"), F.col("f_score")).alias("to_segment"))
            .withColumn("from_segment", F.coalesce(before, F.lit(UNKNOWN_CUSTOMER)))
            .groupBy(month.alias("year_month"), "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def repurchase_forecast(clean: DataFrame, days: int = 30, history: int = 6) -> DataFrame:
    """Chance that each known customer buys within ``days`` days, today and one period earlier.

    For either date, a logistic regression on recency and frequency learns from
    the ``history`` periods before it, whose outcomes were known by then. The
    earlier date's rows also tell who did buy again. Without any earlier period
    to learn from, the chance is one half.
    """
    bought = purchases(clean)
    # An empty table has no latest sale; any date will do for its empty result.
    latest = F.lit(str(bought.agg(F.max("invoice_ts")).first()[0] or "2000-01-01")).cast("timestamp_ntz")
    age = F.floor(F.timestamp_diff("SECOND", F.col("invoice_ts"), latest) / (days * 86400))
    known = bought.filter(F.col("customer_id") != UNKNOWN)
    as_of = latest + F.make_dt_interval(F.col("period") * days)
    later = F.lead("bought").over(Window.partitionBy("customer_id").orderBy("period"))
    states = (states_by_period(known, -F.least(age, F.lit(history + 1)), F.lit(0))
              .withColumn("bought_again", later).withColumn("as_of", as_of)
              .withColumn("recency", F.timestamp_diff("DAY", F.col("last_purchase"), F.col("as_of")))
              .withColumn("_recency", F.log1p("recency")).withColumn("_frequency", F.log1p("frequency"))
              .withColumn("_both", F.col("_recency") * F.col("_frequency"))
              .withColumn("_label", F.col("bought_again").cast("double")))
    table = VectorAssembler(inputCols=["_recency", "_frequency", "_both"], outputCol="_inputs") \
        .transform(states).checkpoint(eager=True)
    learner = LogisticRegression(featuresCol="_inputs", labelCol="_label", probabilityCol="_chances",
                                 regParam=0.001)
    parts = []
    for period in (0, -1):
        now = table.filter(F.col("period") == period)
        past = table.filter(F.col("period").between(period - history, period - 1))
        chance = F.lit(0.5)
        if not past.isEmpty():
            now, chance = learner.fit(past).transform(now), vector_to_array("_chances")[1]
        parts.append(now.select("as_of", "customer_id", "recency", "frequency", "monetary", "bought_again",
                                chance.alias("probability")))
    return parts[0].union(parts[1])

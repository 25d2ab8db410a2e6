"""RFM segmentation: recency, frequency and monetary value per customer,
quintile scores, segment names, actions and segment reports.

Anonymous lines were filled with the customer 'Unknown', which is scored like
any other customer. Scores are exact: recency and monetary bins come from their
quintile edges, the frequency score from each customer's position ordered by
frequency and then customer id. Edges are selected by counting and positions
computed by range-partitioned prefix sums, so no task has to hold every customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwise.functions.numbers import round_half_even
from tillwise.functions.ranking import (above_edges, count_below, grouped_prefix_sum, quintile_bin, quintile_places,
                                        rank_quintile)
from tillwise.functions.selection import order_statistics
from tillwise.operators.cleaning import CLEAN_SALES_SQL
from tillwise.session import checkpoint_dir

UNKNOWN_CUSTOMER = "Unknown Customer"

#: Segment names in the order of the score grid below.
SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists", "New Customers",
            "Promising", "Need Attention", "Fading", "At Risk", "Can't Lose Them",
            "Sleeping"]

#: Recommended action per segment (pass ``actions=`` to override).
DEFAULT_ACTIONS = {
    "Champions": "Reward them: early access, loyalty perks and referral asks.",
    "Loyal Customers": "Upsell higher-value ranges and invite them to the loyalty scheme.",
    "Potential Loyalists": "Offer membership or a bundle to turn repeat buying into a habit.",
    "New Customers": "Welcome them with onboarding mail and a second-order incentive.",
    "Promising": "Build awareness with best-seller picks and a small first-repeat offer.",
    "Need Attention": "Send a time-limited offer based on their past purchases.",
    "Fading": "Re-engage with personalised recommendations before they lapse.",
    "At Risk": "Ask what went wrong and restock the lines they used to buy.",
    "Can't Lose Them": "Have an account manager review their terms before the next season.",
    "Sleeping": "Include in low-cost reactivation campaigns; do not over-invest.",
}


def rfm_metrics(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Last purchase, recency, frequency and monetary value per customer.

    The anchor is the latest sale time of the lines (per ``by`` group) plus
    one day; recency counts whole 24-hour periods from the customer's last
    purchase to it. Frequency counts distinct non-null invoices.
    """
    by = list(by or [])
    per_customer = clean.groupBy(*by, "customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("monetary"))
    # The customer table feeds the anchor, three rankings and the final join;
    # checkpointing it runs the cleaning once and cuts the lineage there.
    checkpoint_dir(clean.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    if by:
        anchors = per_customer.groupBy(*by).agg(
            (F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("_anchor"))
        with_anchor = per_customer.join(anchors, by)
        anchor = F.col("_anchor")
    else:
        with_anchor = per_customer
        anchor = per_customer.select(
            F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).scalar()
    recency = F.timestamp_diff("DAY", F.col("last_purchase"), anchor)
    return with_anchor.select(*by, "customer_id", "last_purchase",
                              recency.cast("long").alias("recency"),
                              F.col("frequency").cast("long"), "monetary")


def rfm_scores(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score`` (1 to 5) to RFM metrics.

    Recency and monetary bins are right-closed intervals on the 20/40/60/80%
    quantiles interpolated at (n-1)p, so equal values share a bin; recency
    scores run from 5 (most recent) down. The frequency score ranks customers
    by frequency with ties in customer-id text order, so equal frequencies
    can score differently.
    """
    by = list(by or [])
    scored = grouped_prefix_sum(metrics.withColumn("_one", F.lit(1)), by, ["frequency", "customer_id"],
                                "_one", "_before", "_n").drop("_one")
    bins = {}
    if by:
        for column in ("recency", "monetary"):
            below = f"_{column}_below"
            scored = scored.join(count_below(metrics, by, column, below, "_of").drop("_of"), [*by, column])
            bins[column] = quintile_bin(F.col(below), F.col("_n"))
    else:
        edges = order_statistics(metrics, ["recency", "monetary"], quintile_places)
        bins = {column: above_edges(F.col(column), edges[column]) for column in edges}
    return scored.select(*metrics.columns, (F.lit(6) - bins["recency"]).cast("int").alias("r_score"),
                         rank_quintile(F.col("_before") + 1, F.col("_n")).alias("f_score"),
                         bins["monetary"].alias("m_score"))


def segment_name(r: Column, f: Column) -> Column:
    """Segment from recency and frequency scores (the monetary score is not used)."""
    return (F.when(r == 5, F.when(f == 1, "New Customers")
                   .when(f <= 3, "Potential Loyalists").otherwise("Champions"))
            .when(r == 4, F.when(f == 1, "Promising")
                  .when(f <= 3, "Potential Loyalists").otherwise("Loyal Customers"))
            .when(r == 3, F.when(f <= 2, "Fading")
                  .when(f == 3, "Need Attention").otherwise("Loyal Customers"))
            .otherwise(F.when(f <= 2, "Sleeping")
                       .when(f <= 4, "At Risk").otherwise("Can't Lose Them")))


def segment_action(segment: Column, actions: dict[str, str] | None = None) -> Column:
    lookup = actions or DEFAULT_ACTIONS
    pairs = []
    for name, text in lookup.items():
        pairs += [F.lit(name), F.lit(text)]
    return F.create_map(*pairs)[segment]


def rfm_segmentation(clean: DataFrame, by: list[str] | None = None,
                     actions: dict[str, str] | None = None) -> DataFrame:
    """One row per customer with metrics, scores, segment and action."""
    by = list(by or [])
    scored = rfm_scores(rfm_metrics(clean, by), by)
    segment = segment_name(F.col("r_score"), F.col("f_score"))
    return (scored.withColumn("segment", segment)
            .withColumn("action", segment_action(F.col("segment"), actions))
            .select(*by, "customer_id", "recency", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "segment", "action"))


# Reports over labelled customers. ``label`` is the grouping column: the RFM
# segment or a cluster name. Each returns at most one row per label, so the
# window totals below run over a handful of rows.

def label_sizes(customers: DataFrame, label: str = "segment") -> DataFrame:
    return (customers.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), F.col(label)))


def label_revenue(customers: DataFrame, label: str = "segment") -> DataFrame:
    return (customers.groupBy(label).agg(F.sum("monetary").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col(label)))


def label_shares(customers: DataFrame, label: str = "segment") -> DataFrame:
    per = customers.groupBy(label).agg(F.count(F.lit(1)).alias("_c"),
                                       F.sum("monetary").alias("_m"))
    everyone = Window.partitionBy()
    return per.select(label,
                      (F.col("_c") / F.sum("_c").over(everyone) * 100).alias("customer_share"),
                      (F.col("_m") / F.sum("_m").over(everyone) * 100).alias("revenue_share"))


def label_summary(customers: DataFrame, label: str = "segment") -> DataFrame:
    """Count, mean recency and frequency, total and mean revenue, and shares.

    Figures are rounded to two places, halves to even; the revenue share is
    taken from the rounded totals.
    """
    per = customers.groupBy(label).agg(
        F.count(F.lit(1)).alias("customer_count"),
        round_half_even(F.avg("recency")).alias("avg_recency"),
        round_half_even(F.avg("frequency")).alias("avg_frequency"),
        round_half_even(F.sum("monetary")).alias("total_revenue"),
        round_half_even(F.avg("monetary")).alias("avg_revenue"))
    everyone = Window.partitionBy()
    return (per.withColumn("pct_customers", round_half_even(
                F.col("customer_count") / F.sum("customer_count").over(everyone) * 100))
            .withColumn("pct_revenue", round_half_even(
                F.col("total_revenue") / F.sum("total_revenue").over(everyone) * 100))
            .orderBy(F.col("total_revenue").desc(), F.col(label)))


def label_highlights(customers: DataFrame, label: str = "segment") -> DataFrame:
    """The label with the most revenue ('top') and the one with the least ('re_engage')."""
    per = customers.groupBy(label).agg(F.count(F.lit(1)).alias("_c"),
                                       F.sum("monetary").alias("revenue"))
    everyone = Window.partitionBy()
    shares = per.select(label, "revenue",
                        (F.col("_c") / F.sum("_c").over(everyone) * 100).alias("customer_share"),
                        (F.col("revenue") / F.sum("revenue").over(everyone) * 100)
                        .alias("revenue_share"))
    top = Window.orderBy(F.col("revenue").desc(), F.col(label))
    low = Window.orderBy(F.col("revenue").asc(), F.col(label))
    ranked = shares.withColumn("_top", F.row_number().over(top)) \
        .withColumn("_low", F.row_number().over(low))
    picked = ranked.filter((F.col("_top") == 1) | (F.col("_low") == 1))
    roles = F.explode(F.array(
        F.when(F.col("_top") == 1, F.lit("top")), F.when(F.col("_low") == 1, F.lit("re_engage"))))
    return (picked.select(roles.alias("role"), label, "revenue", "customer_share", "revenue_share")
            .filter(F.col("role").isNotNull()))


def action_table(customers: DataFrame) -> DataFrame:
    return customers.select("segment", "action").distinct()


def label_lines(clean: DataFrame, customers: DataFrame, label: str = "segment",
                missing: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Every clean line with its customer's label; lines of unlabelled customers get ``missing``.

    The customer table has one row per customer; adaptive execution picks a
    broadcast when it is small and otherwise splits the partitions of hot
    customers (such as 'Unknown') in the shuffle join.
    """
    labels = customers.select("customer_id", F.col(label).alias("_label"))
    return (clean.join(labels, "customer_id", "left")
            .withColumn(label, F.coalesce(F.col("_label"), F.lit(missing)))
            .drop("_label"))


LABELLED_COLUMNS = ["line_no", "invoice", "stock_code", "description", "quantity",
                    "invoice_ts", "price", "customer_id", "country", "revenue"]


def label_sales(clean: DataFrame, customers: DataFrame) -> DataFrame:
    return label_lines(clean, customers).select(*LABELLED_COLUMNS, "segment")


def segment_revenue_by_month(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("year_month", "segment").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def revenue_by_country_segment(labelled: DataFrame) -> DataFrame:
    return (labelled.filter(F.col("country").isNotNull())
            .groupBy("country", "segment")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


def top_products_by_segment(labelled: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` descriptions by revenue within each segment.

    The rank filter on a partitioned window lets Spark cut each group to ``n``
    rows before the window's sort.
    """
    sums = labelled.groupBy("segment", "description").agg(F.sum("revenue").alias("revenue"))
    order = Window.partitionBy("segment").orderBy(F.col("revenue").desc(), F.col("description"))
    return (sums.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= n)
            .select("segment", "rank", "description", "revenue"))


def segment_summary_by_country(clean: DataFrame) -> DataFrame:
    """RFM rules applied within each country; per country and segment, counts and totals."""
    customers = rfm_segmentation(clean.filter(F.col("country").isNotNull()), by=["country"])
    return customers.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("monetary").alias("total_revenue"),
        F.avg("recency").alias("avg_recency"))


# DuckDB statements stating the RFM results over the raw tables.

def _segments_sql(partition: str = "") -> str:
    """Customers with scores; ``partition`` is an optional grouping column."""
    by = f"{partition}, " if partition else ""
    over = f"PARTITION BY r.{partition} " if partition else ""
    join_on = f"ON m.{partition} = a.{partition}" if partition else "ON TRUE"
    join_e = f"ON r.{partition} = e.{partition}" if partition else "ON TRUE"
    where = f"WHERE {partition} IS NOT NULL" if partition else ""
    bins = " + ".join(f"CAST(e.{{q}}[{k}] < r.{{c}} AS INTEGER)" for k in range(1, 5))
    return f"""
WITH clean AS ({CLEAN_SALES_SQL}),
m AS (
  SELECT {by}customer_id, max(invoice_ts) AS last_purchase,
         count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
  FROM clean {where} GROUP BY {by}customer_id),
a AS (SELECT {by}max(last_purchase) + INTERVAL 1 DAY AS anchor FROM m {"GROUP BY " + partition if partition else ""}),
r AS (
  SELECT m.*, CAST(floor(epoch(a.anchor - m.last_purchase) / 86400) AS BIGINT) AS recency
  FROM m JOIN a {join_on}),
e AS (
  SELECT {by}quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS rq,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq, count(*) AS n
  FROM r {"GROUP BY " + partition if partition else ""}),
s AS (
  SELECT r.*, e.n,
         6 - (1 + {bins.format(q='rq', c='recency')}) AS r_score,
         1 + {bins.format(q='mq', c='monetary')} AS m_score,
         row_number() OVER ({over}ORDER BY r.frequency, r.customer_id) AS f_rank
  FROM r JOIN e {join_e}),
scored AS (
  SELECT *, CAST(CASE WHEN n = 1 THEN 1
                      ELSE greatest(1, ceil(5.0 * (f_rank - 1) / (n - 1))) END AS INTEGER) AS f_score
  FROM s),
seg AS (
  SELECT *, CASE
    WHEN r_score = 5 THEN CASE WHEN f_score = 1 THEN 'New Customers'
                               WHEN f_score <= 3 THEN 'Potential Loyalists' ELSE 'Champions' END
    WHEN r_score = 4 THEN CASE WHEN f_score = 1 THEN 'Promising'
                               WHEN f_score <= 3 THEN 'Potential Loyalists' ELSE 'Loyal Customers' END
    WHEN r_score = 3 THEN CASE WHEN f_score <= 2 THEN 'Fading'
                               WHEN f_score = 3 THEN 'Need Attention' ELSE 'Loyal Customers' END
    ELSE CASE WHEN f_score <= 2 THEN 'Sleeping' WHEN f_score <= 4 THEN 'At Risk'
              ELSE 'Can''t Lose Them' END
  END AS segment
  FROM scored)
"""


SEGMENTS_SQL = _segments_sql()

RFM_METRICS_SQL = SEGMENTS_SQL + """
SELECT customer_id, last_purchase, recency, frequency, monetary FROM seg"""

RFM_SCORES_SQL = SEGMENTS_SQL + """
SELECT customer_id, recency, frequency, monetary, CAST(r_score AS INTEGER) AS r_score,
       f_score, CAST(m_score AS INTEGER) AS m_score, segment FROM seg"""

SEGMENT_SIZES_SQL = SEGMENTS_SQL + """
SELECT segment, count(*) AS customers FROM seg GROUP BY segment"""

SEGMENT_REVENUE_SQL = SEGMENTS_SQL + """
SELECT segment, sum(monetary) AS revenue FROM seg GROUP BY segment"""

SEGMENT_SHARES_SQL = SEGMENTS_SQL + """
SELECT segment, count(*) / sum(count(*)) OVER () * 100 AS customer_share,
       sum(monetary) / sum(sum(monetary)) OVER () * 100 AS revenue_share
FROM seg GROUP BY segment"""

SEGMENT_SUMMARY_SQL = SEGMENTS_SQL + """
, per AS (
  SELECT segment, count(*) AS customer_count,
         round_even(avg(recency) * 100, 0) / 100 AS avg_recency,
         round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
         round_even(sum(monetary) * 100, 0) / 100 AS total_revenue,
         round_even(avg(monetary) * 100, 0) / 100 AS avg_revenue
  FROM seg GROUP BY segment)
SELECT *, round_even(customer_count / sum(customer_count) OVER () * 100 * 100, 0) / 100 AS pct_customers,
       round_even(total_revenue / sum(total_revenue) OVER () * 100 * 100, 0) / 100 AS pct_revenue
FROM per"""

SEGMENT_HIGHLIGHTS_SQL = SEGMENTS_SQL + """
, per AS (
  SELECT segment, sum(monetary) AS revenue,
         count(*) / sum(count(*)) OVER () * 100 AS customer_share,
         sum(monetary) / sum(sum(monetary)) OVER () * 100 AS revenue_share
  FROM seg GROUP BY segment)
SELECT 'top' AS role, * FROM (SELECT * FROM per ORDER BY revenue DESC, segment LIMIT 1)
UNION ALL
SELECT 're_engage' AS role, * FROM (SELECT * FROM per ORDER BY revenue, segment LIMIT 1)"""

LABELLED_SQL = SEGMENTS_SQL + """
, labelled AS (
  SELECT c.*, coalesce(s.segment, 'Unknown Customer') AS segment
  FROM clean c LEFT JOIN seg s ON c.customer_id = s.customer_id)
"""

LABEL_SALES_SQL = LABELLED_SQL + """
SELECT line_no, invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
       country, revenue, segment FROM labelled"""

SEGMENT_REVENUE_BY_MONTH_SQL = LABELLED_SQL + """
SELECT year_month, segment, sum(revenue) AS revenue, count(*) AS lines
FROM labelled GROUP BY year_month, segment"""

REVENUE_BY_COUNTRY_SEGMENT_SQL = LABELLED_SQL + """
SELECT country, segment, sum(revenue) AS revenue, count(DISTINCT customer_id) AS customers
FROM labelled WHERE country IS NOT NULL GROUP BY country, segment"""

TOP_PRODUCTS_BY_SEGMENT_SQL = LABELLED_SQL + """
SELECT segment, CAST(rank AS INTEGER) AS rank, description, revenue FROM (
  SELECT segment, description, sum(revenue) AS revenue,
         row_number() OVER (PARTITION BY segment ORDER BY sum(revenue) DESC, description) AS rank
  FROM labelled GROUP BY segment, description)
WHERE rank <= 10"""

SEGMENT_SUMMARY_BY_COUNTRY_SQL = _segments_sql("country") + """
SELECT country, segment, count(*) AS customer_count, sum(monetary) AS total_revenue,
       avg(recency) AS avg_recency
FROM seg GROUP BY country, segment"""

_ACTION_CASE = "CASE segment " + " ".join(
    "WHEN '{}' THEN '{}'".format(k.replace("'", "''"), v.replace("'", "''"))
    for k, v in DEFAULT_ACTIONS.items()) + " END"

RFM_SEGMENTATION_SQL = SEGMENTS_SQL + f"""
SELECT customer_id, recency, frequency, monetary, CAST(r_score AS INTEGER) AS r_score,
       f_score, CAST(m_score AS INTEGER) AS m_score, segment, {_ACTION_CASE} AS action FROM seg"""

ACTION_TABLE_SQL = SEGMENTS_SQL + f"""
SELECT DISTINCT segment, {_ACTION_CASE} AS action FROM seg"""

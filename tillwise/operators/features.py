"""Daily demand series and forecast features for every product at once.

Everything here is keyed by ``(key, date)`` with ``key`` defaulting to
``stock_code``. Lines are first reduced to one row per product and day, so a
product holding a tenth of all lines costs one row per day from then on.
Windows over a product's days (fills, lags, rolling statistics) all use the
same partitioning by key, so they share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillwise.functions.numbers import is_positive
from tillwise.operators.cleaning import CLEAN_SALES_SQL
from tillwise.sources.feeds import PRICE_COLUMNS

COMPETITOR_COLUMNS = ["competitor_a", "competitor_b", "competitor_c"]
LAGS = [1, 7, 14, 30]
ROLLING = [7, 14, 30]

#: Numeric feature columns of the forecast table, in model input order.
FEATURE_COLUMNS = (["quantity", "our_price"] + COMPETITOR_COLUMNS
                   + ["day_of_week", "month", "week_of_year"]
                   + [f"lag_{k}" for k in LAGS]
                   + [c for w in ROLLING for c in (f"rolling_mean_{w}", f"rolling_std_{w}")]
                   + ["is_holiday"])


def _days(key: str) -> Window:
    return Window.partitionBy(key).orderBy("date")


def filled(col: str, key: str) -> Column:
    """The latest non-null value up to each day of the key's series, else the earliest later one.

    A day without an earlier value takes the first of the whole series. Both are
    found in order of date, like lags and rolling statistics, so days are sorted once.
    """
    latest = F.last(col, ignorenulls=True).over(_days(key).rowsBetween(Window.unboundedPreceding, 0))
    first = F.first(col, ignorenulls=True).over(
        _days(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(latest, first)


def by_product(series: DataFrame, key: str = "stock_code") -> DataFrame:
    """The days of each product together, over as many tasks as the session has shuffle partitions.

    Days compress so well that adaptive execution would put too many of them
    into one task, which then has to sort more than its memory holds.
    """
    return series.repartition(int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def daily_sales(clean: DataFrame, key: str = "stock_code") -> DataFrame:
    """One row per key and sale date: units and the unweighted mean price."""
    return (clean.filter(F.col(key).isNotNull())
            .groupBy(key, F.to_date("invoice_ts").alias("date"))
            .agg(F.sum("quantity").alias("quantity"), F.avg("price").alias("our_price")))


def daily_series(clean: DataFrame, key: str = "stock_code") -> DataFrame:
    """Gap-free daily series per key from its first to last sale date.

    Gap days get quantity 0 and the latest earlier day's price.
    """
    following = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    # Each sale date stands for itself and the gap up to the next one.
    days = F.sequence("date", F.coalesce(F.date_sub(following, 1), F.col("date")))
    return (by_product(daily_sales(clean, key), key).withColumn("_days", days)
            .select(key, F.explode("_days").alias("_day"), "date", "quantity", "our_price")
            .select(key, F.col("_day").alias("date"),
                    F.when(F.col("_day") == F.col("date"), F.col("quantity")).otherwise(0)
                    .cast("long").alias("quantity"), "our_price"))


def fill_prices(series: DataFrame, key: str = "stock_code", col: str = "our_price") -> DataFrame:
    """A zero price counts as missing; gaps take the latest earlier price, then the
    earliest later one, and a product with no price at all gets 0."""
    missing_zero = series.withColumn(col, F.when(F.col(col) == 0, None).otherwise(F.col(col)))
    return missing_zero.withColumn(col, F.coalesce(filled(col, key), F.lit(0.0)))


def daily_competitor_prices(feed: DataFrame) -> DataFrame:
    """Mean of each feed price per product and day; shop-wide rows keep a null code."""
    return (feed.filter(F.col("quote_day").isNotNull())
            .groupBy("stock_code", "quote_day")
            .agg(*[F.avg(c).alias(c) for c in PRICE_COLUMNS]))


def competitor_price_gap(daily_prices: DataFrame) -> DataFrame:
    """Per product and month, how far our price is from the cheapest competitor's.

    Days need our price and one competitor's, both above 0. A day is undercut
    if the cheapest is lower by more than one part in a billion.
    """
    ours = F.col("our_price")
    cheapest = F.least(*[F.when(is_positive(F.col(c)), F.col(c)) for c in COMPETITOR_COLUMNS])
    return (daily_prices.filter(F.col("stock_code").isNotNull() & is_positive(ours))
            .withColumn("_cheapest", cheapest).filter(F.col("_cheapest").isNotNull())
            .groupBy("stock_code", F.date_format("quote_day", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(ours - F.col("_cheapest") > 1e-9 * ours).alias("undercut_days"),
                 F.avg((ours - F.col("_cheapest")) / F.col("_cheapest") * 100).alias("mean_gap_pct")))


def join_competitor_prices(series: DataFrame, daily_prices: DataFrame,
                           key: str = "stock_code", shop_wide: bool = False) -> DataFrame:
    """Add the product's daily competitor prices; the feed's own price overrides ours.

    Competitor gaps take the latest earlier value, then (before the first
    quote) the earliest later one. Only series days are matched, so quotes
    outside the series do not carry in. With ``shop_wide``, the quotes that
    name no product go to every product instead, by date alone.
    """
    quotes = (daily_prices.filter(F.col("stock_code").isNull() == F.lit(shop_wide))
              .select(F.col("stock_code").alias(key), F.col("quote_day").alias("date"),
                      F.col("our_price").alias("_feed_price"), *COMPETITOR_COLUMNS))
    joined = by_product(series.join(quotes.drop(key), "date", "left") if shop_wide
                        else series.join(quotes, [key, "date"], "left"), key)
    return joined.select(
        key, "date", "quantity",
        F.coalesce(F.col("_feed_price"), F.col("our_price")).alias("our_price"),
        *[filled(c, key).alias(c) for c in COMPETITOR_COLUMNS])


def segment_demand(feed: DataFrame) -> DataFrame:
    """Daily units per segment name over the whole feed, 0 on days a name sold nothing.

    The grid spans the first to the last dated row for every name; the names
    table is small (one row per distinct name), so its window total is cheap.
    """
    rows = feed.filter(F.col("feed_day").isNotNull() & F.col("segment").isNotNull())
    sums = rows.groupBy(F.col("feed_day").alias("date"), "segment").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    everyone = Window.partitionBy()
    names = (sums.groupBy("segment").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
             .select("segment", F.min("_lo").over(everyone).alias("_first"),
                     F.max("_hi").over(everyone).alias("_last")))
    grid = names.select("segment", F.explode(F.sequence("_first", "_last")).alias("date"))
    return (grid.join(sums, ["date", "segment"], "left")
            .select("date", "segment", F.coalesce(F.col("quantity"), F.lit(0))
                    .cast("long").alias("quantity")))


def segment_units_by_day(demand: DataFrame) -> tuple[DataFrame, Column]:
    """Per feed day, a map of every segment name to its units; and a map of all names to 0.

    The zero map is a one-value subquery over the distinct names, used for
    days outside the feed's range.
    """
    by_day = demand.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("segment", "quantity"))).alias("segment_units"))
    names = demand.select("segment").distinct().agg(
        F.array_sort(F.collect_list("segment")).alias("names"))
    zero = names.select(F.map_from_arrays(
        F.col("names"), F.transform(F.col("names"), lambda _: F.lit(0).cast("long")))).scalar()
    return by_day, zero


def calendar_columns(date: Column) -> list[Column]:
    return [F.weekday(date).cast("int").alias("day_of_week"),
            F.month(date).cast("int").alias("month"),
            F.weekofyear(date).cast("int").alias("week_of_year")]


def calendar_features(series: DataFrame, key: str = "stock_code") -> DataFrame:
    return series.select(key, "date", *calendar_columns(F.col("date")))


def lag_columns(key: str) -> list[Column]:
    return [F.lag("quantity", k).over(_days(key)).alias(f"lag_{k}") for k in LAGS]


def lag_features(series: DataFrame, key: str = "stock_code") -> DataFrame:
    return series.select(key, "date", *lag_columns(key))


def rolling_columns(key: str) -> list[Column]:
    """Mean and sample deviation of the previous w days, null until w days exist."""
    cols = []
    for w in ROLLING:
        frame = _days(key).rowsBetween(-w, -1)
        full = F.count("quantity").over(frame) == w
        cols.append(F.when(full, F.avg("quantity").over(frame)).alias(f"rolling_mean_{w}"))
        cols.append(F.when(full, F.stddev_samp("quantity").over(frame)).alias(f"rolling_std_{w}"))
    return cols


def rolling_features(series: DataFrame, key: str = "stock_code") -> DataFrame:
    return series.select(key, "date", *rolling_columns(key))


def holiday_flag(series: DataFrame, holiday_dates: DataFrame, key: str = "stock_code") -> DataFrame:
    """1 on a nationwide holiday, else 0. The calendar is a fixed small table, so it is broadcast."""
    days = holiday_dates.select("date", F.lit(1).alias("is_holiday"))
    return (series.join(F.broadcast(days), "date", "left")
            .select(key, "date", F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int")
                    .alias("is_holiday")))


def forecast_features(series: DataFrame, daily_prices: DataFrame | None, demand: DataFrame | None,
                      holiday_dates: DataFrame, key: str = "stock_code", shop_wide: bool = False) -> DataFrame:
    """The full daily feature table; every remaining null becomes 0.

    Without ``daily_prices`` or ``demand`` (the daily units per segment) the
    table lacks the columns of that feed. ``shop_wide`` is that of
    :func:`join_competitor_prices`.
    """
    holidays = holiday_dates.select("date", F.lit(1).alias("_holiday"))
    joined = series.join(F.broadcast(holidays), "date", "left")
    prices, segments = ["our_price"], []
    if daily_prices is not None:
        priced = join_competitor_prices(series, daily_prices, key, shop_wide)
        joined = priced.join(F.broadcast(holidays), "date", "left")
        prices += COMPETITOR_COLUMNS
    if demand is not None:
        by_day, zero_map = segment_units_by_day(demand)
        # One row for each day of the feed: joined in place, products' days stay together.
        joined = joined.join(F.broadcast(by_day), "date", "left")
        segments = [F.coalesce(F.col("segment_units"), zero_map).alias("segment_units")]
    out = joined.select(
        key, "date",
        F.col("quantity").cast("double").alias("quantity"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in prices], *segments,
        *calendar_columns(F.col("date")),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"lag_{k}")
          for k, c in zip(LAGS, [F.lag("quantity", k).over(_days(key)) for k in LAGS])],
        *rolling_columns(key),
        F.coalesce(F.col("_holiday"), F.lit(0)).cast("int").alias("is_holiday"))
    rolling = [c for w in ROLLING for c in (f"rolling_mean_{w}", f"rolling_std_{w}")]
    return out.fillna(0.0, subset=rolling)


def minmax_scale(features: DataFrame, key: str = "stock_code",
                 columns: list[str] | None = None) -> DataFrame:
    """Long table of each feature's value and its per-product min-max scaled value.

    Minimum and maximum span all of the product's days; a zero range divides
    by 1, so a constant feature scales to 0.
    """
    columns = columns or FEATURE_COLUMNS
    whole = Window.partitionBy(key)
    bounded = features.select(
        key, "date",
        *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)],
        *[F.min(c).over(whole).cast("double").alias(f"_lo{i}") for i, c in enumerate(columns)],
        *[F.max(c).over(whole).cast("double").alias(f"_hi{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_v{i}").alias("value"),
                                 F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"))
                        for i, c in enumerate(columns)])
    long = bounded.select(key, "date", F.explode(entries).alias("e"))
    span = F.col("e.hi") - F.col("e.lo")
    return long.select(key, "date", F.col("e.feature").alias("feature"),
                       F.col("e.value").alias("value"),
                       ((F.col("e.value") - F.col("e.lo"))
                        / F.when(span == 0, F.lit(1.0)).otherwise(span)).alias("scaled"))


def scaled_quantity(features: DataFrame, key: str = "stock_code") -> Column:
    whole = Window.partitionBy(key)
    lo, hi = F.min("quantity").over(whole), F.max("quantity").over(whole)
    span = hi - lo
    return (F.col("quantity") - lo) / F.when(span == 0, F.lit(1.0)).otherwise(span)


def training_windows(features: DataFrame, key: str = "stock_code", seq_length: int = 90) -> DataFrame:
    """One row per input window of ``seq_length`` days; the target is the next day's scaled units.

    Series are gap-free, so window i of a product covers its days i to
    i + L - 1 and targets day i + L. The window arrays themselves are built
    inside the model tasks, which avoids copying every day L times here.
    """
    idx = F.row_number().over(_days(key)) - 1
    days = features.select(key, "date", scaled_quantity(features, key).alias("target"),
                           idx.alias("_day"))
    return (days.filter(F.col("_day") >= seq_length)
            .select(key, (F.col("_day") - seq_length).cast("int").alias("window_index"),
                    F.date_sub("date", seq_length).alias("first_date"),
                    F.date_sub("date", 1).alias("last_date"),
                    F.col("date").alias("target_date"), "target"))


def split_sizes(windows: Column) -> tuple[Column, Column]:
    """Training and validation counts: floor(N * 0.7) and floor(N * 0.15) in double precision."""
    return (F.floor(windows.cast("double") * 0.7).cast("long"),
            F.floor(windows.cast("double") * 0.15).cast("long"))


def time_split(windows: DataFrame, key: str = "stock_code") -> DataFrame:
    whole = Window.partitionBy(key)
    n = F.count(F.lit(1)).over(whole)
    train, val = split_sizes(n)
    split = (F.when(F.col("window_index") < train, "train")
             .when(F.col("window_index") < train + val, "validation").otherwise("test"))
    return windows.select(key, "window_index", split.alias("split"))


def forecast_eligibility(series: DataFrame, key: str = "stock_code", seq_length: int = 90) -> DataFrame:
    days = series.groupBy(key).agg(F.count(F.lit(1)).alias("days"))
    windows = F.greatest(F.col("days") - seq_length, F.lit(0))
    out = days.withColumn("windows", windows.cast("long"))
    train, val = split_sizes(F.col("windows"))
    out = (out.withColumn("train", train).withColumn("validation", val)
           .withColumn("test", F.col("windows") - F.col("train") - F.col("validation")))
    status = F.when((F.col("validation") >= 1) & (F.col("test") >= 1), "ok") \
        .otherwise("insufficient_history")
    return out.withColumn("status", status).select(
        key, "days", "windows", "train", "validation", "test", "status")


# DuckDB statements stating the demand features over the raw tables.

DAILY_SERIES_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
s AS (
  SELECT stock_code, CAST(invoice_ts AS DATE) AS date, sum(quantity) AS quantity,
         avg(price) AS our_price
  FROM clean WHERE stock_code IS NOT NULL GROUP BY 1, 2),
b AS (SELECT stock_code, min(date) AS lo, max(date) AS hi FROM s GROUP BY 1),
cal AS (
  SELECT stock_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT cal.stock_code, cal.date, CAST(coalesce(s.quantity, 0) AS BIGINT) AS quantity,
       last_value(s.our_price IGNORE NULLS) OVER (
         PARTITION BY cal.stock_code ORDER BY cal.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS our_price
FROM cal LEFT JOIN s ON cal.stock_code = s.stock_code AND cal.date = s.date
"""

READ_COMPETITOR_FEED_SQL = """
SELECT stock_code, CAST(CASE
    WHEN regexp_full_match(quote_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(quote_date, '%Y-%m-%d')
    WHEN regexp_full_match(quote_date, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN try_strptime(quote_date, '%m/%d/%Y')
    WHEN regexp_full_match(quote_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(quote_date, '%Y-%m-%d %H:%M:%S')
  END AS DATE) AS quote_day, our_price, competitor_a, competitor_b, competitor_c
FROM competitor_quotes
"""

READ_SEGMENT_FEED_SQL = """
SELECT CAST(feed_ts AS DATE) AS feed_day, segment, quantity FROM segment_feed
"""

DAILY_COMPETITOR_PRICES_SQL = f"""
SELECT stock_code, quote_day, avg(our_price) AS our_price, avg(competitor_a) AS competitor_a,
       avg(competitor_b) AS competitor_b, avg(competitor_c) AS competitor_c
FROM ({READ_COMPETITOR_FEED_SQL}) WHERE quote_day IS NOT NULL GROUP BY 1, 2
"""

_FILL = """last_value({c} IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
_BACK = """first_value({c} IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY date
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

JOIN_COMPETITOR_PRICES_SQL = f"""
WITH series AS ({DAILY_SERIES_SQL}),
q AS ({DAILY_COMPETITOR_PRICES_SQL}),
j AS (
  SELECT s.stock_code, s.date, s.quantity, coalesce(q.our_price, s.our_price) AS our_price,
         q.competitor_a, q.competitor_b, q.competitor_c
  FROM series s LEFT JOIN q ON q.stock_code = s.stock_code AND q.quote_day = s.date),
f AS (
  SELECT stock_code, date, quantity, our_price,
         {_FILL.format(c='competitor_a')} AS competitor_a,
         {_FILL.format(c='competitor_b')} AS competitor_b,
         {_FILL.format(c='competitor_c')} AS competitor_c
  FROM j)
SELECT stock_code, date, quantity, our_price,
       coalesce(competitor_a, {_BACK.format(c='competitor_a')}) AS competitor_a,
       coalesce(competitor_b, {_BACK.format(c='competitor_b')}) AS competitor_b,
       coalesce(competitor_c, {_BACK.format(c='competitor_c')}) AS competitor_c
FROM f
"""

SEGMENT_DEMAND_SQL = f"""
WITH r AS (SELECT * FROM ({READ_SEGMENT_FEED_SQL}) WHERE feed_day IS NOT NULL AND segment IS NOT NULL),
s AS (SELECT feed_day AS date, segment, coalesce(sum(quantity), 0) AS quantity FROM r GROUP BY 1, 2),
names AS (SELECT DISTINCT segment FROM r),
days AS (
  SELECT CAST(unnest(generate_series(min(feed_day), max(feed_day), INTERVAL 1 DAY)) AS DATE) AS date
  FROM r)
SELECT d.date, n.segment, CAST(coalesce(s.quantity, 0) AS BIGINT) AS quantity
FROM days d CROSS JOIN names n LEFT JOIN s ON s.date = d.date AND s.segment = n.segment
"""

CALENDAR_FEATURES_SQL = f"""
SELECT stock_code, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM ({DAILY_SERIES_SQL})
"""

LAG_FEATURES_SQL = f"""
SELECT stock_code, date,
  {', '.join(f"lag(quantity, {k}) OVER (PARTITION BY stock_code ORDER BY date) AS lag_{k}" for k in LAGS)}
FROM ({DAILY_SERIES_SQL})
"""

_ROLL = """CASE WHEN count(quantity) OVER (PARTITION BY stock_code ORDER BY date
                   ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) = {w}
       THEN {fn}(quantity) OVER (PARTITION BY stock_code ORDER BY date
                   ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) END"""

ROLLING_FEATURES_SQL = f"""
SELECT stock_code, date,
  {', '.join(f"{_ROLL.format(w=w, fn='avg')} AS rolling_mean_{w}, {_ROLL.format(w=w, fn='stddev_samp')} AS rolling_std_{w}" for w in ROLLING)}
FROM ({DAILY_SERIES_SQL})
"""

HOLIDAY_FLAG_SQL = f"""
SELECT s.stock_code, s.date,
       CAST(CASE WHEN s.date IN (SELECT holiday_date FROM holidays WHERE region IS NULL)
                 THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM ({DAILY_SERIES_SQL}) s
"""

FORECAST_FEATURES_SQL = f"""
WITH j AS ({JOIN_COMPETITOR_PRICES_SQL}),
c AS ({CALENDAR_FEATURES_SQL}), l AS ({LAG_FEATURES_SQL}), r AS ({ROLLING_FEATURES_SQL}),
h AS ({HOLIDAY_FLAG_SQL})
SELECT j.stock_code, j.date, CAST(j.quantity AS DOUBLE) AS quantity,
       coalesce(j.our_price, 0) AS our_price, coalesce(j.competitor_a, 0) AS competitor_a,
       coalesce(j.competitor_b, 0) AS competitor_b, coalesce(j.competitor_c, 0) AS competitor_c,
       c.day_of_week, c.month, c.week_of_year,
       {', '.join(f"CAST(coalesce(l.lag_{k}, 0) AS DOUBLE) AS lag_{k}" for k in LAGS)},
       {', '.join(f"coalesce(r.rolling_mean_{w}, 0) AS rolling_mean_{w}, coalesce(r.rolling_std_{w}, 0) AS rolling_std_{w}" for w in ROLLING)},
       h.is_holiday
FROM j JOIN c USING (stock_code, date) JOIN l USING (stock_code, date)
JOIN r USING (stock_code, date) JOIN h USING (stock_code, date)
"""

_LONG = " UNION ALL ".join(
    f"SELECT stock_code, date, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM ff"
    for c in FEATURE_COLUMNS)

MINMAX_SCALE_SQL = f"""
WITH ff AS ({FORECAST_FEATURES_SQL}), long AS ({_LONG}),
b AS (SELECT stock_code, feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY 1, 2)
SELECT l.stock_code, l.date, l.feature, l.value,
       (l.value - b.lo) / CASE WHEN b.hi = b.lo THEN 1 ELSE b.hi - b.lo END AS scaled
FROM long l JOIN b USING (stock_code, feature)
"""

TRAINING_WINDOWS_SQL = f"""
WITH s AS (SELECT * FROM ({MINMAX_SCALE_SQL}) WHERE feature = 'quantity'),
d AS (SELECT stock_code, date, scaled,
             row_number() OVER (PARTITION BY stock_code ORDER BY date) - 1 AS day FROM s)
SELECT stock_code, CAST(day - 90 AS INTEGER) AS window_index,
       CAST(date - INTERVAL 90 DAY AS DATE) AS first_date,
       CAST(date - INTERVAL 1 DAY AS DATE) AS last_date, date AS target_date, scaled AS target
FROM d WHERE day >= 90
"""

TIME_SPLIT_SQL = f"""
WITH w AS ({TRAINING_WINDOWS_SQL}),
n AS (SELECT stock_code, count(*) AS n FROM w GROUP BY 1)
SELECT w.stock_code, w.window_index,
       CASE WHEN w.window_index < floor(n.n * 0.7) THEN 'train'
            WHEN w.window_index < floor(n.n * 0.7) + floor(n.n * 0.15) THEN 'validation'
            ELSE 'test' END AS split
FROM w JOIN n USING (stock_code)
"""

FORECAST_ELIGIBILITY_SQL = f"""
WITH d AS (SELECT stock_code, count(*) AS days FROM ({DAILY_SERIES_SQL}) GROUP BY 1),
w AS (SELECT stock_code, days, CAST(greatest(days - 90, 0) AS BIGINT) AS windows FROM d),
s AS (SELECT *, CAST(floor(windows * 0.7) AS BIGINT) AS train,
             CAST(floor(windows * 0.15) AS BIGINT) AS validation FROM w)
SELECT stock_code, days, windows, train, validation, windows - train - validation AS test,
       CASE WHEN validation >= 1 AND windows - train - validation >= 1 THEN 'ok'
            ELSE 'insufficient_history' END AS status
FROM s
"""

"""Dashboard questions over the current bars: expensive stocks, yearly and
monthly indicators, industry trends, movers, liquidity, delivery, listing
spans and approximate distributions.

All of them aggregate with map-side combine; ranking happens only on the
aggregated rows (one per symbol-year, industry-year or day), and top-k
answers use ``orderBy().limit()``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import year_of
from tickerlake.operators.calendar import span_days
from tickerlake.operators.metadata import attach_industry
from tickerlake.operators.returns import ANALYTICS_CTES_SQL


def first_value(value: str, order: str = "trade_date") -> Column:
    """Value at the earliest ``order`` among rows where the value is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def last_value(value: str, order: str = "trade_date") -> Column:
    """Value at the latest ``order`` among rows where the value is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def _ranked(df: DataFrame, order: list[Column], k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_expensive(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest mean close, ties by symbol."""
    per_symbol = (latest.where(F.col("close").isNotNull()).groupBy("symbol")
                  .agg(F.avg("close").alias("mean_close"), F.max("close").alias("max_close")))
    ranked = _ranked(per_symbol, [F.col("mean_close").desc(), F.col("symbol").asc()], k)
    return ranked.select("rank", "symbol", "mean_close", "max_close")


def _bar_summary() -> list[Column]:
    return [
        first_value("open").alias("open"),
        last_value("close").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    ]


def yearly_indicators(latest: DataFrame) -> DataFrame:
    """Per symbol and year: first open, last close, range, mean close,
    traded volume and value, and the number of bars."""
    yearly = latest.withColumn("year", year_of(F.col("trade_date")))
    return (yearly.groupBy("symbol", "year")
            .agg(*_bar_summary(), F.avg("close").alias("mean_close"),
                 F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"),
                 F.count(F.lit(1)).alias("days"))
            .select("symbol", "year", "open", "close", "high", "low", "mean_close", "volume",
                    "turnover", "days"))


def monthly_bars(latest: DataFrame) -> DataFrame:
    """Daily bars resampled into calendar-month bars."""
    monthly = latest.withColumn("month", F.trunc("trade_date", "month"))
    agg = (monthly.groupBy("symbol", "month")
           .agg(*_bar_summary(), F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"),
                F.count(F.lit(1)).alias("days")))
    vwap = F.when(F.col("volume") != 0, F.try_divide(F.col("turnover"), F.col("volume")))
    return agg.select("symbol", "month", "open", "high", "low", "close", "volume", "turnover",
                      vwap.alias("vwap"), "days")


def industry_trend(latest: DataFrame, companies: DataFrame, era_years: int = 1) -> DataFrame:
    """Per industry and era, mean close and turnover, and the change of the
    mean against the directly preceding era."""
    year = year_of(F.col("trade_date"))
    bars = attach_industry(latest, companies).withColumn("era", (year - F.pmod(year, F.lit(era_years))).cast("int"))
    per_era = (bars.groupBy("industry", "era")
               .agg(F.avg("close").alias("mean_close"), F.sum("turnover").alias("turnover")))
    w = Window.partitionBy("industry").orderBy("era")
    prev_mean = F.when(F.lag("era").over(w) == F.col("era") - era_years, F.lag("mean_close").over(w))
    with_change = per_era.withColumn(
        "change", F.when(prev_mean != 0, F.try_divide(F.col("mean_close"), prev_mean) - 1))
    direction = (F.when(F.col("change") > 0, F.lit("up")).when(F.col("change") < 0, F.lit("down"))
                 .when(F.col("change") == 0, F.lit("flat")))
    return with_change.select("industry", "era", "mean_close", "turnover", "change",
                              direction.alias("direction"))


def yearly_movers(latest: DataFrame, k: int = 3) -> DataFrame:
    """Per year, the ``k`` largest and smallest close-to-close yearly changes.

    A year's last close is the close of its latest bar, NULL when that bar has
    none; the change is NULL without a bar in the directly preceding year or
    with a NULL or zero base."""
    yearly = (latest.withColumn("year", year_of(F.col("trade_date")))
              .groupBy("symbol", "year").agg(F.max_by("close", "trade_date").alias("last_close")))
    w = Window.partitionBy("symbol").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("last_close").over(w))
    changes = (yearly.withColumn("change", F.when(prev != 0, F.try_divide(F.col("last_close"), prev) - 1))
               .where(F.col("change").isNotNull()))
    top = Window.partitionBy("year").orderBy(F.col("change").desc(), F.col("symbol").asc())
    bottom = Window.partitionBy("year").orderBy(F.col("change").asc(), F.col("symbol").asc())
    ranked_top = (changes.withColumn("rank", F.row_number().over(top).cast("int"))
                  .where(F.col("rank") <= k).withColumn("side", F.lit("top")))
    ranked_bottom = (changes.withColumn("rank", F.row_number().over(bottom).cast("int"))
                     .where(F.col("rank") <= k).withColumn("side", F.lit("bottom")))
    cols = ["year", "side", "rank", "symbol", "change"]
    return ranked_top.select(*cols).unionByName(ranked_bottom.select(*cols))


def turnover_rank(latest: DataFrame) -> DataFrame:
    """Stocks ranked by total traded value per year (dense rank), with their
    share of the year's total."""
    per = (latest.withColumn("year", year_of(F.col("trade_date")))
           .groupBy("year", "symbol").agg(F.sum("turnover").alias("turnover"))
           .where(F.col("turnover").isNotNull()))
    w = Window.partitionBy("year")
    total = F.sum("turnover").over(w)
    return (per.withColumn("rank", F.dense_rank().over(w.orderBy(F.col("turnover").desc())).cast("int"))
            .withColumn("share", F.when(total != 0, F.try_divide(F.col("turnover"), total)))
            .select("year", "symbol", "turnover", "rank", "share"))


def top_turnover_days(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the largest market turnover, with the stock that
    contributed most (ties by smallest symbol) and its share."""
    leader = F.min(F.when(F.col("turnover").isNotNull(),
                          F.struct((-F.col("turnover")).alias("neg"), F.col("symbol").alias("symbol"))))
    per_day = latest.groupBy("trade_date").agg(F.sum("turnover").alias("turnover"), leader.alias("_top"))
    ranked = _ranked(per_day, [F.col("turnover").desc_nulls_last(), F.col("trade_date").asc()], k)
    top_turnover = -F.col("_top.neg")
    return ranked.select("rank", "trade_date", "turnover", F.col("_top.symbol").alias("top_symbol"),
                         F.when(F.col("turnover") != 0, F.try_divide(top_turnover, F.col("turnover")))
                         .alias("top_share"))


def turnover_share_by_industry(latest: DataFrame, companies: DataFrame) -> DataFrame:
    """Each industry's share of the year's market turnover, ranked."""
    per = (attach_industry(latest, companies, default="unknown")
           .withColumn("year", year_of(F.col("trade_date")))
           .groupBy("year", "industry").agg(F.sum("turnover").alias("turnover")))
    w = Window.partitionBy("year")
    total = F.sum("turnover").over(w)
    order = w.orderBy(F.col("turnover").desc_nulls_last(), F.col("industry").asc())
    return (per.withColumn("share", F.when(total != 0, F.try_divide(F.col("turnover"), total)))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select("year", "industry", "turnover", "share", "rank"))


def delivery_by_industry(latest: DataFrame, companies: DataFrame) -> DataFrame:
    """Yearly share of traded volume actually delivered, per industry."""
    bars = (attach_industry(latest, companies)
            .where(F.col("deliverable_volume").isNotNull() & (F.col("volume") > 0))
            .withColumn("year", year_of(F.col("trade_date"))))
    agg = bars.groupBy("industry", "year").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("deliverable_volume").alias("delivered"),
        F.sum("volume").alias("traded"))
    return agg.withColumn("delivery_share", F.try_divide(F.col("delivered"), F.col("traded")))


def symbol_lifespans(latest: DataFrame, exchange_days: DataFrame) -> DataFrame:
    """First and last trading day, bar count and calendar coverage per symbol."""
    spans = latest.groupBy("symbol").agg(F.min("trade_date").alias("first_date"),
                                         F.max("trade_date").alias("last_date"),
                                         F.count(F.lit(1)).alias("bars"))
    open_dates = exchange_days.where(F.col("is_open")).select("day")
    counts = span_days(latest).join(open_dates, "day").groupBy(F.col("symbol").alias("_symbol")) \
        .agg(F.count(F.lit(1)).alias("_open"))
    joined = spans.join(counts, F.col("symbol").eqNullSafe(F.col("_symbol")), "left")
    open_days = F.coalesce(F.col("_open"), F.lit(0)).cast("long")
    return joined.select(
        "symbol", "first_date", "last_date", "bars", open_days.alias("open_days"),
        F.when(open_days != 0, F.try_divide(F.col("bars"), open_days)).alias("coverage"))


QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def approx_close_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentile of each stock's
    close; the rank error is at most 1/``accuracy`` of the count."""
    q = (latest.where(F.col("close").isNotNull()).groupBy("symbol")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("close", QUANTILES, accuracy).alias("_q")))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return q.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_symbols(bars: DataFrame, companies: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct symbols trading per year and industry,
    from mergeable HLL sketches (relative error about 0.8% at lg_k=14, and
    exact while a group holds few symbols). Sketches pass over empty text, so
    they take hashes of the symbols."""
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    labelled = (attach_industry(keyed.select("symbol", "trade_date"), companies, default="unknown")
                .withColumn("year", year_of(F.col("trade_date"))))
    return (labelled.groupBy("year", "industry")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("symbol"), lg_k)).alias("active")))


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.
# Each one follows the ``latest``, ``rets`` and ``ind`` CTEs.

MOST_EXPENSIVE_SQL = ANALYTICS_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY mean_close DESC, symbol) AS INT) AS rank, symbol, mean_close, max_close
FROM (SELECT symbol, avg(close) AS mean_close, max(close) AS max_close FROM latest
      WHERE close IS NOT NULL GROUP BY symbol)
ORDER BY mean_close DESC, symbol LIMIT 10"""

YEARLY_INDICATORS_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, CAST(year(trade_date) AS INT) AS year, arg_min(open, trade_date) AS open,
       arg_max(close, trade_date) AS close, max(high) AS high, min(low) AS low,
       avg(close) AS mean_close, CAST(sum(volume) AS BIGINT) AS volume, sum(turnover) AS turnover,
       count(*) AS days
FROM latest GROUP BY symbol, year(trade_date)"""

MONTHLY_BARS_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, month, open, high, low, close, volume, turnover,
       CASE WHEN volume <> 0 THEN turnover / volume END AS vwap, days FROM (
    SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
           arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume,
           sum(turnover) AS turnover, count(*) AS days
    FROM latest GROUP BY ALL)"""

INDUSTRY_TREND_SQL = ANALYTICS_CTES_SQL + """
SELECT industry, era, mean_close, turnover, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM (
    SELECT a.*, CASE WHEN b.mean_close <> 0 THEN a.mean_close / b.mean_close - 1 END AS change
    FROM (SELECT i.industry, CAST(year(l.trade_date) AS INT) AS era, avg(l.close) AS mean_close,
                 sum(l.turnover) AS turnover
          FROM latest l JOIN ind i ON l.symbol = i.symbol GROUP BY ALL) a
    LEFT JOIN (SELECT i.industry, CAST(year(l.trade_date) AS INT) AS era, avg(l.close) AS mean_close
               FROM latest l JOIN ind i ON l.symbol = i.symbol GROUP BY ALL) b
      ON a.industry = b.industry AND b.era = a.era - 1)"""

YEARLY_MOVERS_SQL = ANALYTICS_CTES_SQL + """
, y AS (SELECT symbol, CAST(year(trade_date) AS INT) AS year, arg_max_null(close, trade_date) AS last_close
           FROM latest GROUP BY ALL),
c AS (SELECT a.symbol, a.year, CASE WHEN b.last_close <> 0 THEN a.last_close / b.last_close - 1 END AS change
      FROM y a JOIN y b ON a.symbol = b.symbol AND b.year = a.year - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY change DESC, symbol) AS rt,
                row_number() OVER (PARTITION BY year ORDER BY change ASC, symbol) AS rb
      FROM c WHERE change IS NOT NULL)
SELECT year, 'top' AS side, CAST(rt AS INT) AS rank, symbol, change FROM r WHERE rt <= 3
UNION ALL
SELECT year, 'bottom' AS side, CAST(rb AS INT) AS rank, symbol, change FROM r WHERE rb <= 3"""

TURNOVER_RANK_SQL = ANALYTICS_CTES_SQL + """
SELECT year, symbol, turnover, CAST(dense_rank() OVER (PARTITION BY year ORDER BY turnover DESC) AS INT) AS rank,
       CASE WHEN sum(turnover) OVER (PARTITION BY year) <> 0
            THEN turnover / sum(turnover) OVER (PARTITION BY year) END AS share
FROM (SELECT CAST(year(trade_date) AS INT) AS year, symbol, sum(turnover) AS turnover
      FROM latest GROUP BY ALL HAVING sum(turnover) IS NOT NULL)"""

TOP_TURNOVER_DAYS_SQL = ANALYTICS_CTES_SQL + """
, d AS (SELECT trade_date, sum(turnover) AS turnover FROM latest GROUP BY trade_date),
t AS (SELECT trade_date, symbol AS top_symbol, turnover AS top_turnover FROM latest
      WHERE turnover IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC, symbol) = 1)
SELECT CAST(row_number() OVER (ORDER BY d.turnover DESC NULLS LAST, d.trade_date) AS INT) AS rank,
       d.trade_date, d.turnover, t.top_symbol,
       CASE WHEN d.turnover <> 0 THEN t.top_turnover / d.turnover END AS top_share
FROM d LEFT JOIN t ON d.trade_date = t.trade_date
ORDER BY d.turnover DESC NULLS LAST, d.trade_date LIMIT 10"""

TURNOVER_SHARE_BY_INDUSTRY_SQL = ANALYTICS_CTES_SQL + """
SELECT year, industry, turnover,
       CASE WHEN sum(turnover) OVER (PARTITION BY year) <> 0
            THEN turnover / sum(turnover) OVER (PARTITION BY year) END AS share,
       CAST(row_number() OVER (PARTITION BY year ORDER BY turnover DESC NULLS LAST, industry) AS INT) AS rank
FROM (SELECT CAST(year(l.trade_date) AS INT) AS year, coalesce(i.industry, 'unknown') AS industry,
             sum(l.turnover) AS turnover
      FROM latest l LEFT JOIN ind i ON l.symbol = i.symbol GROUP BY ALL)"""

DELIVERY_BY_INDUSTRY_SQL = ANALYTICS_CTES_SQL + """
SELECT i.industry, CAST(year(l.trade_date) AS INT) AS year, count(*) AS bars,
       CAST(sum(l.deliverable_volume) AS BIGINT) AS delivered, CAST(sum(l.volume) AS BIGINT) AS traded,
       sum(l.deliverable_volume) / sum(l.volume) AS delivery_share
FROM latest l JOIN ind i ON l.symbol = i.symbol
WHERE l.deliverable_volume IS NOT NULL AND l.volume > 0
GROUP BY ALL"""

SYMBOL_LIFESPANS_SQL = ANALYTICS_CTES_SQL + """
, s AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars
           FROM latest GROUP BY symbol),
o AS (SELECT s.symbol, count(e.day) AS open_days FROM s
      LEFT JOIN exchange_days e ON e.is_open AND e.day BETWEEN s.first_date AND s.last_date
      GROUP BY s.symbol)
SELECT s.symbol, s.first_date, s.last_date, s.bars, o.open_days,
       CASE WHEN o.open_days <> 0 THEN s.bars / o.open_days END AS coverage
FROM s JOIN o ON s.symbol = o.symbol"""

"""Per-stock time-series measures over the current bars: returns, rolling
risk, moving-average crossovers, gaps, corporate-action breaks and drawdowns.

Every measure is a window over one symbol ordered by trading date. After the
current-version step a symbol holds at most one bar per calendar day, so a
window partition is bounded by the length of the calendar, not by the size
of the data; the windows share one exchange on ``symbol``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import year_of
from tickerlake.operators.bars import LATEST_BARS_CTE_SQL
from tickerlake.operators.metadata import INDUSTRY_CTE_SQL

def by_date() -> Window:
    """Each symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def _ratio_minus_one(num: Column, den: Column) -> Column:
    """num / den - 1, NULL when either is NULL or the base is 0."""
    return F.when(den != 0, F.try_divide(num, den) - 1)


def with_returns(latest: DataFrame) -> DataFrame:
    """Add prev_date, actual_prev (previous bar's close), ret and log_ret."""
    prev_close = F.lag("close").over(by_date())
    ratio = F.when(F.col("actual_prev") != 0, F.try_divide(F.col("close"), F.col("actual_prev")))
    return (latest
            .withColumn("prev_date", F.lag("trade_date").over(by_date()))
            .withColumn("actual_prev", prev_close)
            .withColumn("ret", ratio - 1)
            .withColumn("log_ret", F.when(ratio > 0, F.log(ratio))))


def daily_returns(latest: DataFrame) -> DataFrame:
    """Close-to-close return of every current bar; gaps are not filled."""
    return with_returns(latest).select("symbol", "trade_date", "prev_date", "ret", "log_ret")


def rolling_volatility(latest: DataFrame, window: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Sample standard deviation of the bar's and its preceding returns over
    ``window`` bars, where all of them exist, and its annualised value."""
    w = by_date().rowsBetween(-(window - 1), 0)
    rets = with_returns(latest)
    return (rets
            .withColumn("_n", F.count("ret").over(w))
            .withColumn("vol20", F.stddev_samp("ret").over(w))
            .where(F.col("_n") == window)
            .select("symbol", "trade_date", "vol20",
                    (F.col("vol20") * F.lit(math.sqrt(periods_per_year))).alias("vol20_annual")))


def _sma(length: int) -> Column:
    w = by_date().rowsBetween(-(length - 1), 0)
    return F.when(F.count("close").over(w) == length, F.avg("close").over(w))


def moving_average_crossovers(latest: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Bars where the fast average close crosses the slow one: golden when it
    rises above, death when it falls below."""
    smas = (latest.withColumn("sma50", _sma(fast)).withColumn("sma200", _sma(slow))
            .withColumn("_diff", F.col("sma50") - F.col("sma200")))
    prev = F.lag("_diff").over(by_date())
    cross = (F.when((F.col("_prev") <= 0) & (F.col("_diff") > 0), F.lit("golden"))
             .when((F.col("_prev") >= 0) & (F.col("_diff") < 0), F.lit("death")))
    return (smas.withColumn("_prev", prev).withColumn("cross", cross)
            .where(F.col("cross").isNotNull())
            .select("symbol", "trade_date", "sma50", "sma200", "cross"))


def opening_gaps(latest: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Bars that opened at least ``threshold`` away from the previous bar's close."""
    rets = with_returns(latest).withColumn("gap", _ratio_minus_one(F.col("open"), F.col("actual_prev")))
    return (rets.where(F.abs("gap") >= threshold)
            .select("symbol", "trade_date", F.col("actual_prev").alias("prev_close_actual"), "open", "gap",
                    F.when(F.col("gap") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction")))


def _breaks(rets: DataFrame, tolerance: float) -> Column:
    """True on bars whose stated previous close differs from the actual one
    by more than ``tolerance`` of the actual one."""
    ratio = F.try_divide(F.col("prev_close"), F.col("actual_prev"))
    return (F.col("prev_close").isNotNull() & F.col("actual_prev").isNotNull()
            & (F.col("actual_prev") > 0) & (F.abs(ratio - 1) > tolerance))


def prev_close_breaks(latest: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Bars whose stated previous close disagrees with the actual previous
    close: likely splits and other corporate actions."""
    rets = with_returns(latest)
    return (rets.where(_breaks(rets, tolerance))
            .select("symbol", "trade_date", "prev_close", "actual_prev",
                    F.try_divide(F.col("prev_close"), F.col("actual_prev")).alias("ratio")))


def with_adjusted_close(latest: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Add factor_after and adj_close: closes back-adjusted by the product of every later
    adjustment factor.

    An event is a break (see :func:`prev_close_breaks`) with a positive
    stated previous close; its factor is prev_close / actual_prev. The
    product runs newest to oldest in one incremental pass per symbol.
    """
    rets = with_returns(latest)
    is_event = _breaks(rets, tolerance) & (F.col("prev_close") > 0)
    factor = F.when(is_event, F.try_divide(F.col("prev_close"), F.col("actual_prev"))).otherwise(F.lit(1.0))
    later = (Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    adjusted = (rets.withColumn("_factor", factor)
                .withColumn("factor_after", F.coalesce(F.product("_factor").over(later), F.lit(1.0)))
                .withColumn("adj_close", F.col("close") * F.col("factor_after")))
    return adjusted.select(*latest.columns, "factor_after", "adj_close")


def split_adjusted_close(latest: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Closes back-adjusted for splits and other corporate actions (see
    :func:`with_adjusted_close`)."""
    return with_adjusted_close(latest, tolerance).select("symbol", "trade_date", "close", "factor_after", "adj_close")


def volume_anomalies(latest: DataFrame, window: int = 20, min_z: float = 4.0) -> DataFrame:
    """Bars whose volume lies ``min_z`` or more sample standard deviations
    above the mean of the symbol's preceding ``window`` bars."""
    w = by_date().rowsBetween(-window, -1)
    stats = (latest.withColumn("_n", F.count("volume").over(w))
             .withColumn("mean20", F.avg("volume").over(w))
             .withColumn("std20", F.stddev_samp("volume").over(w)))
    return (stats.where((F.col("_n") == window) & (F.col("std20") > 0))
            .withColumn("z", F.try_divide(F.col("volume") - F.col("mean20"), F.col("std20")))
            .where(F.col("z") >= min_z)
            .select("symbol", "trade_date", "volume", "mean20", "std20", "z"))


def max_drawdown(latest: DataFrame) -> DataFrame:
    """Largest fall from the running maximum close within each calendar year,
    with the dates of that maximum and of the trough (earliest on ties)."""
    bars = latest.where(F.col("close").isNotNull()).withColumn("year", year_of(F.col("trade_date")))
    so_far = (Window.partitionBy("symbol", "year").orderBy("trade_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (bars.withColumn("_peak", F.max("close").over(so_far))
               .withColumn("_dd", F.try_divide(F.col("close"), F.col("_peak")) - 1))
    peak_day = F.min(F.when(F.col("close") == F.col("_peak"), F.col("trade_date"))).over(
        Window.partitionBy("symbol", "year", "_peak"))
    trough = F.min(F.when(F.col("_dd").isNotNull(),
                          F.struct(F.col("_dd"), F.col("trade_date"), F.col("_peak_date"))))
    per_year = (running.withColumn("_peak_date", peak_day)
                .groupBy("symbol", "year").agg(trough.alias("_t")))
    dd = F.col("_t._dd")
    return per_year.select(
        "symbol", "year", dd.alias("max_drawdown"),
        F.when(dd != 0, F.col("_t._peak_date")).alias("peak_date"),
        F.when(dd != 0, F.col("_t.trade_date")).alias("trough_date"),
    )


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.

RETURNS_CTE_SQL = """
rets AS (
    SELECT *, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS actual_prev,
           CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret,
           CASE WHEN lag(close) OVER w <> 0 AND close / lag(close) OVER w > 0
                THEN ln(close / lag(close) OVER w) END AS log_ret
    FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""

# The CTEs every analytic statement starts from: ``latest`` bars, their
# returns ``rets`` and one industry per symbol ``ind``.
ANALYTICS_CTES_SQL = f"WITH {LATEST_BARS_CTE_SQL},{RETURNS_CTE_SQL},{INDUSTRY_CTE_SQL}\n"

DAILY_RETURNS_SQL = ANALYTICS_CTES_SQL + "SELECT symbol, trade_date, prev_date, ret, log_ret FROM rets"

ROLLING_VOLATILITY_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, trade_date, vol20, vol20 * sqrt(252) AS vol20_annual FROM (
    SELECT *, count(ret) OVER w AS n, stddev_samp(ret) OVER w AS vol20 FROM rets
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
WHERE n = 20"""

MOVING_AVERAGE_CROSSOVERS_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, trade_date, sma50, sma200, "cross" FROM (
    SELECT *, CASE WHEN lag(diff) OVER (PARTITION BY symbol ORDER BY trade_date) <= 0 AND diff > 0 THEN 'golden'
                   WHEN lag(diff) OVER (PARTITION BY symbol ORDER BY trade_date) >= 0 AND diff < 0 THEN 'death'
              END AS "cross"
    FROM (
        SELECT *, sma50 - sma200 AS diff FROM (
            SELECT *,
                CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
                CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200
            FROM latest
            WINDOW w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
                   w200 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW))))
WHERE "cross" IS NOT NULL"""

OPENING_GAPS_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, trade_date, actual_prev AS prev_close_actual, open, gap,
       CASE WHEN gap > 0 THEN 'up' ELSE 'down' END AS direction
FROM (SELECT *, CASE WHEN actual_prev <> 0 THEN open / actual_prev - 1 END AS gap FROM rets)
WHERE abs(gap) >= 0.05"""

PREV_CLOSE_BREAKS_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, trade_date, prev_close, actual_prev, prev_close / actual_prev AS ratio FROM rets
WHERE prev_close IS NOT NULL AND actual_prev IS NOT NULL AND actual_prev > 0
  AND abs(prev_close / actual_prev - 1) > 0.005"""

# Current bars with their adjusted close; it follows the ``rets`` CTE.
ADJUSTED_CLOSES_SQL = """
SELECT *, close * factor_after AS adj_close FROM (
    SELECT *, coalesce(product(factor) OVER (PARTITION BY symbol ORDER BY trade_date DESC
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0)
              AS factor_after
    FROM (SELECT *, CASE WHEN prev_close IS NOT NULL AND actual_prev IS NOT NULL AND actual_prev > 0
                              AND prev_close > 0 AND abs(prev_close / actual_prev - 1) > 0.005
                         THEN prev_close / actual_prev ELSE 1.0 END AS factor FROM rets))"""

SPLIT_ADJUSTED_CLOSE_SQL = ANALYTICS_CTES_SQL + f"""
SELECT symbol, trade_date, close, factor_after, adj_close FROM ({ADJUSTED_CLOSES_SQL})"""

VOLUME_ANOMALIES_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, trade_date, volume, mean20, std20, z FROM (
    SELECT *, (volume - mean20) / std20 AS z FROM (
        SELECT *, count(volume) OVER w AS n, avg(volume) OVER w AS mean20,
               stddev_samp(volume) OVER w AS std20
        FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date
                                 ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
    WHERE n = 20 AND std20 > 0)
WHERE z >= 4"""

MAX_DRAWDOWN_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, year, dd AS max_drawdown,
       CASE WHEN dd <> 0 THEN peak_date END AS peak_date,
       CASE WHEN dd <> 0 THEN trough_date END AS trough_date
FROM (
    SELECT symbol, year, min(dd) AS dd, arg_min(trade_date, (dd, trade_date)) AS trough_date,
           arg_min(peak_date, (dd, trade_date)) AS peak_date
    FROM (
        SELECT *, min(CASE WHEN close = peak THEN trade_date END)
                      OVER (PARTITION BY symbol, year, peak) AS peak_date
        FROM (
            SELECT *, close / peak - 1 AS dd FROM (
                SELECT *, CAST(year(trade_date) AS INT) AS year,
                       max(close) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
                FROM latest WHERE close IS NOT NULL)))
    GROUP BY symbol, year)"""

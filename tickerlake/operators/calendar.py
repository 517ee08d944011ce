"""Bars against the exchange calendar: filling closes over days without a
bar, and finding missing bars or bars on closed days.

A symbol's listed span is expanded into its calendar days with
``sequence``/``explode`` (one row per day of the span, the size of the
answer) and matched to the calendar by an equi-join on the day, so no range
or cross join is needed. The calendar has one row per calendar day and is
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.returns import ANALYTICS_CTES_SQL
from tickerlake.session import sized_broadcast


def span_days(keyed: DataFrame) -> DataFrame:
    """Every calendar day between each symbol's first and last bar."""
    spans = keyed.groupBy("symbol").agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"))
    return spans.select("symbol", F.explode(F.sequence("_first", "_last")).alias("day"))


def calendar_filled_closes(latest: DataFrame, exchange_days: DataFrame) -> DataFrame:
    """The close of every stock on every open exchange day of its span (and
    on any day it has a bar), carrying the last bar's close over days without
    one; a bar's NULL close stays NULL and is carried as NULL.

    Calendar days and bars are stacked (no join) and walked once per symbol:
    within a day the calendar row sorts before the bar row, is dropped when a
    bar follows it, and otherwise takes the last bar carried so far.
    """
    open_days = sized_broadcast(exchange_days.where(F.col("is_open")).select("day"))
    calendar = (span_days(latest).join(open_days, "day", "inner")
                .select("symbol", "day", F.lit(None).cast("double").alias("close"), F.lit(False).alias("_bar")))
    bars = latest.select("symbol", F.col("trade_date").alias("day"), "close", F.lit(True).alias("_bar"))
    stacked = calendar.unionByName(bars)
    w = Window.partitionBy("symbol").orderBy("day", "_bar")
    carried = F.last(F.when(F.col("_bar"), F.struct(F.col("close").alias("c"))), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shadowed = F.coalesce(F.lead("day").over(w) == F.col("day"), F.lit(False))
    return (stacked.select("symbol", "day", "_bar", carried["c"].alias("close"), shadowed.alias("_shadowed"))
            .where(F.col("_bar") | ~F.col("_shadowed"))
            .select("symbol", "day", "close", (~F.col("_bar")).alias("filled")))


def trading_calendar_gaps(bars: DataFrame, exchange_days: DataFrame) -> DataFrame:
    """Open exchange days inside a symbol's span without any bar
    (``missing_bar``), and bars on days the calendar marks closed or does not
    list (``bar_on_closed_day``)."""
    keyed = (bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
             .select("symbol", F.col("trade_date").alias("day")).distinct())
    calendar = sized_broadcast(exchange_days.select("day", "is_open"))
    open_days = calendar.where(F.col("is_open")).select("day")
    missing = (span_days(keyed.withColumnRenamed("day", "trade_date")).join(open_days, "day", "inner")
               .join(keyed, ["symbol", "day"], "left_anti")
               .withColumn("kind", F.lit("missing_bar")))
    closed = (keyed.join(calendar, "day", "left")
              .where(F.col("is_open").isNull() | ~F.col("is_open"))
              .select("symbol", "day", F.lit("bar_on_closed_day").alias("kind")))
    return missing.select("symbol", "day", "kind").unionByName(closed)


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.

CALENDAR_FILLED_CLOSES_SQL = ANALYTICS_CTES_SQL + """
, spans AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM latest GROUP BY symbol),
grid AS (SELECT s.symbol, e.day FROM spans s JOIN exchange_days e ON e.is_open AND e.day BETWEEN s.f AND s.l
         UNION SELECT symbol, trade_date FROM latest)
SELECT g.symbol, g.day,
       (SELECT l.close FROM latest l WHERE l.symbol = g.symbol AND l.trade_date <= g.day
        ORDER BY l.trade_date DESC LIMIT 1) AS close,
       NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = g.symbol AND l.trade_date = g.day) AS filled
FROM grid g"""

TRADING_CALENDAR_GAPS_SQL = """
WITH k AS (SELECT DISTINCT symbol, trade_date AS day FROM price_bars
           WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
spans AS (SELECT symbol, min(day) AS f, max(day) AS l FROM k GROUP BY symbol)
SELECT s.symbol, e.day, 'missing_bar' AS kind
FROM spans s JOIN exchange_days e ON e.is_open AND e.day BETWEEN s.f AND s.l
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.symbol = s.symbol AND k.day = e.day)
UNION ALL
SELECT k.symbol, k.day, 'bar_on_closed_day' FROM k LEFT JOIN exchange_days e ON e.day = k.day
WHERE e.is_open IS NULL OR NOT e.is_open"""

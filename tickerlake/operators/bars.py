"""Cleaning landed daily bars: repeated rows, corrected re-deliveries, late
arrivals and rule violations.

Every operator here aggregates with map-side combine (``groupBy``) rather
than ranking in a window, so a group of repeated rows collapses before it is
shuffled, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import whole_days_between
from tickerlake.operators.numbering import number_rows
from tickerlake.schemas import BAR_VALUE_COLUMNS

KEY = ["symbol", "trade_date"]
INT_MAX = 2_147_483_647


def version_order(df: DataFrame) -> Column:
    """A struct whose maximum is the current version of a bar: greatest
    landed_at, then greatest close, then greatest volume, then the greatest
    value of each remaining column in table order."""
    values = [c for c in BAR_VALUE_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in {*KEY, *values}]
    return F.struct(
        F.col("landed_at").alias("_landed_at"),
        F.col("close").alias("_close"),
        F.col("volume").alias("_volume"),
        F.struct(*values, *rest).alias("_row"),
    )


def latest_bars(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current version per (symbol, trade_date); rows with a NULL symbol
    or trade_date are left out. Symbols compare as stored.

    ``columns`` selects bar columns to return besides the key, landed_at,
    close and volume. Every value column takes part in the choice, so all
    callers see the same version of a bar.
    """
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    if columns is None:
        kept = [c for c in bars.columns if c not in KEY]
    else:
        kept = [c for c in bars.columns if c in {"landed_at", "close", "volume", *columns}]
        keyed = keyed.select(*[c for c in bars.columns if c in {*KEY, *BAR_VALUE_COLUMNS, *kept}])
    picked = keyed.groupBy(*KEY).agg(F.max(version_order(keyed)).alias("_v"))
    return picked.select(*KEY, *[f"_v._row.{c}" for c in kept])


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per distinct landed row (all columns compared, NULL equal to
    NULL) with ``copies``, how often it occurs."""
    return bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("copies"))


def latest_bar_version(bars: DataFrame) -> DataFrame:
    """Current version of each daily bar and how many distinct versions exist.

    Exact copies count once; ``versions`` counts distinct rows sharing the key.
    """
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    distinct_rows = keyed.distinct()
    picked = distinct_rows.groupBy(*KEY).agg(
        F.max(version_order(distinct_rows)).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return picked.select(
        *KEY, *[F.col(f"_v._row.{c}").alias(c) for c in BAR_VALUE_COLUMNS],
        F.col("_v._row.landed_at").alias("landed_at"), "versions",
    )


def late_bars(bars: DataFrame, max_days: int = 3) -> DataFrame:
    """Rows that landed more than ``max_days`` whole days after their trading
    day (taken as midnight UTC); repeated rows are kept."""
    delay = whole_days_between(F.col("trade_date"), F.col("landed_at"))
    return (bars.where(F.col("trade_date").isNotNull())
            .select("source_file", "symbol", "trade_date", "landed_at", delay.alias("delay_days"))
            .where(F.col("delay_days") > max_days))


def _fails(cond: Column) -> Column:
    """A rule fails only when its comparison is true; NULLs never fail."""
    return F.coalesce(cond, F.lit(False))


def bar_rule_failures(bars: DataFrame) -> Column:
    """Sorted list of the rule names a bar fails (empty when it is clean)."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    vol, dv, pct = F.col("volume"), F.col("deliverable_volume"), F.col("pct_deliverable")
    rules = {
        "null_symbol": F.col("symbol").isNull(),
        "null_date": F.col("trade_date").isNull(),
        "null_price": o.isNull() | h.isNull() | lo.isNull() | c.isNull(),
        "high_below_low": _fails(h < lo),
        "close_outside_range": _fails((h >= lo) & ((c > h) | (c < lo))),
        "nonpositive_price": _fails(o <= 0) | _fails(h <= 0) | _fails(lo <= 0) | _fails(c <= 0),
        "negative_volume": _fails(vol < 0),
        "volume_over_int": _fails(vol > INT_MAX),
        "bad_deliverable": _fails(dv > vol) | _fails((pct < 0) | (pct > 1)),
    }
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def quarantine_bad_bars(bars: DataFrame) -> DataFrame:
    """Every landed row with the rules it fails and whether it is clean."""
    reasons = bar_rule_failures(bars)
    return (bars.select("source_file", "symbol", "trade_date", "landed_at", reasons.alias("reasons"))
            .withColumn("clean", F.size("reasons") == 0))


def split_bad_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean bars as they are, and failing ones with the sorted list of their reasons."""
    checked = bars.withColumn("reasons", bar_rule_failures(bars))
    return checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0)


def trading_day_number(bars: DataFrame) -> DataFrame:
    """Number each symbol's landed rows 1..n by trading date (NULL first) over
    its whole history, never resetting by year; NULL symbols form one group.
    Ties are broken on every other column, NULLs first."""
    order = ["trade_date", *BAR_VALUE_COLUMNS, "landed_at", "source_file"]
    numbered = number_rows(bars.select("symbol", *order), "symbol", order)
    return numbered.select("symbol", "trade_date", "close", "landed_at", "Row_number")


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.

# Order of versions of one bar, newest first: landed_at, close and volume
# decide; the other columns only make the choice deterministic.
VERSION_ORDER_SQL = """landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
        series DESC NULLS LAST, prev_close DESC NULLS LAST, open DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST, last DESC NULLS LAST, close DESC NULLS LAST,
        vwap DESC NULLS LAST, volume DESC NULLS LAST, turnover DESC NULLS LAST,
        trades DESC NULLS LAST, deliverable_volume DESC NULLS LAST,
        pct_deliverable DESC NULLS LAST, source_file DESC NULLS LAST"""

# The current version of each daily bar, as a CTE named ``latest``.
LATEST_BARS_CTE_SQL = f"""
latest AS (
    SELECT * FROM price_bars
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {VERSION_ORDER_SQL}) = 1
)"""

DEDUPED_BARS_SQL = """
SELECT *, count(*) AS copies FROM price_bars GROUP BY ALL
"""

LATEST_BAR_VERSION_SQL = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM price_bars
                       WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS versions,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {VERSION_ORDER_SQL}) AS rn
    FROM distinct_rows)
SELECT symbol, trade_date, series, prev_close, open, high, low, last, close, vwap, volume,
       turnover, trades, deliverable_volume, pct_deliverable, landed_at, versions
FROM ranked WHERE rn = 1
"""

LATE_BARS_SQL = """
SELECT source_file, symbol, trade_date, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(CAST(trade_date AS TIMESTAMP))) / 86400000000.0) AS INT)
           AS delay_days
FROM price_bars
WHERE trade_date IS NOT NULL
  AND floor((epoch_us(landed_at) - epoch_us(CAST(trade_date AS TIMESTAMP))) / 86400000000.0) > 3
"""

BAR_RULES_SQL = """
SELECT source_file, symbol, trade_date, landed_at, reasons, len(reasons) = 0 AS clean
FROM (
    SELECT *, list_sort(list_filter([
        CASE WHEN symbol IS NULL THEN 'null_symbol' END,
        CASE WHEN trade_date IS NULL THEN 'null_date' END,
        CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN high >= low AND (close > high OR close < low) THEN 'close_outside_range' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN volume > 2147483647 THEN 'volume_over_int' END,
        CASE WHEN deliverable_volume > volume OR pct_deliverable < 0 OR pct_deliverable > 1
             THEN 'bad_deliverable' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM price_bars)
"""

TRADING_DAY_NUMBER_SQL = """
SELECT symbol, trade_date, close, landed_at,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY
           trade_date NULLS FIRST, series NULLS FIRST, prev_close NULLS FIRST, open NULLS FIRST,
           high NULLS FIRST, low NULLS FIRST, last NULLS FIRST, close NULLS FIRST, vwap NULLS FIRST,
           volume NULLS FIRST, turnover NULLS FIRST, trades NULLS FIRST,
           deliverable_volume NULLS FIRST, pct_deliverable NULLS FIRST, landed_at NULLS FIRST,
           source_file NULLS FIRST) AS INT) AS Row_number
FROM price_bars
"""

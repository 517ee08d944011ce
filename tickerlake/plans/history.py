"""The published daily history: every price file merged with the company
metadata file into one typed table.

Plan shape: the bars collapse repeated rows map-side (so a group of copies,
however large, is one row with a count before any shuffle), join the
size-checked broadcast metadata, then one exchange on ``Symbol`` feeds the
running count that numbers each symbol's rows over its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.casts import narrow
from tickerlake.functions.dates import year_of
from tickerlake.operators.numbering import number_rows
from tickerlake.schemas import BAR_VALUE_COLUMNS, COMPACT_COLUMNS, WIDE_COLUMNS
from tickerlake.session import sized_broadcast, unique_name

META_COLUMNS = ["company_name", "industry", "isin_code"]

# Published name -> bar or metadata column it comes from.
SOURCE_OF = {
    "Symbol": "symbol", "CompanyName": "company_name", "Industry": "industry",
    "ISINCode": "isin_code", "Series": "series", "PrevClose": "prev_close",
    "Open": "open", "High": "high", "Low": "low", "Last": "last", "Close": "close",
    "VWAP": "vwap", "Volume": "volume", "Turnover": "turnover", "Trades": "trades",
    "DeliverableVolume": "deliverable_volume", "PercentDeliverable": "pct_deliverable",
    "Date": "trade_date",
}

PROFILES = {"compact": COMPACT_COLUMNS, "wide": WIDE_COLUMNS}


def _require(df: DataFrame | None, what: str) -> DataFrame:
    if df is None:
        raise ValueError(f"stock history needs {what}, but none was found")
    return df


def numbered_history(prices: DataFrame, companies: DataFrame, how: str = "inner") -> DataFrame:
    """Bars joined to metadata and numbered per symbol, in snake_case columns.

    ``how`` is ``inner`` (unmatched and NULL symbols vanish) or ``left`` (they
    stay once, with NULL metadata). Row_number orders by trade_date (NULL
    first), then by every price column and the metadata columns, NULLs first,
    and never resets across years.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    price_cols = ["symbol", "trade_date", *BAR_VALUE_COLUMNS]
    bars = prices.select(*price_cols).groupBy(*price_cols).agg(F.count(F.lit(1)).alias("_pc"))
    meta = (companies.drop("series").select("symbol", *META_COLUMNS)
            .where(F.col("symbol").isNotNull())
            .groupBy("symbol", *META_COLUMNS).agg(F.count(F.lit(1)).alias("_mc")))
    joined = bars.join(sized_broadcast(meta), "symbol", how)
    weighted = (joined.withColumn("_w", F.col("_pc") * F.coalesce(F.col("_mc"), F.lit(1)))
                .drop("_pc", "_mc"))
    order = ["trade_date", *BAR_VALUE_COLUMNS, *META_COLUMNS]
    return number_rows(weighted, "symbol", order, weight_col="_w")


def publish_columns(numbered: DataFrame, profile: str = "compact", on_error: str = "null") -> DataFrame:
    """Select and cast the published columns of a profile, in their order."""
    out = []
    for name, type_name in PROFILES[profile]:
        if name == "Row_number":
            out.append(F.col("Row_number").cast("int").alias(name))
        elif name == "Year":
            out.append(year_of(F.col("trade_date")).alias(name))
        else:
            out.append(narrow(F.col(SOURCE_OF[name]), type_name, on_error).alias(name))
    return numbered.select(*out)


def stock_history(prices: DataFrame | None, companies: DataFrame | None,
                  profile: str = "compact", how: str = "inner", on_error: str = "null") -> DataFrame:
    """The published daily history of ``prices`` (bars in lake form) joined to
    ``companies`` (the metadata file). ``compact`` narrows to FLOAT and INT
    (Volume outside INT becomes NULL, or fails the job with
    ``on_error="raise"``); ``wide`` keeps exact types and adds Date."""
    prices = _require(prices, "price files")
    companies = _require(companies, "a company metadata file")
    return publish_columns(numbered_history(prices, companies, how), profile, on_error)


def typed_projection(bars: DataFrame) -> DataFrame:
    """All bar columns projected to the published compact types, with the
    derived Year first and no row numbering."""
    skipped = ("Row_number", "Year", "CompanyName", "Industry", "ISINCode")
    return bars.select(
        year_of(F.col("trade_date")).alias("Year"),
        *[narrow(F.col(SOURCE_OF[n]), t).alias(n) for n, t in COMPACT_COLUMNS if n not in skipped],
    )


# The dashboard's SQL over the joined data: a CTE adds the calendar year and the
# outer query returns it under quoted identifiers.
YEARLY_VIEW_SQL = """
WITH with_year AS (
    SELECT *, YEAR(`trade_date`) AS `Year`
    FROM `{view}`
)
SELECT `symbol`, CAST(`Year` AS INT) AS `Year`, `company_name`, `close`
FROM with_year
"""


def sql_view(spark: SparkSession, prices: DataFrame, companies: DataFrame,
             view: str | None = None) -> DataFrame:
    """Name the joined price data as a session view and answer the yearly
    SQL over it. The view name only labels the plan; rows do not depend on it."""
    name = view or unique_name("joined_prices")
    meta = sized_broadcast(companies.drop("series"))
    prices.join(meta, "symbol", "inner").createOrReplaceTempView(name)
    return spark.sql(YEARLY_VIEW_SQL.format(view=name))


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.

_HISTORY_ORDER = """trade_date NULLS FIRST, series NULLS FIRST, prev_close NULLS FIRST,
           open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, last NULLS FIRST, close NULLS FIRST,
           vwap NULLS FIRST, volume NULLS FIRST, turnover NULLS FIRST, trades NULLS FIRST,
           deliverable_volume NULLS FIRST, pct_deliverable NULLS FIRST, company_name NULLS FIRST,
           industry NULLS FIRST, isin_code NULLS FIRST"""

PUBLISHED_HISTORY_SQL = f"""
WITH joined AS (
    SELECT p.*, c.company_name, c.industry, c.isin_code
    FROM price_bars p JOIN companies c ON p.symbol = c.symbol),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_HISTORY_ORDER}) AS rn FROM joined)
SELECT CAST(rn AS INT) AS Row_number, CAST(year(trade_date) AS INT) AS Year,
       symbol AS Symbol, company_name AS CompanyName, industry AS Industry, isin_code AS ISINCode,
       series AS Series, CAST(prev_close AS FLOAT) AS PrevClose, CAST(open AS FLOAT) AS Open,
       CAST(high AS FLOAT) AS High, CAST(low AS FLOAT) AS Low, CAST(last AS FLOAT) AS Last,
       CAST(close AS FLOAT) AS Close, CAST(vwap AS FLOAT) AS VWAP, TRY_CAST(volume AS INT) AS Volume,
       CAST(turnover AS FLOAT) AS Turnover, CAST(trades AS FLOAT) AS Trades,
       CAST(deliverable_volume AS FLOAT) AS DeliverableVolume,
       CAST(pct_deliverable AS FLOAT) AS PercentDeliverable
FROM numbered
"""

_WIDE_SELECT = """
SELECT CAST(rn AS INT) AS Row_number, CAST(year(trade_date) AS INT) AS Year,
       symbol AS Symbol, company_name AS CompanyName, industry AS Industry, isin_code AS ISINCode,
       series AS Series, prev_close AS PrevClose, open AS Open, high AS High, low AS Low,
       last AS Last, close AS Close, vwap AS VWAP, volume AS Volume, turnover AS Turnover,
       CAST(trades AS DOUBLE) AS Trades, CAST(deliverable_volume AS DOUBLE) AS DeliverableVolume,
       pct_deliverable AS PercentDeliverable, trade_date AS Date
FROM numbered
"""

PUBLISHED_HISTORY_WIDE_SQL = f"""
WITH joined AS (
    SELECT p.*, c.company_name, c.industry, c.isin_code
    FROM price_bars p JOIN companies c ON p.symbol = c.symbol),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_HISTORY_ORDER}) AS rn FROM joined)
{_WIDE_SELECT}"""

HISTORY_WITH_UNMATCHED_SQL = f"""
WITH joined AS (
    SELECT p.*, c.company_name, c.industry, c.isin_code
    FROM price_bars p LEFT JOIN companies c ON p.symbol = c.symbol),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_HISTORY_ORDER}) AS rn FROM joined)
{_WIDE_SELECT}"""

TYPED_BARS_SQL = """
SELECT CAST(year(trade_date) AS INT) AS Year, symbol AS Symbol, series AS Series,
       CAST(prev_close AS FLOAT) AS PrevClose, CAST(open AS FLOAT) AS Open,
       CAST(high AS FLOAT) AS High, CAST(low AS FLOAT) AS Low, CAST(last AS FLOAT) AS Last,
       CAST(close AS FLOAT) AS Close, CAST(vwap AS FLOAT) AS VWAP, TRY_CAST(volume AS INT) AS Volume,
       CAST(turnover AS FLOAT) AS Turnover, CAST(trades AS FLOAT) AS Trades,
       CAST(deliverable_volume AS FLOAT) AS DeliverableVolume,
       CAST(pct_deliverable AS FLOAT) AS PercentDeliverable
FROM price_bars
"""

YEARLY_VIEW_EXPECTED_SQL = """
SELECT p.symbol, CAST(year(p.trade_date) AS INT) AS Year, c.company_name, p.close
FROM price_bars p JOIN companies c ON p.symbol = c.symbol
"""

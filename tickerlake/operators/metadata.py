"""Joining bars to the company metadata file, and checking that join.

Symbols always compare as stored: case and white space matter and NULL
matches nothing. Metadata is a dimension with one row per listed company, so
it is broadcast after a size check; a duplicated symbol multiplies the bars
it matches, as an inner join of bags does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import sized_broadcast

DETAILS = ["company_name", "industry", "series", "isin_code", "listing_date", "market_cap"]


def industry_by_symbol(companies: DataFrame) -> DataFrame:
    """One industry per symbol: the smallest non-NULL industry listed for it;
    symbols without one are absent (see :func:`attach_industry` for a default)."""
    return (companies.where(F.col("industry").isNotNull())
            .groupBy("symbol").agg(F.min("industry").alias("industry")))


def attach_industry(bars: DataFrame, companies: DataFrame, default: str | None = None) -> DataFrame:
    """Add each bar's industry. Bars without one are dropped, or labelled
    ``default`` when it is given."""
    industries = sized_broadcast(industry_by_symbol(companies))
    if default is None:
        return bars.join(industries, "symbol", "inner")
    return (bars.join(industries, "symbol", "left")
            .withColumn("industry", F.coalesce(F.col("industry"), F.lit(default))))


def enrich_metadata(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner equi-join of bars to metadata on the exact symbol, one row per
    matching pair, with the company name, industry and ISIN."""
    meta = sized_broadcast(companies.select("symbol", "company_name", "industry", "isin_code"))
    return (bars.select("symbol", "trade_date", "close").join(meta, "symbol", "inner")
            .select("symbol", "trade_date", "close", "company_name", "industry", "isin_code"))


def drop_join_columns(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Join on the symbol so that the price row's symbol and series survive:
    the metadata side's series is dropped before the join and the key is
    merged into one column by joining on its name."""
    meta = sized_broadcast(companies.drop("series").select("symbol", "company_name"))
    return (bars.select("symbol", "series", "trade_date", "close").join(meta, "symbol", "inner")
            .select("symbol", "series", "trade_date", "close", "company_name"))


def unmatched_symbols(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Symbols that the inner join drops, from either side, with the number of
    price rows and whether a trimmed, upper-cased spelling would match."""
    price_syms = (bars.where(F.col("symbol").isNotNull())
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("price_rows")))
    meta_syms = companies.select("symbol").distinct().withColumn("_in_meta", F.lit(True))
    both = price_syms.join(meta_syms, "symbol", "full_outer")
    one_sided = both.where(F.col("price_rows").isNull() | F.col("_in_meta").isNull()).select(
        "symbol",
        F.when(F.col("price_rows").isNull(), F.lit("metadata_only")).otherwise(F.lit("prices_only")).alias("side"),
        F.coalesce(F.col("price_rows"), F.lit(0)).cast("long").alias("price_rows"),
        F.upper(F.trim(F.col("symbol"))).alias("_norm"),
    )
    price_norm = price_syms.select(F.upper(F.trim("symbol")).alias("_norm")).distinct() \
        .withColumn("side", F.lit("metadata_only"))
    meta_norm = companies.select(F.upper(F.trim("symbol")).alias("_norm")).distinct() \
        .withColumn("side", F.lit("prices_only"))
    other_side = price_norm.unionByName(meta_norm).withColumn("near_match", F.lit(True))
    return (one_sided.join(other_side, ["_norm", "side"], "left")
            .select("symbol", "side", "price_rows",
                    F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))


def duplicate_metadata(companies: DataFrame) -> DataFrame:
    """Symbols listed more than once in the metadata, with how many of those
    rows differ (all columns compared, NULL equal to NULL)."""
    per_row = companies.groupBy(*companies.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("symbol")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def plain_symbol(symbol: str) -> Column:
    """A symbol in upper case without outer white space."""
    return F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", ""))


def company_master(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per stock of the metadata or the prices, for joins that keep each bar once.

    Symbols are taken in plain form. The details come together from the metadata row with
    the fewest NULLs, then the smallest values; ``conflicts`` names those in which the
    symbol's rows differ, and ``price_rows`` counts its landed bars."""
    rows = companies.select(plain_symbol("symbol").alias("symbol"), *DETAILS)
    nulls = sum(F.col(c).isNull().cast("int") for c in DETAILS)
    # NULL sorts last: false comes before true.
    ranks = [part for c in DETAILS for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    differing = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in sorted(DETAILS)]
    known = rows.groupBy("symbol").agg(F.min(F.struct(nulls.alias("_nulls"), *ranks)).alias("_best"),
                                       F.array_compact(F.array(*differing)).alias("conflicts"))
    # Symbols are put in plain form once for each spelling, not for each bar.
    traded = (bars.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"))
              .groupBy(plain_symbol("symbol").alias("symbol")).agg(F.sum("_rows").alias("price_rows")))
    return known.join(traded, "symbol", "full").select(
        "symbol", F.col("_best").isNotNull().alias("in_metadata"), *[f"_best.{c}" for c in DETAILS],
        F.coalesce("conflicts", F.array().cast("array<string>")).alias("conflicts"),
        F.coalesce("price_rows", F.lit(0)).alias("price_rows"))


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.

ENRICHED_BARS_SQL = """
SELECT p.symbol, p.trade_date, p.close, c.company_name, c.industry, c.isin_code
FROM price_bars p JOIN companies c ON p.symbol = c.symbol
"""

PRICE_SIDE_JOIN_SQL = """
SELECT p.symbol, p.series, p.trade_date, p.close, c.company_name
FROM price_bars p JOIN companies c ON p.symbol = c.symbol
"""

UNMATCHED_SYMBOLS_SQL = """
WITH ps AS (SELECT symbol, count(*) AS n FROM price_bars WHERE symbol IS NOT NULL GROUP BY symbol),
ms AS (SELECT DISTINCT symbol FROM companies),
po AS (SELECT symbol, 'prices_only' AS side, n AS price_rows FROM ps
       WHERE symbol NOT IN (SELECT symbol FROM ms)),
mo AS (SELECT symbol, 'metadata_only' AS side, 0 AS price_rows FROM ms
       WHERE symbol NOT IN (SELECT symbol FROM ps))
SELECT symbol, side, CAST(price_rows AS BIGINT) AS price_rows,
       upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM ms) AS near_match FROM po
UNION ALL
SELECT symbol, side, CAST(price_rows AS BIGINT) AS price_rows,
       upper(trim(symbol)) IN (SELECT upper(trim(symbol)) FROM ps) AS near_match FROM mo
"""

DUPLICATE_METADATA_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM companies GROUP BY ALL)
SELECT symbol, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM d GROUP BY symbol HAVING sum(n) > 1
"""

COMPANY_MASTER_SQL = r"""
WITH c AS (SELECT * REPLACE (upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol) FROM companies),
p AS (SELECT upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS symbol, count(*) AS price_rows
      FROM price_bars WHERE symbol IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY
    (company_name IS NULL)::INT + (industry IS NULL)::INT + (series IS NULL)::INT + (isin_code IS NULL)::INT
        + (listing_date IS NULL)::INT + (market_cap IS NULL)::INT,
    company_name NULLS LAST, industry NULLS LAST, series NULLS LAST, isin_code NULLS LAST,
    listing_date NULLS LAST, market_cap NULLS LAST) = 1),
differ AS (SELECT symbol, list_filter([
    CASE WHEN count(DISTINCT company_name) > 1 THEN 'company_name' END,
    CASE WHEN count(DISTINCT industry) > 1 THEN 'industry' END,
    CASE WHEN count(DISTINCT isin_code) > 1 THEN 'isin_code' END,
    CASE WHEN count(DISTINCT listing_date) > 1 THEN 'listing_date' END,
    CASE WHEN count(DISTINCT market_cap) > 1 THEN 'market_cap' END,
    CASE WHEN count(DISTINCT series) > 1 THEN 'series' END], lambda x: x IS NOT NULL) AS conflicts FROM c GROUP BY symbol)
SELECT coalesce(b.symbol, p.symbol) AS symbol, b.symbol IS NOT NULL AS in_metadata, company_name, industry, series,
       isin_code, listing_date, market_cap, coalesce(conflicts, []) AS conflicts, coalesce(price_rows, 0) AS price_rows
FROM best b JOIN differ USING (symbol) FULL JOIN p ON p.symbol = b.symbol
"""

# One industry per symbol, as a CTE named ``ind``.
INDUSTRY_CTE_SQL = """
ind AS (SELECT symbol, min(industry) AS industry FROM companies
        WHERE industry IS NOT NULL GROUP BY symbol)"""

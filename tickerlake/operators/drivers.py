"""Why stocks rose or fell: each yearly return split into what the market, the
stock's industry and the stock itself contributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import year_of
from tickerlake.operators.metadata import industry_by_symbol
from tickerlake.operators.returns import ADJUSTED_CLOSES_SQL, ANALYTICS_CTES_SQL, with_adjusted_close


def _others(total: str, count: str) -> Column:
    """Mean return of a group without the stock itself; NULL if it is alone."""
    return F.when(F.col(count) > 1, (F.col(total) - F.col("total_return")) / (F.col(count) - 1))


def boom_drivers(latest: DataFrame, companies: DataFrame) -> DataFrame:
    """Per symbol and year, the log return since the year before and its parts.

    The market's part is the mean return of all other stocks, the industry's what its other
    stocks returned beyond that, and the stock's own the rest. Beside them: how turnover
    and the delivered share of the volume changed."""
    close = F.when(F.col("adj_close") > 0, F.col("adj_close"))
    delivered = F.col("deliverable_volume").isNotNull() & (F.col("volume") > 0)
    yearly = (with_adjusted_close(latest).groupBy("symbol", year_of(F.col("trade_date")).alias("year"))
              .agg(F.max_by(close, F.when(close.isNotNull(), F.col("trade_date"))).alias("_close"),
                   F.sum("turnover").alias("_turnover"),
                   F.try_divide(F.sum(F.when(delivered, F.col("deliverable_volume"))),
                                F.sum(F.when(delivered, F.col("volume")))).alias("_share")))
    before = F.lag(F.struct("year", "_close", "_turnover", "_share")).over(Window.partitionBy("symbol").orderBy("year"))
    moved = (yearly.withColumn("_before", before).where(F.col("_before.year") == F.col("year") - 1)
             .withColumn("total_return", F.log(F.col("_close") / F.col("_before._close")))
             .where(F.col("total_return").isNotNull())
             .join(industry_by_symbol(companies), "symbol", "left"))
    # One row per industry and year, and one per year.
    industries = moved.groupBy("year", "industry").agg(F.sum("total_return").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    markets = industries.groupBy("year").agg(F.sum("_sum").alias("_all_sum"), F.sum("_n").alias("_all_n"))
    parts = (moved.join(markets, "year").join(industries.where("industry is not null"), ["year", "industry"], "left")
             .withColumn("market_part", F.coalesce(_others("_all_sum", "_all_n"), F.lit(0.0)))
             .withColumn("industry_part", F.coalesce(_others("_sum", "_n") - F.col("market_part"), F.lit(0.0)))
             .withColumn("own_part", F.col("total_return") - F.col("market_part") - F.col("industry_part")))
    market, industry, own = (F.round(F.abs(f"{part}_part"), 9) for part in ("market", "industry", "own"))
    return parts.select(
        "symbol", "year", "industry", "total_return", "market_part", "industry_part", "own_part",
        F.when((market >= industry) & (market >= own), "market").when(industry >= own, "industry")
        .otherwise("own").alias("main_part"),
        F.when(F.col("_before._turnover") != 0, F.col("_turnover") / F.col("_before._turnover") - 1).alias("turnover_change"),
        (F.col("_share") - F.col("_before._share")).alias("delivery_change"))


# Expected-result SQL (DuckDB dialect): the tests compare the query with it.

BOOM_DRIVERS_SQL = ANALYTICS_CTES_SQL + f""",
yearly AS (
    SELECT symbol, CAST(year(trade_date) AS INT) AS year, sum(turnover) AS turnover,
           arg_max(adj_close, trade_date) FILTER (WHERE adj_close > 0) AS last_close,
           sum(deliverable_volume) FILTER (WHERE deliverable_volume IS NOT NULL AND volume > 0)
               / sum(volume) FILTER (WHERE deliverable_volume IS NOT NULL AND volume > 0) AS delivered
    FROM ({ADJUSTED_CLOSES_SQL}) GROUP BY ALL),
moved AS (
    SELECT a.symbol, a.year, i.industry, ln(a.last_close / b.last_close) AS total_return,
           CASE WHEN b.turnover <> 0 THEN a.turnover / b.turnover - 1 END AS turnover_change,
           a.delivered - b.delivered AS delivery_change
    FROM yearly a JOIN yearly b ON b.symbol = a.symbol AND b.year = a.year - 1 LEFT JOIN ind i ON i.symbol = a.symbol
    WHERE a.last_close IS NOT NULL AND b.last_close IS NOT NULL),
others AS (
    SELECT a.symbol, a.year, coalesce(avg(b.total_return), 0) AS market_part,
           avg(b.total_return) FILTER (WHERE b.industry = a.industry) AS same_industry
    FROM moved a LEFT JOIN moved b ON b.year = a.year AND b.symbol <> a.symbol GROUP BY ALL),
parts AS (
    SELECT m.*, market_part, coalesce(same_industry - market_part, 0) AS industry_part,
           total_return - market_part - coalesce(same_industry - market_part, 0) AS own_part
    FROM moved m JOIN others USING (symbol, year))
SELECT symbol, year, industry, total_return, market_part, industry_part, own_part,
       CASE WHEN round(abs(market_part), 9) >= greatest(round(abs(industry_part), 9), round(abs(own_part), 9)) THEN 'market'
            WHEN round(abs(industry_part), 9) >= round(abs(own_part), 9) THEN 'industry' ELSE 'own' END AS main_part,
       turnover_change, delivery_change
FROM parts"""

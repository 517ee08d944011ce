"""The nightly refresh: every landed bar is judged, the good ones become the published
history and its yearly indicators, and an account per file says where each row went."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.bars import VERSION_ORDER_SQL, bar_rule_failures, dedupe_bars, latest_bars
from tickerlake.operators.dashboards import yearly_indicators
from tickerlake.plans.history import META_COLUMNS, stock_history
from tickerlake.session import read_table, sized_broadcast, stage
from tickerlake.sources.sinks import publish_together

# Volumes beyond an INT are sound; only the compact history can't hold them.
TOLERATED_RULE = "volume_over_int"
STATES = ["landed", "repeated", "rejected", "superseded", "unmatched", "published"]


def require_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name``; fails when it is missing, unreadable or empty."""
    try:
        rows = read_table(spark, tables_dir, name)
    except AnalysisException as error:
        raise ValueError(f"the nightly refresh needs {name}, which {tables_dir} does not hold") from error
    if rows.isEmpty():
        raise ValueError(f"the nightly refresh needs {name}, but it has no rows")
    return rows


def one_company(companies: DataFrame) -> DataFrame:
    """One row per symbol as stored, with the smallest value of each attribute."""
    return (companies.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(*[F.min(c).alias(c) for c in META_COLUMNS]))


def refresh(bars: DataFrame, companies: DataFrame, history_table: str, yearly_table: str,
            quarantine_table: str) -> DataFrame:
    """Publish the three tables and return the account: per source_file the rows landed and
    how many of them ended in each state.

    Bad rows leave before versions are compared, so a bad correction never displaces a
    good earlier version. All three tables are complete before readers are moved to the
    first; until then a failure leaves the old ones in force.
    """
    reasons = F.array_remove(bar_rule_failures(bars), TOLERATED_RULE)
    distinct = stage(dedupe_bars(bars).withColumn("reasons", reasons))
    rejected = F.size("reasons") > 0
    company = one_company(companies)
    current = stage(latest_bars(distinct.where(~rejected).drop("copies", "reasons"))
                    .join(sized_broadcast(company.select("symbol", F.lit(True).alias("_listed"))), "symbol", "left"))
    published = current.where("_listed").drop("_listed")
    publish_together({
        quarantine_table: distinct.where(rejected).drop("copies"),
        history_table: stock_history(published, company, profile="wide"),
        yearly_table: yearly_indicators(published),
    }, bars.sparkSession)

    one, none = F.lit(1), F.lit(0)
    sound = distinct.select("source_file", F.col("copies").alias("landed"), (F.col("copies") - 1).alias("repeated"),
                            F.when(rejected, one).otherwise(none).alias("rejected"),
                            F.when(rejected, none).otherwise(one).alias("superseded"), none.alias("unmatched"),
                            none.alias("published"))
    # A current row was counted as superseded above.
    chosen = current.select("source_file", none.alias("landed"), none.alias("repeated"), none.alias("rejected"),
                            F.lit(-1).alias("superseded"), F.when(F.col("_listed"), none).otherwise(one).alias("unmatched"),
                            F.when(F.col("_listed"), one).otherwise(none).alias("published"))
    return sound.unionByName(chosen).groupBy("source_file").agg(*[F.sum(s).alias(s) for s in STATES])


# Expected-result SQL (DuckDB dialect): the tests compare the account with it.

NIGHTLY_ACCOUNT_SQL = f"""
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY ALL_COLUMNS) > 1 AS repeated,
           symbol IS NULL OR trade_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
           OR coalesce(high < low, false) OR coalesce(close > high OR close < low, false)
           OR coalesce(least(open, high, low, close) <= 0, false) OR coalesce(volume < 0, false)
           OR coalesce(deliverable_volume > volume, false) OR coalesce(pct_deliverable < 0 OR pct_deliverable > 1, false)
               AS bad
    FROM price_bars),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repeated, bad, symbol, trade_date ORDER BY {VERSION_ORDER_SQL}) AS place
    FROM judged),
stated AS (
    SELECT source_file, CASE WHEN repeated THEN 'repeated' WHEN bad THEN 'rejected' WHEN place > 1 THEN 'superseded'
                             WHEN symbol NOT IN (SELECT symbol FROM companies WHERE symbol IS NOT NULL) THEN 'unmatched'
                             ELSE 'published' END AS state
    FROM ranked)
SELECT source_file, count(*) AS landed, count(*) FILTER (WHERE state = 'repeated') AS repeated,
       count(*) FILTER (WHERE state = 'rejected') AS rejected, count(*) FILTER (WHERE state = 'superseded') AS superseded,
       count(*) FILTER (WHERE state = 'unmatched') AS unmatched, count(*) FILTER (WHERE state = 'published') AS published
FROM stated GROUP BY source_file""".replace("ALL_COLUMNS", """source_file, landed_at, symbol, trade_date, series, prev_close,
           open, high, low, last, close, vwap, volume, turnover, trades, deliverable_volume, pct_deliverable""")

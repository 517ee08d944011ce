"""Entry points over a folder of lake tables.

Each function takes a ``SparkSession`` and the folder that holds the
``<table>.parquet`` inputs, reads what it needs and returns the result
DataFrame. Those that publish tables write them first and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import casts, dates
from tickerlake.operators import bars as bar_ops
from tickerlake.operators import (calendar, cases, dashboards, drivers, market, metadata, models, momentum, returns,
                                  risk, salaries, similarity, versions)
from tickerlake.plans import history, nightly
from tickerlake.session import read_table, unique_name, warehouse_dir
from tickerlake.sources import listing
from tickerlake.sources.sinks import publish_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily history, compact profile of 19 typed columns."""
    return history.stock_history(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"))


def _published(df: DataFrame, table: str | None, name: str, mode: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` published as a table of the warehouse (a new one unless ``table`` names it)
    and read back by name."""
    spark = df.sparkSession
    table = table or unique_name(name)
    publish_table(df, table, mode, warehouse_dir(spark), partition_by)
    return spark.table(table).select(*df.columns)


def stock_history_wide(spark: SparkSession, tables_dir: str, table: str | None = None, mode: str = "errorifexists",
                       partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Daily history in the wide profile, with exact types and the date, published as a table."""
    rows = history.stock_history(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"),
                                 profile="wide")
    return _published(rows, table, "stock_history", mode, partition_by)


def stock_history_partitioned(spark: SparkSession, tables_dir: str, table: str | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """The wide history in a table partitioned by year, so that a yearly question reads
    only its year's files."""
    return stock_history_wide(spark, tables_dir, table, mode, ("Year",))


def stock_history_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide history that keeps price rows without metadata."""
    return history.stock_history(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"),
                                 profile="wide", how="left")


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bar columns projected to the published compact types, with the derived Year first and
    no row numbering."""
    return history.typed_projection(_t(spark, tables_dir, "price_bars"))


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the joined price data as a session view and answer the yearly SQL over it."""
    return history.sql_view(spark, _t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"))


def extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trading date (NULL included) with its calendar year."""
    return dates.extract_year(_t(spark, tables_dir, "price_bars"))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and Series as text, close/turnover/trades as FLOAT, volume as INT."""
    return casts.cast_columns(_t(spark, tables_dir, "price_bars"))


def enrich_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner equi-join of bars to metadata on the exact symbol, one row per matching pair, with
    the company name, industry and ISIN."""
    return metadata.enrich_metadata(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"))


def drop_join_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join on the symbol so that the price row's symbol and series survive: the metadata side's
    series is dropped before the join and the key is merged into one column by joining on its
    name."""
    return metadata.drop_join_columns(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"))


def unmatched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that the inner join drops, from either side, with the number of price rows and
    whether a trimmed, upper-cased spelling would match."""
    return metadata.unmatched_symbols(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"))


def duplicate_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols listed more than once in the metadata, with how many of those rows differ (all
    columns compared, NULL equal to NULL)."""
    return metadata.duplicate_metadata(_t(spark, tables_dir, "companies"))


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landed row (all columns compared, NULL equal to NULL) with
    ``copies``, how often it occurs."""
    return bar_ops.dedupe_bars(_t(spark, tables_dir, "price_bars"))


def latest_bar_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each daily bar and how many distinct versions exist."""
    return bar_ops.latest_bar_version(_t(spark, tables_dir, "price_bars"))


def late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that landed more than 3 whole days after their trading day (taken as
    midnight UTC); repeated rows are kept."""
    return bar_ops.late_bars(_t(spark, tables_dir, "price_bars"))


def quarantine_bad_bars(spark: SparkSession, tables_dir: str, mode: str = "errorifexists",
                        clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Write clean bars to one table and failing ones, with their reasons, to another; return
    every landed row from them with the rules it fails and whether it is clean."""
    clean, failing = bar_ops.split_bad_bars(_t(spark, tables_dir, "price_bars"))
    clean = _published(clean, clean_table, "clean_bars", mode)
    failing = _published(failing, quarantine_table, "quarantined_bars", mode)
    rows = failing.unionByName(clean.withColumn("reasons", F.array().cast("array<string>")))
    return rows.select("source_file", "symbol", "trade_date", "landed_at", "reasons",
                       (F.size("reasons") == 0).alias("clean"))


def trading_day_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each symbol's landed rows 1..n by trading date (NULL first) over its whole
    history, never resetting by year; NULL symbols form one group."""
    return bar_ops.trading_day_number(_t(spark, tables_dir, "price_bars"))


# Analytics over the current version of each bar.


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current bars with ``columns`` besides the key, landed_at, close and volume."""
    return bar_ops.latest_bars(_t(spark, tables_dir, "price_bars"), list(columns))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return of every current bar; gaps are not filled."""
    return returns.daily_returns(_latest(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of the bar's and its preceding returns over 20 bars,
    where all of them exist, and its annualised value."""
    return returns.rolling_volatility(_latest(spark, tables_dir))


def moving_average_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars where the fast average close crosses the slow one: golden when it rises above, death
    when it falls below."""
    return returns.moving_average_crossovers(_latest(spark, tables_dir))


def opening_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that opened at least 5% away from the previous bar's close."""
    return returns.opening_gaps(_latest(spark, tables_dir, "open"))


def prev_close_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose stated previous close disagrees with the actual previous close: likely splits
    and other corporate actions."""
    return returns.prev_close_breaks(_latest(spark, tables_dir, "prev_close"))


def split_adjusted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes back-adjusted by the product of every later adjustment factor."""
    return returns.split_adjusted_close(_latest(spark, tables_dir, "prev_close"))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose volume lies 4 or more sample standard deviations above the mean of the
    symbol's preceding 20 bars."""
    return returns.volume_anomalies(_latest(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest fall from the running maximum close within each calendar year, with the dates of
    that maximum and of the trough (earliest on ties)."""
    return returns.max_drawdown(_latest(spark, tables_dir))


def most_expensive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 symbols with the highest mean close, ties by symbol."""
    return dashboards.most_expensive(_latest(spark, tables_dir))


def yearly_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and year: first open, last close, range, mean close, traded volume and value,
    and the number of bars."""
    return dashboards.yearly_indicators(_latest(spark, tables_dir, "open", "high", "low", "turnover"))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars resampled into calendar-month bars."""
    return dashboards.monthly_bars(_latest(spark, tables_dir, "open", "high", "low", "turnover"))


def industry_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per industry and era, mean close and turnover, and the change of the mean against the
    directly preceding era."""
    return dashboards.industry_trend(_latest(spark, tables_dir, "turnover"), _t(spark, tables_dir, "companies"))


def yearly_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the 3 largest and smallest close-to-close yearly changes."""
    return dashboards.yearly_movers(_latest(spark, tables_dir))


def turnover_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks ranked by total traded value per year (dense rank), with their share of the year's
    total."""
    return dashboards.turnover_rank(_latest(spark, tables_dir, "turnover"))


def top_turnover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 days with the largest market turnover, with the stock that contributed most
    (ties by smallest symbol) and its share."""
    return dashboards.top_turnover_days(_latest(spark, tables_dir, "turnover"))


def turnover_share_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each industry's share of the year's market turnover, ranked."""
    return dashboards.turnover_share_by_industry(_latest(spark, tables_dir, "turnover"), _t(spark, tables_dir, "companies"))


def delivery_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly share of traded volume actually delivered, per industry."""
    return dashboards.delivery_by_industry(_latest(spark, tables_dir, "deliverable_volume"), _t(spark, tables_dir, "companies"))


def symbol_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last trading day, bar count and calendar coverage per symbol."""
    return dashboards.symbol_lifespans(_latest(spark, tables_dir), _t(spark, tables_dir, "exchange_days"))


def approx_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentile of each stock's close; the rank
    error is at most 1/10000 of the count."""
    return dashboards.approx_close_quantiles(_latest(spark, tables_dir))


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct symbols trading per year and industry, from mergeable HLL
    sketches (relative error about 1.6% at lg_k=12, and exact while a group holds few symbols)."""
    return dashboards.approx_active_symbols(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "companies"))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advancing, declining and unchanged stocks per day, with turnover."""
    return market.market_breadth(_latest(spark, tables_dir, "turnover"))


def market_index_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index level chained from the daily market return, 1000 on the first day."""
    return market.market_index_level(_latest(spark, tables_dir))


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly correlation and beta of each stock's daily returns against the equal-weighted
    market return (population moments)."""
    return market.market_beta(_latest(spark, tables_dir))


def return_correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the 20 most correlated pairs of stocks by daily returns."""
    return market.return_correlation_pairs(_latest(spark, tables_dir))


def shock_period_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per industry and period: symbols with returns, mean and sample standard deviation of
    their daily returns, and the mean period return of those symbols (last close in the period
    against the last close before it)."""
    return market.shock_period_by_industry(_latest(spark, tables_dir), _t(spark, tables_dir, "companies"))


def calendar_filled_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The close of every stock on every open exchange day of its span (and on any day it has a
    bar), carrying the last bar's close over days without one; a bar's NULL close stays NULL and
    is carried as NULL."""
    return calendar.calendar_filled_closes(_latest(spark, tables_dir), _t(spark, tables_dir, "exchange_days"))


def trading_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open exchange days inside a symbol's span without any bar (``missing_bar``), and bars on
    days the calendar marks closed or does not list (``bar_on_closed_day``)."""
    return calendar.trading_calendar_gaps(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "exchange_days"))


def similar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest past windows to the most recent full window of the smallest symbol."""
    return similarity.similar_periods(_latest(spark, tables_dir))


def similar_periods_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest windows by a lower-bound filter, for a full market universe."""
    return similarity.similar_periods_approx(_latest(spark, tables_dir))


def history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars added, removed or changed (close or volume, NULL equal to NULL) between the history
    published from rows landed before 2021-01-01 00:00 UTC and the history published from all rows."""
    return versions.history_diff(_t(spark, tables_dir, "price_bars"))


def merge_bars_into_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The batch of rows landed since 2021-01-01 00:00 UTC merged into the history table, which is
    replaced in one step once the merged rows are complete. A table that does not exist yet begins
    with the rows landed before."""
    bars = _t(spark, tables_dir, "price_bars")
    if table and spark.catalog.tableExists(table):
        merged = versions.merge_bars(spark.table(table), bars.where(~versions.landed_before(versions.DEFAULT_CUTOFF)))
    else:
        merged = versions.merge_bars_into_history(bars)
    return _published(merged, table, "bar_history", "overwrite")


def nightly_refresh(spark: SparkSession, tables_dir: str, history_table: str | None = None,
                    yearly_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """The whole nightly run: publish the history, the yearly indicators and the rejected rows
    as tables (new ones unless named), and account for every landed row per file."""
    return nightly.refresh(nightly.require_rows(spark, tables_dir, "price_bars"),
                           nightly.require_rows(spark, tables_dir, "companies"),
                           history_table or unique_name("nightly_history"), yearly_table or unique_name("nightly_years"),
                           quarantine_table or unique_name("nightly_rejects"))


# Landing-listing checks.

def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every listed path that starts with the empty prefix and ends with
    .csv (both case-sensitive), paths as stored."""
    return listing.file_manifest(_t(spark, tables_dir, "landed_files"))


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CSV path of the price dataset marked as the company ``metadata`` file (its name
    holds ``stock_metadata``) or a ``prices`` file."""
    return listing.route_files(_t(spark, tables_dir, "landed_files"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (path, position, raw header) of the price dataset's CSV files with the canonical
    name it stands for."""
    return listing.normalize_headers(_t(spark, tables_dir, "landed_files"))


def schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current price file of a landing listing, every column that is missing, extra, moved
    or retyped against the expected schema (see :func:`audit_schemas`)."""
    return listing.schema_audit(_t(spark, tables_dir, "landed_files"))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed price files and case reports against the rows loaded from them: which are missing,
    rewritten since, or unlisted."""
    return listing.landing_reconciliation(_t(spark, tables_dir, "landed_files"), _t(spark, tables_dir, "price_bars"),
                                          _t(spark, tables_dir, "case_reports"))


# Strategies and outlooks.

def risk_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often daily losses exceeded the 1 % quantile of the 250 returns before, per industry
    and year, and for the whole market (NULL industry)."""
    return risk.risk_backtest(_latest(spark, tables_dir, "prev_close"), _t(spark, tables_dir, "companies"))


def least_risk_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of stocks that would have varied least in each year, and each one's share in its risk."""
    return risk.least_risk_portfolio(_latest(spark, tables_dir, "prev_close"))


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns of holding last half-year's strongest stocks, against holding all."""
    return momentum.momentum_backtest(_latest(spark, tables_dir, "prev_close"))


def similar_period_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What followed the past periods most like each stock's current one."""
    return similarity.similar_period_outlook(_latest(spark, tables_dir, "prev_close"))


# Case reports and salaries.

def country_case_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily course of the pandemic per country."""
    return cases.country_case_trend(_t(spark, tables_dir, "case_reports"))


def case_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each wave of the pandemic began, peaked and ended per country, and its toll."""
    return cases.case_waves(country_case_trend(spark, tables_dir))


def company_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean company row per stock, with conflicting details named."""
    return metadata.company_master(_t(spark, tables_dir, "companies"), _t(spark, tables_dir, "price_bars"))


def point_in_time_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end closes as they were known then, beside the final ones."""
    return versions.point_in_time_closes(_t(spark, tables_dir, "price_bars"))


def boom_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's yearly return split into market, industry and own part."""
    return drivers.boom_drivers(_latest(spark, tables_dir, "prev_close", "turnover", "deliverable_volume"),
                                _t(spark, tables_dir, "companies"))


def pandemic_market_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly return and turnover of each industry beside new cases worldwide."""
    return cases.pandemic_market_weeks(_latest(spark, tables_dir, "prev_close", "turnover"),
                                       _t(spark, tables_dir, "companies"), _t(spark, tables_dir, "case_reports"))


def salary_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each job title paid per seniority and survey year."""
    return salaries.salary_benchmarks(_t(spark, tables_dir, "salary_survey"))


# Models.

def regime_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-years clustered into 4 regimes by standardised yearly return and volatility."""
    return models.regime_clustering(_latest(spark, tables_dir))


def return_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a logistic regression of next-day direction on the past 20 returns and log
    volumes, on every bar before the last calendar year, and score the held-out
    years: symbol, trade_date, probability of a rise, predicted and actual direction."""
    return models.return_direction_model(_latest(spark, tables_dir))


def volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-month realised volatility of each stock from a heterogeneous autoregression: last
    month's volatility and its 3- and 12-month means, fitted by linear regression on every
    symbol-month with a known next month."""
    return models.volatility_forecast(_latest(spark, tables_dir))

"""The nightly refresh keeps its promises, and the risk reports agree with other ways to
compute them."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, tables_dir
from tickerlake.operators import risk
from tickerlake.plans import jobs, nightly
from tickerlake.plans.nightly import NIGHTLY_ACCOUNT_SQL


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_accounts_and_backtests_match_sql(spark, sf):
    assert_matches_sql(jobs.nightly_refresh(spark, tables_dir(sf)), NIGHTLY_ACCOUNT_SQL, sf)
    assert_matches_sql(jobs.risk_backtest(spark, tables_dir(sf)), risk.RISK_BACKTEST_SQL, sf)


def made_up_bars(spark):
    """Made-up bars: a copy, a bad correction, a good one, an unlisted stock and a huge volume."""
    rows = spark.sql("""SELECT symbol, date'2020-01-02' AS trade_date, 5.0D AS open, 9.0D AS high, 1.0D AS low, close, volume,
                        timestamp'2020-01-03 00:00:00' + make_interval(0, 0, 0, day) AS landed_at, 'f.csv' AS source_file
                        FROM VALUES ('A', 5.0D, 10L, 0), ('A', 5.0D, 10L, 0), ('A', 99.0D, 10L, 1),
                        ('B', 5.0D, 10L, 0), ('B', 6.0D, 3000000000L, 1), ('NEW', 5.0D, 10L, 0) AS t(symbol, close, volume, day)""")
    bars = spark.read.parquet(f"{tables_dir('sf0.001')}/price_bars.parquet")
    return bars.limit(0).unionByName(rows, allowMissingColumns=True)


def test_nightly_refresh_publishes_good_rows_once(spark):
    names = [f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("history", "years", "rejects")]
    # Made-up metadata that lists A twice.
    companies = spark.sql("""SELECT * FROM VALUES ('A', 'Abc', 'Steel', 'I1'), ('A', 'Abc Ltd', null, 'I1'), ('B', 'Bcd', 'Tea', 'I2')
                             AS t(symbol, company_name, industry, isin_code)""")
    kept = []
    for _ in range(2):
        account = nightly.refresh(made_up_bars(spark), companies, *names).collect()
        assert [tuple(r) for r in account] == [("f.csv", 6, 1, 1, 1, 1, 2)]
        history, years, rejects = (spark.table(n) for n in names)
        assert {(r.Symbol, r.CompanyName, r.Industry, r.Close, r.Volume) for r in history.collect()} == {
            ("A", "Abc", "Steel", 5.0, 10), ("B", "Bcd", "Tea", 6.0, 3000000000)}
        assert {(r.symbol, r.close) for r in years.collect()} == {("A", 5.0), ("B", 6.0)}
        assert [(r.symbol, r.close, r.reasons) for r in rejects.collect()] == [("A", 99.0, ["close_outside_range"])]
        kept.append(sorted(map(str, history.collect())))
    assert kept[0] == kept[1]
    # A run that fails while it writes leaves all three tables as they were.
    broken = made_up_bars(spark).withColumn("turnover", F.when(F.col("symbol") == "B", F.raise_error(F.lit("lost"))).cast("double"))
    with pytest.raises(Exception, match="lost"):
        nightly.refresh(broken, companies, *names)
    assert sorted(map(str, spark.table(names[0]).collect())) == kept[0]


def test_nightly_refresh_names_what_is_missing(spark, scratch_dir):
    with pytest.raises(ValueError, match="needs price_bars"):
        jobs.nightly_refresh(spark, scratch_dir)
    spark.read.parquet(f"{tables_dir('sf0.001')}/price_bars.parquet").write.parquet(f"{scratch_dir}/price_bars.parquet")
    with pytest.raises(ValueError, match="needs companies"):
        jobs.nightly_refresh(spark, scratch_dir)


def made_up_closes(spark, stocks, days, seed=5):
    """Made-up closes that move with a few common causes."""
    rng = np.random.default_rng(seed)
    moves = rng.normal(0, 0.01, (days, 4)) @ rng.normal(0.5, 0.6, (4, stocks)) + rng.normal(0, 0.012, (days, stocks))
    closes = 100 * np.cumprod(1 + moves, axis=0)
    dates = np.datetime64("2021-01-01") + np.arange(days)
    rows = [(f"S{j:03}", dates[i].item(), float(closes[i, j]), None) for i in range(days) for j in range(stocks)
            if (i + j) % 40 or i == 0]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, prev_close double")


@pytest.mark.parametrize("candidates", [3, 200])
def test_no_stock_would_lower_the_least_variance(spark, candidates):
    """The variance is least exactly when no stock's covariance with the portfolio is below it."""
    bars = made_up_closes(spark, 60, 90)
    found = risk.least_risk_portfolio(bars, candidates).toPandas().set_index("symbol")
    returns = risk.adjusted_returns(bars).toPandas().pivot(index="trade_date", columns="symbol", values="ret") \
        .astype(float).fillna(0.0)[found.index]
    weights = found["weight"].to_numpy()
    assert len(found) == 60 and weights.min() >= 0 and abs(weights.sum() - 1) < 1e-6
    covariance = np.cov(returns.to_numpy().T)
    variance = weights @ covariance @ weights
    assert (covariance @ weights).min() >= variance * (1 - 5e-4)
    assert np.allclose(found["volatility"], returns.std(), rtol=1e-9)
    assert np.allclose(found["risk_share"], weights * (covariance @ weights) / variance, atol=1e-9)


def test_portfolios_of_still_and_short_years(spark):
    """Made-up closes: stocks that never move have no risk to share, and a short year is left out."""
    rows = spark.sql("""SELECT symbol, date_add(first, day) AS trade_date, 5.0D AS close, CAST(null AS double) AS prev_close
                        FROM VALUES ('A'), ('B') AS s(symbol), VALUES (date'2020-01-01', 30), (date'2021-01-01', 10) AS y(first, n)
                        LATERAL VIEW explode(sequence(0, n - 1)) AS day""")
    found = risk.least_risk_portfolio(rows).collect()
    assert {(r.year, r.symbol, r.volatility, r.risk_share) for r in found} == {(2020, "A", 0.0, None), (2020, "B", 0.0, None)}
    assert abs(sum(r.weight for r in found) - 1) < 1e-6
    assert risk.least_risk_portfolio(rows.limit(0)).count() == 0

"""How far past returns foretell losses, and how to spread them.

Both reports start from returns of split-adjusted closes. What they keep per industry,
or per stock and year, is bounded by the trading calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import year_of
from tickerlake.operators.metadata import industry_by_symbol
from tickerlake.operators.returns import ADJUSTED_CLOSES_SQL, ANALYTICS_CTES_SQL, by_date, with_adjusted_close
from tickerlake.session import sized_broadcast, stage

FORECAST_DAYS = 250
FORECAST_QUANTILE = 0.01
# Share of a year's trading days on which a stock must have a return, in tenths.
LEAST_TENTHS = 9
LEAST_DAYS = 20
# Covariance with the portfolio that lies below its variance by more than this share shows a
# stock that would lower the variance. Twice this share bounds the error of the variance.
TOLERANCE = 2e-4
NO_VARIANCE = 1e-12


def adjusted_returns(latest: DataFrame) -> DataFrame:
    """symbol, trade_date and ret of each bar: its adjusted close over the one before, less 1;
    NULL unless both are positive."""
    before = F.lag("adj_close").over(by_date())
    ret = F.when((F.col("adj_close") > 0) & (before > 0), F.col("adj_close") / before - 1)
    return with_adjusted_close(latest).select("symbol", "trade_date", ret.alias("ret"))


def risk_backtest(latest: DataFrame, companies: DataFrame) -> DataFrame:
    """Per industry and year, how often the day's return fell below the 1 % quantile of the
    250 returns before it. The whole market has a NULL industry; it includes stocks without one."""
    sums = (adjusted_returns(latest).where(F.col("ret").isNotNull())
            .join(sized_broadcast(industry_by_symbol(companies)), "symbol", "left")
            .groupBy("trade_date", "industry").agg(F.sum("ret").alias("_sum"), F.count("ret").alias("_n")))
    market = sums.groupBy("trade_date").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    daily = (sums.where(F.col("industry").isNotNull()).unionByName(market, allowMissingColumns=True)
             .select("industry", "trade_date", (F.col("_sum") / F.col("_n")).alias("ret")))
    past = Window.partitionBy("industry").orderBy("trade_date").rowsBetween(-FORECAST_DAYS, -1)
    tested = (daily.withColumn("_past", F.count("ret").over(past))
              .withColumn("forecast", F.percentile("ret", F.lit(FORECAST_QUANTILE)).over(past))
              .where(F.col("_past") == FORECAST_DAYS))
    breach = F.round("ret", 9) < F.round("forecast", 9)
    return (tested.groupBy("industry", year_of(F.col("trade_date")).alias("year"))
            .agg(F.count(F.lit(1)).alias("tested"), F.count_if(breach).alias("breaches"),
                 F.avg("forecast").alias("mean_forecast"), F.min("ret").alias("worst_return"),
                 F.min(F.struct(F.round("ret", 9), "trade_date"))["trade_date"].alias("worst_date")))


def least_variance_weights(covariance: np.ndarray) -> np.ndarray:
    """Weights of 0 and more, adding up to 1, of the least variance.

    An active-set search: the stock that lowers the variance most joins those held, whose
    best weights solve a linear system; stocks that would get a negative weight leave.
    """
    n = len(covariance)
    # A trace of variance of its own makes the weights of equal stocks unique.
    matrix = covariance + np.eye(n) * max(1e-10 * np.trace(covariance) / n, 1e-300)
    weights = np.zeros(n)
    held = [int(np.argmin(np.diag(matrix)))]
    weights[held] = 1.0
    for _ in range(20 * n):
        slopes = matrix @ weights
        best = int(np.argmin(slopes))
        if best in held or slopes[best] >= (weights @ slopes) * (1 - 1e-9):
            break
        held.append(best)
        while True:
            wanted = np.linalg.solve(matrix[np.ix_(held, held)], np.ones(len(held)))
            wanted /= wanted.sum()
            if wanted.min() >= 0:
                weights[held] = wanted
                break
            now, falling = weights[held], wanted < 0
            ratios = now[falling] / (now[falling] - wanted[falling])
            weights[held] = now + ratios.min() * (wanted - now)
            gone = np.array(held)[falling][ratios == ratios.min()]
            weights[gone] = 0.0
            held = [i for i in held if i not in gone]
    return weights / weights.sum()


def _hold(rows: pd.DataFrame) -> pd.DataFrame:
    """The best portfolio of a year's candidates, with its returns less their mean."""
    rows = rows.sort_values("symbol")
    returns = np.zeros((len(rows), int(rows["days"].iloc[0])))
    for i, (days, rets) in enumerate(zip(rows["at"], rows["rets"])):
        returns[i, days] = rets
    returns -= returns.mean(axis=1, keepdims=True)
    weights = least_variance_weights(returns @ returns.T / (returns.shape[1] - 1))
    path = weights @ returns
    return pd.DataFrame({"year": [rows["year"].iloc[0]], "symbols": [rows["symbol"].tolist()], "weights": [weights],
                         "variance": [path @ path / (len(path) - 1)], "path": [path]})


def _first(rows: DataFrame, order: str, n: int) -> DataFrame:
    """year and symbol of the ``n`` least rows of each year."""
    place = F.row_number().over(Window.partitionBy("year").orderBy(order, "symbol"))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).select("year", "symbol")


def least_risk_portfolio(latest: DataFrame, candidates: int = 200) -> DataFrame:
    """Per year, the weights at which a portfolio of stocks would have varied least, with each
    stock's own volatility and its share in the portfolio's variance.

    One task weighs a year's candidates: at first the least volatile stocks. Then all stocks
    are compared with that portfolio, and those that would lower its variance most join the
    candidates, until none would. So no task holds the whole market, however large it is.
    """
    rets = adjusted_returns(latest).withColumn("year", year_of(F.col("trade_date")))
    year = Window.partitionBy("year")
    days = (rets.select("year", "trade_date").distinct()
            .withColumn("day", F.row_number().over(year.orderBy("trade_date")) - 1)
            .withColumn("days", F.count(F.lit(1)).over(year)).where(F.col("days") >= LEAST_DAYS))
    listed = (rets.where(F.col("ret").isNotNull()).join(sized_broadcast(days), ["year", "trade_date"])
              .groupBy("year", "symbol", "days").agg(F.sort_array(F.collect_list(F.struct("day", "ret"))).alias("_r"))
              .where(F.size("_r") * 10 >= F.col("days") * LEAST_TENTHS)
              .select("year", "symbol", "days", F.col("_r.day").alias("at"), F.col("_r.ret").alias("rets")))
    mean = F.aggregate("rets", F.lit(0.0), lambda total, r: total + r) / F.col("days")
    squares = F.aggregate("rets", F.lit(0.0), lambda total, r: total + (r - F.col("_mean")) * (r - F.col("_mean")))
    missed = (F.col("days") - F.size("rets")) * F.col("_mean") * F.col("_mean")
    series = stage(listed.withColumn("_mean", mean)
                   .withColumn("volatility", F.sqrt((squares + missed) / (F.col("days") - 1))).drop("_mean"))

    # The portfolio's path adds up to 0, so a stock's returns need not be centred.
    products = F.zip_with("at", "rets", lambda day, r: F.get("path", day) * r)
    covariance = F.aggregate(products, F.lit(0.0), lambda total, p: total + p) / (F.col("days") - 1)
    chosen = _first(series, "volatility", candidates)
    while True:
        held = stage(series.join(chosen, ["year", "symbol"], "left_semi").groupBy("year").applyInPandas(
            _hold, "year int, symbols array<string>, weights array<double>, variance double, path array<double>"))
        # One row a year.
        compared = series.join(F.broadcast(held.select("year", "variance", "path")), "year") \
            .withColumn("covariance", covariance)
        known = held.select("year", F.explode("symbols").alias("symbol"))
        better = compared.where((F.col("variance") > NO_VARIANCE)
                                & (F.col("covariance") < F.col("variance") * (1 - TOLERANCE)))
        joining = stage(_first(better.join(known, ["year", "symbol"], "left_anti"), "covariance", candidates))
        if joining.isEmpty():
            break
        chosen = known.unionByName(joining)
    weights = held.select("year", F.explode(F.arrays_zip("symbols", "weights")).alias("_w")) \
        .select("year", F.col("_w.symbols").alias("symbol"), F.col("_w.weights").alias("weight"))
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    return compared.join(weights, ["year", "symbol"], "left").select(
        "year", "symbol", weight.alias("weight"), "volatility",
        F.when(F.col("variance") > 0, weight * F.col("covariance") / F.col("variance")).alias("risk_share"))


# Expected-result SQL (DuckDB dialect): the tests compare the query with it.

RISK_BACKTEST_SQL = ANALYTICS_CTES_SQL + f""",
stock_returns AS (
    SELECT symbol, trade_date, CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
                                    THEN adj_close / lag(adj_close) OVER w - 1 END AS r
    FROM ({ADJUSTED_CLOSES_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
daily AS (
    SELECT industry, trade_date, avg(r) AS r FROM stock_returns JOIN ind USING (symbol) WHERE r IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, trade_date, avg(r) FROM stock_returns WHERE r IS NOT NULL GROUP BY ALL),
tested AS (
    SELECT * FROM (SELECT *, count(r) OVER past AS n, quantile_cont(r, 0.01) OVER past AS forecast FROM daily
                   WINDOW past AS (PARTITION BY industry ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
    WHERE n = 250)
SELECT industry, CAST(year(trade_date) AS INT) AS year, count(*) AS tested,
       count(*) FILTER (WHERE round(r, 9) < round(forecast, 9)) AS breaches, avg(forecast) AS mean_forecast,
       min(r) AS worst_return, arg_min(trade_date, (round(r, 9), trade_date)) AS worst_date
FROM tested GROUP BY ALL"""

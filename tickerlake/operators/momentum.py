"""Backtest of a monthly momentum strategy against holding every stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.returns import ADJUSTED_CLOSES_SQL, ANALYTICS_CTES_SQL, with_adjusted_close


def momentum_backtest(latest: DataFrame, lookback: int = 6) -> DataFrame:
    """Per month: how many symbols were scored and held, and the return and level (from
    1000) of the strategy and of all scored symbols.

    A symbol's value in a month is its last positive adjusted close there. For month m it is
    scored by its value in m-1 against the one ``lookback`` months earlier. The strategy
    holds the fifth with the highest scores, ties by symbol. A held symbol without a value
    in m returns 0.
    """
    month = F.year("trade_date") * 12 + F.month("trade_date") - 1
    close = F.when(F.col("adj_close") > 0, F.col("adj_close"))
    monthly = (with_adjusted_close(latest).groupBy("symbol", month.alias("_month"))
               .agg(F.max_by(close, F.when(close.isNotNull(), F.col("trade_date"))).alias("_value")))
    months = Window.partitionBy("symbol").orderBy("_month")
    base = F.first("_value").over(months.rangeBetween(-lookback, -lookback))
    following = F.first("_value").over(months.rangeBetween(1, 1))
    scored = monthly.select(
        "symbol", (F.col("_month") + 1).alias("_month"), F.round(F.col("_value") / base, 9).alias("_score"),
        F.coalesce(following / F.col("_value") - 1, F.lit(0.0)).alias("_ret"))
    in_month = Window.partitionBy("_month")
    rank = F.row_number().over(in_month.orderBy(F.col("_score").desc_nulls_last(), "symbol"))
    held = F.col("_score").isNotNull() & (F.col("_rank") <= F.ceil(F.col("_n") / 5))
    # Months without a scored symbol stay until the last month with bars is known.
    per_month = (scored.withColumn("_rank", rank).withColumn("_n", F.count("_score").over(in_month))
                 .groupBy("_month").agg(
                     F.count("_score").alias("scored"), F.count_if(held).alias("held"),
                     F.avg(F.when(held, F.col("_ret"))).alias("strategy_return"),
                     F.avg(F.when(F.col("_score").isNotNull(), F.col("_ret"))).alias("market_return")))
    # From here on there is one row for each month of the calendar.
    known = per_month.withColumn("_end", F.max("_month").over(Window.partitionBy())) \
        .where((F.col("scored") > 0) & (F.col("_month") < F.col("_end")))
    so_far = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    first_day = F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1))
    return known.select(
        first_day.alias("month"), "scored", "held", "strategy_return", "market_return",
        *[(1000 * F.product(1 + F.col(f"{side}_return")).over(so_far)).alias(f"{side}_level")
          for side in ("strategy", "market")])


# Expected-result SQL (DuckDB dialect): the tests compare the query with it.
MOMENTUM_BACKTEST_SQL = ANALYTICS_CTES_SQL + f""",
adjusted AS ({ADJUSTED_CLOSES_SQL}),
monthly AS (SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
                   arg_max(adj_close, trade_date) AS value
            FROM adjusted WHERE adj_close > 0 GROUP BY ALL),
scored AS (
    SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, p.symbol, round(p.value / b.value, 9) AS score,
           coalesce(n.value / p.value - 1, 0) AS ret
    FROM monthly p JOIN monthly b ON b.symbol = p.symbol AND b.month = p.month - INTERVAL 6 MONTH
    LEFT JOIN monthly n ON n.symbol = p.symbol AND n.month = p.month + INTERVAL 1 MONTH),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, symbol)
              <= ceil(count(*) OVER (PARTITION BY month) / 5) AS held
    FROM scored WHERE month <= (SELECT max(trade_date) FROM latest)),
per_month AS (
    SELECT month, count(*) AS scored, count(*) FILTER (WHERE held) AS held,
           avg(ret) FILTER (WHERE held) AS strategy_return, avg(ret) AS market_return
    FROM ranked GROUP BY month)
SELECT *, 1000 * product(1 + strategy_return) OVER w AS strategy_level,
       1000 * product(1 + market_return) OVER w AS market_level
FROM per_month WINDOW w AS (ORDER BY month)"""

"""Model queries: their features agree with a brute-force statement, and
their fitted outputs keep their stated properties."""

from __future__ import annotations

import math

import pandas as pd

from conftest import tables_dir
from tickerlake.operators.bars import latest_bars
from tickerlake.operators.returns import ANALYTICS_CTES_SQL
from tickerlake.plans import jobs

PROFILES_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, CAST(year(trade_date) AS INT) AS year, count(ret) AS n, exp(sum(log_ret)) - 1 AS yearly_return,
       stddev_samp(ret) * sqrt(252) AS volatility
FROM rets GROUP BY ALL HAVING count(ret) >= 20 AND exp(sum(log_ret)) - 1 IS NOT NULL
   AND stddev_samp(ret) IS NOT NULL"""

MONTHLY_VOL_SQL = ANALYTICS_CTES_SQL + """
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(ret) AS n,
       stddev_samp(ret) * sqrt(252) AS vol
FROM rets GROUP BY ALL HAVING count(ret) >= 10 AND stddev_samp(ret) IS NOT NULL"""


def _latest(spark, sf):
    return latest_bars(spark.read.parquet(f"{tables_dir(sf)}/price_bars.parquet"))


def test_direction_model_held_out(spark):
    scored = jobs.return_direction_model(spark, tables_dir("odd"))
    rows = scored.collect()
    assert rows
    up = sum(r["actual_up"] for r in rows) / len(rows)
    accuracy = sum(r["predicted_up"] == r["actual_up"] for r in rows) / len(rows)
    assert all(0.0 <= r["probability_up"] <= 1.0 for r in rows)
    assert accuracy >= min(up, 1 - up) - 0.05

"""Analytics over the current bars agree with their SQL statement, and the
approximate ones stay within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck, tables_dir
from tickerlake.operators import (dashboards, metadata,
                                   versions)
from tickerlake.operators.bars import latest_bars
from tickerlake.operators.returns import ANALYTICS_CTES_SQL
from tickerlake.plans import history, jobs


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_close_quantiles_within_rank_error(spark, sf):
    got = {r["symbol"]: r for r in jobs.approx_close_quantiles(spark, tables_dir(sf)).collect()}
    con = duck(sf)
    closes = con.sql(ANALYTICS_CTES_SQL + "SELECT symbol, list(close ORDER BY close) FROM latest "
                     "WHERE close IS NOT NULL GROUP BY symbol").fetchall()
    assert len(got) == len(closes)
    for symbol, values in closes:
        row = got[symbol]
        n = len(values)
        assert row["n"] == n
        prev = -math.inf
        for q, name in zip(dashboards.QUANTILES, ["p01", "p05", "p50", "p95", "p99"]):
            v = row[name]
            assert v >= prev
            prev = v
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_active_symbols_within_error(spark, sf):
    got = {(r["year"], r["industry"]): r["active"]
           for r in jobs.approx_active_symbols(spark, tables_dir(sf)).collect()}
    exact = duck(sf).sql(ANALYTICS_CTES_SQL + """
        SELECT CAST(year(p.trade_date) AS INT), coalesce(i.industry, 'unknown'), count(DISTINCT p.symbol)
        FROM price_bars p LEFT JOIN ind i ON p.symbol = i.symbol
        WHERE p.symbol IS NOT NULL AND p.trade_date IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for year, industry, n in exact:
        est = got[(year, industry)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_similar_periods_approx_recall(spark, sf):
    exact = jobs.similar_periods(spark, tables_dir(sf)).collect()
    approx = jobs.similar_periods_approx(spark, tables_dir(sf)).collect()
    assert len(approx) == len(exact)
    if not exact:
        return
    tenth = exact[-1]["distance"]
    true_keys = {(r["symbol"], r["end_date"]) for r in exact}
    hits = sum((r["symbol"], r["end_date"]) in true_keys or r["distance"] <= tenth + 1e-12 for r in approx)
    assert hits >= min(9, len(exact))
    dists = [r["distance"] for r in approx]
    assert dists == sorted(dists)
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))


def test_merge_twice_changes_nothing(spark):
    bars = spark.read.parquet(f"{tables_dir('odd')}/price_bars.parquet")
    once = versions.merge_bars_into_history(bars)
    history = once.select("symbol", "trade_date", "close", "volume", "landed_at")
    batch = bars.where(~versions.landed_before(versions.DEFAULT_CUTOFF))
    twice = versions.merge_bars(history, batch)
    assert twice.where(F.col("action") != "unchanged").count() == 0
    cols = ["symbol", "trade_date", "close", "volume", "landed_at"]
    assert twice.select(*cols).exceptAll(history).count() == 0


def test_tied_versions_are_the_same_for_every_caller(spark):
    """Made-up bars that tie on landing time, close and volume."""
    bars = spark.sql("""SELECT 'A' AS symbol, date'2020-01-02' AS trade_date, series, 1.0D AS open, high, 5.0D AS close,
                        10L AS volume, timestamp'2020-01-03 00:00:00' AS landed_at
                        FROM VALUES ('BE', 9.0D), ('EQ', 7.0D) AS t(series, high)""")
    assert latest_bars(bars).first().high == latest_bars(bars, ["high"]).first().high == 7.0


def test_closes_known_at_a_month_end(spark):
    """Made-up bars: one corrected later, and a month whose only bar landed late."""
    bars = spark.read.parquet(f"{tables_dir('odd')}/price_bars.parquet")
    rows = spark.sql("""SELECT 'A' AS symbol, date(day) AS trade_date, close, timestamp(landed || 'Z') AS landed_at FROM VALUES
                        ('2020-01-30', 1.0D, '2020-01-31 18:00:00'), ('2020-01-31', 2.0D, '2020-02-01 18:00:00'),
                        ('2020-01-31', 3.0D, '2020-02-02 00:00:00'), ('2020-02-03', 4.0D, '2020-03-02 00:00:00')
                        AS t(day, close, landed)""")
    found = versions.point_in_time_closes(bars.limit(0).unionByName(rows, allowMissingColumns=True)).orderBy("month")
    assert [(r.bars, r.missing, r.corrected, r.known_date.isoformat(), r.known_close, r.final_close) for r in found.collect()] == [
        (2, 0, 1, "2020-01-31", 2.0, 3.0), (1, 1, 0, "2020-01-31", 3.0, 3.0)]


def test_one_company_row_for_each_spelling_of_a_symbol(spark):
    """Made-up metadata with two spellings of a symbol and a conflict."""
    companies = spark.sql("""SELECT *, 'EQ' AS series, null AS isin_code, date'2001-01-01' AS listing_date, 5.0D AS market_cap
                             FROM VALUES (' abc\t', 'Abc Works', 'Steel'), ('ABC', 'Abc Works', 'Tools'), ('ABC', null, 'Steel'),
                             ('XYZ', null, null) AS t(symbol, company_name, industry)""")
    bars = spark.sql("SELECT * FROM VALUES ('abc'), ('ABC '), ('NEW'), (null) AS t(symbol)")
    found = {r.symbol: (r.in_metadata, r.company_name, r.industry, r.conflicts, r.price_rows)
             for r in metadata.company_master(companies, bars).collect()}
    assert found == {"ABC": (True, "Abc Works", "Steel", ["industry"], 2), "XYZ": (True, None, None, [], 0),
                     "NEW": (False, None, None, [], 1)}

"""The published history and the basic bar and metadata operators agree with
their SQL statement on the test tables, and keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tickerlake.functions.casts import NARROWED_COLUMNS_SQL
from tickerlake.functions.dates import TRADE_YEARS_SQL
from tickerlake.operators.bars import (BAR_RULES_SQL, DEDUPED_BARS_SQL, LATE_BARS_SQL,
                                       LATEST_BAR_VERSION_SQL, TRADING_DAY_NUMBER_SQL)
from tickerlake.operators.metadata import (DUPLICATE_METADATA_SQL, ENRICHED_BARS_SQL,
                                           PRICE_SIDE_JOIN_SQL, UNMATCHED_SYMBOLS_SQL)
from tickerlake.plans import jobs
from tickerlake.plans.history import (HISTORY_WITH_UNMATCHED_SQL, PUBLISHED_HISTORY_SQL,
                                      PUBLISHED_HISTORY_WIDE_SQL, TYPED_BARS_SQL,
                                      YEARLY_VIEW_EXPECTED_SQL)

from conftest import tables_dir

CASES = [
    (jobs.stock_history, PUBLISHED_HISTORY_SQL),
    (jobs.stock_history_wide, PUBLISHED_HISTORY_WIDE_SQL),
    (jobs.stock_history_keep_unmatched, HISTORY_WITH_UNMATCHED_SQL),
    (jobs.typed_projection, TYPED_BARS_SQL),
    (jobs.sql_view, YEARLY_VIEW_EXPECTED_SQL),
    (jobs.extract_year, TRADE_YEARS_SQL),
    (jobs.cast_columns, NARROWED_COLUMNS_SQL),
    (jobs.enrich_metadata, ENRICHED_BARS_SQL),
    (jobs.drop_join_columns, PRICE_SIDE_JOIN_SQL),
    (jobs.unmatched_symbols, UNMATCHED_SYMBOLS_SQL),
    (jobs.duplicate_metadata, DUPLICATE_METADATA_SQL),
    (jobs.dedupe_bars, DEDUPED_BARS_SQL),
    (jobs.latest_bar_version, LATEST_BAR_VERSION_SQL),
    (jobs.late_bars, LATE_BARS_SQL),
    (jobs.quarantine_bad_bars, BAR_RULES_SQL),
    (jobs.trading_day_number, TRADING_DAY_NUMBER_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, tables_dir(sf)), sql, sf)


def test_row_numbers_are_one_to_n(spark):
    df = jobs.stock_history(spark, tables_dir("odd"))
    bad = (df.groupBy("Symbol").agg(F.count("*").alias("n"), F.min("Row_number").alias("lo"),
                                    F.max("Row_number").alias("hi"),
                                    F.countDistinct("Row_number").alias("d"))
           .where("lo != 1 OR hi != n OR d != n"))
    assert bad.count() == 0


def test_wide_narrows_to_compact(spark):
    wide = jobs.stock_history_wide(spark, tables_dir("odd"))
    compact = jobs.stock_history(spark, tables_dir("odd"))
    narrowed = wide.drop("Date").select(
        *[F.col(c).try_cast(t).alias(c) if t == "int" else F.col(c).cast(t).alias(c)
          for c, t in compact.dtypes])
    assert narrowed.exceptAll(compact).count() == 0
    assert compact.exceptAll(narrowed).count() == 0

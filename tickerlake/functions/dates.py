"""Date functions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def year_of(date_col: Column) -> Column:
    """Proleptic Gregorian calendar year of a date, as INT (NULL for NULL)."""
    return F.year(date_col).cast("int")


def extract_year(df: DataFrame, date_col: str = "trade_date", out: str = "Year") -> DataFrame:
    """One row per distinct date of ``date_col`` (NULL included) with its year."""
    return (df.select(F.col(date_col).alias(date_col)).distinct()
            .withColumn(out, year_of(F.col(date_col))))


def parse_date(df: DataFrame, text_col: str, pattern: str = "yyyy-MM-dd",
               out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a text column with the date it spells exactly.

    Text that is not a valid date under ``pattern`` gives NULL: impossible days,
    other separators, surrounding white space and empty text. The parsed date
    is kept only when formatting it back reproduces the text, so lenient
    parses never slip through.
    """
    text = F.col(text_col)
    parsed = F.try_to_date(text, pattern)
    exact = F.when(F.date_format(parsed, pattern) == text, parsed)
    return df.withColumn(out or text_col, exact)


def midnight_micros(date_col: Column) -> Column:
    """Microseconds since the epoch at midnight UTC of a date."""
    return F.unix_date(date_col).cast("long") * F.lit(MICROS_PER_DAY)


def utc_date(ts_col: Column) -> Column:
    """The day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_days_between(date_col: Column, ts_col: Column) -> Column:
    """Whole days from a date (taken as midnight UTC) to a timestamp, rounded down."""
    return F.floor((F.unix_micros(ts_col) - midnight_micros(date_col)) / F.lit(MICROS_PER_DAY)).cast("int")


def before_days_after(ts_col: Column, date_col: Column, days: int | Column) -> Column:
    """True when a timestamp is earlier than midnight UTC of ``date + days``."""
    shift = days if isinstance(days, Column) else F.lit(days)
    return F.unix_micros(ts_col) < (F.unix_date(date_col).cast("long") + shift) * F.lit(MICROS_PER_DAY)


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.
TRADE_YEARS_SQL = """
SELECT DISTINCT trade_date, CAST(year(trade_date) AS INT) AS Year FROM price_bars
"""

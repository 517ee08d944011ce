"""Narrowing casts for the published compact profile.

FLOAT keeps about seven digits; INT holds -2147483648..2147483647. A value
outside INT's range becomes NULL, never a wrapped number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_float(c: Column) -> Column:
    """Nearest single-precision value (so 16777217 becomes 16777216)."""
    return c.cast("float")


def to_int_or_null(c: Column) -> Column:
    """INT when the value fits, otherwise NULL."""
    return c.try_cast("int")


def narrow(c: Column, type_name: str, on_error: str = "null") -> Column:
    """Cast to a published type. An integer out of range becomes NULL, or,
    with ``on_error="raise"``, fails the job (ANSI cast); it never wraps."""
    if type_name == "int" and on_error == "null":
        return to_int_or_null(c)
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    return c.cast(type_name)


def cast_columns(bars: DataFrame) -> DataFrame:
    """Symbol and Series as text, close/turnover/trades as FLOAT, volume as INT.

    The source volume is returned unchanged beside the narrowed one.
    """
    return bars.select(
        F.col("symbol").cast("string").alias("Symbol"),
        F.col("series").cast("string").alias("Series"),
        to_float(F.col("close")).alias("Close"),
        to_float(F.col("turnover")).alias("Turnover"),
        to_float(F.col("trades")).alias("Trades"),
        to_int_or_null(F.col("volume")).alias("Volume"),
        F.col("volume").alias("volume_source"),
    )


# Expected-result SQL (DuckDB dialect): the tests compare each query with it.
NARROWED_COLUMNS_SQL = """
SELECT symbol AS Symbol, series AS Series, CAST(close AS FLOAT) AS Close,
       CAST(turnover AS FLOAT) AS Turnover, CAST(trades AS FLOAT) AS Trades,
       TRY_CAST(volume AS INT) AS Volume, volume AS volume_source
FROM price_bars
"""

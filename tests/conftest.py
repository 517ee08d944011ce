"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection that states expected results in SQL over the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["price_bars", "companies", "landed_files", "case_reports", "salary_survey", "exchange_days"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]")
               .appName("tickerlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(sf)}/{t}.parquet')")
    return con


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row, digits: int):
    def k(x):
        if x is None:
            return (0, "", 0)
        if isinstance(x, float):
            return (1, "float", float(f"{x:.{digits}g}"))
        return (1, type(x).__name__, x)
    return tuple(k(x) for x in row)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: _sort_key(r, digits))


SPARK_OF_DUCK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float",
                 "VARCHAR": "string", "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp",
                 "TIMESTAMP": "timestamp", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>"}


def assert_matches_sql(df, sql: str, sf: str, digits: int = 6, columns: list[str] | None = None,
                       rel: float = 1e-9):
    """The DataFrame holds the same bag of rows as the DuckDB query (floats
    equal to ``rel`` relative error), under the same column names and types."""
    cols = columns or df.columns
    con = duck(sf)
    rel_ = con.sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in df.columns], (rel_.columns, df.columns)
    assert [t for _, t in df.dtypes] == [SPARK_OF_DUCK.get(str(t), str(t)) for t in rel_.types], \
        (df.dtypes, rel_.types)
    got = normalized([tuple(r[c] for c in cols) for r in df.collect()], digits)
    idx = [list(map(str.lower, rel_.columns)).index(c.lower()) for c in cols]
    want = normalized([tuple(r[i] for i in idx) for r in rel_.fetchall()], digits)
    assert len(got) == len(want), (len(got), len(want))
    mism = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel)]
    assert not mism, mism[:5]

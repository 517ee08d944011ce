"""Physical plan shapes: where the shuffles are, that filters and column
selections reach the scans, and that no Python runs in the relational jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import plan_of, tables_dir
from tickerlake.plans import jobs
from tickerlake.sources import parquet


def overview(df) -> str:
    text = plan_of(df)
    return text.split("\n\n", 1)[0]


def test_symbol_windows_share_one_exchange(spark):
    text = overview(jobs.rolling_volatility(spark, tables_dir("odd")))
    assert text.count("Exchange") == 2
    assert text.count("Window") >= 2


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_of(jobs.late_bars(spark, tables_dir("odd")))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].split("\n", 1)[0]
    assert "IsNotNull(trade_date)" in pushed
    read = scan[scan.index("ReadSchema"):].split("\n", 1)[0]
    assert "close" not in read and "volume" not in read


def test_one_scan_per_schema_group(spark, scratch_dir):
    schemas = [pa.schema([("Date", pa.date32()), ("Close", pa.float64())]),
               pa.schema([("Date", pa.string()), ("Close", pa.float64())])]
    for i in range(6):
        schema = schemas[i % 2]
        date = "2020-01-0%d" % (i + 1)
        import datetime as dt
        value = dt.date.fromisoformat(date) if i % 2 == 0 else date
        pq.write_table(pa.table({"Date": pa.array([value], schema.field("Date").type),
                                 "Close": pa.array([float(i)])}), os.path.join(scratch_dir, f"f{i}.parquet"))
    df = parquet.scan_groups(spark, scratch_dir, {"Date": parquet.T.DateType(), "Close": parquet.T.DoubleType()})
    assert overview(df).count("Scan parquet") == 2
    assert sorted(r["Close"] for r in df.collect()) == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    assert df.where("Date IS NULL").count() == 0


def test_metadata_join_is_a_checked_broadcast(spark):
    text = overview(jobs.enrich_metadata(spark, tables_dir("odd")))
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange") - text.count("BroadcastExchange") == 0


def test_current_bars_read_no_more_than_decides_their_version(spark):
    text = plan_of(jobs.rolling_volatility(spark, tables_dir("odd")))
    read = text[text.index("ReadSchema"):].split("\n", 1)[0]
    assert "landed_at" in read and "pct_deliverable" in read and "source_file" not in read

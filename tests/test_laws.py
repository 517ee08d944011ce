"""Laws and edge cases of the library on small rows built here."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import plan_of
from tickerlake.operators.numbering import number_rows
from tickerlake.plans.history import stock_history
from tickerlake.schemas import BAR_SCHEMA, SALARY_SCHEMA
from tickerlake.sources import catalog, parquet, sinks

UTC = dt.timezone.utc


def bar(symbol, day, close, series="EQ", volume=100, trades=10, landed=None, source=None):
    """A made-up daily bar for the tests."""
    landed = landed or dt.datetime(day.year, day.month, day.day, 20, tzinfo=UTC) if day else \
        dt.datetime(2020, 1, 1, tzinfo=UTC)
    return (symbol, series, day, close, close, close, close, close, close, close, volume, close * volume,
            trades, volume, 1.0, source or f"equity-daily/{symbol}.csv", landed)


def meta(spark, rows):
    return spark.createDataFrame(rows, "symbol STRING, company_name STRING, industry STRING, series STRING, "
                                       "isin_code STRING")


def test_golden_history(spark):
    prices = spark.createDataFrame([
        bar("AAA", dt.date(2020, 1, 2), 11.5), bar("AAA", dt.date(2019, 12, 31), 10.0),
        bar("BBB", dt.date(2020, 1, 2), 200.25), bar("ZZZ", dt.date(2020, 1, 2), 5.0)], BAR_SCHEMA)
    companies = meta(spark, [("AAA", "Alpha Ltd", "X", "BE", "XXAAA"), ("BBB", "Beta Ltd", "X", "BE", "XXBBB"),
                             ("CCC", "Gamma Ltd", "X", "BE", "XXCCC")])
    got = sorted((r["Row_number"], r["Year"], r["Symbol"], r["CompanyName"], r["Series"], r["Close"])
                 for r in stock_history(prices, companies).collect())
    assert got == [(1, 2019, "AAA", "Alpha Ltd", "EQ", 10.0), (1, 2020, "BBB", "Beta Ltd", "EQ", 200.25),
                   (2, 2020, "AAA", "Alpha Ltd", "EQ", 11.5)]


def test_narrowing_edges(spark):
    prices = spark.createDataFrame([
        bar("AAA", dt.date(2020, 1, 2), 1.0, volume=3_000_000_000, trades=16_777_217),
        bar("AAA", None, 2.0), bar("AAA", dt.date(2020, 1, 2), 3.0)], BAR_SCHEMA)
    companies = meta(spark, [("AAA", "Alpha", "X", "BE", "I1"), ("AAA", "Alpha", "Y", "BE", "I1")])
    compact = stock_history(prices, companies).collect()
    wide = stock_history(prices, companies, profile="wide").collect()
    assert len(compact) == 6
    big = [r for r in compact if r["Close"] == 1.0]
    assert all(r["Volume"] is None and r["Trades"] == 16_777_216.0 for r in big)
    assert all(r["Volume"] == 3_000_000_000 for r in wide if r["Close"] == 1.0)
    first = [r for r in compact if r["Row_number"] in (1, 2)]
    assert all(r["Year"] is None for r in first)
    assert sorted(r["Row_number"] for r in compact) == [1, 2, 3, 4, 5, 6]


def test_numbering_with_copies(spark):
    rows = [("a", i % 3) for i in range(50)] + [("b", 1)] * 7 + [(None, 0)] * 3
    df = spark.createDataFrame(rows, "k STRING, v INT")
    out = number_rows(df, "k", ["v"]).collect()
    for key in ("a", "b", None):
        nums = sorted(r["Row_number"] for r in out if r["k"] == key)
        assert nums == list(range(1, len(nums) + 1))
    a = sorted((r["Row_number"], r["v"]) for r in out if r["k"] == "a")
    assert [v for _, v in a] == sorted(v for _, v in a)


def test_parquet_sink_modes(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x"), (2, None)], "a INT, b STRING")
    path = sinks.write_lake_table(df, scratch_dir, "ds", "t")
    with pytest.raises(Exception):
        sinks.write_lake_table(df, scratch_dir, "ds", "t")
    sinks.write_lake_table(df, scratch_dir, "ds", "t", mode="ignore")
    assert spark.read.parquet(path).count() == 2
    sinks.write_lake_table(df, scratch_dir, "ds", "t", mode="append")
    assert spark.read.parquet(path).count() == 4
    sinks.write_lake_table(df, scratch_dir, "ds", "t", mode="overwrite", partition_by=["a"])
    assert sorted(map(tuple, spark.read.parquet(path).select("a", "b").collect())) == [(1, "x"), (2, None)]
    inside = spark.read.parquet(path)
    with pytest.raises(ValueError, match="inside"):
        sinks.write_lake_table(inside, path.rsplit("/", 2)[0], "ds", "t/nested", mode="overwrite")


def test_publish_table_modes(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "a INT")
    sinks.publish_table(df, "laws_published", location_root=scratch_dir)
    with pytest.raises(ValueError):
        sinks.publish_table(df, "laws_published", location_root=scratch_dir)
    sinks.publish_table(df, "laws_published", mode="append", location_root=scratch_dir)
    assert spark.table("laws_published").count() == 4
    sinks.publish_table(df.limit(1), "laws_published", mode="overwrite", location_root=scratch_dir)
    assert spark.table("laws_published").count() == 1


def test_external_table_laws(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "salary")
    df = spark.createDataFrame([(2020, "SE", "FT", "Data Engineer ", 1, "QXD", None, "QA", 0, "QA", "M")],
                               SALARY_SCHEMA)
    df.write.parquet(folder)
    catalog.register_external_table(spark, "laws_salary", folder)
    assert catalog.register_external_table(spark, "laws_salary", folder).count() == 1
    df.write.mode("append").parquet(folder)
    assert catalog.register_external_table(spark, "laws_salary", folder).count() == 2
    spark.sql("DROP TABLE laws_salary")
    assert spark.read.parquet(folder).count() == 2
    assert spark.read.parquet(folder).collect()[0]["job_title"] == "Data Engineer "


def test_bulk_registration_fails_on_collision(spark, scratch_dir):
    with pytest.raises(ValueError, match="both map"):
        catalog.register_lake_tables(spark, ["ds/A&B.csv", "ds/A-B.csv"], scratch_dir)
    assert not spark.catalog.tableExists("a_b")


def _zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_an_external_table_follows_its_files(spark, scratch_dir):
    for name, rows in (("old", 1), ("new", 5)):
        spark.range(rows).write.parquet(f"{scratch_dir}/{name}")
    spark.range(7).selectExpr("id", "'x' AS b").write.option("header", True).csv(f"{scratch_dir}/text")
    register = lambda path, *fmt: catalog.register_external_table(spark, "laws_moved", f"{scratch_dir}/{path}", *fmt)
    assert [register(p).count() for p in ("old", "new", "new/", "old")] == [1, 5, 5, 1]
    assert register("text", "csv").columns == ["id", "b"] and spark.table("laws_moved").count() == 7
    assert spark.read.parquet(f"{scratch_dir}/new").count() == 5
    spark.range(1).write.saveAsTable("laws_managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(spark, "laws_managed", f"{scratch_dir}/old")


def test_two_spellings_of_a_column_are_merged_or_fail(spark, scratch_dir):
    def scan(name, rows):
        # Columns landed under an old and a new spelling, made up for the test.
        spark.createDataFrame(rows, "Symbol string, `Prev Close` double, PrevClose double, Trades long") \
            .write.parquet(f"{scratch_dir}/{name}")
        return parquet.union_price_files(spark, f"{scratch_dir}/{name}")

    merged = scan("agree", [("A", 1.0, None, 1), ("B", None, 2.0, 2), ("C", 3.0, 3.0, None), ("D", None, None, 4)])
    assert sorted((r.Symbol, r.PrevClose) for r in merged.collect()) == [("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", None)]
    with pytest.raises(Exception, match="PrevClose has several values in one row: 1.0, 2.0"):
        scan("differ", [("A", 1.0, 2.0, 1)]).collect()


def test_no_task_numbers_a_whole_symbol(spark):
    rows = spark.range(5000).selectExpr("if(id % 5 = 0, NULL, 'HOT') AS symbol",
                                        "date_add(date'2001-01-01', cast(id % 4001 AS int)) AS trade_date", "id % 3 AS v")
    rows = rows.unionAll(spark.createDataFrame([("HOT", None, 1), ("HOT", None, 1), (None, None, 0)], rows.schema))
    found = number_rows(rows, "symbol", ["trade_date", "v"])
    plain = Window.partitionBy("symbol").orderBy(F.asc_nulls_first("trade_date"), "v")
    want = rows.withColumn("Row_number", F.row_number().over(plain))
    assert found.exceptAll(want).isEmpty() and found.count() == 5003
    assert re.search(r"hashpartitioning\(symbol#\d+, _section#\d+", plan_of(found))


def test_compact_can_fail_on_overflow(spark):
    prices = spark.createDataFrame([bar("AAA", dt.date(2020, 1, 2), 1.0, volume=3_000_000_000)], BAR_SCHEMA)
    companies = meta(spark, [("AAA", "Alpha", "X", "BE", "I1")])
    assert stock_history(prices, companies).collect()[0]["Volume"] is None
    with pytest.raises(Exception):
        stock_history(prices, companies, on_error="raise").collect()


def test_union_by_name_or_position(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tickerlake.sources import parquet as pscan
    # Made-up price files for the test; the second lists Low before High.
    cols = ["Date", "Symbol", "High", "Low"]
    pq.write_table(pa.table({"Date": pa.array([dt.date(2020, 1, 2)]), "Symbol": ["AAA"], "High": [2.0],
                             "Low": [1.0]}), os.path.join(scratch_dir, "AAA.parquet"))
    pq.write_table(pa.table({"Date": pa.array([dt.date(2020, 1, 2)]), "Symbol": ["BBB"], "Low": [3.0],
                             "High": [4.0]}), os.path.join(scratch_dir, "BBB.parquet"))
    targets = {c: pscan.WIDE_PRICE_TYPES[c] for c in cols}
    by_name = {r["Symbol"]: (r["High"], r["Low"]) for r in pscan.scan_groups(spark, scratch_dir, targets).collect()}
    assert by_name == {"AAA": (2.0, 1.0), "BBB": (4.0, 3.0)}
    by_pos = {r["Symbol"]: (r["High"], r["Low"])
              for r in pscan.scan_groups(spark, scratch_dir, targets, by="position").collect()}
    assert by_pos == {"AAA": (2.0, 1.0), "BBB": (3.0, 4.0)}


def test_number_rows_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    key = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
    value = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
    rows = st.lists(st.tuples(key, value, value), min_size=0, max_size=25)

    @settings(max_examples=15, deadline=None)
    @given(rows)
    def check(data):
        df = spark.createDataFrame(data, "k STRING, v INT, w INT")
        got = sorted(((r["k"] or ""), r["k"] is None, r["Row_number"], r["v"], r["w"])
                     for r in number_rows(df, "k", ["v", "w"]).collect())
        want = []
        for k in {row[0] for row in data}:
            group = sorted((row for row in data if row[0] == k),
                           key=lambda row: tuple((x is not None, x or 0) for x in row[1:]))
            want += [((k or ""), k is None, i + 1, row[1], row[2]) for i, row in enumerate(group)]
        assert got == sorted(want)

    check()

"""Reruns and changed inputs of the jobs that land files and publish tables."""

import os
import re
import threading
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import plan_of, tables_dir
from tickerlake.operators.dashboards import symbol_lifespans
from tickerlake.plans import jobs
from tickerlake.plans.lake import compact
from tickerlake.session import warehouse_dir
from tickerlake.sources.sinks import (publish_table, published_tables, refuse_nested, save_with_connector,
                                      write_lake_table)


def put(folder, name, text, age_days=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    if age_days:
        then = os.path.getmtime(path) - age_days * 86400
        os.utime(path, (then, then))


def test_partitioned_tables_follow_a_publication(spark, scratch_dir):
    table = f"published_{uuid.uuid4().hex[:8]}"

    def publish(rows, mode):
        publish_table(spark.createDataFrame(rows, "year int, v int"), table, mode, scratch_dir, ["year"])
        return sorted((r.year, r.v) for r in spark.table(table).collect())

    assert publish([(2019, 1), (2020, 2)], "errorifexists") == [(2019, 1), (2020, 2)]
    assert publish([(2020, 7), (2021, 3)], "overwrite") == [(2020, 7), (2021, 3)]
    assert publish([(2020, 8)], "append") == [(2020, 7), (2020, 8), (2021, 3)]
    spark.sql(f"DROP VIEW {table}")


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_readers_see_whole_publications_only(spark, partition_by):
    """Readers that count rows all the while find one publication or the next."""
    table = f"published_{uuid.uuid4().hex[:8]}"
    rows = [spark.range(n).selectExpr("id", f"{n} AS n", "id % 3 AS part") for n in (300, 700)]
    publish_table(rows[0], table, partition_by=partition_by)
    seen, failed, over = set(), [], threading.Event()

    def read():
        while not over.is_set():
            try:
                seen.add(tuple(spark.sql(f"SELECT count(*), min(n), max(n) FROM {table}").first()))
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(1, 7):
        publish_table(rows[i % 2], table, "overwrite", partition_by=partition_by)
    over.set()
    reader.join()
    assert not failed and seen == {(300, 300, 300), (700, 700, 700)}


def test_appends_add_up_until_an_overwrite(spark):
    table = f"published_{uuid.uuid4().hex[:8]}"
    one = spark.createDataFrame([(1, "a")], "`Prev Close` int, b string")
    for mode, rows in (("append", 1), ("append", 2), ("append", 3), ("ignore", 3), ("overwrite", 1)):
        publish_table(one, table, mode)
        assert [tuple(r) for r in spark.table(table).collect()] == [(1, "a")] * rows
    assert len(published_tables(spark, table)) == 1
    publish_table(one.selectExpr("b", "1L AS c"), table, "overwrite")
    assert spark.table(table).dtypes == [("b", "string"), ("c", "bigint")]


def test_tables_from_elsewhere_are_not_overwritten(spark):
    table = f"plain_{uuid.uuid4().hex[:8]}"
    spark.range(2).write.saveAsTable(table)
    publish_table(spark.range(1), table, "append")
    with pytest.raises(ValueError, match="drop it first"):
        publish_table(spark.range(1), table, "overwrite")
    assert spark.table(table).count() == 3


def test_a_merge_keeps_what_only_the_table_holds(spark, scratch_dir):
    late = spark.read.parquet(f"{tables_dir('odd')}/price_bars.parquet").withColumn(
        "landed_at", F.greatest("landed_at", F.expr("timestamp'2021-02-01 00:00:00'")))
    late.write.parquet(f"{scratch_dir}/price_bars.parquet")
    table = f"bar_history_{uuid.uuid4().hex[:8]}"
    alone = spark.sql("SELECT 'ONLYHERE' AS symbol, date'2001-01-01' AS trade_date, 1.5D AS close, 7L AS volume, "
                      "timestamp'2001-01-02 00:00:00' AS landed_at, 'inserted' AS action")
    publish_table(alone, table)
    merged = jobs.merge_bars_into_history(spark, scratch_dir, table=table)
    assert merged.where("symbol = 'ONLYHERE' AND close = 1.5 AND action = 'unchanged'").count() == 1
    assert merged.where("action = 'inserted'").count() > 0
    again = jobs.merge_bars_into_history(spark, scratch_dir, table=table)
    assert again.where("action <> 'unchanged'").count() == 0 and again.count() == merged.count()


def test_outputs_stay_apart_from_inputs(spark, scratch_dir):
    for name in ("a", "b"):
        spark.range(3).write.parquet(f"{scratch_dir}/lake/d/{name}")
    both = spark.read.parquet(f"{scratch_dir}/lake/d/a").join(spark.read.parquet(f"{scratch_dir}/lake/d/b"), "id")
    write_lake_table(both, f"{scratch_dir}/lake", "d", "c")
    with pytest.raises(ValueError):
        write_lake_table(both, scratch_dir, "lake", "d", mode="overwrite")
    with pytest.raises(ValueError):
        refuse_nested("/lake/a/b", "/lake/a")


def test_open_days_of_a_span_whose_ends_the_calendar_lacks(spark):
    bars = spark.sql("SELECT 'A' AS symbol, explode(sequence(date'2020-01-01', date'2020-01-04')) AS trade_date")
    days = spark.sql("SELECT explode(sequence(date'2020-01-02', date'2020-01-03')) AS day, true AS is_open")
    assert symbol_lifespans(bars, days).first().open_days == 2


def test_a_year_is_read_from_its_own_partition(spark):
    table = f"history_{uuid.uuid4().hex[:8]}"
    rows = jobs.stock_history_partitioned(spark, tables_dir("odd"), table=table)
    last = rows.agg(F.max("Year")).first()[0]
    year = rows.where(F.col("Year") == last)
    assert year.count() > 0
    assert re.search(rf"PartitionFilters: \[.*Year#\d+ = {last}", plan_of(year))
    with pytest.raises(ValueError, match="exists"):
        jobs.stock_history_partitioned(spark, tables_dir("odd"), table=table)


def test_a_failed_merge_leaves_the_previous_history(spark):
    table = f"bar_history_{uuid.uuid4().hex[:8]}"
    before = jobs.merge_bars_into_history(spark, tables_dir("odd"), table=table).count()
    broken = spark.table(table).withColumn("close", F.raise_error(F.lit("disk full")).cast("double"))
    with pytest.raises(Exception, match="disk full"):
        publish_table(broken, table, "overwrite", warehouse_dir(spark))
    assert spark.table(table).count() == before
    assert jobs.merge_bars_into_history(spark, tables_dir("odd"), table=table).count() == before


def test_connectors_obey_the_save_mode(spark, scratch_dir):
    rows, table = spark.range(3), f"{scratch_dir}/published"
    assert save_with_connector(rows, "orc", table).count() == 3
    with pytest.raises(Exception, match="exists"):
        save_with_connector(rows, "orc", table)
    assert save_with_connector(rows, "orc", table, "append").count() == 6
    assert save_with_connector(rows, "orc", table, "overwrite").count() == 3
    with pytest.raises(ValueError, match="no_such_warehouse"):
        save_with_connector(rows, "no_such_warehouse", table)


def test_compaction_reads_small_files_once(spark, scratch_dir):
    source = f"{scratch_dir}/small"
    bars = spark.range(4000).selectExpr("concat('S', id % 7) AS symbol", "date_add(DATE'2020-12-01', CAST(id % 60 AS INT)) AS trade_date",
                                        "id AS volume")
    bars.repartition(40).write.parquet(source)

    def bytes_read(run):
        files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
        before = files.getGlobalStorageStatistics().get("file").getLong("bytesRead")
        result = run()
        return files.getGlobalStorageStatistics().get("file").getLong("bytesRead") - before, result

    once, _ = bytes_read(lambda: spark.read.parquet(source).write.format("noop").mode("overwrite").save())
    read, out = bytes_read(lambda: compact(spark, source, f"{scratch_dir}/large", target_file_bytes=10_000))
    assert 0 < read < 1.5 * once
    rows = spark.read.parquet(out)
    assert rows.where("year = year(trade_date)").drop("year").exceptAll(bars.select(*rows.drop("year").columns)).count() == 0
    assert rows.count() == 4000

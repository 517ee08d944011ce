"""Lake maintenance: compacting a table of many small files.

Per-stock, per-day landing leaves thousands of tiny files, which slow every
scan (one task and one footer read per file). Compaction rewrites the rows
into files of about a target size, partitioned by the year of the trading
date (NULL dates in their own partition), range-partitioned on (year,
symbol, date) so each output file holds a contiguous slice and min/max
statistics prune well. The new version is written completely before one
change in the catalog moves readers to it, so they never see a partial table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import year_of
from tickerlake.session import unique_name
from tickerlake.sources.sinks import refuse_nested, switch_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(spark: SparkSession, source_dir: str, target_root: str, table: str | None = None,
            target_file_bytes: int = TARGET_FILE_BYTES, date_col: str = "trade_date") -> str:
    """Rewrite the Parquet table at ``source_dir`` into about
    ``input size / target_file_bytes`` files partitioned by ``year``, in a
    new folder under ``target_root``; when ``table`` is given, readers of that
    name move to the new folder once it is complete. Returns the folder."""
    out = f"{target_root.rstrip('/')}/{unique_name('compacted')}"
    refuse_nested(out, source_dir)
    # Opening small files is most of the work, so they are listed once and read once.
    file_bytes = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_size"))
    rows = (spark.read.option("recursiveFileLookup", "true").parquet(source_dir)
            .select("*", file_bytes.alias("_file_bytes")).persist())
    try:
        size = rows.agg(F.sum("_file_bytes")).first()[0] or 0
        files = max(1, math.ceil(size / target_file_bytes))
        keyed = rows.drop("_file_bytes").withColumn("year", year_of(F.col(date_col)))
        order = [F.col("year").asc_nulls_first(), F.col("symbol").asc_nulls_first(), F.col(date_col).asc_nulls_first()]
        (keyed.repartitionByRange(files, *order).sortWithinPartitions(*order)
         .write.mode("errorifexists").partitionBy("year").parquet(out))
    finally:
        rows.unpersist()
    if table:
        switch_table(spark, table, out, keyed.schema, ["year"])
    return out

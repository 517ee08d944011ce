"""Decisions about single rows of a table whose identifiers may repeat or be missing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written

ROW = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row (row_key).

    Rows read from Parquet are known by their file and place in it, which costs nothing and
    is the same in every run of a task. Other rows are numbered and written once.
    """
    try:
        return docs.withColumn(ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return written(docs.withColumn(ROW, F.monotonically_increasing_id()))

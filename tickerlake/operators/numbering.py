"""Row numbering that survives hot keys and large groups of repeated rows.

A plain ``row_number()`` window sends every row of a key to one task. Here two steps keep
tasks small. Rows that agree on every ordering column are interchangeable, so they are
first collapsed into one row with a count (map-side combine before the shuffle). The rows
of a key are then counted by sections of its order, such as calendar months; the counts of
all sections before give each section its offset, and only within a section are the
distinct rows numbered by a running sum. Each is expanded into its consecutive numbers last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_rows(df: DataFrame, partition_col: str, order_cols: Sequence[str],
                out: str = "Row_number", weight_col: str | None = None, section: Column | None = None) -> DataFrame:
    """Number the rows of each ``partition_col`` value from 1, ordered by
    ``order_cols`` ascending with NULLs first.

    ``df`` must hold only ``partition_col``, ``order_cols`` and columns that
    are functions of them; every row is kept, repeated rows get consecutive
    numbers, and each partition's numbers are exactly 1..n.

    With ``weight_col`` each row stands for that many identical rows (input
    that was already collapsed) and is expanded into as many numbers.

    ``section`` must never fall as the first of ``order_cols`` rises, and be NULL only for
    the first values; by default it is the month of a date, and any other value itself. A task
    holds the distinct rows of one key and section, and one row for each of a key's sections.
    """
    first = order_cols[0]
    if section is None:
        section = F.trunc(first, "month") if isinstance(df.schema[first].dataType, T.DateType) else F.col(first)
    if weight_col is None:
        cols = list(dict.fromkeys([partition_col, *order_cols, *df.columns]))
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        weight = F.lit(1)
    else:
        counted = df.withColumnRenamed(weight_col, "_copies")
        weight = F.col(weight_col)
    counted = counted.withColumn("_section", section)
    # Sections are counted from the rows as they come, which takes no more than two columns.
    sizes = df.groupBy(F.col(partition_col).alias("_key"), section.alias("_part")).agg(F.sum(weight).alias("_size"))
    earlier = (Window.partitionBy("_key").orderBy(F.col("_part").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_key", "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    order: list[Column] = [F.col(c).asc_nulls_first() for c in order_cols]
    within = (Window.partitionBy(partition_col, "_section").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col(partition_col).eqNullSafe(F.col("_key")) & F.col("_section").eqNullSafe(F.col("_part"))
    ranged = counted.withColumn("_upto", F.sum("_copies").over(within)).join(offsets, same) \
        .withColumn("_upto", F.col("_upto") + F.col("_before"))
    return (ranged
            .withColumn(out, F.explode(F.sequence(F.col("_upto") - F.col("_copies") + 1, F.col("_upto"))))
            .withColumn(out, F.col(out).cast("int"))
            .drop("_copies", "_upto", "_section", "_key", "_part", "_before", "_size"))

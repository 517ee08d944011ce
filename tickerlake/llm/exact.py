"""Exact duplicates by a content sort.

Sampled splitters deal the texts to ranges of their opening characters, an external
sort puts equal texts next to each other, and whole neighbouring texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

# A text with more copies than this, and than a MOST_SPLIT-th of all rows, is sorted in
# several runs, so that one repeated in a third of all rows keeps many tasks busy. There
# are fewer than MOST_SPLIT such texts, whatever the corpus.
RUN_ROWS = 1024
MOST_SPLIT = 100_000
SPLITTER_CHARACTERS = 32


def exact_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id", keep: str = "min",
                     normalise: Column | None = None) -> DataFrame:
    """One row per document: its identifier, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their bytes are, after ``normalise`` (a column
    expression over ``docs``; by default the text as it is). Of each group the
    row with the smallest (``keep="min"``) or largest (``"max"``) identifier stays.
    The identifier is an integer. A null text counts as empty, so all null and empty
    texts form one group. Rows that repeat an identifier with the same text are all
    counted and one of them is kept; other columns are ignored.
    """
    best = {"min": F.min, "max": F.max}[keep]
    first = F.asc_nulls_last("id") if keep == "min" else F.desc_nulls_last("id")
    body = F.coalesce(F.col(text) if normalise is None else normalise, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), body.alias("body")).withColumn("rest", F.xxhash64("body"))
    run_rows = max(RUN_ROWS, docs.count() // MOST_SPLIT)
    large = written(rows.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > run_rows)
                    .select("rest", F.ceil(F.col("n") / run_rows).alias("runs")))
    run = F.coalesce(F.pmod(F.xxhash64("id"), F.col("runs")), F.lit(0))
    # The splitters use the opening and, where many texts begin alike, a hash of the
    # rest: short keys are all that the sampling sends to the Spark driver.
    dealt = rows.join(F.broadcast(large), "rest", "left").select(
        F.substring("body", 1, SPLITTER_CHARACTERS).alias("opening"), "rest", run.alias("run"),
        F.col("runs").isNotNull().alias("split"), "body", "id").repartitionByRange("opening", "rest", "run")
    neighbours = Window.partitionBy("opening", "rest", "run", "body")
    sorted_rows = written(dealt.select(
        "id", "split", F.sha2(F.col("body").cast("binary"), 256).alias("digest"),
        best("id").over(neighbours).alias("run_best"), F.count(F.lit(1)).over(neighbours).alias("run_size"),
        F.row_number().over(neighbours.orderBy(first)).alias("place")))
    # Neighbours settle all other groups; the runs of a split text are settled by their first rows.
    joined = sorted_rows.where("split and place = 1").groupBy("digest").agg(
        best("run_best").alias("all_best"), F.sum("run_size").alias("all_size"))
    return sorted_rows.join(F.broadcast(joined), "digest", "left") \
        .withColumn("keep_id", F.coalesce("all_best", "run_best")).select(
            F.col("id").alias(id_column), "keep_id", F.coalesce("all_size", "run_size").alias("group_size"),
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"))

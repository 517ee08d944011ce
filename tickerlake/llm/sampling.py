"""Fixed splits of labelled rows, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold, from 0, of a row by the CRC-32 of its identifier's text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, id_column: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all rows of a rarer one), chosen by a
    hash of the identifier, so that the same rows come out on every run.

    The labels are counted first; texts are read once, and only the chosen ones move.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(F.col(label).isNotNull() & (drawn < share))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", id_column: str = "doc_id",
                    per_label: int = 4000) -> DataFrame:
    """(id, text, label, weight) of about ``per_label`` labelled documents per label value.

    weight is how many labelled documents one of the sample stands for. The sampled
    labels are few by their bound, so they go to the documents, not the texts to them.
    Null labels and null texts are left out; a document labelled twice comes out once
    with its greatest label.
    """
    marked = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(label).alias("label")).where("label is not null")
    drawn = bounded_sample(marked, "id", "label", per_label)
    sizes = {r[0]: r[1] for r in marked.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for value, n in sizes.items():
        weight = F.when(F.col("label") == F.lit(value), F.lit(max(1.0, n / per_label))).otherwise(weight)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(drawn.withColumn("weight", weight)), "id")

"""Hard negatives: rows of another label whose vectors resemble an anchor's, but less than
a row of its own label does.

Vectors are rounded down to whole numbers and compared by inner product. Anchors go to
the tasks in parts of bounded size. There, rows lie in buckets of similar length, each with
its rows in order along every coordinate. A row that reaches the wanted inner product must
lie within a certain range along each of the anchor's largest coordinates. Rows outside one
of these ranges are left out, and all others are verified by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

# Numbers of anchor vectors that a task holds at once.
ANCHOR_NUMBERS = 1 << 22
# Rows in a bucket, anchors compared at once, and coordinates on which an anchor narrows a bucket.
BUCKET_ROWS = 4096
ANCHORS_AT_ONCE = 256
FOCUS = 4
# Allowance for rounding in lengths and ranges.
SLACK = 1e-6


class Bucket:
    """Rows of similar length with the order of their unit vectors along each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(lengths.max())
        self.units = vectors / np.maximum(lengths, SLACK)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def feasible(self, unit: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may have at least this cosine with a unit vector, by the ranges that its
        largest coordinates leave; None if even the narrowest range leaves a quarter or more."""
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        if not len(focus):
            return None
        own = unit[focus]
        apart = np.sqrt(np.maximum(1 - own ** 2, 0) * (1 - cosine ** 2))
        low = np.where(own <= -cosine, -1, own * cosine - apart) - SLACK
        high = np.where(own >= cosine, 1, own * cosine + apart) + SLACK
        begins = [np.searchsorted(self.sorted[:, f], x) for f, x in zip(focus, low)]
        ends = [np.searchsorted(self.sorted[:, f], x, side="right") for f, x in zip(focus, high)]
        least = int(np.argmin(np.subtract(ends, begins)))
        if 4 * (ends[least] - begins[least]) >= len(self.ids):
            return None
        rows = self.order[begins[least]:ends[least], focus[least]]
        found = self.units[rows][:, focus]
        return rows[((found >= low) & (found <= high)).all(axis=1)]


class Best:
    """For each anchor and band of scores, the best rows so far: greatest score first, then
    smallest identifier."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores = np.full((*low.shape, keep), -np.inf)
        self.ids = np.zeros((*low.shape, keep), np.int64)

    def least(self) -> np.ndarray:
        """The score from which on a row could still enter one of an anchor's bands."""
        wanted = np.maximum(self.low, self.scores[:, :, -1])
        return np.where(self.low <= self.high, wanted, np.inf).min(axis=1, initial=np.inf)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Enter rows; ``scores`` has a line per anchor, -inf for rows that do not count."""
        for band in range(self.low.shape[1]):
            low, high = self.low[anchors, band, None], self.high[anchors, band, None]
            both = np.concatenate([np.where((scores >= low) & (scores <= high), scores, -np.inf),
                                   self.scores[anchors, band]], axis=1)
            cut = -np.partition(-both, self.keep - 1, axis=1)[:, self.keep - 1, None]
            lines, places = np.nonzero((both >= cut) & (both > -np.inf))
            found = np.where(places < len(ids), ids[np.minimum(places, len(ids) - 1)],
                             self.ids[anchors[lines], band, np.maximum(places - len(ids), 0)])
            values = both[lines, places]
            order = np.lexsort((found, -values, lines))
            lines, found, values = lines[order], found[order], values[order]
            rank = np.arange(len(lines)) - np.searchsorted(lines, lines)
            top = rank < self.keep
            self.scores[anchors, band] = -np.inf
            self.scores[anchors[lines[top]], band, rank[top]] = values[top]
            self.ids[anchors[lines[top]], band, rank[top]] = found[top]


class Anchors:
    """Anchors with vectors of one size, and the best rows found for them so far.

    ``low`` and ``high`` have a row of bands per anchor. With ``same_label`` only rows of the
    anchor's label count, otherwise only those of others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 keep: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.same_label = ids, labels, vectors, same_label
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1)
        self.best = Best(low, high, keep)

    def compare(self, bucket: Bucket) -> None:
        """Enter the rows of a bucket that belong to the best of any anchor."""
        least = self.best.least()
        # Without length, or for a wanted score of 0 or less, no row can be left out.
        cosine = np.where(least > 0, least / (self.lengths * max(bucket.longest, SLACK)), 0)
        reached = cosine <= 1 + SLACK
        if self.same_label:
            reached &= np.isin(self.labels, bucket.labels)
        whole = []
        for anchor in np.flatnonzero(reached):
            if cosine[anchor] > 0:
                rows = bucket.feasible(self.vectors[anchor] / self.lengths[anchor], min(cosine[anchor], 1))
                if rows is not None:
                    self._verify(np.array([anchor]), bucket, rows)
                    continue
            whole.append(anchor)
        for i in range(0, len(whole), ANCHORS_AT_ONCE):
            self._verify(np.array(whole[i:i + ANCHORS_AT_ONCE]), bucket, np.arange(len(bucket.ids)))

    def _verify(self, anchors: np.ndarray, bucket: Bucket, rows: np.ndarray) -> None:
        if len(rows):
            scores = self.vectors[anchors] @ bucket.vectors[rows].T
            same = self.labels[anchors, None] == bucket.labels[rows]
            scores[(same != self.same_label) | (self.ids[anchors, None] == bucket.ids[rows])] = -np.inf
            self.best.add(anchors, scores, bucket.ids[rows])

    def found(self) -> pa.RecordBatch:
        """The lists as rows of FOUND."""
        anchor, band, place = np.nonzero(self.best.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(band, pa.int32()), pa.array(self.best.ids[anchor, band, place]),
             pa.array(self.best.scores[anchor, band, place].astype(np.int64))], ["anchor_id", "band", "id", "score"])


FOUND = "anchor_id long, band int, id long, score long"


def _vectors(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows whose vectors have the same size, by size: their places and vectors."""
    column = rows.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        yield int(size), places, flat[starts[places, None] + np.arange(size)]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Bucket]]:
    """The rows of a task in buckets, with their vectors' size; of each batch the longest first."""
    for batch in batches:
        ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        for size, places, vectors in _vectors(batch):
            lengths = np.linalg.norm(vectors, axis=1)
            order = np.argsort(-lengths, kind="stable")
            for i in range(0, len(order), BUCKET_ROWS):
                some = order[i:i + BUCKET_ROWS]
                yield size, Bucket(ids[places[some]], labels[places[some]], vectors[some], lengths[some])


def _best_rows(rows: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The first ``keep`` rows for each anchor (id, label, vector, low, high) and band, with
    their rank: greatest inner product first, then smallest identifier.

    Every part of the anchors is small enough to be sent to all tasks, and compared with all rows.
    """
    context = rows.sparkSession.sparkContext
    numbers = anchors.agg(F.sum(F.size("vector") + (2 + 2 * keep) * F.size("low"))).first()[0] or 0
    parts = numbers // ANCHOR_NUMBERS + 1
    found = []
    for part in range(parts):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        bands = [np.array(table.column(c).to_pylist(), float).reshape(len(ids), -1 if len(ids) else 1)
                 for c in ("low", "high")]
        sent = context.broadcast([(size, ids[at], labels[at], vectors, bands[0][at], bands[1][at])
                                  for size, at, vectors in _vectors(table)])

        def compare(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            by_size = {size: Anchors(*arrays, keep, same_label) for size, *arrays in sent.value}
            for size, bucket in _buckets(batches):
                if size in by_size:
                    by_size[size].compare(bucket)
            for some in by_size.values():
                yield some.found()

        found.append(written(rows.mapInArrow(compare, FOUND)))
        sent.destroy()
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", label: str = "label",
                   id_column: str = "vec_id", steps: int = 256, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Each component x counts as floor(``steps`` * x), and a score is the inner product of two
    vectors. Anchors are the rows for which ``is_anchor`` holds. For each of an anchor's first
    ``positives`` other rows of the same label come its first ``negatives`` rows of other
    labels whose score is ``low`` to ``high`` percent of the positive's; greatest score
    first, then smallest identifier. The result is exact.

    Rows without an identifier or label, without a vector, or with a null or infinite
    component or NaN take no part. Vectors of different sizes are not compared. Of anchors
    that repeat an identifier one counts, with the smallest label and vector; other repeated
    rows all count, but no row with the anchor's identifier. An empty table gives no rows.
    Identifier and label are integers, and scores are exact up to 2**53. Other columns are ignored.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
               F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("vector")]
    anchors = written(valid.where(is_anchor).select(*columns).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    whole = valid.select(*columns)
    anywhere = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    alike = written(_best_rows(whole, anywhere, positives, same_label=True).select(
        "anchor_id", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = alike.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("band", "positive_score"))).alias("found"))
    each = [F.get("found", F.lit(i)).getField("positive_score") for i in range(positives)]
    # An anchor with fewer positives has empty bands in their place.
    banded = anchors.join(scores, "id").select("id", "label", "vector", *[
        F.array(*[F.coalesce(percent * score / 100, F.lit(empty)) for score in each]).alias(name)
        for name, percent, empty in (("low", low, 1.0), ("high", high, 0.0))])
    apart = _best_rows(whole, written(banded), negatives, same_label=False)
    return apart.join(alike, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

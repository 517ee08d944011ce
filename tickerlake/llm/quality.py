"""Document quality from random-indexing word vectors and a two-layer network.

Every word has a fixed sparse random index vector; a word's own vector is the sum of
its neighbours' index vectors over the whole corpus. A document is the weighted mean
of its words' vectors. A small network scores it, and a temperature fitted on texts kept
apart makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Block, blocks, words

# Words share this many rows by their hash.
VOCABULARY = 1 << 13
DIMENSIONS = 64
NONZERO = 2
ROWS_A_PART = 1 << 9
HIDDEN = 32


class QualityModel(NamedTuple):
    """Word vectors, already weighted, the network's layers and the temperature."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float


def word_rows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each word's and mark's row in the vector table, and its text's row in the batch."""
    found = words(block, marks=True)
    return (found.hashes & np.uint64(VOCABULARY - 1)).astype(np.int64), found.rows


def corpus_vectors(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The summed neighbours' index vectors of each word row over all documents, and how
    often each occurs."""
    rng = np.random.default_rng(11)
    places = rng.integers(0, DIMENSIONS, (NONZERO, VOCABULARY))
    signs = rng.choice([-1.0, 1.0], (NONZERO, VOCABULARY))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(VOCABULARY * DIMENSIONS)
        seen = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows, texts = word_rows(block)
                seen += np.bincount(rows, minlength=VOCABULARY)
                beside = texts[1:] == texts[:-1]
                left, right = rows[:-1][beside], rows[1:][beside]
                for one, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        sums += np.bincount(one * DIMENSIONS + place[other], sign[other], len(sums))
        table = np.column_stack([sums.reshape(VOCABULARY, DIMENSIONS), seen]).astype(np.int64)
        for part in range(0, VOCABULARY, ROWS_A_PART):
            yield pa.RecordBatch.from_pydict({"part": [part], "sums": [table[part:part + ROWS_A_PART].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, some in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(some, np.int64)
        for part, total in totals.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "sums": [total.tobytes()]})

    kind = "part long, sums binary"
    parts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(gather, kind) \
        .repartition("part").mapInArrow(add, kind)
    table = np.zeros((VOCABULARY, DIMENSIONS + 1), np.int64)
    for part, sums in parts.collect():
        table[part:part + ROWS_A_PART] = np.frombuffer(sums, np.int64).reshape(-1, DIMENSIONS + 1)
    return table[:, :-1].astype(float), table[:, -1]


def weighted_vectors(sums: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Unit vectors without their common direction, frequent words weighing less."""
    unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    share = seen / max(1, seen.sum())
    centred = unit - share @ unit
    return (centred * (1e-3 / (1e-3 + share))[:, None]).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean of the words' vectors of each text; zeros for a text without words."""
    sums = np.zeros((len(column), vectors.shape[1]))
    counts = np.zeros(len(column))
    for block in blocks(column):
        rows, texts = word_rows(block)
        if len(rows):
            begins = np.flatnonzero(np.diff(texts, prepend=-1))
            sums[texts[begins]] += np.add.reduceat(vectors[rows], begins, axis=0)
            counts += np.bincount(texts, minlength=len(column))
    return sums / np.maximum(counts, 1)[:, None]


def network(layers: tuple[np.ndarray, ...], inputs: np.ndarray) -> np.ndarray:
    """Log-odds of label 1."""
    first, bias, second, offset = layers
    return np.maximum(inputs @ first + bias, 0) @ second + offset


def train(inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray, rounds: int = 3000) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows, and its temperature on the rest.
    ``vectors`` of the result is left empty."""
    rng = np.random.default_rng(3)
    scale = np.maximum(inputs.std(axis=0), 1e-9)
    apart = rng.random(len(inputs)) < 0.2
    x, y, w = (inputs / scale)[~apart], targets[~apart], weights[~apart] / max(weights[~apart].sum(), 1e-9)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(())]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, rounds + 1):
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        slope = w * (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y)
        back = np.outer(slope, layers[2]) * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * layers[2], slope.sum()]
        for i, g in enumerate(slopes):
            m, v = moments[i]
            m, v = moments[i] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            layers[i] = layers[i] - 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    layers[0] = layers[0] / scale[:, None]
    odds, y, w = network(layers, inputs[apart]), targets[apart], weights[apart]
    sign = np.where(y == 1, -1, 1)
    temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: float(w @ np.logaddexp(0, sign * odds / t)))
    return QualityModel(np.empty(0), tuple(layers), float(temperature))


def fit_quality(docs: DataFrame, sample: DataFrame, text: str = "text") -> QualityModel:
    """Word vectors from all of ``docs``, the network from ``sample`` (text, label 0 or 1,
    weight), which the caller bounds. With one label only, every score is near it."""
    vectors = weighted_vectors(*corpus_vectors(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pooled(batch.column("text"), shared.value).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in found], pa.binary()), batch.column("label"), batch.column("weight")],
                ["vector", "label", "weight"])

    rows = sample.select("text", F.col("label").cast("double").alias("label"), "weight") \
        .mapInArrow(pool, "vector binary, label double, weight double").collect()
    rows.sort()
    inputs = np.frombuffer(b"".join(r["vector"] for r in rows), np.float32).reshape(-1, DIMENSIONS).astype(float)
    fitted = train(inputs, np.array([r["label"] for r in rows]), np.array([r["weight"] for r in rows])) \
        if rows else QualityModel(vectors, (np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.zeros(())), 1.0)
    return fitted._replace(vectors=vectors)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its identifier and score, the probability of label 1.

    Null and empty texts are scored as texts without words; a model without labelled
    examples gives 0.5. Repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, layers, temperature = shared.value
        for batch in batches:
            odds = network(layers, pooled(batch.column("text"), vectors)) / temperature
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], [batch.schema.names[0], "score"])

    rows = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")

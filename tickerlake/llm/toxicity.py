"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Every word and word opening of the labelled examples is a term. Its TF-IDF value grows
with how clearly the examples that hold it are toxic or not, and is never less than
plain TF-IDF. Each text meets every example: the commonest terms in a matrix product,
the others over an inverted index. The nearest examples vote by their cosine, and they
are the evidence for the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import blocks, flat_text, mixed, words
from .storage import written

# Characters of a word's opening, which stands for its inflected forms.
OPENING = 4
# Terms multiplied as a matrix; the others have short postings.
COMMON = 2048
# Bytes of text compared with the examples at once.
PART_BYTES = 1 << 20


class ExampleIndex(NamedTuple):
    """Labelled examples, with their TF-IDF values by term.

    ``common`` numbers the terms that have a row in ``matrix`` (-1: none). The values of
    any other term t are ``values[starts[t]:starts[t + 1]]``, for the examples ``places``.
    """

    ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray
    common: np.ndarray
    matrix: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray
    idf: np.ndarray
    plain_score: float


class Profile(NamedTuple):
    """How often each text holds each term, in order of texts and terms."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words and word openings of a column, with each one's text."""
    for block in blocks(column):
        whole = words(block)
        yield whole.hashes, whole.rows
        yield mixed(words(block, opening=OPENING).hashes + np.uint64(1)), whole.rows


def text_parts(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of about PART_BYTES together, with the row of the first."""
    _, ends = flat_text(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PART_BYTES, side="right")) - 1)
        yield first, column.slice(first, last - first)
        first = last


def profile(column: pa.Array, vocabulary: np.ndarray) -> Profile:
    """The terms of the sorted ``vocabulary`` that the texts of a column hold."""
    size, keys = max(1, len(vocabulary)), [np.empty(0, np.int64)]
    for hashes, rows in term_hashes(column):
        if len(vocabulary):
            # In order, the searches stay close to each other in memory.
            order = np.argsort(hashes)
            hashes = hashes[order]
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            keys.append(rows[order[known]] * size + at[known])
    held, counts = np.unique(np.concatenate(keys), return_counts=True)
    return Profile(*np.divmod(held, size), counts)


def document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of texts in ``docs`` (text), and how many of them hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The place after the last term counts the texts.
        held = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            held[-1] += batch.num_rows
            for _, part in text_parts(batch.column("text")):
                held[:-1] += np.bincount(profile(part, shared.value).terms, minlength=len(shared.value))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    found = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary) + 1, np.int64)
    held[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(held[-1]), held[:-1]


def tellingness(toxic: np.ndarray, clean: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """1 and more for each term: 1 plus the square of its log odds between toxic and clean
    texts in standard errors, from how many of each hold it."""
    odds = np.log((toxic + 0.5) / (texts[0] + 1)) - np.log((clean + 0.5) / (texts[1] + 1))
    return 1 + odds ** 2 / (1 / (toxic + 0.5) + 1 / (clean + 0.5))


def unit_vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of a text's terms, of length 1 together."""
    values = (1 + np.log(counts)) * idf[terms]
    return values / max(np.linalg.norm(values), 1e-12)


def index_examples(examples: list[tuple[object, np.ndarray, np.ndarray, int, float]], idf: np.ndarray) -> ExampleIndex:
    """Index (id, terms, counts, label, weight) rows. Their share of toxic ones becomes the
    score of texts without a term."""
    examples = sorted(examples, key=lambda e: str(e[0]))
    ids = np.empty(len(examples), object)
    ids[:] = [e[0] for e in examples]
    toxic, weights = (np.array([e[i] for e in examples], float) for i in (3, 4))
    terms = np.concatenate([np.empty(0, int), *(e[1] for e in examples)])
    values = np.concatenate([np.empty(0), *(unit_vector(e[1], e[2], idf) for e in examples)])
    places = np.repeat(np.arange(len(examples), dtype=np.int32), [len(e[1]) for e in examples])
    held = np.bincount(terms, minlength=len(idf))
    chosen = np.argsort(-held, kind="stable")[:COMMON]
    common = np.full(len(idf), -1)
    common[chosen] = np.arange(len(chosen))
    matrix = np.zeros((len(chosen), len(examples)), np.float32)
    often = common[terms] >= 0
    matrix[common[terms[often]], places[often]] = values[often]
    terms, values, places = terms[~often], values[~often], places[~often]
    order = np.argsort(terms, kind="stable")
    starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
    return ExampleIndex(ids, toxic, weights, common, matrix, starts, places[order], values[order].astype(np.float32), idf,
                        float((weights @ toxic + 0.5) / (weights.sum() + 1)))


def all_cosines(index: ExampleIndex, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """The cosine of each of ``texts`` texts with each example, from the texts' values by
    row and term."""
    often = index.common[terms] >= 0
    dense = np.zeros((texts, len(index.matrix)), np.float32)
    dense[rows[often], index.common[terms[often]]] = values[often]
    cosines = dense @ index.matrix
    terms, values = terms[~often], values[~often].astype(np.float32)
    begins, lengths = index.starts[terms], index.starts[terms + 1] - index.starts[terms]
    ends = np.searchsorted(rows[~often], np.arange(texts + 1))
    # One text at a time, so that its sums stay in a core's cache.
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        n = lengths[a:b]
        at = np.arange(n.sum()) + np.repeat(begins[a:b] - np.cumsum(n) + n, n)
        cosines[i] += np.bincount(index.places[at], np.repeat(values[a:b], n) * index.values[at], len(index.ids))
    return cosines


def greatest(cosines: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` greatest cosines above 0; equal ones in order."""
    least = np.partition(cosines, -k)[-k] - 1e-6 if len(cosines) > k else 0.0
    some = np.flatnonzero((cosines >= least) & (cosines > 0))
    return some[np.lexsort((some, -np.round(cosines[some], 6)))[:k]]


def nearest(index: ExampleIndex, terms: np.ndarray, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples of greatest cosine above 0 to one text, and their cosines."""
    cosines = all_cosines(index, np.zeros(len(terms), int), terms, vector, 1)[0]
    found = greatest(cosines, k)
    return found, cosines[found]


def learn_examples(docs: DataFrame, sample: DataFrame) -> tuple[np.ndarray, ExampleIndex]:
    """The sorted term hashes of ``sample`` (id, text, label, weight), and its index with
    the term frequencies of ``docs`` (text)."""
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *(
                    h for h, _ in term_hashes(batch.column("text").slice(i, 1)))]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, 1) for c in ("id", "label", "weight", "digest")),
                     pa.array([found.view(np.int64)], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int32()))],
                    ["id", "label", "weight", "digest", "terms", "counts"])

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.select("id", F.col("label").cast("int").alias("label"), "weight", "text", F.xxhash64("text").alias("digest")) \
        .mapInArrow(terms_of, f"id {kind}, label int, weight double, digest long, terms array<long>, counts array<int>") \
        .dropDuplicates(["id", "digest"]).toArrow().combine_chunks()
    hashes = [t.values.to_numpy().view(np.uint64) for t in rows["terms"]]
    vocabulary, which = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_inverse=True)
    terms = np.split(which, np.cumsum([len(h) for h in hashes]))[:len(hashes)]
    labels = rows["label"].to_numpy()
    # Copies of one text would make each of its words look telling.
    first = np.unique(rows["digest"].to_numpy(), return_index=True)[1]
    held = [np.bincount(np.concatenate([np.empty(0, int), *(terms[i] for i in first if labels[i] == y)]),
                        minlength=len(vocabulary)) for y in (1, 0)]
    total, frequency = document_counts(docs, vocabulary)
    idf = (np.log((total + 1) / (frequency + 1)) + 1) * tellingness(
        *held, (int((labels[first] == 1).sum()), int((labels[first] == 0).sum())))
    return vocabulary, index_examples(
        [(i, t, c.values.to_numpy(), y, w) for i, t, c, y, w in zip(
            rows["id"].to_pylist(), terms, rows["counts"], labels, rows["weight"].to_pylist())], idf)


def score_toxicity(docs: DataFrame, sample: DataFrame, text: str = "text", id_column: str = "doc_id",
                   neighbours: int = 15) -> DataFrame:
    """One row per document: its identifier, score and evidence.

    ``sample`` (id, text, label 0 or 1, weight) holds the labelled examples, whose
    number the caller bounds. Term frequencies come from all of ``docs``. Terms that no
    example holds would make all cosines of a text smaller alike, so they do not count.
    score is the neighbours' vote, weighted by cosine and by the documents each stands
    for, drawn slightly towards the share of toxic texts among all; texts without a term
    (null and empty ones too) get that share. evidence lists the identifiers of up to
    three nearest examples. Repeated rows get equal results; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(
        learn_examples(rows.select("text"), written(sample.select("id", "text", "label", "weight"))))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, index = shared.value
        for batch in batches:
            for first, part in text_parts(batch.column("text")):
                held = profile(part, vocabulary)
                values = (1 + np.log(held.counts)) * index.idf[held.terms]
                values /= np.sqrt(np.bincount(held.rows, values ** 2, len(part)))[held.rows]
                scores, evidence = [], []
                for cosines in all_cosines(index, held.rows, held.terms, values, len(part)):
                    found = greatest(cosines, neighbours)
                    votes = cosines[found] * index.weights[found]
                    scores.append((votes @ index.toxic[found] + 0.1 * index.plain_score) / (votes.sum() + 0.1))
                    evidence.append(index.ids[found[:3]].tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)), pa.array(scores, pa.float64()),
                     pa.array(evidence, pa.list_(batch.schema.field("id").type))], ["id", "score", "evidence"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(vote, f"id {kind}, score double, evidence array<{kind}>").withColumnRenamed("id", id_column)

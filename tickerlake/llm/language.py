"""Language identification with bit-sliced Bloom filters over n-grams.

One table of slots holds a bit per language. An n-gram of five bytes is hashed to
two slots; the AND of their bits names every language whose sample holds the
n-gram. A text's language is the one that holds the largest share of its
n-grams, after the share that a filter as full as this one would match by
chance has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER_CASE, Block, blocks, mixed
from .sampling import bounded_sample

GRAM = 5
SLOTS = 1 << 20
HASHES = 2
UNKNOWN = "und"


class LanguageFilters(NamedTuple):
    """The languages in bit order; ``bits[w, s]`` holds the bits of languages 64 w to
    64 w + 63 at slot s; ``chance`` is each filter's share of false matches."""

    languages: list[str]
    bits: np.ndarray
    chance: np.ndarray


def gram_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The slots of each n-gram (one row per hash function), and each text's first
    n-gram. Runs of white space count as one space; a text's end is padded with
    spaces, so that short texts have n-grams too."""
    data = LOWER_CASE[block.data]
    data = np.where(data <= 0x20, np.uint8(0x20), data)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    keep[block.starts] = True
    at = np.concatenate([[0], np.cumsum(keep)])[block.starts] + (GRAM - 1) * np.arange(len(block.starts))
    padded = np.full(int(keep.sum()) + (GRAM - 1) * len(block.starts), 0x20, np.uint8)
    lengths = np.diff(np.append(at, len(padded))) - (GRAM - 1)
    places = np.arange(int(keep.sum())) + np.repeat((GRAM - 1) * np.arange(len(at)), lengths)
    padded[places] = data[keep]
    codes = np.zeros(len(padded), np.uint64)
    for i in range(GRAM):
        codes[:len(padded) - i] |= padded[i:].astype(np.uint64) << np.uint64(8 * i)
    h = mixed(codes[places] * np.uint64(0x9E3779B97F4A7C15))
    starts = at - (GRAM - 1) * np.arange(len(at))
    step = np.uint64(SLOTS.bit_length() - 1)
    return np.stack([(h >> (step * np.uint64(i))) & np.uint64(SLOTS - 1) for i in range(HASHES)]).astype(np.int64), starts


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
                  per_language: int = 1000, least: int = 3) -> LanguageFilters:
    """Fill the filters from a sample of about ``per_language`` texts of each language.

    A slot's bit is set when at least ``least`` n-grams of the language fall on it,
    which keeps stray foreign words out. Rows without a text or a language are
    left out. Without any labelled row no language is known.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = bounded_sample(rows.where(F.col("text").isNotNull()), "id", "lang", per_language)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                slots, starts = gram_slots(block)
                spoken = np.array([names[r] for r in block.rows.tolist()], object)
                of_gram = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, slots.shape[1])))
                for name in dict.fromkeys(spoken):
                    some = slots[:, (spoken == name)[of_gram]].ravel()
                    counts[name] = counts.get(name, 0) + np.bincount(some, minlength=SLOTS)
        for name, table in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "bits": [np.packbits(table >= least).tobytes()]})

    filled = sample.select("lang", "text").repartition("lang").mapInArrow(fill, "lang string, bits binary")
    found = sorted((r["lang"], bytes(r["bits"])) for r in filled.collect())
    planes = np.array([np.unpackbits(np.frombuffer(b, np.uint8)) for _, b in found], np.uint64).reshape(-1, SLOTS)
    bits = np.zeros(((len(found) + 63) // 64, SLOTS), np.uint64)
    for i, plane in enumerate(planes):
        bits[i // 64] |= plane << np.uint64(i % 64)
    return LanguageFilters([name for name, _ in found], bits, planes.mean(axis=1) ** HASHES if found else np.zeros(0))


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text",
                       id_column: str = "doc_id") -> DataFrame:
    """One row per document: its identifier, lang_pred and score.

    score is the corrected share of the text's n-grams that the language's filter
    holds, 0 to 1. A null text, or one without a letter, gives ``und`` and 0, as
    does every text when no language is known. Ties go to the first language by
    name. Repeated rows are judged each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, bits, chance = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            held = np.zeros((batch.num_rows, len(languages)))
            grams = np.zeros(batch.num_rows)
            for block in blocks(batch.column("text")):
                slots, starts = gram_slots(block)
                grams[block.rows] += np.diff(np.append(starts, slots.shape[1]))
                for w, table in enumerate(bits):
                    found = table[slots[0]]
                    for more in slots[1:]:
                        found &= table[more]
                    for i in range(64 * w, min(64 * w + 64, len(languages))):
                        one = ((found >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64)
                        held[block.rows, i] += np.add.reduceat(one, starts)
            share = np.clip((held / np.maximum(grams, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
            known = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(languages)
            best = share.argmax(axis=1) if languages else np.zeros(batch.num_rows, int)
            score = np.where(known, share[np.arange(len(best)), best] if languages else 0.0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(known, best, len(languages))], pa.string()),
                 pa.array(score, pa.float64())], [batch.schema.names[0], "lang_pred", "score"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{id_column}` {kind}, lang_pred string, score double")

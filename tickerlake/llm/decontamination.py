"""Benchmark items that documents repeat, word for word or with some edits.

A random walk (the CGK embedding) reads each window of words into a sequence in which
an edit changes only a few places, so edit distance becomes Hamming distance. Samples
of the places then make hash keys: a window of an item and one of a document with few
edits between them share one of the keys with the wanted probability. Pairs that do
are confirmed by their exact edit distance.

Items too short for any edit are looked for whole, at every word. In scripts written
without spaces each character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import BYTE_KINDS, LOWER_CASE, MARK, WORD, Block, Words, blocks, mixed, run_hashes
from .storage import written

# One edit is too many for items of fewer words, at the usual similarity.
LEAST_EDITED_WORDS = 5
# Places in a sample, and the share of places that survive the edits allowed.
SAMPLED, SURVIVING = 6, 0.6
# The filter that keeps document windows without a counterpart from moving looks at this
# many bits for a key. It has so many bits for each key of the benchmark, within these
# bounds (as powers of two); beyond the last, more windows move, but none is lost.
FILTER_PROBES, BITS_PER_KEY, LEAST_BITS, MOST_BITS = 4, 32, 20, 31
# Windows hashed at a time, so that their keys stay in a core's cache.
WINDOWS_AT_ONCE = 4096
BYTE_VALUES = np.where(BYTE_KINDS == WORD, np.random.default_rng(577).integers(1, 1 << 63, 256, np.uint64)[LOWER_CASE], 0)
# Thai and Lao, Burmese, Khmer, kana and ideographs, compatibility ideographs.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF), (0xF900, 0xFAFF)]
# General, ideographic and full-width punctuation.
PUNCTUATION = [(0x2000, 0x206F), (0x3000, 0x303F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
ALONE, GAP = 1, 2


def character_roles() -> np.ndarray:
    """ALONE for characters that are words of their own, GAP for punctuation, else 0, by code point."""
    roles = np.zeros(1 << 16, np.uint8)
    for role, ranges in ((ALONE, UNSPACED), (GAP, PUNCTUATION)):
        for first, last in ranges:
            roles[first:last + 1] = role
    return roles


ROLES = character_roles()


def words(block: Block) -> Words:
    """The words of a block in order: runs of letters and digits, and single characters of
    scripts without spaces."""
    data, kinds, values = block.data, BYTE_KINDS[block.data], BYTE_VALUES[block.data]
    fresh = np.zeros(len(data) + 4, bool)
    # Characters of three and four bytes.
    wide = np.flatnonzero(data[:-2] >= 0xE0)
    lead, second, third = (data[wide + i].astype(np.int64) for i in range(3))
    roles = ROLES[(lead & 15) << 12 | (second & 63) << 6 | third & 63]
    roles[lead >= 0xF0] = 0
    roles[(lead == 0xF0) & (second >= 0xA0)] = ALONE
    gaps = (wide[roles == GAP][:, None] + np.arange(3)).ravel()
    kinds[gaps], values[gaps] = MARK, 0
    alone = roles == ALONE
    fresh[wide[alone]] = fresh[wide[alone] + 3 + (lead[alone] >= 0xF0)] = True
    fresh = fresh[:len(data)]
    fresh[:1] = True
    fresh[1:] |= kinds[1:] != kinds[:-1]
    fresh[block.starts] = True
    starts = np.flatnonzero(fresh & (kinds == WORD))
    rows = block.rows[np.searchsorted(block.starts, starts, side="right") - 1]
    return Words(run_hashes(data, starts, values), rows, starts)


def text_words(text: bytes) -> Words:
    """The words of one text."""
    return words(Block(np.frombuffer(text, np.uint8), np.zeros(min(len(text), 1), np.int64), np.zeros(1, np.int64)))


def window_size(item_words: int) -> int:
    """The power of two such that windows set half their size apart put at least one
    window wholly inside any passage of ``item_words`` words."""
    return 1 << (int((item_words + 1) / 1.5).bit_length() - 1)


def repeats_for(recall: float) -> int:
    """Samples needed for a pair of windows to share one with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - SURVIVING ** SAMPLED))


@lru_cache
def random_walk(size: int, repeats: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The walk over windows of ``size`` symbols: each step's random bits, the samples that
    take the step's place, and each sample's first key."""
    rng = np.random.default_rng(size)
    turns = rng.integers(1, 1 << 63, 2 * size, np.uint64) * np.uint64(2) + np.uint64(1)
    sampled = np.stack([rng.choice(2 * size, SAMPLED, replace=False) for _ in range(repeats)])
    takers = [np.flatnonzero((sampled == step).any(axis=1)) for step in range(2 * size)]
    return turns, takers, mixed(np.arange(1, repeats + 1, dtype=np.uint64) * np.uint64(size))


def window_keys(symbols: np.ndarray, starts: np.ndarray, size: int, repeats: int) -> np.ndarray:
    """``repeats`` hash keys for each window of ``size`` symbols, one row per repeat.

    At each step the walk writes the symbol it stands on and, by a random bit of the
    step and the symbol, stays or moves on; past the window it writes zeros.
    """
    turns, takers, first = random_walk(size, repeats)
    keys = np.repeat(first[:, None], len(starts), axis=1)
    at, ends = starts.copy(), starts + size
    low = int(starts.min(initial=len(symbols)))
    padded = np.append(symbols[low:int(ends.max(initial=low))], np.uint64(0))
    at -= low
    ends -= low
    for turn, samples in zip(turns, takers):
        here = padded[np.minimum(at, len(padded) - 1)]
        here[at >= ends] = 0
        # Odd random factors tell the places of a sample apart.
        here *= turn
        for r in samples:
            keys[r] += here
        at += (here >> np.uint64(63)).astype(np.int64)
    return mixed(keys)


def sequence_keys(symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One key for each sequence of ``size`` symbols, as a single row."""
    keys = np.full(len(starts), size, np.uint64)
    for step in range(size):
        keys = mixed((keys ^ symbols[starts + step]) * np.uint64(0x9E3779B97F4A7C15))
    return keys[None]


def filter_bits(keys: int) -> int:
    """Bits of the filter for so many keys: a power of two."""
    return 1 << min(max((keys * BITS_PER_KEY).bit_length(), LEAST_BITS), MOST_BITS)


def in_filter(kept: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter holds each key; few that were never put in seem to be there."""
    last = np.uint64(8 * len(kept) - 1)
    hit = np.ones(keys.shape, bool)
    for probe in range(FILTER_PROBES):
        left = keys[hit]
        slots = (left >> np.uint64(32)) + np.uint64(probe) * (left & np.uint64(0xFFFFFFFF) | np.uint64(1)) & last
        hit[hit] = kept[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
    return hit


def key_filter(keyed: DataFrame, bits: int) -> np.ndarray:
    """The filter over a column ``key``, built in parts by Spark."""
    high, low = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(0xFFFFFFFF).bitwiseOR(F.lit(1))
    slots = keyed.select(F.explode(F.array(*[(high + probe * low).bitwiseAND(bits - 1) + 1
                                             for probe in range(FILTER_PROBES)])).alias("slot"))
    kept = np.zeros(bits // 8, np.uint8)
    for part, found in slots.groupBy(F.bitmap_bucket_number("slot")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).toLocalIterator():
        kept[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return kept


def text_windows(word_rows: np.ndarray, size: int, apart: int) -> np.ndarray:
    """First words of the windows that lie ``apart`` words from each other in each text."""
    begins = np.flatnonzero(np.diff(word_rows, prepend=-1))
    counts = np.maximum((np.diff(np.append(begins, len(word_rows))) - size) // apart + 1, 0)
    return np.repeat(begins - apart * (np.cumsum(counts) - counts), counts) + apart * np.arange(int(counts.sum()))


def passage_distance(item: list, passage: list) -> tuple[int, int]:
    """The least number of words to insert, delete or replace between ``item`` and any
    part of ``passage``, and where that part ends. Bits of one number hold a column
    of the distance table (Myers)."""
    full = (1 << len(item)) - 1
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(passage, 1):
        same = places.get(word, 0)
        flat = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(flat | up) & full, up & flat
        distance += (more >> len(item) - 1 & 1) - (less >> len(item) - 1 & 1)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(flat | more) & full, more & flat
        best = min(best, (distance, end))
    return best


def _reach(item_bytes: int) -> int:
    return 3 * item_bytes // 2


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id",
                       item_text: str = "text", item_column: str = "item_id", similarity: float = 0.8,
                       recall: float = 0.95, least_words: int = 2) -> DataFrame:
    """One row per document and benchmark item that it repeats.

    Columns: the document's and the item's identifiers, edits (the least number of
    word edits between the item and a passage of the document), similarity (1 less
    edits by the item's words, at least ``similarity``) and the passage up to its end.
    Case and punctuation do not count. Items under five words must be repeated word for
    word, and those under ``least_words`` (an answer such as "yes" is in every other
    document) match nothing, nor do null and empty texts; repeated rows of a document come out once; an empty table on
    either side gives no rows; other columns are ignored.
    """
    repeats = repeats_for(recall)
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("item_text")) \
        .where("item_text is not null").distinct()
    item_type = items.schema["item"].dataType.simpleString()
    doc_type = docs.schema[id_column].dataType.simpleString()

    def item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for block in blocks(batch.column("item_text").slice(i, 1), 1 << 40):
                    found = words(block).hashes
                    if len(found) < least_words:
                        continue
                    if whole := len(found) < LEAST_EDITED_WORDS:
                        size = len(found)
                        keys = sequence_keys(found, np.zeros(1, np.int64), size)[0]
                    else:
                        size = window_size(len(found))
                        keys = np.unique(window_keys(found, np.arange(len(found) - size + 1), size, repeats))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(batch.column("item").slice(i, 1).to_pylist() * len(keys), batch.schema.field("item").type),
                         pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size)),
                         pa.array(np.full(len(keys), whole)), pa.array(np.full(len(keys), len(block.data)))],
                        ["item", "key", "size", "whole", "bytes"])

    keyed = items.mapInArrow(item_keys, f"item {item_type}, key long, size long, whole boolean, bytes long")
    keyed = written(keyed)
    sizes = keyed.groupBy("size", "whole").agg(F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("keys")).collect()
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(keyed, filter_bits(sum(r["keys"] for r in sizes))))
    # A window of an item lies in a passage that ends within this many bytes of it.
    reach = _reach(max((r["bytes"] for r in sizes), default=0))
    windows = sorted((r["size"], r["whole"]) for r in sizes)

    def doc_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        for batch in batches:
            for block in blocks(batch.column("text"), overlap=2 * reach):
                found = words(block)
                ends = np.append(block.starts[1:], len(block.data))
                parts = ((size, whole, begins[i:i + WINDOWS_AT_ONCE]) for size, whole in windows
                         for begins in [text_windows(found.rows, size, 1 if whole else size // 2)]
                         for i in range(0, len(begins), WINDOWS_AT_ONCE))
                for size, whole, starts in parts:
                    keys = sequence_keys(found.hashes, starts, size) if whole else \
                        window_keys(found.hashes, starts, size, repeats)
                    hit = in_filter(kept, keys)
                    if whole:  # One place of each text is enough.
                        places = np.flatnonzero(hit[0])
                        _, first = np.unique(np.stack([keys[0, places], found.rows[starts[places]].astype(np.uint64)]),
                                             axis=1, return_index=True)
                        hit[0] = False
                        hit[0, places[first]] = True
                    where = np.flatnonzero(hit.any(axis=0))
                    if not len(where):
                        continue
                    at = found.starts[starts[where]]
                    text_of = np.searchsorted(block.starts, at, side="right") - 1
                    begins = np.maximum(at - reach, block.starts[text_of])
                    around = [block.data[a:b].tobytes() for a, b in zip(begins, np.minimum(at + reach, ends[text_of]))]
                    ids = batch.column("id").take(pa.array(block.rows[text_of]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([keys[hit[:, w], w].view(np.int64) for w in where], pa.list_(pa.int64())),
                         pa.array(at - begins), pa.array(around, pa.binary())], ["id", "keys", "at", "around"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    met = rows.mapInArrow(doc_keys, f"id {doc_type}, keys array<long>, at long, around binary") \
        .select("id", "at", "around", F.explode("keys").alias("key"))
    pairs = met.join(keyed.select("item", "key").distinct(), "key").select("id", "item", "at", "around").distinct() \
        .join(items, "item")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, shares, passages = [], [], []
            for item, at, around in zip(*(batch.column(c).to_pylist() for c in ("item_text", "at", "around"))):
                item = item.encode()
                wanted, near = text_words(item).hashes.tolist(), _reach(len(item))
                around = around[max(0, at - near):at + near]
                found = text_words(around)
                distance, end = passage_distance(wanted, found.hashes.tolist())
                edits.append(distance)
                shares.append(1 - distance / len(wanted))
                cuts = [*found.starts.tolist(), len(around)]
                passages.append(around[cuts[max(0, end - len(wanted))]:cuts[end]].decode(errors="ignore").rstrip() if end else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("item"), pa.array(edits, pa.int64()), pa.array(shares, pa.float64()),
                 pa.array(passages, pa.string())], ["id", "item", "edits", "similarity", "passage"])

    confirmed = pairs.select("id", "item", "item_text", "at", "around").mapInArrow(
        confirm, f"id {doc_type}, item {item_type}, edits long, similarity double, passage string")
    return confirmed.where(F.col("similarity") >= similarity).groupBy("id", "item") \
        .agg(F.min(F.struct("edits", "similarity", "passage")).alias("best")) \
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.*")

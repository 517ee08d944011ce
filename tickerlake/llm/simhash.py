"""Near-duplicates by SimHash fingerprints compared exactly, tile by tile.

Fingerprints that differ in at most ``radius`` bits agree wholly on one of any
radius + 1 separate groups of bits. Each such group deals the distinct fingerprints
to tiles, so every close pair meets in some tile. A tile compares all its
fingerprints by exclusive-or and bit counts, leaving out the parts whose population
counts already differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import written

SEED = 42
# Fingerprints in a tile on average; one with more than LARGEST_TILE is divided.
TILE = 4096
LARGEST_TILE = 8 * TILE
# Rows and columns of one exclusive-or table.
SIDE = 1024
PIECE_BYTES = 1 << 22
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def _word_pieces(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """The words of a text, by pieces of a few megabytes that each begin with the last
    words before them, so that every shingle lies in one piece. Only a text with fewer
    words than a shingle gives a shorter piece."""
    begin, words, whole = 0, [], False
    while begin < len(text):
        end = begin + PIECE_BYTES
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        words += text[begin:end].split()
        if len(words) >= shingle_words:
            yield words
            words, whole = words[len(words) - shingle_words + 1:], True
        begin = end
    if words and not whole:
        yield words


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """64-bit SimHash: a bit is set if it is set in over half the shingles' XXH64.

    ASCII letters are lower-cased and words are split at ASCII white space. Fewer
    words than a shingle make one shingle; no word gives 0.
    """
    ones, total = np.zeros(64, np.int64), 0
    for words in _word_pieces(text.lower(), shingle_words):
        joined = b" ".join(words)
        ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
        starts = [0, *[e + 1 for e in ends[:-1]]]
        hashed = xxhash.xxh64_intdigest
        found = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:])]
                         or [hashed(joined, SEED)], "<u8")
        for i, lane in enumerate(found.view(np.uint8).reshape(-1, 8).T):
            ones[8 * i:8 * i + 8] += np.bincount(lane, minlength=256) @ BITS_OF_BYTE
        total += len(found)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """(id, print) for each row; print is the fingerprint's bits as a signed long."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column("body")),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def tile_masks(radius: int, rows: int) -> list[int]:
    """Bit masks such that two 64-bit numbers within ``radius`` bits agree under at
    least one, while random numbers share a tile with about TILE others."""
    bits = max(0, ceil(log2(max(1, rows) / TILE)))
    if not bits:
        return [0]
    agree = next((m for m in range(1, 64 - radius) if 64 // (radius + m) * m >= bits), 64 - radius)
    width = min(64 // (radius + agree), ceil(bits / agree))
    groups = [((1 << width) - 1) << (width * i) for i in range(radius + agree)]
    return [sum(some) for some in combinations(groups, agree)]


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked places one label: the smallest of their labels."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        labels[np.maximum(a, b)] = np.minimum(a, b)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """A label per fingerprint, equal for those that chains of close pairs connect.

    Labels are places in ``prints``, the smallest of each group.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    sorted_prints = prints[order]
    counts = np.bitwise_count(sorted_prints).astype(int)
    labels = np.arange(len(prints))
    for i in range(0, len(prints), SIDE):
        rows = sorted_prints[i:i + SIDE]
        highest = counts[min(i + SIDE, len(prints)) - 1] + radius
        for j in range(i, len(prints), SIDE):
            if counts[j] > highest:
                break
            near = np.bitwise_count(rows[:, None] ^ sorted_prints[None, j:j + SIDE]) <= radius
            left, right = np.nonzero(near)
            labels = join_labels(labels, left + i, right + j)
    smallest = np.full(len(prints), len(prints))
    np.minimum.at(smallest, labels, order)
    found = np.empty(len(prints), int)
    found[order] = smallest[labels]
    return found


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """(node, other) links that connect all fingerprints within ``radius`` bits.

    ``distinct`` holds each fingerprint once (print, node). A tile returns fewer links
    than it has fingerprints, however many pairs are close.
    """
    masks = tile_masks(radius, distinct.count())
    dealt = distinct.select("node", "print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(
            F.lit(m - (1 << 64) if m >> 63 else m).cast("long")).alias("bits")) for i, m in enumerate(masks)])).alias("tile"))
    crowded = dealt.groupBy("tile").count().where(F.col("count") > LARGEST_TILE) \
        .select("tile", F.ceil(F.col("count") / LARGEST_TILE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    # Two parts of a crowded tile meet in a cell of their own.
    cells = dealt.join(crowded, "tile", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("own", own).withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("node", "print", "tile", F.least("own", "mate").alias("low"), F.greatest("own", "mate").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        groups = close_groups(table.column("print").to_numpy().view(np.uint64), radius)
        # All links of a group lead to its smallest node, whichever tile found it.
        root = nodes.copy()
        np.minimum.at(root, groups, nodes)
        root = root[groups]
        return pa.table({"node": nodes[nodes != root], "other": root[nodes != root]})

    return cells.groupBy("tile", "low", "high").applyInArrow(compare, "node long, other long")


def near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """One row per document: its identifier, fingerprint and component_id.

    component_id is the smallest identifier that chains of fingerprints within
    ``radius`` bits reach, the row itself included. The identifier is an integer.
    Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Rows without an identifier link nothing. Repeated rows come out as often as they went in; other columns are ignored.
    """
    prints = written(fingerprints(docs, text, id_column, shingle_words))
    distinct = written(prints.groupBy("print").agg(F.min("id").cast("long").alias("node")))
    found = connected_components(close_links(distinct.where("node is not null"), radius))
    classes = distinct.join(found, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

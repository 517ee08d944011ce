"""Sets of word n-grams as sorted 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z in lower case. An n-gram
is ``size`` words in a row; a text with fewer words is one n-gram, and a text without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .arrays import LOWER_CASE, flat_text, mixed, run_hashes

# Bytes worked on at once.
PIECE_BYTES = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
BYTE_VALUES = np.random.default_rng(1913).integers(1, 1 << 63, 256, np.uint64)[LOWER_CASE]
BYTE_VALUES[WHITE_SPACE] = 0


def _words(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of the text it lies in; ``begins`` are the
    offsets in ``data`` of texts that are not empty."""
    blank = WHITE_SPACE[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = blank[1:] != blank[:-1]
    fresh[begins] = True
    starts = np.flatnonzero(fresh)
    real = ~blank[starts]
    return (run_hashes(data, starts, BYTE_VALUES[data])[real],
            (np.searchsorted(begins, starts, side="right") - 1)[real])


def _grams(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each n-gram with its text; a text of fewer than ``size`` words gives one."""
    hashes, whole = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    for place in range(size):
        inside = np.zeros(len(words), bool)
        left = max(len(words) - place, 0)
        inside[:left] = texts[place:] == texts[:left]
        factor = mixed(np.array([place + 1], np.uint64))[0] | np.uint64(1)
        hashes[inside] += words[np.flatnonzero(inside) + place] * factor
        whole = inside
    short = (np.bincount(texts, minlength=1)[texts] < size) & (np.diff(texts, prepend=-1) != 0)
    return mixed(hashes)[whole | short], texts[whole | short]


def _long_text(data: np.ndarray, size: int) -> np.ndarray:
    """The set of a text larger than a piece. Each piece ends at white space and begins
    with the last words of the one before, so that no n-gram is lost."""
    found, kept, begin = [], np.empty(0, np.uint64), 0
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        while end < len(data) and not WHITE_SPACE[data[end]]:
            gap = np.flatnonzero(WHITE_SPACE[data[end:end + PIECE_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + PIECE_BYTES, len(data))
        kept = np.append(kept, _words(data[begin:end], np.zeros(1, np.int64))[0])
        if len(kept) >= size or end == len(data) and not found:
            found.append(np.unique(_grams(kept, np.zeros(len(kept), np.int64), size)[0]))
            kept = kept[len(kept) - size + 1:] if len(kept) >= size else kept
        begin = end
    return np.unique(np.concatenate(found))


def gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text of a column without nulls, in ascending order."""
    data, at = flat_text(column)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, side="right")) - 1)
        if at[end] - at[row] > PIECE_BYTES:
            yield _long_text(data[at[row]:at[end]], size)
        else:
            full = np.flatnonzero(np.diff(at[row:end + 1]))
            sets = {}
            if len(full):
                words, texts = _words(data[at[row]:at[end]], at[row:end][full] - at[row])
                hashes, texts = _grams(words, texts, size)
                cuts = np.flatnonzero(np.diff(texts)) + 1
                sets = {full[texts[a]]: np.unique(hashes[a:b])
                        for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a}
            for i in range(end - row):
                yield sets.get(i, np.empty(0, np.uint64))
        row = end

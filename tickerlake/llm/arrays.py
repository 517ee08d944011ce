"""Texts of an Arrow batch as flat numpy arrays: blocks of bounded size, and
one 64-bit hash per word without a Python object per word.

Texts are UTF-8 bytes. A word is a run of ASCII letters and digits and of
non-ASCII bytes; a mark is a run of other visible ASCII bytes. ASCII letters
are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes worked on at once: numpy needs some tens of bytes for each.
BLOCK_BYTES = 1 << 20

SPACE, WORD, MARK = 0, 1, 2


class Block(NamedTuple):
    """Consecutive bytes of a batch: ``starts`` are the offsets in ``data`` at which
    the texts (or the rest of a text begun in the block before) numbered
    ``rows`` begin."""

    data: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


class Words(NamedTuple):
    """One entry per word: its hash, its text's row in the batch, and its first
    byte in the block."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def byte_kinds() -> np.ndarray:
    """SPACE, WORD or MARK for each of the 256 byte values."""
    kinds = np.full(256, WORD, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = WORD if c.isalnum() else SPACE if b <= 0x20 or b == 0x7F else MARK
    return kinds


BYTE_KINDS = byte_kinds()
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and its len + 1 offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES, overlap: int = 0) -> Iterator[Block]:
    """Cut a column into blocks of about ``size`` bytes, between texts or else at
    white space, so that no word is divided; a longer run without white space
    stays whole. A block that goes on with a text repeats its last ``overlap`` bytes,
    less a word, or less part of a character where they hold no white space. Empty texts appear in no block."""
    data, at = flat_text(column)
    begin = 0
    while begin < len(data):
        end = min(begin + size, len(data))
        if end < len(data):
            whole = int(at[np.searchsorted(at, end, side="right") - 1])
            if whole > begin:
                end = whole
            else:
                text_end = int(at[np.searchsorted(at, end, side="right")])
                step = end
                while step < text_end:
                    gap = np.flatnonzero(BYTE_KINDS[data[step:min(step + 4096, text_end)]] == SPACE)
                    if len(gap):
                        step += int(gap[0])
                        break
                    step = min(step + 4096, text_end)
                end = step
        first = int(np.searchsorted(at, begin, side="right")) - 1
        last = int(np.searchsorted(at, end, side="left"))
        starts = np.maximum(at[first:last], begin) - begin
        full = np.diff(np.append(starts, end - begin)) > 0
        yield Block(data[begin:end], starts[full], np.arange(first, last)[full])
        if overlap and end < len(data) and end != at[np.searchsorted(at, end)]:
            repeated = data[end - overlap:end] if end - overlap > begin else data[:0]
            gap = np.flatnonzero(BYTE_KINDS[repeated] == SPACE)
            gap = gap if len(gap) else np.flatnonzero((repeated & 0xC0) != 0x80)
            end -= overlap - int(gap[0]) if len(gap) else 0
        begin = end


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    both = np.empty((2, size), np.uint64)
    for row, factor in zip(both, (base, pow(base, -1, 1 << 64))):
        row[:] = np.uint64(factor)
        row[0] = 1
        np.multiply.accumulate(row, out=row)
    return both[0], both[1]


@cache
def _byte_values(kinds: frozenset[int]) -> np.ndarray:
    """A random number for each lower-cased byte; 0 for bytes of other kinds."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)[LOWER_CASE]
    values[~np.isin(BYTE_KINDS, list(kinds))] = 0
    return values


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    h = hashes ^ (hashes >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next; ``values`` holds a number per
    byte of ``data``, 0 for bytes that do not count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    return mixed(np.add.reduceat(values * up[:len(data)], starts) * down[starts])


def words(block: Block, marks: bool = False, opening: int | None = None) -> Words:
    """The words of a block in order, with ``marks`` the runs of marks too. With
    ``opening`` the hash covers only so many leading characters of each."""
    kinds = BYTE_KINDS[block.data]
    fresh = np.empty(len(kinds), bool)
    fresh[:1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=fresh[1:])
    fresh[block.starts] = True
    fresh &= (kinds != SPACE) if marks else (kinds == WORD)
    starts = np.flatnonzero(fresh)
    values = _byte_values(frozenset({WORD, MARK} if marks else {WORD}))[block.data]
    if opening is not None and len(starts):
        letters = np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int32)
        lengths = np.diff(np.append(starts, len(kinds)))
        counted = values[starts[0]:]
        counted[letters[starts[0]:] - np.repeat(letters[starts], lengths) >= opening] = 0
    rows = block.rows[np.searchsorted(block.starts, starts, side="right") - 1]
    return Words(run_hashes(block.data, starts, values), rows, starts)

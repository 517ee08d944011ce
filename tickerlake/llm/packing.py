"""Hierarchical packing of documents into training windows of several lengths.

Each document is routed to the shortest context size that holds it. Every size is
packed on its own, the longest first; gaps in long windows are filled from the
shorter sizes, and the last one by cutting a document. Windows are then grouped into
steps that hold the same number of tokens. Tokenising, packing and checksums
happen in one pass over the documents, without a shuffle.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import blocks
from .tokens import word_tokens

CONTEXT_SIZES = (4096, 2048, 1024, 512)
STEP_TOKENS = 16 * CONTEXT_SIZES[0]
# Tokens that wait in a task to be packed together.
WAITING_TOKENS = 1 << 20


class Piece(NamedTuple):
    """Tokens ``start`` to ``start`` + len(ids) of a document that has ``total``."""

    doc: object
    start: int
    ids: np.ndarray
    total: int


class Packer:
    """Collects documents and hands out full windows as lists of pieces."""

    def __init__(self, sizes: tuple[int, ...] = CONTEXT_SIZES):
        self.sizes = tuple(sorted(sizes, reverse=True))
        self.tiers: dict[int, list[Piece]] = {size: [] for size in self.sizes}
        self.waiting = 0

    def add(self, piece: Piece) -> None:
        """Route a piece no longer than the longest window."""
        self.tiers[min(s for s in self.sizes if s >= len(piece.ids))].append(piece)
        self.waiting += len(piece.ids)

    def _take(self, piece_size: int, room: int) -> Piece:
        """The next piece of a tier, cut to the room there is."""
        piece = self.tiers[piece_size].pop()
        self.waiting -= len(piece.ids)
        if len(piece.ids) > room:
            self.add(Piece(piece.doc, piece.start + room, piece.ids[room:], piece.total))
            piece = piece._replace(ids=piece.ids[:room])
        return piece

    def windows(self, last: bool) -> Iterator[list[Piece]]:
        """Pack what waits. An unfinished window goes back to wait, or with ``last``
        comes out as it is."""
        for size in self.sizes:
            while self.tiers[size]:
                window, room = [], size
                while room and self.waiting:
                    full = [s for s in self.sizes if self.tiers[s]]
                    # The longest tier that surely fits, else the shortest, cut.
                    own = size if not window else next((s for s in full if s <= room), full[-1])
                    window.append(self._take(own, room))
                    room -= len(window[-1].ids)
                if room and not last:
                    for piece in window:
                        self.add(piece)
                    return
                yield window


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text",
                   id_column: str = "doc_id", sizes: tuple[int, ...] = CONTEXT_SIZES,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a window.

    Columns: the identifier, start and length (token positions in the document),
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers), doc_tokens (the
    document's length with its ``end_id``), sequence_id, offset (the piece's place in
    the window), context_size and step_id. A window holds exactly one of ``sizes``
    tokens, but for the last of each partition, which is padded to the longest. All
    windows of a step have one length as far as a partition's windows allow.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are packed as
    often as they occur; other columns are ignored. ``tokenizer_file`` is a JSON file
    of the tokenizers library, read once by the Spark driver.
    """
    with open(os.fspath(tokenizer_file), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step_id"]
    longest = max(sizes)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        tokens = word_tokens(shared.value)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids, open_row, parts = batch.column("id").to_pylist(), 0, []
            for block in blocks(batch.column("text")):
                found, counts = tokens.encode(block)
                for row, some in zip(block.rows.tolist(), np.split(found, np.cumsum(counts)[:-1])):
                    while open_row < row:
                        yield ids[open_row], np.concatenate([*parts, end])
                        open_row, parts = open_row + 1, []
                    parts.append(some)
            while open_row < len(ids):
                yield ids[open_row], np.concatenate([*parts, end])
                open_row, parts = open_row + 1, []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of this partition's windows and steps, as wide as those of
        # monotonically_increasing_id.
        first = TaskContext.get().partitionId() << 33
        packer, made, steps = Packer(sizes), 0, 0
        unfinished: dict[int, list[tuple[int, list[Piece]]]] = {size: [] for size in sizes}

        def step(windows: list[tuple[int, list[Piece]]], size: int) -> pa.RecordBatch:
            out = []
            for number, window in windows:
                offset = 0
                for p in window:
                    crc = zlib.crc32(np.ascontiguousarray(p.ids, "<u4"))
                    out.append((p.doc, p.start, len(p.ids), crc, p.total, number, offset, size, first + steps))
                    offset += len(p.ids)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, rows_type if i == 0 else pa.int64()) for i, c in enumerate(zip(*out))], names)

        def grouped(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal made, steps
            for window in packer.windows(last):
                length = sum(len(p.ids) for p in window)
                size = length if length in sizes else longest
                unfinished[size].append((first + made, window))
                made += 1
                if len(unfinished[size]) * size >= step_tokens:
                    yield step(unfinished[size], size)
                    unfinished[size], steps = [], steps + 1
            if last:
                # Windows too few for a step of their own length share steps.
                filled = 0
                for size in sorted(sizes, reverse=True):
                    for one in unfinished[size]:
                        if filled + size > step_tokens:
                            filled, steps = 0, steps + 1
                        yield step([one], size)
                        filled += size

        rows_type = None
        for doc, ids in documents(_noting_type(batches, note := [])):
            rows_type = note[0]
            for start in range(0, len(ids), longest):
                packer.add(Piece(doc, start, ids[start:start + longest], len(ids)))
            if packer.waiting >= WAITING_TOKENS:
                yield from grouped(last=False)
        yield from grouped(last=True)

    return rows.mapInArrow(pack, f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:])) \
        .withColumnRenamed("id", id_column)


def _noting_type(batches: Iterator[pa.RecordBatch], note: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        note[:] = [batch.schema.field("id").type]
        yield batch

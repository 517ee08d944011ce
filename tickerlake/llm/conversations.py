"""The tree of what conversations have in common from their first turn on.

Each turn becomes an identifier of fixed width, and a conversation the big-endian string
of its turns' identifiers. Spark deals the distinct strings to ranges; in each, an adaptive
radix tree holds them, and the depths at which a turn ends are the nodes. A node that
several ranges share gets its figures from all of them: each counts what lies in it, and
what the ranges have in common only in the first of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import sized_broadcast

from .radix_tree import RadixTree
from .storage import written

# Bytes of a turn's identifier, an MD5 digest of its role and text.
WIDTH = 16
# Bytes of turn identifiers in a range on average.
RANGE_BYTES = 1 << 24
WORD = r"[^\x20\x09-\x0D]+"
# The digest of no identifiers at all.
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
NODE_NAMES = [column.split()[0] for column in NODE.split(", ")]


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, words) per conversation: the string of turn identifiers, and each
    turn's number of words in four bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
    found = turns.select(F.col("conv_id").cast("long"), "turn", said.alias("said"), words.alias("words")) \
        .where("conv_id is not null").groupBy("conv_id") \
        .agg(F.sort_array(F.collect_list(F.struct("turn", "said", "words"))).alias("turns")).select(
            "conv_id", F.unhex(F.array_join("turns.said", "")).alias("turns"),
            F.unhex(F.array_join("turns.words", "")).alias("words"))
    if conversations is None:
        return found
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct() \
        .join(found, "conv_id", "left_anti")
    return found.unionAll(silent.select("conv_id", F.lit(b"").alias("turns"), F.lit(b"").alias("words")))


def _ends(sequences: DataFrame) -> DataFrame:
    """(said, ends_sha256) per distinct string of turns, named by its digest. Identifiers of
    equal conversations pass in order and are never held together."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        groups = groupby(rows, key=lambda row: row[0])
        while some := [(said, _joined_digest(i for _, i in same)) for said, same in islice(groups, 10_000)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*some)], ["said", "ends_sha256"])

    return sequences.select(F.md5("turns").alias("said"), "conv_id").repartition("said") \
        .sortWithinPartitions("said", "conv_id").mapInArrow(digested, "said string, ends_sha256 string")


def _joined_digest(conv_ids: Iterator[int]) -> str:
    digest = hashlib.sha256(b"%d" % next(conv_ids))
    for conv_id in conv_ids:
        digest.update(b",%d" % conv_id)
    return digest.hexdigest()


class Member(NamedTuple):
    """What is known of the conversations with one string of turns."""

    n_convs: int
    conv_id: int
    words: bytes
    ends: str


@dataclass
class Branch:
    """Sums over the tree nodes below a place. ``waiting`` are the nodes right below, which
    still lack the identifier of the node they grow from."""

    n_convs: int = 0
    conv_id: int | None = None
    words: bytes = b""
    children: int = 0
    leaves: int = 0
    saved: int = 0
    waiting: list[list] = field(default_factory=list)

    def add(self, other: Branch | Member) -> None:
        self.n_convs += other.n_convs
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.words = other.words
        if isinstance(other, Branch):
            self.children += other.children
            self.leaves += other.leaves
            self.saved += other.saved
            self.waiting += other.waiting


class Range:
    """The tree of one range of strings, between the last string before it and the first one
    after it (None where there is none)."""

    def __init__(self, before: bytes | None, after: bytes | None):
        self.tree, self.before, self.after = RadixTree(), before, after

    def nodes(self) -> Iterator[list]:
        """A row as in NODE for each turn that ends on a path of the tree, and for the root.
        node and parent are null unless another range has the same node."""
        root = self.tree.root
        stack = [(root, root.skipped, -1, root.below(), Branch())]
        while stack:
            node, path, start, below, sums = stack[-1]
            byte, following = next(below, (0, None))
            if following is not None:
                stack.append((following, path + bytes([byte]) + following.skipped, len(path), following.below(), Branch()))
                continue
            stack.pop()
            if node.value is not None:
                sums.add(node.value)
            for end in range(len(path) // WIDTH * WIDTH, start, -WIDTH):
                sums = yield from self._turn(path[:end], sums, node.value if end == len(path) else None)
            if stack:
                stack[-1][-1].add(sums)
            else:
                yield from sums.waiting

    def _turn(self, path: bytes, sums: Branch, member: Member | None) -> Iterator[list]:
        """Settle the node at the end of a path: give out those right below it, and return
        the sums from here on."""
        earlier, later = (other is not None and other.startswith(path) for other in (self.before, self.after))
        shared = hashlib.md5(path).hexdigest() if earlier or later else None
        for row in sums.waiting:
            row[1], row[4] = shared, sums.conv_id
            yield row
        depth = len(path) // WIDTH
        words = int.from_bytes(sums.words[4 * depth - 4:4 * depth]) if depth else 0
        saved = sums.saved + (sums.n_convs - (not earlier)) * words
        leaves = sums.leaves or int(not sums.waiting and not later)
        row = [shared, None, depth, sums.conv_id, None, sums.n_convs, sums.children, leaves, saved,
               member.ends if member else None]
        return Branch(sums.n_convs, sums.conv_id, sums.words, int(not earlier), leaves, saved, [row])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations: its first ``depth`` turns.

    ``turns`` has conv_id, turn, role and text; turns are equal when role and text are.
    ``conversations`` (conv_id) may name further conversations, which have no turns. Columns:
    conv_id, the smallest identifier among the conversations that begin so; depth;
    parent_conv_id, that of the node with one turn less (null for the root); n_convs, how many
    begin so; n_children; n_leaves, the nodes without children from here on; saved_tokens, the
    words that storing each turn once saves from here on; and ends_sha256, the SHA-256 of the
    identifiers of the conversations that end here, ascending and joined by commas.

    A null role or text counts as empty. Null turns come first; equal turn numbers are ordered
    by what is said, so repeated rows are repeated turns. Rows without a conv_id take no part,
    other columns are ignored, and without conversations there is no row. conv_id is an
    integer. A conversation's identifiers (16 bytes a turn, not its texts) must fit a task.
    """
    sequences = written(_sequences(turns, conversations))
    distinct = sequences.groupBy("turns").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
    known = distinct.withColumn("said", F.md5("turns")).join(_ends(sequences), "said").drop("said")
    size = distinct.agg(F.sum(F.length("turns") + 2 * WIDTH)).first()[0] or 0
    ranges = written(known.repartitionByRange(size // RANGE_BYTES + 1, "turns").sortWithinPartitions("turns"))
    # The first and last string of each range.
    edges = sorted((bytes(r.low), bytes(r.high)) for r in ranges.groupBy(F.spark_partition_id()).agg(
        F.min("turns").alias("low"), F.max("turns").alias("high")).collect())

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (
            "turns", "n_convs", "conv_id", "words", "ends_sha256"))))
        first = next(rows, None)
        if first is None:
            return
        place = [low for low, _ in edges].index(first[0])
        here = Range(edges[place - 1][1] if place else None, edges[place + 1][0] if place + 1 < len(edges) else None)
        for turns, *known in chain([first], rows):
            here.tree.insert(turns, Member(*known))
        nodes = here.nodes()
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 7, pa.string()]
        while some := list(islice(nodes, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], NODE_NAMES)

    nodes = written(ranges.mapInArrow(grown, NODE))
    shared = written(nodes.where("node is not null").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256")))
    # Shared nodes lie on the paths between neighbouring ranges only, so they are few.
    parents = sized_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("from")))
    return nodes.where("node is null").unionByName(shared).join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("from", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))

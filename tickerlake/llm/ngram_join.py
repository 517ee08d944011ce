"""Documents whose sets of word n-grams are nearly equal, joined in prefix trees.

All sets are in one global order, that of their hashes. Two sets with a Jaccard
similarity of t share an n-gram within the first 1 - t of each, and further ones a little
later. That leaves most documents without a possible partner before any whole set moves.
The others meet in cells of bounded size. A cell stores its sets in a prefix tree and
walks it once: sets that begin alike share their overlaps with all others, and a branch is
left when even all of its remaining n-grams could not make an overlap large enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import flat_text, mixed
from .components import connected_components
from .ngrams import gram_sets
from .storage import LARGEST_BROADCAST, written

# N-grams in a cell: on average, and at most (but for single larger sets).
CELL_GRAMS = 1 << 19
LARGEST_CELL = 1 << 21
# Sets in a cell on average.
CELL_SETS = 1000
# Texts whose n-grams a task holds at once.
TEXTS_AT_ONCE = 500
# Least number of n-grams of a path that are followed before its branch is judged again.
STEP = 32
# Percent of a set that its opening holds beyond what similar sets may lack: for all
# documents, and for those that may have a partner.
SHORT, LONG = 10, 40
# Orders in which the first round compares sets that begin with the same n-gram.
ORDERS = 2
FIRSTS = [f"first_{order}" for order in range(ORDERS)]
NO_GRAM = np.uint64((1 << 64) - 1)


def _misses(size: int, percent: int) -> int:
    """How many n-grams of a set of ``size`` may be missing from a similar one."""
    return size - -(-percent * size // 100)


def opening_size(size: int, percent: int, more: int = SHORT) -> int:
    """How many n-grams open a set of ``size``. Similar sets have ``shared_size`` n-grams
    in common within their openings, at least; the larger ``more`` is, the more."""
    return min(size, _misses(size, percent) + max(1, more * size // 100))


def shared_size(size: int, percent: int, more: int = SHORT) -> int:
    """N-grams that the opening of a set shares with that of any similar set."""
    return max(1, more * (size - _misses(size, percent)) // 100)


def set_hash(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    places = np.arange(1, 2 * len(grams), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mixed(mixed(grams ^ places).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _openings(texts: DataFrame, words: int, percent: int, more: int = SHORT) -> DataFrame:
    """One row per text (id, body): its id, the size and hash (node) of its set, the first
    n-grams (see ``opening_size``), how many of them any similar set shares, among how many the
    first of these lies, and the set's first n-gram in each of several other orders."""
    names = ["size", "node", "opening", "shares", "within", *FIRSTS]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int32(), *[pa.int64()] * ORDERS]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = []
            for grams in gram_sets(batch.column("body"), words):
                size = len(grams)
                found.append((size, set_hash(grams), grams[:opening_size(size, percent, more)].view(np.int64).copy(),
                              shared_size(size, percent, more), _misses(size, percent) + 1,
                              *(int(mixed(grams ^ np.uint64(order << 32)).min(initial=NO_GRAM).view(np.int64))
                                for order in range(ORDERS))))
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["id", *names])

    return texts.select("id", "body").mapInArrow(
        opened, "id long, size int, node long, opening array<long>, shares int, within int, "
        + ", ".join(f"{f} long" for f in FIRSTS))


def _able(opened: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``sets`` (node, shares, copies) whose openings share enough n-grams with other
    sets; ``opened`` has the opening of each of their copies.

    N-grams are dealt once, by an exchange that both finds the common ones and counts them.
    Spark shares it only while both uses read the same rows, hence the condition on nulls.
    """
    grams = opened.select("node", F.explode("opening").alias("gram")) \
        .where("node is not null and gram is not null").repartition("gram")
    met = grams.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")) \
        .where("low <> high").select("gram")
    shared = grams.join(met, "gram").groupBy("node").agg(F.count(F.lit(1)).alias("shared"))
    return sets.join(shared, "node").where("shared >= shares * copies").drop("shared", "shares", "copies")


def _candidates(opened: DataFrame) -> DataFrame:
    """(id, first) of the documents whose openings share enough n-grams with sets of other
    components; first are those among which any similar set's first common one lies."""
    grams = opened.select("id", "component", "shares", F.posexplode("opening").alias("place", "gram"), "within") \
        .withColumn("early", F.col("place") < F.col("within"))
    # 40 bits tell two components apart here.
    short = F.shiftrightunsigned("component", 24)
    met = grams.groupBy("gram").agg(F.min(short).alias("low"), F.max(short).alias("high")) \
        .where("low <> high").select("gram")
    return grams.select("gram", "id", "shares", "early").join(met, "gram").groupBy("id").agg(
        F.count(F.lit(1)).alias("shared"), F.min("shares").alias("shares"),
        F.collect_set(F.when(F.col("early"), F.col("gram"))).alias("first")).where("shared >= shares").select("id", "first")


def _families(rows: DataFrame) -> DataFrame:
    """(id, tile) such that documents with an n-gram of ``first`` in common share a tile."""
    grams = rows.select("id", F.explode("first").alias("gram"))
    lowest = grams.groupBy("gram").agg(F.min("id").alias("other"))
    found = connected_components(grams.join(lowest, "gram").select(F.col("id").alias("node"), "other"))
    return rows.select("id").join(found.withColumnRenamed("node", "id"), "id", "left") \
        .select("id", F.coalesce("component", "id").alias("tile"))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, in one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


class PrefixTree:
    """Sets of n-grams in the order of a prefix tree; those without a partner are left out."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        # Arrays as long as all sets together decide how much memory this takes, so each is
        # of the narrowest type and few exist at a time.
        hashes = np.concatenate([*sets, np.empty(0, np.uint64)])
        places = np.argsort(hashes)
        hashes = hashes[places]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        del hashes
        counts = np.diff(np.flatnonzero(fresh), append=len(fresh))
        common = np.repeat(counts > 1, counts)
        places, fresh = places[common], fresh[common]
        numbers = np.full(len(common), -1, np.int32)
        numbers[places] = np.cumsum(fresh, dtype=np.int32) - 1
        self.counts = counts[counts > 1]
        self.starts = np.cumsum(self.counts) - self.counts
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[places]
        del places
        self.lengths = np.bincount(self.holders, minlength=len(sets))
        grams = numbers[numbers >= 0]
        ends = np.cumsum(self.lengths)
        self.paths = [grams[a:b] for a, b in zip(ends - self.lengths, ends)]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">u4").tobytes()), np.int64)
        # Depth to which each set, in that order, runs along with the one before.
        self.along = np.zeros(len(sets) + 1, np.int64)
        for i in range(1, len(sets)):
            a, b = self.paths[self.order[i - 1]], self.paths[self.order[i]]
            n = min(len(a), len(b))
            apart = np.flatnonzero(a[:n] != b[:n])
            self.along[i] = apart[0] if len(apart) else n

    def overlaps(self, grams: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each of some sets holds."""
        if len(others) * len(grams) < int(self.counts[grams].sum()) // 4:
            places = [np.searchsorted(self.paths[i], grams) for i in others]
            return np.array([np.count_nonzero(self.paths[i][np.minimum(at, self.lengths[i] - 1)] == grams)
                             for i, at in zip(others, places)])
        held = self.holders[_ranges(self.starts[grams], self.counts[grams])]
        return np.bincount(held, minlength=len(self.sizes))[others]

    def links(self, labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect all sets which chains of similar pairs
        connect, beyond what equal ``labels`` say already. ``labels`` are updated."""
        found: list[tuple[int, int]] = []
        everyone = np.arange(len(self.sizes))
        branches = [(0, len(self.sizes), 0, everyone, np.zeros(len(everyone), np.int64))]
        while branches:
            low, high, depth, others, overlap = branches.pop()
            inside = self.order[low:high]
            if (labels[inside] == labels[inside[0]]).all():
                apart = labels[others] != labels[inside[0]]
                others, overlap = others[apart], overlap[apart]
            left = int(self.lengths[inside].max()) - depth
            needed = percent * (self.sizes[others] + int(self.sizes[inside].min()))
            able = (100 + percent) * np.minimum(overlap + left, self.lengths[others]) >= needed
            others, overlap = others[able], overlap[able]
            if not len(others):
                continue
            fork = int(self.along[low + 1:high].min()) if high - low > 1 else len(self.paths[inside[0]])
            deeper = min(fork, depth + max(STEP, left // 8))
            if deeper > depth:
                overlap = overlap + self.overlaps(self.paths[inside[0]][depth:deeper], others)
            if deeper < fork:
                branches.append((low, high, deeper, others, overlap))
            elif high - low == 1:
                self._join(inside[0], others, overlap, labels, percent, found)
            else:
                cuts = low + 1 + np.flatnonzero(self.along[low + 1:high] == fork)
                branches += [(int(a), int(b), fork, others, overlap) for a, b in zip([low, *cuts], [*cuts, high])]
        return found

    def _join(self, one: int, others: np.ndarray, overlap: np.ndarray, labels: np.ndarray, percent: int,
              found: list[tuple[int, int]]) -> None:
        similar = others[(100 + percent) * overlap >= percent * (self.sizes[others] + self.sizes[one])]
        similar = similar[labels[similar] != labels[one]]
        if len(similar):
            joined, first = np.unique(labels[similar], return_index=True)
            found += [(one, int(i)) for i in similar[first]]
            labels[np.isin(labels, joined)] = labels[one]


def _links(texts: DataFrame, dealt: DataFrame, words: int, percent: int, all_pairs: bool) -> DataFrame:
    """(node, other) links among the sets that ``dealt`` (id, node, size, component, tile)
    brings together; ``texts`` has each id's text as body.

    Small tiles share a cell, and one with more n-grams than fit a cell is divided. With
    ``all_pairs`` any two of its parts meet; otherwise each part is compared on its own.
    """
    sets, grams = (x or 0 for x in dealt.agg(F.count("*"), F.sum("size")).first())
    cells = 1 + max(sets // CELL_SETS, grams // CELL_GRAMS)
    crowded = written(dealt.groupBy("tile").agg(F.ceil(F.sum("size") / LARGEST_CELL).cast("int").alias("parts"))
                      .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("node", "tile"), parts).cast("int")
    mates = F.sequence(F.lit(0), parts - 1) if all_pairs else F.array("own")
    cell = F.struct(F.when(F.col("parts").isNull(), F.pmod("tile", F.lit(cells))).otherwise(F.col("tile")).alias("tile"),
                    F.least("own", "mate").alias("low"), F.greatest("own", "mate").alias("high"), parts.alias("parts"))
    placed = written(dealt.join(crowded, "tile", "left").withColumn("own", own).withColumn("mate", F.explode(mates))
                     .groupBy("id", "node", "component").agg(F.collect_set(cell).alias("cells")))

    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = list(gram_sets(batch.column("body"), words))
            # An identifier may have other texts too.
            meant = pa.array([set_hash(g) for g in sets], pa.int64())
            batch = batch.set_column(3, "grams", pa.array([g.tobytes() for g in sets], pa.binary()))
            yield batch.filter(pc.equal(meant, batch.column("node")))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        # Views of the sets where Arrow holds them, not copies.
        tree = PrefixTree([data[a:b].view(np.uint64) for data, at in map(flat_text, table.column("grams").chunks)
                           for a, b in zip(at[:-1], at[1:])])
        _, labels = np.unique(table.column("component").to_numpy(), return_inverse=True)
        pairs = np.array(tree.links(labels, percent), np.int64).reshape(-1, 2)
        return pa.table({"node": nodes[pairs[:, 0]], "other": nodes[pairs[:, 1]]})

    sets = texts.join(_few(placed), "id").select("node", "component", "cells", "body")
    kinds = f"node long, component long, cells {placed.schema['cells'].dataType.simpleString()}, grams binary"
    return sets.mapInArrow(with_grams, kinds).withColumn("cell", F.explode("cells")).drop("cells") \
        .groupBy("cell").applyInArrow(compare, "node long, other long")


def _few(rows: DataFrame) -> DataFrame:
    """Written rows, to be sent to all executors if they are few."""
    return F.broadcast(rows) if rows.count() <= LARGEST_BROADCAST else rows


def similar_documents(docs: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per document: its identifier, n_shingles and component_id.

    A document's set holds its distinct n-grams of ``words`` words (see ``ngrams``). Two
    documents are linked when 100 times the size of their sets' intersection is at least
    ``percent`` times that of their union; no such link is missed. component_id is the
    smallest identifier that chains of links reach, the document itself included.

    Null, empty and blank texts have an empty set and are linked with nothing. Repeated
    rows come out as often as they went in. Rows without an identifier link nothing, and
    have a component_id only where a document with the same set has one. The identifier is
    an integer; other columns are ignored. N-grams and sets are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    opened = _openings(texts, words, percent)
    prints = written(opened.select("id", "size", "node", "shares", *FIRSTS))
    one_each = prints.where("size > 0 and id is not null").groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("id", "size", "shares", *FIRSTS)], F.count(F.lit(1)).alias("copies"))
    # Openings are read from the texts again each time: they take more room than time.
    able = written(_able(opened.where("size > 0 and id is not null"), one_each))

    # Sets that begin alike in one of several orders: this finds nearly all links cheaply.
    alike = able.select("id", "node", "size", F.col("node").alias("component"), F.posexplode(F.array(*FIRSTS))
                        .alias("order", "first")).withColumn("tile", F.xxhash64("order", "first"))
    links = written(_links(texts, alike, words, percent, all_pairs=False))
    components = written(connected_components(links))

    # What remains are sets that may still be similar to one of another component.
    able = written(able.select("id", "node", "size").join(components, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
    sets = _openings(texts.join(_few(able.select("id")), "id"), words, percent, LONG)
    rest = written(_candidates(sets.join(_few(able.select("id", "node", "component")), ["id", "node"])))
    links = links.unionAll(_links(texts, able.join(_families(rest), "id"), words, percent, all_pairs=True))
    components = written(connected_components(links))

    classes = one_each.select("node", "id").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "component_id")
    return prints.join(classes, "node", "left").select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))

"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from corpus_rows import no_docs, odd_docs
from tickerlake.llm import simhash
from tickerlake.llm.components import connected_components
from tickerlake.llm.exact import exact_duplicates
from tickerlake.llm.simhash import close_groups, close_links, fingerprint, near_duplicates, tile_masks
from tickerlake.llm.storage import without


@pytest.mark.parametrize("keep, best", [("min", min), ("max", max)])
def test_exact_groups(spark, odd_docs, keep, best):
    groups = {}
    docs = odd_docs.where("doc_id is not null")
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs, keep=keep).collect()} == want


def test_exact_groups_over_many_runs_and_repeated_rows(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', concat('t', id)) as text")
    found = exact_duplicates(docs.unionAll(docs.where("doc_id = 0")))
    assert found.where("keep_id = 0").count() == 1668 and found.where("group_size = 1668 and kept").count() == 1
    assert found.where("kept").count() == 1 + 3333


@pytest.mark.parametrize("copies", [1, 3000])
@pytest.mark.parametrize("keep", ["min", "max"])
def test_one_copy_stays_beside_rows_without_identifier(spark, copies, keep):
    docs = spark.range(copies).selectExpr("id as doc_id", "'same' as text").unionAll(
        spark.range(2).selectExpr("cast(null as long)", "'same'"))
    found = exact_duplicates(docs, keep=keep)
    assert [r.doc_id for r in found.where("kept").collect()] == [0 if keep == "min" else copies - 1]
    assert found.where(found.group_size == copies + 2).count() == copies + 2


def test_exact_normalised(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a  B")], "doc_id long, text string")
    found = exact_duplicates(docs, normalise=docs.text.substr(1, 0))
    assert [r.group_size for r in found.collect()] == [2, 2]


def plain_fingerprint(text: str, n: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_count(monkeypatch):
    rng = random.Random(2)
    texts = ["", "  ", "One", "a b c", "a\u00a0b c\x1cd e", "É A É a b", *(
        " ".join(rng.choice(["Ab", "c", "dé", "x\n"]) for _ in range(n)) for n in (3, 4, 5, 200))]
    for size in (1 << 22, 7):
        monkeypatch.setattr(simhash, "PIECE_BYTES", size)
        assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t, 4) for t in texts]


def linked(prints, radius):
    """Smallest place reachable, by comparing every pair."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def near_prints(count: int, seed: int) -> list[int]:
    rng = random.Random(seed)
    prints = {0, (1 << 64) - 1}
    while len(prints) < count:
        one = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 6])):
            prints.add(one)
            for _ in range(rng.randint(1, 5)):
                one ^= 1 << rng.randrange(64)
    return sorted(prints)


def test_tiles_compare_every_pair(monkeypatch):
    monkeypatch.setattr(simhash, "SIDE", 16)
    prints = near_prints(200, 1)
    assert close_groups(np.array(prints, np.uint64), 4).tolist() == linked(prints, 4)


@pytest.mark.parametrize("rows", [10, 10 ** 6, 10 ** 8, 3 * 10 ** 10])
def test_close_numbers_share_a_tile(rows):
    rng, masks = random.Random(3), tile_masks(4, rows)
    for _ in range(300):
        a = b = rng.getrandbits(64)
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_links_over_many_divided_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    monkeypatch.setattr(simhash, "LARGEST_TILE", 10)
    prints = near_prints(120, 4)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = close_links(spark.createDataFrame(rows, "print long, node long"), 4)
    found = dict(map(tuple, connected_components(links).collect()))
    assert [found.get(i, i) for i in range(len(prints))] == linked(prints, 4)


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("(id * 37) % 201 as node", "((id + 1) * 37) % 201 as other")
    found = connected_components(edges).collect()
    assert len(found) == 200 and {r.component for r in found} == {0}


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert len(found) == 12 and {found[i].component_id for i in (1, 2, 3)} == {1}
    assert found[1].fingerprint == "0" * 16 and {found[i].component_id for i in (4, 5, 6)} == {4}
    assert near_duplicates(no_docs).count() == 0 and exact_duplicates(no_docs).count() == 0


def test_rows_left_out_keep_all_columns(spark, odd_docs):
    left = without(odd_docs, odd_docs.where("doc_id < 11"))
    assert left.columns == odd_docs.columns and {r.doc_id for r in left.collect()} == {11, None}

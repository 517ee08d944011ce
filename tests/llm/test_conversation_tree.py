"""The tree of common beginnings against dictionaries of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickerlake.llm import conversations
from tickerlake.llm.conversations import conversation_tree
from tickerlake.llm.radix_tree import FULL, LARGE, MEDIUM, SMALL, RadixTree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_tree(told):
    """Rows of the tree of a dictionary from conv_id to a tuple of (role, text)."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in told.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = sum(saved[p] for p in below[path]) + (len(members[path]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[path]) if told[c] == path)
        rows.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                  len(below[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_talks(n):
    """Chat turns made up for the test, from few sentences so that beginnings repeat."""
    rng = random.Random(n)
    said = [("user", "how is it"), ("bot", "fine  thanks"), ("user", ""), ("", "how is it"), ("userhow", " is it")]
    told = {i: tuple(rng.choice(said[:rng.choice([1, 2, 5])]) for _ in range(rng.randint(0, 6))) for i in range(0, 3 * n, 3)}
    told[1] = told[2] = tuple(("user", f"line {i}") for i in range(300))
    told[4] = told[1][:150]
    return told


@pytest.mark.parametrize("size", [1 << 24, 500])
def test_tree_equals_all_prefixes(spark, monkeypatch, size):
    monkeypatch.setattr(conversations, "RANGE_BYTES", size)
    told = made_up_talks(200)
    rows = [(c, turn, *said, "x", 0) for c, turns in told.items() for turn, said in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in told] + [(None,)], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), everyone)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_tree(told), key=str)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "a", None), (1, 0, "a", None), (2, 5, "", "first"), (2, 6, "a", ""),
            (None, 0, "a", "nobody"), (3, 1, "a", "long " * 100_000)]
    found = conversation_tree(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA))
    want = plain_tree({1: (("", "first"), ("a", ""), ("a", "")), 2: (("", "first"), ("a", "")), 3: (("a", "long " * 100_000),)})
    assert set(map(tuple, found.collect())) == want


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_tree_keeps_all_keys_in_every_layout():
    rng = random.Random(4)
    for room, width in ((SMALL, 3), (MEDIUM, 12), (LARGE, 40), (FULL, 256)):
        keys = {bytes(rng.randrange(width) for _ in range(rng.randint(0, 5))) + b"end" * rng.randint(0, 1): i
                for i in range(3000)}
        tree, found = RadixTree(), {}
        for key, value in keys.items():
            tree.insert(key, value)
        stack = [(tree.root.skipped, tree.root)]
        while stack:
            path, node = stack.pop()
            if node.value is not None:
                found[path] = node.value
            below = list(node.below())
            assert [b for b, _ in below] == sorted({b for b, _ in below}) and all(node.branch(b) is n for b, n in below)
            assert node is tree.root or node.value is not None or len(below) > 1
            stack += [(path + bytes([b]) + n.skipped, n) for b, n in below]
        assert found == keys and tree.root.room >= room

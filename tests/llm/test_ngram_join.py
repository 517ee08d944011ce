"""Similar documents against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import plan_of
from corpus_rows import no_docs, odd_docs
from tickerlake.llm import ngram_join, ngrams
from tickerlake.llm.ngram_join import PrefixTree, similar_documents


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def plain_components(sets, percent):
    """The smallest key reachable from each key of a dictionary of sets."""
    found = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and similar(sets[i], sets[j], percent) and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


def edited_docs(seed, groups=12, copies=9):
    """Texts in groups that differ by some words, with one passage that many share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeÉß日") for _ in range(5))
    common = [word() for _ in range(40)]
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([3, 8, 30, 120]))] + common * rng.randint(0, 1)
        for _ in range(copies):
            texts.append([word() if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base])
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("cell, largest", [(1 << 20, 1 << 22), (300, 500)])
@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components_equal_all_pairs(spark, monkeypatch, cell, largest, size, percent):
    monkeypatch.setattr(ngram_join, "CELL_GRAMS", cell)
    monkeypatch.setattr(ngram_join, "LARGEST_CELL", largest)
    texts = dict(enumerate(edited_docs(size)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: plain_set(t, size) for i, t in texts.items()}
    want = plain_components(sets, percent)
    assert len(set(want.values())) < len(want)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words=size, percent=percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in texts}


def test_links_missed_by_the_first_round_are_found(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FIRSTS", ngram_join.FIRSTS[:1])
    monkeypatch.setattr(ngram_join, "ORDERS", 1)
    texts = dict(enumerate(edited_docs(8)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = plain_components({i: plain_set(t, 4) for i, t in texts.items()}, 85)
    assert {r.doc_id: r.component_id for r in similar_documents(docs, words=4, percent=85).collect()} == want


def test_openings_of_similar_sets_share_enough():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        percent = int(rng.integers(50, 100))
        n = int(rng.integers(1, 120))
        a = set(rng.choice(400, n, replace=False).tolist())
        b = set(rng.permutation(list(a))[:max(1, n - int(rng.integers(0, 9)))].tolist()) | set(rng.choice(400, int(rng.integers(0, 9))).tolist())
        if similar(a, b, percent):
            for more in (ngram_join.SHORT, ngram_join.LONG):
                first = [set(sorted(s)[:ngram_join.opening_size(len(s), percent, more)]) for s in (a, b)]
                assert len(first[0] & first[1]) >= max(ngram_join.shared_size(len(s), percent, more) for s in (a, b))


def test_tree_links_connect_what_pairs_connect():
    rng = np.random.default_rng(5)
    for _ in range(60):
        base = rng.choice(60, 25, replace=False)
        sets = [np.unique(np.where(rng.random(25) < 0.08, rng.integers(0, 60, 25), base)).astype(np.uint64)
                for _ in range(int(rng.integers(1, 25)))]
        labels = np.arange(len(sets))
        links = PrefixTree(sets).links(labels, 80)
        plain = [set(s.tolist()) for s in sets]
        assert all(similar(plain[a], plain[b], 80) for a, b in links) and len(links) < len(sets)
        want = plain_components(dict(enumerate(plain)), 80)
        assert len(set(zip(labels.tolist(), want.values()))) == len(set(want.values())) == len(set(labels.tolist()))


def test_tree_takes_a_few_times_the_memory_of_its_sets():
    rng = np.random.default_rng(7)
    grams = rng.integers(0, 1 << 63, 200_000, np.uint64)
    sets = [np.unique(rng.choice(grams, 2000)) for _ in range(150)]
    tracemalloc.start()
    PrefixTree(sets)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 6 * sum(s.nbytes for s in sets)


@pytest.mark.parametrize("piece", [1 << 20, 50, 1])
def test_gram_sets_count_as_a_plain_reading_does(monkeypatch, piece):
    monkeypatch.setattr(ngrams, "PIECE_BYTES", piece)
    texts = ["", " \n", "One", "a b c", "a b c", "A b c\x1cd e f", "x" * 300 + " y", "a b a b a b a b", "\x0b a b c d e ",
             " ".join(str(i % 37) for i in range(400))]
    found = list(ngrams.gram_sets(pa.array(texts), 4))
    assert [len(f) for f in found] == [len(plain_set(t, 4)) for t in texts]
    assert all((np.diff(f) > 0).all() for f in found if len(f) > 1) and found[3].tolist() == found[4].tolist()


def test_odd_documents(spark, odd_docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(odd_docs).collect()}
    assert found == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 4), 7: (977, 7), 8: (1, 8),
                     9: (3, 9), 10: (1, 10), 11: (1, 11), None: (1, None)}
    assert similar_documents(no_docs).collect() == []
    twice = similar_documents(odd_docs.unionAll(odd_docs.where("doc_id = 4")))
    assert twice.count() == 13 and twice.where("doc_id = 4 and component_id = 4").count() == 2


def test_openings_are_dealt_once(spark):
    texts = spark.createDataFrame([(i, f"a b c d e f g {i % 3}".encode()) for i in range(9)], "id long, body binary")
    opened = ngram_join._openings(texts, 2, 50)
    sets = opened.groupBy("node").agg(F.min("id").alias("id"), F.min("shares").alias("shares"),
                                      F.count("*").alias("copies"))
    able = ngram_join._able(opened, sets)
    assert sorted(r.id for r in able.collect()) == [0, 1, 2]
    final = plan_of(able).split("Initial Plan")[0]
    assert "ReusedExchange" in final

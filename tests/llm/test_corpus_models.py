"""Held-out accuracy of the classifiers, exact nearest neighbours, and packing round trips."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from conftest import tables_dir
from corpus_rows import no_docs, odd_docs, tokenizer_file
from tickerlake.llm import arrays, jobs
from tickerlake.llm.language import fit_languages, identify_languages
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.quality import fit_quality, score_quality
from tickerlake.llm.sampling import labelled_sample
from tickerlake.llm.tokens import WordTokens
from tickerlake.llm.toxicity import index_examples, nearest, score_toxicity, unit_vector


def test_blocks_cover_whole_texts():
    texts = ["", "one two", "x" * 50, "", "three  four five six seven", "é è"]
    for size in (1, 8, 1000):
        seen = ["" for _ in texts]
        for block in arrays.blocks(pa.array(texts), size):
            ends = np.append(block.starts[1:], len(block.data))
            for row, a, b in zip(block.rows, block.starts, ends):
                seen[row] += block.data[a:b].tobytes().decode()
        assert seen == texts


def test_word_hashes_tell_words_apart():
    texts = ["The the THE then", "then theory, the-ory"]
    found = arrays.words(next(arrays.blocks(pa.array(texts))))
    a, b, c, then, again, theory, the, ory = found.hashes.tolist()
    assert a == b == c == the and then == again and len({a, then, theory, ory}) == 4
    opened = arrays.words(next(arrays.blocks(pa.array(texts))), opening=4).hashes.tolist()
    assert opened[3] != opened[5] and opened[0] == a


def test_languages_held_out(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    found = jobs.predict_languages(spark, tables_dir("sf0.01")).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_rows(spark, odd_docs, no_docs):
    learnt = spark.createDataFrame([(i, "the cat and the dog and the cat", "en") for i in range(3)]
                                   + [(9, None, "fr"), (10, "x", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(odd_docs, fit_languages(learnt)).collect()}
    assert [i for i in found if found[i].lang_pred == "und"] == [1, 2, 3, 11] and len(found) == 12
    unknown = fit_languages(learnt.limit(0))
    assert {r.lang_pred for r in identify_languages(odd_docs, unknown).collect()} == {"und"}
    assert identify_languages(no_docs, unknown).count() == 0


def area_under_curve(labels, scores):
    better = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return ((better > 0) + 0.5 * (better == 0)).mean()


@pytest.mark.parametrize("job, label, least", [(jobs.judge_quality, "quality", 0.8), (jobs.judge_toxicity, "toxic", 0.8)])
def test_scores_held_out(spark, job, label, least):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert area_under_curve(found[label].to_numpy(), found["score"].to_numpy()) > least
    assert found["score"].between(0, 1).all() and (found["predicted"] == (found["score"] >= 0.3)).all()


def test_scores_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (7, 0), (7, None), (99, 1)], "doc_id long, mark int")
    for some in (labels, labels.limit(0)):
        sample = labelled_sample(odd_docs, some, "mark")
        for docs, rows in ((odd_docs, 12), (no_docs, 0)):
            for found in (score_toxicity(docs, sample), score_quality(docs, fit_quality(docs, sample))):
                assert len(scores := [r.score for r in found.collect()]) == rows and all(0 <= s <= 1 for s in scores)


def test_rare_and_plain_words_find_their_examples(spark):
    # Made up for the test: an invented insult in three toxic texts, and clean texts without any telling word.
    texts = [(i, f"you are a blorptwit {i}a", 1) for i in range(3)] + [(i, f"tree{i} river{i} stone{i}", 0) for i in range(3, 40)]
    sample = spark.createDataFrame([(*t, 1.0) for t in texts], "id long, text string, label int, weight double")
    docs = spark.createDataFrame([(100, "what a blorptwit"), (101, "the river7 by the stone7")], "doc_id long, text string")
    rare, plain = score_toxicity(docs, sample).orderBy("doc_id").collect()
    assert rare.score > 0.8 and set(rare.evidence) == {0, 1, 2}
    assert plain.score < 0.3 and plain.evidence[0] == 7


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    idf = rng.random(30) + 1
    draw = lambda: np.sort(rng.choice(30, rng.integers(1, 6), replace=False))
    examples = [(i, t := draw(), rng.integers(1, 4, len(t)), i % 2, 1.0) for i in range(500)]
    index = index_examples(examples, idf)
    dense = np.zeros((500, 30))
    for i, terms, counts, *_ in examples:
        dense[i, terms] = unit_vector(terms, counts, idf)
    for _ in range(50):
        terms = draw()
        vector = unit_vector(terms, np.ones(len(terms)), idf)
        found, cosines = nearest(index, terms, vector, 10)
        assert np.allclose(cosines, np.sort(dense[:, terms] @ vector)[::-1][:len(cosines)])
        assert np.allclose(dense[index.ids[found].astype(int)][:, terms] @ vector, cosines)


def test_tokens_by_word_equal_whole_texts(tokenizer_file):
    texts = ["it's 'tis don't, x''s ,'s", "É é, “q” ≠ ½ ² x² 10,000.5    z İI ſ K", "a\x00b\x1cc \x85 d \u00a0",
             "日本語。テスト 123!!! ...?!", "x" * 3000 + " y", "ﬁ Å, ét'LL", "a <|endoftext|> b", "=\u0338 a\u0301,b ×÷"]
    with open(tokenizer_file, encoding="utf-8") as f:
        tokens = WordTokens(f.read())
    plain = Tokenizer.from_file(tokenizer_file)
    assert tokens.by_word
    for _ in range(2):
        for text in texts:
            ids = [tokens.encode(b)[0].tolist() for b in arrays.blocks(pa.array([text]))]
            assert ids == [plain.encode(text, add_special_tokens=False).ids]


def test_packed_pieces_make_whole_documents(spark, odd_docs, no_docs, tokenizer_file):
    plain = Tokenizer.from_file(tokenizer_file)
    docs = odd_docs.unionByName(spark.range(100, 400).selectExpr(
        "id as doc_id", "repeat('some words ', int(id) * 3) as text", "0d as score", "'' as id", "'' as label"))
    pieces = pack_documents(docs, tokenizer_file, 2).toPandas()
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}
    assert set(pieces["doc_id"].dropna()) == set(texts)
    for doc, text in texts.items():
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in pieces[pieces["doc_id"] == doc].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]]
        assert window["length"].sum() <= window["context_size"].iloc[0]
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert (~lengths.isin([512, 1024, 2048, 4096])).sum() <= docs.rdd.getNumPartitions()
    assert pack_documents(no_docs, tokenizer_file, 2).count() == 0

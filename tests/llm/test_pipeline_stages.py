"""The stages of the corpus pipeline on rows whose identifiers repeat or are missing."""

import pytest

import corpus_pipeline as pipeline

# Sentences made up for the test.
ONE = "the quick survey of rivers took all of spring and most of the summer as well"
TWO = "nobody had counted the boats before the harbour master asked for a full list of them"
ROWS = [(1, ONE, "en"), (1, ONE, "en"), (1, TWO, "en"), (2, ONE, None), (None, TWO, "en"), (None, ONE, None), (3, None, "en"),
        (4, "", None), (5, "1234 5678 ...", None)]


@pytest.fixture(params=["parquet", "made"])
def docs(request, spark, scratch_dir):
    made = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    spark.createDataFrame([(1, TWO)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    if request.param == "made":
        return made
    made.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    return spark.read.parquet(f"{scratch_dir}/documents.parquet")


def texts(rows):
    assert rows.columns == ["doc_id", "text", "lang"]
    return sorted((r.text or "") for r in rows.collect())


def test_copies_go_by_row(spark, docs, scratch_dir):
    assert texts(pipeline.drop_exact_copies(spark, docs, scratch_dir)) == sorted(["", "1234 5678 ...", ONE, TWO])
    assert texts(pipeline.drop_near_copies(spark, docs, scratch_dir)) == sorted(["", "1234 5678 ...", ONE, TWO])


def test_leaks_go_by_row(spark, docs, scratch_dir):
    left = pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert texts(left) == sorted(["", "", "1234 5678 ...", ONE, ONE, ONE, ONE])


def test_languages_are_told_by_the_text(spark, docs, scratch_dir):
    odd = spark.createDataFrame([(6, "xq zzkw vvrrt qqpl mmnx wwzt kkjq", "en"), (7, "日本語のテキストです", None)], docs.schema)
    # Three samples of each sentence make its n-grams known.
    left = texts(pipeline.keep_known_languages(spark, docs.unionAll(docs).unionAll(odd), scratch_dir))
    assert left == sorted([ONE] * 8 + [TWO] * 4)
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null AS string) AS lang")
    assert pipeline.keep_known_languages(spark, unlabelled, scratch_dir).count() == len(ROWS)


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES[:-1]])
def test_stages_without_documents(spark, docs, scratch_dir, stage):
    assert stage(spark, docs.limit(0), scratch_dir).count() == 0

"""Small tables with odd rows, made up for the tests."""

import os

import pytest

SCHEMA = "doc_id long, text string, score double, id string, label string"


@pytest.fixture()
def odd_docs(spark):
    """Nulls, empty and blank texts, a very long one, copies and a column of each name
    that the operators use themselves."""
    words = [f"word{i % 977}" for i in range(60_000)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "same text here"), (5, "same text here"), (6, "Same text here"),
            (7, " ".join(words)), (8, "x" * 200_000), (9, "été à la plage, 1 2 3!"), (10, "日本語のテキスト"), (11, "..."),
            (None, "a row without an identifier")]
    return spark.createDataFrame([(*r, 0.5, "id", "label") for r in rows], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")

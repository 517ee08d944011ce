"""From raw documents to packed training windows, in five stages.

Each stage takes the session, what the stage before kept, and the folder of tables. All
but the last return documents with their columns as they were. They judge rows, not
identifiers: rows that share a doc_id or have none are kept or dropped each for itself.
Without documents each stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.decontamination import benchmark_passages
from tickerlake.llm.exact import exact_duplicates
from tickerlake.llm.jobs import END_OF_DOCUMENT, tokenizer_path
from tickerlake.llm.language import fit_languages, identify_languages
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.rows import ROW, with_row_keys
from tickerlake.llm.simhash import near_duplicates
from tickerlake.llm.storage import without
from tickerlake.session import checkpoint_dir, read_table, unique_name

# Least share of a text's n-grams that a known language must hold.
LEAST_LANGUAGE = 0.1


def _less(rows: DataFrame, gone: DataFrame) -> DataFrame:
    return without(rows, gone, ROW).drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in, which includes
    those without a letter. Where no document has a language, all stay."""
    filters = fit_languages(docs)
    if not filters.languages:
        return docs
    rows = with_row_keys(docs)
    judged = identify_languages(rows, filters, id_column=ROW)
    return _less(rows, judged.where(judged.score < LEAST_LANGUAGE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text keep one."""
    rows = with_row_keys(docs)
    return _less(rows, exact_duplicates(rows, id_column=ROW).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep one."""
    rows = with_row_keys(docs)
    found = near_duplicates(rows, id_column=ROW, shingle_words=4, radius=4)
    return _less(rows, found.where(found[ROW] != found.component_id))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    rows = with_row_keys(docs)
    return _less(rows, benchmark_passages(rows, read_table(spark, tables_dir, "benchmark"), id_column=ROW))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    return pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's result is written to a new folder in the shared checkpoint folder and
    read again from there, so a lost executor never costs more than one stage. The
    folders stay, for looking into what each stage kept.
    """
    folder = f"{checkpoint_dir(spark)}/{unique_name('corpus')}"
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

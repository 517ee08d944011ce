"""Corpus jobs over a folder of tables: documents, labels, pages and benchmark.

Each takes the session and the folder, reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import read_table

from .decontamination import benchmark_passages
from .exact import exact_duplicates
from .html import main_text
from .language import fit_languages, identify_languages
from .licenses import license_notices
from .ngram_join import similar_documents
from .packing import pack_documents
from .quality import fit_quality, score_quality
from .sampling import fold, labelled_sample
from .simhash import near_duplicates
from .toxicity import score_toxicity
from .urls import judge_urls

# Rules for page addresses; a host stands for its subdomains too.
URL_RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules (host, path, verdict)
"""
# Scores from here on count as label 1.
LEAST_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
# The tokenizer's id for the end of a document.
END_OF_DOCUMENT = 2


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, with their wording differences."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash of four-word shingles and its group within four bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat with at most a fifth of the words edited."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return main_text(read_table(spark, tables_dir, "pages"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page's address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.sql(URL_RULES_SQL))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out of the fit."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(docs, labelled_sample(docs, labels.where(~held_out), "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training windows of up to 4096 tokens. The tokenizer lies
    in the folder that the environment variable TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT)


def tokenizer_path() -> str:
    """The vocabulary file for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def judge_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out of the index."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold("doc_id", 4) == 2
    return score_toxicity(docs, labelled_sample(docs, labels.where(~held_out), "toxic")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
        "evidence")


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts, of which the latest document stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="max")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out of the filters."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that share at least 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)

"""Corpus jobs: each takes (spark, tables folder) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.llm import (
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    quality_model,
    quality_rules,
    text_likelihood,
    token_alignment,
    url_rules,
    vector_search,
)
from gigledger.llm.learning import is_held_out

#: Score from which a document counts as good.
GOOD_SCORE = 0.7

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How often and when in training the mix uses each document; sources weigh 5, 2, 1 in turn."""
    docs = _table(spark, tables, "documents")
    return mixing.mix_sources(docs, mixing.repeating_weights(docs), max_repeats=3)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, but for one word at most."""
    return line_dedup.repeated_lines(_table(spark, tables, "documents"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the URL of each page, and the rule behind it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, by a model learned from three quarters of them."""
    docs = _table(spark, tables, "documents")
    model = language.train(docs.filter(~is_held_out(F.col("doc_id"))))
    return language.identify(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts that quality rules look at, and whether each document passes them."""
    return quality_rules.apply_rules(_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The training sequence and position of every piece of every document."""
    return packing.pack(_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of each document, by a model learned from the labels of three quarters of them."""
    docs = _table(spark, tables, "documents")
    model = quality_model.train(docs.filter(~is_held_out(F.col("doc_id"))), _table(spark, tables, "labels"))
    return quality_model.score_documents(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = vector_search.quantize(_table(spark, tables, "embeddings"))
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds already."""
    return passage_dedup.repeated_passages(_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of four words."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"), width=4)


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 probability of each document, by a model learned from four fifths of them."""
    return text_likelihood.score_texts(_table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def token_links(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies fit together in each document.

    ``tokenizers`` is the folder with both, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_texts(_table(spark, tables, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")

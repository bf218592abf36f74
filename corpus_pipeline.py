"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, documents, tables folder) and
works on all that the one before has kept; all but the last return documents with
their columns.  ``run`` applies them, storing each result in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.llm import line_dedup, mixing, near_dedup, packing, quality_model
from gigledger.llm.jobs import GOOD_SCORE
from gigledger.llm.learning import is_held_out
from gigledger.llm.store import materialize, unused_name, with_places


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier scores 0.7 or higher."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = quality_model.train(docs.filter(~is_held_out(F.col("doc_id"))), labels)
    return quality_model.keep_scored(docs, model, GOOD_SCORE)


def distinct_rows(docs: DataFrame, given_id: str) -> DataFrame:
    """One row per doc_id and text, each with a ``doc_id`` of its own; ``given_id`` names a new column for the one it came with.

    Only rows that share a doc_id, or have none, get another: a hash of both, above
    usual ids, so that of equal texts the one with an id to itself counts as the first.
    """
    shared = materialize(docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(
        F.col("doc_id").alias("shared_id")), "shared-ids")
    is_shared = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    own_id = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    alone = docs.join(shared, is_shared, "left_anti").withColumn(given_id, F.col("doc_id"))
    others = docs.join(shared, is_shared, "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(others.withColumn(given_id, F.col("doc_id")).withColumn("doc_id", own_id))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those that mostly repeat one other document go."""
    given_id = unused_name(docs, "given_id")
    rows = distinct_rows(docs, given_id)
    left = line_dedup.drop_repeats(rows, line_dedup.repeated_lines(rows))
    return left.withColumn("doc_id", F.col(given_id)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    given_id = unused_name(docs, "given_id")
    rows = distinct_rows(docs, given_id)
    surplus = near_dedup.near_duplicates(rows).filter("not kept").select("doc_id")
    return rows.join(surplus, "doc_id", "left_anti").withColumn("doc_id", F.col(given_id)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in training order, each as often as the weight of its source asks for."""
    given_id = unused_name(docs, "given_id")
    rows = distinct_rows(docs, given_id)
    stream = mixing.training_stream(rows, mixing.mix_sources(rows, mixing.repeating_weights(rows)))
    return stream.withColumn("doc_id", F.col(given_id)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The text of every piece of every document, with its sequence and position; sequences follow the training order."""
    return packing.pack_in_order(*with_places(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables), "corpus")
    return STAGES[-1][1](spark, docs, tables)

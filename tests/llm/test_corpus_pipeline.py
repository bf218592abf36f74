"""The pipeline on the small tables and on odd rows: columns, order of stages and whole results."""

import random

import pytest
from corpus_rows import DOCUMENTS, ODD_TEXTS, document_rows, sentence
from pyspark.sql import functions as F

import corpus_pipeline
from gigledger.llm.mixing import count_words


def test_each_stage_works_on_what_the_one_before_kept(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.dtypes == first.dtypes
        counts.append(docs.select("doc_id").distinct().count())
    assert first.count() > counts[0] > counts[2] > 0 and counts == sorted(counts, reverse=True)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.agg(F.sum("n_words")).first()[0] == docs.agg(F.sum(count_words(F.col("text")))).first()[0]


def test_near_copies_leave_nothing_behind(spark, tmp_path):
    rng = random.Random(5)
    pages = [[sentence(rng, 14) for _ in range(12)] for _ in range(30)]
    copies = [[*page[:k % 12], sentence(rng, 14), *page[k % 12 + 1:]] for k, page in enumerate(pages)]
    rows = [(k, "\n".join(x), "en", "a", 0, k) for k, x in enumerate(pages + copies)] + [(None, sentence(rng, 50), "en", "a", 0, 0)]
    docs = spark.createDataFrame(rows, f"{DOCUMENTS}, given_id long")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[1:]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
    packed = {(r.doc_id, r.text) for r in docs.collect()}
    assert packed == {(r[0], r[1]) for r in rows if r[0] is None or r[0] < 30}


def test_stages_take_odd_and_no_rows(spark, data_dir):
    odd = spark.createDataFrame(document_rows(ODD_TEXTS) + [(None, None, None, None, None), (1, "", None, None, 0)], DOCUMENTS)
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, f"{data_dir}/sf0.001").collect()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates])
def test_rows_that_share_an_id_are_told_apart_by_text(spark, stage):
    rng = random.Random(11)
    copied, known, clean, unnamed = (sentence(rng, 40) for _ in range(4))
    rows = [(7, copied), (7, copied), (7, copied), (3, known), (8, known), (8, clean), (None, unnamed), (None, unnamed), (None, known)]
    docs = spark.createDataFrame([(k, text, "en", "s", len(text)) for k, text in rows], DOCUMENTS)
    left = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(7, copied), (3, known), (8, clean), (None, unnamed)], key=str)

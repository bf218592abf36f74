"""Held-out accuracy of the trained models, and their results on odd texts."""

import pytest
from corpus_rows import DOCUMENTS, ODD_TEXTS, document_rows
from pyspark.sql import functions as F

from gigledger.llm import language, quality_model
from gigledger.llm.learning import is_held_out


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    return read("documents"), read("labels")


def area_under_curve(scores, labels):
    order = sorted(zip(scores, labels, strict=True))
    good = [k for k, (_, label) in enumerate(order) if label]
    return (sum(good) - len(good) * (len(good) - 1) / 2) / (len(good) * (len(order) - len(good)))


def test_languages_of_held_out_texts(spark, tables):
    docs = tables[0]
    model = language.train(docs.filter(~is_held_out(F.col("doc_id"))))
    held = docs.filter(is_held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = held.select("doc_id", "lang").join(language.identify(held, model), "doc_id").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert sum(right) >= 0.95 * len(right)
    accepted = [r.lang == r.lang_pred for r in rows if r.accepted]
    assert len(accepted) > 0.8 * len(rows) and sum(accepted) >= 0.98 * len(accepted)

    odd = {r.doc_id: r for r in language.identify(spark.createDataFrame(document_rows(ODD_TEXTS), DOCUMENTS), model).collect()}
    assert [odd[k].lang_pred == "und" for k in range(len(ODD_TEXTS))] == [
        not any(map(str.isalpha, text or "")) for text in ODD_TEXTS]
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_no_language_is_learned_from_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    got = language.identify(docs, language.train(docs)).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in got] == [("und", 0.0, False)] * 2


def test_quality_of_held_out_texts(spark, tables):
    docs, labels = tables
    model = quality_model.train(docs.filter(~is_held_out(F.col("doc_id"))), labels)
    held = quality_model.score_documents(docs.filter(is_held_out(F.col("doc_id"))), model).join(labels, "doc_id").collect()
    assert area_under_curve([r.score for r in held], [r.quality for r in held]) > 0.9

    texts = spark.createDataFrame(document_rows(ODD_TEXTS), DOCUMENTS)
    odd = quality_model.score_documents(texts, model).orderBy("doc_id").collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd[:3]}) == 1
    least = sorted(r.score for r in odd)[5]
    kept = quality_model.keep_scored(texts, model, least).collect()
    assert {r.doc_id: r.text for r in kept} == {r.doc_id: ODD_TEXTS[r.doc_id] for r in odd if r.score >= least}


def test_quality_without_labels_and_with_one_class(spark):
    docs = spark.createDataFrame([(k, f"text number {k}") for k in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(20)] + [(None, 0), (3, None)], "doc_id long, quality int")
    score = lambda labels: {round(r.score, 6) for r in quality_model.score_documents(docs, quality_model.train(docs, labels)).collect()}
    assert score(labels.limit(0)) == {0.5}
    assert score(labels.filter("quality = 1")) == {1.0}

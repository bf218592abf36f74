"""Top-k search by inner product against a full comparison."""

import math
import random

import numpy as np
import pytest

from gigledger.llm import vector_search


def brute(rows, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i in queries):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[v])), v) for v in whole if v != q)[:k]
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)]
    return sorted(out)


def check(spark, rows, k=5):
    vectors = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(vectors, vectors.filter("vec_id % 7 = 0"), k).collect()
    assert sorted(tuple(r) for r in got) == brute(rows, {i for i, _ in rows if i is not None and i % 7 == 0}, k)


def test_best_vectors_with_ties_nulls_and_odd_numbers(spark, monkeypatch):
    rng = random.Random(1)
    values = [k / 8 for k in range(-8, 9)]
    rows = [(k, [rng.choice(values) for _ in range(12)]) for k in range(300)]
    rows += [(k, rows[0][1]) for k in range(300, 340)]
    rows += [(350, None), (357, [None, 1.0] + [0.0] * 10), (364, [float("nan")] * 12), (371, [float("inf")] * 12), (378, [0.0] * 12)]
    check(spark, rows)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    check(spark, rows)


def test_fewer_vectors_than_asked_for(spark):
    check(spark, [(7, [1.0, 2.0]), (8, [0.5, -1.0]), (14, [0.0, 0.0])])
    check(spark, [(7, [1.0])])
    check(spark, [(1, [1.0])])


def test_large_components_are_scored_exactly(spark):
    rng = random.Random(3)
    rows = [(k, [rng.uniform(-2e5, 2e5) for _ in range(20)]) for k in range(60)]
    rows += [(70, [3e5] + [0.0] * 19), (77, [-4e8] + [0.0] * 19), (84, [5.0] + [0.0] * 19)]
    rows = [(k, [float(np.float32(x)) for x in v]) for k, v in rows]
    check(spark, rows)


def test_a_score_too_high_for_a_long_raises(spark):
    with pytest.raises(Exception, match="does not fit a long"):
        check(spark, [(7, [1e15]), (14, [1e15])])

"""Hard negatives against a full comparison, on made-up vectors."""

import math
import random

import pytest

from gigledger.llm import hard_negatives, vector_search


def brute(rows, anchors, positives=5, negatives=3, low=50, high=95):
    whole = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = (label, [math.floor(256 * x) for x in v])
    out = []
    for a in filter(anchors, whole):
        label, own = whole[a]
        order = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, (other, v) in whole.items() if i != a)
        for score, positive, _ in [x for x in order if x[2]][:positives]:
            fits = [(i, -s) for s, i, same in order if not same and -low * score <= -100 * s <= -high * score]
            out += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **limits):
    vectors = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), keep=["label"])
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, "vec_id % 5 = 0", **limits).collect())


def test_windows_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(2)
    values = [k / 4 for k in range(-3, 5)]
    rows = [(k - 40, rng.randrange(3), [rng.choice(values) for _ in range(6)]) for k in range(240)]
    rows += [(k, 1, rows[100][2]) for k in range(300, 330)] + [(k, 2, [0.0] * 6) for k in range(400, 406)]
    rows += [(500, None, [1.0] * 6), (505, 1, None), (510, 1, [None] + [1.0] * 5), (515, 1, [math.nan] * 6), (520, 1, [math.inf] * 6),
             (None, 1, [1.0] * 6), (525, 7, [1.0] * 6), (530, 1, []), (535, 1, [1.0])]
    want = brute(rows, lambda i: i % 5 == 0)
    assert len(want) > 300
    assert mined(spark, rows) == want
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    assert mined(spark, rows + rows[:50]) == want
    assert mined(spark, rows, positives=2, negatives=1, low=10, high=99) == brute(rows, lambda i: i % 5 == 0, 2, 1, 10, 99)


def test_few_rows_and_none(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(5, 1, [1.0])]) == []
    assert mined(spark, [(5, 1, [1.0]), (6, 1, [1.0]), (7, 2, [0.9])]) == [(5, 6, 1, 7, 65536, 58880)]


def test_scores_beyond_the_exact_range_of_floats(spark):
    big = 3e5 + 1 / 256
    rows = [(5, 1, [big] * 40), (6, 1, [big] * 40), (7, 2, [big * 0.9] * 40), (8, 2, [big * 0.9] * 39 + [big * 0.9 + 1 / 256])]
    assert mined(spark, rows) == brute(rows, lambda i: i % 5 == 0)


@pytest.mark.parametrize("key", [(0, 0, True, 0), (-5, -(2**63), False, -(2**63)), (2**63 - 1, 2**63 - 1, True, 2**63 - 1)])
def test_keys_round_trip(key):
    assert hard_negatives.unpack_key(hard_negatives.pack_key(*key)) == key

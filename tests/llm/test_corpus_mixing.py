"""Mixing by weights and packing: totals, limits and exact round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_rows import DOCUMENTS, ODD_TEXTS, document_rows, sentence, words
from gigledger.llm import mixing, packing
from gigledger.llm.store import materialize, with_places


def corpus(rng):
    sizes = {"a": 40, "b": 200, "c": 30, None: 25, "e": 3}
    texts = [(s, sentence(rng, rng.randrange(1, 60))) for s, n in sizes.items() for _ in range(n)]
    rng.shuffle(texts)
    rows = [(k, t, "en", s, len(t)) for k, (s, t) in enumerate(texts)]
    return rows + [(1000 + k, t, None, "a", None) for k, t in enumerate(ODD_TEXTS[:-1])] + [rows[0]]


def brute_targets(sizes, weights):
    """Share by weight; cap at 3 times the size and share the excess until none is above."""
    total, fixed = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        level = (total - sum(fixed.values())) / sum(free.values())
        above = {s: 3 * sizes[s] for s, w in free.items() if level * w > 3 * sizes[s]}
        if not above:
            return {**fixed, **{s: level * w for s, w in free.items()}}
        fixed |= above


def test_sources_meet_their_targets(spark):
    rows = corpus(random.Random(1))
    docs = spark.createDataFrame(rows, DOCUMENTS)
    run = lambda: mixing.mix_sources(docs, mixing.repeating_weights(docs)).collect()
    mixed = run()
    assert len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r.size == len(words(dict((x[0], x[1]) for x in rows)[r.doc_id]))
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) <= 3
        assert all(0 <= p <= 1 for p in r.positions) and list(r.positions) == sorted(r.positions)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = brute_targets(sizes, dict(zip(["a", "b", "c", "e", None], [5, 2, 1, 5, 2], strict=True)))
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert [r.asDict() for r in mixed] == [r.asDict() for r in run()]
    firsts = [r.positions[0] for r in mixed if r.positions]
    assert firsts == sorted(firsts)


def test_training_stream_repeats_documents_in_order(spark):
    docs = spark.createDataFrame(corpus(random.Random(2))[:-1], DOCUMENTS)
    mixed = mixing.mix_sources(docs, mixing.repeating_weights(docs))
    stream = mixing.training_stream(docs, mixed)
    assert stream.columns == docs.columns
    named = docs.withColumns({"used_id": docs.n_chars, "use_position": docs.n_chars, "use_positions": docs.n_chars})
    assert all(r.used_id == r.use_position == r.n_chars for r in mixing.training_stream(named, mixed).collect())
    assert Counter(r.doc_id for r in stream.collect()) == Counter({r.doc_id: len(r.positions) for r in mixed.collect() if r.positions})


def test_mixing_nothing_and_blank_sources(spark):
    for rows in ([], [(1, None, None, None, None), (2, " ", None, "x", 1)]):
        docs = spark.createDataFrame(rows, DOCUMENTS)
        got = mixing.mix_sources(docs, mixing.repeating_weights(docs)).collect()
        assert [(r.size, r.taken, list(r.positions)) for r in got] == [(0, 0, [])] * len(rows)


def test_curriculum_positions_follow_the_schedule(spark):
    point = "array(struct(0D as progress, 2D as weight), struct(1D as progress, 0D as weight))"
    shares = spark.range(0, 11).selectExpr("id / 10 as share", f"{point} as schedule")
    for r in shares.select("share", mixing.due_progress(shares.schedule, shares.share).alias("at")).collect():
        assert r["at"] == pytest.approx(1 - np.sqrt(1 - r.share), abs=1e-6)


def test_best_fit_respects_room_clusters_and_sources():
    rng = np.random.default_rng(1)
    lengths, sources, clusters = rng.integers(1, 101, 600), rng.integers(-1, 3, 600), rng.integers(-1, 40, 600)
    bins, offsets = packing.best_fit(lengths, sources, clusters, 100, 4)
    for k in np.unique(bins):
        own = np.flatnonzero(bins == k)
        own = own[np.argsort(offsets[own])]
        assert offsets[own[0]] == 0 and np.array_equal(offsets[own][1:], np.cumsum(lengths[own])[:-1]) and lengths[own].sum() <= 100
        assert max(Counter(c for c in clusters[own] if c >= 0).values(), default=1) == 1
        assert max(Counter(s for s in sources[own] if s >= 0).values(), default=1) <= 4


def brute_best_fit(lengths, clusters, capacity):
    """The number of sequences when each piece goes to the tightest one that takes it."""
    rooms = []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], clusters[k])):
        fits = [b for b in rooms if b[0] >= lengths[k] and clusters[k] not in b[1]]
        best = min(fits, key=lambda b: b[0], default=None)
        if best is None:
            rooms.append(best := [capacity, set()])
        best[0] -= lengths[k]
        best[1].add(clusters[k])
    return len(rooms)


def test_best_fit_needs_as_few_sequences_as_a_plain_search():
    rng = np.random.default_rng(2)
    lengths, clusters = rng.integers(1, 60, 400), rng.integers(0, 60, 400)
    bins, _ = packing.best_fit(lengths, np.full(400, -1), clusters, 100, 1)
    assert abs(len(np.unique(bins)) - brute_best_fit(lengths.tolist(), clusters.tolist(), 100)) <= 1


def test_packing_places_every_word_once(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([3, 30, 64, 65, 200])) for _ in range(150)]
    texts += [texts[0]] * 12 + ODD_TEXTS
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS)
    placed = packing.pack(docs, capacity=64, per_source=5).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        pieces[r.doc_id].append((r.doc_start, r.n_words))
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        at = 0
        for start, n in sorted(pieces.get(k, [])):
            assert start == at and 0 < n <= 64
            at += n
        assert at == len(words(text))
    for rows in sequences.values():
        rows.sort(key=lambda r: r.slot_start)
        assert all(a.slot_start + a.n_words == b.slot_start for a, b in zip(rows, rows[1:])) and rows[0].slot_start == 0
        assert rows[-1].slot_start + rows[-1].n_words <= 64 and len(rows) <= 5
        assert len({texts[r.doc_id] for r in rows}) == len(rows)
    assert packing.pack(docs.limit(0)).count() == 0


def test_packing_in_order_keeps_texts_and_their_order(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(1500)] + ["  " + sentence(rng, 1000).replace(" ", " \n") + " ", *ODD_TEXTS]
    rng.shuffle(texts)
    rows = [(k, t, None, "abc"[k % 3], None) for k, t in enumerate(texts)]
    docs = materialize(spark.createDataFrame(rows, DOCUMENTS).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id"), "ordered-texts")
    placed = packing.pack_in_order(*with_places(docs), capacity=64, per_source=5, group_pieces=200).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        assert len(words(r.text)) == r.n_words
        pieces[r.doc_id].append((r.doc_start, r.text))
        sequences[r.sequence_id].append(r)
    assert {k: "".join(t for _, t in sorted(own)) for k, own in pieces.items()} == {k: t for k, t in enumerate(texts) if words(t)}
    for own in sequences.values():
        own.sort(key=lambda r: r.slot_start)
        assert [r.slot_start for r in own] == list(np.cumsum([0] + [r.n_words for r in own[:-1]])) and sum(r.n_words for r in own) <= 64
        assert max(Counter(r.source for r in own).values()) <= 5 and len({r.doc_id for r in own}) == len(own)
    number = {k: n for n, k in enumerate(sorted(sequences))}
    short = [r for r in placed if r.n_words < 64]
    assert np.corrcoef([number[r.sequence_id] for r in short], [r.doc_id for r in short])[0, 1] > 0.95
    assert packing.pack_in_order(*with_places(docs.limit(0))).count() == 0

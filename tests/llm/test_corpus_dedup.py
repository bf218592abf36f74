"""Repeated lines, repeated passages and near-duplicate documents against brute force."""

import random
from itertools import combinations

import pytest

from corpus_rows import DOCUMENTS, ODD_TEXTS, document_rows, lower, sentence, shuffled, words
from gigledger.llm import line_dedup, near_dedup, passage_dedup
from gigledger.llm.components import connected_components


def shingles(text, width):
    w = words(lower(text))
    return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def brute_components(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {k: (len(sets[k]), find(k), find(k) == k) for k in range(len(texts))}


def edited(rng, text, n):
    w = text.split(" ")
    for _ in range(n):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


def families(rng, n, size, length):
    """Texts and copies of them with 0 to 7 other words; some links are near the limit."""
    out = []
    for _ in range(n):
        base = sentence(rng, length)
        out += [base, base.upper(), base.replace(" ", "\n"), *(edited(rng, base, rng.randrange(8)) for _ in range(size))]
    return out


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_are_the_components_of_similar_texts(spark, width):
    rng = random.Random(4)
    texts = shuffled([*families(rng, 25, 5, 90), *families(rng, 5, 3, 6), *ODD_TEXTS, *ODD_TEXTS, "two words", "Two  words"])
    got = near_dedup.near_duplicates(spark.createDataFrame(document_rows(texts), DOCUMENTS), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_components(texts, width, 80)


def test_near_duplicates_split_large_clusters_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 500)
    rng = random.Random(5)
    texts = shuffled(families(rng, 2, 40, 80))
    got = near_dedup.near_duplicates(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_components(texts, 5, 80)


def test_near_duplicates_of_repeated_and_null_ids(spark):
    text, other = sentence(random.Random(1), 40), sentence(random.Random(2), 40)
    rows = [(7, text), (7, text), (3, text), (None, text), (None, other), (9, None), (9, other)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == sorted(
        [("7", "3", False)] * 2 + [("3", "3", True), ("None", "3", False), ("None", "9", False), ("9", "9", True), ("9", "9", True)])
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(5, k) for k in range(100, 150)] + [(7, 7), (None, 3), (150, 151), (151, 150)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{k: 20 for k in range(20, 61)}, 5: 5, **{k: 5 for k in range(100, 150)}, 150: 150, 151: 150}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_lines(texts):
    seen, out = [], {}
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            w = words(lower(line))
            if not w:
                continue
            exact = next((at for at, other in seen if other == w), None)
            near = next((at for at, other in seen if other != w and min(len(w), len(other)) >= 4 and one_edit(w, other)), None)
            if exact or near:
                out[doc, number] = exact is None
            seen.append(((doc, number), w))
    return out


def line_texts(rng):
    lines = [sentence(rng, rng.randrange(1, 40)) for _ in range(60)]

    def changed(line):
        w = line.split(" ")
        k = rng.randrange(len(w))
        kind = rng.randrange(5)
        return " ".join([w[:k] + ["other"] + w[k + 1:], w[:k] + w[k + 1:], w[:k] + ["more"] + w[k:], w, w[:k] + ["x", "y"] + w[k + 1:]][kind])

    return ["\n".join(changed(rng.choice(lines)) for _ in range(rng.randrange(1, 6))) for _ in range(60)]


def test_repeated_lines_are_those_equal_or_one_word_from_an_earlier_line(spark):
    rng = random.Random(8)
    short = ["\n".join(" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 10))) for _ in range(6)) for _ in range(40)]
    texts = [*line_texts(rng), *ODD_TEXTS, "a b c d\na b c d\n\na  B\tc d", *short, "All rights reserved.", "New\nall rights  reserved."]
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS)
    got = line_dedup.repeated_lines(docs)
    rows = got.collect()
    want = brute_lines(texts)
    assert {(r.doc_id, r.line) for r in rows} == set(want) and len(rows) == len(want)
    assert all((r.kept_doc_id, r.kept_line) < (r.doc_id, r.line) for r in rows)
    left = {r.doc_id: r for r in line_dedup.drop_lines(docs, got).collect()}
    for k, text in enumerate(texts):
        lines = [x for n, x in enumerate((text or "").split("\n")) if (k, n) not in want]
        untouched = not any(doc == k for doc, _ in want)
        if untouched:
            assert left[k].text == text
        elif any(words(x) for x in lines):
            assert left[k].text == "\n".join(lines)
        else:
            assert k not in left


def test_repeated_lines_of_null_and_repeated_ids(spark):
    line = sentence(random.Random(3), 12)
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line), (None, None)], "doc_id long, text string")
    assert [(r.doc_id, r.kept_doc_id) for r in line_dedup.repeated_lines(docs).collect()] == [(2, 1)]
    assert line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs)).count() == 4
    empty = docs.limit(0)
    assert line_dedup.drop_lines(empty, line_dedup.repeated_lines(empty)).count() == 0


def test_repeated_passages_keep_the_earliest_and_give_offsets(spark):
    rng = random.Random(6)
    own = [sentence(rng, 15) for _ in range(8)]
    passage = "\n".join(sentence(rng, 12) for _ in range(5))
    short = sentence(rng, 20)
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"é😀 {own[2]}\n{passage}", f"{own[3]}\n{short}", f"{short}\n{own[4]}",
             f"{passage}\n\n{own[5]}\n{passage.upper()}", *ODD_TEXTS[:-1]]
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS)
    found = passage_dedup.repeated_passages(docs)
    got = {(r.doc_id, texts[r.doc_id][r.start:r.end], r.n_words, r.kept_doc_id) for r in found.collect()}
    assert got == {(1, passage, 60, 0), (4, passage, 60, 0), (4, passage.upper(), 60, 0)}
    cut = {r.doc_id: r.text for r in passage_dedup.cut_passages(docs, found).collect()}
    assert cut == {**dict(enumerate(texts)), 1: f"é😀 {own[2]}\n", 4: f"\n\n{own[5]}\n"}


def brute_passages(texts, size):
    """Word ranges of each text whose windows of ``size`` words occur earlier, without overlap."""
    first, out = {}, {}
    for doc, text in enumerate(texts):
        w = words(lower(text))
        repeated = set()
        for k in range(len(w) - size + 1):
            kept_doc, place = first.setdefault(tuple(w[k:k + size]), (doc, k))
            if kept_doc != doc or k - place >= size:
                repeated.update(range(k, k + size))
        starts = sorted(k for k in repeated if k - 1 not in repeated)
        ends = sorted(k + 1 for k in repeated if k + 1 not in repeated)
        if starts:
            out[doc] = list(zip(starts, ends, strict=True))
    return out


@pytest.mark.parametrize("size", [50, 7])
def test_repeated_passages_begin_and_end_anywhere(spark, size):
    rng = random.Random(9)
    texts = [sentence(rng, 300) for _ in range(6)]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            source = rng.choice(texts).split(" ")
            at = rng.randrange(len(source))
            parts += [sentence(rng, rng.randrange(1, 20)), " ".join(source[at:at + rng.randrange(1, 150)])]
        texts.append(" ".join(parts))
    texts += [edited(rng, texts[0], 1), texts[1].replace(" ", "\n", 90).upper(), *ODD_TEXTS, "x " * 300, "é x y z " * 100, "x " * 49]
    found = passage_dedup.repeated_passages(spark.createDataFrame(document_rows(texts), DOCUMENTS), size).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        before, own = words(texts[r.doc_id][:r.start]), words(texts[r.doc_id][r.start:r.end])
        assert len(own) == r.n_words and r.kept_doc_id <= r.doc_id
        got.setdefault(r.doc_id, []).append((len(before), len(before) + len(own)))
    assert got == brute_passages(texts, size)


def test_documents_that_mostly_repeat_others_go_whole(spark):
    rng = random.Random(21)
    lines = [sentence(rng, 12) for _ in range(10)]
    new, shared, own = (sentence(rng, 12) for _ in range(3))
    texts = ["\n".join(x) for x in (lines, [*lines[:9], new], [new, own], [own, lines[0], shared], [new, shared, sentence(rng, 12)])]
    docs = spark.createDataFrame(document_rows([*texts, *ODD_TEXTS]), DOCUMENTS)
    left = {r.doc_id: r.text for r in line_dedup.drop_repeats(docs, line_dedup.repeated_lines(docs)).collect()}
    # The second text is a copy of the first.  The line that only it had stays where it occurs next, and only there.
    assert left.pop(0) == texts[0] and left.pop(2) == texts[2]
    assert left.pop(3) == shared and left.pop(4) == texts[4].split("\n")[2]
    assert list(left.values()) == ODD_TEXTS


def test_other_columns_may_have_any_name(spark):
    line = sentence(random.Random(4), 60)
    names = ["removed_id", "removed_lines", "text_left", "cuts", "cut_id", "Cuts_"]
    docs = spark.createDataFrame([(k, text, *range(len(names))) for k, text in ((1, line), (2, f"{line}\nnew"))], ["doc_id", "text", *names])
    for left in (line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs)),
                 passage_dedup.cut_passages(docs, passage_dedup.repeated_passages(docs))):
        assert sorted((r[0], r[1].strip(), *r[2:]) for r in left.collect()) == [(1, line, *range(len(names))), (2, "new", *range(len(names)))]

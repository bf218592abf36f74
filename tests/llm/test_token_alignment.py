"""Token alignment against whole texts encoded and compared token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, document_rows, sentence
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gigledger.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = (f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PATHS[1])


def groups_of(text, tokenizers):
    """[(a ids, b ids)] of a text, or none if tokens don't spell it."""
    a, b = tokenizers
    alphabet = T.byte_level_alphabet()
    a_tokens = [(k, bytes(alphabet[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
    b_tokens = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
    whole = (" " + text).encode()
    if not text or any(b"".join(t for _, t in x) != whole for x in (a_tokens, b_tokens)):
        return []
    ends = [set(np.cumsum([len(t) for _, t in x]).tolist()) for x in (a_tokens, b_tokens)]
    cuts, out = sorted(ends[0] & ends[1]), []
    for tokens in (a_tokens, b_tokens):
        at, groups = 0, [[] for _ in cuts]
        for k, t in tokens:
            groups[next(i for i, c in enumerate(cuts) if at < c)].append(k)
            at += len(t)
        out.append(groups)
    return list(zip(*out))


def brute(texts, tokenizers):
    found = [groups_of(t or "", tokenizers) for t in texts]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in found]
    common = Counter(pair for linked in links for pair in linked)
    best = defaultdict(int)
    for (a, _), n in common.items():
        best[a] = max(best[a], n)
    rows = []
    for k, (groups, linked) in enumerate(zip(found, links)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((k, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(linked.values()),
                     sum(n for (a, b), n in linked.items() if common[a, b] == best[a]), sum(n * common[p] for p, n in linked.items()),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


def aligned(spark, texts):
    docs = spark.createDataFrame(document_rows(texts), "doc_id long, text string, lang string, n_a string, block long")
    return sorted(tuple(r)[:8] for r in T.align_texts(docs, *PATHS).collect())


def test_texts_match_a_token_by_token_comparison(spark, tokenizers, monkeypatch):
    rng = random.Random(4)
    # Made-up odd texts: white space of all kinds, special tokens as text, signs that stand for spaces, long runs.
    odd = [*ODD_TEXTS, "a  b   c", " lead", "trail ", "line\n next\n\n  x", "<|endoftext|> </s> <s> <0x41>", "under▁score ▁ x", "tab\tx y\t z", "it's we'll DON'T",
           "naïve café — 東京都 に", "a b  c d  e", "ﬁne ½ Å Å", "===== ---- ....", "x" * 4000, "ab" * 900 + " " + "=-" * 700, "1234567 89,01", "​ zero ﻿", "\x00 nul"]
    texts = odd + [sentence(rng, rng.randrange(1, 60)) for _ in range(120)] + ["The cat sat on the mat."] * 9
    want = brute(texts, tokenizers)
    assert sum(r[1] > 0 for r in want) > 130
    assert aligned(spark, texts) == want
    monkeypatch.setattr(T, "BLOCK_PIECES", 40)
    monkeypatch.setattr(T, "TEXTS_AT_ONCE", 7)
    assert aligned(spark, texts) == want


def test_no_texts_and_repeated_rows(spark, tokenizers):
    assert aligned(spark, []) == []
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, None)], "doc_id long, text string")
    rows = [tuple(r)[:8] for r in T.align_texts(docs, *PATHS).collect()]
    one = brute(["same text"] * 2, tokenizers)[0][1:]
    assert sorted(rows, key=str) == sorted([(1, *one), (1, *one), (None, 0, 0, 0, 0, 0, 0, "")], key=str)


def test_sparse_product_matches_a_dense_one():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, 3, shape) * (rng.random(shape) < 0.3) for shape in ((7, 9), (9, 5)))
    sparse = lambda m: T.csr(*np.nonzero(m), m[np.nonzero(m)], len(m))
    found = T.product(sparse(a), sparse(b))
    dense = np.zeros((7, 5), np.int64)
    dense[T.row_numbers(found), found.columns] = found.values
    assert (dense == a @ b).all()


def test_overlaps_are_tokens_that_share_bytes(tokenizers):
    pieces = ["hello", "unbelievable", "naïveté", "counterrevolutionaries"]
    got = T.align(pieces, *PATHS)
    for k, piece in enumerate(pieces):
        spans = []
        for ids, size in ((tokenizers[0].encode(" " + piece).ids, lambda i: len(tokenizers[0].id_to_token(i))),
                          (tokenizers[1].encode(piece), lambda i: 1 if tokenizers[1].is_byte(i) else len(tokenizers[1].id_to_piece(i).replace("▁", " ").encode()))):
            ends = np.cumsum([size(i) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        assert got.counts[4][k] == sum(max(a, c) < min(b, d) for a, b in spans[0] for c, d in spans[1])

"""Language identification from averaged embeddings of hashed subwords.

Every run of three and of four bytes, with all but letters read as word ends, has an
embedding by its hash.  A text is the mean of its embeddings, classified by a linear
softmax.  Embeddings and classifier are trained together by stochastic gradient
descent on a bounded sample per language.  Since mean and classifier are linear,
prediction only adds up one precomputed value per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigledger.llm.store import in_small_batches
from gigledger.llm.words import TextBlock, text_blocks

BITS = 13
DIMENSIONS = 16
EPOCHS = 30
#: Texts of each language that a model learns from at most.
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"
#: Subwords without any tendency that count besides those of a text, so that a few letters decide little.
NEUTRAL = 8

LETTERS = np.zeros(256, np.uint32)
LETTERS[128:] = np.arange(128, 256)
LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(block: TextBlock) -> list[np.ndarray]:
    """Hash buckets of the 3- and 4-byte subwords that start at each byte of a block.

    Subwords that run past the end of their text fall into the extra last bucket.
    """
    codes = LETTERS[block.data]
    out = []
    for width in (3, 4):
        grams = np.full(len(codes), width, np.uint32)
        for k in range(width):
            grams[:len(codes) - k] += codes[k:]
            grams *= np.uint32(0x01000193)
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        for k in range(1, width):
            ends = block.offsets[1:] - k
            grams[ends[ends >= block.offsets[:-1]]] = 1 << BITS
        out.append(grams)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the value of each subword bucket for each of them, and the calibration."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        full = np.flatnonzero(np.diff(block.offsets))
        logits = np.zeros((len(block.offsets) - 1, len(self.languages)), np.float64)
        counts = np.zeros(len(block.offsets) - 1)
        for grams in subwords(block) if len(full) else []:
            logits[full] += np.add.reduceat(self.table[grams], block.offsets[full], axis=0, dtype=np.float64)
            counts[full] += np.add.reduceat(grams < 1 << BITS, block.offsets[full], dtype=np.int64)
        return _softmax((logits / (counts + NEUTRAL)[:, None] + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _frequencies(docs: DataFrame) -> DataFrame:
    """(lang, draw, frequencies): subword frequencies of each text as 32-bit floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams = subwords(block)
                rows = []
                for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
                    counts = sum(np.bincount(g[a:b], minlength=(1 << BITS) + 1)[:-1] for g in grams)
                    rows.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
                part = batch.select(["lang", "draw"]).slice(block.first, block.last - block.first)
                yield part.append_column("frequencies", pa.array(rows, pa.binary()))

    return in_small_batches(docs).select("lang", "draw", "text").mapInArrow(run, "lang string, draw long, frequencies binary")


def train(docs: DataFrame, precision: float = 0.99) -> LanguageModel:
    """Learn the languages of ``docs`` (text, lang); rows without either are left out.

    Takes at most ``SAMPLE_PER_LANGUAGE`` texts of each language, chosen by hash, so
    the sample and the model are of bounded size and reruns agree.  A fifth of the
    sample sets the temperature that makes scores match accuracy, and the score below
    which predictions are rejected: the lowest one from which on at least
    ``precision`` of them are right.
    """
    known = docs.filter("lang is not null and text is not null").withColumn("draw", F.xxhash64("text"))
    order = W.partitionBy("lang").orderBy("draw")
    cut = known.select("lang", "draw").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SAMPLE_PER_LANGUAGE)
    sample = known.join(F.broadcast(cut.select("lang", "draw")), ["lang", "draw"]).dropDuplicates(["lang", "draw"])
    rows = sorted(tuple(r) for r in _frequencies(sample).collect())
    languages = tuple(sorted({r[0] for r in rows}))
    if not languages:
        return LanguageModel((), np.zeros(((1 << BITS) + 1, 0)), np.zeros(0), 1.0, 1.0)
    x = np.stack([np.frombuffer(r[2], np.float32) for r in rows])
    y = np.array([languages.index(r[0]) for r in rows])
    rng = np.random.default_rng(3)
    order = rng.permutation(len(y))
    checked, learned = order[:len(y) // 5], order[len(y) // 5:]

    embeddings = rng.normal(0, 1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[y]
    for epoch in range(EPOCHS):
        rate = np.float32(1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 16)):
            means = x[batch] @ embeddings
            error = (_softmax(means @ weights + bias) - truth[batch]) / max(1, len(batch))
            into_embeddings = x[batch].T @ (error @ weights.T)
            weights -= 4 * rate * means.T @ error
            bias -= rate * error.sum(axis=0)
            embeddings -= 100 * rate * into_embeddings
    checked = checked if len(checked) >= 20 else order
    logits = x[checked] @ embeddings @ weights + bias
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(checked)), y[checked]] + 1e-9).mean()
    temperature = min(np.geomspace(0.2, 5, 40), key=loss)
    guesses = _softmax(logits / temperature)
    best = np.argsort(-guesses.max(axis=1), kind="stable")
    right = np.cumsum(guesses[best].argmax(axis=1) == y[checked][best]) / np.arange(1, len(best) + 1)
    good = np.flatnonzero(right >= precision)
    least = float(guesses[best[good[-1]]].max()) if len(good) else 1.0
    table = np.zeros(((1 << BITS) + 1, len(languages)), np.float32)
    table[:-1] = embeddings @ weights
    return LanguageModel(languages, table, bias, float(temperature), least)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and accepted for each row of ``docs`` (doc_id, text).

    The whole text counts.  ``score`` is the calibrated probability of the predicted
    language, and ``accepted`` is false where it is too low to trust, as for a
    language the model has not learned.  A text that is null or has no letter gets
    ``und`` with score 0; so does every text if the model has learned no language.
    """
    languages = np.array([*model.languages, UNDETERMINED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for block in text_blocks(texts):
                size = block.last - block.first
                best, score = np.full(size, len(languages) - 1), np.zeros(size)
                lettered = np.zeros(size, bool)
                full = np.flatnonzero(np.diff(block.offsets))
                if len(full):
                    ascii_letters = (LETTERS[block.data] > 0) & (block.data < 128)
                    lettered[full] = np.logical_or.reduceat(ascii_letters, block.offsets[full])
                for k in full[~lettered[full]]:
                    lettered[k] = any(map(str.isalpha, texts[int(block.first + k)].as_py()))
                if model.languages and lettered.any():
                    guesses = model.probabilities(block)
                    best[lettered] = guesses[lettered].argmax(axis=1)
                    score[lettered] = guesses[lettered].max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, size), pa.array(languages[best], pa.string()),
                     pa.array(score), pa.array(lettered & (score >= model.least_score) & (best < len(model.languages)))],
                    ["doc_id", "lang_pred", "score", "accepted"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean")

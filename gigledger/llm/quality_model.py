"""A document quality classifier: kernel ridge regression on text statistics.

Random Fourier features turn a Gaussian kernel over the statistics of a text into a
linear model.  Each partition adds up its part of the normal equations, so all
labelled documents count and only sums leave the tasks.  The sums are kept by fold:
every labelled document is also scored by the model that has not seen its fold, and
an isotonic fit of those scores to the labels calibrates the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.llm.store import in_small_batches, materialize
from gigledger.llm.words import TextBlock, block_words, text_blocks

FOLDS = 5
FEATURES = 256
RIDGE = 0.3
#: Steps of raw scores between -0.5 and 1.5 that the calibration tells apart.
STEPS = 1000

CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "beyond_ascii": bytes(range(128, 256)),
    "stops": b".,;:?'\"()-",
    "shouts": b"!",
    "bars": b"|",
    "symbols": b"#*$%&<>@~^=_+\\/{}[]",
    "lines": b"\n",
}
STATISTICS = (*CLASSES, "words", "word_length", "distinct", "echo", "repeated_triples", "line_length")


def statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a text without words has zeros."""
    out = np.zeros((len(block.offsets) - 1, len(STATISTICS)))
    words = block_words(block)
    counts = np.diff(words.rows)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = np.diff(block.offsets)[full]
    for k, members in enumerate(CLASSES.values()):
        table = np.zeros(256, bool)
        table[list(members)] = True
        out[full, k] = np.add.reduceat(table[block.data], block.offsets[full], dtype=np.int64)
    lines = out[full, len(CLASSES) - 1] + 1
    echoes = np.zeros(len(words.hashes), np.int64)
    echoes[1:] = words.hashes[1:] == words.hashes[:-1]
    n = counts[full]
    triples = words.hashes.copy()
    triples[:-1] += words.hashes[1:] * np.uint64(3)
    triples[:-2] += words.hashes[2:] * np.uint64(5)
    for k in full:
        a, b = words.rows[k], words.rows[k + 1]
        out[k, -4] = len(np.unique(words.hashes[a:b])) / (b - a) ** 0.85
        out[k, -2] = np.sqrt(1 - len(np.unique(triples[a:b])) / (b - a))
    out[full, :len(CLASSES)] = np.sqrt(out[full, :len(CLASSES)] / sizes[:, None])
    out[full, -6] = np.log1p(n)
    out[full, -5] = np.log(sizes / n)
    out[full, -3] = np.sqrt(np.add.reduceat(echoes, words.rows[full]) / n)
    out[full, -1] = np.log1p(n / lines)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, ridge weights, and the isotonic calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(fourier(values, self.mean, self.spread) @ self.weights, self.raw, self.calibrated)


def fourier(values: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of scaled statistics, and a constant."""
    rng = np.random.default_rng(11)
    directions = rng.normal(0, 0.35, (values.shape[1], FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((values - mean) / spread, -6, 6)
    waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases)
    return np.concatenate([waves, np.ones((len(values), 1))], axis=1)


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, len(STATISTICS))


def _describe(docs: DataFrame) -> DataFrame:
    """(doc_id, stats): the statistics of each text as 64-bit floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                stats = pa.array([x.tobytes() for x in statistics(block)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, block.last - block.first), stats], ["doc_id", "stats"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, stats binary")


def _sums(labelled: DataFrame, transform, width: int) -> np.ndarray:
    """Sum over all rows of ``transform(batch)``, arrays of shape (n, ``width``).

    A task sends its own sum in rows; each row is then added up over the tasks.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = transform(batch) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([x.tobytes() for x in total], pa.binary())], ["place", "part"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float64) for x in table.column("part").to_pylist())
        return pa.table({"place": table.column("place").slice(0, 1), "part": pa.array([total.tobytes()], pa.binary())})

    schema = "place long, part binary"
    rows = labelled.mapInArrow(part, schema).groupBy("place").applyInArrow(add, schema).collect()
    return np.stack([np.frombuffer(r.part, np.float64) for r in sorted(rows, key=lambda r: r.place)]) if rows else np.zeros((0, width))


def _isotonic(counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising fit of the share of positives over steps of raw scores, as points to interpolate."""
    centres = np.linspace(-0.5, 1.5, STEPS)
    blocks: list[list[float]] = []
    for k in np.flatnonzero(counts):
        blocks.append([counts[k], positives[k], counts[k] * centres[k]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    n, good, at = np.array(blocks).T
    return at / n, good / n


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn ``labels`` (doc_id, quality 0 or 1) from the texts of ``docs`` (doc_id, text).

    Every labelled document counts; rows without a label or id are left out.  Without
    any label the model scores all texts 0.5.
    """
    marked = labels.filter("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = materialize(_describe(docs).join(marked, "doc_id").select("stats", "quality", fold), "quality-stats")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        values = _rows(batch.column("stats"))
        return np.stack([np.full(values.shape[1], len(values), float), values.sum(axis=0), (values**2).sum(axis=0)])

    found = _sums(rows, moments, len(STATISTICS))
    if not len(found):
        flat = np.zeros(len(STATISTICS))
        return QualityModel(flat, flat + 1, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    n, total, squares = found
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 1e-6))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        waves = fourier(_rows(batch.column("stats")), mean, spread)
        quality, folds = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("quality", "fold"))
        out = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for k in np.unique(folds):
            own = waves[folds == k]
            out[k] = own.T @ np.column_stack([own, quality[folds == k]])
        return out.reshape(-1, FEATURES + 2)

    parts = _sums(rows, equations, FEATURES + 2).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    solve = lambda s: np.linalg.solve(s[:, :-1] + RIDGE * np.eye(FEATURES + 1), s[:, -1])
    whole = solve(parts.sum(axis=0))
    unseen = np.stack([solve(parts.sum(axis=0) - part) for part in parts])

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        waves = fourier(_rows(batch.column("stats")), mean, spread)
        raw = (waves * unseen[batch.column("fold").to_numpy()]).sum(axis=1)
        step = np.clip(np.round((raw + 0.5) / 2 * (STEPS - 1)), 0, STEPS - 1).astype(np.int64)
        quality = batch.column("quality").to_numpy()
        return np.stack([np.bincount(step, minlength=STEPS).astype(float), np.bincount(step, quality, STEPS)])

    raw, calibrated = _isotonic(*_sums(rows, histogram, STEPS))
    return QualityModel(mean, spread, whole, raw, calibrated)


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(statistics(block)) for block in text_blocks(texts))])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the calibrated probability (0 to 1) that a text is of good quality.

    Uses the whole text and nothing else.  Null, empty and blank texts share one score.
    Each row of ``docs`` gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["doc_id", "score"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_scored(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(text)) >= least))

    return in_small_batches(docs).mapInArrow(run, docs.schema)

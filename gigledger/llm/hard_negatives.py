"""Hard negatives for contrastive training: rows that score close to a positive but bear another label.

Pairs of an anchor and a scored row are dealt by anchor and sorted within their
partition by anchor, descending score and id, packed into one key.  A pass over the sorted pairs
then sees an anchor's positives first and best first.  Each opens a window of scores
below its own, and the rows of other labels that follow fall into the open windows.
So a pass holds a few windows of one anchor at a time, however many rows follow.

Scores are computed in blocks of anchors and rows, one task each.  A block passes on
only what can be among the first of the whole: its best positives, then, with the
anchor's positives known, the first negatives of each window.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigledger.llm.products import exact_products
from gigledger.llm.store import materialize

#: Rows and anchors of a block, and anchors whose scores are held at once.
BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 2_048
ANCHORS_AT_ONCE = 64

#: Anchor, score from the highest down, positives before negatives, id: big-endian, so that bytes sort as numbers do.
KEY = struct.Struct(">QQBQ")
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
OFFSET = 1 << 63


def pack_key(anchor: int, score: int, positive: bool, row: int) -> bytes:
    return KEY.pack(anchor + OFFSET, OFFSET - 1 - score, not positive, row + OFFSET)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = KEY.unpack(key)
    return anchor - OFFSET, OFFSET - 1 - score, not negative, row - OFFSET


def window(positive_score: int, low: int, high: int) -> tuple[int, int]:
    """Lowest and highest negative score within ``low`` to ``high`` percent of a positive one."""
    return -(-low * positive_score // 100), high * positive_score // 100


def mine_sorted(keys: Iterator[bytes], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """The first ``negatives`` rows in the window of each positive, from the sorted keys of all pairs.

    Holds the open windows of one anchor; a window closes when it is full or the scores
    have passed it.
    """
    current, windows = None, []
    for key in keys:
        anchor, score, positive, row = unpack_key(key)
        if anchor != current:
            current, windows = anchor, []
        if positive:
            least, most = window(score, low, high)
            if least <= most:
                windows.append([row, score, least, most, 0])
            continue
        for opened in windows:
            if opened[2] <= score <= opened[3]:
                opened[4] += 1
                yield anchor, opened[0], opened[4], row, opened[1], score
        windows = [w for w in windows if w[4] < negatives and score >= w[2]]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as rows, shorter ones filled up with zeros."""
    parts = table.column("parts").combine_chunks()
    sizes = parts.value_lengths().to_numpy()
    out = np.zeros((len(parts), width))
    out[np.repeat(np.arange(len(parts)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = parts.flatten().to_numpy()
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each anchor of a block and its scores with all rows."""
    width = max(int(t.column("parts").combine_chunks().value_lengths().to_numpy().max()) for t in (anchors, rows))
    vectors, matrix = _matrix(anchors, width), _matrix(rows, width)
    for a in range(0, len(vectors), ANCHORS_AT_ONCE):
        for k, scores in enumerate(exact_products(vectors[a:a + ANCHORS_AT_ONCE], matrix), a):
            yield k, scores


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of ``among`` with the highest scores, ties to smaller ids."""
    if len(among) > k:
        among = among[scores[among] >= np.partition(scores[among], -k)[-k]]
    return among[np.lexsort((ids[among], ~scores[among]))[:k]]


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    of = np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int64)
    column = lambda k: np.concatenate([x[k] for x in found]).astype(np.int64) if found else np.zeros(0, np.int64)
    return pa.table([pa.array(of), pa.array(column(1)), pa.array(column(2))], names=["anchor_id", "row_id", "score"])


PAIRS = "anchor_id long, row_id long, score long"


def _blocks_with(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """``search`` (anchors, rows) over every block of anchors with every block of rows."""
    of_rows, of_anchors = rows.count() // BLOCK_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Anchors are rows too: names of their own keep the two sides apart.
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns]).withColumn("own_block", block(of_anchors)).withColumn("other_block", every(of_rows))
    right = rows.withColumn("other_block", block(of_rows)).withColumn("own_block", every(of_anchors))
    keys = ["own_block", "other_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, r: search(a, r) if len(a) and len(r) else _pairs([]), PAIRS)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of another label within a window.

    ``vectors`` are (vec_id, label, parts), with parts of whole numbers as
    ``vector_search.quantize`` makes them, and ``anchors`` is the condition that an anchor meets.  A row's score is
    its inner product with the anchor.  An anchor's positives are the first ``positives``
    other rows of its label, by score and then the smaller id.  For each, the first
    ``negatives`` rows of other labels follow whose score is ``low`` to ``high`` percent of
    the positive's; ``rank`` numbers them.  There are fewer where no more exist.

    Rows without an id, label or vector take no part.  Of rows with the same id, the one
    with the smallest label and vector does.  Vectors of different lengths compare as
    if filled up with zeros.  Positives that score below zero have no window.
    """
    whole = vectors.filter("vec_id is not null and label is not null and parts is not null")
    rows = materialize(whole.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("string").alias("label"), "row.parts"), "labelled-vectors")
    asked = rows.filter(anchors)

    def best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, found = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), []
        own, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        for k, scores in _scores(anchors, rows):
            best = _first(scores, ids, np.flatnonzero((labels == own_labels[k]) & (ids != own[k])), positives)
            found.append((own[k], ids[best], scores[best]))
        return _pairs(found)

    order = W.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    best = materialize(_blocks_with(asked, rows, best_positives).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= positives), "positives")
    scored = asked.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("to_beat")), "vec_id")

    def first_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, found = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), []
        own, own_labels, to_beat = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "to_beat"))
        for k, scores in _scores(anchors, rows):
            others = labels != own_labels[k]
            kept = [np.zeros(0, np.int64)]
            for score in to_beat[k]:
                least, most = window(score, low, high)
                if least <= most:
                    kept.append(_first(scores, ids, np.flatnonzero(others & (scores >= least) & (scores <= most)), negatives))
            chosen = np.unique(np.concatenate(kept))
            found.append((own[k], ids[chosen], scores[chosen]))
        return _pairs(found)

    pairs = best.select("anchor_id", "row_id", "score", F.lit(True).alias("positive")).unionByName(
        _blocks_with(scored, rows, first_negatives).withColumn("positive", F.lit(False)))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ids often share a factor with the number of tasks, so their bytes are hashed.
    task_of = lambda key: int.from_bytes(key[:8], "big") * 0x9E3779B97F4A7C15 % 2**64 >> 32
    by_key = pairs.rdd.map(lambda r: (pack_key(r.anchor_id, r.score, r.positive, r.row_id), None)).repartitionAndSortWithinPartitions(tasks, task_of)
    mined = by_key.mapPartitions(lambda part: mine_sorted((key for key, _ in part), negatives, low, high))
    return vectors.sparkSession.createDataFrame(mined, MINED)

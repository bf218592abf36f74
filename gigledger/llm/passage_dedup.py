"""Repeated passages: stretches of words that stand earlier in the corpus already.

A stretch is repeated if each window of ``min_words`` words in a row in it occurs
earlier, wherever lines break.  Most windows need not be compared singly:

1. Each window has an anchor: the run of half as many words in it with the least
   hash.  Equal windows have equal anchors.  Neighbouring windows mostly share one
   anchor, and form a span.
2. Spans are grouped by a hash of all their words.  Those after the first of a group
   are repeated as a whole.
3. Where an anchor stands in different spans, these may still have some windows in
   common.  Only their windows are hashed and grouped one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigledger.llm.lines import int64, run_hash, sequence_sums
from gigledger.llm.store import in_small_batches, materialize, unused_name
from gigledger.llm.words import SPACES, BlockWords, TextBlock, block_words, mix, text_blocks

MIN_WORDS = 50

SPAN_SCHEMA = "doc_id long, place int, n_windows int, start int, end int, anchor long, span long"
WINDOW_SCHEMA = "doc_id long, place int, start int, end int, hash_a long, hash_b long"


class Spans(NamedTuple):
    """Spans of a block: row, first word in the block, number of windows, and hashes of the anchor and of all words."""

    rows: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def block_spans(words: BlockWords, min_words: int) -> Spans:
    """The spans of all texts of a block; texts of fewer than ``min_words`` words have none."""
    size = (min_words + 1) // 2
    n = len(words.hashes)
    if n < min_words:
        return Spans(*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2)))
    sums = sequence_sums(words.hashes)
    begin = np.arange(n - size + 1)
    runs = mix(run_hash(sums, begin, begin + size), 7)
    least = np.lib.stride_tricks.sliding_window_view(runs, min_words - size + 1).argmin(axis=1)
    text_end = np.repeat(words.rows[1:], np.diff(words.rows))
    windows = np.flatnonzero(np.arange(n) + min_words <= text_end)
    anchors = windows + least[windows]
    cuts = np.flatnonzero(np.diff(anchors, prepend=-1))
    first, n_windows = windows[cuts], np.diff(np.append(cuts, len(windows)))
    hashes = mix(run_hash(sequence_sums(mix(words.hashes, 5)), first, first + n_windows + min_words - 1), 8)
    return Spans(np.searchsorted(words.rows, first, "right") - 1, first, n_windows, runs[anchors[cuts]], hashes)


def _located(batch: pa.RecordBatch, block: TextBlock, words: BlockWords, rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> dict[str, pa.Array]:
    """doc_id, place and character offsets of the words from ``first`` up to ``end`` of a block."""
    # Characters are counted by their first bytes.
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    spaces = np.append(np.flatnonzero(SPACES[block.data]), len(block.data))
    stops = np.minimum(spaces[np.searchsorted(spaces, words.starts[end - 1])], block.offsets[rows + 1])
    offset = lambda at: pa.array((characters[at] - characters[block.offsets[rows]]).astype(np.int32))
    return {"doc_id": batch.column("doc_id").take(pa.array(rows + block.first)), "place": pa.array((first - words.rows[rows]).astype(np.int32)),
            "start": offset(words.starts[first]), "end": offset(stops)}


def hashed_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per span: its first word, number of windows, character offsets and hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = block_words(block)
                spans = block_spans(words, min_words)
                if len(spans.first):
                    at = _located(batch, block, words, spans.rows, spans.first, spans.first + spans.n_windows + min_words - 1)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": at["doc_id"], "place": at["place"], "n_windows": pa.array(spans.n_windows.astype(np.int32)),
                        "start": at["start"], "end": at["end"], "anchor": int64(spans.anchors), "span": int64(spans.hashes)})

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPAN_SCHEMA)


def hashed_windows(docs: DataFrame, spans: DataFrame, min_words: int) -> DataFrame:
    """One row per window of the ``spans`` (doc_id, span): its first word, character offsets and hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            wanted = lists.flatten().to_numpy().view(np.uint64)
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            for block in text_blocks(batch.column("text")):
                words = block_words(block)
                spans = block_spans(words, min_words)
                own = bounds[block.first:block.last + 1]
                owner = np.repeat(np.arange(block.last - block.first), np.diff(own))
                named = lambda rows, hashes: hashes + mix(rows.astype(np.uint64), 9)
                chosen = np.flatnonzero(np.isin(named(spans.rows, spans.hashes), named(owner, wanted[own[0]:own[-1]])))
                if len(chosen):
                    n = spans.n_windows[chosen]
                    first = np.repeat(spans.first[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    hashes = [mix(run_hash(sequence_sums(x), first, first + min_words)) for x in (words.hashes, mix(words.hashes, 5))]
                    yield pa.RecordBatch.from_pydict({
                        **_located(batch, block, words, np.repeat(spans.rows[chosen], n), first, first + min_words),
                        "hash_a": int64(hashes[0]), "hash_b": int64(hashes[1])})

    lists = spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(lists, "doc_id")
    return in_small_batches(texts).select("doc_id", "text", "spans").mapInArrow(run, WINDOW_SCHEMA)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) to remove: doc_id, start, end, n_words, kept_doc_id.

    ``start`` and ``end`` are character offsets in the text, the end excluded.  Every
    ``min_words`` words in a row that occur earlier, by doc_id and then place, belong to
    a passage, and passages that touch are one.  In a text that repeats itself, the
    first occurrence stays whole: one that overlaps it does not count.  ``kept_doc_id``
    is the smallest doc_id found to hold a part of the passage earlier.

    Words are equal whatever the white space around them and the case of A-Z.  Texts of
    fewer words, null and blank ones have no passages.  Rows without a doc_id are left
    out.  Rows that repeat a doc_id count as one document, so copies of a row keep
    their text.
    """
    docs = docs.filter("doc_id is not null")
    rank = F.struct("doc_id", "place")
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("place") - F.col("kept.place") >= min_words)
    found = lambda n_windows: [
        "doc_id", "place", (F.col("place") + n_windows + (min_words - 1)).alias("stop"), "start", "end", F.col("kept.doc_id").alias("kept_doc_id")]

    spans = materialize(hashed_spans(docs, min_words), "spans")
    groups = materialize(spans.groupBy("anchor", "span").agg(F.min(rank).alias("kept"), F.max(rank).alias("last")), "distinct-spans")
    whole = spans.join(groups.filter("kept < last"), ["anchor", "span"]).filter(apart).select(found(F.col("n_windows")))

    varied = groups.groupBy("anchor").agg(F.min("span").alias("low"), F.max("span").alias("high")).filter("low < high").select("anchor")
    windows = materialize(hashed_windows(docs, groups.join(varied, "anchor").select("kept.doc_id", "span"), min_words), "windows")
    first = windows.groupBy("hash_a", "hash_b").agg(F.min(rank).alias("kept"), F.max(rank).alias("last")).filter("kept < last")
    single = windows.join(first, ["hash_a", "hash_b"]).filter(apart).select(found(F.lit(1)))
    return _touching(whole.unionByName(single))


def _touching(parts: DataFrame) -> DataFrame:
    """The ``parts`` of each document, with those that overlap or touch made one."""
    order = W.partitionBy("doc_id").orderBy("place")
    reached = F.max("stop").over(order.rowsBetween(W.unboundedPreceding, -1))
    begins = parts.withColumn("begins", F.when(F.col("place") <= reached, 0).otherwise(1))
    return begins.withColumn("run", F.sum("begins").over(order.rowsBetween(W.unboundedPreceding, 0))).groupBy("doc_id", "run").agg(
        F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
        (F.max("stop") - F.min("place")).cast("long").alias("n_words"), F.min("kept_doc_id").alias("kept_doc_id")).drop("run")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the text of their ``passages`` taken out; other rows and columns stay as they are."""
    key, cuts = unused_name(docs, "cut_id"), unused_name(docs, "cuts")
    ranges = passages.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(cuts))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    step = lambda done, cut: F.struct(
        F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), (cut["start"] - done["at"]).cast("int"))).alias("text"),
        cut["end"].alias("at"))
    left = F.aggregate(cuts, begin, step, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    joined = docs.join(ranges, F.col("doc_id") == F.col(key), "left")
    return joined.withColumn("text", F.when(F.col(cuts).isNull(), F.col("text")).otherwise(left)).select(*docs.columns)

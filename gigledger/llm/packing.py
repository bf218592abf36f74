"""Packing documents into training sequences of fixed length, best fit first.

Documents are dealt into groups of bounded size, and each group is packed on its own:
longest first, each into the open sequence with the least room that still holds it and
that it does not conflict with.  A sequence never holds two pieces of one cluster of
duplicates, nor more than a few pieces of one source.  Sequences stand in order of
their room and carry bitmaps of what they hold; the search goes on to the next larger
room until a compatible one is found.

Where documents come in an order for training, the groups are stretches of it, and the
sequences are numbered along it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigledger.llm.mixing import WORD, count_words
from gigledger.llm.store import ROW_BITS, in_small_batches, materialize

SEQUENCE_LENGTH = 2048
MAX_PER_SOURCE = 8
#: Pieces that are packed together, on average.
GROUP_PIECES = 10_000
#: The same where the order counts and the pieces carry their texts.
ORDERED_GROUP_PIECES = 1_000


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int,
             per_source: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item; lengths are 1 to ``capacity``, sources and clusters small codes.

    A bin holds at most one item of a cluster and ``per_source`` of a source.  Codes
    below 0 conflict with nothing.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: some bin has room r
    cluster_bits: list[int] = []
    source_bits: list[list[int]] = []
    last = None
    resume = (0, 0)
    order = np.lexsort((sources, clusters, -lengths))
    for item, length, source, cluster in zip(order.tolist(), lengths[order].tolist(), sources[order].tolist(), clusters[order].tolist(), strict=True):
        own_cluster, own_source = 1 << cluster if cluster >= 0 else 0, 1 << source if source >= 0 else 0
        # Bins that refused a like item refuse this one too: go on where that search ended.
        room, place = resume if own_cluster and last == (length, source, cluster) else (length, 0)
        found = -1
        while open_rooms >> room:
            step = (open_rooms >> room & -(open_rooms >> room)).bit_length() - 1
            if step:
                room, place = room + step, 0
            candidates = by_room[room]
            while place < len(candidates):
                k = candidates[place]
                if not cluster_bits[k] & own_cluster and not source_bits[k][-1] & own_source:
                    found = k
                    break
                place += 1
            if found >= 0:
                break
            room, place = room + 1, 0
        if found < 0:
            found = len(cluster_bits)
            cluster_bits.append(0)
            source_bits.append([0] * per_source)
            left = capacity
        else:
            left = room
            candidates = by_room[room]
            candidates.pop(place)
            if not candidates:
                open_rooms ^= 1 << room
        last, resume = (length, source, cluster), (room, place)
        bins[item], offsets[item] = found, capacity - left
        cluster_bits[found] |= own_cluster
        carry = own_source
        for plane, bits in enumerate(source_bits[found]):  # the n-th plane has the sources held n times
            source_bits[found][plane], carry = bits | carry, bits & carry
        if left > length:
            by_room[left - length].append(found)
            open_rooms |= 1 << left - length
    return bins, offsets


def _codes(column: pa.ChunkedArray, alone: bool) -> np.ndarray:
    """Small integers for the values of a column, -1 for null; with ``alone`` also for values that occur once."""
    coded = column.combine_chunks().dictionary_encode()
    codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    if alone:
        counts = np.bincount(codes[codes >= 0], minlength=1)
        codes = np.where((codes >= 0) & (counts[codes] > 1), codes, -1)
        known, dense = np.unique(codes, return_inverse=True)
        codes = dense - (len(known) > 0 and known[0] == -1)
    return codes


def pack(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, per_source: int = MAX_PER_SOURCE) -> DataFrame:
    """Where each piece of each document goes: sequence_id, slot_start, doc_id, doc_start, n_words, source.

    ``docs`` has doc_id, text and source; lengths count words.  A text longer than
    ``capacity`` is cut into pieces of that length and a rest, so every word of every
    text has its place exactly once for each row.  Texts that are equal, and pieces of
    one document, form a cluster and never share a sequence.  Documents without a
    source conflict with none by it.  Null and blank texts have no pieces.
    """
    sized = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("cluster"))
                        .filter("size > 0"), "sizes")
    pieces = sized.agg(F.coalesce(F.sum(F.ceil(F.col("size") / capacity)), F.lit(0))).first()[0]
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long")))
    group = F.pmod(F.xxhash64("doc_id", "doc_start", "cluster"), F.lit(int(pieces) // GROUP_PIECES + 1))
    dealt = sized.withColumn("doc_start", start).withColumns({
        "n_words": F.least(F.col("size") - F.col("doc_start"), F.lit(capacity)), "pack_group": group})

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("doc_start", "ascending"), ("cluster", "ascending")])
        bins, offsets = best_fit(table.column("n_words").to_numpy(), _codes(table.column("source"), False),
                                 _codes(table.column("cluster"), True), capacity, per_source)
        first = table.column("pack_group")[0].as_py() << 20
        return pa.table({
            "sequence_id": pa.array(bins + first), "slot_start": pa.array(offsets), "doc_id": table.column("doc_id"),
            "doc_start": table.column("doc_start"), "n_words": table.column("n_words"), "source": table.column("source")})

    return dealt.select(F.col("doc_id").cast("long"), "source", "cluster", "doc_start", "n_words", "pack_group").groupBy(
        "pack_group").applyInArrow(fill, "sequence_id long, slot_start long, doc_id long, doc_start long, n_words long, source string")


def split_words(text: str, capacity: int) -> list[str]:
    """``text`` in pieces of ``capacity`` words and a rest; joined, they are the text again."""
    starts = [word.start() for word in re.finditer(WORD, text)][::capacity]
    return [text[a:b] for a, b in zip([0, *starts[1:]], [*starts[1:], None], strict=True)]


def pack_in_order(docs: DataFrame, place: Column, capacity: int = SEQUENCE_LENGTH, per_source: int = MAX_PER_SOURCE,
                  group_pieces: int = ORDERED_GROUP_PIECES) -> DataFrame:
    """Packed pieces with their texts, in sequences that follow the order of ``docs``.

    ``place`` numbers the rows as ``with_places`` does.  Returns the columns of ``pack``
    and text, the piece itself; the pieces of a document, joined, are its text.
    Sequences with smaller ids hold earlier documents, up to the mixing within a group
    of about ``group_pieces`` pieces.  What may share a sequence, and what becomes of
    null and blank texts, is as in ``pack``; rows without a doc_id are packed too.
    """
    part, row = F.shiftright("place", ROW_BITS), F.col("place").bitwiseAND(F.lit(2**ROW_BITS - 1))
    sized = docs.select(
        F.col("doc_id").cast("long"), "source", "text", F.xxhash64("text").alias("cluster"), count_words(F.col("text")).alias("size"),
        place.alias("place")).filter("size > 0").withColumn("part", part)
    # One row for each stored part tells how many pieces come before it.
    parts = sized.groupBy(F.col("part").alias("number")).agg(
        F.sum(F.ceil(F.col("size") / capacity)).alias("pieces"), (F.max(row) + 1).alias("rows"))
    before = F.coalesce(F.sum("pieces").over(W.orderBy("number").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = materialize(parts.withColumn("before", before), "parts")
    group = F.floor((F.col("before") + F.col("pieces") * row / F.col("rows")) / group_pieces)

    def split(texts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else split_words(text, capacity) for text in texts.to_pylist()], pa.list_(pa.string()))

    too_long = F.when(F.col("size") > capacity, F.col("text"))
    texts = F.coalesce(F.arrow_udf(split, "array<string>")(too_long), F.array("text"))
    pieces = in_small_batches(sized).join(parts, F.col("part") == F.col("number")).select(
        "doc_id", "source", "cluster", "place", "size", group.alias("pack_group"), F.posexplode(texts).alias("piece", "text")).withColumn(
        "doc_start", F.col("piece").cast("long") * capacity).withColumn("n_words", F.least(F.col("size") - F.col("doc_start"), F.lit(capacity)))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("doc_start", "ascending"), ("cluster", "ascending")])
        bins, offsets = best_fit(table.column("n_words").to_numpy(), _codes(table.column("source"), False),
                                 _codes(table.column("cluster"), True), capacity, per_source)
        # A sequence stands where its pieces stand on average.
        middle = np.bincount(bins, weights=np.arange(len(bins))) / np.bincount(bins)
        number = np.argsort(np.argsort(middle, kind="stable"), kind="stable")
        first = table.column("pack_group")[0].as_py() << 20
        return pa.table({
            "sequence_id": pa.array(number[bins] + first), "slot_start": pa.array(offsets),
            **{name: table.column(name) for name in ("doc_id", "doc_start", "n_words", "source", "text")}})

    return pieces.drop("piece", "size").groupBy("pack_group").applyInArrow(
        fill, "sequence_id long, slot_start long, doc_id long, doc_start long, n_words long, source string, text string")

"""Lines that repeat an earlier line of the corpus, exactly or but for one word.

Equal lines meet by hash.  Lines that differ by one word meet by a deletion
neighbourhood: a line with its i-th word left out has a hash, and two lines are one
word apart if they share such a hash for the same i, or if one of them is the other
without a word.

Two lines one word apart also agree on their first or on their last words up to
about the middle.  So lines are first indexed by these halves; only lines that share
a half with another one have a neighbourhood, and only for words outside that half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.llm.lines import block_lines, int64, run_hash, sequence_sums
from gigledger.llm.store import in_small_batches, materialize, unused_name
from gigledger.llm.words import mix, text_blocks

WORD = r"[^\x20\x09-\x0D]+"

#: Words from which on a line may also repeat but for one word.  In a shorter line, one
#: word is a third of it or more, and what is left says little.
MIN_WORDS_NEAR = 4

HALVES = ("head", "tail", "other_head", "other_tail")
LINE_SCHEMA = ("doc_id long, line int, hash_a long, hash_b long, n_words int, "
               + ", ".join(f"{half} long" for half in HALVES) + ", codes binary")


def half_sizes(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of the halves by which lines of n words are indexed.

    They are even and at most half of the shorter line.  Every fourth length also has
    the size of the length below, so that n and n + 1 always share one.
    """
    size = 2 * (n // 4)
    return size, np.where(n % 4 == 0, size - 2, size)


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per line with words, with a 16-bit code of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines = block_lines(block)
                sums, ends = sequence_sums(lines.words), lines.first + lines.n_words
                near = lines.n_words >= MIN_WORDS_NEAR
                halves = []
                for k, size in enumerate(half_sizes(lines.n_words)):
                    size = np.minimum(size, lines.n_words)
                    # The shortest lines have no shorter ones to meet.
                    absent = ~near if k == 0 else ~near | (lines.n_words % 4 != 0) | (lines.n_words == MIN_WORDS_NEAR)
                    seeds = size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    head = mix(run_hash(sums, lines.first, lines.first + size) + seeds, 1)
                    tail = mix(run_hash(sums, ends - size, ends) + seeds, 2)
                    halves += [pa.array(x.view(np.int64), mask=absent) for x in (head, tail)]
                codes = (lines.words >> np.uint64(48)).astype(np.uint16)
                offsets = np.append(lines.first, len(codes)).astype(np.int32) * 2
                binary = pa.Array.from_buffers(pa.binary(), len(lines.first), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
                ids = batch.column("doc_id").take(pa.array(lines.rows + block.first))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lines.numbers.astype(np.int32)), int64(lines.hash_a), int64(lines.hash_b),
                     pa.array(lines.n_words.astype(np.int32)), *halves, binary],
                    ["doc_id", "line", "hash_a", "hash_b", "n_words", *HALVES, "codes"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LINE_SCHEMA)


SUBSTITUTED, SHORTENED, WHOLE = 0, 1, 2


def neighbourhood(codes: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, kinds) of a line: itself, and without each word outside the ``shared`` halves.

    Bit k of ``shared`` stands for the k-th of ``HALVES``.  Equal keys of the kind
    SUBSTITUTED belong to lines that differ in one word; a SHORTENED key equals the
    WHOLE key of a line that lacks the word.
    """
    n = len(codes)
    sums = sequence_sums(mix(codes.astype(np.uint64), 3))
    size, other = (int(x) for x in half_sizes(np.array(n)))
    place = np.arange(n)
    wanted = np.zeros(n, bool)
    for bit, outside in enumerate((place >= size, place < n - size, place >= other, place < n - other)):
        if shared >> bit & 1:
            wanted |= outside
    gone = place[wanted]
    up = np.uint64(pow(0xC2B2AE3D27D4EB4F, -1, 2**64))
    without = sums[gone] + (sums[n] - sums[gone + 1]) * up
    keys = np.concatenate([mix(without + gone.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 4), mix(without, 6), mix(sums[n:], 6)])
    kinds = np.repeat([SUBSTITUTED, SHORTENED, WHOLE], [len(gone), len(gone), 1])
    return keys, kinds


def within_one_word(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one substitution, insertion or deletion at most turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    if not len(differ):
        return True
    k = differ[0]
    return bool(np.array_equal(a[k + (len(a) >= len(b)):], b[k + (len(b) >= len(a)):]))


def _near_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(first, near): for a distinct line, the earliest line one word apart if that is earlier."""
    halves = distinct.select("first", "hash_a", F.posexplode(F.array(*HALVES)).alias("half", "key")).filter("key is not null")
    shared = halves.groupBy("key").agg(F.min("hash_a").alias("low"), F.max("hash_a").alias("high")).filter("low < high").select("key")
    sharing = halves.join(shared, "key").groupBy("first").agg(F.bit_or(F.expr("shiftleft(1, half)")).alias("shared"))
    rank = F.struct("doc_id", "line")
    found = materialize(
        lines.select("doc_id", "line", "codes").join(
            sharing.select("first.*", "shared"), ["doc_id", "line"]).select("doc_id", "line", "shared", "codes"), "sharing-lines")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                made = [neighbourhood(np.frombuffer(c, np.uint16), s) for c, s in zip(
                    part.column("codes").to_pylist(), part.column("shared").to_pylist(), strict=True)]
                sizes = [len(keys) for keys, _ in made]
                if made:
                    repeat = pa.array(np.repeat(np.arange(len(made)), sizes))
                    yield pa.RecordBatch.from_arrays(
                        [int64(np.concatenate([k for k, _ in made])), pa.array(np.concatenate([k for _, k in made]).astype(np.int32)),
                         part.column("doc_id").take(repeat), part.column("line").take(repeat)], ["key", "kind", "doc_id", "line"])

    keys = found.mapInArrow(emit, "key long, kind int, doc_id long, line int").withColumn("first", rank).drop("doc_id", "line")
    least = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("first")))
    best = keys.groupBy("key").agg(
        F.min("first").alias("low"), F.max("first").alias("high"),
        least(SUBSTITUTED).alias("same"), least(SHORTENED).alias("longer"), least(WHOLE).alias("shorter")).filter("low < high")
    near = F.when(F.col("kind") == SUBSTITUTED, F.col("same")).when(F.col("kind") == SHORTENED, F.col("shorter")).otherwise(F.col("longer"))
    pairs = keys.join(best, "key").select("first", near.alias("near")).filter("near < first").groupBy("first").agg(F.min("near").alias("near"))

    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        read = lambda x: np.frombuffer(x, np.uint16)
        return pa.array([within_one_word(read(x), read(y)) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.bool_())

    own = found.select(rank.alias("first"), F.col("codes").alias("own_codes"))
    other = found.select(rank.alias("near"), F.col("codes").alias("near_codes"))
    return pairs.join(own, "first").join(other, "near").filter(
        F.arrow_udf(verify, "boolean")("own_codes", "near_codes")).select("first", "near").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) to remove: doc_id, line, line_hash, kept_doc_id, kept_line, edits.

    A line goes if an earlier one, by doc_id and then position, has the same words
    (edits 0), or if its words are one substitution, insertion or deletion away from
    an earlier one (edits 1).  Lines are numbered from 0; white space and the case of
    A-Z do not count.  Lines of fewer than 4 words need an exact match.  Null and blank texts have no lines.  Rows without a doc_id
    keep all lines.  Copies of a row count as one document and keep theirs.

    Word codes have 16 bits, so a line two words away is taken for one word away with
    a probability of 1 in 65,536.
    """
    lines = materialize(hashed_lines(docs.filter("doc_id is not null")), "lines")
    rank = F.struct("doc_id", "line")
    distinct = materialize(lines.groupBy("hash_a", "hash_b").agg(
        F.min(rank).alias("first"), F.max(rank).alias("last"), *(F.min(half).alias(half) for half in HALVES)), "distinct-lines")
    near = _near_lines(lines, distinct)
    kept = distinct.select("hash_a", "hash_b", "first", "last").join(near, "first", "left").filter("near is not null or first < last")
    again = lines.select("doc_id", "line", "hash_a", "hash_b").join(kept, ["hash_a", "hash_b"]).filter(
        F.col("near").isNotNull() | (rank != F.col("first")))
    keeper = F.coalesce("near", "first")
    return again.select(
        "doc_id", "line", F.col("hash_a").alias("line_hash"), keeper["doc_id"].alias("kept_doc_id"), keeper["line"].alias("kept_line"),
        F.when(F.col("near").isNull(), 0).otherwise(1).alias("edits"))


def _without_lines(docs: DataFrame, removed: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column for what is left of each text (null: all of it), and the name of that column."""
    key, lines, left = (unused_name(docs, name) for name in ("removed_id", "removed_lines", "text_left"))
    lists = removed.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line").alias(lines))

    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, removed, strict=True):
            gone = set(gone.as_py() or ())
            out.append("\n".join(x for k, x in enumerate(text.as_py().split("\n")) if k not in gone) if gone else None)
        return pa.array(out, pa.string())

    joined = docs.join(lists, F.col("doc_id") == F.col(key), "left")
    return joined.withColumn(left, F.arrow_udf(cut, "string")("text", lines)), left


def drop_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without their ``removed`` lines; a document that had no other lines goes.

    Other rows and columns stay as they are, null and blank texts included.
    """
    cut, left = _without_lines(docs, removed)
    return cut.filter(F.col(left).isNull() | F.col(left).rlike(WORD)).withColumn("text", F.coalesce(left, "text")).select(*docs.columns)


def drop_repeats(docs: DataFrame, removed: DataFrame, percent: int = 50) -> DataFrame:
    """``docs`` without documents that mostly repeat another one, and without the ``removed`` lines of the rest.

    A document goes whole if two or more of its lines, with ``percent`` % of its words
    or more, are kept by one and the same other document.  Without that, the lines in
    which a near copy differs would stay as a text of their own.  Common lines known
    from different places don't make a document a copy.  Where such a document was the one to keep a line for others, the first
    of the others keeps it instead, so no line is lost to the rest of the corpus.
    ``removed`` is what ``repeated_lines`` returns for ``docs``, whose rows need ids of
    their own; other rows and columns stay as they are.
    """
    removed = materialize(removed, "repeated-lines")
    models = removed.groupBy("doc_id", "kept_doc_id").count().filter("count > 1").groupBy("doc_id").agg(
        F.max_by("kept_doc_id", F.struct("count", "kept_doc_id")).alias("kept_doc_id"))
    cut, left = _without_lines(docs, removed.join(models, ["doc_id", "kept_doc_id"], "left_semi"))
    words = lambda text: F.regexp_count(text, F.lit(WORD))
    copies = materialize(cut.filter(F.col(left).isNotNull()).filter(
        100 * words(F.col(left)) <= (100 - percent) * words(F.col("text"))).select(F.col("doc_id").alias("copy_id")).distinct(), "copies")
    others = removed.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")
    unkept = others.join(copies, F.col("kept_doc_id") == F.col("copy_id"), "left_semi")
    again = materialize(unkept.groupBy("line_hash").agg(F.min(F.struct("doc_id", "line")).alias("first")).select("first.*"), "kept-lines")
    rest = docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")
    return drop_lines(rest, others.join(again, ["doc_id", "line"], "left_anti"))

"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, a group ends.
Two sparse products say what belongs together: that of token-byte incidence gives the
tokens that overlap, with the number of shared bytes; that of token-group incidence gives the tokens
that share a group.  Within a group, occurrences of the same token are one entry
with a count, so that a long run without a common end stays small.

Neither tokenizer joins text across a single space between two other characters, but for
the space that the later word begins with.  Texts are cut there, and each distinct piece of a
block of texts is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gigledger.llm.store import in_small_batches, materialize

#: Distinct pieces and texts after which a block ends.
BLOCK_PIECES = 120_000
BLOCK_TEXTS = 8_000
TEXTS_AT_ONCE = 1_000
#: Pieces that are encoded as one text.
PIECES_AT_ONCE = 500

LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Csr(NamedTuple):
    """A sparse matrix: the columns and values of row i lie at offsets[i] to offsets[i + 1]."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def csr(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Csr:
    """Entries as a matrix; those at the same place are added up."""
    if not len(rows):
        return Csr(np.zeros(height + 1, np.int64), columns, values)
    width = int(columns.max()) + 1
    places = rows * width + columns
    order = np.argsort(places)
    places = places[order]
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    offsets = np.searchsorted(places[first], np.arange(height + 1) * width)
    return Csr(offsets, places[first] % width, np.add.reduceat(values[order], first))


def row_numbers(m: Csr) -> np.ndarray:
    return np.repeat(np.arange(len(m.offsets) - 1), np.diff(m.offsets))


def product(a: Csr, b: Csr) -> Csr:
    """a times b, row by row: each entry of a row of ``a`` adds a multiple of a row of ``b``."""
    sizes = np.diff(b.offsets)[a.columns]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.offsets[a.columns] - ends + sizes, sizes)
    return csr(np.repeat(row_numbers(a), sizes), b.columns[at], np.repeat(a.values, sizes) * b.values[at], len(a.offsets) - 1)


class Encoded(NamedTuple):
    """Tokens of some pieces in a row: ids, the piece each is of, the bytes it begins and ends at; which pieces they spell."""

    ids: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    exact: np.ndarray

    def only(self, pieces: np.ndarray) -> Encoded:
        """The tokens of the pieces for which ``pieces`` is true."""
        kept = pieces[self.piece]
        return Encoded(self.ids[kept], self.piece[kept], self.starts[kept], self.ends[kept], pieces)


class Vocabulary(NamedTuple):
    """The bytes of all tokens one after another, and where each begins."""

    data: np.ndarray
    offsets: np.ndarray


def vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes in order for those from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


#: What byte-level vocabularies split a text into before they merge bytes: contractions, words, numbers, signs and white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """A byte-level tokenizer, which reads the strings of its special tokens as plain text.

    Its merges must be listed in the order of their ids, as they are where ids were given out while merging.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    alphabet, ids = byte_level_alphabet(), model["vocab"]
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if [ids[t] for t in merged] != sorted(ids[t] for t in merged):
        raise ValueError(f"{path}: merges are not in the order of ids")
    ranks = {bytes(map(alphabet.__getitem__, t)): ids[t] for t in [*alphabet, *merged]}
    tokens = dict.fromkeys(range(max(ids.values()) + 1), b"") | {k: t for t, k in ranks.items()}
    return tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}), vocabulary(list(tokens.values()))


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> tuple[SentencePieceProcessor, Vocabulary]:
    tokenizer = SentencePieceProcessor(model_file=path)
    tokens = [tokenizer.id_to_piece(k) for k in range(tokenizer.get_piece_size())]
    return tokenizer, vocabulary([bytes([int(t[3:5], 16)]) if tokenizer.is_byte(k) else t.replace("▁", " ").encode() for k, t in enumerate(tokens)])


def _spelled(ids: list[list[int]], of: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(unit, id, first byte, size) of the tokens of units whose bytes are ``data``, cut at ``offsets``.

    The tokens of a unit that they don't spell have no size.
    """
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
    unit = np.repeat(np.arange(len(ids)), counts)
    sizes = of.offsets[flat + 1] - of.offsets[flat]
    exact = np.bincount(unit, sizes, len(ids)) == np.diff(offsets)
    sizes[~exact[unit]] = 0
    lost = np.cumsum(np.where(exact, 0, np.diff(offsets)))
    starts = np.cumsum(sizes) - sizes + lost[unit]
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wrong = data[np.repeat(starts, sizes) + inside] != of.data[np.repeat(of.offsets[flat], sizes) + inside]
    if wrong.any():
        exact[np.repeat(unit, sizes)[wrong]] = False
        sizes[~exact[unit]] = 0
    return unit, flat, starts, sizes


def encoded(encode: Callable[[list[str]], list[list[int]]], of: Vocabulary, pieces: list[str], data: np.ndarray, offsets: np.ndarray) -> Encoded:
    """The tokens of ``pieces``, whose bytes with the space before each are ``data``, cut at ``offsets``.

    Tokens don't reach across pieces, so many are encoded as one text.  Those with white space
    at an end are encoded alone, and so are all of a text that its tokens don't spell.
    """
    alone = np.array([not p or p[0].isspace() or p[-1].isspace() for p in pieces], bool)
    for _ in range(2):
        begins = np.concatenate([[True], alone[1:] | alone[:-1]])[:len(pieces)]
        begins[::PIECES_AT_ONCE] = True
        cuts = np.append(np.flatnonzero(begins), len(pieces))
        unit, ids, starts, sizes = _spelled(encode([" ".join(pieces[i:j]) for i, j in pairwise(cuts.tolist())]), of, data, offsets[cuts])
        exact = np.repeat(np.bincount(unit, sizes, len(cuts) - 1) > 0, np.diff(cuts))
        if (exact | alone).all():
            break
        alone |= ~exact
    kept = sizes > 0
    ids, starts, sizes = ids[kept], starts[kept], sizes[kept]
    piece = np.repeat(np.arange(len(pieces)), np.diff(offsets))[starts]
    return Encoded(ids, piece, starts, starts + sizes, exact)


class Aligned(NamedTuple):
    """For each piece: tokens of either kind, groups and links, and overlaps; linked id pairs as a matrix; groups written out."""

    counts: np.ndarray
    pairs: Csr
    written: list[str | None]


@lru_cache(maxsize=2)
def _written_ids(size: int) -> np.ndarray:
    """Every id followed by a comma, by a bar and by a semicolon."""
    return np.array([f"{k}{end}" for end in ",|;" for k in range(size)], object)


def write_groups(a: Encoded, b: Encoded, a_group: np.ndarray, b_group: np.ndarray, pieces: int) -> list[str]:
    """The groups of each piece as a1,a2|b1;a3|b2,b3."""
    ids, last = [], []
    for tokens, group, side in ((a, a_group, 1), (b, b_group, 2)):
        ends = np.concatenate([group[1:] != group[:-1], [True]])[:len(group)]
        ids.append(tokens.ids + np.where(ends, side, 0) * SIZE)
        last.append(2 * group + side)
    order = np.argsort(np.concatenate(last), kind="stable")
    text = _written_ids(SIZE)[np.concatenate(ids)[order]].tolist()
    cuts = np.concatenate([[0], np.cumsum(np.bincount(a.piece, minlength=pieces) + np.bincount(b.piece, minlength=pieces))]).tolist()
    return ["".join(text[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]


#: More than any id of either tokenizer.
SIZE = 1 << 17


def align(pieces: list[str], byte_path: str, piece_path: str) -> Aligned:
    """Align the tokens of both tokenizers in each piece, which a space precedes.

    Columns of ``pairs`` are a * 2**17 + b for ids a and b, and its values the linked
    occurrences.  A piece that the tokens of either don't spell byte by byte has none, and is written as None.
    """
    (a_tokenizer, a_vocabulary), (b_tokenizer, b_vocabulary) = byte_bpe(byte_path), piece_bpe(piece_path)
    spelled, n = [b" " + p.encode() for p in pieces], len(pieces)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, spelled), np.int64, n))])
    data = np.frombuffer(b"".join(spelled), np.uint8)
    a = encoded(lambda texts: [a_tokenizer.encode_ordinary(" " + t) for t in texts], a_vocabulary, pieces, data, offsets)
    b = encoded(lambda texts: b_tokenizer.encode(texts, num_threads=1), b_vocabulary, pieces, data, offsets)
    exact = a.exact & b.exact
    a, b = a.only(exact), b.only(exact)

    # Bytes are the columns of the one matrix and the rows of the other, which has one token for each byte.
    sizes = a.ends - a.starts
    token_bytes = Csr(np.concatenate([[0], np.cumsum(sizes)]), np.repeat(a.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()),
                      np.ones(sizes.sum(), np.int64))
    covering = np.zeros(len(data) + 1, np.int64)
    covering[b.ends] = 1
    covering = np.cumsum(covering)[:-1]
    covered = np.repeat(exact, np.diff(offsets))
    byte_tokens = Csr(np.concatenate([[0], np.cumsum(covered)]), covering[covered], np.ones(covered.sum(), np.int64))
    overlaps = product(token_bytes, byte_tokens)

    common = np.zeros(len(data) + 1, bool)
    common[a.ends] = True
    common &= np.isin(np.arange(len(common)), b.ends, kind="table")
    group = np.cumsum(common) - common
    a_group, b_group, groups = group[a.ends], group[b.ends], int(common.sum())
    group_piece = np.repeat(np.arange(n), np.diff(offsets))[np.flatnonzero(common) - 1]
    # Rows of the one are the ids of a group, those of the other are groups.
    by_group = csr(a_group, a.ids, np.ones(len(a.ids), np.int64), groups)
    entries = Csr(np.arange(len(by_group.columns) + 1), row_numbers(by_group), by_group.values)
    links = product(entries, csr(b_group, b.ids, np.ones(len(b.ids), np.int64), groups))
    entry = row_numbers(links)
    pairs = csr(group_piece[entries.columns[entry]], by_group.columns[entry] * SIZE + links.columns, links.values, n)

    count = lambda owner, weights=None: np.bincount(owner, weights, n).astype(np.int64)
    counts = np.stack([count(a.piece), count(b.piece), count(group_piece), count(row_numbers(pairs), pairs.values), count(a.piece[row_numbers(overlaps)])])
    written = write_groups(a, b, a_group, b_group, n)
    return Aligned(counts, pairs, [text if fine else None for text, fine in zip(written, exact.tolist(), strict=True)])


class Pieces(dict):
    """Numbers of the distinct pieces of texts; ``loose`` ones are empty or have white space at an end."""

    def __init__(self) -> None:
        self.loose: set[int] = set()

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        if not piece or piece[0].isspace() or piece[-1].isspace():
            self.loose.add(number)
        return number

    def of(self, text: str) -> np.ndarray:
        """The pieces of ``text``, cut at every single space between two characters that are no white space."""
        numbers = [self[p] for p in text.split(" ")]
        if not self.loose.isdisjoint(numbers):
            numbers = [self[p] for p in LONE_SPACE.split(text)]
        return np.array(numbers, np.int64)


BLOCKS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string, "
          "codes array<int>, counts array<int>, code int, pair long, docs long")
NAMES = [part.split()[0] for part in BLOCKS.split(", ")]


def _block_rows(number: int, doc_ids: list[int | None], texts: list[np.ndarray], pieces: Pieces, paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Rows of ``BLOCKS``: the texts, with their linked pairs as codes, then the pair of each code and how many texts link it."""
    aligned = align(list(pieces), *paths)
    distinct, columns = np.unique(aligned.pairs.columns, return_inverse=True)
    pairs = aligned.pairs._replace(columns=columns)
    docs = np.zeros(len(distinct), np.int64)
    ints = pa.list_(pa.int32())
    for a in range(0, len(texts), TEXTS_AT_ONCE):
        part, hashes = texts[a:a + TEXTS_AT_ONCE], []
        for k, numbers in enumerate(part):
            written = [aligned.written[p] for p in numbers.tolist()]
            fine = len(written) > 0 and None not in written
            hashes.append(hashlib.sha256(";".join(written).encode()).hexdigest() if fine else "")
            part[k] = numbers if fine else numbers[:0]
        owner = np.repeat(np.arange(len(part)), [len(x) for x in part])
        used = csr(owner, np.concatenate(part), np.ones(len(owner), np.int64), len(part))
        linked = product(used, pairs)
        docs += np.bincount(linked.columns, minlength=len(docs))
        sums = [np.bincount(row_numbers(used), used.values * c[used.columns], len(part)).astype(np.int64) for c in aligned.counts]
        offsets = pa.array(linked.offsets.astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(part), number)), pa.array(doc_ids[a:a + TEXTS_AT_ONCE], pa.int64()), *map(pa.array, sums), pa.array(hashes),
            pa.ListArray.from_arrays(offsets, pa.array(linked.columns.astype(np.int32))), pa.ListArray.from_arrays(offsets, pa.array(linked.values.astype(np.int32))),
            pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.int64())], names=NAMES)
    n = len(distinct)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(n, number)), *[pa.nulls(n, pa.int64())] * 6, pa.nulls(n, pa.string()), pa.nulls(n, ints), pa.nulls(n, ints),
        pa.array(np.arange(n, dtype=np.int32)), pa.array(distinct), pa.array(docs)], names=NAMES)


def _align_blocks(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, texts, pieces = [], [], Pieces()
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids.append(doc_id)
                texts.append(pieces.of(text) if text else np.zeros(0, np.int64))
                if len(pieces) >= BLOCK_PIECES or len(texts) >= BLOCK_TEXTS:
                    yield from _block_rows(number, doc_ids, texts, pieces, paths)
                    number, doc_ids, texts, pieces = number + 1, [], [], Pieces()
        if texts:
            yield from _block_rows(number, doc_ids, texts, pieces, paths)

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


LINKS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long")


def _rate_block(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds up how common the linked pairs of each text are in all texts."""
    codes, counts = (texts.column(c).combine_chunks() for c in ("codes", "counts"))
    owner = np.repeat(np.arange(len(texts)), codes.value_lengths().to_numpy())
    codes, counts = codes.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    pairs = pairs.sort_by("code")
    common, best = pairs.column("docs").to_numpy(), pairs.column("best").to_numpy()
    sums = []
    for value in (best, common):
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, owner, counts * value[codes].astype(np.int64))
        sums.append(total)
    names = [part.split()[0] for part in LINKS.split(", ")]
    extra = {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
    return pa.table([extra.get(c, texts.column(c) if c in texts.column_names else None) for c in names], names=names)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in each text of ``docs`` (doc_id, text).

    ``byte_path`` names a byte-level vocabulary (A) and ``piece_path`` a sentence-piece model (B), both of
    which must exist on every machine.  A space precedes each text.  Returns for each row:

    * ``n_a`` and ``n_b``, tokens; ``n_groups``, stretches of tokens between common ends
    * ``n_links``, pairs of token occurrences in one group; ``n_overlaps``, those that share bytes
    * ``n_best``, links whose ids are linked in as many texts as the A id is with any other
    * ``count_sum``, the sum over links of the number of texts that link their ids
    * ``groups_sha256``, the hash of the groups' ids written as a1,a2|b1;a3|b2,b3

    A text that is null, empty or not spelled byte by byte by both has no tokens: all
    numbers are 0 and the hash is ''.  Repeated rows count each; other columns are ignored.
    """
    blocks = materialize(_align_blocks(docs, (byte_path, piece_path)), "aligned-texts")
    asked = blocks.filter("code is not null")
    pairs = asked.groupBy(F.col("pair").alias("its_pair")).agg(F.sum("docs").alias("docs"))
    of_a = Window.partitionBy(F.shiftright("its_pair", SIZE.bit_length() - 1))
    table = pairs.withColumn("best", F.col("docs") == F.max("docs").over(of_a))
    answers = asked.select(F.col("block").alias("asking"), "code", "pair").join(materialize(table, "linked-ids"), F.col("pair") == F.col("its_pair")).select(
        "asking", "code", "docs", "best")
    texts = blocks.filter("code is null").drop("code", "pair", "docs")
    return texts.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(_rate_block, LINKS)

"""The lines of whole Arrow text columns, with hashes of their words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gigledger.llm.words import WORD_BASE, TextBlock, block_words, mix, powers

NEWLINE = 0x0A


class BlockLines(NamedTuple):
    """Lines with at least one word: row, number in the text, byte range, first word, words, and two hashes."""

    rows: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    n_words: np.ndarray
    hash_a: np.ndarray
    hash_b: np.ndarray
    words: np.ndarray


def sequence_sums(words: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any run of words by ``run_hash``."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(WORD_BASE, max(1, len(words)))[0][:len(words)], dtype=np.uint64)])


def run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from ``start`` up to ``end``, the same wherever a run stands."""
    return (sums[end] - sums[start]) * powers(WORD_BASE, len(sums))[1][start]


def block_lines(block: TextBlock) -> BlockLines:
    """Lines of a block of texts, parted by newlines; equal words in a row give equal hashes."""
    breaks = np.flatnonzero(block.data == NEWLINE)
    # A text starts at its offset, also an empty one; lines start there and after each newline.
    starts = np.concatenate([block.offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(len(block.offsets) - 1), np.searchsorted(block.offsets, breaks, "right") - 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, block.offsets[rows + 1], np.append(starts[1:], 0) - 1)
    words = block_words(block, np.append(starts, len(block.data)))
    counts = np.diff(words.rows)
    full = counts > 0
    first, counts = words.rows[:-1][full], counts[full]
    a = run_hash(sequence_sums(words.hashes), first, first + counts)
    b = run_hash(sequence_sums(mix(words.hashes, 5)), first, first + counts)
    return BlockLines(rows[full], numbers[full], starts[full], ends[full], first, counts, mix(a), mix(b), words.hashes)


def int64(values: np.ndarray) -> pa.Array:
    """Values as a column of signed 64-bit integers; hashes keep their bits."""
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))

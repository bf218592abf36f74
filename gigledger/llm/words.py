"""Words of whole Arrow text columns as NumPy arrays, hashed without a loop over words.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return.  Word hashes ignore the case of A-Z.  A hash is a
polynomial of random byte codes modulo 2**64, so the sum over a word's bytes comes
from one vectorized pass over the text buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

BYTE_BASE = 0x9E3779B97F4A7C17
WORD_BASE = 0xC2B2AE3D27D4EB4F
BLOCK_BYTES = 1 << 20


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[SPACES] = 0
    return codes


CODES = _byte_codes()


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below n."""
    size = max(BLOCK_BYTES, 1 << max(n - 1, 1).bit_length())
    return _powers(base, size)[:n], _powers(pow(base, -1, 2**64), size)[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; another seed gives another hash."""
    x = x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class TextBlock(NamedTuple):
    """Consecutive rows of a text column: rows first..last-1, their bytes and byte offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts of about ``max_bytes``; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextBlock(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class BlockWords(NamedTuple):
    """Start byte and hash of each word, and for each row the number of words before it."""

    starts: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def block_words(block: TextBlock, breaks: np.ndarray | None = None) -> BlockWords:
    """Words of a block; ``rows`` has one entry more than the block has rows.

    ``breaks`` replaces the row offsets by other cuts of the buffer, such as lines.
    """
    cuts = block.offsets if breaks is None else breaks
    if not len(block.data):
        return BlockWords(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64))
    inside = ~SPACES[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = block.offsets[block.offsets < len(block.data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return BlockWords(starts, np.zeros(0, np.uint64), np.zeros(len(cuts), np.int64))
    up, down = powers(BYTE_BASE, len(block.data))
    hashes = mix(np.add.reduceat(CODES[block.data] * up, starts) * down[starts])
    return BlockWords(starts, hashes, np.searchsorted(starts, cuts))

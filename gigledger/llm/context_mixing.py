"""Logistic context mixing: the probability of a word, bit by bit, from several hashed contexts.

A word is coded as its bytes and a closing space.  For every bit, each context (the
last one, two or four bytes of the word, and all of them) looks up in a hashed table
how often a 1 and a 0 followed.  The log odds of all contexts are added up with
weights from the set that a gate selects: how often the two longest contexts were seen.
A last table refines the sum by what came true at such sums before.  Weights and
refinement are fitted to all words, in rounds of growing size.

The probabilities of all words add up to one.  A word's probability doesn't depend on its
neighbours, so every distinct word is scored once, however often texts use it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gigledger.llm.words import mix

#: Bytes before the coded one that a context holds; the last context holds all of the word.
ORDERS = (1, 2, 4)
CONTEXTS = len(ORDERS) + 1
#: Slots of the table of each context.  More make fewer contexts share one.
SLOT_BITS = 20
CLOSE = 0x20
#: Count of each outcome that every context starts with.
PRIOR = 0.4
SEEN_LEVELS = 8
GATES = SEEN_LEVELS * SEEN_LEVELS
#: Steps of the sum of log odds that the refining table tells apart.
STEPS = 33
LIMIT = 8.0
#: Words are dealt into so many shares to fit the weights, and each round takes the next ones: all words, each once.
SHARES = 32
ROUNDS = (0, 1, 2, 4, 8, 16, SHARES)
#: Weight of all contexts before any word is seen, and how many bits this and the refining table's start count as.
START = 1.5 / CONTEXTS
START_BITS = 10.0
#: Least curvature of a bit's log probability, which keeps weights from leaping where all chances are near 0 or 1.
LEAST_CURVE = 0.003
#: What ``fitting_sums`` returns for each gate: curvature, pull, and for each step of the refining table the bits and those that are 1.
SUMS = (GATES, CONTEXTS * CONTEXTS + CONTEXTS + 2 * STEPS)


class Bits(NamedTuple):
    """Table slot of each context for each bit of some words, in coding order, and the bits."""

    slots: np.ndarray
    ones: np.ndarray
    starts: np.ndarray


def word_bits(data: np.ndarray, sizes: np.ndarray) -> Bits:
    """The bits of words whose bytes follow each other in ``data``; ``starts`` is each word's first bit."""
    ends = np.cumsum(sizes + 1)
    coded = np.full(ends[-1] if len(ends) else 0, CLOSE, np.uint8)
    inner = np.ones(len(coded), bool)
    inner[ends - 1] = False
    coded[inner] = data
    first = np.repeat(ends - sizes - 1, sizes + 1)
    place = np.arange(len(coded)) - first
    codes = coded.astype(np.uint64) + np.uint64(1)
    near = np.zeros(len(coded), np.uint64)
    contexts = []
    for back in range(1, max(ORDERS) + 1):
        near[back:] = near[back:] * np.uint64(0x100000001B3) + np.where(place[back:] >= back, codes[:-back], np.uint64(0))
        if back in ORDERS:
            contexts.append(mix(near, back))
    powers = np.cumprod(np.full(len(coded) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1])])[:-1]
    inverse = np.cumprod(np.full(len(coded) + 1, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64))
    contexts.append(mix((sums - sums[first]) * inverse[first], 99) if len(coded) else near)
    slots = np.empty((CONTEXTS, len(coded), 8), np.int32)
    wide = coded.astype(np.uint32)
    for bit in range(8):
        # The bits of the byte that are known already, after a leading 1.
        known = (np.uint32(1 << bit) | (wide >> np.uint32(8 - bit))) * np.uint32(0x9E3779B1)
        for k, context in enumerate(contexts):
            slots[k, :, bit] = (((context >> np.uint64(32)).astype(np.uint32) ^ known) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - SLOT_BITS)
    ones = np.unpackbits(coded).astype(bool)
    return Bits(slots.reshape(CONTEXTS, -1), ones, 8 * (ends - sizes - 1))


def count_bits(bits: Bits, counts: np.ndarray) -> None:
    """Add to ``counts`` (context, slot, bit) how often each bit came."""
    for k in range(CONTEXTS):
        np.add.at(counts[k].reshape(-1), 2 * bits.slots[k].astype(np.int64) + bits.ones, counts.dtype.type(1))


def _levels(seen: np.ndarray) -> np.ndarray:
    """How often a context was seen, in steps of about four times."""
    return np.minimum(np.log2(1 + seen) / 2 + (seen > 0) * np.float32(0.5), SEEN_LEVELS - 1).astype(np.uint8)


def _odds(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[..., 1] + PRIOR) / (counts[..., 0] + PRIOR)).astype(np.float32)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower of the two steps that a sum of log odds lies between, and the share of the upper."""
    at = (np.clip(total, -LIMIT, LIMIT) + LIMIT) * ((STEPS - 1) / (2 * LIMIT))
    low = np.minimum(at.astype(np.int32), STEPS - 2)
    return low, at - low


@dataclass(frozen=True)
class WordModel:
    """Log odds and count levels of all contexts, the weights of each gate, and the refining table."""

    odds: np.ndarray
    levels: np.ndarray
    weights: np.ndarray
    refining: np.ndarray

    def log10(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word."""
        bits = word_bits(data, sizes)
        if not len(sizes):
            return np.zeros(0)
        gates = self.levels[1][bits.slots[-1]].astype(np.int64) * SEEN_LEVELS + self.levels[0][bits.slots[-2]]
        total = np.zeros(len(bits.ones), np.float32)
        for k in range(CONTEXTS):
            total += self.weights[k][gates] * self.odds[k][bits.slots[k]]
        low, share = _steps(total)
        refined = self.refining[gates, low] * (1 - share) + self.refining[gates, low + 1] * share
        ones = (_chance(total) + refined) / 2
        return np.add.reduceat(np.log10(np.where(bits.ones, ones, 1 - ones)), bits.starts)


def fitting_sums(counts: np.ndarray, weights: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What some words say about better ``weights`` (gate, context), and what came true at each sum of log odds.

    Each word is taken out of the counts of all words, as if it were new.
    """
    sums = np.zeros(SUMS)
    bits = word_bits(data, sizes)
    inputs = np.empty((CONTEXTS, len(bits.ones)), np.float32)
    seen = []
    for k in range(CONTEXTS):
        at, table = 2 * bits.slots[k].astype(np.int64) + bits.ones, counts[k].reshape(-1)
        came, other = np.maximum(table.take(at) - 1, 0), table.take(at ^ 1)
        inputs[k] = np.log((came + np.float32(PRIOR)) / (other + np.float32(PRIOR)))
        seen.append(came + other)
    inputs *= np.where(bits.ones, np.float32(1), np.float32(-1))
    gates = _levels(seen[-1]) * np.uint8(SEEN_LEVELS) + _levels(seen[-2])
    order = np.argsort(gates, kind="stable")
    inputs, ones = inputs[:, order], bits.ones[order].astype(np.float32)
    ends = np.cumsum(np.bincount(gates, minlength=GATES))
    for gate in np.unique(gates):
        of_gate = slice(ends[gate - 1] if gate else 0, ends[gate])
        x, y = inputs[:, of_gate], ones[of_gate]
        total = weights[gate] @ x
        chance = _chance(total)
        curve = np.maximum(chance * (1 - chance), np.float32(LEAST_CURVE))
        low, share = _steps(total)
        came = [np.bincount(low, (1 - share) * part, STEPS) + np.bincount(low + 1, share * part, STEPS) for part in (1, y)]
        sums[gate] = np.concatenate([((x * curve) @ x.T).ravel(), x @ (y - chance + curve * total), *came])
    return sums


def fit(counts: np.ndarray, sums_of: Callable[[np.ndarray, int, int], np.ndarray]) -> WordModel:
    """A model from the counts of all words, with weights and refinement fitted to all of them.

    ``sums_of(weights, first, last)`` adds up ``fitting_sums`` over the words of the shares
    first..last-1 of ``SHARES``.  Every round is a step of Newton's method by all words so far;
    as rounds grow, most words meet weights that are nearly right.
    """
    weights, sums = np.full((GATES, CONTEXTS), START, np.float32), np.zeros(SUMS)
    for first, last in zip(ROUNDS, ROUNDS[1:]):
        sums += sums_of(weights, first, last)
        curve, pull, came, ones = np.split(sums, np.cumsum([CONTEXTS * CONTEXTS, CONTEXTS, STEPS]), axis=1)
        curve = curve.reshape(GATES, CONTEXTS, CONTEXTS) + START_BITS * np.eye(CONTEXTS)
        weights = np.linalg.solve(curve, (pull + START_BITS * START)[..., None])[..., 0].astype(np.float32)
    refining = (ones + START_BITS * _chance(np.linspace(-LIMIT, LIMIT, STEPS))) / (came + START_BITS)
    levels = np.stack([_levels(counts[k].sum(axis=1)) for k in (-2, -1)])
    return WordModel(_odds(counts), levels, weights.T.copy(), np.clip(refining, 1e-4, 1 - 1e-4).astype(np.float32))


def learn(counts: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> WordModel:
    """``fit`` for words at hand, whose bytes follow each other in ``data``."""
    ends = np.concatenate([[0], np.cumsum(sizes)])

    def sums_of(weights: np.ndarray, first: int, last: int) -> np.ndarray:
        a, b = (len(sizes) * share // SHARES for share in (first, last))
        return fitting_sums(counts, weights, data[ends[a]:ends[b]], sizes[a:b])

    return fit(counts, sums_of)

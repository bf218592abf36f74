"""Exact inner products of vectors that hold whole numbers as 64-bit floats."""

from __future__ import annotations

import numpy as np

LONG = np.iinfo(np.int64)


def exact_products(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every vector with every row, as 64-bit whole numbers.

    Floats hold whole numbers up to 2**53 exactly, so most vectors take one matrix
    product.  Where a sum could pass that, it is added up in 64-bit whole numbers, and
    beyond them in Python's.  A product below the range of a long becomes the smallest
    long, which no search for high scores returns; one above the range raises.
    """
    if not vectors.size or not rows.size:
        return np.zeros((len(vectors), len(rows)), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        reach = np.abs(vectors) @ np.abs(rows).max(axis=0)
        small = reach < 2**53
        out = np.zeros((len(vectors), len(rows)), np.int64)
        out[small] = (vectors[small] @ rows.T).astype(np.int64)
        for k in np.flatnonzero(~small):
            far = ~(np.abs(rows) @ np.abs(vectors[k]) < 2**62)
            out[k, ~far] = rows[~far].astype(np.int64) @ np.where(np.abs(vectors[k]) < 2**62, vectors[k], 0).astype(np.int64)
            for row in np.flatnonzero(far):
                exact = sum(int(a) * int(b) for a, b in zip(vectors[k], rows[row], strict=True) if a and b)
                if exact > LONG.max:
                    raise OverflowError("an inner product does not fit a long")
                out[k, row] = max(exact, LONG.min)
    return out

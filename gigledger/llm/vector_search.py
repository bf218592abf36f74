"""Exact top-k search by inner product with score bounds, over shards of vectors.

Every dimension of a query is a term.  A shard knows the largest and smallest value
of each dimension, which bounds what a term can add to any score.  The terms with
the highest bounds are essential: they are summed for all vectors of the shard.  The
others are probed one after another only for vectors that can still reach the
current k-th score.  The best of all shards are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gigledger.llm.products import exact_products

#: Vectors of a shard and queries of a block that meet in one task.
SHARD_ROWS = 20_000
QUERY_ROWS = 1_000

PARTS = "vec_id long, parts array<double>"


def quantize(vectors: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """(vec_id, parts): each component x as floor(``scale`` * x), a whole number kept as a float.

    Columns named in ``keep`` follow.  Vectors that are null or hold a null or non-finite component are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            bounds = np.concatenate([[0], np.cumsum(np.maximum(sizes, 0))])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            whole = (sizes >= 0) & (bad[bounds[1:]] == bad[bounds[:-1]])
            kept = values[np.repeat(whole, np.maximum(sizes, 0))]
            offsets = np.concatenate([[0], np.cumsum(sizes[whole])]).astype(np.int32)
            parts = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.floor(scale * kept)))
            others = [batch.column(k).filter(pa.array(whole)) for k in (0, *range(2, 2 + len(keep)))]
            yield pa.RecordBatch.from_arrays([others[0], parts, *others[1:]], ["vec_id", "parts", *keep])

    taken = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), *keep)
    kinds = "".join(f", `{c}` {taken.schema[c].dataType.simpleString()}" for c in keep)
    return taken.mapInArrow(run, PARTS + kinds)


def _matrix(parts: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(parts), width), np.float64)
    sizes = parts.combine_chunks().value_lengths().to_numpy()
    out[np.repeat(np.arange(len(parts)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        parts.combine_chunks().flatten().to_numpy()
    return out


def best_in_shard(query: np.ndarray, own: int, ids: np.ndarray, shard: np.ndarray, high: np.ndarray, low: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best vectors of a shard for one query, ties to smaller ids.

    ``ids`` ascend; the vector with the id ``own`` is the query itself.  Columns of
    ``shard`` are dimensions, bounded by ``high`` and ``low``.  Sums of floats only decide
    which vectors can still compete, with room for rounding; their final scores are exact.
    """
    bounds = np.maximum(query * high, query * low)
    worth = bounds - np.minimum(query * high, query * low)
    terms = np.argsort(-worth, kind="stable")
    rest = np.concatenate([np.cumsum(bounds[terms][::-1])[::-1], [0.0]])
    essential = max(1, int(np.searchsorted(np.cumsum(worth[terms]), 0.6 * worth.sum()))) if len(terms) else 0
    # Sums below 2**53 are exact; larger ones are off by less than this.
    reach = np.abs(query) @ np.maximum(np.abs(high), np.abs(low))
    room = 0.0 if reach < 2**53 else reach * (len(terms) + 4) * 2**-51
    scores = shard[:, terms[:essential]] @ query[terms[:essential]]
    alive = np.flatnonzero(ids != own)
    if not len(alive):
        return ids[:0], np.zeros(0, np.int64)
    # The full scores of the most promising vectors give the score to beat.
    first = alive[np.argsort(-scores[alive], kind="stable")[:4 * k]]
    full = shard[first] @ query
    least = np.sort(full)[-k] if len(full) >= k else -np.inf
    scores = scores[alive]
    for at in range(essential, len(terms), 8):
        competitive = scores + rest[at] + room >= least - room
        alive, scores = alive[competitive], scores[competitive]
        probe = terms[at:at + 8]
        scores = scores + shard[np.ix_(alive, probe)] @ query[probe]
    alive = alive[scores + room >= least - room]
    exact = exact_products(query[None], shard[alive])[0]
    best = np.lexsort((ids[alive], ~exact))[:k]
    return ids[alive[best]], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs are (vec_id, parts) as ``quantize`` makes them.  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id.  A vector is never
    found by the query with its own id; fewer than ``k`` others are returned all.
    Vectors of different lengths are compared as if filled up with zeros.  Rows
    without a vec_id take no part.  Scores are exact whatever the size of the components;
    one too high for a long raises.

    Vectors and queries are dealt into blocks of bounded size, and each pair of blocks
    is one task, so the work splits evenly whatever the values are.
    """
    vectors, queries = (df.filter("vec_id is not null") for df in (vectors, queries))
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // QUERY_ROWS + 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", spread(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", spread(shards))

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if len(shard) and len(asked):
            shard = shard.sort_by("vec_id")
            width = max(t.column("parts").combine_chunks().value_lengths().to_numpy().max() for t in (shard, asked))
            ids, matrix = shard.column("vec_id").to_numpy(), _matrix(shard.column("parts"), width)
            high, low = matrix.max(axis=0), matrix.min(axis=0)
            for own, query in zip(asked.column("vec_id").to_numpy(), _matrix(asked.column("parts"), width), strict=True):
                best, scores = best_in_shard(query, own, ids, matrix, high, low, k)
                found[0].append(np.full(len(best), own))
                found[1].append(best)
                found[2].append(scores)
        columns = [pa.array(np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)) for x in found]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    near = asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInArrow(
        lambda asked, shard: search(shard, asked), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

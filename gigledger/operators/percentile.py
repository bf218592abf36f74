"""Exact continuous percentiles of a money column, computed on the cluster.

``percentile_cont(p)`` over n values sorted ascending as v0..v(n-1) is the value
at position x = p * (n - 1), interpolated linearly between v(floor x) and
v(ceil x).  The distinct values with their counts get their positions from a
range-partitioned running total, and only the at most two values per level that
hold a wanted position come back.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.ranking import exclusive_prefix_sum


def stats_columns(col: str):
    """The count and largest value aggregates that ``percentile_summary`` needs."""
    return [F.count(col).alias("n"), F.max(col).alias("largest")]


def percentile_summary(df: DataFrame, col: str, levels, stats=None):
    """Count, largest value and continuous percentiles of the non-null ``col`` values.

    Returns ``(n, largest, {level: float})``; with no values, ``largest`` and
    every percentile are None.  ``stats`` may carry the ``stats_columns`` values
    already observed while the input was materialized, which saves a pass.
    """
    levels = [float(p) for p in levels]
    if stats is None:
        stats = df.agg(*stats_columns(col)).first().asDict()
    n = int(stats["n"])
    if n == 0:
        return 0, None, {p: None for p in levels}
    places = {p: p * (n - 1) for p in levels}
    wanted = sorted({end for x in places.values() for end in (math.floor(x), math.ceil(x))})
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("copies"))
    placed = exclusive_prefix_sum(counts, [F.asc("v")], "copies", name="first")
    holds = [(F.col("first") <= k) & (F.col("first") + F.col("copies") > k) for k in wanted]
    found = placed.where(reduce(lambda a, b: a | b, holds)).collect()
    at = {k: float(next(r["v"] for r in found if r["first"] <= k < r["first"] + r["copies"])) for k in wanted}
    between = lambda x: at[math.floor(x)] + (x - math.floor(x)) * (at[math.ceil(x)] - at[math.floor(x)])
    return n, stats["largest"], {p: between(x) for p, x in places.items()}

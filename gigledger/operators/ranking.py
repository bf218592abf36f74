"""Ranks, positions and top-k cuts without funnelling every row into one task.

A plain global window sends all rows to a single partition.  The helpers here
avoid that:

* ``top_k_with_ties`` ranks only the k highest rows and joins their values back
  to all rows.
* ``exclusive_prefix_sum`` range-partitions rows on a total order, materializes
  them once so the sampled boundaries cannot move, sums within each partition,
  and adds the totals of earlier partitions from a table with one row per
  partition (a bounded broadcast).
* ``rank_desc`` ranks the distinct values (with their multiplicities) and joins
  the ranks back, so a value shared by a third of all rows is one row while
  ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigledger.session import scratch_root


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def exclusive_prefix_sum(df: DataFrame, order, weight: str | Column, name: str = "before",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly earlier in ``order``.

    ``order`` must be a total order on the rows (no two rows equal on it) for
    the result to be deterministic.
    """
    spark = df.sparkSession
    scratch_root(spark)
    cols = _order_cols(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = weight if isinstance(weight, Column) else F.col(weight)
    ranged = (df.withColumn("_w", w.cast("bigint"))
              .repartitionByRange(n, *cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    per_part = ranged.groupBy("_part").agg(F.sum("_w").alias("_pw"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off"))
    # ``offsets`` holds one row per range partition: a bounded broadcast.
    return (with_local.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_w", "_part", "_local", "_off"))


def positions(df: DataFrame, order, name: str = "position", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, which must be total."""
    out = exclusive_prefix_sum(df, order, F.lit(1), name="_before")
    return out.withColumn(name, (F.col("_before") + F.lit(start)).cast("bigint")).drop("_before")


def rank_desc(df: DataFrame, col: str, name: str = "rnk") -> DataFrame:
    """Tie-aware descending rank of every row: one plus the rows with a larger value.

    Nulls rank after every value and share one rank.  The ranks are computed
    over the distinct values with their counts, so a value shared by many rows
    is one row, and numbered with a range-partitioned prefix sum instead of a
    single-partition window.
    """
    # The ranks come from separate jobs over the distinct values; storing the
    # rows once keeps them and the final join from recomputing the rows from
    # their sources.
    scratch_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = exclusive_prefix_sum(values, [F.desc_nulls_last(col)], "_n", name="_before")
    ranked = ranked.withColumn(name, (F.col("_before") + 1).cast("bigint")).drop("_before", "_n")
    return df.join(ranked, df[col].eqNullSafe(ranked[col]), "inner").select(df["*"], ranked[name])


def top_k_with_ties(df: DataFrame, col: str, k: int, name: str = "rnk") -> DataFrame:
    """Rows ranked ``k`` or better by ``col`` descending (nulls last), ties kept.

    The k highest rows hold every row above any value among them, so they alone give
    the ranks.  The rows join these values, so any number of ties stays spread out.
    """
    highest = first_k(df.select(F.col(col).alias("_value")), [F.desc_nulls_last("_value")], k)
    order = Window.orderBy(F.desc_nulls_last("_value"))
    ranked = highest.select("_value", F.rank().over(order).cast("bigint").alias(name), F.row_number().over(order).alias("_row"))
    values = ranked.where(F.col("_row") == F.col(name)).drop("_row")
    return df.join(values, F.col(col).eqNullSafe(F.col("_value"))).drop("_value")


def top_k_with_ties_by(df: DataFrame, group: list[str], col: str, k: int, name: str = "rnk") -> DataFrame:
    """Per group, rows ranked ``k`` or better by ``col`` descending, ties kept."""
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(col))
    return df.withColumn(name, F.rank().over(w).cast("bigint")).where(F.col(name) <= k)


def first_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each partition keeps only its own first k."""
    return df.orderBy(*_order_cols(order)).limit(k)

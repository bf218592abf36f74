"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.llm.store import materialize


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _relink(links: DataFrame, moving: DataFrame) -> DataFrame:
    """Link each node to the smallest node around it, and the far ends of ``moving`` to that one too.

    The minimum is a partial aggregate and comes back by a join, so a node with very
    many links is never gathered in one task.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = moving.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _tidy(moved.unionByName(lowest.select("u", F.col("low").alias("v"))))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (u, v); a component is named by its smallest node.

    Links are undirected.  Self-links, repeated links and links with a null end are
    ignored.  Each step turns neighbourhoods into stars around their smallest nodes
    and the steps end when nothing moves; their number grows with the logarithm of
    the longest chain.
    """
    now = materialize(_tidy(links), "links")
    before = _summary(now)
    while before[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _relink(both, both.filter("v > u"))
        now = materialize(_relink(large, large), "links")
        after = _summary(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("v").alias("node")).distinct()
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))

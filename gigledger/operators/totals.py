"""Per-freelancer and per-name totals over qualifying payments.

Payments are summed per project before any join.  A project belongs to one
freelancer, so the project totals carry everything the reports need, and the
partial aggregation collapses a hot project's payments on the map side before
the shuffle.  The join with projects then reuses the aggregate's hash
partitioning on ``project_id``, so only projects are exchanged for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.keys import match_key
from gigledger.operators.filters import since, with_status
from gigledger.operators.joins import freelancer_keys
from gigledger.schema import TOTAL


def project_totals(db: dict, as_of=None, status: str = "Completed", months: int = 12,
                   extra=()) -> DataFrame:
    """One row per project of ``status`` with a payment on or after the cutoff.

    Columns: project_id, fkey (lower-case freelancer reference), total (exact
    sum; null if every amount is null), payments (row count, repeats counted),
    plus any ``extra`` project columns.
    """
    pay = (since(db["payments"], "payment_date", as_of, months)
           .where(F.col("project_id").isNotNull())
           .groupBy("project_id")
           .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")))
    proj = (with_status(db["projects"], status)
            .where(F.col("freelancer_id").isNotNull())
            .select("project_id", match_key(F.col("freelancer_id")).alias("fkey"), *extra))
    return pay.join(proj, "project_id", "inner")


def _per_key(projects_paid: DataFrame, by=("fkey",)) -> DataFrame:
    return projects_paid.groupBy(*by).agg(
        F.sum("total").alias("total_paid"),
        F.count_distinct("project_id").alias("project_count"),
        F.sum("payments").alias("payment_count"),
    )


def totals_by_freelancer(db: dict, as_of=None, status: str = "Completed", months: int = 12,
                         with_payment_count: bool = False, details=()) -> DataFrame:
    """Total paid and paid-project count per freelancer with a qualifying payment.

    Namesakes stay separate rows.  Freelancers without a qualifying payment
    are absent.  ``details`` names further freelancer columns to carry along.
    """
    per_key = _per_key(project_totals(db, as_of, status, months))
    out = per_key.join(freelancer_keys(db["freelancers"], *details), "fkey", "inner")
    cols = [
        "freelancer_id", "freelancer_name",
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        F.col("project_count").cast("bigint").alias("project_count"),
    ]
    if with_payment_count:
        cols.append(F.col("payment_count").cast("bigint").alias("payment_count"))
    return out.select(*cols, *details)


def totals_by_name(db: dict, as_of=None, status: str = "Completed", months: int = 12) -> DataFrame:
    """Total paid and paid-project count per exact freelancer name, namesakes merged."""
    per_freelancer = totals_by_freelancer(db, as_of, status, months)
    return per_freelancer.groupBy("freelancer_name").agg(
        F.sum("total_paid").cast(TOTAL).alias("total_paid"),
        F.sum("project_count").cast("bigint").alias("project_count"),
    )

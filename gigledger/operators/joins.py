"""The many-to-one joins behind every report.

All joins are equi-joins on a key that is unique on the parent side, so the
parent never multiplies child rows.  No side is forced to broadcast: Spark
broadcasts a parent only while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` (checked again at runtime by adaptive
execution) and falls back to a sort-merge join beyond it.  A hot project on the
payments side is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.keys import match_key
from gigledger.operators.filters import since, with_status


def payments_with_projects(payments: DataFrame, projects: DataFrame) -> DataFrame:
    """Each payment with its project's freelancer, status and start date."""
    p = projects.select("project_id", "freelancer_id", "status", "start_date")
    return payments.join(p, "project_id", "inner").select(
        "payment_id", "project_id", "amount", "payment_date",
        "freelancer_id", "status", "start_date")


def freelancer_keys(freelancers: DataFrame, *details: str) -> DataFrame:
    """Freelancers with the lower-case key their references are matched on.

    ``details`` names further freelancer columns to keep.
    """
    return freelancers.select(
        match_key(F.col("freelancer_id")).alias("fkey"), "freelancer_id", "freelancer_name", *details)


def projects_with_freelancers(projects: DataFrame, freelancers: DataFrame) -> DataFrame:
    """Each project with the freelancer whose id equals its reference ignoring case."""
    p = projects.where(F.col("freelancer_id").isNotNull()).select(
        "project_id", match_key(F.col("freelancer_id")).alias("fkey"), "status", "budget")
    return p.join(freelancer_keys(freelancers), "fkey", "inner").select(
        "project_id", "freelancer_id", "freelancer_name", "status", "budget")


def qualifying_payments(db: dict, as_of=None, status: str = "Completed", months: int = 12) -> DataFrame:
    """Payments on projects of ``status``, dated on or after the cutoff, with their freelancer.

    One row per qualifying payments row (repeats kept).  The date and status
    filters sit below the joins and reach the scans.
    """
    pay = since(db["payments"], "payment_date", as_of, months).select("project_id", "amount")
    proj = with_status(db["projects"], status).where(F.col("freelancer_id").isNotNull()).select(
        "project_id", match_key(F.col("freelancer_id")).alias("fkey"))
    return (pay.join(proj, "project_id", "inner")
            .join(freelancer_keys(db["freelancers"]), "fkey", "inner")
            .select("freelancer_id", "freelancer_name", "project_id", "amount"))

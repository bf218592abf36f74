"""Row filters of the reports; plain predicates that reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.functions.dates import cutoff


def with_status(projects: DataFrame, status: str = "Completed") -> DataFrame:
    """Projects whose status equals ``status`` exactly (case and spaces count)."""
    return projects.where(F.col("status") == F.lit(status))


def since(df: DataFrame, date_col: str = "payment_date", as_of=None, months: int = 12) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``months``; no upper bound."""
    return df.where(F.col(date_col) >= cutoff(as_of, months))

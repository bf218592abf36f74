"""UUID key expressions: validity and the lower-case form used for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.schema import UUID_PATTERN


def is_valid_uuid(c: Column) -> Column:
    """True for exactly 36 characters in 8-4-4-4-12 hex groups, either case."""
    return c.rlike(UUID_PATTERN)


def match_key(c: Column) -> Column:
    """The form UUID references are compared in: lower case, nothing else changed."""
    return F.lower(c)


def normalized_uuid(c: Column) -> Column:
    """Valid UUIDs in lower case; nulls and invalid values kept as stored."""
    return F.when(is_valid_uuid(c), F.lower(c)).otherwise(c)

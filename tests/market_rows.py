"""Helpers that build small marketplace tables for tests; all their rows are made up."""

import datetime as dt
from decimal import Decimal

from gigledger import schema as S


def uid(n: int) -> str:
    """A made-up lower-case UUID for test rows."""
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


def raw(schema):
    """The schema with every column nullable, as raw tables arrive."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def make_db(spark, freelancers=(), projects=(), payments=(), clients=(), categories=None):
    """Marketplace tables from literal rows, with the declared schemas."""
    if categories is None:
        categories = [(i + 1, n) for i, n in enumerate(S.CATEGORY_NAMES)]
    return {
        "categories": spark.createDataFrame(list(categories), raw(S.CATEGORIES)),
        "client_accounts": spark.createDataFrame(list(clients), raw(S.CLIENT_ACCOUNTS)),
        "freelancers": spark.createDataFrame(list(freelancers), raw(S.FREELANCERS)),
        "projects": spark.createDataFrame(list(projects), raw(S.PROJECTS)),
        "payments": spark.createDataFrame(list(payments), raw(S.PAYMENTS)),
    }

"""Typed reads of the marketplace tables.

Each table lives at ``<root>/<name>.parquet``.  Reads take the declared schema
so a missing column or a changed type fails loudly instead of turning into
nulls, and only the declared columns reach the plan, so Catalyst can prune and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigledger import schema as S

MARKETPLACE = S.LOAD_ORDER


def stored_files(spark: SparkSession):
    """A reader of all files of a stored table, those of appended batches in subfolders included."""
    return spark.read.option("recursiveFileLookup", "true")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


# Paths whose stored schema was already checked in this process.
_CHECKED: set[str] = set()


def _check_schema(spark: SparkSession, path: str, name: str) -> None:
    declared = S.SCHEMAS[name]
    try:
        stored_df = stored_files(spark).parquet(path)
    except AnalysisException as err:
        # A stored table with no rows can have no data files to take a schema from.
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return
    stored = {f.name: f.dataType for f in stored_df.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if not _compatible(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared columns, in declared order.

    The stored schema is compared with the declared one the first time a path
    is read (always with ``strict``): a missing column or a column of another
    type raises ``SchemaMismatch`` instead of reading as nulls.  The read itself
    uses the declared schema, so no schema inference runs per query.
    """
    path = table_path(root, name)
    if strict or path not in _CHECKED:
        _check_schema(spark, path, name)
        _CHECKED.add(path)
    declared = S.SCHEMAS[name]
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in declared.fields])
    return stored_files(spark).schema(nullable).parquet(path)


def read_marketplace(spark: SparkSession, root: str, names=MARKETPLACE, strict: bool = False) -> dict[str, DataFrame]:
    """The named tables under ``root`` as a mapping from table name to DataFrame.

    Each path's schema is checked once per process; pass ``strict`` to check again.
    """
    return {name: read_table(spark, root, name, strict) for name in names}


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that later plans know its size and don't compute it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few known rows as part of the plan, so that no task has to start Python for them."""
    fields = T.StructType.fromDDL(columns).fields
    found = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields, strict=True)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*found)))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per marketplace table: stored row count and declared column list.

    The five counts come from one job: the tables are tagged and unioned, and a
    single aggregation counts them (each scan reads no column data).
    """
    parts = [read_table(spark, root, name, strict=True).select(F.lit(name).alias("table_name"))
             for name in MARKETPLACE]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    listing = spark.createDataFrame(
        [(name, S.column_list(name), i) for i, name in enumerate(MARKETPLACE)],
        "table_name string, column_list string, ord int")
    return (F.broadcast(listing).join(counts, "table_name", "left")
            .select("table_name",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    "column_list", "ord")
            .orderBy("ord").drop("ord"))

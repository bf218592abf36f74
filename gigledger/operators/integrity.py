"""Distributed forms of the declared table rules.

Parquet tables accept keys, references and checks without enforcing them, so
each rule here returns the offending values as a DataFrame.  Every check
aggregates before it compares: repeated keys are counted with a map-side
combined ``groupBy``, and references are reduced to distinct values before the
anti-join with their parent, so a hot key costs one row, not a third of the
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigledger import schema as S
from gigledger.functions.keys import is_valid_uuid, match_key


def _union(frames: list[DataFrame], empty_schema: str, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], empty_schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_expr(df: DataFrame, key: str):
    dtype = df.schema[key].dataType
    if isinstance(dtype, T.StringType):
        return match_key(F.col(key))
    return F.col(key).cast("string")


def primary_key_violations(db: dict, existing: dict | None = None, tables=S.LOAD_ORDER) -> DataFrame:
    """Null or repeated primary keys, one row per table and key value.

    UUID keys compare in lower case.  With ``existing`` (table name -> stored
    table), stored keys count as extra occurrences.
    """
    spark = next(iter(db.values())).sparkSession
    frames = []
    for table in tables:
        key = S.PRIMARY_KEYS[table]
        df = db[table]
        keys = df.select(_key_expr(df, key).alias("key_value"))
        if existing and table in existing:
            old = existing[table]
            keys = keys.unionByName(old.select(_key_expr(old, key).alias("key_value")))
        counts = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences",
                    F.when(F.col("key_value").isNull(), "null").otherwise("repeated").alias("problem")))
    return _union(frames, "table_name string, key_value string, occurrences bigint, problem string", spark)


def _parent_keys(parent: DataFrame, col: str) -> DataFrame:
    dtype = parent.schema[col].dataType
    key = match_key(F.col(col)) if isinstance(dtype, T.StringType) else F.col(col)
    return parent.select(key.alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def unknown_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The distinct non-null values of ``column``, in the form keys are matched in, that no ``parent`` row has.

    They are few in most tables.  Joining rows with them, once stored, doesn't move the rows,
    while a join with a large parent table would.
    """
    return _parent_keys(child, column).join(_parent_keys(parent, parent_key), "_pk", "left_anti").select(F.col("_pk").alias(f"unknown_{column}"))


def foreign_key_violations(db: dict, references=S.FOREIGN_KEYS, existing: dict | None = None) -> DataFrame:
    """Non-null references naming no parent row: one row per distinct value with its row count.

    With ``existing`` (table name -> stored table), stored parents count too.
    """
    spark = next(iter(db.values())).sparkSession
    frames = []
    for child, col, parent, pcol in references:
        c = db[child]
        dtype = c.schema[col].dataType
        values = (c.where(F.col(col).isNotNull())
                  .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
        key = match_key(F.col(col)) if isinstance(dtype, T.StringType) else F.col(col)
        values = values.withColumn("_pk", key)
        missing = values.join(_parent_keys(db[parent], pcol), "_pk", "left_anti")
        if existing and parent in existing:
            missing = missing.join(_parent_keys(existing[parent], pcol), "_pk", "left_anti")
        frames.append(missing.select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.col(col).cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows")))
    return _union(frames, "child_table string, child_column string, value string, rows bigint", spark)


def not_null_violations(db: dict, required=S.REQUIRED) -> DataFrame:
    """Per required column holding a null: the number of rows with a null there."""
    spark = next(iter(db.values())).sparkSession
    frames = []
    for table, cols in required.items():
        counts = db[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(counts.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    out = _union(frames, "table_name string, column_name string, null_rows bigint", spark)
    return out.where(F.col("null_rows") > 0)


def status_violations(projects: DataFrame, allowed=S.STATUSES) -> DataFrame:
    """Distinct disallowed non-null statuses with the number of projects holding each."""
    return (projects.where(F.col("status").isNotNull() & ~F.col("status").isin(*allowed))
            .groupBy("status").agg(F.count(F.lit(1)).alias("rows")))


def measured_length(c) -> "F.Column":
    """Length in code points after trailing U+0020 spaces are removed."""
    return F.char_length(F.rtrim(c))


def length_violations(db: dict, limits=S.MAX_LENGTH) -> DataFrame:
    """Per table and column with a value over its limit: rows over and the largest length."""
    spark = next(iter(db.values())).sparkSession
    frames = []
    for table, cols in limits.items():
        aggs = []
        for c, n in cols.items():
            ln = measured_length(F.col(c))
            aggs += [F.count_if(ln > n).alias(f"{c}__n"),
                     F.max(F.when(ln > n, ln)).alias(f"{c}__m")]
        counts = db[table].agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__n`, `{c}__m`" for c in cols)
        frames.append(counts.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stack}) AS (column_name, violating_rows, max_length)"))
    out = _union(frames, "table_name string, column_name string, violating_rows bigint, max_length int", spark)
    return (out.where(F.col("violating_rows") > 0)
            .withColumn("max_length", F.col("max_length").cast("int")))


def uuid_violations(db: dict, columns=S.UUID_COLUMNS) -> DataFrame:
    """Distinct non-null values not in hyphenated 8-4-4-4-12 hex form, with row counts.

    A table's UUID columns are unpivoted into (column, value) pairs, so each
    table is scanned once however many such columns it has.
    """
    spark = next(iter(db.values())).sparkSession
    frames = []
    for table, cols in columns.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in cols]))
        frames.append(
            db[table].select(cells.alias("cell")).select("cell.*")
            .where(F.col("value").isNotNull() & ~is_valid_uuid(F.col("value")))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return _union(frames, "table_name string, column_name string, value string, rows bigint", spark)


# Which (check, table) pairs the validation summary reports, zeros included.
CHECKED_PAIRS = (
    [("primary_key", t) for t in S.LOAD_ORDER]
    + [("foreign_key", "projects"), ("foreign_key", "payments")]
    + [("not_null", t) for t in S.LOAD_ORDER]
    + [("domain", "projects")]
    + [("length", t) for t in ("categories", "client_accounts", "freelancers", "projects")]
    + [("uuid", t) for t in ("client_accounts", "freelancers", "projects")]
)


def _row_rule_counts(db: dict) -> DataFrame:
    """Offending cells of the row-level rules (not null, status, length, UUID form).

    One aggregation per table counts every rule at once, so each table is read
    once for all of them.
    """
    frames = []
    for table in S.LOAD_ORDER:
        rules = {"not_null": [F.col(c).isNull() for c in S.REQUIRED.get(table, ())],
                 "length": [measured_length(F.col(c)) > n for c, n in S.MAX_LENGTH.get(table, {}).items()],
                 "uuid": [F.col(c).isNotNull() & ~is_valid_uuid(F.col(c)) for c in S.UUID_COLUMNS.get(table, ())]}
        if table == "projects":
            rules["domain"] = [F.col("status").isNotNull() & ~F.col("status").isin(*S.STATUSES)]
        aggs = []
        for name, conds in rules.items():
            if conds:
                total = sum((F.count_if(c) for c in conds[1:]), F.count_if(conds[0]))
                aggs.append(total.alias(name))
        names = [a for a in rules if rules[a]]
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        frames.append(db[table].agg(*aggs).selectExpr(
            f"stack({len(names)}, {stack}) AS (check_name, violations)", f"'{table}' AS table_name"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def violation_summary(db: dict, existing: dict | None = None) -> DataFrame:
    """Offending cells per check and table, zeros included: the gate before a load.

    Keys and references need grouping and joins; all row-level rules of a
    table come from one aggregation over it.
    """
    spark = next(iter(db.values())).sparkSession
    parts = [
        primary_key_violations(db, existing).groupBy("table_name")
        .agg(F.sum("occurrences").alias("violations")).withColumn("check_name", F.lit("primary_key")),
        foreign_key_violations(db, existing=existing).groupBy(F.col("child_table").alias("table_name"))
        .agg(F.sum("rows").alias("violations")).withColumn("check_name", F.lit("foreign_key")),
        _row_rule_counts(db),
    ]
    found = reduce(lambda a, b: a.unionByName(b), parts)
    pairs = spark.createDataFrame([(c, t, i) for i, (c, t) in enumerate(CHECKED_PAIRS)],
                                  "check_name string, table_name string, ord int")
    return (F.broadcast(pairs).join(found, ["check_name", "table_name"], "left")
            .select("check_name", "table_name",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"), "ord")
            .orderBy("ord").drop("ord"))

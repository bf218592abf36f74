"""Load raw tables by setting aside what cannot be loaded, with the reasons.

``load_marketplace`` refuses a whole load for a single bad row.  This job takes every
row that can be kept: repeated rows collapse, rows that break a rule go to a
quarantine table, and since a child may only name stored parents, rejection passes
from clients to their projects and on to the payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gigledger import schema as S
from gigledger.functions.keys import is_valid_uuid
from gigledger.operators.integrity import measured_length, unknown_values
from gigledger.session import fresh_dir
from gigledger.sources.tables import literal_rows, read_marketplace, read_table, stored, table_path


def _clean_sql() -> str:
    steps, counts = [], []
    for t in S.LOAD_ORDER:
        key, uuids = S.PRIMARY_KEYS[t], S.UUID_COLUMNS.get(t, ())
        columns = ", ".join(f"lower({c}) AS {c}" if c in uuids else c for c in S.SCHEMAS[t].fieldNames())
        broken = [f"{key} IS NULL", f"{key} IN (SELECT {key} FROM rows_{t} GROUP BY {key} HAVING COUNT(*) > 1)"]
        broken += [f"{c} IS NULL" for c in S.REQUIRED[t]]
        broken += [f"length(rtrim({c}, ' ')) > {n}" for c, n in S.MAX_LENGTH.get(t, {}).items()]
        broken += [f"NOT regexp_full_match({c}, '{S.UUID_PATTERN}')" for c in uuids]
        broken += [f"{c} NOT IN (SELECT {pk} FROM stored_{parent})" for child, c, parent, pk in S.FOREIGN_KEYS if child == t]
        broken += [f"status NOT IN {S.STATUSES}"] if t == "projects" else []
        any_broken = " OR ".join(f"coalesce({b}, false)" for b in broken)
        steps += [f"rows_{t} AS MATERIALIZED (SELECT *, COUNT(*) AS copies FROM (SELECT {columns} FROM {t}) GROUP BY ALL)",
                  f"stored_{t} AS MATERIALIZED (SELECT * FROM rows_{t} WHERE NOT ({any_broken}))"]
        counts.append(f"""SELECT '{t}' AS table_name, CAST(coalesce(SUM(copies), 0) AS BIGINT) AS rows_in,
            CAST(coalesce(SUM(copies - 1), 0) AS BIGINT) AS repeats, COUNT(*) - (SELECT COUNT(*) FROM stored_{t}) AS rejected,
            (SELECT COUNT(*) FROM stored_{t}) AS stored FROM rows_{t}""")
    return f"WITH {', '.join(steps)} {' UNION ALL '.join(counts)}"


CLEAN_MARKETPLACE_LOAD_SQL = _clean_sql()


def broken_rules(table: str, repeated: Column, unknown: dict[str, Column]) -> Column:
    """The rules that a row breaks, as an array of ``rule:column``.

    ``repeated`` tells whether other rows have the same key, and ``unknown`` for each
    reference whether no stored parent has its value.
    """
    key = S.PRIMARY_KEYS[table]
    rules = [("primary_key", key, F.col(key).isNull() | repeated)]
    rules += [("foreign_key", c, F.col(c).isNotNull() & missing) for c, missing in unknown.items()]
    rules += [("not_null", c, F.col(c).isNull()) for c in S.REQUIRED[table]]
    rules += [("length", c, measured_length(F.col(c)) > n) for c, n in S.MAX_LENGTH.get(table, {}).items()]
    rules += [("uuid", c, ~is_valid_uuid(F.col(c))) for c in S.UUID_COLUMNS.get(table, ())]
    if table == "projects":
        rules.append(("domain", "status", ~F.col("status").isin(*S.STATUSES)))
    return F.array_compact(F.array(*[F.when(broken, F.lit(f"{rule}:{c}")) for rule, c, broken in rules]))


def distinct_rows(rows: DataFrame, table: str) -> DataFrame:
    """Each distinct row, UUIDs in lower case, with the number of its ``copies``."""
    columns, uuids = S.SCHEMAS[table].fieldNames(), S.UUID_COLUMNS.get(table, ())
    lowered = rows.select(*[F.lower(c).alias(c) if c in uuids else F.col(c) for c in columns])
    return lowered.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def judge_rows(distinct: DataFrame, table: str, target: str, scratch: str) -> DataFrame:
    """``distinct`` rows with the rules that each breaks (``problems``).

    Parents are those already stored at ``target``.  Repeated keys and references without a
    parent are stored under ``scratch`` before they are joined.  Where few rows are broken,
    these small tables go to the rows, which stay where they are; otherwise a key that very
    many rows share meets plain tables, and adaptive execution can split its join.
    """
    key = S.PRIMARY_KEYS[table]
    repeated = stored(distinct.groupBy(F.col(key).alias("repeated_key")).count().where("count > 1").select("repeated_key"), f"{scratch}/{table}-repeated")
    judged, unknown = distinct.join(repeated, F.col(key) == F.col("repeated_key"), "left"), {}
    for child, column, parent, parent_key in S.FOREIGN_KEYS:
        if child == table:
            parents = read_table(distinct.sparkSession, target, parent)
            missing = stored(unknown_values(distinct, column, parents, parent_key), f"{scratch}/{table}-{column}")
            judged = judged.join(missing, F.col(column) == F.col(f"unknown_{column}"), "left")
            unknown[column] = F.col(f"unknown_{column}").isNotNull()
    return judged.select(*distinct.columns, broken_rules(table, F.col("repeated_key").isNotNull(), unknown).alias("problems"))


def clean_marketplace_load(spark, root=None, target=None, db=None) -> DataFrame:
    """Store all rows of the five raw tables that meet every rule, and set the others aside.

    UUIDs are stored in lower case.  Rows equal in all columns become one.  A key that several
    different rows share rejects them all, since none is known to be right.  Clean rows
    go to ``<target>/<table>.parquet``, the others to ``<target>/quarantine/<table>.parquet`` with
    every rule they break.  Tables are replaced parents first, so a rerun after a stop
    ends with the same tables.

    Returns per table the rows read, the repeats among them, and the rows rejected and stored.
    """
    db = db or read_marketplace(spark, root)
    target = target or fresh_dir(spark, "clean")
    scratch = fresh_dir(spark, "judged")
    report = []
    for table in S.LOAD_ORDER:
        # Rows are counted while they are stored.
        read, checked = Observation(), Observation()
        rows = distinct_rows(db[table], table).observe(read, F.sum("copies").alias("rows_in"), F.count("copies").alias("distinct"))
        judged = judge_rows(stored(rows, f"{scratch}/{table}"), table, target, scratch)
        broken = F.size("problems") > 0
        judged.observe(checked, F.count_if(broken).alias("rejected")).where(~broken).select(*S.SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(table_path(target, table))
        distinct, rejected = read.get["distinct"], checked.get["rejected"]
        # Without any broken row this is a constant, and no row is read.
        judged.where(broken if rejected else F.lit(False)).write.mode("overwrite").parquet(table_path(f"{target}/quarantine", table))
        rows_in = read.get["rows_in"] or 0
        report.append((table, rows_in, rows_in - distinct, rejected, distinct - rejected))
    return literal_rows(spark, report, "table_name string, rows_in bigint, repeats bigint, rejected bigint, stored bigint")

"""Import of the five tables from delimited text, with the values that don't fit their column."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigledger import schema as S
from gigledger.functions.conform import parse_amount, parse_date, parse_integer
from gigledger.session import fresh_dir
from gigledger.sources.tables import literal_rows, table_path
from gigledger.sources.text_tables import read_text


def converted(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``, null if it is none."""
    parse = {T.LongType: parse_integer, T.DecimalType: parse_amount, T.DateType: parse_date}
    return parse.get(type(kind), lambda t: t)(text)


def _control_total(value: Column, kind: T.DataType) -> Column:
    """What the values of a column add up to: numbers, lengths of texts, or days since 1970."""
    measure = {T.StringType: F.char_length, T.DateType: F.unix_date}.get(type(kind), lambda v: v)
    return F.sum(measure(value).cast("decimal(28,2)")).cast("decimal(38,2)")


def import_table(spark: SparkSession, exports: str, target: str, table: str) -> list[tuple]:
    """Store one exported table, and return its report: a row for each column.

    The report is added up while the rows that fit are stored.  Only if it has misfits are the
    lines read again to set them aside, and then only the columns that have some are looked at in every line.
    """
    fields = S.SCHEMAS[table].fields
    names = [f.name for f in fields]
    lines = read_text(spark, f"{exports}/{table}", names)
    values = lines.select("line", F.struct(*names).alias("text"), "fields", *[converted(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    whole = F.col("fields") == len(fields)
    misfit = {c: F.col("text")[c].isNotNull() & F.col(c).isNull() for c in names}

    found = Observation()
    counts = [F.count_if(~whole).alias("broken_lines")]
    for f in fields:
        value = F.when(whole, F.col(f.name))
        counts += [F.count(value).alias(f"{f.name}__n"), F.count_if(whole & misfit[f.name]).alias(f"{f.name}__m"), _control_total(value, f.dataType).alias(f"{f.name}__t")]
    fits = reduce(and_, [~m for m in misfit.values()], whole)
    values.observe(found, *counts).where(fits).select(*names).write.mode("overwrite").parquet(table_path(target, table))

    found = found.get
    # Without any misfit this is a constant, and no line is read.
    broken = reduce(or_, [misfit[c] for c in names if found[f"{c}__m"]], ~whole if found["broken_lines"] else F.lit(False))
    reasons = F.array_compact(F.array(F.when(~whole, "fields"), *[F.when(m, F.lit(c)) for c, m in misfit.items()]))
    values.where(broken).select("line", "text.*", reasons.alias("misfits")).write.mode("overwrite").parquet(table_path(f"{target}/quarantine", table))
    return [(table, c, found[f"{c}__n"] + found[f"{c}__m"], found[f"{c}__m"], found[f"{c}__t"]) for c in names]


def import_marketplace_text(spark: SparkSession, exports: str, target: str | None = None) -> DataFrame:
    """Load the five tables from text exports at ``<exports>/<table>``, as ``text_tables.write_text`` makes them.

    Every column is converted to its declared type: amounts and dates as in the payment feed,
    integers from an optional sign and digits.  Rows whose values all fit are stored at
    ``<target>/<table>.parquet``.  The others go to ``<target>/quarantine/<table>.parquet`` with their
    original text and the columns that don't fit; a line with too few or too many
    fields goes there too, as ``fields``.

    Returns for each column the values in the file, those that don't fit, and a control total
    to compare with the source: the sum of numbers, of text lengths, or of days since
    1970.  It includes rows set aside, but for lines with a wrong number of fields.
    """
    target = target or fresh_dir(spark, "imported")
    report = [row for t in S.LOAD_ORDER for row in import_table(spark, exports, target, t)]
    return literal_rows(spark, report, "table_name string, column_name string, filled bigint, misfits bigint, control_total decimal(38,2)")

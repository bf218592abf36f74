"""Tables as delimited text: one line per row, tabs between columns.

A null is ``\\N``.  Tabs, line breaks and backslashes within a text are written as ``\\t``, ``\\n``, ``\\r``
and ``\\\\``, the way database exports do.  So every text comes back as it was, an empty one differs from
null, and since no row has a line break, large files can be read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escaped(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for sign, written in ESCAPES.items():
        out = F.replace(out, F.lit(sign), F.lit(written))
    return F.coalesce(out, F.lit(NULL))


def unescaped(field: Column) -> Column:
    def signs(part: Column) -> Column:
        for sign, written in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(sign))
        return part

    # Between doubled backslashes, a backslash only begins an escaped sign.
    parts = F.transform(F.split(field, r"\\\\", -1), signs)
    # Only a field with a backslash can be null or have escaped signs.
    return F.when(F.contains(field, F.lit("\\")), F.when(field != NULL, F.array_join(parts, "\\"))).otherwise(field)


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text; dates become yyyy-MM-dd."""
    lines = df.select(F.concat_ws("\t", *[escaped(F.col(c).cast("string")) for c in df.columns]).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The ``line`` of each row, its number of ``fields``, and the text of each of ``columns``.

    Columns that a line has no field for are null.
    """
    fields = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("found"))
    return fields.select("line", F.size("found").alias("fields"), *[unescaped(F.get("found", F.lit(k))).alias(c) for k, c in enumerate(columns)])

"""How corpus steps hand on their data: stored stages, and Arrow batches of bounded size."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger.session import fresh_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    Cuts the lineage: later steps read the files instead of computing ``df`` again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has, whatever their case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Bits of a place that number the rows of one part.
ROW_BITS = 33


def with_places(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Stored ``docs``, and the place of each row in the order in which they were written.

    A place is the number of the written part, shifted by ``ROW_BITS``, plus the row's number in
    it.  Tasks read stored files in any order, so only the files themselves tell.  Rows that do
    not come from files are stored first.
    """
    row = F.col("_metadata.row_index")
    try:
        docs.select(row)
    except AnalysisException:
        docs = materialize(docs, "ordered")
    part = F.coalesce(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    return docs, F.shiftleft(part, ROW_BITS) + row


#: Rows of an Arrow batch at most.  Whole texts are long, and a task holds several batches at once.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's Arrow batch size to ``BATCH_ROWS`` if it is above.

    The setting stays, since Spark reads it only when a result is computed.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, BATCH_ROWS)
    return docs

"""Storage layouts that let reports skip data instead of indexing it.

* Payments partitioned by payment month: a trailing-period filter on
  ``payment_month`` prunes whole folders before any file is opened.
* Projects partitioned by status: ``status = 'Completed'`` reads one folder.
* Payments and projects bucketed alike on ``project_id`` (and sorted on it):
  the per-project aggregation and the payments-projects join need no
  exchange on the stored tables.

* Payments along a space-filling curve over date and project: one table in
  which filters on either column skip most files.

Bucketed tables are catalog tables whose files live at an explicit path.
Before writing, rows are range-partitioned on (bucket, salt) so each task
writes few buckets, and a hot project's bucket is spread over several tasks
instead of one.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigledger import schema as S
from gigledger.functions.dates import month_start

MONTH_SCHEMA = T.StructType(S.PAYMENTS.fields + [T.StructField("payment_month", T.DateType(), True)])
# Write tasks per bucket on average when spreading rows before a bucketed write.
SALT = 4


def with_payment_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn("payment_month", month_start(F.col("payment_date")))


def _located(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any store that Spark reads."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def write_by_month(payments: DataFrame, path: str, mode: str = "overwrite",
                   rows_per_file: int = 5_000_000) -> None:
    """Store payments partitioned by ``payment_month``, in place of any earlier layout at ``path``.

    Rows are range-partitioned on (month, payment_id, row position) first, so
    a busy month is written by several tasks and each task writes few month
    folders.  The position splits even many copies of one payment.
    """
    df = with_payment_month(payments).withColumn("_pos", F.monotonically_increasing_id())
    n = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, "payment_month", "payment_id", "_pos").drop("_pos")
     .sortWithinPartitions("payment_month", "payment_date")
     .write.mode(mode).option("maxRecordsPerFile", rows_per_file)
     .partitionBy("payment_month").parquet(path))


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Month-partitioned payments with their declared types."""
    return spark.read.schema(MONTH_SCHEMA).parquet(path)


def write_by_status(projects: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store projects partitioned by status, values exactly as stored (null kept).

    There are only a few statuses and one can hold most projects, so rows are
    range-partitioned on (status, project_id): a common status is written by
    several tasks, and each task writes few status folders.
    """
    n = int(projects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (projects.repartitionByRange(n, "status", "project_id").write.mode(mode)
     .partitionBy("status").parquet(path))


def read_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Status-partitioned projects in declared column order and types."""
    df = spark.read.schema(S.PROJECTS).parquet(path)
    return df.select(*S.PROJECTS.fieldNames())


def bucket_of(key: str, buckets: int):
    """The bucket a key value is stored in (Spark's hash bucketing)."""
    return F.pmod(F.hash(F.col(key)), F.lit(buckets))


def _spread(df: DataFrame, key: str, buckets: int, salt_by: str | None) -> DataFrame:
    """Rows grouped by bucket for the write, a hot bucket split over several tasks.

    The salt hashes ``salt_by`` with the row's position in its input split, so
    it differs even between identical copies of one row.  Range partitioning on
    (bucket, salt) cuts its ranges by sampled row counts, so a bucket holding a
    third of all rows gets about a third of the write tasks.
    """
    if salt_by is None:
        return df.repartition(buckets, key)
    salted = (df.withColumn("_bucket", bucket_of(key, buckets))
              .withColumn("_salt", F.xxhash64(F.col(salt_by), F.monotonically_increasing_id())))
    return salted.repartitionByRange(buckets * SALT, "_bucket", "_salt").drop("_bucket", "_salt")


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int,
                   partition_by: str | None = None, salt_by: str | None = None,
                   mode: str = "overwrite") -> str:
    """Store ``df`` as catalog table ``table`` at ``path``, bucketed and sorted on ``key``."""
    writer = (_spread(df, key, buckets, salt_by).write.mode(mode).format("parquet")
              .option("path", path).bucketBy(buckets, key).sortBy(key))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(table)
    return table


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def lay_out(db: dict, target: str, buckets: int) -> dict:
    """Store payments by month and projects by status, both bucketed on project_id.

    Returns the catalog table names under ``payments`` and ``projects``.
    """
    payments_table = unique_table_name("payments_laid_out")
    projects_table = unique_table_name("projects_laid_out")
    write_bucketed(with_payment_month(db["payments"]), payments_table, f"{target}/payments_laid_out",
                   "project_id", buckets, partition_by="payment_month", salt_by="payment_id")
    write_bucketed(db["projects"], projects_table, f"{target}/projects_laid_out",
                   "project_id", buckets, partition_by="status")
    return {"payments": payments_table, "projects": projects_table}


def read_laid_out(spark: SparkSession, tables: dict, freelancers: DataFrame) -> dict:
    """The laid-out tables as a report input, columns in declared order."""
    return {
        "payments": spark.table(tables["payments"]).select(*S.PAYMENTS.fieldNames(), "payment_month"),
        "projects": spark.table(tables["projects"]).select(*S.PROJECTS.fieldNames()),
        "freelancers": freelancers,
    }


def _slice_of(c: str, bounds: list) -> Column:
    """How many of the ascending ``bounds`` a value has reached; 0 for null."""
    reached = F.filter(F.lit(bounds), lambda bound: bound <= F.col(c))
    return F.when(F.col(c).isNull(), 0).otherwise(F.size(reached)) if bounds else F.lit(0)


def along_curve(first: Column, second: Column, bits: int) -> Column:
    """The place of a cell on a curve that takes turns between the bits of both coordinates."""
    place = F.lit(0).cast("bigint")
    for bit in range(bits):
        for shift, c in ((2 * bit, first), (2 * bit + 1, second)):
            place = place + F.shiftleft(F.shiftright(c.cast("bigint"), bit).bitwiseAND(F.lit(1)), shift)
    return place


def write_by_date_and_project(payments: DataFrame, path: str, files: int) -> None:
    """Store payments in ``files`` files, each of which holds a small range of dates and of projects.

    Dates and projects are cut into slices of about equally many payments, and the cells
    of this grid are laid out along a space-filling curve, so that neighbours in either
    direction mostly share a file.  Parquet keeps the range of values of each file, and a
    filter on either column skips the files outside.  A project with very many payments fills
    several files of its own.  An existing table raises and stays as it is.
    """
    bits = min(8, math.ceil(math.log2(max(files, 2)) / 2) + 1)
    levels = [k / 2**bits for k in range(1, 2**bits)]
    day = F.unix_date("payment_date")
    found = payments.agg(F.percentile_approx(day, levels, 10_000).alias("days"), F.percentile_approx("project_id", levels, 10_000).alias("projects")).first()
    days, projects = (sorted(set(x or ())) for x in (found.days, found.projects))
    placed = payments.withColumn("_day", day).withColumn("_place", along_curve(_slice_of("_day", days), _slice_of("project_id", projects), bits))
    (placed.repartitionByRange(files, "_place", "project_id", "payment_date", "payment_id").sortWithinPartitions("project_id", "payment_date")
     .drop("_day", "_place").write.mode("errorifexists").parquet(path))

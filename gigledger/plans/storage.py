"""Jobs that store tables: layouts, validated loads, appends and stored reports.

Tables are folders of Parquet files at ``<target>/<name>.parquet``.  Loads and
appends write into a ``batch=<id>`` partition with dynamic partition
overwrite, so rerunning a batch after a stop replaces that batch instead of
adding it twice, and a failed write commits nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigledger import schema as S
from gigledger.functions.conform import conform_feed
from gigledger.functions.dates import cutoff, last_counted_day, month_start, months_before
from gigledger.functions.keys import match_key, normalized_uuid
from gigledger.operators import integrity
from gigledger.operators.joins import freelancer_keys
from gigledger.operators.ranking import exclusive_prefix_sum, top_k_with_ties_by
from gigledger.plans import reports
from gigledger.plans.validation import first_deliveries
from gigledger.session import fresh_dir
from gigledger.sources import layout
from gigledger.sources.tables import read_marketplace, read_table, stored_files, table_path, table_row_counts

BATCH = "batch"


def _exists(spark: SparkSession, path: str) -> bool:
    return layout._exists(spark, path)


def write_batch(df: DataFrame, path: str, batch: str, rows_per_file: int | None = None,
                replace_all: bool = False) -> None:
    """Write ``df`` as partition ``batch=<batch>`` of the table at ``path``.

    Only that partition is replaced (or the whole table with ``replace_all``).
    """
    w = (df.withColumn(BATCH, F.lit(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
         .partitionBy(BATCH))
    if rows_per_file:
        w = w.option("maxRecordsPerFile", int(rows_per_file))
    w.parquet(path)


def read_without(spark: SparkSession, target: str, table: str, batch: str) -> DataFrame:
    """A stored table less the rows that ``batch`` has written so far."""
    own = F.col("_metadata.file_path").contains(f"/{BATCH}={batch}/")
    return read_table(spark, target, table).where(~own)


def read_batch(spark: SparkSession, path: str, batch: str, schema) -> DataFrame:
    """The rows that ``batch`` has written to the table at ``path``; none if it wrote no file."""
    part = f"{path}/{BATCH}={batch}"
    return spark.read.schema(schema).parquet(part) if _exists(spark, part) else spark.createDataFrame([], schema)


def mark(spark: SparkSession, path: str) -> None:
    """Leave a mark in shared storage that a step of a job has been reached."""
    spark.range(1).write.mode("overwrite").parquet(path)


def content_id(df: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal for equal rows, however they are stored."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return int(row[0]), row[1]


def batch_id(*parts) -> str:
    """A stable id for one logical batch, so a rerun of it lands in the same partition."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def _exactly(name: str, source: T.DataType, target: T.DataType):
    """The column cast to ``target``; a value that the cast would alter raises."""
    value = F.col(name)
    if source == target or isinstance(source, T.NullType):
        return value.cast(target)
    cast = value.cast(target)
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        same = F.date_format(cast, "yyyy-MM-dd") == value
    elif isinstance(target, T.NumericType):
        same = cast.cast("decimal(38,12)") == value.cast("decimal(38,12)")
    else:
        same = cast.cast(source) == value
    problem = F.concat(F.lit(f"{name} does not fit {target.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | same, cast).otherwise(F.raise_error(problem).cast(target))


def conform_to(df: DataFrame, table: str) -> DataFrame:
    """Columns matched to the declared ones by name and converted to the declared types.

    A missing or extra column raises.  So does a value that its type cannot hold
    as it is, when the rows are written: nothing is rounded or cut, and nothing
    is committed.
    """
    declared = S.SCHEMAS[table]
    have, want = set(df.columns), set(declared.fieldNames())
    if have != want:
        raise ValueError(f"{table}: missing {sorted(want - have)}, extra {sorted(have - want)}")
    return df.select(*[_exactly(f.name, df.schema[f.name].dataType, f.dataType).alias(f.name) for f in declared.fields])


# ---------------------------------------------------------------- layouts

LAYOUT_PAYMENTS_BY_MONTH_SQL = """
    SELECT payment_id, project_id, amount, payment_date,
           CAST(date_trunc('month', payment_date) AS DATE) AS payment_month
    FROM payments
"""

LAYOUT_PROJECTS_BY_STATUS_SQL = "SELECT * FROM projects"

LAYOUT_FOR_JOIN_SQL = "SELECT * FROM payments"

LAYOUT_BY_DATE_AND_PROJECT_SQL = "SELECT * FROM payments"

TOP_EARNERS_RANKED_ON_LAYOUT_SQL = reports.TOP_EARNERS_RANKED_SQL

LEADERBOARD_REFRESH_SQL = f"""
    SELECT current_date AS as_of, freelancer_name, total_paid, project_count, rnk
    FROM ({reports.TOP_EARNERS_RANKED_SQL}) r
"""

READ_MARKETPLACE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, '{S.column_list(t)}' AS column_list FROM {t}"
    for t in S.LOAD_ORDER)

def layout_payments_by_month(spark, root=None, target=None, db=None) -> DataFrame:
    """Store payments partitioned by payment month and read the stored table back."""
    payments = db["payments"] if db else read_table(spark, root, "payments")
    path = f"{target or fresh_dir(spark, 'layout')}/payments_by_month"
    layout.write_by_month(payments, path)
    return layout.read_by_month(spark, path)


def layout_projects_by_status(spark, root=None, target=None, db=None) -> DataFrame:
    """Store projects partitioned by status and read the stored table back."""
    projects = db["projects"] if db else read_table(spark, root, "projects")
    path = f"{target or fresh_dir(spark, 'layout')}/projects_by_status"
    layout.write_by_status(projects, path)
    return layout.read_by_status(spark, path)


def layout_by_date_and_project(spark, root=None, target=None, files: int | None = None, db=None) -> DataFrame:
    """Store payments once, so that filters on date and on project each skip most files; read them back.

    The table lies at ``<target>/payments.parquet``, where every job finds its payments.
    """
    payments = db["payments"] if db else read_table(spark, root, "payments")
    target = target or fresh_dir(spark, "layout")
    layout.write_by_date_and_project(payments, table_path(target, "payments"), files or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_table(spark, target, "payments")


def layout_for_join(spark, root=None, target=None, buckets: int | None = None, db=None) -> DataFrame:
    """Store payments and projects bucketed alike on project_id; return stored payments."""
    db = db or read_marketplace(spark, root, ("payments", "projects"))
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = target or fresh_dir(spark, "layout")
    pay_t, proj_t = layout.unique_table_name("payments_bucketed"), layout.unique_table_name("projects_bucketed")
    layout.write_bucketed(db["payments"], pay_t, f"{target}/payments_bucketed", "project_id", buckets,
                          salt_by="payment_id")
    layout.write_bucketed(db["projects"], proj_t, f"{target}/projects_bucketed", "project_id", buckets)
    return spark.table(pay_t).select(*S.PAYMENTS.fieldNames())


def ranked_on_layout(spark, tables: dict, freelancers: DataFrame, as_of=None, status="Completed",
                     months: int = 12, k: int = 10) -> DataFrame:
    """The ranked report over laid-out tables, pruning months before the cutoff month."""
    db = layout.read_laid_out(spark, tables, freelancers)
    db["payments"] = db["payments"].where(
        F.col("payment_month") >= month_start(cutoff(as_of, months))).drop("payment_month")
    return reports.top_earners_ranked(spark, db=db, as_of=as_of, status=status, months=months, k=k)


def top_earners_ranked_on_layout(spark, root=None, target=None, as_of=None, status="Completed",
                                 months: int = 12, k: int = 10, buckets: int | None = None) -> DataFrame:
    """Lay out payments and projects, then run the ranked report reading only what it needs."""
    db = read_marketplace(spark, root, reports.REPORT_TABLES)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = layout.lay_out(db, target or fresh_dir(spark, "layout"), buckets)
    return ranked_on_layout(spark, tables, db["freelancers"], as_of, status, months, k)


def monthly_totals(by_month: DataFrame, first=None, last=None) -> DataFrame:
    """Per month of payment date: payment rows, exact total and refunds (negative amounts)."""
    df = by_month.where(F.col("payment_month").isNotNull())
    if first is not None:
        df = df.where(F.col("payment_month") >= month_start(F.lit(first).cast("date")))
    if last is not None:
        df = df.where(F.col("payment_month") <= month_start(F.lit(last).cast("date")))
    return df.groupBy(F.col("payment_month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(S.TOTAL).alias("total"),
        F.count_if(F.col("amount") < 0).alias("refunds"))


MONTHLY_PAYMENT_TOTALS_SQL = """
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, COUNT(*) AS payments,
           CAST(SUM(amount) AS DECIMAL(20,2)) AS total, COUNT(*) FILTER (WHERE amount < 0) AS refunds
    FROM payments WHERE payment_date IS NOT NULL GROUP BY 1
"""


def monthly_payment_totals(spark, root=None, first=None, last=None, layout_path=None) -> DataFrame:
    """Payments per calendar month, reading only the requested months of the month layout.

    Without ``layout_path`` the payments under ``root`` are laid out first.
    """
    if layout_path is None:
        layout_path = f"{fresh_dir(spark, 'layout')}/payments_by_month"
        layout.write_by_month(read_table(spark, root, "payments"), layout_path)
    return monthly_totals(layout.read_by_month(spark, layout_path), first, last)


# ---------------------------------------------------------------- tables and loads

def create_marketplace_tables(spark, root=None, namespace: str = "marketplace", location=None) -> DataFrame:
    """Drop the five tables and their rows if present (children first) and create them empty.

    Returns one row per created column: table, position, name, type, nullability.
    """
    location = location or fresh_dir(spark, "tables")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for table in S.DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")
    for table in S.LOAD_ORDER:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SCHEMAS[table].fields)
        spark.sql(f"CREATE TABLE {namespace}.{table} ({cols}) USING parquet")
    rows = []
    for table in S.LOAD_ORDER:
        stored = spark.table(f"{namespace}.{table}").schema
        for i, f in enumerate(stored.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def read_marketplace_tables(spark, root) -> DataFrame:
    """Stored row count and declared column list per table, failing on schema mismatch."""
    return table_row_counts(spark, root)


def lower_uuids(df: DataFrame, table: str) -> DataFrame:
    cols = S.UUID_COLUMNS.get(table, ())
    return df.select(*[normalized_uuid(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def load(db: dict, target: str, mode: str = "overwrite", batch: str | None = None) -> DataFrame:
    """Validate the five tables together, then store all of them or none.

    Returns table_name, rows_in, violations, rows_written per table.  With
    ``append``, keys already stored at ``target`` count as repeats, and references
    may name stored rows.

    A load is named by its content unless ``batch`` gives a name.  Tables are written
    parents first, each into the partition of that batch, and a marker follows the
    last one.  A rerun after a stop finds no marker, leaves the rows of the stopped
    run out of the checks and replaces them.  Markers lie with the first table, so
    overwriting the tables ends them too.
    """
    spark = next(iter(db.values())).sparkSession
    db = {t: conform_to(db[t], t) for t in S.LOAD_ORDER}
    content = {t: content_id(db[t]) for t in S.LOAD_ORDER}
    batch = batch or batch_id("load", *content.values())
    done = f"{table_path(target, S.LOAD_ORDER[0])}/_loads/{batch}"
    existing = None
    if mode == "append":
        stored = [t for t in S.LOAD_ORDER if _exists(spark, table_path(target, t))]
        complete = _exists(spark, done)
        existing = {t: read_table(spark, target, t) if complete else read_without(spark, target, t, batch) for t in stored}
    summary = integrity.violation_summary(db, existing).groupBy("table_name").agg(
        F.sum("violations").alias("violations")).collect()
    violations = {r["table_name"]: int(r["violations"]) for r in summary}
    clean = sum(violations.values()) == 0
    if clean:
        for t in S.LOAD_ORDER:
            write_batch(lower_uuids(db[t], t), table_path(target, t), batch, replace_all=(mode == "overwrite"))
        mark(spark, done)
    rows = [(t, content[t][0], violations.get(t, 0), content[t][0] if clean else 0) for t in S.LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, violations bigint, rows_written bigint")


def _load_sql() -> str:
    from gigledger.plans.validation import VALIDATE_MARKETPLACE_SQL

    counts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, {i} AS ord, COUNT(*) AS n FROM {t}"
                                for i, t in enumerate(S.LOAD_ORDER))
    return f"""
    WITH v AS ({VALIDATE_MARKETPLACE_SQL}),
    per AS (SELECT table_name, SUM(violations) AS violations FROM v GROUP BY table_name),
    n AS ({counts})
    SELECT n.table_name, n.n AS rows_in, CAST(coalesce(per.violations, 0) AS BIGINT) AS violations,
           CASE WHEN (SELECT SUM(violations) FROM v) = 0 THEN n.n ELSE 0 END AS rows_written
    FROM n LEFT JOIN per ON n.table_name = per.table_name
    ORDER BY n.ord
"""


LOAD_MARKETPLACE_SQL = _load_sql()


def load_marketplace(spark, root=None, target=None, mode: str = "overwrite", db=None) -> DataFrame:
    """Validate and store the five tables under ``target``, or store nothing on any violation."""
    db = db or read_marketplace(spark, root)
    return load(db, target or fresh_dir(spark, "store"), mode)


def append_rows(df: DataFrame, target: str, table: str = "payments", rows_per_file: int = 5000,
                batch: str | None = None) -> DataFrame:
    """Append rows by column name to the stored table, at most ``rows_per_file`` rows per file.

    Returns rows_before, rows_appended, rows_after.
    """
    spark = df.sparkSession
    rows = conform_to(df, table)
    path = table_path(target, table)
    before = read_table(spark, target, table).count() if _exists(spark, path) else 0
    batch = batch or batch_id("append", table, fresh_dir(spark, "batch"))
    write_batch(rows, path, batch, rows_per_file=rows_per_file)
    after = read_table(spark, target, table).count()
    return spark.createDataFrame([(before, after - before, after)],
                                 "rows_before bigint, rows_appended bigint, rows_after bigint")


# ---------------------------------------------------------------- serial keys

CHUNK = 1_000_000


def assign_serial_keys(new_rows: DataFrame, stored: DataFrame | None, key: str = "payment_id",
                       order=("payment_date", "project_id", "amount")) -> DataFrame:
    """Number new rows consecutively after the largest stored key, in ``order`` (nulls first).

    Fully equal rows are counted once with their multiplicity, ranked over the
    distinct rows, and expanded back into consecutive numbers in chunks of at
    most ``CHUNK`` rows, so a value repeated a billion times is spread over
    many tasks.  The numbers do not depend on partitioning.
    """
    start = 1
    if stored is not None:
        top = stored.agg(F.max(key)).first()[0]
        start = 1 if top is None else int(top) + 1
    cols = list(new_rows.columns)
    ordering = list(order) + [c for c in cols if c not in order]
    distinct = new_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    based = exclusive_prefix_sum(distinct, [F.asc_nulls_first(c) for c in ordering], "_n", name="_base")
    chunks = based.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / CHUNK))))
    n = int(new_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(n)
    lo = F.col("_chunk") * CHUNK
    hi = F.least(F.col("_n"), lo + CHUNK) - 1
    rows = chunks.withColumn("_i", F.explode(F.sequence(lo, hi)))
    return rows.select((F.col("_base") + F.col("_i") + F.lit(start)).cast("bigint").alias(key), *cols)


def feed_acceptance(feed: DataFrame, projects: DataFrame) -> DataFrame:
    """First deliveries, converted, with ``accepted`` and a rejection ``reason``."""
    first = conform_feed(first_deliveries(feed))
    known = projects.select("project_id").where(F.col("project_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    rows = first.join(known, "project_id", "left")
    reason = (F.when(F.col("problem").isNotNull(), F.col("problem"))
              .when(F.col("amount").isNull(), "missing_amount")
              .when(F.col("payment_date").isNull(), "missing_payment_date")
              .when(F.col("project_id").isNotNull() & F.col("_known").isNull(), "unknown_project"))
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_known")


def number_accepted(accepted: DataFrame, start: int) -> DataFrame:
    """Consecutive payment ids from ``start`` in order of received_at, then event_id."""
    based = exclusive_prefix_sum(accepted, ["received_at", "event_id"], F.lit(1), name="_before")
    return based.select((F.col("_before") + F.lit(start)).cast("bigint").alias("payment_id"),
                        "event_id", "project_id", "amount", "payment_date")


APPEND_PAYMENT_FEED_STEPS = ("conform", "first delivery", "accept", "number", "append", "quarantine")


def _append_feed_sql() -> str:
    from gigledger.functions.conform import conform_sql

    return f"""
    WITH first AS (
        SELECT * FROM payment_feed
        QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at, amount NULLS FIRST,
                                   payment_date NULLS FIRST, project_id NULLS FIRST) = 1),
    c AS ({conform_sql("first")}),
    ok AS (
        SELECT * FROM c
        WHERE problem IS NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
          AND (project_id IS NULL OR project_id IN (SELECT project_id FROM projects)))
    SELECT (SELECT coalesce(MAX(payment_id), 0) FROM payments)
               + ROW_NUMBER() OVER (ORDER BY received_at, event_id) AS payment_id,
           event_id, project_id, amount, payment_date
    FROM ok
"""


APPEND_PAYMENT_FEED_SQL = _append_feed_sql()


FEED_LOG = "event_id bigint, payment_id bigint"


def append_payment_feed(spark, root=None, target=None, feed=None, payments=None, projects=None) -> DataFrame:
    """Append accepted feed events to the payments stored at ``target``; quarantine the rest.

    A target without payments starts with those of ``payments``, by default the
    table under ``root``.  Accepted events get consecutive ids after the largest
    stored one.  Every decided event, rejected ones included, enters a log last.  A
    batch is named by its events and left out when ids are assigned, so a rerun
    after a stop gives the same ids and replaces what the stopped run wrote; a
    rerun after the end finds all events in the log and adds nothing.
    """
    target = target or fresh_dir(spark, "feed_append")
    feed = feed if feed is not None else read_table(spark, root, "payment_feed")
    projects = projects if projects is not None else read_table(spark, root, "projects")
    log_path, stored_path = f"{target}/feed_events.parquet", table_path(target, "payments")
    begun, copied = f"{target}/stored_payments/begun", f"{target}/stored_payments/copied"
    if not _exists(spark, stored_path) or (_exists(spark, begun) and not _exists(spark, copied)):
        mark(spark, begun)
        write_batch(payments if payments is not None else read_table(spark, root, "payments"), stored_path, "stored")
        mark(spark, copied)
    decided = feed_acceptance(feed, projects)
    if _exists(spark, log_path):
        done = stored_files(spark).schema(FEED_LOG).parquet(log_path)
        decided = decided.join(done.select("event_id"), "event_id", "left_anti")
    decided = decided.checkpoint(eager=True)
    events = content_id(decided.select("event_id"))
    batch = batch_id("feed", *events)
    if events[0]:
        top = read_without(spark, target, "payments", batch).agg(F.max("payment_id")).first()[0] or 0
        accepted = number_accepted(decided.where("accepted"), int(top) + 1).checkpoint(eager=True)
        write_batch(decided.where(~F.col("accepted")).drop("accepted"), f"{target}/payments_quarantine.parquet", batch)
        write_batch(accepted.drop("event_id"), stored_path, batch)
        log = decided.select("event_id").join(accepted.select("event_id", "payment_id"), "event_id", "left")
        write_batch(log, log_path, batch)
    new = read_batch(spark, stored_path, batch, S.PAYMENTS)
    return (new.join(read_batch(spark, log_path, batch, FEED_LOG), "payment_id")
            .select("payment_id", "event_id", "project_id", "amount", "payment_date"))


# ---------------------------------------------------------------- stored reports

def leaderboard_refresh(spark, root=None, target=None, as_of=None, status="Completed", months=12, k=10,
                        db=None) -> DataFrame:
    """Store the ranked report for ``as_of`` as that day's partition and read it back."""
    db = db or read_marketplace(spark, root, reports.REPORT_TABLES)
    day = as_of or spark.range(1).select(F.current_date()).first()[0]
    day = _as_date(day)
    path = f"{target or fresh_dir(spark, 'leaderboard')}/leaderboard/as_of={day}"
    rows = reports.top_earners_ranked(spark, db=db, as_of=day, status=status, months=months, k=k)
    # Naming the partition replaces it also by a day without rows.
    rows.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.select(F.lit(day).alias("as_of"), "freelancer_name", "total_paid", "project_count", "rnk")


LEADERBOARD_HISTORY_SQL = """
    WITH days AS (SELECT CAST(d AS DATE) AS as_of
                  FROM generate_series(current_date - INTERVAL 6 DAY, current_date, INTERVAL 1 DAY) g(d)),
    q AS (
        SELECT days.as_of, f.freelancer_id, f.freelancer_name, p.project_id, p.amount
        FROM days
        JOIN payments p ON p.payment_date >= CAST(days.as_of - INTERVAL 12 MONTH AS DATE)
        JOIN projects pr ON p.project_id = pr.project_id
        JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
        WHERE pr.status = 'Completed'),
    t AS (
        SELECT as_of, lower(freelancer_id) AS freelancer_id, freelancer_name,
               CAST(SUM(amount) AS DECIMAL(20,2)) AS total_paid, COUNT(DISTINCT project_id) AS project_count
        FROM q GROUP BY as_of, freelancer_id, freelancer_name)
    SELECT as_of, freelancer_id, freelancer_name, total_paid, project_count,
           RANK() OVER (PARTITION BY as_of ORDER BY total_paid DESC NULLS LAST) AS rnk
    FROM t QUALIFY rnk <= 10
"""


def leaderboard_history(spark, root=None, first=None, last=None, target=None, status="Completed",
                        months=12, k=10, db=None) -> DataFrame:
    """The ranked report for every day from ``first`` to ``last``, one partition per day.

    A day's window has a lower bound only, so a payment counts for every day
    from ``first`` up to its last counted day, and a freelancer's total on day
    d is the sum over payments whose last counted day is d or later.  All days
    are computed in one job: payments are summed per project and last counted
    day (one pass), a project counts up to the last counted day of its latest payment,
    and a running sum per freelancer over descending days gives each day's
    total.  The work before the per-day ranking grows with the payments plus
    the freelancers times the days, never with the payments times the days.
    """
    db = db or read_marketplace(spark, root, reports.REPORT_TABLES)
    if last is None:
        last = spark.range(1).select(F.current_date()).first()[0]
    last = _as_date(last)
    if first is None:
        # By default the week ending on ``last``.
        first = last - dt.timedelta(days=6)
    first_day, last_day = F.lit(first).cast("date"), F.lit(last).cast("date")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    days = (_as_date(last) - _as_date(first)).days + 1
    pay = (db["payments"]
           .where(F.col("payment_date").isNotNull() & F.col("project_id").isNotNull()
                  & (F.col("payment_date") >= months_before(first_day, months)))
           .withColumn("day", last_counted_day(F.col("payment_date"), months, last_day))
           .where(F.col("day") >= first_day))
    per_project_day = pay.groupBy("project_id", "day").agg(F.sum("amount").alias("amount"))
    proj = (db["projects"].where((F.col("status") == F.lit(status)) & F.col("freelancer_id").isNotNull())
            .select("project_id", match_key(F.col("freelancer_id")).alias("fkey")))
    # Amounts leave the window on their own last day; a project on its latest one.
    latest = F.max("day").over(Window.partitionBy("project_id"))
    steps = (per_project_day.join(proj, "project_id")
             .select("fkey", "day", "amount", F.when(F.col("day") == latest, 1).otherwise(0).alias("projects"))
             # Each step becomes one row per day after this shuffle, so its partition
             # count is fixed here: sized by the step rows, adaptive execution would
             # leave a few tasks to expand them all.  A freelancer has at most one
             # step per day, so no key holds more than the days of the window.
             .repartition(n, "fkey")
             .groupBy("fkey", "day").agg(F.sum("amount").alias("amount"), F.sum("projects").alias("projects")))
    later_first = Window.partitionBy("fkey").orderBy(F.desc("day"))
    running = steps.select(
        "fkey", "day",
        F.sum("amount").over(later_first).alias("total_paid"),
        F.sum("projects").over(later_first).alias("project_count"),
        F.lead("day").over(later_first).alias("earlier_day"))
    # Each step's totals hold for the days after the next earlier step up to its own day.
    spans = F.sequence(F.coalesce(F.date_add(F.col("earlier_day"), 1), first_day), F.col("day"))
    rows = (running.join(freelancer_keys(db["freelancers"]), "fkey")
            .select(F.explode(spans).alias("as_of"), F.lower("freelancer_id").alias("freelancer_id"),
                    "freelancer_name", F.col("total_paid").cast(S.TOTAL).alias("total_paid"),
                    F.col("project_count").cast("bigint").alias("project_count")))
    ranked = top_k_with_ties_by(rows, ["as_of"], "total_paid", k)
    path = f"{target or fresh_dir(spark, 'leaderboard')}/leaderboard_history"
    # The ranked rows are few, but each day is its own file: spread the days over
    # tasks.  Ranges keep a day in one task and, unlike hashing on the day again,
    # are not folded into the ranking's own shuffle, which may be coalesced to one task.
    # A row without a freelancer stands for each day, so that days without payments
    # replace what was stored for them.
    calendar = spark.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("as_of"))
    (ranked.unionByName(calendar, allowMissingColumns=True).repartitionByRange(max(1, min(n, days)), "as_of")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(path))
    stored = spark.read.parquet(path).where(F.col("freelancer_id").isNotNull() & F.col("as_of").between(first_day, last_day))
    return stored.select("as_of", "freelancer_id", "freelancer_name", "total_paid", "project_count", "rnk")


def _as_date(day):
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def daily_totals(payments: DataFrame, projects: DataFrame, freelancers: DataFrame,
                 status: str = "Completed") -> DataFrame:
    """Paid totals per freelancer (lower-case id) and payment day, no date cut."""
    pay = payments.where(F.col("payment_date").isNotNull() & F.col("project_id").isNotNull())
    per = (pay.groupBy("project_id", "payment_date")
           .agg(F.sum("amount").alias("t"), F.count(F.lit(1)).alias("n")))
    proj = (projects.where((F.col("status") == F.lit(status)) & F.col("freelancer_id").isNotNull())
            .select("project_id", F.lower("freelancer_id").alias("fkey")))
    known = freelancer_keys(freelancers).select("fkey").distinct()
    return (per.join(proj, "project_id").join(known, "fkey", "left_semi")
            .groupBy(F.col("fkey").alias("freelancer_id"), "payment_date")
            .agg(F.sum("t").cast(S.TOTAL).alias("total_paid"), F.sum("n").cast("bigint").alias("payments")))


DAILY_TOTALS = "freelancer_id string, payment_date date, total_paid decimal(20,2), payments bigint"


def _month_key(day):
    return F.date_format(day, "yyyy-MM")


def read_daily_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """The current per-freelancer daily totals stored at ``state_path``."""
    current = _current_state(spark, state_path)
    if current is None:
        return spark.createDataFrame([], DAILY_TOTALS)
    return _read_months(spark, [r.path for r in spark.read.parquet(f"{current}/_months").collect()])


def _read_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], DAILY_TOTALS)
    return spark.read.schema(DAILY_TOTALS).parquet(*paths)


def merge_daily_totals(state_path: str, batch: DataFrame, projects: DataFrame, freelancers: DataFrame,
                       batch_name: str, status: str = "Completed") -> DataFrame:
    """Merge one batch of new payments into the stored per-freelancer daily totals.

    The totals are stored by payment month, and a merge rewrites only the
    months its batch has payments in: the old rows of those months and the
    batch's totals are summed per freelancer and day into a new version
    folder, and a small listing maps every month to the folder holding its
    current rows (untouched months keep their earlier folders).  A pointer
    names the current version only once that version is complete, so a
    stop mid-merge leaves the old state readable.  The state keeps the names
    of merged batches; merging a batch again changes nothing.
    """
    spark = batch.sparkSession
    current = _current_state(spark, state_path)
    merged_names, months = set(), {}
    if current is not None:
        merged_names = {r[0] for r in spark.read.parquet(f"{current}/_batches").collect()}
        months = {r.month: r.path for r in spark.read.parquet(f"{current}/_months").collect()}
    if batch_name in merged_names:
        return _read_months(spark, list(months.values()))
    # One row per calendar month with payments: a few hundred at most over decades.
    touched = sorted(r[0] for r in batch.where(F.col("payment_date").isNotNull())
                     .select(_month_key(F.col("payment_date"))).distinct().collect())
    delta = daily_totals(batch, projects, freelancers, status)
    old = _read_months(spark, [months[m] for m in touched if m in months])
    combined = (old.unionByName(delta).groupBy("freelancer_id", "payment_date")
                .agg(F.sum("total_paid").cast(S.TOTAL).alias("total_paid"),
                     F.sum("payments").cast("bigint").alias("payments"))
                .withColumn("month", _month_key(F.col("payment_date"))))
    version = f"{state_path}/v-{batch_id(batch_name, sorted(merged_names))}"
    # Ranges on (month, freelancer) keep each task to few month folders while a
    # busy month is still written by several tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (combined.repartitionByRange(n, "month", "freelancer_id", "payment_date")
     .write.mode("overwrite").partitionBy("month").parquet(f"{version}/totals"))
    for m in touched:
        # A month whose payments all fall on other projects writes no folder.
        if _exists(spark, f"{version}/totals/month={m}"):
            months[m] = f"{version}/totals/month={m}"
        else:
            months.pop(m, None)
    spark.createDataFrame(sorted(months.items()), "month string, path string") \
        .write.mode("overwrite").parquet(f"{version}/_months")
    spark.createDataFrame([(b,) for b in sorted(merged_names | {batch_name})], "name string") \
        .write.mode("overwrite").parquet(f"{version}/_batches")
    # Pointers are only ever added, so a stop in between leaves the earlier one in force.
    spark.createDataFrame([(len(merged_names) + 1, version)], "merges int, path string").write.mode("append").json(f"{state_path}/_current")
    return _read_months(spark, list(months.values()))


def _current_state(spark, state_path: str):
    if not _exists(spark, f"{state_path}/_current"):
        return None
    pointers = spark.read.schema("merges int, path string").json(f"{state_path}/_current")
    last = pointers.orderBy(F.desc("merges")).first()
    return last["path"] if last else None


MERGE_FREELANCER_DAILY_TOTALS_SQL = """
    SELECT lower(pr.freelancer_id) AS freelancer_id, p.payment_date,
           CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_paid, COUNT(*) AS payments
    FROM payments p
    JOIN projects pr ON p.project_id = pr.project_id
    WHERE pr.status = 'Completed' AND p.payment_date IS NOT NULL AND pr.freelancer_id IS NOT NULL
      AND lower(pr.freelancer_id) IN (SELECT lower(freelancer_id) FROM freelancers)
    GROUP BY 1, 2
"""


def merge_freelancer_daily_totals(spark, root=None, target=None, status="Completed", batches=None,
                                  db=None) -> DataFrame:
    """Keep per-freelancer daily totals current by merging payment batches in turn.

    ``batches`` is a list of (name, payments DataFrame); by default the stored
    payments are merged as the batches of their payment years.
    """
    db = db or read_marketplace(spark, root, reports.REPORT_TABLES)
    state = f"{target or fresh_dir(spark, 'daily_totals')}/state"
    if batches is None:
        pay = db["payments"]
        batches = [("before-2025", pay.where(~(F.year("payment_date") >= 2025) | F.col("payment_date").isNull())),
                   ("from-2025", pay.where(F.year("payment_date") >= 2025))]
    out = None
    for name, rows in batches:
        out = merge_daily_totals(state, rows, db["projects"], db["freelancers"], name, status)
    return out


# ---------------------------------------------------------------- the whole batch job

def _run_sql() -> str:
    from gigledger.plans.validation import VALIDATE_MARKETPLACE_SQL

    later = ("load_marketplace", "layout_payments_by_month", "layout_projects_by_status",
             "layout_for_join", "top_earners_percentile", "top_earners_ranked")
    rest = " UNION ALL ".join(f"SELECT '{n}', 0" for n in later)
    return f"""
    WITH v AS ({VALIDATE_MARKETPLACE_SQL})
    SELECT 'validate_marketplace' AS stage, (SELECT COUNT(*) FROM v WHERE violations > 0) AS rows
    UNION ALL {rest}
"""


# The whole run on tables that break rules: validation rows, then nothing stored.
MARKETPLACE_RUN_DIRTY_SQL = _run_sql()


def marketplace_run(spark, root=None, target=None, as_of=None, status="Completed", months=12, k=10,
                    buckets: int | None = None) -> DataFrame:
    """Validate, load, lay out, then store both top-earner reports; one row per stage.

    On any violation, later stages write nothing and report 0 rows.
    """
    target = target or fresh_dir(spark, "run")
    db = read_marketplace(spark, root)
    summary = integrity.violation_summary(db)
    summary = summary.checkpoint(eager=True)
    bad = summary.where(F.col("violations") > 0).count()
    stages = [("validate_marketplace", bad)]
    names = ["load_marketplace", "layout_payments_by_month", "layout_projects_by_status",
             "layout_for_join", "top_earners_percentile", "top_earners_ranked"]
    if bad:
        stages += [(n, 0) for n in names]
    else:
        loaded = load(db, f"{target}/tables")
        stages.append(("load_marketplace", loaded.agg(F.sum("rows_written")).first()[0]))
        stored = read_marketplace(spark, f"{target}/tables")
        by_month = f"{target}/payments_by_month"
        layout.write_by_month(stored["payments"], by_month)
        stages.append(("layout_payments_by_month", layout.read_by_month(spark, by_month).count()))
        by_status = f"{target}/projects_by_status"
        layout.write_by_status(stored["projects"], by_status)
        stages.append(("layout_projects_by_status", layout.read_by_status(spark, by_status).count()))
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        tables = layout.lay_out(stored, f"{target}/bucketed", n)
        stages.append(("layout_for_join", spark.table(tables["payments"]).count()))
        pct = reports.top_earners_percentile(spark, db=stored, as_of=as_of, status=status, months=months, k=k)
        pct.write.mode("overwrite").parquet(f"{target}/top_earners_percentile")
        stages.append(("top_earners_percentile", spark.read.parquet(f"{target}/top_earners_percentile").count()))
        rk = ranked_on_layout(spark, tables, stored["freelancers"], as_of, status, months, k)
        rk.write.mode("overwrite").parquet(f"{target}/top_earners_ranked")
        stages.append(("top_earners_ranked", spark.read.parquet(f"{target}/top_earners_ranked").count()))
    return spark.createDataFrame([(s, int(r)) for s, r in stages], "stage string, rows bigint")


APPEND_ROWS_SQL = "SELECT 0 AS rows_before, COUNT(*) AS rows_appended, COUNT(*) AS rows_after FROM payments"


def append_rows_job(spark, root, target=None, rows_per_file: int = 5000) -> DataFrame:
    """Append the payments under ``root`` to the payments table at ``target``."""
    return append_rows(read_table(spark, root, "payments"), target or fresh_dir(spark, "append"),
                       "payments", rows_per_file)

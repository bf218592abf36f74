"""Checks, cleanup and conversion jobs over the raw marketplace tables.

Raw tables arrive before validation: repeated rows, case-variant UUIDs, long
texts, unknown references.  These jobs find such rows, set them aside, or
rewrite them into the form the reports and the loader expect.  Jobs that store
their result take a ``target`` folder; without one they use a fresh folder
under the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger import schema as S
from gigledger.functions.conform import conform_feed, conform_sql
from gigledger.functions.dates import utc_date
from gigledger.functions.keys import is_valid_uuid, match_key, normalized_uuid
from gigledger.operators import integrity
from gigledger.operators.integrity import measured_length
from gigledger.session import fresh_dir
from gigledger.sources.tables import read_marketplace, read_table, stored

ALL = S.LOAD_ORDER


def _db(spark, root, db, names=ALL) -> dict:
    return db if db is not None else read_marketplace(spark, root, names)


def _feed(spark, root, feed) -> DataFrame:
    return feed if feed is not None else read_table(spark, root, "payment_feed")


# ---------------------------------------------------------------- the checks

CHECK_PRIMARY_KEY_SQL = """
    WITH k AS (
        SELECT 'categories' AS t, CAST(category_id AS VARCHAR) AS v FROM categories
        UNION ALL SELECT 'client_accounts', lower(client_id) FROM client_accounts
        UNION ALL SELECT 'freelancers', lower(freelancer_id) FROM freelancers
        UNION ALL SELECT 'projects', CAST(project_id AS VARCHAR) FROM projects
        UNION ALL SELECT 'payments', CAST(payment_id AS VARCHAR) FROM payments)
    SELECT t AS table_name, v AS key_value, COUNT(*) AS occurrences,
           CASE WHEN v IS NULL THEN 'null' ELSE 'repeated' END AS problem
    FROM k GROUP BY t, v HAVING v IS NULL OR COUNT(*) > 1
"""


def check_primary_key(spark, root=None, db=None, existing=None) -> DataFrame:
    """Null or repeated primary keys in the five tables (UUID keys compared in lower case)."""
    return integrity.primary_key_violations(_db(spark, root, db), existing)


CHECK_FOREIGN_KEY_SQL = """
    SELECT 'projects' AS child_table, 'client_id' AS child_column, client_id AS value, COUNT(*) AS rows
    FROM projects WHERE client_id IS NOT NULL
      AND lower(client_id) NOT IN (SELECT lower(client_id) FROM client_accounts WHERE client_id IS NOT NULL)
    GROUP BY client_id
    UNION ALL
    SELECT 'projects', 'freelancer_id', freelancer_id, COUNT(*)
    FROM projects WHERE freelancer_id IS NOT NULL
      AND lower(freelancer_id) NOT IN (SELECT lower(freelancer_id) FROM freelancers
                                       WHERE freelancer_id IS NOT NULL)
    GROUP BY freelancer_id
    UNION ALL
    SELECT 'projects', 'category_id', CAST(category_id AS VARCHAR), COUNT(*)
    FROM projects WHERE category_id IS NOT NULL
      AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
    GROUP BY category_id
    UNION ALL
    SELECT 'payments', 'project_id', CAST(project_id AS VARCHAR), COUNT(*)
    FROM payments WHERE project_id IS NOT NULL
      AND project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL)
    GROUP BY project_id
"""


def check_foreign_key(spark, root=None, db=None) -> DataFrame:
    """Non-null references naming no parent row, per distinct value."""
    return integrity.foreign_key_violations(_db(spark, root, db))


def _not_null_sql() -> str:
    parts = []
    for table, cols in S.REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"COUNT(*) AS null_rows FROM {table} WHERE {c} IS NULL")
    return "SELECT * FROM (" + "\n UNION ALL ".join(parts) + ") WHERE null_rows > 0"


CHECK_NOT_NULL_SQL = _not_null_sql()


def check_not_null(spark, root=None, db=None) -> DataFrame:
    """Rows with a null in each required non-key column, for columns with any."""
    return integrity.not_null_violations(_db(spark, root, db))


CHECK_STATUS_DOMAIN_SQL = """
    SELECT status, COUNT(*) AS rows FROM projects
    WHERE status IS NOT NULL AND status NOT IN ('Completed', 'In Progress')
    GROUP BY status
"""


def check_status_domain(spark, root=None, db=None) -> DataFrame:
    """Project statuses other than the two allowed values, compared exactly."""
    return integrity.status_violations(_db(spark, root, db, ("projects",))["projects"])


def _length_sql() -> str:
    parts = []
    for table, cols in S.MAX_LENGTH.items():
        for c, n in cols.items():
            ln = f"length(rtrim({c}, ' '))"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"COUNT(*) AS violating_rows, CAST(MAX({ln}) AS INTEGER) AS max_length "
                         f"FROM {table} WHERE {ln} > {n}")
    return "SELECT * FROM (" + "\n UNION ALL ".join(parts) + ") WHERE violating_rows > 0"


CHECK_LENGTH_SQL = _length_sql()


def check_length(spark, root=None, db=None) -> DataFrame:
    """Per column, rows longer than the declared limit and the largest such length."""
    return integrity.length_violations(_db(spark, root, db, tuple(S.MAX_LENGTH)))


def _uuid_sql() -> str:
    pattern = S.UUID_PATTERN
    parts = []
    for table, cols in S.UUID_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, "
                         f"COUNT(*) AS rows FROM {table} "
                         f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{pattern}') GROUP BY {c}")
    return "\n UNION ALL ".join(parts)


CHECK_UUID_SQL = _uuid_sql()


def check_uuid(spark, root=None, db=None) -> DataFrame:
    """Distinct UUID values not in hyphenated 8-4-4-4-12 hex form."""
    return integrity.uuid_violations(_db(spark, root, db, tuple(S.UUID_COLUMNS)))


def _validate_sql() -> str:
    pairs = ", ".join(f"('{c}', '{t}', {i})" for i, (c, t) in enumerate(integrity.CHECKED_PAIRS))
    return f"""
    WITH pk AS ({CHECK_PRIMARY_KEY_SQL}), fk AS ({CHECK_FOREIGN_KEY_SQL}), nn AS ({CHECK_NOT_NULL_SQL}),
    dom AS ({CHECK_STATUS_DOMAIN_SQL}), ln AS ({CHECK_LENGTH_SQL}), uu AS ({CHECK_UUID_SQL}),
    found AS (
        SELECT 'primary_key' AS check_name, table_name, SUM(occurrences) AS v FROM pk GROUP BY table_name
        UNION ALL SELECT 'foreign_key', child_table, SUM(rows) FROM fk GROUP BY child_table
        UNION ALL SELECT 'not_null', table_name, SUM(null_rows) FROM nn GROUP BY table_name
        UNION ALL SELECT 'domain', 'projects', SUM(rows) FROM dom
        UNION ALL SELECT 'length', table_name, SUM(violating_rows) FROM ln GROUP BY table_name
        UNION ALL SELECT 'uuid', table_name, SUM(rows) FROM uu GROUP BY table_name),
    pairs(check_name, table_name, ord) AS (VALUES {pairs})
    SELECT p.check_name, p.table_name, CAST(coalesce(f.v, 0) AS BIGINT) AS violations
    FROM pairs p LEFT JOIN found f ON p.check_name = f.check_name AND p.table_name = f.table_name
    ORDER BY p.ord
"""


VALIDATE_MARKETPLACE_SQL = _validate_sql()


def validate_marketplace(spark, root=None, db=None, existing=None) -> DataFrame:
    """Offending cells per check and table, zeros included: the gate before a load."""
    return integrity.violation_summary(_db(spark, root, db), existing)


# ---------------------------------------------------------------- quarantine

QUARANTINE_PROJECTS_SQL = f"""
    WITH dup AS (SELECT project_id FROM projects WHERE project_id IS NOT NULL
                 GROUP BY project_id HAVING COUNT(*) > 1),
    r AS (
        SELECT p.project_id,
               coalesce((p.client_id IS NOT NULL AND NOT EXISTS
                            (SELECT 1 FROM client_accounts c WHERE lower(c.client_id) = lower(p.client_id)))
                     OR (p.freelancer_id IS NOT NULL AND NOT EXISTS
                            (SELECT 1 FROM freelancers f WHERE lower(f.freelancer_id) = lower(p.freelancer_id)))
                     OR (p.category_id IS NOT NULL AND NOT EXISTS
                            (SELECT 1 FROM categories g WHERE g.category_id = p.category_id)), false) AS fk,
               p.project_id IS NULL OR p.project_id IN (SELECT project_id FROM dup) AS k,
               coalesce(length(rtrim(p.title, ' ')) > 100, false) AS ln,
               p.title IS NULL OR p.status IS NULL OR p.budget IS NULL OR p.start_date IS NULL AS nn,
               coalesce(p.status NOT IN ('Completed', 'In Progress'), false) AS st,
               coalesce((p.client_id IS NOT NULL AND NOT regexp_full_match(p.client_id, '{S.UUID_PATTERN}'))
                     OR (p.freelancer_id IS NOT NULL
                         AND NOT regexp_full_match(p.freelancer_id, '{S.UUID_PATTERN}')), false) AS uu
        FROM projects p)
    SELECT project_id,
           concat_ws(',', CASE WHEN fk THEN 'foreign_key' END, CASE WHEN k THEN 'key' END,
                     CASE WHEN ln THEN 'length' END, CASE WHEN nn THEN 'not_null' END,
                     CASE WHEN st THEN 'status' END, CASE WHEN uu THEN 'uuid' END) AS reasons
    FROM r
"""


def project_reasons(db: dict) -> DataFrame:
    """Each projects row with the sorted, comma-joined names of the rules it breaks.

    Repeated keys and references without a parent are stored first, so
    that where they are few, they go to the projects rather than all projects to them.
    """
    projects = db["projects"]
    scratch = fresh_dir(projects.sparkSession, "judged")
    repeated = stored(projects.where(F.col("project_id").isNotNull()).groupBy(F.col("project_id").alias("repeated_key")).count()
                      .where("count > 1").select("repeated_key"), f"{scratch}/repeated")
    rows, bad_ref = projects.join(repeated, F.col("project_id") == F.col("repeated_key"), "left"), F.lit(False)
    for child, column, parent, parent_key in S.FOREIGN_KEYS:
        if child == "projects":
            missing = stored(integrity.unknown_values(projects, column, db[parent], parent_key), f"{scratch}/{column}")
            value = match_key(F.col(column)) if column in S.UUID_COLUMNS["projects"] else F.col(column)
            rows = rows.join(missing, value == F.col(f"unknown_{column}"), "left")
            bad_ref |= F.col(f"unknown_{column}").isNotNull()
    bad_uuid = ((F.col("client_id").isNotNull() & ~is_valid_uuid(F.col("client_id")))
                | (F.col("freelancer_id").isNotNull() & ~is_valid_uuid(F.col("freelancer_id"))))
    # Rule names in sorted order, so the joined text is sorted too.
    rules = [
        ("foreign_key", bad_ref),
        ("key", F.col("project_id").isNull() | F.col("repeated_key").isNotNull()),
        ("length", measured_length(F.col("title")) > S.MAX_LENGTH["projects"]["title"]),
        ("not_null", F.col("title").isNull() | F.col("status").isNull()
         | F.col("budget").isNull() | F.col("start_date").isNull()),
        ("status", F.col("status").isNotNull() & ~F.col("status").isin(*S.STATUSES)),
        ("uuid", bad_uuid),
    ]
    reasons = F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return rows.select(*S.PROJECTS.fieldNames(), reasons.alias("reasons"))


def quarantine_projects(spark, root=None, target=None, db=None) -> DataFrame:
    """Split projects into clean rows and broken rows with their reasons, and store both.

    Clean rows go to ``<target>/projects.parquet``, broken rows with reasons to
    ``<target>/projects_quarantine.parquet``.  Returns project_id and reasons
    for every row, read back from the stored tables.
    """
    db = _db(spark, root, db, ("projects", "client_accounts", "freelancers", "categories"))
    target = target or fresh_dir(spark, "quarantine")
    annotated = stored(project_reasons(db), f"{target}/_annotated")
    annotated.where(F.col("reasons") == "").drop("reasons").write.mode("overwrite").parquet(
        f"{target}/projects.parquet")
    annotated.where(F.col("reasons") != "").write.mode("overwrite").parquet(
        f"{target}/projects_quarantine.parquet")
    clean = spark.read.parquet(f"{target}/projects.parquet").select("project_id", F.lit("").alias("reasons"))
    broken = spark.read.parquet(f"{target}/projects_quarantine.parquet").select("project_id", "reasons")
    return clean.unionByName(broken)


# ---------------------------------------------------------------- key normalization

NORMALIZE_UUID_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE regexp_full_match({c}, '{S.UUID_PATTERN}') AND {c} <> lower({c})) AS changed,
        COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{S.UUID_PATTERN}')) AS invalid
        FROM {t}"""
    for t, cols in S.UUID_COLUMNS.items() for c in cols)


def normalize_tables(db: dict) -> dict:
    """The UUID-bearing tables with valid UUID values lower-cased, others unchanged."""
    out = {}
    for table, cols in S.UUID_COLUMNS.items():
        df = db[table]
        out[table] = df.select(*[normalized_uuid(F.col(c)).alias(c) if c in cols else F.col(c)
                                 for c in df.columns])
    return out


def normalize_uuid_keys(spark, root=None, target=None, db=None) -> DataFrame:
    """Store the tables with valid UUIDs in lower case; report rows, changed and invalid per column."""
    db = _db(spark, root, db, tuple(S.UUID_COLUMNS))
    target = target or fresh_dir(spark, "normalized")
    for table, df in normalize_tables(db).items():
        df.write.mode("overwrite").parquet(f"{target}/{table}.parquet")
    frames = []
    for table, cols in S.UUID_COLUMNS.items():
        aggs = []
        for c in cols:
            col = F.col(c)
            aggs += [F.count(F.lit(1)).alias(f"{c}__r"),
                     F.count_if(is_valid_uuid(col) & (col != F.lower(col))).alias(f"{c}__c"),
                     F.count_if(col.isNotNull() & ~is_valid_uuid(col)).alias(f"{c}__i")]
        stack = ", ".join(f"'{c}', `{c}__r`, `{c}__c`, `{c}__i`" for c in cols)
        frames.append(db[table].agg(*aggs).selectExpr(
            f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, rows, changed, invalid)"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- dedupe

DEDUPE_CLIENT_ACCOUNTS_SQL = """
    WITH d AS (SELECT DISTINCT lower(client_id) AS client_id, client_name, country, email
               FROM client_accounts),
    n AS (SELECT client_id, COUNT(*) AS versions FROM d GROUP BY client_id)
    SELECT d.*, CASE WHEN n.versions = 1 THEN 'kept' ELSE 'conflict' END AS status
    FROM d JOIN n ON d.client_id IS NOT DISTINCT FROM n.client_id
"""


def client_versions(clients: DataFrame) -> DataFrame:
    """Distinct client rows (keys in lower case) with status kept or conflict."""
    distinct = clients.select(match_key(F.col("client_id")).alias("client_id"),
                              "client_name", "country", "email").distinct()
    versions = distinct.groupBy("client_id").agg(F.count(F.lit(1)).alias("_v"))
    joined = distinct.join(versions.withColumnRenamed("client_id", "_k"),
                           distinct["client_id"].eqNullSafe(F.col("_k")), "inner")
    return joined.select("client_id", "client_name", "country", "email",
                         F.when(F.col("_v") == 1, "kept").otherwise("conflict").alias("status"))


def dedupe_client_accounts(spark, root=None, target=None, db=None) -> DataFrame:
    """One client row per key; conflicting versions stored apart for review.

    Kept rows go to ``<target>/client_accounts.parquet`` and conflicts to
    ``<target>/client_accounts_review.parquet``; both are read back.
    """
    clients = _db(spark, root, db, ("client_accounts",))["client_accounts"]
    target = target or fresh_dir(spark, "clients")
    rows = client_versions(clients)
    rows.where(F.col("status") == "kept").drop("status").write.mode("overwrite").parquet(
        f"{target}/client_accounts.parquet")
    rows.where(F.col("status") == "conflict").drop("status").write.mode("overwrite").parquet(
        f"{target}/client_accounts_review.parquet")
    kept = spark.read.parquet(f"{target}/client_accounts.parquet").withColumn("status", F.lit("kept"))
    review = spark.read.parquet(f"{target}/client_accounts_review.parquet").withColumn("status", F.lit("conflict"))
    return kept.unionByName(review)


DEDUPE_PAYMENTS_SQL = """
    WITH d AS (SELECT DISTINCT payment_id, project_id, amount, payment_date FROM payments),
    n AS (SELECT payment_id, COUNT(*) AS versions FROM d GROUP BY payment_id)
    SELECT d.*, CASE WHEN n.versions = 1 THEN 'kept' ELSE 'conflict' END AS status,
           (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM d) AS removed
    FROM d JOIN n ON d.payment_id IS NOT DISTINCT FROM n.payment_id
"""


def payment_versions(payments: DataFrame) -> DataFrame:
    """Distinct payment rows with status kept, or conflict when a payment_id has several."""
    distinct = payments.select(*S.PAYMENTS.fieldNames()).distinct()
    versions = distinct.groupBy("payment_id").agg(F.count(F.lit(1)).alias("_v"))
    joined = distinct.join(versions.withColumnRenamed("payment_id", "_k"),
                           distinct["payment_id"].eqNullSafe(F.col("_k")), "inner")
    return joined.select(*S.PAYMENTS.fieldNames(),
                         F.when(F.col("_v") == 1, "kept").otherwise("conflict").alias("status"))


def dedupe_payments(spark, root=None, target=None, db=None) -> DataFrame:
    """Collapse exact repeats of payment rows and flag ids shared by differing rows.

    Kept rows are stored as ``<target>/payments.parquet``.  Every distinct row
    is returned with its status and the number of input rows removed.
    """
    payments = _db(spark, root, db, ("payments",))["payments"]
    target = target or fresh_dir(spark, "payments")
    rows = payment_versions(payments)
    rows.write.mode("overwrite").parquet(f"{target}/_versions")
    stored = spark.read.parquet(f"{target}/_versions")
    stored.where(F.col("status") == "kept").drop("status").write.mode("overwrite").parquet(
        f"{target}/payments.parquet")
    removed = payments.agg(F.count(F.lit(1))).scalar() - stored.agg(F.count(F.lit(1))).scalar()
    return stored.withColumn("removed", removed.cast("bigint"))


DEDUPE_PAYMENT_FEED_SQL = """
    SELECT event_id, project_id, amount, payment_date, received_at,
           COUNT(*) OVER (PARTITION BY event_id) AS deliveries,
           MAX(received_at) OVER (PARTITION BY event_id) AS last_received_at
    FROM payment_feed
    QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at, amount NULLS FIRST,
                               payment_date NULLS FIRST, project_id NULLS FIRST) = 1
"""


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The first delivery of each event, its delivery count and latest arrival.

    The first delivery has the earliest ``received_at``; ties go to the
    smaller amount text, then payment_date text, nulls first.  The minimum of
    one ordered struct per event is a plain aggregate, combined map-side.
    """
    key = F.struct(
        F.col("received_at").alias("t"),
        F.col("amount").isNotNull().alias("a0"), F.col("amount").alias("a"),
        F.col("payment_date").isNotNull().alias("d0"), F.col("payment_date").alias("d"),
        F.col("project_id").isNotNull().alias("p0"), F.col("project_id").alias("p"))
    agg = feed.groupBy("event_id").agg(
        F.min(key).alias("_k"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("received_at").alias("last_received_at"))
    return agg.select(
        "event_id", F.col("_k.p").alias("project_id"), F.col("_k.a").alias("amount"),
        F.col("_k.d").alias("payment_date"), F.col("_k.t").alias("received_at"),
        "deliveries", "last_received_at")


def dedupe_payment_feed(spark, root=None, feed=None) -> DataFrame:
    """The first delivery of each incoming payment event with its delivery count."""
    return first_deliveries(_feed(spark, root, feed))


DEDUPE_CATEGORY_NAMES_SQL = """
    SELECT c.category_id, c.category_name,
           MIN(c.category_id) OVER (PARTITION BY c.category_name) AS keep_id,
           MIN(c.category_id) OVER (PARTITION BY c.category_name) <> c.category_id AS duplicate,
           (SELECT COUNT(*) FROM projects p WHERE p.category_id = c.category_id) AS projects
    FROM categories c
"""


def category_survivors(categories: DataFrame, projects: DataFrame) -> DataFrame:
    """Each category with the smallest id sharing its exact name, and its project count."""
    keep = (categories.groupBy("category_name").agg(F.min("category_id").alias("keep_id"))
            .withColumnRenamed("category_name", "_name"))
    used = (projects.where(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("projects")))
    mapped = (categories.join(keep, F.col("category_name").eqNullSafe(F.col("_name")), "inner")
              .select("category_id", "category_name", "keep_id"))
    return (mapped.join(used, "category_id", "left")
            .select("category_id", "category_name", "keep_id",
                    (F.col("keep_id") != F.col("category_id")).alias("duplicate"),
                    F.coalesce(F.col("projects"), F.lit(0)).cast("bigint").alias("projects")))


def dedupe_category_names(spark, root=None, target=None, db=None) -> DataFrame:
    """Map categories whose exact name repeats under another id to the smallest such id.

    Stores projects with ``category_id`` rewritten to the surviving id and the
    categories without the duplicate rows under ``target``; returns the mapping.
    """
    db = _db(spark, root, db, ("categories", "projects"))
    target = target or fresh_dir(spark, "categories")
    mapping = category_survivors(db["categories"], db["projects"])
    mapping.write.mode("overwrite").parquet(f"{target}/_category_map")
    stored = spark.read.parquet(f"{target}/_category_map")
    stored.where(~F.col("duplicate")).select("category_id", "category_name") \
        .write.mode("overwrite").parquet(f"{target}/categories.parquet")
    remap = stored.select(F.col("category_id").alias("_old"), "keep_id")
    projects = db["projects"]
    rewritten = (projects.join(remap, projects["category_id"] == remap["_old"], "left")
                 .withColumn("category_id", F.coalesce(F.col("keep_id"), F.col("category_id")))
                 .select(*S.PROJECTS.fieldNames()))
    rewritten.write.mode("overwrite").parquet(f"{target}/projects.parquet")
    return stored


# ---------------------------------------------------------------- the incoming feed

def conform_payment_feed(spark, root=None, feed=None) -> DataFrame:
    """Every delivered row with typed amount and date, and the first conversion problem."""
    return conform_feed(_feed(spark, root, feed))


LATE_FEED_EVENTS_SQL = f"""
    WITH first AS (
        SELECT * FROM payment_feed
        QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at, amount NULLS FIRST,
                                   payment_date NULLS FIRST, project_id NULLS FIRST) = 1),
    c AS ({conform_sql("first")})
    SELECT event_id, payment_date, CAST(received_at AS TIMESTAMP) AS received_at,
           CAST(datediff('day', payment_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS delay_days
    FROM c
    WHERE payment_date IS NOT NULL
      AND datediff('day', payment_date, CAST(timezone('UTC', received_at) AS DATE)) > 2
"""


def late_feed_events(spark, root=None, days: int = 2, feed=None) -> DataFrame:
    """First deliveries that arrived more than ``days`` days after their payment date (UTC)."""
    first = conform_feed(first_deliveries(_feed(spark, root, feed)))
    delay = F.datediff(utc_date(F.col("received_at")), F.col("payment_date"))
    return (first.where(F.col("payment_date").isNotNull())
            .select("event_id", "payment_date", "received_at", delay.alias("delay_days"))
            .where(F.col("delay_days") > days))

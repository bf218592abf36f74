"""Top-earner reports and the reusable pieces they are built from.

Every report reads payments, projects and freelancers and counts a payment
when its project has the requested status exactly, the project's freelancer
exists (ids compared ignoring letter case) and the payment is dated on or
after ``as_of`` minus ``months`` calendar months, with no upper bound.

Each job takes ``(spark, root, **parameters)`` where ``root`` holds the tables
as ``<name>.parquet``; tests may pass ``db``, a mapping of table name to
DataFrame, instead.  The ``*_SQL`` constants state the default-parameter
result of a job in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gigledger.functions.conform import strip
from gigledger.functions.dates import cutoff
from gigledger.functions.keys import match_key
from gigledger.operators import joins
from gigledger.operators.filters import since, with_status
from gigledger.operators.percentile import percentile_summary, stats_columns
from gigledger.operators.ranking import (first_k, positions, rank_desc, top_k_with_ties,
                                         top_k_with_ties_by)
from gigledger.operators.totals import project_totals, totals_by_freelancer as _by_freelancer
from gigledger.operators.totals import totals_by_name as _by_name
from gigledger.schema import TOTAL
from gigledger.session import scratch_root
from gigledger.sources.tables import read_marketplace

REPORT_TABLES = ("payments", "projects", "freelancers")

# Qualifying payments with default parameters, shared by the SQL below.
_QUALIFYING = """
    SELECT f.freelancer_id, f.freelancer_name, p.project_id, p.amount
    FROM payments p
    JOIN projects pr ON p.project_id = pr.project_id
    JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
    WHERE pr.status = 'Completed'
      AND p.payment_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
"""

_BY_FREELANCER = f"""
    SELECT freelancer_id, freelancer_name,
           CAST(SUM(amount) AS DECIMAL(20,2)) AS total_paid,
           COUNT(DISTINCT project_id) AS project_count
    FROM ({_QUALIFYING}) q
    GROUP BY freelancer_id, freelancer_name
"""

_BY_NAME = f"""
    SELECT freelancer_name,
           CAST(SUM(amount) AS DECIMAL(20,2)) AS total_paid,
           COUNT(DISTINCT project_id) AS project_count
    FROM ({_QUALIFYING}) q
    GROUP BY freelancer_name
"""


def _db(spark: SparkSession, root: str | None, db: dict | None, names=REPORT_TABLES) -> dict:
    return db if db is not None else read_marketplace(spark, root, names)


def _materialize(df: DataFrame) -> DataFrame:
    """Write a stage once to the shared checkpoint folder and cut its lineage.

    Used where one aggregate feeds both a threshold job and the final query, so
    the payments are scanned and joined once.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _materialize_totals(df: DataFrame):
    """Materialize name totals, observing their count and largest total on the way."""
    scratch_root(df.sparkSession)
    seen = Observation("totals")
    stored = df.observe(seen, *stats_columns("total_paid")).checkpoint(eager=True)
    return stored, seen.get


# ---------------------------------------------------------------- building blocks

QUALIFYING_PAYMENTS_SQL = _QUALIFYING


def qualifying_payments(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Each payment on a project of ``status`` in the trailing period, with its freelancer."""
    return joins.qualifying_payments(_db(spark, root, db), as_of, status, months)


TOTALS_BY_FREELANCER_SQL = _BY_FREELANCER


def totals_by_freelancer(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Total paid and distinct paid projects per freelancer; namesakes stay apart."""
    return _by_freelancer(_db(spark, root, db), as_of, status, months)


TOTALS_BY_NAME_SQL = _BY_NAME


def totals_by_name(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Total paid and distinct paid projects per exact freelancer name, namesakes merged."""
    return _by_name(_db(spark, root, db), as_of, status, months)


PAID_PROJECT_COUNTS_SQL = f"""
    SELECT lower(freelancer_id) AS freelancer_id,
           COUNT(DISTINCT project_id) AS project_count,
           COUNT(*) AS payment_count
    FROM ({_QUALIFYING}) q
    GROUP BY lower(freelancer_id)
"""


def paid_project_counts(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Exact distinct paid projects and qualifying payment rows per freelancer."""
    db = _db(spark, root, db)
    paid = project_totals(db, as_of, status, months)
    known = db["freelancers"].select(match_key(F.col("freelancer_id")).alias("fkey"))
    return (paid.join(known, "fkey", "left_semi")
            .groupBy("fkey")
            .agg(F.count_distinct("project_id").alias("project_count"),
                 F.sum("payments").cast("bigint").alias("payment_count"))
            .select(F.col("fkey").alias("freelancer_id"), "project_count", "payment_count"))


# ---------------------------------------------------------------- ranked report

TOP_EARNERS_RANKED_SQL = f"""
    SELECT freelancer_name, total_paid, project_count, rnk
    FROM (SELECT *, RANK() OVER (ORDER BY total_paid DESC NULLS LAST) AS rnk
          FROM ({_BY_FREELANCER}) t) r
    WHERE rnk <= 10
    ORDER BY rnk
"""


def ranked_rows(db: dict, as_of=None, status="Completed", months=12, k=10) -> DataFrame:
    """Freelancers ranked ``k`` or better, with freelancer_id kept."""
    totals = _by_freelancer(db, as_of, status, months)
    return top_k_with_ties(totals, "total_paid", k)


def top_earners_ranked(spark, root=None, as_of=None, status="Completed", months=12, k=10,
                       db=None) -> DataFrame:
    """Freelancers ranked ``k``-th or better by total paid, ties kept, ordered by rank.

    A freelancer's rank is one plus the number of freelancers with a larger
    total; namesakes are separate rows.
    """
    ranked = ranked_rows(_db(spark, root, db), as_of, status, months, k)
    return (ranked.orderBy("rnk", "freelancer_name", "freelancer_id")
            .select("freelancer_name", "total_paid", "project_count", "rnk"))


FREELANCER_EARNINGS_RANK_SQL = f"""
    SELECT freelancer_id, freelancer_name, total_paid, project_count,
           RANK() OVER (ORDER BY total_paid DESC NULLS LAST) AS rnk
    FROM ({_BY_FREELANCER}) t
"""


def freelancer_earnings_rank(spark, root=None, as_of=None, status="Completed", months=12,
                             db=None) -> DataFrame:
    """Every paid freelancer with its tie-aware descending rank, no cut."""
    totals = _by_freelancer(_db(spark, root, db), as_of, status, months)
    return rank_desc(totals, "total_paid")


TOP_EARNERS_FIRST_K_SQL = f"""
    SELECT freelancer_id, freelancer_name, total_paid, project_count,
           ROW_NUMBER() OVER (ORDER BY total_paid DESC NULLS LAST, freelancer_id) AS pos
    FROM ({_BY_FREELANCER}) t
    QUALIFY pos <= 10
"""


def top_earners_first_k(spark, root=None, as_of=None, status="Completed", months=12, k=10,
                        db=None) -> DataFrame:
    """Exactly the ``k`` highest-paid freelancers; ties cut by freelancer_id."""
    totals = _by_freelancer(_db(spark, root, db), as_of, status, months)
    order = [F.desc_nulls_last("total_paid"), F.asc("freelancer_id")]
    top = first_k(totals, order, k)
    # At most k rows remain, so one ordered window over them is bounded.
    return (top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .orderBy("pos"))


SORTED_TOTALS_SQL = f"""
    SELECT ROW_NUMBER() OVER (ORDER BY total_paid DESC NULLS LAST, lower(freelancer_id), freelancer_id)
               AS position,
           freelancer_id, freelancer_name, total_paid, project_count
    FROM ({_BY_FREELANCER}) t
    ORDER BY position
"""


def sorted_totals(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """All freelancer totals, descending, numbered 1..n with ties ordered by id."""
    totals = _by_freelancer(_db(spark, root, db), as_of, status, months)
    order = [F.desc_nulls_last("total_paid"), F.lower("freelancer_id"), F.asc("freelancer_id")]
    return (positions(totals, order, "position")
            .select("position", "freelancer_id", "freelancer_name", "total_paid", "project_count")
            .orderBy("position"))


# ---------------------------------------------------------------- percentile report

def thresholds(totals: DataFrame, p: float = 0.95, stats=None):
    """(groups, largest total, continuous percentile p) of the non-null totals."""
    n, largest, values = percentile_summary(totals, "total_paid", [p], stats=stats)
    return n, largest, values[float(p)]


def highest_reaching(totals: DataFrame, p: float, k: int) -> DataFrame:
    """The ``k`` highest totals that are the largest or reach the continuous percentile ``p``.

    Of n totals in ascending order, those from position p * (n - 1) on, rounded up, reach the
    percentile, and so do equal ones.  The k highest rows and n tell which do.
    """
    order = [F.desc_nulls_last("total_paid"), F.asc("freelancer_name")]
    top = first_k(totals.where(F.col("total_paid").isNotNull()), order, k)
    n = totals.agg(F.count("total_paid")).scalar()
    # At most k rows remain.  The lowest that must pass may lie below them all.
    placed = top.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    lowest = F.max(F.when(F.col("place") == n - F.ceil(F.lit(float(p)) * (n - 1)), F.col("total_paid"))).over(Window.partitionBy())
    return placed.withColumn("lowest", lowest).where(F.col("lowest").isNull() | (F.col("total_paid") >= F.col("lowest"))).orderBy("place").drop("place", "lowest")


TOP_EARNERS_PERCENTILE_SQL = f"""
    WITH t AS ({_BY_NAME}),
    th AS (SELECT MAX(total_paid) AS mx,
                  quantile_cont(CAST(total_paid AS DOUBLE), 0.95) AS pc FROM t)
    SELECT freelancer_name, total_paid, project_count
    FROM t, th
    WHERE t.total_paid = th.mx OR CAST(t.total_paid AS DOUBLE) >= th.pc
    ORDER BY total_paid DESC, freelancer_name
    LIMIT 10
"""


def top_earners_percentile(spark, root=None, as_of=None, status="Completed", months=12, p=0.95, k=10,
                           db=None) -> DataFrame:
    """Up to ``k`` names whose total is the largest or reaches the p-th percentile.

    Names are grouped exactly as stored, so namesakes merge.  Ties at the cut
    go to the smaller name.
    """
    top = highest_reaching(_by_name(_db(spark, root, db), as_of, status, months), p, k)
    return top.select("freelancer_name", "total_paid", "project_count")


EARNINGS_THRESHOLDS_SQL = f"""
    SELECT COUNT(total_paid) AS groups, MAX(total_paid) AS max_total,
           quantile_cont(CAST(total_paid AS DOUBLE), 0.95) AS percentile_total
    FROM ({_BY_NAME}) t
"""


def earnings_thresholds(spark, root=None, as_of=None, status="Completed", months=12, p=0.95,
                        db=None) -> DataFrame:
    """The largest name total and the exact p-th percentile the percentile report cuts on."""
    totals, stats = _materialize_totals(_by_name(_db(spark, root, db), as_of, status, months))
    n, largest, cut = thresholds(totals, p, stats)
    return spark.createDataFrame(
        [(n, largest, cut)], "groups bigint, max_total decimal(20,2), percentile_total double")


NAMES_AT_OR_ABOVE_PERCENTILE_SQL = f"""
    WITH t AS ({_BY_NAME})
    SELECT freelancer_name, total_paid, project_count FROM t
    WHERE CAST(total_paid AS DOUBLE) >=
          (SELECT quantile_cont(CAST(total_paid AS DOUBLE), 0.95) FROM t)
"""


def names_at_or_above_percentile(spark, root=None, as_of=None, status="Completed", months=12, p=0.95,
                                 db=None) -> DataFrame:
    """Every name whose total reaches the p-th percentile of name totals; no row limit."""
    totals, stats = _materialize_totals(_by_name(_db(spark, root, db), as_of, status, months))
    n, _, cut = thresholds(totals, p, stats)
    if n == 0:
        return totals.limit(0)
    return totals.where(F.col("total_paid").cast("double") >= F.lit(cut))


DEFAULT_LEVELS = (0.5, 0.9, 0.95, 0.99)

NAME_TOTAL_PERCENTILES_SQL = f"""
    WITH t AS ({_BY_NAME}),
    q AS (SELECT quantile_cont(CAST(total_paid AS DOUBLE), [0.5, 0.9, 0.95, 0.99]) AS v,
                 COUNT(total_paid) AS groups FROM t)
    SELECT CAST(unnest([0.5, 0.9, 0.95, 0.99]) AS DOUBLE) AS p, unnest(v) AS value, groups FROM q
"""


def name_total_percentiles(spark, root=None, as_of=None, status="Completed", months=12,
                           levels=DEFAULT_LEVELS, db=None) -> DataFrame:
    """Exact interpolated percentiles of the name totals for each level."""
    totals, stats = _materialize_totals(_by_name(_db(spark, root, db), as_of, status, months))
    levels = sorted({float(p) for p in levels})
    n, _, values = percentile_summary(totals, "total_paid", levels, stats=stats)
    return spark.createDataFrame([(p, values[p], n) for p in levels],
                                 "p double, value double, groups bigint")


TOP_EARNER_TIES_SQL = f"""
    WITH t AS ({_BY_NAME})
    SELECT * FROM t WHERE total_paid = (SELECT MAX(total_paid) FROM t)
"""


def top_earner_ties(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """All names whose total equals the largest name total."""
    totals = _by_name(_db(spark, root, db), as_of, status, months)
    return totals.where(F.col("total_paid") == totals.agg(F.max("total_paid")).scalar())


NAMESAKE_EARNINGS_SQL = f"""
    SELECT freelancer_name, COUNT(*) AS freelancers,
           CAST(SUM(total_paid) AS DECIMAL(20,2)) AS total_paid,
           MAX(total_paid) AS largest_single,
           CAST(SUM(project_count) AS BIGINT) AS project_count
    FROM ({_BY_FREELANCER}) t
    GROUP BY freelancer_name
    HAVING COUNT(DISTINCT freelancer_id) >= 2
"""


def namesake_earnings(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Names held by two or more paid freelancers: merged and largest single totals."""
    totals = _by_freelancer(_db(spark, root, db), as_of, status, months)
    return (totals.groupBy("freelancer_name")
            .agg(F.count_distinct("freelancer_id").alias("freelancers"),
                 F.sum("total_paid").cast(TOTAL).alias("total_paid"),
                 F.max("total_paid").alias("largest_single"),
                 F.sum("project_count").cast("bigint").alias("project_count"))
            .where(F.col("freelancers") >= 2))


# ---------------------------------------------------------------- report comparisons

REPORT_VARIANT_DIFF_SQL = f"""
    WITH pct AS ({TOP_EARNERS_PERCENTILE_SQL}),
    rk AS ({TOP_EARNERS_RANKED_SQL}),
    a AS (SELECT freelancer_name, total_paid, project_count, COUNT(*) AS n FROM pct GROUP BY ALL),
    b AS (SELECT freelancer_name, total_paid, project_count, COUNT(*) AS n FROM rk GROUP BY ALL)
    SELECT coalesce(a.freelancer_name, b.freelancer_name) AS freelancer_name,
           coalesce(a.total_paid, b.total_paid) AS total_paid,
           coalesce(a.project_count, b.project_count) AS project_count,
           coalesce(a.n, 0) AS in_percentile, coalesce(b.n, 0) AS in_ranked
    FROM a FULL OUTER JOIN b
      ON a.freelancer_name IS NOT DISTINCT FROM b.freelancer_name
     AND a.total_paid IS NOT DISTINCT FROM b.total_paid
     AND a.project_count IS NOT DISTINCT FROM b.project_count
    WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""


def report_variant_diff(spark, root=None, as_of=None, status="Completed", months=12, p=0.95, k=10,
                        db=None) -> DataFrame:
    """Rows on which the percentile report and the ranked report disagree, with counts."""
    db = _db(spark, root, db)
    cols = ["freelancer_name", "total_paid", "project_count"]
    pct = highest_reaching(_by_name(db, as_of, status, months), p, k)
    a = pct.groupBy(*cols).agg(F.count(F.lit(1)).alias("in_percentile"))
    b = (ranked_rows(db, as_of, status, months, k).groupBy(*cols)
         .agg(F.count(F.lit(1)).alias("in_ranked"))
         .select(*[F.col(c).alias(f"_b_{c}") for c in cols], "in_ranked"))
    cond = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in cols]
    joined = a.join(b, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_b_{c}")).alias(c) for c in cols],
        F.coalesce(F.col("in_percentile"), F.lit(0)).cast("bigint").alias("in_percentile"),
        F.coalesce(F.col("in_ranked"), F.lit(0)).cast("bigint").alias("in_ranked"),
    ).where(F.col("in_percentile") != F.col("in_ranked"))


def _ranks_sql(as_of: str) -> str:
    q = _BY_FREELANCER.replace("current_date", as_of)
    return f"""SELECT lower(freelancer_id) AS freelancer_id, freelancer_name, total_paid,
                      RANK() OVER (ORDER BY total_paid DESC NULLS LAST) AS rnk FROM ({q}) t"""


RANK_CHANGES_SQL = f"""
    WITH a AS ({_ranks_sql("CAST(current_date - INTERVAL 3 MONTH AS DATE)")}),
    b AS ({_ranks_sql("current_date")})
    SELECT coalesce(a.freelancer_id, b.freelancer_id) AS freelancer_id,
           coalesce(a.freelancer_name, b.freelancer_name) AS freelancer_name,
           a.rnk AS rnk_a, b.rnk AS rnk_b, a.total_paid AS total_a, b.total_paid AS total_b,
           a.rnk - b.rnk AS change
    FROM a FULL OUTER JOIN b ON a.freelancer_id = b.freelancer_id
    WHERE a.rnk <= 10 OR b.rnk <= 10
"""


def rank_changes(spark, root=None, as_of_a=None, as_of_b=None, status="Completed", months=12, k=10,
                 db=None) -> DataFrame:
    """How each freelancer's rank moved between two dates, for those ranked ``k`` or better on either.

    Both dates' totals come from one pass over the payments dated on or after
    the earlier cutoff, with one conditional sum per date; they are stored once
    and each date is ranked from the stored totals.
    """
    from gigledger.functions.dates import as_of_col, months_before

    db = _db(spark, root, db)
    if as_of_a is None:
        # By default compare today's ranks with those three months earlier.
        as_of_a = months_before(as_of_col(as_of_b), 3)
    cut = {"a": cutoff(as_of_a, months), "b": cutoff(as_of_b, months)}
    pay = db["payments"].where(F.col("project_id").isNotNull()
                               & (F.col("payment_date") >= F.least(cut["a"], cut["b"])))
    counted = {t: F.col("payment_date") >= c for t, c in cut.items()}
    per_project = pay.groupBy("project_id").agg(
        *[F.sum(F.when(counted[t], F.col("amount"))).alias(f"total_{t}") for t in cut],
        *[F.count_if(counted[t]).alias(f"n_{t}") for t in cut])
    proj = (with_status(db["projects"], status).where(F.col("freelancer_id").isNotNull())
            .select("project_id", match_key(F.col("freelancer_id")).alias("fkey")))
    per_key = per_project.join(proj, "project_id").groupBy("fkey").agg(
        *[F.sum(f"total_{t}").cast(TOTAL).alias(f"total_{t}") for t in cut],
        *[F.sum(f"n_{t}").alias(f"n_{t}") for t in cut])
    totals = _materialize(per_key.join(joins.freelancer_keys(db["freelancers"]), "fkey", "inner"))

    def ranks(tag):
        t = rank_desc(totals.where(F.col(f"n_{tag}") > 0)
                      .select("freelancer_id", "freelancer_name", F.col(f"total_{tag}").alias("total_paid")),
                      "total_paid")
        return t.select(F.lower("freelancer_id").alias("freelancer_id"),
                        F.col("freelancer_name").alias(f"name_{tag}"),
                        F.col("rnk").alias(f"rnk_{tag}"),
                        F.col("total_paid").alias(f"total_{tag}"))

    both = ranks("a").join(ranks("b"), "freelancer_id", "full_outer")
    return (both.where((F.col("rnk_a") <= k) | (F.col("rnk_b") <= k))
            .select("freelancer_id",
                    F.coalesce("name_a", "name_b").alias("freelancer_name"),
                    "rnk_a", "rnk_b", "total_a", "total_b",
                    (F.col("rnk_a") - F.col("rnk_b")).alias("change")))


def leaderboard_rows(db: dict, as_of, status="Completed", months=12, k=10) -> DataFrame:
    """The ranked report for one date, keyed by lower-case freelancer id."""
    return (ranked_rows(db, as_of, status, months, k)
            .select(F.lower("freelancer_id").alias("freelancer_id"), "freelancer_name",
                    "total_paid", "project_count", "rnk"))


# ---------------------------------------------------------------- by category and client

EARNINGS_BY_CATEGORY_SQL = f"""
    SELECT pr.category_id, c.category_name,
           CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_paid,
           COUNT(DISTINCT p.project_id) AS project_count,
           COUNT(DISTINCT f.freelancer_id) AS freelancer_count
    FROM payments p
    JOIN projects pr ON p.project_id = pr.project_id
    JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
    LEFT JOIN categories c ON pr.category_id = c.category_id
    WHERE pr.status = 'Completed'
      AND p.payment_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
    GROUP BY pr.category_id, c.category_name
"""


def _per_category_freelancer(db, as_of, status, months) -> DataFrame:
    paid = project_totals(db, as_of, status, months, extra=("category_id",))
    per = (paid.groupBy("category_id", "fkey")
           .agg(F.sum("total").alias("total_paid"), F.count_distinct("project_id").alias("project_count")))
    return per.join(joins.freelancer_keys(db["freelancers"]), "fkey", "inner")


def earnings_by_category(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Qualifying payments summed per category id; a null id is one row."""
    db = _db(spark, root, db, REPORT_TABLES + ("categories",))
    per = _per_category_freelancer(db, as_of, status, months)
    agg = per.groupBy("category_id").agg(
        F.sum("total_paid").cast(TOTAL).alias("total_paid"),
        F.sum("project_count").cast("bigint").alias("project_count"),
        F.count_distinct("freelancer_id").alias("freelancer_count"))
    cats = db["categories"].select("category_id", "category_name")
    return agg.join(cats, "category_id", "left").select(
        "category_id", "category_name", "total_paid", "project_count", "freelancer_count")


TOP_EARNERS_BY_CATEGORY_SQL = f"""
    WITH t AS (
        SELECT pr.category_id, f.freelancer_id, f.freelancer_name,
               CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_paid,
               COUNT(DISTINCT p.project_id) AS project_count
        FROM payments p
        JOIN projects pr ON p.project_id = pr.project_id
        JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
        WHERE pr.status = 'Completed'
          AND p.payment_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
        GROUP BY pr.category_id, f.freelancer_id, f.freelancer_name)
    SELECT t.category_id, c.category_name, t.freelancer_id, t.freelancer_name,
           t.total_paid, t.project_count, t.rnk
    FROM (SELECT *, RANK() OVER (PARTITION BY category_id ORDER BY total_paid DESC NULLS LAST) AS rnk
          FROM t) t
    LEFT JOIN categories c ON t.category_id = c.category_id
    WHERE t.rnk <= 10
"""


def top_earners_by_category(spark, root=None, as_of=None, status="Completed", months=12, k=10,
                            db=None) -> DataFrame:
    """Within each category id, freelancers ranked ``k`` or better by total paid, ties kept."""
    db = _db(spark, root, db, REPORT_TABLES + ("categories",))
    per = _per_category_freelancer(db, as_of, status, months).withColumn(
        "total_paid", F.col("total_paid").cast(TOTAL))
    top = top_k_with_ties_by(per, ["category_id"], "total_paid", k)
    cats = db["categories"].select("category_id", "category_name")
    return top.join(cats, "category_id", "left").select(
        "category_id", "category_name", "freelancer_id", "freelancer_name",
        "total_paid", F.col("project_count").cast("bigint").alias("project_count"), "rnk")


CLIENT_SPEND_TOTALS_SQL = r"""
    WITH c AS (
        SELECT regexp_replace(lower(client_id), '^\s+|\s+$', '', 'g') AS ckey,
               CASE WHEN COUNT(DISTINCT regexp_replace(client_name, '^\s+|\s+$', '', 'g')) = 1 THEN MIN(regexp_replace(client_name, '^\s+|\s+$', '', 'g')) END AS client_name
        FROM client_accounts WHERE client_id IS NOT NULL GROUP BY 1)
    SELECT c.ckey AS client_id, c.client_name,
           CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_paid,
           COUNT(*) AS payment_count,
           COUNT(DISTINCT p.project_id) AS project_count
    FROM payments p
    JOIN projects pr ON p.project_id = pr.project_id
    JOIN c ON regexp_replace(lower(pr.client_id), '^\s+|\s+$', '', 'g') = c.ckey
    GROUP BY c.ckey, c.client_name
"""


def client_names(clients: DataFrame) -> DataFrame:
    """One row per client key (``ckey``, stripped and in lower case), with its name if all rows agree on it."""
    names = (clients.where(F.col("client_id").isNotNull())
             .groupBy(strip(F.lower(F.col("client_id"))).alias("ckey"))
             .agg(F.count_distinct(strip(F.col("client_name"))).alias("_names"),
                  F.min(strip(F.col("client_name"))).alias("_name")))
    return names.select("ckey", F.when(F.col("_names") == 1, F.col("_name")).alias("client_name"))


def client_spend_totals(spark, root=None, db=None) -> DataFrame:
    """Total paid, payment rows and distinct paid projects per client key, all dates and statuses.

    Client keys are matched in lower case with surrounding white space removed;
    a key repeated in the client table is collapsed first, so it never
    multiplies payments.
    """
    db = _db(spark, root, db, ("payments", "projects", "client_accounts"))
    ckey = strip(F.lower(F.col("client_id")))
    clients = client_names(db["client_accounts"])
    pay = (db["payments"].where(F.col("project_id").isNotNull())
           .groupBy("project_id")
           .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")))
    proj = db["projects"].where(F.col("client_id").isNotNull()).select("project_id", ckey.alias("ckey"))
    per = (pay.join(proj, "project_id", "inner")
           .groupBy("ckey")
           .agg(F.sum("total").alias("total_paid"),
                F.sum("payments").alias("payment_count"),
                F.count_distinct("project_id").alias("project_count")))
    return per.join(clients, "ckey", "inner").select(
        F.col("ckey").alias("client_id"), "client_name",
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        F.col("payment_count").cast("bigint").alias("payment_count"),
        F.col("project_count").cast("bigint").alias("project_count"))


# ---------------------------------------------------------------- payments views

PAYMENT_CONCENTRATION_SQL = """
    WITH g AS (SELECT project_id, COUNT(*) AS payments,
                      CAST(SUM(amount) AS DECIMAL(20,2)) AS total
               FROM payments GROUP BY project_id)
    SELECT project_id, payments,
           payments / (SELECT SUM(payments) FROM g) AS share, total, rnk,
           (SELECT COUNT(DISTINCT project_id) FROM payments) AS distinct_projects
    FROM (SELECT *, RANK() OVER (ORDER BY payments DESC) AS rnk FROM g) r
    WHERE rnk <= 20
"""


def payment_concentration(spark, root=None, k=20, db=None) -> DataFrame:
    """Projects ranked by payment rows with their share of all rows, to expose hot keys."""
    pay = _db(spark, root, db, ("payments",))["payments"]
    groups = pay.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("total"))
    all_rows = groups.agg(F.sum("payments")).scalar()
    distinct = groups.agg(F.count("project_id")).scalar()
    top = top_k_with_ties(groups, "payments", k)
    return top.select(
        "project_id", "payments",
        (F.col("payments").cast("double") / all_rows.cast("double")).alias("share"),
        "total", "rnk", distinct.cast("bigint").alias("distinct_projects"))


COMPLETED_PROJECTS_SQL = "SELECT * FROM projects WHERE status = 'Completed'"


def completed_projects(spark, root=None, status="Completed", db=None) -> DataFrame:
    """Projects whose status equals ``status`` exactly."""
    return with_status(_db(spark, root, db, ("projects",))["projects"], status)


PAYMENTS_SINCE_SQL = """
    SELECT * FROM payments
    WHERE payment_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
"""


def payments_since(spark, root=None, as_of=None, months=12, db=None) -> DataFrame:
    """Payments dated on or after ``as_of`` minus ``months`` months, later dates kept."""
    return since(_db(spark, root, db, ("payments",))["payments"], "payment_date", as_of, months)


TRAILING_YEAR_CUTOFF_SQL = """
    SELECT DISTINCT payment_date AS as_of, 12 AS months,
           CAST(payment_date - INTERVAL 12 MONTH AS DATE) AS cutoff
    FROM payments WHERE payment_date IS NOT NULL
"""


def trailing_year_cutoff(spark, root=None, months=12, db=None) -> DataFrame:
    """For each distinct payment date taken as ``as_of``, the first date a report counts."""
    from gigledger.functions.dates import months_before

    pay = _db(spark, root, db, ("payments",))["payments"]
    days = pay.where(F.col("payment_date").isNotNull()).select(F.col("payment_date").alias("as_of")).distinct()
    return days.select("as_of", F.lit(int(months)).alias("months"),
                       months_before(F.col("as_of"), months).alias("cutoff"))


PAYMENTS_WITH_PROJECTS_SQL = """
    SELECT p.payment_id, p.project_id, p.amount, p.payment_date,
           pr.freelancer_id, pr.status, pr.start_date
    FROM payments p JOIN projects pr ON p.project_id = pr.project_id
"""


def payments_with_projects(spark, root=None, db=None) -> DataFrame:
    """Each payment with its project's freelancer, status and start date."""
    db = _db(spark, root, db, ("payments", "projects"))
    return joins.payments_with_projects(db["payments"], db["projects"])


PROJECTS_WITH_FREELANCERS_SQL = """
    SELECT pr.project_id, f.freelancer_id, f.freelancer_name, pr.status, pr.budget
    FROM projects pr JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
"""


def projects_with_freelancers(spark, root=None, db=None) -> DataFrame:
    """Each project with the freelancer whose id matches its reference ignoring case."""
    db = _db(spark, root, db, ("projects", "freelancers"))
    return joins.projects_with_freelancers(db["projects"], db["freelancers"])


UNREPORTED_PAYMENTS_SQL = """
    SELECT p.payment_id, p.project_id, p.amount, p.payment_date,
           CASE WHEN p.project_id IS NULL THEN 'no_project'
                WHEN pr.project_id IS NULL THEN 'unknown_project'
                WHEN pr.status IS DISTINCT FROM 'Completed' THEN 'status'
                WHEN pr.freelancer_id IS NULL THEN 'no_freelancer'
                ELSE 'unknown_freelancer' END AS reason
    FROM payments p
    LEFT JOIN projects pr ON p.project_id = pr.project_id
    LEFT JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
    WHERE p.payment_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
      AND NOT coalesce(pr.status = 'Completed' AND f.freelancer_id IS NOT NULL, false)
"""


def unreported_payments(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Trailing-period payments no report counts, each with the first reason it drops out."""
    db = _db(spark, root, db)
    pay = since(db["payments"], "payment_date", as_of, months)
    known = db["freelancers"].select(match_key(F.col("freelancer_id")).alias("fkey")).distinct() \
        .withColumn("_known", F.lit(True))
    proj = (db["projects"]
            .select("project_id", "status", "freelancer_id",
                    match_key(F.col("freelancer_id")).alias("fkey"), F.lit(True).alias("_proj"))
            .join(known, "fkey", "left"))
    rows = pay.join(proj, "project_id", "left")
    reason = (F.when(F.col("project_id").isNull(), "no_project")
              .when(F.col("_proj").isNull(), "unknown_project")
              .when(~F.coalesce(F.col("status") == F.lit(status), F.lit(False)), "status")
              .when(F.col("freelancer_id").isNull(), "no_freelancer")
              .when(F.col("_known").isNull(), "unknown_freelancer"))
    return (rows.select("payment_id", "project_id", "amount", "payment_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- approximate variants

def approx_thresholds(totals: DataFrame, p: float, accuracy: int = 10_000):
    """(groups, largest total, approximate percentile p) in one bounded-memory pass.

    ``percentile_approx`` returns an actual total whose rank is within
    n / accuracy of p * (n - 1).
    """
    row = totals.agg(
        F.count("total_paid").alias("n"), F.max("total_paid").alias("mx"),
        F.percentile_approx(F.col("total_paid").cast("double"), float(p), accuracy).alias("q")).first()
    return int(row["n"]), row["mx"], (None if row["q"] is None else float(row["q"]))


def top_earners_percentile_approx(spark, root=None, as_of=None, status="Completed", months=12, p=0.95,
                                  k=10, db=None) -> DataFrame:
    """The percentile report with an approximate threshold, for very many names."""
    totals, _ = _materialize_totals(_by_name(_db(spark, root, db), as_of, status, months))
    _, largest, cut = approx_thresholds(totals, p)
    reaching = (F.col("total_paid") == F.lit(largest)) | (F.col("total_paid").cast("double") >= F.lit(cut))
    top = first_k(totals.where(reaching), [F.desc_nulls_last("total_paid"), F.asc("freelancer_name")], k)
    return top.select("freelancer_name", "total_paid", "project_count",
                      F.lit(cut).cast("double").alias("threshold"))


PAID_FREELANCERS_SQL = f"""
    SELECT COUNT(DISTINCT lower(freelancer_id)) AS freelancers, COUNT(DISTINCT project_id) AS projects,
           COUNT(*) AS exact_rows
    FROM ({_QUALIFYING}) q
"""


def paid_freelancers_approx(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Distinct paid freelancers and projects, and the number of qualifying payment rows.

    Payments are summed per project first and projects per freelancer next, so the
    exact counts take one pass and no estimate is needed.
    """
    db = _db(spark, root, db)
    known = db["freelancers"].select(match_key(F.col("freelancer_id")).alias("fkey"))
    paid = project_totals(db, as_of, status, months).join(known, "fkey", "left_semi")
    per_freelancer = paid.groupBy("fkey").agg(F.count(F.lit(1)).alias("projects"), F.sum("payments").alias("payments"))
    return per_freelancer.agg(
        F.count(F.lit(1)).alias("freelancers"),
        F.coalesce(F.sum("projects"), F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint").alias("exact_rows"))


PAID_PROJECTS_SQL = f"""
    SELECT freelancer_id, freelancer_name, total_paid, project_count AS project_count_approx FROM ({_BY_FREELANCER}) t
"""


def paid_projects_approx(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Totals and paid projects per freelancer.

    Payments are summed per project before they meet a freelancer, so counting
    those sums is exact and costs less than a sketch per freelancer.
    """
    totals = _by_freelancer(_db(spark, root, db), as_of, status, months)
    return totals.select("freelancer_id", "freelancer_name", "total_paid", F.col("project_count").alias("project_count_approx"))


RATE_BAND_EARNINGS_SQL = f"""
    SELECT CAST(floor(f.hourly_rate / 10) * 10 AS DECIMAL(10,2)) AS rate_band,
           COUNT(*) AS freelancers,
           CAST(SUM(t.total_paid) AS DECIMAL(20,2)) AS total_paid,
           CAST(SUM(t.total_paid) / COUNT(*) AS DECIMAL(20,2)) AS mean_total
    FROM ({_BY_FREELANCER}) t JOIN freelancers f ON t.freelancer_id = f.freelancer_id
    WHERE f.hourly_rate IS NOT NULL
    GROUP BY 1
"""


def rate_band_earnings(spark, root=None, as_of=None, status="Completed", months=12, band: int = 10,
                       db=None) -> DataFrame:
    """Paid freelancers and their totals per hourly-rate band (``band`` dollars wide).

    Shows whether higher rates go with higher trailing-period earnings.
    Freelancers without a rate are left out.
    """
    db = _db(spark, root, db)
    totals = _by_freelancer(db, as_of, status, months, details=("hourly_rate",))
    banded = totals.where(F.col("hourly_rate").isNotNull()).withColumn(
        "rate_band", (F.floor(F.col("hourly_rate") / band) * band).cast("decimal(10,2)"))
    return banded.groupBy("rate_band").agg(
        F.count(F.lit(1)).alias("freelancers"),
        F.sum("total_paid").cast(TOTAL).alias("total_paid"),
        (F.sum("total_paid") / F.count(F.lit(1))).cast(TOTAL).alias("mean_total"))


CLIENT_DEPENDENCE_SQL = f"""
    WITH q AS (
        SELECT f.freelancer_id, f.freelancer_name, lower(pr.client_id) AS ckey, p.amount
        FROM payments p
        JOIN projects pr ON p.project_id = pr.project_id
        JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
        WHERE pr.status = 'Completed'
          AND p.payment_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)),
    per_client AS (
        SELECT freelancer_id, freelancer_name, ckey, SUM(amount) AS paid FROM q GROUP BY ALL),
    per_freelancer AS (
        SELECT freelancer_id, freelancer_name, SUM(paid) AS total_paid,
               COUNT(ckey) AS clients, MAX(CASE WHEN ckey IS NOT NULL THEN paid END) AS top_client_paid
        FROM per_client GROUP BY ALL)
    SELECT freelancer_id, freelancer_name, CAST(total_paid AS DECIMAL(20,2)) AS total_paid, clients,
           CAST(top_client_paid AS DECIMAL(20,2)) AS top_client_paid,
           CASE WHEN total_paid > 0 THEN CAST(top_client_paid AS DOUBLE) / CAST(total_paid AS DOUBLE) END
               AS top_client_share
    FROM per_freelancer
"""


def client_dependence(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Per paid freelancer: distinct paying clients and the share paid by the largest one.

    A share near 1 flags a freelancer who depends on a single client.  Client
    keys compare in lower case; projects without a client count towards the
    total but not as a client.
    """
    db = _db(spark, root, db)
    paid = project_totals(db, as_of, status, months,
                          extra=(F.lower(F.col("client_id")).alias("ckey"),))
    per_client = paid.groupBy("fkey", "ckey").agg(F.sum("total").alias("paid"))
    per_key = per_client.groupBy("fkey").agg(
        F.sum("paid").alias("total_paid"),
        F.count("ckey").alias("clients"),
        F.max(F.when(F.col("ckey").isNotNull(), F.col("paid"))).alias("top_client_paid"))
    out = per_key.join(joins.freelancer_keys(db["freelancers"]), "fkey", "inner")
    share = F.when(F.col("total_paid") > 0,
                   F.col("top_client_paid").cast("double") / F.col("total_paid").cast("double"))
    return out.select("freelancer_id", "freelancer_name",
                      F.col("total_paid").cast(TOTAL).alias("total_paid"),
                      F.col("clients").cast("bigint").alias("clients"),
                      F.col("top_client_paid").cast(TOTAL).alias("top_client_paid"),
                      share.alias("top_client_share"))


FIRST_PAYMENT_DELAY_SQL = """
    WITH first_paid AS (
        SELECT project_id, MIN(payment_date) AS first_payment
        FROM payments WHERE project_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY project_id),
    d AS (
        SELECT pr.category_id, datediff('day', pr.start_date, fp.first_payment) AS delay
        FROM first_paid fp JOIN projects pr ON fp.project_id = pr.project_id
        WHERE pr.start_date IS NOT NULL)
    SELECT d.category_id, c.category_name, COUNT(*) AS projects,
           COUNT(*) FILTER (WHERE delay < 0) AS paid_before_start,
           AVG(delay) AS mean_days, MAX(delay) AS max_days
    FROM d LEFT JOIN categories c ON d.category_id = c.category_id
    GROUP BY d.category_id, c.category_name
"""


def first_payment_delay(spark, root=None, db=None) -> DataFrame:
    """Per category: paid projects, days from project start to first payment, and payments before start.

    A negative delay (paid before the recorded start) is counted apart, as it
    points at a wrong start date or an advance.
    """
    db = _db(spark, root, db, ("payments", "projects", "categories"))
    first = (db["payments"].where(F.col("project_id").isNotNull() & F.col("payment_date").isNotNull())
             .groupBy("project_id").agg(F.min("payment_date").alias("first_payment")))
    proj = db["projects"].where(F.col("start_date").isNotNull()).select("project_id", "category_id", "start_date")
    delays = first.join(proj, "project_id", "inner").select(
        "category_id", F.datediff("first_payment", "start_date").alias("delay"))
    agg = delays.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("delay") < 0).alias("paid_before_start"),
        F.avg("delay").alias("mean_days"),
        F.max("delay").alias("max_days"))
    cats = db["categories"].select("category_id", "category_name")
    return agg.join(cats, "category_id", "left").select(
        "category_id", "category_name", "projects", "paid_before_start", "mean_days", "max_days")


REPEAT_CLIENT_RATE_SQL = f"""
    WITH paid AS (
        SELECT project_id, MIN(payment_date) AS first_paid, MAX(payment_date) AS last_paid
        FROM payments WHERE project_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY project_id),
    pp AS (
        SELECT lower(pr.freelancer_id) AS fkey, lower(pr.client_id) AS ckey, paid.*
        FROM paid JOIN projects pr ON paid.project_id = pr.project_id
        WHERE pr.status = 'Completed' AND pr.freelancer_id IS NOT NULL),
    pair AS (SELECT fkey, ckey, MIN(first_paid) AS earliest FROM pp WHERE ckey IS NOT NULL GROUP BY ALL),
    per_key AS (
        SELECT pp.fkey, COUNT(*) AS paid_projects,
               COUNT(*) FILTER (WHERE pp.first_paid > pair.earliest) AS repeat_projects
        FROM pp LEFT JOIN pair ON pp.fkey = pair.fkey AND pp.ckey = pair.ckey
        WHERE pp.last_paid >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
        GROUP BY pp.fkey)
    SELECT f.freelancer_id, f.freelancer_name, k.paid_projects, k.repeat_projects,
           CAST(k.repeat_projects AS DOUBLE) / k.paid_projects AS repeat_rate
    FROM per_key k JOIN freelancers f ON k.fkey = lower(f.freelancer_id)
"""


def repeat_client_rate(spark, root=None, as_of=None, status="Completed", months=12, db=None) -> DataFrame:
    """Per freelancer: paid projects in the trailing period and the share that is repeat business.

    A project is repeat business when its client (compared in lower case)
    first paid another of the freelancer's projects on an earlier day, going
    back over all payments; a project's first payment is its earliest one.
    Paid projects are those with a payment on or after the cutoff, as in the
    reports.  Projects without a client count as paid but never as repeat.

    Everything is aggregation, one pass over payments: projects are counted
    per freelancer, client and first-payment day, and per freelancer and
    client the count on the earliest day is taken with ``min_by``; every other
    project of the pair is a repeat.  Partial aggregation before each shuffle
    keeps a pair holding a large share of all projects from filling one task.
    """
    db = _db(spark, root, db, ("payments", "projects", "freelancers"))
    paid = (db["payments"].where(F.col("project_id").isNotNull() & F.col("payment_date").isNotNull())
            .groupBy("project_id")
            .agg(F.min("payment_date").alias("first_paid"), F.max("payment_date").alias("last_paid")))
    proj = (with_status(db["projects"], status).where(F.col("freelancer_id").isNotNull())
            .select("project_id", match_key(F.col("freelancer_id")).alias("fkey"),
                    match_key(F.col("client_id")).alias("ckey")))
    per_day = (paid.join(proj, "project_id", "inner")
               .groupBy("fkey", "ckey", "first_paid")
               .agg(F.count_if(F.col("last_paid") >= cutoff(as_of, months)).alias("n")))
    per_pair = per_day.groupBy("fkey", "ckey").agg(
        F.sum("n").alias("n"), F.min_by("n", "first_paid").alias("first_day_n"))
    repeats = F.when(F.col("ckey").isNotNull(), F.col("n") - F.col("first_day_n")).otherwise(F.lit(0))
    per_key = (per_pair.groupBy("fkey")
               .agg(F.sum("n").alias("paid_projects"), F.sum(repeats).alias("repeat_projects"))
               .where(F.col("paid_projects") > 0))
    return per_key.join(joins.freelancer_keys(db["freelancers"]), "fkey", "inner").select(
        "freelancer_id", "freelancer_name",
        F.col("paid_projects").cast("bigint").alias("paid_projects"),
        F.col("repeat_projects").cast("bigint").alias("repeat_projects"),
        (F.col("repeat_projects").cast("double") / F.col("paid_projects")).alias("repeat_rate"))


def category_price_bands(spark, root=None, status="Completed", accuracy: int = 10_000, db=None) -> DataFrame:
    """Per category: budget quartiles of projects of ``status`` against what they were paid.

    Each project's paid total covers all its payments.  ``paid_to_budget`` is
    the category's paid total over its total budget, and ``over_budget``
    counts projects paid more than their budget.  Projects with no or an
    unknown category form their own rows, as in ``earnings_by_category``.
    The quartiles are the smallest budgets with at least a quarter, half and
    three quarters of the category's budgets at or below them, within a rank
    error of ``1 / accuracy`` of the category's projects; their state stays
    bounded however many projects a category holds.
    """
    db = _db(spark, root, db, ("payments", "projects", "categories"))
    paid = (db["payments"].where(F.col("project_id").isNotNull()).groupBy("project_id")
            .agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments")))
    proj = with_status(db["projects"], status).select("project_id", "category_id", "budget")
    rows = proj.join(paid, "project_id", "left")
    q = F.percentile_approx("budget", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("payments") > 0).alias("paid_projects"),
        q.alias("q"),
        F.sum("budget").alias("total_budget"),
        F.sum("paid").alias("total_paid"),
        F.count_if(F.col("paid") > F.col("budget")).alias("over_budget"))
    cats = db["categories"].select("category_id", "category_name")
    ratio = F.when(F.col("total_budget") > 0,
                   F.col("total_paid").cast("double") / F.col("total_budget").cast("double"))
    return agg.join(cats, "category_id", "left").select(
        "category_id", "category_name",
        F.col("projects").cast("bigint").alias("projects"),
        F.col("paid_projects").cast("bigint").alias("paid_projects"),
        F.col("q")[0].alias("budget_p25"), F.col("q")[1].alias("budget_median"), F.col("q")[2].alias("budget_p75"),
        F.col("total_budget").cast(TOTAL).alias("total_budget"),
        F.col("total_paid").cast(TOTAL).alias("total_paid"),
        ratio.alias("paid_to_budget"),
        F.col("over_budget").cast("bigint").alias("over_budget"))

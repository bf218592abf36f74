"""Accounts: balances, possible double payments, statements of freelancers and a cube of all spending.

Each job takes ``(spark, root, **parameters)``, or ``db`` with the tables as DataFrames.
Rows of ``payments`` with the same payment_id are copies of one payment and count
once.  The ``*_SQL`` constants state the default result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.functions.conform import strip
from gigledger.functions.dates import month_start, months_before
from gigledger.plans.reports import REPORT_TABLES, client_names
from gigledger.schema import TOTAL
from gigledger.session import fresh_dir
from gigledger.sources.tables import read_marketplace, stored

_PAYMENTS_SQL = "SELECT DISTINCT ON (payment_id) * FROM payments"

CLIENT_OUTSTANDING_BALANCES_SQL = rf"""
    WITH paid AS (SELECT project_id, COALESCE(SUM(amount), 0) AS paid FROM ({_PAYMENTS_SQL}) GROUP BY project_id),
    names AS (
        SELECT regexp_replace(lower(client_id), '^\s+|\s+$', '', 'g') AS ckey,
               CASE WHEN COUNT(DISTINCT regexp_replace(client_name, '^\s+|\s+$', '', 'g')) = 1
                    THEN MIN(regexp_replace(client_name, '^\s+|\s+$', '', 'g')) END AS client_name
        FROM client_accounts WHERE client_id IS NOT NULL GROUP BY 1),
    b AS (
        SELECT regexp_replace(lower(pr.client_id), '^\s+|\s+$', '', 'g') AS ckey, pr.budget, paid.paid,
               COALESCE(pr.budget, 0) - COALESCE(paid.paid, 0) AS balance
        FROM projects pr LEFT JOIN paid ON pr.project_id = paid.project_id
        WHERE pr.status = 'Completed')
    SELECT b.ckey AS client_id, names.client_name, COUNT(*) AS projects,
           COUNT(*) FILTER (WHERE paid IS NULL) AS unpaid_projects,
           CAST(COALESCE(SUM(budget), 0) AS DECIMAL(20,2)) AS budget_total,
           CAST(COALESCE(SUM(paid), 0) AS DECIMAL(20,2)) AS paid_total,
           CAST(SUM(GREATEST(balance, 0)) AS DECIMAL(20,2)) AS owed,
           CAST(SUM(GREATEST(-balance, 0)) AS DECIMAL(20,2)) AS overpaid
    FROM b LEFT JOIN names ON b.ckey = names.ckey
    GROUP BY ALL
"""


def client_outstanding_balances(spark, root=None, status: str = "Completed", db=None) -> DataFrame:
    """Per client, budgets less payments over the projects with ``status``, paid or not.

    ``owed`` adds up the projects paid too little and ``overpaid`` those paid too much,
    so that one does not hide the other.  Projects without a client form one row, and
    client ids missing in the client table keep theirs with a null name.
    """
    db = db or read_marketplace(spark, root, ("payments", "projects", "client_accounts"))
    zero = F.lit(0).cast(TOTAL)
    # One row per project before the join, so a project with very many payments is no hot key.
    paid = db["payments"].dropDuplicates(["payment_id"]).groupBy("project_id").agg(
        F.coalesce(F.sum("amount").cast(TOTAL), zero).alias("paid"))
    projects = db["projects"].where(F.col("status") == F.lit(status)).select(
        "project_id", strip(F.lower("client_id")).alias("ckey"), F.coalesce(F.col("budget").cast(TOTAL), zero).alias("budget"))
    balance = F.col("budget") - F.coalesce("paid", zero)
    per_client = projects.join(paid, "project_id", "left").groupBy("ckey").agg(
        F.count(F.lit(1)).alias("projects"), F.count_if(F.col("paid").isNull()).alias("unpaid_projects"),
        F.sum("budget").alias("budget_total"), F.sum(F.coalesce("paid", zero)).alias("paid_total"),
        F.sum(F.greatest(balance, zero)).alias("owed"), F.sum(F.greatest(-balance, zero)).alias("overpaid"))
    return per_client.join(client_names(db["client_accounts"]), "ckey", "left").select(
        F.col("ckey").alias("client_id"), "client_name", "projects", "unpaid_projects",
        *(F.col(c).cast(TOTAL).alias(c) for c in ("budget_total", "paid_total", "owed", "overpaid")))


SUSPECTED_DOUBLE_PAYMENTS_SQL = f"""
    WITH p AS (
        SELECT payment_id, project_id, amount, payment_date,
               LAG(payment_id) OVER w AS earlier_payment_id,
               CAST(payment_date - LAG(payment_date) OVER w AS INTEGER) AS days_apart
        FROM ({_PAYMENTS_SQL})
        WHERE project_id IS NOT NULL AND amount >= 0 AND payment_date IS NOT NULL
        WINDOW w AS (PARTITION BY project_id, amount ORDER BY payment_date, payment_id))
    SELECT * FROM p WHERE days_apart <= 7
"""


def suspected_double_payments(spark, root=None, days: int = 7, db=None) -> DataFrame:
    """Payments that follow one of the same project and amount by at most ``days`` days.

    Each comes with the payment directly before it and the days between them.  Copies
    of one payment are not suspected; refunds and payments without a project, amount
    or date are left out.
    """
    db = db or read_marketplace(spark, root, ("payments",))
    payments = db["payments"].where(F.col("project_id").isNotNull() & (F.col("amount") >= 0) & F.col("payment_date").isNotNull())
    # The payment before is one of the same day, or for the first of a day the last of the
    # latest day before.  Windows over a day and over days stay small where one over all
    # payments of a busy project would not.  Copies follow each other in a day's order.
    series, day = ["project_id", "amount"], ["project_id", "amount", "payment_date"]
    of_day = Window.partitionBy(*day)
    in_day = payments.select("payment_id", *day, F.lag("payment_id").over(of_day.orderBy("payment_id")).alias("earlier_payment_id"),
                             F.max("payment_id").over(of_day).alias("last_id"))
    order = Window.partitionBy(*series).orderBy("payment_date")
    first = in_day.where(F.col("earlier_payment_id").isNull()).select(
        "payment_id", *day, F.lag("last_id").over(order).alias("earlier_payment_id"),
        F.datediff("payment_date", F.lag("payment_date").over(order)).alias("days_apart"))
    later = in_day.where(F.col("earlier_payment_id") != F.col("payment_id")).select("payment_id", *day, "earlier_payment_id", F.lit(0).alias("days_apart"))
    return later.unionByName(first).where(F.col("days_apart") <= days)


FREELANCER_STATEMENTS_SQL = f"""
    WITH l AS (
        SELECT lower(f.freelancer_id) AS freelancer_id, p.*, COALESCE(p.amount, 0) AS paid
        FROM ({_PAYMENTS_SQL}) p
        JOIN projects pr ON p.project_id = pr.project_id
        JOIN freelancers f ON lower(pr.freelancer_id) = lower(f.freelancer_id)
        WHERE p.payment_date IS NOT NULL)
    SELECT freelancer_id, ROW_NUMBER() OVER lines AS line, payment_id, project_id, payment_date, amount,
           CAST(SUM(paid) OVER lines AS DECIMAL(20,2)) AS running_total,
           CAST(SUM(paid) OVER (PARTITION BY freelancer_id ORDER BY payment_date
                                RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND CURRENT ROW)
                - SUM(paid) OVER (PARTITION BY freelancer_id, payment_date)
                + SUM(paid) OVER (PARTITION BY freelancer_id, payment_date ORDER BY payment_id) AS DECIMAL(20,2))
               AS trailing_year_total
    FROM l
    WINDOW lines AS (PARTITION BY freelancer_id ORDER BY payment_date, payment_id ROWS UNBOUNDED PRECEDING)
"""

#: Freelancers with more lines than this are added up in parts.
BUSY_LINES = 20_000
#: Payments of one day whose ids lie in a range of this size are added up in one window.
IDS_OF_RANGE = 100_000


def freelancer_statements(spark, root=None, months: int = 12, db=None) -> DataFrame:
    """Every payment of every freelancer in date order, with the totals at that point.

    ``running_total`` adds up a freelancer's payments up to the line, and
    ``trailing_year_total`` those of them dated within ``months`` calendar months.  Payments
    without a date, a known project or a known freelancer are left out.

    One window holds all lines of a freelancer.  A freelancer may have any share of all
    payments, though, so those with more than ``BUSY_LINES`` are added up in parts.
    """
    db = db or read_marketplace(spark, root, REPORT_TABLES)
    scratch = fresh_dir(spark, "statements")
    known = db["freelancers"].select(F.lower("freelancer_id").alias("freelancer_id")).distinct()
    owners = db["projects"].select("project_id", F.lower("freelancer_id").alias("freelancer_id")).join(known, "freelancer_id", "left_semi")
    lines = stored(db["payments"].where(F.col("payment_date").isNotNull() & F.col("project_id").isNotNull()).dropDuplicates(["payment_id"])
                   .join(owners, "project_id"), f"{scratch}/lines")
    # Hashes are shorter than ids; one that two freelancers share at most adds up a small one in parts.
    hashed = F.xxhash64("freelancer_id")
    busy = stored(lines.groupBy(hashed.alias("busy")).count().where(F.col("count") > BUSY_LINES).select("busy"), f"{scratch}/busy")
    return _statements_at_once(lines.join(busy, hashed == F.col("busy"), "left_anti"), months).unionByName(
        _statements_in_parts(lines.join(busy, hashed == F.col("busy"), "left_semi"), months))


def _statements_at_once(lines: DataFrame, months: int) -> DataFrame:
    """Statements from one window over all lines of a freelancer."""
    in_order = Window.partitionBy("freelancer_id").orderBy("payment_date", "payment_id")
    # Payments up to the cutoff day, and those of that day, which still count.
    until, cutoff_day = (F.coalesce(F.expr(
        f"sum(amount) OVER (PARTITION BY freelancer_id ORDER BY payment_date RANGE BETWEEN {start} PRECEDING AND INTERVAL '{int(months)}' MONTH PRECEDING)"),
        F.lit(0)) for start in ("UNBOUNDED", f"INTERVAL '{int(months)}' MONTH"))
    running = F.coalesce(F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return (lines.withColumns({"line": F.row_number().over(in_order), "running": running})
            .withColumn("expired", until - cutoff_day)
            .select("freelancer_id", F.col("line").cast("bigint").alias("line"), "payment_id", "project_id", "payment_date", "amount",
                    F.col("running").cast(TOTAL).alias("running_total"), (F.col("running") - F.col("expired")).cast(TOTAL).alias("trailing_year_total")))


def _statements_in_parts(lines: DataFrame, months: int) -> DataFrame:
    """Statements from windows of bounded size, however many lines a freelancer has.

    Payments are summed by day and range of ids first.  Windows then run over a
    freelancer's days, over the ranges of a day, and over the lines of a range, and what
    came before is added up from all three.
    """
    day, ids = ["freelancer_id", "payment_date"], ["freelancer_id", "payment_date", "ids"]
    lines = lines.withColumn("ids", F.floor(F.col("payment_id") / IDS_OF_RANGE)).withColumn("paid", F.coalesce("amount", F.lit(0)).cast(TOTAL))

    def before(keys, order, column):
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(w), F.lit(0))

    ranges = lines.groupBy(*ids).agg(F.count(F.lit(1)).alias("n"), F.sum("paid").cast(TOTAL).alias("total"))
    days = ranges.groupBy(*day).agg(F.sum("n").alias("n"), F.sum("total").cast(TOTAL).alias("total"))
    # What a day's trailing total leaves out: cutoffs take their place among the days, before the payments of the same date.
    paid = days.select("freelancer_id", F.col("payment_date").alias("at"), "total", F.lit(None).cast("date").alias("payment_date"))
    cutoffs = days.select("freelancer_id", months_before(F.col("payment_date"), months).alias("at"), F.lit(0).cast(TOTAL).alias("total"), "payment_date")
    in_order = Window.partitionBy("freelancer_id").orderBy("at", F.col("payment_date").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    expired = paid.unionByName(cutoffs).withColumn("expired", F.sum("total").over(in_order)).where("payment_date is not null").select(*day, "expired")
    earlier_days = days.select(*day, before(["freelancer_id"], "payment_date", "n").alias("day_n"),
                               before(["freelancer_id"], "payment_date", "total").alias("day_total")).join(expired, day)
    earlier = ranges.select(*ids, before(day, "ids", "n").alias("range_n"), before(day, "ids", "total").alias("range_total")).join(earlier_days, day)
    own = Window.partitionBy(*ids).orderBy("payment_id").rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("day_total") + F.col("range_total") + F.col("own_total")
    return (lines.withColumn("own_n", F.row_number().over(own)).withColumn("own_total", F.sum("paid").over(own)).join(earlier, ids)
            .select("freelancer_id", (F.col("day_n") + F.col("range_n") + F.col("own_n")).cast("bigint").alias("line"),
                    "payment_id", "project_id", "payment_date", "amount",
                    running.cast(TOTAL).alias("running_total"), (running - F.col("expired")).cast(TOTAL).alias("trailing_year_total")))


MARKETPLACE_SPEND_CUBE_SQL = rf"""
    WITH c AS (
        SELECT regexp_replace(lower(client_id), '^\s+|\s+$', '', 'g') AS client,
               CASE WHEN COUNT(DISTINCT country) = 1 AND COUNT(country) = COUNT(*) THEN MIN(country) END AS country
        FROM client_accounts WHERE client_id IS NOT NULL GROUP BY 1),
    r AS (
        SELECT c.client, c.country, g.category_name, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.amount
        FROM ({_PAYMENTS_SQL}) p
        LEFT JOIN projects pr ON p.project_id = pr.project_id
        LEFT JOIN categories g ON pr.category_id = g.category_id
        LEFT JOIN c ON regexp_replace(lower(pr.client_id), '^\s+|\s+$', '', 'g') = c.client)
    SELECT GROUPING(country) = 0 AS by_country, GROUPING(category_name) = 0 AS by_category, GROUPING(month) = 0 AS by_month,
           country, category_name, month, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_paid,
           COUNT(DISTINCT client) AS clients
    FROM r GROUP BY CUBE (country, category_name, month)
"""


def marketplace_spend_cube(spark, root=None, db=None) -> DataFrame:
    """Payments, money and paying clients by country, category and month, in every combination of the three.

    A payment without a known country, category or month counts under null, so each
    combination has all payments; ``by_country``, ``by_category`` and ``by_month`` tell a null value from a
    dimension that a row doesn't have.  A client whose rows name different countries has none.

    Each client has one country, so rows are added up by client first, for the four
    combinations of category and month.  From there on every client is one row of a
    group, and both counts and money only need to be summed.
    """
    db = db or read_marketplace(spark, root, ("payments", "projects", "categories", "client_accounts"))
    paid = db["payments"].dropDuplicates(["payment_id"]).groupBy("project_id", month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    agreed = (F.min("country") == F.max("country")) & (F.count("country") == F.count(F.lit(1)))
    clients = db["client_accounts"].where(F.col("client_id").isNotNull()).groupBy(strip(F.lower("client_id")).alias("client")).agg(
        F.when(agreed, F.min("country")).alias("country"))
    projects = db["projects"].select("project_id", "category_id", strip(F.lower("client_id")).alias("ckey"))
    sums = [F.sum("payments").alias("payments"), F.sum("paid").cast(TOTAL).alias("paid")]
    # Summed before all rows of a client meet in one task: then they are few, however much it pays.
    per_client = (paid.join(projects, "project_id", "left").groupBy("ckey", "category_id", "month").agg(*sums)
                  .repartition("ckey").join(db["categories"], "category_id", "left"))
    either = lambda c, kept: F.when(F.lit(kept), F.col(c)).alias(c)
    subsets = F.array(*[F.struct(F.lit(a).alias("by_category"), F.lit(b).alias("by_month"), either("category_name", a), either("month", b))
                        for a in (True, False) for b in (True, False)])
    group = ["by_category", "by_month", "category_name", "month"]
    of_client = per_client.select("ckey", "payments", "paid", F.inline(subsets)).groupBy("ckey", *group).agg(*sums)
    per_country = of_client.join(clients, F.col("ckey") == F.col("client"), "left").groupBy("country", *group).agg(*sums, F.count("client").alias("clients"))
    return (per_country.withColumn("by_country", F.explode(F.array(F.lit(True), F.lit(False))))
            .groupBy("by_country", *group[:2], F.when(F.col("by_country"), F.col("country")).alias("country"), *group[2:])
            .agg(F.sum("payments").cast("bigint").alias("payments"), F.sum("paid").cast(TOTAL).alias("total_paid"), F.sum("clients").alias("clients")))


CLIENT_RETENTION_SQL = rf"""
    WITH p AS (
        SELECT c.client, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.amount
        FROM ({_PAYMENTS_SQL}) p JOIN projects pr ON p.project_id = pr.project_id
        JOIN (SELECT DISTINCT regexp_replace(lower(client_id), '^\s+|\s+$', '', 'g') AS client FROM client_accounts) c
          ON regexp_replace(lower(pr.client_id), '^\s+|\s+$', '', 'g') = c.client
        WHERE p.payment_date IS NOT NULL),
    q AS (SELECT *, MIN(month) OVER (PARTITION BY client) AS cohort FROM p),
    s AS (
        SELECT cohort, COUNT(DISTINCT client) AS clients,
               UNNEST(range(0, date_diff('month', cohort, (SELECT MAX(month) FROM p)) + 1)) AS months_later
        FROM q GROUP BY cohort)
    SELECT s.cohort, CAST(s.months_later AS INTEGER) AS months_later, s.clients, COUNT(DISTINCT q.client) AS paying,
           CAST(COALESCE(SUM(q.amount), 0) AS DECIMAL(20,2)) AS total_paid
    FROM s LEFT JOIN q ON q.cohort = s.cohort AND date_diff('month', q.cohort, q.month) = s.months_later
    GROUP BY ALL
"""


def client_retention(spark, root=None, db=None) -> DataFrame:
    """Of the clients who first paid in a month, how many pay in each later month, and how much.

    One row per month of first payments (``cohort``) and number of months since, up to
    the latest month in which anyone paid; months without payments of the cohort have
    zeros.  Payments without a date or a known client are left out.
    """
    db = db or read_marketplace(spark, root, ("payments", "projects", "client_accounts"))
    known = db["client_accounts"].where(F.col("client_id").isNotNull()).select(strip(F.lower("client_id")).alias("client")).distinct()
    projects = db["projects"].select("project_id", strip(F.lower("client_id")).alias("client")).join(known, "client", "left_semi")
    # Sums per project and month before the join, so a project with very many payments is no hot key.
    paid = (db["payments"].where(F.col("payment_date").isNotNull() & F.col("project_id").isNotNull()).dropDuplicates(["payment_id"])
            .groupBy("project_id", month_start(F.col("payment_date")).alias("month")).agg(F.sum("amount").alias("paid")))
    per_client = paid.join(projects, "project_id").groupBy("client", "month").agg(F.sum("paid").alias("paid")).withColumn(
        "cohort", F.min("month").over(Window.partitionBy("client")))
    per_month = per_client.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("paying"), F.coalesce(F.sum("paid").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("total_paid"))
    # From here on there is one row per calendar month.
    cohorts = per_month.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("paying", "total_paid")))).alias("months"), F.max("month").alias("last"),
    ).withColumn("latest", F.max("last").over(Window.partitionBy(F.lit(0))))
    at = lambda month: F.try_element_at("months", month)
    return cohorts.select("cohort", "months", F.posexplode(F.sequence("cohort", "latest", F.expr("interval 1 month"))).alias("months_later", "month")).select(
        "cohort", "months_later", at(F.col("cohort"))["paying"].alias("clients"),
        F.coalesce(at(F.col("month"))["paying"], F.lit(0).cast("bigint")).alias("paying"),
        F.coalesce(at(F.col("month"))["total_paid"], F.lit(0).cast(TOTAL)).alias("total_paid"))

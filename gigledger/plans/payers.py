"""How many clients paid in any span of months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigledger.functions.conform import strip
from gigledger.functions.dates import month_start
from gigledger.session import fresh_dir
from gigledger.sources.tables import read_marketplace

SUMMARY = "month date, payments bigint, clients binary"

#: Exact counts, which the estimates are compared with.
PAYERS_BY_MONTH_SPAN_SQL = r"""
    WITH p AS (
        SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, c.client
        FROM (SELECT DISTINCT ON (payment_id) * FROM payments) p
        JOIN projects pr ON p.project_id = pr.project_id
        JOIN (SELECT DISTINCT regexp_replace(lower(client_id), '^\s+|\s+$', '', 'g') AS client FROM client_accounts) c
          ON regexp_replace(lower(pr.client_id), '^\s+|\s+$', '', 'g') = c.client
        WHERE p.payment_date IS NOT NULL),
    m AS (SELECT DISTINCT month FROM p)
    SELECT a.month AS first_month, b.month AS last_month, COUNT(*) AS payments, COUNT(DISTINCT client) AS clients
    FROM m a JOIN m b ON a.month <= b.month JOIN p ON p.month BETWEEN a.month AND b.month
    GROUP BY ALL
"""


def summarize_months(db: dict) -> DataFrame:
    """For each month with payments of known clients, their number and a sketch of the clients.

    A sketch takes a few kilobytes however many clients it has seen.  Payments are counted per project
    and month before they meet their clients.
    """
    known = db["client_accounts"].where(F.col("client_id").isNotNull()).select(strip(F.lower("client_id")).alias("client")).distinct()
    projects = db["projects"].select("project_id", strip(F.lower("client_id")).alias("client")).join(known, "client", "left_semi")
    paid = (db["payments"].where(F.col("payment_date").isNotNull() & F.col("project_id").isNotNull()).dropDuplicates(["payment_id"])
            .groupBy("project_id", month_start(F.col("payment_date")).alias("month")).agg(F.count(F.lit(1)).alias("payments")))
    return paid.join(projects, "project_id").groupBy("month").agg(F.sum("payments").alias("payments"), F.hll_sketch_agg("client", 13).alias("clients"))


def count_spans(spark: SparkSession, summary: str) -> DataFrame:
    """Payments and clients of every span between two stored months, from their summaries alone.

    Sketches of a span are merged month by month, so each span costs one merge.
    """
    months = spark.read.schema(SUMMARY).parquet(summary)
    # One entry a calendar month.
    begins = F.array_sort(F.lit([r.month for r in months.select("month").collect()]).cast("array<date>"))
    span = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spans = months.withColumn("first_month", F.explode(F.filter(begins, lambda begin: begin <= F.col("month"))))
    return spans.select("first_month", F.col("month").alias("last_month"), F.sum("payments").over(span).alias("payments"),
                        F.hll_sketch_estimate(F.hll_union_agg("clients").over(span)).cast("bigint").alias("clients"))


def payers_by_month_span(spark, root=None, target=None, db=None) -> DataFrame:
    """For each pair of months, the payments from the one through the other and about how many clients made them.

    The monthly summaries are stored at ``<target>/payers_by_month``; ``count_spans`` answers from them
    again without reading payments.  Counts of clients are within about 2% of the exact ones.
    Payments without a date or a known client are left out.
    """
    db = db or read_marketplace(spark, root, ("payments", "projects", "client_accounts"))
    path = f"{target or fresh_dir(spark, 'payers')}/payers_by_month"
    summarize_months(db).write.mode("overwrite").parquet(path)
    return count_spans(spark, path)

"""Generated projects and payments that go by the tables there are: more of them, or as unevenly spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigledger import schema as S
from gigledger.functions.synth import row_hash
from gigledger.operators.ranking import exclusive_prefix_sum
from gigledger.plans import generate as G
from gigledger.plans.storage import batch_id, read_batch, read_without, write_batch
from gigledger.session import fresh_dir
from gigledger.sources.tables import read_marketplace, table_path

#: Each reference of a new project: the parent table, its key and the tag its draws are hashed with.
PARENTS = (("client_accounts", "client_id", "client"), ("freelancers", "freelancer_id", "freelancer"), ("categories", "category_id", "category"))


def _grow_sql(projects: int, payments: int, seed: int) -> str:
    def keys(table, key):
        value = f"lower({key})" if key in S.UUID_COLUMNS.get(table, ()) else key
        return (f"(SELECT k, ROW_NUMBER() OVER (ORDER BY k) - 1 AS i, COUNT(*) OVER () AS n FROM "
                f"(SELECT DISTINCT {value} AS k FROM {table} WHERE {key} IS NOT NULL))")

    drawn = " ".join(f"JOIN {keys(t, key)} {tag} ON {tag}.i = {G._h('r', f'project.{tag}', seed)} % {tag}.n" for t, key, tag in PARENTS)
    return f"""
    WITH fresh AS (SELECT unnest(range(1, {projects} + 1)) + (SELECT coalesce(MAX(project_id), 0) FROM projects) AS r),
    pool AS MATERIALIZED (
        SELECT project_id, client_id, freelancer_id, category_id FROM projects WHERE project_id IS NOT NULL
        UNION ALL SELECT r, client.k, freelancer.k, category.k FROM fresh {drawn}),
    numbered AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER (ORDER BY project_id) - 1 AS i FROM pool),
    p AS (SELECT unnest(range(1, {payments} + 1)) + (SELECT coalesce(MAX(payment_id), 0) FROM payments) AS r)
    SELECT r AS payment_id, project_id, {G._money_sql(G._h('r', 'payment.amount', seed), '50.00', '2500.00')} AS amount,
           {G._date_sql(G._h('r', 'payment.date', seed))} AS payment_date, client_id, freelancer_id, category_id
    FROM p JOIN numbered ON i = {G._h('r', 'payment.project', seed)} % (SELECT COUNT(*) FROM pool)
"""


GROW_MARKETPLACE_SQL = _grow_sql(50_000, 100_000, 42)


def grow_marketplace(spark, root, projects: int = 50_000, payments: int = 100_000, seed: int = 42, as_of=None, target=None) -> DataFrame:
    """Generate further projects and payments for the tables under ``root``.

    Ids go on after the largest ones.  A new project draws its client, freelancer and
    category from those stored, and a new payment its project from stored and new ones, every key
    equally likely.  The new rows are written to the tables at ``target``, projects first, as
    a batch named by the parameters; the rows there stay as they are.  With ``root`` as the target the
    tables themselves grow, and a rerun after a stop replaces its own rows.  Another ``seed`` adds
    another batch.

    Returns the new payments with the references of their projects.
    """
    target = target or fresh_dir(spark, "grown")
    batch = batch_id("grow", projects, payments, seed, as_of)
    given = {t: read_without(spark, root, t, batch) for t in S.LOAD_ORDER}
    after = {t: (given[t].agg(F.max(S.PRIMARY_KEYS[t])).first()[0] or 0) + 1 for t in ("projects", "payments")}

    rows = G.gen_projects(spark, projects, seed, as_of, first=after["projects"]).drop(*[key for _, key, _ in PARENTS])
    for table, key, tag in PARENTS:
        keys = given[table].select(F.lower(key).alias(key)) if key in S.UUID_COLUMNS.get(table, ()) else given[table]
        rows = G.draw_parent_keys(rows, row_hash(F.col("project_id"), f"project.{tag}", seed), keys, key, key)
    write_batch(rows.select(*S.PROJECTS.fieldNames()), table_path(target, "projects"), batch)

    pool = given["projects"].unionByName(read_batch(spark, table_path(target, "projects"), batch, S.PROJECTS))
    drawn = G.gen_payments(spark, payments, seed, as_of, first=after["payments"]).drop("project_id")
    paid = G.draw_parent_keys(drawn, row_hash(F.col("payment_id"), "payment.project", seed), pool, "project_id", "project_id")
    write_batch(paid.select(*S.PAYMENTS.fieldNames()), table_path(target, "payments"), batch)
    references = pool.select("project_id", *[key for _, key, _ in PARENTS])
    return read_batch(spark, table_path(target, "payments"), batch, S.PAYMENTS).join(references, "project_id").select(
        *S.PAYMENTS.fieldNames(), *[key for _, key, _ in PARENTS])

#: The weight of the most paid project; the others' are in proportion, and 1 at least.
HIGHEST_WEIGHT = 2**32


def draw_by_weight(rows: DataFrame, draw: Column, weights: DataFrame, key: str) -> DataFrame:
    """``rows`` with a ``key`` of ``weights`` (key, weight) each, drawn by the 60-bit hash ``draw`` as often as weights ask for.

    Every key owns a stretch of the sum of all weights, and a draw falls into one of them.  The sum
    is cut into about as many equal parts as there are keys.  Stretches and draws meet by part, so a
    key with a large weight meets its draws in many tasks.
    """
    placed = exclusive_prefix_sum(weights.withColumnRenamed(key, "_key"), ["_key"], "weight", name="_low").withColumn("_high", F.col("_low") + F.col("weight"))
    placed = placed.select("_key", "_low", "_high").checkpoint()
    keys, total = placed.agg(F.count(F.lit(1)), F.max("_high")).first()
    if not keys:
        raise ValueError("no key has a weight to draw by")
    part = lambda c: F.floor(c / F.lit(total // keys + 1))
    stretches = placed.withColumn("_part", F.explode(F.sequence(part(F.col("_low")), part(F.col("_high") - 1))))
    drawn = rows.withColumn("_at", F.least(F.floor(draw / F.lit(2.0**60) * F.lit(float(total))), F.lit(total - 1)))
    inside = (F.col("_at") >= F.col("_low")) & (F.col("_at") < F.col("_high"))
    return drawn.withColumn("_part", part(F.col("_at"))).join(stretches, "_part").where(inside).withColumnRenamed("_key", key).drop("_part", "_at", "_low", "_high")


def generate_payments_by_popularity(spark, root=None, n: int = 100_000, seed: int = 42, as_of=None, skew: float = 1.0, db=None) -> DataFrame:
    """``n`` generated payments, spread over projects as unevenly as the given ones.

    A project is drawn in proportion to its number of payments to the power of ``skew``: 0 makes
    all paid projects equally likely, and more than 1 makes busy ones busier.  Projects
    without payments are never drawn.  The rows depend on the parameters and the
    given payments only, not on their order.
    """
    db = db or read_marketplace(spark, root, ("payments", "projects"))
    counts = (db["payments"].where(F.col("project_id").isNotNull()).dropDuplicates(["payment_id"]).groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
              .join(db["projects"].select("project_id"), "project_id", "left_semi"))
    share = F.pow(F.col("n") / F.lit(counts.agg(F.max("n")).first()[0]), F.lit(float(skew)))
    weights = counts.select("project_id", F.greatest(F.round(share * HIGHEST_WEIGHT), F.lit(1)).cast("bigint").alias("weight"))
    rows = G.gen_payments(spark, n, seed, as_of).drop("project_id")
    return draw_by_weight(rows, row_hash(F.col("payment_id"), "payment.project", seed), weights, "project_id").select(*S.PAYMENTS.fieldNames())

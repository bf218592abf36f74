"""Reproducible synthetic marketplace tables at any size.

Each table is a projection over ``spark.range``: no row passes through the
driver, and the same seed and sizes give the same rows on any partition
count.  Generated parents are addressed by row number, so a child picks a
parent by computing its key directly, without a join.  Picking from an
existing parent table numbers its keys once (in key order) and joins on the
drawn number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger import schema as S
from gigledger.functions.synth import (fake_text, row_hash, uniform_date, uniform_money,
                                       uuid_key, choice)
from gigledger.operators.ranking import positions
from gigledger.session import fresh_dir
from gigledger.sources.tables import read_table, table_path

DEFAULT_SIZES = {"client_accounts": 10_000, "freelancers": 10_000, "projects": 50_000, "payments": 100_000}


def _rows(spark: SparkSession, n: int, start: int = 0) -> DataFrame:
    return spark.range(start, start + n).withColumnRenamed("id", "row_number")


def gen_categories(spark: SparkSession) -> DataFrame:
    """The seven service categories, ids 1-7 in list order."""
    return spark.createDataFrame([(i + 1, name) for i, name in enumerate(S.CATEGORY_NAMES)],
                                 "category_id bigint, category_name string")


def gen_uuid_keys(spark, n: int, seed: int = 42, tag: str = "key") -> DataFrame:
    r = F.col("row_number")
    return _rows(spark, n).select("row_number", uuid_key(r, tag, seed).alias("uuid"))


def gen_money(spark, n: int, seed: int = 42, lo: str = "50.00", hi: str = "2500.00") -> DataFrame:
    r = F.col("row_number")
    return _rows(spark, n).select("row_number", uniform_money(row_hash(r, "money", seed), lo, hi).alias("amount"))


def gen_dates(spark, n: int, seed: int = 42, as_of=None, days: int = 1095) -> DataFrame:
    r = F.col("row_number")
    return _rows(spark, n).select("row_number", uniform_date(row_hash(r, "date", seed), as_of, days).alias("value"))


def gen_text(spark, n: int, seed: int = 42, kind: str = "person") -> DataFrame:
    r = F.col("row_number")
    return _rows(spark, n).select("row_number", fake_text(r, kind, seed).alias("value"))


def gen_choice(spark, n: int, seed: int = 42, values=S.STATUSES) -> DataFrame:
    values = list(values)
    if not values or len(set(values)) != len(values):
        raise ValueError("values must be a non-empty list of distinct strings")
    r = F.col("row_number")
    return _rows(spark, n).select("row_number", choice(row_hash(r, "choice", seed), values).alias("value"))


def draw_parent_keys(rows: DataFrame, draw, parent: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the column ``name``: a key of ``parent``, picked by the hash ``draw``.

    Parent keys are numbered 0..P-1 in key order with a distributed prefix
    count, so the pick depends only on the hash and the set of keys, never on row
    order or partitioning.
    """
    keys = parent.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()
    numbered = positions(keys, [name], "_idx", start=0).checkpoint(eager=True)
    n_keys = numbered.count()
    if n_keys == 0:
        raise ValueError("the parent table has no keys to draw from")
    return rows.withColumn("_idx", F.pmod(draw, F.lit(n_keys))).join(numbered, "_idx").drop("_idx")


def gen_parent_keys(spark, n: int, parent: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """For each child row number, a parent key drawn uniformly with replacement."""
    draw = row_hash(F.col("row_number"), f"parent.{key}", seed)
    return draw_parent_keys(_rows(spark, n), draw, parent, key, "parent_key").select("row_number", "parent_key")


def gen_client_accounts(spark, n: int = DEFAULT_SIZES["client_accounts"], seed: int = 42) -> DataFrame:
    r = F.col("row_number")
    return _rows(spark, n).select(
        uuid_key(r, "client", seed).alias("client_id"),
        fake_text(r, "company", seed).alias("client_name"),
        fake_text(r, "country", seed).alias("country"),
        fake_text(r, "email", seed).alias("email"))


def gen_freelancers(spark, n: int = DEFAULT_SIZES["freelancers"], seed: int = 42) -> DataFrame:
    r = F.col("row_number")
    return _rows(spark, n).select(
        uuid_key(r, "freelancer", seed).alias("freelancer_id"),
        fake_text(r, "person", seed).alias("freelancer_name"),
        fake_text(r, "email", seed + 1).alias("email"),
        uniform_money(row_hash(r, "hourly_rate", seed), "10.00", "100.00").alias("hourly_rate"))


def gen_projects(spark, n: int = DEFAULT_SIZES["projects"], seed: int = 42, as_of=None,
                 clients: int = DEFAULT_SIZES["client_accounts"],
                 freelancers: int = DEFAULT_SIZES["freelancers"], categories: int = 7, first: int = 1) -> DataFrame:
    """Projects numbered from ``first`` over generated parents of the given sizes (keys recomputed, not joined)."""
    r = F.col("row_number")
    client_row = F.pmod(row_hash(r, "project.client", seed), F.lit(clients))
    freelancer_row = F.pmod(row_hash(r, "project.freelancer", seed), F.lit(freelancers))
    return _rows(spark, n, first).select(
        r.alias("project_id"),
        uuid_key(client_row, "client", seed).alias("client_id"),
        uuid_key(freelancer_row, "freelancer", seed).alias("freelancer_id"),
        (F.pmod(row_hash(r, "project.category", seed), F.lit(categories)) + 1).cast("bigint").alias("category_id"),
        fake_text(r, "phrase", seed).alias("title"),
        choice(row_hash(r, "project.status", seed), S.STATUSES).alias("status"),
        uniform_money(row_hash(r, "project.budget", seed), "200.00", "5000.00").alias("budget"),
        uniform_date(row_hash(r, "project.start", seed), as_of).alias("start_date"))


def loader_skew_project(h, projects: int):
    """A project id drawn from the last 100 ids of each block of 5,000 ids."""
    full = projects // 5000
    partial = max(0, projects - 5000 * full - 4900)
    eligible = 100 * full + partial
    if eligible == 0:
        raise ValueError("fewer than 4,901 projects: no project falls in a block's last 100 ids")
    j = F.pmod(h, F.lit(eligible))
    in_full = F.lit(5000) * F.floor(j / 100) + 4901 + F.pmod(j, F.lit(100))
    in_partial = F.lit(5000 * full + 4901) + (j - 100 * full)
    return F.when(j < 100 * full, in_full).otherwise(in_partial).cast("bigint")


def gen_payments(spark, n: int = DEFAULT_SIZES["payments"], seed: int = 42, as_of=None,
                 projects: int = DEFAULT_SIZES["projects"], loader_skew: bool = False, first: int = 1) -> DataFrame:
    """Payments numbered from ``first`` on projects 1..``projects`` drawn uniformly (or with the loader's skew)."""
    r = F.col("row_number")
    h = row_hash(r, "payment.project", seed)
    project = loader_skew_project(h, projects) if loader_skew else (F.pmod(h, F.lit(projects)) + 1)
    return _rows(spark, n, first).select(
        r.alias("payment_id"),
        project.cast("bigint").alias("project_id"),
        uniform_money(row_hash(r, "payment.amount", seed), "50.00", "2500.00").alias("amount"),
        uniform_date(row_hash(r, "payment.date", seed), as_of).alias("payment_date"))


def generate_tables(spark, sizes=None, seed: int = 42, as_of=None, loader_skew: bool = False) -> dict:
    sizes = {**DEFAULT_SIZES, **(sizes or {})}
    return {
        "categories": gen_categories(spark),
        "client_accounts": gen_client_accounts(spark, sizes["client_accounts"], seed),
        "freelancers": gen_freelancers(spark, sizes["freelancers"], seed),
        "projects": gen_projects(spark, sizes["projects"], seed, as_of, sizes["client_accounts"],
                                 sizes["freelancers"]),
        "payments": gen_payments(spark, sizes["payments"], seed, as_of, sizes["projects"], loader_skew),
    }


def write_generated(spark, tables: dict, target: str) -> None:
    """Write the tables parents first."""
    for name in S.LOAD_ORDER:
        tables[name].write.mode("overwrite").parquet(table_path(target, name))


def generate_marketplace(spark, sizes=None, seed: int = 42, as_of=None, target=None,
                         loader_skew: bool = False) -> DataFrame:
    """Generate and store the five linked tables; one row per table with its stored row count."""
    target = target or fresh_dir(spark, "generated")
    write_generated(spark, generate_tables(spark, sizes, seed, as_of, loader_skew), target)
    parts = []
    for name in S.LOAD_ORDER:
        df = read_table(spark, target, name)
        paid = (df.agg(F.count_distinct("project_id")).first()[0] if (loader_skew and name == "payments") else None)
        parts.append((name, df.count(), paid))
    if loader_skew:
        return spark.createDataFrame(parts, "table_name string, row_count bigint, paid_projects bigint")
    return spark.createDataFrame([p[:2] for p in parts], "table_name string, row_count bigint")


def sizes_like(spark, root: str) -> dict:
    """Row counts of stored tables, to generate a synthetic twin at the same scale."""
    return {name: read_table(spark, root, name).count() for name in DEFAULT_SIZES}


def generate_marketplace_like(spark, root, seed: int = 42, as_of=None, target=None) -> DataFrame:
    """Generate a synthetic marketplace as large as the tables under ``root``."""
    return generate_marketplace(spark, sizes_like(spark, root), seed, as_of, target)


def generate_loader_skew_like(spark, root, seed: int = 42, as_of=None, target=None) -> DataFrame:
    """Benchmark tables as large as those under ``root``, payments only on each block's last 100 project ids."""
    return generate_marketplace(spark, sizes_like(spark, root), seed, as_of, target, loader_skew=True)


# Generators sized like stored tables: a synthetic twin at production scale.

def _count(spark, root: str, table: str) -> int:
    return read_table(spark, root, table).count()


def gen_uuid_keys_like(spark, root, seed: int = 42, tag: str = "freelancer") -> DataFrame:
    """One generated key per stored freelancer row."""
    return gen_uuid_keys(spark, _count(spark, root, "freelancers"), seed, tag)


def gen_money_like(spark, root, seed: int = 42, lo: str = "50.00", hi: str = "2500.00") -> DataFrame:
    """One generated amount per stored payment row."""
    return gen_money(spark, _count(spark, root, "payments"), seed, lo, hi)


def gen_dates_like(spark, root, seed: int = 42, as_of=None, days: int = 1095) -> DataFrame:
    """One generated date per stored payment row."""
    return gen_dates(spark, _count(spark, root, "payments"), seed, as_of, days)


def gen_text_like(spark, root, seed: int = 42, kind: str = "person") -> DataFrame:
    """One generated text per stored freelancer row."""
    return gen_text(spark, _count(spark, root, "freelancers"), seed, kind)


def gen_choice_like(spark, root, seed: int = 42, values=S.STATUSES) -> DataFrame:
    """One generated status per stored project row."""
    return gen_choice(spark, _count(spark, root, "projects"), seed, values)


def gen_parent_keys_like(spark, root, seed: int = 42) -> DataFrame:
    """One stored project drawn for each stored payment row."""
    return gen_parent_keys(spark, _count(spark, root, "payments"), read_table(spark, root, "projects"),
                           "project_id", seed)


def gen_client_accounts_like(spark, root, seed: int = 42) -> DataFrame:
    return gen_client_accounts(spark, _count(spark, root, "client_accounts"), seed)


def gen_freelancers_like(spark, root, seed: int = 42) -> DataFrame:
    return gen_freelancers(spark, _count(spark, root, "freelancers"), seed)


def gen_projects_like(spark, root, seed: int = 42, as_of=None) -> DataFrame:
    """One generated project per stored one, on clients, freelancers and categories that are stored."""
    drawn = gen_projects(spark, _count(spark, root, "projects"), seed, as_of)
    parents = (("client_accounts", "client_id", "client"), ("freelancers", "freelancer_id", "freelancer"),
               ("categories", "category_id", "category"))
    rows = drawn.drop(*(key for _, key, _ in parents))
    for table, key, tag in parents:
        draw = row_hash(F.col("project_id"), f"project.{tag}", seed)
        rows = draw_parent_keys(rows, draw, read_table(spark, root, table), key, key)
    return rows.select(*drawn.columns)


def gen_payments_like(spark, root, seed: int = 42, as_of=None) -> DataFrame:
    """One generated payment per stored one, on projects that are stored."""
    drawn = gen_payments(spark, _count(spark, root, "payments"), seed, as_of)
    draw = row_hash(F.col("payment_id"), "payment.project", seed)
    rows = draw_parent_keys(drawn.drop("project_id"), draw, read_table(spark, root, "projects"), "project_id", "project_id")
    return rows.select(*drawn.columns)


# ---------------------------------------------------------------- the same values in DuckDB SQL

def _h(row: str, tag: str, seed: int) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{seed}', '{tag}', CAST({row} AS VARCHAR))), 1, 15)) AS BIGINT)"


def _uuid_sql(row: str, tag: str, seed: int) -> str:
    d = f"md5(concat_ws(':', '{seed}', '{tag}', CAST({row} AS VARCHAR)))"
    return (f"concat(substr({d}, 1, 8), '-', substr({d}, 9, 4), '-4', substr({d}, 14, 3), '-', "
            f"substr('89ab', CAST(('0x' || substr({d}, 17, 1)) AS INTEGER) % 4 + 1, 1), substr({d}, 18, 3), "
            f"'-', substr({d}, 21, 12))")


def _money_sql(h: str, lo: str, hi: str) -> str:
    lo_c, hi_c = int(round(float(lo) * 100)), int(round(float(hi) * 100))
    return f"CAST(({lo_c} + {h} % {hi_c - lo_c + 1}) / 100.0 AS DECIMAL(10,2))"


def _date_sql(h: str, days: int = 1095) -> str:
    return f"CAST(current_date - CAST({h} % {days + 1} AS INTEGER) AS DATE)"


def _choice_sql(h: str, values) -> str:
    items = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"[{items}][{h} % {len(values)} + 1]"


def _text_sql(row: str, kind: str, seed: int) -> str:
    from gigledger.functions import synth as Y

    def pick(values, part):
        return _choice_sql(_h(row, f"{kind}.{part}", seed), values)

    if kind == "company":
        value = f"concat_ws(' ', {pick(Y.COMPANY_STEMS, 'stem')}, {pick(Y.COMPANY_SUFFIXES, 'suffix')})"
    elif kind == "country":
        value = pick(Y.COUNTRIES, "name")
    elif kind == "email":
        value = (f"lower({pick(Y.FIRST_NAMES, 'first')}) || '.' || CAST({_h(row, 'email.n', seed)} % 10000 AS VARCHAR)"
                 f" || '@' || {pick(Y.MAIL_DOMAINS, 'domain')}")
    elif kind == "person":
        value = f"concat_ws(' ', {pick(Y.FIRST_NAMES, 'first')}, {pick(Y.LAST_NAMES, 'last')})"
    else:
        value = (f"concat_ws(' ', {pick(Y.PHRASE_VERBS, 'verb')}, {pick(Y.PHRASE_ADJECTIVES, 'adj')}, "
                 f"{pick(Y.PHRASE_NOUNS, 'noun')})")
    return f"substr({value}, 1, {50 if kind == 'country' else 100})"


def _rows_sql(table: str, start: int = 0) -> str:
    return (f"(SELECT unnest(range({start}, (SELECT COUNT(*) FROM {table}) + {start})) AS row_number) r")


GEN_UUID_KEYS_SQL = f"SELECT row_number, {_uuid_sql('row_number', 'freelancer', 42)} AS uuid FROM {_rows_sql('freelancers')}"

GEN_MONEY_SQL = (f"SELECT row_number, {_money_sql(_h('row_number', 'money', 42), '50.00', '2500.00')} AS amount "
                 f"FROM {_rows_sql('payments')}")

GEN_DATES_SQL = f"SELECT row_number, {_date_sql(_h('row_number', 'date', 42))} AS value FROM {_rows_sql('payments')}"

GEN_CHOICE_SQL = (f"SELECT row_number, {_choice_sql(_h('row_number', 'choice', 42), S.STATUSES)} AS value "
                  f"FROM {_rows_sql('projects')}")

GEN_TEXT_SQL = f"SELECT row_number, {_text_sql('row_number', 'person', 42)} AS value FROM {_rows_sql('freelancers')}"

GEN_PARENT_KEYS_SQL = f"""
    WITH keys AS (SELECT project_id AS parent_key, ROW_NUMBER() OVER (ORDER BY project_id) - 1 AS idx
                  FROM (SELECT DISTINCT project_id FROM projects WHERE project_id IS NOT NULL)),
    draws AS (SELECT row_number, {_h('row_number', 'parent.project_id', 42)} % (SELECT COUNT(*) FROM keys) AS idx
              FROM {_rows_sql('payments')})
    SELECT draws.row_number, keys.parent_key FROM draws JOIN keys ON draws.idx = keys.idx
"""

GEN_CLIENT_ACCOUNTS_SQL = f"""
    SELECT {_uuid_sql('row_number', 'client', 42)} AS client_id, {_text_sql('row_number', 'company', 42)} AS client_name,
           {_text_sql('row_number', 'country', 42)} AS country, {_text_sql('row_number', 'email', 42)} AS email
    FROM {_rows_sql('client_accounts')}
"""

GEN_FREELANCERS_SQL = f"""
    SELECT {_uuid_sql('row_number', 'freelancer', 42)} AS freelancer_id,
           {_text_sql('row_number', 'person', 42)} AS freelancer_name,
           {_text_sql('row_number', 'email', 43)} AS email,
           {_money_sql(_h('row_number', 'hourly_rate', 42), '10.00', '100.00')} AS hourly_rate
    FROM {_rows_sql('freelancers')}
"""

def _keys_sql(table: str, key: str) -> str:
    return (f"(SELECT {key}, ROW_NUMBER() OVER (ORDER BY {key}) - 1 AS i, COUNT(*) OVER () AS n "
            f"FROM (SELECT DISTINCT {key} FROM {table} WHERE {key} IS NOT NULL))")


GEN_PROJECTS_SQL = f"""
    SELECT row_number AS project_id, c.client_id, f.freelancer_id, k.category_id,
           {_text_sql('row_number', 'phrase', 42)} AS title,
           {_choice_sql(_h('row_number', 'project.status', 42), S.STATUSES)} AS status,
           {_money_sql(_h('row_number', 'project.budget', 42), '200.00', '5000.00')} AS budget,
           {_date_sql(_h('row_number', 'project.start', 42))} AS start_date
    FROM {_rows_sql('projects', 1)}
    JOIN {_keys_sql('client_accounts', 'client_id')} c ON c.i = {_h('row_number', 'project.client', 42)} % c.n
    JOIN {_keys_sql('freelancers', 'freelancer_id')} f ON f.i = {_h('row_number', 'project.freelancer', 42)} % f.n
    JOIN {_keys_sql('categories', 'category_id')} k ON k.i = {_h('row_number', 'project.category', 42)} % k.n
"""

GEN_PAYMENTS_SQL = f"""
    SELECT row_number AS payment_id, p.project_id,
           {_money_sql(_h('row_number', 'payment.amount', 42), '50.00', '2500.00')} AS amount,
           {_date_sql(_h('row_number', 'payment.date', 42))} AS payment_date
    FROM {_rows_sql('payments', 1)}
    JOIN {_keys_sql('projects', 'project_id')} p ON p.i = {_h('row_number', 'payment.project', 42)} % p.n
"""

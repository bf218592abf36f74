import re

from pyspark.sql import functions as F

from gigledger import schema as S
from gigledger.functions.synth import row_hash
from gigledger.operators import integrity
from gigledger.plans import generate as G

AS_OF = "2026-06-30"


def test_hash_test_vector(spark):
    assert spark.range(7, 8).select(row_hash(F.col("id"), "x", 42)).first()[0] == 441336224261090581


def test_generated_tables_meet_every_rule(spark):
    sizes = {"client_accounts": 2000, "freelancers": 3000, "projects": 6000, "payments": 12000}
    db = G.generate_tables(spark, sizes, seed=5, as_of=AS_OF)
    assert all(r.violations == 0 for r in integrity.violation_summary(db).collect())
    assert {t: db[t].count() for t in sizes} == sizes
    pay = db["payments"].agg(F.min("amount"), F.max("amount"), F.min("payment_date"), F.max("payment_date"),
                             F.count_distinct("project_id")).first()
    assert str(pay[0]) >= "50.00" and float(pay[1]) <= 2500 and str(pay[2]) >= "2023-07-01" and str(pay[3]) <= AS_OF
    assert pay[4] > 1000
    assert db["freelancers"].groupBy("freelancer_name").count().where("count > 1").count() > 0
    rate = db["freelancers"].agg(F.min("hourly_rate"), F.max("hourly_rate")).first()
    assert float(rate[0]) >= 10 and float(rate[1]) <= 100
    assert {r.status for r in db["projects"].select("status").distinct().collect()} == set(S.STATUSES)


def test_same_seed_same_rows_on_any_partitioning(spark):
    a = G.gen_projects(spark, 3000, seed=9, as_of=AS_OF, clients=50, freelancers=70).repartition(7)
    b = G.gen_projects(spark, 3000, seed=9, as_of=AS_OF, clients=50, freelancers=70).coalesce(1)
    c = G.gen_projects(spark, 3000, seed=10, as_of=AS_OF, clients=50, freelancers=70)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_uuid_keys_are_distinct_version_4(spark):
    keys = [r.uuid for r in G.gen_uuid_keys(spark, 5000, 1, "t").collect()]
    assert len(set(keys)) == 5000
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", k) for k in keys)


def test_money_bounds_and_mean(spark):
    amounts = [float(r.amount) for r in G.gen_money(spark, 20000, 3, "0.00", "1.00").collect()]
    assert min(amounts) == 0.0 and max(amounts) == 1.0
    assert abs(sum(amounts) / len(amounts) - 0.5) < 0.02


def test_dates_cover_the_inclusive_span(spark):
    vals = G.gen_dates(spark, 20000, 3, AS_OF, days=10).agg(F.min("value"), F.max("value"),
                                                           F.count_distinct("value")).first()
    assert (str(vals[0]), str(vals[1]), vals[2]) == ("2026-06-20", AS_OF, 11)


def test_choice_and_text(spark):
    shares = {r.value: r["count"] for r in G.gen_choice(spark, 20000, 1, ["a", "b ", "C"]).groupBy("value").count().collect()}
    assert set(shares) == {"a", "b ", "C"} and all(abs(v / 20000 - 1 / 3) < 0.02 for v in shares.values())
    for kind in ("company", "country", "email", "person", "phrase"):
        vals = [r.value for r in G.gen_text(spark, 500, 1, kind).collect()]
        assert all(v and len(v) <= (50 if kind == "country" else 100) for v in vals)
        if kind == "email":
            assert all(v.count("@") == 1 and "." in v.split("@")[1] for v in vals)


def test_parent_keys_are_uniform_over_existing_parents(spark):
    parent = spark.createDataFrame([(k,) for k in (3, 8, 21, 40)], "project_id bigint")
    draws = G.gen_parent_keys(spark, 20000, parent.repartition(3), "project_id", 4)
    shares = {r.parent_key: r["count"] for r in draws.groupBy("parent_key").count().collect()}
    assert set(shares) == {3, 8, 21, 40} and all(abs(v / 20000 - 0.25) < 0.02 for v in shares.values())
    again = G.gen_parent_keys(spark, 20000, parent.coalesce(1), "project_id", 4)
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, again.collect()))


def test_loader_skew_pays_the_last_hundred_of_each_block(spark):
    pay = G.gen_payments(spark, 50000, 2, AS_OF, projects=50000, loader_skew=True)
    ids = pay.select("project_id").distinct().collect()
    assert len(ids) == 1000 and all(r.project_id % 5000 in set(range(4901, 5000)) | {0} for r in ids)


import pytest


@pytest.mark.parametrize("job,sql", [
    (G.gen_payments_like, G.GEN_PAYMENTS_SQL), (G.gen_projects_like, G.GEN_PROJECTS_SQL),
    (G.gen_freelancers_like, G.GEN_FREELANCERS_SQL), (G.gen_client_accounts_like, G.GEN_CLIENT_ACCOUNTS_SQL),
    (G.gen_parent_keys_like, G.GEN_PARENT_KEYS_SQL), (G.gen_text_like, G.GEN_TEXT_SQL),
])
def test_generators_match_reference_sql(spark, data_dir, job, sql):
    from collections import Counter

    import duckdb

    root = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ("payments", "projects", "freelancers", "client_accounts", "categories"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    assert Counter(map(tuple, job(spark, root).collect())) == Counter(con.execute(sql).fetchall())

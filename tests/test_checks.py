import datetime as dt

import pytest
from pyspark.sql import functions as F

from market_rows import d, m, make_db, raw, uid
from gigledger import schema as S
from gigledger.operators import integrity as I
from gigledger.plans import validation as V


def clean_db(spark, **changes):
    """A small made-up marketplace that meets every rule, with optional replaced tables."""
    rows = {
        "freelancers": [(uid(1), "Ann", "a@mail.test", m("20.00")), (uid(2), "Ann", "a@mail.test", m("30.00"))],
        "projects": [(1, uid(100), uid(1), 1, "Site", "Completed", m("500.00"), d("2024-01-01")),
                     (2, None, uid(2), None, "", "In Progress", m("700.00"), d("2024-02-01"))],
        "payments": [(1, 1, m("100.00"), d("2024-03-01")), (2, None, m("-5.00"), d("2024-03-02"))],
        "clients": [(uid(100), "Client Co", "Ukraine", "c@mail.test")],
    }
    rows.update(changes)
    return make_db(spark, rows["freelancers"], rows["projects"], rows["payments"], rows["clients"])


def total_violations(db):
    return sum(r["violations"] for r in I.violation_summary(db).collect())


def test_clean_tables_have_no_violations(spark):
    db = clean_db(spark)
    assert total_violations(db) == 0
    assert I.primary_key_violations(db).count() == 0


def test_repeated_and_null_keys(spark):
    pays = [(1, 1, m("1.00"), d("2024-01-01")), (1, 1, m("1.00"), d("2024-01-01")),
            (None, 1, m("2.00"), d("2024-01-01"))]
    db = clean_db(spark, payments=pays)
    got = {(r.table_name, r.key_value): (r.occurrences, r.problem) for r in I.primary_key_violations(db).collect()}
    assert got == {("payments", "1"): (2, "repeated"), ("payments", None): (1, "null")}
    stored = {"payments": db["payments"].limit(0).unionByName(
        db["payments"].sparkSession.createDataFrame([(1, None, m("1.00"), d("2020-01-01"))], raw(S.PAYMENTS)))}
    again = I.primary_key_violations(clean_db(spark), stored).collect()
    assert [(r.table_name, r.key_value, r.occurrences) for r in again] == [("payments", "1", 2)]


def test_uuid_case_is_one_key(spark):
    fl = [(uid(1), "Ann", "a@mail.test", m("20.00")), (uid(1).upper(), "Ann B", "b@mail.test", m("20.00"))]
    got = I.primary_key_violations(clean_db(spark, freelancers=fl)).collect()
    assert [(r.key_value, r.occurrences) for r in got] == [(uid(1), 2)]


def test_foreign_keys(spark):
    pays = [(1, 999, m("1.00"), d("2024-01-01")), (2, None, m("1.00"), d("2024-01-01"))]
    projects = [(1, uid(100).upper(), uid(1), 1, "Site", "Completed", m("500.00"), d("2024-01-01")),
                (2, "not-a-uuid", uid(2), 42, "Site", "Completed", m("500.00"), d("2024-01-01"))]
    got = {(r.child_table, r.child_column, r.value): r.rows
           for r in I.foreign_key_violations(clean_db(spark, payments=pays, projects=projects)).collect()}
    assert got == {("payments", "project_id", "999"): 1, ("projects", "client_id", "not-a-uuid"): 1,
                   ("projects", "category_id", "42"): 1}


def test_not_null_domain_length_uuid(spark):
    projects = [(1, None, uid(1), 1, "x" * 101, "Cancelled", m("500.00"), d("2024-01-01")),
                (2, None, uid(2), 1, "Ж" * 100, "completed", m("500.00"), d("2024-01-01")),
                (3, None, "{" + uid(3) + "}", 1, "y" * 100 + "   ", None, m("500.00"), d("2024-01-01")),
                (4, None, uid(1).upper(), 1, "", "In Progress", m("500.00"), d("2024-01-01"))]
    pays = [(1, 1, None, d("2024-01-01"))]
    db = clean_db(spark, projects=projects, payments=pays)
    nn = {(r.table_name, r.column_name): r.null_rows for r in I.not_null_violations(db).collect()}
    assert nn == {("projects", "status"): 1, ("payments", "amount"): 1}
    dom = {r.status: r.rows for r in I.status_violations(db["projects"]).collect()}
    assert dom == {"Cancelled": 1, "completed": 1}
    ln = [(r.table_name, r.column_name, r.violating_rows, r.max_length) for r in I.length_violations(db).collect()]
    assert ln == [("projects", "title", 1, 101)]
    bad = [(r.column_name, r.value) for r in I.uuid_violations(db).collect()]
    assert bad == [("freelancer_id", "{" + uid(3) + "}")]


def test_quarantine_reasons_are_sorted_and_complete(spark):
    projects = [(1, None, uid(1), 1, "Site", "Completed", m("500.00"), d("2024-01-01")),
                (2, "n/a", uid(2), 99, "x" * 101, "completed", m("500.00"), d("2024-01-01")),
                (2, None, None, None, None, "In Progress", m("500.00"), d("2024-01-01"))]
    got = sorted((r.project_id, r.reasons) for r in V.project_reasons(clean_db(spark, projects=projects)).collect())
    assert got == [(1, ""), (2, "foreign_key,key,length,status,uuid"), (2, "key,not_null")]


def test_projects_stay_in_place_when_few_are_broken(spark):
    """What is joined is small, however many clients and freelancers there are."""
    plan = V.project_reasons(clean_db(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_first_delivery_and_counts(spark):
    t = dt.datetime
    feed = spark.createDataFrame([
        (1, 5, "10.00", "2024-01-01", t(2024, 1, 3)),
        (1, 5, "10.00", "2024-01-01", t(2024, 1, 1)),
        (2, 6, "3.00", "2024-01-02", t(2024, 1, 2)),
    ], raw(S.PAYMENT_FEED))
    got = {r.event_id: (r.received_at, r.deliveries, r.last_received_at)
           for r in V.first_deliveries(feed).collect()}
    assert got == {1: (t(2024, 1, 1), 2, t(2024, 1, 3)), 2: (t(2024, 1, 2), 1, t(2024, 1, 2))}


def test_payment_versions(spark):
    pays = [(1, 1, m("1.00"), d("2024-01-01")), (1, 1, m("1.00"), d("2024-01-01")),
            (2, 1, m("1.00"), d("2024-01-01")), (2, 1, m("9.00"), d("2024-01-01"))]
    got = sorted((r.payment_id, str(r.amount), r.status) for r in
                 V.payment_versions(spark.createDataFrame(pays, raw(S.PAYMENTS))).collect())
    assert got == [(1, "1.00", "kept"), (2, "1.00", "conflict"), (2, "9.00", "conflict")]


def test_category_names_map_to_smallest_id(spark, tmp_path):
    cats = [(1, "SEO"), (2, "Copywriting"), (8, "SEO"), (9, "seo")]
    projects = [(i, None, uid(1), c, "t", "Completed", m("1.00"), d("2024-01-01"))
                for i, c in enumerate([1, 8, 8, 9, None, 2])]
    db = make_db(spark, projects=projects, categories=cats)
    got = sorted(tuple(r) for r in V.dedupe_category_names(spark, db=db, target=str(tmp_path)).collect())
    assert got == [(1, "SEO", 1, False, 1), (2, "Copywriting", 2, False, 1), (8, "SEO", 1, True, 2),
                   (9, "seo", 9, False, 1)]
    stored = spark.read.parquet(f"{tmp_path}/projects.parquet")
    assert sorted(r.category_id or 0 for r in stored.collect()) == [0, 1, 1, 1, 2, 9]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (V.check_primary_key, V.CHECK_PRIMARY_KEY_SQL), (V.check_foreign_key, V.CHECK_FOREIGN_KEY_SQL),
    (V.check_not_null, V.CHECK_NOT_NULL_SQL), (V.check_length, V.CHECK_LENGTH_SQL),
    (V.check_uuid, V.CHECK_UUID_SQL), (V.dedupe_payment_feed, V.DEDUPE_PAYMENT_FEED_SQL),
])
def test_checks_match_reference_sql(spark, data_dir, job, sql, folder):
    import os
    from collections import Counter

    import duckdb

    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("payments", "projects", "freelancers", "categories", "client_accounts", "payment_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")

    def naive(v):
        return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v

    want = Counter(tuple(naive(v) for v in r) for r in con.execute(sql).fetchall())
    assert Counter(tuple(r) for r in job(spark, root).collect()) == want


def test_uuid_with_a_final_newline_is_malformed(spark):
    from gigledger.functions.keys import is_valid_uuid

    df = spark.createDataFrame([(uid(1),), (uid(1) + "\n",)], "id string")
    assert [r[0] for r in df.select(is_valid_uuid(df.id)).collect()] == [True, False]

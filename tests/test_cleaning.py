"""Loads that set rows aside, and tables as text, on made-up rows."""

import os
from collections import Counter

import duckdb
import pytest
from market_rows import d, m, make_db, uid
from pyspark.sql import functions as F

from gigledger import schema as S
from gigledger.plans import cleaning, imports, validation
from gigledger.session import scratch_root
from gigledger.sources import text_tables
from gigledger.sources.tables import read_marketplace


def raw_tables(spark):
    clients = [(uid(1).upper(), "A", "UA", "a"), (uid(1), "A", "UA", "a"), (uid(2), "B", "UA", "x"), (uid(2), "B", "PL", "x"),
               (uid(3), "C", None, "x"), (uid(4), "D", "UA", "x"), ("n/a", "E", "UA", "x")]
    freelancers = [(uid(10), "F", "x", m("10.00")), (uid(11), "G" * 101, "x", m("10.00")), (uid(12), "H" + " " * 200, "x", m("10.00"))]

    def project(k, client=1, freelancer=10, category=1, status="Completed", title="made up"):
        return (k, client and uid(client), freelancer and uid(freelancer).upper(), category, title, status, m("1.00"), d("2024-01-01"))

    projects = [project(1), project(2, client=2), project(3, client=3, freelancer=11), project(4, client=None, freelancer=None, category=None),
                project(5, status="completed"), project(6, freelancer=12), project(7, category=99), project(8), project(8, title="other"), project(None)]
    payments = [(k, p, m("1.00"), d("2024-01-01")) for k, p in enumerate([1, 2, 3, 4, 5, 6, 7, 8, None, 77], 1)]
    payments += payments[:3] + [(20, 1, None, d("2024-01-01")), (21, 1, m("2.00"), None), (22, 1, m("2.00"), d("2024-01-01")), (22, 1, m("3.00"), d("2024-01-01")), (None, 1, m("2.00"), d("2024-01-01"))]
    return make_db(spark, freelancers, projects, payments, clients, [(1, "Web"), (2, None), (3, "Text"), (3, "Text")])


def test_rejection_passes_from_parents_to_children(spark, tmp_path):
    got = {r.table_name: tuple(r)[1:] for r in cleaning.clean_marketplace_load(spark, db=raw_tables(spark), target=str(tmp_path)).collect()}
    assert got == {"categories": (4, 1, 1, 2), "client_accounts": (7, 1, 4, 2), "freelancers": (3, 0, 1, 2), "projects": (10, 0, 7, 3), "payments": (18, 3, 11, 4)}
    stored = read_marketplace(spark, str(tmp_path))
    assert sorted(r.project_id for r in stored["projects"].collect()) == [1, 4, 6]
    assert sorted(r.payment_id for r in stored["payments"].collect()) == [1, 4, 6, 9]
    aside = {r.project_id: r.problems for r in spark.read.parquet(f"{tmp_path}/quarantine/projects.parquet").collect()}
    assert aside[3] == ["foreign_key:client_id", "foreign_key:freelancer_id"] and aside[5] == ["domain:status"] and aside[8] == ["primary_key:project_id"]
    assert aside[None] == ["primary_key:project_id"] and aside[2] == ["foreign_key:client_id"] and aside[7] == ["foreign_key:category_id"]
    assert all(r.violations == 0 for r in validation.validate_marketplace(spark, db=stored).collect())
    again = cleaning.clean_marketplace_load(spark, str(tmp_path), target=str(tmp_path / "again")).collect()
    assert all(r.repeats == r.rejected == 0 and r.stored == got[r.table_name][3] for r in again)


def test_rows_stay_in_place_when_few_are_broken(spark, tmp_path):
    """Parents here are too large to go to the rows; references without a parent are not."""
    db = make_db(spark, [(uid(k), "made up", "x", m("1.00")) for k in range(3000)], [(1, uid(1), uid(1), 1, "t", "Completed", m("1.00"), d("2024-01-01"))],
                 clients=[(uid(k), "made up", "x", "x") for k in range(3000)])
    for table in ("categories", "client_accounts", "freelancers"):
        db[table].write.parquet(f"{tmp_path}/{table}.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, 8000)
    try:
        rows = db["projects"].withColumn("copies", F.lit(1))
        plan = cleaning.judge_rows(rows, "projects", str(tmp_path), str(tmp_path / "scratch"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_cleaned_rows_are_counted_as_they_are_stored(spark, tmp_path):
    """Tables are not read again for the report, and those without rows or broken rows get an empty quarantine table."""
    db = make_db(spark, payments=[(1, None, m("1.00"), d("2024-01-01"))] * 2 + [(2, 5, m("1.00"), d("2024-01-01"))], categories=[(1, "made up")])
    found = cleaning.clean_marketplace_load(spark, db=db, target=str(tmp_path))
    assert "Relation" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("categories", 1, 0, 0, 1), ("payments", 3, 1, 1, 1), *((t, 0, 0, 0, 0) for t in S.LOAD_ORDER[1:4])}
    aside = {t: spark.read.parquet(f"{tmp_path}/quarantine/{t}.parquet") for t in S.LOAD_ORDER}
    assert {t: [r.problems for r in rows.collect()] for t, rows in aside.items()} == {t: [["foreign_key:project_id"]] * (t == "payments") for t in S.LOAD_ORDER}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_cleaned_counts_match_reference_sql(spark, data_dir, tables):
    con = duckdb.connect()
    for name in S.LOAD_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{tables}/{name}.parquet'")
    got = cleaning.clean_marketplace_load(spark, f"{data_dir}/{tables}")
    want = con.execute(cleaning.CLEAN_MARKETPLACE_LOAD_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


# Made up to hold every sign that text files use themselves.
HARD_TEXTS = [None, "", "\\N", "\\", "\\\\n", "a\tb", "line\nbreak\r\n", '"quoted", and \'so\'', " outer ", "\\t\\\t", "тест 𝒳", "N", "\\\\", "end\\"]


def test_texts_come_back_exactly(spark, tmp_path):
    rows = [(k, t, HARD_TEXTS[-k - 1]) for k, t in enumerate(HARD_TEXTS)]
    text_tables.write_text(spark.createDataFrame(rows, "k long, a string, b string"), str(tmp_path / "t"))
    got = text_tables.read_text(spark, str(tmp_path / "t"), ["k", "a", "b"]).collect()
    assert {(int(r.k), r.a, r.b) for r in got} == set(rows)
    assert {r.fields for r in got} == {3}


def test_misfits_are_set_aside_with_their_text(spark, tmp_path):
    exports, target = tmp_path / "exports", str(tmp_path / "target")
    (exports / "categories").mkdir(parents=True)
    (exports / "categories" / "a.txt").write_text("1\tWeb\n+2\t\n3.0\tText\n99999999999999999999\tX\n\\N\t\\N\n7\n8\ta\tb\n 9\tY\n")
    db = raw_tables(spark)
    for table in S.LOAD_ORDER[1:]:
        text_tables.write_text(db[table], str(exports / table))
    found = imports.import_marketplace_text(spark, str(exports), target)
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in found.collect()}
    assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString(), "values were converted again for the report"
    assert report["categories", "category_id"] == (5, 3, m("3.00"))
    assert report["categories", "category_name"] == (5, 0, m("9.00"))
    assert report["payments", "amount"] == (17, 0, m("22.00"))
    assert report["projects", "start_date"] == (10, 0, m("197230.00"))
    assert len(report) == sum(len(S.SCHEMAS[t].fields) for t in S.LOAD_ORDER)
    stored = read_marketplace(spark, target)
    assert {tuple(r) for r in stored["categories"].collect()} == {(1, "Web"), (2, ""), (None, None)}
    aside = {r.line: r.misfits for r in spark.read.parquet(f"{target}/quarantine/categories.parquet").collect()}
    assert aside == {"3.0\tText": ["category_id"], "99999999999999999999\tX": ["category_id"], "7": ["fields"], "8\ta\tb": ["fields"], " 9\tY": ["category_id"]}
    for table in S.LOAD_ORDER[1:]:
        assert Counter(map(tuple, stored[table].collect())) == Counter(map(tuple, db[table].collect()))


def test_import_stores_rows_once(spark, tmp_path):
    """The report is added up on the way; no copy of the rows is kept for it or for the misfits."""
    exports = tmp_path / "exports"
    for table, rows in make_db(spark, categories=[(1, "made up")]).items():
        text_tables.write_text(rows, str(exports / table))
    # A misfit that only a line with too many fields has.
    (exports / "categories" / "more.txt").write_text("x\tmade up\tmore\n2\tmade up\n")
    before = set(os.listdir(scratch_root(spark)))
    found = imports.import_marketplace_text(spark, str(exports), str(tmp_path / "target"))
    assert set(os.listdir(scratch_root(spark))) == before
    assert "Relation" not in found._jdf.queryExecution().optimizedPlan().toString()
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in found.collect()}
    assert report["categories", "category_id"] == (2, 0, m("3.00"))
    assert report["payments", "amount"] == report["freelancers", "email"] == (0, 0, None)
    aside = {t: spark.read.parquet(f"{tmp_path}/target/quarantine/{t}.parquet").collect() for t in S.LOAD_ORDER}
    assert [tuple(r) for r in aside.pop("categories")] == [("x\tmade up\tmore", "x", "made up", ["fields", "category_id"])]
    assert not any(aside.values())

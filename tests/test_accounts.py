"""Outstanding balances and suspected double payments on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from market_rows import d, m, make_db, uid

from gigledger.plans import accounts


def project(pid, client, budget, status="Completed"):
    return (pid, client, None, 1, "made up", status, m(budget), d("2024-01-01"))


def test_balances_keep_debts_and_overpayments_apart(spark):
    clients = [(uid(1).upper(), "\tAcme ", "x", "a"), (uid(1), "Acme", "x", "b"), (uid(2), "One", "x", "a"), (uid(2), "Two", "x", "a")]
    projects = [project(1, uid(1), "500.00"), project(2, f" {uid(1).upper()}\t", "300.00"), project(3, uid(2), "200.00"),
                project(4, None, "250.00"), project(5, "n/a", "210.00"), project(6, uid(1), "999.00", "In Progress")]
    day = d("2024-02-01")
    payments = [(1, 1, m("100.00"), day), (1, 1, m("100.00"), day), (2, 1, m("-20.00"), None), (3, 2, m("350.00"), day),
                (4, 3, None, day), (5, None, m("70.00"), day), (6, 99, m("70.00"), day), (7, 6, m("5.00"), day)]
    got = accounts.client_outstanding_balances(spark, db=make_db(spark, projects=projects, payments=payments, clients=clients))
    assert {tuple(r) for r in got.collect()} == {
        (uid(1), "Acme", 2, 0, m("800.00"), m("430.00"), m("420.00"), m("50.00")),
        (uid(2), None, 1, 0, m("200.00"), m("0.00"), m("200.00"), m("0.00")),
        (None, None, 1, 1, m("250.00"), m("0.00"), m("250.00"), m("0.00")),
        ("n/a", None, 1, 1, m("210.00"), m("0.00"), m("210.00"), m("0.00"))}


def test_double_payments_name_the_one_directly_before(spark):
    def pay(pid, day, amount="10.00", project=1):
        return (pid, project, amount and m(amount), day and d(day))

    payments = [pay(5, "2024-01-01"), pay(3, "2024-01-01"), pay(4, "2024-01-01"), pay(4, "2024-01-01"), pay(1, "2024-01-08"),
                pay(2, "2024-01-16"), pay(6, "2024-01-17", "10.01"), pay(7, "2024-01-17", project=2), pay(8, None), pay(9, "2024-01-16", None),
                pay(10, "2024-01-16", project=None), pay(11, "2024-01-16", "-5.00"), pay(12, "2024-01-16", "-5.00")]
    db = make_db(spark, payments=payments)
    found = lambda days: {(r.payment_id, r.earlier_payment_id, r.days_apart)
                          for r in accounts.suspected_double_payments(spark, days=days, db=db).collect()}
    assert found(7) == {(4, 3, 0), (5, 4, 0), (1, 5, 7)}
    assert found(8) == found(7) | {(2, 1, 8)}
    assert found(0) == {(4, 3, 0), (5, 4, 0)}


def year_before(day):
    return day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def test_statements_match_a_row_by_row_sum(spark, monkeypatch):
    """One freelancer holds half of all payments, many of them on one day."""
    monkeypatch.setattr(accounts, "IDS_OF_RANGE", 7)
    monkeypatch.setattr(accounts, "BUSY_LINES", 100)
    rng = random.Random(1)
    freelancers = [(uid(k).upper() if k == 2 else uid(k), "made up", "x", m("10.00")) for k in range(1, 6)]
    owners = {p: 1 if p % 2 else rng.choice([2, 3, 4, 5, 99, None]) for p in range(1, 21)}
    projects = [(p, None, f and uid(f), 1, "made up", "In Progress", m("1.00"), d("2024-01-01")) for p, f in owners.items()]
    days = [dt.date(2023, 2, 27) + dt.timedelta(days=rng.randrange(800)) for _ in range(60)] + [d("2024-02-29"), d("2023-02-28"), d("2023-03-01")] * 15
    payments = [(k, rng.choice([*owners, None, 77]) if k % 2 else 1, rng.choice([None, m("-5.00"), m("12.34"), m("2500.00")]), rng.choice([*days, None]))
                for k in rng.sample(range(-50, 900), 600)]
    want, by_owner = set(), defaultdict(list)
    for k, p, amount, day in payments:
        owner = owners.get(p)
        if day and owner and owner != 99:
            by_owner[uid(owner)].append((day, k, p, amount))
    for owner, own in by_owner.items():
        own.sort(key=lambda x: x[:2])
        for n, (day, k, p, amount) in enumerate(own, 1):
            total = lambda since: sum((x[3] or 0 for x in own[:n] if x[0] >= since), m("0.00"))
            want.add((owner, n, k, p, day, amount, total(dt.date.min), total(year_before(day))))
    got = accounts.freelancer_statements(spark, db=make_db(spark, freelancers, projects, payments + payments[:80]))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) > 400 and set(rows) == want


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_most_freelancers_move_once(spark):
    """Only the part for busy freelancers may move lines and their sums again and again."""
    lines = spark.createDataFrame([(uid(1), 1, 1, d("2024-01-01"), m("1.00"))],
                                  "freelancer_id string, payment_id long, project_id long, payment_date date, amount decimal(10,2)")
    assert plan(accounts._statements_at_once(lines, 12)).count("Exchange") == 1


def test_payments_are_not_held_where_they_are_read(spark):
    """Telling copies apart before they are sorted would need memory for a whole file."""
    assert "Aggregate" not in plan(accounts.suspected_double_payments(spark, db=make_db(spark)))


def test_cube_multiplies_only_sums_of_clients(spark):
    assert "Expand" not in plan(accounts.marketplace_spend_cube(spark, db=make_db(spark)))


def test_every_combination_of_the_cube_has_all_payments(spark):
    clients = [(uid(1), "A", "UA", "x"), (uid(1).upper(), "A", "UA", "y"), (uid(2), "B", "UA", "x"), (uid(2), "B", None, "x"), (uid(3), "C", "PL", "x")]
    projects = [(1, uid(1), None, 1, "t", "x", m("1.00"), None), (2, uid(2), None, 2, "t", "x", m("1.00"), None), (3, uid(3), None, None, "t", "x", m("1.00"), None),
                (4, uid(9), None, 3, "t", "x", m("1.00"), None)]
    payments = [(1, 1, m("10.00"), d("2024-01-31")), (1, 1, m("10.00"), d("2024-01-31")), (2, 2, m("5.00"), d("2024-01-01")), (3, 3, None, d("2024-02-01")),
                (4, 4, m("1.00"), None), (5, None, m("2.00"), d("2024-02-02")), (6, 1, m("-3.00"), d("2024-02-02"))]
    categories = [(1, "Web"), (2, "Web"), (3, "Text")]
    rows = accounts.marketplace_spend_cube(spark, db=make_db(spark, (), projects, payments, clients, categories)).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(found) == len(rows)
    assert found[False, False, False, None, None, None] == (6, m("15.00"), 3)
    assert found[True, False, False, "UA", None, None] == (2, m("7.00"), 1)
    assert found[True, False, False, None, None, None] == (3, m("8.00"), 1)
    assert found[True, False, False, "PL", None, None] == (1, None, 1)
    assert found[False, True, False, None, "Web", None] == (3, m("12.00"), 2)
    assert found[True, True, True, "UA", "Web", d("2024-01-01")] == (1, m("10.00"), 1)
    for subset in {r[:3] for r in found}:
        assert sum(n for key, (n, *_) in found.items() if key[:3] == subset) == 6
    assert len({r[:3] for r in found}) == 8


def test_retention_has_every_month_since_the_first_payment(spark):
    clients = [(uid(1).upper(), "A", "x", "a"), (uid(2), "B", "x", "a"), (uid(3), "C", "x", "a"), (uid(3), "C", "x", "b")]
    projects = [project(1, f" {uid(1)}", "1.00"), project(2, uid(2), "1.00"), project(3, uid(3), "1.00"), project(4, uid(9), "1.00"), project(5, None, "1.00")]
    payments = [(1, 1, m("5.00"), d("2023-12-31")), (1, 1, m("5.00"), d("2023-12-31")), (2, 2, None, d("2023-12-01")), (3, 1, m("7.00"), d("2024-02-29")),
                (4, 1, m("1.00"), d("2024-02-01")), (5, 3, m("-2.00"), d("2024-02-10")), (6, 3, m("9.00"), None), (7, 4, m("9.00"), d("2024-05-01")),
                (8, 5, m("9.00"), d("2024-05-01")), (9, None, m("9.00"), d("2024-05-01"))]
    got = accounts.client_retention(spark, db=make_db(spark, projects=projects, payments=payments, clients=clients)).collect()
    assert sorted(map(tuple, got)) == [
        (d("2023-12-01"), 0, 2, 2, m("5.00")), (d("2023-12-01"), 1, 2, 0, m("0.00")), (d("2023-12-01"), 2, 2, 1, m("8.00")),
        (d("2024-02-01"), 0, 1, 1, m("-2.00"))]
    assert accounts.client_retention(spark, db=make_db(spark)).collect() == []


@pytest.mark.parametrize("job,sql", [
    (accounts.client_outstanding_balances, accounts.CLIENT_OUTSTANDING_BALANCES_SQL),
    (accounts.suspected_double_payments, accounts.SUSPECTED_DOUBLE_PAYMENTS_SQL),
    (accounts.freelancer_statements, accounts.FREELANCER_STATEMENTS_SQL),
    (accounts.marketplace_spend_cube, accounts.MARKETPLACE_SPEND_CUBE_SQL),
    (accounts.client_retention, accounts.CLIENT_RETENTION_SQL),
])
def test_account_jobs_match_reference_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for name in ("payments", "projects", "client_accounts", "freelancers", "categories"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    got = job(spark, root)
    want = con.execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert Counter(map(tuple, got.collect())) == Counter(want.fetchall())

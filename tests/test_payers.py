"""Estimated payers per span of months against exact counts."""

import duckdb
from market_rows import d, m, make_db, uid

from gigledger.plans import payers


def test_small_spans_are_exact(spark, tmp_path):
    projects = [(p, client, None, 1, "made up", "x", m("1.00"), None) for p, client in enumerate([uid(1), f" {uid(1).upper()} ", uid(2), uid(9), None], 1)]
    payments = [(1, 1, m("1.00"), d("2024-01-05")), (1, 1, m("1.00"), d("2024-01-05")), (2, 2, None, d("2024-01-31")), (3, 3, m("-1.00"), d("2024-03-01")),
                (4, 1, m("1.00"), d("2024-03-02")), (5, 4, m("1.00"), d("2024-02-01")), (6, 5, m("1.00"), d("2024-02-01")), (7, 1, m("1.00"), None)]
    db = make_db(spark, (), projects, payments, [(uid(1), "A", "UA", "x"), (uid(1), "B", "UA", "x"), (uid(2), "C", "UA", "x")])
    got = payers.payers_by_month_span(spark, db=db, target=str(tmp_path))
    january, march = d("2024-01-01"), d("2024-03-01")
    want = {(january, january, 2, 1), (january, march, 4, 2), (march, march, 2, 2)}
    assert {tuple(r) for r in got.collect()} == want
    assert {tuple(r) for r in payers.count_spans(spark, f"{tmp_path}/payers_by_month").collect()} == want
    none = {t: rows.limit(0) for t, rows in db.items()}
    assert payers.payers_by_month_span(spark, db=none).collect() == []


def test_estimates_stay_close_to_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    con = duckdb.connect()
    for name in ("payments", "projects", "client_accounts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    want = {r[:2]: r[2:] for r in con.execute(payers.PAYERS_BY_MONTH_SPAN_SQL).fetchall()}
    got = {(r.first_month, r.last_month): (r.payments, r.clients) for r in payers.payers_by_month_span(spark, root).collect()}
    assert got.keys() == want.keys() and all(got[k][0] == want[k][0] for k in want)
    errors = sorted(abs(got[k][1] - n) / n for k, (_, n) in want.items())
    assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.1
    assert all(abs(got[k][1] - n) <= 1 for k, (_, n) in want.items() if n <= 100)

"""Growing stored tables, on made-up rows and against the reference SQL."""

from collections import Counter

import duckdb
from market_rows import d, m, make_db, uid

from gigledger import schema as S
from gigledger.plans import growth, storage
from gigledger.sources.tables import read_table


def test_tables_grow_by_whole_batches(spark, tmp_path):
    root = str(tmp_path)
    projects = [(7, uid(1), None, 2, "made up", "Completed", m("1.00"), d("2024-01-01"))]
    storage.load(make_db(spark, [(uid(5), "Ann", "x", m("1.00")), (uid(6), "Bo", "x", m("1.00"))], projects, [(30, 7, m("1.00"), d("2024-01-01"))],
                         [(uid(1), "A", "UA", "x")]), root)
    grow = lambda **more: sorted(tuple(r) for r in growth.grow_marketplace(spark, root, 20, 300, as_of="2026-01-01", target=root, **more).collect())
    first = grow()
    assert [r[0] for r in first] == list(range(31, 331))
    assert {r[1] for r in first} == {7, *range(8, 28)}
    assert {r[4:] for r in first if r[1] == 7} == {(uid(1), None, 2)}
    assert {r[5] for r in first if r[1] != 7} == {uid(5), uid(6)} and all(r[6] in range(1, 8) for r in first)
    assert grow() == first and read_table(spark, root, "payments").count() == 301
    second = grow(seed=1)
    assert [r[0] for r in second] == list(range(331, 631)) and read_table(spark, root, "projects").count() == 41
    assert sorted(tuple(r) for r in read_table(spark, root, "payments").where("payment_id <= 30").collect()) == [(30, 7, m("1.00"), d("2024-01-01"))]


def test_grown_payments_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for name in S.LOAD_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    got, want = growth.grow_marketplace(spark, root), con.execute(growth.GROW_MARKETPLACE_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert Counter(map(tuple, got.collect())) == Counter(want.fetchall())


def test_payments_are_drawn_by_popularity(spark):
    counts = {1: 4000, 2: 900, 3: 90, **dict.fromkeys(range(4, 60), 2)}
    owners = [p for p, n in counts.items() for _ in range(n)] + [None, 99]
    payments = [(k, p, m("1.00"), None) for k, p in enumerate(owners, 1)]
    projects = [(p, None, None, 1, "made up", "x", m("1.00"), None) for p in range(1, 70)]
    db = make_db(spark, projects=projects, payments=payments + payments[:500])
    draw = lambda tables=db, **more: sorted(tuple(r) for r in growth.generate_payments_by_popularity(spark, n=20_000, as_of="2026-01-01", db=tables, **more).collect())
    first = draw()
    assert [r[0] for r in first] == list(range(1, 20_001))
    for skew, rows in ((1, first), (0, draw(skew=0)), (1.5, draw(skew=1.5))):
        drawn, weights = Counter(r[1] for r in rows), {p: n**skew for p, n in counts.items()}
        assert drawn.keys() <= counts.keys()
        for p, weight in weights.items():
            expected = 20_000 * weight / sum(weights.values())
            assert abs(drawn[p] - expected) <= 5 + 6 * expected**0.5
    assert draw({**db, "payments": db["payments"].repartition(7, "payment_id")}) == first != draw(seed=1)

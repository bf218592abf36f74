import os
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from market_rows import d, m, make_db, uid
from gigledger import schema as S
from gigledger.operators import percentile as P
from gigledger.operators import ranking
from gigledger.plans import reports as R

AS_OF = "2024-06-30"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ranked_golden_keeps_namesakes_and_ties(spark, golden):
    got = rows(R.top_earners_ranked(spark, db=golden, as_of=AS_OF))
    assert got == [("Bo", m("500.00"), 2, 1), ("Ann", m("300.00"), 1, 2), ("Ann", m("300.00"), 1, 2),
                   ("Cy", m("100.01"), 1, 4)]


def test_percentile_golden_merges_namesakes(spark, golden):
    assert rows(R.top_earners_percentile(spark, db=golden, as_of=AS_OF)) == [("Ann", m("600.00"), 2)]
    th = rows(R.earnings_thresholds(spark, db=golden, as_of=AS_OF))[0]
    assert th[0] == 3 and th[1] == m("600.00") and th[2] == pytest.approx(590.0)


def test_report_variant_diff_golden(spark, golden):
    got = Counter(rows(R.report_variant_diff(spark, db=golden, as_of=AS_OF)))
    assert got == Counter({("Ann", m("600.00"), 2, 1, 0): 1, ("Bo", m("500.00"), 2, 0, 1): 1,
                           ("Ann", m("300.00"), 1, 0, 2): 1, ("Cy", m("100.01"), 1, 0, 1): 1})


def test_unreported_reasons_golden(spark, golden):
    got = {r[0]: r[4] for r in rows(R.unreported_payments(spark, db=golden, as_of=AS_OF))}
    assert got == {8: "status", 9: "no_freelancer", 10: "no_project"}


def test_window_is_inclusive_and_open_ended(spark, golden):
    q = rows(R.qualifying_payments(spark, db=golden, as_of=AS_OF))
    assert sorted(r[3] for r in q) == [m("100.00"), m("100.01"), m("200.00"), m("200.00"),
                                      m("300.00"), m("300.00")]


def _distinct_names(spark, totals):
    """One freelancer per total, each with one paid completed project."""
    freelancers = [(uid(i + 1), f"N{i:04d}", f"n{i}@mail.test", m("20.00")) for i in range(len(totals))]
    projects = [(i + 1, None, uid(i + 1), 1, "t", "Completed", m("500.00"), d("2024-01-01"))
                for i in range(len(totals))]
    payments = [(i + 1, i + 1, Decimal(t), d("2024-05-01")) for i, t in enumerate(totals)]
    return make_db(spark, freelancers, projects, payments)


@pytest.mark.parametrize("totals,pct,q1_rows,q2_rows", [
    ([], None, 0, 0),
    ([1], 1.0, 1, 1),
    ([100] * 12, 100.0, 10, 12),
    (list(range(1, 21)), 19.05, 1, 10),
    (list(range(1, 22)), 20.0, 2, 10),
    (list(range(1, 181)), 171.05, 9, 10),
    (list(range(1, 182)), 172.0, 10, 10),
])
def test_boundary_cases(spark, totals, pct, q1_rows, q2_rows):
    db = _distinct_names(spark, totals)
    th = rows(R.earnings_thresholds(spark, db=db, as_of=AS_OF))[0]
    assert (th[2] is None) if pct is None else th[2] == pytest.approx(pct)
    assert len(rows(R.top_earners_percentile(spark, db=db, as_of=AS_OF))) == q1_rows
    assert len(rows(R.top_earners_ranked(spark, db=db, as_of=AS_OF))) == q2_rows


def test_percentiles_match_brute_force(spark):
    rnd = random.Random(7)
    values = [Decimal(rnd.randint(-5000, 900000)) / 100 for _ in range(3000)] + [Decimal("12.34")] * 500
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "total_paid decimal(20,2)")
    levels = [0.0, 0.01, 0.5, 0.95, 0.999, 1.0]
    n, largest, found = P.percentile_summary(df, "total_paid", levels)
    srt = sorted(float(v) for v in values)
    for p in levels:
        x = p * (len(srt) - 1)
        lo, hi = int(x // 1), -int(-x // 1)
        assert found[p] == pytest.approx(srt[lo] + (x - lo) * (srt[hi] - srt[lo]))
    assert n == 3500 and largest == max(values)
    assert P.percentile_summary(df.limit(0), "total_paid", [0.5]) == (0, None, {0.5: None})


def test_rank_and_positions_match_brute_force(spark):
    rnd = random.Random(3)
    data = [(f"k{i:05d}", rnd.choice([None, 5, 7, 7, 9, 100]) if i % 7 else 7) for i in range(2000)]
    df = spark.createDataFrame(data, "key string, v int")
    got = {r["key"]: r["rnk"] for r in ranking.rank_desc(df, "v").collect()}
    for key, v in data:
        bigger = sum(1 for _, w in data if w is not None and (v is None or w > v))
        assert got[key] == 1 + bigger
    pos = ranking.positions(df, [F.desc_nulls_last("v"), "key"], "pos").orderBy("pos").collect()
    brute = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r["key"] for r in pos] == [k for k, _ in brute]
    assert [r["pos"] for r in pos] == list(range(1, len(data) + 1))


def test_top_k_with_ties_keeps_all_ties_for_any_k(spark):
    df = spark.createDataFrame([(i, i // 3) for i in range(5000)], "id int, v int")
    small = {r["id"] for r in ranking.top_k_with_ties(df, "v", 10).collect()}
    big = ranking.top_k_with_ties(df, "v", 1500).collect()
    assert small == set(range(4989, 5000))
    # Ranks 1 (two rows), then groups of three ranked 3, 6, ..., 1500.
    assert len(big) == 1502 and min(r["v"] for r in big) == 1166
    few = spark.createDataFrame([(1, None), (2, None), (3, 7)], "id int, v int")
    assert sorted((r["id"], r["rnk"]) for r in ranking.top_k_with_ties(few, "v", 2).collect()) == [(1, 2), (2, 2), (3, 1)]


def test_ranked_plan_limits_rows_before_the_single_partition(spark, golden):
    plan = R.top_earners_ranked(spark, db=golden, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and plan.index("Window ") < plan.index("TakeOrderedAndProject")


def _oracle(root, sql):
    con = duckdb.connect()
    for t in ("payments", "projects", "freelancers", "categories", "client_accounts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                   for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", [
    (R.top_earners_ranked, R.TOP_EARNERS_RANKED_SQL),
    (R.top_earners_percentile, R.TOP_EARNERS_PERCENTILE_SQL),
    (R.totals_by_name, R.TOTALS_BY_NAME_SQL),
    (R.freelancer_earnings_rank, R.FREELANCER_EARNINGS_RANK_SQL),
    (R.sorted_totals, R.SORTED_TOTALS_SQL),
    (R.top_earners_by_category, R.TOP_EARNERS_BY_CATEGORY_SQL),
    (R.client_spend_totals, R.CLIENT_SPEND_TOTALS_SQL),
    (R.payment_concentration, R.PAYMENT_CONCENTRATION_SQL),
    (R.unreported_payments, R.UNREPORTED_PAYMENTS_SQL),
    (R.name_total_percentiles, R.NAME_TOTAL_PERCENTILES_SQL),
    (R.rate_band_earnings, R.RATE_BAND_EARNINGS_SQL),
    (R.client_dependence, R.CLIENT_DEPENDENCE_SQL),
    (R.first_payment_delay, R.FIRST_PAYMENT_DELAY_SQL),
    (R.repeat_client_rate, R.REPEAT_CLIENT_RATE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_reference_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                  for r in job(spark, root).collect())
    assert got == _oracle(root, sql)


def test_small_distinct_counts_are_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    row = R.paid_freelancers_approx(spark, root, as_of="2026-06-30").first()
    exact = R.paid_project_counts(spark, root, as_of="2026-06-30")
    assert row.freelancers == exact.count()
    assert row.exact_rows == exact.agg(F.sum("payment_count")).first()[0]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scans(spark, data_dir):
    text = R.top_earners_ranked(spark, f"{data_dir}/sf0.01", as_of="2026-06-30")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThanOrEqual(payment_date,2025-06-30)" in text
    assert "EqualTo(status,Completed)" in text


def test_hot_project_is_summed_before_any_shuffle(spark):
    # One made-up project receives a third of all payments.
    freelancers = [(uid(i), f"F{i}", f"f{i}@mail.test", m("20.00")) for i in range(1, 31)]
    projects = [(p, None, uid(1 + p % 30), 1, "t", "Completed", m("1.00"), d("2024-01-01")) for p in range(1, 301)]
    payments = [(i, 1 if i % 3 == 0 else 1 + i % 300, m("1.25"), d("2024-05-01")) for i in range(1, 9001)]
    db = make_db(spark, freelancers, projects, payments)
    got = {r.freelancer_name: (r.total_paid, r.project_count) for r in
           R.totals_by_freelancer(spark, db=db, as_of=AS_OF).collect()}
    want = {}
    proj_f = {p: 1 + p % 30 for p in range(1, 301)}
    for _, p, amount, _ in payments:
        f = f"F{proj_f[p]}"
        total, projs = want.get(f, (Decimal("0"), set()))
        want[f] = (total + amount, projs | {p})
    assert got == {f: (t, len(ps)) for f, (t, ps) in want.items()}
    text = _plan(R.top_earners_ranked(spark, db=db, as_of=AS_OF))
    first_exchange = text.index("Exchange")
    assert "HashAggregate" in text[first_exchange:], "payments must be partially aggregated before the shuffle"


def test_repeat_client_rate_small_cases(spark):
    """Made-up projects: repeats need an earlier first payment by the same client, in any case."""
    freelancers = [(uid(1), "Ann", "a@mail.test", m("30.00")), (uid(2), "Bo", "b@mail.test", m("30.00"))]

    def project(pid, client, f, status="Completed"):
        return (pid, client, uid(f), 1, f"P{pid}", status, m("100.00"), d("2023-01-01"))

    c1, c2 = uid(101), uid(102)
    projects = [project(1, c1, 1), project(2, c1.upper(), 1), project(3, c1, 1), project(4, c2, 1),
                project(5, None, 1), project(6, None, 1), project(7, c1, 2), project(8, c1, 2),
                project(9, c2, 2, "Cancelled")]
    payments = [
        (1, 1, m("10.00"), d("2023-03-01")),  # first for client 1, outside the period
        (2, 2, m("10.00"), d("2024-08-01")),  # repeat (upper-case client key)
        (3, 3, m("10.00"), d("2023-03-01")),  # same first day as project 1: not a repeat
        (4, 3, m("10.00"), d("2024-09-01")),
        (5, 4, m("10.00"), d("2024-09-01")),  # first for client 2
        (6, 5, None, d("2024-09-02")),  # no client: paid, never a repeat
        (7, 7, m("10.00"), d("2024-10-01")),
        (8, 8, m("10.00"), d("2024-10-01")),  # same day as project 7: not a repeat
        (9, 8, m("10.00"), d("2024-11-01")),
        (10, 9, m("10.00"), d("2024-11-01")),  # cancelled project
        (11, 6, m("10.00"), None),  # no date: never paid
    ]
    db = make_db(spark, freelancers, projects, payments, [(c1, "C1", "X", "c@mail.test")])
    got = {r.freelancer_name: (r.paid_projects, r.repeat_projects, r.repeat_rate)
           for r in R.repeat_client_rate(spark, db=db, as_of="2025-01-01").collect()}
    assert got == {"Ann": (4, 1, 0.25), "Bo": (2, 0, 0.0)}


def test_category_price_bands_match_brute_force(spark):
    """Made-up projects over three categories, one unknown and one missing; quartiles by nearest rank."""
    rnd = random.Random(7)
    freelancers = [(uid(1), "Ann", "a@mail.test", m("30.00"))]
    projects, payments, pid = [], [], 0
    for i in range(1, 121):
        cat = [1, 2, 3, 99, None][i % 5]
        budget = Decimal(rnd.randint(100, 9_999)) / 4
        status = "Completed" if i % 7 else "Cancelled"
        projects.append((i, uid(100), uid(1), cat, f"P{i}", status, budget.quantize(Decimal("0.01")),
                         d("2023-01-01")))
        for _ in range(i % 3):
            pid += 1
            amount = None if pid % 11 == 0 else (Decimal(rnd.randint(1, 2_000)) * 2).quantize(Decimal("0.01"))
            payments.append((pid, i, amount, d("2024-01-01")))
    db = make_db(spark, freelancers, projects, payments)
    got = {r.category_id: r for r in R.category_price_bands(spark, db=db).collect()}
    names = {i + 1: n for i, n in enumerate(S.CATEGORY_NAMES)}
    want_keys = set()
    for cat in [1, 2, 3, 99, None]:
        mine = [p for p in projects if p[3] == cat and p[5] == "Completed"]
        if not mine:
            continue
        want_keys.add(cat)
        budgets = sorted(p[6] for p in mine)
        paid = {}
        for _, proj, amount, _day in payments:
            if any(p[0] == proj for p in mine):
                paid.setdefault(proj, [])
                paid[proj].append(amount)
        totals = {k: (sum(a for a in v if a is not None) if any(a is not None for a in v) else None)
                  for k, v in paid.items()}
        r = got[cat]
        n = len(budgets)
        quart = [budgets[max(1, -(-n * q // 4)) - 1] for q in (1, 2, 3)]
        assert (r.budget_p25, r.budget_median, r.budget_p75) == tuple(quart)
        assert r.projects == n and r.paid_projects == len(paid)
        assert r.category_name == names.get(cat)
        assert r.total_budget == sum(budgets)
        total_paid = sum(t for t in totals.values() if t is not None)
        assert r.total_paid == total_paid
        assert r.over_budget == sum(1 for p in mine if totals.get(p[0]) is not None and totals[p[0]] > p[6])
        assert r.paid_to_budget == pytest.approx(float(total_paid) / float(sum(budgets)))
    assert set(got) == want_keys


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rank_changes_match_two_separate_rankings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    a_day, b_day, k = "2026-03-31", "2026-09-30", 10

    def ranks(day):
        return {r.freelancer_id.lower(): (r.freelancer_name, r.rnk, r.total_paid)
                for r in R.freelancer_earnings_rank(spark, root, as_of=day).collect()}

    a, b = ranks(a_day), ranks(b_day)
    want = Counter()
    for fid in set(a) | set(b):
        ra, rb = a.get(fid, (None, None, None)), b.get(fid, (None, None, None))
        if (ra[1] is not None and ra[1] <= k) or (rb[1] is not None and rb[1] <= k):
            change = ra[1] - rb[1] if ra[1] is not None and rb[1] is not None else None
            want[(fid, ra[0] or rb[0], ra[1], rb[1], ra[2], rb[2], change)] += 1
    got = Counter(tuple(r) for r in R.rank_changes(spark, root, as_of_a=a_day, as_of_b=b_day, k=k).collect())
    assert got == want and len(want) >= k

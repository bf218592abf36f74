import datetime as dt

import pytest
from pyspark.sql import functions as F

from market_rows import d, m, make_db, raw, uid
from gigledger import schema as S
from gigledger.plans import reports as R
from gigledger.plans import storage as ST
from gigledger.sources import layout
from gigledger.sources.tables import SchemaMismatch, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_layout_round_trip_and_pruning(spark, golden, tmp_path):
    path = str(tmp_path / "by_month")
    layout.write_by_month(golden["payments"], path)
    back = layout.read_by_month(spark, path)
    assert sorted(map(tuple, back.drop("payment_month").collect())) == sorted(map(tuple, golden["payments"].collect()))
    q = back.where(F.col("payment_month") >= F.lit("2024-01-01").cast("date"))
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_month" in text


def test_status_layout_keeps_odd_statuses(spark, tmp_path):
    projects = [(i, None, uid(i), 1, "t", s, m("1.00"), d("2024-01-01"))
                for i, s in enumerate(["Completed", "Completed ", "in progress", None, "In Progress"])]
    df = spark.createDataFrame(projects, raw(S.PROJECTS))
    path = str(tmp_path / "by_status")
    layout.write_by_status(df, path)
    back = layout.read_by_status(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert back.where(F.col("status") == "Completed").count() == 1


def test_ranked_report_on_layout_equals_plain(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    db = {t: read_table(spark, root, t) for t in R.REPORT_TABLES}
    tables = layout.lay_out(db, str(tmp_path), 4)
    for as_of in ["2026-06-30", "2026-03-15", "2025-12-31"]:
        lay = ST.ranked_on_layout(spark, tables, db["freelancers"], as_of)
        assert lay.collect() == R.top_earners_ranked(spark, db=db, as_of=as_of).collect()
    text = plan(ST.ranked_on_layout(spark, tables, db["freelancers"], "2026-06-30"))
    assert "SelectedBucketsCount" in text or "Bucketed: true" in text or "payments_laid_out" in text


def test_bucketed_join_moves_no_payment_rows(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        db = {t: read_table(spark, root, t) for t in ("payments", "projects")}
        tables = layout.lay_out(db, str(tmp_path), 4)
        pay, proj = spark.table(tables["payments"]), spark.table(tables["projects"])
        joined = pay.join(proj.select("project_id", "status"), "project_id")
        joined.collect()
        text = plan(joined)
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_load_rejects_dirty_tables_and_writes_nothing(spark, golden, tmp_path):
    target = str(tmp_path / "store")
    dirty = dict(golden)
    dirty["payments"] = golden["payments"].unionByName(golden["payments"].limit(1))
    out = {r.table_name: (r.violations, r.rows_written) for r in ST.load(dirty, target).collect()}
    assert out["payments"][0] > 0 and all(w == 0 for _, w in out.values())
    assert not ST._exists(spark, f"{target}/payments.parquet")


def test_load_stores_clean_tables_with_lower_case_keys(spark, tmp_path):
    fl = [(uid(1).upper(), "Ann", "a@mail.test", m("20.00"))]
    pr = [(1, None, uid(1), 1, "Site", "Completed", m("5.00"), d("2024-01-01"))]
    pay = [(1, 1, m("2.00"), d("2024-01-02"))]
    db = make_db(spark, fl, pr, pay)
    target = str(tmp_path / "store")
    first = {r.table_name: r.rows_written for r in ST.load(db, target).collect()}
    assert first["freelancers"] == 1 and first["payments"] == 1
    assert read_table(spark, target, "freelancers").first().freelancer_id == uid(1)
    again = {r.table_name: r.violations for r in ST.load(db, target, mode="append").collect()}
    assert again["payments"] == 2 and again["freelancers"] == 2


def test_append_rows_limits_file_size_and_counts(spark, golden, tmp_path):
    target = str(tmp_path / "t")
    a = ST.append_rows(golden["payments"], target, rows_per_file=3).first()
    b = ST.append_rows(golden["payments"], target, rows_per_file=3).first()
    assert (a.rows_before, a.rows_appended, a.rows_after) == (0, 10, 10)
    assert (b.rows_before, b.rows_appended, b.rows_after) == (10, 10, 20)
    per_file = spark.read.parquet(f"{target}/payments.parquet").groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] <= 3
    with pytest.raises(ValueError):
        ST.append_rows(golden["payments"].drop("amount"), target)


def test_read_rejects_missing_column(spark, golden, tmp_path):
    root = str(tmp_path)
    golden["payments"].drop("amount").write.parquet(f"{root}/payments.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "payments")


def test_serial_keys_continue_after_stored_maximum(spark, golden):
    new = spark.createDataFrame([(5, m("1.00"), d("2024-01-02")), (None, m("1.00"), d("2024-01-02")),
                                 (5, m("1.00"), d("2024-01-02")), (1, None, None)],
                                "project_id bigint, amount decimal(10,2), payment_date date")
    got = [tuple(r) for r in ST.assign_serial_keys(new, golden["payments"]).orderBy("payment_id").collect()]
    assert got == [(11, 1, None, None), (12, None, m("1.00"), d("2024-01-02")),
                   (13, 5, m("1.00"), d("2024-01-02")), (14, 5, m("1.00"), d("2024-01-02"))]


def test_feed_append_is_idempotent(spark, golden, tmp_path):
    t = dt.datetime
    feed = spark.createDataFrame([
        (10, 3, "5.00", "2024-01-01", t(2024, 1, 1, 5)),
        (11, 999, "6.00", "2024-01-01", t(2024, 1, 1, 6)),
        (12, None, "abc", "2024-01-01", t(2024, 1, 1, 7)),
        (13, 3, "7.00", "2024-01-01", t(2024, 1, 1, 4)),
        (10, 3, "5.00", "2024-01-01", t(2024, 1, 9)),
    ], raw(S.PAYMENT_FEED))
    target = str(tmp_path / "f")
    args = dict(target=target, feed=feed, payments=golden["payments"], projects=golden["projects"])
    got = sorted(tuple(r) for r in ST.append_payment_feed(spark, **args).collect())
    assert got == [(11, 13, 3, m("7.00"), d("2024-01-01")), (12, 10, 3, m("5.00"), d("2024-01-01"))]
    assert ST.append_payment_feed(spark, **args).count() == 0
    assert read_table(spark, target, "payments").count() == 12
    assert spark.read.parquet(f"{target}/payments_quarantine.parquet").count() == 2


def stop_at(monkeypatch, name):
    """Make the write of the named table fail once, as if the job were stopped there."""
    write = ST.write_batch

    def failing(df, path, *args, **kwargs):
        if f"/{name}" in path:
            raise InterruptedError(name)
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(ST, "write_batch", failing)


@pytest.mark.parametrize("stop", ["payments_quarantine", "payments.parquet", "feed_events"])
def test_stopped_feed_append_ends_like_a_clean_run(spark, golden, tmp_path, monkeypatch, stop):
    feed = spark.createDataFrame([(k, 3, text, "2024-01-01", dt.datetime(2024, 1, k)) for k, text in ((1, "5.00"), (2, "abc"), (3, "6.00"))],
                                 raw(S.PAYMENT_FEED))
    target = str(tmp_path)
    first = feed.where("event_id = 0")
    ST.append_payment_feed(spark, target=target, feed=first, payments=golden["payments"], projects=golden["projects"])
    with monkeypatch.context() as patch:
        stop_at(patch, stop)
        with pytest.raises(InterruptedError):
            ST.append_payment_feed(spark, target=target, feed=feed, projects=golden["projects"])
    got = ST.append_payment_feed(spark, target=target, feed=feed, projects=golden["projects"])
    assert sorted((r.payment_id, r.event_id) for r in got.collect()) == [(11, 1), (12, 3)]
    assert read_table(spark, target, "payments").count() == 12
    assert spark.read.parquet(f"{target}/payments_quarantine.parquet").count() == 1


def small_batch(spark, first, project=None):
    """Made-up rows with keys from ``first`` on; the payment may name another project."""
    return make_db(spark, [(uid(first), "Ann", "a@mail.test", m("20.00"))],
                   [(first, None, uid(first), first, "Site", "Completed", m("5.00"), d("2024-01-01"))],
                   [(first, project or first, m("2.00"), d("2024-01-02"))], categories=[(first, f"Category {first}")])


def stored_ids(spark, target):
    return sorted(r.payment_id for r in read_table(spark, target, "payments").collect())


def test_appended_loads_of_equal_size_all_stay(spark, tmp_path):
    target = str(tmp_path)
    ST.load(small_batch(spark, 1), target)
    for first, project in ((2, None), (3, 1)):  # the last one pays a project stored before
        out = ST.load(small_batch(spark, first, project), target, mode="append").collect()
        assert {r.rows_written for r in out if r.table_name != "client_accounts"} == {1}
    assert stored_ids(spark, target) == [1, 2, 3]
    bad = ST.load(small_batch(spark, 4, project=99), target, mode="append").collect()
    assert sum(r.violations for r in bad) == 1 and stored_ids(spark, target) == [1, 2, 3]
    again = {t: read_table(spark, target, t) for t in S.LOAD_ORDER}
    assert sum(r.rows_written for r in ST.load(again, f"{target}/copy").collect()) == 12


def test_stopped_append_load_can_be_rerun(spark, tmp_path, monkeypatch):
    target = str(tmp_path)
    ST.load(small_batch(spark, 1), target)
    with monkeypatch.context() as patch:
        stop_at(patch, "payments.parquet")
        with pytest.raises(InterruptedError):
            ST.load(small_batch(spark, 2), target, mode="append")
    assert sum(r.violations for r in ST.load(small_batch(spark, 2), target, mode="append").collect()) == 0
    assert stored_ids(spark, target) == [1, 2] and read_table(spark, target, "projects").count() == 2


def test_overwritten_loads_leave_no_marker_behind(spark, tmp_path, monkeypatch):
    """A load that was overwritten, then appended again and stopped, can still be finished."""
    target = str(tmp_path)
    ST.load(small_batch(spark, 1), target)
    ST.load(small_batch(spark, 2), target, mode="append")
    ST.load(small_batch(spark, 1), target)
    assert stored_ids(spark, target) == [1]
    with monkeypatch.context() as patch:
        stop_at(patch, "payments.parquet")
        with pytest.raises(InterruptedError):
            ST.load(small_batch(spark, 2), target, mode="append")
    assert sum(r.violations for r in ST.load(small_batch(spark, 2), target, mode="append").collect()) == 0
    assert stored_ids(spark, target) == [1, 2] and read_table(spark, target, "categories").count() == 2


def test_append_to_a_plain_folder_keeps_its_rows(spark, golden, tmp_path):
    target = str(tmp_path)
    golden["payments"].write.parquet(f"{target}/payments.parquet")
    out = ST.append_rows(golden["payments"].limit(1), target).first()
    assert tuple(out) == (10, 1, 11) and read_table(spark, target, "payments").columns == S.PAYMENTS.fieldNames()


@pytest.mark.parametrize("amount, day", [("1.005", "2026-01-01"), ("1.00", "2026")])
def test_append_refuses_values_it_would_alter(spark, tmp_path, amount, day):
    row = spark.createDataFrame([(1, 1, amount, day)], "payment_id bigint, project_id bigint, amount string, payment_date string")
    with pytest.raises(Exception, match="does not fit"):
        ST.append_rows(row, str(tmp_path))


def test_emptied_days_leave_the_leaderboards(spark, golden, tmp_path):
    target = str(tmp_path)
    none = dict(golden, payments=golden["payments"].limit(0))
    assert ST.leaderboard_refresh(spark, db=none, target=target, as_of="2024-06-30").count() == 0
    assert ST.leaderboard_refresh(spark, db=golden, target=target, as_of="2024-06-30").count() == 4
    assert ST.leaderboard_refresh(spark, db=none, target=target, as_of="2024-06-30").count() == 0
    ST.leaderboard_history(spark, db=golden, target=target, first="2024-06-01", last="2024-06-03")
    later = ST.leaderboard_history(spark, db=golden, target=target, first="2024-06-03", last="2024-06-04")
    assert {str(r.as_of) for r in later.collect()} == {"2024-06-03", "2024-06-04"}
    assert ST.leaderboard_history(spark, db=none, target=target, first="2024-06-03", last="2024-06-04").count() == 0


def test_leaderboard_refresh_replaces_only_its_day(spark, golden, tmp_path):
    target = str(tmp_path)
    ST.leaderboard_refresh(spark, db=golden, target=target, as_of="2024-06-30")
    ST.leaderboard_refresh(spark, db=golden, target=target, as_of="2024-05-31")
    ST.leaderboard_refresh(spark, db=golden, target=target, as_of="2024-06-30")
    stored = spark.read.parquet(f"{target}/leaderboard")
    counts = {r.as_of: r["count"] for r in stored.groupBy("as_of").count().collect()}
    assert counts == {d("2024-06-30"): 4, d("2024-05-31"): 4}


def test_history_equals_daily_reports(spark, golden, tmp_path):
    hist = ST.leaderboard_history(spark, db=golden, first="2024-06-28", last="2024-07-02", target=str(tmp_path))
    for day in ["2024-06-28", "2024-06-30", "2024-07-02"]:
        a = sorted(tuple(r) for r in hist.where(F.col("as_of") == day)
                   .select("freelancer_name", "total_paid", "project_count", "rnk").collect())
        b = sorted(tuple(r) for r in R.top_earners_ranked(spark, db=golden, as_of=day).collect())
        assert a == b


@pytest.mark.parametrize("months", [1, 12])
def test_history_equals_daily_reports_across_month_ends(spark, tmp_path, months):
    """Every day of a range crossing clipped month ends, against the one-day report."""
    freelancers = [(uid(i), f"F{i % 4}", f"f{i}@mail.test", m("20.00")) for i in range(1, 7)]
    # Upper-case references must still find their freelancer.
    projects = [(p, uid(100), uid(p % 6 + 1).upper() if p == 3 else uid(p % 6 + 1), 1, f"P{p}",
                 "Completed" if p != 5 else "Cancelled", m("10.00"), d("2022-01-01")) for p in range(1, 9)]
    dates = ["2023-01-28", "2023-01-29", "2023-01-31", "2023-02-28", "2023-03-01", "2023-03-31",
             "2024-01-31", "2024-02-28", "2024-02-29", "2024-03-01", "2024-03-31", "2024-04-30", "2025-06-01"]
    payments, pid = [], 0
    for i, day in enumerate(dates):
        for p in (i % 8 + 1, (i * 3) % 8 + 1):
            pid += 1
            payments.append((pid, p, m(f"{(i * 37) % 200 + 1}.25"), d(day)))
    payments += [(pid + 1, 2, None, d("2024-03-01")), (pid + 1, 2, None, d("2024-03-01")),
                 (pid + 2, 7, m("5.00"), None), (pid + 3, None, m("5.00"), d("2024-03-01"))]
    db = make_db(spark, freelancers, projects, payments, [(uid(100), "C", "X", "c@mail.test")])
    first, last = d("2024-02-26"), d("2024-04-02") if months == 1 else d("2025-04-02")
    hist = ST.leaderboard_history(spark, db=db, first=first, last=last, months=months, k=3,
                                  target=str(tmp_path))
    got = {}
    for r in hist.collect():
        got.setdefault(r.as_of, set()).add((r.freelancer_name, r.total_paid, r.project_count, r.rnk))
    step = dt.timedelta(days=1 if months == 1 else 17)
    day, checked = first, 0
    while day <= last:
        want = {tuple(r) for r in R.top_earners_ranked(spark, db=db, as_of=day, months=months, k=3).collect()}
        assert got.get(day, set()) == want, day
        checked += bool(want)
        day += step
    assert checked > 10
    assert min(got) >= first and max(got) <= last


def test_merge_rewrites_only_the_months_of_its_batch(spark, golden, tmp_path):
    state = str(tmp_path / "state")
    args = (golden["projects"], golden["freelancers"])
    pay = golden["payments"]
    extra = spark.createDataFrame(
        [(11, 1, None, d("2024-01-20")), (12, 1, m("7.00"), None), (12, 1, m("7.00"), None),
         (13, 6, m("5.00"), d("2022-05-05")), (14, 3, m("1.00"), d("2024-02-01")),
         (14, 3, m("1.00"), d("2024-02-01"))], raw(S.PAYMENTS))
    ST.merge_daily_totals(state, pay.where("payment_id <= 6"), *args, "a")
    first_months = {r.month: r.path for r in spark.read.parquet(f"{ST._current_state(spark, state)}/_months").collect()}
    merged = ST.merge_daily_totals(state, extra, *args, "b")
    later_months = {r.month: r.path for r in spark.read.parquet(f"{ST._current_state(spark, state)}/_months").collect()}
    # The batch pays into January and February 2024 (and May 2022, on a project still in progress).
    assert {m_ for m_ in later_months if later_months[m_] != first_months.get(m_)} == {"2024-01", "2024-02"}
    assert "2022-05" not in later_months
    ST.merge_daily_totals(state, pay.where("payment_id > 6"), *args, "c")
    everything = pay.unionByName(extra)
    want = sorted(map(tuple, ST.daily_totals(everything, *args).collect()))
    assert sorted(map(tuple, ST.read_daily_totals(spark, state).collect())) == want
    assert sorted(map(tuple, merged.collect())) == sorted(
        map(tuple, ST.daily_totals(pay.where("payment_id <= 6").unionByName(extra), *args).collect()))


def test_merge_twice_changes_nothing(spark, golden, tmp_path):
    state = str(tmp_path / "state")
    args = (golden["projects"], golden["freelancers"])
    ST.merge_daily_totals(state, golden["payments"].where("payment_id <= 5"), *args, "a")
    once = ST.merge_daily_totals(state, golden["payments"].where("payment_id > 5"), *args, "b")
    twice = ST.merge_daily_totals(state, golden["payments"].where("payment_id > 5"), *args, "b")
    full = ST.daily_totals(golden["payments"], *args)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(map(tuple, full.collect()))


def test_bucketed_write_splits_a_bucket_of_identical_copies(spark, tmp_path):
    import decimal

    # Made-up payments: one payment copied 300 times, beside 600 distinct ones.
    copy = (1, 5, decimal.Decimal("12.50"), dt.date(2026, 1, 2))
    rows = [copy] * 300 + [(i, i % 50 + 10, decimal.Decimal(i) / 4, dt.date(2026, 1, 3)) for i in range(2, 602)]
    df = spark.createDataFrame(rows, S.PAYMENTS).repartition(4)
    path = tmp_path / "bucketed"
    table = layout.write_bucketed(df, layout.unique_table_name("copies"), str(path), "project_id", 4,
                                  salt_by="payment_id")
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(rows)
    per_file = [spark.read.parquet(str(f)).where("payment_id = 1").count() for f in path.glob("*.parquet")]
    assert sum(per_file) == 300
    assert max(per_file) < 300

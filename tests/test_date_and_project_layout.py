"""One stored table that filters on date and on project both read little of."""

from collections import Counter

import pytest
from market_rows import d, m, make_db
from pyspark.sql import functions as F

from gigledger.plans import reports, storage
from gigledger.sources.tables import read_marketplace


def test_filters_on_either_column_skip_most_files(spark, data_dir, tmp_path):
    db = read_marketplace(spark, f"{data_dir}/sf0.1", reports.REPORT_TABLES)
    stored = storage.layout_by_date_and_project(spark, db=db, target=str(tmp_path), files=64)
    ranges = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in ("payment_date", "project_id") for n, f in (("least", F.min), ("most", F.max))]).collect()
    assert len(ranges) >= 60
    holds = lambda c, low, high: sum(r[f"least_{c}"] is not None and r[f"least_{c}"] <= high and r[f"most_{c}"] >= low for r in ranges)
    assert holds("payment_date", d("2025-03-01"), d("2025-03-31")) <= 20
    ordinary = db["payments"].where("project_id > 1").select(F.percentile_approx("project_id", 0.5)).first()[0]
    assert holds("project_id", ordinary, ordinary) <= 20
    assert stored.exceptAll(db["payments"]).count() == db["payments"].exceptAll(stored).count() == 0
    ranked = lambda tables: [tuple(r) for r in reports.top_earners_ranked(spark, db=tables, as_of="2026-06-30").collect()]
    assert ranked({**db, "payments": stored}) == ranked(db)


def test_odd_rows_stay_and_existing_tables_too(spark, tmp_path):
    rows = [(1, None, m("1.00"), d("2024-01-01")), (2, 1, None, None), (2, 1, None, None), (None, None, None, None), (3, -5, m("2.00"), d("1969-01-01"))]
    db = make_db(spark, payments=rows)
    stored = storage.layout_by_date_and_project(spark, db=db, target=str(tmp_path), files=3)
    assert Counter(map(tuple, stored.collect())) == Counter(rows)
    with pytest.raises(Exception, match="already exists"):
        storage.layout_by_date_and_project(spark, db=make_db(spark), target=str(tmp_path))
    assert stored.count() == 5
    assert storage.layout_by_date_and_project(spark, db=make_db(spark)).count() == 0

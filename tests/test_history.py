"""Reports on restated months, cohorts, baskets, late deliveries and final enrolment."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline.operators import spread
from ledgerline.plans import history, seats
from ledgerline.sources import read_table
from tests.conftest import compare, duck_for, shop_rows, write_shop


@pytest.mark.parametrize("name", ["monthly_sales_as_reported", "customer_cohort_retention",
                                  "products_bought_together", "late_shipments"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    compare(getattr(history, name)(spark, odd_dir), duck_for(odd_dir),
            getattr(history, f"{name.upper()}_SQL"))


def test_tasks_follow_the_number_of_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 30)
    baskets = [(1, 2020, None, [*range(i, 12), 11]) for i in (0, 0, 0, 0, 0, 1, 11)]
    shop = write_shop(spark, tmp_path, **shop_rows(baskets))
    found = history.products_bought_together(spark, shop)
    pairs = 5 * 66 + 55
    dealt = re.findall(r"hashpartitioning\(sales_order_id#\d+L?, (\d+)\)",
                       found._jdf.queryExecution().executedPlan().toString())
    assert dealt and {int(n) for n in dealt} == {-(-pairs // 30)}
    compare(found, duck_for(shop), history.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_no_orders_have_no_pairs(spark, tmp_path):
    shop = write_shop(spark, tmp_path, **{name: [] for name in shop_rows([])})
    assert history.products_bought_together(spark, shop).isEmpty()


def test_date_formats_are_callable_by_name_on_any_table(spark, odd_dir):
    history.late_shipments(spark, odd_dir)
    got = spark.sql("SELECT format_us_date(d), format_compact_date(d), format_us_date(NULL) "
                    "FROM VALUES (TIMESTAMP_NTZ '2006-11-21 23:34:00') t(d)").first()
    assert tuple(got) == ("11/21/2006", "20061121", None)


def test_late_rows_restate_past_months(spark, tmp_path, odd_dir):
    """Made-up history of one order: reported, restated, disputed, then cancelled."""
    template = read_table(spark, odd_dir, "order_headers").limit(1).first().asDict()

    def row(order, revision, loaded, status, amount):
        return {**template, "sales_order_id": order, "revision_number": revision, "status": status,
                "order_date": dt.datetime(2020, 1, 31), "sub_total": Decimal(amount),
                "loaded_at": dt.datetime(2020, loaded, 2)}
    rows = [row(1, 1, 1, 5, 10), row(1, 1, 1, 5, 10), row(1, 2, 3, 5, 7), row(1, 1, 4, 5, 99),
            row(1, 2, 5, 5, 8), row(1, 2, 5, 5, 9), row(1, 3, 7, 6, 9), row(2, 1, 6, 5, 4)]
    schema = read_table(spark, odd_dir, "order_headers").schema
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "order_headers.parquet"))
    got = history.monthly_sales_as_reported(spark, str(tmp_path)).orderBy("report_month").collect()
    assert [(r.report_month.month, r.order_count, r.total_sales) for r in got] == [
        (1, 1, 10), (2, 1, 10), (3, 1, 7), (4, 1, 7), (5, 0, 0), (6, 1, 4), (7, 1, 4)]
    assert [r.restated_by for r in got] == [None, 0, -3, 0, -7, 4, 0]


def test_rosters_match_requests_applied_one_by_one(spark, odd_dir):
    start = {r.student_id: r.subject_id for r in seats.allocate_seats(spark, odd_dir).collect()
             if r.subject_id is not None}
    now = dict(start)
    requests = read_table(spark, odd_dir, "allotment_requests").collect()
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        if r.requested_subject_id is not None:
            now[r.student_id] = r.requested_subject_id
    allotted, enrolled = Counter(start.values()), Counter(now.values())
    out = Counter(s for i, s in start.items() if now[i] != s)
    into = Counter(s for i, s in now.items() if start.get(i) != s)
    got = seats.subject_rosters_after_changes(spark, odd_dir).collect()
    assert len(got) == read_table(spark, odd_dir, "subjects").count()
    for r in got:
        s = r.subject_id
        assert (r.allotted, r.moved_out, r.moved_in, r.enrolled) == (
            allotted[s], out[s], into[s], enrolled[s])
        assert r.enrolled == r.allotted - r.moved_out + r.moved_in

"""Ordered and calendar analytics: DuckDB comparisons and small exact cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.calendar import date_dimension
from ledgerline.operators.ordered import date_islands, forward_fill
from ledgerline.plans import analytics
from tests.conftest import compare, duck_for

CASES = [
    ("order_date_islands", analytics.order_date_islands, analytics.ORDER_DATE_ISLANDS_SQL),
    ("daily_buyer_leaderboard", analytics.daily_buyer_leaderboard,
     analytics.DAILY_BUYER_LEADERBOARD_SQL),
    ("forward_fill_customer_phone", analytics.forward_fill_customer_phone,
     analytics.FORWARD_FILL_CUSTOMER_PHONE_SQL),
    ("date_dimension_order_span", analytics.date_dimension_order_span,
     analytics.DATE_DIMENSION_ORDER_SPAN_SQL),
    ("monthly_sales_by_fiscal_period", analytics.monthly_sales_by_fiscal_period,
     analytics.MONTHLY_SALES_BY_FISCAL_PERIOD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name, job, sql, where):
    base = sf_dir if where == "sf0.01" else odd_dir
    compare(job(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("job,key,col,sql", [
    (analytics.approx_daily_distinct_buyers, "order_day", "buyers_estimate",
     "SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) FROM order_headers GROUP BY 1"),
    (analytics.approx_subject_demand, "subject_id", "students_estimate",
     "SELECT subject_id, count(DISTINCT student_id) FROM seat_choices GROUP BY 1"),
])
def test_sketch_estimates_within_five_percent(spark, sf_dir, duck, job, key, col, sql):
    truth = dict(duck.execute(sql).fetchall())
    got = {r[key]: r[col] for r in job(spark, sf_dir).collect()}
    assert set(got) == set(truth)
    for k, n in truth.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0.5), (k, got[k], n)


def test_islands_example(spark):
    tasks = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 2)), (1, dt.date(2024, 1, 5)),
         (1, dt.date(2024, 1, 2))], "k int, d date")
    got = sorted(tuple(r) for r in date_islands(tasks, ["k"], "d").collect())
    assert got == [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 2),
                   (1, dt.date(2024, 1, 5), dt.date(2024, 1, 6), 1)]


@pytest.mark.parametrize("bucketed", [False, True])
def test_forward_fill_cases(spark, bucketed):
    rows = [("hzl", 1, 3456), ("hzl", 2, None), ("hzl", 3, None), ("hzl", 4, None),
            ("SC", 1, 32456), ("SC", 2, None), ("SC", 3, None), ("SC", 4, None),
            ("SC", 5, 345), ("SC", 6, None),
            ("lead", 1, None), ("lead", 2, 0), ("lead", 3, None),
            ("none", 1, None), ("none", 2, None)]
    df = spark.createDataFrame(rows, "g string, m int, v int")
    bucket = (F.col("m") / 2).cast("int") if bucketed else None
    got = sorted(tuple(r) for r in forward_fill(df, ["g"], ["m"], ["v"], bucket=bucket).collect())
    assert got == sorted([("hzl", m, 3456) for m in range(1, 5)]
                         + [("SC", m, 32456) for m in range(1, 5)] + [("SC", 5, 345), ("SC", 6, 345)]
                         + [("lead", 2, 0), ("lead", 3, 0)])
    kept = forward_fill(df, ["g"], ["m"], ["v"], drop_leading=False, bucket=bucket)
    assert kept.count() == len(rows)


def test_date_dimension_known_days(spark):
    dims = date_dimension(spark.createDataFrame([(2020,), (2020,)], "year int"))
    rows = {r.date_key: r for r in dims.collect()}
    assert len(rows) == 366
    assert sum(r.is_weekend for r in rows.values()) == 104
    d = rows[dt.date(2020, 7, 14)]
    assert (d.day_number_of_week, d.day_name_of_week, d.day_number_of_year,
            d.week_number_of_year, d.calendar_quarter, d.calendar_semester) == (
        3, "Tuesday", 196, 29, 3, 2)
    d = rows[dt.date(2020, 12, 31)]
    assert (d.day_number_of_week, d.week_number_of_year, d.is_weekend) == (5, 53, False)


def test_date_dimension_reload_keeps_one_copy(spark, sf_dir, tmp_path):
    first = analytics.date_dimension_order_span(spark, sf_dir, target=str(tmp_path / "v1"))
    older = date_dimension(spark.createDataFrame([(1990,)], "year int"))
    mixed = analytics.load_date_dimension(older, first, str(tmp_path / "v2"))
    again = analytics.date_dimension_order_span(spark, sf_dir, mixed, str(tmp_path / "v3"))
    assert again.count() == again.select("date_key").distinct().count()
    assert again.count() == first.count() + 365

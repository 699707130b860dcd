"""Demand forecasts and the erasure of personal data."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import forecast, privacy, sales
from ledgerline.sources import read_table
from tests.conftest import compare, duck_for


def test_forecast_matches_sql_on_odd_rows(spark, odd_dir):
    compare(forecast.product_demand_forecast(spark, odd_dir), duck_for(odd_dir),
            forecast.PRODUCT_DEMAND_FORECAST_SQL)


def test_forecast_beats_repeating_the_previous_month(spark, sf_dir):
    rows = forecast.product_demand_forecast(spark, sf_dir).collect()
    units = {(r.product_id, r.forecast_month): r.actual_units for r in rows}
    months = sorted({month for _, month in units})
    error = repeated = 0
    for (product, month), actual in units.items():
        at = months.index(month)
        if actual is not None and at:  # the first month's predecessor is not in the report
            repeated += (actual - units[product, months[at - 1]]) ** 2
    past = [r for r in rows if r.actual_units is not None]
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in past if r.forecast_month != months[0])
    assert error <= 0.7 * repeated
    total = sum(r.actual_units for r in past)
    assert abs(sum(r.forecast_units for r in past) - total) <= 0.25 * total
    assert len(months) == 13 and all(r.forecast_units >= 0 for r in rows)


def test_erasure_keeps_rows_and_sales_and_can_be_repeated(spark, odd_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    report = privacy.erase_inactive_customers(spark, odd_dir, first)
    compare(report, duck_for(odd_dir), privacy.ERASE_INACTIVE_CUSTOMERS_SQL)
    gone = {r.customer_id for r in report.collect()}
    assert gone
    again = privacy.erase_inactive_customers(spark, first, second)
    assert sorted(again.collect()) == sorted(report.collect())
    for name, erased in privacy.ERASED.items():
        before, after, repeated = (read_table(spark, d, name) for d in (odd_dir, first, second))
        kept = [c for c in before.columns if c not in erased]
        active = ~F.coalesce(F.col("customer_id").isin(gone), F.lit(False))
        for a, b in [(before.select(kept), after.select(kept)), (after, repeated),
                     (before.where(active), after.where(active))]:
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        for row in after.where(~active).select(*erased).distinct().collect():
            assert row.asDict() == erased
    assert sales.total_revenue(spark, first).collect() == sales.total_revenue(spark, odd_dir).collect()

"""Plan checks: no Cartesian products or nested-loop joins in the reports,
and current-version reads keep the long comment column out of the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.plans import analytics, catalog, quality, sales, staff, warehouse


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [sales.top_countries_by_sales, sales.top_customers_by_sales, sales.revenue_per_product,
        sales.customers_without_orders, sales.order_total_reconciliation,
        sales.discontinued_products_ordered, catalog.view_customer_orders,
        catalog.view_active_products, staff.staff_with_supervisor, staff.classify_staff_tree,
        analytics.daily_buyer_leaderboard, analytics.order_date_islands,
        analytics.monthly_sales_by_fiscal_period, quality.check_column_rules,
        warehouse.orders_with_customer_version, warehouse.customer_dimension_as_of]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_nested_loop_join(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [sales.top_countries_by_sales, sales.total_revenue,
                                 sales.best_customer_orders])
def test_current_orders_scan_skips_comment(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("comment" not in line for line in schemas)


def test_leaderboard_period_reaches_scan(spark, sf_dir):
    text = plan_text(analytics.daily_buyer_leaderboard(spark, sf_dir))
    assert "GreaterThanOrEqual(order_date,1998-03-01" in text


def test_range_filter_reaches_scan(spark, sf_dir):
    text = plan_text(catalog.low_stock_products(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(units_in_stock), IsNotNull(units_on_order)" in text

"""Sales reports against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from ledgerline.sources import read_table
from ledgerline.plans import sales
from tests.conftest import compare

CASES = [
    ("earliest_order", sales.earliest_order, sales.EARLIEST_ORDER_SQL),
    ("most_expensive_order", sales.most_expensive_order, sales.MOST_EXPENSIVE_ORDER_SQL),
    ("first_five_orders", sales.first_five_orders, sales.FIRST_FIVE_ORDERS_SQL),
    ("total_revenue", sales.total_revenue, sales.TOTAL_REVENUE_SQL),
    ("sales_by_country", sales.sales_by_country, sales.SALES_BY_COUNTRY_SQL),
    ("top_countries_by_sales", sales.top_countries_by_sales, sales.TOP_COUNTRIES_BY_SALES_SQL),
    ("top_customers_by_sales", sales.top_customers_by_sales, sales.TOP_CUSTOMERS_BY_SALES_SQL),
    ("orders_per_customer", sales.orders_per_customer, sales.ORDERS_PER_CUSTOMER_SQL),
    ("customers_over_3_orders", sales.customers_over_3_orders, sales.CUSTOMERS_OVER_3_ORDERS_SQL),
    ("best_customer_orders", sales.best_customer_orders, sales.BEST_CUSTOMER_ORDERS_SQL),
    ("sales_by_employee", sales.sales_by_employee, sales.SALES_BY_EMPLOYEE_SQL),
    ("employee_orders_for_code_range", sales.employee_orders_for_code_range,
     sales.EMPLOYEE_ORDERS_FOR_CODE_RANGE_SQL),
    ("orders_since_date", sales.orders_since_date, sales.ORDERS_SINCE_DATE_SQL),
    ("orders_shipped_to_country", sales.orders_shipped_to_country,
     sales.ORDERS_SHIPPED_TO_COUNTRY_SQL),
    ("orders_of_customers_without_fax", sales.orders_of_customers_without_fax,
     sales.ORDERS_OF_CUSTOMERS_WITHOUT_FAX_SQL),
    ("format_order_dates", sales.format_order_dates, sales.FORMAT_ORDER_DATES_SQL),
    ("customers_with_orders", sales.customers_with_orders, sales.CUSTOMERS_WITH_ORDERS_SQL),
    ("customers_without_orders", sales.customers_without_orders,
     sales.CUSTOMERS_WITHOUT_ORDERS_SQL),
    ("avg_quantity_per_order", sales.avg_quantity_per_order, sales.AVG_QUANTITY_PER_ORDER_SQL),
    ("min_max_quantity_per_order", sales.min_max_quantity_per_order,
     sales.MIN_MAX_QUANTITY_PER_ORDER_SQL),
    ("orders_over_300_units", sales.orders_over_300_units, sales.ORDERS_OVER_300_UNITS_SQL),
    ("orders_over_200_value", sales.orders_over_200_value, sales.ORDERS_OVER_200_VALUE_SQL),
    ("revenue_per_product", sales.revenue_per_product, sales.REVENUE_PER_PRODUCT_SQL),
    ("order_lines_with_product_names", sales.order_lines_with_product_names,
     sales.ORDER_LINES_WITH_PRODUCT_NAMES_SQL),
    ("products_never_ordered", sales.products_never_ordered, sales.PRODUCTS_NEVER_ORDERED_SQL),
    ("order_total_reconciliation", sales.order_total_reconciliation,
     sales.ORDER_TOTAL_RECONCILIATION_SQL),
    ("products_shipped_to_country", sales.products_shipped_to_country,
     sales.PRODUCTS_SHIPPED_TO_COUNTRY_SQL),
    ("discontinued_products_ordered", sales.discontinued_products_ordered,
     sales.DISCONTINUED_PRODUCTS_ORDERED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sales_job_matches_sql(spark, sf_dir, duck, name, job, sql):
    compare(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sales_job_on_odd_rows(spark, odd_dir, name, job, sql):
    from tests.conftest import duck_for
    compare(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_top_countries_sorted(spark, sf_dir):
    rows = sales.top_countries_by_sales(spark, sf_dir).orderBy("sales_rank").collect()
    totals = [r.total_sales for r in rows]
    assert totals == sorted(totals, reverse=True)
    assert [r.sales_rank for r in rows] == list(range(1, len(rows) + 1))


def test_product_filters(spark, sf_dir, duck):
    compare(sales.customers_who_bought_product(spark, sf_dir, "Velvet Cardamom"), duck,
            sales.customers_who_bought_product_sql("Velvet Cardamom"))
    compare(sales.product_ship_postal_codes(spark, sf_dir, "velvet cardamom "), duck,
            sales.product_ship_postal_codes_sql("Velvet Cardamom"))


def test_timestamp_bounds_ignore_session_time_zone(spark, sf_dir):
    before = sales.orders_since_date(spark, sf_dir).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sales.orders_since_date(spark, sf_dir).count() == before
        assert sales.discontinued_products_ordered(spark, sf_dir).count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_customer_of_a_replaced_revision_has_no_orders(spark, sf_dir, tmp_path):
    """The second revision of an order, made up for the test, names another customer."""
    row = read_table(spark, sf_dir, "order_headers").limit(1)
    first = row.withColumns({"customer_id": F.lit(1).cast("long"),
                             "revision_number": F.lit(1).cast("int")})
    second = row.withColumns({"customer_id": F.lit(2).cast("long"),
                              "revision_number": F.lit(2).cast("int")})
    schema = row.schema
    both = first.select([F.col(f.name).cast(f.dataType) for f in schema]).union(
        second.select([F.col(f.name).cast(f.dataType) for f in schema]))
    both.write.parquet(str(tmp_path / "order_headers.parquet"))
    counts = sales.orders_per_customer(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, counts)) == [(1, 0), (2, 1)]

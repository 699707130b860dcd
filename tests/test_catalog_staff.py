"""Catalog and staff reports against DuckDB SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from ledgerline.operators.tree import ancestor_chains, classify_tree_nodes
from ledgerline.plans import catalog, staff
from ledgerline.plans.staff import truncation_error
from tests.conftest import compare, duck_for

CASES = [
    ("customers_company_ends_n", catalog.customers_company_ends_n,
     catalog.CUSTOMERS_COMPANY_ENDS_N_SQL),
    ("customers_in_countries", catalog.customers_in_countries, catalog.CUSTOMERS_IN_COUNTRIES_SQL),
    ("products_sorted_by_name", catalog.products_sorted_by_name,
     catalog.PRODUCTS_SORTED_BY_NAME_SQL),
    ("products_name_starts_a", catalog.products_name_starts_a, catalog.PRODUCTS_NAME_STARTS_A_SQL),
    ("low_stock_products", catalog.low_stock_products, catalog.LOW_STOCK_PRODUCTS_SQL),
    ("products_per_supplier", catalog.products_per_supplier, catalog.PRODUCTS_PER_SUPPLIER_SQL),
    ("view_active_products", catalog.view_active_products, catalog.VIEW_ACTIVE_PRODUCTS_SQL),
    ("view_customer_orders", catalog.view_customer_orders, catalog.VIEW_CUSTOMER_ORDERS_SQL),
    ("buyer_location_extent", catalog.buyer_location_extent, catalog.BUYER_LOCATION_EXTENT_SQL),
    ("staff_first_name_contains_a", staff.staff_first_name_contains_a,
     staff.STAFF_FIRST_NAME_CONTAINS_A_SQL),
    ("staff_with_supervisor", staff.staff_with_supervisor, staff.STAFF_WITH_SUPERVISOR_SQL),
    ("manager_report_counts", staff.manager_report_counts, staff.MANAGER_REPORT_COUNTS_SQL),
    ("managers_over_4_reports", staff.managers_over_4_reports, staff.MANAGERS_OVER_4_REPORTS_SQL),
    ("classify_staff_tree", staff.classify_staff_tree, staff.CLASSIFY_STAFF_TREE_SQL),
    ("staff_reporting_chain", staff.staff_reporting_chain, staff.STAFF_REPORTING_CHAIN_SQL),
    ("swap_name_columns", staff.swap_name_columns, staff.SWAP_NAME_COLUMNS_SQL),
    ("title_name_pivot", staff.title_name_pivot, staff.TITLE_NAME_PIVOT_SQL),
    ("salary_truncation_error", staff.salary_truncation_error, staff.SALARY_TRUNCATION_ERROR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name, job, sql, where):
    base = sf_dir if where == "sf0.01" else odd_dir
    compare(job(spark, base), duck_for(base), sql)


def test_parameterised_lookups(spark, sf_dir, duck):
    compare(catalog.customers_in_cities(spark, sf_dir, [" brightholm", "EASTBRIDGE"]), duck,
            catalog.customers_in_cities_sql(["Brightholm", "Eastbridge"]))
    compare(catalog.supplier_catalog(spark, sf_dir, "marrow imports ab"), duck,
            catalog.supplier_catalog_sql("Marrow Imports AB"))


def test_products_sorted_positions_are_dense(spark, sf_dir):
    rows = catalog.products_sorted_by_name(spark, sf_dir).collect()
    assert sorted(r.sort_position for r in rows) == list(range(1, len(rows) + 1))


def test_classify_tree_root_wins_and_null_parents(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None)], "id long, p long")
    got = {r.id: r.node_type for r in classify_tree_nodes(df, "id", "p").collect()}
    assert got == {1: "Root", 2: "Inner", 3: "Leaf", 4: "Root"}


def test_ancestor_chain_stops_at_cycle_and_unknown_parent(spark):
    # 1 -> 2 -> 3 -> 1 is a cycle; 5 points to an id that is not in the table.
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (5, 99), (6, None)], "id long, p long")
    got = sorted(tuple(r) for r in ancestor_chains(df, "id", "p").collect())
    assert got == [(1, 2, 1), (1, 3, 2), (2, 1, 2), (2, 3, 1), (3, 1, 1), (3, 2, 2), (5, 99, 1)]


def test_truncation_error_example(spark):
    df = spark.createDataFrame([Row(s=1000), Row(s=2005), Row(s=None)], "s int")
    assert truncation_error(df, "s").collect()[0][0] == 1353

"""Customer and product lookups, catalog views and location extent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import (ends_with_letter, equals_ignore_case, in_ignore_case,
                                       starts_with_letter)
from ledgerline.operators.current import current_lines, current_orders
from ledgerline.operators.ranking import global_row_number
from ledgerline.plans.sql_common import with_current
from ledgerline.sources import read_table

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def customers_company_ends_n(spark: SparkSession, base_dir: str, letter: str = "n") -> DataFrame:
    return (read_table(spark, base_dir, "buyers")
            .where(ends_with_letter("company_name", letter))
            .select("customer_id", "company_name"))


CUSTOMERS_COMPANY_ENDS_N_SQL = """
SELECT customer_id, company_name FROM buyers
WHERE lower(regexp_replace(company_name, '\\s+$', '')) LIKE '%n'"""


def customers_in_cities(spark: SparkSession, base_dir: str,
                        cities: Sequence[str] = ("Berlin", "London")) -> DataFrame:
    return (read_table(spark, base_dir, "buyers").where(in_ignore_case("city", cities))
            .select("customer_id", "first_name", "last_name", "city"))


def customers_in_cities_sql(cities: Sequence[str]) -> str:
    wanted = ", ".join(f"'{c.strip().lower()}'" for c in cities)
    return f"""
SELECT customer_id, first_name, last_name, city FROM buyers
WHERE lower({_TRIM.format(c='city')}) IN ({wanted})"""


def customers_in_countries(spark: SparkSession, base_dir: str,
                           countries: Sequence[str] = ("United Kingdom", "United States")
                           ) -> DataFrame:
    return (read_table(spark, base_dir, "buyers").where(in_ignore_case("country_region", countries))
            .select("customer_id", "first_name", "last_name", "country_region"))


CUSTOMERS_IN_COUNTRIES_SQL = f"""
SELECT customer_id, first_name, last_name, country_region FROM buyers
WHERE lower({_TRIM.format(c='country_region')}) IN ('united kingdom', 'united states')"""


def products_sorted_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """All products with their place when sorted by name ignoring case, then
    name as stored, then id; NULL names last. Numbered without a one-task window."""
    products = read_table(spark, base_dir, "products").select("product_id", "name")
    order = [F.lower("name").asc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("product_id")]
    return (global_row_number(products, order, "sort_position")
            .select("sort_position", "product_id", "name"))


PRODUCTS_SORTED_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY lower(name) NULLS LAST, name NULLS LAST, product_id)
       AS sort_position, product_id, name FROM products"""


def products_name_starts_a(spark: SparkSession, base_dir: str, letter: str = "a") -> DataFrame:
    return (read_table(spark, base_dir, "products").where(starts_with_letter("name", letter))
            .select("product_id", "name", "category", "list_price"))


PRODUCTS_NAME_STARTS_A_SQL = """
SELECT product_id, name, category, list_price FROM products
WHERE lower(regexp_replace(name, '^\\s+', '')) LIKE 'a%'"""


def low_stock_products(spark: SparkSession, base_dir: str, below: int = 10) -> DataFrame:
    return (read_table(spark, base_dir, "products")
            .where((F.col("units_in_stock") < below) & (F.col("units_on_order") == 0))
            .select("product_id", "name", "units_in_stock", "units_on_order"))


LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, name, units_in_stock, units_on_order FROM products
WHERE units_in_stock < 10 AND units_on_order = 0"""


def products_per_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "products").groupBy("supplier_id")
            .agg(F.count("*").alias("product_count")))


PRODUCTS_PER_SUPPLIER_SQL = """
SELECT supplier_id, count(*) AS product_count FROM products GROUP BY 1"""


def supplier_catalog(spark: SparkSession, base_dir: str,
                     supplier: str = "Specialty Biscuits, Ltd.") -> DataFrame:
    """Products of every maker whose trimmed company name equals ``supplier``."""
    makers = (read_table(spark, base_dir, "makers")
              .where(equals_ignore_case("company_name", supplier)).select("supplier_id"))
    return (read_table(spark, base_dir, "products").join(makers, "supplier_id", "left_semi")
            .select("product_id", "name", "category", "supplier_id"))


def supplier_catalog_sql(supplier: str) -> str:
    return f"""
SELECT product_id, name, category, supplier_id FROM products WHERE supplier_id IN (
  SELECT supplier_id FROM makers
  WHERE lower({_TRIM.format(c='company_name')}) = '{supplier.strip().lower()}')"""


def active_products(products: DataFrame, makers: DataFrame) -> DataFrame:
    """Products not discontinued whose supplier is a known maker."""
    return (products.where(F.col("discontinued_date").isNull())
            .join(makers.select("supplier_id", F.col("company_name").alias("supplier_company_name")),
                  "supplier_id")
            .select("product_id", "name", "quantity_per_unit", "list_price",
                    "supplier_company_name", "category"))


def view_active_products(spark: SparkSession, base_dir: str,
                         view_name: str = "active_products") -> DataFrame:
    """Register and return the active-products view."""
    view = active_products(read_table(spark, base_dir, "products"),
                           read_table(spark, base_dir, "makers"))
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


VIEW_ACTIVE_PRODUCTS_SQL = """
SELECT p.product_id, p.name, p.quantity_per_unit, p.list_price,
       m.company_name AS supplier_company_name, p.category
FROM products p JOIN makers m ON m.supplier_id = p.supplier_id
WHERE p.discontinued_date IS NULL"""


def customer_orders(lines: DataFrame, orders: DataFrame, products: DataFrame,
                    buyers: DataFrame) -> DataFrame:
    """Order lines with buying company, order date, product name and line total.

    Lines join the (smaller) current orders first; products and buyers are
    dimensions that adaptive execution broadcasts when their measured size
    allows, otherwise the joins stay sort-merge and skewed keys are split.
    """
    return (lines.join(orders.select("sales_order_id", "customer_id", "order_date"),
                       "sales_order_id")
            .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
            .join(buyers.select("customer_id", "company_name"), "customer_id")
            .select("sales_order_detail_id", "company_name", "sales_order_id", "order_date",
                    "product_id", "product_name", "order_qty", "unit_price",
                    (F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price"))
                    .cast("decimal(30,4)").alias("line_total")))


def view_customer_orders(spark: SparkSession, base_dir: str,
                         view_name: str = "customer_orders") -> DataFrame:
    """Register and return the customer-orders view."""
    view = customer_orders(current_lines(read_table(spark, base_dir, "order_lines")),
                           current_orders(read_table(spark, base_dir, "order_headers")),
                           read_table(spark, base_dir, "products"),
                           read_table(spark, base_dir, "buyers"))
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


VIEW_CUSTOMER_ORDERS_SQL = with_current("""
SELECT l.sales_order_detail_id, b.company_name, l.sales_order_id, o.order_date, l.product_id,
       p.name AS product_name, l.order_qty, l.unit_price,
       CAST(l.order_qty * l.unit_price AS DECIMAL(30,4)) AS line_total
FROM current_lines l JOIN current_orders o USING (sales_order_id)
JOIN products p ON p.product_id = l.product_id
JOIN buyers b ON b.customer_id = o.customer_id""", lines=True)


def buyer_location_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manhattan distance across the bounding box of buyer coordinates."""
    b = read_table(spark, base_dir, "buyers")
    span = ((F.max("latitude") - F.min("latitude")) + (F.max("longitude") - F.min("longitude")))
    return b.agg(F.round(span, 4).alias("extent"))


BUYER_LOCATION_EXTENT_SQL = """
SELECT round((max(latitude) - min(latitude)) + (max(longitude) - min(longitude)), 4) AS extent
FROM buyers"""

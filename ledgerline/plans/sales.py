"""Sales reports over the order-entry tables.

Every report first reduces raw headers to current orders (highest revision,
then latest load) and raw lines to current lines (latest correction), so
re-sends, revisions and corrections never count twice. Money is summed as
exact decimals.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import compact_date, ntz, us_date
from ledgerline.functions.text import equals_ignore_case, norm_key
from ledgerline.operators.current import current_lines, current_orders
from ledgerline.operators.ranking import top_n_ranked
from ledgerline.operators.tables import anti_not_in
from ledgerline.plans.sql_common import with_current
from ledgerline.sources import read_table

SUM_MONEY = "decimal(38,4)"
ORDER_COLS = ["sales_order_id", "customer_id", "order_date", "sub_total"]


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_orders(read_table(spark, base_dir, "order_headers"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_lines(read_table(spark, base_dir, "order_lines"))


# ---------------------------------------------------------------- single orders

def earliest_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current order with the smallest order date (smallest id on ties)."""
    return (_orders(spark, base_dir).select(*ORDER_COLS)
            .orderBy("order_date", "sales_order_id").limit(1))


EARLIEST_ORDER_SQL = with_current("""
SELECT sales_order_id, customer_id, order_date, sub_total FROM current_orders
ORDER BY order_date, sales_order_id LIMIT 1""")


def most_expensive_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current order with the largest subtotal (smallest id on ties)."""
    return (_orders(spark, base_dir)
            .select("sales_order_id", "order_date", "sub_total")
            .orderBy(F.col("sub_total").desc(), "sales_order_id").limit(1))


MOST_EXPENSIVE_ORDER_SQL = with_current("""
SELECT sales_order_id, order_date, sub_total FROM current_orders
ORDER BY sub_total DESC, sales_order_id LIMIT 1""")


def first_five_orders(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` current orders with the smallest order numbers."""
    return (_orders(spark, base_dir).select(*ORDER_COLS)
            .orderBy("sales_order_id").limit(n))


FIRST_FIVE_ORDERS_SQL = with_current("""
SELECT sales_order_id, customer_id, order_date, sub_total FROM current_orders
ORDER BY sales_order_id LIMIT 5""")


# ---------------------------------------------------------------- totals and rankings

def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of current order subtotals; NULL when there are no orders."""
    return _orders(spark, base_dir).agg(
        F.sum("sub_total").cast(SUM_MONEY).alias("total_revenue"))


TOTAL_REVENUE_SQL = with_current("""
SELECT CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_revenue FROM current_orders""")


def sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and order count per ship-to country (trimmed, upper-cased)."""
    return (_orders(spark, base_dir)
            .groupBy(norm_key("ship_to_country_region").alias("country"))
            .agg(F.sum("sub_total").cast(SUM_MONEY).alias("total_sales"),
                 F.count("*").alias("order_count")))


SALES_BY_COUNTRY_SQL = with_current("""
SELECT upper(regexp_replace(ship_to_country_region, '^\\s+|\\s+$', '', 'g')) AS country,
       CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_sales, count(*) AS order_count
FROM current_orders GROUP BY 1""")


def top_countries_by_sales(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` ship-to countries with the highest sales, ranked 1..k."""
    totals = (sales_by_country(spark, base_dir)
              .where(F.col("country").isNotNull())
              .select("country", "total_sales"))
    return top_n_ranked(totals, k, [F.col("total_sales").desc(), F.col("country")],
                        "sales_rank").select("sales_rank", "country", "total_sales")


TOP_COUNTRIES_BY_SALES_SQL = with_current("""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, country) AS INTEGER) AS sales_rank,
       country, total_sales
FROM (SELECT upper(regexp_replace(ship_to_country_region, '^\\s+|\\s+$', '', 'g')) AS country,
             CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_sales
      FROM current_orders WHERE ship_to_country_region IS NOT NULL GROUP BY 1)
ORDER BY total_sales DESC, country LIMIT 10""")


def top_customers_by_sales(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the largest current-order totals; buyers without
    orders have NULL totals and rank last."""
    totals = (_orders(spark, base_dir).groupBy("customer_id")
              .agg(F.sum("sub_total").cast(SUM_MONEY).alias("total_sales")))
    buyers = read_table(spark, base_dir, "buyers").select(
        "customer_id", "first_name", "middle_name", "last_name")
    ranked = buyers.join(totals, "customer_id", "left")
    return top_n_ranked(ranked, k, [F.col("total_sales").desc_nulls_last(), F.col("customer_id")],
                        "sales_rank").select("sales_rank", "customer_id", "first_name",
                                             "middle_name", "last_name", "total_sales")


TOP_CUSTOMERS_BY_SALES_SQL = with_current("""
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC NULLS LAST, b.customer_id)
            AS INTEGER) AS sales_rank,
       b.customer_id, b.first_name, b.middle_name, b.last_name, t.total_sales
FROM buyers b LEFT JOIN (SELECT customer_id, CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_sales
                         FROM current_orders GROUP BY 1) t USING (customer_id)
ORDER BY t.total_sales DESC NULLS LAST, b.customer_id LIMIT 10""")


def orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per customer key (never per name).

    A customer found only on replaced revisions has 0.
    """
    counts = (_orders(spark, base_dir).groupBy("customer_id")
              .agg(F.count_distinct("sales_order_id").alias("order_count")))
    everyone = read_table(spark, base_dir, "order_headers").select("customer_id").distinct()
    return everyone.join(counts, "customer_id", "left").fillna(0, ["order_count"])


ORDERS_PER_CUSTOMER_SQL = with_current("""
SELECT h.customer_id, count(DISTINCT c.sales_order_id) AS order_count
FROM order_headers h LEFT JOIN current_orders c USING (customer_id) GROUP BY 1""")


def customers_over_3_orders(spark: SparkSession, base_dir: str, above: int = 3) -> DataFrame:
    """Customers with more than ``above`` current orders, with their names."""
    counts = orders_per_customer(spark, base_dir).where(F.col("order_count") > above)
    buyers = read_table(spark, base_dir, "buyers").select("customer_id", "first_name", "last_name")
    return (counts.join(buyers, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "order_count"))


CUSTOMERS_OVER_3_ORDERS_SQL = with_current("""
SELECT c.customer_id, b.first_name, b.last_name, c.order_count
FROM (SELECT customer_id, count(*) AS order_count FROM current_orders GROUP BY 1
      HAVING count(*) > 3) c
LEFT JOIN buyers b USING (customer_id)""")


def best_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current orders of the customer(s) tied for the most orders."""
    orders = _orders(spark, base_dir)
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    top = counts.where(F.col("n") == counts.agg(F.max("n")).scalar())
    return orders.join(top, "customer_id", "left_semi").select(*ORDER_COLS)


BEST_CUSTOMER_ORDERS_SQL = with_current("""
, counts AS (SELECT customer_id, count(*) AS n FROM current_orders GROUP BY 1)
SELECT sales_order_id, customer_id, order_date, sub_total FROM current_orders
WHERE customer_id IN (SELECT customer_id FROM counts WHERE n = (SELECT max(n) FROM counts))""")


def sales_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and order count per employee id (NULL its own row), with names."""
    totals = (_orders(spark, base_dir).groupBy("employee_id")
              .agg(F.sum("sub_total").cast(SUM_MONEY).alias("total_sales"),
                   F.count("*").alias("order_count")))
    staff = read_table(spark, base_dir, "staff").select("employee_id", "first_name", "last_name")
    return (totals.join(staff, "employee_id", "left")
            .select("employee_id", "first_name", "last_name", "total_sales", "order_count"))


SALES_BY_EMPLOYEE_SQL = with_current("""
SELECT t.employee_id, s.first_name, s.last_name, t.total_sales, t.order_count
FROM (SELECT employee_id, CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_sales,
             count(*) AS order_count FROM current_orders GROUP BY 1) t
LEFT JOIN staff s ON s.employee_id = t.employee_id""")


def employee_orders_for_code_range(spark: SparkSession, base_dir: str,
                                   low: str = "A", high: str = "AO") -> DataFrame:
    """Orders per employee for buyers whose upper-cased code lies in [low, high]."""
    buyers = (read_table(spark, base_dir, "buyers")
              .where(F.upper("customer_code").between(low, high))
              .select("customer_id"))
    return (_orders(spark, base_dir).join(buyers, "customer_id", "left_semi")
            .groupBy("employee_id").agg(F.count("*").alias("order_count")))


EMPLOYEE_ORDERS_FOR_CODE_RANGE_SQL = with_current("""
SELECT employee_id, count(*) AS order_count FROM current_orders
WHERE customer_id IN (SELECT customer_id FROM buyers
                      WHERE upper(customer_code) BETWEEN 'A' AND 'AO')
GROUP BY 1""")


# ---------------------------------------------------------------- filters on orders

def orders_since_date(spark: SparkSession, base_dir: str,
                      since: dt.datetime = dt.datetime(1996, 12, 31)) -> DataFrame:
    """Current orders placed at or after ``since``. The bound applies to the
    current version, so it is filtered after the version choice: a revision
    may move an order's date in or out of range."""
    return (_orders(spark, base_dir).where(F.col("order_date") >= ntz(since))
            .select(*ORDER_COLS))


ORDERS_SINCE_DATE_SQL = with_current("""
SELECT sales_order_id, customer_id, order_date, sub_total FROM current_orders
WHERE order_date >= TIMESTAMP '1996-12-31 00:00:00'""")


def orders_shipped_to_country(spark: SparkSession, base_dir: str,
                              country: str = "Canada") -> DataFrame:
    """Current orders whose trimmed ship-to country equals ``country``, any case."""
    return (_orders(spark, base_dir)
            .where(equals_ignore_case("ship_to_country_region", country))
            .select("sales_order_id", "customer_id", "order_date", "ship_to_country_region"))


ORDERS_SHIPPED_TO_COUNTRY_SQL = with_current("""
SELECT sales_order_id, customer_id, order_date, ship_to_country_region FROM current_orders
WHERE lower(regexp_replace(ship_to_country_region, '^\\s+|\\s+$', '', 'g')) = 'canada'""")


def orders_of_customers_without_fax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders of known buyers whose fax is NULL (blank counts as a fax)."""
    no_fax = read_table(spark, base_dir, "buyers").where(F.col("fax").isNull()).select("customer_id")
    return (_orders(spark, base_dir).join(no_fax, "customer_id", "left_semi")
            .select("sales_order_id", "customer_id", "order_date"))


ORDERS_OF_CUSTOMERS_WITHOUT_FAX_SQL = with_current("""
SELECT sales_order_id, customer_id, order_date FROM current_orders
WHERE customer_id IN (SELECT customer_id FROM buyers WHERE fax IS NULL)""")


def format_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current order's date as MM/dd/yyyy and yyyyMMdd."""
    return _orders(spark, base_dir).select(
        "sales_order_id", us_date("order_date").alias("us_date"),
        compact_date("order_date").alias("compact_date"))


FORMAT_ORDER_DATES_SQL = with_current("""
SELECT sales_order_id, strftime(order_date, '%m/%d/%Y') AS us_date,
       strftime(order_date, '%Y%m%d') AS compact_date FROM current_orders""")


# ---------------------------------------------------------------- buyers and orders

def customers_with_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers that appear on any order header, once each."""
    headers = read_table(spark, base_dir, "order_headers").select("customer_id")
    return (read_table(spark, base_dir, "buyers")
            .join(headers, "customer_id", "left_semi")
            .select("customer_id", "first_name", "middle_name", "last_name"))


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT customer_id, first_name, middle_name, last_name FROM buyers
WHERE customer_id IN (SELECT customer_id FROM order_headers)"""


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers on no order header, with ``NOT IN`` semantics: one NULL customer
    id among the headers empties the result (see ``anti_not_in``)."""
    headers = read_table(spark, base_dir, "order_headers").select("customer_id")
    return (anti_not_in(read_table(spark, base_dir, "buyers"), headers, "customer_id")
            .select("customer_id", "first_name", "last_name"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name FROM buyers
WHERE customer_id NOT IN (SELECT customer_id FROM order_headers)"""


# ---------------------------------------------------------------- line-level reports

def avg_quantity_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_lines(spark, base_dir).groupBy("sales_order_id")
            .agg(F.avg(F.col("order_qty").cast("double")).alias("avg_qty")))


AVG_QUANTITY_PER_ORDER_SQL = with_current("""
SELECT sales_order_id, avg(order_qty::DOUBLE) AS avg_qty FROM current_lines GROUP BY 1""",
                                          orders=False, lines=True)


def min_max_quantity_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_lines(spark, base_dir).groupBy("sales_order_id")
            .agg(F.min("order_qty").alias("min_qty"), F.max("order_qty").alias("max_qty")))


MIN_MAX_QUANTITY_PER_ORDER_SQL = with_current("""
SELECT sales_order_id, min(order_qty) AS min_qty, max(order_qty) AS max_qty
FROM current_lines GROUP BY 1""", orders=False, lines=True)


def orders_over_300_units(spark: SparkSession, base_dir: str, above: int = 300) -> DataFrame:
    return (_lines(spark, base_dir).groupBy("sales_order_id")
            .agg(F.sum(F.col("order_qty").cast("bigint")).alias("total_qty"))
            .where(F.col("total_qty") > above))


ORDERS_OVER_300_UNITS_SQL = with_current("""
SELECT sales_order_id, CAST(sum(order_qty) AS BIGINT) AS total_qty FROM current_lines
GROUP BY 1 HAVING sum(order_qty) > 300""", orders=False, lines=True)


def _line_value(qty: str = "order_qty", price: str = "unit_price") -> F.Column:
    return F.col(qty).cast("decimal(10,0)") * F.col(price)


def orders_over_200_value(spark: SparkSession, base_dir: str, above: int = 200) -> DataFrame:
    """Orders whose exact sum of quantity x unit price exceeds ``above``."""
    return (_lines(spark, base_dir).groupBy("sales_order_id")
            .agg(F.sum(_line_value()).cast(SUM_MONEY).alias("order_value"))
            .where(F.col("order_value") > above))


ORDERS_OVER_200_VALUE_SQL = with_current("""
SELECT sales_order_id, CAST(sum(order_qty * unit_price) AS DECIMAL(38,4)) AS order_value
FROM current_lines GROUP BY 1 HAVING sum(order_qty * unit_price) > 200""",
                                         orders=False, lines=True)


def revenue_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its exact line revenue; unsold products get NULL.

    Lines are aggregated per product before the join, so the hot product's
    lines are combined map-side instead of meeting in one join task.
    """
    revenue = (_lines(spark, base_dir).groupBy("product_id")
               .agg(F.sum(_line_value()).cast(SUM_MONEY).alias("total_revenue")))
    return (read_table(spark, base_dir, "products").select("product_id", "name")
            .join(revenue, "product_id", "left"))


REVENUE_PER_PRODUCT_SQL = with_current("""
SELECT p.product_id, p.name, r.total_revenue FROM products p
LEFT JOIN (SELECT product_id, CAST(sum(order_qty * unit_price) AS DECIMAL(38,4)) AS total_revenue
           FROM current_lines GROUP BY 1) r USING (product_id)""", orders=False, lines=True)


def order_lines_with_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    products = read_table(spark, base_dir, "products").select(
        "product_id", F.col("name").alias("product_name"))
    return (_lines(spark, base_dir).join(products, "product_id")
            .select("sales_order_detail_id", "sales_order_id", "product_id", "product_name",
                    "order_qty"))


ORDER_LINES_WITH_PRODUCT_NAMES_SQL = with_current("""
SELECT l.sales_order_detail_id, l.sales_order_id, l.product_id, p.name AS product_name, l.order_qty
FROM current_lines l JOIN products p USING (product_id)""", orders=False, lines=True)


def products_never_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_table(spark, base_dir, "order_lines").select("product_id")
    return (read_table(spark, base_dir, "products").select("product_id", "name")
            .join(lines, "product_id", "left_anti"))


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)"""


def order_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed subtotal against the net total of the order's current lines."""
    net = (F.col("order_qty").cast("double") * F.col("unit_price").cast("double")
           * (F.lit(1.0) - F.col("unit_price_discount").cast("double")))
    totals = (_lines(spark, base_dir)
              .where(F.col("order_qty").isNotNull() & F.col("unit_price").isNotNull())
              .groupBy("sales_order_id").agg(F.sum(net).alias("lines_total")))
    return (_orders(spark, base_dir).select("sales_order_id", "sub_total")
            .join(totals, "sales_order_id", "left")
            .withColumn("difference", F.col("sub_total").cast("double") - F.col("lines_total")))


ORDER_TOTAL_RECONCILIATION_SQL = with_current("""
SELECT o.sales_order_id, o.sub_total, t.lines_total, o.sub_total::DOUBLE - t.lines_total AS difference
FROM current_orders o LEFT JOIN (
    SELECT sales_order_id,
           sum(order_qty::DOUBLE * unit_price::DOUBLE * (1 - unit_price_discount::DOUBLE)) AS lines_total
    FROM current_lines WHERE order_qty IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1) t
USING (sales_order_id)""", lines=True)


# ---------------------------------------------------------------- product-centred joins

def _products_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return (read_table(spark, base_dir, "products")
            .where(equals_ignore_case("name", name)).select("product_id"))


def customers_who_bought_product(spark: SparkSession, base_dir: str, product: str = "Chai",
                                 city: str | None = None) -> DataFrame:
    """Buyers with a line (any version) for ``product`` on a current order,
    optionally only orders shipped to ``city``. A chain of semi joins: each
    step only narrows the next, and the small sides are broadcast by size."""
    lines = (read_table(spark, base_dir, "order_lines")
             .join(_products_named(spark, base_dir, product), "product_id", "left_semi")
             .select("sales_order_id"))
    orders = _orders(spark, base_dir)
    if city is not None:
        orders = orders.where(equals_ignore_case("ship_to_city", city))
    buyers_of = orders.join(lines, "sales_order_id", "left_semi").select("customer_id")
    return (read_table(spark, base_dir, "buyers").join(buyers_of, "customer_id", "left_semi")
            .select("customer_id", "first_name", "last_name"))


def customers_who_bought_product_sql(product: str, city: str | None = None) -> str:
    city_clause = ("" if city is None else
                   "AND lower(regexp_replace(o.ship_to_city, '^\\s+|\\s+$', '', 'g')) = "
                   f"'{city.strip().lower()}'")
    return with_current(f"""
SELECT customer_id, first_name, last_name FROM buyers WHERE customer_id IN (
  SELECT o.customer_id FROM current_orders o JOIN order_lines l USING (sales_order_id)
  JOIN products p ON p.product_id = l.product_id
  WHERE lower(regexp_replace(p.name, '^\\s+|\\s+$', '', 'g')) = '{product.strip().lower()}'
  {city_clause})""")


def product_ship_postal_codes(spark: SparkSession, base_dir: str,
                              product: str = "Tofu") -> DataFrame:
    lines = (read_table(spark, base_dir, "order_lines")
             .join(_products_named(spark, base_dir, product), "product_id", "left_semi")
             .select("sales_order_id"))
    return (_orders(spark, base_dir).join(lines, "sales_order_id", "left_semi")
            .where(F.col("ship_to_postal_code").isNotNull())
            .select("ship_to_postal_code").distinct())


def product_ship_postal_codes_sql(product: str) -> str:
    return with_current(f"""
SELECT DISTINCT o.ship_to_postal_code FROM current_orders o
JOIN order_lines l USING (sales_order_id) JOIN products p ON p.product_id = l.product_id
WHERE lower(regexp_replace(p.name, '^\\s+|\\s+$', '', 'g')) = '{product.strip().lower()}'
  AND o.ship_to_postal_code IS NOT NULL""")


def products_shipped_to_country(spark: SparkSession, base_dir: str,
                                country: str = "France") -> DataFrame:
    orders = (_orders(spark, base_dir)
              .where(equals_ignore_case("ship_to_country_region", country))
              .select("sales_order_id"))
    lines = (read_table(spark, base_dir, "order_lines")
             .join(orders, "sales_order_id", "left_semi").select("product_id"))
    return (read_table(spark, base_dir, "products").select("product_id", "name")
            .join(lines, "product_id", "left_semi"))


PRODUCTS_SHIPPED_TO_COUNTRY_SQL = with_current("""
SELECT product_id, name FROM products WHERE product_id IN (
  SELECT l.product_id FROM order_lines l JOIN current_orders o USING (sales_order_id)
  WHERE lower(regexp_replace(o.ship_to_country_region, '^\\s+|\\s+$', '', 'g')) = 'france')""")


def discontinued_products_ordered(spark: SparkSession, base_dir: str,
                                  start: dt.datetime = dt.datetime(1997, 1, 1),
                                  end: dt.datetime = dt.datetime(1998, 1, 1)) -> DataFrame:
    orders = (_orders(spark, base_dir)
              .where(F.col("order_date").between(ntz(start), ntz(end)))
              .select("sales_order_id"))
    lines = (read_table(spark, base_dir, "order_lines")
             .join(orders, "sales_order_id", "left_semi").select("product_id"))
    return (read_table(spark, base_dir, "products")
            .where(F.col("discontinued_date").isNotNull())
            .select("product_id", "name", "discontinued_date")
            .join(lines, "product_id", "left_semi"))


DISCONTINUED_PRODUCTS_ORDERED_SQL = with_current("""
SELECT product_id, name, discontinued_date FROM products
WHERE discontinued_date IS NOT NULL AND product_id IN (
  SELECT l.product_id FROM order_lines l JOIN current_orders o USING (sales_order_id)
  WHERE o.order_date BETWEEN TIMESTAMP '1997-01-01 00:00:00' AND TIMESTAMP '1998-01-01 00:00:00')""")


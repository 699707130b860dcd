"""Sales at every level of detail: by year, category and country, and by team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import norm_key
from ledgerline.operators.spread import in_small_tasks
from ledgerline.plans.quality import (INGEST_ORDER_HEADERS_SQL, INGEST_ORDER_LINES_SQL,
                                      ingest_order_headers, ingest_order_lines)
from ledgerline.plans.staff import STAFF_REPORTING_CHAIN_SQL, staff_reporting_chain
from ledgerline.sources import read_table


def _and_over_all(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Every row twice: with its value of ``column``, and for the subtotal over all values."""
    kept = [c for c in df.columns if c != column]
    kind = df.schema[column].dataType
    own = F.struct(F.lit(False).alias(flag), F.col(column).alias(column))
    every = F.struct(F.lit(True).alias(flag), F.lit(None).cast(kind).alias(column))
    return df.select(*kept, F.inline(F.array(own, every)))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, orders and customers by year, category and country, with every subtotal.

    Lines are summed by order and category, then by customer. Rows are multiplied for the
    subtotals only when all rows of a customer lie in one task, so the many rows of the
    subtotals are not shuffled. By then a customer has few rows, however many orders it has.
    """
    orders = ingest_order_headers(spark, base_dir).select(
        "sales_order_id", "customer_id", F.year("order_date").alias("order_year"),
        norm_key("ship_to_country_region").alias("country"))
    categories = read_table(spark, base_dir, "products").select(
        "product_id", norm_key("category").alias("category"))
    gross = F.coalesce(F.col("order_qty") * F.col("unit_price"), F.lit(0)).cast("decimal(27,4)")
    paid = (1 - F.col("unit_price_discount")).cast("decimal(10,4)")
    lines = ingest_order_lines(spark, base_dir).select(
        "sales_order_id", "product_id", (gross * paid).alias("net_sales"))
    net = F.sum("net_sales").cast("decimal(38,8)").alias("net_sales")

    count = lines.count()
    by_order = (in_small_tasks(lines.join(categories, "product_id"), count, "sales_order_id")
                .groupBy("sales_order_id", "category").agg(net))
    # One row of each order stands for it where categories are added up.
    place = F.row_number().over(Window.partitionBy("sales_order_id").orderBy("category"))
    by_order = by_order.withColumn("first", (place == 1).cast("long"))
    group = ["order_year", "category", "country"]
    by_customer = (in_small_tasks(by_order.join(orders, "sales_order_id"), count, "customer_id", *group)
                   .groupBy("customer_id", *group)
                   .agg(net, F.count("*").alias("order_count"), F.sum("first").alias("first")))
    # Each row becomes eight, so tasks get fewer.
    every = in_small_tasks(by_customer, 2 * count, "customer_id")
    for column, flag in zip(group, ["all_years", "all_categories", "all_countries"]):
        every = _and_over_all(every, column, flag)
    orders_in_row = F.when(F.col("all_categories"), F.col("first")).otherwise(F.col("order_count"))
    group = ["all_years", "order_year", "all_categories", "category", "all_countries", "country"]
    return (every.groupBy("customer_id", *group).agg(net, F.sum(orders_in_row).alias("order_count"))
            .groupBy(*group).agg(net, F.sum("order_count").alias("order_count"),
                                 F.count("*").alias("customer_count")))


SALES_CUBE_SQL = f"""
WITH o AS ({INGEST_ORDER_HEADERS_SQL}), l AS ({INGEST_ORDER_LINES_SQL}),
f AS (SELECT l.sales_order_id, customer_id, CAST(year(order_date) AS INT) AS order_year,
             upper(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
             upper(regexp_replace(ship_to_country_region, '^\\s+|\\s+$', '', 'g')) AS country,
             CAST(coalesce(order_qty * unit_price, 0) AS DECIMAL(27,4))
               * CAST(1 - unit_price_discount AS DECIMAL(10,4)) AS net
      FROM l JOIN o USING (sales_order_id) JOIN products USING (product_id))
SELECT grouping(order_year) = 1 AS all_years, order_year, grouping(category) = 1 AS all_categories,
       category, grouping(country) = 1 AS all_countries, country, sum(net) AS net_sales,
       count(DISTINCT sales_order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM f GROUP BY CUBE (order_year, category, country) HAVING count(*) > 0"""


def team_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each employee sold, and what everyone below them sold with them.

    Orders are summed by employee first; only these sums meet the reporting chains.
    """
    sold = (ingest_order_headers(spark, base_dir).groupBy("employee_id")
            .agg(F.count("*").alias("own_orders"), F.sum("sub_total").alias("own_sales")))
    money = F.lit(0).cast("decimal(38,4)")
    own = (read_table(spark, base_dir, "staff").select("employee_id").join(sold, "employee_id", "left")
           .select("employee_id", F.coalesce("own_orders", F.lit(0)).cast("long").alias("own_orders"),
                   F.coalesce(F.col("own_sales").cast("decimal(38,4)"), money).alias("own_sales")))
    members = (staff_reporting_chain(spark, base_dir)
               .select(F.col("ancestor_id").alias("lead_id"), "employee_id")
               .unionByName(own.select(F.col("employee_id").alias("lead_id"), "employee_id")).distinct())
    teams = (members.join(own, "employee_id").groupBy(F.col("lead_id").alias("employee_id"))
             .agg(F.count("*").alias("team_size"), F.sum("own_orders").alias("team_orders"),
                  F.sum("own_sales").cast("decimal(38,4)").alias("team_sales")))
    return own.join(teams, "employee_id")


TEAM_SALES_SQL = f"""
WITH RECURSIVE c AS ({STAFF_REPORTING_CHAIN_SQL}), o AS ({INGEST_ORDER_HEADERS_SQL}),
own AS (SELECT s.employee_id, count(o.sales_order_id) AS n, coalesce(sum(sub_total), 0) AS sales
        FROM staff s LEFT JOIN o ON o.employee_id = s.employee_id GROUP BY ALL),
m AS (SELECT ancestor_id AS lead_id, employee_id FROM c
      UNION SELECT employee_id, employee_id FROM staff)
SELECT l.employee_id, l.n AS own_orders, l.sales AS own_sales, count(*) AS team_size,
       sum(t.n) AS team_orders, sum(t.sales) AS team_sales
FROM own l JOIN m ON m.lead_id = l.employee_id JOIN own t ON t.employee_id = m.employee_id
GROUP BY ALL"""

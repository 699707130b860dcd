"""Screening of raw extracts: column profiles and order lines that look like keying errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.profile import column_profile, exact_medians
from ledgerline.plans.quality import INGEST_ORDER_LINES_SQL, ingest_order_lines
from ledgerline.sources import SCHEMAS, read_table

RAW_TABLES = ["buyers", "makers", "products", "staff", "order_headers", "order_lines",
              "order_requests", "customer_loads", "students", "subjects", "seat_choices",
              "allotment_requests"]


def profile_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, blank and different values of every column, and how far one value dominates."""
    profiles = [column_profile(read_table(spark, base_dir, name))
                .select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    blank = f"count(*) FILTER (regexp_full_match({column}, '[ \\t\\r\\n]*'))" if is_text else "NULL"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
  count(*) - count({column}) AS null_count, CAST({blank} AS BIGINT) AS blank_count,
  count(DISTINCT {column}) AS distinct_count,
  coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count
FROM {table}"""


PROFILE_RAW_TABLES_SQL = "\nUNION ALL ".join(
    _profile_sql(table, field.name, field.dataType.typeName() == "string")
    for table in RAW_TABLES for field in SCHEMAS[table])


def unusual_order_lines(spark: SparkSession, base_dir: str, quantity_factor: str = "10",
                        price_deviation: str = "0.25") -> DataFrame:
    """Lines whose quantity or price is far from the product's median.

    A quantity is unusual above ``quantity_factor`` times the median, a price if it differs by
    more than ``price_deviation`` of the median. Both are decimal numbers, given as text.
    """
    lines = ingest_order_lines(spark, base_dir)
    quantities = exact_medians(lines.withColumn("order_qty", F.col("order_qty").cast("decimal(10,0)")),
                               "product_id", "order_qty", "usual_quantity")
    prices = exact_medians(lines, "product_id", "unit_price", "usual_price")
    usual = quantities.join(prices, "product_id", "full").select(
        "product_id", F.col("usual_quantity").cast("decimal(12,1)").alias("usual_quantity"),
        F.col("usual_price").cast("decimal(20,5)").alias("usual_price"))
    many = F.col("order_qty") > F.col("usual_quantity") * F.expr(f"{quantity_factor}BD")
    odd = (F.abs(F.col("unit_price") - F.col("usual_price"))
           > F.col("usual_price") * F.expr(f"{price_deviation}BD"))
    return (lines.join(usual, "product_id")
            .select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "usual_quantity",
                    "unit_price", "usual_price", F.coalesce(many, F.lit(False)).alias("quantity_unusual"),
                    F.coalesce(odd, F.lit(False)).alias("price_unusual"))
            .where("quantity_unusual OR price_unusual"))


def _median_sql(value: str, kind: str) -> str:
    return f"""SELECT product_id, CAST((min(v) + max(v)) * 0.5 AS {kind}) AS usual
  FROM (SELECT product_id, {value} AS v, count(*) OVER (PARTITION BY product_id) AS n,
               row_number() OVER (PARTITION BY product_id ORDER BY {value}) AS i
        FROM l WHERE {value} IS NOT NULL)
  WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY product_id"""


UNUSUAL_ORDER_LINES_SQL = f"""
WITH l AS ({INGEST_ORDER_LINES_SQL}),
q AS ({_median_sql('order_qty', 'DECIMAL(12,1)')}),
p AS ({_median_sql('unit_price', 'DECIMAL(20,5)')}),
f AS (SELECT sales_order_detail_id, sales_order_id, l.product_id, order_qty, q.usual AS usual_quantity,
             unit_price, p.usual AS usual_price,
             coalesce(order_qty > 10 * q.usual, false) AS quantity_unusual,
             coalesce(abs(unit_price - p.usual) > 0.25 * p.usual, false) AS price_unusual
      FROM l LEFT JOIN q USING (product_id) LEFT JOIN p ON p.product_id = l.product_id)
SELECT * FROM f WHERE quantity_unusual OR price_unusual"""

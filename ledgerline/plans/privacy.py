"""Erasing the personal data of customers who stopped ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot

KEY = "customer_id"

#: What replaces personal data: '' in columns that are never NULL.
ERASED = {
    "buyers": {"customer_code": "", "title": None, "first_name": "", "middle_name": None, "last_name": "",
               "company_name": None, "email": None, "phone": None, "fax": None, "address_line": None,
               "postal_code": None, "latitude": None, "longitude": None},
    "customer_loads": {"customer_name": "", "address": "", "phone_number": None, "email": None},
    "order_headers": {"ship_to_postal_code": None, "comment": None},
}


def _erase(df: DataFrame, customers: DataFrame, erased: dict[str, str | None]) -> DataFrame:
    marked = df.join(customers.select(KEY, F.lit(True).alias("_gone")), KEY, "left")
    return marked.select([
        F.when(F.col("_gone"), F.lit(erased[f.name]).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if f.name in erased else f.name for f in df.schema])


def erase_inactive_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             days: int = 365) -> DataFrame:
    """Report customers without an order in the last ``days`` days, and erase who they are.

    The last day is that of the newest order. New customers without an order count from
    their creation. The three tables that hold personal data are written under ``out_dir``
    with all of their rows; keys, dates, cities, countries and amounts stay, so reports on
    sales don't change.
    """
    out_dir = out_dir or new_run_dir(spark, "erased_customers")
    headers = read_table(spark, base_dir, "order_headers")
    limit = headers.agg((F.max("order_date") - F.make_dt_interval(F.lit(days))).alias("limit")).scalar()
    orders = headers.groupBy(KEY).agg(F.max("order_date").alias("last_order_at"), F.count("*").alias("order_rows"))
    loads = read_table(spark, base_dir, "customer_loads").groupBy(KEY).agg(F.count("*").alias("load_rows"))
    buyers = read_table(spark, base_dir, "buyers").select(KEY, "created_at")
    inactive = (F.col("created_at") < limit) & (F.col("last_order_at").isNull() | (F.col("last_order_at") < limit))
    report = write_snapshot(
        buyers.join(orders, KEY, "left").where(inactive).join(loads, KEY, "left")
        .select(KEY, "last_order_at", F.coalesce("order_rows", F.lit(0)).cast("long").alias("order_rows"),
                F.coalesce("load_rows", F.lit(0)).cast("long").alias("load_rows")), f"{out_dir}/erased")
    for name, erased in ERASED.items():
        write_snapshot(_erase(read_table(spark, base_dir, name), report, erased), f"{out_dir}/{name}.parquet")
    return report


ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH t AS (SELECT max(order_date) - INTERVAL 365 DAY AS day FROM order_headers),
o AS (SELECT customer_id, max(order_date) AS last_order_at, count(*) AS n FROM order_headers GROUP BY ALL),
l AS (SELECT customer_id, count(*) AS n FROM customer_loads GROUP BY ALL)
SELECT b.customer_id, last_order_at, coalesce(o.n, 0) AS order_rows, coalesce(l.n, 0) AS load_rows
FROM buyers b CROSS JOIN t LEFT JOIN o ON o.customer_id = b.customer_id
LEFT JOIN l ON l.customer_id = b.customer_id
WHERE created_at < day AND (last_order_at IS NULL OR last_order_at < day)"""

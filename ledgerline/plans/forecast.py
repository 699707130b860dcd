"""Demand forecasts for purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.quality import (INGEST_ORDER_HEADERS_SQL, INGEST_ORDER_LINES_SQL,
                                      ingest_order_headers, ingest_order_lines)
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot

SEASON, RECENT = 12, 6


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of each product to be ordered next month, and the same forecast for the last year.

    A forecast is the product's monthly mean over the twelve months before, times the
    growth of all sales: the monthly mean of the last six months against that of all
    twelve. Single products are too noisy for a growth of their own. A month's units are
    added to the forecasts of the months after it, so a forecast never sees later orders.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    orders = ingest_order_headers(spark, base_dir).select("sales_order_id", month)
    units = write_snapshot(
        ingest_order_lines(spark, base_dir).join(orders, "sales_order_id").groupBy("product_id", "month")
        .agg(F.sum(F.coalesce("order_qty", F.lit(0))).alias("units")), new_run_dir(spark, "monthly_units"))

    ahead = units.select("*", F.posexplode(F.sequence(F.lit(1), F.lit(SEASON)))).withColumns({
        "forecast_month": F.add_months("month", F.col("col")),
        "recent": F.when(F.col("col") <= RECENT, F.col("units")).otherwise(0)})
    past = ahead.groupBy("product_id", "forecast_month").agg(
        F.sum("units").alias("past"), F.sum("recent").alias("recent"))
    first, last = orders.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return units.select("product_id", F.col("month").alias("forecast_month"),
                            F.lit(0.0).alias("forecast_units"), F.col("units").alias("actual_units"))
    # How many months of history a forecast has, up to twelve.
    known = F.least(F.months_between("forecast_month", F.lit(first)), F.lit(SEASON))
    growth = F.when((known == SEASON) & (F.sum("past") > 0),
                    F.sum("recent") / RECENT / (F.sum("past") / SEASON)).otherwise(1.0)
    scale = past.groupBy("forecast_month").agg((growth / known).alias("scale"))

    last = F.lit(last)
    months = F.sequence(F.add_months(last, 1 - SEASON), F.add_months(last, 1), F.expr("INTERVAL 1 MONTH"))
    rows = read_table(spark, base_dir, "products").select("product_id", F.explode(months).alias("forecast_month"))
    actual = units.select("product_id", F.col("month").alias("forecast_month"), "units")
    keys = ["product_id", "forecast_month"]
    return (rows.join(past, keys, "left").join(scale, "forecast_month", "left")
            .join(actual, keys, "left")
            .select(*keys, F.coalesce(F.col("past") * F.col("scale"), F.lit(0.0)).alias("forecast_units"),
                    F.when(F.col("forecast_month") <= last, F.coalesce("units", F.lit(0))).alias("actual_units")))


PRODUCT_DEMAND_FORECAST_SQL = f"""
WITH o AS (SELECT sales_order_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM ({INGEST_ORDER_HEADERS_SQL})),
l AS ({INGEST_ORDER_LINES_SQL}),
u AS (SELECT product_id, month, sum(coalesce(order_qty, 0)) AS units
      FROM l JOIN o USING (sales_order_id) GROUP BY ALL),
m AS (SELECT CAST(last + to_months(CAST(i AS INT)) AS DATE) AS forecast_month, last,
             least(12, date_diff('month', first, last) + i) AS known
      FROM (SELECT min(month) AS first, max(month) AS last FROM o), range(-11, 2) r(i)),
g AS (SELECT forecast_month, last, known,
             CASE WHEN known = 12 AND sum(units) > 0
                  THEN 2 * sum(CASE WHEN month >= forecast_month - INTERVAL 6 MONTH THEN units ELSE 0 END)
                       / CAST(sum(units) AS DOUBLE) ELSE 1 END AS growth
      FROM m LEFT JOIN u ON month < forecast_month AND month >= forecast_month - INTERVAL 12 MONTH
      GROUP BY forecast_month, last, known)
SELECT p.product_id, g.forecast_month,
       CAST(coalesce(sum(units) FILTER (month < forecast_month) * any_value(growth) / any_value(known), 0)
            AS DOUBLE) AS forecast_units,
       CASE WHEN g.forecast_month <= any_value(last)
            THEN CAST(coalesce(sum(units) FILTER (month = forecast_month), 0) AS BIGINT) END AS actual_units
FROM products p CROSS JOIN g
LEFT JOIN u ON u.product_id = p.product_id AND month BETWEEN forecast_month - INTERVAL 12 MONTH AND forecast_month
GROUP BY p.product_id, g.forecast_month"""

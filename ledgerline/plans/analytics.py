"""Ordered and calendar analytics over orders, buyers, the customer feed and seats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz
from ledgerline.operators.calendar import DATE_DIMENSION_COLUMNS, date_dimension
from ledgerline.operators.current import current_orders
from ledgerline.operators.ordered import date_islands, forward_fill, leader_per_group
from ledgerline.plans.sql_common import with_current
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table
from ledgerline.sources.snapshots import write_snapshot

# Size of the distinct-count sketches (2^14 registers): about 0.8% relative
# error for large counts, so a 5% bound sits beyond six standard errors, and
# small counts are held as exact hash lists.
SKETCH_LG_K = 14


def approx_distinct(col: str) -> F.Column:
    """Mergeable HLL sketch of ``col``, estimated and rounded to a count."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))).cast("bigint")


def order_date_islands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's ordering days merged into runs of consecutive days."""
    headers = read_table(spark, base_dir, "order_headers")
    return date_islands(headers.select("customer_id", F.to_date("order_date").alias("day")),
                        ["customer_id"], "day")


ORDER_DATE_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM order_headers),
g AS (SELECT customer_id, day,
             day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp
      FROM d)
SELECT customer_id, min(day) AS start_day, CAST(max(day) + 1 AS DATE) AS end_day,
       CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY customer_id, grp"""


def daily_buyer_leaderboard(spark: SparkSession, base_dir: str,
                            start: dt.date = dt.date(1998, 3, 1),
                            end: dt.date = dt.date(1998, 3, 15)) -> DataFrame:
    """Per day of [start, end]: distinct buyers and the buyer with most orders.

    A revision may move an order's date, so current orders are chosen before the
    date filter, but only among orders with some revision in the period. Days
    whose leader is not a known buyer drop out.
    """
    headers = read_table(spark, base_dir, "order_headers")
    seen = headers.where(
        (F.col("order_date") >= ntz(dt.datetime.combine(start, dt.time())))
        & (F.col("order_date") < ntz(dt.datetime.combine(end, dt.time())
                                            + dt.timedelta(days=1)))
    ).select(F.col("sales_order_id").alias("seen_id"))
    orders = (current_orders(headers.join(seen, F.col("sales_order_id").eqNullSafe(
        F.col("seen_id")), "left_semi"))
              .withColumn("order_day", F.to_date("order_date"))
              .where(F.col("order_day").between(F.lit(start), F.lit(end))))
    per_buyer = orders.groupBy("order_day", "customer_id").agg(F.count("*").alias("n"))
    leaders = leader_per_group(per_buyer, ["order_day"], "customer_id", "n")
    buyers = read_table(spark, base_dir, "buyers").select(
        "customer_id", F.col("first_name").alias("leader_first_name"),
        F.col("last_name").alias("leader_last_name"))
    return (leaders.join(buyers, "customer_id")
            .select("order_day", F.col("members").alias("distinct_buyers"),
                    F.col("customer_id").alias("leader_id"), "leader_first_name",
                    "leader_last_name", F.col("n").alias("leader_orders")))


DAILY_BUYER_LEADERBOARD_SQL = with_current("""
, per AS (SELECT CAST(order_date AS DATE) AS order_day, customer_id, count(*) AS n
          FROM current_orders
          WHERE CAST(order_date AS DATE) BETWEEN DATE '1998-03-01' AND DATE '1998-03-15'
          GROUP BY 1, 2),
ranked AS (SELECT *, count(*) OVER (PARTITION BY order_day) AS distinct_buyers,
                  row_number() OVER (PARTITION BY order_day ORDER BY n DESC, customer_id) AS rn
           FROM per)
SELECT r.order_day, r.distinct_buyers, r.customer_id AS leader_id,
       b.first_name AS leader_first_name, b.last_name AS leader_last_name, r.n AS leader_orders
FROM ranked r JOIN buyers b USING (customer_id) WHERE r.rn = 1""")


def forward_fill_customer_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing phone numbers filled with the customer's last known number.

    Rows are first reduced to one per (customer, load date), keeping the
    smallest non-NULL phone of that date. A key has one row per monthly load,
    so one window per key is bounded by the number of loads.
    """
    loads = read_table(spark, base_dir, "customer_loads")
    daily = (loads.groupBy("customer_id", "load_date")
             .agg(F.min("phone_number").alias("phone_number")))
    return forward_fill(daily, ["customer_id"], ["load_date"], ["phone_number"])


FORWARD_FILL_CUSTOMER_PHONE_SQL = """
WITH d AS (SELECT customer_id, load_date, min(phone_number) AS phone_number
           FROM customer_loads GROUP BY 1, 2),
f AS (SELECT customer_id, load_date,
             last_value(phone_number IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY load_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phone_number FROM d)
SELECT * FROM f WHERE phone_number IS NOT NULL"""


def approx_daily_distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers per order day, estimated with an HLL sketch built per
    task and merged after the shuffle (no exact distinct shuffle of ids)."""
    return (read_table(spark, base_dir, "order_headers")
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(approx_distinct("customer_id").alias("buyers_estimate")))


def approx_subject_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct students choosing each subject, estimated with a sketch."""
    return (read_table(spark, base_dir, "seat_choices").groupBy("subject_id")
            .agg(approx_distinct("student_id").alias("students_estimate")))


def order_years(headers: DataFrame) -> DataFrame:
    return headers.select(F.year("order_date").alias("year")).distinct()


def load_date_dimension(dimension: DataFrame, existing: DataFrame | None, target: str
                        ) -> DataFrame:
    """Write a new snapshot of the date dimension at ``target``: the years in
    ``dimension`` replace those years of ``existing``, other years stay.
    Loading the same years again leaves one row per day."""
    years = dimension.select("calendar_year").distinct()
    kept = (existing.join(years, "calendar_year", "left_anti").select(*DATE_DIMENSION_COLUMNS)
            if existing is not None else None)
    rows = dimension if kept is None else kept.unionByName(dimension)
    return write_snapshot(rows, target, partition_by=["calendar_year"]).select(
        *DATE_DIMENSION_COLUMNS)


def date_dimension_order_span(spark: SparkSession, base_dir: str,
                              existing: DataFrame | None = None,
                              target: str | None = None) -> DataFrame:
    """Load the date dimension for every year with an order: a new snapshot
    (under the shared work folder by default) replacing those years of
    ``existing``."""
    target = target or new_run_dir(spark, "date_dimension")
    dims = date_dimension(order_years(read_table(spark, base_dir, "order_headers")))
    return load_date_dimension(dims, existing, target)


DATE_DIMENSION_ORDER_SPAN_SQL = """
WITH y AS (SELECT DISTINCT year(order_date) AS y FROM order_headers),
d AS (SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31),
                                         INTERVAL 1 DAY)) AS DATE) AS date_key FROM y)
SELECT date_key, strftime(date_key, '%Y-%m-%d') AS full_date_alternate_key,
  CAST(dayofweek(date_key) + 1 AS SMALLINT) AS day_number_of_week,
  dayname(date_key) AS day_name_of_week,
  CAST(day(date_key) AS SMALLINT) AS day_number_of_month,
  CAST(dayofyear(date_key) AS SMALLINT) AS day_number_of_year,
  CAST(weekofyear(date_key) AS SMALLINT) AS week_number_of_year,
  monthname(date_key) AS month_name,
  CAST(month(date_key) AS SMALLINT) AS month_number_of_year,
  CAST(quarter(date_key) AS SMALLINT) AS calendar_quarter,
  CAST(year(date_key) AS SMALLINT) AS calendar_year,
  CAST(CASE WHEN month(date_key) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS calendar_semester,
  CAST(quarter(date_key) AS SMALLINT) AS fiscal_quarter,
  CAST(year(date_key) AS SMALLINT) AS fiscal_year,
  CAST(CASE WHEN month(date_key) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS fiscal_semester,
  dayofweek(date_key) IN (0, 6) AS is_weekend,
  dayofweek(date_key) NOT IN (0, 6) AS is_work_day
FROM d"""


def monthly_sales_by_fiscal_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-order sales per fiscal year, quarter and month of the date
    dimension. The dimension holds one row per day of the covered years, so
    it is small and adaptive execution broadcasts it."""
    headers = read_table(spark, base_dir, "order_headers")
    orders = current_orders(headers).select(F.to_date("order_date").alias("date_key"),
                                            "sub_total")
    dims = date_dimension(order_years(headers))
    return (orders.join(dims, "date_key")
            .groupBy("fiscal_year", "fiscal_quarter", "month_number_of_year")
            .agg(F.count("*").alias("order_count"),
                 F.count_if("is_weekend").alias("weekend_orders"),
                 F.sum("sub_total").cast("decimal(38,4)").alias("total_sales")))


MONTHLY_SALES_BY_FISCAL_PERIOD_SQL = with_current("""
SELECT CAST(year(order_date) AS SMALLINT) AS fiscal_year,
       CAST(quarter(order_date) AS SMALLINT) AS fiscal_quarter,
       CAST(month(order_date) AS SMALLINT) AS month_number_of_year,
       count(*) AS order_count,
       count(*) FILTER (WHERE dayofweek(order_date) IN (0, 6)) AS weekend_orders,
       CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_sales
FROM current_orders GROUP BY 1, 2, 3""")

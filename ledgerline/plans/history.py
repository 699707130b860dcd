"""Reports on how sales develop: restated months, cohorts, baskets and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import register_sql_functions
from ledgerline.operators.spread import in_small_tasks
from ledgerline.plans.quality import (INGEST_ORDER_HEADERS_SQL, INGEST_ORDER_LINES_SQL,
                                      ingest_order_headers, ingest_order_lines)
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot

CANCELLED = 6


def _month(column: str):
    return F.trunc(F.to_date(column), "month")


def monthly_sales_as_reported(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's sales as every later month-end report knew them.

    A row counts in the reports from the month in which it became the order's newest
    row until another one did. So each row adds its amount in one report month and takes
    it back in another, and running totals over these few sums give all reports. Orders
    whose newest rows disagree, and cancelled ones, don't count while that lasts.
    """
    headers = read_table(spark, base_dir, "order_headers")
    # The long comments only tell rows apart; a digest does that too.
    rows = headers.withColumn("comment", F.sha2("comment", 256)).dropDuplicates()
    versions = rows.groupBy("sales_order_id", "revision_number", "loaded_at").agg(
        F.count("*").alias("n"), F.first("status").alias("status"),
        F.first("sub_total").alias("sub_total"), F.first("order_date").alias("order_date"))
    newest = F.max_by(F.struct("n", "status", "sub_total", "order_date"), F.col("rank"))
    by_month = (versions.withColumns({"rank": F.struct("revision_number", "loaded_at"),
                                      "loaded": _month("loaded_at")})
                .groupBy("sales_order_id", "loaded").agg(newest.alias("v"), F.max("rank").alias("rank")))
    order = Window.partitionBy("sales_order_id").orderBy("loaded")
    best = F.max("rank").over(order.rowsBetween(Window.unboundedPreceding, -1))
    leading = by_month.withColumn("best", best).where(F.col("best").isNull() | (F.col("rank") > F.col("best")))
    spans = (leading.withColumn("replaced", F.lead("loaded").over(order))
             .where((F.col("v.n") == 1) & (F.col("v.status") != CANCELLED))
             .withColumn("sales_month", _month("v.order_date")))
    one, amount = F.lit(1).cast("long"), F.col("v.sub_total").cast("decimal(28,4)")
    steps = F.array(F.struct(F.col("loaded").alias("at"), one.alias("orders"), amount.alias("sales")),
                    F.struct(F.col("replaced").alias("at"), (-one).alias("orders"), (-amount).alias("sales")))
    changes = (spans.select("sales_month", F.explode(steps).alias("s")).where("s.at IS NOT NULL")
               # Rows loaded before the month they are dated in count from its first report on.
               .groupBy("sales_month", F.greatest("sales_month", "s.at").alias("report_month"))
               .agg(F.sum("s.orders").alias("orders"), F.sum("s.sales").alias("sales")))

    last = headers.agg(F.trunc(F.to_date(F.max("loaded_at")), "month").alias("last")).scalar()
    reports = (headers.select(_month("order_date").alias("sales_month")).distinct()
               .where(F.col("sales_month") <= last)
               .select("sales_month", F.explode(F.sequence("sales_month", last, F.expr("INTERVAL 1 MONTH")))
                       .alias("report_month")))
    month = Window.partitionBy("sales_month").orderBy("report_month")
    total = F.coalesce(F.sum("sales").over(month), F.lit(0)).cast("decimal(38,4)")
    counted = reports.join(changes, ["sales_month", "report_month"], "left").select(
        "sales_month", "report_month",
        F.coalesce(F.sum("orders").over(month), F.lit(0)).cast("long").alias("order_count"),
        total.alias("total_sales"))
    restated = F.col("total_sales") - F.lag("total_sales").over(month)
    return counted.withColumn("restated_by", restated.cast("decimal(38,4)"))


MONTHLY_SALES_AS_REPORTED_SQL = """
WITH d AS (SELECT DISTINCT *, CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
                  CAST(date_trunc('month', loaded_at) AS DATE) AS loaded FROM order_headers),
g AS (SELECT s.sales_month, CAST(r AS DATE) AS report_month
      FROM (SELECT DISTINCT sales_month FROM d) s,
           generate_series(s.sales_month, (SELECT max(loaded) FROM d), INTERVAL 1 MONTH) t(r)),
known AS (SELECT r.report_month, d.*,
                 rank() OVER (PARTITION BY r.report_month, sales_order_id
                              ORDER BY revision_number DESC, loaded_at DESC) AS place
          FROM (SELECT DISTINCT report_month FROM g) r JOIN d ON d.loaded <= r.report_month),
one AS (SELECT * FROM known WHERE place = 1
        QUALIFY count(*) OVER (PARTITION BY report_month, sales_order_id) = 1),
t AS (SELECT sales_month, report_month, count(*) AS n, sum(sub_total) AS sales FROM one
      WHERE status <> 6 GROUP BY ALL)
SELECT g.*, coalesce(n, 0) AS order_count, coalesce(sales, 0) AS total_sales,
       coalesce(sales, 0) - lag(coalesce(sales, 0)) OVER (PARTITION BY sales_month ORDER BY report_month)
         AS restated_by
FROM g LEFT JOIN t USING (sales_month, report_month)"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-order month order again, and what they spend.

    Orders are first summed by customer and month, so a busy customer is a few rows.
    """
    monthly = (ingest_order_headers(spark, base_dir)
               .groupBy("customer_id", _month("order_date").alias("month"))
               .agg(F.sum("sub_total").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count("*").alias("active_customers"),
                    F.sum("sales").cast("decimal(38,4)").alias("total_sales")))
    # In its first month every customer of a cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "total_sales",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM ({INGEST_ORDER_HEADERS_SQL})),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY ALL),
n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       any_value(customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       sum(sub_total) AS total_sales, count(DISTINCT customer_id) / any_value(customers) AS retention
FROM o JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY ALL"""


def products_bought_together(spark: SparkSession, base_dir: str, least: int = 5) -> DataFrame:
    """Pairs of products in at least ``least`` common orders, and how far above chance.

    A product in too few orders can't be in a frequent pair, so it is dropped before
    products are paired. Pairs form within orders; a product found everywhere only adds a row
    to each of its orders. Orders are dealt over as many tasks as their pairs ask for.
    Frequent products are looked up in a stored list; while that is small, lines stay in place.
    """
    lines = ingest_order_lines(spark, base_dir).select("sales_order_id", "product_id")
    bought = in_small_tasks(lines, lines.count(), "sales_order_id").distinct()
    n = F.col("products")
    orders, possible = (bought.groupBy("sales_order_id").agg(F.count("*").alias("products"))
                     .agg(F.count("*"), F.sum(n * (n - 1) / 2).cast("long")).first())
    counts = write_snapshot(
        bought.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least),
        f"{new_run_dir(spark, 'products_bought_together')}/frequent_products")
    frequent = lines.join(counts.select("product_id"), "product_id", "left_semi")
    basket = in_small_tasks(frequent, possible or 0, "sales_order_id").distinct()
    a = basket.withColumnRenamed("product_id", "product_a")
    b = basket.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "sales_order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
             .where(F.col("orders_together") >= least))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together") * F.lit(float(orders)) / chance).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS (SELECT DISTINCT sales_order_id, product_id FROM ({INGEST_ORDER_LINES_SQL})),
c AS (SELECT product_id, count(*) AS orders FROM l GROUP BY ALL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM l a JOIN l b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
      GROUP BY ALL HAVING count(*) >= 5)
SELECT p.*, ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM l)
         / (CAST(ca.orders AS DOUBLE) * cb.orders) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b"""


def late_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders shipped on a later day than they were due, with dates in the house formats.

    The formats are SQL functions that stay callable by name in the session.
    """
    register_sql_functions(spark)
    return spark.sql("""
        SELECT sales_order_id, customer_id, format_us_date(due_date) AS due_on,
               format_us_date(ship_date) AS shipped_on, format_compact_date(ship_date) AS shipped_key,
               date_diff(to_date(ship_date), to_date(due_date)) AS days_late
        FROM {orders} WHERE to_date(ship_date) > to_date(due_date)""",
                     orders=ingest_order_headers(spark, base_dir))


LATE_SHIPMENTS_SQL = f"""
SELECT sales_order_id, customer_id, strftime(due_date, '%m/%d/%Y') AS due_on,
       strftime(ship_date, '%m/%d/%Y') AS shipped_on, strftime(ship_date, '%Y%m%d') AS shipped_key,
       CAST(CAST(ship_date AS DATE) - CAST(due_date AS DATE) AS INT) AS days_late
FROM ({INGEST_ORDER_HEADERS_SQL}) WHERE CAST(ship_date AS DATE) > CAST(due_date AS DATE)"""

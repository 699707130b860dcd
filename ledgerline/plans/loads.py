"""Regular loads into stored tables: the customer dimension, sales facts, the customer master.

Each job finds what earlier runs stored under ``table_dir``, changes only what its input
changes, and can be run again without effect. Without ``table_dir`` a new table is begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StructField,
                               StructType)

from ledgerline.functions.dates import open_end
from ledgerline.operators import dimensions as scd
from ledgerline.operators.ingest import unknown_values
from ledgerline.operators.ranking import global_row_number
from ledgerline.operators.tables import update_from
from ledgerline.plans.quality import (INGEST_ORDER_HEADERS_SQL, INGEST_ORDER_LINES_SQL,
                                      ingest_order_headers, ingest_order_lines)
from ledgerline.plans.warehouse import (ATTRS, KEY, LOAD_DATE, SCD1_CUSTOMER_LOAD_SQL,
                                        SCD2_CUSTOMER_LOAD_SQL, SCD2_SCHEMA)
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot
from ledgerline.sources.stored import StoredTable

# Open versions change with every load, ended ones never again.
OPEN, ENDED = "open", "ended"


def _version_part():
    return F.when(F.col("is_current"), OPEN).otherwise(ENDED)


def apply_newest_customer_load(spark: SparkSession, base_dir: str, table_dir: str | None = None
                               ) -> DataFrame:
    """Apply the newest monthly load to the stored type 2 customer dimension.

    Returns the versions that the load ended or added. Only open versions are read and
    rewritten; ended ones are added to the history. A new dimension is first filled from
    all earlier loads. Keys with conflicting rows are left alone and written apart.
    """
    run = new_run_dir(spark, "newest_customer_load")
    table = StoredTable(spark, table_dir or f"{run}/dimension", SCD2_SCHEMA)
    loads = read_table(spark, base_dir, "customer_loads")
    newest = F.lit(loads.agg(F.max(LOAD_DATE)).first()[0]).cast("date")
    if not table.version():
        earlier = scd.valid_load_rows(loads.where(F.col(LOAD_DATE) < newest), KEY, LOAD_DATE)
        table.write(scd.scd2_from_loads(earlier, KEY, LOAD_DATE, ATTRS), _version_part())

    valid, conflicts = scd.split_load(loads.where(F.col(LOAD_DATE) == newest), KEY)
    write_snapshot(conflicts, f"{run}/quarantine")
    current = table.read([OPEN])
    incoming, stored = valid.select(KEY, *ATTRS).alias("l"), current.alias("r")
    known = F.col(f"r.{KEY}").isNotNull()
    news = write_snapshot(
        incoming.join(stored, F.col(f"l.{KEY}") == F.col(f"r.{KEY}"), "left")
        .where(~known | scd.changed(ATTRS))
        .select("l.*", F.when(known, F.struct("r.*")).alias("old")), f"{run}/news")

    ended = (news.where(F.col("old").isNotNull()).select("old.*")
             .withColumns({"end_date": F.date_sub(newest, 1), "is_current": F.lit(False)}))
    top = table.read().agg(F.coalesce(F.max("customer_sk"), F.lit(0)).alias("m")).scalar()
    added = global_row_number(news.select(KEY, *ATTRS), [F.col(KEY)], "customer_sk", offset=top)
    added = added.withColumns({"start_date": newest, "end_date": open_end(), "is_current": F.lit(True)})
    changes = write_snapshot(
        ended.select(F.lit("ended").alias("change"), *SCD2_SCHEMA.names).unionByName(
            added.select(F.lit("added").alias("change"), *SCD2_SCHEMA.names)), f"{run}/changes")
    if not changes.isEmpty():
        kept = current.join(news.select(KEY), KEY, "left_anti")
        table.write(kept.unionByName(changes.drop("change")), _version_part(), added=[ENDED])
    return changes


APPLY_NEWEST_CUSTOMER_LOAD_SQL = f"""
WITH dim AS ({SCD2_CUSTOMER_LOAD_SQL}), d AS (SELECT max(load_date) AS day FROM customer_loads)
SELECT CASE WHEN start_date = day THEN 'added' ELSE 'ended' END AS change, customer_id,
       {', '.join(ATTRS)}, start_date, end_date, is_current
FROM dim, d WHERE start_date = day OR end_date = day - 1"""


FACT_SCHEMA = StructType([StructField(name, kind) for name, kind in [
    ("sales_order_detail_id", LongType()), ("sales_order_id", LongType()), ("order_day", DateType()),
    (KEY, LongType()), ("customer_sk", LongType()), ("version_start", DateType()),
    ("employee_id", LongType()), ("product_id", LongType()), ("order_qty", IntegerType()),
    ("gross_amount", DecimalType(30, 4)), ("net_amount", DecimalType(38, 8))]])


def sales_fact_load(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the stored sales facts up to date: one row for each clean order line.

    A fact names the customer version that was valid on the order's day, by its key in
    the dimension stored beside the facts. Facts lie in months; only months with new,
    corrected or vanished lines are rewritten. Lines without a clean order are written apart.
    """
    run = new_run_dir(spark, "sales_facts")
    table_dir = table_dir or f"{run}/tables"
    customers = StoredTable(spark, f"{table_dir}/customers", SCD2_SCHEMA)
    loads = scd.valid_load_rows(read_table(spark, base_dir, "customer_loads"), KEY, LOAD_DATE)
    customers.bring_to(scd.scd2_from_loads(loads, KEY, LOAD_DATE, ATTRS), _version_part())

    orders = ingest_order_headers(spark, base_dir).select(
        "sales_order_id", KEY, "employee_id", F.to_date("order_date").alias("order_day"))
    lines = ingest_order_lines(spark, base_dir)
    unclean = write_snapshot(unknown_values(lines, "sales_order_id", orders, "sales_order_id"),
                             f"{run}/orders_left_out")
    write_snapshot(lines.join(unclean, "sales_order_id", "left_semi"), f"{run}/lines_left_out")

    # Versions are matched to orders, of which there are fewer than lines.
    version = customers.read().select(F.col(KEY).alias("_key"), "customer_sk",
                                      F.col("start_date").alias("version_start"), "end_date")
    valid = ((orders[KEY] == version["_key"])
             & orders["order_day"].between(version["version_start"], version["end_date"]))
    dated = orders.join(version, valid, "left")
    gross = F.col("order_qty") * F.col("unit_price")
    # These widths keep the product of both exact in 38 digits.
    paid = (1 - F.col("unit_price_discount")).cast("decimal(10,4)")
    facts = lines.join(dated, "sales_order_id").withColumns({
        "gross_amount": gross.cast("decimal(30,4)"), "net_amount": gross.cast("decimal(27,4)") * paid})
    table = StoredTable(spark, f"{table_dir}/sales", FACT_SCHEMA)
    table.bring_to(facts.select(FACT_SCHEMA.names), F.date_format("order_day", "yyyy-MM"))
    return table.read()


SALES_FACT_LOAD_SQL = f"""
WITH dim AS ({SCD2_CUSTOMER_LOAD_SQL}), o AS ({INGEST_ORDER_HEADERS_SQL}),
l AS ({INGEST_ORDER_LINES_SQL})
SELECT l.sales_order_detail_id, l.sales_order_id, CAST(o.order_date AS DATE) AS order_day,
       o.customer_id, dim.customer_sk, dim.start_date AS version_start, o.employee_id, l.product_id,
       l.order_qty, l.order_qty * l.unit_price AS gross_amount,
       CAST(l.order_qty * l.unit_price AS DECIMAL(27,4))
         * CAST(1 - l.unit_price_discount AS DECIMAL(10,4)) AS net_amount
FROM l JOIN o USING (sales_order_id)
LEFT JOIN dim ON dim.customer_id = o.customer_id
  AND CAST(o.order_date AS DATE) BETWEEN dim.start_date AND dim.end_date"""


# Columns of the customer master and where the feed has them.
CONTACTS = {"address_line": "address", "city": "city", "state_province": "state",
            "phone": "phone_number", "email": "email"}


def refresh_buyers_from_feed(spark: SparkSession, base_dir: str, table_dir: str | None = None
                             ) -> DataFrame:
    """Give known buyers the contact details of their latest valid feed row, NULLs included.

    ``table_dir`` is the folder of the ``buyers`` table to refresh, by default
    ``base_dir``. The refreshed table is written as a new snapshot, with a column that says
    whether a row changed; feed customers who are no buyers are written beside it.
    """
    run = new_run_dir(spark, "buyers")
    buyers = read_table(spark, table_dir or base_dir, "buyers")
    rows = scd.valid_load_rows(read_table(spark, base_dir, "customer_loads"), KEY, LOAD_DATE)
    feed = rows.groupBy(KEY).agg(F.max_by(F.struct(*ATTRS), LOAD_DATE).alias("v")).select(KEY, "v.*")
    refreshed = write_snapshot(update_from(buyers, feed, [KEY], CONTACTS, changed="changed"),
                               f"{run}/buyers.parquet")
    write_snapshot(feed.join(buyers, KEY, "left_anti"), f"{run}/unknown_customers")
    return refreshed.select(KEY, *CONTACTS, "changed")


REFRESH_BUYERS_FROM_FEED_SQL = f"""
WITH feed AS ({SCD1_CUSTOMER_LOAD_SQL}),
n AS (SELECT b.customer_id, {', '.join(f'''CASE WHEN f.customer_id IS NULL THEN b.{t} ELSE f.{s} END
             AS {t}, b.{t} AS old_{t}''' for t, s in CONTACTS.items())}
      FROM buyers b LEFT JOIN feed f USING (customer_id))
SELECT customer_id, {', '.join(CONTACTS)},
       {' OR '.join(f'{t} IS DISTINCT FROM old_{t}' for t in CONTACTS)} AS changed
FROM n"""

"""Keep tables current from streams, safe across restarts.

Every micro-batch is merged into the stored table, bucket by bucket (see
``ledgerline.streaming.buckets``). Which row of a key wins depends only on the
rows, not on their order of arrival, so late rows never overwrite newer ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerline.operators.current import current_lines
from ledgerline.plans.sql_common import with_current
from ledgerline.session import new_run_dir
from ledgerline.sources import read_stream, read_table, table_path
from ledgerline.sources.schemas import SCHEMAS
from ledgerline.sources.snapshots import write_snapshot
from ledgerline.streaming.buckets import BucketTable, buckets_for


def stream_source(base_dir: str, name: str) -> str:
    """A file-stream path for a stored table (a folder, or a single file)."""
    return f"{table_path(base_dir, name)}*"


def upsert_stream(stream: DataFrame, target: str, schema: StructType, key: str,
                  merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int) -> DataFrame:
    """Merge ``stream`` to the end of its input into the table at
    ``target``/table; returns that table. A new table gets ``buckets`` buckets."""
    table = BucketTable(stream.sparkSession, f"{target}/table", schema, key, buckets)
    query = (stream.writeStream
             .foreachBatch(lambda batch, i: table.upsert(batch, i, merge))
             .option("checkpointLocation", f"{target}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


# ------------------------------------------------------------------ customers

CUSTOMER_ATTRS = ["customer_name", "address", "city", "state", "phone_number", "email"]


#: All distinct rows of a customer stay: a late row can turn the newest date into a
#: conflict, and then the one before it counts. There is about one row per monthly load.
CUSTOMER_STATE = StructType([*SCHEMAS["customer_loads"].fields,
                             StructField("conflicting", BooleanType()),
                             StructField("is_current", BooleanType())])


def merge_customers(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark each customer's row of the latest load date that has one row as
    current, and the rows of dates with several different rows as conflicting."""
    rows = new.unionByName(stored.select(new.columns)).distinct()
    same_date = Window.partitionBy("customer_id", "load_date")
    newest_first = Window.partitionBy("customer_id").orderBy(
        "conflicting", F.col("load_date").desc_nulls_last())
    return (rows.withColumn("conflicting", F.count("*").over(same_date) > 1)
            .withColumn("is_current", ~F.col("conflicting")
                        & (F.row_number().over(newest_first) == 1)))


def stream_customer_upsert(spark: SparkSession, base_dir: str, target: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the customer feed into a type 1 customer table; returns the
    table after all available input (rerunning resumes from the checkpoint)."""
    target = target or new_run_dir(spark, "customer_stream")
    stream = read_stream(spark, stream_source(base_dir, "customer_loads"), "customer_loads",
                         max_files_per_trigger)
    rows = upsert_stream(stream, target, CUSTOMER_STATE, "customer_id", merge_customers,
                         buckets_for(read_table(spark, base_dir, "customer_loads")))
    write_snapshot(rows.where("conflicting").drop("conflicting", "is_current"),
                   new_run_dir(spark, "customer_stream_quarantine"))
    return rows.where("is_current").select(
        "customer_id", *CUSTOMER_ATTRS, F.col("load_date").alias("last_load_date"))


STREAM_CUSTOMER_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_loads),
v AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY customer_id, load_date) = 1)
SELECT customer_id, {', '.join(CUSTOMER_ATTRS)}, load_date AS last_load_date FROM v
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1"""


# ------------------------------------------------------------------ order lines

def stream_order_lines_upsert(spark: SparkSession, base_dir: str, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw order lines into a table of the latest correction per line."""
    target = target or new_run_dir(spark, "order_lines_stream")
    stream = read_stream(spark, stream_source(base_dir, "order_lines"), "order_lines",
                         max_files_per_trigger)
    return upsert_stream(stream, target, SCHEMAS["order_lines"], "sales_order_detail_id",
                         lambda new, stored: current_lines(new.unionByName(stored)),
                         buckets_for(read_table(spark, base_dir, "order_lines")))


STREAM_ORDER_LINES_UPSERT_SQL = with_current("SELECT * FROM current_lines", orders=False,
                                             lines=True)

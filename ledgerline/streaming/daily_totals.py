"""Per-day order counts and sales kept current from a stream of order headers.

The stream keeps each order's current version in the state store with a
plain streaming aggregate: the max of (revision, load time, tie columns,
day, amount) per order, which is the version the batch reports choose. In
update mode each micro-batch yields the orders whose version may have
changed; ``foreachBatch`` looks up what was counted for them before (a table
in hash buckets, see ``ledgerline.streaming.buckets``), retracts it, adds the new
version, and folds the deltas into the years of the daily table that they touch.
Late rows are never dropped (there is no watermark): they win or lose against the
stored version. A replayed batch starts from what earlier batches left and changes
only the table that it had not reached; the checkpoint restores state and progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.current import ORDER_TIEBREAK
from ledgerline.plans.sql_common import with_current
from ledgerline.session import new_run_dir
from ledgerline.sources import read_stream, read_table
from ledgerline.sources.stored import StoredTable
from ledgerline.streaming.buckets import BucketTable, buckets_for
from ledgerline.streaming.upserts import stream_source

COUNTED_SCHEMA = (StructType().add("sales_order_id", "long").add("order_day", "date")
                  .add("sub_total", "decimal(19,4)"))
DAILY_SCHEMA = (StructType().add("order_day", "date").add("order_count", "long")
                .add("total_sales", "decimal(38,4)"))


def _year() -> Column:
    return F.coalesce(F.date_format("order_day", "yyyy"), F.lit("undated"))


def _replace_counted(new: DataFrame, stored: DataFrame) -> DataFrame:
    return new.unionByName(stored.join(new, "sales_order_id", "left_anti"))


def _fold_changes(counted: BucketTable, daily: StoredTable):
    def write(changed: DataFrame, batch_id: int) -> None:
        now = changed.select("sales_order_id", F.col("v.order_day").alias("order_day"),
                             F.col("v.sub_total").alias("sub_total")).persist()
        before = counted.touched(now, batch_id).join(now, "sales_order_id", "left_semi")
        amount = F.col("sub_total").cast(DAILY_SCHEMA["total_sales"].dataType)
        one = F.lit(1).cast("long")
        changes = (now.select("order_day", one.alias("order_count"), amount.alias("total_sales"))
                   .unionByName(before.select("order_day", (-one).alias("order_count"),
                                              (-amount).alias("total_sales"))))
        years = [row[0] for row in changes.select(_year()).distinct().collect()]
        totals = (daily.read(years, until=batch_id).unionByName(changes).groupBy("order_day")
                  .agg(F.sum("order_count").alias("order_count"),
                       F.sum("total_sales").cast("decimal(38,4)").alias("total_sales"))
                  .where(F.col("order_count") > 0))
        daily.write(totals, _year(), emptied=years, version=batch_id + 1)
        counted.upsert(now, batch_id, _replace_counted)
        now.unpersist()

    return write


def stream_daily_order_totals(spark: SparkSession, base_dir: str, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order headers into per-day counts and sales of current orders;
    returns the daily table after all available input."""
    target = target or new_run_dir(spark, "daily_order_totals")
    counted = BucketTable(spark, f"{target}/counted", COUNTED_SCHEMA, "sales_order_id",
                          buckets_for(read_table(spark, base_dir, "order_headers")
                                      .select("sales_order_id", "order_date", "sub_total")))
    daily = StoredTable(spark, f"{target}/daily", DAILY_SCHEMA)
    headers = read_stream(spark, stream_source(base_dir, "order_headers"), "order_headers",
                          max_files_per_trigger)
    version = F.struct("revision_number", "loaded_at", *ORDER_TIEBREAK,
                       F.to_date("order_date").alias("order_day"))
    current = headers.groupBy("sales_order_id").agg(F.max(version).alias("v"))
    query = (current.writeStream.outputMode("update")
             .foreachBatch(_fold_changes(counted, daily))
             .option("checkpointLocation", f"{target}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return daily.read()


STREAM_DAILY_ORDER_TOTALS_SQL = with_current("""
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS order_count,
       CAST(sum(sub_total) AS DECIMAL(38,4)) AS total_sales FROM current_orders GROUP BY 1""")

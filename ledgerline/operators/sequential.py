"""Running totals, lags and stock admission per key, without a key in one task.

Rows are range-partitioned on the key and its order, so a hot key spans several
partitions; partial results are stitched together from a table with one row per
key and partition. Stock admission, where a refused request uses no stock, is a few
rounds of running totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root


def stock_admission(requests: DataFrame, key: str, order: Sequence[str], id_col: str,
                    qty: str, start_stock: str) -> DataFrame:
    """Admit each request when the key's remaining stock covers its quantity.

    ``requests`` carry the key's starting stock in ``start_stock`` (the same
    on every row of a key) and a unique ``id_col``; a request with quantity 0 is
    never admitted (callers pass 0 for requests that must be refused). Returns
    ``id_col``, ``admitted`` and ``stock_after`` (the key's stock after the request).

    Stock never rises, so a request larger than what is left is refused for good.
    Of the others, those up to the first that no longer fits are admitted. Both
    steps repeat with the stock then left. The largest quantity still possible
    falls every round, so there are at most as many rounds as distinct quantities.
    """
    order_cols = [f"_o{i}" for i in range(len(order))]
    staged = requests.select(F.col(id_col).alias("_rid"), F.col(key).alias("_key"),
                             F.col(qty).cast("long").alias("_qty"),
                             F.col(start_stock).cast("long").alias("_stock0"),
                             *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    undecided = staged.where("_qty > 0").withColumn("_left", F.col("_stock0"))
    admitted = None
    while True:
        summed = running_total(undecided.where("_qty <= _left"), "_key", [*order_cols, "_rid"],
                               "_qty", "_used").checkpoint(eager=True)
        fits = summed.where("_used <= _left")
        taken = fits.select(F.col("_rid"), F.col("_qty").alias("_taken"))
        admitted = taken if admitted is None else admitted.unionByName(taken)
        rest = summed.where("_used > _left").drop("_used")
        if rest.isEmpty():
            break
        used = fits.groupBy("_key").agg(F.sum("_qty").alias("_gone"))
        undecided = (rest.join(used, "_key", "left")
                     .withColumn("_left", F.col("_left") - F.coalesce("_gone", F.lit(0)))
                     .drop("_gone"))
    decided = staged.join(admitted, "_rid", "left").withColumn(
        "_taken", F.coalesce("_taken", F.lit(0)))
    return running_total(decided, "_key", [*order_cols, "_rid"], "_taken", "_used").select(
        F.col("_rid").alias(id_col), (F.col("_taken") > 0).alias("admitted"),
        (F.col("_stock0") - F.col("_used")).alias("stock_after"))


def running_total(df: DataFrame, key: str, order: Sequence[str], value: str, name: str
                  ) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the key's rows up to and including
    each row under ``order`` (a total order within the key).

    ``orderBy`` range-partitions on (key, order) with sampled bounds, so a
    hot key spans several partitions. The sorted rows are checkpointed to fix
    their partitions; sums are taken within each (partition, key) and each
    piece is offset by the totals of the same key in earlier partitions, a
    table with at most one row per (partition, key).
    """
    work_root(df.sparkSession)
    tagged = (df.orderBy(key, *order).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_pid", key).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum(value).over(local_w))
    pieces = tagged.groupBy("_pid", key).agg(F.sum(value).alias("_piece"))
    carry_w = (Window.partitionBy(key).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = pieces.select("_pid", key, F.coalesce(F.sum("_piece").over(carry_w), F.lit(0))
                          .alias("_carry"))
    return (local.join(carry, ["_pid", key])
            .withColumn(name, F.col("_local") + F.col("_carry"))
            .drop("_pid", "_local", "_carry"))


def previous_value(df: DataFrame, key: str, order: Sequence[str], col: str, name: str
                   ) -> DataFrame:
    """Add ``name`` = ``col`` of the previous row of the same key under
    ``order`` (NULL on a key's first row), without a window over whole keys.

    As in :func:`running_total`, rows are range-sorted and checkpointed; the
    lag is taken within each (partition, key), and a key's first row in a
    partition takes the last value of that key in the nearest earlier
    partition, from a table with one row per (partition, key).
    """
    work_root(df.sparkSession)
    tagged = (df.orderBy(key, *order).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = tagged.withColumn(
        "_lag", F.lag(col).over(Window.partitionBy("_pid", key).orderBy(*order)))
    local = local.withColumn(
        "_first", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)) == 1)
    tails = tagged.groupBy("_pid", key).agg(
        F.max_by(F.col(col), F.struct(*order)).alias("_tail"))
    carry = tails.select(
        "_pid", key, F.lag("_tail").over(Window.partitionBy(key).orderBy("_pid")).alias("_carry"))
    return (local.join(carry, ["_pid", key])
            .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_pid", "_lag", "_first", "_carry"))


def running_last(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                 before: Mapping[str, str] | None = None) -> DataFrame:
    """Replace each of ``cols`` by the key's latest non-NULL value up to and
    including the row (NULL before the first), without a window over whole
    keys: as in :func:`running_total`, values are filled within each
    (partition, key) of a range-partitioned sort, and a row still NULL takes
    the last non-NULL value of the same key from earlier partitions. ``before``
    names further columns: for a column of ``cols``, its latest non-NULL value
    in the rows before this one."""
    before = before or {}
    work_root(df.sparkSession)
    tagged = (df.orderBy(key, *order).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    w = (Window.partitionBy("_pid", key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols
                            else F.col(c) for c in tagged.columns],
                          *[F.last(c, ignorenulls=True).over(w.rowsBetween(
                              Window.unboundedPreceding, -1)).alias(n)
                            for c, n in before.items()])
    position = F.struct(*order)
    tails = tagged.groupBy("_pid", key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), position)).alias(f"_t_{c}")
          for c in cols])
    carry_w = (Window.partitionBy(key).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = tails.select("_pid", key, *[F.last(f"_t_{c}", ignorenulls=True).over(carry_w)
                                        .alias(f"_c_{c}") for c in cols])
    return (local.join(carry, ["_pid", key])
            .select(*[F.coalesce(F.col(c), F.col(f"_c_{c}")).alias(c) if c in cols
                      else F.col(c) for c in df.columns],
                    *[F.coalesce(F.col(n), F.col(f"_c_{c}")).alias(n)
                      for c, n in before.items()]))

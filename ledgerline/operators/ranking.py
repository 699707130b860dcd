"""Top-k and global numbering.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. These operators avoid that: top-k runs as ``TakeOrderedAndProject``
(each task keeps its own k best, the driver merges k rows per task) and
global numbering is computed from a range-partitioned sort plus per-partition
counts, so no task ever holds more than its share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root


def top_n_ranked(df: DataFrame, n: int, order: Sequence[Column], rank_col: str) -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n in ``rank_col`` (int)."""
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window, so one task is enough.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      offset: int | Column = 0) -> DataFrame:
    """Number all rows 1..N (plus ``offset``) under a total ``order``.

    ``orderBy`` range-partitions the rows on sampled bounds, so a hot value
    spreads over several partitions. The sorted rows are checkpointed, which
    fixes the partitioning and cuts lineage; then each row's number is its
    partition's starting offset plus its position within the partition. Only
    one row per partition travels to the offsets table.
    """
    work_root(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + local + 1 + base)
                        .cast("bigint"))
            .drop("_pid", "_mid", "_before"))

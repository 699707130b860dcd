"""Ordered analytics: date islands, forward fill, leaders per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_islands(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Runs of consecutive days per key.

    Each distinct day d is a task from d to d + 1; consecutive days merge.
    Returns keys, ``start_day``, ``end_day`` (last day + 1) and ``days``.
    A day minus its position among the key's distinct days is constant along
    a run. The window holds at most one row per calendar day of a key, so its
    size is bounded by the length of the calendar, however hot the key.
    """
    days = df.select(*keys, F.col(day_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_d")
    grouped = days.withColumn("_grp", F.date_sub("_d", F.row_number().over(w).cast("int")))
    return (grouped.groupBy(*keys, "_grp")
            .agg(F.min("_d").alias("start_day"), F.max("_d").alias("_last"),
                 F.count("*").cast("int").alias("days"))
            .select(*keys, "start_day", F.date_add("_last", 1).alias("end_day"), "days"))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 cols: Sequence[str], drop_leading: bool = True,
                 bucket: Column | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` with the key's latest earlier non-NULL value.

    With ``drop_leading`` rows still NULL in every filled column after the
    fill (before a key's first value, or keys with none) are dropped.

    Without ``bucket`` the fill is one window per key. With ``bucket`` (a
    column that never decreases along ``order`` within a key, such as the
    hour of a timestamp) the fill is two-level so a hot key never lands in
    one task: a window fills within each (key, bucket), and a small summary
    of the last value per (key, bucket) supplies the carry-in from earlier
    buckets.
    """
    order_cols = [F.col(c) for c in order]
    if bucket is None:
        w = (Window.partitionBy(*keys).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        filled = df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols
                             else F.col(c) for c in df.columns])
    else:
        staged = df.withColumn("_bucket", bucket)
        part = [*keys, "_bucket"]
        w = (Window.partitionBy(*part).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        local = staged.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols
                                else F.col(c) for c in staged.columns])
        ordering = F.struct(*order_cols)
        summary = staged.groupBy(*part).agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_last_{c}")
              for c in cols])
        carry_w = (Window.partitionBy(*keys).orderBy("_bucket")
                   .rowsBetween(Window.unboundedPreceding, -1))
        carry = summary.select(*part, *[F.last(f"_last_{c}", ignorenulls=True).over(carry_w)
                                        .alias(f"_carry_{c}") for c in cols])
        carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in part],
                             *[f"_carry_{c}" for c in cols])
        on = reduce(lambda a, b: a & b,
                    [local[k].eqNullSafe(carry[f"_c_{k}"]) for k in part])
        filled = (local.join(carry, on, "left")
                  .select(*[F.coalesce(local[c], F.col(f"_carry_{c}")).alias(c) if c in cols
                            else local[c] for c in df.columns]))
    if drop_leading:
        filled = filled.where(F.greatest(*[F.col(c).isNotNull() for c in cols])
                              if len(cols) > 1 else F.col(cols[0]).isNotNull())
    return filled


def leader_per_group(counts: DataFrame, group: Sequence[str], member: str,
                     score: str) -> DataFrame:
    """Per group: the member with the highest score, smallest member on ties,
    and the number of members. A partial aggregate: map tasks combine before
    the shuffle, so a busy group costs one row per task."""
    best = F.max(F.struct(F.col(score), (-F.col(member)).alias("_neg")))
    return (counts.groupBy(*group)
            .agg(F.count("*").alias("members"), best.alias("_best"))
            .select(*group, "members", (-F.col("_best._neg")).alias(member),
                    F.col(f"_best.{score}").alias(score)))

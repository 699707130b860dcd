"""Skew-safe running totals, lags, numbering and folds versus plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_row_number
from ledgerline.operators.sequential import (previous_value, running_last, running_total,
                                             stock_admission)


def _hot(spark):
    # One key holds most rows, so range partitions must split it.
    return (spark.range(0, 5000)
            .select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7)
                    .alias("k"), F.col("id").alias("t"), ((F.col("id") * 37) % 11).alias("v"))
            .repartition(6))


def test_running_total_splits_hot_key(spark):
    df = _hot(spark)
    got = running_total(df, "k", ["t"], "v", "rt")
    want = df.withColumn("rt", F.sum("v").over(
        Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_value_splits_hot_key(spark):
    df = _hot(spark)
    got = previous_value(df, "k", ["t"], "v", "pv")
    want = df.withColumn("pv", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_row_number_is_dense_and_ordered(spark):
    df = _hot(spark)
    rows = global_row_number(df, [F.col("v"), F.col("t")], "n").orderBy("n").collect()
    assert [r.n for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.v, r.t) for r in rows] == sorted((r.v, r.t) for r in rows)


def test_stock_admission_matches_python_fold(spark):
    df = (spark.range(0, 3000).select(
        (F.col("id") % 3).alias("p"), F.col("id").alias("rid"), F.col("id").alias("t"),
        ((F.col("id") * 13) % 9).alias("q"), F.lit(400).alias("s0"))
        .repartition(5))
    got = {r.rid: (r.admitted, r.stock_after)
           for r in stock_admission(df, "p", ["t"], "rid", "q", "s0").collect()}
    stock = {}
    want = {}
    for rid in range(3000):
        p, q = rid % 3, (rid * 13) % 9
        s = stock.get(p, 400)
        ok = q > 0 and s >= q
        stock[p] = s - q if ok else s
        want[rid] = (ok, stock[p])
    assert got == want


def test_running_last_splits_hot_key(spark):
    df = _hot(spark).withColumn("v", F.when(F.col("t") % 5 == 0, F.col("v")))
    got = running_last(df, "k", ["t"], ["v"], before={"v": "earlier"})
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(*[F.last("v", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("v") if c == "v" else c
                       for c in df.columns],
                     F.last("v", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    assert sorted(got.collect()) == sorted(want.collect())

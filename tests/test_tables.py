"""Table-change operators, NOT IN semantics, primes and SQL-callable formatters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.dates import register_sql_functions
from ledgerline.operators import tables


def test_update_where_null_condition_is_no_match(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "k int, v int")
    got = tables.update_where(df, F.col("v") > 6, {"v": F.lit(0), "k": F.col("v")})
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5), (2, None), (9, 0)]


def test_update_from_keeps_unmatched_and_sets_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(1, None)], "k int, w string")
    got = tables.update_from(target, source, ["k"], {"v": "w"})
    assert sorted(tuple(r) for r in got.collect()) == [(1, None), (2, "b")]


def test_delete_where_and_inserts(spark):
    df = spark.createDataFrame([(1, 5), (2, None)], "k int, v int")
    kept = tables.delete_where(df, F.col("v") > 1)
    assert [tuple(r) for r in kept.collect()] == [(2, None)]
    grown = tables.insert_values(kept, [(3, None), (4, 7)])
    assert grown.count() == 3
    assert tables.insert_select(grown, grown, ["k", "v"]).count() == 6


def test_not_in_with_null_on_the_right_is_empty(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert tables.anti_not_in(left, right, "k").count() == 0
    assert [r.k for r in left.join(right, "k", "left_anti").collect()] == [2]
    clean = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in tables.anti_not_in(left, clean, "k").collect()] == [2]


def test_stage_temp_drops_view(spark):
    df = spark.range(3)
    with tables.stage_temp(df, "staged_rows") as staged:
        assert spark.table("staged_rows").count() == staged.count() == 3
    assert not spark.catalog.tableExists("staged_rows")


def test_sql_date_formatters(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(dt.datetime(2006, 11, 21, 23, 34, 5, 920000),)],
                               "d timestamp_ntz")
    df.createOrReplaceTempView("stamps")
    row = spark.sql("SELECT format_us_date(d) AS us, format_compact_date(d) AS c "
                    "FROM stamps").collect()[0]
    assert (row.us, row.c) == ("11/21/2006", "20061121")


def test_create_table_keeps_an_existing_table(spark, tmp_path):
    path = str(tmp_path / "t")
    empty = tables.create_table(spark, path, "k int, v string")
    assert empty.count() == 0
    spark.createDataFrame([(1, "a")], "k int, v string").write.mode("append").parquet(path)
    again = tables.create_table(spark, path, "k int, v string")
    assert again.count() == 1

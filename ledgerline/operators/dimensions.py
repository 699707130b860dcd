"""Slowly changing dimensions, types 0, 1, 2, 3, 4 and 6.

Two ways to maintain each type:

* ``scdN_apply`` applies one source load to the current dimension (the
  monthly job). A load has at most one row per key: exact repeats are
  dropped and keys with conflicting rows are set aside by
  :func:`split_load`. Keys missing from a load are untouched and reapplying
  a load changes nothing.
* ``scdN_from_loads`` builds the same dimension from all loads at once (a
  backfill): one window per key over its valid load rows, whose size is
  bounded by the number of loads, not by the data.

Attributes compare exactly, case and white space included, with NULL equal
to NULL (``eqNullSafe``), so changes to and from NULL count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import open_end
from ledgerline.operators.ranking import global_row_number
from ledgerline.operators.spread import in_small_tasks
from ledgerline.session import work_root


def changed(attrs: Sequence[str], left: str = "l", right: str = "r") -> Column:
    """True when any attribute differs between two aliased sides, NULL-safe."""
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in attrs])


def split_load(load: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(valid, conflicts): exact repeats count once; a key with two different
    rows in the load is left out and returned as conflicts. Exact repeats are
    dropped map-side first, so repeated copies never pile up in one task."""
    distinct = load.dropDuplicates()
    counted = distinct.withColumn("_n", F.count("*").over(Window.partitionBy(key)))
    return (counted.where(F.col("_n") == 1).drop("_n"),
            counted.where(F.col("_n") > 1).drop("_n"))


def valid_load_rows(loads: DataFrame, key: str, date_col: str) -> DataFrame:
    """All loads at once: one row per (key, load date) that has exactly one
    distinct row; conflicting keys of a load are dropped from that load."""
    distinct = in_small_tasks(loads, loads.count(), key).dropDuplicates()
    counted = distinct.withColumn("_n", F.count("*").over(Window.partitionBy(key, date_col)))
    return counted.where(F.col("_n") == 1).drop("_n")


def conflict_rows(loads: DataFrame, key: str, date_col: str) -> DataFrame:
    """Rows of keys that have several different rows in one load."""
    distinct = in_small_tasks(loads, loads.count(), key).dropDuplicates()
    counted = distinct.withColumn("_n", F.count("*").over(Window.partitionBy(key, date_col)))
    return counted.where(F.col("_n") > 1).drop("_n")


# ------------------------------------------------------------------ type 0 and 1

def scd0_apply(dim: DataFrame, load: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Insert new keys; existing keys keep the attributes they arrived with."""
    new = load.select(key, *attrs).join(dim.select(key), key, "left_anti")
    return dim.unionByName(new)


def scd1_apply(dim: DataFrame, load: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Keys in the load take its values (NULLs included); others stay."""
    incoming = load.select(key, *attrs)
    return dim.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def _ordered(rows: DataFrame, key: str, date_col: str) -> Window:
    return Window.partitionBy(key).orderBy(date_col)


# ------------------------------------------------------------------ type 2

SCD2_META = ["start_date", "end_date", "is_current"]


def scd2_apply(dim: DataFrame, load: DataFrame, key: str, attrs: Sequence[str],
               as_of: Column, sk: str = "customer_sk") -> DataFrame:
    """Close changed current versions at ``as_of`` - 1 and open versions from
    ``as_of`` for changed and new keys, with surrogate keys above the current
    maximum, numbered in key order without a one-task window."""
    current = dim.where("is_current").alias("r")
    incoming = load.select(key, *attrs).alias("l")
    matched = incoming.join(current, F.col(f"l.{key}") == F.col(f"r.{key}"), "left")
    opening = (matched.where(F.col(f"r.{key}").isNull() | changed(attrs))
               .select(*[F.col(f"l.{c}").alias(c) for c in (key, *attrs)]))
    opening = opening.persist()
    closing = opening.select(key).withColumn("_close", F.lit(True))
    updated = (dim.join(closing, key, "left")
               .withColumn("end_date", F.when(F.col("_close") & F.col("is_current"),
                                              F.date_sub(as_of, 1)).otherwise(F.col("end_date")))
               .withColumn("is_current", F.when(F.col("_close"), F.lit(False))
                           .otherwise(F.col("is_current")))
               .drop("_close"))
    top = dim.agg(F.coalesce(F.max(sk), F.lit(0)).alias("m")).scalar()
    new_rows = global_row_number(opening, [F.col(key)], sk, offset=top).select(
        sk, key, *attrs, as_of.alias("start_date"), open_end().alias("end_date"),
        F.lit(True).alias("is_current"))
    return updated.select(sk, key, *attrs, *SCD2_META).unionByName(new_rows)


def versions_from_loads(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str]
                        ) -> DataFrame:
    """Per key, the load rows that open a version (first row, or any
    attribute differs from the previous valid row), with start and end."""
    w = _ordered(rows, key, date_col)
    diff = reduce(lambda a, b: a | b,
                  [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in attrs])
    opens = rows.withColumn("_open", F.lag(date_col).over(w).isNull() | diff).where("_open")
    w2 = _ordered(opens, key, date_col)
    nxt = F.lead(date_col).over(w2)
    return opens.select(key, *attrs, F.col(date_col).alias("start_date"),
                        F.coalesce(F.date_sub(nxt, 1), open_end()).alias("end_date"),
                        nxt.isNull().alias("is_current"))


def scd2_from_loads(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str],
                    sk: str = "customer_sk") -> DataFrame:
    """All versions at once; surrogate keys ordered by (start date, key),
    which is exactly what applying the loads one by one assigns.

    Numbering reads its input twice, first for a sample, so the versions are checkpointed:
    they are far fewer than the load rows that they are worked out from."""
    work_root(rows.sparkSession)
    versions = versions_from_loads(rows, key, date_col, attrs).checkpoint()
    return global_row_number(versions, [F.col("start_date"), F.col(key)], sk).select(
        sk, key, *attrs, *SCD2_META)


# ------------------------------------------------------------------ type 3

def scd3_apply(dim: DataFrame, load: DataFrame, key: str, attrs: Sequence[str],
               tracked: str = "city") -> DataFrame:
    """Shift current to previous only when the tracked value changes; other
    attributes always take the load's values."""
    cur, prev = f"current_{tracked}", f"previous_{tracked}"
    incoming = load.select(key, *attrs).alias("l")
    old = dim.alias("r")
    joined = incoming.join(old, F.col(f"l.{key}") == F.col(f"r.{key}"), "left")
    known = F.col(f"r.{key}").isNotNull()
    moved = known & ~F.col(f"l.{tracked}").eqNullSafe(F.col(f"r.{cur}"))
    others = [c for c in attrs if c != tracked]
    refreshed = joined.select(
        F.col(f"l.{key}").alias(key), *[F.col(f"l.{c}").alias(c) for c in others],
        F.col(f"l.{tracked}").alias(cur),
        F.when(moved, F.col(f"r.{cur}")).when(known, F.col(f"r.{prev}")).alias(prev))
    return dim.join(load.select(key), key, "left_anti").unionByName(refreshed)


def scd3_from_loads(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str],
                    tracked: str = "city") -> DataFrame:
    """Each key's row after each of its loads, with the dates between which it held."""
    w = _ordered(rows, key, date_col)
    before, following = F.lag(tracked).over(w), F.lead(date_col).over(w)
    moved = F.lag(date_col).over(w).isNotNull() & ~F.col(tracked).eqNullSafe(before)
    moves = (rows.withColumn("_move", F.when(moved, F.struct(before.alias("from"))))
             .withColumn("end_date", F.coalesce(F.date_sub(following, 1), open_end())))
    last_move = F.last("_move", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return moves.select(key, *[c for c in attrs if c != tracked],
                        F.col(tracked).alias(f"current_{tracked}"),
                        last_move["from"].alias(f"previous_{tracked}"),
                        F.col(date_col).alias("start_date"), "end_date")


# ------------------------------------------------------------------ type 4

HISTORY_META = ["effective_date", "expiry_date"]


def scd4_apply(main: DataFrame, history: DataFrame, load: DataFrame, key: str,
               attrs: Sequence[str], as_of: Column, hid: str = "history_id"
               ) -> tuple[DataFrame, DataFrame]:
    """Type 1 main table plus a history of versions, both driven by one
    change set: the load rows of new keys and of keys whose open history row
    differs."""
    open_rows = history.where(F.col("expiry_date") == open_end()).alias("r")
    incoming = load.select(key, *attrs).alias("l")
    change_set = (incoming.join(open_rows, F.col(f"l.{key}") == F.col(f"r.{key}"), "left")
                  .where(F.col(f"r.{key}").isNull() | changed(attrs))
                  .select(*[F.col(f"l.{c}").alias(c) for c in (key, *attrs)])
                  .persist())
    new_main = main.join(change_set.select(key), key, "left_anti").unionByName(change_set)
    closing = change_set.select(key).withColumn("_close", F.lit(True))
    closed = (history.join(closing, key, "left")
              .withColumn("expiry_date",
                          F.when(F.col("_close") & (F.col("expiry_date") == open_end()),
                                 F.date_sub(as_of, 1)).otherwise(F.col("expiry_date")))
              .drop("_close"))
    top = history.agg(F.coalesce(F.max(hid), F.lit(0)).alias("m")).scalar()
    opened = global_row_number(change_set, [F.col(key)], hid, offset=top).select(
        hid, key, *attrs, as_of.alias("effective_date"), open_end().alias("expiry_date"))
    return new_main, closed.select(hid, key, *attrs, *HISTORY_META).unionByName(opened)


def scd4_history_from_loads(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str],
                            hid: str = "history_id") -> DataFrame:
    versions = versions_from_loads(rows, key, date_col, attrs)
    return global_row_number(versions, [F.col("start_date"), F.col(key)], hid).select(
        hid, key, *attrs, F.col("start_date").alias("effective_date"),
        F.col("end_date").alias("expiry_date"))


# ------------------------------------------------------------------ type 6

def with_current_value(dim: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Every version of a key carries the value of ``col`` on its current version."""
    latest = dim.where("is_current").select(key, F.col(col).alias(name))
    return dim.join(latest, key, "left")


def scd6_apply(dim: DataFrame, load: DataFrame, key: str, attrs: Sequence[str],
               as_of: Column, sk: str = "customer_sk", tracked: str = "address") -> DataFrame:
    name = f"current_{tracked}"
    base = scd2_apply(dim.drop(name), load, key, attrs, as_of, sk)
    return with_current_value(base, key, tracked, name)

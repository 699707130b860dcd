"""Customer dimension maintenance from the monthly customer feed.

Two ways to build each dimension type, with identical results:

* ``scdN_customer_incremental`` applies the loads one load date at a time in
  ascending order, as the monthly job does: each load's conflicting keys go
  to quarantine and each resulting dimension is written as a new snapshot
  that the next load reads (snapshots also cut lineage).
* ``scdN_customer_load`` builds the same snapshots from all loads in one
  pass (windows per key bounded by the number of loads) and writes them once,
  partitioned by load date. This is the backfill path: one job instead of one
  per load. Type 0 rows never change, so they are kept once, under the load
  that brought them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType)

from ledgerline.operators import dimensions as scd
from ledgerline.operators.current import current_orders
from ledgerline.operators.spread import in_small_tasks
from ledgerline.plans.sql_common import with_current
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot

KEY = "customer_id"
LOAD_DATE = "load_date"
ATTRS = ["customer_name", "address", "city", "state", "phone_number", "email"]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_ATTR_FIELDS = [(c, StringType()) for c in ATTRS]
SCD1_SCHEMA = _schema((KEY, LongType()), *_ATTR_FIELDS)
SCD2_SCHEMA = _schema(("customer_sk", LongType()), (KEY, LongType()), *_ATTR_FIELDS,
                      ("start_date", DateType()), ("end_date", DateType()),
                      ("is_current", BooleanType()))
SCD3_SCHEMA = _schema((KEY, LongType()), ("customer_name", StringType()),
                      ("address", StringType()), ("state", StringType()),
                      ("phone_number", StringType()), ("email", StringType()),
                      ("current_city", StringType()), ("previous_city", StringType()))
HISTORY_SCHEMA = _schema(("history_id", LongType()), (KEY, LongType()), *_ATTR_FIELDS,
                         ("effective_date", DateType()), ("expiry_date", DateType()))
SCD6_SCHEMA = StructType(SCD2_SCHEMA.fields + [StructField("current_address", StringType())])
SCD3_COLUMNS = [KEY, "customer_name", "address", "current_city", "previous_city", "state",
                "phone_number", "email"]
SCD6_COLUMNS = ["customer_sk", KEY, "customer_name", "address", "current_address", "city",
                "state", "phone_number", "email", "start_date", "end_date", "is_current"]


def load_dates(loads: DataFrame) -> list[dt.date]:
    """The distinct load dates in order (one small row per monthly load)."""
    days = loads.where(F.col(LOAD_DATE).isNotNull()).select(LOAD_DATE).distinct()
    return [r[0] for r in days.orderBy(LOAD_DATE).collect()]


def apply_loads(spark: SparkSession, loads: DataFrame,
                step: Callable[[dict[str, DataFrame], DataFrame, dt.date], dict[str, DataFrame]],
                tables: dict[str, StructType], out_dir: str) -> dict[str, DataFrame]:
    """Apply each load in date order; write every table as a new snapshot per load.

    All loads are validated in one pass first: conflicting keys of each load
    go to the quarantine folder, and the valid rows are written once, so each
    load step reads only its own slice (the date filter reaches the scan).
    """
    valid = write_snapshot(scd.valid_load_rows(loads, KEY, LOAD_DATE), f"{out_dir}/valid",
                           partition_by=[LOAD_DATE])
    write_snapshot(scd.conflict_rows(loads, KEY, LOAD_DATE), f"{out_dir}/quarantine")
    state = {name: spark.createDataFrame([], schema) for name, schema in tables.items()}
    for i, day in enumerate(load_dates(valid)):
        load = valid.where(F.col(LOAD_DATE) == F.lit(day))
        changed = step(state, load, day)
        state = {name: write_snapshot(df, f"{out_dir}/{name}/{i:04d}")
                 for name, df in changed.items()}
    return state


def _loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_loads")


# ---------------------------------------------------------------- load by load

def scd0_customer_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "scd0_customer")
    state = apply_loads(spark, _loads(spark, base_dir),
                        lambda s, load, day: {"dim": scd.scd0_apply(s["dim"], load, KEY, ATTRS)},
                        {"dim": SCD1_SCHEMA}, out_dir)
    return state["dim"]


def scd1_customer_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "scd1_customer")
    state = apply_loads(spark, _loads(spark, base_dir),
                        lambda s, load, day: {"dim": scd.scd1_apply(s["dim"], load, KEY, ATTRS)},
                        {"dim": SCD1_SCHEMA}, out_dir)
    return state["dim"]


def scd2_customer_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "scd2_customer")
    state = apply_loads(
        spark, _loads(spark, base_dir),
        lambda s, load, day: {"dim": scd.scd2_apply(s["dim"], load, KEY, ATTRS, F.lit(day))},
        {"dim": SCD2_SCHEMA}, out_dir)
    return state["dim"]


def scd3_customer_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "scd3_customer")
    state = apply_loads(spark, _loads(spark, base_dir),
                        lambda s, load, day: {"dim": scd.scd3_apply(s["dim"], load, KEY, ATTRS)},
                        {"dim": SCD3_SCHEMA}, out_dir)
    return state["dim"].select(*SCD3_COLUMNS)


def scd4_customer_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Writes the type 1 main table and the history; returns the history."""
    out_dir = out_dir or new_run_dir(spark, "scd4_customer")

    def step(s, load, day):
        main, history = scd.scd4_apply(s["main"], s["history"], load, KEY, ATTRS, F.lit(day))
        return {"main": main, "history": history}

    state = apply_loads(spark, _loads(spark, base_dir), step,
                        {"main": SCD1_SCHEMA, "history": HISTORY_SCHEMA}, out_dir)
    return state["history"]


def scd6_customer_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "scd6_customer")
    state = apply_loads(
        spark, _loads(spark, base_dir),
        lambda s, load, day: {"dim": scd.scd6_apply(s["dim"], load, KEY, ATTRS, F.lit(day))},
        {"dim": SCD6_SCHEMA}, out_dir)
    return state["dim"].select(*SCD6_COLUMNS)


# ---------------------------------------------------------------- from all loads at once

def _valid_rows(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Valid load rows, with each load's conflicting keys written to quarantine."""
    loads = _loads(spark, base_dir)
    write_snapshot(scd.conflict_rows(loads, KEY, LOAD_DATE), f"{out_dir}/quarantine")
    return scd.valid_load_rows(loads, KEY, LOAD_DATE)


def _numbered_versions(rows: DataFrame) -> DataFrame:
    """Type 2 versions, few enough in each task to be repeated for every load and sorted."""
    versions = scd.scd2_from_loads(rows, KEY, LOAD_DATE, ATTRS)
    return in_small_tasks(versions, versions.count(), KEY)


def _after_each_load(versions: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Every version once for each load from the one that opened it, in column
    ``after_load``, with the end date and current flag it had then."""
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    seen = versions.withColumn("after_load", F.explode(
        F.filter(days, lambda day: day >= F.col("start_date"))))
    closed = F.col("end_date") < F.col("after_load")
    return (seen.withColumn("is_current", ~closed)
            .withColumn("end_date", F.when(closed, F.col("end_date")).otherwise(scd.open_end())))


def _write_snapshots(df: DataFrame, dates: list[dt.date], out_dir: str, columns: list[str]
                     ) -> DataFrame:
    """Write the dimension as it stood after each load; return the last one."""
    written = write_snapshot(df.select(*columns, "after_load"), f"{out_dir}/dim",
                             partition_by=["after_load"])
    last = F.lit(dates[-1] if dates else None).cast("date")
    return written.where(F.col("after_load") == last).select(*columns)


def scd0_customer_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Type 0: each key keeps the attributes of its first valid load."""
    out_dir = out_dir or new_run_dir(spark, "scd0_customer")
    rows = _valid_rows(spark, base_dir, out_dir)
    first = rows.groupBy(KEY).agg(F.min_by(F.struct(*ATTRS, LOAD_DATE), F.col(LOAD_DATE))
                                  .alias("_v"))
    dim = first.select(KEY, *[f"_v.{c}" for c in ATTRS], F.col(f"_v.{LOAD_DATE}").alias("applied_load"))
    return write_snapshot(dim, f"{out_dir}/dim", partition_by=["applied_load"]).select(KEY, *ATTRS)


def scd1_customer_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Type 1: each key holds the attributes of its latest valid load."""
    out_dir = out_dir or new_run_dir(spark, "scd1_customer")
    rows = _valid_rows(spark, base_dir, out_dir)
    dates = load_dates(_loads(spark, base_dir))
    versions = scd.versions_from_loads(rows, KEY, LOAD_DATE, ATTRS)
    return _write_snapshots(_after_each_load(versions, dates).where("is_current"), dates, out_dir,
                            [KEY, *ATTRS])


def scd2_customer_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Type 2: every version with start and end dates, current flag and
    surrogate keys, equal to applying the loads one by one."""
    out_dir = out_dir or new_run_dir(spark, "scd2_customer")
    rows = _valid_rows(spark, base_dir, out_dir)
    dates = load_dates(_loads(spark, base_dir))
    versions = _numbered_versions(rows)
    return _write_snapshots(_after_each_load(versions, dates), dates, out_dir,
                            list(SCD2_SCHEMA.names))


def scd3_customer_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Type 3: current and previous city, other attributes from the latest load."""
    out_dir = out_dir or new_run_dir(spark, "scd3_customer")
    rows = _valid_rows(spark, base_dir, out_dir)
    dates = load_dates(_loads(spark, base_dir))
    versions = scd.scd3_from_loads(rows, KEY, LOAD_DATE, ATTRS)
    return _write_snapshots(_after_each_load(versions, dates).where("is_current"), dates, out_dir,
                            SCD3_COLUMNS)


def scd4_customer_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Type 4: writes the history of versions, and its open rows as the type 1
    main table; returns the history."""
    out_dir = out_dir or new_run_dir(spark, "scd4_customer")
    rows = _valid_rows(spark, base_dir, out_dir)
    history = write_snapshot(scd.scd4_history_from_loads(rows, KEY, LOAD_DATE, ATTRS),
                             f"{out_dir}/history")
    open_rows = history.where(F.col("expiry_date") == scd.open_end())
    write_snapshot(open_rows.select(KEY, *ATTRS), f"{out_dir}/main")
    return history


def scd6_customer_load(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Type 6: type 2 versions each carrying the key's current address."""
    out_dir = out_dir or new_run_dir(spark, "scd6_customer")
    rows = _valid_rows(spark, base_dir, out_dir)
    dates = load_dates(_loads(spark, base_dir))
    versions = _after_each_load(_numbered_versions(rows), dates)
    current = F.max(F.when(F.col("is_current"), F.col("address")))
    dim = versions.withColumn("current_address",
                              current.over(Window.partitionBy(KEY, "after_load")))
    return _write_snapshots(dim, dates, out_dir, SCD6_COLUMNS)


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type 2 versions over all loads, without surrogate keys."""
    rows = scd.valid_load_rows(_loads(spark, base_dir), KEY, LOAD_DATE)
    return scd.versions_from_loads(rows, KEY, LOAD_DATE, ATTRS)


def customer_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: how many type 2 versions the loads produced, when the
    key first appeared and when it last changed (a partial aggregate over
    the one-pass versions)."""
    return (customer_versions(spark, base_dir).groupBy(KEY)
            .agg(F.count("*").alias("versions"), F.min("start_date").alias("first_load"),
                 F.max("start_date").alias("last_change")))


def customer_dimension_as_of(spark: SparkSession, base_dir: str,
                             as_of: dt.date = dt.date(1999, 1, 15)) -> DataFrame:
    """The type 2 dimension as it stood on ``as_of``: the version of each key
    whose range covers the date."""
    day = F.lit(as_of)
    return (customer_versions(spark, base_dir)
            .where((F.col("start_date") <= day) & (F.col("end_date") >= day))
            .select(KEY, *ATTRS, "start_date"))


def orders_with_customer_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current order with the customer version valid on its order day.

    An equi-join on the customer with a range condition: a key has one
    version per change, so the residual filter sees few rows per order, and
    adaptive execution splits the partitions of the busiest customers.
    """
    versions = customer_versions(spark, base_dir).select(
        F.col(KEY).alias("_cid"), F.col("start_date").alias("version_start_date"),
        "end_date", F.col("city").alias("version_city"))
    orders = (current_orders(read_table(spark, base_dir, "order_headers"))
              .select("sales_order_id", KEY, "order_date")
              .withColumn("_day", F.to_date("order_date")))
    cond = ((orders[KEY] == versions["_cid"]) & (versions["version_start_date"] <= orders["_day"])
            & (versions["end_date"] >= orders["_day"]))
    return (orders.join(versions, cond, "left")
            .select("sales_order_id", KEY, "order_date", "version_start_date", "version_city"))


_VALID = """
d AS (SELECT DISTINCT * FROM customer_loads),
v AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY customer_id, load_date) = 1)"""
_ATTR_LIST = ", ".join(ATTRS)
_DIFF = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ATTRS)
_VERSIONS = f"""{_VALID},
o AS (SELECT *, (lag(load_date) OVER w IS NULL OR {_DIFF}) AS op FROM v
      WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
ver AS (SELECT customer_id, {_ATTR_LIST}, load_date AS start_date,
               coalesce(lead(load_date) OVER w2 - 1, DATE '9999-12-31') AS end_date,
               lead(load_date) OVER w2 IS NULL AS is_current
        FROM o WHERE op WINDOW w2 AS (PARTITION BY customer_id ORDER BY load_date))"""

SCD0_CUSTOMER_LOAD_SQL = f"""WITH {_VALID}
SELECT customer_id, {_ATTR_LIST} FROM v
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date) = 1"""

SCD1_CUSTOMER_LOAD_SQL = f"""WITH {_VALID}
SELECT customer_id, {_ATTR_LIST} FROM v
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1"""

SCD2_CUSTOMER_LOAD_SQL = f"""WITH {_VERSIONS}
SELECT row_number() OVER (ORDER BY start_date, customer_id) AS customer_sk, customer_id,
       {_ATTR_LIST}, start_date, end_date, is_current FROM ver"""

SCD3_CUSTOMER_LOAD_SQL = f"""WITH {_VALID},
m AS (SELECT *, lag(city) OVER w AS before,
             lag(load_date) OVER w IS NOT NULL AND city IS DISTINCT FROM lag(city) OVER w AS moved
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
last AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY customer_id
                                                    ORDER BY load_date DESC) = 1),
prev AS (SELECT customer_id, before AS previous_city FROM m WHERE moved
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1)
SELECT l.customer_id, l.customer_name, l.address, l.city AS current_city, p.previous_city,
       l.state, l.phone_number, l.email
FROM last l LEFT JOIN prev p USING (customer_id)"""

SCD4_CUSTOMER_LOAD_SQL = f"""WITH {_VERSIONS}
SELECT row_number() OVER (ORDER BY start_date, customer_id) AS history_id, customer_id,
       {_ATTR_LIST}, start_date AS effective_date, end_date AS expiry_date FROM ver"""

SCD6_CUSTOMER_LOAD_SQL = f"""WITH {_VERSIONS}
SELECT row_number() OVER (ORDER BY v1.start_date, v1.customer_id) AS customer_sk, v1.customer_id,
       v1.customer_name, v1.address, c.address AS current_address, v1.city, v1.state,
       v1.phone_number, v1.email, v1.start_date, v1.end_date, v1.is_current
FROM ver v1 JOIN ver c ON c.customer_id = v1.customer_id AND c.is_current"""

CUSTOMER_CHANGE_COUNTS_SQL = f"""WITH {_VERSIONS}
SELECT customer_id, count(*) AS versions, min(start_date) AS first_load,
       max(start_date) AS last_change FROM ver GROUP BY 1"""

CUSTOMER_DIMENSION_AS_OF_SQL = f"""WITH {_VERSIONS}
SELECT customer_id, {_ATTR_LIST}, start_date FROM ver
WHERE start_date <= DATE '1999-01-15' AND end_date >= DATE '1999-01-15'"""

ORDERS_WITH_CUSTOMER_VERSION_SQL = with_current(f""", {_VERSIONS.strip()}
SELECT o.sales_order_id, o.customer_id, o.order_date, ver.start_date AS version_start_date,
       ver.city AS version_city
FROM current_orders o LEFT JOIN ver ON ver.customer_id = o.customer_id
  AND CAST(o.order_date AS DATE) BETWEEN ver.start_date AND ver.end_date""")

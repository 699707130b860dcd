"""Data-quality jobs: key and reference checks, column rules, clean ingest.

Each job returns its report and writes the offending rows (or the clean
table and its quarantine) under a new folder in the shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import (column_rule_report, foreign_key_report,
                                              offending_keys, orphan_rows, primary_key_report,
                                              reference_counts)
from ledgerline.operators.ingest import latest_versions, unknown_values, with_reason
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot
from ledgerline.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def check_primary_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Per table with a declared key: NULL-key rows, repeated keys, surplus rows."""
    out_dir = out_dir or new_run_dir(spark, "check_primary_keys")
    tables = {t: read_table(spark, base_dir, t) for t in PRIMARY_KEYS}
    bad = reduce(DataFrame.union, [offending_keys(df, PRIMARY_KEYS[t], t)
                                   for t, df in tables.items()])
    bad = write_snapshot(bad, f"{out_dir}/offending", ["table_name"])
    counts = reduce(DataFrame.union, [
        df.agg(F.lit(t).alias("table_name"), F.count("*").alias("row_count"))
        for t, df in tables.items()])
    return primary_key_report(counts, bad)


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE nk), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (WHERE NOT nk AND n > 1) AS duplicate_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT nk AND n > 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n, {' OR '.join(f'{k} IS NULL' for k in ks)} AS nk
      FROM {t} GROUP BY {', '.join(ks)})""" for t, ks in PRIMARY_KEYS.items())


def check_foreign_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Per declared reference: non-NULL references, orphan rows and values.

    Tables with orphan rows are read once more, to write these with the parents they lack.
    """
    out_dir = out_dir or new_run_dir(spark, "check_foreign_keys")
    tables = {t: read_table(spark, base_dir, t) for c, _, p, _ in FOREIGN_KEYS for t in (c, p)}
    names = [(f"{c}.{cc}", f"{p}.{pc}") for c, cc, p, pc in FOREIGN_KEYS]
    counts = write_snapshot(reduce(DataFrame.union, [
        reference_counts(tables[c], cc, tables[p], pc).select(
            F.lit(child).alias("child"), F.lit(parent).alias("parent"), "orphan_value", "rows")
        for (c, cc, p, pc), (child, parent) in zip(FOREIGN_KEYS, names)]), f"{out_dir}/counts")
    orphans = counts.where(F.col("orphan_value").isNotNull())
    broken = {tuple(r) for r in orphans.select("child", "parent").distinct().collect()}
    for table in dict.fromkeys(c for c, *_ in FOREIGN_KEYS):
        found = [(cc, child, parent) for (c, cc, _, _), (child, parent) in zip(FOREIGN_KEYS, names)
                 if c == table and (child, parent) in broken]
        if found:
            write_snapshot(orphan_rows(tables[table], orphans, found), f"{out_dir}/orphans/{table}")
    return foreign_key_report(spark.createDataFrame(names, "child string, parent string"), counts)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       count(*) AS child_rows,
       count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS orphan_rows,
       count(DISTINCT {cc}) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p}
                                                        WHERE {pc} IS NOT NULL)) AS orphan_values
FROM {c} WHERE {cc} IS NOT NULL""" for c, cc, p, pc in FOREIGN_KEYS)

# Rules of the customer feed: required columns and maximum lengths in characters.
CUSTOMER_FEED_NOT_NULL = ("customer_id", "load_date")
CUSTOMER_FEED_MAX_LEN = {"customer_name": 100, "address": 200, "city": 100, "state": 100,
                         "phone_number": 20, "email": 100}


def check_column_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and length violations per rule column of the customer feed."""
    return column_rule_report(read_table(spark, base_dir, "customer_loads"),
                              CUSTOMER_FEED_NOT_NULL, CUSTOMER_FEED_MAX_LEN)


CHECK_COLUMN_RULES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
     f"CAST(NULL AS BIGINT) AS too_long_rows FROM customer_loads" for c in CUSTOMER_FEED_NOT_NULL]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL), "
       f"count(*) FILTER (WHERE length({c}) > {n}) FROM customer_loads"
       for c, n in CUSTOMER_FEED_MAX_LEN.items()])


# Names the part of an ingested table that is not in quarantine.
GOOD = "none"


def _ingest(rows: DataFrame, key: str, order: list[Column], ambiguous: str,
            parents: dict[str, tuple[str, DataFrame]], out_dir: str, name: str) -> DataFrame:
    """Write the good rows of table ``name``, and apart from them, by reason, all others.

    ``parents`` gives, by reason, a column and the table whose column of the same name has
    its known values. Whole rows are shuffled only to find each key's latest version.
    """
    unknown = {reason: (col, write_snapshot(unknown_values(rows, col, parent, col), f"{out_dir}/{reason}"))
               for reason, (col, parent) in parents.items()}
    checked = with_reason(latest_versions(rows, key, order), ambiguous, unknown)
    written = write_snapshot(checked.withColumn("reason", F.coalesce("reason", F.lit(GOOD))),
                             f"{out_dir}/{name}", ["reason"])
    return written.where(F.col("reason") == GOOD).select(*rows.columns)


def ingest_order_headers(spark: SparkSession, base_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Clean orders: one current revision per order; orders whose latest
    revision is ambiguous or whose customer is unknown are quarantined."""
    return _ingest(read_table(spark, base_dir, "order_headers"), "sales_order_id",
                   [F.col("revision_number").desc(), F.col("loaded_at").desc()], "ambiguous_revision",
                   {"unknown_customer": ("customer_id", read_table(spark, base_dir, "buyers"))},
                   out_dir or new_run_dir(spark, "ingest_order_headers"), "orders")


INGEST_ORDER_HEADERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers),
top AS (SELECT * FROM d QUALIFY rank() OVER (PARTITION BY sales_order_id
                                             ORDER BY revision_number DESC, loaded_at DESC) = 1),
one AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY sales_order_id) = 1)
SELECT * FROM one WHERE customer_id IN (SELECT customer_id FROM buyers)"""


def ingest_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Clean lines: latest correction per line; ties that differ, lines of
    unknown orders and lines of unknown products are quarantined."""
    return _ingest(read_table(spark, base_dir, "order_lines"), "sales_order_detail_id",
                   [F.col("modified_at").desc()], "ambiguous_correction",
                   {"unknown_order": ("sales_order_id", read_table(spark, base_dir, "order_headers")),
                    "unknown_product": ("product_id", read_table(spark, base_dir, "products"))},
                   out_dir or new_run_dir(spark, "ingest_order_lines"), "lines")


INGEST_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
top AS (SELECT * FROM d QUALIFY rank() OVER (PARTITION BY sales_order_detail_id
                                             ORDER BY modified_at DESC) = 1),
one AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY sales_order_detail_id) = 1)
SELECT * FROM one WHERE sales_order_id IN (SELECT sales_order_id FROM order_headers)
  AND product_id IN (SELECT product_id FROM products)"""

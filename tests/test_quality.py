"""Constraint checks and clean ingest against DuckDB, plus small exact cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.constraints import (column_rule_report, offending_keys,
                                              primary_key_report)
from ledgerline.plans import quality
from tests.conftest import compare, duck_for

CASES = [
    ("check_primary_keys", quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_column_rules", quality.check_column_rules, quality.CHECK_COLUMN_RULES_SQL),
    ("ingest_order_headers", quality.ingest_order_headers, quality.INGEST_ORDER_HEADERS_SQL),
    ("ingest_order_lines", quality.ingest_order_lines, quality.INGEST_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name, job, sql, where):
    base = sf_dir if where == "sf0.01" else odd_dir
    compare(job(spark, base), duck_for(base), sql)


def test_primary_key_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "x")],
                               "k long, v string")
    counts = spark.createDataFrame([("t", df.count())], "table_name string, row_count long")
    row = primary_key_report(counts, offending_keys(df, ["k"], "t")).collect()[0]
    assert (row.row_count, row.null_key_rows, row.duplicate_keys, row.surplus_rows) == (5, 1, 1, 2)


def test_column_rules_count_characters_not_bytes(spark):
    # 'é' is one character but two bytes in UTF-8.
    df = spark.createDataFrame([("éé",), ("abc",), (None,)], "s string")
    got = {r.column_name: (r.null_rows, r.too_long_rows)
           for r in column_rule_report(df, [], {"s": 2}).collect()}
    assert got == {"s": (1, 1)}


def test_orphan_rows_name_the_parents_they_lack(spark, odd_dir, tmp_path):
    out = str(tmp_path / "references")
    report = {(r.child, r.parent): r.orphan_rows
              for r in quality.check_foreign_keys(spark, odd_dir, out).collect()}
    lines = spark.read.parquet(f"{out}/orphans/order_lines")
    for column, parent in [("sales_order_id", "order_headers.sales_order_id"),
                           ("product_id", "products.product_id")]:
        found = lines.where(F.array_contains("missing", parent)).count()
        assert found == report[f"order_lines.{column}", parent] > 0

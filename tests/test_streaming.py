"""Streaming upserts: final tables against SQL, and restarts that add input."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ledgerline.streaming import daily_totals, upserts
from ledgerline.streaming.buckets import BucketTable
from tests.conftest import compare, duck_for

JOBS = [
    ("customer_loads", upserts.stream_customer_upsert, upserts.STREAM_CUSTOMER_UPSERT_SQL),
    ("order_lines", upserts.stream_order_lines_upsert, upserts.STREAM_ORDER_LINES_UPSERT_SQL),
    ("order_headers", daily_totals.stream_daily_order_totals,
     daily_totals.STREAM_DAILY_ORDER_TOTALS_SQL),
]


@pytest.mark.parametrize("table,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_stream_matches_sql_on_odd_rows(spark, odd_dir, table, job, sql):
    compare(job(spark, odd_dir), duck_for(odd_dir), sql)


def _split(src: str, dst_dir: str, table: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in reverse row order (rows arrive out of order)."""
    data = pq.read_table(src)
    data = data.take(list(range(data.num_rows - 1, -1, -1)))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(data.slice(i * step, step), path)
    return paths


@pytest.mark.parametrize("table,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_restart_with_more_input_gives_same_table(spark, odd_dir, tmp_path, table, job, sql):
    staging = tmp_path / "all"
    files = _split(os.path.join(odd_dir, f"{table}.parquet"), str(staging), table, 4)
    live = tmp_path / "live" / f"{table}.parquet"
    live.mkdir(parents=True)
    target = str(tmp_path / "target")
    for f in files[:2]:
        os.link(f, live / os.path.basename(f))
    job(spark, str(tmp_path / "live"), target=target, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, live / os.path.basename(f))
    final = job(spark, str(tmp_path / "live"), target=target, max_files_per_trigger=1)
    compare(final, duck_for(odd_dir), sql)


def test_replayed_batch_and_untouched_buckets(spark, tmp_path):
    schema = StructType.fromDDL("k long, v string")
    path = str(tmp_path / "table")

    def apply(batch_id, rows):
        # Each batch finds the table anew; only the first decides its number of buckets.
        table = BucketTable(spark, path, schema, "k", buckets=12 + batch_id)
        table.upsert(spark.createDataFrame(rows, schema), batch_id,
                     lambda new, old: new.unionByName(old.join(new, "k", "left_anti")))
        assert table.buckets == 12
        return table

    apply(0, [(k, "a") for k in range(40)])
    for _ in range(2):
        table = apply(1, [(3, "b"), (99, "b")])
    want = {k: "a" for k in range(40)} | {3: "b", 99: "b"}
    assert sorted(map(tuple, table.read().collect())) == sorted(want.items())
    # The batch rewrote at most two buckets, and reads list no others nor older versions.
    first, second = sorted(os.listdir(f"{path}/data"))
    assert len([f for f in os.listdir(f"{path}/data/{second}") if f.startswith("_part=")]) <= 2
    asked = spark.createDataFrame([(3, "")], schema)
    files = table.touched(asked, batch_id=2).inputFiles()
    assert files and all(second in f for f in files)
    files = table.touched(asked, batch_id=1).inputFiles()
    assert files and all(first in f for f in files)

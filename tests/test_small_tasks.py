"""Large tables are dealt over more tasks and shuffled once, with the same results."""

import importlib

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import profile, spread
from ledgerline.operators.ingest import latest_versions, unknown_values, with_reason
from ledgerline.sources import write_snapshot
from tests.conftest import compare, duck_for

JOBS = [("quality", "ingest_order_headers"), ("quality", "ingest_order_lines"),
        ("overview", "sales_cube"), ("loads", "sales_fact_load"),
        ("screening", "profile_raw_tables"), ("history", "products_bought_together"),
        ("warehouse", "scd2_customer_load"), ("screening", "unusual_order_lines"),
        ("forecast", "product_demand_forecast")]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_many_small_tasks_give_the_same_rows(spark, odd_dir, monkeypatch, module, name):
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 100)
    monkeypatch.setattr(profile, "VALUES_IN_TASK", 500)
    plans = importlib.import_module(f"ledgerline.plans.{module}")
    compare(getattr(plans, name)(spark, odd_dir), duck_for(odd_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 100)
    rows = spark.range(5000)
    tasks = spread.in_small_tasks(rows, 5000, "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 50 and max(t["count"] for t in tasks) < 200
    assert spread.in_small_tasks(rows.limit(0), 0, "id").count() == 0


def test_rows_are_shuffled_once_to_be_ingested(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 2)
    spark.range(100_000).write.parquet(f"{tmp_path}/parents")
    parents = spark.read.parquet(f"{tmp_path}/parents")
    rows = spark.createDataFrame([(1, 5, 1), (1, 5, 1), (1, 6, 0), (2, -7, 1), (3, 5, 1), (3, 6, 1), (4, None, 1)],
                                 "key long, id long, version int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # below the size of the parents
    try:
        unknown = write_snapshot(unknown_values(rows, "id", parents, "id"), f"{tmp_path}/unknown")
        found = with_reason(latest_versions(rows, "key", [F.col("version").desc()]), "ambiguous",
                            {"unknown": ("id", unknown)})
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert {(r.key, r.id, r.reason) for r in found.collect()} == {
            (1, 5, None), (2, -7, "unknown"), (3, 5, "ambiguous"), (3, 6, "ambiguous"), (4, None, "unknown")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

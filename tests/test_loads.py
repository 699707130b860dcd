"""Stored tables over several runs: only changes are applied, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import dimensions
from ledgerline.operators.ranking import global_row_number
from ledgerline.plans import loads, warehouse
from ledgerline.sources import read_table
from ledgerline.sources.stored import StoredTable
from tests.conftest import compare, duck_for


def _copy_with(base_dir, folder, name, rows):
    """The tables of ``base_dir`` with one of them replaced."""
    os.makedirs(folder, exist_ok=True)
    for file in os.listdir(base_dir):
        if file != f"{name}.parquet":
            os.symlink(os.path.join(base_dir, file), folder / file)
    rows.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", ["apply_newest_customer_load", "sales_fact_load",
                                  "refresh_buyers_from_feed"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(loads, name)(spark, odd_dir)
    if name == "apply_newest_customer_load":
        got = got.drop("customer_sk")  # keys of added versions are free
    compare(got, duck_for(odd_dir), getattr(loads, f"{name.upper()}_SQL"))


def test_monthly_loads_build_the_dimension_of_all_loads(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "customer_loads")
    days = [r[0] for r in feed.select("load_date").distinct().orderBy("load_date").collect()]
    table = StoredTable(spark, str(tmp_path / "dimension"), warehouse.SCD2_SCHEMA)
    for i, day in enumerate(days[-3:]):
        base = _copy_with(odd_dir, tmp_path / str(i), "customer_loads", feed.where(F.col("load_date") <= day))
        changes = loads.apply_newest_customer_load(spark, base, table.path)
        ended = changes.where("change = 'ended'")
        added = changes.where("change = 'added'")
        assert ended.count() > 0 and ended.join(added, "customer_id", "left_anti").isEmpty()
        version = table.version()
        assert loads.apply_newest_customer_load(spark, base, table.path).isEmpty()
        assert table.version() == version
    got, want = table.read(), warehouse.scd2_customer_load(spark, odd_dir)
    assert got.select("customer_sk").distinct().count() == got.count()
    assert sorted(map(str, got.drop("customer_sk").collect())) == sorted(
        map(str, want.drop("customer_sk").collect()))


def test_customer_versions_are_worked_out_once(spark, odd_dir, monkeypatch):
    numbered = []

    def number(df, *rest):
        numbered.append(df._jdf.queryExecution().executedPlan().toString())
        return global_row_number(df, *rest)

    monkeypatch.setattr(dimensions, "global_row_number", number)
    warehouse.scd2_customer_load(spark, odd_dir)
    assert numbered and not any("Window" in plan for plan in numbered)


def test_sales_facts_rewrite_only_months_with_changes(spark, odd_dir, tmp_path):
    store = str(tmp_path / "warehouse")
    first = loads.sales_fact_load(spark, odd_dir, store)
    facts = StoredTable(spark, f"{store}/sales", loads.FACT_SCHEMA)
    before = set(facts.folders())
    assert loads.sales_fact_load(spark, odd_dir, store).count() == first.count()
    assert set(facts.folders()) == before and facts.version() == 1

    known = first.where("order_qty IS NOT NULL").orderBy("sales_order_detail_id").first()
    lines = read_table(spark, odd_dir, "order_lines")
    # Made up: the same line, corrected years later.
    fixed = (lines.where(F.col("sales_order_detail_id") == known.sales_order_detail_id).limit(1)
             .withColumns({"order_qty": F.lit(77), "modified_at": F.lit(dt.datetime(2030, 1, 1))
                           .cast("timestamp_ntz")}))
    base = _copy_with(odd_dir, tmp_path / "corrected", "order_lines", lines.unionByName(fixed))
    second = loads.sales_fact_load(spark, base, store)
    month = known.order_day.strftime("%Y-%m")
    assert [f for f in facts.folders() if f not in before][0].endswith(month)
    assert len(set(facts.folders()) - before) == 1
    assert second.where("order_qty = 77").count() >= 1
    compare(second, duck_for(base), loads.SALES_FACT_LOAD_SQL)


def test_refreshed_buyers_need_no_second_refresh(spark, odd_dir, tmp_path):
    refreshed = loads.refresh_buyers_from_feed(spark, odd_dir)
    assert refreshed.where("changed").count() > 0
    folder = os.path.dirname(refreshed.inputFiles()[0].removeprefix("file://"))
    again = loads.refresh_buyers_from_feed(spark, odd_dir, os.path.dirname(folder))
    assert again.where("changed").isEmpty() and again.count() == refreshed.count()


def test_stored_parts_are_replaced_added_to_and_emptied(spark, tmp_path):
    schema = spark.createDataFrame([], "k int, v string").schema
    table = StoredTable(spark, str(tmp_path / "t"), schema)

    def rows(*values):
        return spark.createDataFrame(list(values), schema)

    part = F.concat(F.lit("p"), F.col("k") % 2)
    assert table.read().isEmpty() and table.version() == 0
    table.write(rows((1, "a"), (2, "b")), part)
    table.write(rows((3, None)), part, added=["p1"])
    assert sorted(r.k for r in table.read().collect()) == [1, 2, 3]
    assert table.bring_to(rows((1, "a"), (3, None), (4, "c")), part) == {"p0"}
    assert table.bring_to(rows((1, "a"), (3, None)), part) == {"p0"}
    assert table.bring_to(rows((3, None), (1, "a")), part) == set()
    assert sorted(r.k for r in table.read().collect()) == [1, 3]
    assert table.read(["p0"]).isEmpty()

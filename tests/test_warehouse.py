"""Dimension maintenance: DuckDB comparisons, laws, and the example loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import dimensions as scd
from ledgerline.plans import warehouse
from tests.conftest import compare, duck_for

CASES = [
    ("scd0_customer_load", warehouse.scd0_customer_load, warehouse.SCD0_CUSTOMER_LOAD_SQL),
    ("scd1_customer_load", warehouse.scd1_customer_load, warehouse.SCD1_CUSTOMER_LOAD_SQL),
    ("scd2_customer_load", warehouse.scd2_customer_load, warehouse.SCD2_CUSTOMER_LOAD_SQL),
    ("scd3_customer_load", warehouse.scd3_customer_load, warehouse.SCD3_CUSTOMER_LOAD_SQL),
    ("scd4_customer_load", warehouse.scd4_customer_load, warehouse.SCD4_CUSTOMER_LOAD_SQL),
    ("scd6_customer_load", warehouse.scd6_customer_load, warehouse.SCD6_CUSTOMER_LOAD_SQL),
    ("customer_dimension_as_of", warehouse.customer_dimension_as_of,
     warehouse.CUSTOMER_DIMENSION_AS_OF_SQL),
    ("customer_change_counts", warehouse.customer_change_counts,
     warehouse.CUSTOMER_CHANGE_COUNTS_SQL),
    ("orders_with_customer_version", warehouse.orders_with_customer_version,
     warehouse.ORDERS_WITH_CUSTOMER_VERSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    compare(job(spark, odd_dir), duck_for(odd_dir), sql)


@pytest.mark.parametrize("kind", ["scd0", "scd1", "scd2", "scd3", "scd4", "scd6"])
def test_one_pass_equals_load_by_load(spark, odd_dir, kind):
    one_pass = getattr(warehouse, f"{kind}_customer_load")(spark, odd_dir)
    by_load = getattr(warehouse, f"{kind}_customer_incremental")(spark, odd_dir)
    assert one_pass.columns == by_load.columns
    assert sorted(one_pass.collect()) == sorted(by_load.collect())


ATTR_ROWS = {
    # key: attributes per load (None = key absent from that load).
    1: [("n1", "a1", "X", "s", "p", "e")] * 3,
    2: [("n2", "A", "A", "s", "p", "e"), ("n2", "B", "B", "s", "p", "e"),
        ("n2", "C", "C", "s", "p", "e")],
    3: [("n3", "a", "A", "s", "p1", "e"), ("n3", "a", "B", "s", "p1", "e"),
        ("n3", "a", "B", "s", "p2", "e")],
    4: [("n4", "a", "c", "s", "p", None), ("n4", "a", "c", "s", "p", "x@y"),
        ("n4", "a", "c", "s", "p", None)],
    5: [("n5", "a", "c", "s", "p", "e"), None, None],
    6: [None, ("n6", "a", "c", "s", "p", "e"), ("n6", "a", "c", "s", "p", "e")],
}
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]


@pytest.fixture()
def example_loads(spark):
    rows = [(k, DAYS[i], *attrs) for k, seq in ATTR_ROWS.items()
            for i, attrs in enumerate(seq) if attrs is not None]
    return spark.createDataFrame(rows, warehouse.read_table.__globals__["SCHEMAS"]
                                 ["customer_loads"])


def _apply(spark, loads, step, tables, tmp_path):
    return warehouse.apply_loads(spark, loads, step, tables, str(tmp_path))


def test_type2_example(spark, example_loads, tmp_path):
    state = _apply(spark, example_loads,
                   lambda s, load, day: {"dim": scd.scd2_apply(s["dim"], load, "customer_id",
                                                               warehouse.ATTRS, F.lit(day))},
                   {"dim": warehouse.SCD2_SCHEMA}, tmp_path)
    dim = state["dim"].collect()
    by_key = {}
    for r in dim:
        by_key.setdefault(r.customer_id, []).append(r)
    assert [len(by_key[k]) for k in range(1, 7)] == [1, 3, 3, 3, 1, 1]
    ends = sorted(r.end_date for r in by_key[2])
    assert ends == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(9999, 12, 31)]
    assert by_key[6][0].start_date == dt.date(2024, 2, 1)
    assert all(sum(r.is_current for r in rows) == 1 for rows in by_key.values())
    sks = [r.customer_sk for r in dim]
    assert len(set(sks)) == len(sks)


def test_type3_keeps_previous_city_when_only_phone_changes(spark, example_loads, tmp_path):
    state = _apply(spark, example_loads,
                   lambda s, load, day: {"dim": scd.scd3_apply(s["dim"], load, "customer_id",
                                                               warehouse.ATTRS)},
                   {"dim": warehouse.SCD3_SCHEMA}, tmp_path)
    got = {r.customer_id: (r.current_city, r.previous_city, r.phone_number)
           for r in state["dim"].collect()}
    assert got[3] == ("B", "A", "p2")
    assert got[2] == ("C", "B", "p")
    assert got[6] == ("c", None, "p")


def test_reapplying_a_load_changes_nothing(spark, example_loads, tmp_path):
    step = (lambda s, load, day: {"dim": scd.scd2_apply(s["dim"], load, "customer_id",
                                                        warehouse.ATTRS, F.lit(day))})
    state = _apply(spark, example_loads, step, {"dim": warehouse.SCD2_SCHEMA}, tmp_path / "a")
    last = example_loads.where(F.col("load_date") == F.lit(DAYS[-1]))
    again = scd.scd2_apply(state["dim"], last, "customer_id", warehouse.ATTRS, F.lit(DAYS[-1]))
    assert sorted(again.collect()) == sorted(state["dim"].collect())


def test_type4_history_and_main(spark, example_loads, tmp_path):
    def step(s, load, day):
        main, hist = scd.scd4_apply(s["main"], s["history"], load, "customer_id",
                                    warehouse.ATTRS, F.lit(day))
        return {"main": main, "history": hist}

    state = _apply(spark, example_loads, step,
                   {"main": warehouse.SCD1_SCHEMA, "history": warehouse.HISTORY_SCHEMA}, tmp_path)
    hist = state["history"].collect()
    open_rows = [r for r in hist if r.expiry_date == dt.date(9999, 12, 31)]
    assert sorted(r.customer_id for r in open_rows) == [1, 2, 3, 4, 5, 6]
    main = {r.customer_id: r.city for r in state["main"].collect()}
    assert main[2] == "C" and main[5] == "c"


@pytest.mark.parametrize("kind", ["scd1", "scd2", "scd3", "scd6"])
def test_each_load_has_its_snapshot(spark, odd_dir, tmp_path, kind):
    getattr(warehouse, f"{kind}_customer_load")(spark, odd_dir, f"{tmp_path}/once")
    getattr(warehouse, f"{kind}_customer_incremental")(spark, odd_dir, f"{tmp_path}/monthly")
    snapshots = spark.read.parquet(f"{tmp_path}/once/dim")
    days = [r[0] for r in snapshots.select("after_load").distinct().orderBy("after_load").collect()]
    assert len(days) > 1
    for i, day in enumerate(days):
        monthly = spark.read.parquet(f"{tmp_path}/monthly/dim/{i:04d}")
        once = snapshots.where(snapshots["after_load"] == day).select(monthly.columns)
        assert sorted(map(repr, once.collect())) == sorted(map(repr, monthly.collect()))

"""Sales cube, team sales, column profiles and unusual order lines."""

from __future__ import annotations

from decimal import Decimal
from statistics import median

import pytest

from ledgerline.operators import spread
from ledgerline.operators.profile import column_profile, exact_medians
from ledgerline.plans import overview, screening
from tests.conftest import compare, duck_for, shop_rows, write_shop

REPORTS = [(overview, "sales_cube"), (overview, "team_sales"), (screening, "profile_raw_tables"),
           (screening, "unusual_order_lines")]


@pytest.mark.parametrize("module,name", REPORTS, ids=[name for _, name in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    compare(getattr(module, name)(spark, odd_dir), duck_for(odd_dir), getattr(module, f"{name.upper()}_SQL"))


def test_subtotals_are_added_up_where_the_customer_is(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 4)
    baskets = [(1, 2019, "NL", [1, 2, 3, 4]), (1, 2019, "nl ", [3, 3, 6]), (1, 2020, None, [1]),
               (2, 2019, "NL", [2, 5]), (2, 2020, "BE", [3]), (3, 2020, None, [3, 4])]
    shop = write_shop(spark, tmp_path, **shop_rows(baskets))
    cube = overview.sales_cube(spark, shop)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Generate")[0].count("Exchange hashpartitioning") == 1
    compare(cube, duck_for(shop), overview.SALES_CUBE_SQL)


def test_cube_of_no_orders_is_empty(spark, tmp_path):
    shop = write_shop(spark, tmp_path, **{name: [] for name in shop_rows([])})
    assert overview.sales_cube(spark, shop).isEmpty()


def test_profile_tells_values_apart(spark):
    long = "x" * 100
    rows = [(0.0, " \n", 1), (-0.0, "", 1), (float("nan"), long, 1), (float("nan"), long + "y", None),
            (None, "A", 2), (1.0, None, 2)]
    df = spark.createDataFrame(rows, "amount double, note string, `odd.name` int")
    got = {r[0]: tuple(r)[1:] for r in column_profile(df).collect()}
    assert got == {"amount": (6, 1, None, 3, 2), "note": (6, 1, 2, 5, 1), "odd.name": (6, 1, None, 2, 3)}
    empty = {tuple(r)[1:] for r in column_profile(df.limit(0)).collect()}
    assert empty == {(0, 0, None, 0, 0), (0, 0, 0, 0, 0)}


def test_medians_of_even_and_odd_counts(spark):
    values = {1: [5], 2: [1, 4], 3: [7, 7, 1], 4: [3, 3, 8, 9], 5: [2, 9, 4, 9, 9]}
    df = spark.createDataFrame([(k, Decimal(v)) for k, vs in values.items() for v in vs] + [(6, None)],
                               "k int, v decimal(10,0)")
    got = {r.k: float(r.m) for r in exact_medians(df, "k", "v", "m").collect()}
    assert got == {k: float(median(vs)) for k, vs in values.items()}

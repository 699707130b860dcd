"""Order-request processing against sequential SQL folds and small exact cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import orders as ops
from ledgerline.plans import processing
from ledgerline.sources.schemas import SCHEMAS
from tests.conftest import compare, duck_for

CASES = [
    ("place_order_lines", processing.place_order_lines, processing.PLACE_ORDER_LINES_SQL),
    ("stock_guard_admission", processing.stock_guard_admission,
     processing.STOCK_GUARD_ADMISSION_SQL),
    ("amend_order_lines", processing.amend_order_lines, processing.AMEND_ORDER_LINES_SQL),
    ("delete_order_lines", processing.delete_order_lines, processing.DELETE_ORDER_LINES_SQL),
    ("get_order_lines", processing.get_order_lines, processing.GET_ORDER_LINES_SQL),
    ("cascade_delete_orders", processing.cascade_delete_orders,
     processing.CASCADE_DELETE_ORDERS_SQL),
    ("stock_reorder_report", processing.stock_reorder_report,
     processing.STOCK_REORDER_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, name, job, sql, where):
    base = sf_dir if where == "sf0.01" else odd_dir
    compare(job(spark, base), duck_for(base), sql)


T0 = dt.datetime(2024, 1, 1)


def _requests(spark, rows):
    full = [(i, T0 + dt.timedelta(minutes=i), a, o, p, price, q, disc)
            for i, (a, o, p, price, q, disc) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SCHEMAS["order_requests"])


def _products(spark, stock=10):
    return spark.createDataFrame(
        [(7, "p", "n", "c", "s", 1, "q", Decimal("2.5000"), stock, 0, 5, None, T0)],
        SCHEMAS["products"])


def _lines(spark, rows):
    return spark.createDataFrame(
        [(o, d, p, q, Decimal(price), Decimal("0"), None, T0) for o, d, p, q, price in rows],
        SCHEMAS["order_lines"])


def test_refused_request_uses_no_stock(spark):
    reqs = _requests(spark, [("insert", 1, 7, None, 6, None), ("insert", 1, 7, None, 7, None),
                             ("insert", 1, 7, None, 4, None), ("insert", 1, 8, None, 1, None),
                             ("insert", 1, 7, None, 0, None)])
    outcomes, new_lines, stock = ops.place_order_lines(reqs, _products(spark))
    got = {r.request_id: (r.status, r.reason, r.stock_after) for r in outcomes.collect()}
    assert got == {1: ("accepted", None, 4), 2: ("refused", "insufficient_stock", 4),
                   3: ("accepted", None, 0), 4: ("refused", "unknown_product", None),
                   5: ("refused", "invalid_quantity", 0)}
    assert stock.collect()[0].units_in_stock == 0
    assert new_lines.count() == 2


def test_amend_keeps_null_fields_and_moves_stock(spark):
    lines = _lines(spark, [(1, 100, 7, 5, "2")])
    reqs = _requests(spark, [("update", 1, 7, None, 8, None), ("update", 2, 7, None, 1, None)])
    outcomes, amended, stock = ops.amend_order_lines(reqs, lines, _products(spark, stock=20))
    got = {r.request_id: (r.status, r.order_qty, r.unit_price, r.stock_after)
           for r in outcomes.collect()}
    assert got == {1: ("updated", 8, Decimal("2.0000"), 17), 2: ("not_found", None, None, None)}
    assert stock.collect()[0].units_in_stock == 17


def test_second_delete_of_a_pair_gets_minus_one(spark):
    lines = _lines(spark, [(1, 100, 7, 5, "2"), (1, 101, 7, 1, "2")])
    reqs = _requests(spark, [("delete", 1, 7, None, None, None),
                             ("delete", 1, 7, None, None, None),
                             ("delete", 1, None, None, None, None)])
    outcomes, remaining = ops.delete_order_lines(reqs, lines)
    got = {r.request_id: (r.code, r.lines_removed) for r in outcomes.collect()}
    assert got == {1: (0, 2), 2: (-1, 0), 3: (-1, 0)}
    assert remaining.count() == 0


def test_mixed_queue_sees_its_own_changes(spark):
    lines = _lines(spark, [(1, 100, 7, 5, "2")])
    reqs = _requests(spark, [("insert", 2, 7, None, 6, None), ("update", 2, 7, None, 3, None),
                             ("delete", 1, 7, None, None, None), ("update", 1, 7, None, 9, None),
                             ("insert", 3, 7, None, 9, None)])
    outcomes, pairs, stock = ops.apply_order_requests(reqs, lines, _products(spark))
    got = {r.request_id: (r.status, r.stock_after) for r in outcomes.collect()}
    assert got == {1: ("accepted", 4), 2: ("updated", 7), 3: ("deleted", 7),
                   4: ("not_found", 7), 5: ("refused", 7)}
    assert sorted((r.sales_order_id, r.order_qty) for r in pairs.collect()) == [(2, 3)]
    assert stock.collect()[0].units_in_stock == 7


def test_mixed_queue_matches_single_purpose_jobs(spark, sf_dir):
    """With only inserts, the mixed fold must agree with the insert job."""
    from ledgerline.operators.current import current_lines
    from ledgerline.sources import read_table
    reqs = read_table(spark, sf_dir, "order_requests").where("action = 'insert'")
    lines = current_lines(read_table(spark, sf_dir, "order_lines"))
    products = read_table(spark, sf_dir, "products")
    mixed = {r.request_id: (r.status, r.stock_after)
             for r in ops.apply_order_requests(reqs, lines, products)[0].collect()}
    single = {r.request_id: (r.status, r.stock_after)
              for r in ops.place_order_lines(reqs, products)[0].collect()}
    assert mixed == single


def test_lone_insert_takes_default_discount(spark):
    reqs = _requests(spark, [("insert", 1, 7, None, 2, None)])
    outcomes, _, _ = ops.apply_order_requests(reqs, _lines(spark, []), _products(spark))
    assert [(r.status, r.discount) for r in outcomes.collect()] == [("accepted", Decimal(0))]


def test_lines_of_an_unknown_product_can_be_deleted(spark):
    reqs = _requests(spark, [("insert", 1, 8, None, 2, None), ("delete", 1, 8, None, None, None)])
    outcomes, pairs, _ = ops.apply_order_requests(
        reqs, _lines(spark, [(1, 100, 8, 5, "2")]), _products(spark))
    got = {r.request_id: (r.status, r.reason, r.lines_removed) for r in outcomes.collect()}
    assert got == {1: ("refused", "unknown_product", 0), 2: ("deleted", None, 1)}
    assert pairs.count() == 0

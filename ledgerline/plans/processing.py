"""Jobs that apply the queued order-entry requests to lines and stock.

Existing lines are the current lines (latest correction per detail id);
starting stock is the products' units in stock. Every job writes its changed
tables and outcomes under a new folder of the shared work folder and returns
the outcomes read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import orders as ops
from ledgerline.operators.current import current_lines, current_orders
from ledgerline.plans.sql_common import CURRENT_LINES_CTE, with_current
from ledgerline.session import new_run_dir
from ledgerline.sources import read_table, write_snapshot


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "order_requests"),
            current_lines(read_table(spark, base_dir, "order_lines")),
            read_table(spark, base_dir, "products"))


def place_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "place_order_lines")
    requests, _, products = _inputs(spark, base_dir)
    outcomes, new_lines, stock = ops.place_order_lines(requests, products)
    outcomes = write_snapshot(outcomes, f"{out_dir}/outcomes")
    write_snapshot(new_lines, f"{out_dir}/new_lines")
    write_snapshot(stock, f"{out_dir}/stock")
    write_snapshot(outcomes.where("reorder").select("request_id", "product_id", "stock_after"),
                   f"{out_dir}/reorder_warnings")
    return outcomes


def stock_reorder_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose stock after the queued insert requests is below their
    reorder level: stock before and after, and the units admitted."""
    requests, _, products = _inputs(spark, base_dir)
    _, _, stock = ops.place_order_lines(requests, products)
    before = F.coalesce(F.col("p.units_in_stock"), F.lit(0)).cast("long")
    return (products.alias("p").join(stock.alias("s"), "product_id")
            .select("product_id", "p.name", before.alias("stock_before"),
                    (before - F.col("s.units_in_stock")).alias("units_admitted"),
                    F.col("s.units_in_stock").cast("long").alias("stock_after"),
                    "p.reorder_level")
            .where(F.col("stock_after") < F.col("reorder_level")))


def stock_guard_admission(spark: SparkSession, base_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stock_guard")
    requests, _, products = _inputs(spark, base_dir)
    admissions, stock = ops.stock_guard(requests, products)
    write_snapshot(stock, f"{out_dir}/stock")
    return write_snapshot(admissions, f"{out_dir}/admissions")


def amend_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "amend_order_lines")
    outcomes, amended, stock = ops.amend_order_lines(*_inputs(spark, base_dir))
    write_snapshot(amended, f"{out_dir}/lines")
    write_snapshot(stock, f"{out_dir}/stock")
    return write_snapshot(outcomes, f"{out_dir}/outcomes")


def delete_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "delete_order_lines")
    requests, lines, _ = _inputs(spark, base_dir)
    outcomes, remaining = ops.delete_order_lines(requests, lines)
    write_snapshot(remaining, f"{out_dir}/lines")
    return write_snapshot(outcomes, f"{out_dir}/outcomes")


def get_order_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "get_order_lines")
    requests, lines, _ = _inputs(spark, base_dir)
    summary, found = ops.get_order_lines(requests, lines)
    write_snapshot(found, f"{out_dir}/lines")
    return write_snapshot(summary, f"{out_dir}/summary")


def cascade_delete_orders(spark: SparkSession, base_dir: str, status: int = 6,
                          out_dir: str | None = None) -> DataFrame:
    """Delete orders whose current revision has ``status`` (6 = cancelled),
    with all their raw header and line rows."""
    out_dir = out_dir or new_run_dir(spark, "cascade_delete_orders")
    headers = read_table(spark, base_dir, "order_headers")
    lines = read_table(spark, base_dir, "order_lines")
    doomed = write_snapshot(current_orders(headers).where(F.col("status") == status)
                            .select("sales_order_id"), f"{out_dir}/deleted_ids")
    summary, headers_left, lines_left = ops.cascade_delete(headers, lines, doomed)
    write_snapshot(headers_left, f"{out_dir}/order_headers")
    write_snapshot(lines_left, f"{out_dir}/order_lines")
    return write_snapshot(summary, f"{out_dir}/summary")


def apply_order_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "apply_order_requests")
    outcomes, pairs, stock = ops.apply_order_requests(*_inputs(spark, base_dir))
    write_snapshot(pairs, f"{out_dir}/lines")
    write_snapshot(stock, f"{out_dir}/stock")
    return write_snapshot(outcomes, f"{out_dir}/outcomes")


_CURRENT_LINES = CURRENT_LINES_CTE

_FOLD = """
r AS (SELECT q.request_id, q.product_id, q.quantity, q.unit_price, q.discount,
             p.list_price, p.reorder_level, coalesce(p.units_in_stock, 0) AS stock0,
             p.product_id IS NOT NULL AS known,
             coalesce(q.quantity >= 1, false) AS valid,
             row_number() OVER (PARTITION BY q.product_id ORDER BY q.requested_at, q.request_id) AS rn
      FROM order_requests q LEFT JOIN products p USING (product_id)
      WHERE q.action = 'insert' {extra}),
fold(product_id, rn, request_id, stock, admitted) AS (
  SELECT DISTINCT product_id, 0::BIGINT, NULL::BIGINT, stock0::BIGINT, NULL::BOOLEAN FROM r
  WHERE known
  UNION ALL
  SELECT f.product_id, r.rn, r.request_id,
         CASE WHEN r.valid AND f.stock >= r.quantity THEN f.stock - r.quantity ELSE f.stock END,
         r.valid AND f.stock >= r.quantity
  FROM fold f JOIN r ON r.product_id = f.product_id AND r.rn = f.rn + 1)"""

PLACE_ORDER_LINES_SQL = "WITH RECURSIVE " + _FOLD.format(extra="").strip() + """
SELECT r.request_id, r.product_id,
       CASE WHEN f.admitted THEN 'accepted' ELSE 'refused' END AS status,
       CASE WHEN f.admitted THEN NULL WHEN NOT r.known THEN 'unknown_product'
            WHEN NOT r.valid THEN 'invalid_quantity' ELSE 'insufficient_stock' END AS reason,
       CASE WHEN f.admitted THEN coalesce(r.unit_price, r.list_price) END AS unit_price,
       CASE WHEN f.admitted THEN coalesce(r.discount, 0) END::DECIMAL(19,4) AS discount,
       f.stock AS stock_after,
       coalesce(f.admitted AND f.stock < r.reorder_level, false) AS reorder
FROM r LEFT JOIN fold f ON f.request_id = r.request_id"""

STOCK_GUARD_ADMISSION_SQL = "WITH RECURSIVE " + _FOLD.format(
    extra="AND q.quantity >= 1 AND q.product_id IN (SELECT product_id FROM products)"
).strip() + """
SELECT r.request_id, r.product_id, f.admitted, f.stock AS stock_after
FROM r JOIN fold f ON f.request_id = r.request_id"""

STOCK_REORDER_REPORT_SQL = "WITH RECURSIVE " + _FOLD.format(extra="").strip() + """
, final AS (SELECT product_id, arg_max(stock, rn) AS stock_after FROM fold GROUP BY 1),
s AS (SELECT p.product_id, p.name, coalesce(p.units_in_stock, 0)::BIGINT AS stock_before,
             coalesce(f.stock_after, coalesce(p.units_in_stock, 0))::BIGINT AS stock_after,
             p.reorder_level
      FROM products p LEFT JOIN final f USING (product_id))
SELECT product_id, name, stock_before, stock_before - stock_after AS units_admitted, stock_after,
       reorder_level FROM s WHERE stock_after < reorder_level"""

AMEND_ORDER_LINES_SQL = f"""WITH {_CURRENT_LINES},
pairs AS (SELECT sales_order_id, product_id, CAST(sum(coalesce(order_qty, 0)) AS BIGINT) AS qty0,
                 arg_min(unit_price, sales_order_detail_id) AS price0,
                 arg_min(unit_price_discount, sales_order_detail_id) AS disc0
          FROM current_lines GROUP BY 1, 2),
u AS (SELECT q.*, p.qty0, p.price0, p.disc0, p.qty0 IS NOT NULL AS found
      FROM order_requests q LEFT JOIN pairs p USING (sales_order_id, product_id)
      WHERE q.action = 'update'),
c AS (SELECT *,
        coalesce(last_value(quantity IGNORE NULLS) OVER w, qty0) AS new_qty,
        coalesce(last_value(unit_price IGNORE NULLS) OVER w, price0) AS new_price,
        coalesce(last_value(discount IGNORE NULLS) OVER w, disc0) AS new_disc
      FROM u WHERE found
      WINDOW w AS (PARTITION BY sales_order_id, product_id ORDER BY requested_at, request_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, coalesce(lag(new_qty) OVER (PARTITION BY sales_order_id, product_id
                                            ORDER BY requested_at, request_id), qty0) - new_qty
                AS delta FROM c),
s AS (SELECT d.*, coalesce(pr.units_in_stock, 0) + sum(delta) OVER (PARTITION BY d.product_id
             ORDER BY requested_at, request_id) AS stock_after
      FROM d LEFT JOIN products pr USING (product_id))
SELECT request_id, 'updated' AS status, new_qty::BIGINT AS order_qty, new_price AS unit_price,
       new_disc AS discount, stock_after::BIGINT AS stock_after FROM s
UNION ALL
SELECT request_id, 'not_found', NULL, NULL, NULL, NULL FROM u WHERE NOT found"""

DELETE_ORDER_LINES_SQL = f"""WITH {_CURRENT_LINES},
n AS (SELECT sales_order_id, product_id, count(*) AS n FROM current_lines GROUP BY 1, 2),
d AS (SELECT q.request_id, n.n,
             row_number() OVER (PARTITION BY q.sales_order_id, q.product_id
                                ORDER BY q.requested_at, q.request_id) AS rn
      FROM order_requests q LEFT JOIN n USING (sales_order_id, product_id)
      WHERE q.action = 'delete')
SELECT request_id, CASE WHEN n IS NOT NULL AND rn = 1 THEN 0 ELSE -1 END::INTEGER AS code,
       CASE WHEN n IS NOT NULL AND rn = 1 THEN n ELSE 0 END::BIGINT AS lines_removed FROM d"""

GET_ORDER_LINES_SQL = f"""WITH {_CURRENT_LINES}
SELECT o.sales_order_id, count(l.sales_order_id)::BIGINT AS line_count,
       CASE WHEN count(l.sales_order_id) = 0 THEN 1 ELSE 0 END::INTEGER AS code
FROM (SELECT DISTINCT sales_order_id FROM order_requests) o
LEFT JOIN current_lines l USING (sales_order_id) GROUP BY 1"""

CASCADE_DELETE_ORDERS_SQL = with_current("""
SELECT d.sales_order_id,
       (SELECT count(*) FROM order_headers h WHERE h.sales_order_id = d.sales_order_id)
         AS header_rows,
       (SELECT count(*) FROM order_lines l WHERE l.sales_order_id = d.sales_order_id)
         AS line_rows
FROM current_orders d WHERE d.status = 6""")

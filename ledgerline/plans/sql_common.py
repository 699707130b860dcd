"""SQL fragments shared by the checking queries (DuckDB dialect)."""

from ledgerline.operators.current import LINE_TIEBREAK, ORDER_TIEBREAK

_ORDER_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in ORDER_TIEBREAK)
_LINE_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in LINE_TIEBREAK)

CURRENT_ORDERS_CTE = f"""current_orders AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY sales_order_id
                               ORDER BY revision_number DESC, loaded_at DESC, {_ORDER_TIES}) = 1)"""

CURRENT_LINES_CTE = f"""current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id
                               ORDER BY modified_at DESC, {_LINE_TIES}) = 1)"""


def with_current(body: str, orders: bool = True, lines: bool = False) -> str:
    ctes = []
    if orders:
        ctes.append(CURRENT_ORDERS_CTE)
    if lines:
        ctes.append(CURRENT_LINES_CTE)
    return "WITH " + ",\n".join(ctes) + "\n" + body

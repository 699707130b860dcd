"""Current versions of re-sent and revised rows.

Raw extracts hold exact re-sends, later revisions and corrections. Most
queries want one row per business key: the latest version. The latest row
per key is taken with ``row_number() == 1`` over a window on the key; Spark
plans this with a partial ``WindowGroupLimit`` before the shuffle, so each
map task already keeps only its best row per key, and column pruning reaches
the scan because the window passes through only the columns asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = "sales_order_id"
LINE_KEY = "sales_order_detail_id"

# Versions that tie on the ordering keys yet differ are rare; to stay
# deterministic the largest row under these further columns wins (NULL
# smallest), which is also what a max over the whole version struct picks. The long free-text comment is left out so queries that do not
# read it keep it pruned from the scan.
ORDER_TIEBREAK = ["order_date", "due_date", "ship_date", "status", "online_order",
                  "customer_id", "employee_id", "ship_to_city", "ship_to_country_region",
                  "ship_to_postal_code", "sub_total", "tax_amt", "freight"]
LINE_TIEBREAK = ["sales_order_id", "product_id", "order_qty", "unit_price",
                 "unit_price_discount", "carrier_tracking_number"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (descending columns for latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def current_orders(headers: DataFrame) -> DataFrame:
    """Per order: the row with the highest revision, then the latest load."""
    return latest_per_key(headers, [ORDER_KEY],
                          [F.col("revision_number").desc(), F.col("loaded_at").desc()]
                          + [F.col(c).desc_nulls_last() for c in ORDER_TIEBREAK])


def current_lines(lines: DataFrame) -> DataFrame:
    """Per order line: the correction with the latest modification time."""
    return latest_per_key(lines, [LINE_KEY], [F.col("modified_at").desc()]
                          + [F.col(c).desc_nulls_last() for c in LINE_TIEBREAK])

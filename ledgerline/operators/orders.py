"""Queued order-entry requests applied as batches.

Requests are handled as if one by one in (requested_at, request_id) order;
each result equals that sequential processing. A refused request changes
nothing and becomes an outcome row with a reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sequential import (running_last, running_total,
                                             stock_admission)
from ledgerline.session import work_root

ORDER = ["requested_at", "request_id"]
PAIR = ["sales_order_id", "product_id"]
MONEY = "decimal(19,4)"


def product_terms(products: DataFrame) -> DataFrame:
    """Starting stock (NULL as 0), list price and reorder level per product."""
    return products.select("product_id", "list_price", "reorder_level",
                           F.coalesce(F.col("units_in_stock"), F.lit(0)).cast("long")
                           .alias("stock0"), F.lit(True).alias("_known"))


def line_pairs(lines: DataFrame) -> DataFrame:
    """Current lines merged per (order, product): summed quantity (NULL as 0),
    price and discount of the smallest detail id, and the number of lines."""
    return lines.groupBy(*PAIR).agg(
        F.sum(F.coalesce(F.col("order_qty"), F.lit(0))).cast("long").alias("qty0"),
        F.min_by("unit_price", "sales_order_detail_id").alias("price0"),
        F.min_by("unit_price_discount", "sales_order_detail_id").alias("disc0"),
        F.count("*").alias("nlines0"))


# ------------------------------------------------------------------ inserts

def place_order_lines(requests: DataFrame, products: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert requests -> (outcomes, new lines, product stock).

    Price defaults to the list price and discount to 0. Unknown products and
    quantities below 1 are refused; otherwise the request is refused when the
    product's remaining stock is short, else accepted and the stock drops.
    """
    work_root(requests.sparkSession)
    inserts = requests.where(F.col("action") == "insert")
    joined = inserts.join(product_terms(products), "product_id", "left")
    known = joined.where(F.col("_known").isNotNull())
    unknown = joined.where(F.col("_known").isNull())
    valid_qty = F.col("quantity").isNotNull() & (F.col("quantity") >= 1)
    staged = known.withColumn("_q", F.when(valid_qty, F.col("quantity")).otherwise(0))
    decided = stock_admission(staged, "product_id", ORDER, "request_id", "_q", "stock0")
    # Outcomes, new lines and stock all derive from the fold: run it once.
    done = staged.join(decided, "request_id").checkpoint(eager=True)
    accepted = F.col("admitted")
    outcomes_known = done.select(
        "request_id", "product_id",
        F.when(accepted, "accepted").otherwise("refused").alias("status"),
        F.when(accepted, None).when(~valid_qty, "invalid_quantity")
         .otherwise("insufficient_stock").alias("reason"),
        F.when(accepted, F.coalesce("unit_price", "list_price")).cast(MONEY).alias("unit_price"),
        F.when(accepted, F.coalesce(F.col("discount"), F.lit(0))).cast(MONEY).alias("discount"),
        F.col("stock_after").cast("long"),
        F.coalesce(accepted & (F.col("stock_after") < F.col("reorder_level")), F.lit(False))
        .alias("reorder"),
        "sales_order_id", "quantity")
    outcomes_unknown = unknown.select(
        "request_id", "product_id", F.lit("refused").alias("status"),
        F.lit("unknown_product").alias("reason"), F.lit(None).cast(MONEY).alias("unit_price"),
        F.lit(None).cast(MONEY).alias("discount"), F.lit(None).cast("long").alias("stock_after"),
        F.lit(False).alias("reorder"), "sales_order_id", "quantity")
    outcomes = outcomes_known.unionByName(outcomes_unknown)
    new_lines = outcomes.where(F.col("status") == "accepted").select(
        "request_id", "sales_order_id", "product_id", F.col("quantity").alias("order_qty"),
        "unit_price", F.col("discount").alias("unit_price_discount"))
    used = (new_lines.groupBy("product_id")
            .agg(F.sum("order_qty").cast("long").alias("_used")))
    stock = (product_terms(products).join(used, "product_id", "left")
             .select("product_id", (F.col("stock0") - F.coalesce("_used", F.lit(0)))
                     .alias("units_in_stock")))
    return outcomes.drop("sales_order_id", "quantity"), new_lines, stock


def stock_guard(requests: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid insert requests (known product, quantity >= 1) -> (admissions, stock)."""
    work_root(requests.sparkSession)
    terms = product_terms(products)
    valid = (requests.where((F.col("action") == "insert") & (F.col("quantity") >= 1))
             .join(terms, "product_id"))
    decided = stock_admission(valid, "product_id", ORDER, "request_id", "quantity", "stock0")
    admissions = (valid.select("request_id", "product_id", "quantity").join(decided, "request_id")
                  .checkpoint(eager=True))
    used = (admissions.where("admitted").groupBy("product_id")
            .agg(F.sum("quantity").cast("long").alias("_used")))
    stock = (terms.join(used, "product_id", "left")
             .select("product_id", (F.col("stock0") - F.coalesce("_used", F.lit(0)))
                     .alias("units_in_stock")))
    return admissions.select("request_id", "product_id", "admitted", "stock_after"), stock


# ------------------------------------------------------------------ updates

def amend_order_lines(requests: DataFrame, lines: DataFrame, products: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Update requests -> (outcomes, amended pairs, product stock).

    A non-NULL field replaces the pair's value, NULL keeps it; stock changes
    by old minus new quantity with no sufficiency check. Each pair's values
    after a request are the latest non-NULL request values so far (a window
    over the pair's few requests); the stock after a request is a running
    total of those changes per product, computed without holding a busy
    product in one task.
    """
    work_root(requests.sparkSession)
    pairs = line_pairs(lines)
    updates = requests.where(F.col("action") == "update")
    joined = updates.join(pairs.withColumn("_found", F.lit(True)), PAIR, "left")
    found = joined.where(F.col("_found").isNotNull())
    missing = joined.where(F.col("_found").isNull())
    # Latest non-NULL request values per pair, and the pair's quantity before
    # each request: range-based, so a pair with very many requests is split.
    keyed = found.withColumn("_pair", F.struct(*PAIR)).select(
        "request_id", "_pair", *PAIR, *ORDER, "qty0", "price0", "disc0",
        "quantity", "unit_price", "discount")
    filled = running_last(keyed, "_pair", [*ORDER], ["quantity", "unit_price", "discount"],
                          before={"quantity": "_before"})
    order_qty = F.coalesce(F.col("quantity").cast("long"), F.col("qty0"))
    deltas = filled.select(
        "request_id", *PAIR, *ORDER, order_qty.alias("order_qty"),
        (F.coalesce(F.col("_before").cast("long"), F.col("qty0")) - order_qty).alias("_delta"),
        F.coalesce("unit_price", "price0").cast(MONEY).alias("unit_price"),
        F.coalesce("discount", "disc0").cast(MONEY).alias("discount"))
    totals = running_total(deltas, "product_id", ORDER, "_delta", "_change")
    terms = product_terms(products).select("product_id", "stock0")
    done = totals.join(terms, "product_id", "left").withColumn(
        "stock_after", (F.coalesce(F.col("stock0"), F.lit(0)) + F.col("_change")).cast("long")
    ).checkpoint(eager=True)
    outcomes = done.select("request_id", F.lit("updated").alias("status"), "order_qty",
                           "unit_price", "discount", "stock_after").unionByName(
        missing.select("request_id", F.lit("not_found").alias("status"),
                       F.lit(None).cast("long").alias("order_qty"),
                       F.lit(None).cast(MONEY).alias("unit_price"),
                       F.lit(None).cast(MONEY).alias("discount"),
                       F.lit(None).cast("long").alias("stock_after")))
    last_vals = done.groupBy(*PAIR).agg(
        F.max_by(F.struct("order_qty", "unit_price", "discount"), F.struct(*ORDER)).alias("_v"))
    amended = (pairs.join(last_vals, PAIR, "left").select(
        *PAIR, F.coalesce("_v.order_qty", "qty0").alias("order_qty"),
        F.coalesce("_v.unit_price", "price0").alias("unit_price"),
        F.coalesce("_v.discount", "disc0").alias("unit_price_discount")))
    change = done.groupBy("product_id").agg(F.sum("_delta").alias("_change"))
    stock = (product_terms(products).join(change, "product_id", "left")
             .select("product_id", (F.col("stock0") + F.coalesce("_change", F.lit(0)))
                     .alias("units_in_stock")))
    return outcomes, amended, stock


# ------------------------------------------------------------------ deletes and lookups

def delete_order_lines(requests: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requests -> (outcomes, remaining lines). The first request for
    an existing pair removes all its lines (code 0); any other gets -1."""
    counts = lines.groupBy(*PAIR).agg(F.count("*").alias("_n"))
    deletes = requests.where(F.col("action") == "delete")
    # The first request per pair, as a partial aggregate (a pair may be hot).
    firsts = (deletes.groupBy(*PAIR).agg(F.min(F.struct(*ORDER)).alias("_first"))
              .select(F.col("sales_order_id").alias("_o"), F.col("product_id").alias("_p"),
                      "_first"))
    on = (F.col("sales_order_id").eqNullSafe(F.col("_o"))
          & F.col("product_id").eqNullSafe(F.col("_p")))
    joined = deletes.join(counts, PAIR, "left").join(firsts, on, "left")
    first = F.struct(*ORDER) == F.col("_first")
    hit = F.col("_n").isNotNull() & first
    outcomes = joined.select("request_id", F.when(hit, 0).otherwise(-1).cast("int").alias("code"),
                             F.when(hit, F.col("_n")).otherwise(0).cast("long")
                             .alias("lines_removed"))
    remaining = lines.join(deletes.where(F.col("product_id").isNotNull()).select(*PAIR),
                           PAIR, "left_anti")
    return outcomes, remaining


def get_order_lines(requests: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requested orders -> (line count and code 1 when none, their lines)."""
    wanted = requests.select("sales_order_id").distinct()
    counts = lines.groupBy("sales_order_id").agg(F.count("*").alias("_n"))
    summary = wanted.join(counts, "sales_order_id", "left").select(
        "sales_order_id", F.coalesce("_n", F.lit(0)).cast("long").alias("line_count"),
        F.when(F.col("_n").isNull(), 1).otherwise(0).cast("int").alias("code"))
    return summary, lines.join(wanted, "sales_order_id", "left_semi")


def cascade_delete(headers: DataFrame, lines: DataFrame, doomed: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the orders in ``doomed`` (one column, sales_order_id) from both
    tables -> (per-order removed row counts, headers left, lines left)."""
    h = (headers.join(doomed, "sales_order_id", "left_semi").groupBy("sales_order_id")
         .agg(F.count("*").alias("header_rows")))
    ln = (lines.join(doomed, "sales_order_id", "left_semi").groupBy("sales_order_id")
          .agg(F.count("*").alias("line_rows")))
    summary = doomed.join(h, "sales_order_id", "left").join(ln, "sales_order_id", "left").select(
        "sales_order_id", F.coalesce("header_rows", F.lit(0)).cast("long").alias("header_rows"),
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"))
    return (summary, headers.join(doomed, "sales_order_id", "left_anti"),
            lines.join(doomed, "sales_order_id", "left_anti"))


# ------------------------------------------------------------------ mixed queue

MIXED_SCHEMA = ("request_id long, status string, reason string, order_qty long, "
                "unit_price decimal(19,4), discount decimal(19,4), stock_after long, "
                "lines_removed long, pair_exists boolean")


def _mixed_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold one product's mixed requests in order: stock and per-order pairs."""
    product = None
    stock = 0
    pairs: dict = {}
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.product_id != product:
                product, pairs = r.product_id, {}
                stock = None if pd.isna(r.stock0) else int(r.stock0)
            pair = pairs.get(r.sales_order_id)
            if pair is None:
                pair = ([bool(r.exists0), r.qty0, r.price0, r.disc0, r.nlines0]
                        if not pd.isna(r.exists0) and r.exists0 else [False, None, None, None, 0])
                pairs[r.sales_order_id] = pair
            status = reason = None
            removed = 0
            if r.action == "insert":
                q = r.quantity
                if stock is None:
                    status, reason = "refused", "unknown_product"
                elif pd.isna(q) or q < 1:
                    status, reason = "refused", "invalid_quantity"
                elif stock < q:
                    status, reason = "refused", "insufficient_stock"
                else:
                    q = int(q)
                    stock -= q
                    status = "accepted"
                    price = r.list_price if pd.isna(r.unit_price) else r.unit_price
                    disc = Decimal(0) if pd.isna(r.discount) else r.discount
                    if pair[0]:
                        pair[1] += q
                        pair[4] += 1
                    else:
                        pair[:] = [True, q, price, disc, 1]
            elif r.action == "update":
                if not pair[0]:
                    status = "not_found"
                else:
                    new_q = pair[1] if pd.isna(r.quantity) else int(r.quantity)
                    if stock is not None:
                        stock += int(pair[1]) - new_q
                    pair[1] = new_q
                    if not pd.isna(r.unit_price):
                        pair[2] = r.unit_price
                    if not pd.isna(r.discount):
                        pair[3] = r.discount
                    status = "updated"
            else:
                if pair[0]:
                    status, removed = "deleted", int(pair[4])
                    pair[:] = [False, None, None, None, 0]
                else:
                    status = "not_found"
            out.append((r.request_id, status, reason,
                        None if pair[1] is None else int(pair[1]), pair[2], pair[3], stock,
                        removed, pair[0]))
        yield pd.DataFrame(out, columns=["request_id", "status", "reason", "order_qty",
                                         "unit_price", "discount", "stock_after",
                                         "lines_removed", "pair_exists"])


def apply_order_requests(requests: DataFrame, lines: DataFrame, products: DataFrame
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole mixed queue -> (outcomes, final pairs, product stock).

    Requests of one product depend on each other (stock, and the pairs that
    inserts create and deletes remove), so they are folded per product in
    request order; products are independent and spread over tasks. An unknown
    product takes no inserts, but its existing lines can be changed and deleted.
    Requests without a product change nothing and are decided set-wise.
    """
    work_root(requests.sparkSession)
    pairs = line_pairs(lines)
    terms = product_terms(products)
    staged = (requests.join(terms, "product_id", "left")
              .join(pairs.withColumn("exists0", F.lit(True)), PAIR, "left"))
    known = staged.where(F.col("product_id").isNotNull())
    cols = ["request_id", "requested_at", "action", "sales_order_id", "product_id", "quantity",
            "unit_price", "discount", "list_price", "stock0", "exists0", "qty0", "price0",
            "disc0", "nlines0"]
    folded = (known.select(*cols).repartition("product_id")
              .sortWithinPartitions("product_id", *ORDER)
              .mapInPandas(_mixed_batches, MIXED_SCHEMA))
    unknown = staged.where(F.col("product_id").isNull()).select(
        "request_id",
        F.when(F.col("action") == "insert", "refused").otherwise("not_found").alias("status"),
        F.when(F.col("action") == "insert", "unknown_product").alias("reason"),
        F.lit(None).cast("long").alias("order_qty"), F.lit(None).cast(MONEY).alias("unit_price"),
        F.lit(None).cast(MONEY).alias("discount"), F.lit(None).cast("long").alias("stock_after"),
        F.lit(0).cast("long").alias("lines_removed"), F.lit(False).alias("pair_exists"))
    # Outcomes, final pairs and stock all derive from the fold: run it once.
    outcomes = folded.unionByName(unknown).checkpoint(eager=True)
    keyed = outcomes.join(known.select("request_id", *PAIR, *ORDER), "request_id")
    last = keyed.groupBy(*PAIR).agg(F.max_by(
        F.struct("pair_exists", "order_qty", "unit_price", "discount"), F.struct(*ORDER))
        .alias("_v"))
    untouched = pairs.join(last, PAIR, "left_anti").select(
        *PAIR, F.col("qty0").alias("order_qty"), F.col("price0").alias("unit_price"),
        F.col("disc0").alias("discount"))
    touched = last.where("_v.pair_exists").select(
        *PAIR, "_v.order_qty", "_v.unit_price", "_v.discount")
    final_stock = keyed.groupBy("product_id").agg(
        F.max_by("stock_after", F.struct(*ORDER)).alias("_after"))
    stock = (terms.join(final_stock, "product_id", "left")
             .select("product_id", F.coalesce("_after", "stock0").alias("units_in_stock")))
    return outcomes.drop("pair_exists"), untouched.unionByName(touched), stock

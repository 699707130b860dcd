"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for each linked node but the roots; a root is its component's smallest node.

    ``links`` has two long columns. Each pass hangs a node's larger neighbours
    on its smallest one, then its smaller neighbours, and stops when nothing
    changes. Passes grow with the logarithm of a component's size. Links stay in
    Spark: only a count and a checksum reach the driver. A node with very many
    links is an ordinary join key, which adaptive execution splits.
    """
    first, second = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(first, second).alias("a"),
                                F.least(first, second).alias("b"))
                   .where("a <> b").distinct(), "components")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"),
                                                          F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b > low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low)).distinct()
        edges = stored(small, "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

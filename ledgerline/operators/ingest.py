"""Loading raw extracts into clean tables with quarantine.

Exact re-sends are dropped, the latest version per business key is kept,
keys whose latest versions still disagree are quarantined, and rows that
reference unknown parents are quarantined instead of returned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.spread import in_small_tasks


def latest_versions(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The latest distinct rows of each key, and in ``_ties`` how many it has of them.

    Rows are shuffled once, by key. Exact repeats are dropped as they arrive, so the
    windows see only the distinct versions of each key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (in_small_tasks(df, df.count(), key).dropDuplicates()
            .withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
            .withColumn("_ties", F.count("*").over(Window.partitionBy(key))).drop("_rank"))


def unknown_values(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """The values of ``col`` that ``parent_col`` lacks, once each.

    Only the two columns are shuffled, after each task has dropped its repeats.
    """
    own = df.select(F.col(col).alias(col), F.lit(False).alias("known"))
    keys = parent.select(F.col(parent_col).alias(col), F.lit(True).alias("known"))
    return (own.union(keys).where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.max("known").alias("known")).where(~F.col("known")).select(col))


def with_reason(latest: DataFrame, ambiguous: str, unknown: Mapping[str, tuple[str, DataFrame]]
                ) -> DataFrame:
    """Rows of :func:`latest_versions` with the ``reason`` to set them aside, NULL for good rows.

    ``unknown`` gives, by reason, a column and its values without a parent. A stored list
    of these is small enough to be sent to the rows, which then stay where they are.
    """
    rows, reason = latest, F.when(F.col("_ties") > 1, ambiguous)
    for i, (name, (col, values)) in enumerate(unknown.items()):
        lacking = values.select(F.col(col).alias(f"_unknown{i}"))
        rows = rows.join(lacking, F.col(col) == F.col(f"_unknown{i}"), "left")
        reason = reason.when(F.col(col).isNull() | F.col(f"_unknown{i}").isNotNull(), name)
    columns = [c for c in latest.columns if c != "_ties"]
    return rows.select(*columns, reason.alias("reason"))

"""Table changes as new snapshots: appends, keyed updates, deletes, staging.

Stored Parquet tables are immutable, so a change yields a new DataFrame that
the caller writes as a new snapshot (see ``ledgerline.sources.snapshots``).
Conditions follow SQL: a NULL condition is no match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_values(target: DataFrame, rows: Iterable[Sequence]) -> DataFrame:
    """Append literal rows (NULLs allowed) with the target's schema."""
    added = target.sparkSession.createDataFrame(list(rows), target.schema)
    return target.unionByName(added)


def insert_select(target: DataFrame, source: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Append a query result by column name; duplicates are kept."""
    return target.unionByName(source.select(*cols))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true, all from the old values
    (one projection, so assignments never see each other's results)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str],
                assignments: Mapping[str, str], changed: str | None = None) -> DataFrame:
    """Set target columns from matching source rows (source keys are unique);
    unmatched rows keep their values, including values the source has NULL.
    ``changed`` names an added column that says whether a row got another value."""
    src = source.select(*on, *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()])
    src = src.withColumn("_matched", F.lit(True))
    joined = target.join(src, list(on), "left")
    columns = [F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
               if c in assignments else F.col(c) for c in target.columns]
    if changed:
        differs = reduce(lambda a, b: a | b,
                         [~F.col(c).eqNullSafe(F.col(f"_src_{c}")) for c in assignments])
        columns.append((F.col("_matched").isNotNull() & differs).alias(changed))
    return joined.select(*columns)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; NULL keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def anti_not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None
                ) -> DataFrame:
    """``key NOT IN (right)`` with SQL's NULL rule: one NULL on the right
    empties the result, and NULL keys on the left never qualify. A hash
    anti join plus a one-row NULL probe, not a nested-loop NOT IN."""
    rk = right_key or key
    values = right.select(F.col(rk).alias(key))
    probe = values.where(F.col(key).isNull()).limit(1)
    return (left.where(F.col(key).isNotNull())
            .join(values.where(F.col(key).isNotNull()), key, "left_anti")
            .where(~probe.exists()))


@contextmanager
def stage_temp(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Persist a result under a temporary view name for reuse, then drop both."""
    staged = df.persist()
    staged.createOrReplaceTempView(name)
    try:
        yield staged
    finally:
        staged.sparkSession.catalog.dropTempView(name)
        staged.unpersist()


def create_table(spark, path: str, schema: str) -> DataFrame:
    """Create an empty typed table at ``path`` unless one exists there (an
    existing table is kept as it is); return the table."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)

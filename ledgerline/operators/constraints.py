"""Key, reference and column-rule checks that report violations instead of
rejecting writes (Parquet tables cannot enforce constraints)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def offending_keys(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Key values (as JSON) that are NULL in some part or held by several rows."""
    some_null = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.to_json(F.struct(*keys)).alias("key_value"),
                    "rows", some_null.alias("null_key"))
            .where(F.col("null_key") | (F.col("rows") > 1)))


def primary_key_report(row_counts: DataFrame, offending: DataFrame) -> DataFrame:
    """Per table in ``row_counts`` (table_name, row_count): rows with a NULL key
    part, repeated key values, and rows beyond the first for them."""
    repeated = ~F.col("null_key")
    found = offending.groupBy("table_name").agg(
        F.sum(F.when(F.col("null_key"), F.col("rows"))).alias("null_key_rows"),
        F.count_if(repeated).alias("duplicate_keys"),
        F.sum(F.when(repeated, F.col("rows") - 1)).alias("surplus_rows"))
    return row_counts.join(found, "table_name", "left").select(
        "table_name", "row_count",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("null_key_rows", "duplicate_keys", "surplus_rows")])


def reference_counts(child: DataFrame, col: str, parent: DataFrame, parent_col: str
                     ) -> DataFrame:
    """Child rows per orphan value (as text); resolved rows share a NULL value.

    Child and parent values are counted together, so there is no join and a
    frequent value is summed before the shuffle.
    """
    refs = child.select(F.col(col).cast("string").alias("value"), F.lit(1).alias("n"),
                        F.lit(False).alias("known"))
    keys = parent.select(F.col(parent_col).cast("string"), F.lit(0), F.lit(True))
    per_value = (refs.union(keys).where(F.col("value").isNotNull()).groupBy("value")
                 .agg(F.sum("n").alias("n"), F.max("known").alias("known")))
    return (per_value.where("n > 0")
            .groupBy(F.when(~F.col("known"), F.col("value")).alias("orphan_value"))
            .agg(F.sum("n").alias("rows")))


def orphan_rows(child: DataFrame, orphans: DataFrame, relations: Sequence[tuple[str, str, str]]
                ) -> DataFrame:
    """The child's rows that lack a parent, with the names of those parents in ``missing``.

    ``orphans`` has the orphan values by ``child`` and ``parent``; ``relations`` lists the
    column, child and parent of each reference to look at.
    """
    rows, lacks = child, []
    for i, (column, name, parent) in enumerate(relations):
        values = orphans.where((F.col("child") == name) & (F.col("parent") == parent)).select(
            F.col("orphan_value").alias(f"_orphan{i}"))
        rows = rows.join(values, F.col(column).cast("string") == F.col(f"_orphan{i}"), "left")
        lacks.append(F.when(F.col(f"_orphan{i}").isNotNull(), parent))
    return (rows.select(*child.columns, F.array_compact(F.array(*lacks)).alias("missing"))
            .where(F.size("missing") > 0))


def foreign_key_report(relations: DataFrame, counts: DataFrame) -> DataFrame:
    """Per relation (child, parent): non-NULL references, orphan rows and values."""
    orphan = F.col("orphan_value").isNotNull()
    found = counts.groupBy("child", "parent").agg(
        F.sum("rows").alias("child_rows"), F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"),
        F.count("orphan_value").alias("orphan_values"))
    return relations.join(found, ["child", "parent"], "left").select(
        "child", "parent", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("child_rows", "orphan_rows", "orphan_values")])


def column_rule_report(df: DataFrame, not_null: Sequence[str],
                       max_len: Mapping[str, int]) -> DataFrame:
    """One row per rule column: NULL rows and rows longer than the limit
    (characters, NULL when the column has no limit). One pass over the data."""
    cols = list(dict.fromkeys([*not_null, *max_len]))
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if c in max_len:
            aggs.append(F.count_if(F.char_length(c) > max_len[c]).alias(f"{c}__long"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"{c}__long"))
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__long`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {stacked}) AS (column_name, null_rows, too_long_rows)")

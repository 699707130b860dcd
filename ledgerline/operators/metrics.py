"""Grouped measures: thresholds, shares, ratios, weighted means, level counts.

All are partial aggregates (combined in each task before the shuffle), so a
busy group costs one row per task, and divisions use ``try_divide`` so an
empty denominator gives NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_any_threshold(df: DataFrame, minimums: Mapping[str, float]) -> DataFrame:
    """Rows meeting at least one inclusive minimum; a NULL measure fails only
    its own test."""
    tests = [F.coalesce(F.col(c) >= v, F.lit(False)) for c, v in minimums.items()]
    return df.where(reduce(lambda a, b: a | b, tests))


def distinct_self_match(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Distinct values of ``a`` on rows where ``a`` equals ``b``."""
    return df.where(F.col(a) == F.col(b)).select(F.col(a).alias(name)).distinct()


def symmetric_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct (x, y) with x < y whose mirror (y, x) also occurs."""
    pairs = df.select(F.col(x).alias("x"), F.col(y).alias("y")).distinct()
    mirror = pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))
    return pairs.where(F.col("x") < F.col("y")).join(mirror, ["x", "y"], "left_semi")


def ratio_of_sums(df: DataFrame, keys: Sequence[Column | str], num: Column, den: Column,
                  names: tuple[str, str, str]) -> DataFrame:
    """Per group: sum of ``num``, sum of ``den`` and their ratio (NULL on 0)."""
    n, d, r = names
    return (df.groupBy(*keys).agg(F.sum(num).alias(n), F.sum(den).alias(d))
            .withColumn(r, F.try_divide(F.col(n), F.col(d))))


def weighted_average(df: DataFrame, keys: Sequence[Column | str], value: str, weight: str,
                     name: str) -> DataFrame:
    """sum(value * weight) / sum(weight); a NULL value adds nothing to the
    numerator while its weight still counts; NULL when the weights sum to 0."""
    num = F.sum(F.coalesce(F.col(value) * F.col(weight), F.lit(0.0)))
    return (df.groupBy(*keys).agg(num.alias("_num"), F.sum(weight).alias("_den"))
            .withColumn(name, F.try_divide(F.col("_num"), F.col("_den")))
            .drop("_num", "_den"))


def conditional_share(df: DataFrame, key: str, flag: Column, value: str,
                      names: tuple[str, str], pct_names: tuple[str, str]) -> DataFrame:
    """Per group: the sum of ``value`` where ``flag`` holds and where it does
    not, each also as a percentage of their total (NULL when it is 0)."""
    yes, no = names
    yes_pct, no_pct = pct_names
    sums = df.groupBy(key).agg(F.sum(F.when(flag, F.col(value)).otherwise(0.0)).alias(yes),
                               F.sum(F.when(flag, 0.0).otherwise(F.col(value))).alias(no))
    total = F.col(yes) + F.col(no)
    return sums.select(key, yes, no,
                       F.try_divide(100.0 * F.col(yes), F.nullif(total, F.lit(0.0)))
                       .alias(yes_pct),
                       F.try_divide(100.0 * F.col(no), F.nullif(total, F.lit(0.0)))
                       .alias(no_pct))


def percent_of_total(df: DataFrame, key: str, id_col: str, names: tuple[str, str]
                     ) -> DataFrame:
    """Per group: non-NULL ids, and that count as a percentage of all rows
    (the total is a scalar subquery, computed once)."""
    count_name, pct_name = names
    groups = df.groupBy(key).agg(F.count(id_col).alias(count_name))
    total = df.agg(F.count("*")).scalar()
    return groups.select(key, count_name,
                         F.try_divide(100.0 * F.col(count_name), total).alias(pct_name))


def multi_fact_totals(members: DataFrame, member_key: str, group_key: str,
                      facts: Sequence[tuple[DataFrame, str, Mapping[str, Column]]]) -> DataFrame:
    """Per group, totals of several fact tables reached through members.

    Each fact table is aggregated to one row per member on its own before
    any join, so two one-to-many joins never multiply each other's rows;
    member totals then roll up to the group. Missing totals are 0.
    """
    rolled = None
    for fact, fact_key, measures in facts:
        per_member = fact.groupBy(F.col(fact_key).alias(member_key)).agg(
            *[m.alias(n) for n, m in measures.items()])
        per_group = (members.select(member_key, group_key).join(per_member, member_key)
                     .groupBy(group_key).agg(*[F.sum(n).alias(n) for n in measures]))
        rolled = per_group if rolled is None else rolled.join(per_group, group_key, "full")
    return rolled


def level_counts(root: DataFrame, root_key: str,
                 levels: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Distinct members at each level below every root row, 0 when empty.

    ``levels`` lists (table, parent column, member column, output name) from
    the top down; each level's parent column refers to the member column of
    the level above (the root key for the first). Distinct counts run as a
    grouped dedupe on (root, member) first, so a large root is spread over
    tasks by member.
    """
    counts = root
    above = root.select(F.col(root_key).alias("_root"), F.col(root_key).alias("_member"))
    for table, parent_col, member_col, name in levels:
        below = (table.select(F.col(parent_col).alias("_member"), F.col(member_col).alias("_m"))
                 .join(above, "_member")
                 .select("_root", F.col("_m").alias("_member"))
                 .where(F.col("_member").isNotNull()))
        counted = below.groupBy("_root").agg(F.count_distinct("_member").alias(name))
        counts = (counts.join(counted, counts[root_key] == counted["_root"], "left")
                  .drop("_root").withColumn(name, F.coalesce(F.col(name), F.lit(0))))
        above = below.distinct()
    return counts


def neighbor_exceeds(people: DataFrame, edges: DataFrame, id_col: str, value: str,
                     name_col: str, neighbor_col: str = "neighbor_id") -> DataFrame:
    """People whose neighbour (``edges``: id -> neighbour id) has a strictly
    larger value, with that value as ``friend_salary`` and a 1-based
    ``sort_position`` by (neighbour value, name, id), numbered without a
    one-task window."""
    from ledgerline.operators.ranking import global_row_number

    neighbor = people.select(F.col(id_col).alias(neighbor_col),
                             F.col(value).alias("friend_salary"))
    matched = (people.select(id_col, name_col, value).join(edges, id_col)
               .join(neighbor, neighbor_col)
               .where(F.col("friend_salary") > F.col(value))
               .select(id_col, name_col, "friend_salary"))
    return global_row_number(matched, [F.col("friend_salary"), F.col(name_col), F.col(id_col)],
                             "sort_position")

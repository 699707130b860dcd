"""Parent-pointer trees: node labels, direct reports, ancestor chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root


def classify_tree_nodes(df: DataFrame, id_col: str, parent_col: str,
                        label: str = "node_type") -> DataFrame:
    """Root when the parent is NULL (wins over Inner), Inner when some row
    names the node as parent, else Leaf. NULL parents make nobody Inner."""
    parents = (df.where(F.col(parent_col).isNotNull())
               .select(F.col(parent_col).alias("_pid")).distinct()
               .withColumn("_is_parent", F.lit(True)))
    joined = df.join(parents, df[id_col] == parents["_pid"], "left")
    return joined.select(
        df[id_col],
        F.when(F.col(parent_col).isNull(), "Root")
         .when(F.col("_is_parent"), "Inner")
         .otherwise("Leaf").alias(label))


def direct_reports(df: DataFrame, id_col: str, parent_col: str,
                   name_cols: tuple[str, ...] = ()) -> DataFrame:
    """Reports per non-NULL parent id, with the parent's own columns (NULL when
    the id matches no row). Counted with a map-side partial aggregate."""
    counts = (df.where(F.col(parent_col).isNotNull()).groupBy(parent_col)
              .agg(F.count("*").alias("report_count")))
    names = df.select(F.col(id_col).alias(parent_col), *name_cols)
    return (counts.join(names, parent_col, "left")
            .select(parent_col, *name_cols, "report_count"))


def ancestor_chains(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every (node, ancestor, depth) pair, walking parent pointers upward.

    Each round extends the open chains by one hop with an equi-join against
    the parent table; a chain stops at a NULL parent, at an id that matches no
    node (which is still listed), or before revisiting a node already on it.
    Each round is checkpointed to the shared folder, so lineage stays one hop
    deep and a lost executor recomputes only the last hop. The loop runs as
    many rounds as the deepest chain.
    """
    work_root(df.sparkSession)
    parents = df.select(F.col(id_col).alias("_node"), F.col(parent_col).alias("_up"))
    frontier = (df.where(F.col(parent_col).isNotNull())
                .select(F.col(id_col).alias("employee"), F.col(parent_col).alias("ancestor"),
                        F.lit(1).alias("depth"),
                        F.array(F.col(id_col), F.col(parent_col)).alias("_path"))
                .checkpoint(eager=True))
    rounds = [frontier]
    while not frontier.isEmpty():
        frontier = (frontier.join(parents, frontier["ancestor"] == parents["_node"])
                    .where(F.col("_up").isNotNull() & ~F.array_contains("_path", F.col("_up")))
                    .select("employee", F.col("_up").alias("ancestor"),
                            (F.col("depth") + 1).alias("depth"),
                            F.concat("_path", F.array(F.col("_up"))).alias("_path"))
                    .checkpoint(eager=True))
        rounds.append(frontier)
    result = rounds[0]
    for part in rounds[1:]:
        result = result.unionByName(part)
    return result.select(F.col("employee").alias(id_col), F.col("ancestor").alias("ancestor_id"),
                         F.col("depth").cast("int"))

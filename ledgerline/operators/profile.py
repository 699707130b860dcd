"""Describing columns: how full and how varied they are, and the middle of their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from ledgerline.operators.sequential import running_total

BLANK = r"^[ \t\r\n]*$"
#: Longer texts are told apart by a digest, so that they need not be shuffled.
LONGEST_TEXT = 64
VALUES_IN_TASK = 4_000_000


def _told_apart(column: Column, kind: DataType) -> Column:
    """A text that two values share only if they are equal."""
    if isinstance(kind, (DoubleType, FloatType)):
        return (column + 0.0).cast("string")  # turns -0.0 into 0.0
    if isinstance(kind, StringType):
        return F.when(F.octet_length(column) > LONGEST_TEXT,
                      F.concat(F.lit("#"), F.sha2(column, 256))).otherwise(column)
    return column.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: counts of rows, NULLs, blank texts, different values,
    and rows with the most frequent value.

    One pass for all columns. Each task counts its values before they are shuffled, so
    neither a frequent value nor a column with few values burdens a task. A large table is
    first dealt over more tasks, as each keeps all values that it has met.
    """
    values = df.count() * len(df.columns)
    if values > VALUES_IN_TASK:
        df = df.repartition(-(-values // VALUES_IN_TASK), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    names = df.sparkSession.createDataFrame(
        [(f.name, isinstance(f.dataType, StringType)) for f in df.schema], "column_name string, is_text boolean")
    cells = [F.struct(F.lit(f.name).alias("column_name"),
                      _told_apart(F.col(f"`{f.name}`"), f.dataType).alias("value"),
                      (F.col(f"`{f.name}`").rlike(BLANK) if isinstance(f.dataType, StringType)
                       else F.lit(False)).alias("blank")) for f in df.schema]
    counts = (df.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "blank")
              .agg(F.count("*").alias("n")))
    missing, n = F.col("value").isNull(), F.col("n")
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(missing, n)).alias("null_count"),
        F.sum(F.when(F.col("blank"), n)).alias("blank_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(~missing, n)).alias("top_count"))

    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long")

    return names.join(found, "column_name", "left").select(
        "column_name", filled("row_count").alias("row_count"), filled("null_count").alias("null_count"),
        F.when(F.col("is_text"), filled("blank_count")).alias("blank_count"),
        filled("distinct_count").alias("distinct_count"), filled("top_count").alias("top_count"))


def exact_medians(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key, name``: each key's median of a decimal column, NULLs left out.

    For an even number of values it is the mean of the middle two. Equal values are
    counted first, and running counts over these find the middle, so the values of a
    frequent key are spread over tasks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    upto = running_total(counts, key, [value], "_n", "_upto")
    totals = upto.groupBy(key).agg(F.sum("_n").alias("_all"))
    reached = F.col("_upto") * 2
    low = F.min(F.when(reached >= F.col("_all"), F.col(value)))
    high = F.min(F.when(reached > F.col("_all"), F.col(value)))
    return upto.join(totals, key).groupBy(key).agg(((low + high) * F.expr("0.5BD")).alias(name))

"""Dealing rows over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_IN_TASK = 250_000


def in_small_tasks(df: DataFrame, rows: int, *by: str | Column) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``by`` over tasks of about ``ROWS_IN_TASK`` rows.

    What a task keeps in memory then stays the same as tables grow. Groupings and windows
    whose keys include ``by`` need no further shuffle.
    """
    return df.repartition(-(-rows // ROWS_IN_TASK) or 1, *by)

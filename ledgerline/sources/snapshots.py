"""Snapshot writes.

Parquet files are immutable, and overwriting a path that the same plan reads
destroys the input, so every change to a stored table is written as a new
snapshot folder and read back. Reading back also cuts the lineage, so a lost
executor recomputes from the snapshot, not from the start of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame reading it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

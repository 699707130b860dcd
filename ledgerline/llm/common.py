"""Small pieces shared by the corpus operators.

Texts travel to Python in Arrow batches and are handled as UTF-8 bytes a few
rows at a time, so a task's memory follows its longest text, not its batch.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.sources.snapshots import write_snapshot

#: Word separators: space and the controls tab to carriage return. These are
#: the bytes at which ``bytes.split()`` splits.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_AT_ONCE = 256


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result under the shared folder and read it back.

    A lost executor then recomputes from the stored files, not from the texts.
    """
    kept = write_snapshot(df, new_run_dir(df.sparkSession, job))
    release(df)
    return kept


def release(df: DataFrame) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    Spark deletes them when the driver's JVM collects their handles, which an
    idle driver may not do for half an hour.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()


def byte_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of a string column's values, a few rows at a time."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield from column.slice(start, ROWS_AT_ONCE).cast(pa.binary()).to_pylist()


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, for results larger than their rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def id_bucket(id_column: str, modulus: int) -> Column:
    """crc32 of an id's decimal text, modulo ``modulus``; a null id counts as empty text."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


def word_count(text_column: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def without(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``df`` without columns named like an operator's outputs, in any case."""
    outputs = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in outputs])


def id_key(doc_id: str) -> Column:
    """A join key for an id that is never null."""
    return F.coalesce(F.col(doc_id).cast("string"), F.lit("none"))

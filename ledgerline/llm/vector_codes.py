"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Vectors are scaled to integers and cut into equal parts; every part position has its own
codebook, moved to the means of its parts in a few rounds. Integers repeat a lot within
a dimension, so a batch keeps a dictionary of each dimension's distinct values. Squared
differences to the codebook are worked out once for each distinct value; the distance of
a part is then a sum of table rows picked by dictionary code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, without

ROWS_AT_ONCE = 2048
#: Larger scaled components could take squared distances beyond 64 bits.
LARGEST = 1 << 27
OUTPUTS = ("code", "error", "label_error", "codebooks_sha256")


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry for each part and its squared distance; ties go to the first entry.

    ``vectors`` has a row for each vector, ``codebooks`` the axes part, entry, position.
    """
    parts, entries, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.empty((len(vectors), parts), np.int64)
    for part in range(parts):
        distances = np.zeros((len(vectors), entries), np.int64)
        for position in range(width):
            values, where = np.unique(vectors[:, part * width + position], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, position]) ** 2
            distances += table[where]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return codes, errors


def _scaled(column: pa.Array, scale: int) -> np.ndarray:
    """A column of equally long vectors as rows of integers, rounded down."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) > LARGEST:
        raise OverflowError(f"vector components must lie within {LARGEST // scale} of 0")
    return values.astype(np.int64).reshape(len(column), len(values) // max(1, len(column)))


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            yield rows, _scaled(rows.column(0), scale)


def _sums(codebooks: np.ndarray, scale: int):
    """Each task's count and sum of the parts at every entry, one row for each component."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for _, vectors in _blocks(batches, scale):
            codes, _ = nearest_entries(vectors, codebooks)
            for part in range(parts):
                np.add.at(totals[part], codes[:, part], vectors[:, part * width:(part + 1) * width])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
        used = np.repeat(counts, width) > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.flatnonzero(used)), pa.array(totals.ravel()[used]),
             pa.array(np.repeat(counts, width)[used])], ["component", "total", "n"])
    return add_up


def _usable(vector: Column) -> Column:
    """No null, infinity or NaN in a vector that is not null itself."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def compress_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> DataFrame:
    """Give every vector a code of ``parts`` codebook entries, and say what that loses.

    The codebooks start from the vectors with the ``entries`` smallest ids and move to the
    means of their parts ``rounds`` times, over all vectors; means are rounded down, and an
    entry without parts stays. ``code`` has two hex digits for each part, ``error`` is the
    squared distance from the codebook in units of 1 / ``scale``, ``label_error`` the sum of
    errors of the same label (nulls together), and ``codebooks_sha256`` identifies the
    codebooks. The vector column is dropped.

    Null and empty vectors and those with a null or non-finite component are left out, as are
    vectors whose length isn't that of the one with the smallest id. Repeated rows count and are
    returned as often as they occur. Columns of ``rows`` named like the outputs are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook holds 1 to 256 entries")
    rows = without(rows, OUTPUTS)
    values = F.col(f"`{vector}`")
    rows = rows.where(_usable(values))
    first = (rows.select(F.col(f"`{vec_id}`").alias("id"), values.alias("vector"))
             .orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect())
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} don't have {parts} equal parts")
    start = pa.array([r["vector"] for r in first if len(r["vector"]) == length],
                     pa.list_(pa.float64()))
    # Axes: part, entry, position within the part.
    codebooks = (_scaled(start, scale).reshape(len(start), parts, length // parts)
                 .transpose(1, 0, 2).copy())
    others = [F.col(f"`{c}`") for c in rows.columns if c != vector]
    rows = rows.where(F.size(values) == length).select(values.alias(vector), *others)

    for _ in range(rounds if first else 0):
        sums = (rows.select(f"`{vector}`")
                .mapInArrow(_sums(codebooks, scale), "component long, total long, n long")
                .groupBy("component").agg(F.sum("total"), F.sum("n")).collect())
        at, total, n = np.array([tuple(r) for r in sums], np.int64).reshape(-1, 3).T
        codebooks.flat[at] = total // n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, vectors in _blocks(batches, scale):
            codes, errors = nearest_entries(vectors, codebooks)
            digits = codes.astype(np.uint8).tobytes().hex()
            step = 2 * parts
            yield pa.RecordBatch.from_arrays(
                [*block.columns[1:],
                 pa.array([digits[a:a + step] for a in range(0, len(digits), step)], pa.string()),
                 pa.array(errors.sum(axis=1))], [*block.schema.names[1:], "code", "error"])

    schema = rows.drop(vector).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    coded = stored(rows.mapInArrow(assign, schema), "vector-codes")
    totals = coded.groupBy(F.col(f"`{label}`").alias("_label")).agg(
        F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(totals, F.col(f"`{label}`").eqNullSafe(F.col("_label")), "left")
            .drop("_label").withColumn("codebooks_sha256", F.lit(digest)))

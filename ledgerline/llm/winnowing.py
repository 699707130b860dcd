"""Document fingerprints by winnowing.

Each run of ``RUN`` words gets a hash; of every ``WINDOW`` neighbouring runs the one
with the smallest hash is kept, the rightmost on ties. Two texts that share
``RUN + WINDOW - 1`` words in a row therefore always share a kept run. Everything
is built from SQL functions on one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, unused

RUN = 5
WINDOW = 12
#: A kept run is one number: 31 bits of its hash, then its position counted down.
POSITIONS = (1 << 32) - 1
BYTES_PER_RANGE = 16 << 20


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: an array of the kept runs as structs of ``hash`` and ``position``.

    In the order of the text. A shorter text is one run; one without words (null
    too) keeps none.
    """
    words, hashes = unused(docs, "words"), unused(docs, "hashes")
    count, runs = F.size(words), F.size(hashes)
    run = F.transform(
        F.sequence(F.lit(0), F.greatest(count - RUN, F.lit(0))),
        lambda i: F.shiftleft(F.xxhash64(F.slice(F.col(words), i + 1, RUN))
                              .bitwiseAND(F.lit(0x7FFFFFFF)), 32) + (F.lit(POSITIONS) - i))
    least = F.transform(F.sequence(F.lit(0), F.greatest(runs - WINDOW, F.lit(0))),
                        lambda i: F.array_min(F.slice(F.col(hashes), i + 1, WINDOW)))
    kept = F.transform(F.array_distinct(least), lambda v: F.struct(
        F.shiftright(v, 32).cast("int").alias("hash"),
        (F.lit(POSITIONS) - v.bitwiseAND(F.lit(POSITIONS))).alias("position")))
    return (docs.withColumn(words, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")),
                                                        F.lit(f"({WORD})")))
            .withColumn(hashes, run)
            .withColumn(name, F.when(count > 0, kept).otherwise(F.slice(kept, 1, 0)))
            .drop(words, hashes))


def likeness(left: Column, right: Column) -> Column:
    """Shared part of all distinct hashes of two fingerprints; 1 if both are empty."""
    left, right = left["hash"], right["hash"]
    either = F.size(F.array_union(left, right))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / either)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint's hashes in hexadecimal, in the order of the text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x["hash"]))), " ")


def _range_number(value: Column, bounds: list[int]) -> Column:
    """How many bounds are smaller than a value, by binary search."""
    steps = len(bounds).bit_length()
    table = F.array(*[F.lit(b) for b in bounds])

    def step(low: Column, power: Column) -> Column:
        above = F.get(table, low + power - 1)
        return F.when(above < value, low + power).otherwise(low)

    powers = F.array(*[F.lit(1 << i) for i in reversed(range(steps))])
    return F.aggregate(powers, F.lit(0), step)


def with_next(docs: DataFrame, columns: dict[str, str], prepare=lambda df: df,
              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add values of the next row by descending id; after the last comes the first.

    ``columns`` maps new names to columns of ``docs``, or of ``prepare(docs)``, which
    runs once the rows are placed. Null ids come last; rows with one id follow each
    other by text. Rows are dealt over ranges of ids that end at existing ids. The
    last id of a range also goes to the range above it, which needs it as its last
    row's successor, so each text moves once.
    """
    key, part, late = (unused(docs, n) for n in ("key", "part", "late"))
    rows = docs.withColumn(key, F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = 1 + size // BYTES_PER_RANGE
    found = rows.agg(F.percentile_approx(
        key, [(i + 1) / ranges for i in range(ranges)], 10 * ranges + 10_000),
        F.max(key)).first()
    bounds = sorted({*(found[0] or []), found[1]} - {None})
    if not bounds:
        for name, column in columns.items():
            docs = prepare(docs).withColumn(name, F.col(column))
        return docs
    own = _range_number(F.col(key), bounds)
    last = F.array(*[F.lit(b) for b in bounds])
    home = F.struct(own.alias("part"), F.lit(0).alias("late"))
    above = F.struct(F.when(own + 1 < len(bounds), own + 1).otherwise(0).alias("part"),
                     F.lit(1).alias("late"))
    places = F.when(F.get(last, own) == F.col(key), F.array(home, above)).otherwise(F.array(home))
    placed = (rows.withColumn(part, F.explode(places))
              .withColumn(late, F.col(part)["late"]).withColumn(part, F.col(part)["part"]))
    order = Window.partitionBy(part).orderBy(late, F.desc(key), text)
    ready = prepare(placed.repartition(part))
    for name, column in columns.items():
        ready = ready.withColumn(name, F.lead(column).over(order))
    return ready.where(F.col(late) == 0).drop(key, part, late)

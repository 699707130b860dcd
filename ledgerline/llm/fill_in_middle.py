"""Training texts whose middle is asked for after what surrounds it.

Two cuts, fixed by the document's id, part a text into prefix, middle and suffix. Marks
before the parts tell a model which part follows; the middle always comes last. Texts
are stored as compressed frames (see ``frames``), so rearranging one rewrites only the
frames that a cut falls into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.common import small_batches, unused, without
from ledgerline.llm.frames import FRAMES, Frames, arrow_frames, frame_column, store_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
OUTPUTS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the hash of seed and id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit("")))
    digest = F.sha2(name, 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _arranged(source: Frames, form: str, start: int | None, stop: int | None) -> Frames:
    if form == PLAIN:
        return source
    output = Frames()
    prefix, suffix = (PREFIX, 0, start), (SUFFIX, stop, None)
    order = (prefix, suffix) if form == PREFIX_FIRST else (suffix, prefix)
    for mark, first, last in (*order, (MIDDLE, start, stop)):
        output.write(mark).copy(source, first, last)
    return output


def restored(output: Frames, form: str) -> Frames:
    """The text from which ``output`` was arranged."""
    if form == PLAIN:
        return output
    second = SUFFIX if form == PREFIX_FIRST else PREFIX
    at = output.find(second, len(PREFIX))
    middle = output.find(MIDDLE, at + len(second))
    first, then = (len(PREFIX), at), (at + len(second), middle)
    prefix, suffix = (first, then) if form == PREFIX_FIRST else (then, first)
    return Frames().copy(output, *prefix).copy(output, middle + len(MIDDLE)).copy(output, *suffix)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Replace each text by its arranged form, stored as frames in ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is. Empty and null texts, texts that hold a mark and
    ``plain_percent`` of the others stay plain; of the rest ``suffix_first_percent``
    start with the suffix. ``n_units`` is the text's length, ``prefix_chars`` and
    ``middle_chars`` those of its parts, null if plain. All count code points. The same
    id, text and seed always give the same result; a null id counts as empty. Columns of
    ``docs`` named like the outputs are replaced.
    """
    docs = without(docs, tuple(n for n in OUTPUTS if n != text))
    marked = unused(docs, "marked")
    holds_mark = F.coalesce(F.col(f"`{text}`").rlike("<[PSM]>"), F.lit(False))
    stored = store_texts(docs.withColumn(marked, holds_mark), text, "output")
    one, two, three, four = _draws(doc_id, seed)
    size = F.coalesce(F.array_max("output.ends"), F.lit(0))
    plain = (size == 0) | F.col(marked) | (three % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(four % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(
        PREFIX_FIRST)
    cuts = [F.when(~plain, pick(one % (size + 1), two % (size + 1))) for pick in (F.least, F.greatest)]
    kept = [F.col(f"`{c}`") for c in stored.columns if c not in (marked, "output")]
    rows = stored.select(*kept, size.alias("n_units"), form.alias("form"),
                         cuts[0].alias("prefix_chars"), (cuts[1] - cuts[0]).alias("middle_chars"),
                         "output")
    schema = StructType(rows.schema.fields[:-1]).add("output", FRAMES)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            forms, prefixes, middles = (c.to_pylist() for c in batch.columns[-4:-1])
            texts = (_arranged(t, f, p, None if p is None else p + m) for t, f, p, m in
                     zip(frame_column(batch.columns[-1]), forms, prefixes, middles))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], arrow_frames(texts)], schema.names)

    return rows.mapInArrow(arrange, schema)


def restore_texts(docs: DataFrame, output: str = "output", form: str = "form",
                  text: str = "restored") -> DataFrame:
    """Add the original texts, as frames, rebuilt from nothing but output and form."""
    docs = without(docs, (text,))
    at, kind = docs.columns.index(output), docs.columns.index(form)
    schema = StructType(docs.schema.fields[:]).add(text, FRAMES)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = map(restored, frame_column(batch.column(at)), batch.column(kind).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, arrow_frames(texts)], schema.names)

    return docs.mapInArrow(restore, schema)

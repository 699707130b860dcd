"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter trigrams in order. A
document gets the language whose profile puts the document's own most frequent
trigrams closest to the places they have in the document (the out-of-place
distance). Words are padded with a mark at both ends, so one- and two-letter
words count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.common import without

UNKNOWN = "und"
PROFILE_LENGTH = 300
CHARACTERS_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    if counts is None:
        return keys[first], np.diff(np.r_[first, len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of a text, as 63-bit numbers, and their counts."""
    parts = []
    text = (text or "").lower()
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        piece = text[max(0, start - 1):start + CHARACTERS_AT_ONCE + 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.int64)
        # The piece carries one neighbour on each side; text ends count as marks.
        if start == 0:
            codes = np.r_[0, codes]
        if start + CHARACTERS_AT_ONCE >= len(text):
            codes = np.r_[codes, 0]
        middle = codes[1:-1] > 0
        parts.append(_summed(((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:])[middle]))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                      length: int = PROFILE_LENGTH) -> DataFrame:
    """``lang, gram, place``: each language's ``length`` most frequent trigrams.

    Every labelled text counts in full. Rows with a null text or language are
    left out; ties go to the smaller trigram number. Each task sums its own
    texts first, so the shuffle carries a row per language and trigram and task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}

        def settle(name: str) -> None:
            sums[name] = [_summed(np.concatenate([p[0] for p in sums[name]]),
                                  np.concatenate([p[1] for p in sums[name]]))]

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = sums.setdefault(name, [])
                parts.append(trigram_counts(value.as_py()))
                if len(parts) == 500:
                    settle(name)
        for name in sums:
            settle(name)
            grams, counts = sums[name][0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                 pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = (rows.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # A limit on the plain row number lets each task drop what can't be among the first.
    row = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return (counts.withColumn("place", row).where(F.col("place") <= length)
            .withColumn("place", F.col("place") - 1).drop("n"))


class _Profiles:
    """Places of all profile trigrams, a column for each language."""

    def __init__(self, rows: list, length: int):
        self.languages = sorted({r["lang"] for r in rows})
        self.length = length
        self.grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
        self.places = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        column = {name: i for i, name in enumerate(self.languages)}
        at = np.searchsorted(self.grams, [r["gram"] for r in rows])
        for i, r in zip(at, rows):
            self.places[i, column[r["lang"]]] = r["place"]

    def classify(self, text: str | None) -> tuple[str, float]:
        grams, counts = trigram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.length]]
        at = np.searchsorted(self.grams, top)
        found = at < len(self.grams)
        found[found] = self.grams[at[found]] == top[found]
        places = self.places[np.where(found, at, len(self.grams))]
        own = np.arange(len(top))[:, None]
        out = np.where(places < 0, self.length, np.abs(places - own)).sum(axis=0)
        best = int(out.argmin())
        return self.languages[best], 1.0 - float(out[best]) / (self.length * len(top))


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text",
                      length: int = PROFILE_LENGTH, lang_out: str = "lang_pred",
                      score_out: str = "score") -> DataFrame:
    """Add the predicted language and a score from 0 (unlike it) to 1 to every row.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when there are no profiles. Languages at equal distance: the first by
    name. Columns of ``docs`` named like the outputs are replaced. The profiles
    hold ``length`` rows for each language, whatever the size of the corpus.
    """
    known = _Profiles(profiles.collect(), length)
    docs = without(docs, (lang_out, score_out))
    at, names = docs.columns.index(text), [*docs.columns, lang_out, score_out]
    schema = StructType(docs.schema.fields[:]).add(lang_out, "string").add(score_out, "double")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.classify(value.as_py()) for value in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names)

    return docs.mapInArrow(classify, schema)

"""Clusters of texts that share most of their word shingles, by MinHash.

For each of ``BANDS * ROWS`` hash functions a text keeps the least hash of its shingles. Two
texts agree on one such value as often as their shingles overlap, so texts with four fifths
in common agree on all values of some band in 997 of 1,000 cases. Texts that agree on a band
are linked, and linked texts are a cluster. Less similar texts are linked now and then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import byte_texts, stored
from ledgerline.llm.components import connected

SHINGLE_WORDS = 5
BANDS = 32
ROWS = 8
SHINGLES_AT_ONCE = 1024
_DRAW = np.random.default_rng(11)
_TIMES = _DRAW.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _DRAW.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)


def band_keys(text: bytes | None) -> list[int]:
    """A signed 64-bit key for each band; none for a text without words. A-Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        shingles = (shingles ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(32)
    short = np.unique(shingles.astype(np.uint32))
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), SHINGLES_AT_ONCE):
        np.minimum(least, (short[a:a + SHINGLES_AT_ONCE] * _TIMES + _PLUS).min(axis=1), out=least)
    bands = least.reshape(BANDS, ROWS)
    return [xxhash.xxh64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(bands)]


def similar_clusters(docs: DataFrame, key: Column, text: str = "text") -> DataFrame:
    """``key, cluster`` (longs) for every row whose text has words."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [band_keys(t) for t in byte_texts(batch.column(1))]
            nodes = [xxhash.xxh64_intdigest(np.array(b, np.int64).tobytes()) - (1 << 63)
                     if b else None for b in bands]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["key", "node", "bands"])

    rows = stored(docs.select(key.alias("key"), F.col(text).alias("text")).mapInArrow(
        signed, "key long, node long, bands array<long>").where("node is not null"), "signatures")
    # Equal signatures are one node, so exact copies make no links.
    banded = rows.select("node", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("band", "first"))
    links = banded.join(shared, "band").where("node <> first").select("node", "first").distinct()
    roots = connected(links).withColumnRenamed("node", "linked")
    return rows.join(roots, F.col("node") == F.col("linked"), "left").select(
        "key", F.coalesce("root", "node").alias("cluster"))

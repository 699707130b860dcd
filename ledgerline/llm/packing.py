"""Best-fit packing of documents into training sequences.

Documents go, longest first, into the sequence with the least room that still
holds them. A sequence takes few documents of a source, and one of a cluster of near
duplicates: each open sequence carries a bitmap of what it can't take again, and the
search goes on to roomier sequences until one is compatible. It skips whole blocks of
sequences that all have the same objection.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import and_
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import word_count
from ledgerline.llm.minhash import similar_clusters

WORDS_PER_SHARD = 2_000_000
BLOCK_BINS = 256
SEPARATOR = "\n\n"
SCHEMA = ("bin_id long, n_words long, doc_ids array<long>, first_words array<long>, "
          "lengths array<long>, text string")


class OpenBins:
    """Bins by room left, then number, in blocks that know marks common to all their bins."""

    def __init__(self, held: list[int]):
        self.held = held
        self.blocks: list[list[tuple[int, int]]] = [[]]
        self.common = [-1]

    def take(self, size: int, mark: int) -> tuple[int, int] | None:
        """Remove and return the first bin with enough room and none of the marks."""
        least = (size, -1)
        first = max(0, bisect_left(self.blocks, [least]) - 1)
        for at in range(first, len(self.blocks)):
            if self.common[at] & mark:
                continue
            block = self.blocks[at]
            start = bisect_left(block, least)
            for i in range(start, len(block)):
                if not self.held[block[i][1]] & mark:
                    found = block.pop(i)
                    if not block and len(self.blocks) > 1:
                        del self.blocks[at], self.common[at]
                    return found
            if start == 0 and block:
                # Bins taken away may have been the only ones without these marks.
                self.common[at] = reduce(and_, (self.held[number] for _, number in block))
        return None

    def add(self, room: int, number: int) -> None:
        at = max(0, bisect_right(self.blocks, [(room, number)]) - 1)
        block = self.blocks[at]
        insort(block, (room, number))
        self.common[at] &= self.held[number]
        if len(block) > BLOCK_BINS:
            self.blocks[at:at + 1] = [block[:BLOCK_BINS // 2], block[BLOCK_BINS // 2:]]
            self.common[at:at + 1] = [self.common[at]] * 2


def best_fit(sizes: list[int], marks: list[int], capacity: int,
             limits: Mapping[int, int] = MappingProxyType({})) -> list[list[int]]:
    """Bins of item numbers; items are taken in the order given.

    ``marks`` are bitmaps; two items with a common bit never share a bin, but for bits in
    ``limits``, of which a bin takes as many items as stated.
    """
    bins: list[list[int]] = []
    held: list[int] = []
    counts: Counter = Counter()
    still_open = OpenBins(held)
    for item, (size, mark) in enumerate(zip(sizes, marks)):
        left, number = still_open.take(size, mark) or (capacity, len(bins))
        if number == len(bins):
            bins.append([])
            held.append(0)
        bins[number].append(item)
        for bit, limit in limits.items():
            if mark & bit:
                counts[number, bit] += 1
                if counts[number, bit] < limit:
                    mark &= ~bit
        held[number] |= mark
        if left > size:
            still_open.add(left - size, number)
    return bins


def _bits(values: list) -> list[int]:
    """A bit for each value that occurs more than once; null conflicts with nothing."""
    places: dict = {}
    for value, n in Counter(values).items():
        if n > 1 and value is not None:
            places[value] = len(places)
    return [1 << places[v] if v in places else 0 for v in values]


def _source_limits(sources: list[int], words: int, capacity: int, per_source: int | None
                   ) -> dict[int, int]:
    """How many pieces of each source, by its bit, a sequence may hold if more than one."""
    counts = Counter(sources)
    del counts[0]
    if per_source is None:
        limits = {bit: len(sources) if 2 * n > len(sources) else -(-capacity * n // max(1, words))
                  for bit, n in counts.items()}
    else:
        limits = dict.fromkeys(counts, per_source)
    return {bit: limit for bit, limit in limits.items() if limit > 1}


def _pack_shard(capacity: int, per_source: int | None):
    def pack(table: pa.Table, clusters: pa.Table) -> pa.Table:
        cluster_of = dict(zip(clusters["key"].to_pylist(), clusters["cluster"].to_pylist()))
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        shard = table["shard"][0].as_py()
        pieces = []  # size, document, first word, text, source, cluster
        for doc, source, text, key in zip(*(table[c].to_pylist() for c in
                                            ("doc_id", "source", "text", "key"))):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            cluster = cluster_of.get(key)
            for start in range(0, len(words), capacity):
                part = words[start:start + capacity]
                whole = text if len(words) <= capacity else b" ".join(part).decode(
                    "utf-8", "surrogatepass")
                pieces.append((len(part), doc, start, whole, source, cluster))
        pieces.sort(key=lambda p: -p[0])
        sources, clusters = (_bits([p[i] for p in pieces]) for i in (4, 5))
        shift = max(sources, default=0).bit_length()
        bins = best_fit([p[0] for p in pieces],
                        [s | c << shift for s, c in zip(sources, clusters)], capacity,
                        _source_limits(sources, sum(p[0] for p in pieces), capacity, per_source))
        held = [[pieces[i] for i in b] for b in bins]
        return pa.Table.from_arrays([
            pa.array([shard << 32 | i for i in range(len(bins))], pa.int64()),
            pa.array([sum(p[0] for p in b) for b in held], pa.int64()),
            *(pa.array([[p[i] for p in b] for b in held], pa.list_(pa.int64())) for i in (1, 2, 0)),
            pa.array([SEPARATOR.join(p[3] for p in b) for b in held], pa.string()),
        ], ["bin_id", "n_words", "doc_ids", "first_words", "lengths", "text"])
    return pack


def pack_documents(docs: DataFrame, capacity: int = 1024, doc_id: str = "doc_id",
                   text: str = "text", source: str = "source", per_source: int | None = None
                   ) -> DataFrame:
    """One row per training sequence of at most ``capacity`` words.

    ``doc_ids``, ``first_words`` and ``lengths`` say which words of which
    documents the sequence holds, in order. A document longer than ``capacity``
    is cut into pieces; its words are then joined by single spaces. Texts without
    words (null too) fill no sequence. Null sources don't conflict. Texts with
    about four fifths of their five-word shingles in common are near duplicates.

    A sequence holds at most ``per_source`` documents of a source. By default that is one,
    or for a frequent source its share of an average sequence's documents, rounded up; a
    source with over half of all documents can't be spread out and has no limit.

    Documents are dealt by a hash of their id and text over shards of about two
    million words, so copies, a hot source and long documents spread evenly, and a
    shard's memory does not depend on the size of the corpus.
    """
    words = docs.agg(F.sum(word_count(text))).first()[0] or 0
    shards = 1 + words // WORDS_PER_SHARD
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    shard = F.pmod("key", F.lit(shards)).alias("shard")
    clusters = similar_clusters(rows, F.col("key")).select("key", "cluster", shard).distinct()
    return (rows.select("*", shard).groupBy("shard").cogroup(clusters.groupBy("shard"))
            .applyInArrow(_pack_shard(capacity, per_source), SCHEMA))

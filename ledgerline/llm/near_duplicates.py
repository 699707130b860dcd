"""Near-duplicate documents by SimHash and a binary-trie self-join.

Equal fingerprints collapse first, so a thousand copies of a page are one
value. To find values within ``max_bits`` bits, the 64 bits are cut into
``max_bits + 2`` blocks: two values that close agree on at least two blocks.
Each value goes once to every pair of blocks, keyed by its bits there. Within a
task the values form a binary trie (a sorted array, where a node is a range).
Pairs of nodes descend together, add up differing bits and are dropped when
the sum exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import byte_texts, stored
from ledgerline.llm.components import connected

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 19


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased. Repeated shingles count each time. A text with fewer
    words than a shingle is one shingle; one without words is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1).tolist()
    ends = ends.tolist()[min(shingle_words, len(words)) - 1:]
    ones, total, digest = np.zeros(64, np.int64), len(ends), xxhash.xxh64_intdigest
    for at in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])],
                          "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a long) for every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t, shingle_words) for t in byte_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _middle(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the values of each range begin to have ``bit`` set."""
    at = np.uint64(bit)
    border = ((values[low] >> at) | np.uint64(1)) << at
    return np.clip(np.searchsorted(values, border), low, high)


def trie_pairs(values: np.ndarray, shared_bits: int, max_bits: int
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that agree on the top bits and differ in at most ``max_bits``.

    ``values`` are sorted and distinct. A node is a range of them; a frame of
    node pairs that grows too large is cut in two and finished in turn.
    """
    top = values >> np.uint64(64 - shared_bits)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], len(values)]
    wide = ends - starts > 1
    nodes = np.stack([starts[wide], ends[wide], starts[wide], ends[wide],
                      np.zeros(wide.sum(), np.int64)])
    todo = [(63 - shared_bits, nodes)]
    while todo:
        bit, (a0, a2, b0, b2, cost) = todo.pop()
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        left, right = a0[single], b0[single]
        near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
        if near.any():
            yield left[near], right[near]
        a0, a2, b0, b2, cost = (x[~single] for x in (a0, a2, b0, b2, cost))
        if not len(a0) or bit < 0:
            continue
        a1, b1 = _middle(values, a0, a2, bit), _middle(values, b0, b2, bit)
        other = a0 != b0
        frames = [np.stack([a0, a1, b0, b1, cost]), np.stack([a1, a2, b1, b2, cost]),
                  np.stack([a0, a1, b1, b2, cost + 1]),
                  np.stack([a1, a2, b0, b1, cost + 1])[:, other]]
        below = np.concatenate(frames, axis=1)
        below = below[:, (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)]
        for part in np.array_split(below, -(-below.shape[1] // PAIRS_AT_ONCE) or 1, axis=1):
            todo.append((bit - 1, part))


def _forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """As few of the pairs as join the same positions."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    kept = []
    for left, right in pairs:
        for a, b in zip(left.tolist(), right.tolist()):
            if (i := root(a)) != (j := root(b)):
                above[max(i, j)] = min(i, j)
                kept.append((a, b))
    return kept


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all distinct longs within ``max_bits`` bits of each other.

    Pairs that other links already join within a task are left out, so links
    stay fewer than values however dense a neighbourhood is.
    """
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = list(zip(cuts, cuts[1:]))
    orders = []  # for each pair of blocks: their bits first, then the others
    for pair in combinations(range(len(blocks)), 2):
        order = [*pair, *(i for i in range(len(blocks)) if i not in pair)]
        orders.append(([blocks[i] for i in order],
                       sum(blocks[i][1] - blocks[i][0] for i in pair)))
    column = F.col(values.columns[0])

    def bits(low: int, high: int):
        return F.shiftrightunsigned(column, low).bitwiseAND(F.lit((1 << (high - low)) - 1))

    keyed = values.select(column.alias("value"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.xxhash64(F.lit(i), *[bits(*b) for b in order[:2]])
                 .alias("key")) for i, (order, _) in enumerate(orders)])).alias("to"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        for i, (order, shared) in enumerate(orders):
            own = [v[p == i] for v, p in parts]
            own = np.concatenate(own).view(np.uint64) if own else np.zeros(0, np.uint64)
            if len(own) < 2:
                continue
            turned = np.zeros(len(own), np.uint64)
            for low, high in order:
                width = np.uint64(high - low)
                turned = (turned << width) | ((own >> np.uint64(low))
                                              & np.uint64((1 << (high - low)) - 1))
            at = np.argsort(turned)
            links = _forest(trie_pairs(turned[at], shared, max_bits))
            if links:
                ends = own[at[np.array(links)]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return (keyed.select("value", "to.pair", "to.key").repartition("key").drop("key")
            .mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. Texts without words (null too) share fingerprint 0. Repeated rows
    give repeated results; a null id never names a component that has another.
    """
    hashed = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    groups = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(near_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

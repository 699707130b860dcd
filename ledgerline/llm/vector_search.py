"""Exact search for the largest inner products with ball trees.

Candidates are searched in shards. A shard's vectors are halved again and again
along their widest dimension; every part has a centre and a radius, which bound its
inner product with a query from above. Queries descend only into parts that can
still beat their current k-th score, and visit leaves from the highest bound on.
The k-th scores pass from shard to shard within a task, and a first shard gives
all tasks a start. Queries come in blocks of a fixed size against all candidates;
a block's results are stored before the next block starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.session import new_run_dir

SHARD_ROWS = 8192
LEAF_ROWS = 128
QUERIES_PER_BLOCK = 4096
NONE = -(1 << 62)
#: Sums of whole numbers up to this size are exact in floating point.
EXACT = float(1 << 53)


class BallTree:
    """Nodes of a shard: ``low``/``high`` row ranges, ``centre``, ``radius``, two children."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.low, self.high, self.centre, self.radius, self.child = [], [], [], [], []
        todo = [(0, len(vectors))]
        while todo:
            below = []
            for low, high in todo:
                own = vectors[self.order[low:high]]
                centre = own.mean(axis=0)
                self.low.append(low)
                self.high.append(high)
                self.centre.append(centre)
                self.radius.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
                if high - low > LEAF_ROWS:
                    widest = int(np.ptp(own, axis=0).argmax())
                    middle = (high - low) // 2
                    self.order[low:high] = self.order[low:high][
                        np.argpartition(own[:, widest], middle)]
                    self.child.append(1)
                    below += [(low, low + middle), (low + middle, high)]
                else:
                    self.child.append(-1)
            todo = below
        self.centre, self.radius, self.child = map(np.array, (self.centre, self.radius, self.child))
        # Nodes stand level by level, so children follow in the order of their parents.
        self.child[self.child >= 0] = 1 + 2 * np.arange((self.child >= 0).sum())


class TopK:
    """The best ``k`` scores and ids of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
        self.queries, self.ids, self.floor = queries, ids, floor.copy()
        self.norms = np.sqrt((queries ** 2).sum(axis=1))
        self.scores = np.full((len(queries), k), NONE, np.int64)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        queries = self.queries[rows]
        if self.norms[rows].max() * np.sqrt((vectors ** 2).sum(axis=1).max()) < EXACT:
            scores = np.rint(queries @ vectors.T).astype(np.int64)
        else:
            scores = queries.astype(np.int64) @ vectors.T.astype(np.int64)
        scores[ids[None, :] == self.ids[rows][:, None]] = NONE
        every = np.concatenate([self.scores[rows], scores], axis=1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, scores.shape)], axis=1)
        best = np.lexsort((found, -every), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(every, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])

    def search(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Add one shard by branch and bound."""
        tree = BallTree(vectors)
        # Bounds allow for rounding, which grows with the vectors.
        reach = np.sqrt((tree.centre ** 2).sum(axis=1)) + tree.radius
        rows, nodes = np.arange(len(self.queries)), np.zeros(len(self.queries), np.int64)
        leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(rows):
            bound = (np.einsum("ij,ij->i", self.queries[rows], tree.centre[nodes])
                     + self.norms[rows] * (tree.radius[nodes] + 1e-9 * reach[nodes]) + 1)
            able = bound >= self.floor[rows]
            rows, nodes, bound = rows[able], nodes[able], bound[able]
            leaf = tree.child[nodes] < 0
            leaves.append((rows[leaf], nodes[leaf], bound[leaf]))
            rows, nodes = rows[~leaf], tree.child[nodes[~leaf]]
            rows, nodes = np.r_[rows, rows], np.r_[nodes, nodes + 1]
        rows, nodes, bound = map(np.concatenate, zip(*leaves))
        order = np.lexsort((-bound, rows))
        rows, nodes, bound = rows[order], nodes[order], bound[order]
        turn = np.arange(len(rows)) - np.searchsorted(rows, rows)
        for t in range(int(turn.max(initial=-1)) + 1):
            now = np.flatnonzero(turn == t)
            now = now[bound[now] >= self.floor[rows[now]]]
            if not len(now):
                break  # later leaves have lower bounds
            for node in np.unique(nodes[now]):
                own = tree.order[tree.low[node]:tree.high[node]]
                self.offer(rows[now[nodes[now] == node]], vectors[own], ids[own])


def _search(queries: np.ndarray, query_ids: np.ndarray, k: int, floor: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, waiting, rows = TopK(queries, query_ids, k, floor), [], 0

        def settle() -> None:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting))
            for start in range(0, len(ids), SHARD_ROWS):
                top.search(vectors[start:start + SHARD_ROWS], ids[start:start + SHARD_ROWS])

        for batch in batches:
            if len(batch):
                flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
                waiting.append((batch.column(0).to_numpy(),
                                flat.astype(np.float64).reshape(len(batch), -1)))
                rows += len(batch)
            if rows >= SHARD_ROWS:
                settle()
                waiting, rows = [], 0
        if waiting:
            settle()
        query, place = np.nonzero(top.scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (query_ids[query], top.found[query, place],
                                   top.scores[query, place])], ["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, is_query, k: int = 10, scale: float = 1024.0,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products.

    Components are first turned into ``floor(scale * x)``. ``is_query`` is a
    condition on ``vectors``; a query meets every row but those with its own id, all
    of them if there are fewer than ``k``. Ties go to the smaller id. Null ids, null
    or empty vectors, and vectors with null or non-finite components take no part;
    vectors of different lengths are not compared.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & sound)
            .select(F.col(vec_id).cast("long").alias("id"), whole.alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"), F.size(vector).alias("length")))
    rows = stored(rows, "vectors")
    schema, result = "query_id long, vec_id long, score long", "query_id long, rank int, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = new_run_dir(vectors.sparkSession, "nearest")
    vectors.sparkSession.createDataFrame([], result).write.parquet(path)
    for length, count in rows.where("asks").groupBy("length").count().orderBy("length").collect():
        same = rows.where(F.col("length") == length)
        blocks = -(-count // QUERIES_PER_BLOCK)
        for block in range(blocks):
            asked = same.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
            asked = sorted(asked.select("id", "vector").distinct().collect())
            if not asked:
                continue
            ids = np.array([r["id"] for r in asked])
            queries = np.array([r["vector"] for r in asked], np.float64)
            floor = np.full(len(ids), NONE)
            first = same.select("id", "vector").limit(SHARD_ROWS).mapInArrow(
                _search(queries, ids, k, floor), schema)
            starts = dict(first.groupBy("query_id").agg(
                F.when(F.count("*") >= k, F.min("score")).otherwise(NONE)).collect())
            floor = np.array([starts.get(i, NONE) for i in ids.tolist()])
            found = same.select("id", "vector").mapInArrow(_search(queries, ids, k, floor), schema)
            (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
             .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
    return vectors.sparkSession.read.schema(result).parquet(path)

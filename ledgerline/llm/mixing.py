"""Mixing sources to target weights by balanced (cube) sampling.

Each source gets a target number of words. A source that must grow or shrink
by a factor r gives every document floor(r) copies and draws the remaining
fraction by the cube method. A document's inclusion probability starts at that
fraction. Three undecided documents at a time move along the one direction that
leaves both the expected number of documents and of words unchanged, until one of
them reaches 0 or 1. At most two documents of a group stay undecided; those of
all groups of a source meet in a second pass, and the last two are decided so
that the words come closest to the target.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, word_count

DOCUMENTS_PER_GROUP = 20_000
NEAR = 1e-9


def source_targets(totals: DataFrame, weights: tuple[float, ...], growth: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``.

    Weights repeat over the sources in code-point order, null last. Targets
    share the total of all sizes by weight; none exceeds ``growth`` times its
    source's size, and what is over goes to the others by weight. Sources are
    served in order of the share at which they reach their limit, which settles
    all rounds of resharing at once. One row per source passes through a single
    sorted task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"),
                              F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ranked = (totals.withColumn("weight", weight)
              .withColumn("limit", F.lit(float(growth)) * F.col("source_size"))
              .withColumn("all_size", F.sum("source_size").over(everything))
              .withColumn("left", F.col("all_size")
                          - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("share", F.col("left") / F.sum("weight").over(onward))
              .withColumn("full", F.col("share") * F.col("weight") >= F.col("limit")))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("limit")).otherwise(
        (F.col("all_size") - taken) * F.col("weight") / free)
    return ranked.select("source", "source_size", target.alias("target"))


def _flight(chances: list[float], sizes: list[int], seed: str) -> None:
    """Move ``chances`` to 0 or 1 in place, leaving at most two undecided."""
    draw = random.Random(seed).random
    open_units: list[int] = []
    for unit in range(len(chances)):
        if not NEAR < chances[unit] < 1 - NEAR:
            chances[unit] = float(round(chances[unit]))
            continue
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = open_units
        # The direction that keeps the sum of chances and of chance times size.
        step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(step):
            step = (1, -1, 0)
        ahead = min((1 - chances[u] if s > 0 else chances[u]) / abs(s)
                    for u, s in zip(open_units, step) if s)
        back = min((chances[u] if s > 0 else 1 - chances[u]) / abs(s)
                   for u, s in zip(open_units, step) if s)
        move = ahead if draw() * (ahead + back) < back else -back
        for u, s in zip(open_units, step):
            chances[u] += move * s
        still = [u for u in open_units if NEAR < chances[u] < 1 - NEAR]
        for u in open_units:
            if u not in still:
                chances[u] = float(round(chances[u]))
        open_units = still


def _land(chances: list[float], sizes: list[int]) -> None:
    """Decide the last two units: the choice whose words come closest to what is expected."""
    rest = [u for u, p in enumerate(chances) if NEAR < p < 1 - NEAR]
    expected = sum(chances[u] * sizes[u] for u in rest)
    options = [[i >> k & 1 for k in range(len(rest))] for i in range(1 << len(rest))]
    best = min(options, key=lambda o: (abs(sum(x * sizes[u] for x, u in zip(o, rest)) - expected),
                                       abs(sum(o) - sum(chances[u] for u in rest))))
    for u, x in zip(rest, best):
        chances[u] = float(x)


def _sampled(seed: int, last: bool):
    def sample(table: pa.Table) -> pa.Table:
        # Large documents first: those left undecided at the end are then small.
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"),
                               ("chance", "ascending")])
        chances, sizes = table["chance"].to_pylist(), table["size"].to_pylist()
        name = table["source"][0].as_py()
        _flight(chances, sizes, f"{seed} {last} {table['bucket'][0]} {name!r}")
        if last:
            _land(chances, sizes)
        at = table.schema.get_field_index("chance")
        return table.set_column(at, "chance", pa.array(chances, pa.float64()))
    return sample


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), growth: float = 3.0,
                seed: int = 0, doc_id: str = "doc_id", source: str = "source",
                size: Column | None = None) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document: 0 to ``growth`` times.
    ``size`` defaults to the number of words in ``text``. Null sources form one
    source; documents of size 0 are drawn like others. The draw depends only on
    the rows and ``seed``, not on partitions or order, so reruns agree; repeated
    rows are drawn one by one. A large source is drawn in groups of about
    20,000 documents.
    """
    size = word_count("text") if size is None else size
    sized = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                               F.col(source).alias("source"), size.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("documents"))
    groups = 1 + sized.count() // DOCUMENTS_PER_GROUP
    targets = source_targets(totals.drop("documents"), weights, growth)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.floor(ratio + NEAR)
    rows = (sized.withColumnRenamed("source", "name")
            .join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("name")
            .withColumn("whole", whole).withColumn("chance", F.greatest(ratio - whole, F.lit(0.0)))
            .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
            .select("doc_id", "source", "size", "source_size", "target", "whole", "chance",
                    "bucket"))
    first = stored(rows.groupBy("source", "bucket").applyInArrow(_sampled(seed, False),
                                                                  rows.schema), "draws")
    undecided = F.col("chance").between(NEAR, 1 - NEAR)
    second = first.where(undecided).groupBy("source").applyInArrow(_sampled(seed, True),
                                                                   rows.schema)
    return first.where(~undecided).union(second).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.round("chance")).cast("int").alias("copies"))

"""Hard negatives for contrastive training: near misses of each anchor's positives.

Anchors are compared with all rows in blocks. The anchors of a block form a
spanning tree of short edges. Along an edge of length d the inner product with a
vector c changes by at most d * |c|, so the score at the parent bounds the score
at the child, and only candidates whose bounds reach the window that is searched
are scored. Everything else keeps its bounds for the anchors further down.

A first scan finds each anchor's best positives, a second one the negatives in
the window that each positive's score sets. Every task keeps the best few of its
own rows, so what is shuffled does not depend on the size of a label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import written
from estatelens.sources.scratch import run_folder

BLOCK_ANCHORS = 4096  # anchors that one scan compares with all rows; they and their positives are broadcast
TASK_ROWS = 100_000
CHUNK_ROWS = 4096
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class AnchorTree:
    """Minimum spanning tree of a block of anchors, in an order that visits parents first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        count, squares = len(ids), np.einsum("nd,nd->n", vectors, vectors)
        self.parent, self.edge = np.full(count, -1), np.zeros(count)
        joined, near, added = np.zeros(count, bool), np.full(count, np.inf), []
        for _ in range(count):
            new = int(np.where(joined, np.inf, near).argmin()) if added else 0
            joined[new] = True
            added.append(new)
            gap = np.maximum(squares + squares[new] - 2 * (vectors @ vectors[new]), 0)
            closer = ~joined & (gap < near)
            near[closer], self.parent[closer] = gap[closer], new
        self.edge = np.where(self.parent >= 0, np.sqrt(np.where(np.isfinite(near), near, 0)), 0) * (1 + 1e-9)
        size, children = np.ones(count, np.int64), [[] for _ in range(count)]
        for a in reversed(added):
            if self.parent[a] >= 0:
                size[self.parent[a]] += size[a]
                children[self.parent[a]].append(a)
        # The largest subtree comes last, so few anchors wait with their bounds for another child.
        self.order, self.last, waiting = [], np.full(count, -1), [0]
        while waiting:
            a = waiting.pop()
            self.order.append(a)
            below = sorted(children[a], key=lambda c: -size[c])
            self.last[a] = below[0] if below else -1
            waiting += below

    def scores(self, x: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the rows of ``x`` that ``wanted`` admits by their bounds, and their exact scores."""
        length, bounds = np.linalg.norm(x, axis=1) * (1 + 1e-9), {}
        for a in self.order:
            parent = self.parent[a]
            if parent < 0:
                low, high = np.full(len(x), -np.inf), np.full(len(x), np.inf)
            else:
                reach = self.edge[a] * length
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                if self.last[parent] == a:
                    del bounds[parent]
            rows = np.flatnonzero(wanted(a, low, high))
            exact = (x @ self.vectors[a])[rows] if 4 * len(rows) > len(x) else x[rows] @ self.vectors[a]
            low[rows] = high[rows] = exact
            if self.last[a] >= 0:
                bounds[a] = low, high
            yield a, rows, exact


class Best:
    """The rows with the highest scores seen so far; of equal scores those with the smaller ids."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.empty(0), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """A score below this one changes nothing."""
        return self.scores[-1] if len(self.scores) == self.most else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        if len(scores) > self.most:
            good = scores >= np.partition(scores, -self.most)[-self.most]
            scores, ids = scores[good], ids[good]
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


def _vectors(column: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.floor(np.asarray(column.flatten(), np.float64).reshape(len(column), -1) * scale)


def _chunks(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a task's rows, ``CHUNK_ROWS`` at a time or a few more."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK_ROWS:
            table, held, size = pa.Table.from_batches(held), [], 0
            yield np.asarray(table["id"]), np.asarray(table["label"]), _vectors(table["v"], scale)
    if size:
        table = pa.Table.from_batches(held)
        yield np.asarray(table["id"]), np.asarray(table["label"]), _vectors(table["v"], scale)


def _found(rows: list[tuple[int, int | None, int | None, Best]]) -> pa.RecordBatch:
    sizes = [len(best.ids) for *_, best in rows]
    repeated = [pa.array([row[k] for row in rows], pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), sizes)))
                for k in range(3)]
    ids = np.concatenate([np.empty(0, np.int64), *(best.ids for *_, best in rows)])
    scores = np.concatenate([np.empty(0), *(best.scores for *_, best in rows)]).astype(np.int64)
    return pa.RecordBatch.from_arrays([*repeated, pa.array(ids), pa.array(scores)],
                                      ["anchor_id", "positive_id", "positive_score", "other_id", "score"])


def _search_positives(batches: Iterator[pa.RecordBatch], tree: AnchorTree, scale: float, most: int) -> Iterator[pa.RecordBatch]:
    best = [Best(most) for _ in tree.ids]
    for ids, labels, x in _chunks(batches, scale):
        def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (labels == tree.labels[a]) & (ids != tree.ids[a]) & (high >= best[a].least)

        for a, rows, scores in tree.scores(x, wanted):
            best[a].add(scores, ids[rows])
    yield _found([(int(i), None, None, b) for i, b in zip(tree.ids, best)])


def _search_negatives(batches: Iterator[pa.RecordBatch], tree: AnchorTree, positives: dict[int, list[tuple[int, int]]],
                      scale: float, most: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    # Each positive: its id, its score, the lowest and the highest score of its negatives, the best so far.
    searches = [[(p, s, -(-window[0] * s // 100), window[1] * s // 100, Best(most)) for p, s in positives.get(int(i), [])]
                for i in tree.ids]
    for ids, labels, x in _chunks(batches, scale):
        def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            found = np.zeros(len(low), bool)
            for _, _, least, greatest, best in searches[a]:
                if least <= greatest:
                    found |= (high >= max(least, best.least)) & (low <= greatest)
            return found & (labels != tree.labels[a])

        for a, rows, scores in tree.scores(x, wanted):
            for _, _, least, greatest, best in searches[a]:
                inside = (scores >= least) & (scores <= greatest)
                best.add(scores[inside], ids[rows[inside]])
    yield _found([(int(i), p, s, best) for i, own in zip(tree.ids, searches) for p, s, _, _, best in own])


def _top(found: DataFrame, most: int, *keys: str) -> DataFrame:
    """The best rows over all tasks, ranked; each task sends ``most`` rows a key at most."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
         scale: float = 256, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label") -> DataFrame:
    """For each anchor and positive the ``negatives`` best-scoring rows of other labels within the window.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product with the anchor. An anchor's positives are the ``positives`` best other
    rows of its own whole-number label. A negative scores between the two
    percentages of ``window`` of the positive's score, so a positive with a score
    below zero has none. Of equal scores the smaller id comes first.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part, nor do vectors of another length than most or with
    components so large that scores would not be exact. Rows that repeat an id
    are candidates each, but one anchor. Without anchors there are no rows.
    """
    spark = rows.sparkSession
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
              .where("id is not null and label is not null and size(v) > 0").where(finite))
    lengths = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").collect()
    if not lengths:
        return spark.createDataFrame([], RESULT)
    width, largest = lengths[0]["n"], math.sqrt(2**53 / lengths[0]["n"]) - 1
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(lengths[0]["count"] / TASK_ROWS))
    vectors = written(usable.where(F.size("v") == width).where(F.forall("v", lambda x: F.abs(x * F.lit(float(scale))) <= largest))
                      .repartition(tasks, "id"), "vectors")
    anchors = vectors.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    anchors = written(anchors.select("id", "row.*"), "anchors")
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    candidates, path = vectors.drop("is_anchor"), run_folder(spark, "hard-negatives")
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().sort_by("id")
        if not len(own):
            continue
        tree = spark.sparkContext.broadcast(
            AnchorTree(np.asarray(own["id"]), np.asarray(own["label"]), _vectors(own["v"], scale)))
        found = candidates.mapInArrow(lambda batches: _search_positives(batches, tree.value, scale, positives), FOUND)
        best: dict[int, list[tuple[int, int]]] = {}
        for row in _top(found, positives, "anchor_id").collect():  # a few rows for each anchor of the block
            best.setdefault(row.anchor_id, []).append((row.other_id, row.score))
        shared = spark.sparkContext.broadcast(best)
        found = candidates.mapInArrow(
            lambda batches: _search_negatives(batches, tree.value, shared.value, scale, negatives, window), FOUND)
        (_top(found, negatives, "anchor_id", "positive_id")
         .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.schema(RESULT).parquet(path) if blocks else spark.createDataFrame([], RESULT)

"""Random forests of full depth for large tables.

The values of each feature fall into a few bins, as in ``pyspark.ml``, and rows
with equal bins form a *cell*. No tree can tell the rows of a cell apart, so a
tree needs only the number of its sampled rows in each cell and the sum of their
labels. Spark draws every tree's bootstrap sample among all rows and adds it up by
cell; then the trees grow side by side in tasks, each
within one. The number of cells is bounded by
the bins, however many rows there are. Trees stay in a table and never pass through
the driver.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial, prod

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.sources.scratch import run_folder

# Rows sampled at once in a task.
CHUNK = 250_000
# Labels and estimates are rounded to this fraction. Their sums are then exact, so neither the order
# of rows nor their partitioning changes a tree.
UNIT = 2.0 ** -20
_POISSON = np.cumsum([np.exp(-1.0) / factorial(k) for k in range(16)])
_SAMPLES = "tree int, cell array<long>, n array<double>, total array<double>"
TREES = "tree int, feature array<int>, cut array<int>, child array<int>, n array<double>, value array<double>, gain array<double>"


def find_cuts(rows: DataFrame, features: list[str], bins: int) -> list[list[float]]:
    """Cut points of each feature: between all its values if they are at most ``bins``, else at quantiles."""
    def values(names: list[str]) -> DataFrame:
        return rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in names]))
                           .alias("v")).select("v.*").distinct()

    distinct = {r["name"]: r["n"] for r in values(features).groupBy("name").agg(F.count("value").alias("n")).collect()}  # a row for each feature
    if not distinct:
        raise ValueError("a forest needs at least one row to learn from")
    cuts = {c: [] for c in features if distinct[c] <= bins}
    seen = values(list(cuts)).where("value is not null").collect() if cuts else []  # at most ``bins`` rows for each feature
    for c in cuts:
        v = sorted(r["value"] for r in seen if r["name"] == c)
        cuts[c] = [(a + b) / 2 for a, b in zip(v, v[1:])]
    many = [c for c in features if c not in cuts]
    if many:
        found = rows.approxQuantile(many, [i / bins for i in range(1, bins)], 0.1 / bins)
        cuts |= {c: sorted(set(q)) for c, q in zip(many, found)}
    return [cuts[c] for c in features]


def cell_column(features: list[str], cuts: list[list[float]]) -> Column:
    """Number of the cell that a row falls into. A missing value counts as the lowest."""
    cell = F.lit(0).cast("long")
    for name, at in zip(features, cuts):
        above = F.size(F.filter(F.array(*map(F.lit, at)), lambda cut: F.col(name) > cut)) if at else F.lit(0)
        cell = cell * (len(at) + 1) + above
    return cell


def bins_of(cells: np.ndarray, widths: list[int]) -> np.ndarray:
    """Bin of each feature for each cell."""
    out = np.empty((len(widths), len(cells)), np.int16)
    for i in reversed(range(len(widths))):
        cells, out[i] = np.divmod(cells, widths[i])
    return out


def _draws(seq: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample; it depends on ``seq``, the tree and the seed alone."""
    x = seq.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 1_000_003 + tree + 1) * 0xD1B54A32D192ED03 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, (x >> np.uint64(11)) * 2.0 ** -53, side="right").astype(float)


def _row(tree: int, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for a tree. Its arrays are handed to Spark as they are, not value by value."""
    columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in arrays.values()]
    return pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), *columns], ["tree", *arrays])


def _sampled(rows: DataFrame, trees: int, seed: int) -> DataFrame:
    """Partial sums of each tree's sample by cell, from rows of ``cell``, ``seq`` and ``label``."""

    def sample(part: pa.Table) -> Iterator[pa.RecordBatch]:
        cells, at = np.unique(part["cell"].to_numpy(), return_inverse=True)
        seq, label = part["seq"].to_numpy(), np.rint(part["label"].to_numpy() / UNIT) * UNIT
        for tree in range(trees):
            drawn = _draws(seq, tree, seed)
            n = np.bincount(at, drawn, len(cells))
            yield _row(tree, {"cell": cells[n > 0], "n": n[n > 0], "total": np.bincount(at, drawn * label, len(cells))[n > 0]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= CHUNK:
                yield from sample(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from sample(pa.Table.from_batches(held))

    return rows.mapInArrow(run, _SAMPLES)


def grow(bins: np.ndarray, n: np.ndarray, total: np.ndarray, widths: list[int], depth: int | None, min_split: int,
         min_leaf: int = 1) -> dict[str, np.ndarray]:
    """Regression tree over cells, one level at a time; the children of a node are ``child`` and ``child + 1``.

    Each split lowers the squared error most, and ``gain`` is by how much. Leaves have no ``feature`` (-1).
    """
    levels, level, first, count = [], 0, 0, 1
    node, column = np.zeros(len(n), np.int64), np.arange(len(n))
    # Few rows have most features of two bins: only the cells in the upper one are listed, for all these features together.
    pairs = np.flatnonzero(np.equal(widths, 2))
    flag, flagged = np.nonzero(bins[pairs] > 0)

    def keep(cells: np.ndarray) -> None:
        """Go on with these cells alone. Their bins stay where they are, in ``column``."""
        nonlocal n, total, node, column, flag, flagged
        if len(cells) == len(n):
            return
        place = np.full(len(n), -1)
        place[cells] = np.arange(len(cells))
        n, total, node, column = n[cells], total[cells], node[cells], column[cells]
        held = np.flatnonzero(place[flagged] >= 0)
        flag, flagged = flag[held], place[flagged[held]]

    while count:
        rows, sums = np.bincount(node, n, count), np.bincount(node, total, count)
        tree = {"feature": np.full(count, -1), "cut": np.zeros(count, int), "child": np.zeros(count, int), "n": rows,
                "value": sums / rows, "gain": np.zeros(count)}
        levels.append(tree)
        # Nodes of a single cell are leaves.
        wide = np.flatnonzero((np.bincount(node, minlength=count) > 1) & (rows >= min_split) & (depth is None or level < depth))
        if not len(wide):
            break
        place = np.full(count, -1)
        place[wide] = np.arange(len(wide))
        keep(np.flatnonzero(place[node] >= 0))
        rows, sums, at = rows[wide], sums[wide], place[node]
        base = sums ** 2 / rows
        best = base + 1e-12 * (1 + base)
        before = rows.cumsum() - rows, sums.cumsum() - sums

        def offer(own: np.ndarray, feature: np.ndarray | int, cut: np.ndarray | int, left: np.ndarray, part: np.ndarray) -> None:
            """Take these cuts for the nodes ``own`` in which they are better than the best so far."""
            right = rows[own] - left
            score = part ** 2 / np.maximum(left, 1) + (sums[own] - part) ** 2 / np.maximum(right, 1)
            better = np.flatnonzero((score > best[own]) & (left >= min_leaf) & (right >= min_leaf))
            np.maximum.at(best, own[better], score[better])
            top = better[score[better] == best[own[better]]][::-1]  # of equal cuts the lowest, written last, stays
            for name, given in (("feature", feature), ("cut", cut)):
                tree[name][wide[own[top]]] = given if isinstance(given, int) else given[top]

        for i in map(int, np.flatnonzero(np.greater(widths, 2))):
            # Only bins that hold rows; the last one of a node leaves nothing to its right.
            key, size = at * widths[i] + bins[i].take(column), len(wide) * widths[i]
            left, part = np.bincount(key, n, size), np.bincount(key, total, size)
            held = np.flatnonzero(left > 0)
            own = held // widths[i]
            offer(own, i, held - own * widths[i], left[held].cumsum() - before[0][own], part[held].cumsum() - before[1][own])
        if len(flagged):
            key, size = at[flagged] * len(pairs) + flag, len(wide) * len(pairs)
            right, part = np.bincount(key, n[flagged], size), np.bincount(key, total[flagged], size)
            held = np.flatnonzero(right > 0)
            own = held // len(pairs)
            offer(own, pairs[held - own * len(pairs)], 0, rows[own] - right[held], sums[own] - part[held])
        tree["gain"][wide] = np.where(tree["feature"][wide] >= 0, best - base, 0.0)
        split = np.flatnonzero(tree["feature"] >= 0)
        first += count
        tree["child"][split] = first + 2 * np.arange(len(split))
        keep(np.flatnonzero(tree["feature"][node] >= 0))
        node = tree["child"][node] - first + (bins.take(tree["feature"][node] * bins.shape[1] + column) > tree["cut"][node])
        level, count = level + 1, 2 * len(split)
    return {name: np.concatenate([tree[name] for tree in levels]) for name in levels[0]}


def walk(tree, bins: np.ndarray, limits: list[tuple[int | None, int]]) -> np.ndarray:
    """Estimate of each cell by ``tree``, for each limit of depth and of the rows a node needs to be split.

    Splits do not depend on these limits, so a tree grown under tighter ones is the upper part of this one.
    """
    # The node that gives the estimate in place of each node: itself, or the one above it at which a limit ends the tree.
    depths = np.array([[-1 if depth is None else depth] for depth, _ in limits])
    splits = np.array([[min_split] for _, min_split in limits])
    giver = np.zeros((len(limits), len(tree["n"])), np.int64)
    level, nodes = 0, np.zeros(1, np.int64)
    while len(nodes := nodes[tree["feature"][nodes] >= 0]):
        ends = (giver[:, nodes] != nodes) | (tree["n"][nodes] < splits) | (depths == level)
        below = tree["child"][nodes]
        for child in (below, below + 1):
            giver[:, child] = np.where(ends, giver[:, nodes], child)
        level, nodes = level + 1, np.concatenate([below, below + 1])

    leaf = np.zeros(bins.shape[1], np.int64)
    cells, node = np.arange(bins.shape[1]), leaf
    while len(cells):
        feature = tree["feature"][node]
        on = np.flatnonzero(feature >= 0)
        cells, node, feature = cells[on], node[on], feature[on]
        node = tree["child"][node] + (bins[feature, cells] > tree["cut"][node])
        leaf[cells] = node
    return tree["value"][giver[:, leaf]]


def estimates(trees: DataFrame, cells: DataFrame, widths: list[int], sizes: list[int],
              limits: list[tuple[int | None, int]]) -> DataFrame:
    """Each distinct ``cell`` with ``estimate``: for each limit, and within it for each size, that of the first so many trees."""
    outputs = [f"e{i}" for i in range(len(limits) * len(sizes))]
    steps = sorted(sizes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = cells = None
        for batch in batches:
            for tree in batch.to_dict("records"):
                if sums is None:
                    cells = tree["cells"]
                    bins, sums = bins_of(cells, widths), np.zeros((len(limits), len(sizes), len(cells)))
                step = bisect(steps, tree["tree"])  # the smallest forest that has this tree
                if step < len(steps):
                    sums[:, step] += walk(tree | {"value": np.rint(tree["value"] / UNIT) * UNIT}, bins, limits)
        if sums is not None:
            sums = sums.cumsum(1)[:, [steps.index(size) for size in sizes]]
            yield pd.DataFrame(dict(zip(outputs, sums.reshape(len(outputs), -1)))).assign(cell=cells)

    # One list of all cells, which the bins bound, goes to every task.
    asked = cells.agg(F.collect_set("cell").alias("cells"))
    tasks = trees.coalesce(trees.sparkSession.sparkContext.defaultParallelism).crossJoin(F.broadcast(asked))
    found = tasks.mapInPandas(run, ", ".join(f"{c} double" for c in outputs) + ", cell long")
    means = [(F.sum(c) / sizes[i % len(sizes)]) for i, c in enumerate(outputs)]
    return found.groupBy("cell").agg(F.array(*means).alias("estimate"))


class ForestRegressor(Estimator):
    """Learns ``label`` from ``features``; rows are told apart by ``seq``. No depth or split size limits the trees unless given.

    Without ``keep`` the trees are not stored but grow when the model is used, for a model that is used once.
    """

    def __init__(self, features: list[str], trees: int, depth: int | None, min_split: int, bins: int, seed: int, keep: bool = True):
        super().__init__()
        self.keep = keep
        self.features, self.trees, self.depth, self.min_split, self.bins, self.seed = features, trees, depth, min_split, bins, seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        cuts = find_cuts(dataset, self.features, self.bins)
        widths, depth, min_split = [len(c) + 1 for c in cuts], self.depth, self.min_split
        if prod(widths) >= 2 ** 63:
            raise ValueError("too many features or bins to number the cells")

        def tree(key: tuple, parts: pa.Table) -> pa.Table:
            cell, n, total = (pc.list_flatten(parts[c]).to_numpy() for c in ("cell", "n", "total"))
            cells, at = np.unique(cell, return_inverse=True)
            grown = grow(bins_of(cells, widths), np.bincount(at, n, len(cells)), np.bincount(at, total, len(cells)), widths, depth, min_split)
            return pa.Table.from_batches([_row(key[0].as_py(), {k: v.astype(np.int32) if v.dtype == int else v for k, v in grown.items()})])

        rows = dataset.select(cell_column(self.features, cuts).alias("cell"), "seq", "label")
        # Rows of a cell come together, so that it is in few partial sums; a very common cell is still spread.
        rows = rows.repartition("cell", F.pmod("seq", F.lit(8)))
        tasks = min(self.trees, 4 * dataset.sparkSession.sparkContext.defaultParallelism)  # a tree grows fast; a task takes a while to start
        trees = _sampled(rows, self.trees, self.seed).repartition(tasks, "tree").groupBy("tree").applyInArrow(tree, TREES)
        if self.keep:
            path = run_folder(dataset.sparkSession, "forest")
            trees.write.parquet(path)
            trees = dataset.sparkSession.read.schema(TREES).parquet(path)
        return ForestModel(trees, self.features, cuts, self.trees)


@dataclass
class Tree:
    """One tree of a model, for looking at it on the driver."""
    nodes: dict
    cuts: list[list[float]]

    def predict(self, features) -> float:
        bins = np.array([[np.searchsorted(cuts, x)] for cuts, x in zip(self.cuts, features)])
        return float(walk(self.nodes, bins, [(None, 0)])[0, 0])


class ForestModel(Model, MLWritable, MLReadable):
    """Fitted forest: a table with a row for each tree."""

    def __init__(self, rows: DataFrame, features: list[str], cuts: list[list[float]], size: int):
        super().__init__()
        self.rows, self.features, self.cuts, self.size = rows, features, cuts, size

    @property
    def trees(self) -> list[Tree]:
        return [Tree({k: np.array(v) for k, v in r.asDict().items()}, self.cuts) for r in self.rows.orderBy("tree").collect()]

    def gains(self) -> np.ndarray:
        """Gain of each tree's splits by feature."""
        gains = (self.rows.select("tree", F.explode(F.arrays_zip("feature", "gain")).alias("s")).where("s.feature >= 0")
                 .groupBy("tree", "s.feature").agg(F.sum("s.gain").alias("gain")).orderBy("tree", "feature").collect())  # a row for each tree and feature
        found = np.zeros((self.size, len(self.features)))
        for tree, feature, gain in gains:
            found[tree, feature] = gain
        return found

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gain of all splits; every tree counts alike."""
        found = self.gains()
        found = (found / np.maximum(found.sum(1, keepdims=True), 1e-300)).sum(0)
        return Vectors.dense(found / max(found.sum(), 1e-300))

    def estimates(self, df: DataFrame, sizes: list[int], limits: list[tuple[int | None, int]]) -> DataFrame:
        """``df`` with ``estimate``, as in :func:`estimates`."""
        placed = df.withColumn("cell", cell_column(self.features, self.cuts))
        found = estimates(self.rows, placed.select("cell"), [len(c) + 1 for c in self.cuts], sizes, limits)
        return placed.join(found, "cell").drop("cell")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.estimates(dataset, [self.size], [(None, 0)]).withColumn("prediction", F.col("estimate")[0]).drop("estimate")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        about = {name: getattr(self.model, name) for name in ("features", "cuts", "size")}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"forest": about})
        self.model.rows.write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def __init__(self, kind: type[ForestModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(self.sparkSession.read.schema(TREES).parquet(f"{path}/trees"), **about["forest"])
        return model._resetUid(about["uid"])

"""Boosted regression trees for large tables.

As for forests, rows with equal feature bins form a cell, and no tree can tell
the rows of a cell apart. All of them also have the same estimate after every
round. So Spark adds the rows up by cell once, and the rounds, each of which
needs the one before, run in one task over the cells. Their number is bounded by
the bins, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.forest import TREES, UNIT, ForestModel, bins_of, cell_column, find_cuts, grow, walk
from estatelens.sources.scratch import run_folder


def boost(bins: np.ndarray, n: np.ndarray, total: np.ndarray, widths: list[int], rounds: int, depth: int, step: float,
          min_leaf: int) -> Iterator[dict[str, np.ndarray]]:
    """Trees whose values add up to the estimate of a cell, from the rows of each cell and the sum of their labels.

    The first tree fits the labels. Each later one fits the gradient of the squared error, twice what is left, and counts by ``step``.
    """
    estimate = np.zeros(len(n))
    for number in range(rounds):
        scale, weight = (2.0, step) if number else (1.0, 1.0)
        tree = grow(bins, n, scale * (total - n * estimate), widths, depth, 2 * min_leaf, min_leaf)
        tree["value"] = np.rint(weight * tree["value"] / UNIT) * UNIT
        estimate += walk(tree, bins, [(None, 0)])[0]
        yield tree


class BoostedRegressor(Estimator):
    """Learns ``label`` from ``features``. Every leaf holds ``min_leaf`` rows at least."""

    def __init__(self, features: list[str], rounds: int, depth: int, step: float, min_leaf: int, bins: int):
        super().__init__()
        self.features, self.rounds, self.depth, self.step, self.min_leaf, self.bins = features, rounds, depth, step, min_leaf, bins

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        cuts = find_cuts(dataset, self.features, self.bins)
        widths, settings = [len(c) + 1 for c in cuts], (self.rounds, self.depth, self.step, self.min_leaf)

        def trees(cells: pd.DataFrame) -> pd.DataFrame:
            cells = cells.sort_values("cell")
            found = boost(bins_of(cells["cell"].to_numpy(), widths), cells["n"].to_numpy(), cells["total"].to_numpy(), widths, *settings)
            return pd.DataFrame([{"tree": number} | tree for number, tree in enumerate(found)])

        # Sums of rounded labels are exact, so the order of rows changes nothing.
        cells = (dataset.groupBy(cell_column(self.features, cuts).alias("cell"))
                 .agg(F.count("label").cast("double").alias("n"), F.sum(F.rint(F.col("label") / UNIT) * UNIT).alias("total")))
        path = run_folder(dataset.sparkSession, "boosted")
        cells.groupBy().applyInPandas(trees, TREES).write.parquet(path)
        return BoostedModel(dataset.sparkSession.read.schema(TREES).parquet(path), self.features, cuts, self.rounds)


class BoostedModel(ForestModel):
    """Fitted trees, whose values add up."""

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gain of all splits."""
        found = self.gains().sum(0)
        return Vectors.dense(found / max(found.sum(), 1e-300))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return super()._transform(dataset).withColumn("prediction", F.col("prediction") * self.size)

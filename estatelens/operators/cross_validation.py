"""Cross-validated least squares: each row is estimated by a fit that never saw it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions whose share of the spread is below this are dependent on the others and get no weight of their own.
DEPENDENT = 1e-10


def cross_products(rows: DataFrame, fold: str, columns: list[Column]) -> dict[int, np.ndarray]:
    """Summed products of every two ``columns`` in each fold. Only these sums reach the driver."""
    k = len(columns)
    crossed = rows.select(fold, F.posexplode(F.array(*columns)).alias("_row", "_factor"), F.array(*columns).alias("_columns"))
    sums = crossed.groupBy(fold, "_row").agg(F.array(*[F.sum(F.col("_factor") * F.col("_columns")[j]) for j in range(k)]).alias("sums"))
    products: dict[int, np.ndarray] = {}
    for row in sums.collect():  # k rows for each fold
        products.setdefault(row[fold], np.zeros((k, k)))[row["_row"]] = row["sums"]
    return products


def held_out_estimates(rows: DataFrame, features: list[str], label: str, fold: str = "fold", out: str = "estimate") -> DataFrame:
    """``rows`` with ``out``: the least-squares fit of ``label`` on ``features`` and an intercept over the
    rows of all other folds. It is null if there are none.

    Cross products add up, so one pass by fold gives the sums of every set of
    folds. Only these sums reach the driver. Columns are scaled first, which
    keeps the sums exact enough. A missing feature counts as its mean.
    """
    names = [*features, label]
    spread = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.avg, F.stddev_pop)]).first()
    centre = {c: spread[f"avg_{c}"] or 0.0 for c in names}
    width = {c: spread[f"stddev_pop_{c}"] or 1.0 for c in names}
    scaled = [F.lit(1.0), *[F.coalesce((F.col(c) - centre[c]) / width[c], F.lit(0.0)) for c in names]]
    products = cross_products(rows, fold, scaled)
    k = len(scaled)
    weights = []
    for held in products:
        others = sum((m for f, m in products.items() if f != held), np.zeros((k, k)))
        if others[0, 0]:
            solution = np.linalg.lstsq(others[:-1, :-1], others[:-1, -1], rcond=DEPENDENT)[0]
            weights.append((held, (solution * width[label]).tolist()))
    fits = rows.sparkSession.createDataFrame(weights, f"{fold} int, _weights array<double>")
    value = sum((F.col("_weights")[i] * scaled[i] for i in range(k - 1)), F.lit(centre[label]))
    return rows.join(F.broadcast(fits), fold, "left").withColumn(out, value).drop("_weights")  # a row for each fold

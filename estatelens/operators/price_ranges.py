"""Price ranges that hold for a stated share of homes, whatever the model's errors look like."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.cross_validation import DEPENDENT, cross_products
from estatelens.operators.quantiles import exact_quantiles

COVERAGE = 0.68
# Stands for a fold that no listing is in: its range is made from all listings, for homes that are not among them.
NEW_HOMES = -1


def _value(features: list[str], weights: str = "weights") -> Column:
    return sum((F.col(weights)[i + 1] * F.col(c) for i, c in enumerate(features)), F.col(weights)[0])


def _fit(products: dict[int, np.ndarray], left_out: set[int], centre: np.ndarray, width: np.ndarray) -> list[float]:
    """Least-squares weights from all folds but those left out, the intercept first; zeros if no fold remains."""
    k = len(centre) + 2
    total = sum((m for f, m in products.items() if f not in left_out), np.zeros((k, k)))
    scaled = np.linalg.lstsq(total[:-1, :-1], total[:-1, -1], rcond=DEPENDENT)[0]
    slopes = scaled[1:] / width
    return [float(scaled[0] - slopes @ centre), *slopes.tolist()]


def fit_ranges(rows: DataFrame, features: list[str], label: str = "label", fold: str = "fold", coverage: float = COVERAGE) -> DataFrame:
    """For each fold, and for new homes, a linear model of ``label`` and the quantiles of its error: ``fold``,
    ``weights``, ``low``, ``middle``, ``high``.

    Nothing of a fold enters its own row. The errors are those of listings that
    the model measured had not seen either, so the share of labels between low and high
    holds for any distribution of errors and any quality of model. Features must not be
    null. A fold has no row if there are no others.
    """
    spread = rows.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    centre = np.array([v or 0.0 for v in spread[::2]])
    width = np.array([v or 1.0 for v in spread[1::2]])
    scaled = [F.lit(1.0), *[(F.col(c) - float(m)) / float(s) for c, m, s in zip(features, centre, width)], F.col(label)]
    products = cross_products(rows, fold, scaled)
    targets = [NEW_HOMES, *sorted(products)]
    spark = rows.sparkSession
    tried = spark.createDataFrame([(own, target, _fit(products, {own, target}, centre, width)) for own in products for target in targets if own != target],
                                  f"{fold} int, target int, weights array<double>")
    errors = rows.join(F.broadcast(tried), fold).select("target", (F.col(label) - _value(features)).alias("error"))  # a row for each two folds
    tail = (1 - coverage) / 2
    quantiles = exact_quantiles(errors, ["target"], "error", [tail, 0.5, 1 - tail], ["low", "middle", "high"])
    models = spark.createDataFrame([(t, _fit(products, {t}, centre, width)) for t in targets], "target int, weights array<double>")
    return models.join(quantiles, "target").select(F.col("target").alias(fold), "weights", "low", "middle", "high")


def apply_ranges(rows: DataFrame, features: list[str], ranges: DataFrame, fold: str = "fold") -> DataFrame:
    """``rows`` with ``estimate``, ``lower`` and ``upper`` for a model of the logarithm; null where the fold has no range."""
    value = _value(features)
    return (rows.join(F.broadcast(ranges), fold, "left")  # a row for each fold
            .withColumns({name: F.exp(value + F.col(edge)) for name, edge in [("estimate", "middle"), ("lower", "low"), ("upper", "high")]})
            .drop("weights", "low", "middle", "high"))

"""Price models on log price with ``pyspark.ml``.

Every fit is a series of distributed Spark jobs over the feature table;
only model parameters, metrics and small vocabularies reach the driver.
A saved *bundle* holds the fitted pipeline, the feature spec it was trained
with and its test MAE, so scoring encodes exactly as training did.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.boosting import BoostedRegressor
from estatelens.operators.features import FeatureSpec
from estatelens.operators.forest import ForestRegressor
from estatelens.schema import FEATURE_COLUMNS
from estatelens.session import ensure_checkpoint_dir

SEED = 42
# Spark trees bin continuous features. More bins cost time in proportion and do not improve the held-out scores.
MAX_BINS = 32
FOLDS = 5

# Search grid of the tuned forest: trees x depth (None = unlimited) x the
# smallest node that may still be split.
GRID_TREES = [50, 100, 200]
GRID_DEPTHS = [None, 10, 20]
GRID_MIN_SPLIT = [2, 5, 10]


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="error")


def linear_regression() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def random_forest(trees: int = 100, depth: int | None = None, min_split: int = 2, keep: bool = True) -> ForestRegressor:
    return ForestRegressor(list(FEATURE_COLUMNS), trees, depth, min_split, MAX_BINS, SEED, keep)


# Boosting fits the few prices near zero exactly if leaves may hold single rows.
BOOSTED_LEAF_ROWS = 200


def boosted_trees() -> BoostedRegressor:
    # Each tree fits twice the residual, so a step of 0.15 matches a learning rate of 0.3 on the residual.
    return BoostedRegressor(list(FEATURE_COLUMNS), rounds=100, depth=6, step=0.15, min_leaf=BOOSTED_LEAF_ROWS, bins=MAX_BINS)


def fit(estimator, train: DataFrame) -> PipelineModel:
    ensure_checkpoint_dir(train.sparkSession)
    return Pipeline(stages=[assembler(), estimator]).fit(train)


def last_stage(model: PipelineModel):
    return model.stages[-1]


def coefficient_rows(model: PipelineModel) -> list[tuple]:
    lr = last_stage(model)
    return [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURE_COLUMNS, lr.coefficients.toArray())]


def importance_rows(model: PipelineModel) -> list[tuple]:
    imp = last_stage(model).featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(FEATURE_COLUMNS, imp)]


def predict_millions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted``: the model's log-price output brought back to
    millions with a plain exp."""
    return model.transform(df).withColumn("predicted", F.exp("prediction")).drop("features", "prediction")


def fold_column(url_col) -> F.Column:
    """Fold 0..4 from a hash of the url: disjoint, covering, repeatable."""
    digest = F.md5(F.concat(F.lit(f"fold{SEED}:"), F.coalesce(url_col, F.lit(""))))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % FOLDS).cast("int")


@dataclass
class TuningResult:
    scores: list[tuple]          # (trees, max_depth, min_split, mean_r2)
    best: tuple                  # (trees, max_depth, min_split)
    model: PipelineModel


def _r2_of_limits(model: PipelineModel, rows: DataFrame, trees: list[int], limits: list[tuple[int | None, int]]) -> list[list[float | None]]:
    """R² of ``label`` on ``rows`` for each limit of depth and split size and, within it, for the forest of the first so many trees."""
    scored, total = last_stage(model).estimates(rows, trees, limits), F.regr_syy("label", "label")
    row = list(scored.agg(*[F.when(total > 0, 1 - F.sum((F.col("label") - F.col("estimate")[i]) ** 2) / total)
                            for i in range(len(limits) * len(trees))]).first())
    return [row[i:i + len(trees)] for i in range(0, len(row), len(trees))]


def held_out_r2(model: PipelineModel, rows: DataFrame, trees: list[int]) -> list[float | None]:
    """R² of ``label`` on ``rows`` for the forests of the first so many trees of ``model``.

    A forest predicts the mean of its trees, and its first trees are a smaller forest.
    """
    return _r2_of_limits(model, rows, trees, [(None, 0)])[0]


def tune_random_forest(train: DataFrame, trees=GRID_TREES, depths=GRID_DEPTHS, min_splits=GRID_MIN_SPLIT,
                       finalists: int | None = None) -> TuningResult:
    """Grid search by 5-fold cross-validated R² of the label; refit the best.

    ``train`` must carry a ``fold`` column (see ``fold_column``). The largest
    forest is fitted once for each fold. Its first trees are the smaller forests,
    and the upper parts of its trees are those of less depth or larger splits, so it
    gives the scores of all settings. With ``finalists``, only so many
    depths and split sizes, the best on the first fold, are compared on the others.
    """
    folds = sorted(r["fold"] for r in train.select("fold").distinct().collect())  # FOLDS at most

    def mean(values: list[float | None]) -> float:
        known = [v for v in values if v is not None]
        return sum(known) / max(len(known), 1)

    found = {(d, s): [] for d in depths for s in min_splits}

    def score(fold: int) -> list[list[float | None]]:
        model = fit(random_forest(max(trees), keep=False), train.where(F.col("fold") != fold))
        return _r2_of_limits(model, train.where(F.col("fold") == fold), list(trees), list(found))

    with ThreadPool(FOLDS) as pool:
        for part in ([folds] if finalists is None else [folds[:1], folds[1:]]):
            for by_limit in pool.map(score, part, chunksize=1):
                for limit, by_trees in zip(found, by_limit):
                    found[limit].append(by_trees)
            ranked = sorted(found, key=lambda limit: -max(map(mean, zip(*found[limit])), default=0))
            found = {limit: found[limit] for limit in ranked[:finalists]}
    scores = [(n, *limit, mean(by_fold)) for limit in found for n, by_fold in zip(trees, zip(*found[limit]))]
    scores.sort(key=lambda r: (r[0], float("inf") if r[1] is None else r[1], r[2]))
    best = max(scores, key=lambda r: r[3])[:3]  # the first of equal scores: fewer trees, less depth, smaller splits
    return TuningResult(scores, best, fit(random_forest(*best), train))


# ------------------------------------------------------------------ bundles

def save_bundle(spark: SparkSession, path: str, model: PipelineModel, spec: FeatureSpec,
                name: str, mae: float | None, fingerprint: str | None = None) -> None:
    model.write().overwrite().save(f"{path}/model")
    meta = {"model": name, "mae": mae, "spec": json.loads(spec.to_json()), "fingerprint": fingerprint}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec, dict]:
    """Model, feature spec and metadata saved at ``path``; fails if absent."""
    try:
        row = spark.read.text(f"{path}/meta").first()
    except Exception as err:
        raise FileNotFoundError(f"no saved model at {path}") from err
    if row is None:
        raise FileNotFoundError(f"no saved model at {path}")
    meta = json.loads(row[0])
    model = PipelineModel.load(f"{path}/model")
    return model, FeatureSpec(**meta["spec"]), meta


def saved_fingerprint(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.text(f"{path}/meta").first()
    except Exception:
        return None
    return None if row is None else json.loads(row[0]).get("fingerprint")


def fingerprint(df: DataFrame, tag: str) -> str:
    """Order-free digest of a table's rows plus a tag naming the model
    settings; equal digests mean a saved model can be reused."""
    row = df.select(F.xxhash64(*df.columns).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
    return f"{tag}:{row['n']}:{row['s']}"

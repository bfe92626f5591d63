"""Modelling jobs: fit, tune, evaluate, select, save and score price models.

Outputs under the output root:

* ``model_input/``            features, label and split of every modelling row
* ``models/<name>/``          a saved bundle per model (pipeline, spec, MAE)
* ``models/winner/``          the bundle chosen by test RMSE, with its own MAE
* ``model_test_predictions/`` test predictions in the stored-predictions layout
* ``model_metrics/``          metrics per (model, split)
* ``linear_coefficients/``    coefficient table of the baseline model
* ``amenity_effects/``        amenity effects read by the market dashboard
* ``price_estimates/``        batch estimates for valid price requests
* ``held_out_estimates/``     cross-validated estimate of every listing, with
  ``held_out_metrics/`` per fold and, with a null fold, overall
* ``price_range_model/``      model and error quantiles behind the price ranges,
  with ``price_range_spec/``, and ``price_request_ranges/`` made with them
"""

from __future__ import annotations

import re
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import cross_validation, evaluation, features, market, models, price_ranges as ranges, regression
from estatelens.operators.ranking import top_ranked
from estatelens.plans import jobs
from estatelens.schema import FEATURE_COLUMNS, MODEL_ORDER
from estatelens.sources import tables


# Modelling rows per task; the number of tasks follows from the rows alone.
ROWS_PER_TASK = 50_000


def _slug(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def model_input(spark: SparkSession, tables_dir: str, spec_from_train: bool = False):
    """Features, label, split and fold of every clean listing with a positive
    price, written once and cached for the many passes of model fitting.

    With ``spec_from_train`` the bathroom median and location vocabulary are
    learned from training rows only.
    """
    clean = jobs.current_clean_listings(spark, tables_dir)
    rows = features.with_split(features.modelling_rows(clean))
    spec_rows = rows.where(F.col("split") == "train") if spec_from_train else rows
    spec = features.fit_feature_spec(spec_rows)
    table = rows.select("seq", "url", "split", "price_millions", *features.feature_columns(spec),
                        F.log(F.col("price_millions")).alias("label"),
                        models.fold_column(F.col("url")).alias("fold"))
    path = tables.output(spark, tables_dir, "model_input" + ("_train_spec" if spec_from_train else ""))
    table = tables.publish(table, path)
    # One order and one partitioning of the rows, so that equal seeds draw equal samples.
    tasks = table.count() // ROWS_PER_TASK + 1
    return table.repartition(tasks, "seq").sortWithinPartitions("seq").cache(), spec


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def _fit_or_reuse(spark: SparkSession, tables_dir: str, name: str, estimator_factory, train: DataFrame, spec, tag: str):
    """Fit unless a bundle for exactly these training rows and settings is saved."""
    path = tables.output(spark, tables_dir, "models", _slug(name), _slug(tag))
    digest = models.fingerprint(train.select("seq", "label", *FEATURE_COLUMNS), tag)
    if models.saved_fingerprint(spark, path) == digest:
        return models.load_bundle(spark, path)[0], path
    model = estimator_factory(train)
    models.save_bundle(spark, path, model, spec, name, None, digest)
    return model, path


def _coefficient_table(rows: list[tuple], spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    inter = df.where(F.col("feature") == "intercept").select(F.lit(0).alias("position"), "feature", "coefficient")
    rest = top_ranked(df.where(F.col("feature") != "intercept"),
                      [F.desc("coefficient"), F.asc("feature")], None, "position")
    return inter.unionByName(rest.select("position", "feature", "coefficient"))


def fit_linear_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, spec = model_input(spark, tables_dir)
    model, _ = _fit_or_reuse(spark, tables_dir, "Linear Regression", lambda t: models.fit(models.linear_regression(), t),
                             _train(data), spec, "linear")
    return _coefficient_table(models.coefficient_rows(model), spark)


def _importances(spark: SparkSession, model) -> DataFrame:
    return spark.createDataFrame(models.importance_rows(model), "feature string, importance double")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, spec = model_input(spark, tables_dir)
    model, _ = _fit_or_reuse(spark, tables_dir, "Random Forest", lambda t: models.fit(models.random_forest(), t),
                             _train(data), spec, "forest-100")
    return _importances(spark, model)


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, spec = model_input(spark, tables_dir)
    model, _ = _fit_or_reuse(spark, tables_dir, "Gradient Boosting", lambda t: models.fit(models.boosted_trees(), t),
                             _train(data), spec, "boosted-100")
    return _importances(spark, model)


def tune_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, spec = model_input(spark, tables_dir)
    result = models.tune_random_forest(_train(data))
    models.save_bundle(spark, tables.output(spark, tables_dir, "models", "tuned_random_forest_search"), result.model, spec,
                       "Tuned Random Forest", None)
    rows = [(t, d, s, m, (t, d, s) == tuple(result.best)) for t, d, s, m in result.scores]
    return spark.createDataFrame(rows, "trees int, max_depth int, min_split int, mean_r2 double, chosen boolean")


def baseline_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model on log price; errors in log and price space per split.
    Writes the coefficient table and saves the model with its test MAE."""
    data, spec = model_input(spark, tables_dir)
    model = models.fit(models.linear_regression(), _train(data))
    scored = model.transform(data).select("split", "label", "prediction", "price_millions")
    both = scored.select("split", F.explode(F.array(
        F.struct(F.lit("log").alias("space"), F.col("label").alias("actual"), F.col("prediction").alias("predicted")),
        F.struct(F.lit("price").alias("space"), F.col("price_millions").alias("actual"),
                 F.exp("prediction").alias("predicted")))).alias("e")).select("e.space", "split", "e.actual", "e.predicted")
    metrics = both.groupBy("space", "split").agg(*evaluation.metrics_agg(F.col("actual"), F.col("predicted")))
    path = tables.output(spark, tables_dir, "baseline_metrics")
    metrics = tables.publish(metrics, path)
    tables.publish(_coefficient_table(models.coefficient_rows(model), spark),
                         tables.output(spark, tables_dir, "linear_coefficients"))
    test = metrics.where((F.col("space") == "price") & (F.col("split") == "test")).select("mae").first()
    models.save_bundle(spark, tables.output(spark, tables_dir, "models", "baseline_linear"), model, spec, "Linear Regression",
                       None if test is None else test["mae"])
    return metrics.select("space", "split", "n", "mae", "rmse", "r2")


def cross_validate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate every listing with the linear price model fitted to the other
    folds, on prices whose units are read as meant."""
    rows = features.modelling_rows(jobs.run_clean_with_units(spark, tables_dir))
    spec = features.fit_feature_spec(rows)
    table = rows.select("seq", "price_millions", models.fold_column(F.col("url")).alias("fold"),
                        F.log("price_millions").alias("label"), *features.feature_columns(spec))
    found = cross_validation.held_out_estimates(table, list(FEATURE_COLUMNS), "label").select(
        "seq", "fold", "price_millions", F.exp("estimate").alias("estimate_millions"))
    found = tables.publish(found, tables.output(spark, tables_dir, "held_out_estimates"))
    metrics = found.rollup("fold").agg(*evaluation.metrics_agg(F.col("price_millions"), F.col("estimate_millions")))
    tables.publish(metrics, tables.output(spark, tables_dir, "held_out_metrics"))
    return found


def _range_features(df: DataFrame) -> DataFrame:
    """Sizes and counts on a log scale, so that an odd value cannot carry an estimate off."""
    return df.withColumns({c: F.log1p(F.coalesce(c, F.lit(0.0))) for c in FEATURE_COLUMNS if not c.startswith("loc_")})


def price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price range for every listing that holds in 68% of cases, from a model and a width that never saw its price.

    The model and widths are saved, and accepted price requests get their ranges from what was saved.
    """
    rows = features.modelling_rows(jobs.current_clean_with_units(spark, tables_dir))
    spec = features.fit_feature_spec(rows)
    table = _range_features(rows.select("seq", "price_millions", models.fold_column(F.col("url")).alias("fold"),
                                        F.log("price_millions").alias("label"), *features.feature_columns(spec))).checkpoint()
    fitted = tables.publish(ranges.fit_ranges(table, FEATURE_COLUMNS), tables.output(spark, tables_dir, "price_range_model"))
    jobs.write_spec(spark, spec, tables.output(spark, tables_dir, "price_range_spec"))
    accepted = jobs.run_validate_requests(spark, tables_dir).where("reject_reason is null")
    asked = _range_features(features.apply_features(accepted, spec, ["request_id"])).withColumn("fold", F.lit(ranges.NEW_HOMES))
    tables.publish(ranges.apply_ranges(asked, FEATURE_COLUMNS, fitted).select("request_id", "estimate", "lower", "upper"),
                   tables.output(spark, tables_dir, "price_request_ranges"))
    return ranges.apply_ranges(table, FEATURE_COLUMNS, fitted).select("seq", "price_millions", "estimate", "lower", "upper")


def train_price_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the four models on training rows (feature spec learned from them
    only), evaluate in price space, save the test-RMSE winner with its own
    test MAE. Saved models trained on the same rows are reused."""
    data, spec = model_input(spark, tables_dir, spec_from_train=True)
    out = _train_on(spark, tables_dir, data, spec)
    data.unpersist()
    return out


def _train_on(spark: SparkSession, tables_dir: str, data: DataFrame, spec: features.FeatureSpec) -> DataFrame:
    train = _train(data)

    fitters = {
        "Linear Regression": (lambda t: models.fit(models.linear_regression(), t), "linear"),
        "Random Forest": (lambda t: models.fit(models.random_forest(), t), "forest-100"),
        "Tuned Random Forest": (lambda t: models.tune_random_forest(t).model, "forest-tuned"),
        "Gradient Boosting": (lambda t: models.fit(models.boosted_trees(), t), "boosted-100"),
    }
    with ThreadPool(len(fitters)) as pool:  # independent fits; small ones leave most cores free
        fitted = dict(zip(fitters, pool.starmap(
            lambda name, fn, tag: _fit_or_reuse(spark, tables_dir, name, fn, train, spec, "train-spec:" + tag),
            [(name, fn, tag) for name, (fn, tag) in fitters.items()])))
    preds = None
    for name in MODEL_ORDER:
        model, _ = fitted[name]
        p = models.predict_millions(model, data).select(
            "seq", F.lit(name).alias("model"), "split", F.col("price_millions").alias("actual"), "predicted")
        preds = p if preds is None else preds.unionByName(p)
    pred_path = tables.output(spark, tables_dir, "model_predictions_all")
    preds = tables.publish(preds, pred_path)
    tables.publish(preds.where(F.col("split") == "test"), tables.output(spark, tables_dir, "model_test_predictions"))
    metrics = evaluation.regression_metrics(preds)
    best = evaluation.select_best_model(preds).where(F.col("criterion") == "rmse").first()
    winner = best["model"]
    out = metrics.withColumn("winner", F.col("model") == F.lit(winner))
    metrics_path = tables.output(spark, tables_dir, "model_metrics")
    out = tables.publish(out, metrics_path)
    model, _ = fitted[winner]
    models.save_bundle(spark, tables.output(spark, tables_dir, "models", "winner"), model, spec, winner, best["model_mae"],
                       f"{winner}:{models.fingerprint(train.select('seq', 'label', *FEATURE_COLUMNS), 'winner')}")
    return out.select("model", "split", "n", "mae", "rmse", "r2", "winner")


def winning_bundle(spark: SparkSession, tables_dir: str) -> str:
    """Where the winning model for the current listings is saved; the models are trained first if it is missing or stale."""
    path = tables.output(spark, tables_dir, "models", "winner")
    data, spec = model_input(spark, tables_dir, spec_from_train=True)
    digest = models.fingerprint(_train(data).select("seq", "label", *FEATURE_COLUMNS), "winner")
    if not (models.saved_fingerprint(spark, path) or "").endswith(f":{digest}"):
        _train_on(spark, tables_dir, data, spec)
    data.unpersist()
    return path


def score_requests(spark: SparkSession, requests: DataFrame, bundle_path: str) -> DataFrame:
    """Estimates with an MAE band for valid requests, from a saved bundle.
    Stops if the bundle or its MAE is missing."""
    model, spec, meta = models.load_bundle(spark, bundle_path)
    if meta.get("mae") is None:
        raise FileNotFoundError(f"saved model at {bundle_path} has no MAE")
    m = float(meta["mae"]) * 1_000_000.0
    valid = requests.where(F.col("reject_reason").isNull())
    feats = features.apply_features(valid, spec, keep=["request_id"])
    scored = model.transform(feats).select("request_id", (F.exp("prediction") * 1_000_000.0).alias("estimate"))
    return scored.select("request_id", F.lit(meta["model"]).alias("model"), "estimate",
                         (F.col("estimate") - F.lit(m)).alias("lower"), (F.col("estimate") + F.lit(m)).alias("upper"))


def score_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch scoring with the saved winner (trained first if none is saved
    for these rows); rejected requests are quarantined by validation."""
    winner = winning_bundle(spark, tables_dir)
    checked = jobs.run_validate_requests(spark, tables_dir)
    est = score_requests(spark, checked, winner)
    path = tables.output(spark, tables_dir, "price_estimates")
    return tables.publish(est, path)


def amenity_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of each top amenity on price in millions, holding size and
    location fixed; written where the market dashboard reads it."""
    clean = jobs.current_clean_listings(spark, tables_dir)
    names = market.top_amenities(clean, 10)
    enc = features.encode_amenities(clean, names, keep=["location", "size_sqm", "price_millions"])
    rows = enc
    effects = regression.amenity_effects(rows, names)
    df = spark.createDataFrame(effects, "amenity string, coefficient double, std_error double, t_value double, "
                                        "p_value double, ci_lower double, ci_upper double")
    ranked = top_ranked(df.where(F.col("coefficient").isNotNull()), [F.desc("coefficient"), F.asc("amenity")], None)
    out = ranked.unionByName(df.where(F.col("coefficient").isNull()).withColumn("rank", F.lit(None).cast("int")))
    out = out.select("rank", "amenity", "coefficient", "std_error", "t_value", "p_value", "ci_lower", "ci_upper")
    path = tables.output(spark, tables_dir, "amenity_effects")
    return tables.publish(out, path)


def stored_amenity_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity effects by way of the CSV file that the market dashboard reads, in the order of their rank."""
    effects = amenity_effects(spark, tables_dir).orderBy(F.asc_nulls_last("rank"), "amenity")
    path = tables.output(spark, tables_dir, "amenity_effects_csv", uuid.uuid4().hex)
    text = {"header": True, "quoteAll": True, "escape": '"', "multiLine": True, "nullValue": "\\N", "emptyValue": ""}
    (effects.select(F.col("amenity").alias("Amenity"), F.col("coefficient").alias("Coefficient"))
     .coalesce(1).write.options(**text).csv(path))  # a row for each top amenity
    stored = spark.read.schema("Amenity string, Coefficient double").options(**text).csv(path)
    return stored.select(F.col("Amenity").alias("amenity"), F.col("Coefficient").alias("coefficient"))


def _source_key(path: str) -> str:
    import hashlib
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def incremental_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the clean table from the raw listings read as a stream."""
    from estatelens.streaming.incremental_clean import run_incremental_clean
    source = tables.stream_source(spark, tables.table_path(tables_dir, "raw_listings"))
    return run_incremental_clean(spark, source, tables.output(spark, tables_dir, "incremental_clean", _source_key(source)))


def price_request_stream_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer price requests read as a stream with the saved winning model: an
    estimate, or the reason for refusing it, once per request however late.

    Answers are kept per saved model, so a new winner answers afresh.
    """
    from estatelens.streaming.request_scoring import answer_requests
    winner = winning_bundle(spark, tables_dir)
    source = tables.stream_source(spark, tables.table_path(tables_dir, "price_requests"))
    version = _source_key(models.saved_fingerprint(spark, winner) or "")
    return answer_requests(spark, source, winner, tables.output(spark, tables_dir, "streaming_scoring", version))


def streaming_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimates among the answers of ``price_request_stream_late``."""
    return (price_request_stream_late(spark, tables_dir).where(F.col("reject_reason").isNull())
            .select("request_id", "model", "estimate", "lower", "upper"))

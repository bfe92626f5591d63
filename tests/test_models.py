"""Models against NumPy least squares and their save/load round trip."""

import random
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators import boosting, forest, models
from estatelens.operators.cross_validation import held_out_estimates
from estatelens.operators.features import FeatureSpec
from estatelens.plans import jobs, modelling
from estatelens.schema import FEATURE_COLUMNS
from estatelens.sources import tables


def _feature_rows(n=400, seed=5):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        f = [rnd.uniform(30, 900), float(rnd.randint(0, 6)), float(rnd.randint(1, 5)), float(rnd.randint(0, 12))]
        loc = [0.0] * 10
        loc[rnd.randrange(10)] = 1.0 if rnd.random() < 0.8 else 0.0
        label = 1.0 + 0.002 * f[0] + 0.1 * f[1] + 0.3 * loc[0] - 0.2 * loc[3] + rnd.gauss(0, 0.1)
        out.append((i, *f, *loc, label))
    return out


def test_linear_model_matches_lstsq_and_reloads(spark):
    rows = _feature_rows()
    df = spark.createDataFrame(rows, ["seq"] + FEATURE_COLUMNS + ["label"])
    model = models.fit(models.linear_regression(), df)
    coef = dict(models.coefficient_rows(model))
    X = np.array([[1.0, *r[1:15]] for r in rows])
    y = np.array([r[15] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert coef["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    for name, b in zip(FEATURE_COLUMNS, beta[1:]):
        assert coef[name] == pytest.approx(b, rel=1e-6, abs=1e-9)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    spec = FeatureSpec(2.0, ["A"])
    models.save_bundle(spark, path, model, spec, "Linear Regression", 1.5)
    loaded, spec2, meta = models.load_bundle(spark, path)
    a = [r.prediction for r in model.transform(df).orderBy("seq").collect()]
    b = [r.prediction for r in loaded.transform(df).orderBy("seq").collect()]
    assert a == b and spec2 == spec and meta["mae"] == 1.5


def test_forest_importances_and_quality(spark):
    rows = _feature_rows(300)
    df = spark.createDataFrame(rows, ["seq"] + FEATURE_COLUMNS + ["label"])
    model = models.fit(models.random_forest(trees=20), df)
    imp = [v for _, v in models.importance_rows(model)]
    assert all(v >= 0 for v in imp) and sum(imp) == pytest.approx(1.0, abs=1e-9)
    pred = model.transform(df).select(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    var = df.select(F.var_pop("label")).first()[0]
    assert pred < var


def test_trees_grow_deeper_than_thirty_levels():
    labels = 3.0 ** np.arange(36)  # the largest is split off first, each time
    bins, rows = np.arange(36)[None], np.ones(36)
    tree = forest.grow(bins, rows, labels, [36], None, 2)
    assert forest.walk(tree, bins, [(None, 0)])[0] == pytest.approx(labels)
    assert len(set(forest.walk(tree, bins, [(30, 0)])[0])) == 31
    short = forest.grow(bins, rows, labels, [36], 4, 10)
    assert (forest.walk(short, bins, [(None, 0)]) == forest.walk(tree, bins, [(4, 10)])).all()


def test_a_growing_tree_does_not_copy_the_bins():
    bins = np.zeros((400, 5000), np.int16)
    bins[0] = np.arange(5000) % 16
    tracemalloc.start()
    tree = forest.grow(bins, np.ones(5000), bins[0].astype(float), [16] + [1] * 399, None, 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (tree["feature"] < 0).sum() == 16 and most < bins.nbytes / 2


def test_forests_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_feature_rows(300), ["seq"] + FEATURE_COLUMNS + ["label"])
    one, many = (models.last_stage(models.fit(models.random_forest(trees=3), df.repartition(n))).trees for n in (1, 7))
    for a, b in zip(one, many, strict=True):
        assert all((a.nodes[k] == b.nodes[k]).all() for k in a.nodes)


def test_missing_bundle_stops(spark):
    with pytest.raises(FileNotFoundError):
        models.load_bundle(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/none")


def test_scores_of_smaller_forests_come_from_their_own_trees(spark):
    df = spark.createDataFrame(_feature_rows(300), ["seq"] + FEATURE_COLUMNS + ["label"]).coalesce(1).cache()
    model = models.fit(models.random_forest(trees=6), df)
    whole, some = models.held_out_r2(model, df, [6, 2])
    rows = models.assembler().transform(df).select("features", "label").collect()
    y = np.array([r.label for r in rows])
    by_tree = np.array([[tree.predict(r.features) for r in rows] for tree in models.last_stage(model).trees])
    for found, n in ((whole, 6), (some, 2)):
        assert found == pytest.approx(1 - ((y - by_tree[:n].mean(axis=0)) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-9)


def test_tuning_scores_every_setting_and_refits_the_best(spark):
    df = spark.createDataFrame(_feature_rows(200), ["seq"] + FEATURE_COLUMNS + ["label"]).withColumn("fold", (F.col("seq") % 5).cast("int"))
    found = models.tune_random_forest(df, trees=[2, 6], depths=[None, 3], min_splits=[2, 10])
    assert len(found.scores) == 8 and found.best == max(found.scores, key=lambda r: r[3])[:3]
    assert len(models.last_stage(found.model).trees) == found.best[0]
    some = models.tune_random_forest(df, trees=[2, 6], depths=[1, 3], min_splits=[2], finalists=1)
    assert {r[1] for r in some.scores} == {3} and set(some.scores) <= set(
        models.tune_random_forest(df, trees=[2, 6], depths=[3], min_splits=[2]).scores)


def test_boosted_trees_beat_a_constant_price(spark, sf001):
    data, _ = modelling.model_input(spark, sf001)
    train, test = (data.where(F.col("split") == part).cache() for part in ("train", "test"))
    boosted, linear = (models.fit(e, train) for e in (models.boosted_trees(), models.linear_regression()))

    def r2(df, actual, predicted):
        return df.select((1 - F.sum((actual - predicted) ** 2) / F.regr_syy(actual, actual))).first()[0]

    label, price, log_estimate = F.col("label"), F.col("price_millions"), F.col("prediction")
    constant = F.exp(F.lit(train.agg(F.avg("label")).first()[0]))
    assert r2(boosted.transform(test), price, F.exp(log_estimate)) > r2(test, price, constant)
    assert r2(boosted.transform(train), label, log_estimate) > r2(linear.transform(train), label, log_estimate)


def test_boosting_cells_equals_boosting_their_rows():
    rng = np.random.default_rng(4)
    cells, labels = rng.integers(0, 60, 900), np.rint(rng.normal(0, 2, 900) / forest.UNIT) * forest.UNIT
    held, at = np.unique(cells, return_inverse=True)
    settings = [10, 6], 20, 3, 0.15, 50
    by_cell = boosting.boost(forest.bins_of(held, [10, 6]), np.bincount(at).astype(float), np.bincount(at, labels), *settings)
    by_row = boosting.boost(forest.bins_of(cells, [10, 6]), np.ones(900), labels, *settings)
    for a, b in zip(by_cell, by_row, strict=True):
        assert all(np.allclose(a[k], b[k], rtol=1e-9) for k in a) and a["n"].min() >= 50


def test_boosted_trees_need_few_jobs_and_reload(spark):
    df = spark.createDataFrame(_feature_rows(900), ["seq"] + FEATURE_COLUMNS + ["label"]).cache()
    spark.sparkContext.setJobGroup("boosted", "boosted trees")
    model = models.fit(models.boosted_trees(), df)
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted"))
    spark.sparkContext.setJobGroup("other", "other")
    assert 0 < jobs_run < 30  # for 100 trees
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    models.save_bundle(spark, path, model, FeatureSpec(2.0, ["A"]), "Gradient Boosting", 1.5)
    found, again = ({r.seq: r.prediction for r in m.transform(df).collect()} for m in (model, models.load_bundle(spark, path)[0]))
    assert found == again and len(set(found.values())) > 8
    trees, features = models.last_stage(model).trees, df.where("seq = 7").select(*FEATURE_COLUMNS).first()
    assert found[7] == pytest.approx(sum(tree.predict(features) for tree in trees), abs=1e-9)


def test_models_are_trained_saved_and_used_for_requests(spark, sf0001):
    metrics = {(r.model, r.split): r for r in modelling.train_price_models(spark, sf0001).collect()}
    assert len(metrics) == 8 and all(np.isfinite([r.mae, r.rmse, r.r2]).all() for r in metrics.values())
    best = min((r for r in metrics.values() if r.split == "test"), key=lambda r: r.rmse)
    assert {r.model for r in metrics.values() if r.winner} == {best.model}
    path = tables.output(spark, sf0001, "models", "winner")
    model, spec, saved = models.load_bundle(spark, path)
    assert saved["model"] == best.model and saved["mae"] == pytest.approx(best.mae, rel=1e-9)
    test = modelling.model_input(spark, sf0001, spec_from_train=True)[0].where(F.col("split") == "test")
    again = models.predict_millions(model, test).agg(F.avg(F.abs(F.col("price_millions") - F.col("predicted")))).first()[0]
    assert again == pytest.approx(best.mae, rel=1e-9) and spec.locations

    estimates = {r.request_id: r for r in modelling.score_price_requests(spark, sf0001).collect()}
    accepted = {r.request_id for r in jobs.run_validate_requests(spark, sf0001).where("reject_reason IS NULL").collect()}
    assert set(estimates) == accepted
    assert all(r.upper - r.estimate == pytest.approx(best.mae * 1e6) and r.model == best.model for r in estimates.values())


def test_first_scoring_prepares_the_listings_once(spark, sf0001, monkeypatch):
    prepared, prepare = [], modelling.model_input
    monkeypatch.setattr(modelling, "model_input", lambda *given, **more: prepared.append(given) or prepare(*given, **more))
    monkeypatch.setattr(models, "tune_random_forest", lambda rows: models.TuningResult([], (2, 3, 2), models.fit(models.random_forest(2, 3), rows)))
    folder = spark.conf.get("spark.estatelens.outputDir")
    spark.conf.set("spark.estatelens.outputDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))  # no model is saved there yet
    try:
        assert modelling.score_price_requests(spark, sf0001).count() > 0
    finally:
        spark.conf.set("spark.estatelens.outputDir", folder)
    assert len(prepared) == 1


def test_baseline_job_reports_both_spaces_and_saves_its_model(spark, sf0001):
    rows = {(r.space, r.split): r for r in modelling.baseline_price_model(spark, sf0001).collect()}
    assert set(rows) == {(space, split) for space in ("log", "price") for split in ("train", "test")}
    data, _ = modelling.model_input(spark, sf0001)
    train = data.where(F.col("split") == "train").toPandas()
    x, y = np.column_stack([np.ones(len(train)), train[FEATURE_COLUMNS]]), train["label"].to_numpy()
    errors = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert rows["log", "train"].rmse == pytest.approx(np.sqrt((errors ** 2).mean()), rel=1e-6)
    _, _, saved = models.load_bundle(spark, tables.output(spark, sf0001, "models", "baseline_linear"))
    assert saved["mae"] == pytest.approx(rows["price", "test"].mae)


def test_held_out_estimates_match_fits_on_the_other_folds(spark):
    rows = [(i, i % 5, *r[1:-1], r[-1]) for i, r in enumerate(_feature_rows(300))]
    rows = [(*r[:6], *([0.0] * 2), *r[8:]) for r in rows]  # two columns are constant
    df = spark.createDataFrame(rows, "seq long, fold int, " + ", ".join(f"{c} double" for c in [*FEATURE_COLUMNS, "label"]))
    found = {r.seq: r.estimate for r in held_out_estimates(df, FEATURE_COLUMNS, "label").collect()}
    x, y = np.array([[1.0, *r[2:-1]] for r in rows]), np.array([r[-1] for r in rows])
    for fold in range(5):
        held = np.arange(300) % 5 == fold
        beta = np.linalg.lstsq(x[~held], y[~held], rcond=None)[0]
        assert np.allclose([found[i] for i in np.flatnonzero(held)], x[held] @ beta, rtol=1e-9)


def test_held_out_estimates_of_one_fold_or_no_rows_are_missing(spark):
    df = spark.createDataFrame([(0, 1.0, 2.0), (0, None, 3.0)], "fold int, x double, label double")
    assert [r.estimate for r in held_out_estimates(df, ["x"], "label").collect()] == [None, None]
    assert held_out_estimates(df.limit(0), ["x"], "label").count() == 0


def test_cross_validation_of_the_price_model(spark, sf001):
    found = modelling.cross_validate_baseline(spark, sf001).toPandas()
    assert found["seq"].is_unique and set(found["fold"]) == set(range(5)) and found["estimate_millions"].notna().all()
    actual, guess = np.log(found["price_millions"]), np.log(found["estimate_millions"])
    assert 1 - ((actual - guess) ** 2).mean() / actual.var(ddof=0) > 0
    metrics = tables.read_published(spark, tables.output(spark, sf001, "held_out_metrics")).collect()
    assert len(metrics) == 6 and max(r.n for r in metrics) == len(found)

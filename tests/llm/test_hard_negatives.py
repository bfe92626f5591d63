"""Hard negatives against brute force."""

import numpy as np
from pyspark.sql import functions as F

from estatelens.llm import hard_negatives
from estatelens.llm.hard_negatives import AnchorTree, mine


def brute_force(ids, labels, x, anchors):
    x = np.floor(x * 256).astype(np.int64)
    found = []
    for a in anchors:
        scores = x @ x[a]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        positives = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in positives:
            near = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near, 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 64)
    rng = np.random.default_rng(4)
    x = np.concatenate([c + rng.normal(size=(150, 12)) * 0.3 for c in rng.normal(size=(4, 12))]).astype(np.float32)
    x[40:80] = x[40]  # equal vectors tie
    x[590:] = 0
    labels = rng.integers(0, 3, len(x))
    labels[:300] = np.where(rng.random(300) < 0.8, 1, labels[:300])  # most rows of two clusters share a label
    ids = np.arange(len(x))
    rows = [(int(i), v.tolist(), int(k)) for i, v, k in zip(ids, x, labels)]
    odd = [(600, None, 1), (610, [float("nan")] * 12, 1), (620, [None] * 12, 1), (630, [1.0], 1), (640, [1e30] * 12, 1),
           (650, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(ids, labels, x, ids[::10])


def test_bounds_spare_scores_of_clustered_vectors():
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(5, 16)) * 100
    x = np.floor(np.repeat(middle, 200, axis=0) + rng.normal(size=(1000, 16)))
    tree = AnchorTree(np.arange(50), np.zeros(50), x[::20])
    scored = 0
    for a, rows, scores in tree.scores(x, lambda a, low, high: high >= x[a * 20] @ x[a * 20] * 0.9):
        assert (scores == x[rows] @ x[a * 20]).all()
        assert set(np.flatnonzero(x @ x[a * 20] >= x[a * 20] @ x[a * 20] * 0.9)) <= set(rows)
        scored += len(rows)
    assert scored < 0.5 * 50 * len(x)


def test_tables_without_anchors_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert mine(table, F.col("vec_id") > 1).count() == 0 == mine(table.limit(0), F.col("vec_id") > 0).count()

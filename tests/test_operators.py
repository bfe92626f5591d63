"""Properties of the distributed operators, checked against plain Python."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from estatelens.operators import dedup, features
from estatelens.operators.quantiles import exact_quantiles


def _py_quantile(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("max_final,buckets", [(100_000, 1024), (7, 4), (1, 2)])
def test_exact_quantiles_match_sorting(spark, max_final, buckets):
    rnd = random.Random(7)
    rows = []
    # One hot group with heavy repeats, one continuous group, one singleton.
    rows += [("hot", float(rnd.choice([1, 2, 2, 3, 10, 10, 10]))) for _ in range(400)]
    rows += [("wide", rnd.uniform(-1e6, 1e6)) for _ in range(300)]
    rows += [("one", 4.25), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"],
                                              buckets=buckets, max_final=max_final).collect()}
    assert set(got) == {"hot", "wide", "one"}
    for g in ["hot", "wide", "one"]:
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(values)
        for p, col in [(0.25, "a"), (0.5, "b"), (0.75, "c")]:
            assert got[g][col] == pytest.approx(_py_quantile(values, p), rel=1e-12, abs=1e-9)


def test_median_even_count(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0)], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", [0.5], ["m"]).first()["m"] == 2.5
    assert statistics.median([1, 2, 3, 10]) == 2.5


def test_dedup_keeps_first_and_is_idempotent(spark):
    rows = [(1, "u1", "t", "p1"), (2, "u1", "t", "p2"), (3, None, "a", "x"), (4, None, "b", "y"),
            (5, "u2", "t", "p1"), (6, "u3", "s", "KSh 1,000"), (7, "u4", "s", "KSh 1000")]
    df = spark.createDataFrame(rows, "seq long, url string, title string, price_text string")
    once = dedup.dedup_raw_listings(df)
    assert sorted(r.seq for r in once.collect()) == [1, 3, 6, 7]
    twice = dedup.dedup_raw_listings(once)
    assert sorted(r.seq for r in twice.collect()) == [1, 3, 6, 7]


def test_split_is_stable_and_near_twenty_percent(spark):
    urls = spark.range(20000).select(F.concat(F.lit("https://h/listing/"), F.col("id").cast("string")).alias("url"))
    a = urls.select("url", features.split_column(F.col("url")).alias("s"))
    b = urls.repartition(7).select("url", features.split_column(F.col("url")).alias("s2"))
    joined = a.join(b, "url")
    assert joined.where(F.col("s") != F.col("s2")).count() == 0
    share = a.where(F.col("s") == "test").count() / 20000
    assert 0.19 <= share <= 0.21
    assert spark.createDataFrame([(None,)], "url string").select(
        features.split_column(F.col("url"))).first()[0] in ("test", "train")


def test_approx_median_rank_error_within_one_percent(spark):
    from estatelens.operators.market import approx_median_price_by_location
    rnd = random.Random(11)
    rows = [("hot", rnd.lognormvariate(3, 1)) for _ in range(5000)]
    rows += [(f"loc{i}", rnd.uniform(1, 100)) for i in range(40) for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(rows, "location string, price_millions double")
    got = {r.location: r for r in approx_median_price_by_location(df).collect()}
    groups = {}
    for loc, v in rows:
        groups.setdefault(loc, []).append(v)
    assert set(got) == set(groups)
    for loc, vals in groups.items():
        xs = sorted(vals)
        n = len(xs)
        assert got[loc].listings == n
        value = got[loc].approx_median_price_millions
        assert value in vals
        lo = sum(1 for x in xs if x < value)
        hi = sum(1 for x in xs if x <= value)
        # Some rank of the returned value lies within 1% of n of the middle.
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_number_rows_matches_sorting_across_partitions(spark):
    from estatelens.operators.ranking import number_rows
    rnd = random.Random(11)
    keys = [None] * 3 + [rnd.random() for _ in range(2000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k double, id long").repartition(6)
    got = {(r.id, r.pos) for r in number_rows(df, [F.asc("k"), F.asc("id")], "pos").collect()}
    order = sorted(range(len(keys)), key=lambda i: (keys[i] is not None, keys[i] or 0.0, i))
    assert got == {(i, pos + 1) for pos, i in enumerate(order)}

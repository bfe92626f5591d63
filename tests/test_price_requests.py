"""Figures set beside a price request, against plain Python. All rows are made up for the tests."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from estatelens.operators.known_market import medians_at_request
from estatelens.operators.locations import merge_spellings
from estatelens.operators.price_ranges import NEW_HOMES, apply_ranges, fit_ranges
from estatelens.plans import modelling, queries
from estatelens.sources import tables


@pytest.mark.parametrize("block", [7, 40, 100_000])
def test_known_medians_equal_a_full_comparison(spark, block):
    rng = random.Random(block)
    day = dt.datetime(2025, 1, 1)
    listings = [(i, rng.choice(["Ribe", "ribe", "ribe", "Koda"]), day + dt.timedelta(rng.randint(0, 90)), rng.choice([5.0, rng.uniform(1, 9) + i / 40]))
                for i in range(300)]
    listings += [(900, "Nesi", None, 4.0), (901, None, day, 4.0)]
    asked = [(i, rng.choice(["RIBE", "Koda", "Nesi"]), day + dt.timedelta(rng.randint(-3, 95))) for i in range(150)] + [(999, "Ribe", None)]
    found = medians_at_request(spark.createDataFrame(asked, "request_id long, location string, requested_at timestamp_ntz"),
                               spark.createDataFrame(listings, "seq long, location string, scraped_at timestamp_ntz, price_millions double"), block)
    rows = {r.request_id: r for r in found.collect()}
    assert len(rows) == len(asked) == found.count()
    for request, place, at in asked:
        known = [v for _, where, seen, v in listings if at and seen and where and where.lower() == place.lower() and seen <= at]
        assert rows[request].listings == len(known)
        assert rows[request].median_price_millions == (pytest.approx(statistics.median(known)) if known else None)


def test_ranges_cover_any_errors_and_never_see_their_own_price(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 3, 4000)
    errors = np.where(rng.random(4000) < 0.3, rng.exponential(4, 4000), rng.normal(0, 0.2, 4000))  # lopsided on purpose
    rows = [(i, i % 5, float(a), float(2 * a + e)) for i, (a, e) in enumerate(zip(x, errors))]
    df = spark.createDataFrame(rows, "id long, fold int, x double, label double").repartition(4, "id")
    found = apply_ranges(df, ["x"], fit_ranges(df, ["x"])).orderBy("id").collect()
    assert all(0 < r.lower <= r.estimate <= r.upper < np.inf for r in found)
    assert np.mean([r.lower <= np.exp(r.label) <= r.upper for r in found]) == pytest.approx(0.68, abs=0.01)
    changed = df.withColumn("label", F.when(F.col("id") == 7, 50.0).otherwise(F.col("label")))
    again = apply_ranges(changed.where("id = 7"), ["x"], fit_ranges(changed, ["x"])).first()
    assert (again.lower, again.estimate, again.upper) == pytest.approx((found[7].lower, found[7].estimate, found[7].upper))
    new = apply_ranges(df.withColumn("fold", F.lit(NEW_HOMES)), ["x"], fit_ranges(df, ["x"]))
    assert new.where("exp(label) between lower and upper").count() / 4000 == pytest.approx(0.68, abs=0.01)
    assert apply_ranges(df.limit(0), ["x"], fit_ranges(df.limit(0), ["x"])).count() == 0


def test_spellings_of_a_location_get_one_name(spark):
    counts = {"Mota Springs": 50, "mota  springs": 4, "Mota Sprngs": 2, "Moto Springs": 1, "Mota Spring": 3, "Koda": 60, "Kida": 1,
              "Block 11 Road": 40, "Block 12 Road": 1, "Hill Gardens": 9, "Mill Gardens": 8, None: 2, "": 1, "x" * 5000: 1}
    found = merge_spellings(spark.createDataFrame([(name,) for name, n in counts.items() for _ in range(n)], "location string")).collect()
    names = {r.location: r.name for r in found}
    together = {"mota  springs", "Mota Sprngs", "Moto Springs", "Mota Spring"}
    assert names == {name: "Mota Springs" if name in together else name for name in counts}
    assert {r.location: r.listings for r in found} == counts
    assert {r.name_listings for r in found if r.name == "Mota Springs"} == {60}


def test_price_ranges_of_listings_and_requests(spark, sf001):
    found = modelling.price_ranges(spark, sf001).toPandas()
    inside = (found["lower"] <= found["price_millions"]) & (found["price_millions"] <= found["upper"])
    assert len(found) > 3000 and found["seq"].is_unique and inside.mean() == pytest.approx(0.68, abs=0.03)
    spread = found["price_millions"].quantile(0.84) / found["price_millions"].quantile(0.16)
    assert (found["upper"] / found["lower"]).median() < spread
    requests = tables.read_published(spark, tables.output(spark, sf001, "price_request_ranges"))
    accepted = queries.validate_price_requests(spark, sf001).where("reject_reason is null").count()
    assert requests.where("0 < lower and lower <= estimate and estimate <= upper").count() == accepted

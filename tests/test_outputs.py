"""Held results, and reports that depend on what is stored."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.functions import html
from estatelens.operators import market
from estatelens.operators.price_history import price_changes
from estatelens.plans import modelling, queries


def test_results_outlive_later_runs_on_other_tables(spark, sf0001, sf001):
    held = queries.price_size_points(spark, sf0001)
    features = queries.listing_features(spark, sf0001)
    before = held.count(), features.count()
    queries.clean_listings(spark, sf001)
    queries.clean_listings(spark, sf0001)
    queries.listing_features(spark, sf0001)
    assert (held.count(), features.count()) == before


def test_stored_amenity_effects_equal_the_computed_ones(spark, sf0001):
    stored = dict(map(tuple, modelling.stored_amenity_effects(spark, sf0001).collect()))
    computed = {r.amenity: r.coefficient for r in modelling.amenity_effects(spark, sf0001).collect()}
    assert stored.keys() == computed.keys() and all(stored[k] == pytest.approx(v) for k, v in computed.items())


def test_trend_band_follows_uneven_spread(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(50, 500, 800)
    y = 3 + 0.02 * x + rng.normal(size=800) * x / 40
    clean = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "seq long, size_sqm double, price_millions double")
    band = market.size_price_trend_band(clean).orderBy("point").toPandas()
    fits = []
    for _ in range(2000):
        drawn = rng.integers(0, 800, 800)
        fits.append(np.polyval(np.polyfit(x[drawn], y[drawn], 1), band["size_sqm"]))
    low, high = np.percentile(fits, [2.5, 97.5], axis=0)
    assert (abs(band["lower"] - low) < 0.15 * (high - low)).all() and (abs(band["upper"] - high) < 0.15 * (high - low)).all()
    assert market.size_price_trend_band(clean.withColumn("size_sqm", F.lit(5.0))).count() == 0


def test_complete_case_correlations_use_one_set_of_rows(spark, sf0001):
    rows = queries.complete_case_correlations(spark, sf0001).collect()
    assert len(rows) == 25 and len({r.listings for r in rows}) == 1


def test_html_of_any_depth_and_bare_signs():
    page = html.parse("<p>" * 5000 + "Rooms < 5 sqm<script>var x = 1</script>")
    assert html.text(page) == "Rooms < 5 sqm"


def test_price_changes_follow_each_listing(spark):
    rows = [(1, "a", "KSh 5,000,000"), (2, "b", "12.4M"), (3, "a", "5M"), (4, "a", "No price"), (5, "a", "KSh. 6,000,000"),
            (6, "b", "12.4 m"), (7, "a", "5m"), (8, None, "1M"), (9, None, "2M"), (10, "c", "KSh 1.2.3"), (11, "d", "0"), (12, "d", "7")]
    raw = spark.createDataFrame(rows, "seq long, url string, price_text string").withColumn("scraped_at", F.lit(None).cast("timestamp_ntz"))
    found = sorted((r.seq, r.previous_seq, r.change, r.change_percent) for r in price_changes(raw).collect())
    assert found == [(5, 3, 1e6, 20.0), (7, 5, -1e6, pytest.approx(-100 / 6)), (12, 11, 7.0, None)]


def test_prices_with_units_keep_every_clean_listing(spark, sf0001):
    plain = queries.clean_listings(spark, sf0001)
    units = queries.clean_listings_with_units(spark, sf0001)
    others = [c for c in plain.columns if not c.startswith("price")]
    assert plain.select(others).exceptAll(units.select(others)).count() == 0
    assert units.agg(F.min("price")).first()[0] > plain.agg(F.min("price")).first()[0]

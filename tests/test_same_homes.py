"""Adverts of one home are found again. All listings are made up for the test."""

import random

from pyspark.sql import functions as F

from estatelens.functions.text import parse_price_with_units
from estatelens.operators.cleaning import clean_listings
from estatelens.operators.same_homes import BLOCK, _neighbours, group_listings
from estatelens.schema import RAW_LISTINGS


def test_adverts_of_one_home_are_grouped(spark):
    rng = random.Random(8)
    tags = ["Pool", "Gym", "Lift", "Garden", "Alarm", "Sauna", "Borehole", "Parking", "CCTV", "Balcony"]

    def home(i):
        # A third of all homes lie in one place.
        return {"title": f"Home {i}", "location_text": rng.choice(["Ribe", rng.choice(["Koda", "Mawa", "Nesi"])]), "bedrooms_text": f"{rng.randint(1, 6)} Bedrooms",
                "bathrooms_text": f"{rng.randint(1, 5)} Bathrooms", "size_text": f"{rng.randint(60, 900)} sqm", "price_text": f"KSh {rng.randint(50, 900)}00,000",
                "created_text": f"{rng.randint(1, 28)} {rng.choice(['March', 'May', 'June'])} 2026", "property_type": rng.choice(["House", "Villa"]),
                "amenities": rng.sample(tags, 5), "surroundings": rng.sample(["School", "Mall", "Hospital", "Park", "Church"], 2), "url": f"u{i}"}
    homes = [home(i) for i in range(600)]
    again = [h | {"title": f"Offer {i}", "url": f"v{i}", "location_text": h["location_text"].upper()} for i, h in enumerate(homes[:40])]
    again = [h | ({"bathrooms_text": None} if i % 2 else {"amenities": h["amenities"][:4]}) for i, h in enumerate(again)]
    copies = [homes[50] | {"title": f"Copy {i}", "url": f"w{i}"} for i in range(60)]  # more than are compared with one another
    rescraped = [h | {"price_text": "KSh 9,000,000"} if i % 3 else h for i, h in enumerate(homes[100:300])]
    rows = [{"seq": i, "scraped_at": None} | h for i, h in enumerate([*homes, *again, *copies, *rescraped])]
    raw = spark.createDataFrame([tuple(r[f] for f in RAW_LISTINGS.names) for r in rows], RAW_LISTINGS)
    found = group_listings(clean_listings(raw, parse_price_with_units), raw).collect()
    groups = {r.seq: r.home for r in found}
    assert groups == {i: i for i in range(600)} | {600 + i: i for i in range(40)} | {640 + i: 50 for i in range(60)}
    assert {r.adverts for r in found if r.home == 50} == {61} and sum(r["first"] for r in found) == 600
    empty = raw.where(F.lit(False))
    assert group_listings(clean_listings(empty), empty).count() == 0


def test_neighbours_are_found_across_blocks_without_a_join_of_rows(spark):
    rows = spark.range(2 * BLOCK + 5).select((F.col("id") * 3).alias("seq"))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        near = _neighbours(rows, [F.col("seq")], 10)
        assert "SortMergeJoin" not in near._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.a.seq // 3, r.b.seq // 3) for r in near.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    size = 2 * BLOCK + 5
    assert found == [(i, j) for i in range(size) for j in range(i + 1, min(i + 11, size))]

"""Edge cases of the text-parsing expressions."""

import pytest
from pyspark.sql import functions as F

from estatelens.functions import size as SZ
from estatelens.functions import text as TX

SIZES = [
    ("250 m²", "250 sqm", 250.0),
    ("350 – 400 sqm", "350–400 sqm", 400.0),
    ("465 to 476 SQM", "465–476 sqm", 476.0),
    ("2,500 sq. ft.", "2500 sq ft", 232.2575),
    ("1/4 acre", "1/4 acre", 1011.715),
    ("1/2-acre", "1/2 acre", 2023.43),
    ("300 sqm on 1/8 acre", "1/8 acre", 505.8575),
    ("900 sqm on 1/8 acre", "900 sqm", 505.8575),
    ("80 sqm flat and 200 sqm house", "200 sqm", 80.0),
    ("20 sqm", None, 20.0),
    ("310 sqft", None, 28.79993),
    ("0.04 acre", None, 161.8744),
    ("200 square metres", None, None),
    ("1 1/2 acres", "1/2 acre", 2023.43),
    ("1/0 acre", None, None),
    ("N/A", None, None),
    ("", None, None),
    (None, None, None),
]


def test_size_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in SIZES], "t string")
    rows = df.select(SZ.mine_size_mentions("t").alias("label"), SZ.normalize_size("t").alias("sqm")).collect()
    for (text, label, sqm), row in zip(SIZES, rows):
        assert row["label"] == label, text
        if sqm is None:
            assert row["sqm"] is None, text
        else:
            assert row["sqm"] == pytest.approx(sqm, rel=1e-9), text


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("title,expected", [
    ("5 Bed Townhouse", "Townhouse"), ("House with apartment", "Apartment"), ("Penthouse", "House"),
    ("Studio in Westlands", "Land"), ("Studio", "Unknown"), ("MANSION", "Mansion"), (None, "Unknown")])
def test_property_type(spark, title, expected):
    assert _one(spark, TX.property_type, title) == expected


@pytest.mark.parametrize("text,expected", [
    ("Hillside Area, City", "Hillside"), ("Old Town estate", "Old Town"), ("Town", "Town"), (", City", ""),
    ("\tRibe AREA , x", "Ribe"), ("NAME", "NAME"), ("Ñgaro Heights", "Ñgaro Heights"), ("Kazo Town", "Kazo")])
def test_clean_location(spark, text, expected):
    assert _one(spark, TX.clean_location, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("KSh 29,500,000", 29500000.0), ("1.5M", 1.5), ("KSh. 5,000", 0.5), ("No price", None), ("1.2.3", None),
    ("KSh 0", 0.0), (None, None), ("  KSh 12350000  ", 12350000.0)])
def test_parse_price(spark, text, expected):
    assert _one(spark, TX.parse_price, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("5 Bedrooms", 5), ("2.5 Bathrooms", 2), ("Studio", None), ("N/A", None), ("99999999999 rooms", None)])
def test_first_int(spark, text, expected):
    assert _one(spark, TX.first_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("09 February 2026", "2026-02-09"), ("9 february 2026", "2026-02-09"), ("09  February   2026", "2026-02-09"),
    ("09 Feb 2026", None), ("31 February 2026", None), ("N/A", None), (None, None)])
def test_created_date(spark, text, expected):
    got = _one(spark, TX.parse_created_date, text)
    assert (None if got is None else got.isoformat()) == expected


def test_tags(spark):
    df = spark.createDataFrame([(["Alarm", " Garden ", "", " ", "Alarm"],), (None,), ([],)], "a array<string>")
    got = [r[0] for r in df.select(TX.clean_tags("a")).collect()]
    assert got == [["Alarm", "Garden", "Alarm"], [], []]
    assert _one(spark, TX.split_tags, "Alarm,,Alarm") == ["Alarm", "Alarm"]
    assert _one(spark, TX.split_tags, None) == []

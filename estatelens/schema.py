"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TAGS = T.ArrayType(_S, containsNull=True)

RAW_LISTINGS = T.StructType([
    T.StructField("seq", _L, False),
    T.StructField("title", _S),
    T.StructField("property_type", _S),
    T.StructField("price_text", _S),
    T.StructField("location_text", _S),
    T.StructField("bedrooms_text", _S),
    T.StructField("bathrooms_text", _S),
    T.StructField("size_text", _S),
    T.StructField("amenities", _TAGS),
    T.StructField("surroundings", _TAGS),
    T.StructField("created_text", _S),
    T.StructField("url", _S),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

# The eleven scraped columns, without the ordering key and the scrape time.
RAW_TEXT_COLUMNS = ["title", "property_type", "price_text", "location_text",
                    "bedrooms_text", "bathrooms_text", "size_text", "amenities",
                    "surroundings", "created_text", "url"]

SCRAPED_PAGES = T.StructType([
    T.StructField("page_id", _L, False),
    T.StructField("url", _S),
    T.StructField("kind", _S),
    T.StructField("page_num", _I),
    T.StructField("status", _I),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", _S),
])

PRICE_REQUESTS = T.StructType([
    T.StructField("request_id", _L, False),
    T.StructField("size_sqm", _D),
    T.StructField("bedrooms", _I),
    T.StructField("bathrooms", _I),
    T.StructField("amenity_count", _I),
    T.StructField("location", _S),
    T.StructField("requested_at", T.TimestampNTZType()),
])

MODEL_PREDICTIONS = T.StructType([
    T.StructField("seq", _L),
    T.StructField("model", _S),
    T.StructField("split", _S),
    T.StructField("actual", _D),
    T.StructField("predicted", _D),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model", _S),
    T.StructField("feature", _S),
    T.StructField("weight", _D),
])

CLEAN_COLUMNS = ["seq", "title", "property_type", "location", "bedrooms", "bathrooms",
                 "size_sqm", "amenities", "surroundings", "price", "price_millions",
                 "price_per_sqm", "amenity_count", "month", "year", "url", "created_date"]

CLEAN_LISTINGS = T.StructType([
    T.StructField("seq", _L, False),
    T.StructField("title", _S),
    T.StructField("property_type", _S),
    T.StructField("location", _S),
    T.StructField("bedrooms", _I),
    T.StructField("bathrooms", _I),
    T.StructField("size_sqm", _D),
    T.StructField("amenities", _TAGS),
    T.StructField("surroundings", _TAGS),
    T.StructField("price", _D),
    T.StructField("price_millions", _D),
    T.StructField("price_per_sqm", _D),
    T.StructField("amenity_count", _I),
    T.StructField("month", _I),
    T.StructField("year", _I),
    T.StructField("url", _S),
    T.StructField("created_date", T.DateType()),
])

# Model feature order shared by training and scoring.
TOP_LOCATIONS = 10
FEATURE_COLUMNS = (["size_sqm", "bedrooms", "bathrooms", "amenity_count"]
                   + [f"loc_{i}" for i in range(TOP_LOCATIONS)])

# Model names in their reporting order.
MODEL_ORDER = ["Linear Regression", "Random Forest", "Tuned Random Forest", "Gradient Boosting"]

"""A data dictionary documented from a table's own data.

One record per column: position, name, Spark SQL type, a description, an
example value (the value at the smallest ``seq`` where the column is set)
and the non-null count. All examples and counts come from one aggregation
pass; the dictionary is written as JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Descriptions of the raw listing columns.
RAW_DESCRIPTIONS = {
    "seq": "Scrape order of the card; unique, and the order used by keep-first rules",
    "title": "Card heading as shown on the listing card",
    "property_type": "Property type word found in the title, or Unknown",
    "price_text": "Asking price exactly as displayed, including currency text",
    "location_text": "Location line of the card: area or estate name, then city",
    "bedrooms_text": "Bedroom badge text such as '3 Bedrooms'",
    "bathrooms_text": "Bathroom badge text such as '2 Bathrooms'",
    "size_text": "Floor or plot size as written: square metres, square feet or acres",
    "amenities": "Amenity tags from the internal and external feature sections, in page order",
    "surroundings": "Nearby-place tags from the listing's Nearby section",
    "created_text": "Date the listing was created, as written on its detail page",
    "url": "Link to the listing's detail page",
    "scraped_at": "Time the card was scraped",
}


def _example(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """Rendered example and the condition a row must meet to supply it."""
    if isinstance(dtype, T.ArrayType):
        return F.array_join(col, ", "), col.isNotNull() & (F.size(col) > 0)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss"), col.isNotNull()
    return col.cast("string"), col.isNotNull()


def data_dictionary(df: DataFrame, descriptions: dict[str, str] = RAW_DESCRIPTIONS,
                    order_col: str = "seq") -> DataFrame:
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        shown, ok = _example(F.col(f.name), f.dataType)
        aggs.append(F.min_by(shown, F.when(ok, F.col(order_col))).alias(f"e{i}"))
        aggs.append(F.count(F.col(f.name)).alias(f"n{i}"))
    row = df.agg(*aggs)
    recs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(descriptions.get(f.name, "")).alias("description"),
                     F.col(f"e{i}").alias("example"), F.col(f"n{i}").cast("bigint").alias("non_null"))
            for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*recs)))


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    dictionary.coalesce(1).write.mode("overwrite").json(path)

"""Model features from clean listings, and the encodings they use.

Training and scoring must encode the same way, so the learned parts -- the
bathroom median, the ten-location vocabulary and the feature order -- are a
small ``FeatureSpec`` that is saved with a model and applied to any table
with the same columns (clean listings or price requests).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators import market
from estatelens.operators.quantiles import exact_quantiles
from estatelens.operators.ranking import top_ranked
from estatelens.schema import FEATURE_COLUMNS, TOP_LOCATIONS

TEST_SHARE = 0.2
SPLIT_SEED = 42


@dataclass
class FeatureSpec:
    bathrooms_median: float | None
    locations: list[str]
    feature_order: list[str] = field(default_factory=lambda: list(FEATURE_COLUMNS))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))


def modelling_rows(clean: DataFrame) -> DataFrame:
    """Clean listings usable for a log-price model (positive price)."""
    return clean.where(F.col("price") > 0)


def overall_median(df: DataFrame, col: str) -> float | None:
    """Exact median of a column over all rows (one scalar to the driver)."""
    one = df.select(F.lit(0).alias("_all"), col)
    row = exact_quantiles(one, ["_all"], col, [0.5], ["m"]).select("m").first()
    return None if row is None else row["m"]


def fit_feature_spec(rows: DataFrame, k: int = TOP_LOCATIONS) -> FeatureSpec:
    return FeatureSpec(bathrooms_median=overall_median(rows, "bathrooms"),
                       locations=market.top_locations(rows, k))


def location_indicators(location: Column, locations: list[str], k: int = TOP_LOCATIONS) -> list[Column]:
    """loc_i is 1.0 when the location equals the i-th vocabulary entry; an
    unseen location (or a shorter vocabulary) gives zeros."""
    cols = []
    for i in range(k):
        if i < len(locations):
            cols.append(F.coalesce((location == F.lit(locations[i])).cast("double"), F.lit(0.0)).alias(f"loc_{i}"))
        else:
            cols.append(F.lit(0.0).alias(f"loc_{i}"))
    return cols


def feature_columns(spec: FeatureSpec) -> list[Column]:
    bath = F.col("bathrooms").cast("double")
    if spec.bathrooms_median is not None:
        bath = F.coalesce(bath, F.lit(float(spec.bathrooms_median)))
    return ([F.col("size_sqm").cast("double").alias("size_sqm"),
             F.coalesce(F.col("bedrooms").cast("double"), F.lit(0.0)).alias("bedrooms"),
             bath.alias("bathrooms"),
             F.col("amenity_count").cast("double").alias("amenity_count")]
            + location_indicators(F.col("location"), spec.locations))


def apply_features(df: DataFrame, spec: FeatureSpec, keep: list[str] = ["seq"]) -> DataFrame:
    return df.select(*keep, *feature_columns(spec))


def listing_features(clean: DataFrame, spec: FeatureSpec | None = None) -> tuple[DataFrame, FeatureSpec]:
    """Features and the log-price label for every clean listing with a
    positive price; the spec is learned from these rows unless given."""
    rows = modelling_rows(clean)
    spec = spec or fit_feature_spec(rows)
    out = rows.select("seq", *feature_columns(spec), F.log(F.col("price_millions")).alias("label"))
    return out, spec


def split_column(url: Column, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """'test' or 'train' from a hash of the seed and the url (a null url
    hashes as empty text): the same url always lands on the same side,
    whatever the partitioning or run."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(url, F.lit(""))))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < int(round(test_share * 100)), F.lit("test")).otherwise(F.lit("train"))


def with_split(clean_like: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    return clean_like.withColumn("split", split_column(F.col("url"), test_share, seed))


def encode_all_locations(clean: DataFrame) -> DataFrame:
    """Dummy coding of every location against the first in sorted order.

    The numbering runs over the distinct-location vocabulary; the join back
    is on the location, with one row per location on the small side.
    """
    locs = clean.select("location").distinct()
    levels = locs.select((F.count(F.lit(1)) - 1).cast("int")).scalar()
    numbered = top_ranked(locs, [F.asc("location")], None, "pos").select(
        "location", F.when(F.col("pos") > 1, F.col("pos") - 2).cast("int").alias("location_level"))
    return (clean.join(numbered, "location")
            .select("seq", "location", "location_level", levels.alias("levels")))


def encode_amenities(clean: DataFrame, names: list[str] | None = None, k: int = 10,
                     keep: list[str] | None = None) -> DataFrame:
    names = market.top_amenities(clean, k) if names is None else names
    cols = [(F.array_contains("amenities", names[i]).cast("double") if i < len(names) else F.lit(0.0)).alias(f"amen_{i}")
            for i in range(k)]
    return clean.select("seq", *(keep or []), *cols)

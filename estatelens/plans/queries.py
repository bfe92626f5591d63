"""Named queries: each takes a session and the folder holding the source
tables, runs a job over the whole tables and returns its result DataFrame.

Queries over clean listings first run the cleaning job, which replaces the
clean listings table, and then read that table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import size as SZ
from estatelens.functions import text as TX
from estatelens.operators import (cleaning, dedup, extraction, features, known_market, locations, market, price_history,
                                  profile, same_homes)
from estatelens.operators.ranking import top_ranked
from estatelens.plans import jobs
from estatelens.sources import dictionary, tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_raw_listings(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.current_clean_listings(spark, tables_dir)


# ---------------------------------------------------------------- cleaning

def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning job, always run; returns the clean table as written."""
    return jobs.run_clean_listings(spark, tables_dir)


def dedup_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_raw_listings(_raw(spark, tables_dir))


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.duplicate_counts(_raw(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(_raw(spark, tables_dir))


def quarantine_rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_quarantine(spark, tables_dir)


def parse_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    price = TX.parse_price("price_text")
    return _raw(spark, tables_dir).select(
        "seq", "price_text", price.alias("price"), TX.to_millions(price).alias("price_millions"))


def _priced_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_raw_listings(_raw(spark, tables_dir)).where(cleaning.critical_present())


def price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = _priced_dedup(spark, tables_dir).select(TX.parse_price("price_text").alias("p"))
    return prices.agg(F.min("p").alias("min_price"), F.max("p").alias("max_price"),
                      F.count("p").alias("priced_rows"))


def normalize_listing_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("seq", "size_text", SZ.normalize_size("size_text").alias("size_sqm"))


def classify_property_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    pt = TX.property_type("title")
    return _raw(spark, tables_dir).select(
        "seq", pt.alias("property_type"),
        F.coalesce(pt == F.col("property_type"), F.lit(False)).alias("matches_raw"))


def normalize_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned location of every row with location text, and the first seq
    of its (raw text, cleaned) pair. The pair minimum is aggregated and
    joined back on the pair, so a hot pair is combined map-side."""
    rows = (_raw(spark, tables_dir).where(F.col("location_text").isNotNull())
            .select("seq", "location_text", TX.clean_location("location_text").alias("location")))
    firsts = rows.groupBy("location_text", "location").agg(F.min("seq").alias("first_seq"))
    return rows.join(firsts, ["location_text", "location"]).select(
        "seq", "location_text", "location", "first_seq")


def parse_room_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select(
        "seq", TX.first_int("bedrooms_text").alias("bedrooms"),
        TX.first_int("bathrooms_text").alias("bathrooms"))


def parse_created_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = TX.parse_created_date("created_text")
    return _raw(spark, tables_dir).select(
        "seq", d.alias("created_date"), F.month(d).alias("month"), F.year(d).alias("year"),
        TX.year_month_label(d).alias("year_month"))


def location_mapping(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    rows = _priced_dedup(spark, tables_dir).select(
        "seq", "location_text", TX.clean_location("location_text").alias("location"))
    firsts = rows.groupBy("location_text", "location").agg(F.min("seq").alias("first_seq"))
    return top_ranked(firsts, [F.asc("first_seq")], n, "position").select(
        "position", "location_text", "location", "first_seq")


def first_listings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    first = _clean(spark, tables_dir).orderBy("seq").limit(n).select("seq", "price_millions", "size_sqm")
    raw = _raw(spark, tables_dir).select("seq", "price_text", "size_text")
    # ``first`` holds at most n rows, so it is broadcast.
    return raw.join(F.broadcast(first), "seq").select(
        "seq", "price_text", "price_millions", "size_text", "size_sqm")


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.distinct_locations(_clean(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_summary(_clean(spark, tables_dir))


# ------------------------------------------------------------------ market

def median_price_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.median_price_by_location(_clean(spark, tables_dir), 15)


def median_price_per_sqm_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.median_price_per_sqm_by_location(_clean(spark, tables_dir), 15)


def approx_median_price_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_median_price_by_location(_clean(spark, tables_dir))


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.monthly_price_trend(_clean(spark, tables_dir))


def location_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.location_frequency(_clean(spark, tables_dir), 10)


def amenity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.amenity_frequency(_clean(spark, tables_dir), 10)


def amenity_price_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.amenity_price_impact(_clean(spark, tables_dir), 10)


def bed_bath_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.bed_bath_crosstab(_clean(spark, tables_dir))


def size_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.size_price_correlation(_clean(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.correlation_matrix(_clean(spark, tables_dir))


def clean_listings_with_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with 'M' suffixes and 'KSh.' prefixes read as meant, written beside the clean table."""
    return jobs.run_clean_with_units(spark, tables_dir)


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a listing's asking price between scrapes."""
    return price_history.price_changes(_raw(spark, tables_dir))


def repeat_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price index that follows the same homes between scrapes."""
    return price_history.repeat_price_index(_raw(spark, tables_dir))


def amenity_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of amenities that listings often have together."""
    return market.amenity_combinations(_clean(spark, tables_dir))


def same_home_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listings that advertise one home under different urls, titles or prices."""
    return same_homes.group_listings(jobs.current_clean_with_units(spark, tables_dir), _raw(spark, tables_dir))


def merge_location_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name for each location written in several ways."""
    return locations.merge_spellings(_clean(spark, tables_dir))


def complete_case_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of the market dashboard, over listings that have all five values."""
    columns = ["price_millions", "size_sqm", "bedrooms", "bathrooms", "amenity_count"]
    return market.correlation_matrix(_clean(spark, tables_dir), columns, complete_rows=True).withColumnRenamed("pairs", "listings")


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.value_histograms(_clean(spark, tables_dir))


def price_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.density_curve(_clean(spark, tables_dir))


def location_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.box_stats(_clean(spark, tables_dir))


def size_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.size_price_trend(_clean(spark, tables_dir))


def size_price_trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend line of price on size with its 95% band."""
    return market.size_price_trend_band(_clean(spark, tables_dir))


def listings_in_frequent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.filter_locations(_clean(spark, tables_dir))


def listings_in_top_price_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.listings_in_top_price_locations(_clean(spark, tables_dir), 15)


def listings_with_amenity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.listings_with_amenity(_clean(spark, tables_dir), "Garden")


def price_size_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_size_points(_clean(spark, tables_dir))


# -------------------------------------------------------------- evaluation

def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_model_predictions(spark, tables_dir)


# ---------------------------------------------------------------- features

def listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_listing_features(spark, tables_dir)


def encode_all_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.encode_all_locations(_clean(spark, tables_dir))


def encode_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.encode_amenities(_clean(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = features.modelling_rows(_clean(spark, tables_dir))
    return rows.select("seq", features.split_column(F.col("url")).alias("split"))


# ---------------------------------------------------------------- requests

def validate_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_validate_requests(spark, tables_dir)


def market_median_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price in each request's location, from listings scraped by then."""
    scraped = jobs.current_clean_with_units(spark, tables_dir).join(_raw(spark, tables_dir).select("seq", "scraped_at"), "seq")
    return known_market.medians_at_request(jobs.run_validate_requests(spark, tables_dir), scraped)


# ------------------------------------------------------- input and output


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document the raw table from its data and write it as JSON Lines."""
    path = tables.output(spark, tables_dir, "data_dictionary", uuid.uuid4().hex)
    dictionary.write_dictionary(dictionary.data_dictionary(_raw(spark, tables_dir)), path)
    return spark.read.schema(
        "position int, column_name string, data_type string, description string, example string, non_null bigint"
    ).json(path).select("position", "column_name", "data_type", "description", "example", "non_null")


def profile_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(_raw(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(_raw(spark, tables_dir))


# -------------------------------------------------------------- extraction

def crawl_page_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = extraction.crawl_bounds(jobs.run_parse_index_pages(spark, tables_dir, reuse=True))
    return kept.select("page_num", "page_id", "card_count")


def pages_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch list for the next crawl: pages that only failed or were never fetched."""
    cards, _ = jobs.extracted_cards_and_details(spark, tables_dir)
    return extraction.pages_to_fetch(tables.read_scraped_pages(spark, tables_dir),
                                     jobs.run_parse_index_pages(spark, tables_dir, reuse=True), cards)


def extract_card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards, _ = jobs.extracted_cards_and_details(spark, tables_dir)
    return cards.select("page_num", "card_pos", "url", "title", "price_text", "location_text",
                        "bedrooms_text", "bathrooms_text", "size_badge")


def extract_detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    details = extraction.detail_fields(jobs.run_parse_detail_pages(spark, tables_dir, reuse=True))
    return details.select("url", "created_text", "amenities", "surroundings")


def join_cards_to_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards, details = jobs.extracted_cards_and_details(spark, tables_dir)
    return extraction.join_cards_to_details(cards, details).select(
        "page_num", "card_pos", "url", "title", "price_text", "has_detail", "created_text",
        "amenities", "surroundings")


def extract_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_extract_raw_listings(spark, tables_dir)


def clean_crawled_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings straight from the stored pages."""
    return jobs.run_clean_crawled_listings(spark, tables_dir)


def listing_size_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards, details = jobs.extracted_cards_and_details(spark, tables_dir)
    return extraction.size_sources(extraction.join_cards_to_details(cards, details))


def mine_size_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest plausible area mentioned in every card and detail description."""
    stamp = jobs.page_stamp(spark, tables_dir)
    index = jobs.run_parse_index_pages(spark, tables_dir, reuse=True, stamp=stamp)
    details = jobs.run_parse_detail_pages(spark, tables_dir, reuse=True, stamp=stamp)
    return extraction.description_sizes(index, details)

"""The cleaning job: raw scraped listings to the typed clean listings table.

Order matters and is part of the result: deduplication runs before any
validity filter, so an unusable first copy still hides a later valid one.

Stages, in order:

1. keep the first row of each url, then of each (title, price text);
2. drop rows with no price text or no location text;
3. drop rows whose price does not parse;
4. keep sizes between 10 and 2000 m² inclusive (which drops missing sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelens import schema as S
from estatelens.functions import size as SZ
from estatelens.functions import text as TX
from estatelens.operators import dedup

MIN_SIZE_SQM = 10.0
MAX_SIZE_SQM = 2000.0

# Stages of the cleaning funnel and the reason a row removed there gets.
STAGES = [
    (1, "raw", None),
    (2, "dedup_url", "duplicate_url"),
    (3, "dedup_title_price", "duplicate_title_price"),
    (4, "critical_present", "missing_price_or_location"),
    (5, "price_parsed", "price_unparsed"),
    (6, "size_in_range", "size_out_of_range"),
]


def critical_present() -> Column:
    return F.col("price_text").isNotNull() & F.col("location_text").isNotNull()


def size_in_range(size_col: Column) -> Column:
    return size_col.between(MIN_SIZE_SQM, MAX_SIZE_SQM)


def parse_columns(df: DataFrame, read_price=TX.parse_price) -> DataFrame:
    """Typed columns derived from the raw texts; narrow, no shuffle."""
    created = TX.parse_created_date("created_text")
    amenities = TX.clean_tags("amenities")
    price = read_price("price_text")
    size = SZ.normalize_size("size_text")
    return (df.withColumn("price", price)
              .withColumn("size_sqm", size)
              .withColumn("location", TX.clean_location("location_text"))
              .withColumn("bedrooms", TX.first_int("bedrooms_text"))
              .withColumn("bathrooms", TX.first_int("bathrooms_text"))
              .withColumn("created_date", created)
              .withColumn("amenities", amenities)
              .withColumn("surroundings", TX.clean_tags("surroundings")))


def finish_clean(df: DataFrame, extra: list[str] = []) -> DataFrame:
    """Derived measures and the clean column order (plus ``extra`` columns)."""
    return (df.withColumn("price_millions", TX.to_millions("price"))
              .withColumn("price_per_sqm", F.try_divide("price", "size_sqm"))
              .withColumn("amenity_count", F.size("amenities").cast("int"))
              .withColumn("month", F.month("created_date"))
              .withColumn("year", F.year("created_date"))
              .select(*S.CLEAN_COLUMNS, *extra))


def clean_listings(raw: DataFrame, read_price=TX.parse_price) -> DataFrame:
    """Clean listings from raw listings: one row per surviving raw row.

    ``read_price`` makes the price from the price text.
    """
    kept = dedup.dedup_raw_listings(raw).where(critical_present())
    parsed = parse_columns(kept, read_price)
    return finish_clean(parsed.where(F.col("price").isNotNull()
                                     & size_in_range(F.col("size_sqm"))))


def annotate_removals(raw: DataFrame) -> DataFrame:
    """Every raw row with the first cleaning stage that removes it.

    Adds ``reason`` (null for rows that survive) and ``kept_seq`` (for the
    duplicate reasons, the seq of the row kept in its place). The url and
    (title, price) winners are aggregated per key and joined back on the key;
    adaptive execution splits the partition of a hot key on the large side.
    """
    url_first = raw.groupBy("url").agg(F.min("seq").alias("url_kept"))
    with_url = raw.join(url_first, raw["url"].eqNullSafe(url_first["url"]), "left") \
                  .drop(url_first["url"])
    survivors = with_url.where(F.col("seq") == F.col("url_kept"))
    tp_first = survivors.groupBy("title", "price_text").agg(F.min("seq").alias("tp_kept"))
    with_tp = with_url.join(
        tp_first,
        with_url["title"].eqNullSafe(tp_first["title"])
        & with_url["price_text"].eqNullSafe(tp_first["price_text"]),
        "left").drop(tp_first["title"], tp_first["price_text"])
    price = TX.parse_price("price_text")
    size = SZ.normalize_size("size_text")
    reason = (F.when(F.col("seq") != F.col("url_kept"), F.lit("duplicate_url"))
               .when(F.col("seq") != F.col("tp_kept"), F.lit("duplicate_title_price"))
               .when(~critical_present(), F.lit("missing_price_or_location"))
               .when(price.isNull(), F.lit("price_unparsed"))
               .when(~F.coalesce(size_in_range(size), F.lit(False)), F.lit("size_out_of_range")))
    kept_seq = (F.when(F.col("seq") != F.col("url_kept"), F.col("url_kept"))
                 .when(F.col("seq") != F.col("tp_kept"), F.col("tp_kept")))
    return with_tp.withColumn("reason", reason).withColumn("kept_seq", kept_seq)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning removes, with the first reason and the kept row."""
    return (annotate_removals(raw).where(F.col("reason").isNotNull())
            .select("seq", "reason", F.col("kept_seq").cast("bigint").alias("kept_seq")))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each stage: one aggregation pass over the annotated rows."""
    counts = annotate_removals(raw).agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count_if(F.col("reason") == r).alias(r) for _, _, r in STAGES if r])
    rows = [F.struct(F.lit(order).alias("stage_order"), F.lit(stage).alias("stage"),
                     (F.lit(0) if r is None else F.col(r)).cast("bigint").alias("removed"))
            for order, stage, r in STAGES]
    exploded = counts.select("raw", F.inline(F.array(*rows)))
    # Six rows from a one-row aggregate: the running sum is tiny.
    removed_so_far = F.sum("removed").over(
        Window.orderBy("stage_order").rowsBetween(Window.unboundedPreceding, 0))
    return exploded.select(
        F.col("stage_order").cast("int"), "stage",
        (F.col("raw") - removed_so_far).cast("bigint").alias("rows"),
        F.col("removed"))

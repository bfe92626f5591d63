"""Listings that advertise one home under different urls, titles or prices, by probabilistic record linkage."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.text import parse_price_with_units
from estatelens.operators.cleaning import parse_columns
from estatelens.operators.components import components
from estatelens.operators.price_history import successive
from estatelens.operators.ranking import number_rows

FIELDS = ["place", "property_type", "bedrooms", "bathrooms", "size_sqm", "price", "created_date", "amenities", "surroundings"]
# Orders in which two listings of one home come close together, whichever few fields differ.
ORDERS = [["place", "size_sqm", "bedrooms", "amenities", "seq"], ["amenities", "size_sqm", "surroundings", "seq"],
          ["created_date", "size_sqm", "bedrooms", "place", "seq"]]
# Each listing is compared with so many that follow it in each order.
NEIGHBOURS = 10
# So many listings that follow one another in an order are compared in one place.
BLOCK = 1_000
# Another advert differs more than a second scrape does, so no field counts as surer than this.
MOST_ALIKE = 0.95
# Evidence of odds T arises by chance in at most one of T pairs. As n listings form n * n / 2 pairs, a link needs odds of
# n times this, and then at most one listing in 10,000 has a link by chance, if fields are independent.
ODDS = 10_000


def _described(listings: DataFrame) -> DataFrame:
    tags = [F.array_sort(F.array_distinct(c)).alias(c) for c in ("amenities", "surroundings")]
    return listings.select("seq", "url", F.lower("location").alias("place"), *[c for c in FIELDS[1:-2]], *tags)


def _alike(field: str, a: Column, b: Column) -> Column:
    """Whether two values of a field agree; null if either is missing, which is no evidence."""
    if field in ("amenities", "surroundings"):
        return F.when((F.size(a) > 0) & (F.size(b) > 0), F.size(F.array_intersect(a, b)) >= 0.75 * F.size(F.array_union(a, b)))
    if field in ("size_sqm", "price"):
        return F.abs(a - b) <= (0.01 if field == "size_sqm" else 0.15) * F.greatest(a, b)
    return a == b


def _neighbours(rows: DataFrame, order: list[Column], reach: int) -> DataFrame:
    """Pairs ``a``, ``b`` of rows that are at most ``reach`` places apart in ``order``."""
    placed = number_rows(rows, order, "at", "long").select("at", F.struct(*rows.columns).alias("a"))
    # Rows travel once, to the block of their place; only the first ones of a block go to the block before it too.
    own, before = F.floor(F.col("at") / BLOCK), F.floor((F.col("at") - reach) / BLOCK)
    blocks = placed.withColumn("block", F.explode(F.array_distinct(F.array(own, before))))
    after = Window.partitionBy("block").orderBy("at").rowsBetween(1, reach)
    return blocks.withColumn("near", F.collect_list("a").over(after)).where(F.col("block") == own).select("a", F.explode("near").alias("b"))


def _shares(alike: DataFrame) -> dict[str, float]:
    """How often each field agrees, counting one agreement and one difference more than were seen."""
    row = alike.agg(*[((F.count_if(c) + 1) / (F.count(c) + 2)).alias(c) for c in FIELDS]).first()
    return row.asDict()


def group_listings(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """``seq``, ``home`` (smallest seq that advertises the same home), ``adverts`` of that home and ``first`` (it is that one).

    A field that agrees or differs changes the odds of a pair by how often it does so
    for one home, learned from repeated scrapes of a url in ``raw``, and for two homes drawn
    at random. Listings are compared with their neighbours in several orders, so work grows
    with the listings however alike they are; equal ones are linked through one another.
    """
    rows = _described(listings).drop("url").checkpoint()
    scrapes = _described(parse_columns(raw.where("url is not null"), parse_price_with_units))
    same = _shares(successive(scrapes).select(*[_alike(c, F.col(c), F.col(f"previous_{c}")).alias(c) for c in FIELDS]))

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.select("a.seq", F.col("b.seq").alias("other"), *[_alike(c, F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in FIELDS])

    chance = _shares(compared(_neighbours(rows, [F.xxhash64("seq"), F.col("seq")], 1)))  # neighbours by hash are random pairs
    evidence = F.lit(0.0)
    for c in FIELDS:
        m, u = min(same[c], MOST_ALIKE), chance[c]
        evidence += F.when(F.col(c), log2(m / u)).when(~F.col(c), log2((1 - m) / (1 - u))).otherwise(0.0)
    needed = log2(ODDS * max(rows.count(), 1))
    links = None
    for order in ORDERS:
        near = compared(_neighbours(rows, [F.asc(c) for c in order], NEIGHBOURS)).where(evidence >= needed)
        near = near.select(F.col("seq").alias("a"), F.col("other").alias("b"))
        links = near if links is None else links.union(near)
    found = rows.select("seq").join(components(links).withColumnRenamed("id", "seq"), "seq", "left")
    found = found.select("seq", F.coalesce("component", "seq").alias("home")).checkpoint()
    adverts = found.groupBy("home").agg(F.count("*").alias("adverts"))
    return found.join(adverts, "home").select("seq", "home", "adverts", (F.col("seq") == F.col("home")).alias("first"))

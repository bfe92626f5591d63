"""Extraction jobs: stored index and detail pages to raw listing records.

Index pages and detail pages are each parsed once (``functions.html``); the
parsed pages are written out, so the crawl bound, the cards and the join all
read the parsed rows instead of parsing again.

Crawl rule: failed fetches are skipped and never end the crawl; the crawl
ends before the first successfully fetched index page that has no cards.
When a page number was fetched successfully more than once, the latest
fetch (highest ``page_id``) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import html as H
from estatelens.functions.size import mine_size_mentions
from estatelens.functions.text import property_type, trim_ws

# seq of an extracted card: page number times 2^20 plus its position.
SEQ_PAGE_FACTOR = 1 << 20

INTERNAL_WORDS = ["internal features", "external features"]
NEARBY_WORD = "nearby"


def successful() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_fetch(pages: DataFrame, key: str) -> DataFrame:
    """One successful fetch per ``key``: the one with the highest page_id.

    ``pages`` are parsed in the scan already, so page bodies are never
    shuffled; the choice is made on (key, page_id) alone.
    """
    ids = pages.groupBy(key).agg(F.max("page_id").alias("page_id"))
    return pages.join(ids.select("page_id"), "page_id", "left_semi")


def parse_index_pages(pages: DataFrame) -> DataFrame:
    """Successful index pages (latest fetch per page number), parsed."""
    index = pages.where((F.col("kind") == "index") & successful() & F.col("page_num").isNotNull())
    parsed = index.select("page_id", "page_num", "url", "fetched_at",
                          H.index_page_udf(F.col("html"), F.col("url")).alias("p"))
    return latest_fetch(parsed, "page_num").select("page_id", "page_num", "url", "fetched_at",
                         F.col("p.card_count").alias("card_count"), F.col("p.cards").alias("cards"))


def crawl_bounds(parsed_index: DataFrame) -> DataFrame:
    """Index pages the crawl keeps: numbered below the first empty page."""
    end = parsed_index.where(F.col("card_count") == 0).select(F.min("page_num")).scalar()
    return parsed_index.where(end.isNull() | (F.col("page_num") < end))


def pages_to_fetch(pages: DataFrame, parsed_index: DataFrame, cards: DataFrame) -> DataFrame:
    """What the next crawl has to fetch: index pages below the crawl's end and linked detail pages without any success.

    ``parsed_index`` tells where the crawl ends, ``cards`` which detail pages are linked. A page that was fetched has its
    ``attempts`` and ``last_status``; one that never was has 0 and null.
    """
    def attempts(kind: str, key: str) -> DataFrame:
        return (pages.where((F.col("kind") == kind) & F.col(key).isNotNull()).groupBy(key)
                .agg(F.max(successful()).alias("succeeded"), F.count("*").alias("attempts"),
                     F.max_by("status", "page_id").alias("last_status"), F.max_by("url", "page_id").alias("last_url")))

    end = parsed_index.where(F.col("card_count") == 0).select(F.min("page_num")).scalar()
    index = (attempts("index", "page_num").where(~F.col("succeeded") & (end.isNull() | (F.col("page_num") < end)))
             .select(F.lit("index").alias("kind"), "page_num", F.col("last_url").alias("url"), "attempts", "last_status"))
    detail = (cards.groupBy("url").agg(F.min("page_num").alias("page_num")).join(attempts("detail", "url"), "url", "left")
              .where(~F.coalesce("succeeded", F.lit(False)))
              .select(F.lit("detail").alias("kind"), "page_num", "url", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))
    return index.unionByName(detail)


def card_rows(kept_pages: DataFrame) -> DataFrame:
    """One row per card of the kept pages, with its position on the page."""
    return kept_pages.select("page_id", "page_num", "fetched_at",
                             F.posexplode("cards").alias("card_pos", "c"))


def _last(items: Column, keep) -> Column:
    return F.try_element_at(F.filter(items, keep), F.lit(-1))


def is_bedroom_badge(b: Column) -> Column:
    return b.contains("Bedroom")


def is_bathroom_badge(b: Column) -> Column:
    return ~b.contains("Bedroom") & b.contains("Bathroom")


def is_size_badge(b: Column) -> Column:
    lowered = F.lower(b)
    return (~b.contains("Bedroom") & ~b.contains("Bathroom")
            & (b.contains("m²") | lowered.contains("sq") | lowered.contains("acre")))


def card_fields(cards: DataFrame) -> DataFrame:
    """Fields of every linked card: defaults for missing elements, and the
    last badge of each class (bedrooms, then bathrooms, then sizes)."""
    badges = F.coalesce(F.col("c.badges"), F.array().cast("array<string>"))
    linked = cards.where(F.col("c.href").isNotNull())
    return linked.select(
        F.col("page_num").cast("int"), F.col("card_pos").cast("int"), F.col("c.href").alias("url"),
        F.coalesce(F.col("c.title"), F.lit("No title")).alias("title"),
        F.coalesce(F.col("c.price"), F.lit("No price")).alias("price_text"),
        F.coalesce(F.col("c.location"), F.lit("No location")).alias("location_text"),
        F.coalesce(_last(badges, is_bedroom_badge), F.lit("N/A")).alias("bedrooms_text"),
        F.coalesce(_last(badges, is_bathroom_badge), F.lit("N/A")).alias("bathrooms_text"),
        F.coalesce(_last(badges, is_size_badge), F.lit("N/A")).alias("size_badge"),
        F.col("c.description").alias("card_description"),
        "page_id", "fetched_at")


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """One parsed successful detail page per url."""
    detail = pages.where((F.col("kind") == "detail") & successful())
    parsed = detail.select("page_id", "url", H.detail_page_udf(F.col("html")).alias("d"))
    return latest_fetch(parsed, "url").select("url", "d.*")


def _section_items(sections: Column, keep) -> Column:
    chosen = F.filter(sections, lambda s: keep(F.lower(s["title"])))
    return F.flatten(F.transform(chosen, lambda s: s["items"]))


def is_feature_section(title: Column) -> Column:
    return title.contains(INTERNAL_WORDS[0]) | title.contains(INTERNAL_WORDS[1])


def is_nearby_section(title: Column) -> Column:
    return ~is_feature_section(title) & title.contains(NEARBY_WORD)


def detail_fields(parsed_details: DataFrame) -> DataFrame:
    """Creation text, amenities, surroundings and the mined detail size."""
    sections = F.coalesce(F.col("sections"), F.array().cast(
        "array<struct<title:string,items:array<string>>>"))
    created = trim_ws(F.regexp_replace(F.col("created_node"), F.lit(H.SELECTORS["created_label"]), F.lit("")))
    return parsed_details.select(
        "url", created.alias("created_text"),
        _section_items(sections, is_feature_section).alias("amenities"),
        _section_items(sections, is_nearby_section).alias("surroundings"),
        mine_size_mentions(F.coalesce(F.col("description"), F.col("page_text"))).alias("detail_size"))


def join_cards_to_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Every linked card with its detail fields; without a detail page the
    lists are empty and the date is missing. Details are one row per url."""
    empty = F.array().cast("array<string>")
    d = details.withColumn("_has", F.lit(True))
    joined = cards.join(d, "url", "left")
    return joined.select(
        "page_num", "card_pos", "url", "title", "price_text",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_detail"), "created_text",
        F.coalesce("amenities", empty).alias("amenities"),
        F.coalesce("surroundings", empty).alias("surroundings"),
        "location_text", "bedrooms_text", "bathrooms_text", "size_badge", "card_description",
        "detail_size", "fetched_at")


def size_text() -> Column:
    """Size label from the detail description, else the card description, else the size badge."""
    return F.coalesce(F.col("detail_size"), mine_size_mentions(F.col("card_description")), F.col("size_badge"))


def size_sources(joined: DataFrame) -> DataFrame:
    """The size label of each card and which of its three sources supplied it."""
    card_size = mine_size_mentions(F.col("card_description"))
    badge = F.when(F.col("size_badge") != "N/A", F.col("size_badge"))
    return joined.select(
        "page_num", "card_pos", "url", F.col("detail_size"), card_size.alias("card_size"), "size_badge",
        size_text().alias("size_text"),
        F.when(F.col("detail_size").isNotNull(), "detail").when(card_size.isNotNull(), "card_description")
         .when(badge.isNotNull(), "badge").alias("size_source"))


def raw_listings(joined: DataFrame) -> DataFrame:
    """Raw listing records in the raw listings layout, in crawl order."""
    return joined.select(
        (F.col("page_num").cast("long") * SEQ_PAGE_FACTOR + F.col("card_pos")).alias("seq"),
        "title", property_type("title").alias("property_type"), "price_text", "location_text",
        "bedrooms_text", "bathrooms_text", size_text().alias("size_text"), "amenities", "surroundings",
        F.coalesce(F.col("created_text"), F.lit("N/A")).alias("created_text"), "url",
        F.col("fetched_at").alias("scraped_at"))


def card_place(seq: Column) -> tuple[Column, Column]:
    """Page number and position on the page of the card that ``seq`` numbers."""
    return (F.floor(seq / SEQ_PAGE_FACTOR).cast("int").alias("page_num"),
            F.pmod(seq, F.lit(SEQ_PAGE_FACTOR)).cast("int").alias("card_pos"))


def description_sizes(parsed_index: DataFrame, parsed_details: DataFrame) -> DataFrame:
    """Size label mined from every card and detail description."""
    cards = card_rows(parsed_index).select(
        F.lit("card").alias("source"), "page_id", F.col("card_pos").cast("int"),
        F.col("c.href").alias("url"), F.col("c.description").alias("text"))
    details = parsed_details.select(
        F.lit("detail").alias("source"), F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("int").alias("card_pos"), "url",
        F.coalesce(F.col("description"), F.col("page_text")).alias("text"))
    texts = cards.unionByName(details).where(F.col("text").isNotNull())
    return texts.select("source", "page_id", "card_pos", "url", F.length("text").alias("text_chars"),
                        mine_size_mentions(F.col("text")).alias("size_label"))

"""Whole jobs that read the source tables and write durable outputs.

Outputs go under the session's output root (see ``estatelens.session``), in a
folder for each folder of source tables. Every run writes a new version:

* ``clean_listings/``      the clean listings table (Parquet), replaced per run,
  with ``clean_listings_source/`` naming the raw files and rules it came from
* ``quarantine_listings/`` raw rows that cleaning removed, with the reason
* ``listing_features/``    model features, with ``feature_spec/`` beside them
* ``parsed_index_pages/``, ``parsed_detail_pages/`` pages parsed once, each
  with a ``_source`` stamp naming the page files and reader version
* ``extracted_raw_listings/`` raw listing records read from the pages, and
  ``clean_crawled_listings/`` the clean listings made from them
* ``clean_listings_with_units/`` clean listings with price units read as meant
* ``price_requests_checked/`` every request once with its reject reason, and
  ``price_requests_rejected/`` the rejected ones
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import parse_price_with_units
from estatelens.operators import cleaning, extraction, features, requests
from estatelens.sources import tables


# Part of the clean table's source stamp: change it whenever a cleaning rule
# changes, so tables written under older rules are rebuilt, not reused.
CLEANING_RULES_VERSION = "2"
# The same for the parsed pages: change it whenever a page reader changes.
PAGE_READERS_VERSION = "2"


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under ``path`` (name, size, modification time).

    The listing is read as a table of file metadata (no file contents), and
    the order-free digest is aggregated by Spark, so a source of millions of
    files costs one small distributed job.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("s")).first()
    return f"{CLEANING_RULES_VERSION}:{path}:{row['n']}:{row['s']}"


def _read_stamp(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.text(path).first()
    except Exception:
        return None
    return None if row is None else row[0]


def _write_stamp(spark: SparkSession, path: str, stamp: str) -> None:
    spark.createDataFrame([(stamp,)], "stamp string").coalesce(1).write.mode("overwrite").text(path)


def run_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read raw listings with the declared schema, clean them, replace the
    clean listings table and return it as read back from storage.

    The table's source stamp is cleared before the write and set after it,
    so a run that fails half way never leaves a stamp on a partial table.
    """
    stamp_path = tables.output(spark, tables_dir, "clean_listings_source")
    stamp = source_fingerprint(spark, tables.table_path(tables_dir, "raw_listings"))
    _write_stamp(spark, stamp_path, "building")
    raw = tables.read_raw_listings(spark, tables_dir)
    clean = cleaning.clean_listings(raw)
    path = tables.output(spark, tables_dir, "clean_listings")
    clean = tables.publish(clean, path)
    _write_stamp(spark, stamp_path, stamp)
    return clean


def run_clean_with_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with 'M' suffixes and 'KSh.' prefixes read as meant, written beside the clean table."""
    clean = cleaning.clean_listings(tables.read_raw_listings(spark, tables_dir), parse_price_with_units)
    return tables.publish(clean, tables.output(spark, tables_dir, "clean_listings_with_units"))


def current_clean_with_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of ``run_clean_with_units``, made anew only if the raw files or the cleaning rules have changed."""
    stamp = source_fingerprint(spark, tables.table_path(tables_dir, "raw_listings"))
    return _written_or_reused(spark, tables.output(spark, tables_dir, "clean_listings_with_units"), stamp,
                              lambda: run_clean_with_units(spark, tables_dir), reuse=True)


def current_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listings table for the raw listings in ``tables_dir``.

    Reports, features and models all start from the clean table. When the
    table on storage was written from exactly the current raw files under
    the current rules it is read as it is; otherwise the cleaning job runs.
    """
    stamp = source_fingerprint(spark, tables.table_path(tables_dir, "raw_listings"))
    if _read_stamp(spark, tables.output(spark, tables_dir, "clean_listings_source")) == stamp:
        return read_clean_listings(spark, tables_dir)
    return run_clean_listings(spark, tables_dir)


def read_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listings table written by the last cleaning run."""
    return tables.read_published(spark, tables.output(spark, tables_dir, "clean_listings"))


def run_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the removed raw rows with their first removal reason beside the
    clean table and return them as read back."""
    raw = tables.read_raw_listings(spark, tables_dir)
    path = tables.output(spark, tables_dir, "quarantine_listings")
    return tables.publish(cleaning.quarantine(raw), path)


def write_spec(spark: SparkSession, spec: features.FeatureSpec, path: str) -> None:
    spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").text(path)


def run_listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write model features of the clean listings and the spec that made them
    (bathroom median, location vocabulary, feature order) for scoring."""
    clean = current_clean_listings(spark, tables_dir)
    feats, spec = features.listing_features(clean)
    path = tables.output(spark, tables_dir, "listing_features")
    write_spec(spark, spec, tables.output(spark, tables_dir, "feature_spec"))
    return tables.publish(feats, path)


def run_validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every request once; write accepted and rejected requests apart."""
    checked = requests.validate_requests(tables.read_price_requests(spark, tables_dir))
    path = tables.output(spark, tables_dir, "price_requests_checked")
    checked = tables.publish(checked, path)
    tables.publish(checked.where(F.col("reject_reason").isNotNull()),
                         tables.output(spark, tables_dir, "price_requests_rejected"))
    return checked


def _written_or_reused(spark: SparkSession, path: str, stamp: str, write, reuse: bool) -> DataFrame:
    """The table at ``path``: reused when ``reuse`` is set and its stamp equals
    ``stamp``, else written by ``write()`` between clearing and setting the
    stamp, so a failed write is never reused."""
    stamp_path = path + "_source"
    if not (reuse and _read_stamp(spark, stamp_path) == stamp):
        _write_stamp(spark, stamp_path, "building")
        write()
        _write_stamp(spark, stamp_path, stamp)
    return tables.read_published(spark, path)


def page_stamp(spark: SparkSession, tables_dir: str) -> str:
    """Stamp of the stored page files and the page reader version."""
    pages = source_fingerprint(spark, tables.table_path(tables_dir, "scraped_pages"))
    return f"readers {PAGE_READERS_VERSION}/{pages}"


def run_parse_index_pages(spark: SparkSession, tables_dir: str, reuse: bool = False,
                          stamp: str | None = None) -> DataFrame:
    """Parse the successful index pages once and keep the parsed rows.

    With ``reuse`` the rows parsed earlier from the same page files are read
    instead of parsing again. ``stamp`` passes a page stamp already taken.
    """
    path = tables.output(spark, tables_dir, "parsed_index_pages")

    def write():
        pages = tables.read_scraped_pages(spark, tables_dir)
        tables.publish(extraction.parse_index_pages(pages), path)
    return _written_or_reused(spark, path, stamp or page_stamp(spark, tables_dir), write, reuse)


def run_parse_detail_pages(spark: SparkSession, tables_dir: str, reuse: bool = False,
                           stamp: str | None = None) -> DataFrame:
    """Parse one successful detail page per url once and keep the rows
    (``reuse`` and ``stamp`` as for the index pages)."""
    path = tables.output(spark, tables_dir, "parsed_detail_pages")

    def write():
        pages = tables.read_scraped_pages(spark, tables_dir)
        tables.publish(extraction.parse_detail_pages(pages), path)
    return _written_or_reused(spark, path, stamp or page_stamp(spark, tables_dir), write, reuse)


def extracted_cards_and_details(spark: SparkSession, tables_dir: str,
                                reuse: bool = True) -> tuple[DataFrame, DataFrame]:
    stamp = page_stamp(spark, tables_dir)
    kept = extraction.crawl_bounds(run_parse_index_pages(spark, tables_dir, reuse, stamp))
    cards = extraction.card_fields(extraction.card_rows(kept))
    details = extraction.detail_fields(run_parse_detail_pages(spark, tables_dir, reuse, stamp))
    return cards, details


def run_extract_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages to the raw listings table, written as Parquet. The whole
    job: every page is parsed again."""
    cards, details = extracted_cards_and_details(spark, tables_dir, reuse=False)
    raw = extraction.raw_listings(extraction.join_cards_to_details(cards, details))
    path = tables.output(spark, tables_dir, "extracted_raw_listings")
    return tables.publish(raw, path)


def run_clean_crawled_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages to clean listings: extraction, then the cleaning job on its
    records. Both tables are written; a listing is named by its page and place."""
    clean = cleaning.clean_listings(run_extract_raw_listings(spark, tables_dir))
    placed = clean.select(*extraction.card_place(F.col("seq")), *[c for c in clean.columns if c != "seq"])
    return tables.publish(placed, tables.output(spark, tables_dir, "clean_crawled_listings"))

"""The clean table is rebuilt exactly when its raw source changes."""

import os
import tempfile

from pyspark.sql import functions as F

from estatelens.plans import jobs
from estatelens.sources import tables


def test_clean_table_reused_only_for_unchanged_raw_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = tables.read_raw_listings(spark, sf0001)
    raw.write.parquet(os.path.join(folder, "raw_listings.parquet"))
    expected = jobs.run_clean_listings(spark, folder).count()

    stamp = jobs.source_fingerprint(spark, tables.table_path(folder, "raw_listings"))
    assert jobs.current_clean_listings(spark, folder).count() == expected
    assert jobs.source_fingerprint(spark, tables.table_path(folder, "raw_listings")) == stamp

    # Another source must not see this table, and must get its own.
    assert jobs.current_clean_listings(spark, sf0001).count() == expected
    smaller = raw.where(F.col("seq") % 2 == 0)
    smaller.write.mode("overwrite").parquet(os.path.join(folder, "raw_listings.parquet"))
    assert jobs.source_fingerprint(spark, tables.table_path(folder, "raw_listings")) != stamp
    rebuilt = jobs.current_clean_listings(spark, folder).count()
    direct = jobs.cleaning.clean_listings(tables.read_raw_listings(spark, folder)).count()
    assert rebuilt == direct
    assert rebuilt < expected


def test_parsed_pages_reused_only_under_their_stamp(spark, sf0001):
    fresh = jobs.run_parse_index_pages(spark, sf0001).count()
    stamp_path = tables.output(spark, sf0001, "parsed_index_pages") + "_source"
    assert spark.read.text(stamp_path).first()[0] == jobs.page_stamp(spark, sf0001)
    assert jobs.run_parse_index_pages(spark, sf0001, reuse=True).count() == fresh
    # A stamp from other pages forces a new parse, which restores the stamp.
    jobs._write_stamp(spark, stamp_path, "other pages")
    assert jobs.run_parse_index_pages(spark, sf0001, reuse=True).count() == fresh
    assert spark.read.text(stamp_path).first()[0] == jobs.page_stamp(spark, sf0001)

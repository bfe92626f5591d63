"""Streaming jobs end where the batch jobs end, across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.schema import CLEAN_COLUMNS
from estatelens.sources import tables
from estatelens.streaming.incremental_clean import IncrementalCleaner, run_incremental_clean


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CLEAN_COLUMNS).collect())


def test_incremental_clean_matches_batch_with_late_rows_and_restart(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = tables.read_raw_listings(spark, odd)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{work}/arrivals"
    # Arrival batches: by scrape month, but every seventh row arrives last,
    # after rows with larger seq (late rows).
    late = (F.col("seq") % 7 == 0)
    batches = raw.withColumn("arrival", F.when(late, F.lit(99)).otherwise(F.month("scraped_at") % 4))
    for b in sorted(r[0] for r in batches.select("arrival").distinct().collect()):
        batches.where(F.col("arrival") == b).drop("arrival").write.parquet(f"{source}/part={b:02d}")
    state = f"{work}/state"
    first = run_incremental_clean(spark, f"{source}/part=0[0-1]", state)
    assert first.count() > 0
    # Restart the stream over all arrival folders: only unseen files are read.
    final = run_incremental_clean(spark, f"{source}/part=*", state, max_files_per_trigger=2)
    expected = cleaning.clean_listings(raw)
    assert _rows(final) == _rows(expected)
    # Running again with no new input changes nothing.
    again = run_incremental_clean(spark, f"{source}/part=*", state)
    assert _rows(again) == _rows(expected)
    # One new listing leaves the files of all parts but its own as they were.
    before = IncrementalCleaner(spark, state).layout()
    new = raw.join(expected.orderBy("seq").limit(1).select("seq"), "seq").select(
        *[F.lit({"seq": 10**9, "title": "New home", "url": "new"}[c]).alias(c) if c in ("seq", "title", "url") else c for c in raw.columns])
    new.write.parquet(f"{source}/part=100")
    assert _rows(run_incremental_clean(spark, f"{source}/part=*", state)) == _rows(cleaning.clean_listings(raw.unionByName(new)))
    after = IncrementalCleaner(spark, state).layout()
    assert len(after.items() - before.items()) == 1 and len(before) > 50


def test_a_batch_of_requests_is_read_once(spark):
    from estatelens.operators import models
    from estatelens.operators.features import FeatureSpec
    from estatelens.schema import FEATURE_COLUMNS
    from estatelens.streaming.request_scoring import RequestScorer

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, *(float((i * k) % 7) for k in range(1, len(FEATURE_COLUMNS) + 1)), i / 50) for i in range(100)]
    train = spark.createDataFrame(rows, ["seq", *FEATURE_COLUMNS, "label"])
    models.save_bundle(spark, f"{work}/model", models.fit(models.random_forest(trees=2, depth=3), train), FeatureSpec(2.0, ["A"]), "Forest", 1.5)
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    # Requests made up for the test; every third has no size.
    asked = spark.range(30).selectExpr("id AS request_id", "if(id % 3 = 0, null, 50.0D + id) AS size_sqm", "2 AS bedrooms", "1 AS bathrooms",
                                       "3 AS amenity_count", "'A' AS location", "timestamp_ntz'2026-03-10 10:00:00' AS requested_at")
    scorer = RequestScorer(spark, f"{work}/model", f"{work}/state")
    scorer.update(asked.mapInPandas(counted, asked.schema), 0)
    assert read.value == 30
    assert scorer.answers().where("(reject_reason IS NULL) = (estimate IS NOT NULL)").count() == 30

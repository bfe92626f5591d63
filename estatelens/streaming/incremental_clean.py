"""Keep the clean listings table current as raw scrapes arrive as a stream.

Keep-first deduplication makes the clean table depend on arrival-independent
"first" rows (smallest ``seq``), so a late row with a smaller seq must take
the place of a row that arrived earlier, and a copy that cleaning drops must
still hide later copies. Each micro-batch therefore:

1. stores its rows among those that ``arrived`` (one folder per batch id, so a
   replayed batch overwrites its own files and nothing is counted twice);
2. finds the affected deduplication keys: every (title, price text) of any
   stored row whose url occurs in the batch -- only those urls can change their
   first row, and only keys of their old or new first rows can change;
3. finds the winners of exactly those keys again (the urls of all rows
   holding an affected key, with all their rows, decide the url winners that
   compete for the key), from key columns alone; whole rows are read once;
4. writes the parts of the clean table that hold affected keys anew.

The clean table is split into parts by a hash of the deduplication key. A batch
writes the parts it touches to a folder of its own, ``parts/v=<batch id>``, and then
``layouts/v=<batch id>``, a small table that names the batch of each part's
current files. The newest complete layout is the current table, so readers never see
half a batch. Progress (which input files were read) lives in the stream's
checkpoint, so a restart resumes after the last committed batch, and a batch
interrupted mid-way is replayed to the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schema as S
from estatelens.operators import cleaning, dedup
from estatelens.session import ensure_checkpoint_dir

KEY = ["title", "price_text"]
VERSION_PREFIX = "v="
# Parts of the clean table. Stored tables rely on it.
PARTS = 256
STORED = T.StructType([*S.CLEAN_LISTINGS.fields, T.StructField("price_text", T.StringType())])


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _semi(rows: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    return rows.join(keys, _null_safe(rows, keys, cols), "left_semi")


def _anti(rows: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    return rows.join(keys, _null_safe(rows, keys, cols), "left_anti")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_versions(spark: SparkSession, versions_dir: str) -> list[int]:
    """Batch ids of versions whose write finished (``_SUCCESS`` present)."""
    fs, root = _fs(spark, versions_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def clean_rows_for(winners: DataFrame) -> DataFrame:
    """Clean rows of rows that won deduplication, keeping the price text so
    later batches can find them by their deduplication key."""
    kept = winners.where(cleaning.critical_present())
    parsed = cleaning.parse_columns(kept)
    valid = parsed.where(F.col("price").isNotNull() & cleaning.size_in_range(F.col("size_sqm")))
    return cleaning.finish_clean(valid, extra=["price_text"])


def part_of_key() -> Column:
    """The part of the clean table that holds a row, by its deduplication key."""
    return F.pmod(F.xxhash64(*KEY), F.lit(PARTS)).cast("int").alias("part")


class IncrementalCleaner:
    """State and the per-batch update of the incrementally cleaned table."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.arrived_dir = f"{state_dir}/arrived"
        self.parts_dir = f"{state_dir}/parts"
        self.layouts_dir = f"{state_dir}/layouts"

    def arrived(self) -> DataFrame:
        rows = self.spark.read.schema(S.RAW_LISTINGS).parquet(f"{self.arrived_dir}/*")
        return rows.select(*S.RAW_LISTINGS.fieldNames())

    def layout(self, before: int | None = None) -> dict[int, int]:
        """The batch that wrote each part last, as of the newest batch (``before`` a given one)."""
        done = [v for v in complete_versions(self.spark, self.layouts_dir) if before is None or v < before]
        if not done:
            return {}
        rows = self.spark.read.schema("part int, batch long").parquet(f"{self.layouts_dir}/{VERSION_PREFIX}{done[-1]}")
        return {r["part"]: r["batch"] for r in rows.collect()}  # PARTS at most

    def table(self, layout: dict[int, int]) -> DataFrame:
        paths = [f"{self.parts_dir}/{VERSION_PREFIX}{batch}/part={part}" for part, batch in layout.items()]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def current(self) -> DataFrame:
        return self.table(self.layout()).select(*S.CLEAN_COLUMNS)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        stored = f"{self.arrived_dir}/batch={batch_id}"
        batch.select(*S.RAW_LISTINGS.fieldNames()).write.mode("overwrite").parquet(stored)
        urls = self.spark.read.schema(S.RAW_LISTINGS).parquet(stored).select("url").distinct()
        arrived = self.arrived()
        index = arrived.select("seq", "url", *KEY)

        keys = _semi(index, urls, ["url"]).select(*KEY).distinct().checkpoint()
        holders = _semi(index, keys, KEY).select("url").distinct()
        url_winners = dedup.keep_first(_semi(index, holders, ["url"]), dedup.URL_KEY)
        winners = dedup.keep_first(_semi(url_winners, keys, KEY), KEY).select("seq")
        fresh = clean_rows_for(arrived.join(winners, "seq", "left_semi"))

        layout = self.layout(before=batch_id)
        touched = {r["part"] for r in keys.select(part_of_key()).distinct().collect()}  # PARTS at most
        kept = _anti(self.table({p: v for p, v in layout.items() if p in touched}), keys, KEY)
        version = f"{self.parts_dir}/{VERSION_PREFIX}{batch_id}"
        (kept.unionByName(fresh).withColumn("part", part_of_key()).hint("rebalance", "part")
         .write.mode("overwrite").partitionBy("part").parquet(version))
        fs, folder = _fs(self.spark, version)
        written = {int(f.getPath().getName()[len("part="):]) for f in fs.listStatus(folder) if f.getPath().getName().startswith("part=")}
        layout = {p: v for p, v in layout.items() if p not in touched} | dict.fromkeys(written, batch_id)
        (self.spark.createDataFrame(list(layout.items()), "part int, batch long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.layouts_dir}/{VERSION_PREFIX}{batch_id}"))


def run_incremental_clean(spark: SparkSession, source: str, state_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every raw listing file available under ``source`` (a folder
    or glob of Parquet files) and return the maintained clean table.

    Runs the stream until the available input is consumed; calling it again
    after new files arrive continues from the checkpoint.
    """
    cleaner = IncrementalCleaner(spark, state_dir)
    reader = spark.readStream.schema(S.RAW_LISTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: cleaner.update(df, batch_id))
             .option("checkpointLocation", f"{state_dir}/progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return cleaner.current()

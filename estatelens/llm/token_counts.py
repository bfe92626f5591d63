"""Token counts with a cache of counts already known.

Counting tokens is the costly step of planning a training mix, and corpora
repeat texts and grow by a few per cent at a time. The cache is a table of
(tokenizer digest, content digest, count). A run joins its digests to it,
encodes each missing content once and appends the new counts, so a second run
over the same texts encodes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.bpe import read_definition
from estatelens.llm.chunks import slices
from estatelens.llm.columns import unused
from estatelens.llm.storage import exists, written
from estatelens.llm.tokenizer import TextEncoder, splits_at_spaces
from estatelens.sources.scratch import run_folder

MOST_BROADCAST = 1_000_000  # digests, of 32 bytes each
CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def _content(text: Column, spaces_alike: bool) -> Column:
    """The digest that texts with the same tokens share: runs of spaces and line ends count as one
    space where the tokenizer drops white space."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, "[ \\n]+", " ") if spaces_alike else text, 256))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None, text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``cache_path`` is the folder of the cache table, created on first use; without
    one the run uses a cache of its own. A null text counts as empty: no bytes, no
    tokens. Repeated rows stay. Columns of these names in ``docs`` are replaced.
    Two runs may append the same content at once; equal rows of the cache count once.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    version = sha256(definition.encode()).hexdigest()
    spaces_alike = splits_at_spaces(definition) and '"behavior":"Removed"' in definition.replace(" ", "")
    cache_path = cache_path or run_folder(spark, "token-counts")
    docs = docs.drop(*(c for c in ("n_bytes", "n_tokens", "over_limit") if c != text))
    key = unused(docs, "_content")

    def known() -> DataFrame:
        if not exists(spark, cache_path):
            return spark.createDataFrame([], CACHE_SCHEMA).drop("tokenizer")
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return cache.groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    texts = docs.select(_content(F.col(text), spaces_alike).alias("content"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    if exists(spark, cache_path):
        # What is missing is found from digests alone. If it is little, texts are cut down to it before any is shuffled.
        absent = written(texts.select("content").distinct().join(known(), "content", "left_anti"), "missing-contents")
        few = absent.count() <= MOST_BROADCAST
        texts = texts.join(F.broadcast(absent) if few else absent, "content", "left_semi")
    # One text stands for each missing content: one per content leaves each task, so that copies
    # of a text, however many, never meet in one place.
    missing = texts.groupBy("content").agg(F.first("text").alias("text"))
    shared = spark.sparkContext.broadcast(TextEncoder(definition))  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for first, n in slices(batch.column(1)):
                _, at = encoder.encode(batch.column(1).slice(first, n))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(at[1:] - at[:-1], pa.int64())],
                                                 ["content", "n_tokens"])

    (missing.mapInArrow(encode, "content binary, n_tokens long").withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_path))
    size = F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long")
    keyed = docs.withColumns({"n_bytes": size, key: _content(F.col(text), spaces_alike)})
    counts = known().withColumnRenamed("content", key)
    return (keyed.join(counts, key, "left").drop(key)
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.sources.scratch import remove, run_folder


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a`` long, ``b`` long), the component being its smallest id.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node in reach. The table never grows beyond its first size and
    becomes one star per component after a number of rounds that grows with the
    logarithm of the longest path. Links stay in written tables; a round that
    loses an executor starts from the last one. No links give no rows.
    """
    spark, old, before = links.sparkSession, None, None
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        path = run_folder(spark, "links")
        edges.write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        if old:
            remove(spark, old)
        old = path
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("low").alias("b"))
                 .union(low).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())

"""Top-k and numbering helpers.

A top-k over aggregated groups is a ``sort + limit``, which Spark runs as
``TakeOrderedAndProject``: every task keeps only its k best rows, so the
result is bounded by k however many groups exist.

Numbering every row (no k) never uses an unpartitioned window, which would
move all rows into one task. The rows are sorted by a range-partitioned
shuffle, tagged with ids that are consecutive within each partition, and
shifted by the row count of all earlier partitions; only one count per
partition is aggregated across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelens.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def top_ranked(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    With ``k=None`` every row is kept and numbered by ``number_rows``.
    """
    if k is None:
        return number_rows(df, order, rank_col)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, order: list[Column], rank_col: str = "rank", kind: str = "int") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``.

    The sorted, id-tagged rows are checkpointed so the ids stay fixed
    between the per-partition count and the final numbering, even when a
    lost executor forces a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    # One row per partition of the sorted data: the offsets table is bounded
    # by the partition count, not by the rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    within = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    numbered = (tagged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(rank_col, (F.col("_offset") + within + 1).cast(kind)))
    # The broadcast join keeps the streamed side's partitions and their order,
    # so the rows stay in rank order without another sort.
    return numbered.drop("_part", "_offset", "_row_id")


def running_count(df: DataFrame, order: list[Column], counted: Column, name: str) -> DataFrame:
    """Every row of ``df`` with ``name``: how many rows up to and including it, in ``order``, are ``counted``.

    It places rows of one kind among rows of another without pairing them. As in
    ``number_rows``, a task counts its own part of the sorted rows and adds the count
    of the parts before it, so ``order`` should tell rows apart.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order).select("*", counted.cast("long").alias("_one"), F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_row_id")).checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_part").agg(F.sum("_one").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.withColumn("_here", F.sum("_one").over(within)).join(F.broadcast(offsets), "_part")  # a row for each part
            .withColumn(name, F.col("_offset") + F.col("_here")).drop("_one", "_part", "_row_id", "_here", "_offset"))


def vocabulary(df: DataFrame, col: str, order: list[Column], k: int) -> list:
    """The first ``k`` values of ``col`` in ``order``, as a Python list.

    Only k values reach the driver, so the caller can use them as literals
    (``isin``, indicator columns) without a join.
    """
    return [r[0] for r in df.orderBy(*order).limit(k).select(col).collect()]

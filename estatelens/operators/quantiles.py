"""Exact quantiles per group by distributed selection.

Spark's ``percentile`` and ``median`` aggregates are exact, but the final
step of a group holds a map of all the group's distinct values in one task.
When one location holds a third of all rows that task is the whole job.

``exact_quantiles`` gives the same values (linear interpolation between the
order statistics at ``floor`` and ``ceil`` of ``p * (n - 1)``) without ever
putting more than ``max_final`` values of one group into one task:

1. one aggregation gives each group's count, minimum and maximum;
2. every rank still open is narrowed, one pass at a time, to one of
   ``buckets`` equal-width value buckets of its current range -- a grouped
   count with partial aggregation, so a hot group is combined map-side;
3. once a rank's range holds at most ``max_final`` values, those values are
   sorted within their (group, rank) and the rank is read off.

Each pass shrinks a range by a factor of ``buckets`` in value, so a few
passes suffice even at very large scale; small groups skip straight to
step 3. The per-rank state (one row per group and rank) is checkpointed
between passes to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelens.session import ensure_checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float], names: list[str] | None = None,
                    buckets: int = 1024, max_final: int = 100_000,
                    max_passes: int = 8) -> DataFrame:
    """One row per group: ``group_cols``, ``n`` and one column per quantile.

    Null values are ignored; a group whose values are all null is absent.
    """
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    g = list(group_cols)
    base = df.select(*g, F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())

    stats = base.groupBy(*g).agg(F.count(F.lit(1)).alias("n"),
                                 F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranks = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("n") - 1)
        ranks += [F.floor(pos).cast("long"), F.ceil(pos).cast("long")]
    state = stats.select(
        *g, "lo", "hi", F.lit(0).cast("long").alias("below"), F.col("n").alias("cnt"),
        F.explode(F.array_distinct(F.array(*ranks))).alias("k"))
    state = state.withColumn("val", F.when(F.col("lo") == F.col("hi"), F.col("lo")))
    state = _checkpoint(state)

    for _ in range(max_passes):
        is_open = F.col("val").isNull() & (F.col("cnt") > max_final)
        open_ = state.where(is_open)
        if open_.isEmpty():
            break
        ranges = open_.select(*g, "lo", "hi").distinct()
        # The range table is one row per open (group, range); adaptive
        # execution broadcasts it when its measured size is small.
        inside = (base.join(ranges, g)
                  .where(F.col("v").between(F.col("lo"), F.col("hi"))))
        ratio = (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))
        bucket = F.least(F.floor(ratio * buckets), F.lit(buckets - 1)).cast("int")
        hist = (inside.withColumn("b", bucket)
                .groupBy(*g, "lo", "hi", "b")
                .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"),
                     F.max("v").alias("bmax")))
        w = Window.partitionBy(*g, "k").orderBy("b")
        narrowed = (open_.join(hist, g + ["lo", "hi"])
                    .withColumn("cum", F.sum("c").over(w))
                    .withColumn("before", F.col("cum") - F.col("c"))
                    .where((F.col("below") + F.col("before") <= F.col("k"))
                           & (F.col("k") < F.col("below") + F.col("cum")))
                    .select(*g, F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
                            (F.col("below") + F.col("before")).alias("below"),
                            F.col("c").alias("cnt"), "k",
                            F.when(F.col("bmin") == F.col("bmax"), F.col("bmin")).alias("val")))
        state = _checkpoint(state.where(~is_open).unionByName(narrowed))

    pending = state.where(F.col("val").isNull()).select(*g, "k", "lo", "hi", "below")
    w = Window.partitionBy(*g, "k").orderBy("v")
    picked = (base.join(pending, g)
              .where(F.col("v").between(F.col("lo"), F.col("hi")))
              .withColumn("rn", F.row_number().over(w))
              .where(F.col("below") + F.col("rn") - 1 == F.col("k"))
              .select(*g, "k", F.col("v").alias("val")))
    values = state.where(F.col("val").isNotNull()).select(*g, "k", "val").unionByName(picked)

    by_group = values.groupBy(*g).agg(
        F.map_from_entries(F.collect_list(F.struct("k", "val"))).alias("m"))
    out = stats.join(by_group, g)
    cols = []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        k_lo, k_hi = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
        v_lo, v_hi = F.element_at("m", k_lo), F.element_at("m", k_hi)
        interp = (k_hi.cast("double") - pos) * v_lo + (pos - k_lo.cast("double")) * v_hi
        cols.append(F.when(k_lo == k_hi, v_lo).otherwise(interp).alias(name))
    return out.select(*g, "n", *cols)


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                     probs: list[float], names: list[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Bounded-memory quantiles: each value's rank is within ``n / accuracy``
    of the exact rank (Greenwald-Khanna sketch, merged across tasks)."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    aggs = [F.percentile_approx(value_col, float(p), accuracy).alias(nm)
            for p, nm in zip(probs, names)]
    return (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"), *aggs))

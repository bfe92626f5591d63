"""Table profiling: missing values, column profiles and numeric summaries.

Each profile is one aggregation pass over the table (after unpivoting the
columns to rows where needed), so it costs a scan, not a scan per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.quantiles import exact_quantiles


def null_counts(df: DataFrame) -> DataFrame:
    """Rows where each column is null, for every column, plus the row count."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
             for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*cells)), F.col("__rows").cast("bigint").alias("rows"))


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value: numbers in plain decimal, arrays as '[a, b]',
    timestamps as 'yyyy-MM-dd HH:mm:ss' with a fraction only when nonzero."""
    if isinstance(dtype, T.ArrayType):
        return F.concat(F.lit("["), F.array_join(col.cast("array<string>"), ", ", ""), F.lit("]"))
    return col.cast("string")


def _exact_key(col: Column, dtype: T.DataType) -> Column:
    """A string that is equal exactly when the values are equal."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: non-null rows, distinct values, and the most frequent value
    (ties to the smallest rendering) with its count."""
    fields = df.schema.fields
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _exact_key(F.col(f.name), f.dataType).alias("key"),
                 render_value(F.col(f.name), f.dataType).alias("rendered"))
        for f in fields])).alias("p")).select("p.*").where(F.col("key").isNotNull())
    per_value = stacked.groupBy("column_name", "key").agg(
        F.count(F.lit(1)).alias("c"), F.first("rendered").alias("rendered"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("c").alias("non_null"), F.count(F.lit(1)).alias("distinct_values"),
        F.min_by(F.struct("rendered", "c"), F.struct((-F.col("c")).alias("neg"), F.col("rendered"))).alias("top"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)],
                                            "position int, column_name string")
    return (names.join(per_col, "column_name", "left")
            .orderBy("position")
            .select("column_name",
                    F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("top.rendered").alias("top_value"),
                    F.coalesce(F.col("top.c"), F.lit(0)).cast("bigint").alias("top_count")))


SUMMARY_COLUMNS = ["price", "price_millions", "size_sqm", "price_per_sqm", "bedrooms", "bathrooms"]


def numeric_summary(df: DataFrame, cols: list[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max per column."""
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    moments = values.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(values, ["column_name"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "position int, column_name string")
    return (names.join(moments, "column_name", "left").join(quart, "column_name", "left")
            .orderBy("position")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "stddev", "min", "p25", "p50", "p75", "max"))

"""Folders for tables that a run writes, shared by the driver and all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.sources.scratch import run_folder


def exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back: lineage ends there, and a lost executor costs a reread."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

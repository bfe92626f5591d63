"""Folders for tables that a run writes and deletes, shared by the driver and all executors."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from estatelens.session import ensure_checkpoint_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder, never used before."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that came from :func:`run_folder` in this run."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)

"""Session defaults and the shared output location.

Jobs never hard-code where they write. Every table, model and checkpoint a
job produces lives under one *output root*, taken from the session:

1. ``spark.estatelens.outputDir`` if set, else
2. ``<spark.checkpoint.dir>/estatelens`` (the shared folder the cluster names
   for checkpoints).

Without either, a session on one machine uses its warehouse folder. On a cluster
it is refused, as a default would be a folder that other machines do not see.

Jobs that cut lineage with ``DataFrame.checkpoint`` use the session's
checkpoint folder; only when the session names none do they set one under
the output root.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.estatelens.outputDir"

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces partitions at run time, and splits skewed join partitions (a
# single location or url can hold a large share of the rows).
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Stored pages can be large; small Arrow batches keep UDF memory flat.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def build_session(master: str | None = None, app_name: str = "estatelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session was given, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, models and checkpoints."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base and re.match(r"local(\[|$)", spark.sparkContext.master):
        base = spark.conf.get("spark.sql.warehouse.dir", None)  # one machine: its own folder is shared by all
    if base:
        return base.rstrip("/") + "/estatelens"
    raise RuntimeError(
        "No output folder: set spark.estatelens.outputDir or spark.checkpoint.dir "
        "to a shared folder before running jobs that write tables or models.")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root if unset."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    folder = output_path(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under the output root."""
    return "/".join([output_root(spark), *parts])

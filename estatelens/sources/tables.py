"""Readers and writers of the Parquet tables, always with declared schemas.

Each reader takes the folder that holds the tables; a table named ``t`` is
read from ``<folder>/t.parquet``. Schemas are declared, not inferred, so a
scan only reads the columns a plan asks for and filters reach the files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from estatelens import schema as S
from estatelens.session import output_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings", S.RAW_LISTINGS)


def read_scraped_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scraped_pages", S.SCRAPED_PAGES)


def read_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_requests", S.PRICE_REQUESTS)


def read_model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions", S.MODEL_PREDICTIONS)


def read_model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_weights", S.MODEL_WEIGHTS)


def output(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Where outputs made from the tables in ``tables_dir`` are kept, apart from those of other tables."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, source, *names)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the table at ``path``, make it the current one and return it.

    Earlier versions stay, so results that still read them keep working.
    """
    version = uuid.uuid4().hex
    df.write.parquet(f"{path}/{version}")
    target, fs = _file(df.sparkSession, f"{path}/current")
    out = fs.create(target, True)
    out.write(bytearray(version.encode()))
    out.close()
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{version}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    target, fs = _file(spark, f"{path}/current")
    if not fs.exists(target):
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(f"{path}/{spark.read.text(f'{path}/current').first()[0]}")


def _file(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: a table folder as it is, or a table
    stored as one file as a glob that matches just that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path

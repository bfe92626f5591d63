"""From raw documents to token ids: the stages of preparing a training corpus.

Every stage takes the session, the documents that the stage before it kept and
the folder of the tables. ``run`` writes each stage's result and reads it again,
so a stage starts from files, not from the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import bpe, decontamination, language, pii, simhash
from estatelens.llm.jobs import vocabulary
from estatelens.llm.storage import written
from estatelens.sources.tables import read_table

#: Mean probability over its words below which a document has no main language.
LEAST_LANGUAGE_SCORE = 0.35


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or without a main language; a missing language label is filled in."""
    found = language.identify(docs, language.train(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one(docs, bits=3, shingle=3).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, tables, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return pii.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each text, with digests of the ids and of the text decoded from them."""
    return bpe.encode_documents(docs, vocabulary("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"corpus-{name}")
    return docs

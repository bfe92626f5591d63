"""The training-data operators applied to the corpus tables, whole.

Each job takes a session and the folder of the tables and returns a DataFrame.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (bpe, decontamination, exact_copies, language, licences, pii, simhash, token_counts, token_files, vectors,
                            web_text)
from estatelens.sources.scratch import run_folder
from estatelens.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its words they cover."""
    return decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"), limit=2048)
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as compressed token-id files and report what reading them back gives."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), vocabulary("word_bpe_49k.json"), path, end_id=1)
    return token_files.read_token_files(spark, path, keep_ids=False)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document, disguised ones included."""
    return pii.find_personal_data(read_table(spark, tables, "documents"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), bits=3, shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, vocabulary("byte_bpe_50k.json"), keep_ids=False)


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings at a cosine of 0.9."""
    return vectors.near_duplicates(read_table(spark, tables, "embeddings"), threshold=0.9)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, by a model trained on four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    marked = docs.select("doc_id", "text", language.held_out("doc_id").alias("held_out"))
    return language.identify(marked, language.train(docs), keep=["doc_id", "held_out"])


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of each web page."""
    return web_text.extract_text(read_table(spark, tables, "pages"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in documents."""
    docs = read_table(spark, tables, "documents")
    return licences.find_licences(docs, licences.train(docs))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_copies.find_copies(read_table(spark, tables, "documents"))

"""Exact duplicates among texts, found without shuffling the texts that occur once.

Digests of all texts are written once. The first pass over them marks the cells
of a Bloom filter that two or more digests fall into. The second pass looks up
every digest: if one of its cells holds nothing else, its text is unique and the
row passes straight through. Only the remaining rows are shuffled and grouped.

The filter is made of blocks; both cells of a digest lie in one block, so a
lookup is one join with a small table. It has ``CELLS_PER_ROW`` cells for each
row, which lets about 1.5% of the unique rows through to the shuffle, and never
more than ``MOST_BLOCKS`` blocks (128 MB). Past that size more rows are shuffled;
results stay the same.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import written

BLOCK_CELLS = 32768  # cells of one bitmap of Spark's bitmap functions
CELLS_PER_ROW = 16
MOST_BLOCKS = 32768
#: Groups with more than this share of all rows are joined by broadcast; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001


def digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lower, 256)


def _cells(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCK_CELLS)) for seed in (1, 2)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def repeated_cells(digests: DataFrame, blocks: int) -> DataFrame:
    """The filter: for each ``block``, a bitmap of the ``cells`` hit more than once."""
    return (digests.select(_block(F.col("digest"), blocks).alias("block"), F.explode(F.array(*_cells(F.col("digest")))).alias("cell"))
            .groupBy("block", "cell").count().where("count > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("cell").alias("cells")))


def _may_repeat(rows: DataFrame, cells: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``may_repeat``: whether both cells of the digest are set."""
    def is_set(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("cells", (F.floor(cell / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.pmod(F.floor(byte / F.pow(F.lit(2), cell % 8)), F.lit(2)) == 1

    first, second = _cells(F.col("digest"))
    return (rows.withColumn("block", _block(F.col("digest"), blocks)).join(F.broadcast(cells), "block", "left")
            .withColumn("may_repeat", F.coalesce(is_set(first) & is_set(second), F.lit(False))).drop("block", "cells"))


def _blocks(total: int) -> int:
    return min(MOST_BLOCKS, max(1, math.ceil(total * CELLS_PER_ROW / BLOCK_CELLS)))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ in the case of A-Z only; null counts as empty.
    Of equal texts the row with the largest id stays. A null id counts as smaller
    than any other. Rows that repeat an id and a text count each, and share the
    same ``kept``. An empty table gives no rows.
    """
    digests = written(docs.select(F.col(doc_id).alias("doc_id"), digest(F.col(text)).alias("digest")), "text-digests")
    total = digests.count()
    blocks = _blocks(total)
    marked = written(_may_repeat(digests, repeated_cells(digests, blocks), blocks), "marked-digests")
    single = marked.where("not may_repeat").select("doc_id", "digest", F.col("doc_id").alias("keep_id"),
                                                   F.lit(1).cast("long").alias("group_size"))
    rows = marked.where("may_repeat").drop("may_repeat")
    groups = written(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    hot = F.col("group_size") > total * HOT_SHARE
    of_hot = rows.join(F.broadcast(groups.where(hot)), "digest")
    others = (rows.join(F.broadcast(groups.where(hot).select("digest")), "digest", "left_anti")
              .join(groups.where(~hot), "digest"))
    return single.unionByName(of_hot).unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that with the largest id; all columns are kept.

    Rows whose text occurs once are not shuffled. Of rows that repeat an id and a
    text any one remains, whole.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), digest(F.col(text)).alias("digest"),
                       F.struct(F.col(doc_id)).alias("order"))
    digests = written(rows.select("digest"), "text-digests")
    blocks = _blocks(digests.count())
    cells = written(repeated_cells(digests, blocks), "repeated-cells")
    marked = _may_repeat(rows, cells, blocks)
    last = marked.where("may_repeat").groupBy("digest").agg(F.max_by("row", "order").alias("row"))
    return marked.where("not may_repeat").select("row").unionByName(last.select("row")).select("row.*")

"""SimHash near-duplicates with candidates filtered by chains of segments.

A fingerprint of 64 bits is cut into eight segments that lie on a ring. If two
fingerprints differ in at most ``bits`` places, some segment starts a chain of
consecutive segments in which the first ``k`` differ in at most ``bits * k / 8``
places, for every ``k``. With 3 bits: the first two segments are equal, and of
the next three at most one differs. Those equal segments, 32 bits in 24
patterns, are the join keys. The chain's longer prefixes prune the pairs that
meet there, and the last prefix is the full distance.

Equal fingerprints are joined as one row, so a group of copies costs one row
however large it is, and a row has no more links than there are fingerprints
within ``bits`` of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.chunks import slices
from estatelens.llm.columns import unused
from estatelens.llm.storage import written
from estatelens.operators.components import components

SEGMENTS, WIDTH = 8, 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], shingle: int = 3, seed: int = 42) -> np.ndarray:
    """Unsigned 64-bit fingerprints of UTF-8 texts over shingles of ``shingle`` lower-cased words.

    A text with fewer words has one shingle, all of them; one without words has fingerprint 0.
    """
    data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    gap = _GAP[data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]  # the first separator after a word stays, as a space
    data = np.where(gap, np.uint8(32), data)[keep]
    text_ends = np.cumsum(keep)[text_ends - 1]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    words = np.diff(np.searchsorted(ends, text_ends, side="left"), prepend=0)
    first = np.cumsum(words) - words
    n = np.where(words, np.maximum(words - shingle + 1, 1), 0)
    begin = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    end = begin + np.repeat(np.minimum(words, shingle), n) - 1
    joined, digest = data.tobytes(), xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in zip(starts[begin].tolist(), ends[end].tolist())]),
                           ">u8").astype(np.uint64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(n)
    if not len(some):
        return out
    # Eight bits at a time are summed in the bytes of one word, over runs of at most 255 shingles.
    runs = -(-n[some] // 255)
    run_first = np.cumsum(runs) - runs
    text_first = (np.cumsum(n) - n)[some]
    run_start = np.repeat(text_first - 255 * run_first, runs) + 255 * np.arange(runs.sum())
    fingerprint = np.zeros(len(some), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _EACH_BYTE, run_start)
        each = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), run_first, axis=0)
        bits = (2 * each > n[some, None]).astype(np.uint8)
        fingerprint |= np.ascontiguousarray(bits).view("<u8").ravel().astype(np.uint64) << np.uint64(shift)
    out[some] = fingerprint
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3,
                     keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all other columns by default) and each text's fingerprint as a signed long. Null counts as empty."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != name]
    schema = docs.select(*keep).schema.add(name, "long")
    source = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(0), 2_000_000):
                part = batch.slice(first, n)
                found = fingerprints(part.column(0).to_pylist(), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays(part.columns[1:] + [pa.array(found)], [*keep, name])

    return source.mapInArrow(run, schema)


def _mask(segments) -> int:
    """A signed long with the bits of these segments set; segments are counted around the ring."""
    return int(np.uint64(sum(((1 << WIDTH) - 1) << (WIDTH * (s % SEGMENTS)) for s in set(segments))).view(np.int64))


def patterns(bits: int) -> list[tuple[int, int]]:
    """(first segment of the chain, bits that are equal) of every way in which a chain can begin."""
    budget = [bits * k // SEGMENTS for k in range(1, SEGMENTS + 1)]
    equal, nearly = budget.count(0), budget.count(1)
    return [(i, _mask(s for s in range(i, i + equal + nearly) if s != i + equal + gap))
            for i in range(SEGMENTS) for gap in range(max(nearly, 1))]


def link(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct longs ``fingerprint`` that differ in 1 to ``bits`` places, each once."""
    keys = F.explode(F.array(*(F.struct(F.lit(n).alias("pattern"), F.lit(i).alias("start"),
                                        F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("equal"))
                               for n, (i, mask) in enumerate(patterns(bits)))))
    keyed = prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.*")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.drop("start").withColumnRenamed("fingerprint", "b")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(right, ["pattern", "equal"]).where("a < b")
    for k in range(1, SEGMENTS + 1):
        prefix = F.element_at(F.array(*(F.lit(_mask(range(i, i + k))) for i in range(SEGMENTS))), F.col("start") + 1)
        pairs = pairs.where(F.bit_count(apart.bitwiseAND(prefix)) <= bits * k // SEGMENTS)
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, bits: int = 3, shingle: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``bits`` places;
    the component is the smallest id reachable over links. Null and empty texts
    have fingerprint 0 and are linked like any others. Repeated rows stay; a
    component in which no row has an id has none itself.
    """
    rows = written(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                                    shingle=shingle), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    joined = components(link(prints.select("fingerprint"), bits)).withColumnRenamed("id", "fingerprint")
    root = F.coalesce("component", "fingerprint")
    prints = prints.join(joined, "fingerprint", "left").select("fingerprint", "lowest", root.alias("root"))
    lowest = prints.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = prints.join(lowest, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, bits: int = 3, shingle: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the document of the smallest id of each component only.

    Of rows that repeat an id one stays. Rows without an id all stay, as nothing tells them apart.
    """
    surplus = (near_duplicates(docs, bits, shingle, text, doc_id).where("doc_id <> component_id")
               .select(F.col("doc_id").alias(doc_id)).distinct())
    unnamed = F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id())
    row = unused(docs, "_row")
    return docs.join(surplus, doc_id, "left_anti").withColumn(row, unnamed).dropDuplicates([doc_id, row]).drop(row)

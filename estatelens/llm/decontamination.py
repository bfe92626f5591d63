"""Find benchmark passages in a corpus by greedy string tiling.

A test item may be quoted in a document whole, cut up or with its sentences
reordered. Greedy string tiling covers the item with the longest runs of words
that the document shares, each word used once, so order does not matter. The
runs are found by running Karp-Rabin: hashes of all windows of a length are
compared, the longest matches are marked, and the length shrinks. Only pairs
that share a run of ``least`` words are tiled at all; those come from joining
the documents' runs to the items' runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.chunks import Memo, cut, ragged, slices

#: Characters of benchmark text that are sent to every task at once; a larger benchmark takes several passes.
BLOCK_CHARS = 32_000_000
PAIRS = 1_000_000  # pairs of matching places that are held at once

_WORDS = re.compile(r"[^\W_]+")
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=out[1:])
    return out


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hashes of all runs of ``size`` words."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = _sums(words * _powers(_BASE, n))
    return (sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 2**64), n - size + 1)


def tile(text: np.ndarray, item: np.ndarray, least: int = 5) -> list[tuple[int, int, int]]:
    """Tiles (text position, item position, words): longest first, never overlapping, at least ``least`` words long."""
    used_text, used_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    tiles, size = [], max(least, min(len(item), len(text)) // 2)
    while size >= least:
        found = _matches(text, item, used_text, used_item, size)
        for n, i, j in (m for m in found if m[0] == found[0][0]):
            if not used_text[i:i + n].any() and not used_item[j:j + n].any():
                used_text[i:i + n] = used_item[j:j + n] = True
                tiles.append((i, j, n))
        if used_item.all():
            break
        if not found:  # else what the marked tiles left of other matches may still be long enough
            size = 0 if size == least else max(least, size // 2)
    return tiles


def _matches(text, item, used_text, used_item, size) -> list[tuple[int, int, int]]:
    """(words, text position, item position) of maximal matches among unused words, longest first."""
    a, b = windows(text, size), windows(item, size)
    if not len(a) or not len(b):
        return []
    open_a, open_b = (np.flatnonzero(sums[size:] == sums[:-size]) for sums in (_sums(used_text), _sums(used_item)))
    order = open_b[np.argsort(b[open_b], kind="stable")]
    low, high = np.searchsorted(b[order], a[open_a]), np.searchsorted(b[order], a[open_a], side="right")
    out, longest = [], size
    for i, j in _starts(text, item, used_text, used_item, open_a, order, low, high - low):
        most = min(len(text) - i, len(item) - j)
        if most < longest:
            continue
        ends = (text[i:i + most] != item[j:j + most]) | used_text[i:i + most] | used_item[j:j + most]
        n = int(ends.argmax()) if ends.any() else most
        if n > longest:
            out, longest = [], n
        if n == longest:
            out.append((n, i, j))
            if n == len(item):  # nothing is left for others
                break
    return sorted(out, key=lambda m: (m[1], m[2]))


def _starts(text, item, used_text, used_item, places, order, low, n) -> Iterator[tuple[int, int]]:
    """Where matches begin. Of matches that continue one another only the first counts.

    Place ``k`` of the text matches the item at ``n[k]`` places from ``order[low[k]]`` on. Pairs of repeated words are many,
    so they are made for a part of the text at a time.
    """
    part = (np.cumsum(n) - n) // PAIRS
    for places, low, n in zip(*(np.split(x, np.flatnonzero(np.diff(part)) + 1) for x in (places, low, n))):
        i = np.repeat(places, n)
        j = order[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        before = (i > 0) & (j > 0)
        before[before] = ((text[i[before] - 1] == item[j[before] - 1]) & ~used_text[i[before] - 1] & ~used_item[j[before] - 1])
        yield from zip(i[~before].tolist(), j[~before].tolist())


def _hash_words(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return ragged(([xxhash.xxh64_intdigest(w) for w in _WORDS.findall(c.decode("utf-8", "replace").lower())]
                   for c in chunks), np.uint64)


class Items:
    """Benchmark texts, ready to be looked for in batches of documents."""

    def __init__(self, texts: list[str | None], least: int, coverage: float):
        self.least, self.coverage, self.texts = least, coverage, texts
        self.memo = Memo(_hash_words)
        words, at = self.memo.values(cut(pa.array(texts, pa.string())))
        self.words = [words[a:b] for a, b in zip(at, at[1:])]
        seeds = [windows(w, least) for w in self.words]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.seeds >> np.uint64(42)] = True

    def __reduce__(self):
        return Items, (self.texts, self.least, self.coverage)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, int]], float]]:
        """(text, item, tiles, share of the item's words that they cover) of every pair with enough coverage."""
        words, at = self.memo.values(cut(texts))
        if len(words) < self.least or not len(self.seeds):
            return
        n = len(words) - self.least + 1
        runs = np.zeros(n, np.uint64)
        for k, power in enumerate(_powers(_BASE, self.least)):
            runs += words[k:k + n] * power
        hits = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
        low = np.searchsorted(self.seeds, runs[hits])
        many = np.searchsorted(self.seeds, runs[hits], side="right") - low
        text = np.searchsorted(at, hits, side="right") - 1
        inside = hits + self.least <= at[text + 1]
        low, many, text = low[inside], many[inside], text[inside]
        item = self.owner[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
        for pair in np.unique(np.repeat(text, many) * len(self.words) + item).tolist():
            text, item = divmod(pair, len(self.words))
            tiles = tile(words[at[text]:at[text + 1]], self.words[item], self.least)
            share = sum(t[2] for t in tiles) / len(self.words[item])
            if share >= self.coverage:
                yield text, item, tiles, share


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of the benchmark in blocks of bounded size."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS)
    for block in range(count):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).toArrow()
        yield own["id"].to_pylist(), own["text"].to_pylist()


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = 5, text: str = "text",
               doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item of whose words it holds the share ``coverage`` or more.

    Returns ``doc_id``, ``item_id``, ``coverage`` (0 to 1), ``n_tiles`` and ``words`` (covered words of the item).
    Words are runs of letters and digits, compared in lower case. Null and empty
    texts match nothing, nor do items of fewer than ``least`` words, which
    ordinary text holds by chance. Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double, n_tiles long, words long"
    found = spark.createDataFrame([], schema)
    source = docs.select(F.col(doc_id).cast("long"), F.col(text))
    for ids, texts in _blocks(benchmark, item_id, text):
        shared = spark.sparkContext.broadcast((ids, Items(texts, least, coverage)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, items = shared.value
            for batch in batches:
                for first, n in slices(batch.column(1)):
                    names = batch.column(0).slice(first, n)
                    rows = [(names[t].as_py(), ids[i], share, len(tiles), sum(x[2] for x in tiles))
                            for t, i, tiles, share in items.find(batch.column(1).slice(first, n))]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()])],
                            ["doc_id", "item_id", "coverage", "n_tiles", "words"])

        found = found.union(source.mapInArrow(run, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = 5, text: str = "text",
               item_id: str = "item_id") -> DataFrame:
    """``docs`` without the rows in which :func:`find_leaks` finds a benchmark item."""
    names = docs.columns
    for _, texts in _blocks(benchmark, item_id, text):
        shared = docs.sparkSession.sparkContext.broadcast(Items(texts, least, coverage))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                column = batch.column(names.index(text))
                clean = np.ones(len(batch), bool)
                for first, n in slices(column):
                    clean[[first + t for t, *_ in items.find(column.slice(first, n))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs

"""Token-id files: a static range asymmetric numeral system over independent blocks.

One frequency table, counted over the whole corpus, serves all blocks. A block
holds whole documents in id order. Its ids are dealt in turn to interleaved
lanes, each with a coder state of its own, so NumPy codes one id per lane at
once. Every ``CHECKPOINT`` rounds the block notes the lanes' states and the
place in its stream, from which a reader can start; blocks and checkpoints can
be decoded in parallel. Checksums cover the payload and the decoded ids.

Layout of a payload (little-endian): ``n``, ``lanes``, ``checkpoints`` and
``words`` as unsigned 32-bit integers; each checkpoint's place in the stream
(32 bits); its lanes' states (64 bits each); then the stream of 32-bit words.

A set of files is a folder with two Parquet tables: ``table`` (token, width,
start) and ``blocks`` (part, block, doc_ids, sizes, n_ids, ids_crc32, payload,
payload_crc32). Parts are in ascending order of document id, as are the blocks
of a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.bpe import read_definition
from estatelens.llm.chunks import slices
from estatelens.llm.tokenizer import TextEncoder
from estatelens.sources.scratch import remove, run_folder

SCALE = 22  # widths of all tokens sum to 2 ** SCALE
LANES = 2048
CHECKPOINT = 256
BLOCK_IDS = 1 << 20  # a block closes with the document that reaches this
_LOW = np.uint64(1 << 31)


class Table:
    """Widths of the tokens that occur, in proportion to their counts and at least 1."""

    def __init__(self, tokens: np.ndarray, widths: np.ndarray):
        self.tokens, self.widths = tokens.astype(np.uint32), widths.astype(np.uint64)
        self.starts = np.cumsum(self.widths) - self.widths
        self.place = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
        self.place[tokens] = np.arange(len(tokens))
        self.at = np.repeat(np.arange(len(tokens), dtype=np.uint32), widths.astype(np.int64))

    @staticmethod
    def fit(tokens: np.ndarray, counts: np.ndarray) -> Table:
        order = np.argsort(tokens)
        tokens, counts = tokens[order], counts[order].astype(np.float64)
        widths = np.maximum(1, np.floor(counts / counts.sum() * (2**SCALE - len(counts)))).astype(np.int64)
        widths[np.argmax(widths)] += 2**SCALE - widths.sum()
        return Table(tokens, widths)


def encode_ids(ids: np.ndarray, table: Table) -> bytes:
    place = table.place[ids]
    widths, starts = table.widths[place], table.starts[place]
    lanes = min(LANES, max(1, len(ids)))
    state, stream, marks, n = np.full(lanes, _LOW), [], [], 0
    for step in range((len(ids) - 1) // lanes, -1, -1) if len(ids) else []:
        w, s = widths[step * lanes:(step + 1) * lanes], starts[step * lanes:(step + 1) * lanes]
        x = state[:len(w)]
        full = x >= w << np.uint64(63 - SCALE)
        stream.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        n += len(stream[-1])
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // w
        state[:len(w)] = (whole << np.uint64(SCALE)) + (x - whole * w) + s
        if step % CHECKPOINT == 0:
            marks.append((n, state.astype("<u8").tobytes()))
    marks.reverse()
    head = np.array([len(ids), lanes, len(marks), n, *(n - m for m, _ in marks)], "<u4")
    return b"".join([head.tobytes(), *(s for _, s in marks), *(w.tobytes() for w in reversed(stream))])


def decode_ids(payload: bytes, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (end exclusive) of a block, read from the checkpoint before them."""
    n, lanes, checkpoints, words = np.frombuffer(payload, "<u4", 4).tolist()
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    mark = first // lanes // CHECKPOINT
    head = 16 + 4 * checkpoints
    at = int(np.frombuffer(payload, "<u4", checkpoints, 16)[mark])
    state = np.frombuffer(payload, "<u8", lanes, head + 8 * lanes * mark).astype(np.uint64)
    stream = np.frombuffer(payload, "<u4", words, head + 8 * lanes * checkpoints)
    begin, out = mark * CHECKPOINT * lanes, []
    for step in range(mark * CHECKPOINT, (last - 1) // lanes + 1):
        x = state[:n - step * lanes]
        slot = x & np.uint64(2**SCALE - 1)
        place = table.at[slot]
        out.append(place)
        x = table.widths[place] * (x >> np.uint64(SCALE)) + slot - table.starts[place]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << np.uint64(32)) | stream[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return table.tokens[np.concatenate(out)][first - begin:last - begin]


def _raw_blocks(shared, end_id: int | None):
    """Encode texts that arrive in id order into blocks of plain ids; the last row holds the part's id counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared.value, TaskContext.get().partitionId()
        counts, block, n_block = np.zeros(0, np.int64), 0, 0
        docs, sizes, held = [], [], []

        def row(docs, sizes, ids, counts=()):
            seen = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([block]), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([ids], pa.binary()),
                 pa.array([seen], pa.list_(pa.int64())), pa.array([np.asarray(counts, np.int64)[seen]], pa.list_(pa.int64()))],
                ["part", "block", "doc_ids", "sizes", "ids", "tokens", "counts"])

        for batch in batches:
            for first, n in slices(batch.column(1)):
                ids, at = encoder.encode(batch.column(1).slice(first, n))
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    at = at + np.arange(len(at))
                found = np.bincount(ids, minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
                names = batch.column(0).slice(first, n).to_pylist()
                start = 0
                while start < n:  # close a block with the document that fills it
                    stop = min(n, int(np.searchsorted(at, at[start] + BLOCK_IDS - n_block)) or 1)
                    stop = max(stop, start + 1)
                    docs += names[start:stop]
                    sizes += np.diff(at[start:stop + 1]).tolist()
                    held.append(ids[at[start]:at[stop]])
                    n_block += len(held[-1])
                    start = stop
                    if n_block >= BLOCK_IDS:
                        yield row(docs, sizes, np.concatenate(held).astype("<u4").tobytes())
                        docs, sizes, held, n_block, block = [], [], [], 0, block + 1
        if docs:
            yield row(docs, sizes, np.concatenate(held).astype("<u4").tobytes())
        if counts.any():
            block = -1
            yield row([], [], b"", counts)

    return run


RAW = ("part long, block long, doc_ids array<long>, sizes array<long>, ids binary, "
       "tokens array<long>, counts array<long>")
BLOCKS = ("part long, block long, doc_ids array<long>, sizes array<long>, n_ids long, ids_crc32 long, "
          "payload binary, payload_crc32 long")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = 1, text: str = "text",
                      doc_id: str = "doc_id") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the files to the new folder ``path``.

    A null text counts as empty; a null document id comes first. Repeated rows
    are all written, next to each other. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(TextEncoder(read_definition(tokenizer_path)))  # one vocabulary file
    staged = run_folder(spark, "token-ids")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_raw_blocks(encoder, end_id), RAW)
     .write.option("compression", "zstd").parquet(staged))
    raw = spark.read.schema(RAW).parquet(staged)
    counts = (raw.where("block = -1").select(F.explode(F.arrays_zip("tokens", "counts")).alias("x"))
              .groupBy("x.tokens").agg(F.sum("x.counts").alias("n")).toPandas())  # a row for each token of the vocabulary
    table = Table.fit(counts["tokens"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)) if len(counts) else Table(
        np.zeros(0, np.int64), np.zeros(0, np.int64))
    spark.createDataFrame([(int(t), int(w), int(s)) for t, w, s in zip(table.tokens, table.widths, table.starts)],
                          "token long, width long, start long").coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast((table.tokens, table.widths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(*shared.value)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                ids = one.column(4)[0].as_py()
                payload = encode_ids(np.frombuffer(ids, "<u4"), table)
                yield pa.RecordBatch.from_arrays(
                    one.columns[:4] + [pa.array([len(ids) // 4], pa.int64()), pa.array([crc32(ids)], pa.int64()),
                                       pa.array([payload], pa.binary()), pa.array([crc32(payload)], pa.int64())],
                    ["part", "block", "doc_ids", "sizes", "n_ids", "ids_crc32", "payload", "payload_crc32"])

    (raw.where("block >= 0").drop("tokens", "counts").mapInArrow(pack, BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    remove(spark, staged)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, with ``keep_ids``, ``token_ids`` (little-endian unsigned 32-bit integers).

    A payload or its ids that fail their checksum raise an error naming the block.
    """
    entries = spark.read.parquet(f"{path}/table").select("token", "width").orderBy("token").toPandas()  # the vocabulary
    shared = spark.sparkContext.broadcast((entries["token"].to_numpy(np.int64), entries["width"].to_numpy(np.int64)))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("block_start"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(*shared.value)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                name = f"block {row['block']} of part {row['part']}"
                if crc32(row["payload"]) != row["payload_crc32"]:
                    raise ValueError(f"{name}: the payload is damaged")
                ids = decode_ids(row["payload"], table).astype("<u4").tobytes()
                if crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"{name}: the decoded ids fail their checksum")
                ends = np.cumsum(row["sizes"])
                own = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), row["sizes"])]
                columns = [pa.array([row["part"]] * len(own), pa.int64()), pa.array([row["block"]] * len(own), pa.int64()),
                           pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["sizes"], pa.int64()),
                           pa.array(row["sizes"], pa.int64()), pa.array([crc32(x) for x in own], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(own, pa.binary())] * keep_ids, names)

    names = ["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"] + ["token_ids"] * keep_ids
    schema = ", ".join(f"{n} {'binary' if n == 'token_ids' else 'long'}" for n in names)
    return (blocks.mapInArrow(unpack, schema).join(starts, ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("at")).alias("start"), *names[4:]))

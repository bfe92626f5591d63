"""Byte-level BPE by backtracking over longest matches, and decoding by an offset table.

Merging pairs in rank order costs more than linear time on long words. Here an
Aho-Corasick automaton finds the longest token at each byte, and a token may
follow another only if merging their joined bytes would give just these two
tokens (*compatible*). If no token fits after the last one, the last one is
replaced by its next shorter prefix. Positions known to lead nowhere are
remembered, so the work stays linear and the result equals that of the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from estatelens.llm.chunks import Memo, cut, ragged, slices, spread

#: How a byte-level tokenizer splits text before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _byte_of_letter() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder of a byte-level BPE definition in the tokenizers library's JSON format."""

    def __init__(self, definition: str):
        self.definition = definition
        self.memo = Memo(self._encode_chunks)
        model = json.loads(definition)
        letters = _byte_of_letter()
        raw = {t: bytes(letters[c] for c in t) for t in model["model"]["vocab"] if all(c in letters for c in t)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {raw[t]: i for t, i in model["model"]["vocab"].items() if t in raw and t not in special}
        self.bytes = {i: t for t, i in self.ids.items()}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            left, right = self.ids[raw[left]], self.ids[raw[right]]
            made = self.ids[self.bytes[left] + self.bytes[right]]
            self.merged[left, right] = rank, made
            self.parts.setdefault(made, (left, right))
        self.rank = {made: self.merged[parts][0] for made, parts in self.parts.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_prefix(t) for i, t in self.bytes.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.special = special
        self.pieces = regex.compile(PIECES)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        table = [self.bytes.get(i, b"") for i in range(max([*self.bytes, *special.values()]) + 1)]
        for text, i in special.items():
            table[i] = text.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])])
        self.joined = np.frombuffer(b"".join(table), np.uint8)

    def __reduce__(self):
        return ByteBpe, (self.definition,)

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return ragged(self.encode(c.decode("utf-8", "replace")) for c in chunks)

    def _longest_prefix(self, token: bytes) -> int | None:
        return next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 200_000:
                self.fits.clear()
            known = self.fits[left, right] = self._compatible(left, right)
        return known

    def _compatible(self, left: int, right: int) -> bool:
        # Undo the later of the two tokens' last merges again and again. A merge over
        # the boundary that comes before the merges still undone would have won.
        limit = len(self.merged)
        while True:
            if self.merged.get((left, right), (limit,))[0] < limit:
                return False
            if self.rank.get(left, -1) > self.rank.get(right, -1):
                limit = self.rank[left]
                left = self.parts[left][1]
            elif right in self.parts:
                limit = self.rank[right] + 1  # of two equal merges the left one comes first
                right = self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of split text."""
        whole = self.ids.get(piece)
        if whole is not None and len(piece) < 3:
            return [whole]
        longest: list[int] = [0] * len(piece)
        sizes = [0] * len(piece)
        for end, (n, i) in self.automaton.iter(piece.decode("latin-1")):
            if n > sizes[end + 1 - n]:
                sizes[end + 1 - n], longest[end + 1 - n] = n, i
        out: list[int] = []
        open_at = bytearray(b"\1") * (len(piece) + 1)
        at, token = 0, longest[0]
        while True:
            end = at + len(self.bytes[token])
            if open_at[end] and (not out or self.compatible(out[-1], token)):
                out.append(token)
                if end == len(piece):
                    return out
                at, token = end, longest[end]
                continue
            shorter = self.shorter[token]
            while shorter is None:  # nothing fits here: go back and shorten the token before
                open_at[at] = 0
                token = out.pop()
                at -= len(self.bytes[token])
                shorter = self.shorter[token]
            token = shorter

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens' strings become their ids."""
        out: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for piece in self.pieces.findall(part):
                    out += self.encode_piece(piece.encode())
        return out

    def decode_bytes(self, ids: np.ndarray) -> np.ndarray:
        starts = self.offsets[ids]
        return spread(self.joined, starts, self.offsets[ids.astype(np.int64) + 1] - starts)

    def decode(self, ids) -> str:
        return self.decode_bytes(np.asarray(ids, np.int64)).tobytes().decode("utf-8", "replace")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``n_tokens`` (long), ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded UTF-8 text)
    and, with ``keep_ids``, ``token_ids`` (those integers as binary). A null
    text counts as empty. Columns of these names in ``docs`` are replaced;
    rows are neither dropped nor merged, so an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_definition(tokenizer_path)))  # one vocabulary file
    added = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids
    docs = docs.drop(*(c for c in added if c != text))
    kept = [c for c in docs.columns if c != text or keep_ids]
    schema = docs.select(*kept).schema
    for name, kind in zip(added, ["long", "string", "string", "binary"]):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            column = batch.column(batch.schema.names.index(text))
            for first, n in slices(column):
                ids, at = bpe.memo.values(cut(column.slice(first, n)))
                sizes = np.diff(bpe.offsets)[ids]
                decoded = bpe.decode_bytes(ids).tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes)])[at]
                raw = ids.astype("<u4").tobytes()
                own = [raw[4 * a:4 * b] for a, b in zip(at, at[1:])]
                columns = [batch.column(batch.schema.names.index(c)).slice(first, n) for c in kept]
                columns += [pa.array(np.diff(at), pa.int64()), pa.array([sha256(x).hexdigest() for x in own]),
                            pa.array([sha256(decoded[a:b]).hexdigest() for a, b in zip(ends, ends[1:])])]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(own, pa.binary())] * keep_ids, kept + added)

    return docs.mapInArrow(run, schema)

"""Cut batches of texts into words and look each distinct word up once.

Corpus text repeats its words, so per-word work (tokenising, hashing, scoring)
is done once for each distinct word of a batch and spread over the text with
NumPy. A *chunk* is a run of white space with the word that follows it; texts
are cut only before white space that follows a word, which no tokenizer used
here merges across.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 3_000_000

_CUT = np.zeros(256, bool)
_CUT[[32, 10]] = True
_ASCII_WORD = np.zeros(256, bool)
_ASCII_WORD[33:127] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, rows) of consecutive pieces of ``texts`` of about ``most`` bytes."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        start = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, start + most, side="right")), first + 1)
        yield first, last - first
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Chunks:
    """``distinct`` chunks, the index of each chunk in text order, and the first chunk of each text."""

    distinct: list[bytes]
    index: np.ndarray
    first: np.ndarray


def fold_case(data: np.ndarray, keep: Sequence[bytes]) -> np.ndarray:
    """``data`` with A-Z in lower case and line feeds as spaces, unless one of the strings ``keep`` is in it, in any case.

    A letter before a character beyond ASCII stays, as a mark that combines with it may have a lower-case form only.
    """
    upper = _UPPER[data]
    upper[:-1] &= data[1:] < 0x80
    folded = data + upper * np.uint8(32)
    folded[data == 10] = 32
    text = folded.tobytes()
    return data if any(k.lower() in text for k in keep) else folded


def cut(texts: pa.Array, folding: Sequence[bytes] | None = None) -> Chunks:
    """Chunks of ``texts``. Where ``folding`` is given, they are those of the text that :func:`fold_case` makes, keeping
    these strings, and points and commas after a word are chunks of their own."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Chunks([], np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    if folding is not None:
        data = fold_case(data, folding)
    at = np.flatnonzero(_CUT[data[2:]]) + 2
    before, earlier = data[at - 1], data[at - 2]
    # The character before is a word's: printable ASCII, or of two bytes and not among U+0080..U+00BF.
    at = at[_ASCII_WORD[before] | ((before >= 0x80) & (earlier >= 0xC3) & (earlier <= 0xDF))]
    starts = np.zeros(len(data) + 1, bool)
    starts[at] = True
    starts[offsets] = True
    if folding is not None:
        starts[1:-1] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    starts = np.flatnonzero(starts)
    spans = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                  [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    coded = spans.dictionary_encode()
    return Chunks(coded.dictionary.to_pylist(), np.asarray(coded.indices), np.searchsorted(starts, offsets))


def spread(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[starts[i]:starts[i] + lengths[i]]`` for every i, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


def bounds(lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each text's values begin, from the lengths of its chunks' values."""
    return np.concatenate([[0], np.cumsum(lengths)])[first]


def ragged(values: Iterable[Sequence[int]], dtype=np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the sequences, and their numbers one after the other."""
    values = list(values)
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    return lengths, np.fromiter(chain.from_iterable(values), dtype, int(lengths.sum()))


class Memo:
    """Values of chunks, worked out once for each distinct chunk.

    ``work`` takes a list of chunks and returns how many values each has, and all
    values (numbers or rows of numbers). When more than ``most`` chunks are held,
    they are all forgotten, which bounds memory and changes no result. A pickled
    memo arrives empty. Kept in a broadcast value, it serves all tasks of a worker.
    """

    def __init__(self, work: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 550_000):
        self.work, self.most = work, most
        self._forget()

    def __reduce__(self):
        return Memo, (self.work, self.most)

    def _forget(self):
        self.slots: dict[bytes, int] = {}
        self.flat: np.ndarray | None = None
        self.starts = np.zeros(1, np.int64)

    def _learn(self, chunks: list[bytes]):
        lengths, values = self.work(chunks)
        if self.flat is None:
            self.flat = values[:0]
        used, n = int(self.starts[-1]), len(values)
        if used + n > len(self.flat):
            grown = np.zeros((used + max(n, used // 2, 1 << 16), *values.shape[1:]), values.dtype)
            grown[:used] = self.flat[:used]
            self.flat = grown
        self.flat[used:used + n] = values
        self.slots.update(zip(chunks, range(len(self.starts) - 1, len(self.starts) - 1 + len(chunks))))
        self.starts = np.concatenate([self.starts, used + np.cumsum(lengths)])

    def values(self, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """All values in text order, and where each text's values begin (one more than texts)."""
        starts, lengths = self.find(chunks.distinct)
        lengths = lengths[chunks.index]
        return spread(self.flat, starts[chunks.index], lengths), bounds(lengths, chunks.first)

    def find(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``flat`` the values of each distinct chunk begin, and how many there are."""
        if len(self.slots) > self.most:
            self._forget()
        slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(slots < 0)
        if len(missing) or self.flat is None:
            slots[missing] = np.arange(len(missing)) + len(self.starts) - 1
            self._learn([distinct[i] for i in missing.tolist()])
        return self.starts[slots], self.starts[slots + 1] - self.starts[slots]

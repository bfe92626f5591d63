"""Encode batches of texts exactly as the tokenizers library does, each distinct word once."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa

from estatelens.llm.chunks import Memo, cut, ragged, spread

#: A word of letters, one piece to a tokenizer that marks word ends, with or without a second piece of points and commas.
_PLAIN = re.compile("[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+([.,]*)")

#: Normalising steps that change neither side of a cut before white space.
_LOCAL = {"NFC", "Lowercase", "Replace"}


def splits_at_spaces(definition: str) -> bool:
    """Whether text can be cut before white space that follows a word without changing its tokens."""
    spec = json.loads(definition)
    norm, pre = spec.get("normalizer"), spec.get("pre_tokenizer") or {}
    norms = norm["normalizers"] if norm and norm["type"] == "Sequence" else [norm] if norm else []
    pres = pre["pretokenizers"] if pre.get("type") == "Sequence" else [pre]
    plain = all(n["type"] in _LOCAL and (n["type"] != "Replace" or n["pattern"] == {"Regex": r"\s+"}) for n in norms)
    by_word = any(p.get("type") == "ByteLevel" and p["use_regex"] or p.get("type") == "Split" and p["invert"]
                  and p["behavior"] == "Removed" and r"[^\s" in p["pattern"].get("Regex", "") for p in pres)
    return (plain and by_word and not any(p.get("add_prefix_space") for p in pres)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]))


def ignores_case(definition: str) -> bool:
    """Whether case and the kind of white space change no tokens, and words never share a token with points and commas."""
    spec = json.loads(definition)
    norms = (spec.get("normalizer") or {}).get("normalizers", [])
    pres = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    lowers = {"Lowercase", "Replace"} <= {n["type"] for n in norms}
    letters_apart = any(p["type"] == "Split" and p["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
                        for p in pres)
    return (splits_at_spaces(definition) and lowers and letters_apart
            and not any(set(t["content"]) & set(".,\n") for t in spec["added_tokens"]))


class TextEncoder:
    """Token ids of whole texts: no truncation, no padding, no added begin or end tokens.

    ``definition`` is the text of a tokenizers JSON file. Strings of special
    tokens inside a text are handled as the library's default does.
    """

    def __init__(self, definition: str):
        self.definition = definition
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        def load(definition: str) -> Tokenizer:
            tokenizer = Tokenizer.from_str(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        self.tokenizer = self.for_words = load(definition)
        self.memo = Memo(self._encode_chunks, most=900_000) if splits_at_spaces(definition) else None
        self.folding = None
        if ignores_case(definition):
            self.folding = [t["content"].encode() for t in json.loads(definition)["added_tokens"]]
            # Plain words in lower case are in normal form already.
            self.for_words = load(json.dumps(json.loads(definition) | {"normalizer": None}))
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = None
        if suffix and self.memo:
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def __reduce__(self):
        return TextEncoder, (self.definition,)

    def _encode(self, chunks: list[bytes]) -> list[list[int]]:
        texts = [c.decode("utf-8", "replace") for c in chunks]
        return [e.ids for i in range(0, len(texts), 10_000)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + 10_000], add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Plain words are encoded in long lines, which saves half the time, and told apart by their end marks."""
        texts = [c.decode("utf-8", "replace") for c in chunks]
        plain = [_PLAIN.fullmatch(t) if self.ends is not None else None for t in texts]
        rest = [i for i, m in enumerate(plain) if m is None]
        words = [i for i, m in enumerate(plain) if m is not None]
        lengths = np.zeros(len(texts), np.int64)
        lengths[rest], other = ragged(self._encode([chunks[i] for i in rest]))
        lines = [" ".join(texts[i] for i in words[a:a + 1000]) for a in range(0, len(words), 1000)]
        if self.folding is not None:
            lines = [line.lower() for line in lines]
        _, ids = ragged(e.ids for e in self.for_words.encode_batch_fast(lines, add_special_tokens=False)) if lines else ([], other[:0])
        if words:
            pieces = np.cumsum([2 if plain[i][1] else 1 for i in words])
            lengths[words] = np.diff(np.flatnonzero(self.ends[ids])[pieces - 1] + 1, prepend=0)
        starts = np.zeros(len(texts), np.int64)
        starts[words] = np.cumsum(lengths[words]) - lengths[words]
        starts[rest] = len(ids) + np.cumsum(lengths[rest]) - lengths[rest]
        return lengths, spread(np.concatenate([ids, other]), starts, lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text's ids begin (one more than texts). Null counts as empty."""
        if self.memo:
            return self.memo.values(cut(texts, self.folding))
        lengths, ids = ragged(self._encode([t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]))
        return ids, np.concatenate([[0], np.cumsum(lengths)])

"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over single words and word pairs scores every paragraph
(long ones in overlapping windows) and every line of it for each licence family
and for *unknown*, ordinary text. Paragraphs end at lines without words, so a
notice may run over several lines. Its probabilities are calibrated on paragraphs kept
from the fit. A predicted family counts only if the paragraph also holds most
words of one of its notices in their order, and the very words that set that licence
apart from its kin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.chunks import Memo, cut, ragged, slices
from estatelens.llm.sampling import draw, drawn_part

#: Usual notices of each family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Licensed under the BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3",
                 "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
                 "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "EPL-2.0": ["Licensed under the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0",
                "made available under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
                "SPDX-License-Identifier: GPL-2.0-or-later"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation",
                "SPDX-License-Identifier: GPL-3.0-or-later"],
    "ISC": ["Licensed under the ISC License", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3",
             "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Proprietary": ["All rights reserved"],
    "Public domain": ["This is free and unencumbered software released into the public domain",
                      "Dedicated to the public domain"],
}
UNKNOWN = "unknown"
#: Words that set licences apart. A notice must have the same ones as the text.
TELLING = """affero agpl apache bsd eclipse epl gpl isc lesser lgpl library mit mozilla mpl nc nd noderivatives noderivs
    noncommercial sa sharealike""".split()

#: Paragraphs of the corpus that are fitted as unknown, at most; they bound what reaches the driver.
TRAIN_PARAGRAPHS, TRAIN_CHARS = 3000, 600
WINDOW, STRIDE = 24, 8  # words of a window, and from one to the next
SIMILARITY = 0.8
BUCKETS = 1 << 17
_LINE = np.uint64(0)
_AHEAD = 8  # words after a notice in which its version may follow
_PARTS = re.compile(r"\n|[^\W_]+")


def words_of(text: str) -> list[str]:
    return [w for w in _PARTS.findall(text.lower()) if w != "\n"]


def _hashes(words: list[str]) -> list[int]:
    return [0 if w == "\n" else xxhash.xxh64_intdigest(w) | 1 for w in words]


_TELLING, _VERSION = set(_hashes(TELLING)), set(_hashes(["version", "v"]))
_NUMBERS = {str(n): _hashes([str(n)])[0] for n in range(1, 10)}


def _hash_chunks(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return ragged((_hashes(_PARTS.findall(c.decode("utf-8", "replace").lower())) for c in chunks), np.uint64)


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, and of each word with the next."""
    mix = np.uint64(0x9E3779B97F4A7C15)
    place = lambda x: ((x * mix) >> np.uint64(64 - 17)).astype(np.int64)
    return place(words), place(words[:-1] * np.uint64(31) + words[1:])


def match(words: list, notice: list) -> tuple[float, int, int]:
    """Share of the notice's words that the paragraph holds in their order, where the notice begins, and its first word held.

    The beginning is reckoned from the longest run of words, so windows that
    hold different parts of a notice agree on it; it may lie before the window.
    """
    blocks = SequenceMatcher(None, words, notice, autojunk=False).get_matching_blocks()
    longest = max(blocks, key=lambda b: b.size)
    begin = longest.a - longest.b
    return sum(b.size for b in blocks) / max(len(notice), 1), begin, min(b.a for b in blocks if b.a >= begin)


def agrees(family: str, notice: list[int], text: list[int]) -> bool:
    """Whether the hashed ``text`` where a notice was found names that licence: the same telling words and version.

    ``text`` goes on for ``_AHEAD`` words after the notice's length. Families without a version in their name take any.
    """
    if _TELLING & set(notice) != _TELLING & set(text[:len(notice) + 2]):
        return False
    if not (version := re.search(r"-(\d)\.", family)):
        return True
    own = _NUMBERS[version[1]]
    stated = [b for a, b in zip(text, text[1:]) if a in _VERSION and b in _NUMBERS.values()]
    return own in stated[:1] if stated else own not in notice or own in text


def similarity(words: list, notice: list) -> float:
    return match(words, notice)[0]


def _windows(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the windows of the parts that ``edges`` bound."""
    starts, ends = edges[:-1], edges[1:]
    n = np.maximum(-(-(ends - starts - WINDOW) // STRIDE), 0) + 1
    starts = np.repeat(starts, n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return starts, np.minimum(starts + WINDOW, np.repeat(ends, n))


class LicenceModel:
    """``families`` (the last is unknown), ``weights`` (buckets x families), ``bias`` and calibrated ``sharpness``."""

    def __init__(self, families: list[str]):
        self.families, self.memo = families, Memo(_hash_chunks)
        self.weights = np.zeros((BUCKETS, len(families)), np.float32)
        self.bias, self.sharpness = np.zeros(len(families)), 1.0
        self.notices = {f: [words_of(n) for n in NOTICES[f]] for f in families[:-1]}

    def scores(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Scores of the paragraphs ``starts`` to ``ends`` of hashed words."""
        single, pair = _features(words)
        sums = np.zeros((len(words) + 1, len(self.families)))
        np.cumsum(self.weights[single], axis=0, dtype=np.float64, out=sums[1:])
        out = sums[ends] - sums[starts]
        np.cumsum(self.weights[pair], axis=0, dtype=np.float64, out=sums[1:-1])
        out += sums[np.maximum(ends - 1, starts)] - sums[starts]
        return out / np.sqrt(2 * (ends - starts))[:, None] + self.bias

    def chance(self, scores: np.ndarray) -> np.ndarray:
        scores = self.sharpness * (scores - scores.max(axis=1, keepdims=True))
        return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, str, float, float]]:
        """(text, line, family, probability, similarity) of every notice, each family once a line.

        The line is the one on which the notice begins.
        """
        words, at = self.memo.values(cut(texts))
        breaks = words == _LINE
        lines = np.cumsum(breaks)
        first_lines = np.concatenate([[0], lines])[at]
        at = np.concatenate([[0], np.cumsum(~breaks)])[at]
        words, lines = words[~breaks], lines[~breaks]
        if not len(words):
            return
        step = np.diff(lines)
        # A paragraph's windows run across its lines; those of single lines keep short notices apart from their neighbours.
        parts = [_windows(np.union1d(at, np.flatnonzero(step >= least) + 1)) for least in (1, 2)]
        starts, ends = np.divmod(np.unique(np.concatenate([a * (len(words) + 1) + b for a, b in parts])), len(words) + 1)
        chance = self.chance(self.scores(words, starts, ends))
        best = chance.argmax(axis=1)
        found: dict[tuple[int, int], list] = {}
        for i in np.flatnonzero(best < len(self.families) - 1).tolist():
            own, start = words[starts[i]:ends[i]].tolist(), int(starts[i])
            family = self.families[best[i]]
            (near, begin, first), notice = max((match(own, n), n) for n in map(_hashes, self.notices[family]))
            size, text = len(notice), int(np.searchsorted(at, start, side="right")) - 1
            around = words[max(start + begin, at[text]):min(start + begin + size + _AHEAD, at[text + 1])].tolist()
            if near >= SIMILARITY and agrees(family, notice, around):
                found.setdefault((text, int(best[i])), []).append(
                    (near, float(chance[i, best[i]]), start + begin, start + begin + size, int(lines[start + first] - first_lines[text])))
        for (text, family), hits in found.items():
            taken, seen = [], set()
            for near, likely, begin, end, line in sorted(hits, reverse=True):
                if all(end <= a or begin >= b for a, b in taken):
                    taken.append((begin, end))
                    if line not in seen:
                        seen.add(line)
                        yield text, line, self.families[family], likely, near


def fit(paragraphs: list[str], seed: int = 5) -> LicenceModel:
    """Fit notices, whole, cut short and set in ordinary text, against ordinary ``paragraphs``."""
    rng = np.random.default_rng(seed)
    model = LicenceModel([*NOTICES, UNKNOWN])
    plain = [w for w in map(words_of, paragraphs) if w]
    known = [n for notices in model.notices.values() for n in notices]
    plain = [w[:WINDOW] for w in plain if all(similarity(w[:WINDOW], n) < 0.5 for n in known)] or [["text"]]
    rows = [(w, len(NOTICES)) for w in plain]
    for label, notices in enumerate(model.notices.values()):
        for notice in notices:
            for k in range(60):
                words = [w for w in notice if k % 3 == 0 or rng.random() > 0.08]
                around = plain[int(rng.integers(len(plain)))][:int(rng.integers(0, max(WINDOW - len(words), 1)))] if k % 2 else []
                split = int(rng.integers(0, len(around) + 1))
                rows.append((around[:split] + (words or notice) + around[split:], label))
    rng.shuffle(rows := np.array([(_hashes(w), y) for w, y in rows], dtype=object))
    kept, rows = rows[:len(rows) // 5], rows[len(rows) // 5:]

    def scored(part):
        ends = np.cumsum([len(w) for w, _ in part])
        words = np.fromiter((x for w, _ in part for x in w), np.uint64, int(ends[-1]))
        starts = np.concatenate([[0], ends[:-1]])
        return words, starts, ends, model.scores(words, starts, ends), np.array([y for _, y in part], np.int64)

    seen = np.full((BUCKETS, 1), 1e-3, np.float32)
    for _ in range(5):
        for a in range(0, len(rows), 64):
            words, starts, ends, scores, truth = scored(rows[a:a + 64])
            error = -model.chance(scores)
            error[np.arange(len(truth)), truth] += 1
            each = np.repeat(error / np.sqrt(2 * (ends - starts))[:, None], ends - starts, axis=0)
            single, pair = _features(words)
            inner = np.ones(len(words), bool)
            inner[ends - 1] = False
            ids, values = np.concatenate([single, pair[inner[:-1]]]), np.concatenate([each, each[:-1][inner[:-1]]])
            places, order = np.unique(ids, return_inverse=True)
            step = np.zeros((len(places), error.shape[1]), np.float32)
            np.add.at(step, order, values)
            seen[places] += (step**2).mean(axis=1, keepdims=True)
            model.weights[places] += 0.3 * step / np.sqrt(seen[places])
            model.bias += 0.01 * error.sum(axis=0)
    *_, scores, truth = scored(kept)
    loss = {}
    for sharpness in (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0):
        model.sharpness = sharpness
        loss[sharpness] = -np.log(model.chance(scores)[np.arange(len(truth)), truth] + 1e-9).mean()
    model.sharpness = min(loss, key=loss.get)
    return model


def train(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> LicenceModel:
    """A model whose unknown class is fitted on ``TRAIN_CHARS`` characters of one line of each of at most
    ``TRAIN_PARAGRAPHS`` documents, all drawn by hash."""
    lines = F.split(F.col(text), "\n")
    line = F.element_at(lines, (F.pmod(F.xxhash64(text), F.size(lines)) + 1).cast("int"))
    drawn = draw(docs.where(F.length(text) > 0), TRAIN_PARAGRAPHS, doc_id).select(drawn_part(line, TRAIN_CHARS).alias("line"))
    return fit(sorted(drawn.toPandas()["line"]))


def find_licences(docs: DataFrame, model: LicenceModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per notice: ``doc_id``, ``line`` (from 0), ``licence``, ``probability`` and ``similarity``.

    Null and empty texts have none. Repeated rows give repeated notices.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text))
    schema = source.select("doc_id").schema
    for name, kind in [("line", "long"), ("licence", "string"), ("probability", "double"), ("similarity", "double")]:
        schema = schema.add(name, kind)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x families weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, n in slices(batch.column(1), 2_500_000):
                found = list(model.find(batch.column(1).slice(first, n)))
                if found:
                    texts, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, n).take(pa.array(texts)), *map(pa.array, columns)], schema.names)

    return source.mapInArrow(run, schema)

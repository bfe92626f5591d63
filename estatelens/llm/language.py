"""Language identification of every word by a linear-chain conditional random field.

Text may switch languages between words. Each word is scored for each language
by its affixes, letter n-grams and, if it is frequent, by itself; learned
transitions say how likely a switch is. Forward-backward gives each word's
probability of each language given the whole text, and their mean decides for
the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.chunks import Memo, cut, slices
from estatelens.llm.columns import unused
from estatelens.llm.sampling import drawn_part

#: Labelled rows that are fitted, and characters of each. They bound what reaches the driver.
TRAIN_ROWS, TRAIN_CHARS = 2500, 1000
#: Rows of each language that are fitted at least, if it has them, however many languages there are.
LEAST_ROWS = 100
LEXICON_WORDS = 3000
BUCKETS = 1 << 17
UNDETERMINED = "und"

#: Scripts without spaces have whole clauses in a run of letters; each piece of it is judged like a word.
_WORDS = re.compile(r"[^\W\d_]{1,40}")


def words_of(text: str) -> list[str]:
    """Runs of letters in pieces of up to 40; signs such as ``²`` or ``½`` alone are none."""
    return [w for w in _WORDS.findall(text) if w.isalpha() or any(map(str.isalpha, w))]


def features(word: str, lexicon: set[str]) -> list[int]:
    """Hashed features of a lower-case word."""
    edged = f"<{word}>"
    found = [f"p{word[:n]}" for n in (1, 2, 3)] + [f"s{word[-n:]}" for n in (1, 2, 3, 4)]
    found += [edged[i:i + 3] for i in range(len(edged) - 2)] + ([f"w{word}"] if word in lexicon else [])
    return [crc32(f.encode()) % BUCKETS for f in found]


class LanguageModel:
    """``labels``, the ``lexicon``, feature weights (buckets x labels) and log transitions (labels x labels)."""

    def __init__(self, labels: list[str], lexicon: set[str], weights: np.ndarray, transitions: np.ndarray):
        self.labels, self.lexicon, self.weights, self.transitions = labels, lexicon, weights, transitions
        self.memo = Memo(self.score)

    def score(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [words_of(c.decode("utf-8", "replace").lower()) for c in chunks]
        found = [features(w, self.lexicon) for ws in words for w in ws]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        scores = np.zeros((len(found), len(self.labels)), np.float32)
        for a in range(0, len(found), 20_000):
            part = found[a:a + 20_000]
            n = np.fromiter(map(len, part), np.int64, len(part))
            flat = np.fromiter((f for fs in part for f in fs), np.int64, int(n.sum()))
            scores[a:a + len(part)] = np.add.reduceat(self.weights[flat], np.cumsum(n) - n, axis=0) / np.sqrt(n)[:, None]
        return lengths, scores

    def words(self, text: str) -> list[tuple[str, str]]:
        """Each word with its most likely language."""
        found = [w.encode() for w in words_of(text)]
        _, scores = self.score(found)
        chance, _ = forward_backward(scores, np.array([0, len(scores)]), self.transitions)
        return [(w.decode(), self.labels[i]) for w, i in zip(found, chance.argmax(axis=1))]

    def documents(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its mean probability over the words."""
        scores, at = self.memo.values(cut(texts))
        chance, _ = forward_backward(scores, at, self.transitions)
        sums = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(chance, axis=0, dtype=np.float64)])
        mean = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)[:, None]
        best = mean.argmax(axis=1)
        empty = np.diff(at) == 0
        return ([UNDETERMINED if e else self.labels[b] for b, e in zip(best, empty)],
                np.where(empty, 0.0, np.clip(mean[np.arange(len(best)), best], 0, 1)))


def forward_backward(scores: np.ndarray, at: np.ndarray, transitions: np.ndarray,
                     count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's labels and, with ``count``, expected counts of each transition.

    ``scores`` holds the words of all sequences; sequence ``i`` is ``at[i]`` to
    ``at[i + 1]``. Sequences advance side by side, the longest first.
    """
    n = len(transitions)
    counts = np.zeros((n, n))
    if not len(scores):
        return np.zeros((0, n), np.float32), counts
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = at[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sequences longer than each position
    ahead = np.empty_like(local)
    x = np.ones((int(active[0]), n), np.float32)
    for t, k in enumerate(active.tolist()):
        x = (x[:k] @ step if t else x) * local[starts[:k] + t]
        x /= x.sum(axis=1, keepdims=True)
        ahead[starts[:k] + t] = x
    back = np.ones((int(active[0]), n), np.float32)
    chance = np.empty_like(local)
    for t in range(len(active) - 1, -1, -1):
        k, here = int(active[t]), starts[:int(active[t])] + t
        p = ahead[here] * back[:k]
        chance[here] = p / p.sum(axis=1, keepdims=True)
        if t:
            onward = local[here] * back[:k]
            if count:
                pair = ahead[here - 1][:, :, None] * step * onward[:, None, :]
                counts += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            x = onward @ step.T
            back[:k] = x / x.sum(axis=1, keepdims=True)
    return chance, counts


def fit(texts: list[str], langs: list[str], rounds: int = 3, seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient steps on the conditional likelihood.

    Labels are those of whole documents, so training text that switches is made
    by joining runs of 5 to 40 words from documents drawn at random.
    """
    labels = sorted(set(langs))
    words = [words_of(t.lower()) for t in texts]
    lexicon = {w for w, _ in Counter(w for ws in words for w in set(ws)).most_common(LEXICON_WORDS)}
    rng = np.random.default_rng(seed)
    runs = []
    for ws, lang in zip(words, langs):
        a = 0
        while a < len(ws):
            n = int(rng.integers(5, 40))
            runs.append((ws[a:a + n], labels.index(lang)))
            a += n
    known: dict[str, np.ndarray] = {}
    weights = np.zeros((BUCKETS, len(labels)), np.float32)
    seen = np.full((BUCKETS, 1), 1e-2, np.float32)
    transitions = np.zeros((len(labels), len(labels)))
    for _ in range(rounds):
        order = rng.permutation(len(runs))
        for a in range(0, len(order), 256):
            batch = [runs[i] for i in order[a:a + 256]]
            flat = [w for ws, _ in batch for w in ws]
            truth = np.repeat([y for _, y in batch], [len(ws) for ws, _ in batch])
            found = [known[w] if w in known else known.setdefault(w, np.array(features(w, lexicon))) for w in flat]
            n = np.array([len(f) for f in found])
            ids = np.concatenate(found)
            scale = (1 / np.sqrt(n)).astype(np.float32)
            scores = np.add.reduceat(weights[ids], np.cumsum(n) - n, axis=0) * scale[:, None]
            sizes = [sum(len(ws) for ws, _ in batch[i:i + 4]) for i in range(0, len(batch), 4)]  # four runs make a text
            at = np.concatenate([[0], np.cumsum(sizes)])
            chance, expected = forward_backward(scores, at, transitions, count=True)
            error = -chance
            error[np.arange(len(truth)), truth] += 1
            rows, place = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(place, np.repeat(error[:, y] * scale, n)) for y in range(len(labels))], axis=1)
            step -= 1e-3 * weights[rows]
            seen[rows] += (step**2).mean(axis=1, keepdims=True)
            weights[rows] += 0.5 * step / np.sqrt(seen[rows])
            inner = np.ones(len(truth), bool)
            inner[at[:-1]] = False
            actual = np.zeros_like(transitions)
            np.add.at(actual, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
            transitions += 0.5 * (actual - expected) / len(truth) - 1e-4 * transitions
    return LanguageModel(labels, lexicon, weights, transitions)


def held_out(doc_id: Column | str) -> Column:
    """Whether a row is kept from training: the remainder of its id's checksum by 5 is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def shares(sizes: dict[str, int], most: int, least: int) -> dict[str, int]:
    """How many of its rows each language gives: small ones all, the others an even share of ``most``, but ``least`` rows."""
    found = {}
    for lang, n in sorted(sizes.items(), key=lambda item: (item[1], item[0])):
        found[lang] = min(n, max(most // (len(sizes) - len(found)), least))
        most -= found[lang]
    return found


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel | None:
    """A model of labelled rows that are not held out; None if there are none.

    About ``TRAIN_ROWS`` rows are drawn, some of every language, and ``TRAIN_CHARS`` characters of each used,
    from a place in the text that is drawn too.
    A repeated row counts once.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & ~held_out(doc_id))
    rows = rows.select(drawn_part(F.col(text), TRAIN_CHARS).alias("text"), F.col(lang).alias("lang"),
                       F.xxhash64(doc_id, text, F.lit(0)).alias("place"))
    found = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()  # a row for each label
    if not found:
        return None
    wanted = shares({r.lang: r.n for r in found}, TRAIN_ROWS, LEAST_ROWS)
    last = [(r.lang, max(r.first, min(int((2 * wanted[r.lang] / r.n - 1) * 2**63), 2**63 - 1))) for r in found]
    last = docs.sparkSession.createDataFrame(last, "lang string, last long")
    rows = (rows.join(F.broadcast(last), "lang").where("place <= last").dropDuplicates(["lang", "place"])
            .select("text", "lang").toPandas().sort_values(["lang", "text"]))
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns by default) with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A null text or one without letters has ``und`` and 0, as has every text if
    there is no model. Columns of these names are replaced; repeated rows stay.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    source = docs.select(F.col(text).alias(unused(docs, "_text")), *keep)
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x labels weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, n in slices(batch.column(0)):
                part = batch.slice(first, n)
                langs, score = model.documents(part.column(0)) if model else ([UNDETERMINED] * n, np.zeros(n))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                                                 schema.names)

    return source.mapInArrow(run, schema)

"""Find personal data in whole texts, disguised or not, with places in the original text.

Plain e-mail addresses, IP addresses, card and phone numbers are found first.
A transducer then rewrites disguises: look-alike letters and foreign digits
become ASCII, invisible characters go, ``(at)`` and ``dot`` become ``@`` and
``.``, and spelled digits become digits. It records where each written
character came from, so what the same detectors find in the rewritten text is
mapped back to a span of the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from estatelens.llm.chunks import slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like these Latin ones.
LOOKALIKES = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s",
              "у": "y", "х": "x", "ѵ": "v", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H",
              "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
              "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "Α": "A", "Β": "B", "Ε": "E",
              "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
              "Ζ": "Z"}
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_HIDDEN = "­​‌‍⁠﻿"
_INVISIBLE = re.compile(f"[{_HIDDEN}]")


def _one_to_one() -> dict[int, str]:
    """Single characters that stand for one ASCII character: look-alikes, wide and styled forms, digits of any script."""
    table = {ord(a): b for a, b in LOOKALIKES.items()}
    for c in map(chr, range(0x370, sys.maxunicode + 1)):
        if unicodedata.decimal(c, None) is not None:
            table[ord(c)] = str(unicodedata.decimal(c))
        elif unicodedata.decomposition(c).startswith(("<wide>", "<font>", "<small>")):
            plain = unicodedata.normalize("NFKC", c)
            if len(plain) == 1 and plain.isascii():
                table[ord(c)] = plain
    return table


ASCII_FORM = _one_to_one()
#: Ranges that hold all characters to rewrite; general punctuation lies between them.
_FOREIGN = re.compile("[\u00ad\u0370-\u1fff\u200b-\u200d\u2060\u2100-\U0010ffff]")
_DIGIT_WORD = f"(?:{'|'.join(SPELLED)})"
_DIGIT_RUN = rf"(?<![^\W_])(?:plus[ -])?{_DIGIT_WORD}(?:[ ,-]{{1,2}}{_DIGIT_WORD}){{2,}}(?![^\W_])"
_DOT = r"(?:\s{0,2}[\[({<]\s?(?:dot|\.)\s?[\])}>]\s{0,2}|\sdot\s)"
_DISGUISE = re.compile(
    rf"(?P<at>\s{{0,2}}[\[({{<]\s?(?:at|@)\s?[\])}}>]\s{{0,2}}|\sat\s(?=[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+{_DOT}))"
    rf"|(?P<dot>{_DOT})|(?P<digits>{_DIGIT_RUN})", re.IGNORECASE)
_SPELLED = re.compile(_DIGIT_RUN)
_BRACKETED = re.compile(r"[\[({<]\s?(?:at|@|\.)\s?[\])}>]")
#: Digit words that are seldom part of other words; a run without them repeats the others.
_RARE = tuple(w for w in SPELLED if w not in ("one", "oh"))
_COMMON_PAIR = re.compile(r"o(?:ne|h)[ ,-]{1,2}o(?:ne|h)[ ,-]")
_WORD = re.compile(rf"plus|{_DIGIT_WORD}", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Each @ is looked at once, and its local part read backwards, so long runs of letters cost linear time.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(d * 2 - 9 * (d > 4) for d in back[1::2])) % 10 == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Undisguised spans of each kind: leftmost, not overlapping within a kind, end exclusive."""
    found = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    if _DIGITS.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(p) < 4 or len(p.lstrip("0")) < 4 for p in m.groups())
                       and all(int(p[-4:]) <= 255 for p in m.groups())]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(m.span())
        if "+" in text:
            found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def reveal(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """Rewrite disguises in a text without invisible characters.

    Returns the rewritten text, and as two lists of equal length where each
    piece begins in it and what it came from: source start, source end and
    source characters per written one (0: the piece stands for all of its source).
    """
    text = text.translate(ASCII_FORM)
    out, begins, sources, size, last = [], [], [], 0, 0

    def put(new: str, start: int, end: int, step: int):
        nonlocal size
        if new:
            out.append(new)
            begins.append(size)
            sources.append((start, end, step))
            size += len(new)

    for m in _DISGUISE.finditer(text):
        put(text[last:m.start()], last, m.start(), 1)
        if m["digits"]:
            for word in _WORD.finditer(m[0]):
                put(SPELLED.get(word[0].lower(), "+"), m.start() + word.start(), m.start() + word.end(), 0)
        else:
            put("@" if m["at"] else ".", m.start(), m.end(), 0)
        last = m.end()
    put(text[last:], last, len(text), 1)
    return "".join(out), begins, sources


def _disguised(text: str) -> bool:
    """Whether anything in the text may be rewritten; cheap, as most texts have nothing."""
    if not text.isascii() and _FOREIGN.search(text):
        return True
    text = text.lower()
    return ("dot" in text or _BRACKETED.search(text) is not None
            or (any(w in text for w in _RARE) or _COMMON_PAIR.search(text) is not None) and _SPELLED.search(text) is not None)


def all_spans(text: str, plain: dict[str, list[tuple[int, int]]] | None = None) -> dict[str, list[tuple[int, int]]]:
    """Plain spans and, beside them, those of the rewritten text that no plain span covers; they may overlap plain ones."""
    plain = plain_spans(text) if plain is None else plain
    if not _disguised(text):
        return plain
    # Invisible characters go first, as they may also stand within the words and brackets of a disguise.
    kept = [i for i, c in enumerate(text) if c not in _HIDDEN] if _INVISIBLE.search(text) else range(len(text))
    shown, begins, sources = reveal(text if len(kept) == len(text) else "".join([text[i] for i in kept]))
    found = {}
    for kind, spans in plain_spans(shown).items():
        own = sorted(plain[kind])
        for start, end in spans:
            at, to = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
            first = sources[at][0] + (start - begins[at]) * sources[at][2]
            last = sources[to][0] + end - begins[to] if sources[to][2] else sources[to][1]
            first, last = kept[first], kept[last - 1] + 1
            near = bisect_right(own, (first, len(text))) - 1
            if near < 0 or own[near][1] < last:
                found.setdefault(kind, []).append((first, last))
    return {kind: sorted(plain[kind] + found.get(kind, [])) for kind in KINDS}


def _written(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Personal data of every whole text.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, counts
    of undisguised data; ``base_sha256``, the digest of their spans; ``spans``,
    all spans as ``kind:start:end`` in code points; and ``n_disguised``. Null and
    empty texts have none. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(1)):
                rows = []
                for value in batch.column(1).slice(first, n).to_pylist():
                    plain = plain_spans(value or "")
                    spans = all_spans(value or "", plain)
                    counts = [len(plain[k]) for k in KINDS]
                    rows.append((*counts, sha256(_written(plain).encode()).hexdigest(), _written(spans),
                                 sum(map(len, spans.values())) - sum(counts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *map(pa.array, zip(*rows))], names)

    source = docs.select(doc_id, text)
    names = [doc_id, *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
    schema = source.select(doc_id).schema
    for name in names[1:]:
        schema = schema.add(name, "long" if name.startswith("n_") else "string")
    return source.mapInArrow(run, schema)


def mask_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are masked as one, by the kind of the first."""
    if not text:
        return text
    out, last = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, spans in all_spans(text).items() for a, b in spans):
        if a >= last:
            out += [text[last:a], f"<{kind.upper()}>"]
        last = max(last, b)
    return "".join([*out, text[last:]]) if out else text


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ``n_chars``, if there, follows the new text."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(names.index(text))):
                part = batch.slice(first, n)
                masked = [mask_text(t) for t in part.column(names.index(text)).to_pylist()]
                columns = list(part.columns)
                columns[names.index(text)] = pa.array(masked, columns[names.index(text)].type)
                if "n_chars" in names:
                    at = names.index("n_chars")
                    columns[at] = pa.array([None if t is None else len(t) for t in masked], columns[at].type)
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)

"""Exact duplicates against a plain grouping."""

import hashlib
from collections import defaultdict

from estatelens.llm import exact_copies
from estatelens.llm.exact_copies import drop_copies, find_copies


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr)


def test_groups_equal_a_plain_grouping(spark):
    texts = [None, "", " ", "a", "A", "Élan", "élan", "ÉLAN", "x" * 100_000, "X" * 100_000, "\U0001f600", "İ", "i"]
    rows = [(i, t) for i, t in enumerate(texts * 3)] + [(i, "hot") for i in range(100, 400)] + [(7, "twice"), (7, "twice"), (None, "hot")]
    rows += [(i, f"only {i}") for i in range(1000, 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, find_copies(docs).collect()), key=repr) == expected(rows)


def test_a_full_filter_changes_nothing_but_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BLOCK_CELLS", 8)
    monkeypatch.setattr(exact_copies, "MOST_BLOCKS", 1)
    rows = [(i, f"text {i % 90}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, find_copies(docs).collect()), key=repr) == expected(rows)


def test_one_whole_row_of_each_text_stays(spark, odd_docs):
    kept = drop_copies(odd_docs.withColumnsRenamed({"lang": "digest", "score": "row"}))
    assert kept.columns == ["doc_id", "text", "digest", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 10]
    assert drop_copies(odd_docs.limit(0)).count() == 0 == find_copies(odd_docs.limit(0)).count()

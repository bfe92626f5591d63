"""Near-duplicate texts and vectors against brute force."""

import random
import re

import numpy as np
import xxhash

from estatelens.llm import vectors
from estatelens.llm.simhash import fingerprints, keep_one, link, near_duplicates
from estatelens.llm.vectors import near_duplicates as near_vectors
from estatelens.operators.components import components


def slow_fingerprint(text: str) -> int:
    words = [w for w in re.split("[ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    texts = ["", "  ", "a", "A b", "a  b\tc", "\n x y z w ", " é É ß"]
    texts += [" ".join(f"{'abc'[i % 3]}{i % 7}" for i in range(n)) for n in (254, 255, 256, 257, 258, 700)]
    assert [int(f) for f in fingerprints([t.encode() for t in texts])] == [slow_fingerprint(t) for t in texts]


def test_links_lose_no_pair(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(7)}
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    for bits in (0, 1, 3, 5):
        found = {tuple(r) for r in link(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()}
        assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5), (3, 2), (2, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]} | {2: 2, 3: 2}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark, odd_docs):
    found = {(r.doc_id, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert {(2, 2), (3, 2), (4, 2), (10, 2), (6, 6), (1, 1)} <= found  # null, empty and blank texts are alike
    assert sorted(r.doc_id for r in keep_one(odd_docs).collect()) == [1, 2, 5, 6, 7, 8, 9]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 16))
    x[300:600] = x[0] + rng.normal(size=(300, 16)) * 0.15  # one large group of near copies
    x[600:640] = x[1]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    truth = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(900)])
    assert (got <= truth).all() and got.sum() >= 0.95 * truth.sum()
    assert all(found[i].component_id == 1 for i in range(600, 640))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_vector_links_across_many_clusters_are_complete(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 40)
    x = np.random.default_rng(5).normal(size=(900, 5))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(rows, least_recall=1.0, most_overlap=2).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [found[i] for i in range(900)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_rare_links_are_found_too(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 200)
    x = np.random.default_rng(8).normal(size=(6000, 12))
    x[5900:] = x[:100] + np.random.default_rng(9).normal(size=(100, 12)) * 0.3
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(rows).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert 0 < truth.sum() < 1000 and sum(found.values()) >= 0.95 * truth.sum()

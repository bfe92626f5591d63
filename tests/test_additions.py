"""Price index, amenity sets, fetch list and table documentation against plain Python. All rows are made up for the tests."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators import extraction, market
from estatelens.operators.price_history import repeat_price_index
from estatelens.sources.dictionary import data_dictionary


def test_price_index_solves_least_squares_over_successive_scrapes(spark):
    rng = random.Random(4)
    scrapes = [(i, f"u{rng.randrange(60)}", dt.datetime(2025, rng.choice([1, 2, 4, 5]), 3), rng.randint(50, 90)) for i in range(200)]
    scrapes += [(300, "alone", dt.datetime(2025, 8, 1), 7), (301, "x", dt.datetime(2025, 9, 1), 5), (302, "x", dt.datetime(2025, 10, 1), 6)]
    rows = [(i, u, t, f"KSh {p},000,000") for i, u, t, p in scrapes] + [(400, "u1", dt.datetime(2025, 12, 1), "No price"), (401, None, dt.datetime(2025, 12, 1), "5M")]
    raw = spark.createDataFrame(rows, "seq long, url string, scraped_at timestamp_ntz, price_text string")
    found = {r.month: r for r in repeat_price_index(raw).collect()}
    months = [dt.date(2025, m, 1) for m in (1, 2, 4, 5)]
    x, y, before = [], [], {}
    for _, u, t, p in scrapes[:200]:
        if u in before:
            row = np.zeros(4)
            row[months.index(t.date().replace(day=1))] += 1
            row[months.index(before[u][0])] -= 1
            x.append(row)
            y.append(np.log(p / before[u][1]))
        before[u] = t.date().replace(day=1), p
    level = np.linalg.lstsq(np.array(x)[:, 1:], np.array(y), rcond=None)[0]
    assert [found[m].price_index for m in months] == pytest.approx([100, *100 * np.exp(level)])
    assert [found[m].pairs for m in months] == [int(abs(np.array(x))[:, k].sum()) for k in range(4)]
    assert {m.month: (r.price_index, r.pairs) for m, r in found.items() if m.month > 5} == {8: (None, 0), 9: (None, 1), 10: (None, 1)}
    assert repeat_price_index(raw.limit(0)).count() == 0


def test_amenity_sets_equal_an_enumeration(spark):
    rng = random.Random(1)
    lists = [[a for a in ["Pool", "pool", "Gym", "Lift", "Ñ", "Rare"] if rng.random() < (0.01 if a == "Rare" else 0.4)] * rng.choice([1, 2]) for _ in range(700)]
    found = {tuple(r.amenities): r for r in market.amenity_combinations(spark.createDataFrame([(x,) for x in [*lists, None]], "amenities array<string>")).collect()}
    names, own = sorted({a for x in lists for a in x}), [set(x) for x in lists]
    expected = {}
    for size in range(2, 7):
        for group in itertools.combinations(names, size):
            n = sum(set(group) <= x for x in own)
            if n >= 8:
                expected[group] = n, n / 701 / np.prod([sum(a in x for x in own) / 701 for a in group])
    assert found.keys() == expected.keys()
    assert all((found[k].listings, found[k].lift) == (n, pytest.approx(lift)) for k, (n, lift) in expected.items())


def test_fetch_list(spark):
    pages = spark.createDataFrame([
        (1, "p1", "index", 1, 200, "x"), (2, "p2", "index", 2, 500, None), (3, "p2b", "index", 2, 404, None), (4, "p3", "index", 3, 200, "x"),
        (5, "p4", "index", 4, 500, None), (6, "d1", "detail", None, 500, None), (7, "d1", "detail", None, 200, "x"), (8, "d1", "detail", None, 500, "x"),
        (9, "d2", "detail", None, 200, None), (10, "d9", "detail", None, 500, None), (11, "p0", "index", None, 500, None)],
        "page_id long, url string, kind string, page_num int, status int, html string")
    parsed = spark.createDataFrame([(1, 2), (3, 0)], "page_num int, card_count int")
    cards = spark.createDataFrame([(1, "d1"), (2, "d2"), (1, "d2"), (1, "d3")], "page_num int, url string")
    found = {tuple(r) for r in extraction.pages_to_fetch(pages, parsed, cards).collect()}
    assert found == {("index", 2, "p2b", 2, 404), ("detail", 1, "d2", 1, 200), ("detail", 1, "d3", 0, None)}
    assert ("index", 4, "p4", 1, 500) in {tuple(r) for r in extraction.pages_to_fetch(pages, parsed.where("card_count > 0"), cards).collect()}


def test_dictionary_shows_the_first_value_types_and_counts(spark):
    df = spark.createDataFrame([(3, "c", ["x", "y"], None), (1, None, [], None), (2, "b", None, None)], "seq long, title string, tags array<string>, url string")
    found = {r.column_name: r for r in data_dictionary(df, {"title": "Heading"}).collect()}
    assert [(r.position, r.data_type, r.example, r.non_null) for r in found.values()] == [
        (1, "bigint", "1", 3), (2, "string", "b", 2), (3, "array<string>", "x, y", 2), (4, "string", None, 0)]
    assert found["title"].description == "Heading"


def test_size_sources_follow_their_order(spark):
    joined = spark.createDataFrame([(0, "300 sqm", "On 250 sqm", "200 m²"), (1, None, "On 250 sqm", "200 m²"), (2, None, "Nice", "200 m²"), (3, None, None, "N/A")],
                                   "card_pos int, detail_size string, card_description string, size_badge string")
    found = extraction.size_sources(joined.withColumns({"page_num": F.lit(1), "url": F.lit("u")})).orderBy("card_pos").collect()
    assert [r.size_source for r in found] == ["detail", "card_description", "badge", None]
    assert [r.size_text for r in found] == ["300 sqm", found[1].card_size, "200 m²", "N/A"] and "250" in found[1].card_size

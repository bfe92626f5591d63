"""Decontamination, personal data, language, licences and page text."""

import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from estatelens.llm import decontamination, language, licences, pii, simhash, web_text


def slow_tiles(text, item, least):
    used_text, used_item, covered = set(), set(), 0
    while True:
        best, found = 0, []
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]
                       and i + n not in used_text and j + n not in used_item):
                    n += 1
                if n > best:
                    best, found = n, []
                if n == best:
                    found.append((i, j))
        if best < least:
            return covered
        for i, j in found:
            if used_text.isdisjoint(range(i, i + best)) and used_item.isdisjoint(range(j, j + best)):
                used_text |= set(range(i, i + best))
                used_item |= set(range(j, j + best))
                covered += best


def test_tiles_cover_what_greedy_tiling_covers():
    rng = random.Random(2)
    for _ in range(400):
        letters, least = rng.choice([2, 4, 8]), rng.randint(2, 5)
        text, item = (np.array([rng.randrange(letters) for _ in range(rng.randint(lo, 30))], np.uint64) for lo in (0, 1))
        assert sum(t[2] for t in decontamination.tile(text, item, least)) == slow_tiles(text.tolist(), item.tolist(), least)


def test_reordered_benchmark_passages_are_found(spark, odd_docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"Before. {item.upper()}! After."), (2, "x seven eight nine, ten eleven twelve; one two three four five six y"),
                                  (3, "one two three four five and no more of it"), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1, 1, 1.0), (2, 1, 1.0)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()) == [3, 4]
    assert decontamination.find_leaks(odd_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_plain_personal_data_equals_the_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    patterns = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
                "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
                "card": (r"[0-9]([ -]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and sum(
                    sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits(s)[::-1])) % 10 == 0),
                "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    rng = random.Random(4)
    for _ in range(8000):
        text = "".join(rng.choice(rng.choice(["ab@.-", "0123456789", "+1 (23) 4-", "@.a%", "1.2.3. "])) for _ in range(rng.randint(0, 50)))
        assert pii.plain_spans(text) == {kind: [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
                                         for kind, (pattern, valid) in patterns.items()}


def test_disguised_personal_data_maps_back_to_the_source():
    # All addresses and numbers are made up for the test.
    for text, masked in [("mail jo.doe (at) example (dot) com now", "mail <EMAIL> now"), ("jоhn@exаmple.com", "<EMAIL>"),
                         ("call plus one two zero two five five five zero one two three ok", "call <PHONE> ok"),
                         ("bob at mail dot example dot org", "<EMAIL>"), ("j​ohn@exam​ple.com!", "<EMAIL>!"),
                         ("look at example.com, one two three", "look at example.com, one two three"), (None, None), ("", "")]:
        assert pii.mask_text(text) == masked


def test_partly_disguised_personal_data_is_masked_whole():
    # All addresses and numbers are made up for the test.
    for text, masked, spans in [
            ("call +44 20 7946 zero nine five eight now", "call <PHONE> now", {"phone": [(5, 16), (5, 37)]}),
            ("to john dot doe@example.com!", "to <EMAIL>!", {"email": [(3, 27), (12, 27)]}),
            ("ann@example.com, bob (at) example.com", "<EMAIL>, <EMAIL>", {"email": [(0, 15), (17, 37)]})]:
        assert pii.mask_text(text) == masked
        assert {kind: found for kind, found in pii.all_spans(text).items() if found} == spans


def test_disguised_dots_alone_and_split_disguises_are_found():
    # All addresses and numbers are made up for the test.
    for text, masked in [("mail ann@example[.]com now", "mail <EMAIL> now"), ("host 10[.]0[.]0[.]7 up", "host <IP> up"),
                         ("ann (a\u200bt) example d\u200bot org", "<EMAIL>"), ("bob at mail.example dot org", "<EMAIL>"),
                         ("a list [.] and x(.)y", "a list [.] and x(.)y")]:
        assert pii.mask_text(text) == masked


def test_masking_keeps_rows(spark, odd_docs):
    assert pii.mask_personal_data(odd_docs).collect() == odd_docs.collect()
    assert {(r.doc_id, r.spans) for r in pii.find_personal_data(odd_docs).collect()} == {(i, "") for i in range(1, 11)}


def test_language_of_held_out_documents_and_switching_words(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs)
    rows = language.identify(docs.where(language.held_out("doc_id")), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0
    labels = [lang for _, lang in model.words("the and of that with this und der die den nicht ist")]
    assert labels[:5] == ["en"] * 5 and labels[-5:] == ["de"] * 5
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd_docs, model).collect()}
    assert all(found[i] == ("und", 0.0) for i in (2, 3, 4, 5, 10)) and found[9][0] != "und"
    assert language.train(odd_docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd_docs, None).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    docs = spark.range(200_000).selectExpr("id AS doc_id", "concat('the cat and the dog ', id) AS text", "'en' AS lang").unionByName(
        spark.range(20).selectExpr("id AS doc_id", "'kissa ja koira nukkuvat' AS text", "'fi' AS lang"))
    model = language.train(docs)
    assert model.labels == ["en", "fi"]
    assert {label for _, label in model.words("kissa ja koira nukkuvat")} == {"fi"}


def test_training_rows_are_shared_among_languages():
    assert language.shares({"en": 9000, "de": 3000, "fi": 5}, 2500, 100) == {"fi": 5, "de": 1247, "en": 1248}
    assert language.shares({"en": 900, "de": 300}, 2500, 100) == {"de": 300, "en": 900}
    assert set(language.shares({str(i): 1000 for i in range(50)}, 2500, 100).values()) == {100}


def test_licence_notices(spark, odd_docs):
    rng = random.Random(6)
    ordinary = lambda n: " ".join("".join(rng.choices(["ba", "ke", "li", "mo", "ru", "te"], k=rng.randint(1, 4))) for _ in range(n))
    docs = spark.createDataFrame([(1, "Some text here.\nReleased under the MIT License.\nMore text."), (2, "We released the dog under the bridge."),
                                  (3, "All rights reserved."), (4, f"{ordinary(500)} Licensed under the Apache License, Version 2.0. {ordinary(500)}"),
                                  (5, None)], "doc_id long, text string")
    model = licences.fit([ordinary(rng.randint(3, 60)) for _ in range(300)] + ["we went to the bridge under the hill"] * 20)
    found = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(docs, model).collect()}
    assert found == {(1, 1, "MIT"), (3, 0, "Proprietary"), (4, 0, "Apache-2.0")}
    assert licences.find_licences(odd_docs, model).count() == 0


def test_licence_notices_wrapped_over_lines():
    rng = random.Random(8)
    ordinary = lambda n: " ".join("".join(rng.choices(["ba", "ke", "li", "mo", "ru", "te"], k=rng.randint(1, 4))) for _ in range(n))
    model = licences.fit([ordinary(rng.randint(3, 60)) for _ in range(300)])
    headers = {
        "GPL-3.0": " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either",
        "BSD": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\r\nLicense, v. 2.0."}
    texts = [text for h in headers.values() for text in (h, f"{ordinary(9)}\n{ordinary(40)}\n{h}\n{ordinary(30)}")]
    found = [(text, line, family) for text, line, family, *_ in model.find(pa.array(texts))]
    assert sorted(found) == [(2 * i + k, 2 * k, family) for i, family in enumerate(headers) for k in (0, 1)]
    # Neighbouring lines stay notices of their own, and a blank line ends a notice.
    texts = ["Licensed under the MIT License\nLicensed under the Apache License, Version 2.0\nAll rights reserved.",
             "Licensed under the Apache\n\nLicense, Version 2.0"]
    assert sorted(n[:3] for n in model.find(pa.array(texts))) == [(0, 0, "MIT"), (0, 1, "Apache-2.0"), (0, 2, "Proprietary")]


def test_page_text_without_site_template(spark):
    page = "<html><body><div>Welcome to our <b>site</b></div><nav><a>x</a></nav>{}<div class='cookie-notice'>ok?</div></body>"
    rows = [(i, "https://a.example/" + str(i), page.format(f"<div><p>Story {i} &amp; more<br>lines<p>End {i}</div>")) for i in range(12)]
    rows += [(20, None, None), (21, "https://b.example/", "<article><h1>T</h1><p>a < b</p></article><footer>f</footer>"), (22, "x", "<p>cut <b")]
    found = {r.page_id: r.text for r in web_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(12)] == [f"Story {i} & more lines\nEnd {i}" for i in range(12)]
    assert (found[20], found[21], found[22]) == ("", "T\na < b", "cut")


def page_texts(spark, bodies):
    rows = [(i, "https://a.example/" + str(i), f"<html>{body}</html>") for i, body in enumerate(bodies)]
    found = web_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_copies_of_a_page_keep_their_text(spark):
    others = [f"<body><div>Welcome</div><div><article><p>Story {i}</p></article></div></body>" for i in range(10)]
    copies = ["<body><div>Welcome</div><div><article><p>Copied story</p></article></div></body>",
              "<body><div>Welcome</div><div><p>Copied</p><p>notes</p></div></body>"]
    assert page_texts(spark, others + copies * 8) == [f"Story {i}" for i in range(10)] + ["Copied story", "Copied\nnotes"] * 8


def test_class_names_of_what_holds_the_article_do_not_drop_it():
    for page in ["<body class='single right-sidebar'><p>Text</p></body>", "<article class='post comments-open'><p>Text</p></article>",
                 "<div class='with-sidebar'><main id='menu'><p>Text</p></main><div class='sidebar'>Links</div></div>"]:
        assert web_text.Page(page).text() == "Text"


def test_recurrence_decides_inside_and_outside_articles(spark):
    page = ("<body><div>Welcome</div><div><p>Main text {0}</p></div><article><p>Teaser <b>now</b> {0}</p>"
            "<p>Subscribe to our letter</p></article></body>")
    assert page_texts(spark, [page.format(i) for i in range(12)]) == [f"Main text {i}\nTeaser now {i}" for i in range(12)]


def test_repeated_words_take_bounded_memory():
    item = np.full(200, 7, np.uint64)
    tracemalloc.start()
    tiles = decontamination.tile(np.full(1_000_000, 7, np.uint64), item)
    assert sum(n for *_, n in tiles) == 200 and tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_forward_backward_equals_the_sum_over_all_label_sequences():
    rng = np.random.default_rng(3)
    scores, moves, lengths = rng.normal(size=(9, 3)).astype(np.float32), rng.normal(size=(3, 3)), [4, 0, 5]
    at = np.cumsum([0, *lengths])
    chance, _ = language.forward_backward(scores, at, moves)
    for a, b in zip(at, at[1:]):
        sums = np.zeros((b - a, 3))
        for labels in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + i, y] for i, y in enumerate(labels)) + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
            sums[np.arange(b - a), list(labels)] += weight
        if b > a:
            assert np.allclose(chance[a:b], sums / sums.sum(axis=1, keepdims=True), atol=1e-5)


def test_unspaced_text_is_judged_whole_and_signs_are_no_letters():
    model = language.fit(["abab baba abba"] * 40 + ["xyxy yxyx xyyx"] * 40, ["ab"] * 40 + ["xy"] * 40)
    found, _ = model.documents(pa.array(["ab" * 25 + "xy" * 200, "²½ ⅷ 12", "ab²"]))
    assert found == ["xy", "und", "ab"]


def test_clashing_column_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "the cat", "a", "b", "c")], "doc_id long, text string, _text string, _row string, _host string")
    assert language.identify(docs, None).columns == [*docs.columns, "lang_pred", "score"]
    assert simhash.keep_one(docs).collect() == docs.collect()
    pages = docs.selectExpr("text AS html", "'https://a.example/' AS url", "_text", "_host")
    assert tuple(web_text.extract_text(pages).first()) == ("https://a.example/", "a", "c", "the cat", 7)


def test_operators_take_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert pii.find_personal_data(none).count() == 0 == web_text.extract_text(none.selectExpr("text AS html", "lang AS url")).count()
    assert licences.find_licences(none, licences.train(none)).count() == 0


def test_licences_are_told_from_their_kin():
    rng = random.Random(9)
    ordinary = [" ".join("".join(rng.choices(["ba", "ke", "li", "mo", "ru", "te"], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))
                for _ in range(300)]
    model = licences.fit(ordinary)
    header = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    notices = {header.format("", 2): "GPL-2.0", header.format("", 3): "GPL-3.0", header.format("Lesser ", 3): "LGPL",
               header.format("Affero ", 3): "AGPL-3.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA", "Licensed under CC BY-ND 4.0": "CC-BY-ND",
               "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA", "Licensed under CC BY 4.0": "CC-BY", "Licensed under CC BY-NC 4.0": "CC-BY-NC",
               "Licensed under the Eclipse Public License 2.0": "EPL-2.0", "Licensed under the ISC License": "ISC",
               "Licensed under the Zope License": None, "Licensed under the Apache License, Version 1.1": None}
    found = {i: family for i, _, family, *_ in model.find(pa.array(notices))}
    wrong = {n: found.get(i) for i, (n, family) in enumerate(notices.items()) if found.get(i) not in (family, None)}
    assert not wrong
    assert len(found) >= len(notices) - 4


def test_articles_keep_phrases_they_share(spark):
    page = ("<body><article><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>2 eggs</li><li>{0} g flour</li></ul>"
            "<p class='share-price'>Price {0}</p><p class='related-work'>Work {0}</p><p class='notice-period'>Notice {0}</p>"
            "<h2>Newsletter</h2><p>Subscribe to our letter</p></article></body>")
    assert page_texts(spark, [page.format(i) for i in range(12)]) == [
        f"Cake {i}\nIngredients\n2 eggs\n{i} g flour\nPrice {i}\nWork {i}\nNotice {i}" for i in range(12)]


def test_template_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    bodies = ["<body>" + "".join(f"<div><p>{rng.choice('abcdef')}</p></div>" for _ in range(3)) + f"<p>{i % 25}</p></body>" for i in range(40)]
    rows = [(f"https://{'ab'[i % 2]}.example/{i}", body) for i, body in enumerate(bodies)]
    found = {r.host: set(r.template) for r in web_text.site_templates(spark.createDataFrame(rows, "url string, html string")).collect()}
    for host in ("a.example", "b.example"):
        pages = {}
        for url, body in rows:
            if host in url:
                page = web_text.Page(body)
                pages.setdefault(page.text(), page.template_candidates())
        counts = Counter(h for own in pages.values() for h in own)
        assert found.get(host, set()) == {h for h, n in counts.items() if n >= 5 and n >= 0.1 * len(pages)}

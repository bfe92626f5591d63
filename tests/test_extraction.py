"""Rendered pages read back to the fields they were rendered from."""

import datetime as dt

from estatelens.operators import extraction
from estatelens.plans import queries
from estatelens.schema import SCRAPED_PAGES

BASE = "https://homes.example.test"
T0 = dt.datetime(2025, 1, 1)


def card(i, title=None, price="KSh 1,000,000", location="Ribe Area, City", badges=(), link=True, desc=None):
    # Made-up listing card markup for the test.
    parts = ['<div class="listing-card">']
    if link:
        parts.append(f'<a href="/listing/{i}-x"><img src="/i.jpg"></a>')
    if title is not None:
        parts.append(f"<h2> {title} </h2>")
    if price is not None:
        parts.append(f'<a class="pointer-events-none z-10 no-underline" href="#">{price}</a>')
    if location is not None:
        parts.append(f'<p class="w-full truncate font-normal capitalize">{location}</p>')
    parts.append('<div class="scrollable-list">' + "".join(
        f'<div class="swiper-slide">{b}</div>' for b in badges) + "</div>")
    if desc is not None:
        parts.append(f'<div id="truncatedDescription">{desc}</div>')
    parts.append("</div>")
    return "".join(parts)


def index_page(cards):
    return "<html><body><br><div>" + "\n".join(cards) + "</div><footer>900 sqm total</footer></body></html>"


def detail_page(created=None, sections=(), desc=None):
    body = "<html><body><header>Menu<br></header>"
    if desc is not None:
        body += f'<div class="property-description"><p>{desc}</p></div>'
    for title, items in sections:
        body += (f'<div class="px-3 py-3 even:bg-gray-50"><span class="font-semibold">{title}</span>'
                 '<div class="flex flex-wrap gap-3">' + "".join(f"<span>{x}</span>" for x in items) + "</div></div>")
    if created is not None:
        body += f"<div><p>Created At: {created}</p></div>"
    return body + "<footer>2,000 sq ft lot nearby</footer></body></html>"


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SCRAPED_PAGES)


def test_cards_details_and_crawl_bounds(spark):
    p1 = index_page([
        card(1, "3 Bed Villa &amp; Pool", badges=["3 Bedrooms", "4 Bedrooms", "2 Bathrooms", "250 m²"],
             desc="Lovely home of 300 sqm"),
        card(2, None, price=None, location=None, badges=[]),
        card(3, "No link", link=False, price=None),
    ])
    p3 = index_page([card(4, "Flat", badges=["1 Bathroom", "1/4 Acre"])])
    p4 = index_page([])
    p5 = index_page([card(5, "After the end")])
    d1 = detail_page("09 February 2026", [("Internal Features", ["Alarm", " ", "Gym"]),
                                          ("EXTERNAL FEATURES", ["Garden"]), ("Nearby", ["School"]),
                                          ("Other", ["Ignored"])], desc="Set on 626 m² plot")
    d4 = detail_page(None, [("Nearby", [])])
    rows = [
        (1, f"{BASE}/for-sale?page=1", "index", 1, 200, T0, p1),
        (2, f"{BASE}/for-sale?page=2", "index", 2, 500, T0, None),
        (3, f"{BASE}/for-sale?page=3", "index", 3, 200, T0, p3),
        (4, f"{BASE}/for-sale?page=4", "index", 4, 200, T0, p4),
        (5, f"{BASE}/for-sale?page=5", "index", 5, 200, T0, p5),
        (6, f"{BASE}/listing/1-x", "detail", None, 429, T0, None),
        (7, f"{BASE}/listing/1-x", "detail", None, 200, T0, d1),
        (8, f"{BASE}/listing/4-x", "detail", None, 200, T0, d4),
    ]
    pages = pages_df(spark, rows)
    parsed = extraction.parse_index_pages(pages)
    kept = extraction.crawl_bounds(parsed)
    assert sorted(r.page_num for r in kept.collect()) == [1, 3]

    cards = {r.card_pos + 100 * r.page_num: r for r in
             extraction.card_fields(extraction.card_rows(kept)).collect()}
    assert set(cards) == {100, 101, 300}
    c = cards[100]
    assert (c.url, c.title, c.price_text, c.location_text) == (
        f"{BASE}/listing/1-x", "3 Bed Villa & Pool", "KSh 1,000,000", "Ribe Area, City")
    assert (c.bedrooms_text, c.bathrooms_text, c.size_badge) == ("4 Bedrooms", "2 Bathrooms", "250 m²")
    d = cards[101]
    assert (d.title, d.price_text, d.location_text, d.bedrooms_text, d.size_badge) == (
        "No title", "No price", "No location", "N/A", "N/A")
    assert cards[300].size_badge == "1/4 Acre" and cards[300].bathrooms_text == "1 Bathroom"

    details = {r.url: r for r in extraction.detail_fields(extraction.parse_detail_pages(pages)).collect()}
    one = details[f"{BASE}/listing/1-x"]
    assert one.created_text == "09 February 2026"
    assert one.amenities == ["Alarm", "Gym", "Garden"] and one.surroundings == ["School"]
    assert one.detail_size == "626 sqm"
    four = details[f"{BASE}/listing/4-x"]
    assert four.created_text is None and four.amenities == [] and four.surroundings == []
    # No description container: the whole page text is mined, footer included.
    assert four.detail_size == "2000 sq ft"

    joined = extraction.join_cards_to_details(extraction.card_fields(extraction.card_rows(kept)),
                                              extraction.detail_fields(extraction.parse_detail_pages(pages)))
    by_url = {r.url: r for r in joined.collect()}
    assert by_url[f"{BASE}/listing/2-x"].has_detail is False
    assert by_url[f"{BASE}/listing/2-x"].amenities == [] and by_url[f"{BASE}/listing/2-x"].created_text is None
    raw = {r.url: r for r in extraction.raw_listings(joined).collect()}
    assert raw[f"{BASE}/listing/1-x"].size_text == "626 sqm"
    assert raw[f"{BASE}/listing/2-x"].size_text == "N/A" and raw[f"{BASE}/listing/2-x"].created_text == "N/A"
    assert raw[f"{BASE}/listing/4-x"].property_type == "Unknown"


def test_clean_listings_from_pages(spark, tmp_path):
    pages = pages_df(spark, [
        (1, f"{BASE}/for-sale?page=1", "index", 1, 200, T0, index_page([
            card(0, "Not linked", link=False),
            card(1, "Villa", badges=["3 Bedrooms", "90 sqm"], desc="House of 120 to 140 sqm, 200 sq ft shed"),
            card(2, "Flat", badges=["1 Bathroom", "1,000 sq ft"], desc="Near a 12 sqm kiosk"),
            card(3, "Unpriced", price="Price on request", badges=["80 sqm"])])),
        (2, f"{BASE}/for-sale?page=2", "index", 2, 200, T0, index_page([
            card(1, "Villa again", badges=["500 sqm"]), card(4, "House", price="KSh 9", badges=["70 sqm"])])),
        (3, f"{BASE}/listing/4-x", "detail", None, 200, T0, detail_page(
            "09 February 2026", [("Internal Features", ["Gym"])], desc="On 1/8 acre<b>, 300</b> sqm inside")),
    ])
    pages.write.parquet(f"{tmp_path}/scraped_pages.parquet")
    rows = {(r.page_num, r.card_pos): r for r in queries.clean_crawled_listings(spark, str(tmp_path)).collect()}
    assert {k: round(r.size_sqm, 3) for k, r in rows.items()} == {(1, 1): 140.0, (1, 2): 92.903, (2, 1): 505.858}
    house = rows[2, 1]
    assert (house.price, house.amenities, house.created_date) == (9.0, ["Gym"], dt.date(2026, 2, 9))

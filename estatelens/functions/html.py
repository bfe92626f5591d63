"""Reading stored listing pages.

HTML cannot be read with regular expressions (nesting, unclosed ``<br>``,
entities), and Spark's XPath functions reject ordinary HTML, so each page is
parsed once with the standard library's ``html.parser`` inside an
Arrow-batched pandas UDF. The UDFs return only the raw texts the selectors
pick; every rule applied to those texts (defaults, badge classes, section
filters, sizes) is a native Spark expression in ``operators.extraction``.

Selector conventions: a single class name matches any one class token of
an element; a class string with spaces must equal the whole attribute.
Element text is its text fragments, each trimmed, empty ones skipped,
joined with nothing (or with a space for descriptions and page text).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Elements that never have content, so they never stay open.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}


@dataclass
class Node:
    tag: str
    attrs: dict
    parent: "Node | None" = None
    children: list = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        # Text around a bare "<" arrives in pieces but is one fragment.
        if self.cur.children and isinstance(self.cur.children[-1], str):
            self.cur.children[-1] += data
        else:
            self.cur.children.append(data)

    def handle_comment(self, data):
        self.cur.children.append(Node("#comment", {}, self.cur))


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def descendants(node: Node, without: tuple[str, ...] = ()):
    """Everything below ``node`` in document order, at any depth; elements named in ``without`` are left out whole."""
    ahead = [iter(node.children)]
    while ahead:
        child = next(ahead[-1], None)
        if child is None:
            ahead.pop()
        elif isinstance(child, str):
            yield child
        elif child.tag not in without:
            yield child
            ahead.append(iter(child.children))


def elements(node: Node):
    """Descendant elements in document order."""
    return (d for d in descendants(node) if isinstance(d, Node))


def strings(node: Node):
    """Descendant text fragments in document order, without scripts and styles."""
    return (d for d in descendants(node, ("script", "style")) if isinstance(d, str))


def has_class(node: Node, cls: str) -> bool:
    value = node.attrs.get("class")
    if value is None:
        return False
    if " " in cls:
        return value == cls
    return cls in value.split() or value == cls


def find_all(node: Node, tag: str, cls: str | None = None, id_: str | None = None, href: bool = False):
    for el in elements(node):
        if el.tag != tag:
            continue
        if cls is not None and not has_class(el, cls):
            continue
        if id_ is not None and el.attrs.get("id") != id_:
            continue
        if href and "href" not in el.attrs:
            continue
        yield el


def find(node: Node, tag: str, **kw) -> Node | None:
    return next(find_all(node, tag, **kw), None)


def text(node: Node | None, sep: str = "") -> str | None:
    if node is None:
        return None
    return sep.join(s.strip() for s in strings(node) if s.strip())


def first_of(node: Node, choices) -> Node | None:
    for tag, kw in choices:
        found = find(node, tag, **kw)
        if found is not None:
            return found
    return None


# Where the selectors look; kept together so a site change is one edit.
SELECTORS = {
    "card": ("div", {"cls": "listing-card"}),
    "title": ("h2", {}),
    "price": ("a", {"cls": "pointer-events-none z-10 no-underline"}),
    "location": ("p", {"cls": "w-full truncate font-normal capitalize"}),
    "link": ("a", {"href": True}),
    "badge_list": ("div", {"cls": "scrollable-list"}),
    "badge": ("div", {"cls": "swiper-slide"}),
    "card_description": [("div", {"id_": "truncatedDescription"}), ("div", {"cls": "description"}),
                         ("p", {"cls": "description"})],
    "detail_description": [("div", {"cls": "property-description"}), ("div", {"cls": "description"}),
                           ("section", {"cls": "description"})],
    "section": ("div", {"cls": "px-3 py-3 even:bg-gray-50"}),
    "section_title": ("span", {"cls": "font-semibold"}),
    "section_items": ("div", {"cls": "flex flex-wrap gap-3"}),
    "created_label": "Created At:",
}


def select(node: Node, name: str) -> Node | None:
    choice = SELECTORS[name]
    if isinstance(choice, list):
        return first_of(node, choice)
    return find(node, choice[0], **choice[1])


def select_all(node: Node, name: str):
    tag, kw = SELECTORS[name]
    return find_all(node, tag, **kw)


CARD = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("badges", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
])
INDEX_PAGE = T.StructType([
    T.StructField("card_count", T.IntegerType()),
    T.StructField("cards", T.ArrayType(CARD)),
])
SECTION = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])
DETAIL_PAGE = T.StructType([
    T.StructField("created_node", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("page_text", T.StringType()),
    T.StructField("sections", T.ArrayType(SECTION)),
])


def read_index_page(html: str | None, page_url: str | None) -> dict | None:
    """Cards of an index page in document order, with their raw texts."""
    if html is None:
        return None
    root = parse(html)
    cards = []
    for card in select_all(root, "card"):
        link = select(card, "link")
        badge_list = select(card, "badge_list")
        badges = [] if badge_list is None else [text(b) for b in select_all(badge_list, "badge")]
        cards.append({
            "href": None if link is None else urljoin(page_url or "", link.attrs["href"]),
            "title": text(select(card, "title")),
            "price": text(select(card, "price")),
            "location": text(select(card, "location")),
            "badges": badges,
            "description": text(select(card, "card_description"), " "),
        })
    return {"card_count": len(cards), "cards": cards}


def read_detail_page(html: str | None) -> dict | None:
    """Creation-date text node, description, page text and feature sections."""
    if html is None:
        return None
    root = parse(html)
    label = SELECTORS["created_label"]
    created = next((s for s in strings(root) if label in s), None)
    sections = []
    for sec in select_all(root, "section"):
        title = select(sec, "section_title")
        items = select(sec, "section_items")
        if title is None or items is None:
            continue
        texts = [text(s) for s in find_all(items, "span")]
        sections.append({"title": text(title), "items": [t for t in texts if t]})
    description = select(root, "detail_description")
    return {"created_node": created, "description": text(description, " "),
            "page_text": text(root, " ") if description is None else None, "sections": sections}


@pandas_udf(INDEX_PAGE)
def index_page_udf(html: pd.Series, url: pd.Series) -> pd.DataFrame:
    rows = [read_index_page(h, u) for h, u in zip(html, url)]
    return pd.DataFrame({
        "card_count": [None if r is None else r["card_count"] for r in rows],
        "cards": [None if r is None else r["cards"] for r in rows],
    })


@pandas_udf(DETAIL_PAGE)
def detail_page_udf(html: pd.Series) -> pd.DataFrame:
    rows = [read_detail_page(h) for h in html]
    return pd.DataFrame({
        key: [None if r is None else r[key] for r in rows]
        for key in ("created_node", "description", "page_text", "sections")})

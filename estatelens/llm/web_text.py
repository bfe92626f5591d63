"""Main text of web pages, with each site's template removed.

Menus, notices and footers repeat over a site; articles do not. Every page is
parsed into elements, each element is hashed with all that it holds, and Spark
counts per host on how many pages a hash occurs. Pages with the same text count
once, so copies of a page do not make its text a template. Elements that recur on
many pages of their host are deleted, as are elements that HTML or their class names
declare not to be content. Articles share phrases without being template: in them a
list or table goes as a whole or not at all, a heading stays with the text below it,
and only whole class names count. What holds an ``article`` or
``main`` is deleted for neither its class names nor its recurrence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.chunks import slices
from estatelens.llm.columns import unused
from estatelens.llm.storage import written

#: An element is template if it occurs on this many pages of its host at least, and on this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.DOTALL)
_NAMES = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:\s|^)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template svg".split())
_BLOCK = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_NEVER = frozenset("nav footer aside form button select dialog menu head".split())
_CONTENT = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEMS = frozenset("li dt dd tr td th thead tbody tfoot caption".split())
_WHOLE = frozenset(["#page", "html", "body"])
#: Words in class names, ids and roles of what is not content.
_NOT_CONTENT = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: An opening tag ends the nearest open element of the first kind, unless one of the second lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Page:
    """Elements of a page in order of their opening tags, and its text with the element that holds each piece."""

    def __init__(self, html: str):
        self.tags, self.parents, self.skipped, self.inside = ["#page"], [0], [False], [False]
        self.named, self.holds = [False], [False]  # named as no content; holds an article or main
        self.items = [False]  # within an item of an article's list or table
        self.held: list[list] = [[]]  # what the hash of each element covers
        self.hashes: list[int] = [0]
        self.pieces: list[tuple[int, str | None]] = []  # None: a block begins or ends
        self._open, self._count = [0], Counter()
        at = 0
        while (m := _MARKUP.search(html, at)) is not None:
            self._text(html[at:m.start()])
            at = m.end()
            tag = (m[2] or m[5] or "").lower()
            if not tag:
                continue
            if m[1] or m[4]:
                self._end(tag)
            else:
                attributes = m[3] if m[2] else m[6]
                self._start(tag, attributes)
                if tag in _RAW and not attributes.endswith("/"):
                    end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(html, at)
                    at = end.start() if end else len(html)
        self._text(html[at:])
        while self._open:
            self._close()

    def _text(self, text: str):
        if text:
            text = unescape(text)
            self.pieces.append((self._open[-1], text))
            if text.strip():
                self.held[self._open[-1]].append(" ".join(text.split()))

    def _start(self, tag: str, attributes: str):
        if tag == "br":
            self.pieces.append((self._open[-1], " "))
            return
        if tag in _BLOCK:
            self.pieces.append((self._open[-1], None))
            if self._count["p"]:
                self._end("p")
        ends, walls = _ENDS.get(tag, ((), ()))
        if any(self._count[e] for e in ends):
            for i in reversed(self._open):
                if self.tags[i] in walls:
                    break
                if self.tags[i] in ends:
                    self._end(self.tags[i])
                    break
        if tag in _VOID:
            return
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
        parent = self._open[-1]
        inside = self.inside[parent] or tag in _CONTENT
        never = (tag in _NEVER or tag in _RAW or tag == "header" and not inside
                 or bool(attributes) and _HIDDEN.search(attributes) is not None)
        if tag in _CONTENT:
            for i in reversed(self._open):
                if self.holds[i]:
                    break
                self.holds[i] = True
        self.named.append(bool(names) and tag not in _CONTENT and tag not in _WHOLE
                          and not _NOT_CONTENT.isdisjoint(names.split() if inside else re.split(r"[^a-z0-9]+", names)))
        self.items.append(self.items[parent] or inside and tag in _ITEMS)
        self.holds.append(False)
        self._open.append(len(self.tags))
        self._count[tag] += 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.inside.append(inside)
        self.skipped.append(self.skipped[parent] or never)
        self.held.append([tag, names])
        self.hashes.append(0)

    def _end(self, tag: str):
        if tag in _BLOCK:
            self.pieces.append((self._open[-1], None))
        if self._count[tag]:
            while self.tags[self._open[-1]] != tag:
                self._close()
            self._close()

    def _close(self):
        i = self._open.pop()
        self._count[self.tags[i]] -= 1
        self.hashes[i] = xxhash.xxh64_intdigest("\0".join(map(str, self.held[i]))) >> 1
        if self._open:
            self.held[self._open[-1]].append(self.hashes[i])

    def _may_be_template(self, i: int) -> bool:
        """Whether an element is below ``body``, holds anything but no article, and is not part of an article's sentence or list."""
        tag = self.tags[i]
        return (len(self.held[i]) > 2 and not self.holds[i] and tag not in _WHOLE
                and (not self.inside[i] or tag in _BLOCK and not self.items[i]))

    def template_candidates(self) -> set[int]:
        """Hashes of the elements that are template if they recur."""
        return {h for i, h in enumerate(self.hashes) if self._may_be_template(i)}

    def text(self, template: Set[int] = frozenset()) -> str:
        """Blocks of content joined by line ends, without elements whose hash is in ``template``."""
        skipped = self.skipped[:]
        heading = [0] * len(skipped)  # the recurring heading of an article that holds an element
        for i in range(1, len(skipped)):
            recurs = self.hashes[i] in template and self._may_be_template(i)
            heading[i] = heading[self.parents[i]] or (i if recurs and self.inside[i] and self.tags[i] in _HEADINGS else 0)
            skipped[i] = (skipped[i] or skipped[self.parents[i]] or self.named[i] and not self.holds[i]
                          or recurs and not heading[i])
        if any(heading):
            stays, decided = False, {0: False}
            for i, piece in reversed(self.pieces):
                if piece and piece.strip():
                    if heading[i]:
                        stays = decided.setdefault(heading[i], stays)
                    else:
                        stays = not skipped[i]
            skipped = [s or bool(h) and not decided.get(h, False) for s, h in zip(skipped, heading)]
        blocks, block = [], []
        for i, piece in [*self.pieces, (0, None)]:
            if piece is None:
                if joined := " ".join("".join(block).split()):
                    blocks.append(joined)
                block = []
            elif not skipped[i]:
                block.append(piece)
        return "\n".join(blocks)


def host(url: Column | str) -> Column:
    """The host of a web address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def site_templates(pages: DataFrame, html: str = "html", url: str = "url", least_pages: int = LEAST_PAGES,
                   least_share: float = LEAST_SHARE) -> DataFrame:
    """``host`` and the hashes of its ``template`` elements, counted over pages of different text.

    A host has at most ``1 / least_share`` times as many of them as a page has elements.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(1)):
                contents, elements = [], []
                for text in batch.column(1).slice(first, n).to_pylist():
                    page = Page(text or "")
                    contents.append(xxhash.xxh64_intdigest(page.text()) >> 1)
                    elements.append([-1, *sorted(page.template_candidates())])  # -1 counts the pages
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(contents, pa.int64()),
                                                  pa.array(elements, pa.list_(pa.int64()))], ["host", "content", "elements"])

    distinct = (pages.select(host(url).alias("host"), F.col(html)).mapInArrow(run, "host string, content long, elements array<long>")
                .groupBy("host", "content").agg(F.min("elements").alias("elements")))
    counts = (distinct.select("host", F.explode("elements").alias("element")).groupBy("host", "element")
              .agg(F.count("*").alias("pages")).where((F.col("element") == -1) | (F.col("pages") >= least_pages)))
    counts = written(counts, "page-elements")
    totals = counts.where("element = -1").select("host", F.col("pages").alias("total"))
    return (counts.where("element <> -1").join(totals, "host").where(F.col("pages") >= least_share * F.col("total"))
            .groupBy("host").agg(F.collect_list("element").alias("template")))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """All columns but ``html``, with ``text`` and ``n_chars`` (its code points).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends. A null, empty or text-free page has
    an empty text. Broken markup is read as browsers do: open elements end where
    they must. Columns of these names are replaced; repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    site, template = unused(pages, "_host"), unused(pages, "_template")
    templates = written(site_templates(pages, html, url), "site-templates").select(
        F.col("host").alias(site), F.col("template").alias(template))
    source = (pages.withColumn(site, host(url)).join(templates, site, "left")
              .select(F.col(html).alias(unused(pages, "_html")), template, *kept))
    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in slices(batch.column(0)):
                part = batch.slice(first, n)
                texts = [Page(page or "").text(set(template or ()))
                         for page, template in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[2:], pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], schema.names)

    return source.mapInArrow(run, schema)

"""Main text of web pages, without what their sites put around it.

Two things tell page furniture from the article.  Markup names much of it: navigation, side columns,
forms, adverts, reader comments.  The rest is found by repetition: every element's text is hashed, the
hashes are counted per host, and an element that stands on most pages of a host is part of its template
and is left out everywhere there.  Pages count once if all their other text is the same, so an article
that a host shows under many addresses is no template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.urls import host
from paddock.llm.words import added, widened
from paddock.session import stored

TEMPLATE_PAGES = 10  # a template element stands on at least this many different pages of its host,
TEMPLATE_SHARE = 0.5  # and on this share of them

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text; all others stand within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead title tr ul".split())
# Elements that never hold article text.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed form iframe input menu nav noscript object script select style "
    "svg template textarea title video".split())
# Words in a class or id that name page furniture, wherever it stands.
FURNITURE = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus gdpr menu modal nav navbar navigation newsletter notice notices notification overlay paywall popup "
    "promo promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar widget".split())
# These name it only outside the article: an article may have a header with its title.
OUTER = frozenset("bottombar footer header masthead topbar".split())
# Inside an article, a name is furniture only if it says nothing else than these and the words above: "share-buttons", but
# not "market-share".
PARTS = frozenset(
    "articles area bar block bottom box button buttons container icon icons inner item items link links list panel posts "
    "section slot stories text title top unit wrap wrapper".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+", re.I)  # "has-sidebar" describes a page, not a side column
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
CUT_TAG = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")
# An element's start ends these open ones, up to the nearest of the elements beside them.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


def is_furniture(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether an element's markup says that it is no article text; ``inside``: it stands in an article."""
    if tag in DROPPED or tag in ("header", "footer") and not inside:
        return True
    if tag in ("html", "body", "main") or not attrs:
        return False
    for name, value in attrs:
        value = value or ""
        if name in ("class", "id") and value:
            for one in LAYOUT.sub("", value).split():
                named = {x.lower() for x in NAME.findall(one)}
                if named & FURNITURE and (not inside or named <= FURNITURE | PARTS) or not inside and named & OUTER:
                    return True
        elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in ROLES \
                or name == "style" and HIDDEN.search(value):
            return True
    return False


class Page(HTMLParser):
    """Text blocks of a page, and the elements that hold them.

    ``blocks`` are (depth of the article or main element around it, text); ``elements`` are (first block,
    block after the last) of every element with text that is no furniture.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.elements: set[tuple[int, int]] = set()
        self.open: list[tuple[str, int, int]] = []  # (tag, scope, blocks before it)
        self.text: list[str] = []
        self.scope = 0
        self.dropped = 0  # depth in the stack of the outermost dropped element, from 1
        self.feed(CUT_TAG.sub("", html))
        self.close()
        self._close_to(0)
        self._flush()

    def _flush(self) -> None:
        if self.text:
            if block := " ".join("".join(self.text).split()):
                self.blocks.append((self.scope, block))
            self.text = []

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, scope, first = self.open.pop()
            if tag in BLOCKS:
                self._flush()
                if not self.dropped and len(self.blocks) > first:
                    self.elements.add((first, len(self.blocks)))
            self.scope = scope
            if len(self.open) < self.dropped:
                self.dropped = 0

    def _close_open(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in within:
                return
            if self.open[k][0] in tags:
                self._close_to(k)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_open({"p"}, {"table", "button", "article", "section", "div", "aside", "nav", "form"})
            if tag in ENDS:
                self._close_open(*ENDS[tag])
            self._flush()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.open.append((tag, self.scope, len(self.blocks)))
        if not self.dropped and is_furniture(tag, attrs, self.scope > 0):
            self.dropped = len(self.open)
        if tag in ("article", "main"):
            self.scope = 2 if tag == "article" else max(self.scope, 1)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                return self._close_to(k)
            if tag not in BLOCKS and self.open[k][0] in BLOCKS:
                return  # a stray end tag does not end the block around it

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)


def element_hashes(page: Page) -> list[tuple[int | None, int, int, bool, int]]:
    """(hash of its text, first block, block after the last, whether no earlier element has this text, hash of the
    page's other text) of all elements, and first the same of nothing, with None for its hash."""
    before, after = [0], [0]  # hashes of the first blocks, and of the last
    for _, text in page.blocks:
        before.append(xxhash.xxh3_64_intdigest(text, before[-1]))
    for _, text in reversed(page.blocks):
        after.append(xxhash.xxh3_64_intdigest(text, after[-1]))
    other = lambda a, b: xxhash.xxh3_64_intdigest(f"{before[a]} {after[len(page.blocks) - b]}") - (1 << 63)
    seen, out = set(), [(None, 0, 0, True, other(0, 0))]
    for a, b in sorted(page.elements):
        value = xxhash.xxh3_64_intdigest("\n".join(t for _, t in page.blocks[a:b])) - (1 << 63)
        out.append((value, a, b, value not in seen, other(a, b)))
        seen.add(value)
    return out


def main_text(page: Page, template: list[tuple[int, int]] = ()) -> str:
    """The page's article: its article elements, or else its main element, or else all that is no furniture."""
    gone = {k for a, b in template for k in range(a, b)}
    kept = [(scope, text) for k, (scope, text) in enumerate(page.blocks) if k not in gone]
    scope = max((scope for scope, _ in kept), default=0)
    return "\n".join(text for s, text in kept if s == scope)


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(k, *x) for k, html in enumerate(batch.column("_html")) for x in element_hashes(Page(html.as_py() or ""))]
        source, value, first, last, leading, other = zip(*rows) if rows else ((),) * 6
        new = {"hash": pa.array(value, pa.int64()), "first": pa.array(first, pa.int32()),
               "last": pa.array(last, pa.int32()), "leading": pa.array(leading, pa.bool_()), "other": pa.array(other, pa.int64())}
        yield added(batch.drop_columns(["_html"]).take(pa.array(source, pa.int64())), new)


def _texts(batches: Iterator[pa.RecordBatch], without: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch.column("_html"), batch.column("_template")):
            texts.append(main_text(Page(html.as_py() or ""), [tuple(x.values()) for x in template.as_py() or ()]))
        yield added(batch, {"text": pa.array(texts, pa.string())}, without)


def template_elements(pages: DataFrame, least: int = TEMPLATE_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """(_key, _template): for pages with template elements, the blocks that these cover.

    ``pages`` has ``_key``, ``_host`` and ``_html``.
    """
    rows = pages.mapInArrow(_elements, widened(pages.schema, "hash long, first int, last int, leading boolean, other long", ("_html",)))
    rows = stored(rows, "page-elements")
    seen = rows.where("leading").groupBy("_host", "hash").agg(F.count_distinct("other").alias("n"))
    total = seen.where("hash is null").select("_host", F.col("n").alias("pages"))
    often = seen.where(F.col("n") >= least)
    often = often.join(total, "_host").where(F.col("n") >= share * F.col("pages")).select("_host", "hash")
    return rows.join(often, ["_host", "hash"]).groupBy("_key").agg(
        F.collect_set(F.struct("first", "last")).alias("_template"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", least: int = TEMPLATE_PAGES,
                 share: float = TEMPLATE_SHARE) -> DataFrame:
    """``pages`` with ``text``, the main text of the page, instead of ``html``.

    White space inside a block is one space and blocks are joined by line ends.  A null or empty page has
    an empty text.  A page without a host is one of the pages without a host.  Repeated rows keep their
    number; a column named ``text`` is replaced.
    """
    keyed = pages.select(
        "*", F.xxhash64(F.col(url), F.col(html)).alias("_key"), host(url).alias("_host"), F.col(html).alias("_html"))
    found = stored(template_elements(keyed.select("_key", "_host", "_html"), least, share), "template-elements")
    without = (html, "_key", "_host", "_html", "_template")
    keyed = keyed.drop(html).join(found, "_key", "left")
    return keyed.mapInArrow(partial(_texts, without=without), widened(keyed.schema, "text string", without))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page, with its length in characters."""
    texts = extract_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

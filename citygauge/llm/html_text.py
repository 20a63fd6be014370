"""Main text of web pages by composite text density.

Every element of a page gets the number of characters per tag below it, adjusted
for the share of link text. The container whose children's densities sum highest
holds the article. Its surroundings are taken in as far up as they stay dense
compared with the whole body, and, if no element is marked as the article, as far
up as there is more running text beside it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .support import map_batches

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end a line. All others, unknown ones too, run on within a word.
BLOCKS = set("""address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p
    pre search section select summary table tbody td textarea tfoot th thead title tr ul""".split())
CONTAINERS = set("article main section div td body blockquote center details".split())
# Elements that are never part of an article.
DROPPED = set("""script style noscript template head title nav footer aside button select textarea iframe svg canvas
    object dialog menu""".split())
# Words in class, id or role that mark menus, sidebars, notices, adverts, forms and reader comments.
DROPPED_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter
    notice popup promo promotion related reply replies respond search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
HEADER_WORDS = {"header", "masthead", "banner"}
# Words that say nothing about an element's purpose beside one of the above.
FILLING_WORDS = set("""area articles bar block bottom box button buttons center container content form global group
    holder icons inner items layout left links list main page panel posts right section site slot text top unit wrap
    wrapper""".split())
# Words of parts that can be longer than the article itself.
LONG_WORDS = set("comment comments consent cookie cookies disqus replies reply respond".split())
ARTICLE = {"article", "main"}
WHOLE = {"html", "body"} | ARTICLE
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Characters outside links from which on a block beside the article counts as running text.
RUNNING_TEXT = 40
# A start tag closes an open element of these kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
# An element of these kinds hides open elements outside it from an implied end.
BARRIERS = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "body", "html", "blockquote", "td", "th"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _words(names: str) -> set[str]:
    """Words of those names that tell what an element is for: "share-buttons" does, "shared-memory" does not."""
    telling = set()
    for name in names.split():
        words = {w.lower() for w in NAME_PARTS.findall(name)}
        if words <= DROPPED_WORDS | HEADER_WORDS | FILLING_WORDS:
            telling |= words
    return telling


class Element:
    """A tag with its texts and elements in page order, and the figures of everything below it."""

    __slots__ = ("tag", "words", "id_words", "hidden", "parent", "parts", "chars", "tags", "link_chars", "link_tags",
                 "prose", "density")

    def __init__(self, tag: str, attributes: list, parent: Element | None):
        given = dict(attributes)
        self.words = _words(f"{given.get('class') or ''} {given.get('role') or ''}")
        self.id_words = _words(given.get("id") or "")
        self.hidden = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "")
        self.tag, self.parent, self.parts = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = self.prose = 0
        self.density = 0.0

    def within(self, tags: set[str]) -> bool:
        at = self
        while at is not None and at.tag not in tags:
            at = at.parent
        return at is not None

    def above(self) -> Iterator[Element]:
        at = self.parent
        while at is not None:
            yield at
            at = at.parent


class _Tree(HTMLParser):
    """Builds elements, closing what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", [], None)
        self.elements = [self.root]

    def _close(self, kinds: set[str], barriers: set[str]) -> None:
        at = self.at
        while at.parent is not None and at.tag not in kinds:
            if at.tag in barriers:
                return
            at = at.parent
        if at.parent is not None:
            self.at = at.parent

    def handle_starttag(self, tag, attributes):
        if tag == "html":
            return
        if tag in CLOSES:
            self._close(CLOSES[tag], BARRIERS - CLOSES[tag])
        elif tag in BLOCKS and tag not in VOID:
            self._close({"p"}, BARRIERS)
        element = Element(tag, attributes, self.at)
        self.at.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        if self.at.tag == tag and tag not in VOID and self.at is self.elements[-1]:
            self.at = self.at.parent

    def handle_endtag(self, tag):
        self._close({tag}, {"article", "main", "body"} - {tag} if tag not in BLOCKS or tag == "p" else set())

    def handle_data(self, data):
        self.at.parts.append(data)


def _never_text(element: Element) -> bool:
    return element.tag not in WHOLE and (element.tag in DROPPED or element.hidden)


def _names(element: Element) -> set[str]:
    """Words that tell what an element is for. The id of a heading or section often just repeats its title."""
    ids = element.id_words
    if ids & (DROPPED_WORDS | HEADER_WORDS):
        section = element.tag == "section" or "section" in element.words
        if element.within(HEADINGS) or section and (element.within(ARTICLE) or not ids <= DROPPED_WORDS):
            return element.words
    return element.words | ids


def _beside_article(element: Element) -> bool:
    """Whether tag or names mark a menu, sidebar, notice, form or the like."""
    if element.tag in WHOLE:
        return False
    names = _names(element)
    if names & DROPPED_WORDS and element.tag not in HEADINGS:
        return True
    if element.tag == "header" or names & HEADER_WORDS:
        return not element.within(ARTICLE)
    return element.tag == "form" and not any(
        isinstance(p, Element) and p.tag in {"article", "main", "div", "section", "h1"} for p in element.parts)


def _dropped(elements: list[Element], body: Element) -> set[Element]:
    """Elements that are no part of the article, with all below them.

    A name such as "has-sidebar" can also belong to a frame around the article.
    An element that holds the marked article, or blocks with most of the text, is therefore kept.
    """
    never = set()
    for element in elements:  # parents come before their children
        if element.parent in never or _never_text(element):
            never.add(element)
    marked = [e for e in elements if e.tag in ARTICLE and e not in never and not e.words & DROPPED_WORDS]
    article = max(marked, key=lambda e: e.prose, default=None)
    frames = set(article.above()) if article else set()
    titled = {up for e in elements if e.tag == "h1" for up in e.above()}
    whole = article or body
    for element in elements:  # comments and consent texts do not count as the page's text
        if (element.parent in never or element not in never and element.tag not in WHOLE and element not in frames
                and element not in titled and _names(element) & LONG_WORDS):
            if element.parent not in never:
                for up in element.above():
                    up.prose -= element.prose
            never.add(element)

    def frame(element: Element) -> bool:
        blocks = any(isinstance(p, Element) and p.tag in BLOCKS for p in element.parts)
        return element in frames or (blocks and 2 * element.prose > whole.prose
                                     and (article is None or article in element.above()))

    dropped = set()
    for element in elements:
        if element.parent in dropped or element in never or _beside_article(element) and not frame(element):
            dropped.add(element)
    return dropped


def _density(element: Element, body: Element) -> float:
    """Characters per tag, less for more link text and link tags compared with the body."""
    chars, links = element.chars, element.link_chars
    if not chars:
        return 0.0
    per_tag = chars / max(1, element.tags)
    rest = max(1, chars - links)
    base = math.log(chars / rest * links + body.link_chars / max(1, body.chars) * chars + math.e)
    share = chars / max(1, links) * max(1, element.tags) / max(1, element.link_tags)
    return per_tag * max(0.0, math.log(max(share, 1e-9), base) if base > 1 else math.log(max(share, 1e-9)))


def _surroundings(best: Element, body: Element, dropped: set[Element]) -> tuple[Element, set[Element]]:
    """The highest element with running text or a title beside ``best``, and the lists of links on the way there."""
    top, at, menus = best, best, set()
    while at is not body and at.parent is not None:
        beside = [p for p in at.parent.parts if p is not at and p not in dropped]
        lists = {p for p in beside if isinstance(p, Element) and p.link_tags > 1 and p.link_chars > p.prose}
        if any(len(p.strip()) >= RUNNING_TEXT if isinstance(p, str) else p.tag == "h1" or p.prose >= RUNNING_TEXT
               for p in beside if p not in lists):
            top = at.parent
        menus |= lists
        at = at.parent
    return top, menus


def _texts(element: Element, dropped: set[Element]) -> str:
    """Text of a subtree without the dropped elements, with a blank wherever a block or line ends."""
    out, stack = [], [element]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            out.append(at)
        elif at is element or at not in dropped:
            inline = at.tag not in BLOCKS
            stack += [*([] if inline else [" "]), *reversed(at.parts), *([] if inline else [" "])]
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article of one page, blocks joined by one blank; empty if the page has none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    for element in reversed(tree.elements):
        loose = sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        element.chars, element.prose = element.chars + loose, element.prose + loose
        if element.tag == "a" or _never_text(element):
            element.prose = 0
        if element.tag in {"script", "style", "head"}:
            element.chars = element.tags = 0
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        if element.parent is not None:
            up = element.parent
            up.chars, up.tags = up.chars + element.chars, up.tags + element.tags + 1
            up.prose += element.prose
            up.link_chars, up.link_tags = up.link_chars + element.link_chars, up.link_tags + element.link_tags
    body = next((e for e in tree.elements if e.tag == "body"), tree.root)
    dropped = _dropped(tree.elements, body)
    best, most = body, -1.0
    for element in tree.elements:
        element.density = _density(element, body)
    for element in tree.elements:
        if element in dropped or element.tag not in CONTAINERS:
            continue
        inside = [p.density for p in element.parts if isinstance(p, Element) and p not in dropped]
        loose = sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        if sum(inside) + loose > most:
            best, most = element, sum(inside) + loose
    threshold = (best.density + body.density) / 2
    top = best
    while top.parent is not None and top.parent.tag not in {"body", "html"} and (
            top.within(ARTICLE) and top.tag not in ARTICLE
            or top.parent.density >= threshold):
        top = top.parent
    if not top.within(ARTICLE):
        top, menus = _surroundings(top, body, dropped)
        dropped |= menus
    return _texts(top, dropped)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns and ``text``, the main text, of every row of ``pages``.

    A null or empty page and a page without an article give an empty text;
    repeated rows each get a row. Columns other than ``keep`` are left out.
    """
    kept = pages.select(*keep)

    def batches(source):
        for batch in source:
            texts = pa.array([main_text(h) for h in batch.column(batch.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes) + ", text string"
    return map_batches(pages.select(*keep, F.col(html).alias("page html")), batches, schema)

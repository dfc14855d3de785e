"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: characters per tag, lowered the more of them
stand in links. A node's density sum adds those of its children, so the container of the
article's paragraphs has the greatest sum on the page. Density grows with the size of a
subtree, so the rest of the article is not chosen by it: all blocks of the enclosing
``article`` count, or without one those of ``main`` or the page that are mostly unlinked
text. Outside, neighbouring subtrees must reach the lowest density on the way from that
node up to the body. Elements that are never article text by their tag, role or class
(menus, headers, footers, adverts, notices, forms, comments) are left out beforehand. A form
or class name doesn't count where it encloses the page's article or most of its text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text of the article.
DROPPED = set("head script style noscript template iframe object svg math canvas audio video nav footer aside "
              "button select textarea input label dialog menu".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
_COMMENTS = r"comments?|disqus|replies"
_ASIDE = (r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|"
          r"subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|site-header|page-header|share|"
          r"sharing|social|related|recommended|widgets?|pagination|toolbar")
_NAME = (r"(?<!\S)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|mobile|post|article|entry|user)[_-]+)*"
         r"(?:{0})"
         r"(?:[_-]+(?:{1}|area|bar|block|body|box|container|content|form|inner|items?|links?|list|posts?|section|"
         r"slot|text|title|wrap|wrapper|\d+))*(?!\S)")
#: Whole class names and ids that mark such elements, and those of readers' comments.
DROPPED_NAMES = re.compile(_NAME.format(_ASIDE, f"{_ASIDE}|{_COMMENTS}"), re.I)
COMMENT_NAMES = re.compile(_NAME.format(_COMMENTS, f"{_ASIDE}|{_COMMENTS}"), re.I)
#: Tags that end an open element of the named kinds when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html", "article", "section", "div", "main", "td", "blockquote"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WHITE = re.compile(r"\s+")
_CUT_OFF = re.compile(r"<[/!a-zA-Z][^<>]*\Z")  # a tag that the end of the page breaks off


class Element:
    """A block of the page: its texts and child blocks in order, and counts over its subtree.

    ``marked`` elements are left out unless they hold the article; comments often are longer than it.
    """

    __slots__ = ("tag", "parts", "dropped", "marked", "comments", "chars", "tags", "link_chars", "link_tags",
                 "density", "sum", "above")

    def __init__(self, tag: str, dropped: bool = False, above: Element | None = None):
        self.tag, self.dropped, self.above = tag, dropped, above
        self.marked = self.comments = False
        self.parts: list[str | Element] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.sum = 0.0


class PageTree(HTMLParser):
    """Builds the tree of block elements; inline elements only count as tags of their block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open: list[Element] = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.scopes = [0]  # places of open elements that shield what is outside them
        self.links = 0

    def _close(self, place: int) -> None:
        """Close the open element at this place with all inside it."""
        while len(self.open) > place:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in SCOPES:
                self.scopes.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self.open[-1]
        if tag in INLINE or tag in VOID:
            top.tags += 1
            if tag == "a":
                self.links += 1
                top.link_tags += 1
            elif tag in ("br", "hr"):
                top.parts.append(" ")
            return
        self._end_before(tag)
        self.links = 0
        named = dict(attrs)
        dropped = (tag in DROPPED
                   or tag == "header" and not (self.places["article"] or self.places["main"])
                   or (named.get("role") or "").lower() in DROPPED_ROLES
                   or "hidden" in named or named.get("aria-hidden") == "true")
        element = Element(tag, dropped, self.open[-1])
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        element.comments = bool(COMMENT_NAMES.search(names))
        element.marked = (tag in ("form", "fieldset") or (named.get("role") or "").lower() == "form"
                          or tag not in ("html", "body") and (element.comments or bool(DROPPED_NAMES.search(names))))
        self.open[-1].parts.append(element)
        self.places[tag].append(len(self.open))
        if tag in SCOPES:
            self.scopes.append(len(self.open))
        self.open.append(element)

    def _end_before(self, tag: str) -> None:
        """Close what the new block ends without saying so: an open paragraph, item or cell."""
        ends = ENDS.get(tag, set()) | {"p"}
        while (last := max((self.places[t][-1] for t in ends if self.places[t]), default=-1)) >= max(1, self.scopes[-1]):
            self._close(last)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        if self.places[tag]:
            self._close(self.places[tag][-1])
            self.links = 0

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        top.parts.append(data)
        seen = len(data) - data.count(" ") - data.count("\n")
        top.chars += seen
        if self.links:
            top.link_chars += seen


def _kept(root: Element) -> list[Element]:
    """Take the dropped elements out of the tree; the others, each before its children."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        element.parts = [p for p in element.parts if isinstance(p, str) or not p.dropped]
        order.append(element)
        stack += [p for p in element.parts if not isinstance(p, str)]
    return order


def _drop_marked(order: list[Element]) -> None:
    """Drop the marked elements, save those around the longest article and around most of the unlinked text.

    On a page with an article, the latter holds for forms only: a notice can be longer than a short article.
    """
    plain = {id(e): e.chars - e.link_chars for e in order}
    for element in reversed(order[1:]):
        plain[id(element.above)] += plain[id(element)]
    around = set()
    for tag in ("article", "main"):
        found = [e for e in order if e.tag == tag and not e.marked and plain[id(e)]]
        element = max(found, key=lambda e: plain[id(e)], default=None)
        while element:
            around.add(id(element))
            element = element.above
    for element in order:
        named = element.comments or bool(around) and element.tag not in ("form", "fieldset")
        element.dropped = (element.marked and element.tag not in ("article", "main") and id(element) not in around
                           and (named or 2 * plain[id(element)] <= plain[id(order[0])]))


def _measure(root: Element) -> list[Element]:
    """Counts, densities and density sums of all kept elements, parents first."""
    order = _kept(root)
    if any(e.marked for e in order):
        _drop_marked(order)
        order = _kept(root)
    for element in reversed(order):
        for child in element.parts:
            if not isinstance(child, str):
                element.chars += child.chars
                element.tags += child.tags
                element.link_chars += child.link_chars
                element.link_tags += child.link_tags
    for element in reversed(order):
        plain = element.chars - element.link_chars
        base = math.log(element.chars / max(1, plain) * element.link_chars
                        + root.link_chars / max(1, root.chars) * element.chars + math.e)
        spread = element.chars / max(1, element.link_chars) * element.tags / max(1, element.link_tags)
        element.density = element.chars / element.tags * max(0.0, math.log(max(1.0, spread)) / base)
        children = [p for p in element.parts if not isinstance(p, str)]
        own = element.density if any(isinstance(p, str) and p.strip() for p in element.parts) else 0.0
        element.sum = max(own, sum(c.density for c in children))
    return order


def _path_to_best(order: list[Element]) -> list[Element]:
    """The element with the greatest density sum, and those above it; the outermost among equals."""
    best = max(order, key=lambda e: e.sum)
    path = [best]
    while path[-1].above:
        path.append(path[-1].above)
    return path


def _is_heading(element: Element) -> bool:
    """A headline, which is short by nature, or a wrapper around one."""
    while element.tag not in HEADINGS:
        inner = [p for p in element.parts if not isinstance(p, str) or p.strip()]
        if len(inner) != 1 or isinstance(inner[0], str):
            return False
        element = inner[0]
    return True


def _inside(path: list[Element]) -> tuple[set[int], float]:
    """Elements of the path within the article, and the share of linked text that blocks beside them may have."""
    for tag, share in (("article", 1.0), ("main", 0.5)):
        for k, element in enumerate(path):
            if element.tag == tag:
                return {id(e) for e in path[:k + 1]}, share
    return {id(e) for e in path}, 0.5


def _blocks(root: Element, path: list[Element], threshold: float) -> list[str]:
    """Texts of the blocks in page order: the article's, and beside it headlines and what reaches the threshold."""
    inside, share = _inside(path)
    above = {id(e) for e in path[1:]}
    on_path = above | {id(path[0])}
    found: list[list[str]] = [[]]
    stack: list[str | Element | None] = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            found[-1].append(part)
            continue
        found.append([])  # a block starts or ends here
        if part is not None:
            stack.append(None)
            stack += [p for p in reversed(part.parts) if id(part) not in above or isinstance(p, str)
                      or id(p) in on_path or p.density >= threshold or _is_heading(p)
                      or id(part) in inside and p.link_chars <= share * p.chars]
    texts = (_WHITE.sub(" ", "".join(parts)).strip() for parts in found)
    return [t for t in texts if t]


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space joined, character references decoded.

    A null or empty page, or one without text, gives an empty text.
    """
    if not html:
        return ""
    tree = PageTree()
    tree.feed(_CUT_OFF.sub("", html))
    tree.close()
    path = _path_to_best(_measure(tree.root))
    threshold = min(e.density for e in path)
    return "\n".join(_blocks(tree.root, path, threshold))


def extract_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page as ``out``; other columns pass through."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return df.withColumn(out, of(F.col(html)))

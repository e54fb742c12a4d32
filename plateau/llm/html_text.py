"""The main text of web pages, found by scoring the element tree.

Every block of text passes points for its length and its commas to the elements
around it, fewer the further out they are. An element's points are discounted
by the share of its text that is in links. The best element holds the article.
When it lies inside an ``article`` or ``main`` element, all of the outermost one
stays; on other pages, headings and paragraphs beside it stay, and other elements
that score in its range.

Scripts, hidden elements and navigation never count. What only a class or id calls
page furniture, or a form, is judged once the whole page is read: a wrapper such as
``content has-sidebar`` around the article stays. Elements know their parents, and
sums go up the tree once, so the work grows with the page however deep it nests.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Attributes end at the next tag if their own is never closed.
_REST = r"((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|svg|title)\b" + _REST
    + r".*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)" + _REST + r"|<[!?/][^<>]*+>", re.I | re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_BLANKS = re.compile(r"\s+")

# Elements without content, and elements that start a new block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
# An opening tag of these closes an open element of the listed kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol menu dl table select".split())
# Page furniture by tag, by role, and by the words in class and id.
FURNITURE = frozenset("nav aside footer button select dialog menu head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted promotion related reply replies respond share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
# What readers wrote may be longer than the article, so its size never speaks for it.
READERS = frozenset("comment comments disqus replies reply respond".split())
ARTICLE = frozenset("article main".split())
# Elements that hold running text themselves.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 header hgroup blockquote pre li dt dd td th figcaption".split())
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Element:
    __slots__ = ("tag", "parent", "named", "hidden", "marks", "chars", "linked", "points", "held", "dropped", "kept")

    def __init__(self, tag: str, parent: _Element | None, named: bool = False, hidden: bool = False,
                 marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.named, self.hidden, self.marks = tag, parent, named, hidden, marks
        self.chars = self.linked = self.points = self.held = 0.0
        self.dropped = self.kept = False


def _is_hidden(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is page furniture or unseen whatever it holds."""
    if tag in FURNITURE or (tag == "header" and not inside_article) or (tag == "form" and inside_article):
        return True
    for name, value in _ATTRIBUTE.findall(attributes) if "=" in attributes or "hidden" in attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _furniture_marks(tag: str, attributes: str, inside_article: bool) -> frozenset[str]:
    """Words in tag, class and id that call an element page furniture.

    Inside an article, ``header`` is the article's own, and running text counts
    only if a whole class or id says so: ``share-price`` is not a share button.
    """
    if tag in ("body", "html", *ARTICLE):
        return frozenset()
    found = {"form"} if tag == "form" else set()
    for name, value in _ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        if name.lower() in ("class", "id"):
            value = value.strip("\"'")
            parts = value.split() if inside_article and tag in PROSE else _NAME_PARTS.findall(value)
            found |= MARKS.intersection(part.lower() for part in parts)
    return frozenset(found - {"header"} if inside_article else found)


def _blocks(html: str, elements: list[_Element]) -> Iterator[tuple[_Element, str, int]]:
    """The page's blocks of text in order: innermost element, text, characters in links.

    All elements are added to ``elements``, parents before their children.
    """
    current = _Element("html", None)
    elements.append(current)
    opened: Counter[str] = Counter()
    parts: list[str] = []
    holder, links, linked, at = current, 0, 0, 0

    def flush() -> Iterator[tuple[_Element, str, int]]:
        text = _BLANKS.sub(" ", "".join(parts)).strip()
        if text:
            yield holder, text, min(linked, len(text))

    def add(raw: str) -> int:
        if current.hidden or not raw:
            return 0
        text = unescape(raw)
        parts.append(text)
        return len(text.strip()) if links else 0

    for token in _TOKEN.finditer(html):
        linked += add(html[at:token.start()])
        at = token.end()
        tag = (token[4] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(token[3]), token[5]
        if tag == "a":
            links = 0 if closing else 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in BLOCKS and tag not in FURNITURE:
            # Inline elements matter only when they hide something.
            if tag in VOID or not (closing or _is_hidden(tag, attributes, current.named)
                                   or _furniture_marks(tag, attributes, current.named)):
                continue
            if closing and current.tag != tag:
                continue
        else:
            yield from flush()
            parts, linked = [], 0
        if closing:
            if opened[tag]:
                while current.tag != tag:
                    opened[current.tag] -= 1
                    current = current.parent
                opened[tag] -= 1
                current = current.parent
        elif tag not in VOID:
            last = current.parent if tag in BLOCKS and current.tag == "p" else current
            element = current
            while element.tag not in LISTS and any(opened[kind] for kind in CLOSES.get(tag, ())):
                if element.parent is None:
                    break
                if element.tag in CLOSES[tag]:
                    last = element.parent
                element = element.parent
            while current is not last:
                opened[current.tag] -= 1
                current = current.parent
            inside = current.named or tag in ARTICLE
            current = _Element(tag, current, inside, current.hidden or _is_hidden(tag, attributes, inside),
                               _furniture_marks(tag, attributes, inside))
            elements.append(current)
            opened[tag] += 1
        holder = current
    linked += add(html[at:])
    yield from flush()


def _drop_furniture(blocks: list[tuple[_Element, str, int]], elements: list[_Element]) -> None:
    """Mark what lies in furniture, now that it is known what each element holds."""
    for element, text, _ in blocks:
        element.chars += len(text)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.held += element.chars if element.tag in ARTICLE else element.held
    page = elements[0]
    for element in elements[1:]:
        if element.marks:
            holds_article = element.held > 0 and 2 * element.held >= page.held
            holds_most = not page.held and 2 * element.chars > page.chars and READERS.isdisjoint(element.marks)
            element.dropped = not holds_article and not holds_most
        element.dropped |= element.parent.dropped


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty when the page has none."""
    elements: list[_Element] = []
    blocks = list(_blocks(html, elements))
    _drop_furniture(blocks, elements)
    blocks = [block for block in blocks if not block[0].dropped]
    if not blocks:
        return ""
    for element in elements:
        element.chars = 0.0
    for element, text, linked in blocks:
        element.chars += len(text)
        element.linked += linked
        holder = element if element.tag not in ("p", "li") else element.parent
        holder.points += (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.linked += element.linked
        element.parent.points += element.points / 2

    def score(element: _Element) -> float:
        return element.points * (1 - element.linked / max(element.chars, 1)) * (1.5 if element.tag in ARTICLE else 1)

    best = node = max(elements, key=score)
    while node is not None:
        if node.tag in ARTICLE:
            best = node
        node = node.parent
    least = max(score(best) / 5, 2.0)

    def goes_with_best(element: _Element) -> bool:
        """Whether an element beside the best one belongs to the same text."""
        if element.tag in PROSE:
            return element.linked < element.chars / 2
        return element.chars > 80 and element.linked < element.chars / 4 and max(
            score(element), element.chars / 100) >= least

    for element in elements:
        parent = element.parent
        element.kept = element is best or (parent is not None and (parent.kept or (
            parent is best.parent and best.tag not in ARTICLE and goes_with_best(element))))
    return "\n".join(text for element, text, _ in blocks if element.kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) if html else "" for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. A NULL or empty page gives an empty text. Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    return pages.selectExpr("cast(page_id AS long) page_id", "cast(url AS string) url", "cast(html AS string) html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def main_text_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))

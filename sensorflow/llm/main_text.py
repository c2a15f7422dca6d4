"""The main text of web pages, found by scoring the page tree.

Every paragraph gives points for its length and commas, less its share of link
text, to the elements around it.  The best element is the article, or lies in
it.  Where no element is marked as the article, all text around the best one
belongs to it that is not ruled out as another part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import prepare

# What follows a tag's name.  A quote opens only after an equals sign, and a tag never runs into the next one.
_REST = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?:svg|math)(?=[\s/>]){_REST}(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|math|iframe|object|textarea|select|title)(?=[\s/>])[^>]*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>{_REST})>"
    r"|<[a-z!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?<![a-z-])([a-z-]++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote dd dt td th figcaption summary".split())
NEVER_TEXT = frozenset("aside button dialog footer head menu nav search".split())
FORMS = frozenset("fieldset form".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag in the key's place ends an open element named in the value.
_ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
_SCOPES = frozenset("ul ol menu dl table".split())

# Words in class names and ids of page parts that are not the article.
OTHER_PARTS = frozenset(
    "ad ads adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "commentlist consent cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies "
    "reply respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
_NEGATIONS = frozenset("has with no without".split())
# Texts beside an article that may well be longer than it.
BESIDE_ARTICLES = frozenset("comment comments commentlist disqus recommended related replies reply respond".split())
LEAST_PROSE = 25  # characters; shorter texts are often labels


class _Element:
    __slots__ = (
        "tag", "parent", "dropped", "menu", "doubts", "inside", "score", "size", "linked", "links", "kept",
        "prose", "free", "free_marked", "marks",
    )

    def __init__(self, tag: str, parent: _Element | None, other: bool, doubts: frozenset[str], inside: bool) -> None:
        self.tag, self.parent, self.doubts, self.inside = tag, parent, doubts, inside
        self.dropped = other or (parent is not None and parent.dropped)
        self.score, self.size, self.linked, self.links, self.kept, self.menu = 0.0, 0, 0, 0, False, False
        self.prose, self.free, self.free_marked, self.marks = 0.0, 0.0, 0.0, ""


def _is_other_part(tag: str, more: str, inside: bool) -> tuple[bool, frozenset[str], bool]:
    """Whether an element is ruled out, words that speak against it, and whether it is marked as the article.

    Within a marked article, ids name its sections, and classes of headings,
    paragraphs and inline elements say how these look, so neither counts there.
    """
    none = frozenset()
    if tag in NEVER_TEXT or (tag == "header" and not inside):
        return True, none, False
    doubts = frozenset(["form"]) if tag in FORMS else none
    if "=" not in more and "hidden" not in more:
        return False, doubts, False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(more)}
    role = found.get("role", "").lower()
    hidden = re.search(r"(?:^|\s)hidden(?:\s|$)", _ATTRIBUTE.sub(" ", more)) is not None
    hidden = hidden or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    if tag in ("html", "body", "article", "main"):
        return hidden and tag in ("article", "main"), none, role == "main"
    named = not inside or (tag in BLOCKS and tag not in PARAGRAPHS)
    for name in f"{found.get('class', '')} {'' if inside else found.get('id', '')}".split() if named else ():
        words = set(re.split(r"[-_:]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        if not words & _NEGATIONS:
            doubts |= words & OTHER_PARTS
            doubts |= {"header"} & words if not inside else none
    if role == "form":
        doubts |= {"form"}
    return hidden or (role in OTHER_ROLES and role != "form"), doubts, role == "main"


def _parse(html: str) -> tuple[list[_Element], list[tuple[str, _Element, int]]]:
    """The page's block elements and its text blocks ``(text, element, link characters)``, in page order."""
    root = _Element("html", None, False, frozenset(), False)
    elements, stack, blocks = [root], [root], []
    parts: list[str] = []
    opened = Counter(["html"])  # how many elements of each name are open
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append((text, stack[-1], min(linked, len(text))))
            parts.clear()
        linked = 0

    def leave(names: frozenset[str] | set[str], scopes: frozenset[str] = frozenset()) -> None:
        if not any(opened[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                opened.subtract(element.tag for element in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in scopes:
                return

    def read(text: str) -> None:
        nonlocal linked
        text = unescape(text)
        parts.append(text)
        if in_link:
            linked += len(text.strip())

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            read(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token["end"]
            stack[-1].links += in_link
        elif tag in ("br", "hr"):
            flush()
        elif token["end"]:
            if tag in BLOCKS or stack[-1].tag == tag:
                flush()
                in_link = False
                leave({tag})
        else:
            if tag in VOID:
                continue
            other, doubts, article = _is_other_part(tag, token["more"], stack[-1].inside)
            if tag not in BLOCKS and (not (other or doubts) or token["more"].endswith("/")):
                continue
            flush()
            if tag in BLOCKS and stack[-1].tag == "p":
                leave({"p"})
            if tag in _ENDS:
                leave(set(_ENDS[tag].split()), _SCOPES)
            element = _Element(tag, stack[-1], other, doubts, stack[-1].inside or article or tag in ("article", "main"))
            if article:
                element.tag = "main"
            elements.append(element)
            stack.append(element)
            opened[element.tag] += 1
    if at < len(html):
        read(html[at:])
    flush()
    return elements, blocks


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


def _settle_doubts(elements: list[_Element], blocks: list[tuple[str, _Element, int]]) -> None:
    """Drop the elements that their names or forms speak against, unless they hold the article.

    Themes name wrappers of whole pages after a part inside, page builders call
    every paragraph a widget, and some servers put each page in one form.
    """
    if not any(element.doubts for element in elements):
        return
    for text, element, linked in blocks:
        if not element.dropped and (element.inside or len(text) >= LEAST_PROSE):
            points = _points(text, linked)
            element.prose += points
            element.free += points
            element.free_marked += points * element.inside
    widgets = 0.0
    for element in reversed(elements):
        if element.dropped:
            continue
        if element.tag in ("article", "main") and element.marks != "main":
            element.marks = element.tag
        parent = element.parent
        if parent is None:
            continue
        parent.prose += element.prose
        if element.marks == "main" or not parent.marks:
            parent.marks = element.marks
        if not element.doubts:
            parent.free += element.free
            parent.free_marked += element.free_marked
        elif element.doubts == {"widget"}:
            widgets += element.free
    # Text that nothing speaks against, and its part in a marked article.
    free, free_marked, most = elements[0].free, elements[0].free_marked, elements[0].prose / 2
    for element in elements[1:]:
        element.dropped = element.dropped or element.parent.dropped
        if element.dropped or not element.doubts:
            continue
        much = element.prose > most or (element.doubts == {"widget"} and widgets > most)
        if element.marks == "main":
            holds = True
        elif element.doubts & BESIDE_ARTICLES:
            holds = much and not free
        elif element.marks:
            holds = much or not free_marked
        else:
            holds = much and (element.inside or not free_marked)
        if holds:
            free += element.free
            free_marked += element.free_marked
        else:
            element.dropped = True


def main_text(html: str | None) -> str:
    """The article of one page as plain text; empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  An element that only its name or a form
    speaks against stays if it holds the article.  White space inside a block becomes one
    space, and blocks are joined by one space in page order.
    """
    if not html:
        return ""
    elements, blocks = _parse(html)
    _settle_doubts(elements, blocks)
    for text, element, linked in blocks:
        element.size += len(text)
        element.linked += linked
        if element.dropped:
            continue
        points = _points(text, linked)
        around = element.parent if element.tag in PARAGRAPHS and element.parent else element
        level = 0
        while around is not None and level < 6:
            around.score += points / (1, 2, 6, 9, 12, 15)[level]
            around, level = around.parent, level + 1
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.linked += element.linked
        element.parent.links += element.links
    for element in elements[1:]:
        element.menu = element.links >= 3 and element.linked > 0.6 * element.size and element.tag not in ("body", "article", "main")
        element.dropped = element.dropped or (element.menu and not element.inside) or element.parent.dropped
    candidates = [e for e in elements if not e.dropped and e.score > 0]
    if not candidates:
        return ""
    best = max(candidates, key=lambda e: e.score * (1 - e.linked / max(e.size, 1)))
    holders, around = {best: None}, best.parent  # from the inside out
    while around is not None:
        holders[around] = None
        around = around.parent
    marked = next((e for e in holders if e.tag in ("article", "main")), None)
    best = marked or best
    widgets = any(e.doubts == {"widget"} for e in holders)
    within = {best}
    for element in elements[1:]:
        if element.parent in within:
            within.add(element)
        elif element.doubts and element not in holders and not (widgets and element.doubts == {"widget"}):
            element.dropped = True  # the best element lies elsewhere
        # A marked article may hold lists of links; around it they are menus.
        element.dropped = element.dropped or element.parent.dropped or (element.menu and not (marked and element in within))
    for element in elements:
        sibling = (
            marked is not None
            and element.parent is marked.parent
            and element.parent is not None
            and (
                element.parent.inside
                or element.score >= max(3, 0.2 * marked.score)
                or (element.tag in PARAGRAPHS and element.size > 80)
            )
        )
        element.kept = not element.dropped and (
            marked is None or element is marked or sibling or (element.parent is not None and element.parent.kept)
        )
    return " ".join(text for text, element, _ in blocks if element.kept)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code points) for every page.

    A null or empty page has an empty text.  Repeated rows are read each; other
    columns are ignored; an empty table gives an empty result.
    """
    prepare(pages.sparkSession)
    fields = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    schema = fields.select("id", "url", F.lit("").cast("string").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.slice(part, 500)
                texts = [main_text(html.as_py()) for html in some.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["id", "url", "text", "n_chars"],
                )

    return fields.mapInArrow(run, schema).toDF(id_col, url_col, "text", "n_chars")

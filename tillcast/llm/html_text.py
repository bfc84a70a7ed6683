"""Main text of web pages by tag-path ratios.

Every text node of a page has a path of block elements from the root.  For
each path the text length and the punctuation per node are aggregated: article
paragraphs have much of both, menus and notices little.  The two ratios are
smoothed over the page's nodes, fused into one score per path, and the paths
above a threshold are content (after Wu et al. 2013).  The element that holds
the best path is the article; short paragraphs, lists and headings beside its
content are kept with it.  Menus, footers and the like are left out, and text in
elements that name themselves adverts, comments and so on needs a far higher
score, unless such an element holds the article or most of the page's text.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined by line feeds in page order.  A null, empty or
textless page gives an empty string.  Broken markup, unclosed elements and
pages cut off in the middle are read as far as they go.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is no markup, up to their end tag, and never text of the page.
_RAW = "script|style|title|textarea|iframe"
# Elements that hold other elements whose text isn't shown; the last two may close themselves.
_SILENT = ("template", "noscript", "object", "canvas", "svg", "math")
_FOREIGN = _SILENT[-2:]
_TAGS = {
    name: re.compile(rf"<(/?){name}(?=[\s/>])[^>]*+>", re.IGNORECASE) for name in _SILENT
}
# A list of options ends with its end tag, or where other content begins.
_OPTIONS = re.compile(r"(?:[^<]++|</?(?:option|optgroup|hr)(?=[\s/>])[^>]*+>)*+(?:</select[^>]*+>)?",
                      re.IGNORECASE)
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=raw)(?=[\s/>]|\Z)[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_LABEL_WORD = re.compile(r"[a-z]+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp "
    "rt s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog button head".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disclaimer footer menu nav navbar navigation "
    "newsletter notice notices pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# "has-sidebar" or "no-comments" says nothing about the element itself.
_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_][a-z]+")
# Elements of running text: what they hold belongs to the section around them.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 header hgroup ul ol li dl dt dd blockquote pre figure figcaption address "
    "table caption thead tbody tfoot tr td th".split()
)
# A new element of these kinds ends an open one of the same kind.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
_ARTICLE_TAGS = ("article", "main")
_HEADINGS = frozenset(f"h{i}" for i in range(1, 7))
_PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、¿¡]")

# Elements nested deeper than this count as siblings, so unclosed ones can't pile up.
MAX_DEPTH = 256

# Weights of a node and its neighbours when scores are smoothed.
SMOOTHING = (0.05, 0.25, 0.4, 0.25, 0.05)
# A path is content from this share of the mean score of all text on.
THRESHOLD = 0.2
# The same for a path's score without its neighbours, in an article element.
OWN_THRESHOLD = 0.3
# Scores in an element named as boilerplate count this much.
LABELLED = 0.1


class Element:
    """An element that may be boilerplate, or an article, and the length of its text."""

    __slots__ = ("name", "certain", "outer", "size")

    def __init__(self, name: str, certain: bool, outer: tuple[Element, ...]) -> None:
        self.name, self.certain, self.outer, self.size = name, certain, outer, 0


class Block:
    """The text directly inside one block element, up to the next block."""

    __slots__ = ("path", "parts", "linked", "inside", "text")

    def __init__(self, path: tuple[str, ...], inside: tuple[Element, ...]) -> None:
        self.path, self.inside = path, inside
        self.parts, self.linked, self.text = [], 0, ""


def _silent_end(page: str, name: str, start: int, unclosed: set[str]) -> int:
    """Where a silent element ends that begins before ``start``; ``start`` if it never does.

    Elements of the same name may lie inside.  Once one of them turned out to
    be unclosed, the others end with the next end tag.
    """
    depth = 1
    for tag in _TAGS[name].finditer(page, start):
        if tag[1]:
            depth -= 1
        elif name not in unclosed and not (name in _FOREIGN and tag[0].endswith("/>")):
            depth += 1
        if not depth:
            return tag.end()
    unclosed.add(name)
    return start


def _read(page: str) -> list[Block]:
    """All blocks with text, and which possible boilerplate and articles they are in."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[Element, ...]]] = []  # open block elements
    paths: dict[tuple[str, ...], tuple[str, ...]] = {}  # one copy of each
    block, links, at = None, 0, 0

    def text(a: int, b: int) -> None:
        nonlocal block
        if a == b:
            return
        if block is None:
            path = tuple(name for name, _ in stack)
            block = Block(paths.setdefault(path, path), stack[-1][1] if stack else ())
            found.append(block)
        piece = html.unescape(page[a:b])
        block.parts.append(piece)
        block.linked += len(piece.strip()) if links else 0

    unclosed: set[str] = set()
    lower = page.lower() if page.isascii() else page.translate(_LOWER)
    last_end = {name: lower.rfind(f"</{name}") for name in _SILENT}
    for markup in _MARKUP.finditer(page):
        if markup.start() < at:
            continue
        text(at, markup.start())
        at = markup.end()
        name = (markup["name"] or "").lower()
        if name == "select":
            at = at if markup["end"] else _OPTIONS.match(page, at).end()
            continue
        if name in _SILENT:
            closes_itself = name in _FOREIGN and markup[0].endswith("/>")
            if not markup["end"] and not closes_itself and last_end[name] >= at:
                at = _silent_end(page, name, at, unclosed)
            continue
        if name in _INLINE:
            if name == "a":
                links = 0 if markup["end"] else 1
            continue
        if name == "br" and block is not None:
            block.parts.append(" ")
        if not name or name in _VOID - {"hr"}:
            continue
        block, links = None, 0
        if name == "hr":
            continue
        names = [element for element, _ in stack]
        if markup["end"]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
            continue
        if "p" in names[-1:]:
            stack.pop()
        while stack and stack[-1][0] in _CLOSES.get(name, ()):
            stack.pop()
        if len(stack) == MAX_DEPTH:
            stack.pop()
        inside = stack[-1][1] if stack else ()
        label = _MODIFIER.sub("", " ".join(_LABEL.findall(markup["attributes"])).lower())
        outside = name == "header" and not any(tag in names for tag in _ARTICLE_TAGS)
        certain = outside or name in _BOILERPLATE_TAGS
        if certain or name in ("form", *_ARTICLE_TAGS) or (
            name not in ("html", "body")
            and not _BOILERPLATE_WORDS.isdisjoint(_LABEL_WORD.findall(label))
        ):
            inside = (*inside, Element(name, certain, inside))
        stack.append((name, inside))
    text(at, len(page))

    for block in found:
        block.text = " ".join("".join(block.parts).split())
        for element in block.inside:
            element.size += len(block.text)
    return [block for block in found if block.text]


def _boilerplate(found: list[Block]) -> set[Element]:
    """Elements that are boilerplate: they hold neither the article nor most text."""
    total = sum(len(block.text) for block in found)
    elements = {element for block in found for element in block.inside}
    articles = [element for element in elements if element.name in _ARTICLE_TAGS]

    def weight(article: Element) -> float:
        around = [outer for outer in article.outer if outer.name not in _ARTICLE_TAGS]
        return article.size * LABELLED ** (len(around) + sum(outer.certain for outer in around))

    article = max(articles, key=weight, default=None)
    holders = set(article.outer) if article else set()

    def needed(element: Element) -> bool:
        if element.certain:
            return element.size > total * (0.5 if element in holders else 0.8)
        return element in holders or not article and element.size > total * 0.5

    return {e for e in elements if e.name not in _ARTICLE_TAGS and not needed(e)}


def _scored_blocks(page: str) -> list[tuple[tuple[str, ...], str, float, float]]:
    """(tag path, text, share of the text in links, factor of its score) of each block."""
    found = _read(page)
    boilerplate = _boilerplate(found)
    result = []
    for block in found:
        around = [element for element in block.inside if element in boilerplate]
        if not any(element.certain for element in around):
            result.append((block.path, block.text, block.linked / len(block.text),
                           LABELLED if around else 1.0))
    return result


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(tag path, text, share of the text in links) of each block that may be content."""
    return [block[:3] for block in _scored_blocks(page)]


def path_scores(nodes: list[tuple[tuple[str, ...], str, float]],
                smoothing: tuple[float, ...] = SMOOTHING) -> dict[tuple[str, ...], float]:
    """Fused and smoothed text and punctuation ratio of each tag path."""
    members: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for i, (path, _, _) in enumerate(nodes):
        members[path].append(i)
    ratios = np.zeros((2, len(nodes)))
    lengths = np.array([len(text) for _, text, _ in nodes], float)
    points = np.array([len(_PUNCTUATION.findall(text)) for _, text, _ in nodes], float)
    for rows in members.values():
        ratios[0, rows] = lengths[rows].mean()
        ratios[1, rows] = 1 + points[rows].mean()
    reach = len(smoothing) // 2
    padded = np.pad(ratios, ((0, 0), (reach, reach)), mode="edge")
    fused = np.prod([np.convolve(row, smoothing, mode="valid") for row in padded], axis=0)
    return {path: float(fused[rows].mean()) for path, rows in members.items()}


def _content_paths(scored: list[tuple[tuple[str, ...], str, float, float]],
                   scores: dict[tuple[str, ...], float],
                   share: float) -> tuple[set[tuple[str, ...]], float]:
    """The paths from a share of the mean score on, and the lowest such score."""
    total = sum(len(text) * factor for _, text, _, factor in scored)
    limit = share * sum(scores[path] * len(text) * factor for path, text, _, factor in scored) / total
    return {path for path, score in scores.items() if score >= limit}, limit


def _section(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the element around running text."""
    end = len(path)
    while end and path[end - 1] in _TEXT_TAGS:
        end -= 1
    return path[:end]


def main_text(page: str | None) -> str:
    """The article of a page as plain text."""
    scored = _scored_blocks(page or "")
    if not scored:
        return ""
    nodes = [block[:3] for block in scored]
    scores = path_scores(nodes)
    content, limit = _content_paths(scored, scores, THRESHOLD)
    weight: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked, factor in scored:
        if path in content:
            weight[path] += len(text) * (1 - linked) * factor
    best = max(weight, key=weight.get)
    marked = [i for i, name in enumerate(best) if name in _ARTICLE_TAGS]
    article = best[:marked[0] + 1] if marked else best[:-1]
    # Neighbours lift the smoothed score of an advert between paragraphs, so inside
    # a marked article a path must also reach the threshold on its own.
    strong = content
    if marked:
        strong = content & _content_paths(scored, path_scores(nodes, (1.0,)), OWN_THRESHOLD)[0]
    sections = {_section(path) for path, _, linked, factor in scored
                if path in strong and linked < 0.5 and factor == 1 and path[:len(article)] == article}
    around = {section[:i] for section in sections for i in range(len(article), len(section) + 1)}
    kept = []
    for path, text, linked, factor in scored:
        inside = path[:len(article)] == article
        heading = path[-1:] and path[-1] in _HEADINGS
        if factor < 1:
            keep = linked < 0.5 and (inside or not marked) and scores[path] * factor >= limit
        elif marked:
            beside = _section(path) in around
            keep = inside and (path[-1:] == ("h1",) or heading and beside
                               or linked < 0.5 and (path in strong or beside)
                               or path == best)
        else:  # no element says that it is the article: lists of links there are menus
            keep = linked < 0.5 and (path in content or inside and path[-1:] != ("li",) or heading)
        if keep:
            kept.append(text)
    return "\n".join(kept)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def html_main_text(page: Column) -> Column:
    """Main text of a column of HTML pages."""
    return F.pandas_udf(_main_texts, "string")(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text and its length in code points for every row (page_id, url, html)."""
    return pages.select("page_id", "url", html_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )

"""Main text of web pages by the ratios of their tag paths.

A page is cut into blocks of text, each with the path of elements from the root to
it. Blocks with the same path are counted together: characters outside links and
punctuation marks, each per block. The two are fused into one weight, since prose has
long blocks with punctuation, while menus and notices have short ones without.
The weights of neighbouring paths are smoothed by adding them up along their common
ancestors. The content is the innermost element above the threshold, a share of the
page's whole weight; its blocks are kept, short ones as well, and so are paths outside
that weigh as much as its own.

Elements that never hold an article (menus, forms, scripts, reader comments and the
like, told by their tag, class, id or role) are left out from the start; where a page
marks its article, no smaller element is chosen.

Defined cases: NULL and empty pages, and pages without text, give an empty text; cut
or badly nested pages are read as far as they go; nothing is shortened.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements nested deeper count as part of the last one, as in browsers.
DEEPEST = 256
#: Share of the page's weight that the content element holds at least.
THRESHOLD = 0.7

#: Elements inside a line of text; all others begin a block of their own.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style noscript template textarea title iframe xmp noembed noframes".split())
#: Elements that never hold an article's text.
ASIDE = RAW | set("head nav footer aside button select datalist dialog svg canvas audio video object menu".split())
#: Left out too, unless an article lies inside or around, or the page has no other text.
WRAPPING = {"header", "form"}
ARTICLE = {"article", "main"}
#: Words in a class, id or role that mark an element beside the article.
BESIDE = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
             "notice notices alert popup modal overlay sidebar nav navbar navigation menu breadcrumb breadcrumbs footer header "
             "masthead comment comments respond disqus reply replies related recommended recommendations share sharing social "
             "newsletter subscribe subscription signup login search pagination pager toolbar widget skip complementary "
             "contentinfo".split())
#: An end tag is implied where one of these begins inside the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Such elements keep an outer one of the same kind open.
NESTS = {"ul", "ol", "dl", "table"}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|</?\Z""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？«»„“”]")


class Element(NamedTuple):
    tag: str
    names: frozenset[str]


class Block(NamedTuple):
    path: tuple[Element, ...]
    text: str
    linked: int  # characters inside links


@functools.lru_cache(maxsize=1 << 14)
def _element(tag: str, attributes: str) -> Element:
    words = (w.lower() for value in NAMES.findall(attributes) for w in NAME.findall(value))
    return Element(tag, frozenset(words) & BESIDE)


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with white space runs as one space."""
    found: list[Block] = []
    path: list[Element] = []
    pieces: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(tuple(path), text, linked))
        pieces.clear()
        linked = 0

    def close(tags: set[str], keep: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``keep`` lies further in."""
        for i in range(len(path) - 1, -1, -1):
            if path[i].tag in tags:
                del path[i:]
                return
            if path[i].tag in keep:
                return

    while at < len(page):
        mark = MARKUP.search(page, at)
        piece = page[at:mark.start() if mark else len(page)]
        pieces.append(piece)
        linked += len(piece) if links else 0
        if not mark:
            break
        at = mark.end()
        slash, tag, attributes = mark.group(1, 2, 3) if mark.group(2) else mark.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if slash else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if slash:
            close({tag}, set() if tag in NESTS else {"table"})
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            close({"p"}, {"table", "button"})
            for same in CLOSES.get(tag, ()):
                close({same}, NESTS)
            if len(path) < DEEPEST:
                path.append(_element(tag, attributes))
    end_block()
    return found


def _beside(path: tuple[Element, ...], holds_article: set[tuple[Element, ...]], wrapping: set[str]) -> bool:
    """Whether an element of the path is not part of any article."""
    inside = False
    for depth, element in enumerate(path, 1):
        if element.tag in ASIDE:
            return True
        if element.tag not in ("html", "body") and path[:depth] not in holds_article:
            if element.names - ({"header"} if inside else set()) or element.tag in wrapping and not inside:
                return True
        inside = inside or element.tag in ARTICLE
    return False


def path_weights(content: list[Block]) -> dict[tuple[Element, ...], float]:
    """Weight per block of every tag path: plain characters times punctuation marks, both
    per block. Paths that mostly hold links weigh nothing."""
    plain, linked, marks, count = Counter(), Counter(), Counter(), Counter()
    for block in content:
        plain[block.path] += len(block.text) - block.linked
        linked[block.path] += block.linked
        marks[block.path] += len(PUNCTUATION.findall(block.text))
        count[block.path] += 1
    return {path: (plain[path] / n) * (1 + marks[path] / n) if plain[path] > linked[path] else 0.0 for path, n in count.items()}


def main_text(page: str | None) -> str:
    """The text of the page's article: its blocks, joined by an empty line."""
    found = blocks(page or "")
    holds_article = {b.path[:i] for b in found for k, e in enumerate(b.path) if e.tag in ARTICLE for i in range(1, k + 1)}
    for wrapping in (WRAPPING, set()):
        beside = {path for path in {b.path for b in found} if _beside(path, holds_article, wrapping)}
        content = [b for b in found if b.path not in beside]
        if content:
            break
    weights, paths = path_weights(content), Counter(b.path for b in content)
    smoothed: Counter[tuple[Element, ...]] = Counter()
    for path, count in paths.items():
        # Down to the element around the blocks, or the page's own mark of an article.
        mark = next((k for k, e in enumerate(path, 1) if e.tag == "article"), len(path) - 1)
        for depth in range(mark + 1):
            smoothed[path[:depth]] += weights[path] * count
    root = max((p for p, weight in smoothed.items() if weight >= THRESHOLD * smoothed[()]), key=len, default=())
    marked = any(e.tag == "article" for e in root)
    inside = [b for b in content if b.path[:len(root)] == root]
    usual = sum(weights[b.path] for b in inside) / max(len(inside), 1)
    headlines = [b for b in content if b.path and b.path[-1].tag == "h1"]

    def kept(block: Block) -> bool:
        if len(headlines) == 1 and block is headlines[0]:
            return True
        if block.path[:len(root)] == root:
            return marked or weights[block.path] > 0 or not usual
        return not marked and weights[block.path] >= usual / 2  # such as a lead before the text

    return "\n\n".join(b.text for b in content if kept(b))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=frame["html"].map(main_text, na_action=None))

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(extract, "page_id long, url string, text string")

"""The main text of web pages, by a maximum-scoring run of blocks.

A page becomes a list of text blocks in page order. Every word of a block scores
the weight of its surroundings, and every tag takes a cost away. Weights are
learned from labelled pages, those that mark their own article. One linear scan finds
the contiguous region of the highest total. Menus, forms, notices, comments and
other furniture inside the region are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import flat_map

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Elements whose text is never part of the article.
FURNITURE = frozenset(
    "applet aside audio button canvas datalist dialog embed footer form head iframe input label menu nav noscript"
    " object option script select style svg template textarea title video".split()
)
#: Other forms of a formula, which browsers do not show.
FORMULA_NOTES = frozenset(("annotation", "annotation-xml"))
#: Parts of a formula; a space after each keeps the numbers of a fraction apart.
FORMULA_PARTS = frozenset(("mi", "mn", "mo", "ms", "mtext"))
#: Elements that mark the article.
ARTICLE = frozenset(("article", "main"))
#: What a page's head may hold; any other element ends it.
HEAD_PARTS = frozenset("base link meta noscript object script style template title".split())
#: A form with one of these in it is wrapped around the page and is no furniture.
PAGE_PARTS = frozenset(("article", "h1", "main", "nav"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Blocks of fewer words are often labels.
SHORT_WORDS = 8
#: Elements whose id is often made from a title, and so says nothing about furniture.
TITLED = HEADINGS | {"a", "article", "dd", "dt", "figure", "li", "main", "p", "section", "span"}
#: Words in a class, id or role that mark furniture.
FURNITURE_WORD = (
    r"(?:ads?(?:box|slot|unit|sense)?|adverts?|advertisements?|alert|banner|breadcrumbs?"
    r"|comments?(?:area|box|form|list|section|thread)?|complementary|contentinfo|cookies?|consent|copyright|disclaimer"
    r"|disqus|footer|gdpr|legal|masthead|menu|(?:top|side|main|sub)?nav|navbar|navigation|newsletter|notices?"
    r"|notifications?|popup|modal|promos?|recommended|related|replies|respond|search|share|sharing|side-?bar|signup|skip"
    r"|social|sponsored|sponsor|subscribe|toolbar|widgets?)"
)
#: Words that stand beside those in names of furniture: parts of a page, places in it and common prefixes.
PART_WORD = (
    r"(?:area|articles?|bar|block|body|bottom|box|btn|buttons?|cards?|col|column|container|content|desktop|enabled|entry"
    r"|fixed|form|global|group|header|icons?|info|inline|inner|items?|js|left|links?|list|main|mobile|module|outer|overlay"
    r"|page|pages|panel|policy|posts?|primary|right|row|secondary|section|site|stories|story|sticky|text|thread|title|top"
    r"|unit|wrap|wrapper|wp|jp|sd|td|[a-z])"
)
#: A whole name of furniture: ``related-posts`` is one, ``related-work`` is not.
FURNITURE_NAMES = re.compile(
    rf"(?:^|(?<=\s))(?:{PART_WORD}[_-]+)*{FURNITURE_WORD}(?:[_\d-]|(?<=[_-])(?:{FURNITURE_WORD}|{PART_WORD})(?=$|[\s\d_-]))*(?=$|\s)",
    re.IGNORECASE,
)
#: Names that only say what stands beside an element, such as ``has-sidebar``.
BESIDE_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
#: Where a name in mixed case has its next word.
NEXT_WORD = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: The same for headers, outside the article only: an article may have a header with its title.
PAGE_HEADER_NAMES = re.compile(r"(?:^|\s)(?:(?:site|page|top|global|main)[_-]?)?(?:header|topbar)(?=$|\s)", re.IGNORECASE)
#: An open paragraph ends where one of these begins; list items and cells end where the next begins.
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
ENDS_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}


@dataclass(frozen=True)
class Block:
    text: str
    #: Innermost block element, with a mark for text that is mostly links or short.
    kind: str
    #: Tags since the block before.
    tags: int
    in_article: bool
    furniture: bool


class Element(NamedTuple):
    """An open element, with what it inherits from those around it."""

    name: str = ""
    in_article: bool = False
    furniture: bool = False
    in_link: bool = False
    #: Innermost block element, itself included.
    block: str = ""
    #: Left out of the sentence around it, as a script or button is.
    silent: bool = False


class PageReader(HTMLParser):
    """Collects the text blocks of a page, however broken its markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element()]
        self.names: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.tags = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            # elements that are left out hold none of this text
            around = next(element for element in reversed(self.open) if not element.silent)
            kind = around.block
            if self.linked * 2 > len(text):
                kind += "+links"
            elif kind not in HEADINGS and text.count(" ") + 1 < SHORT_WORDS:
                kind += "+short"
            self.blocks.append(Block(text, kind, self.tags, around.in_article, around.furniture))
            self.tags = 0
        self.parts, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        """Close the elements from ``depth`` on."""
        closed = self.open[depth:]
        if any(element.name in BLOCKS for element in closed):
            self.end_block()
        self.names.subtract(element.name for element in closed)
        del self.open[depth:]

    def unwrap(self) -> None:
        """Take an open form, and what is only in it, for part of the page."""
        if not self.open[-1].furniture:
            return
        first = next(depth for depth, element in enumerate(self.open) if element.furniture)
        if self.open[first].name == "form":
            self.end_block()
            self.open[first:] = [element._replace(furniture=False) for element in self.open[first:]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        for depth in range(len(self.open) - 1 if tag in BLOCKS or tag in ENDS_SIBLING else 0, 0, -1):
            name = self.open[depth].name
            if name == "p" and tag in ENDS_PARAGRAPH or tag in ENDS_SIBLING and name in ENDS_SIBLING[tag]:
                self.close_to(depth)
                break
            if name in SCOPES.get(tag, ()) or name in BLOCKS and tag not in ENDS_SIBLING:
                break
        if tag not in HEAD_PARTS and self.open[-1].name == "head":
            self.close_to(len(self.open) - 1)
        if tag in PAGE_PARTS:
            self.unwrap()
        around = self.open[-1]
        in_article = around.in_article
        named = {key: value or "" for key, value in attrs if key in ("class", "id", "role", "hidden", "aria-hidden", "itemprop")}
        marks = tag in ARTICLE or named.get("role") == "main" or named.get("itemprop") == "articleBody"
        # outside the article, a section or list item may be named as furniture by its id; a heading never is
        by_id = tag not in (TITLED if in_article or marks else HEADINGS) and "section" not in named.get("class", "").split()
        names = " ".join(named.get(key, "") for key in ("class", "id", "role") if key != "id" or by_id)
        names = NEXT_WORD.sub("-", BESIDE_NAMES.sub("", names))
        apart = (
            tag in FURNITURE
            or not in_article and not marks and (tag == "header" or PAGE_HEADER_NAMES.search(names) is not None)
            # an article is one, whatever its name; reader comments may be articles inside it
            or tag not in ("html", "body") and (in_article or not marks) and FURNITURE_NAMES.search(names) is not None
            or "hidden" in named
            or named.get("aria-hidden") == "true"
        )
        if tag in BLOCKS:
            self.end_block()
        self.names[tag] += 1
        self.open.append(Element(
            tag,
            in_article or marks and not apart,
            around.furniture or apart,
            around.in_link or tag == "a",
            tag if tag in BLOCKS else around.block,
            around.silent or tag in FORMULA_NOTES or apart and tag not in BLOCKS,
        ))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements close themselves

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in FORMULA_PARTS:
            self.parts.append(" ")
        if self.names[tag] <= 0:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == tag:
                self.close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].silent:
            return
        self.parts.append(data)
        if self.open[-1].in_link:
            self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass(frozen=True)
class ContentWeights:
    """Score of a word for each kind of block, and what a tag costs.

    On pages that mark an article, kinds are told apart by whether the block is in it:
    ``p@inside`` and ``p@outside``.
    """

    words: dict[str, float]
    tag: float
    #: An article's own markup says little about where it ends.
    tag_inside: float = 0.01

    def score(self, block: Block, marked: bool = False) -> float:
        inside = marked and block.in_article
        weight = self.words.get(placed_kind(block) if marked else block.kind, 0.0)
        return len(block.text.split()) * weight - (self.tag_inside if inside else self.tag) * block.tags


def placed_kind(block: Block) -> str:
    return block.kind + ("@inside" if block.in_article else "@outside")


def marks_article(blocks: list[Block]) -> bool:
    return any(block.in_article and not block.furniture for block in blocks)


#: What a word weighs where labelled pages say nothing.
USUAL_WEIGHTS = (
    dict.fromkeys(BLOCKS, 0.4)
    | dict.fromkeys(HEADINGS | {"p", "blockquote", "pre"}, 2.0)
    | {f"{kind}+links": -2.0 for kind in BLOCKS}
    | {f"{kind}+short": -1.0 for kind in BLOCKS}
    | {"p+short": 1.0, "li+short": 0.0}
)
#: What a word weighs at least in a marked article, and at most outside it.
INSIDE, OUTSIDE = 3.0, -3.0
USUAL_WEIGHTS |= {f"{kind}@inside": max(weight, 0.0) + INSIDE for kind, weight in USUAL_WEIGHTS.items()} | {
    f"{kind}@outside": min(weight, 0.0) + OUTSIDE for kind, weight in USUAL_WEIGHTS.items()
}
#: Added to each kind's counts, so that rare kinds stay near the average.
SMOOTHING = 20.0


def learn_weights(pages: DataFrame, max_pages: int = 2000) -> ContentWeights:
    """Weights from at most ``max_pages`` pages that mark their article themselves.

    A kind of block weighs the log-odds that its words belong to an article, furniture
    aside; so does each kind inside and outside the marks. Without any such page, words in paragraphs and headings count for content, links and
    short labels against it.
    """

    def counts(html: str) -> list[tuple]:
        blocks = read_blocks(html)
        if not any(block.in_article for block in blocks):
            return []
        words: Counter[tuple[str, bool]] = Counter()
        for block in blocks:
            if not block.furniture:
                for kind in (block.kind, placed_kind(block)):
                    words[kind, block.in_article] += len(block.text.split())
        return [(kind, inside, float(n)) for (kind, inside), n in words.items()]

    schema = pa.schema({"kind": pa.string(), "inside": pa.bool_(), "n": pa.float64()})
    marked = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # only ids are gathered to choose the sample, never the pages
    chosen = marked.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    marked = marked.join(F.broadcast(chosen), "page_id").select("html")
    totals = {(r.kind, r.inside): r.n for r in flat_map(marked, lambda: counts, schema).groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()}
    learned = {}
    for kind in {kind for kind, _ in totals} | USUAL_WEIGHTS.keys():
        prior = 1 / (1 + math.exp(-USUAL_WEIGHTS.get(kind, 0.0)))
        inside = totals.get((kind, True), 0.0) + SMOOTHING * prior
        outside = totals.get((kind, False), 0.0) + SMOOTHING * (1 - prior)
        learned[kind] = math.log(inside / outside)
    return ContentWeights(learned, tag=0.5)


def content_region(blocks: list[Block], weights: ContentWeights) -> tuple[int, int]:
    """First and end position of the contiguous blocks with the highest total score.

    Furniture never counts for a region. Of equal regions the longest one wins; a page with any
    text has one.
    """
    marked = marks_article(blocks)
    best, start, total = (-math.inf, 0, 0, 0), 0, 0.0
    for at, block in enumerate(blocks):
        score = weights.score(block, marked)
        if block.furniture:
            score = 0.0 if marked else min(score, 0.0)
        if total < 0:
            start, total = at, 0.0
        total += score
        best = max(best, (total, at + 1 - start, start, at + 1))
    return best[2:]


def main_text(html: str | None, weights: ContentWeights) -> str:
    """The text of the best region, without furniture and, between marked articles, what scores against it."""
    blocks = read_blocks(html or "")
    start, end = content_region(blocks, weights)
    marked = marks_article(blocks)
    return "\n".join(
        b.text for b in blocks[start:end]
        if not b.furniture and (b.in_article or not marked or weights.score(b, marked) > 0)
    )


def extract_text(pages: DataFrame, weights: ContentWeights | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Character
    references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks. Null, empty and text-free pages give an empty text. Weights are
    learned from ``pages`` unless given.
    """
    learned = weights or learn_weights(pages)

    def prepare() -> Callable[[int | None, str | None, str | None], Iterable[tuple]]:
        return lambda page_id, url, html: [(page_id, url, main_text(html, learned))]

    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
    return flat_map(pages.select("page_id", "url", "html"), prepare, schema)

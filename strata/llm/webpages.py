"""Main text of web pages by text-to-tag ratios.

A streaming parser cuts a page into blocks. Blocks with much text per tag are
content, menus and link lists are not; a Gaussian filter over neighbouring blocks
keeps short paragraphs between long ones. Two clusters of the smoothed ratios give
the threshold. The smallest section around all selected blocks holds the article,
whose headings and short paragraphs belong to the text as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose text is never read, and those that are not part of an article.
SILENT = frozenset("script style template noscript svg math iframe object head select textarea".split())
ASIDE = frozenset("nav header footer aside form dialog menu button".split())

# Words in class or id attributes that mark menus, notices, adverts and comments.
ASIDE_NAMES = re.compile(
    r"(?<![^\s_-])(?:ad|ads|advert|alert|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|"
    r"menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|share|sharing|sidebar|social|"
    r"sponsor|sponsored|subscribe|widget)(?![^\s_-])")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())

# What a head may hold; any other element ends a head that was left open.
HEAD = frozenset("base link meta noscript script style template title".split())

# Elements that stay within a block; all others begin a new one. Void elements have no end.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article body div main section td".split())

ARTICLES = frozenset("article main".split())

# Width of the Gaussian filter in blocks.
SPREAD = 1.0


class Block(NamedTuple):
    """Text of a block, tags seen since the one before, and whether it lies aside.

    Also the numbers of the sections, the articles, and the elements named like something aside around it.
    """

    text: str
    tags: int
    sections: tuple[int, ...]
    articles: tuple[int, ...]
    named: tuple[int, ...]
    aside: bool


class BlockParser(HTMLParser):
    """Collects the text blocks of a page from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int, int]] = []  # name, silent, aside, number as section, as named aside
        self.parts: list[str] = []
        self.tags = self.numbers = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append(Block(text, self.tags, tuple(e[3] for e in self.open if e[3]),
                                     tuple(e[3] for e in self.open if e[0] in ARTICLES),
                                     tuple(e[4] for e in self.open if e[4]), any(e[2] for e in self.open)))
            self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in HEAD and self.open and self.open[-1][0] == "head":
            self.open.pop()
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        about = dict(attrs)
        names = CAMEL.sub("-", f"{about.get('class') or ''} {about.get('id') or ''}").lower()
        # An article's own header holds its title.
        within = any(e[0] in ARTICLES for e in self.open)
        inner = tag == "header" and within
        aside = (tag in ASIDE and not inner) or about.get("role") in ASIDE_ROLES or "hidden" in about
        named = tag not in ("html", "body", "article", "main") and not inner and bool(
            set(ASIDE_NAMES.findall(names)) - ({"header"} if within else set()))
        self.numbers += 1
        self.open.append((tag, tag in SILENT, aside, self.numbers * (tag in SECTIONS), self.numbers * named))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash closes nothing

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break  # a stray end tag closes nothing outside its block

    def handle_data(self, data: str) -> None:
        if not any(e[1] for e in self.open):
            self.parts.append(data)


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def without_named_asides(blocks: list[Block]) -> list[Block]:
    """Leave out elements named like something aside, but not those around the largest article or most of its text.

    On a page without articles, the text of the whole page takes the article's place.
    """
    sizes: dict[int, int] = {}
    for block in blocks:
        for article in block.articles:
            sizes[article] = sizes.get(article, 0) + len(block.text)
    main = max(sizes, key=sizes.get, default=0)
    scope = [b for b in blocks if not main or main in b.articles]
    held: dict[int, int] = {}
    for block in scope:
        for element in block.named:
            held[element] = held.get(element, 0) + len(block.text)
    most = sum(len(b.text) for b in scope) / 2
    spared = {element for element, size in held.items() if element < main or size > most}
    return [b for b in blocks if spared.issuperset(b.named)]


def content_threshold(ratios: np.ndarray) -> float:
    """Border between two clusters of values (one-dimensional 2-means, started at the extremes)."""
    low, high = ratios.min(), ratios.max()
    for _ in range(20):
        border = (low + high) / 2
        below, above = ratios[ratios < border], ratios[ratios >= border]
        new = (below.mean() if len(below) else low, above.mean() if len(above) else high)
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def main_text(html: str) -> str:
    """The article of a page, one block per line; empty if the page has no text outside menus and the like."""
    blocks = without_named_asides([b for b in page_blocks(html) if not b.aside])
    if not blocks:
        return ""
    sizes = np.array([len(b.text) for b in blocks], float)
    ratios = sizes / np.maximum([b.tags for b in blocks], 1)
    reach = int(3 * SPREAD)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SPREAD ** 2))
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    chosen = smooth >= content_threshold(smooth) if smooth.max() > 2 * smooth.min() else np.ones(len(blocks), bool)
    content = [b for b, own in zip(blocks, chosen) if own]
    shared = set(content[0].sections).intersection(*(b.sections for b in content))
    # Sections are numbered as they open, so the last one is the innermost; an article is taken whole.
    article = max(shared.intersection(content[0].articles) or shared, default=0)
    return "\n".join(b.text for b in blocks if not article or article in b.sections)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
             pa.array([len(text) for text in found], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page as page_id, url, text and n_chars; a null page gives an empty text."""
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")

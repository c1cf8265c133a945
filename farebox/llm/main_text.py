"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks of text.  The first pass looks at each block alone:
markup that names its purpose, length, share of stop words and share of text
inside links decide most of them, and an article around a block tips the
balance.  The second pass gives the short, undecided blocks the label of the
nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from farebox.sources.tables import read_table

#: Elements that start and end a block.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)

#: Elements whose content is never part of the text.
UNREAD_ELEMENTS = frozenset(
    "applet audio button canvas datalist head iframe math noframes noscript object script select style svg template "
    "textarea title video".split()
)

#: Elements without an end tag.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements, and words in class, id and role names, that mark what surrounds an article.  The other words
#: of such a name only say where or in what it is: "share-buttons" marks, "market-share" doesn't.
SURROUNDING_ELEMENTS = frozenset("aside dialog footer form menu nav search".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promotion recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar widget".split()
)

LAYOUT_WORDS = frozenset(
    "area bar block body bottom box btn button buttons card center col column container content data desktop fixed "
    "footer form global group header icons id in inline inner item items js left links list main mobile module nav "
    "outer overlay page panel post posts primary right row secondary section site slot sticky text top ui unit up "
    "widget wrap wrapper".split()
)

#: These mark the top of a page, but inside an article its own heading.
TOP_NAMES = frozenset("header masthead".split())

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or "
    "our she so that the their there they this to was we were which who will with would you "
    "aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für haben hat "
    "ich im ist man mit nach nicht noch nur oder sich sie sind so über um und von vor war werden wie wird zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour "
    "que qui sa se ses son sont sur un une vous "
    "al como con del el ella era esta este fue ha hay lo los las más muy no o para pero por se sin sobre su sus "
    "también una y ya".split()
)

#: Words of notices, which tell them from a line of names or figures that lacks stop words as well.
NOTICE_WORDS = frozenset(
    "abonnement abonnieren abonnez advertisement anmelden anzeige anuncio aviso consent cookie cookies copyright "
    "datenschutz disclaimer impressum inscrire javascript login mentions newsletter privacidad privacy publicidad "
    "publicité registrieren reserved rights sponsored subscribe suscribirse suscríbete unsubscribe werbung".split()
)

#: Shorter blocks are left to the second pass; from the larger length on, stop words settle it.
SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.1, 0.2
MOSTLY_LINKS = 0.5

#: Share of a page's longer text that must have many stop words for its language to count as known.
KNOWN_LANGUAGE = 0.2

#: So many list items in a row that are nothing but links make a menu, even inside an article, unless they
#: have more words there than the names in a menu: then they are its sources.
MENU_ITEMS, MENU_WORDS = 3, 3


@dataclass
class Block:
    """A stretch of text between two block tags."""

    element: str
    surrounding: bool
    article: int  # which article of the page it lies in, 0 outside
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""

    @property
    def link_share(self) -> float:
        return self.link_chars / max(1, len(self.text))

    @cached_property
    def words(self) -> list[str]:
        return re.findall(r"\w+", self.text.lower())

    @cached_property
    def stop_word_share(self) -> float:
        return sum(w in STOP_WORDS for w in self.words) / max(1, len(self.words))

    @property
    def is_source(self) -> bool:
        """Whether this is a linked item of an article's list that says more than a menu does."""
        return bool(self.article) and self.element == "li" and len(self.words) > MENU_WORDS


class PageReader(HTMLParser):
    """Collects the blocks of a page in order, however badly its tags are nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, surrounding, article
        self.open_elements: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.articles = self.links = 0
        self.unread: list[str] = []
        self._start_block("body")

    def _start_block(self, element: str) -> None:
        _, surrounding, article = self.open[-1] if self.open else ("", False, 0)
        self.blocks.append(Block(element, surrounding, article))

    def _close(self) -> str:
        element = self.open.pop()[0]
        self.open_elements[element] -= 1
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.unread.clear()  # a head that was never closed ends here
        if self.unread or tag in UNREAD_ELEMENTS:
            if tag in UNREAD_ELEMENTS:
                self.unread.append(tag)
        elif tag == "a":
            self.links = 1  # links don't nest
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        elif tag in BLOCK_ELEMENTS:
            if self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
                self._close()
            if tag not in VOID_ELEMENTS:
                _, surrounding, article = self.open[-1] if self.open else ("", False, 0)
                surrounding = surrounding or names_surroundings(tag, dict(attrs), bool(article))
                if tag == "article" and not surrounding and not article:
                    self.articles += 1
                    article = self.articles
                self.open.append((tag, surrounding, article))
                self.open_elements[tag] += 1
            self.links = 0
            self._start_block(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_ELEMENTS or tag not in UNREAD_ELEMENTS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag in self.unread:
                del self.unread[len(self.unread) - 1 - self.unread[::-1].index(tag) :]
        elif tag == "a":
            self.links = 0
        elif tag in BLOCK_ELEMENTS:
            if self.open_elements[tag]:
                while self._close() != tag:
                    pass
            self._start_block(self.open[-1][0] if self.open else "body")

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.blocks[-1].parts.append(data)
            if self.links:
                self.blocks[-1].link_chars += len("".join(data.split()))


def names_surroundings(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element's name or attributes say that it isn't part of an article."""
    if tag in SURROUNDING_ELEMENTS or tag == "header" and not in_article:
        return True
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in ("has", "no", "with", "without"):
            marks = SURROUNDING_NAMES if in_article else SURROUNDING_NAMES | TOP_NAMES
            if marks.intersection(words) and marks.union(LAYOUT_WORDS).issuperset(words):
                return True
    return False


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page that have text, white space turned into single spaces."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    for block in reader.blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in reader.blocks if b.text]


def first_pass(block: Block, known_language: bool) -> bool | None:
    """True for main text, False for what surrounds it, None if the block alone doesn't tell.

    An article around it speaks for a block, but doesn't outweigh its links, nor
    the wording of a long notice.  Few stop words alone say nothing against a
    block of an article: names and figures have few as well.
    """
    size = len(block.text)
    if block.link_share >= MOSTLY_LINKS:
        label = None if block.is_source else False
    elif size < SHORT_CHARS:
        return None
    elif block.stop_word_share < FEW_STOP_WORDS:
        notice = known_language and block.element != "pre" and NOTICE_WORDS.intersection(block.words)
        label = None if block.article and not notice else False
    else:
        label = True if block.stop_word_share >= MANY_STOP_WORDS and size >= LONG_CHARS else None
    if block.article and label is None:
        return True
    return None if block.article and label is False and size < LONG_CHARS else label


def uses_known_stop_words(blocks: list[Block]) -> bool:
    """Whether enough of a page's longer text has many stop words for their absence to mean something."""
    prose = [b for b in blocks if len(b.text) >= SHORT_CHARS and b.link_share < MOSTLY_LINKS]
    known = sum(len(b.text) for b in prose if b.stop_word_share >= MANY_STOP_WORDS)
    return known >= KNOWN_LANGUAGE * sum(len(b.text) for b in prose)


def drop_teasers(blocks: list[Block], labels: list[bool | None]) -> None:
    """Label articles False that are a link and a few words, if the page has a longer text elsewhere."""
    prose, linked = Counter(), set()
    for block, label in zip(blocks, labels):
        prose[block.article] += len(block.text) * (label is True)
        if block.link_share >= MOSTLY_LINKS:
            linked.add(block.article)
    if max(prose.values(), default=0) >= LONG_CHARS:
        for i, block in enumerate(blocks):
            if block.article in linked and block.article and prose[block.article] < LONG_CHARS:
                labels[i] = False


def second_pass(blocks: list[Block], labels: list[bool | None], otherwise: bool) -> list[bool]:
    """Undecided blocks get the label of the nearest decided one, the earlier of two equally near.

    A notice inside an article says nothing about the headings and short
    paragraphs next to it; a list of links does.
    """
    decided = [
        (i, label)
        for i, (block, label) in enumerate(zip(blocks, labels))
        if label or label is False and (not block.article or block.link_share >= MOSTLY_LINKS)
    ]
    found, at = [], 0
    for i, label in enumerate(labels):
        while at + 1 < len(decided) and decided[at + 1][0] - i < abs(i - decided[at][0]):
            at += 1
        near = decided[at][1] if decided else otherwise
        found.append(near if label is None else label)
    return found


def main_blocks(html: str) -> list[str]:
    """Texts of the blocks that make up the main text of a page.

    Undecided blocks inside articles look only at blocks inside articles, and
    those outside only at blocks outside.  If none is decided there, they are
    kept, except outside of articles that have main text.
    """
    blocks = [b for b in read_blocks(html) if not b.surrounding]
    known_language = uses_known_stop_words(blocks)
    labels = [first_pass(b, known_language) for b in blocks]
    run = 0
    for i, block in enumerate([*blocks, None]):
        if block and block.element == "li" and block.link_share > 0.8 and not block.is_source:
            run += 1
        else:
            if run >= MENU_ITEMS:
                labels[i - run : i] = [False] * run
            run = 0
    drop_teasers(blocks, labels)
    kept: dict[int, bool] = {}
    for inside in (True, False):
        own = [i for i, b in enumerate(blocks) if bool(b.article) == inside]
        otherwise = inside or not any(kept.values())
        kept |= zip(own, second_pass([blocks[i] for i in own], [labels[i] for i in own], otherwise))
    return [block.text for i, block in enumerate(blocks) if kept[i]]


def main_text(html: Column) -> Column:
    """The main text of each whole page, its blocks joined by line breaks; null and empty pages have none."""

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(["\n".join(main_blocks(page)) for page in pages], dtype=object)

    return text(F.coalesce(html, F.lit("")))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

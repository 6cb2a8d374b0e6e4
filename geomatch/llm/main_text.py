"""The main text of web pages.

A page becomes a flat list of text blocks. A decision tree, trained on the small
labelled table below, keeps a block or drops it by its number of words, the share
of them inside links, the same of the blocks before and after it, and whether the
markup around it names it as content or as something beside the content. Some names
tell a topic or a layout too: an element so named that wraps the content is a frame of
the page, and one beside or inside the content stands apart from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geomatch.session import table_path

# Blocks of made-up pages: place (1 content, -1 beside it, 0 unsaid), words, link share, words and link
# share of the block before and of the one after, and 1 if the block is main text.
LABELLED = """
1 9 0 4 1 60 0 1
1 60 0 9 0 45 0 1
1 45 0.05 60 0 3 0 1
1 3 0 45 0.05 80 0 1
1 1 0 30 0 0 0 1
1 12 0.8 50 0 70 0 1
1 4 1 20 0 35 0 1
1 150 0.1 12 0 9 0.9 1
1 6 0 0 0 6 0 1
1 25 0.3 6 0 18 0 1
1 5 0 20 1 8 1 1
1 30 0 4 1 6 1 1
1 2 0 3 1 5 1 1
1 14 0 10 0.9 12 0.9 1
1 40 0 25 0.6 1 1 1
1 7 1 8 1 9 1 1
1 11 0 2 1 30 1 1
-1 5 1 0 0 6 1 0
-1 40 0 3 1 80 0 0
-1 70 0 60 0 55 0 0
-1 12 0 6 1 9 0 0
-1 20 0.4 50 0 2 0 0
-1 3 0 90 0 1 0 0
-1 120 0.02 45 0 30 0 0
-1 15 0 30 0 0 0 0
-1 2 1 2 1 2 1 0
-1 8 0.5 0 0 12 0 0
0 60 0 5 0 45 0 1
0 45 0.05 60 0 3 0 1
0 30 0 45 0.05 80 0 1
0 150 0.1 12 0 9 0.9 1
0 26 0 0 0 0 0 1
0 70 0.2 3 1 6 1 1
0 35 0 70 0 2 1 1
0 90 0 8 0 12 0 1
0 5 0 60 0 70 0 0
0 12 0 6 1 9 0 0
0 18 0 40 0 55 0 0
0 3 1 4 1 2 1 0
0 9 0.4 50 0 2 0 0
0 15 0 30 0 0 0 0
0 30 0.7 12 0.5 20 0.8 0
0 60 0.8 3 1 30 0.6 0
0 1 1 0 0 1 1 0
0 2 1 1 1 3 1 0
0 3 1 2 1 8 0 0
0 12 0.9 4 1 15 0.7 0
0 18 0.6 9 1 6 1 0
0 30 0.7 12 0.5 20 0.8 0
0 45 0.5 3 1 30 0.6 0
0 4 0 3 1 2 1 0
0 6 0 0 0 3 1 0
0 5 0 12 0.9 0 0 0
0 9 0.3 40 0 0 0 0
0 8 0 6 0 3 1 0
0 7 0 3 1 55 0 1
0 8 0 2 1 34 0 1
0 5 0 60 0 70 0 1
0 3 0 35 0 48 0 1
0 9 0 28 0 41 0.1 1
0 40 0 7 0 52 0 1
0 25 0 33 0 24 0 1
0 65 0.1 8 0 40 0 1
0 90 0 9 0 4 1 1
0 30 0 45 0 12 0.5 1
0 22 0.15 50 0 5 1 1
0 110 0.2 5 0 0 0 1
0 18 0 42 0 36 0 1
0 14 0 55 0 28 0 1
"""
TABLE = np.array([line.split() for line in LABELLED.split("\n") if line], float)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot "
    "th thead title tr ul".split()
)
HIDDEN = frozenset("head title script style template noscript svg select textarea button iframe object".split())
ASIDE_TAGS = frozenset("nav footer aside dialog menu search".split())
ASIDE_NAMES = frozenset(
    "nav navbar navigation breadcrumb breadcrumbs footer aside related recommended ad ads advert adverts advertisement "
    "advertising sponsor sponsored cookie cookies consent gdpr newsletter subscribe subscription signup login share sharing "
    "comment comments disqus reply replies respond pagination pager copyright skip toolbar".split()
)
# These may also stand around the whole content, or name its topic or layout.
VAGUE_TAGS = frozenset("form fieldset".split())
VAGUE_NAMES = frozenset(
    "menu sidebar widget promo promotion notice notices alert banner popup modal overlay social form search tags legal disclaimer "
    "header masthead".split()
)
# What stands in these stays outside the main text even if it is marked as an article: names of any part of a class, and whole ones.
CLOSED = frozenset("comment comments reply replies related recommended".split())
CLOSED_WHOLE = frozenset("aside sidebar widget".split())
CONTENT_NAMES = frozenset("article content post entry story main".split())
# Classes that tell what a text is about, or what a page has or lacks, and not what the element is.
TELLING = re.compile(r"(category|tag|topic|has|with|no|without)[-_]|(comments?|sidebar)[-_](open|closed|none|off)$")
# What may stand in a page's head. Anything else ends it, closed or not.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A frame of a page that marks no content holds this share of its plain blocks and of their words.
FRAME = 0.8
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: int  # first the number of the marked element around it


class Marked(NamedTuple):
    """An element whose name says what it holds: ``article`` and ``content``, ``aside``, ``closed`` (an aside for good), ``vague``."""

    parent: int
    kind: str


class Blocks(HTMLParser):
    """Collects the text blocks of a page; copes with elements that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.link = False
        self.marked = [Marked(0, "page")]
        self.open: list[tuple[str, int]] = [("", 0)]  # element, marked element around its text
        self.hidden = 0

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            self.found.append(Block(" ".join(words), len(words), min(1.0, self.linked / len(words)), self.open[-1][1]))
        self.parts, self.linked = [], 0

    def close_to(self, place: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and tag not in IN_HEAD:
            heads = [i for i, (name, _) in enumerate(self.open) if name == "head"]
            if heads:
                self.close_to(heads[0])
        if tag == "a":
            self.link = True
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID or tag not in BLOCKS and tag not in HIDDEN:
            return
        self.end_block()
        self.link = False
        if tag == "p":
            return
        around = self.open[-1][1]
        said = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split() if tag not in ("body", "html") else []
        whole = {tag, *(name for name in said if not TELLING.match(name))}
        names = {part for name in whole for part in re.split(r"[^a-z]+", name)}
        kind = ""
        if names & CLOSED or whole & CLOSED_WHOLE and tag not in ("article", "main"):
            kind = "closed"
        elif tag in ("article", "main"):
            kind = "article"
        elif whole & CONTENT_NAMES:
            kind = "content"
        elif names & ASIDE_NAMES or tag in ASIDE_TAGS:
            kind = "aside"
        elif names & {"header", "masthead"}:
            kind = "header"
        elif names & VAGUE_NAMES or tag in VAGUE_TAGS:
            kind = "vague"
        elif names & CONTENT_NAMES:
            kind = "content"
        if kind:
            self.marked.append(Marked(around, kind))
            around = len(self.marked) - 1
        self.hidden += tag in HIDDEN
        self.open.append((tag, around))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCKS or tag in HIDDEN:
            self.end_block()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    self.close_to(i)
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.split())


def frames(marked: list[Marked], blocks: list[Block]) -> list[bool]:
    """Which elements wrap the content: more than half of what is marked as such or, if nothing is, nearly all plain text."""
    own = np.zeros((len(marked), 2))  # plain blocks and their words
    for block in blocks:
        own[block.place] += (1, block.words) if block.links < 0.3 else (0, 0)
    content = np.zeros(len(marked))
    # An element comes after the one around it, so its sums are complete when it is reached from the end.
    for i in range(len(marked) - 1, 0, -1):
        parent, kind = marked[i]
        if kind in ("aside", "closed"):
            continue
        own[parent] += own[i]
        content[parent] += max(own[i][1], 1) if kind in ("article", "content") else content[i]
    if content[0]:
        return (content > content[0] / 2).tolist()
    return (own >= FRAME * np.maximum(own[0], 1)).all(axis=1).tolist()


def placed(marked: list[Marked], blocks: list[Block]) -> list[Block]:
    """The blocks with their place: 1 in the content, -1 beside it, 0 unsaid."""
    places, closed = [0], [False]
    for (parent, kind), frame in zip(marked[1:], frames(marked, blocks)[1:], strict=True):
        place, shut = places[parent], closed[parent] or kind == "closed"
        if shut or kind == "aside":
            place = -1
        elif kind == "article" or kind == "content" and place >= 0:
            place = 1
        elif kind == "vague" and not frame or kind == "header" and not frame and place < 1:
            place = -1
        places.append(place)
        closed.append(shut)
    return [block._replace(place=places[block.place]) for block in blocks]


class Split(NamedTuple):
    feature: int
    limit: float
    low: Split | float
    high: Split | float


def grow(table: np.ndarray, depth: int = 6) -> Split | float:
    """A decision tree over the columns before the last, which it predicts; splits lower the Gini impurity most."""
    label = table[:, -1]
    if depth == 0 or label.min() == label.max():
        return float(label.mean())
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean())
    best = (impurity(label), 0, 0.0)
    for feature in range(table.shape[1] - 1):
        values = np.unique(table[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = table[:, feature] <= limit
            best = min(best, (impurity(label[low]) + impurity(label[~low]), feature, float(limit)))
    _, feature, limit = best
    low = table[:, feature] <= limit
    if low.all() or not low.any():
        return float(label.mean())
    return Split(feature, limit, grow(table[low], depth - 1), grow(table[~low], depth - 1))


@lru_cache(maxsize=1)
def default_tree() -> Split | float:
    return grow(TABLE)


def is_main(tree: Split | float, features: tuple[float, ...]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree >= 0.5


def main_text(html: str | None, tree: Split | float | None = None) -> str:
    """The blocks of a page that the tree keeps, in page order, joined by spaces."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    tree = default_tree() if tree is None else tree
    around = [Block("", 0, 0.0, 0), *placed(parser.marked, parser.found), Block("", 0, 0.0, 0)]
    return " ".join(
        b.text
        for a, b, c in zip(around, around[1:], around[2:], strict=False)
        if is_main(tree, (b.place, b.words, b.links, a.words, a.links, c.words, c.links))
    )


def extract_main_text(pages: DataFrame, html: str = "html", tree: Split | float | None = None) -> DataFrame:
    """Replace the column of page sources with ``text``, the main text, and ``n_chars``, its length.

    A null or empty page has an empty text. Columns named ``text`` or ``n_chars``
    are replaced; all others and every row stay as they are.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(len(kept))]
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "text", "n_chars"])

    rows = pages.select(*(f"`{c}`" for c in kept), f"`{html}`")
    schema = rows.drop(html).schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"))

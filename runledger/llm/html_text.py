"""Main text of web pages: dense regions of text among the tags.

The standard library's parser turns a page into blocks as it streams by. Each block has a ratio of
text to tags, zero inside menus, scripts and other furniture, and raised inside ``<article>`` and
``<main>``. The ratios of each region are smoothed with a Gaussian window, and the regions that reach the
page's mean are content, kept whole. A region is an ``<article>`` or ``<main>``, an element with a name
such as "sidebar", or a run of blocks between these.

Elements with such names are furniture too, unless they hold nearly all text of the page, and far denser
text than the rest: then the name is on a wrapper of the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
FURNITURE = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
CONTENT = frozenset(["article", "main"])
#: Words in class, id and role attributes that mean furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Beside these, a word tells how the element is laid out and not what it is, as in "has-sidebar".
STATE_WORDS = frozenset("has no not with without is show hide hidden layout theme template enabled disabled open closed".split())
RAISED = 2.0
#: How many times the text outside, and its density, a named element must have to count as a wrapper.
WRAPPER_TEXT, WRAPPER_DENSITY = 4, 2
WINDOW = np.exp(-0.5 * np.arange(-2, 3) ** 2)


@lru_cache(4096)
def names_furniture(names: str) -> bool:
    """Whether one of some class names means furniture: "comment-list" and "site-footer" do, "has-sidebar" does not."""
    parts = (set(re.split("[_-]+", name)) for name in names.lower().split())
    return any(of & FURNITURE_WORDS and not of & STATE_WORDS for of in parts)


class Place(NamedTuple):
    """Where a block stands: in furniture, in which outermost article, and in which innermost named element."""
    furniture: bool = False
    article: int = 0
    named: int = 0


@dataclass
class Block:
    place: Place
    text: list[str] = field(default_factory=list)
    tags: int = 1


class _Blocks(HTMLParser):
    """Collects a page's blocks. An end tag also closes what was left open inside its element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Place, dict[str, int]]] = []
        self.depths: dict[str, list[int]] = defaultdict(list)  # where elements of each tag are open
        self.blocks = [Block(Place())]
        self.elements = 0

    def _place(self) -> Place:
        return self.open[-1][1] if self.open else Place()

    def _begin(self) -> None:
        last = self.blocks[-1]
        if last.text or last.place != self._place():
            self.blocks.append(Block(self._place()))

    def _push(self, tag: str, place: Place) -> None:
        """Open an element, noting the paragraph and list item that only inline elements part from it."""
        near = self.open[-1][2] if self.open and tag in INLINE else {}
        if tag in ("p", "li"):
            near = {tag: len(self.open)}
        self.depths[tag].append(len(self.open))
        self.open.append((tag, place, near))

    def _close(self, depth: int | None) -> None:
        while depth is not None and len(self.open) > depth:
            self.depths[self.open.pop()[0]].pop()

    def _close_near(self, tag: str) -> None:
        self._close(self.open[-1][2].get(tag) if self.open else None)

    def handle_starttag(self, tag, attrs):
        self.blocks[-1].tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._close_near("p")
            if tag == "li":
                self._close_near("li")
        self.elements += 1
        furniture, article, named = self._place()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        furniture = furniture or tag in FURNITURE or (tag == "header" and not article)
        if tag not in ("html", "body") and names and names_furniture(names):
            named = self.elements
        if tag in CONTENT:
            article = article or self.elements
        self._push(tag, Place(furniture, article, named))
        if tag not in INLINE or self._place() != self.blocks[-1].place:
            self._begin()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.blocks[-1].tags += 1
        self._close(self.depths[tag][-1] if self.depths[tag] else None)
        if tag not in INLINE or self._place() != self.blocks[-1].place:
            self._begin()

    def handle_data(self, data):
        self.blocks[-1].text.append(data)


def _regions(places: list[Place]) -> dict[tuple[int, int, int], list[int]]:
    """The blocks of each region, under its named element, its article and the start of its run."""
    regions, start = {}, 0
    for i, (furniture, article, named) in enumerate(places):
        if furniture or article or named:
            start = i
        if not furniture:
            key = (named, 0, 0) if named else (0, article, 0) if article else (0, 0, start)
            regions.setdefault(key, []).append(i)
    return regions


def main_text(html: str | None) -> str:
    """The page's main text, a line per block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    lines = [(" ".join("".join(b.text).split()), b) for b in parser.blocks]
    lines = [(text, b) for text, b in lines if text]
    ratio = np.array([len(text) / b.tags * (RAISED if b.place.article else 1) for text, b in lines])
    regions = _regions([b.place for _, b in lines])
    smooth = {key: np.convolve(ratio[own], WINDOW / WINDOW.sum())[2:-2] for key, own in regions.items()}
    sizes = {key: sum(len(lines[i][0]) for i in own) for key, own in regions.items()}
    judged = [key for key in regions if not key[0]]
    size, density = sum(sizes[key] for key in judged), max((smooth[key].max() for key in judged), default=0)
    for key in sorted((key for key in regions if key[0]), key=sizes.get, reverse=True):
        if sizes[key] <= WRAPPER_TEXT * size or smooth[key].max() <= WRAPPER_DENSITY * density:
            break
        judged.append(key)
        size, density = size + sizes[key], smooth[key].max()
    mean = sum(smooth[key].sum() for key in judged) / max(len(lines), 1)
    kept = sorted(i for key in judged if smooth[key].max() >= mean for i in regions[key])
    return "\n".join(lines[i][0] for i in kept)


def extracted(html: Column) -> Column:
    """The main text of a column of pages; never null."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())
    return extract(html.cast("string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

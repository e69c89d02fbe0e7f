"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text at its block-level tags. Each block has a cost
for being called content and one for being called boilerplate, from its tags,
names, links and length. Blocks that stand beside each other, or under the same
element, pay a price if their labels differ. The labelling with the least total
cost is a minimum cut between two terminals, found by maximum flow.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
UNSEEN = ["script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title"]
#: Controls hold no blocks of text, so one that isn't closed ends where such a block begins.
CONTROLS = ["select", "button"]
CONTROL_ENDS = ["p", "h[1-6]", "article", "main", "section", "ul", "ol", "table"]
#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that enclose no text. A head is one: what may stand in it is unseen by itself, and anything else ends it, with or without </head>.
VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
#: What an element says for (above 0) or against its text being content.
TAG_SCORE = {"article": 5.0, "main": 4.0, "nav": -9.0, "footer": -9.0, "header": -7.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0}
#: Words in class, id or role that mark boilerplate, and those that mark content.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus footer form header masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that tell what a text is. The others may also tell how an article is laid out, as in
#: "post-share" or "modal-open-wrapper", and then say nothing against an <article> or <main> with or inside such a name.
TEXT_NAMES = set(
    "ad ads advert adverts advertisement advertising comment comments disqus promo promoted promotion related replies reply respond sponsor sponsored".split()
)
CONTENT_NAMES = set("article body content entry main post story text".split())
NAME_SCORE = {True: -9.0, False: 2.0}
#: Price of different labels for neighbours under the same element; it falls with their distance in the page's tree.
NEIGHBOUR_PRICE = 1.5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?![\w:-])(?>[^\"'>]+|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # closed in its own tag, so nothing is inside
    rf"|<(?P<unseen>{'|'.join(UNSEEN)})(?![\w:-])[^>]*+>?.*?(?:</(?P=unseen)\s*+>|\Z)"
    rf"|<(?P<control>{'|'.join(CONTROLS)})(?![\w:-])[^>]*+>?.*?(?:</(?P=control)\s*+>|(?=<(?:{'|'.join(CONTROL_ENDS)})(?![\w:-]))|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*+)(?P<attributes>(?>[^\"'>]+|\"[^\"]*\"|'[^']*')*+)[^>]*+>?"
    r"|<[!?][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)


class Element(NamedTuple):
    """An open element, with what is known of all around it."""

    tag: str
    score: float
    #: The part of the score that comes from names of layout.
    layout: float
    links: int
    #: The innermost block-level element: its number, its parent's, and its depth among such elements.
    number: int
    parent: int
    depth: int


class Block(NamedTuple):
    """Text between two block-level tags: the score of what encloses it, how much of it
    is links, the element above its own, and the steps in the page's tree from the block before."""

    text: str
    score: float
    linked: int
    parent: int
    distance: int


def _element_score(tag: str, attributes: str) -> tuple[float, float]:
    """(score of an element, the part of it that comes from names of layout)."""
    score, layout = TAG_SCORE.get(tag, 0.0), 0.0
    if attributes and tag not in ("html", "body"):
        for found in _NAMES.findall(attributes):
            names = "".join(found).lower()
            words = set(re.split(r"[^a-z]+", names))
            if words & BOILERPLATE_NAMES:
                score += NAME_SCORE[True]
                if not words & TEXT_NAMES and not set(names.split()) & BOILERPLATE_NAMES:
                    layout += NAME_SCORE[True]
            elif words & CONTENT_NAMES:
                score += NAME_SCORE[False]
        if _HIDDEN.search(attributes):
            score -= 9.0
    return score, layout


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order. Unclosed, stray and cut-off tags are allowed."""
    blocks: list[Block] = []
    stack = [Element("", 0.0, 0.0, 0, 0, -1, 0)]
    pieces: list[str] = []
    number = linked = at = 0
    last = top = 0  # depth of the last block, and the least depth since

    def close() -> None:
        nonlocal linked, last, top
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            own = stack[-1]
            blocks.append(Block(text, own.score, min(linked, len(text)), own.parent, last + own.depth - 2 * top))
            last = top = own.depth
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if stack[-1].links else 0

    def leave(place: int) -> None:
        nonlocal top
        del stack[place:]
        top = min(top, stack[-1].depth)

    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        if found["end"]:
            place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if place and (tag not in INLINE or stack[place].number == stack[-1].number):
                leave(place)
        elif tag not in VOID and not found["attributes"].endswith("/"):
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):  # these end an open one of their kind
                place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag not in INLINE), 0)
                if place and stack[place].tag == tag:
                    leave(place)
            around = stack[-1]
            score, layout = (a + b for a, b in zip((around.score, around.layout), _element_score(tag, found["attributes"])))
            if tag in ("article", "main"):
                score, layout = score - layout, 0.0
            links = around.links + (tag == "a")
            if tag in INLINE:
                stack.append(around._replace(tag=tag, score=score, layout=layout, links=links))
            else:
                number += 1
                stack.append(Element(tag, score, layout, links, number, around.number, around.depth + 1))
    add(page[at:])
    close()
    return blocks


def content_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the cheapest labelling. A node with score x costs
    ln(1 + e^-x) as content and ln(1 + e^x) as boilerplate, that is, x more; an
    edge (a, b, price) costs its price if the labels of a and b differ."""
    # What both labels of a node cost flows straight through it; |x| is left on one side.
    supply = [max(x, 0.0) for x in scores]
    demand = [max(-x, 0.0) for x in scores]
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, price in edges:
        room[a][b] = room[a].get(b, 0.0) + price
        room[b][a] = room[b].get(a, 0.0) + price
    content = [False] * len(scores)
    for start in range(len(scores)):
        while supply[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue:
                node = queue.popleft()
                if demand[node] > 1e-9:
                    end = node
                    break
                for other, free in room[node].items():
                    if free > 1e-9 and other not in came and not content[other]:
                        came[other] = node
                        queue.append(other)
            if end is None:  # nothing can flow out of these nodes any more, so later searches pass them by
                for node in came:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(supply[start], demand[end], *(room[a][b] for b, a in zip(path, path[1:])))
            supply[start] -= flow
            demand[end] -= flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by single spaces; '' if there are none."""
    blocks = page_blocks(page or "")
    scores, edges, last_under = [], [], {}
    for k, block in enumerate(blocks):
        length = len(block.text)
        scores.append(1.0 + block.score + min(math.log2(1 + length / 40), 3.0) - 6.0 * block.linked / length)
        if k:
            edges.append((k - 1, k, NEIGHBOUR_PRICE / (1 + block.distance)))
        if last_under.get(block.parent, k - 1) != k - 1:
            edges.append((last_under[block.parent], k, NEIGHBOUR_PRICE / 2))
        last_under[block.parent] = k
    return " ".join(b.text for b, content in zip(blocks, content_cut(scores, edges)) if content)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield pa.record_batch(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, the main text and its
    length in code points. A null page is an empty one, with an empty text. Every
    row stands alone, so ids may repeat or be null; other columns are ignored."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))

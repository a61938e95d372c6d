"""The main text of web pages by minimum-cut labelling of their blocks.

A page is read into blocks of text.  A classifier gives each block the cost of
calling it content and the cost of calling it boilerplate; these are the
capacities to the two terminals of a flow network.  Neighbouring blocks, and
consecutive blocks of one parent element, are joined by smoothness edges, which
cost something when their labels differ.  The minimum cut is the cheapest
labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from atelier.session import ship_package
from atelier.sources.tables import read_table

#: Elements whose text is never shown as part of the page.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "button", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Elements that end where another of their kind or their parent's next block begins.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words of class, id and role attributes that name page furniture.
FURNITURE = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
             "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "login", "menu", "modal",
             "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies",
             "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Furniture whatever it holds: readers' comments and links to other articles often come as articles of their own.
ASIDE_NAMES = {"comment", "comments", "discussion", "disqus", "related", "replies"}
#: Names with one of these tell a state or a layout, such as `has-sidebar`, not what the element is.
STATES = {"active", "closed", "disabled", "enabled", "has", "is", "no", "open", "with", "without"}
#: These name furniture only outside the article, which has a header of its own.
HEADERS = {"header", "masthead"}

#: Costs of the classifier.
IN_FURNITURE = 20.0
OUTSIDE_MAIN = 8.0
IN_MAIN = 6.0
NO_MAIN = 1.5
LINKED_TEXT = 3.0
PER_WORD, MOST_FOR_WORDS = 0.1, 4.0
HEADING = 1.0
NEXT_BLOCK, SAME_PARENT = 0.5, 0.5


@dataclass
class Block:
    text: str
    linked: float
    parent: int
    furniture: bool
    named: bool  # furniture by class or id alone
    main: bool
    heading: bool


class _Blocks(HTMLParser):
    """Collects the blocks of a page; tolerates unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool, bool, bool, bool]] = [("", 0, False, False, False, False)]
        self.parts: list[str] = []
        self.linked = self.links = self.count = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, _, furniture, named, main, _ = next(x for x in reversed(self.open) if x[0] not in INLINE)
            parent = next((x[1] for x in reversed(self.open) if x[0] not in INLINE and x[0] not in UNCLOSED), 0)
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), parent, furniture, named, main, bool(re.fullmatch("h[1-6]", tag))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            while self.open[-1][0] in INLINE or self.open[-1][0] == "p" or (tag in UNCLOSED and self.open[-1][0] == tag):
                self.open.pop()
            self.links = 0
        elif tag == "a":
            self.links += 1
        _, _, furniture, named, main, silent = self.open[-1]
        main = main or tag in MAIN
        names: set[str] = set()
        for name in " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split():
            words = set(re.split(r"[^a-z]+", name))
            names |= set() if words & STATES else words
        self.count += 1
        if tag not in ("html", "body"):
            furniture = furniture or tag in ASIDE or bool(names & ASIDE_NAMES) or any(key == "hidden" for key, _ in attrs) or tag in HEADERS and not main
            named = named or bool(names & FURNITURE) or not main and bool(names & HEADERS)
        self.open.append((tag, self.count, furniture, named, main, silent or tag in SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if at and (tag not in INLINE or all(x[0] in INLINE for x in self.open[at:])):
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][5]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in order; a tag that the page's end cuts off is ignored."""
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and re.match(r"<[a-zA-Z/!?]", html[last:last + 2]):
        html = html[:last]
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def label_costs(blocks: list[Block]) -> list[tuple[float, float]]:
    """For each block, the cost of calling it content and that of calling it boilerplate.

    A name on a wrapper never outweighs the only article inside it.  Where a page
    marks no article, its blocks are content unless links or markup speak against them.
    """
    plain = any(block.main and not block.furniture and not block.named for block in blocks)
    has_main = plain or any(block.main and not block.furniture for block in blocks)
    costs = []
    for block in blocks:
        furniture = block.furniture or block.named and (plain or not block.main)
        own = 1 - block.linked
        words = min(MOST_FOR_WORDS, PER_WORD * (block.text.count(" ") + 1)) * own + (0 if has_main else NO_MAIN * own)
        content = LINKED_TEXT * block.linked + IN_FURNITURE * furniture + OUTSIDE_MAIN * (has_main and not block.main)
        costs.append((content, words + IN_MAIN * block.main + HEADING * block.heading))
    return costs


def smoothness(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """The cost of different labels for each pair of near blocks."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_BLOCK
        if block.parent in last:
            pair = (last[block.parent], i)
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last[block.parent] = i
    return edges


def minimum_cut(costs: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node is content in the cheapest labelling; boilerplate where both cost the same.

    Nodes whose own costs outweigh all their edges are labelled at once, and
    their edges become costs of the neighbours; augmenting paths settle the rest.
    """
    pull = [boilerplate - content for content, boilerplate in costs]
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = weight
    label: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(pull[i]) > sum(near[i].values()):
            label[i] = pull[i] > 0
            for j, weight in near[i].items():
                pull[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i in range(len(costs)) if label[i] is None]
    while True:  # the nodes that the source still reaches, with the edge by which it does
        came: dict[int, int] = {i: -1 for i in rest if pull[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
                    if pull[j] < -1e-9:
                        end = j
                        break
        if end is None:
            return [i in came if found is None else found for i, found in enumerate(label)]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(pull[path[-1]], -pull[end], *(near[a][b] for b, a in zip(path, path[1:], strict=False)))
        pull[path[-1]] -= flow
        pull[end] += flow
        for b, a in zip(path, path[1:], strict=False):
            near[a][b] -= flow
            near[b][a] += flow


def main_text(html: str | None) -> str:
    """The content blocks of a page, two line breaks apart."""
    blocks = page_blocks(html)
    return "\n\n".join(block.text for block, content in zip(blocks, minimum_cut(label_costs(blocks), smoothness(blocks)), strict=True) if content)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` with text, the main text of the column html, and n_chars, its length in code points.

    Null, empty and textless pages give an empty text.  Columns of these two
    names are replaced.
    """
    ship_package(pages.sparkSession)
    return pages.withColumn("text", _main_text("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")

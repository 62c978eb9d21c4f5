"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  A small classifier gives each block a cost for being called content and
one for being called boilerplate; these are the capacities to the two terminals of a graph.  Neighbouring
blocks, and blocks that share a parent element, are joined by smoothness edges.  The minimum cut is
the cheapest labelling of the whole page, so a doubtful block follows the blocks around it.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.common import read_table

#: Elements whose content is never text of the page.
SKIPPED = frozenset("script style template noscript head title textarea select iframe object svg math canvas".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; every other tag ends a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong
sub sup time tt u var wbr td th
""".split())
#: Elements that hold menus, headers, footers, side remarks and forms.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset".split())
CONTENT_TAGS = frozenset(["article", "main"])
#: Words in class, id or role that name what an element is for.
BOILERPLATE_NAMES = frozenset("""
ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo cookie cookies consent
disclaimer footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion
related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
""".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
#: Names above that are also plain topics: a section of an article may be about them.
TOPICS = frozenset("""
advertising consent cookie cookies disclaimer discussion footer form header login menu navigation notice pagination promotion
related search share sharing social subscription
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Classifier costs: a named region outweighs everything that neighbours can say, other signs do not.
REGION = 10.0
#: Inside an article a topic as part of a longer name is only a sign.
TOPIC_PART = 1.3
PRIOR = 0.6
LONG_TEXT = 1.2
LINKS = 2.5
#: Smoothness between neighbours in page order, and between blocks of one parent.
ADJACENT = 0.4
SAME_PARENT = 0.6

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?]", re.S)
#: Attributes up to the end of their tag.  A quote opens a value only after an equals sign, as browsers read it.
_ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+")
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_NAME = re.compile(r"[a-z]+")
#: The start of the heading that an element begins with, perhaps inside other elements.
_TITLE = re.compile(r"(?:\s+|<(?!/|h[1-6]\b)[a-z][^<>]*>){0,16}+<h[1-6]\b[^<>]*>", re.I)
#: What a form holds only if it is wrapped around the page.
_LANDMARK = r"<(?:article|main|h1)\b"
_TAG = re.compile(r"<[^>]*>")


@dataclass
class Element:
    """An open element and what it says about the text inside it."""

    tag: str
    number: int
    region: int = 0
    in_comments: bool = False
    in_article: bool = False
    doubt: float = 0.0


@dataclass
class Block:
    """A piece of text between block-level tags."""

    parent: int
    region: int
    doubt: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Page:
    """The text of a page, with searches that pass over it once however often they are asked."""

    def __init__(self, html: str):
        self.html = html
        self._next: dict[str, tuple[int, int, int]] = {}
        end = len(html)
        while end and (html[end - 1].isspace() or html[end - 1] == ">"):
            end = html.rfind("<", 0, end - 1) if html[end - 1] == ">" else end - 1
            if end < 0:
                end = len(html)
                break
        #: Nothing but tags and space follows this place.
        self.last_text = end

    def find(self, pattern: str, at: int) -> tuple[int, int]:
        """Start and end of the first match from ``at`` on, or the end of the page twice; ``at`` never goes back by much."""
        asked, start, end = self._next.get(pattern, (0, -1, -1))
        if not asked <= at <= start:
            match = re.compile(pattern, re.I).search(self.html, at)
            start, end = match.span() if match else (len(self.html), len(self.html))
            self._next[pattern] = (at, start, end)
        return start, end

    def title(self, at: int) -> str:
        """The heading that an element opened before ``at`` begins with."""
        start = _TITLE.match(self.html, at)
        return self.html[start.end():self.find(r"</?h[1-6]\b", start.end())[0]] if start else ""

    def is_wrapped_by_form(self, at: int, first: bool) -> bool:
        """Does a form that opens before ``at`` hold the page, and not fields to fill in?  ``first``: no text stands before it."""
        end = self.find(r"</form\s*>", at)[0]
        return self.find(_LANDMARK, at)[0] < end or first and end >= self.last_text


def _doubt(names: list[str], title: set[str]) -> float:
    """What the names of an element inside an article cost its text; topics that its own heading repeats cost nothing."""
    doubt = 0.0
    for name in names:
        parts = set(_NAME.findall(name))
        unexplained = parts & (BOILERPLATE_NAMES | COMMENT_NAMES) - (TOPICS & title)
        if unexplained - TOPICS or unexplained and parts <= BOILERPLATE_NAMES | COMMENT_NAMES:
            return REGION
        doubt = max(doubt, TOPIC_PART if unexplained else 0.0)
    return doubt


def _element(tag: str, number: int, attributes: str, outer: Element, page: Page, at: int, first: bool) -> Element:
    """An element that opens before ``at``, and whether it is content (1), boilerplate (-1) or as its parent."""
    found = _ATTRIBUTE.findall(attributes) if attributes and tag not in ("html", "body") else []
    if tag in HEADINGS:
        # A heading's id is the address of its own words.
        found = [(attribute, value) for attribute, value in found if attribute.lower() != "id"]
    values = [name for _, value in found for name in value.lower().strip("\"'").split()]
    names = {part for name in values for part in _NAME.findall(name)}
    kind = "div" if tag == "form" and page.is_wrapped_by_form(at, first) else tag
    if outer.in_article and not outer.in_comments and outer.region >= 0 and kind not in BOILERPLATE_TAGS:
        title = set(_NAME.findall(unescape(_TAG.sub(" ", page.title(at))).lower())) if names & TOPICS else set()
        doubt = max(outer.doubt, _doubt(values, title))
        # A section named after its topic is judged by its text and links.
        region = 0 if doubt or names & TOPICS else outer.region
        return Element(tag, number, region, in_article=True, doubt=doubt)
    region, in_comments = _region(kind, names, outer)
    return Element(tag, number, region, in_comments, outer.in_article or kind in CONTENT_TAGS and region > 0)


def _region(tag: str, names: set[str], outer: Element) -> tuple[int, bool]:
    """Whether an element is content (1), boilerplate (-1) or as its parent, and whether readers' comments are inside."""
    if outer.in_comments or names & COMMENT_NAMES:
        return -1, True
    if tag in BOILERPLATE_TAGS:
        return -1, False
    if tag in CONTENT_TAGS:
        return 1, False
    if names & CONTENT_NAMES:
        # "content sidebar" wraps the article as often as it is the side bar: leave it to the blocks inside.
        return (outer.region if names & BOILERPLATE_NAMES else max(outer.region, 1) if outer.region >= 0 else -1), False
    return (-1 if names & BOILERPLATE_NAMES else outer.region), False


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; broken and unclosed markup is read as far as it makes sense."""
    found: list[Block] = []
    stack = [Element("", 0)]
    page, opened = Page(html), Counter()
    counter, current, links, at = 0, None, 0, 0

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text.strip():
                return
            current = Block(stack[-1].number, stack[-1].region, stack[-1].doubt)
            found.append(current)
        text = unescape(text)
        current.parts.append(text)
        if links:
            current.linked += len(text.strip())

    while at < len(html):
        token = _TOKEN.search(html, at)
        end = token.end() if token else len(html)
        if token and not token.group().startswith("<!--"):
            end = _ATTRIBUTES.match(html, end).end() if token.group(2) else end
            if html[end:end + 1] != ">":
                # Quotes that do not match up: the tag ends at the next bracket.
                end = page.find(">", token.end())[0]
            end += 1
        if token is None or end > len(html):
            add(html[at:])
            break
        if token.start() > at:
            add(html[at:token.start()])
        at, attributes = end, html[token.end():end - 1]
        tag = (token.group(2) or "").lower()
        if not tag:
            continue
        closing = bool(token.group(1))
        if tag in SKIPPED:
            if not closing:
                start, end = page.find(rf"</{re.escape(tag)}\s*>", at)
                # An element that is never closed hides only its own tag, not the rest of the page.
                at = end if start < end else at
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag in ("br", "td", "th") and current is not None:
                current.parts.append(" ")
            if tag not in ("span", "label"):
                continue
        else:
            current = None
        if tag in VOID:
            continue
        if closing:
            while opened[tag]:
                last = stack.pop().tag
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if tag == "p" and stack[-1].tag == "p" or tag == "li" and stack[-1].tag == "li":
            opened[stack.pop().tag] -= 1
        counter += 1
        opened[tag] += 1
        stack.append(_element(tag, counter, attributes, stack[-1], page, at, not found))
    return [block for block in found if block.text]


def costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and what it costs to call it content."""
    text = block.text
    content = PRIOR + (LONG_TEXT if len(text.split()) >= 10 else 0.0)
    boilerplate = block.doubt + LINKS * min(1.0, block.linked / max(1, len(text)))
    return content + REGION * (block.region > 0), boilerplate + REGION * (block.region < 0)


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut, by maximum flow over shortest paths.

    ``source`` and ``sink`` are the capacities of each node's terminal edges; ``edges`` are undirected.
    """
    n = len(source)
    # Flow straight through a node never helps to separate nodes, so only the difference stays.
    supply = [max(0.0, a - b) for a, b in zip(source, sink)]
    demand = [max(0.0, b - a) for a, b in zip(source, sink)]
    links: list[list[int]] = [[] for _ in range(n)]
    ends, room = [], []
    for a, b, capacity in edges:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends += [b, a]
        room += [capacity, capacity]
    tiny = 1e-9
    while True:
        level = [0 if s > tiny else -1 for s in supply]
        queue = deque(i for i in range(n) if level[i] == 0)
        reached = False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > tiny
            for link in links[node]:
                if room[link] > tiny and level[ends[link]] < 0:
                    level[ends[link]] = level[node] + 1
                    queue.append(ends[link])
        if not reached:
            return [step >= 0 for step in level]
        tried = [0] * n
        for start in range(n):
            while supply[start] > tiny:
                path, node = [], start
                while demand[node] <= tiny:
                    while tried[node] < len(links[node]):
                        link = links[node][tried[node]]
                        if room[link] > tiny and level[ends[link]] == level[node] + 1:
                            break
                        tried[node] += 1
                    else:
                        if not path:
                            break
                        node = ends[path.pop() ^ 1]
                        tried[node] += 1
                        continue
                    path.append(link)
                    node = ends[link]
                if demand[node] <= tiny:
                    break
                flow = min([supply[start], demand[node], *(room[link] for link in path)])
                supply[start] -= flow
                demand[node] -= flow
                for link in path:
                    room[link] -= flow
                    room[link ^ 1] += flow


def main_text(html: str | None) -> str:
    """The page's content blocks in order, with an empty line between them; null and empty pages give an empty text."""
    page = blocks(html or "")
    if not page:
        return ""
    edges, last_of_parent = [], {}
    for i, block in enumerate(page):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.parent in last_of_parent:
            edges.append((last_of_parent[block.parent], i, SAME_PARENT))
        last_of_parent[block.parent] = i
    terminals = [costs(block) for block in page]
    is_content = minimum_cut([c for c, _ in terminals], [b for _, b in terminals], edges)
    return "\n\n".join(block.text for block, keep in zip(page, is_content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The pages with their main text in a new column ``text``, which replaces one of that name."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", extracted(F.col("html").cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address, main text and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

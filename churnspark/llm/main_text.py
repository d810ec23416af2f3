"""Main text of web pages by composite text density.

A page becomes a tree of its block elements. Every node has a density, its
characters per tag, lowered by the share of link text, and a sum of its
children's densities. The subtree with the largest sum is the content; the
smallest density on the way from it up to the body is the threshold for
taking what stands beside that way too. Headings and short texts next to the
content are taken whatever their density.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split())
#: Elements whose content is never part of an article.
DROPPED = frozenset(
    "aside button datalist dialog footer head iframe menu nav noscript object script select style svg template"
    " textarea title".split())
CONTENT = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the key ends an open element of the value in the same parent.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
#: Beginnings of class names, ids and roles of what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:ad|ads|adsense|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer"
    r"|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*"
    r"|recommended|related|respond|share|sharing|sidebar|site-header|social|sponsor\w*|subscribe|widget)(?:[-_].*)?",
    re.IGNORECASE)


class Node:
    """An element with its texts and elements in page order."""

    __slots__ = ("tag", "parent", "items", "dropped", "tags", "links", "chars", "link_chars", "density", "total")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.items, self.dropped = tag, parent, [], dropped
        self.tags = self.links = self.chars = self.link_chars = 0
        self.density = self.total = 0.0


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.at.items.append(" ")
        if tag == "a":
            self.in_link = True
            self.at.links += 1
        if tag not in BLOCKS and tag not in DROPPED:
            self.at.tags += 1
            return
        if tag in BLOCKS and self.at.tag == "p":
            self.at = self.at.parent
        if self.at.tag in ENDS.get(tag, ()):
            self.at = self.at.parent
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
        inside = self.at
        while inside and inside.tag not in CONTENT:
            inside = inside.parent
        surrounding = tag not in CONTENT and tag not in ("html", "body") and (
            tag in DROPPED or tag == "header" and not inside or any(map(SURROUNDINGS.fullmatch, names)))
        comment = tag == "article" and any(re.match("comment", n, re.IGNORECASE) for n in names)
        node = Node(tag, self.at, self.at.dropped or surrounding or comment)
        self.at.items.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a" or tag not in VOID and tag in BLOCKS | DROPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag not in BLOCKS and tag not in DROPPED:
            return
        node = self.at
        while node and node.tag != tag:
            node = node.parent
        if node and node.parent:
            self.at, self.in_link = node.parent, False

    def handle_data(self, data):
        if not self.at.dropped:
            self.at.items.append(data)
            n = len("".join(data.split()))
            self.at.chars += n
            self.at.link_chars += n * self.in_link


def _nodes(root: Node) -> list[Node]:
    """Kept nodes, parents before children."""
    found, left = [], [root]
    while left:
        node = left.pop()
        found.append(node)
        left.extend(x for x in reversed(node.items) if isinstance(x, Node) and not x.dropped)
    return found


def _weigh(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        if node.parent:
            up = node.parent
            up.tags += node.tags + 1
            up.links += node.links
            up.chars += node.chars
            up.link_chars += node.link_chars
    page = nodes[0]
    page_links = page.link_chars / max(page.chars, 1)
    for node in reversed(nodes):
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.links, 1)
        if c:
            base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + page_links * c + math.e)
            node.density = c / t * max(math.log(max(c / lc * t / lt, 1)) / math.log(base + 1), 0)
        below = [x.density for x in node.items if isinstance(x, Node) and not x.dropped]
        node.total = sum(below) if below else node.density


def _drop_small_forms(nodes: list[Node]) -> None:
    """Drop forms with less than half of the page's text and no article in them."""
    chars, marked = {x: x.chars for x in nodes}, {x: x.tag in CONTENT for x in nodes}
    for node in reversed(nodes):
        if node.parent:
            chars[node.parent] += chars[node]
            marked[node.parent] |= marked[node]
    for node in nodes:
        if node.tag == "form" and not marked[node] and 2 * chars[node] < chars[nodes[0]]:
            node.dropped = True


def _beside(node: Node, threshold: float, hinted: bool) -> set[int]:
    """Places of ``node`` and of what belongs to it among its parent's items.

    ``hinted`` says that the page marks its content and the parent is outside
    of it: then only headings next to it and other marked elements belong.
    """
    items = node.parent.items
    few_links = lambda x: 2 * x.link_chars <= x.chars
    at = next(i for i, x in enumerate(items) if x is node)
    taken = {at} | {i for i, x in enumerate(items) if isinstance(x, Node) and not x.dropped and (
        x.tag in CONTENT and few_links(x) or not hinted and x.density >= threshold > 0)}
    for start in sorted(taken):
        for step in (-1, 1):
            i = start + step
            while 0 <= i < len(items) and i not in taken:
                x = items[i]
                if isinstance(x, Node) and (x.dropped or not few_links(x) or hinted and x.tag not in HEADINGS):
                    break
                if isinstance(x, str) and x.strip() and (hinted or node.parent.links):
                    break
                taken.add(i)
                i += step
    return taken


def _content(nodes: list[Node]) -> Node:
    """The content as an element of its own."""
    marked, within = [], {}
    for node in nodes:
        within[node] = node.tag in CONTENT or within.get(node.parent, False)
        if within[node] and node.chars:
            marked.append(node)
    best = max(reversed(marked or nodes), key=lambda n: n.total)
    threshold, node = best.density, best.parent
    while node:
        threshold, node = min(threshold, node.density), node.parent
    node = best
    while marked and node.tag not in CONTENT:
        node = node.parent
    kept = node
    while node.parent:
        up = Node(node.parent.tag, None, False)
        taken = _beside(node, threshold, bool(marked) and not within[node.parent])
        up.items = [kept if x is node else x for i, x in enumerate(node.parent.items) if i in taken]
        node, kept = node.parent, up
    return kept


def _blocks(node: Node) -> Iterator[str]:
    left, text = [node], []
    while left:
        item = left.pop()
        if isinstance(item, Node):
            yield "".join(text)
            text = []
            if not item.dropped:
                left.extend([None, *reversed(item.items)])
        elif item is None:
            yield "".join(text)
            text = []
        else:
            text.append(item)
    yield "".join(text)


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, character references
    decoded, white space runs as one space; empty if there is none.

    Broken markup is read as far as it goes, and null is an empty page.
    Articles side by side are read as one.
    """
    if not html:
        return ""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    _drop_small_forms(_nodes(parser.root))
    nodes = _nodes(parser.root)
    _weigh(nodes)
    lines = (" ".join(block.split()) for block in _blocks(_content(nodes)))
    return "\n".join(line for line in lines if line)


def main_text_column(html: Column) -> Column:
    """``main_text`` of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)

"""Main text of web pages by a tree-structured model of their elements.

Each block element of a page is a node with a hidden state, article or not. What
a node shows (tag, words of its class and id, amount of text, share of linked
text) depends on its state, and its state on its parent's. Messages passed from
the leaves to the root and back give the exact probability of each node's
state, so an advert inside an article and a plain paragraph are both judged in
context. All probabilities are counted from labelled pages.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.labelled_pages import LABEL, labelled_pages
from staffbook.llm.shared import whole_text

# Elements that format text within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head iframe math noscript object script select style svg template textarea title".split())
# Elements whose start ends an open element of the same group; a paragraph ends at any block.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main aside nav body".split())
NAME_PART = re.compile(r"[a-z]+")
# Elements whose start or end ends a hidden element that lacks its end tag.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
# Elements that hold text only, no other elements.
RAW = frozenset("script style textarea title".split())
# A tag that is written as it should be; anything else that looks like one ends before the next angle bracket.
TAG = re.compile(r"""<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""")
BROKEN_TAG = re.compile(r"<(/?)([A-Za-z][^\s/<>]*+)([^<>]*+)>?")
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'<>]++)""")
SHOWN_ATTRIBUTES = ("class", "id", "role")


def tags(html: str) -> Iterator[tuple[str, str, str]]:
    """The text and tags of a page in order: (kind, name or text, attributes), kind being text, start or end.

    Reads each character a few times at most, whatever is missing or broken. Comments, declarations and
    the content of elements that hold text only are left out.
    """
    at, size, last_comment, unclosed = 0, len(html), html.rfind("-->"), set()
    while at < size:
        sign = html.find("<", at)
        if sign < 0:
            sign = size
        if sign > at:
            yield "text", html[at:sign], ""
        if sign == size:
            return
        tag = TAG.match(html, sign) or BROKEN_TAG.match(html, sign)
        if tag:
            at, name = tag.end(), tag[2].lower()
            yield "end" if tag[1] else "start", name, tag[3]
            if name in RAW and not tag[1] and name not in unclosed:
                close = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                if close:
                    at = close.start()
                else:
                    unclosed.add(name)
        elif html.startswith("<!--", sign) and sign < last_comment:
            at = html.find("-->", sign) + 3
        elif html[sign + 1 : sign + 2] in ("!", "?", "/"):
            end = re.compile("[<>]").search(html, sign + 1)
            at = end.end() - (end[0] == "<") if end else size
        else:
            yield "text", "<", ""
            at = sign + 1


class Node:
    """A block element: its parent's number, what it shows, and its label if the page has labels."""

    __slots__ = ("label", "linked", "names", "parent", "tag", "text")

    def __init__(self, tag: str, parent: int, names: tuple[str, ...], label: int):
        self.tag, self.parent, self.names, self.label = tag, parent, names, label
        self.text = self.linked = 0

    def shows(self) -> list[tuple[str, str]]:
        size = str(min(int(self.text / 5 + 1).bit_length(), 8)) if self.text else "none"
        links = "none" if not self.linked else "some" if 2 * self.linked < self.text else "most"
        return [("tag", self.tag), ("size", size), ("links", links), *(("name", n) for n in self.names)]


class PageParser:
    """Nodes of a page in page order, and its blocks of text as (node, text)."""

    def __init__(self) -> None:
        self.nodes = [Node("root", -1, (), 0)]
        self.open, self.links = [0], 0
        # Where elements of each name stand among the open ones.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def read(self, html: str) -> None:
        """Take in a page. Hidden elements are skipped whole; one without its end tag ends at the next block element."""
        parts = list(tags(html))
        ends, waiting = {}, defaultdict(list)
        for k, (kind, name, _) in enumerate(parts):
            if name in HIDDEN and kind != "text":
                if kind == "start":
                    waiting[name].append(k)
                elif waiting[name]:
                    ends[waiting[name].pop()] = k
        k, hidden = 0, False
        while k < len(parts):
            kind, name, more = parts[k]
            if kind == "text":
                if not hidden:
                    self.text(unescape(name))
            elif name in HIDDEN:
                if k in ends:
                    k = ends[k]
                elif kind == "start":
                    hidden = True
            else:
                hidden = hidden and name not in BLOCKS
                if not hidden:
                    self.start(name, more) if kind == "start" else self.end(name)
            k += 1
        self.end_block()

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.open[-1], text))
            self.parts = []

    def leave(self, depth: int) -> None:
        self.end_block()
        while len(self.open) > depth:
            self.places[self.nodes[self.open.pop()].tag].pop()
        self.links = 0

    def start(self, tag: str, more: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        # Paragraphs and siblings end here, up to the nearest element that may hold others of their kind.
        scope = max((self.places[s][-1] for s in SCOPES if self.places[s]), default=0)
        ending = [row[k] for name in {"p", *SIBLINGS.get(tag, ())} if (k := bisect_right(row := self.places[name], scope)) < len(row)]
        if ending:
            self.leave(min(ending))
        if tag in VOID:
            return
        parent = self.open[-1]
        given = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(more)}
        names = NAME_PART.findall(" ".join(given.get(k, "") for k in SHOWN_ATTRIBUTES).lower())
        label = {"main": 1, "other": 0}.get(given.get(LABEL), self.nodes[parent].label)
        self.places[tag].append(len(self.open))
        self.nodes.append(Node(tag, parent, tuple(dict.fromkeys(names)), label))
        self.open.append(len(self.nodes) - 1)
        self.links = 0

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif self.places[tag]:
            self.leave(self.places[tag][-1])

    def text(self, data: str) -> None:
        self.parts.append(data)
        node, size = self.nodes[self.open[-1]], len(data.strip())
        node.text += size
        node.linked += size if self.links else 0


def parse(html: str) -> PageParser:
    """Parse a page as far as it goes; missing end tags close at the end."""
    parser = PageParser()
    parser.read(html)
    return parser


class PageModel(NamedTuple):
    """Log-odds of what nodes show, and the chance of a child of each state to be article."""

    shows: dict[tuple[str, str], float]
    unseen: dict[str, float]
    child: tuple[float, float]


def train(pages: Iterable[str], prior: float = 0.5) -> PageModel:
    """Count a model from pages whose elements carry labels (see labelled_pages)."""
    seen, kinds = (Counter(), Counter()), (Counter(), Counter())
    states, links = [0, 0], [[prior, prior], [prior, prior]]
    for page in pages:
        nodes = parse(page).nodes
        for node in nodes[1:]:
            states[node.label] += 1
            links[nodes[node.parent].label][node.label] += 1
            for trait in node.shows():
                seen[node.label][trait] += 1
                kinds[node.label][trait[0]] += 1
    every = set(seen[0]) | set(seen[1])
    spread = Counter(kind for kind, _ in every)
    chance = lambda y, kind, n: (n + prior) / (kinds[y][kind] + prior * (spread[kind] + 1))
    shows = {t: math.log(chance(1, t[0], seen[1][t]) / chance(0, t[0], seen[0][t])) for t in every}
    # A name that no labelled page has says nothing.
    return PageModel(shows, dict.fromkeys(spread, 0.0), tuple(one / (zero + one) for zero, one in links))


def article_chances(nodes: list[Node], model: PageModel) -> list[float]:
    """The probability of each node to be article, by sum-product message passing.

    Nodes come after their parents, so one pass backwards gathers what each subtree
    says and one pass forwards hands down what the rest of the page says.
    """
    size = len(nodes)
    own = [1.0] * size
    for k in range(1, size):
        odds = sum(model.shows.get(t, model.unseen.get(t[0], 0.0)) for t in nodes[k].shows())
        own[k] = math.exp(max(-30.0, min(30.0, odds)))
    # below[k]: odds of article against other from k and its subtree; the root is never article.
    below, up = own[:], [1.0] * size
    stay = model.child
    for k in range(size - 1, 0, -1):
        odds = below[k]
        up[k] = (stay[1] * odds + 1 - stay[1]) / (stay[0] * odds + 1 - stay[0])
        parent = nodes[k].parent
        below[parent] = max(1e-200, min(1e200, below[parent] * up[k]))
    chance = [0.0] * size
    for k in range(1, size):
        parent = nodes[k].parent
        p = chance[parent]
        # The parent's odds without what this child told it.
        rest = p / max(1 - p, 1e-300) / up[k]
        q = rest / (1 + rest) if rest < 1e300 else 1.0
        above = q * stay[1] + (1 - q) * stay[0]
        odds = below[k] * above / max(1 - above, 1e-300)
        chance[k] = odds / (1 + odds) if odds < 1e300 else 1.0
    return chance


def main_text(html: str, model: PageModel) -> str:
    """The blocks of text that are more likely article than not, one per line."""
    page = parse(html)
    chance = article_chances(page.nodes, model)
    return "\n".join(text for node, text in page.blocks if chance[node] > 0.5)


def extract_text(
    pages: DataFrame, model: PageModel | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every page: id_col, url_col and text.

    Reads whole pages. A null or empty page, and one without an article, give an empty text.
    Without a model, one is trained on the package's labelled pages.
    """
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(html, model) for html in pages], dtype="object")

    return pages.select(id_col, url_col, extracted(whole_text(html_col)).alias("text"))

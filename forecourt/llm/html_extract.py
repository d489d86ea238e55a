"""The main text of web pages, by minimum-cut labelling of their text blocks.

A page is cut into blocks at its block elements. A linear classifier gives
each block a score: how much more its place, length and links speak for
article text than for boilerplate. The score becomes the capacity of an edge
from the source (content) or to the sink (boilerplate). Blocks next to each
other, and consecutive blocks of one parent, are joined by edges that weigh
more the nearer the blocks are in the document tree. The minimum cut is the
labelling that disagrees least with the scores and with the neighbourhood; it
is found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Their content is never shown as text.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video title".split())
#: Any other element or text ends a head that isn't closed.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: An opening tag of the key closes an open element of the value, up to the nearest element of LIMITS.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
LIMITS = frozenset("ul ol dl table body article main section div nav aside footer header form select".split())

HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button select textarea fieldset".split())
#: Words in an element's class, id or role.
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer header login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pagination pager popup promo promotion recommended related reply replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())

#: Words that say how an element is laid out, not what it is about.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons content container fixed form icon icons inner item items left link links "
    "list main more on outer page panel post posts right row section site slot sticky stories this top unit us wrap wrapper".split())

#: Classifier weights, in units of one smoothness edge between siblings.
IN_ARTICLE, IN_BOILERPLATE, BIAS = 6.0, -14.0, -2.0
#: Weight of a boilerplate word that names a subject, as in "market-share".
AMBIGUOUS = -5.0
PER_LENGTH, PER_LINKED_SHARE, SENTENCE, HEADLINE = 0.6, -5.0, 0.5, 1.0
#: Weight of an edge between blocks one step apart in the tree; siblings are two steps apart.
SMOOTHNESS = 2.0


def boilerplate_label(attributes: str) -> float:
    """How surely classes, ids and roles name boilerplate: 1, or less if the word is part of a name for something else."""
    best = 0.0
    for name in re.sub(r"([a-z])([A-Z])", r"\1 \2", attributes).lower().split():
        # What an element has beside it, as in "has-sidebar", doesn't say what it is.
        words = [w for w in re.split(r"[^a-z]+", re.sub(r"\b(has|with|no|without)[-_]+[a-z]+", "", name)) if w]
        if not BOILERPLATE_WORDS.isdisjoint(words):
            best = max(best, sum(w in BOILERPLATE_WORDS or w in LAYOUT_WORDS for w in words) / len(words))
    return best


class Element:
    """An open element: what it passes on to the text in it, and its place in the tree of block elements."""

    __slots__ = ("tag", "place", "article", "boilerplate", "silent", "holder", "parent", "depth")

    def __init__(self, tag: str, above: Element | None):
        self.tag = tag
        self.place = above.place if above else 0.0
        # Whether it lies in an article element, in a boilerplate element, and in one that is not shown.
        self.article, self.boilerplate, self.silent = (above.article, above.boilerplate, above.silent) if above else (False,) * 3
        if above and tag in INLINE:
            self.holder = above.holder
        else:
            self.holder, self.parent = self, above.holder if above else None
            self.depth = self.parent.depth + 1 if above else 0


class Block:
    """Text between two borders of block elements, with what the classifier needs."""

    __slots__ = ("parts", "linked", "holder", "place")

    def __init__(self, holder: Element, place: float):
        self.parts, self.linked, self.holder, self.place = [], 0, holder, place


class Blocks(HTMLParser):
    """Collects the blocks of a page in order; open, misplaced and missing tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.block: Block | None = None
        self.open = [Element("", None)]
        self.number = Counter()  # open elements by tag
        self.begun = False  # whether there was article text, besides headlines

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.handle_startendtag(tag, attrs)
            return
        if tag == "body" or self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self._close({"head"})
        if tag not in INLINE:
            self.block = None
            self._close({"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag])
        element = Element(tag, self.open[-1])
        self._judge(element, {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")})
        self.open.append(element)
        self.number[tag] += 1

    def _judge(self, element: Element, names: dict[str, str]) -> None:
        """Set what an element's tag and attributes say about the text in it."""
        tag, place, article = element.tag, element.place, element.article
        labels, words = 0.0, set()
        if names and tag not in ("html", "body"):
            # The id of a headline is made of its text.
            given = " ".join(names.get(k, "") for k in ("class", "role") + (() if tag in HEADLINES else ("id",)))
            words = set(re.split(r"[^a-z]+", given.lower()))
            if (article or place == IN_ARTICLE) and "header" in words or tag in ("figure", "figcaption"):
                given = re.sub("header|banner", "", given.lower())
            labels = 0.0 if tag in ARTICLE_TAGS else boilerplate_label(given)
        element.silent |= tag in SILENT or "hidden" in names or re.search(r"display:\s*none", names.get("style", "")) is not None
        if tag in BOILERPLATE_TAGS or tag == "header" and not article or labels == 1:
            element.place = IN_BOILERPLATE
        elif tag in ARTICLE_TAGS and not self.begun and not element.boilerplate:
            element.place = IN_ARTICLE  # whatever the class of a wrapper says
        elif place == 0 and (tag in ARTICLE_TAGS or words & ARTICLE_WORDS):
            element.place = IN_ARTICLE
        elif place == IN_ARTICLE and tag == "article" and self.number["article"]:
            element.place = IN_BOILERPLATE  # articles within an article are readers' comments
        elif labels and place > AMBIGUOUS:
            element.place += AMBIGUOUS
        element.article |= tag in ARTICLE_TAGS
        element.boilerplate |= tag in BOILERPLATE_TAGS or tag == "header"

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE and tag in VOID:
            self.block = None

    def _close(self, tags) -> None:
        if not any(self.number[t] for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self._cut(k)
                return
            if self.open[k].tag in LIMITS:
                return

    def _cut(self, k: int) -> None:
        self.number.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block = None
        if not self.number[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._cut(k)
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def handle_data(self, data):
        if self.open[-1].tag == "head" and not data.isspace():
            self._close({"head"})
        inner = self.open[-1]
        if inner.silent:
            return
        if self.block is None:
            if data.isspace():
                return
            self.block = Block(inner.holder, inner.place)
            self.blocks.append(self.block)
            self.begun |= inner.place == IN_ARTICLE and inner.holder.tag not in HEADLINES
        self.block.parts.append(data)
        if self.number["a"]:
            self.block.linked += len(data)


def block_score(block: Block, text: str) -> float:
    """How much more a block looks like article text than like boilerplate."""
    score = BIAS + block.place + PER_LENGTH * min(text.count(" ") + 1, 100).bit_length()
    score += PER_LINKED_SHARE * min(1.0, block.linked / len(text))
    return score + SENTENCE * (text[-1] in ".!?…\"”") + HEADLINE * (block.holder.tag in HEADLINES)


def tree_steps(a: Element, b: Element) -> int:
    """Steps between blocks in two elements of the document tree, each one step below its element."""
    steps = 2
    while a is not b:
        if a.depth < b.depth:
            a, b = b, a
        a = a.parent
        steps += 1
    return steps


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, by maximum flow along shortest paths.

    A positive score is the capacity from the source, a negative one that to
    the sink; edges have their weight in both directions.
    """
    n = len(scores)
    source, sink = n, n + 1
    to, room, out = [], [], [[] for _ in range(n + 2)]

    def join(a, b, forth, back):
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, score in enumerate(scores):
        if score > 0:
            join(source, i, score, 0.0)
        elif score < 0:
            join(i, sink, -score, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [at >= 0 for at in level[:n]]
        following, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
            while following[at] < len(out[at]):
                e = out[at][following[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    break
                following[at] += 1
            else:
                if not path:
                    break
                at = to[path.pop() ^ 1]
                following[at] += 1
                continue
            path.append(e)
            at = to[e]


def main_text(html: str | None) -> str:
    """The article of a page: white space in a block is one space, blocks are joined by one space."""
    if not html:
        return ""
    page = Blocks()
    page.feed(html)
    page.close()
    blocks = [(b, text) for b in page.blocks if (text := " ".join("".join(b.parts).split()))]
    edges, last = [], {}
    for i, (b, _) in enumerate(blocks):
        above = b.holder.parent or b.holder
        near = {i - 1, last.get(above, i)} if i else set()
        last[above] = i
        edges += [(j, i, SMOOTHNESS / tree_steps(blocks[j][0].holder, b.holder)) for j in near - {i}]
    content = minimum_cut([block_score(b, text) for b, text in blocks], edges)
    return " ".join(text for (_, text), keep in zip(blocks, content) if keep)


def extract_main_text(html: Column) -> Column:
    """The main text of an HTML column; a null or empty page, or one without an article, gives an empty text."""
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype=object), "string")
    return extract(html)

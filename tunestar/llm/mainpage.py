"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks: text with no block-level tag inside.  Each block gets a cost
for being called boilerplate and one for being called content, from its enclosing
elements, their class and id words, and its text.  Neighbouring blocks, and blocks that
follow each other in one parent element, are tied together: calling them differently
costs something too.  The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tunestar.llm.words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")

#: Elements that only style part of a line.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the same group closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Evidence for content (above 0) or boilerplate (below 0) of enclosing elements.
ELEMENTS = {"article": 4, "main": 3, "nav": -12, "footer": -12, "aside": -12, "form": -12, "menu": -12, "dialog": -12,
            "button": -12, "head": -12, "header": -12}
#: The same for words in class, id and role.
CLASS_WORDS = {**dict.fromkeys("article content main post entry story body text prose".split(), 1), **dict.fromkeys(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay sidebar menu nav navigation navbar breadcrumb breadcrumbs footer masthead toolbar "
    "comment comments commentlist reply replies respond discussion disqus share sharing social related recommended "
    "newsletter subscribe subscription signup login search widget pagination pager copyright".split(), -12)}

#: Words that may stand beside these in a name without changing what it tells.
NEUTRAL_WORDS = frozenset("area bar block bottom box button buttons container count form header inner item items left link links list "
                          "outer page panel right section site slot thread title top unit wrap wrapper".split())


def name_evidence(names: str) -> set[int]:
    """Evidence of the names in a class, id or role; a name with any other word, like ``related-work``, has none."""
    words = [_NAME_WORD.findall(name) for name in names.lower().split()]
    return {CLASS_WORDS.get(w, 0) for found in words if all(w in CLASS_WORDS or w in NEUTRAL_WORDS for w in found) for w in found}


@dataclass
class Block:
    text: str
    evidence: float
    parent: int
    linked: float = 0    # share of the text that is links


@dataclass
class Element:
    name: str
    parent: int
    evidence: float    # of its name
    words: list[int]   # evidence of its class, id and role
    size: int = 0      # length of all text inside

    def against(self) -> bool:
        return self.evidence + sum(self.words) < 0


def _ignore_layout_words(elements: list[Element], inside: list[tuple[int, int]]) -> None:
    """Drop evidence against elements that hold the page's content, such as ``<div class="content with-sidebar">``.

    ``inside`` has the element and length of each block.  Such a word tells what stands beside the
    content.  It is dropped on html and body, around the main element and the longest article, and on an
    element with most of the page's text if hardly any text elsewhere could be the content.  A form around
    the content is no evidence either.
    """
    for at, size in inside:
        elements[at].size += size
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size

    def clear(e: Element) -> None:
        e.words = [w for w in e.words if w > 0]
        if e.name == "form":
            e.evidence = 0

    for e in elements:
        if e.name in ("html", "body"):
            e.words = []
    bad = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        bad[i] = bad[e.parent] or e.against()
    plain = sum(size for at, size in inside if not bad[at])
    # An article shorter than the text that nothing speaks against is a teaser or a comment.
    articles = [e for e in elements if e.name == "article" and not e.against() and e.size > plain]
    around = set()
    for e in [e for e in elements if e.name == "main"] + sorted(articles, key=lambda e: -e.size)[:1]:
        at = e.parent
        while at and at not in around:
            around.add(at)
            clear(elements[at])
            at = elements[at].parent
    # Elements with over half of the text enclose each other, so they are judged from the outside in.
    large = [i for i, e in enumerate(elements) if e.against() and 2 * e.size > elements[0].size]
    depth, other = [0] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        depth[i] = depth[e.parent] + (i in large[depth[e.parent]:depth[e.parent] + 1])
        other[i] = other[e.parent] or (e.against() and depth[i] == depth[e.parent])
    free = [0] * (len(large) + 1)
    for at, size in inside:
        free[depth[at]] += 0 if other[at] else size
    elsewhere = 0
    for i, size in zip(large, free):
        elsewhere += size
        if 4 * elsewhere > elements[i].size:
            break
        clear(elements[i])


def page_blocks(page: str) -> list[Block]:
    """Blocks of a page in order; scripts, styles, comments in the markup and the head leave none."""
    blocks: list[Block] = []
    elements = [Element("", 0, 0, [])]
    opened: list[tuple[str, int]] = [("", 0)]
    inside: list[tuple[int, int]] = []
    text: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            share = min(1.0, linked / len(joined))
            ended = unicodedata.category(joined[-1])[0] == "P"
            # Headings, paragraphs and list items are elements of their own, tied by the one around them.
            blocks.append(Block(joined, ended - 4 * share - 0.8, elements[opened[-1][1]].parent, share))
            inside.append((opened[-1][1], len(joined)))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        closing, name, attributes = token.group(2, 3, 4)
        if name is None:
            piece = token.group()
            if piece[0] != "<" or piece == "<":
                text.append(piece)
                linked += len(piece) if in_link else 0
            continue
        name = name.lower()
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        flush()
        if name in VOID:
            continue
        if closing:
            at = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name), 0)
            if at:
                del opened[at:]
                in_link = 0
            continue
        if opened[-1][0] in CLOSES.get(name, ()):
            opened.pop()
        evidence = ELEMENTS.get(name, 0)
        if name == "header" and any(x[0] in ("article", "main") for x in opened):
            evidence = 0  # the heading of the article itself
        words = [x for value in _NAMES.findall(attributes) for x in name_evidence(value.strip("\"'"))]
        elements.append(Element(name, opened[-1][1], evidence, words))
        opened.append((name, len(elements) - 1))
    flush()
    _ignore_layout_words(elements, inside)
    total = [0.0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        # Evidence against content outweighs any for it, whichever element encloses the other.
        evidence = e.evidence + sum(e.words)
        total[i] = total[e.parent] + (evidence if evidence > 0 else 4 * evidence)
    # Short lines, as of a poem, are judged by how much text without links stands together in their parent.
    together: dict[int, float] = {}
    for block in blocks:
        together[block.parent] = together.get(block.parent, 0) + len(block.text) * (1 - block.linked)
    for block, (at, _) in zip(blocks, inside):
        block.evidence += max(-12.0, total[at]) + min(together[block.parent], 180) / 60
        if total[at] > 0:
            block.evidence += 4 * block.linked    # a list of links inside an article belongs to it
    return blocks


def minimum_cut(gain: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that cost least: ``-gain`` where a positive gain is refused or a negative one taken, and broken ties."""
    n = len(gain)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, there: float, back: float) -> None:
        for x, y, r in ((a, b, there), (b, a, back)):
            edges[x].append(len(to))
            to.append(y)
            room.append(r)

    first = {}
    for i, g in enumerate(gain):
        first[i] = len(to)
        link(*((source, i) if g > 0 else (i, sink)), abs(g), 0.0)
    for a, b, w in ties:
        link(a, b, w, w)
    # From one block at a time: the way to a block that is refused is short.  Blocks that found none keep
    # having none, as no later flow leads through them.
    apart: set[int] = set()
    for start in (i for i, g in enumerate(gain) if g > 0):
        while start not in apart and room[first[start]] > 1e-9:
            came = {start: first[start]}
            queue = deque([start])
            while queue and sink not in came:
                x = queue.popleft()
                for e in edges[x]:
                    if room[e] > 1e-9 and to[e] not in came and to[e] not in apart and to[e] != source:
                        came[to[e]] = e
                        queue.append(to[e])
            if sink not in came:
                apart |= came.keys()
                break
            path, x = [], sink
            while x != source:
                path.append(came[x])
                x = to[came[x] ^ 1]
            flow = min(room[e] for e in path)
            for e in path:
                room[e] -= flow
                room[e ^ 1] += flow
    return [i in apart for i in range(n)]


def label_blocks(blocks: list[Block], near: float = 0.5, related: float = 1.0) -> list[bool]:
    """Which blocks are content.

    A block whose own evidence outweighs all its ties has its label already; only the others need the flow.
    """
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, near))
        if block.parent in last:
            ties.append((last[block.parent], i, related))
        last[block.parent] = i
    gain = [b.evidence for b in blocks]
    held = [0.0] * len(blocks)
    for a, b, w in ties:
        held[a] += w
        held[b] += w
    label: list[bool | None] = [g > 0 if abs(g) > h else None for g, h in zip(gain, held)]
    open_blocks = [i for i, x in enumerate(label) if x is None]
    if open_blocks:
        place = {i: k for k, i in enumerate(open_blocks)}
        left = []
        for a, b, w in ties:
            if a in place and b in place:
                left.append((place[a], place[b], w))
            elif a in place:
                gain[a] += w if label[b] else -w
            elif b in place:
                gain[b] += w if label[a] else -w
        for i, x in zip(open_blocks, minimum_cut([gain[i] for i in open_blocks], left)):
            label[i] = x
    return label


def main_text(page: str) -> str:
    blocks = page_blocks(page)
    return " ".join(b.text for b, content in zip(blocks, label_blocks(blocks)) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text``, one row for each input row.

    Reads ``page_id, url, html``.  Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by one space.  A null or empty page, or one without
    content, has an empty text.  Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "html")):
            yield pa.RecordBatch.from_arrays([
                batch["page_id"], batch["url"], pa.array([main_text(x.as_py() or "") for x in batch["html"]], pa.string())],
                names=["page_id", "url", "text"])
    return (pages.selectExpr("CAST(page_id AS BIGINT) AS page_id", "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string"))

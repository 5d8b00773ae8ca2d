"""The main text of web pages, by a graphical model over the DOM tree.

Every block element of a page is a node that belongs to the main text or does
not. Its tag, its class and id words and its own text speak for one or the
other, and so does its parent: children mostly follow the element they are in.
Messages passed up the tree and down again (sum-product, exact on trees) give
the probability of every node; text is kept where it is above one half. All
weights are counted from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
_SKIPPED = "script|style|noscript|template|svg|title|iframe|textarea|select"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-main="([01])"')
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Elements that stand inside a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ITEMS = frozenset("li dt dd tr td th option".split())
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


#: Elements that hold text of the section they stand in, rather than begin one.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table tbody tr td th hr".split())
#: What a feature counts for where it was never seen.
UNSEEN = 0.05


class Node:
    __slots__ = ("parent", "tag", "features", "chars", "linked", "label")

    def __init__(self, parent: int, tag: str, attributes: str, label: int):
        self.parent, self.tag, self.chars, self.linked, self.label = parent, tag, 0, 0, label
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        self.features = {f"tag {tag}", *(f"name {w.lower()}" for w in _WORD.findall(names))}


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its blocks of text with their elements.

    Forgives what browsers forgive: missing end tags, stray end tags, cut pages.
    """
    nodes, blocks = [Node(-1, "page", "", 0)], []
    stack, text, links, at = [0], [], 0, 0
    opened: Counter[str] = Counter()  # tags on the stack: a stray end tag needs no search

    def close(depth: int) -> None:
        opened.subtract(nodes[i].tag for i in stack[depth:])
        del stack[depth:]

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1], joined))
            nodes[stack[-1]].chars += len(joined)
        text.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            if links:
                nodes[stack[-1]].linked += token.start() - at
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                links = not token[2]
            continue
        flush()
        links = 0
        if token[2]:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if nodes[stack[depth]].tag == tag))
            continue
        top = nodes[stack[-1]].tag
        if top == "p" and tag in _ENDS_P or top == tag and tag in _ITEMS:
            close(len(stack) - 1)
        label = _LABEL.search(token[4])
        nodes.append(Node(stack[-1], tag, token[4], int(label[1]) if label else nodes[stack[-1]].label))
        if tag not in _EMPTY:
            stack.append(len(nodes) - 1)
            opened[tag] += 1
    text.append(page[at:])
    flush()
    for node in nodes:
        if node.chars:
            node.features.add(f"length {min(4, int(math.log(node.chars, 4)))}")
            node.features.add(f"linked {min(2, 3 * node.linked // node.chars)}")
    return nodes, blocks


class PageModel(NamedTuple):
    """Weights as (for other text, for main text)."""

    features: dict[str, tuple[float, float]]
    child: tuple[tuple[tuple[float, float], ...], ...]  # for sections and text elements, by the parent's state


def train(pages: Iterable[str]) -> PageModel:
    """Count features and parent-child pairs in pages whose elements carry ``data-main="1"`` or ``"0"``.

    The label holds for everything inside the element until another one.
    """
    seen: dict[str, list[float]] = defaultdict(lambda: [UNSEEN, UNSEEN])
    states, pairs = [1.0, 1.0], [[[1.0, 1.0], [1.0, 1.0]] for _ in range(2)]
    for page in pages:
        nodes, _ = parse(page)
        for node in nodes[1:]:
            states[node.label] += 1
            if node.parent:  # the root is no element and has no label
                pairs[node.tag in _TEXT][nodes[node.parent].label][node.label] += 1
            for feature in node.features:
                seen[feature][node.label] += 1
    features = {name: tuple(n / total for n, total in zip(counts, states, strict=True)) for name, counts in seen.items()}
    return PageModel(features, tuple(tuple(tuple(n / sum(row) for n in row) for row in kind) for kind in pairs))


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """The probability of every node to be main text, given the whole tree."""
    own = []
    for node in nodes:
        a = b = 1.0
        for feature in node.features:
            weight = model.features.get(feature)
            if weight:
                a, b = a * weight[0], b * weight[1]
        own.append((a / (a + b), b / (a + b)))
    up, messages = list(own), [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        a, b = up[i]
        (t00, t01), (t10, t11) = model.child[nodes[i].tag in _TEXT]
        m0, m1 = t00 * a + t01 * b, t10 * a + t11 * b
        messages[i] = m0, m1
        p0, p1 = up[nodes[i].parent]
        p0, p1 = p0 * m0, p1 * m1
        up[nodes[i].parent] = p0 / (p0 + p1), p1 / (p0 + p1)
    belief = list(up)
    for i in range(1, len(nodes)):
        (p0, p1), (m0, m1), (a, b) = belief[nodes[i].parent], messages[i], up[i]
        (t00, t01), (t10, t11) = model.child[nodes[i].tag in _TEXT]
        p0, p1 = p0 / m0, p1 / m1  # what the parent knows from elsewhere
        a, b = a * (p0 * t00 + p1 * t10), b * (p0 * t01 + p1 * t11)
        belief[i] = a / (a + b), b / (a + b)
    return [b for _, b in belief]


def main_text(page: str, model: PageModel) -> str:
    """The blocks of main text, one per line, with character references decoded and white space made single."""
    nodes, blocks = parse(page)
    main = marginals(nodes, model)
    return "\n".join(text for node, text in blocks if main[node] > 0.5)


def extract(pages: DataFrame, model: PageModel, page: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row; pages that are NULL or empty have empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = pa.array([main_text(x or "", model) for x in rows.column(2).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), texts], ["page_id", "url", "text"])

    chosen = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col(page).cast("string"))
    return chosen.mapInArrow(read, "page_id long, url string, text string")


#: Made-up labelled pages are put together from these parts: elements around main text, and around other text.
_MAIN = ["<article>", "<main>", '<div class="content">', '<div id="article-body">', '<div class="post entry">', '<section class="story text">']
_OTHER = {
    "links": [
        "<nav>", '<div class="menu">', '<ul class="navigation nav">', '<div id="sidebar">', '<aside class="related">',
        '<div class="breadcrumbs">', '<div class="share social">', '<div class="tags links">',
    ],
    "prose": [
        "<aside>", "<footer>", '<div class="ad">', '<div class="advert ads banner">', '<div class="cookie notice">', '<div id="footer">',
        '<div class="sponsored promo">', '<section id="comments">', '<div class="comment">', '<div class="comments reader">',
        '<div class="newsletter subscribe">', '<div class="popup modal alert">', '<div class="copyright legal">', "<form>",
        '<div class="sidebar widget">', '<header class="site">', '<div id="header">', '<div class="disclaimer consent">',
    ],
}
_PROSE = "A sentence of some length that says what happened, to whom, and why it matters now. " * 6


def _closing(opening: str) -> str:
    return f"</{re.match(r'<(\w+)', opening)[1]}>"


def labelled_pages() -> Iterator[str]:
    """Labelled pages in many layouts, made up by rule: every kind of main text beside every kind of other text."""
    links = "<ul>" + '<li><a href="/x">Some topic</a></li>' * 5 + "</ul>"
    for number, (main, (kind, other)) in enumerate(product(_MAIN, [(k, x) for k, xs in _OTHER.items() for x in xs])):
        said = _PROSE[: (12, 40, 70, 130, 260)[number % 5]]
        heading = ("", "", "<h1>A name</h1>", "<h3>More for you</h3>", "<h2>Your view</h2>", "")[number % 6]
        inner = heading + (links if kind == "links" else said if number % 2 else f"<p>{said}</p><div>{said}</div>")
        beside = other.replace(">", ' data-main="0">', 1) + inner + _closing(other)
        body = "".join(f"<p>{_PROSE[: (9, 45, 90, 170, 300, 480)[(number + i) % 6]]}</p>" for i in range(3 + number % 5))
        extra = ("<h2>A part</h2>", "<ul><li>One point of several</li><li>Another point</li></ul>", "<blockquote><p>Quoted words.</p></blockquote>")
        within = beside if number % 4 == 0 else ""  # other text may stand inside the main text
        text = main.replace(">", ' data-main="1">', 1) + f"<h1>A headline</h1>{body}{extra[number % 3]}{within}" + _closing(main)
        wrapped = f'<div class="wrapper page">{text}</div>' if number % 3 == 0 else text
        yield f"<html><body>{beside}{wrapped}{beside if number % 2 else ''}</body></html>"
        if number % 8 == 0:  # some pages have no element around their main text
            yield f'<html><body data-main="1">{beside}<h1>A headline</h1>{body}{beside}</body></html>'

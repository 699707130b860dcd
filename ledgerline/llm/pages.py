"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. Tags, names of enclosing elements, links and
length say how much it costs to call a block content or boilerplate. Neighbours, in
the text and in the document tree, pay for different labels. The cheapest labelling
is a minimum cut: flow runs from blocks that lean to content, over neighbours, to
blocks that lean to boilerplate, until no more fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerline.llm.common import without

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe)\b"
    r"[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?/][^>]*>?"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|visibility\s*:\s*hidden""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label "
             "mark q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
             "picture".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of the page's, if they are closed.
SKIPPED = set("noscript template svg select button object".split())
#: Entries of a list to choose from are never text of the page.
CHOICES = {"option", "optgroup"}
#: An opening tag also ends an open element of these kinds.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
                "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 "
                       "h6 header hr main nav ol pre section table ul".split())
BOILERPLATE_TAGS = set("nav footer aside form menu dialog head".split())
CONTENT_TAGS = {"article", "main"}
#: Words in class, id and role that name what is not the article.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts advertising adbox banner breadcrumb breadcrumbs "
    "complementary contentinfo consent cookie cookies copyright dialog footer form gdpr legal login "
    "menu modal nav navbar navigation newsletter notice notices notification overlay pager "
    "pagination popup privacy promo promoted promotion recommended related search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar topbar "
    "widget widgets alert".split())
COMMENT_NAMES = set("comment comments commentlist disqus reactions replies reply respond".split())
CONTENT_NAMES = set("article content entry main post story text body".split())
#: First words of names that tell what a page has or lacks, not what an element is.
STATES = set("no not has with without".split())
HEADINGS = {"h1", "h2", "h3"}
LEADING_TAGS = {"h1", *CONTENT_TAGS}

NEXT_TO = 3
SAME_PARENT = 3


class _Element:
    __slots__ = ("tag", "above", "before", "article", "bonus", "doubt", "leads", "named", "prose",
                 "score")

    def __init__(self, tag: str, attributes: str, above: _Element | None):
        self.tag, self.above = tag, above
        #: For a skipped element: what to go back to when it is closed.
        self.before: tuple[int, list[str], int, bool] | None = None
        self.article = above.article if above else False
        #: What speaks for the article, and what speaks against it unless the element wraps it.
        self.bonus = self.doubt = self.prose = self.score = 0
        names = _names(attributes) if attributes and tag not in ("html", "body") else set()
        if attributes and tag not in ("html", "body") and HIDDEN.search(attributes):
            self.bonus -= 80
        self.named = bool(names & CONTENT_NAMES) and not names & COMMENT_NAMES
        #: Whether the element is, or has in it, what only the article's surroundings have.
        self.leads = tag in LEADING_TAGS and not names & COMMENT_NAMES
        if tag in CONTENT_TAGS:
            self.bonus += 0 if self.article else 25
            self.article = True
        elif tag in BOILERPLATE_TAGS or names & BOILERPLATE_NAMES:
            self.doubt += 80
        elif not self.article and (tag == "header" or "header" in names):
            self.doubt += 80
        elif names & CONTENT_NAMES and not self.article:
            self.bonus += 10
        if names & COMMENT_NAMES:
            self.doubt += 80


def _names(attributes: str) -> set[str]:
    """Words in class, id and role, but for names such as ``no-sidebar`` or ``has-banner``."""
    found: set[str] = set()
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in NAME_WORDS.findall(name)]
            if words and words[0] not in STATES:
                found.update(words)
    return found


def _judge(elements: list[_Element], blocks: list[tuple[str, int, _Element | None]]) -> None:
    """Set the elements' scores, which their blocks share.

    Layouts name the element around everything after a part of it, say the sidebar. So a
    name counts for nothing on an element with most of the page's prose, if the page's main
    heading or article is in it too, or the page has neither.
    """
    total = 0
    for text, linked, element in blocks:
        prose = max(0, len(text) - linked)
        total += prose
        if element:
            element.prose += prose
    for element in reversed(elements):
        if element.above:
            element.above.prose += element.prose
            element.above.leads |= element.leads
    led = any(e.leads for e in elements)
    for element in elements:
        wraps = 2 * element.prose > total and (element.leads or element.named or not led)
        above = element.above.score if element.above else 0
        element.score = above + element.bonus - (0 if wraps else element.doubt)


def text_blocks(html: str) -> list[tuple[str, int, _Element | None]]:
    """A page's blocks in order: text, characters inside links, enclosing element.

    A skipped element takes all its blocks away when its closing tag comes. One that ends
    with its parent loses only the text directly in it, and choices.
    """
    blocks: list[tuple[str, int, _Element | None]] = []
    elements: list[_Element] = []
    here: _Element | None = None
    parts: list[str] = []
    linked, in_link = 0, False

    def settle() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text and not (here and (here.before or here.tag in CHOICES)):
                blocks.append((text, linked, here))
            parts.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        kind = token.lastgroup
        if kind == "text":
            parts.append(token["text"])
            if in_link:
                linked += len(token["text"])
            continue
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in SKIPPED and not token["end"]:
            if tag == "svg" and token["attributes"].endswith("/"):
                continue
            before = (len(blocks), parts[:], linked, in_link)
            settle()
            here = _Element(tag, token["attributes"], here)
            here.before = before
            elements.append(here)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in SKIPPED:
            open_element = here
            while open_element and open_element.tag != tag:
                open_element = open_element.above
            if open_element:
                count, parts[:], linked, in_link = open_element.before
                del blocks[count:]
                here = open_element.above
            continue
        settle()
        if token["end"]:
            open_element = here
            while open_element and open_element.tag != tag:
                open_element = open_element.above
            if open_element:
                here = open_element.above
        else:
            ends = SELF_CLOSING.get(tag) or ({"p"} if tag in CLOSES_PARAGRAPH else ())
            while here and here.tag in ends:
                here = here.above
            if tag not in EMPTY:
                here = _Element(tag, token["attributes"], here)
                elements.append(here)
    settle()
    _judge(elements, blocks)
    return blocks


def _lean(text: str, linked: int, element: _Element | None) -> int:
    """How much cheaper it is to call a block content; negative for boilerplate."""
    size = len(text)
    lean = (element.score if element else 0) + min(size // 15, 12) - 30 * min(linked, size) // size
    if text[-1] in ".!?:;\"'”»…":
        lean += 4
    if element and element.tag in HEADINGS:
        lean += 4
    return lean


def minimum_cut(leans: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """True for nodes on the content side of a minimum cut.

    A positive lean is capacity from the source, a negative one to the sink;
    ``edges`` have one capacity both ways. Nodes that no remaining capacity joins
    to the sink are content.
    """
    room: list[dict[int, int]] = [{} for _ in leans]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    left = leans[:]
    while True:
        # Steps to the nearest open sink, walking back from all of them at once.
        steps = {i: 0 for i, lean in enumerate(left) if lean < 0}
        queue, reached = list(steps), False
        for node in queue:
            reached = reached or left[node] > 0
            for other in room[node]:
                if other not in steps and room[other][node] > 0:
                    steps[other] = steps[node] + 1
                    queue.append(other)
        if not reached:
            return [i not in steps for i in range(len(leans))]
        # Fill all shortest paths. A node gives up a way for good once it leads nowhere.
        ways = {node: list(room[node]) for node in steps}
        for start in queue:
            path = [start]
            while path and left[start] > 0:
                node = path[-1]
                if left[node] < 0:
                    flow = min(left[start], -left[node], *(room[a][b] for a, b in zip(path, path[1:])))
                    left[start] -= flow
                    left[node] += flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [start]
                elif not ways[node]:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()
                elif room[node][ways[node][-1]] and steps.get(ways[node][-1]) == steps[node] - 1:
                    path.append(ways[node][-1])
                else:
                    ways[node].pop()


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line breaks; empty if there is none."""
    blocks = text_blocks(html or "")
    edges = [(i - 1, i, NEXT_TO) for i in range(1, len(blocks))]
    last: dict[int, int] = {}
    for i, (_, _, element) in enumerate(blocks):
        parent = id(element.above) if element else 0
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    content = minimum_cut([_lean(*block) for block in blocks], edges)
    return "\n".join(block[0] for block, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Every row of ``pages`` with its main text in ``out`` instead of the markup.

    A null page, or one without an article, gives an empty text. A column named
    like ``out`` is replaced.
    """
    pages = without(pages, (out,))
    at = pages.columns.index(html)
    names = [c for c in pages.columns if c != html] + [out]
    schema = StructType([f for f in pages.schema if f.name != html]).add(out, "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(at)]
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], names)

    return pages.mapInArrow(extract, schema)

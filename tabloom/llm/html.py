"""The main text of web pages, found by scoring the page's tree.

Every paragraph passes points for its length and its commas to the elements
around it, less for paragraphs that are mostly links. The element with the most
points holds the article; its neighbours belong to it as well, unless they are
mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.llm.words import text_batches

#: Elements without a place in an article.
OUTSIDE = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Words in a class, id or role that mark what stands beside an article.
BESIDE = re.compile(
    r"(?:^|[^a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|dialog|disqus|footer|masthead|menu|modal"
    r"|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])"
)
#: Those of them that may hold more text than the article.
REPLIES = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|related|respond)(?:$|[^a-z])")
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new block ends if they are still open.
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that may be left open until the next of their kind.
CLOSED_BY_SAME = frozenset("li dd dt td th tr option".split())
COMMENT_END = re.compile("--!?>")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of a paragraph's points that reaches its container, that one's container, and so on.
PASSED = (1.0, 0.5, 0.25)
#: Points of an element that says it is the article.
NAMED = {"article": 3.0, "main": 1.0}
#: A neighbour of the article belongs to it from this share of its points on,
NEIGHBOUR = 0.2
#: or if a smaller share of its text than this is in links.
LINKED = 0.3


class Page(HTMLParser):
    """Reads a page into a tree of elements and a list of text blocks.

    ``around`` has the numbers of start tags that stand around the article,
    whatever their names say.
    """

    def __init__(self, html: str, around: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.outside = ["#root"], [-1], [False]
        self.around, self.started = around, 0
        self.never, self.plain = [False], [0]
        self.beside: dict[int, tuple[int, str]] = {}
        self.stack, self.open = [0], Counter()
        self.blocks: list[tuple[int, str, float]] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.feed(html)
        self.close()
        self.end_block()

    # What never ends runs to the end of the page. Looking for its end once keeps broken pages cheap.

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end > i else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end > i else len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_pi(self, i: int) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    parse_html_declaration = parse_pi  # declarations and marked sections

    def leave(self, k: int) -> None:
        """Close the open elements from place ``k`` on."""
        self.open.subtract(self.tags[node] for node in self.stack[k:])
        del self.stack[k:]

    def end_block(self) -> None:
        """Finish the text block at hand: white space becomes one space, empty blocks go."""
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.stack[-1], text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        self.started += 1
        if block:
            self.end_block()
            top = self.tags[self.stack[-1]]
            if top in CLOSED_BY_BLOCK or top == tag and tag in CLOSED_BY_SAME:
                self.leave(len(self.stack) - 1)
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        values = dict(attrs)
        about = " ".join(str(values.get(k) or "") for k in ("class", "id", "role")).lower()
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in (values.get("style") or "").replace(" ", "")
        never = tag in OUTSIDE or hidden or tag == "header" and not (self.open["article"] or self.open["main"])
        named = self.started not in self.around and tag not in ("html", "body", "article", "main") and bool(BESIDE.search(about))
        outside = never or named
        if tag in VOID or not (block or outside):
            return
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.outside.append(self.outside[self.stack[-1]] or outside)
        self.never.append(self.never[self.stack[-1]] or never)
        self.plain.append(0)
        self.stack.append(len(self.tags) - 1)
        self.open[tag] += 1
        if named and not self.never[-1]:
            self.beside[self.stack[-1]] = self.started, about

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in BLOCKS:
            self.end_block()
        if not self.open[tag]:
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.tags[self.stack[k]] == tag:
                self.leave(k)
                return
            if tag not in BLOCKS and self.tags[self.stack[k]] in BLOCKS:
                return  # an inline end tag closes nothing around its block

    def handle_data(self, data: str) -> None:
        if not self.never[self.stack[-1]] and not self.in_link:
            self.plain[self.stack[-1]] += len(data.strip())
        if not self.outside[self.stack[-1]]:
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def wrappers(page: Page) -> frozenset[int]:
    """Start tags named like something beside the article that stand around it.

    They hold all of the page's articles, or most of the text outside links that
    is left without what stands beside the article inside them.
    """
    kind = "article" if any(tag == "article" and not never for tag, never in zip(page.tags, page.never)) else "main"
    articles = [int(tag == kind and not never) for tag, never in zip(page.tags, page.never)]
    held, every, total, found = list(page.plain), sum(articles), sum(page.plain), set()
    for node in range(len(held) - 1, 0, -1):
        if node in page.beside:
            started, about = page.beside[node]
            replies = bool(REPLIES.search(about))
            if articles[node] == every > 0 and not replies or held[node] > total / 2 and (not replies or held[node] == total):
                found.add(started)
            else:
                total -= held[node]
                held[node] = 0
        held[page.parents[node]] += held[node]
        articles[page.parents[node]] += articles[node]
    return frozenset(found)


def lineage(page: Page, node: int) -> Iterator[int]:
    """An element and all around it, from the inside out."""
    while node >= 0:
        yield node
        node = page.parents[node]


def main_text(html: str) -> str:
    """The article's text blocks in page order, joined by one space; '' if the page has no text."""
    page = Page(html)
    if page.beside and (around := wrappers(page)):
        page = Page(html, around)
    if not page.blocks:
        return ""
    scores = [0.0] * len(page.tags)
    for node, text, linked in page.blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        if page.tags[node] in CLOSED_BY_BLOCK:
            node = page.parents[node]
        for share in PASSED:
            if node < 0:
                break
            scores[node] += points * share
            node = page.parents[node]
    for node, tag in enumerate(page.tags):
        scores[node] *= NAMED.get(tag, 0.0) + 1
    best = max(range(len(scores)), key=scores.__getitem__)
    named = {tag: next((k for k in lineage(page, best) if page.tags[k] == tag), None) for tag in NAMED}
    kept = {named["article"] or named["main"] or best}
    if not any(named.values()):
        length, links = [0.0] * len(scores), [0.0] * len(scores)
        for node, text, linked in page.blocks:
            length[node] += len(text)
            links[node] += len(text) * linked
        for node in range(len(scores) - 1, 0, -1):
            length[page.parents[node]] += length[node]
            links[page.parents[node]] += links[node]
        top = best
        while page.parents[top] > 0 and length[page.parents[top]] == length[top]:
            top = page.parents[top]  # its neighbours are those of the element that it fills
        around = set(lineage(page, page.parents[top]))
        for k, parent in enumerate(page.parents):
            if parent == page.parents[top]:
                if scores[k] > NEIGHBOUR * scores[best] or page.tags[k] in CLOSED_BY_BLOCK or links[k] < LINKED * length[k]:
                    kept.add(k)
            elif parent in around and page.tags[k] in HEADINGS and page.tags[parent] not in ("#root", "html", "body"):
                kept.add(k)  # a title over several columns
    inside = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        inside[node] = node in kept or parent >= 0 and inside[parent]
    return " ".join(text for node, text, _ in page.blocks if inside[node])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input
    row. Null pages count as empty and have the text ''. Extra columns are
    ignored.
    """

    def run(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(arrow, 4 << 20, "html"):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            lengths = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths], names)

    names = ["page_id", "url", "text", "n_chars"]
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")

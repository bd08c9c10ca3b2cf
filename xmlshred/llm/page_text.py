"""Main text of web pages by minimum-cut labelling of their text blocks.

Each block of a page gets the costs of calling it content or boilerplate from
its markup and its text.  These costs are the capacities to two terminals;
edges between neighbours in the page and between blocks of one parent element
make it costly to label them differently.  The minimum cut is the labelling
with the least total cost.

Element and class names are evidence, not a verdict: long paragraphs among
others outweigh a listed word, and names of elements around the article itself,
such as a layout class of the whole page, do not count.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_rows import slices, texts

INVISIBLE = {"script", "style", "head", "template", "noscript", "svg", "iframe", "object", "title"}
# What a head may hold; anything else ends it, as pages may leave out its end tag.
HEAD = {"head", "base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "button", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "label",
    "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "select", "summary", "table", "tbody", "td",
    "textarea", "tfoot", "th", "thead", "tr", "ul"}
OWN_KIND = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements and words in class, id and role that mark what is not the article.
BOILERPLATE = {"nav", "menu", "footer", "aside", "form", "dialog", "button", "select", "option", "textarea"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "login", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "teaser", "toolbar", "widget"}
SITE_WORDS = {"header", "masthead"}
TAG_COST, WORD_COST, ARTICLE_GAIN = 6.0, 4.5, 2.0
# Words that say what a page has or lacks beside the element: has-sidebar, no-comments.
BESIDE = re.compile(r"\b(?:has|no|not|with|without)[^a-z]+[a-z]+")
LEAST_ARTICLE = 300  # characters; a marked element with less is taken for what its name says
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
SENTENCE = re.compile(r"[.!?…](?:\s|$)")


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with what the costs need."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, element number, noted elements around, and where the nearest block starts.
        self.open: list[tuple[str, int, tuple[int, ...], int]] = [("", 0, (), 0)]
        self.tags: Counter[str] = Counter()  # of the open elements; "a" counts links alone
        self.blocks: list[tuple[str, int, int, tuple[int, ...], str]] = []
        self.costs: dict[int, float] = {}  # of the elements whose tag or names mark boilerplate
        self.articles: set[int] = set()
        self.parts: list[str] = []
        self.linked = self.elements = self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.open[-1][3]
            parent = self.open[max(0, at - 1)][1]
            self.blocks.append((text, self.linked, parent, self.open[-1][2], self.open[at][0]))
        self.parts, self.linked = [], 0

    def close_to(self, at: int) -> None:
        for tag, *_ in self.open[at:]:
            self.hidden -= tag in INVISIBLE
            self.tags[tag] -= 1
        del self.open[at:]

    def end_head(self) -> None:
        if self.tags["head"] > 0:
            self.close_to(max(k for k, x in enumerate(self.open) if x[0] == "head"))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD and self.open[-1][0] in ("head", "title"):
            self.end_head()
        if tag in VOID:
            if tag == "hr":
                self.flush()
            self.parts.append(" ")
            return
        if tag in BLOCKS:
            self.flush()
            at = self.open[-1][3]
            if self.open[at][0] == "p" or self.open[at][0] in OWN_KIND.get(tag, ()):
                self.close_to(at)
        noted = self.open[-1][2]
        self.elements += 1
        cost = self._cost(tag, attrs, any(n in self.articles for n in noted))
        if cost:
            self.costs[self.elements] = cost
        if tag in ("article", "main"):
            self.articles.add(self.elements)
        if cost or tag in ("article", "main"):
            noted = (*noted, self.elements)
        self.hidden += tag in INVISIBLE
        name = "anchor" if tag == "a" and not any(k == "href" for k, _ in attrs) else tag
        self.tags[name] += 1
        self.open.append((name, self.elements, noted, len(self.open) if tag in BLOCKS else self.open[-1][3]))

    def _cost(self, tag: str, attrs: list, in_article: bool) -> float:
        """What speaks against the text in an element, by its tag and names."""
        if tag in BOILERPLATE:
            return WORD_COST if tag == "form" else TAG_COST
        if tag in ("html", "body"):
            return 0.0
        names = (re.sub("([a-z])([A-Z])", r"\1 \2", v or "").lower() for k, v in attrs if k in ("class", "id", "role"))
        named = {w for x in names for w in re.findall("[a-z]+", BESIDE.sub(" ", x))}
        site = not in_article and tag not in ("article", "main") and (tag == "header" or bool(named & SITE_WORDS))
        return WORD_COST if site or named & BOILERPLATE_WORDS else 0.0

    def drop_costs_around_article(self) -> None:
        """Forget the names of elements that hold the article: those around an
        unmarked article element with most of the page's text and, as long as
        hardly any text is unmarked, the outermost with most of the text."""
        size, total = Counter(), 0
        for text, linked, _, noted, _ in self.blocks:
            total += len(text) - linked
            for n in noted:
                size[n] += len(text) - linked
        for n in self.articles - self.costs.keys():
            if 2 * size[n] > total:
                around = next(b[3] for b in self.blocks if n in b[3])
                for outer in around[:around.index(n)]:
                    self.costs.pop(outer, None)
        wrappers = sorted(n for n, cost in self.costs.items() if cost < TAG_COST and size[n] >= LEAST_ARTICLE and 2 * size[n] > total)
        for n in wrappers:
            free = sum(len(b[0]) - b[1] for b in self.blocks if not any(x in self.costs for x in b[3]))
            if 10 * free >= total:
                break
            del self.costs[n]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        names = ("a", "anchor") if tag == "a" else (tag,)
        if any(self.tags[n] > 0 for n in names):
            self.close_to(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] in names))

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.tags["a"] > 0:
                self.linked += len(data.strip())


def _score(text: str, linked: int, against: float, article: bool, tag: str) -> float:
    """Over 0: the cost of calling the block boilerplate; under 0: content."""
    score = -0.5 + min(len(text) / 80, 2.0) + 0.5 * min(len(SENTENCE.findall(text)), 2) - 5.0 * linked / max(1, len(text))
    score += 1.0 * (tag in ("p", "pre", "blockquote", "h1")) - 2.0 * text.startswith(("©", "Copyright"))
    return score - against if against else score + ARTICLE_GAIN * article


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it lies on the content side of a minimum cut
    between the terminals; positive scores are capacities to content, negative
    ones to boilerplate.

    A node whose own score outweighs all its edges has that label in every
    minimum cut, so it is joined to its terminal before any flow is sent."""
    n = len(scores)
    weight = [0.0] * n
    for a, b, w in edges:
        weight[a] += w
        weight[b] += w
    fixed = [abs(s) > w for s, w in zip(scores, weight)]
    source, sink = n, n + 1
    left: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def link(a: int, b: int, there: float, back: float) -> None:
        left[a][b] = left[a].get(b, 0.0) + there
        left[b][a] = left[b].get(a, 0.0) + back

    place = [(source if s > 0 else sink) if f else k for k, (s, f) in enumerate(zip(scores, fixed))]
    for a, b, w in edges:
        if place[a] != place[b]:
            link(place[a], place[b], w, w)
    for k, s in enumerate(scores):
        if not fixed[k] and s:
            link(*((source, k) if s > 0 else (k, sink)), abs(s), 0.0)
    left[source].pop(sink, None)
    left[sink].pop(source, None)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, room in left[a].items():
                if room > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [place[k] in level for k in range(n)]
        ways = {a: iter(list(left[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(left[x][y] for x, y in zip(path, path[1:]))
                for x, y in zip(path, path[1:]):
                    left[x][y] -= flow
                    left[y][x] = left[y].get(x, 0.0) + flow
                path = [source]
                ways[source] = iter(list(left[source]))
                continue
            step = next((b for b in ways[a] if level.get(b) == level[a] + 1 and left[a][b] > 1e-9), None)
            if step is None:
                path.pop()
                level[a] = -1
            else:
                path.append(step)


def main_text(html: str) -> str:
    """The blocks of ``html`` that belong to its article, with an empty line
    between them."""
    parser = _Blocks()
    parser.feed(CUT_TAG.sub("", html))
    parser.close()
    parser.flush()
    parser.drop_costs_around_article()
    blocks = parser.blocks
    edges, last = [], {}
    for k, (_, _, parent, *_) in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 1.6 if blocks[k - 1][2] == parent else 0.4))
        if last.get(parent, k - 1) != k - 1:
            edges.append((last[parent], k, 0.8))
        last[parent] = k
    scores = [
        _score(text, linked, max((parser.costs.get(n, 0.0) for n in noted), default=0.0), not parser.articles.isdisjoint(noted), tag)
        for text, linked, _, noted, tag in blocks]
    content = minimum_cut(scores, edges)
    return "\n\n".join(b[0] for b, keep in zip(blocks, content) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the page's main text, empty if it has
    none) and ``n_chars`` for each row of ``pages`` (columns page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by an empty line.  Null html is an empty page;
    repeated rows give a row each; an empty table gives an empty result."""
    schema = T.StructType([
        pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [main_text(h) for h in texts(batch, "html")]
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                pa.array([len(t) for t in found], pa.int64())], names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)

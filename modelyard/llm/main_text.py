"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  A classifier over each block's surroundings
gives the cost of calling it article or boilerplate; these costs are the capacities
to the two terminals.  Neighbouring blocks and blocks of one parent element are tied
by edges that cost something to cut.  The minimum cut, found by maximum flow, is the
cheapest labelling of the page as a whole.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.session import read_table

#: Markup: a comment or declaration, or a tag with its attributes; quoted values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
#: The value of an attribute that names what an element is for.
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements whose content is no text of the page.
RAW = frozenset("script style title noscript template textarea iframe svg math object select option canvas".split())
#: Elements that stay inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr input meta link""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Boilerplate elements that may also wrap a whole page, and names that tell of readers' comments, which do not.
WRAPPER_TAGS = frozenset(["form", "fieldset"])
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies copyright disqus disclaimer footer form header login masthead menu modal nav navbar navigation newsletter
notice pagination popup promo promoted related search share sharing sidebar signup skip social sponsor sponsored subscribe tags
toolbar widget complementary contentinfo alert replies respond""".split())
ARTICLE_NAMES = frozenset("article articlebody body content entry main maincontent post story text".split())

#: Weights of the block classifier, in hundredths; positive values speak for article text.
WEIGHTS = {"boilerplate": -700, "article": 300, "links": -300, "long": 200, "bias": -50}
#: Length in characters from which a block counts as fully long.
LONG = 200
#: What it costs to label two neighbours, or two successive blocks of one parent, differently.
NEIGHBOURS, SIBLINGS = 30, 70


class Block:
    """A stretch of text between block-level tags, and what surrounds it."""

    __slots__ = ("linked", "parent", "pieces", "setting")

    def __init__(self, parent: int):
        self.parent, self.setting, self.pieces, self.linked = parent, 0, [], 0


def _setting(tag: str, attributes: str, outer: int, most: bool, alone: bool) -> int:
    """1 inside an article, 0 unknown, -1 inside a form or what a name calls boilerplate, -2 inside other boilerplate.

    The innermost element that tells decides.  Forms and layout names such as "has-sidebar"
    tell nothing of an element with ``most`` of the page's text.  Inside them, the page's
    main element, or an article that stands ``alone`` on the page, is an article again.
    """
    if tag in BOILERPLATE_TAGS and not (most and tag in WRAPPER_TAGS):
        return -1 if tag in WRAPPER_TAGS else -2
    if tag in ARTICLE_TAGS and (outer >= 0 or outer == -1 and (alone or tag == "main")):
        return 1
    if attributes:
        if HIDDEN.search(attributes):
            return -2
        words = {w for m in NAMED.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        if words & (COMMENT_NAMES if most else BOILERPLATE_NAMES) and tag not in ("html", "body"):
            return -1
        if words & ARTICLE_NAMES and outer >= 0:
            return 1
    return outer


def _settle(found: list[Block], elements: list[tuple[int, str, str]]) -> list[Block]:
    """Gives blocks the setting of their element; ``elements`` are (parent, tag, attributes), parents first."""
    sizes = [0] * len(elements)
    for block in found:
        sizes[block.parent] += sum(len(p.strip()) for p in block.pieces)
    for number in range(len(elements) - 1, 0, -1):
        sizes[elements[number][0]] += sizes[number]
    alone = sum(tag == "article" for _, tag, _ in elements) == 1
    settings = [0]
    for (parent, tag, attributes), size in zip(elements[1:], sizes[1:]):
        settings.append(_setting(tag, attributes, settings[parent], 2 * size > sizes[0], alone))
    for block in found:
        block.setting = settings[block.parent]
    return found


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in page order."""
    out: list[Block] = []
    open_tags: list[tuple[str, int]] = [("", 0)]  # name, number
    elements = [(0, "", "")]
    links, at = 0, 0
    current: Block | None = None
    while True:
        m = MARKUP.search(page, at)
        piece = page[at: m.start() if m else len(page)]
        if piece and (current or not piece.isspace()):
            if current is None:
                current = Block(open_tags[-1][1])
                out.append(current)
            current.pieces.append(piece)
            current.linked += len(piece) if links else 0
        if m is None:
            return _settle(out, elements)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[1] else 1
            elif tag == "br" and current:
                current.pieces.append(" ")
            continue
        current, links = None, 0
        names = [t[0] for t in open_tags]
        if m[1]:
            if tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag):]
            continue
        if names[-1] == "p" or names[-1] in ENDS.get(tag, ()):
            open_tags.pop()
        if tag not in VOID and not m[3].endswith("/"):
            elements.append((open_tags[-1][1], tag, m[3]))
            open_tags.append((tag, len(elements) - 1))


def evidence(block: Block, text: str) -> int:
    """How much more it costs to call a block boilerplate than article; the classifier's log-odds in hundredths."""
    w = WEIGHTS
    score = w["bias"] + w["long"] * min(len(text), LONG) // LONG
    score += w["links"] * min(block.linked, len(text)) // max(len(text), 1)
    return score + (w["article"] if block.setting > 0 else w["boilerplate"] if block.setting < 0 else 0)


def minimum_cut(costs: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """The cheapest labelling: True where a node stays with the source.

    ``costs`` above 0 are capacities from the source, below 0 to the sink; ``edges``
    are capacities between nodes in both directions.  Flow is sent along shortest
    paths until none is left; what the source still reaches is its side of the cut.
    """
    near: list[dict[int, int]] = [{} for _ in costs]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    left = list(costs)
    while True:
        came = {i: i for i, c in enumerate(left) if c > 0}
        queue, end = list(came), None
        for node in queue:
            if left[node] < 0:
                end = node
                break
            for other, capacity in near[node].items():
                if capacity > 0 and other not in came:
                    came[other] = node
                    queue.append(other)
        if end is None:
            return [i in came for i in range(len(costs))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-left[end], left[path[-1]], *(near[a][b] for b, a in zip(path, path[1:])))
        left[end] += flow
        left[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow


def main_text(page: str | None) -> str:
    """The article blocks of a page joined by line ends; empty if there are none."""
    found = [(b, text) for b in blocks(page or "") if (text := " ".join(html.unescape("".join(b.pieces)).split()))]
    edges: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for i, (block, _) in enumerate(found):
        if i:
            edges[i - 1, i] = NEIGHBOURS
        if block.parent in last:
            edges[last[block.parent], i] = edges.get((last[block.parent], i), 0) + SIBLINGS
        last[block.parent] = i
    labels = minimum_cut([evidence(*f) for f in found], edges)
    return "\n".join(text for (_, text), article in zip(found, labels) if article)


def extract(pages: DataFrame, column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` added.

    Null and empty pages give an empty text.  All other columns and repeated rows stay;
    a column already named ``output`` is replaced.
    """
    rest = pages.drop(output) if output != column else pages
    kept = [c for c in rest.columns if c != output]
    schema = rest.select(*kept).withColumn(output, F.lit("")).schema

    def run(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(texts, pa.string())], [*kept, output])

    return rest.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

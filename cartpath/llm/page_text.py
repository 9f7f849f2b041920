"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element. Lines of menus, forms, adverts,
notices, comments and other page furniture hold no text of the article, so they weigh
nothing, and on a page that marks its article, neither does anything outside it. Text
lengths are summed over a sliding window of lines. The article begins where the sums
surge from nothing and ends where they dive back. An advert or a list of links may part it
into several such stretches; each with enough text is kept, its lines whole.

Elements end where HTML ends them, also without an end tag, so furniture that is never
closed hides no more than its own text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.tables import read_table

WINDOW_LINES = 3
SURGE = 80
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins del kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg canvas menu dialog".split())
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ENDS_P = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
TABLE_PARTS = frozenset("caption colgroup table tbody td tfoot th thead tr".split())
SCOPE = frozenset("html table td th caption button object template marquee applet".split())
#: Start tags that end an open element of the same kind, and the elements that shield it.
ENDS_PEERS = {
    "li": ({"li"}, SCOPE | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE | {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, SCOPE | {"select", "datalist"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"table"})),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption", "colgroup"}, {"table"})),
    "a": ({"a"}, SCOPE),
    "button": ({"button"}, SCOPE - {"button"}),
}
#: Names of furniture among the parts of a class. A class such as ``has-sidebar`` tells how a page is laid out.
FURNITURE_NAME = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|without)[_-])(?:\S*[_-])?(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|sidebar|menu|nav|navbar|navigation|breadcrumbs?|comments?|commentlist|disqus|share|social|related|newsletter|subscribe|popup|modal|footer)(?:$|[\s_-])",
    re.I,
)
#: Content that a reader never sees as text, and names that stay furniture however much text they hold.
UNSEEN = frozenset("head title script style noscript template iframe object svg canvas".split())
COMMENTS = re.compile(r"comment|disqus|cookie|consent", re.I)


class _Lines(HTMLParser):
    """Collects ``(text, counts)`` lines; ``counts`` is false for page furniture."""

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        """``wrappers`` are elements, by number of their start tag, that are no furniture after all."""
        super().__init__(convert_charrefs=True)
        self.wrappers, self.tags, self.unseen, self.total = wrappers, 0, 0, 0
        self.sizes: list[tuple[int, int]] = []
        self.lines: list[tuple[str, bool, bool]] = []
        self.held: list[str] = []
        self.open: list[tuple[str, bool, int | None, int]] = []
        self.count: Counter[str] = Counter()
        self.hidden = 0

    @property
    def article(self) -> bool:
        return self.count["article"] + self.count["main"] > 0

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held = []
        self.total += 0 if self.unseen else len(text)
        if text:
            self.lines.append((text, not self.hidden, self.article))

    def remove(self, at: int) -> None:
        tag, furniture, number, before = self.open[at]
        if furniture or tag not in INLINE:
            self.flush()
        if number is not None:
            self.sizes.append((number, self.total - before))
        self.unseen -= tag in UNSEEN
        del self.open[at]
        self.count[tag] -= 1
        self.hidden -= furniture

    def end(self, tags: set[str], shields: frozenset[str] | set[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless a shield lies between."""
        if not any(self.count[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in tags:
                while len(self.open) > at:
                    self.remove(len(self.open) - 1)
                return
            if tag in shields:
                return

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.remove(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        if tag == "body":
            self.end({"head"}, set())
        elif tag not in HEAD_CONTENT:
            self.end_head()
        if tag in ENDS_PEERS:
            self.end(*ENDS_PEERS[tag])
        if tag in ENDS_P:
            self.end({"p"}, SCOPE)
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.tags += 1
        furniture = tag in FURNITURE or tag == "header" and not self.article or tag not in ("html", "body", "article", "main") and bool(FURNITURE_NAME.search(named))
        may_wrap = furniture and (tag == "form" or tag not in FURNITURE and tag != "header") and not COMMENTS.search(named)
        if furniture:
            self.flush()
        furniture = furniture and self.tags not in self.wrappers
        self.open.append((tag, furniture, self.tags if may_wrap else None, self.total))
        self.unseen += tag in UNSEEN
        self.count[tag] += 1
        self.hidden += furniture

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if tag in ("html", "body") or not self.count[tag]:
            return
        if tag in INLINE:
            # A text style that ends inside a block it does not hold leaves the block open.
            at = len(self.open) - 1
            while self.open[at][0] in INLINE and self.open[at][0] != tag:
                at -= 1
            if self.open[at][0] != tag:
                self.remove(max(i for i in range(at) if self.open[i][0] == tag))
                return
        self.end({tag}, {"table"} if tag in TABLE_PARTS else SCOPE)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        self.held.append(data)


def _read(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(wrappers)
    parser.feed(html)
    parser.close()
    while parser.open:
        parser.remove(len(parser.open) - 1)
    parser.flush()
    return parser


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty without any.

    A tag that the page's end cuts off is no text. A form or a box named like furniture that
    holds over half of the page's text is the page's frame, and counts like any other box.
    """
    html = re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or "")
    parser = _read(html)
    wrappers = frozenset(number for number, size in parser.sizes if 2 * size > parser.total)
    if wrappers:
        parser = _read(html, wrappers)
    marked = any(inside and counts for _, counts, inside in parser.lines)
    weights = np.array([len(text) if counts and (inside or not marked) else 0 for text, counts, inside in parser.lines])
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(WINDOW_LINES, dtype=np.int64))[: len(weights) + WINDOW_LINES - 1]
    high = np.concatenate(([False], sums > 0, [False]))
    surges, dives = np.flatnonzero(~high[:-1] & high[1:]), np.flatnonzero(high[:-1] & ~high[1:])
    if marked:
        stretches = [(surges[0], dives[-1])]
    else:
        stretches = [(a, b) for a, b in zip(surges, dives) if weights[a:b].sum() >= SURGE] or [(0, len(weights))]
    return " ".join(parser.lines[i][0] for a, b in stretches for i in range(a, min(b, len(weights))) if weights[i])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    A null page has an empty text. Repeated rows and null ids are read as rows.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))

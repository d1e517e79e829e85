"""Main text of web pages, by markup and by difference from the nearest page of the same site.

A page becomes a list of text lines, one per block element. Parts that the markup names as
menus, headers, footers, adverts and the like are left out. What a site repeats without such
names is found by comparison: each page is aligned with the page whose URL path comes next to its
own on the same host (longest common subsequence), and the lines they share are deleted. Lines
inside an article element are the page's own text and stay even when shared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.llm.word_hashes import slices

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without text of the page itself; a header inside an article holds its title and counts.
DROPPED = set("head script style noscript template nav footer aside button select textarea svg iframe object menu dialog".split())
ARTICLES = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose end tag may be left out: the open ones that each ends, and those it doesn't look beyond.
ROWS, CELLS, SECTIONS = {"tr"}, {"td", "th"}, {"tbody", "thead", "tfoot"}
ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": (CELLS, ROWS | {"table"}),
    "th": (CELLS, ROWS | {"table"}), "tr": (ROWS, {"table"}), "tbody": (SECTIONS, {"table"}), "thead": (SECTIONS, {"table"}), "tfoot": (SECTIONS, {"table"}),
}
TABLE_PARTS = ROWS | CELLS | SECTIONS | {"table", "caption", "html", "body"}

# Whole names in class, id or role that mark such parts.
MARKS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget "
    "site-header site-footer page-footer main-menu main-nav site-nav nav-menu menu-item ad-banner banner-ad cookie-banner cookie-notice "
    "cookie-consent comment-list comments-area related-posts share-buttons social-links social-share widget-area".split()
)

# Those of them that never hold a page's own text.
FOREIGN = set(
    "ad ads advert advertisement advertising comment comments cookie cookies consent disqus newsletter respond subscribe sponsored "
    "ad-banner banner-ad cookie-banner cookie-notice cookie-consent comment-list comments-area".split()
)

Line = tuple[str, bool]


class PageLines(HTMLParser):
    """Collects the text of every block of a page, with the open elements that bear on it.

    A part that only its name marks, or a form, may be the whole page. So its text is kept with the
    part's number until the page has been read, and left out unless it is most of the page. Comments,
    notices, adverts and forms (``foreign``) are left out even then, unless nothing else is there.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...]]], bool]] = []
        self.text: list[tuple[str, tuple[int, ...]]] = []
        # Open elements as (tag, left out, marked parts around it).
        self.open: list[tuple[str, bool, tuple[int, ...]]] = []
        self.articles, self.dropped, self.parts, self.marked = 0, 0, (), 0
        self.foreign: set[int] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_implied(tag)
        if not self.dropped:
            if tag in BLOCKS or tag in DROPPED:
                self.end_line()
            elif tag == "br":
                self.text.append((" ", self.parts))
        if tag in VOID:
            return
        named = {w for k, v in attrs if k in ("class", "id", "role") for w in (v or "").lower().split()}
        dropped = tag in DROPPED or (tag == "header" and not self.articles)
        self.open.append((tag, dropped, self.parts))
        self.dropped += dropped
        self.articles += tag in ARTICLES
        if tag == "form" or (tag not in ARTICLES | {"html", "body"} and named & MARKS):
            self.marked += 1
            self.parts = (*self.parts, self.marked)
            if tag == "form" or named & FOREIGN:
                self.foreign.add(self.marked)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            other = self.open[at][0]
            if other == tag:
                self.close_from(at)
                break
            if other in BLOCKS and tag not in BLOCKS | DROPPED or other in CELLS and tag not in TABLE_PARTS:
                break
        if tag in BLOCKS and not self.dropped:
            self.end_line()

    def end_implied(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends without an end tag."""
        if tag == "body" or tag in BLOCKS:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ("p", "head"):
                    self.close_from(at)
                if at < len(self.open) and self.open[at][0] in BLOCKS:
                    break
        ended, bounds = ENDED.get(tag, ((), ()))
        for at in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[at][0] in ended:
                self.close_from(at)
                break
            if self.open[at][0] in bounds:
                break

    def close_from(self, at: int) -> None:
        """Close an open element with all that is open inside it."""
        if not self.dropped and any(tag in BLOCKS for tag, _, _ in self.open[at:]):
            self.end_line()
        self.parts = self.open[at][2]
        for tag, dropped, _ in self.open[at:]:
            self.dropped -= dropped
            self.articles -= tag in ARTICLES
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append((data, self.parts))

    def end_line(self) -> None:
        if self.text:
            self.blocks.append((self.text, self.articles > 0))
        self.text = []

    def lines(self) -> list[Line]:
        """(text, inside an article) of every block, without foreign parts and marked ones that hold at most half of the text."""
        sizes: Counter[int] = Counter()
        for pieces, _ in self.blocks:
            for text, parts in pieces:
                size = len("".join(text.split()))
                for part in (0, *parts):
                    sizes[part] += size
        large = {part for part, size in sizes.items() if 2 * size > sizes[0]}
        return self._lines(large - self.foreign) or self._lines(large)

    def _lines(self, kept: set[int]) -> list[Line]:
        lines = []
        for pieces, inside in self.blocks:
            line = " ".join("".join(text for text, parts in pieces if kept.issuperset(parts)).split())
            if line:
                lines.append((line, inside))
        return lines


def page_lines(html: str | None) -> list[Line]:
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines()


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of the lines it has in common with ``other``, in the same order.

    A line that repeats is matched occurrence by occurrence, which keeps the search near linear.
    """
    seen: Counter[str] = Counter()
    places = {}
    for at, line in enumerate(other):
        places[line, seen[line]] = at
        seen[line] += 1
    seen.clear()
    ends, tails, previous = [], [], {}
    for at, line in enumerate(page):
        match = places.get((line, seen[line]))
        seen[line] += 1
        if match is None:
            continue
        k = bisect_left(ends, match)
        previous[at] = tails[k - 1] if k else None
        ends[k:k + 1], tails[k:k + 1] = [match], [at]
    found, at = set(), tails[-1] if tails else None
    while at is not None:
        found.add(at)
        at = previous[at]
    return found


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The page's own lines: those of its articles, or without any, all that its neighbour hasn't."""
    if any(inside for _, inside in page):
        page = [line for line in page if line[1]]
    lines = [text for text, _ in page]
    shared = shared_lines(lines, [text for text, _ in neighbour]) if neighbour else set()
    return "\n\n".join(text for at, (text, inside) in enumerate(page) if inside or at not in shared)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host without a leading ``www.``, and the rest of the address without scheme and anchor."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    return F.lower(F.regexp_replace(F.substring_index(bare, "/", 1), r"^www\.", "")), F.regexp_extract(bare, r"^[^/]*(.*)$", 1)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every page; blocks are joined by an empty line.

    Pages are sorted by host and path over the whole cluster, and each is compared with the one
    before it, or the first of a worker with the one after it, so a host of any size is spread
    over many workers. A null or empty page has the text ``""``; a page without a URL is
    compared with others of that kind. Copies of a page don't delete each other: only a page
    with different lines is a neighbour. Repeated rows are kept; other columns are ignored.
    """
    host, path = host_and_path(F.col(url))
    near = (
        pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
        .repartitionByRange("host", "path", "page_id")
        .sortWithinPartitions("host", "path", "page_id")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, lines, other = None, [], None  # of the current run of equal pages, and its neighbour
        waiting: list[tuple] = []  # pages of that run, as long as it has no neighbour

        def texts(rows: list[tuple], neighbour: list[Line] | None) -> list[tuple]:
            text = main_text(lines, neighbour) if rows else ""
            return [(*row, text) for row in rows]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            ids, urls, found = zip(*rows, strict=True)
            sizes = pa.array([len(t) for t in found], pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for start, stop in slices(batch.column(2)):
                done = []
                for page in batch.slice(start, stop - start).to_pylist():
                    found = page_lines(page["html"])
                    if page["host"] != host or found != lines:
                        done += texts(waiting, found if page["host"] == host else None)
                        waiting, other = [], lines if page["host"] == host else None
                        host, lines = page["host"], found
                    own = (page["page_id"], page["url"])
                    if other is None:
                        waiting.append(own)
                    else:
                        done += texts([own], other)
                if done:
                    yield table(done)
        if waiting:
            yield table(texts(waiting, None))

    return near.select("page_id", "url", "html", "host").mapInArrow(extract, "page_id long, url string, text string, n_chars long")

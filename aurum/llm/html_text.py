"""The main text of web pages: page structure, and differences between neighbouring pages.

Pages are range-sorted by host and path, so pages with the nearest URLs meet
in one task however large a host is.  Each page's text lines are aligned
with those of the page before and after it (longest common subsequence);
lines that both have are the site's furniture and are deleted.  Lines inside
an article element are the page's own and stay, even where two pages carry
the same article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.url_filter import url_host, url_path

#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody tfoot thead title tr ul".split()
)
#: Elements that never hold the article's text, and those that never have an end tag.
NOISE_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark furniture.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe".split()
)
_WORD = re.compile(r"[a-z0-9]+")

#: ``WRAPPED`` text is furniture by a class name only, which layouts also give to what holds the article.
OWN, OTHER, WRAPPED, NOISE = "own", "other", "wrapped", "noise"


def _marks_noise(attrs: list[tuple[str, str | None]], *keys: str) -> bool:
    names = " ".join(v for k, v in attrs if v and k in keys).lower()
    return bool(names) and not NOISE_WORDS.isdisjoint(_WORD.findall(names))


class _Lines(HTMLParser):
    """Collects (text, kind) per block; kind says whether it stands in the article, in furniture or elsewhere."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []

    @property
    def kind(self) -> str:
        return self.open[-1][1] if self.open else OTHER

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.lines.append((text, self.kind))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.close_open("p")
        if tag in VOID:
            self.parts.append(" ")
            return
        self.open.append((tag, self.kind_of(tag, attrs)))

    def kind_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if self.kind == NOISE or tag in NOISE_TAGS or (tag == "header" and self.kind != OWN):
            return NOISE
        if tag not in ("html", "body", "main"):
            if _marks_noise(attrs, "id", "role"):
                return NOISE
            if _marks_noise(attrs, "class"):
                return NOISE if self.kind == OWN else WRAPPED
        return OWN if tag in ("article", "main") else self.kind

    def close_open(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all inside it, but no block around a paragraph."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag == "p" and self.open[i][0] in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag in ("td", "th"):
            self.parts.append(" ")
        self.close_open(tag)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, str]]:
    """The page's lines of text with their kinds; a tag cut off at the page's end is ignored."""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match(r"<[a-zA-Z/!?]|<$", html[last : last + 2]):
        html = html[:last]
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of lines (Hunt and Szymanski)."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[tuple[str, str]], neighbours: list[list[tuple[str, str]]]) -> tuple[str, int]:
    """The page's own text, and how many of its lines a neighbour shares.

    A neighbour with all text that could be the page's own is a copy, and
    tells nothing about furniture.
    """
    texts = [t for t, _ in lines]
    open_lines = {i for i, (_, kind) in enumerate(lines) if kind == OTHER}
    shared: set[int] = set()
    for other in neighbours:
        common = common_lines(texts, [t for t, _ in other])
        if not open_lines or not open_lines <= common:
            shared |= common
    own = [t for t, kind in lines if kind == OWN]
    rest = [t for i, (t, kind) in enumerate(lines) if kind == OTHER and i not in shared]
    return "\n".join(own or rest), len(shared)


def _extract(batches):
    """Stream sorted pages, holding the one before and the one after; copies in a row count as one page."""
    names = ["id", "url", "text", "n_shared"]

    def pages():
        same = None
        for batch in batches:
            for row in zip(*[batch.column(i) for i in range(4)]):
                page_id, url, host, html = (x.as_py() for x in row)
                lines = page_lines(html or "")
                if same and same[1:] == (host, lines):
                    same[0].append((page_id, url))
                    continue
                if same:
                    yield same
                same = [(page_id, url)], host, lines
        if same:
            yield same

    def extracted():
        before = page = None
        for after in pages():
            if page:
                yield from finish(before, page, after)
            before, page = page, after
        if page:
            yield from finish(before, page, None)

    def finish(before, page, after):
        near = [x[2] for x in (before, after) if x and x[1] == page[1]]
        found = main_text(page[2], near)
        return ((*copy, *found) for copy in page[0])

    rows, size = [], 0
    for row in extracted():
        rows.append(row)
        size += len(row[2])
        if size > 8_000_000 or len(rows) >= 10_000:
            yield _batch(rows, names)
            rows, size = [], 0
    if rows:
        yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col, url_col, text, n_chars, n_shared`` for every page.

    A block's white space becomes single spaces; blocks are joined by line
    feeds in page order.  Pages with an article (or main) element give its
    text; others all text outside menus, footers and the like that no
    neighbouring page of the host shares.  A NULL page has an empty text.
    Neighbours are taken within a partition of the sort, so a page at its
    border is compared with one neighbour instead of two.
    """
    order = ["host", "path", "id"]
    sorted_pages = (
        pages.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.col(url_col).alias("url"),
            url_host(url_col).alias("host"),
            F.col(html_col).alias("html"),
            url_path(url_col).alias("path"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    return sorted_pages.drop("path").mapInArrow(_extract, "id bigint, url string, text string, n_shared bigint").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"), "n_shared"
    )

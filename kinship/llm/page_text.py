"""Main text of web pages: markup regions and differences to the nearest page.

Pages are ordered by host and URL path, so a page's nearest page stands next
to it.  Copies of the page are passed over: they share all of its lines and
would leave nothing.  The text lines of both are aligned by their longest common
subsequence.  What they share and what no markup calls the article is part of
the site's frame, and goes.  Lines inside ``<article>`` or ``<main>`` stay even
if the nearest page has them too: sites publish one article under several
addresses.  Lines inside elements that are never main text (navigation, forms,
adverts, comments ...) go in any case.

Some sites wrap the whole page in a form, or in an element whose class only
mentions a sidebar.  An article in there still counts if it outweighs the text
around that wrapper; comments and teasers beside an article do not.

The order comes from a range partitioning on (host, path, page), so a host with
very many pages is dealt over many tasks.  The first page of a task is compared
with the page after it only.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search
    section summary table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FRAME = frozenset("""nav header footer aside form menu dialog head title script style noscript template button select
    iframe object svg canvas textarea search""".split())
FRAME_NAMES = regex.compile(r"""(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus
    |footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing
    |sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""", regex.X | regex.I)
ARTICLE, WRAPPED, OPEN, FRAMED = "article", "wrapped", "open", "framed"


class _Lines(HTMLParser):
    """Collects (text, region, frames around the region) for every block of text, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str, int]] = []
        self.words: list[str] = []
        self.stack: list[tuple[str, str, int]] = []  # open elements, the region inside each and the frames around it
        self.articles: set[int] = set()  # numbers of frames around <article> elements with text

    def region(self) -> tuple[str, int]:
        return self.stack[-1][1:] if self.stack else (OPEN, 0)

    def end_line(self) -> None:
        if text := " ".join("".join(self.words).split()):
            region, frames = self.region()
            self.lines.append((text, region, frames))
            if region in (ARTICLE, WRAPPED) and any(tag == "article" for tag, _, _ in self.stack):
                self.articles.add(frames)
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        inside, frames = self.region()
        named = any(k in ("class", "id", "role") and v and FRAME_NAMES.search(v) for k, v in attrs)
        if tag in ("article", "main"):
            if any(t not in FRAME for t, r, _ in self.stack if r == FRAMED):
                inside = WRAPPED
            else:  # also after a menu or header that was never closed
                inside, frames = WRAPPED if named else ARTICLE, 0
        elif named and tag not in ("html", "body") or tag in FRAME and not (tag == "header" and inside in (ARTICLE, WRAPPED)):
            inside, frames = FRAMED, frames + 1
        if (inside, frames) != self.region():
            self.end_line()
        self.stack.append((tag, inside, frames))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if self.stack[i][1:] != (self.stack[i - 1][1:] if i else (OPEN, 0)):
                    self.end_line()
                del self.stack[i:]
                break

    def handle_data(self, data: str) -> None:
        self.words.append(data)

    def article_frames(self) -> int:
        """Articles within so many frames are the page's; those deeper inside are comments or teasers."""
        sizes: dict[int, int] = {}
        for text, region, frames in self.lines:
            if region != FRAMED:
                sizes[frames] = sizes.get(frames, 0) + len(text)
        most = total = 0
        for frames in sorted(sizes):
            if sizes[frames] > total:
                most = frames
                if frames in self.articles:
                    break
            total += sizes[frames]
        return most


def page_lines(html: str) -> list[tuple[str, str]]:
    """Lines of text with their region: inside an article, in a frame element, or open.

    An article that is wrapped in a frame, or has a frame's name, has a region
    of its own: it stays, but does not prove that open lines are no main text.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    most = parser.article_frames()
    return [(text, FRAMED if region == WRAPPED and frames > most else region) for text, region, frames in parser.lines]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Indexes of ``lines`` that belong to a longest common subsequence with ``others``.

    Rows of the usual table are bit sets, so two pages of n and m lines take
    n * m / 64 steps.  Only every sqrt(n)-th row is kept; the way back computes
    the rows between them again, which keeps very long pages small in memory.
    """
    places: dict[str, list[int]] = {}
    for j, line in enumerate(others):
        places.setdefault(line, []).append(j)
    full = (1 << len(others)) - 1

    @functools.lru_cache(maxsize=64)  # lines that repeat often
    def found(line: str) -> int:
        bits = bytearray(len(others) // 8 + 1)
        for j in places.get(line, ()):
            bits[j >> 3] |= 1 << (j & 7)
        return int.from_bytes(bits, "little")

    def rows(row: int, part: list[str]) -> list[int]:
        out = [row]  # bit j is clear where the length grows at column j
        for line in part:
            hit = row & found(line) if line in places else 0
            row = ((row + hit) | (row - hit)) & full
            out.append(row)
        return out

    step = math.isqrt(len(lines)) + 1
    starts = range(0, len(lines), step)
    kept = [full]
    for start in starts:
        kept.append(rows(kept[-1], lines[start:start + step])[-1])
    shared, j = set(), len(others)

    def length(row: int) -> int:
        return j - (row & ((1 << j) - 1)).bit_count()

    for start, first in zip(reversed(starts), reversed(kept[:-1])):
        part = lines[start:start + step]
        table, i = rows(first, part), len(part)
        while i and j:
            if length(table[i - 1]) == length(table[i]):
                i -= 1
            elif part[i - 1] == others[j - 1]:
                shared.add(start + i - 1)
                i, j = i - 1, j - 1
            else:
                j -= 1
    return shared


def main_text(lines: list[tuple[str, str]], nearest: list[tuple[str, str]]) -> str:
    """The article's lines if the page marks an article, else what the nearest page does not share."""
    shared = shared_lines([text for text, _ in lines], [text for text, _ in nearest])
    marked = any(region == ARTICLE for _, region in lines)
    return "\n".join(text for i, (text, region) in enumerate(lines)
                     if region in (ARTICLE, WRAPPED) or region == OPEN and not marked and i not in shared)


def _own_lines(lines: list[tuple[str, str]]) -> list[str]:
    """What tells a page from its copies: all lines outside frame elements."""
    return [text for text, region in lines if region != FRAMED]


def _with_nearest(pages: Iterator[tuple]) -> Iterator[tuple]:
    """(page, lines, lines of the nearest page of the same host that is no copy) for pages in order of their URLs.

    Copies that stand together wait for the page after them, with one set of
    lines for all.
    """
    before = last = None  # the last page before the copies, and the last of them
    copies: list[tuple] = []
    own: list[str] = []

    for page in itertools.chain(pages, [None]):
        lines = _own_lines(page[3]) if page else []
        if last and (not page or page[0] != last[0] or lines != own):
            for path, row, text in copies:
                near = [(len(os.path.commonprefix([path, other[1]])), other[3])
                        for other in (before, page) if other and other[0] == last[0]]
                yield row, text, max(near, key=lambda found: found[0])[1] if near else []
            before, copies = last, []
        if page:
            copies.append((page[1], page[2], copies[0][2] if copies else page[3]))
            last, own = page, lines


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every page; text is empty where a page has no main text or is null.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by a line feed.  Pages without a URL count as one
    host.  If a host has only copies of one page, their lines stay.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    placed = pages.select(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1).alias("host"),
                          F.regexp_extract(url, r"^(?:[^/?#]*//[^/?#]*)?([^?#]*)", 1).alias("path"),
                          F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    order = ["host", "path", "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed():
            for batch in batches:
                host, path, ids, urls, html = batch.columns
                every = pa.array(range(batch.num_rows))
                named = ids.take(every), urls.take(every)  # copied, so that waiting pages do not hold the HTML
                for i in range(batch.num_rows):
                    yield host[i].as_py(), path[i].as_py(), (named, i), page_lines(html[i].as_py() or "")

        rows, texts = [], []

        def out() -> pa.RecordBatch:
            ids, urls = (pa.concat_arrays([named[k][i:i + 1] for named, i in rows]) for k in (0, 1))
            return pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string()),
                                               pa.array(map(len, texts), pa.int64())], names=names)

        for row, lines, nearest in _with_nearest(parsed()):
            rows.append(row)
            texts.append(main_text(lines, nearest))
            if len(rows) == 1_000:
                yield out()
                rows, texts = [], []
        if rows:
            yield out()

    names = [id_col, url_col, "text", "n_chars"]
    schema = StructType([StructField(id_col, pages.schema[id_col].dataType), StructField(url_col, StringType()),
                         StructField("text", StringType()), StructField("n_chars", LongType())])
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)

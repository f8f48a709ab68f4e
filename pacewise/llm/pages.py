"""Extract the main text of web pages.

Pages that a site makes from one template share the lines that are not content. So each page is paired with the page
of its host whose URL path is nearest, the lines of both are aligned by their longest common subsequence, and shared
lines are deleted. Copies of a page are no neighbours: they would leave nothing of it. Two things the page itself says
come first: lines that its markup names as menus, adverts and the like go even if no other page has them, and lines within
its marked article stay even if a copy of it is next door.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.columns import add_columns
from pacewise.operators.ordering import global_prefix_sum
from pacewise.session import shared_dir

#: Elements whose text is not shown as text.
_HIDDEN = set("head script style noscript template svg math iframe object select button textarea title".split())
#: Elements, and whole class, id or role names, that mark what is not the page's main text.
_ASIDE = set("nav header footer aside form dialog menu".split())
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header "
    "menu nav navbar navigation newsletter notice promo related share sidebar social sponsored subscribe".split()
)
#: Parts of a marked article may have any of these names as a subject. There, only the other names count.
_SUBJECTS = set(
    "banner footer header menu navigation notice promo related share sidebar social cookie cookies newsletter subscribe".split()
)
_TEXT_PARTS = {"section", "p"}
_MAIN = {"article", "main"}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that such words never mark.
_NEVER_NAMED = {"html", "body"} | _HEADINGS
_BLOCKS = set(
    "address article aside blockquote body caption dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Blocks that cannot stand in a paragraph: their start ends an open one.
_ENDS_P = _BLOCKS - set("body caption dd dt figcaption html li tbody td tfoot th thead tr".split())
#: Elements without an end tag end where the next of their kind starts, unless a list or table lies between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}} | {tag: {"p"} for tag in _ENDS_P}
_ENDS_WITHIN = set("ul ol dl table td th caption".split())
CONTENT, UNMARKED, BOILERPLATE = "content", "unmarked", "boilerplate"
#: Size of the largest table for aligning lines.
TABLE_BITS = 1 << 27


@dataclass
class _Article:
    """An article or main element. `named`: the elements around it, and itself, that only a name marks, as linked pairs."""

    tag: str
    named: tuple | None
    heading: bool = False
    size: int = 0


class _Lines(HTMLParser):
    """Collects the lines of a page, one per block, each with what its markup says about it.

    `unnamed` are the elements, by the number of their start tag, whose class, id and role do not count.
    """

    def __init__(self, unnamed: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.articles: list[_Article] = []
        self._unnamed, self._number = unnamed, 0
        self._open: list[tuple[str, str | None]] = []
        self._around: list[tuple[bool, tuple | None, _Article | None]] = [(False, None, None)]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []

    def _place(self) -> str | None:
        return self._open[-1][1] if self._open else UNMARKED

    def flush(self) -> None:
        if line := " ".join("".join(self._text).split()):
            self.lines.append((line, self._place() or UNMARKED))
        self._text = []

    def _close(self, at: int) -> None:
        self._n_open.subtract(tag for tag, _ in self._open[at:])
        del self._open[at:], self._around[at + 1 :]

    def _end_open(self, tag: str) -> None:
        """End what the start of `tag` ends."""
        ends = _ENDS.get(tag, set()) | ({"p"} if tag in ("li", "dt", "dd") else set())
        if not any(self._n_open[e] for e in ends):
            return
        found = None
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in ends:
                found = k
            if self._open[k][0] in _ENDS_WITHIN or found is not None and self._open[k][0] not in ("p", *ends):
                break
        if found is not None:
            self._close(found)

    def main_wrappers(self) -> frozenset[int]:
        """Elements that a name marks though they are or hold the page's main article.

        That is the main element, and the first article with a top heading, or the longest one if all are marked.
        """
        articles = [a for a in self.articles if a.tag == "article"]
        chosen = [a for a in self.articles if a.tag == "main"][:1]
        if headed := [a for a in articles if a.heading]:
            chosen.append(headed[0])
        elif articles and not any(a.size and a.named is None for a in articles):
            chosen.append(max(articles, key=lambda a: a.size))
        out = set()
        for named in (a.named for a in chosen):
            while named:
                out.add(named[0])
                named = named[1]
        return frozenset(out)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.flush()
        self._end_open(tag)
        if tag in _VOID:
            self._text.append(" " if tag == "br" else "")
            return
        place = self._place()
        self._number += 1
        words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()}
        if place == CONTENT:
            words -= _SUBJECTS if tag in _TEXT_PARTS else {"header"}
        by_name = bool(words & _ASIDE_NAMES)
        by_name = by_name and tag not in _NEVER_NAMED and self._number not in self._unnamed
        by_tag = tag in _HIDDEN or tag in _ASIDE and not (tag == "header" and place == CONTENT)
        aside, named, article = self._around[-1]
        aside, named = aside or by_tag, (self._number, named) if by_name else named
        if tag in _MAIN and not aside:
            article = _Article(tag, named)
            self.articles.append(article)
        elif tag == "h1" and article:
            article.heading = True
        if place is None or tag in _HIDDEN:
            place = None
        elif place == BOILERPLATE or by_name or by_tag:
            place = BOILERPLATE
        elif tag in _MAIN:
            place = CONTENT
        if place != self._place():
            self.flush()
        self._open.append((tag, place))
        self._around.append((aside, named, article))
        self._n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG a closing slash has no meaning, but for the void elements

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        at = next(k for k in range(len(self._open) - 1, -1, -1) if self._open[k][0] == tag)
        if tag in _BLOCKS or self._open[at][1] != (self._open[at - 1][1] if at else UNMARKED):
            self.flush()
        self._close(at)

    def handle_data(self, data: str) -> None:
        if self._place() is not None:
            self._text.append(data)
            if article := self._around[-1][2]:
                article.size += len(data)


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """(line, CONTENT | UNMARKED | BOILERPLATE) of each visible block, white space made single spaces."""

    def parsed(unnamed: frozenset[int]) -> _Lines:
        parser = _Lines(unnamed)
        parser.feed(html or "")
        parser.close()
        parser.flush()
        return parser

    page = parsed(frozenset())
    wrappers = page.main_wrappers()
    return parsed(wrappers).lines if wrappers else page.lines


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each start of `a`, a number whose bit j is 0 where its longest common subsequence with `b` grows at place j."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    for line in a:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        yield row


def _sizes(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of `a` and each start of `b`, the empty one included."""
    last = 0
    for last in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(b) // 8 + 1, "little"), np.uint8), count=len(b), bitorder="little")
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def common_subsequence(a: list[int], b: list[int]) -> set[int]:
    """Places in `a` of a longest common subsequence with `b`, by bit-parallel dynamic programming.

    Long lists are first cut in two where the halves have most in common, so that memory stays below `TABLE_BITS`.
    """
    if len(a) > 1 and len(a) * len(b) > TABLE_BITS:
        half = len(a) // 2
        cut = int(np.argmax(_sizes(a[:half], b) + _sizes(a[:half - 1 : -1], b[::-1])[::-1]))
        return common_subsequence(a[:half], b[:cut]) | {half + i for i in common_subsequence(a[half:], b[cut:])}
    rows = list(_rows(a, b))
    out, i, j = set(), len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        elif i and not rows[i - 1] >> j & 1:
            i -= 1
        else:
            out.add(i)
            i, j = i - 1, j - 1
    return out


def _hashes(lines: list[tuple[str, str]]) -> list[int]:
    """Hashes of the lines that a neighbour can decide: those that no markup settles."""
    return [xxhash.xxh3_64_intdigest(line) - (1 << 63) for line, place in lines if place == UNMARKED]


def main_text(lines: list[tuple[str, str]], neighbour: list[int] | None) -> str:
    """The lines that are left once shared ones and marked boilerplate are deleted; a marked article stands alone."""
    unmarked = [text for text, place in lines if place == UNMARKED]
    shared = common_subsequence(_hashes(lines), neighbour or [])
    left = [text for k, text in enumerate(unmarked) if k not in shared]
    return "\n".join([text for text, place in lines if place == CONTENT] or left)


def _common_path(a: str, b: str) -> Column:
    """How many leading parts two URL paths share."""
    same = F.zip_with(F.split(a, "/"), F.split(b, "/"), lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1)


def nearest_pages(pages: DataFrame) -> DataFrame:
    """`page_id` and the line hashes (`neighbour`) of the page nearest to it by URL path.

    Of the pages before and after it in the order of its host's URL paths, that is the one with the longer common path,
    unless it has all lines of the page. Pages of a host with the same lines take one place in that order and get the
    same neighbour. Pages without a line to decide take no part.
    """

    def hashed(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([_hashes(page_lines(h)) for h in part.column("html").to_pylist()], pa.list_(pa.int64()))]

    shared_dir(pages.sparkSession)
    url = F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    known = pages.where("page_id is not null and url is not null").select("page_id", url.alias("path"), "html")
    lines = add_columns(known, "lines array<bigint>", hashed, "html").drop("html").dropDuplicates(["page_id"])
    lines = lines.where(F.size("lines") > 0).withColumn("copy", F.sha2(F.to_json("lines"), 256))
    lines = lines.withColumn("host", F.substring_index("path", "/", 1)).checkpoint()
    first = lines.groupBy("host", "copy").agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
    placed = global_prefix_sum(first, ["host", "path", "copy"])
    both = placed
    for k, side in ((1, "before"), (-1, "after")):
        beside = placed.select(
            (F.col("position") + k).alias("position"), F.col("host").alias(f"host_{side}"),
            F.col("path").alias(f"path_{side}"), F.col("lines").alias(side),
        )
        both = both.join(beside, "position", "left")
        usable = (F.col("host") == F.col(f"host_{side}")) & (F.size(F.array_except("lines", side)) > 0)
        both = both.withColumn(f"near_{side}", F.when(usable, _common_path("path", f"path_{side}")).otherwise(-1))
    choice = F.when(F.greatest("near_before", "near_after") < 0, None).when(
        F.col("near_before") >= F.col("near_after"), F.col("before")
    ).otherwise(F.col("after"))
    return lines.select("page_id", "host", "copy").join(
        both.select("host", "copy", choice.alias("neighbour")), ["host", "copy"]
    ).select("page_id", "neighbour")


def extract_text(pages: DataFrame) -> DataFrame:
    """`pages` (`page_id`, `url`, `html`) with their main `text` and its length `n_chars` in code points.

    Blocks are joined by one line feed. A null or empty page has an empty text. A page without `url` or `page_id`, or
    alone on its host, has no neighbour and loses marked lines only.
    """

    def cleaned(part: pa.RecordBatch) -> list[pa.Array]:
        pairs = zip(part.column("html").to_pylist(), part.column("neighbour").to_pylist())
        texts = [main_text(page_lines(html), neighbour) for html, neighbour in pairs]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    rows = pages.drop("neighbour").join(nearest_pages(pages), "page_id", "left")
    return add_columns(rows, "text string, n_chars long", cleaned, "html").drop("neighbour")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")

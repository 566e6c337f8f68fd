"""Main text of web pages by comparing each page with its neighbours on the site.

Pages whose URL paths stand next to each other within a host come from the same
template. On every page, the text lines outside a marked article are aligned with those of
its neighbours by longest common subsequence, and lines that both have are deleted as parts
of the template. Of the lines that are left, menus, footers, adverts and the like are no main
text either. Lines of a marked article always stay: an ordinary sentence may well stand in
two neighbouring articles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.neighbours import with_next
from lookalike.llm.tables import read_table, store
from lookalike.operators.ordering import number_rows

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
CONTENT = frozenset(["article", "main"])
LEFT_OUT = frozenset("aside button datalist dialog footer form head iframe menu nav noscript script select style svg template textarea title".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
LEFT_OUT_ROLES = frozenset("banner complementary contentinfo dialog form menu navigation search".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

ARTICLE, OPEN, TEMPLATE = "article", "open", "template"


class PageLines(HTMLParser):
    """Collects the text of each block with its place: in an article, in the template's parts, or open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.content: list[str] = []
        self.left_out: list[str] = []

    def place(self) -> str:
        return TEMPLATE if self.left_out else ARTICLE if self.content else OPEN

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text = []
        if line:
            self.lines.append((line, self.place()))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        values = {name: value or "" for name, value in attrs}
        names = f"{values.get('class', '')} {values.get('id', '')}".lower().replace("_", "-").split()
        named = any(name in LEFT_OUT_NAMES or name.split("-")[0] in LEFT_OUT_NAMES for name in names)
        if tag in CONTENT and not named:
            self.left_out = self.left_out if self.content else []  # a part left open before the article ends here
            self.content.append(tag)
        elif self.left_out and tag == self.left_out[0]:
            self.left_out.append(tag)
        elif not self.left_out and (
            tag in LEFT_OUT or named or tag == "header" and not self.content or values.get("role", "").lower() in LEFT_OUT_ROLES
        ):
            if tag not in ("html", "body"):
                self.left_out.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.left_out and tag == self.left_out[0]:
            self.left_out.pop()
        elif tag in CONTENT and self.content:
            self.content.pop()
            self.left_out = []

    def handle_data(self, data: str) -> None:
        if not self.left_out or self.left_out[0] not in ("script", "style", "head", "title"):
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """The text lines of a page in order, each with its place."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def common_lines(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence of two lists."""
    shorter = min(len(left), len(right))
    same = next((i for i in range(shorter) if left[i] != right[i]), shorter)
    places = defaultdict(list)
    for j in range(len(right) - 1, same - 1, -1):
        places[right[j]].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(same, len(left)):
        for j in places.get(left[i], ()):
            at = bisect_left(ends, j)
            chain = (i, j, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[at], chains[at] = j, chain
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[:2])
        chain = chain[2]
    return [(i, i) for i in range(same)] + found[::-1]


def template_lines(left: Sequence[int], right: Sequence[int]) -> tuple[list[int], list[int]]:
    """Places of the lines that two pages share as parts of their template, for each of them.

    A line repeated without another between, as in tables, counts as one. If one page has
    nothing of its own, it is a copy or an excerpt and tells nothing about the template.
    """
    starts = [[i for i, line in enumerate(lines) if not i or line != lines[i - 1]] for lines in (left, right)]
    pairs = common_lines([left[i] for i in starts[0]], [right[j] for j in starts[1]])
    if len(pairs) == min(map(len, starts)):
        return [], []
    ends = [[*own[1:], len(lines)] for own, lines in zip(starts, (left, right), strict=True)]
    return tuple([i for pair in pairs for i in range(starts[side][pair[side]], ends[side][pair[side]])] for side in (0, 1))


def _numbered(lines: list[tuple[str, str]]) -> list[dict[str, str | int | None]]:
    """The lines of a page; those outside an article are numbered from 0."""
    number = count()
    return [{"text": text, "place": place, "outside": None if place == ARTICLE else next(number)} for text, place in lines]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("place", pa.string()), ("outside", pa.int32())]))
    for batch in batches:
        lines = [_numbered(page_lines(html)) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(lines, kind)], ["page_id", "url", "lines"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Template lines of both pages of each pair of neighbours."""
    for batch in batches:
        rows, shared = [], []
        for row in batch.to_pylist():
            if row["host"] and row["host"] == row["next_host"]:
                # An article is something that its page alone has.
                left = [*row["hashes"], *["article"] * row["marked"]]
                right = [*row["next_hashes"], *["next article"] * row["next_marked"]]
                pair = template_lines(left, right)
                for number, lines in zip(("row", "next_row"), pair, strict=True):
                    if lines:
                        rows.append(row[number])
                        shared.append(lines)
        yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int64()), "shared": pa.array(shared, pa.list_(pa.int32()))})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``.

    Reads ``page_id``, ``url`` and ``html`` and returns one row for each input row. The text
    has the lines of marked articles and those outside template parts that no neighbour
    shares, joined by a line feed. A null or empty page gives an empty text, a page without
    URL has no neighbours.
    """
    parsed = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _parse, "page_id long, url string, lines array<struct<text:string,place:string,outside:int>>"
    )
    parsed = parsed.withColumn("marked", F.exists("lines", lambda line: line.place == ARTICLE))
    parsed = store(parsed.withColumn("row", F.monotonically_increasing_id()), "page-lines")
    parts = r"^[a-z][a-z0-9+.-]*://([^/?#]+)([^?#]*)"
    outside = F.filter("lines", lambda line: line.place != ARTICLE)
    site = parsed.select(
        "row",
        "marked",
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), parts, 1).alias("host"),
        F.regexp_extract(F.coalesce("url", F.lit("")), "(?i)" + parts, 2).alias("path"),
        F.transform(outside, lambda line: F.xxhash64(line.text)).alias("hashes"),
    )
    ordered = number_rows(site, [F.col("host"), F.col("path"), F.col("row")], "number", "long").drop("path")
    shared = with_next(ordered, "number", ["host", "row", "marked", "hashes"]).mapInArrow(_shared, "row long, shared array<int>")
    shared = shared.groupBy("row").agg(F.flatten(F.collect_list("shared")).alias("shared"))  # from two neighbours at most

    # Only open lines depend on what neighbours share, so no other page's text is shuffled.
    def own(shared: Column) -> Column:
        return F.filter("lines", lambda line: (line.place == ARTICLE) | (line.place == OPEN) & ~F.array_contains(shared, line.outside))

    none, is_open = F.array().cast("array<int>"), F.exists("lines", lambda line: line.place == OPEN)
    chosen = parsed.where(~is_open).select("page_id", "url", own(none).alias("chosen")).union(
        parsed.where(is_open).join(shared, "row", "left").select("page_id", "url", own(F.coalesce("shared", none)).alias("chosen"))
    )
    return chosen.select("page_id", "url", F.array_join(F.transform("chosen", lambda line: line.text), "\n").alias("text"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))

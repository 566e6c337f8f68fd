"""Product fields from stored HTML pages.

Pages are parsed inside ``mapInArrow`` tasks with the standard library's
lenient ``html.parser``; Spark partitions the page table and each task handles
Arrow batches of pages. Only the markup walk runs in Python: the field cleaning
that follows (names, ratings, links, flattening) is native Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.functions.text import WS, col_, flatten_text, strip_unicode

PREMIUM_ROOT = "https://www.premium-beauty.example"
BUDGET_ROOT = "https://www.budget-drugstore.example"
INGREDIENTS_DIV_ID = "product-ingredients"

# Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements rendered on lines of their own.
BLOCK = {
    "address", "article", "aside", "blockquote", "details", "dialog", "dd", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li",
    "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tr", "td", "th", "ul",
}
SKIP_TEXT = {"script", "style"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self):
        """Descendant elements in document order (not the node itself)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def texts(self):
        """Text nodes of the subtree in document order."""
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, Node):
                if item.tag not in SKIP_TEXT:
                    stack.extend(reversed(item.children))
            else:
                yield item

    def text(self, sep: str = "") -> str:
        """Text nodes, each stripped, empty ones dropped, joined with ``sep``."""
        return sep.join(t.strip() for t in self.texts() if t.strip())

    def raw_text(self) -> str:
        return "".join(self.texts())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        siblings = self.current.children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data  # the parser delivers text around a bare "<" in pieces
        else:
            siblings.append(data)


def parse_html(html: str | None) -> Node:
    """A lenient document tree; broken or empty markup gives a partial or empty tree."""
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except Exception:
        pass
    return builder.root


_INLINE_WS = re.compile(r"[ \t\n\r\f]+")
_LINE_END = object()


def rendered_text(node: Node | None) -> str | None:
    """Browser-like text: a line break at each ``br`` and block boundary, lines
    trimmed, empty lines dropped; null when nothing is left."""
    if node is None:
        return None
    parts: list[str] = []
    pending: list = list(reversed(node.children))
    while pending:
        item = pending.pop()
        if item is _LINE_END or isinstance(item, Node) and item.tag == "br":
            parts.append("\n")
        elif isinstance(item, str):
            parts.append(_INLINE_WS.sub(" ", item))
        elif item.tag not in SKIP_TEXT:
            edge = [_LINE_END] if item.tag in BLOCK else []
            pending += [*edge, *reversed(item.children), *edge]
    lines = [line.strip() for line in "".join(parts).split("\n")]
    out = "\n".join(line for line in lines if line)
    return out or None


# ---------------------------------------------------------------- field rules
#
# Every page kind is a table of fields. A field names the elements that may hold it, in
# order of preference; the first one that the page has decides. Inside it, a reading
# names the part to take and how to turn it into text.


@dataclass(frozen=True)
class Pick:
    """Selects the first element with this tag and attribute; ``word`` asks for one of the attribute's words, ``part`` for a part of it."""

    tag: str | None = None
    attribute: str | None = None
    value: str | None = None
    match: str = "whole"

    def __call__(self, node: Node) -> Node | None:
        return next(self.all(node), None)

    def all(self, node: Node) -> Iterator[Node]:
        return (found for found in node.iter() if self.tag in (None, found.tag) and self._accepts(found))

    def _accepts(self, node: Node) -> bool:
        if self.attribute is None:
            return True
        own = node.attrs.get(self.attribute)
        if own is None or self.match == "whole":
            return own == self.value
        return self.value in (own.split() if self.match == "word" else own)


def dmid(name: str, tag: str | None = None) -> Pick:
    return Pick(tag, "data-dmid", name)


def block(name: str, tag: str | None = None) -> Pick:
    return Pick(tag, "data-qa-block", name)


def joined(separator: str = "") -> Callable[[Node], str]:
    return lambda node: node.text(separator)


def attribute(*names: str, otherwise: Callable[[Node], str | None] = lambda node: None) -> Callable[[Node], str | None]:
    """The first of these attributes that is not empty."""
    return lambda node: next(filter(None, map(node.attrs.get, names)), None) or otherwise(node)


def matching(pattern: str) -> Callable[[Node], str]:
    """The first match in the element's raw text."""
    return lambda node: (re.findall(pattern, node.raw_text()) or [""])[0].strip()


WHOLE = None


@dataclass(frozen=True)
class Place:
    """An element and its readings: the first part that exists is read. ``WHOLE`` is the element itself."""

    element: Pick
    readings: tuple[tuple[Pick | None, Callable[[Node], str | None]], ...] = ((WHOLE, joined()),)

    def read(self, element: Node, missing: str | None) -> str | None:
        for part, read in self.readings:
            found = element if part is WHOLE else part(element)
            if found is not None:
                return read(found)
        return missing


def read_fields(node: Node, fields: dict[str, tuple[Place, ...]], missing: str | None = "") -> dict[str, str | None]:
    """All fields of a table; one without any of its elements gets ``missing``."""
    row = {}
    for name, places in fields.items():
        held = ((place, place.element(node)) for place in places)
        place, element = next((pair for pair in held if pair[1] is not None), (None, None))
        row[name] = missing if place is None else place.read(element, missing)
    return row


LISTING_CARD = {
    "brand": (Place(block("product_brand")),),
    "series": (Place(block("product_series")),),
    "product_type": (Place(block("product_type")),),
    "price": (Place(block("product_price")),),
    "uvp_price": (Place(block("product_rrpprice")),),
    "base_price": (Place(block("product_baseprice")),),
}


def premium_fields(ingredients_id: str) -> dict[str, tuple[Place, ...]]:
    def in_heading(part: Pick) -> tuple[Place, ...]:
        readings = ((part, joined()),)
        return Place(Pick("h1", "data-nc", "typography-next"), readings), Place(Pick("h1"), readings)

    details = Pick("span", "class", "pdp-product-info-details", "word")
    return {
        "brand": in_heading(block("product_brand_name", "a")),
        "product_name": in_heading(block("product_name", "span")),
        "ingredients": (Place(Pick("div", "id", ingredients_id), ((details, joined(", ")),)),),
    }


SEARCH_TILE = {
    name: (Place(dmid(element), ((WHOLE, rendered_text),)),)
    for name, element in {
        "brand": "product-brand",
        "raw_name": "product-description",
        "price": "price-localized",
        "base_price": "price-infos",
        "availability": "overview-availability-container",
    }.items()
} | {
    "rating_label": (Place(dmid("product-tile-rating"), ((WHOLE, attribute("aria-label", otherwise=lambda e: rendered_text(e) or "")),)),),
}
TILE_IMAGES = (Pick("img"), attribute("src", "data-src"))

_RATING = ((WHOLE, attribute("aria-label", otherwise=Node.raw_text)),)
BUDGET_DETAIL = {
    "brand": (Place(dmid("product-brand")),),
    "product_name": (Place(dmid("detail-page-headline-product-title", "h1"), ((Pick("span"), joined()), (WHOLE, joined()))),),
    "price": (Place(dmid("price-localized")), Place(dmid("buybox"), ((WHOLE, matching(r"\d+[.,]\d+\s*€")),))),
    "base_price": (Place(dmid("price-infos")),),
    "rating_label": (Place(dmid("product-tile-rating"), _RATING), Place(dmid("product-rating"), _RATING)),
    "ingredients": (
        Place(dmid("Inhaltsstoffe-content"), ((Pick("div", "class", "whitespace-pre-line", "part"), joined()), (WHOLE, joined(" ")))),
    ),
}


# ---------------------------------------------------------------- per-page extractors


def listing_cards(page_id: int, html: str, root: str = PREMIUM_ROOT) -> list[dict]:
    section = block("product-section", "div")(parse_html(html))
    cards = Pick("a", "data-nc", "card").all(section) if section is not None else ()
    return [
        {"page_id": page_id, "card_no": i, **read_fields(card, LISTING_CARD), "url": root + card.attrs.get("href", "")}
        for i, card in enumerate(cards, start=1)
    ]


def premium_detail(page_id: int, url: str, html: str, ingredients_id: str = INGREDIENTS_DIV_ID) -> dict:
    return {"page_id": page_id, "url": url, **read_fields(parse_html(html), premium_fields(ingredients_id))}


def search_tiles(page_id: int, subcategory: str | None, html: str) -> list[dict]:
    rows = []
    picture, address = TILE_IMAGES
    for i, tile in enumerate(dmid("product-tile").all(parse_html(html)), start=1):
        frame = dmid("product-image-container")(tile)
        image = (picture(frame) if frame is not None else None) or picture(tile)
        rows.append(
            {
                "page_id": page_id,
                "tile_no": i,
                "subcategory": subcategory,
                **read_fields(tile, SEARCH_TILE, missing=None),
                "gtin": tile.attrs.get("data-gtin") or None,
                "dan": tile.attrs.get("data-dan") or None,
                "hrefs": [link.attrs.get("href", "") for link in Pick("a").all(tile)],
                "image_url": address(image) if image is not None else None,
            }
        )
    return rows


def budget_detail(page_id: int, url: str, html: str) -> dict:
    return {"page_id": page_id, "url": url, **read_fields(parse_html(html), BUDGET_DETAIL)}


def rating_elements(page_id: int, page_kind: str, html: str) -> list[dict]:
    rows = []
    wanted = {"product-tile-rating", "product-rating"}
    ratings = (el for el in parse_html(html).iter() if el.attrs.get("data-dmid") in wanted)
    for i, el in enumerate(ratings, start=1):
        text = rendered_text(el) if page_kind == "budget_search" else el.raw_text()
        rows.append({"page_id": page_id, "element_no": i, "label": el.attrs.get("aria-label") or text or ""})
    return rows


# ---------------------------------------------------------------- Spark wiring


def _map_pages(pages: DataFrame, schema: str, per_page) -> DataFrame:
    """Run ``per_page(row) -> list[dict]`` over the pages, batch by batch, in the executors.

    The parser code of this module travels with the task by value, so the
    executors need no installed copy of the package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out_schema = pages.sparkSession.createDataFrame([], schema).schema
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in out_schema.fields])

    def run(batches):
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                rows.extend(per_page(page))
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return pages.mapInArrow(run, out_schema)


def _arrow_type(simple: str):
    return {
        "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<string>": pa.list_(pa.string()),
    }[simple]


def _pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(F.col("page_kind") == kind).select("page_id", "url", "subcategory", "page_kind", "html")


LISTING_SCHEMA = (
    "page_id bigint, card_no int, brand string, series string, product_type string, price string, "
    "uvp_price string, base_price string, url string"
)
PREMIUM_DETAIL_SCHEMA = "page_id bigint, url string, brand string, product_name string, ingredients string"
TILE_SCHEMA = (
    "page_id bigint, tile_no int, subcategory string, brand string, raw_name string, price string, "
    "base_price string, rating_label string, availability string, gtin string, dan string, "
    "hrefs array<string>, image_url string"
)
BUDGET_DETAIL_SCHEMA = (
    "page_id bigint, url string, brand string, product_name string, price string, base_price string, "
    "rating_label string, ingredients string"
)


def extract_listing_cards(pages: DataFrame, root: str = PREMIUM_ROOT) -> DataFrame:
    """One row per product card of the premium listing pages, in document order."""
    return _map_pages(_pages(pages, "premium_listing"), LISTING_SCHEMA, lambda p: listing_cards(p["page_id"], p["html"], root))


def extract_premium_detail(pages: DataFrame, ingredients_id: str = INGREDIENTS_DIV_ID) -> DataFrame:
    """Brand, name and ingredients of each premium detail page; a failed page gives only its url."""
    return _map_pages(
        _pages(pages, "premium_detail"), PREMIUM_DETAIL_SCHEMA,
        lambda p: [premium_detail(p["page_id"], p["url"], p["html"], ingredients_id)],
    )


def raw_search_tiles(pages: DataFrame) -> DataFrame:
    return _map_pages(
        _pages(pages, "budget_search"), TILE_SCHEMA, lambda p: search_tiles(p["page_id"], p["subcategory"], p["html"])
    )


def clean_product_names(raw: Column | str, brand: Column | str) -> Column:
    """Remove a leading brand (case-sensitive) and a trailing review count after a line break."""
    raw, brand = col_(raw), col_(brand)
    starts = brand.isNotNull() & (brand != "") & F.coalesce(raw.startswith(brand), F.lit(False))
    rest = raw.substr(F.length(brand) + 1, F.lit(1 << 30))
    cut = strip_unicode(F.regexp_replace(rest, r"^[\n ]+", ""))
    name = F.when(starts, cut).otherwise(raw)
    name = strip_unicode(F.regexp_replace(name, rf"(?U){WS}*\n{WS}*\(\d+[^)]*\){WS}*$", ""))
    return F.when(name != "", name)


def parse_rating(label: Column | str) -> Column:
    """The star rating of a German rating label, comma read as a dot; null when absent."""
    found = F.regexp_extract(col_(label), r"(?U)(\d[.,]\d)\s*von\s*5", 1)
    return F.when(found != "", F.translate(found, ",", "."))


def parse_review_count(label: Column | str) -> Column:
    """The review count of a German rating label; null when absent."""
    found = F.regexp_extract(col_(label), r"(?U)bei\s*(\d+)\s*Bewertung", 1)
    return F.when(found != "", found)


def resolve_product_links(hrefs: Column | str, root: str = BUDGET_ROOT) -> Column:
    """First non-empty href without cart, wishlist or shoppinglist, made absolute."""
    ok = F.filter(
        col_(hrefs),
        lambda h: (h != "") & ~h.contains("cart") & ~h.contains("wishlist") & ~h.contains("shoppinglist"),
    )
    first = F.get(ok, 0)
    return F.when(first.startswith("http"), first).otherwise(F.concat(F.lit(root), first))


def extract_search_tiles(pages: DataFrame, root: str = BUDGET_ROOT) -> DataFrame:
    """One row per product tile of the budget search pages; tiles with neither gtin nor url dropped."""
    raw = raw_search_tiles(pages)
    out = raw.select(
        "page_id", "tile_no", "subcategory", "brand",
        clean_product_names("raw_name", "brand").alias("name"),
        "price", "base_price",
        parse_rating("rating_label").alias("rating"),
        parse_review_count("rating_label").alias("review_count"),
        "availability", "gtin", "dan",
        resolve_product_links("hrefs", root).alias("product_url"),
        "image_url",
    )
    return out.filter(F.col("gtin").isNotNull() | F.col("product_url").isNotNull())


def extract_budget_detail(pages: DataFrame) -> DataFrame:
    """Brand, name, price, base price, rating, reviews and ingredients of each budget detail page."""
    raw = _map_pages(
        _pages(pages, "budget_detail"), BUDGET_DETAIL_SCHEMA, lambda p: [budget_detail(p["page_id"], p["url"], p["html"])]
    )
    out = raw.select(
        "page_id", "url", "brand", "product_name", "price", "base_price",
        F.coalesce(parse_rating("rating_label"), F.lit("")).alias("rating"),
        F.coalesce(parse_review_count("rating_label"), F.lit("")).alias("review_count"),
        "ingredients",
    )
    return flatten_columns(out, ["brand", "product_name", "price", "base_price", "rating", "review_count", "ingredients"])


def flatten_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Line breaks become spaces and values are trimmed, in the given string columns."""
    return df.select(*[flatten_text(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def rating_labels(pages: DataFrame) -> DataFrame:
    """Every rating element of the stored pages with its label."""
    return _map_pages(
        pages.select("page_id", "page_kind", "html"),
        "page_id bigint, element_no int, label string",
        lambda p: rating_elements(p["page_id"], p["page_kind"], p["html"]),
    )


def tile_names(pages: DataFrame) -> DataFrame:
    """Raw rendered description and brand of every product tile, with the cleaned name."""
    raw = raw_search_tiles(pages)
    return raw.select(
        "page_id", "tile_no", F.col("raw_name").alias("raw"), "brand",
        clean_product_names("raw_name", "brand").alias("name"),
    )


def attribute_census(pages: DataFrame, attribute: str) -> DataFrame:
    """Distinct values of an HTML attribute across all pages, with the pages holding each."""
    name = re.escape(attribute)
    values = pages.select(
        "page_id",
        F.array_distinct(
            F.array_union(
                F.regexp_extract_all(F.col("html"), F.lit(f'{name}="([^"\']+)"'), 1),
                F.regexp_extract_all(F.col("html"), F.lit(f"{name}='([^\"']+)'"), 1),
            )
        ).alias("values"),
    )
    return values.select("page_id", F.explode("values").alias("value")).groupBy("value").agg(
        F.count("*").cast("bigint").alias("n_pages")
    )

"""Catalog conformance: current bronze rows to one product table per retailer.

Premium products come from listing cards joined to detail pages by URL; budget
products from search tiles joined to their product page. Every product that
reaches silver gets an id that is stable across reruns and partitionings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.functions.ingredients import VOCABULARY, Vocabulary, canonical_tokens, cleaned_tokens, ingredient_list
from lookalike.functions.prices import parse_price
from lookalike.functions.text import blank_to_null, is_blank
from lookalike.operators.components import connected_components
from lookalike.schemas import BUDGET, PREMIUM
from lookalike.sources.feeds import Landing
from lookalike.sources.storage import stored

CATALOG_COLUMNS = ["source", "url", "brand", "product_name", "price_eur", "rating", "review_count"]
PRODUCT_COLUMNS = ["url", "brand", "product_name", "price_eur", "ingredients"]

# Copies of one product row are numbered in chunks of this size, so that a
# group of identical rows is spread over many tasks instead of one.
ID_CHUNK = 4096
# Products per task while their ingredients are listed row by row.
TASK_PRODUCTS = 16384


def conform_premium_listing(listing: DataFrame) -> DataFrame:
    """Premium listing rows: trimmed url and brand, the series as name, parsed price."""
    return listing.select(
        blank_to_null("url").alias("url"),
        blank_to_null("brand").alias("brand"),
        blank_to_null("series").alias("product_name"),
        parse_price("price").alias("price_eur"),
    ).filter(F.col("url").isNotNull())


def premium_details(detail: DataFrame) -> DataFrame:
    """Premium detail rows with a url: trimmed url and ingredient text."""
    return detail.select(
        blank_to_null("url").alias("url"),
        blank_to_null("ingredients").alias("ingredients_raw"),
    ).filter(F.col("url").isNotNull())


def join_listing_details(listing: DataFrame, detail: DataFrame) -> DataFrame:
    """Inner equi-join of listing and detail rows on url, without deduplication.

    A URL with ``a`` listing rows and ``d`` detail rows gives ``a * d`` rows; AQE
    splits a skewed URL partition.
    """
    return conform_premium_listing(listing).join(premium_details(detail), "url", "inner").select(
        "url", "brand", "product_name", "price_eur", "ingredients_raw"
    )


def chosen_budget_details(detail: DataFrame) -> DataFrame:
    """One detail row per url: the smallest by (brand, product_name, price, ingredients), nulls first."""
    cleaned = detail.select(
        blank_to_null("url").alias("url"),
        F.struct(
            blank_to_null("brand").alias("brand"),
            blank_to_null("product_name").alias("product_name"),
            blank_to_null("price").alias("price"),
            blank_to_null("ingredients").alias("ingredients"),
        ).alias("d"),
    ).filter(F.col("url").isNotNull())
    # min over a struct compares field by field with nulls first; the partial
    # aggregation keeps a repeated URL from landing in one task.
    return cleaned.groupBy("url").agg(F.min("d").alias("d")).select("url", "d.*")


def merge_tiles_details(tiles: DataFrame, detail: DataFrame) -> DataFrame:
    """Budget catalog: each tile with its product page's brand, name, price and ingredients.

    One row per tile row, repeats and both subcategories included. The tile's own
    brand, name and price are not used; its rating and review count are carried.
    """
    t = tiles.select(
        blank_to_null("subcategory").alias("subcategory"),
        blank_to_null("product_url").alias("product_url"),
        blank_to_null("gtin").alias("gtin"),
        blank_to_null("rating").alias("rating_search"),
        blank_to_null("review_count").alias("review_count_search"),
    )
    d = chosen_budget_details(detail).withColumnRenamed("url", "product_url")
    return t.join(d, "product_url", "left").select(
        "subcategory", "product_url", "gtin", "brand", "product_name", "price", "ingredients",
        "rating_search", "review_count_search",
    )


def tile_detail_pairs(tiles: DataFrame, detail: DataFrame) -> DataFrame:
    """Tiles that have a product page, with both the tile's and the page's brand and price."""
    t = tiles.select(
        blank_to_null("product_url").alias("product_url"),
        blank_to_null("subcategory").alias("subcategory"),
        blank_to_null("brand").alias("tile_brand"),
        blank_to_null("price").alias("tile_price"),
    ).filter(F.col("product_url").isNotNull())
    d = chosen_budget_details(detail).select(
        F.col("url").alias("product_url"), F.col("brand").alias("detail_brand"), F.col("price").alias("detail_price")
    )
    return t.join(d, "product_url", "inner")


def conform_catalog(landing: Landing) -> DataFrame:
    """Both retailers' current rows in common catalog columns; rows without url dropped."""
    premium = conform_premium_listing(landing.current("premium_listing")).select(
        F.lit(PREMIUM).alias("source"), "url", "brand", "product_name", "price_eur",
        F.lit(None).cast("double").alias("rating"), F.lit(None).cast("string").alias("review_count"),
    )
    merged = merge_tiles_details(landing.current("budget_tiles"), landing.current("budget_detail"))
    budget = merged.select(
        F.lit(BUDGET).alias("source"),
        F.col("product_url").alias("url"),
        "brand", "product_name",
        parse_price("price").alias("price_eur"),
        F.col("rating_search").try_cast("double").alias("rating"),
        F.col("review_count_search").alias("review_count"),
    ).filter(F.col("url").isNotNull())
    return premium.unionByName(budget)


def premium_products(landing: Landing) -> DataFrame:
    """Premium rows that reach silver: joined listing and detail rows with ingredients."""
    joined = join_listing_details(landing.current("premium_listing"), landing.current("premium_detail"))
    return joined.filter(~is_blank("ingredients_raw")).select(
        F.lit(PREMIUM).alias("source"), "url", "brand", "product_name", "price_eur",
        F.col("ingredients_raw").alias("ingredients"),
    )


def budget_products(landing: Landing) -> DataFrame:
    """Budget rows that reach silver: tiles with a url and a detail page with ingredients."""
    merged = merge_tiles_details(landing.current("budget_tiles"), landing.current("budget_detail"))
    return merged.filter(F.col("product_url").isNotNull() & ~is_blank("ingredients")).select(
        F.lit(BUDGET).alias("source"),
        F.col("product_url").alias("url"),
        "brand", "product_name",
        parse_price("price").alias("price_eur"),
        "ingredients",
    )


def catalog_products(landing: Landing) -> DataFrame:
    """Rows of both catalogs that reach silver, before ids and tokens."""
    return premium_products(landing).unionByName(budget_products(landing))


def _content_key(columns: list[str]) -> F.Column:
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in columns])))


def collapse_copies(products: DataFrame, content: list[str] | None = None) -> DataFrame:
    """Distinct product rows with their number of copies ``n_copies``.

    Grouping with map-side combine makes a large group of identical rows cheap
    before the shuffle.
    """
    cols = ["source"] + (content or PRODUCT_COLUMNS)
    return products.groupBy(*cols).agg(F.count("*").alias("n_copies")).withColumn("content_key", _content_key(cols))


def expand_copies(distinct: DataFrame, chunk: int = ID_CHUNK) -> DataFrame:
    """One row per copy again, each with its own ``product_id``.

    The id is ``<source>_<md5 of the row content>_<ordinal among its copies>``:
    identical rows are interchangeable, so the multiset of (content, id) does not
    depend on partitioning or file splits. Groups above ``chunk`` copies are cut
    into chunks and spread over tasks before the copies are generated.
    """
    small = distinct.filter(F.col("n_copies") <= chunk).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    )
    large = (
        distinct.filter(F.col("n_copies") > chunk)
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_copies") - 1) / chunk).cast("int"))))
        .repartition("content_key", "chunk_no")
        .withColumn(
            "copy_no",
            F.explode(F.sequence(
                F.col("chunk_no") * chunk,
                F.least(F.col("n_copies"), (F.col("chunk_no") + 1) * chunk) - 1,
            )),
        )
        .drop("chunk_no")
    )
    both = small.unionByName(large)
    return both.withColumn(
        "product_id", F.concat_ws("_", F.col("source"), F.col("content_key"), F.col("copy_no").cast("string"))
    ).drop("copy_no", "n_copies", "content_key")


def assign_product_ids(products: DataFrame, content: list[str] | None = None) -> DataFrame:
    """Give every row its own stable ``product_id`` (see :func:`expand_copies`)."""
    return expand_copies(collapse_copies(products, content))


def explode_silver(products: DataFrame, vocabulary: Vocabulary = VOCABULARY) -> DataFrame:
    """Silver: one row per product and canonical ingredient, positions 1..n.

    Tokens are computed once per distinct product row and stored before its copies are
    generated, since they cost most of the time; a product without tokens disappears.
    Products are dealt out by id while each is still one row. So later steps find all rows
    of a product in one task, and silver is cheap to derive again wherever it is used.
    """
    distinct = collapse_copies(products).withColumn("tokens", ingredient_list("ingredients", vocabulary)).drop("ingredients")
    distinct = stored(distinct, "distinct-products").filter(F.size("tokens") > 0)
    tasks = (distinct.agg(F.sum("n_copies")).first()[0] or 0) // TASK_PRODUCTS + 1
    with_ids = expand_copies(distinct).repartition(tasks, "product_id")
    return with_ids.select(
        "product_id", "source", "brand", "product_name", "price_eur", "url",
        F.posexplode("tokens").alias("pos", "ingredient"),
    ).select(
        "product_id", "source", "brand", "product_name", "price_eur", "url", "ingredient",
        (F.col("pos") + 1).cast("int").alias("position"),
    )


def build_silver(landing: Landing, vocabulary: Vocabulary = VOCABULARY) -> DataFrame:
    """Product-by-ingredient table of both catalogs from the current bronze rows."""
    return explode_silver(catalog_products(landing), vocabulary)


def vocabulary_impact(landing: Landing, extended: Vocabulary, existing: Vocabulary = VOCABULARY) -> DataFrame:
    """Ingredients that gain or lose products when the vocabulary changes, per source.

    Each distinct product row is read and cleaned once and checked against both
    vocabularies. Nothing is written, so a change can be looked at before it is made.
    """
    distinct = collapse_copies(catalog_products(landing)).select("source", "n_copies", cleaned_tokens("ingredients").alias("cleaned"))
    both = distinct.select(
        "source", "n_copies", canonical_tokens("cleaned", existing).alias("before"), canonical_tokens("cleaned", extended).alias("after")
    )
    each = both.select("*", F.explode(F.array_union("before", "after")).alias("ingredient"))

    def products(tokens: str) -> F.Column:
        return F.sum(F.when(F.array_contains(tokens, F.col("ingredient")), F.col("n_copies")).otherwise(0)).alias(f"products_{tokens}")

    return each.groupBy("source", "ingredient").agg(products("before"), products("after")).filter("products_before <> products_after")


def product_master(tiles: DataFrame) -> DataFrame:
    """One row per budget product: tiles that share a GTIN or a product url, directly or through other tiles.

    More than one GTIN or url in a product points to wrong links between tiles. Tiles with neither
    are left out. Repeated tiles are counted first, so they are linked and joined only once.
    """
    rows = tiles.select(blank_to_null("gtin").alias("gtin"), blank_to_null("product_url").alias("product_url"), "subcategory")
    rows = rows.filter("gtin is not null or product_url is not null").groupBy("gtin", "product_url", "subcategory").agg(F.count("*").alias("n"))
    by_gtin, by_url = F.concat(F.lit("gtin "), "gtin"), F.concat(F.lit("url "), "product_url")
    components = connected_components(rows.select(by_gtin.alias("a"), by_url.alias("b")).filter("a is not null and b is not null"))
    named = rows.withColumn("node", F.coalesce(by_gtin, by_url)).join(components, "node", "left")
    products = named.groupBy(F.coalesce("component", "node").alias("product")).agg(
        F.min("gtin").alias("gtin"), F.min("product_url").alias("product_url"), F.sum("n").alias("n_tiles"),
        F.count_distinct("gtin").alias("n_gtins"), F.count_distinct("product_url").alias("n_urls"),
        F.sort_array(F.collect_set("subcategory")).alias("subcategories"),
    )
    return products.drop("product")

"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the delivery manifest and the feed tables as Parquet
(``deliveries``, ``premium_listing``, ``premium_detail``, ``budget_tiles``,
``budget_detail``) and the stored pages (``catalog_pages``). Every query runs
over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import config
from lookalike.functions import ingredients as ING
from lookalike.functions.prices import parse_price
from lookalike.functions.text import blank_to_null, flatten_text, strip_unicode
from lookalike.operators import availability, catalog, extract, formulas, pricing, quality, serving, similarity
from lookalike.operators.ordering import number_rows
from lookalike.plans import jobs
from lookalike.plans.workspace import Workspace
from lookalike.schemas import BUDGET, FEED_COLUMNS, FEEDS, PREMIUM
from lookalike.sources import storage
from lookalike.sources.feeds import latest_deliveries as _latest, read_table

# Parameters of the dashboard reports.
SEARCH_TEXT = "LU"
BROWSE_TEXT = "lu"
BROWSE_MIN_SIMILARITY = 0.3
MIN_SIMILARITY = 0.5

# Vocabulary entries under review.
PROPOSED_SYNONYMS = {"WASSER": "AQUA", "INHALTSSTOFFE: AQUA": "AQUA", "INHALTSSTOFFE: WATER": "AQUA"}
PROPOSED_NOISE = ["NATÜRLICH", "ÄTHERISCH", "CERTIFIED ORGANIC"]


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.of(spark, data_dir)


# ---------------------------------------------------------------- landing area


def latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(_ws(spark, data_dir).landing)


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _ws(spark, data_dir).landing
    quality.require_all_feeds(landing.deliveries)
    audit = quality.audit_deliveries(landing)
    quality.warn_on_audit(audit)
    return audit


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delivery_changes(_ws(spark, data_dir).landing)


def repeated_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_url_report(_ws(spark, data_dir).landing)


def missing_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_detail_pages(_ws(spark, data_dir).landing)


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extraction_report(_ws(spark, data_dir).landing)


def subcategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.subcategory_counts(_ws(spark, data_dir).landing)


def price_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_parse_quarantine(_ws(spark, data_dir).landing)


def tile_detail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tile_detail_conflicts(_ws(spark, data_dir).landing)


def missing_ingredient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_ingredient_report(_ws(spark, data_dir).landing)


# ---------------------------------------------------------------- text cleaning


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _ws(spark, data_dir).landing
    out = None
    for feed in ("premium_listing", "budget_tiles", "budget_detail"):
        part = landing.feed(feed).select(F.lit(feed).alias("feed"), "price", parse_price("price").alias("price_eur"))
        out = part if out is None else out.unionByName(part)
    return out


def parse_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.base_prices(_ws(spark, data_dir).landing)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_history(_ws(spark, data_dir).landing)


def price_per_volume_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return pricing.price_per_volume_savings(ws.gold, ws.landing)


def price_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_contradictions(_ws(spark, data_dir).landing)


def saving_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return pricing.saving_history(ws.gold, pricing.price_history(ws.landing))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_master(_ws(spark, data_dir).landing.current("budget_tiles"))


def reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    return formulas.reformulations(_ws(spark, data_dir).landing)


def flatten_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    detail = _ws(spark, data_dir).landing.feed("premium_detail")
    return detail.select(
        *[flatten_text(c).alias(c) if t == "string" else F.col(c) for c, t in detail.dtypes]
    )


def url_worklist(spark: SparkSession, data_dir: str, column: str = "url") -> DataFrame:
    listing = _ws(spark, data_dir).landing.feed("premium_listing")
    if column not in listing.columns:
        raise ValueError(f"column {column!r} not in the listing")
    url = strip_unicode(F.col(column))
    return listing.filter(F.col(column).isNotNull() & (url != "")).select(url.alias("url"))


def _ingredient_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _ws(spark, data_dir).landing
    return (
        landing.feed("premium_detail").select("ingredients")
        .unionByName(landing.feed("budget_detail").select("ingredients"))
        .distinct()
    )


def strip_list_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _ingredient_texts(spark, data_dir).filter(F.col("ingredients").isNotNull())
    return texts.select("ingredients", ING.strip_list_labels("ingredients").alias("stripped"))


def normalize_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingredient_texts(spark, data_dir).select("ingredients", ING.normalize_list_text("ingredients").alias("normalized"))


def split_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    normalized = normalize_list_text(spark, data_dir).filter(F.col("normalized") != "")
    return normalized.select("ingredients", ING.split_ingredients("normalized").alias("tokens"))


def _token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = split_ingredients(spark, data_dir)
    exploded = tokens.select("ingredients", F.posexplode("tokens").alias("i", "token"))
    return exploded.select(
        "ingredients", (F.col("i") + 1).cast("int").alias("idx"), "token",
        ING.clean_token(F.col("token")).alias("cleaned"),
    )


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_rows(spark, data_dir)


def apply_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _token_rows(spark, data_dir)
    return rows.select("ingredients", "idx", "cleaned", ING.apply_synonym(F.col("cleaned")).alias("synonym"))


def drop_noise_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = apply_synonyms(spark, data_dir)
    flagged = rows.select(
        "ingredients", "idx", "cleaned", "synonym",
        ING.is_footnote(F.col("cleaned")).alias("is_footnote"),
        ING.is_short(F.col("synonym")).alias("is_short"),
        ING.is_colour_code(F.col("synonym")).alias("is_colour_code"),
    )
    return flagged.withColumn("keep", ~(F.col("is_footnote") | F.col("is_short") | F.col("is_colour_code")))


def explode_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _ingredient_texts(spark, data_dir)
    return texts.select("ingredients", F.posexplode(ING.ingredient_list("ingredients")).alias("i", "ingredient")).select(
        "ingredients", "ingredient", (F.col("i") + 1).cast("int").alias("position")
    )


# ---------------------------------------------------------------- catalog and silver


def conform_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.conform_catalog(_ws(spark, data_dir).landing)


def join_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _ws(spark, data_dir).landing
    return catalog.join_listing_details(landing.current("premium_listing"), landing.current("premium_detail"))


def merge_tiles_details(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _ws(spark, data_dir).landing
    return catalog.merge_tiles_details(landing.current("budget_tiles"), landing.current("budget_detail"))


def assign_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    products = catalog.catalog_products(_ws(spark, data_dir).landing)
    return catalog.assign_product_ids(products).select("source", "url", "brand", "product_name", "price_eur", "product_id")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the ETL job into a fresh location and returns the silver it wrote."""
    landing = _ws(spark, data_dir).landing
    path = config.scratch_path(spark, "silver")
    jobs.bronze_to_silver(landing, path)
    return storage.read_silver(spark, path, sources=[PREMIUM, BUDGET])


def write_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes silver twice to one location and reads back what the second write left."""
    silver = _ws(spark, data_dir).silver
    path = config.scratch_path(spark, "silver")
    storage.write_silver(silver, path)
    storage.write_silver(silver, path)
    return storage.read_silver(spark, path, sources=[PREMIUM, BUDGET])


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_profile(_ws(spark, data_dir).silver)


def approx_silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.silver_profile(_ws(spark, data_dir).silver, approximate=True, rsd=0.01)


def ingredient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingredient_census(_ws(spark, data_dir).silver)


def vocabulary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the vocabulary entries under review."""
    extended = ING.VOCABULARY.extended(PROPOSED_SYNONYMS, PROPOSED_NOISE)
    return catalog.vocabulary_impact(_ws(spark, data_dir).landing, extended)


# ---------------------------------------------------------------- weights and similarity


def ingredient_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.ingredient_idf(_ws(spark, data_dir).silver).select("ingredient", "doc_freq", "n_products", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).weights.select("product_id", "source", "url", "ingredient", "position", "tf", "idf", "tfidf")


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.product_vectors(_ws(spark, data_dir).weights)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).unit.select("product_id", "source", "url", "ingredient", "norm", "unit_weight")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).dimension


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.matrix_sparsity(_ws(spark, data_dir).weights)


def _all_pairs(ws: Workspace) -> DataFrame:
    return similarity.score_pairs(storage.stored(ws.keyed, "vectors"), other_brand_only=False)


def cosine_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    out = similarity.describe_pairs(_all_pairs(ws), ws.numbers, ws.dimension)
    return out.select("premium_id", "premium_url", "budget_id", "budget_url", "score")


def exclude_trivial_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    kept = similarity.exclude_trivial_matches(_all_pairs(ws))
    return similarity.describe_pairs(kept, ws.numbers, ws.dimension).select(
        "premium_id", "premium_url", "premium_brand", "budget_id", "budget_url", "budget_brand", "score"
    )


def top_k_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    pairs = similarity.contending_pairs(storage.stored(ws.keyed, "vectors"))
    ranked = similarity.top_k_matches(similarity.exclude_trivial_matches(pairs))
    return similarity.with_product_columns(ranked, ws.numbers, ws.dimension).select(
        "premium_id", "premium_url", "budget_id", "budget_url", "budget_product_name", "score", "rank"
    )


def fill_zero_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    pairs = storage.stored(similarity.contending_pairs(storage.stored(ws.keyed, "vectors")), "pairs")
    ranked = similarity.top_k_matches(similarity.exclude_trivial_matches(pairs))
    filled = similarity.fill_zero_matches(ranked, pairs, ws.numbers)
    return similarity.with_product_columns(filled, ws.numbers, ws.dimension).select(
        "premium_id", "premium_url", "budget_id", "budget_url", "budget_product_name", "rank"
    )


def find_dupes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs bronze to silver and silver to gold into fresh locations; returns the written gold."""
    landing = _ws(spark, data_dir).landing
    silver_path = config.scratch_path(spark, "silver")
    gold_path = config.scratch_path(spark, "gold")
    jobs.bronze_to_silver(landing, silver_path)
    jobs.find_dupes(spark, silver_path, gold_path)
    return storage.read_gold(spark, gold_path)


def approx_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return similarity.approx_top_matches(ws.unit, ws.numbers, ws.dimension)


def match_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return similarity.match_explanations(ws.gold, ws.unit)


def replace_unavailable_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return availability.replace_unavailable_matches(ws.gold, ws.unit, ws.dimension, ws.landing.current("budget_tiles"))


def match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest delivery changed in the recommendations."""
    ws = _ws(spark, data_dir)
    latest = ws.landing.deliveries.agg(F.max("delivery_id")).first()[0]
    earlier = catalog.build_silver(ws.landing.before(latest or 0))
    old = similarity.find_dupes(storage.stored(earlier, "earlier-silver"))
    return serving.match_changes(old, ws.gold)


def same_formula_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return formulas.same_formula_groups(ws.unit, ws.numbers, ws.dimension)


def ingredient_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return formulas.ingredient_cooccurrence(_ws(spark, data_dir).silver)


def gold_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = config.scratch_path(spark, "gold")
    storage.write_gold(_ws(spark, data_dir).gold, path)
    return storage.read_gold(spark, path)


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.match_summary(_ws(spark, data_dir).gold)


def brand_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.brand_pair_summary(_ws(spark, data_dir).gold)


# ---------------------------------------------------------------- serving


def load_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the loader on the gold of this input into a fresh serving location."""
    gold_path = config.scratch_path(spark, "gold")
    serving_path = config.scratch_path(spark, "serving")
    storage.write_gold(_ws(spark, data_dir).gold, gold_path)
    jobs.load_serving(spark, gold_path, serving_path)
    return storage.read_serving(spark, serving_path)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    serving_path = config.scratch_path(spark, "serving")
    storage.publish_serving(ws.items, serving_path)
    report = quality.verify_load(ws.gold, ws.items, storage.read_serving(spark, serving_path))
    return quality.require_passed(report, "serving load")


def read_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    serving_path = config.scratch_path(spark, "serving")
    storage.publish_serving(_ws(spark, data_dir).items, serving_path)
    return serving.items_as_double(storage.read_serving(spark, serving_path))


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.weekly_refresh(spark, data_dir, config.scratch_path(spark, "weekly"))


def crawl_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from the stored pages, into a fresh location."""
    return jobs.crawl_to_serving(_pages(spark, data_dir), config.scratch_path(spark, "crawl"))


def recover_bad_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.recover_bad_uploads(spark, data_dir, config.scratch_path(spark, "recovery"))


def nest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.nest_by_product(_ws(spark, data_dir).gold)


def browse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    out = serving.browse(_ws(spark, data_dir).items_double, BROWSE_TEXT, None, BROWSE_MIN_SIMILARITY)
    return out.select("row_no", "premium_product_name", "premium_brand", "premium_price_eur", "premium_url", "top_matches")


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.search_products(_ws(spark, data_dir).items, SEARCH_TEXT).select("premium_product_name", "premium_brand")


def filter_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _ws(spark, data_dir).items
    first = items.orderBy("premium_product_name").select("premium_brand").limit(1).collect()
    brand = first[0]["premium_brand"] if first else None
    if brand is None:
        return items.filter(F.col("premium_brand").isNull()).select("premium_product_name", "premium_brand")
    return serving.filter_by_brand(items, brand).select("premium_product_name", "premium_brand")


def filter_min_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    items = serving.filter_min_similarity(_ws(spark, data_dir).items_double, MIN_SIMILARITY)
    return items.select(
        "premium_product_name",
        serving.best_similarity(items).alias("best_similarity"),
        F.size("top_matches").cast("int").alias("n_matches"),
    )


def sort_by_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.sort_by_best_match(_ws(spark, data_dir).items_double).select(
        "row_no", "premium_product_name", "best_similarity"
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.catalog_kpis(_ws(spark, data_dir).items_double)


def match_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.match_savings(_ws(spark, data_dir).items_double)


def brand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.brand_index(_ws(spark, data_dir).items)


# ---------------------------------------------------------------- bronze files


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each feed's current rows as CSV, reads them back and compares row counts."""
    landing = _ws(spark, data_dir).landing
    rows = []
    for feed in FEEDS:
        current = landing.current(feed)
        path = config.scratch_path(spark, f"bronze-{feed}")
        storage.write_bronze(current, path, feed)
        back = storage.read_bronze(spark, path, feed)
        header = spark.read.text(path).first()
        written = current.agg(F.count("*").alias("n")).collect()[0]["n"]
        read_back = back.agg(F.count("*").alias("n")).collect()[0]["n"]
        rows.append((feed, int(written), int(read_back), header[0] if header else ";".join(FEED_COLUMNS[feed])))
    return spark.createDataFrame(rows, "feed string, rows_written bigint, rows_read_back bigint, header string")


# ---------------------------------------------------------------- stored pages

CENSUS_ATTRIBUTE = "data-dmid"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_listing_cards(_pages(spark, data_dir))


def extract_premium_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_premium_detail(_pages(spark, data_dir))


def extract_search_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_search_tiles(_pages(spark, data_dir))


def extract_budget_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_budget_detail(_pages(spark, data_dir))


def clean_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.tile_names(_pages(spark, data_dir))


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = extract.rating_labels(_pages(spark, data_dir))
    return labels.select(
        "page_id", "element_no", "label",
        extract.parse_rating("label").alias("rating"),
        extract.parse_review_count("label").alias("review_count"),
    )


def resolve_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    tiles = extract.raw_search_tiles(_pages(spark, data_dir))
    return tiles.select("page_id", "tile_no", extract.resolve_product_links("hrefs").alias("product_url"))


def attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    census = extract.attribute_census(_pages(spark, data_dir), CENSUS_ATTRIBUTE)
    return number_rows(census, [F.col("value")], "value_order")


def page_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored detail pages whose extracted fields differ from the current feed row of their url."""
    pages = _pages(spark, data_dir)
    landing = _ws(spark, data_dir).landing
    fields = ["brand", "product_name", "ingredients"]
    out = None
    for kind, extracted in (
        ("premium_detail", extract.extract_premium_detail(pages)),
        ("budget_detail", extract.extract_budget_detail(pages)),
    ):
        page_side = extracted.select(
            "page_id", F.col("url").alias("url"),
            *[blank_to_null(flatten_text(c)).alias(f"page_{c}") for c in fields],
        )
        feed_side = landing.current(kind).select(
            F.col("url").alias("feed_url"),
            *[blank_to_null(flatten_text(c)).alias(f"feed_{c}") for c in fields],
        )
        joined = page_side.join(feed_side, page_side["url"] == feed_side["feed_url"], "left")
        has = F.col("feed_url").isNotNull()
        part = joined.select(
            "page_id", F.lit(kind).alias("page_kind"), "url", has.alias("has_feed_row"),
            *[
                F.when(has, ~F.col(f"page_{c}").eqNullSafe(F.col(f"feed_{c}"))).alias(name)
                for c, name in zip(fields, ["brand_differs", "name_differs", "ingredients_differ"])
            ],
        )
        out = part if out is None else out.unionByName(part)
    return out


def pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the four feeds from the stored pages and writes them as bronze CSV."""
    from lookalike.plans.extraction import pages_to_bronze as run

    return run(_pages(spark, data_dir), config.scratch_path(spark, "bronze"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the input tables as views named after them; each returns the
# same rows as the query function of the same name.

LATEST_DELIVERIES_SQL = """
WITH cur AS (
  SELECT file_name, max(delivery_id) AS delivery_id, count(*) AS n_deliveries FROM deliveries GROUP BY file_name
), counts AS (
  SELECT 'premium_listing' AS feed, delivery_id, count(*) AS n FROM premium_listing GROUP BY delivery_id
  UNION ALL SELECT 'premium_detail', delivery_id, count(*) FROM premium_detail GROUP BY delivery_id
  UNION ALL SELECT 'budget_tiles', delivery_id, count(*) FROM budget_tiles GROUP BY delivery_id
  UNION ALL SELECT 'budget_detail', delivery_id, count(*) FROM budget_detail GROUP BY delivery_id
)
SELECT c.file_name, d.feed, c.delivery_id, d.delivered_at, coalesce(k.n, 0) AS n_rows, c.n_deliveries
FROM cur c JOIN deliveries d ON d.delivery_id = c.delivery_id
LEFT JOIN counts k ON k.feed = d.feed AND k.delivery_id = c.delivery_id
"""

SUBCATEGORY_COUNTS_SQL = """
WITH cur AS (SELECT max(delivery_id) AS delivery_id FROM deliveries GROUP BY file_name)
SELECT t.subcategory, count(*) AS n_tiles
FROM budget_tiles t
WHERE t.delivery_id IN (
  SELECT c.delivery_id FROM cur c JOIN deliveries d ON d.delivery_id = c.delivery_id WHERE d.feed = 'budget_tiles'
)
GROUP BY t.subcategory
"""

EXTRACTION_REPORT_SQL = """
WITH counts AS (
  SELECT 'premium_detail' AS feed, delivery_id, count(*) AS n,
         count(*) FILTER (WHERE coalesce(brand, '') <> '' OR coalesce(product_name, '') <> ''
                          OR coalesce(ingredients, '') <> '') AS ok
  FROM premium_detail GROUP BY delivery_id
  UNION ALL
  SELECT 'budget_detail', delivery_id, count(*),
         count(*) FILTER (WHERE coalesce(brand, '') <> '' OR coalesce(product_name, '') <> ''
                          OR coalesce(ingredients, '') <> '')
  FROM budget_detail GROUP BY delivery_id
)
SELECT d.delivery_id, d.feed, coalesce(c.n, 0) AS n_rows, coalesce(c.ok, 0) AS n_success,
       coalesce(c.n, 0) - coalesce(c.ok, 0) AS n_failed
FROM deliveries d LEFT JOIN counts c ON c.feed = d.feed AND c.delivery_id = d.delivery_id
WHERE d.feed IN ('premium_detail', 'budget_detail')
"""

PARSE_PRICES_SQL = """
SELECT feed, price,
       TRY_CAST(replace(nullif(regexp_extract(price, '[0-9]+[,.][0-9]+', 0), ''), ',', '.') AS DOUBLE) AS price_eur
FROM (
  SELECT 'premium_listing' AS feed, price FROM premium_listing
  UNION ALL SELECT 'budget_tiles', price FROM budget_tiles
  UNION ALL SELECT 'budget_detail', price FROM budget_detail
)
"""

REFERENCE_SQL = {
    "latest_deliveries": LATEST_DELIVERIES_SQL,
    "subcategory_counts": SUBCATEGORY_COUNTS_SQL,
    "extraction_report": EXTRACTION_REPORT_SQL,
    "parse_prices": PARSE_PRICES_SQL,
}

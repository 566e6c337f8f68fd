"""Data-quality reports and gates.

Each report is one aggregation over the whole input. A gate raises
:class:`QualityError` where a run must stop; other findings are only reported.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.functions.prices import parse_price
from lookalike.functions.text import blank_to_null, is_blank
from lookalike.operators import catalog
from lookalike.schemas import BUDGET, FEED_COLUMNS, FEED_URL_COLUMN, FEEDS, PREMIUM
from lookalike.sources.feeds import Landing, current_deliveries, previous_deliveries, rows_per_delivery

log = logging.getLogger(__name__)

MIN_ROWS = 100


class QualityError(RuntimeError):
    """A check that stops the run failed."""


def audit_deliveries(landing: Landing, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per delivered file: empty, enough rows, declared count, current or stale overwrite."""
    return audit_from_counts(landing.deliveries, rows_per_delivery(landing), min_rows)


def audit_from_counts(d: DataFrame, counts: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The audit of manifest rows ``d`` against feed row counts ``(feed, delivery_id, n_rows)``."""
    per_path = Window.partitionBy("file_name")
    audited = d.join(counts, ["feed", "delivery_id"], "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    audited = audited.withColumn("max_id", F.max("delivery_id").over(per_path)).withColumn(
        "is_current", F.col("delivery_id") == F.col("max_id")
    )
    latest_time_other = F.max(F.when(~F.col("is_current"), F.col("delivered_at"))).over(per_path)
    audited = audited.withColumn("other_latest", latest_time_other)
    return audited.select(
        "delivery_id", "feed", "file_name", "delivered_at", "declared_rows",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") == 0).alias("is_empty"),
        (F.col("n_rows") >= min_rows).alias("enough_rows"),
        (F.col("declared_rows") == F.col("n_rows")).alias("count_ok"),
        "is_current",
        (F.col("is_current") & F.coalesce(F.col("other_latest") > F.col("delivered_at"), F.lit(False))).alias(
            "stale_overwrite"
        ),
    )


def require_all_feeds(deliveries: DataFrame) -> None:
    """Fail when one of the four feeds has no delivery at all."""
    present = {r["feed"] for r in deliveries.select("feed").distinct().collect()}
    missing = [f for f in FEEDS if f not in present]
    if missing:
        raise QualityError(f"no delivery for feeds: {missing}")


def warn_on_audit(audit: DataFrame) -> None:
    """Log empty, short and miscounted files; these never stop the run."""
    row = audit.agg(
        F.count_if("is_empty").alias("empty"),
        F.count_if(~F.col("enough_rows")).alias("short"),
        F.count_if(~F.col("count_ok")).alias("miscounted"),
    ).collect()[0]
    if row["empty"] or row["short"] or row["miscounted"]:
        log.warning("input audit: %s empty, %s short, %s miscounted files", row["empty"], row["short"], row["miscounted"])


def extraction_report(landing: Landing) -> DataFrame:
    """Per detail delivery: pages that yielded data and pages that failed."""
    parts = []
    for feed in ("premium_detail", "budget_detail"):
        t = landing.feed(feed)
        ok = F.coalesce(F.col("brand") != "", F.lit(False)) | F.coalesce(F.col("product_name") != "", F.lit(False)) | F.coalesce(
            F.col("ingredients") != "", F.lit(False)
        )
        parts.append(
            t.groupBy("delivery_id").agg(F.count("*").alias("n_rows"), F.count_if(ok).alias("n_success")).withColumn(
                "feed", F.lit(feed)
            )
        )
    counts = parts[0].unionByName(parts[1])
    d = landing.deliveries.filter(F.col("feed").isin("premium_detail", "budget_detail")).select("delivery_id", "feed")
    return d.join(counts, ["delivery_id", "feed"], "left").select(
        "delivery_id", "feed",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_success", F.lit(0)).cast("bigint").alias("n_success"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_success", F.lit(0))).cast("bigint").alias("n_failed"),
    )


def missing_ingredient_report(landing: Landing) -> DataFrame:
    """Per source: rows read, rows after the join, rows without an ingredient list."""
    premium_read = landing.current("premium_listing").agg(F.count("*").alias("rows_read"))
    premium_joined = catalog.join_listing_details(
        landing.current("premium_listing"), landing.current("premium_detail")
    ).agg(F.count("*").alias("rows_joined"), F.count_if(is_blank("ingredients_raw")).alias("rows_missing"))
    budget_read = landing.current("budget_tiles").agg(F.count("*").alias("rows_read"))
    budget_joined = (
        catalog.merge_tiles_details(landing.current("budget_tiles"), landing.current("budget_detail"))
        .filter(F.col("product_url").isNotNull())
        .agg(F.count("*").alias("rows_joined"), F.count_if(is_blank("ingredients")).alias("rows_missing"))
    )
    premium = premium_read.crossJoin(premium_joined).withColumn("source", F.lit(PREMIUM))
    budget = budget_read.crossJoin(budget_joined).withColumn("source", F.lit(BUDGET))
    both = premium.unionByName(budget)
    return both.select(
        "source",
        F.col("rows_read").cast("bigint"),
        F.col("rows_joined").cast("bigint"),
        F.col("rows_missing").cast("bigint"),
        (F.col("rows_joined") - F.col("rows_missing")).cast("bigint").alias("rows_kept"),
        F.when(F.col("rows_joined") > 0, 100.0 * F.col("rows_missing") / F.col("rows_joined")).alias("missing_percent"),
    )


def silver_profile(silver: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, distinct products and distinct ingredients per source and overall.

    With ``approximate`` the distinct counts are HyperLogLog++ estimates with
    relative standard deviation ``rsd``.
    """
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct
    per_source = silver.groupBy("source").agg(
        F.count("*").alias("n_rows"), distinct("product_id").alias("n_products"), distinct("ingredient").alias("n_ingredients")
    )
    overall = silver.agg(
        F.count("*").alias("n_rows"), distinct("product_id").alias("n_products"), distinct("ingredient").alias("n_ingredients")
    ).withColumn("source", F.lit("all"))
    return per_source.unionByName(overall).select(
        "source", F.col("n_rows").cast("bigint"), F.col("n_products").cast("bigint"), F.col("n_ingredients").cast("bigint")
    )


def matrix_sparsity(weights: DataFrame) -> DataFrame:
    """Shape of the product-by-ingredient matrix and its percentage of zero cells.

    Cells are counted per ingredient first, so no row is copied for a second distinct count.
    """
    columns = weights.groupBy("ingredient").agg(F.count_if(F.col("tfidf") != 0).alias("nonzero"))
    columns = columns.agg(F.count("ingredient").alias("n_ingredients"), F.coalesce(F.sum("nonzero"), F.lit(0)).alias("nonzero_cells"))
    agg = weights.select("product_id").distinct().agg(F.count("product_id").alias("n_products")).crossJoin(columns)
    cells = F.col("n_products").cast("double") * F.col("n_ingredients")
    return agg.select(
        F.col("n_products").cast("bigint"),
        F.col("n_ingredients").cast("bigint"),
        F.col("nonzero_cells").cast("bigint"),
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("nonzero_cells").cast("double"), cells))).alias("zero_percent"),
    )


def verify_load(gold: DataFrame, items_built: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: gold rows, built items, stored items and whether the load passed."""
    g = gold.agg(F.count("*").alias("gold_rows"))
    b = items_built.agg(F.count("*").alias("items_built"))
    s = stored.agg(F.count("*").alias("items_stored"))
    row = g.crossJoin(b).crossJoin(s)
    return row.select(
        F.col("gold_rows").cast("bigint"),
        F.col("items_built").cast("bigint"),
        F.col("items_stored").cast("bigint"),
        ((F.col("gold_rows") > 0) & (F.col("items_stored") >= F.col("items_built")) & (F.col("items_stored") > 0)).alias(
            "passed"
        ),
    )


def require_passed(report: DataFrame, what: str) -> DataFrame:
    """Raise when the report's ``passed`` flag is false; return the collected report as a DataFrame."""
    row = report.collect()[0]
    if not row["passed"]:
        raise QualityError(f"{what} failed: {row.asDict()}")
    return report.sparkSession.createDataFrame([row], report.schema)


def require_non_empty(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise QualityError(f"{what} is empty")


def repeated_url_report(landing: Landing) -> DataFrame:
    """URLs that occur at least twice among a feed's current rows."""
    parts = []
    for feed in FEEDS:
        url_col = FEED_URL_COLUMN[feed]
        rows = landing.current(feed).withColumn("_url", blank_to_null(url_col)).filter(F.col("_url").isNotNull())
        content = F.md5(F.to_json(F.struct(*[F.col(c) for c in FEED_COLUMNS[feed]])))
        parts.append(
            rows.groupBy("_url").agg(
                F.count("*").alias("n_rows"),
                F.count_distinct(content).alias("n_variants"),
                F.count_distinct("delivery_id").alias("n_files"),
            ).select(F.lit(feed).alias("feed"), F.col("_url").alias("url"), "n_rows", "n_variants", "n_files")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_rows") >= 2).select(
        "feed", "url", F.col("n_rows").cast("bigint"), F.col("n_variants").cast("bigint"), F.col("n_files").cast("bigint"),
        (F.col("n_variants") == 1).alias("identical"),
    )


def missing_detail_pages(landing: Landing) -> DataFrame:
    """Listing or tile URLs among current rows without a current detail row."""
    out = None
    for source, listing, key, detail in (
        (PREMIUM, "premium_listing", "url", "premium_detail"),
        (BUDGET, "budget_tiles", "product_url", "budget_detail"),
    ):
        urls = landing.current(listing).select(blank_to_null(key).alias("url")).filter(F.col("url").isNotNull())
        pages = landing.current(detail).select(blank_to_null("url").alias("url")).filter(F.col("url").isNotNull())
        part = (
            urls.join(pages, "url", "left_anti").groupBy("url").agg(F.count("*").cast("bigint").alias("n_rows"))
            .select(F.lit(source).alias("source"), "url", "n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def tile_detail_conflicts(landing: Landing) -> DataFrame:
    """Tiles whose product page disagrees on brand or price."""
    pairs = catalog.tile_detail_pairs(landing.current("budget_tiles"), landing.current("budget_detail"))
    tile_price = parse_price("tile_price")
    detail_price = parse_price("detail_price")
    out = pairs.select(
        "product_url", "subcategory", "tile_brand", "detail_brand",
        tile_price.alias("tile_price_eur"), detail_price.alias("detail_price_eur"),
        (~F.col("tile_brand").eqNullSafe(F.col("detail_brand"))).alias("brand_differs"),
        (~tile_price.eqNullSafe(detail_price)).alias("price_differs"),
    )
    return out.filter(F.col("brand_differs") | F.col("price_differs"))


def delivery_changes(landing: Landing) -> DataFrame:
    """Rows added and removed between each path's current and previous delivery."""
    pairs = previous_deliveries(landing.deliveries)
    out = None
    for feed in FEEDS:
        rows = landing.feed(feed)
        content = F.md5(F.to_json(F.struct(*[F.col(c) for c in FEED_COLUMNS[feed]])))
        counts = rows.groupBy("delivery_id", content.alias("row_key")).agg(F.count("*").alias("n"))
        fp = pairs.filter(F.col("feed") == feed)
        cur = fp.join(counts, "delivery_id").select("file_name", "row_key", F.col("n").alias("n_cur"))
        prev = fp.join(counts.withColumnRenamed("delivery_id", "prev_delivery_id"), "prev_delivery_id").select(
            "file_name", "row_key", F.col("n").alias("n_prev")
        )
        both = cur.join(prev, ["file_name", "row_key"], "full_outer").select(
            "file_name",
            F.coalesce("n_cur", F.lit(0)).alias("n_cur"),
            F.coalesce("n_prev", F.lit(0)).alias("n_prev"),
        )
        per_file = both.groupBy("file_name").agg(
            F.sum(F.least("n_cur", "n_prev")).alias("rows_kept"),
            F.sum("n_cur").alias("n_cur"),
            F.sum("n_prev").alias("n_prev"),
        )
        part = fp.join(per_file, "file_name", "left").select(
            "file_name", "feed", "delivery_id", "prev_delivery_id",
            F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
            (F.coalesce("n_cur", F.lit(0)) - F.coalesce("rows_kept", F.lit(0))).cast("bigint").alias("rows_added"),
            (F.coalesce("n_prev", F.lit(0)) - F.coalesce("rows_kept", F.lit(0))).cast("bigint").alias("rows_removed"),
            (F.col("delivered_at") < F.col("prev_delivered_at")).alias("older_content"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def price_parse_quarantine(landing: Landing) -> DataFrame:
    """Current rows whose price text is present but yields no price."""
    out = None
    for feed in ("premium_listing", "budget_detail"):
        rows = landing.current(feed)
        part = rows.filter(~is_blank("price") & parse_price("price").isNull()).select(
            F.lit(feed).alias("feed"), "delivery_id", blank_to_null("url").alias("url"), "price"
        )
        out = part if out is None else out.unionByName(part)
    return out


def subcategory_counts(landing: Landing) -> DataFrame:
    """Current budget tiles per subcategory, repeats included."""
    return landing.current("budget_tiles").groupBy("subcategory").agg(F.count("*").cast("bigint").alias("n_tiles"))


def ingredient_census(silver: DataFrame) -> DataFrame:
    """Per source and ingredient: products, share of the source, mean position, first ranks."""
    per = silver.groupBy("source", "ingredient").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.avg("position").alias("avg_position"),
        F.count_distinct(F.when(F.col("position") == 1, F.col("product_id"))).alias("first_rank"),
    )
    totals = silver.groupBy("source").agg(F.count_distinct("product_id").alias("source_products"))
    return per.join(F.broadcast(totals), "source").select(
        "source", "ingredient",
        F.col("n_products").cast("bigint"),
        (F.col("n_products") / F.col("source_products")).alias("product_share"),
        "avg_position",
        F.col("first_rank").cast("bigint"),
    )


def current_manifest(landing: Landing) -> DataFrame:
    return current_deliveries(landing.deliveries)

"""Served items and the dashboard's queries over them.

An item is one premium product name with its header and nested matches. The
dashboard's search, filters, sort, KPIs, savings and brand picker are plain
DataFrame operations over the items, so they run on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.functions.prices import price_label
from lookalike.operators.ordering import number_rows
from lookalike.schemas import DECIMAL4

MATCH_FIELDS = ["rank", "budget_product_name", "budget_brand", "budget_price_eur", "budget_url", "cosine_similarity"]


def to_decimal4(c: str | F.Column) -> F.Column:
    """Round half up to 4 places as ``decimal(18,4)``; null, NaN or unparseable gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col.try_cast("double")), col.try_cast(DECIMAL4))


def _match(number) -> F.Column:
    return F.struct(
        F.col("rank").cast("int").alias("rank"),
        F.col("budget_product_name").alias("budget_product_name"),
        F.col("budget_brand").alias("budget_brand"),
        number("budget_price_eur").alias("budget_price_eur"),
        F.col("budget_url").alias("budget_url"),
        number("cosine_similarity").alias("cosine_similarity"),
    )


def nest_matches(gold: DataFrame) -> DataFrame:
    """One item per distinct non-null premium name; matches sorted by rank, premium url, budget url.

    The header (brand, price, url) comes from the group's row with the smallest
    premium url. A name shared by several premium products holds all their matches.
    """
    rows = gold.filter(F.col("premium_product_name").isNotNull()).select(
        "premium_product_name",
        F.struct(
            F.col("premium_url").alias("premium_url"),
            F.col("premium_brand").alias("premium_brand"),
            to_decimal4("premium_price_eur").alias("premium_price_eur"),
        ).alias("header"),
        F.struct(
            F.col("rank").cast("int").alias("k_rank"),
            F.col("premium_url").alias("k_premium_url"),
            F.col("budget_url").alias("k_budget_url"),
            _match(to_decimal4).alias("m"),
        ).alias("sort_match"),
    )
    grouped = rows.groupBy("premium_product_name").agg(
        F.min("header").alias("header"),
        F.array_sort(F.collect_list("sort_match")).alias("sorted"),
    )
    return grouped.select(
        "premium_product_name",
        F.col("header.premium_brand").alias("premium_brand"),
        F.col("header.premium_price_eur").alias("premium_price_eur"),
        F.col("header.premium_url").alias("premium_url"),
        F.transform("sorted", lambda s: s["m"]).alias("top_matches"),
    )


def nest_by_product(gold: DataFrame) -> DataFrame:
    """One item per premium product, null names included; at most k matches, by rank."""
    rows = gold.select(
        "premium_id", "premium_product_name", "premium_brand", "premium_price_eur", "premium_url",
        F.struct(F.col("rank").cast("int").alias("k_rank"), F.col("budget_url").alias("k_budget_url"),
                 _match(to_decimal4).alias("m")).alias("sort_match"),
    )
    grouped = rows.groupBy("premium_id").agg(
        F.first("premium_product_name").alias("premium_product_name"),
        F.first("premium_brand").alias("premium_brand"),
        F.first("premium_price_eur").alias("premium_price_eur"),
        F.first("premium_url").alias("premium_url"),
        F.array_sort(F.collect_list("sort_match")).alias("sorted"),
    )
    return grouped.select(
        "premium_id", "premium_product_name", "premium_brand",
        to_decimal4("premium_price_eur").alias("premium_price_eur"),
        "premium_url",
        F.transform("sorted", lambda s: s["m"]).alias("top_matches"),
    )


def items_as_double(items: DataFrame) -> DataFrame:
    """Every decimal of the items, nested ones included, as double."""
    return items.select(
        "premium_product_name", "premium_brand",
        F.col("premium_price_eur").cast("double").alias("premium_price_eur"),
        "premium_url",
        F.transform(
            "top_matches",
            lambda m: m.withField("budget_price_eur", m["budget_price_eur"].cast("double")).withField(
                "cosine_similarity", m["cosine_similarity"].cast("double")
            ),
        ).alias("top_matches"),
    )


def best_similarity(items: DataFrame) -> F.Column:
    return F.get(F.col("top_matches"), 0)["cosine_similarity"]


def search_products(items: DataFrame, text: str) -> DataFrame:
    """Case-insensitive literal substring of the name or the brand; empty text matches all."""
    if text == "":
        return items
    needle = F.lit(text.lower())
    hit = F.coalesce(F.lower("premium_product_name").contains(needle), F.lit(False)) | F.coalesce(
        F.lower("premium_brand").contains(needle), F.lit(False)
    )
    return items.filter(hit)


def filter_by_brand(items: DataFrame, brand: str | None) -> DataFrame:
    """Exact, case-sensitive brand; no filter when ``brand`` is None."""
    return items if brand is None else items.filter(F.col("premium_brand") == F.lit(brand))


def filter_min_similarity(items: DataFrame, threshold: float) -> DataFrame:
    """Items whose first match reaches ``threshold`` (when positive); all matches stay."""
    if threshold <= 0:
        return items
    return items.filter(F.coalesce(best_similarity(items) >= F.lit(threshold), F.lit(False)))


def sort_by_best_match(items: DataFrame) -> DataFrame:
    """All items by first-match similarity descending (none counts as 0), then name; numbered."""
    best = F.coalesce(best_similarity(items), F.lit(0.0))
    order = [F.desc("best_similarity"), F.asc("premium_product_name")]
    return number_rows(items.withColumn("best_similarity", best), order, "row_no")


def browse(items: DataFrame, text: str = "", brand: str | None = None, min_similarity: float = 0.0) -> DataFrame:
    """Search, brand and threshold filters combined with AND, sorted by best match."""
    out = filter_min_similarity(filter_by_brand(search_products(items, text), brand), min_similarity)
    return sort_by_best_match(out)


def catalog_kpis(items: DataFrame) -> DataFrame:
    """Item count, distinct brands, mean best similarity, mean saving on the best match."""
    first = F.get(F.col("top_matches"), 0)
    premium = F.col("premium_price_eur")
    budget = first["budget_price_eur"]
    saving = F.when(
        premium.isNotNull() & budget.isNotNull() & (premium != 0) & (budget != 0) & (premium > budget),
        premium - budget,
    )
    agg = items.agg(
        F.count("*").alias("total_products"),
        F.count_distinct("premium_brand").alias("total_brands"),
        F.sum(first["cosine_similarity"]).alias("sim_sum"),
        F.avg(saving).alias("avg_savings"),
    )
    return agg.select(
        F.col("total_products").cast("bigint"),
        F.col("total_brands").cast("bigint"),
        F.coalesce(F.col("sim_sum") / F.greatest(F.col("total_products"), F.lit(1)), F.lit(0.0)).cast("double").alias(
            "avg_similarity"
        ),
        F.coalesce("avg_savings", F.lit(0.0)).cast("double").alias("avg_savings"),
    )


def match_savings(items: DataFrame) -> DataFrame:
    """One row per item and match: saving or surcharge, match percent, price labels."""
    rows = items.select(
        "premium_product_name", "premium_price_eur", F.explode("top_matches").alias("m")
    )
    premium = F.col("premium_price_eur")
    budget = F.col("m.budget_price_eur")
    saving = F.when(premium.isNotNull() & budget.isNotNull() & (premium != 0) & (budget != 0), premium - budget)
    return rows.select(
        "premium_product_name",
        F.col("m.rank").alias("rank"),
        F.col("m.budget_url").alias("budget_url"),
        saving.alias("saving"),
        F.when(saving.isNull(), F.lit(None).cast("string"))
        .when(saving > 0, F.concat(F.lit("Save €"), F.format_string("%.2f", saving)))
        .otherwise(F.concat(F.lit("+€"), F.format_string("%.2f", F.abs(saving))))
        .alias("saving_label"),
        (F.col("m.cosine_similarity") * 100).cast("int").alias("match_percent"),
        price_label(premium, "Price unavailable").alias("premium_price_label"),
        price_label(budget, "—").alias("budget_price_label"),
    )


def brand_index(items: DataFrame) -> DataFrame:
    """Sorted distinct premium brands (null last), each with its sorted product names."""
    grouped = items.groupBy("premium_brand").agg(F.sort_array(F.collect_list("premium_product_name")).alias("product_names"))
    out = grouped.select(
        F.col("premium_brand").alias("brand"),
        "product_names",
        F.size("product_names").cast("bigint").alias("n_products"),
    )
    return number_rows(out, [F.col("brand").asc_nulls_last()], "brand_order")


def match_summary(gold: DataFrame) -> DataFrame:
    """Distinct premium names, pair rows, mean rounded rank-1 score."""
    return gold.agg(
        F.count_distinct("premium_product_name").cast("bigint").alias("premium_names"),
        F.count("*").cast("bigint").alias("pair_rows"),
        F.avg(F.when(F.col("rank") == 1, F.col("cosine_similarity"))).alias("avg_top_similarity"),
    )


def brand_pair_summary(gold: DataFrame) -> DataFrame:
    """Per (premium brand, budget brand): matches, rank-1 matches, mean score, mean price gap."""
    gap = F.when(
        F.col("premium_price_eur").isNotNull() & F.col("budget_price_eur").isNotNull(),
        F.col("premium_price_eur") - F.col("budget_price_eur"),
    )
    return gold.groupBy("premium_brand", "budget_brand").agg(
        F.count("*").cast("bigint").alias("n_matches"),
        F.count_if(F.col("rank") == 1).cast("bigint").alias("n_top"),
        F.avg("cosine_similarity").alias("avg_similarity"),
        F.avg(gap).alias("avg_price_gap"),
    )


def match_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Recommended pairs that were added, dropped or moved to another rank between two gold tables.

    A pair is told by its two urls and counts with its best rank, so repeated products count once.
    """
    pair = ["premium_url", "budget_url"]
    ranks = [gold.groupBy(*pair).agg(F.min("rank").alias(name)) for gold, name in ((old, "old_rank"), (new, "new_rank"))]
    change = F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "dropped").otherwise("moved")
    both = ranks[0].join(ranks[1], pair, "full_outer").filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    return both.select(*pair, "old_rank", "new_rank", change.alias("change"))

"""Position-and-rarity weighted ingredient vectors and the top-k cosine join.

Weights: ``tf = 1 / position`` (a missing position counts as 999), ``idf =
ln(N / df)`` over both catalogs without smoothing, ``tfidf = tf * idf``. Vectors
are divided by ``norm + 1e-10``; the score of a pair is the dot product of the
unit vectors over the ingredients both contain.

Plan shape. Vectors stay long (one row per product and ingredient) and zero
weights are dropped before the join, so only pairs that share a weighted
ingredient are ever produced. Small blocks of both catalogs meet in tasks that add
up whole scores, so no part of a score is shuffled and a hot ingredient causes no skew.
A join of the vectors is there too: with the premium side broadcast, or with both
sides shuffled on ``(ingredient, salt)``, where hot ingredients are split over several
salts of the budget side and the premium rows are replicated to each. Top-k is a
window with a partial group limit before its shuffle.

The search for the best matches does not list every pair. Blocks of both catalogs meet in
tasks that add up scores in arrays and return only the best pairs of each premium product,
so what is shuffled grows with the products and not with their pairs. No match is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.blocks import BUDGET_PARTS, PREMIUM_BLOCK, every_pair_blocks, search_blocks
from lookalike.operators.ordering import number_rows
from lookalike.schemas import BUDGET, PREMIUM
from lookalike.sources.storage import stored

MISSING_POSITION = 999
NORM_EPSILON = 1e-10
DEFAULT_K = 3
DEFAULT_CEILING = 0.9999
TIE_DECIMALS = 9
SCORE_DECIMALS = 4
# The first look at a premium product leaves out ingredients that add at most this to a score.
FIRST_LOOK = 0.6
# Budget products per block in the search for zero-score candidates.
FILL_BLOCK = 4096


@dataclass(frozen=True)
class JoinPlan:
    """Knobs of the pair join."""

    # Most product rows, in bytes, that may be broadcast to describe all pairs.
    broadcast_bytes: int = 256 * 1024 * 1024
    # Estimated bytes per broadcast product row (id, name, brand, url).
    row_bytes: int = 320
    # Target number of pair contributions per (ingredient, salt) join task.
    pairs_per_task: int = 5_000_000
    # Upper bound on the salts of one ingredient.
    max_salts: int = 4096
    # How all pairs are scored: in "blocks", or by a "broadcast" or "salted" join of the vectors.
    strategy: str = "blocks"
    # Search for the best matches: most premium products of a task, and parts of the budget catalog.
    premium_block: int = PREMIUM_BLOCK
    budget_parts: int = BUDGET_PARTS


def brand_key(c: str | F.Column) -> F.Column:
    """Brands compare upper-cased; nulls compare equal to each other."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def ingredient_idf(silver: DataFrame) -> DataFrame:
    """``ingredient, doc_freq, n_products, idf, premium_df, budget_df`` over both catalogs.

    Silver holds each ingredient once per product, so a row count per ingredient
    is its distinct product count. N is one number, attached with a one-row join.
    """
    df = silver.groupBy("ingredient").agg(
        F.count("*").alias("doc_freq"),
        F.count_if(F.col("source") == PREMIUM).alias("premium_df"),
        F.count_if(F.col("source") == BUDGET).alias("budget_df"),
    )
    n = silver.agg(F.count_distinct("product_id").alias("n_products"))
    return df.crossJoin(F.broadcast(n)).select(
        "ingredient",
        F.col("doc_freq").cast("bigint").alias("doc_freq"),
        F.col("n_products").cast("bigint").alias("n_products"),
        F.log(F.col("n_products").cast("double") / F.col("doc_freq")).alias("idf"),
        "premium_df",
        "budget_df",
    )


def tfidf_weights(silver: DataFrame, idf: DataFrame | None = None) -> DataFrame:
    """One row per silver row with ``tf``, ``idf`` and ``tfidf``.

    The frequencies are stored first. Spark then knows their size and, if they are small,
    sends them to the silver rows, which stay where they are.
    """
    idf = stored(ingredient_idf(silver), "frequencies") if idf is None else idf
    tf = F.try_divide(F.lit(1.0), F.coalesce(F.col("position"), F.lit(MISSING_POSITION)).cast("double"))
    return silver.join(idf.select("ingredient", "idf", "premium_df", "budget_df"), "ingredient", "left").select(
        *silver.columns,
        tf.alias("tf"),
        "idf",
        (tf * F.col("idf")).alias("tfidf"),
        "premium_df",
        "budget_df",
    )


def normalize_vectors(weights: DataFrame) -> DataFrame:
    """Adds ``norm`` and ``unit_weight = tfidf / (norm + 1e-10)`` per product."""
    by_product = Window.partitionBy("product_id")
    norm = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(by_product))
    return weights.withColumn("norm", norm).withColumn(
        "unit_weight", F.col("tfidf") / (F.col("norm") + F.lit(NORM_EPSILON))
    )


def product_vectors(weights: DataFrame) -> DataFrame:
    """One sparse vector per product: ingredient -> tfidf, zero weights included."""
    return weights.groupBy("product_id").agg(
        F.first("source").alias("source"),
        F.first("url").alias("url"),
        F.map_from_entries(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "ingredient", "tfidf"))),
                lambda e: F.struct(e["ingredient"], e["tfidf"]),
            )
        ).alias("vector"),
        F.count_if(F.col("tfidf") != 0).cast("int").alias("n_nonzero"),
    )


def product_dimension(silver: DataFrame) -> DataFrame:
    """One row per product: the descriptive columns of its first-position row."""
    first = F.min_by(F.struct("source", "product_name", "brand", "price_eur", "url"), F.col("position"))
    return silver.groupBy("product_id").agg(first.alias("d"), F.count("*").cast("int").alias("n_ingredients")).select(
        "product_id", "d.source", "d.product_name", "d.brand", "d.price_eur", "d.url", "n_ingredients"
    )


def number_products(dimension: DataFrame) -> DataFrame:
    """Dense integer keys: ``product_no`` in (source, url, name, id) order and ``brand_no``.

    Within one catalog the product number orders like (url, name, id), the tie
    rule of the ranking, so pairs can be aggregated and ranked on two integers.
    Brands are numbered by their upper-cased text, null being a brand of its own,
    so equal brand numbers mean equal brands under the brand rule.
    """
    numbered = number_rows(
        dimension.select("product_id", "source", "url", "product_name", brand_key("brand").alias("brand_key")),
        [F.col("source"), F.col("url"), F.col("product_name"), F.col("product_id")],
        "product_no",
    )
    brands = number_rows(numbered.select("brand_key").distinct(), [F.col("brand_key").asc_nulls_first()], "brand_no")
    return numbered.join(brands, numbered["brand_key"].eqNullSafe(brands["brand_key"])).select(
        "product_id", "source", "url", "product_name", numbered["brand_key"], "product_no", "brand_no"
    )


def keyed_vectors(unit: DataFrame, numbers: DataFrame) -> DataFrame:
    """Non-zero unit weights with the integer product and brand keys."""
    return unit.filter(F.col("unit_weight") != 0).join(
        numbers.select("product_id", "product_no", "brand_no"), "product_id"
    ).select("source", "product_no", "brand_no", "ingredient", "unit_weight", "premium_df", "budget_df")


def _side(keyed: DataFrame, source: str, prefix: str) -> DataFrame:
    return keyed.filter(F.col("source") == source).select(
        F.col("product_no").alias(f"{prefix}_no"),
        F.col("brand_no").alias(f"{prefix}_brand_no"),
        "ingredient",
        F.col("unit_weight").alias(f"{prefix}_weight"),
        "premium_df",
        "budget_df",
    )


def _contributions(keyed: DataFrame, plan: JoinPlan, other_brand_only: bool) -> DataFrame:
    premium = _side(keyed, PREMIUM, "premium")
    budget = _side(keyed, BUDGET, "budget")
    if plan.strategy == "broadcast":
        joined = budget.drop("premium_df", "budget_df").join(
            F.broadcast(premium.drop("premium_df", "budget_df")), "ingredient"
        )
    else:
        # Salts per ingredient grow with its pair count premium_df * budget_df.
        salts = F.least(
            F.lit(plan.max_salts),
            F.greatest(F.lit(1), F.ceil(F.col("premium_df") * F.col("budget_df") / F.lit(plan.pairs_per_task))),
        ).cast("int")
        b = budget.withColumn("salt", F.pmod(F.xxhash64("budget_no"), salts.cast("long")).cast("int"))
        p = premium.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        joined = b.drop("premium_df", "budget_df").join(p.drop("premium_df", "budget_df"), ["ingredient", "salt"]).drop(
            "salt"
        )
    if other_brand_only:
        joined = joined.filter(F.col("premium_brand_no") != F.col("budget_brand_no"))
    return joined.withColumn("contribution", F.col("premium_weight") * F.col("budget_weight"))


def score_pairs(keyed: DataFrame, plan: JoinPlan = JoinPlan(), other_brand_only: bool = False) -> DataFrame:
    """``premium_no, budget_no, same_brand, score`` for cross-catalog pairs sharing a weighted ingredient.

    Pairs absent here score exactly 0. With ``other_brand_only`` same-brand
    pairs are dropped before the sum, since no later step keeps them.
    """
    if plan.strategy == "blocks":
        pairs = every_pair_blocks(keyed).select("premium_no", "budget_no", "score", "same_brand")
        return pairs.filter(~F.col("same_brand")) if other_brand_only else pairs
    joined = _contributions(keyed, plan, other_brand_only)
    return joined.groupBy("premium_no", "budget_no").agg(
        F.sum("contribution").alias("score"),
        F.first(F.col("premium_brand_no") == F.col("budget_brand_no")).alias("same_brand"),
    )


def exclude_trivial_matches(pairs: DataFrame, ceiling: float = DEFAULT_CEILING) -> DataFrame:
    """Drop pairs at or above the ceiling and pairs whose upper-cased brands are equal."""
    return pairs.filter((F.col("score") < F.lit(ceiling)) & ~F.col("same_brand"))


def top_k_matches(eligible: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per premium product, its k best eligible pairs ranked 1..k without gaps.

    Ties at 9 decimals go by the budget product number, which orders like
    (budget url, budget name, id). Spark plans ``rank <= k`` as a partial group
    limit before the shuffle, so only k rows per premium product and task move.
    """
    w = Window.partitionBy("premium_no").orderBy(F.round("score", TIE_DECIMALS).desc(), F.col("budget_no").asc())
    return eligible.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def fill_zero_matches(ranked: DataFrame, pairs: DataFrame, numbers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Ranks m+1..k for premium products with m < k eligible positive matches.

    Candidates are budget products of another brand with no scored pair with the
    premium product, in budget url, then name, order. ``pairs`` must hold every scored
    pair of these premium products with another brand.

    Budget numbers are cut into blocks. Counts per block show which blocks are taken
    completely; the first k others hold all the candidates that are needed, so no task
    lists more than one block for a premium product.
    """
    budget = numbers.filter(F.col("source") == BUDGET)
    first, count = budget.agg(F.min("product_no"), F.count("*")).first()
    budget = budget.select(
        F.col("brand_no").alias("premium_brand_no"),
        F.col("product_no").alias("budget_no"),
        F.floor((F.col("product_no") - (first or 0)) / FILL_BLOCK).alias("block"),
    )
    have = ranked.groupBy("premium_no").agg(F.count("*").alias("m"))
    short = numbers.filter(F.col("source") == PREMIUM).select(
        F.col("product_no").alias("premium_no"), F.col("brand_no").alias("premium_brand_no")
    )
    short = short.join(have, "premium_no", "left").withColumn("m", F.coalesce("m", F.lit(0))).filter(F.col("m") < k)
    short = stored(short, "unfilled")

    scored = pairs.filter(~F.col("same_brand")).join(short, "premium_no", "left_semi")
    scored = scored.select("premium_no", "budget_no", F.floor((F.col("budget_no") - (first or 0)) / FILL_BLOCK).alias("block"))
    own_brand = budget.groupBy("premium_brand_no", "block").agg(F.count("*").alias("n")).join(short, "premium_brand_no")
    taken = scored.groupBy("premium_no", "block").agg(F.count("*").alias("n")).unionByName(own_brand.select("premium_no", "block", "n"))
    taken = stored(taken.groupBy("premium_no", "block").agg(F.sum("n").alias("n")), "taken")
    in_order = Window.partitionBy("premium_no").orderBy("block")
    untouched = taken.withColumn("before", F.row_number().over(in_order) - 1).groupBy("premium_no")
    untouched = untouched.agg(F.count_if(F.col("before") == F.col("block")).alias("block"))
    untouched = short.select("premium_no").join(untouched, "premium_no", "left").select("premium_no", F.coalesce("block", F.lit(0)).alias("block"))
    size = F.least(F.lit(FILL_BLOCK), F.lit(count) - F.col("block") * FILL_BLOCK)
    open_blocks = taken.filter(F.col("n") < size).select("premium_no", "block").unionByName(untouched.filter(size > 0))
    chosen = open_blocks.withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= k).drop("place")
    chosen = stored(chosen.join(short, "premium_no"), "open-blocks")

    keys = ["premium_no", "block"]
    gone = scored.join(chosen, keys, "left_semi").unionByName(
        chosen.join(budget, ["premium_brand_no", "block"]).select("premium_no", "budget_no", "block")
    )
    gone = gone.groupBy(*keys).agg(F.collect_list("budget_no").alias("gone"))
    start = F.col("block") * FILL_BLOCK + F.lit(first or 0)
    free = F.array_except(F.sequence(start.cast("int"), (start + size - 1).cast("int")), F.coalesce("gone", F.array().cast("array<int>")))
    found = chosen.join(gone, keys, "left").select("premium_no", "m", F.explode(F.slice(free, 1, k)).alias("budget_no"))
    place = F.row_number().over(Window.partitionBy("premium_no").orderBy("budget_no"))
    return found.withColumn("rank", (F.col("m") + place).cast("int")).filter(F.col("rank") <= k).select("premium_no", "budget_no", "rank")


def contending_pairs(
    keyed: DataFrame, k: int = DEFAULT_K, ceiling: float = DEFAULT_CEILING, plan: JoinPlan = JoinPlan(), slack: float = FIRST_LOOK
) -> DataFrame:
    """Scored pairs of different brands, without those that can't be among a premium product's k best.

    For a premium product with fewer than k matches below the ceiling, these are all pairs
    that share a weighted ingredient. Columns as in :func:`score_pairs`. ``slack`` is the
    most that the ingredients left out of the first look can add; it only shifts work.
    """
    return search_blocks(keyed, k, ceiling, slack, plan.premium_block, plan.budget_parts).withColumn("same_brand", F.lit(False))


def unit_vectors(silver: DataFrame) -> DataFrame:
    """Normalized vectors of every silver row, with name and brand carried."""
    return normalize_vectors(tfidf_weights(silver))


def rank_matches(
    unit: DataFrame,
    numbers: DataFrame,
    k: int = DEFAULT_K,
    ceiling: float = DEFAULT_CEILING,
    plan: JoinPlan = JoinPlan(),
    fill: bool = True,
    slack: float = FIRST_LOOK,
) -> DataFrame:
    """``premium_no, budget_no, score, rank`` for the k best candidates of every premium product.

    The contending pairs are computed once, for the ranking and the zero-score fill.
    """
    keyed = stored(keyed_vectors(unit, numbers), "vectors")
    pairs = stored(contending_pairs(keyed, k, ceiling, plan, slack), "pairs")
    ranked = top_k_matches(exclude_trivial_matches(pairs, ceiling), k).select("premium_no", "budget_no", "score", "rank")
    if fill:
        zero = fill_zero_matches(ranked, pairs, numbers, k).select(
            "premium_no", "budget_no", F.lit(0.0).alias("score"), "rank"
        )
        ranked = ranked.unionByName(zero)
    return stored(ranked, "ranked")


def with_product_columns(
    df: DataFrame, numbers: DataFrame, dimension: DataFrame, sides=("premium", "budget"), broadcast: bool = False
) -> DataFrame:
    """Replace ``<side>_no`` keys by the products' id, name, brand, price and url."""
    meta = numbers.select("product_id", "product_no").join(dimension, "product_id")
    for side in sides:
        m = meta.select(
            F.col("product_no").alias(f"{side}_no"),
            F.col("product_id").alias(f"{side}_id"),
            F.col("product_name").alias(f"{side}_product_name"),
            F.col("brand").alias(f"{side}_brand"),
            F.col("price_eur").alias(f"{side}_price_eur"),
            F.col("url").alias(f"{side}_url"),
        )
        df = df.join(F.broadcast(m) if broadcast else m, f"{side}_no")
    return df


def describe_pairs(pairs: DataFrame, numbers: DataFrame, dimension: DataFrame, plan: JoinPlan = JoinPlan()) -> DataFrame:
    """The product columns of very many pairs, which stay where they are if the products can be broadcast."""
    small = dimension.count() * plan.row_bytes <= plan.broadcast_bytes
    return with_product_columns(pairs, numbers, dimension, broadcast=small)


def attach_product_metadata(ranked: DataFrame, numbers: DataFrame, dimension: DataFrame) -> DataFrame:
    """Gold: both products' id, name, brand, price and url, score rounded to 4 places."""
    return with_product_columns(ranked, numbers, dimension).select(
        "premium_id", "premium_product_name", "premium_brand", "premium_price_eur", "premium_url",
        "budget_id", "budget_product_name", "budget_brand", "budget_price_eur", "budget_url",
        F.round("score", SCORE_DECIMALS).alias("cosine_similarity"),
        F.col("rank").cast("int").alias("rank"),
    )


def find_dupes(
    silver: DataFrame,
    k: int = DEFAULT_K,
    ceiling: float = DEFAULT_CEILING,
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """Gold: for every premium product, its k most similar budget products of another brand."""
    dimension = stored(product_dimension(silver), "products")
    numbers = number_products(dimension)
    ranked = rank_matches(unit_vectors(silver), numbers, k, ceiling, plan)
    return attach_product_metadata(ranked, numbers, dimension)


def match_explanations(gold: DataFrame, unit: DataFrame) -> DataFrame:
    """Each shared ingredient's contribution to a served pair's similarity.

    Budget products that are in no served pair are left out before their ingredients are joined.
    """
    served = gold.filter(F.col("cosine_similarity") > 0).select("premium_id", "premium_url", "budget_id", "budget_url", "rank")
    nonzero = unit.filter(F.col("unit_weight") != 0)
    p = nonzero.select(
        F.col("product_id").alias("premium_id"), "ingredient",
        F.col("position").alias("premium_position"), F.col("unit_weight").alias("premium_weight"),
    )
    b = nonzero.select(
        F.col("product_id").alias("budget_id"), "ingredient",
        F.col("position").alias("budget_position"), F.col("unit_weight").alias("budget_weight"),
    )
    b = b.join(served.select("budget_id").distinct(), "budget_id", "left_semi")
    return served.join(p, "premium_id").join(b, ["budget_id", "ingredient"]).select(
        "premium_id", "premium_url", "budget_id", "budget_url", "rank", "ingredient",
        "premium_position", "budget_position",
        (F.col("premium_weight") * F.col("budget_weight")).alias("contribution"),
    )


def approx_top_matches(
    unit: DataFrame,
    numbers: DataFrame,
    dimension: DataFrame,
    k: int = DEFAULT_K,
    ceiling: float = DEFAULT_CEILING,
    slack: float = FIRST_LOOK,
    plan: JoinPlan = JoinPlan(),
) -> DataFrame:
    """The k best positive matches with exact scores, for catalogs where zero-score fill is of no use."""
    ranked = rank_matches(unit, numbers, k, ceiling, plan, fill=False, slack=slack)
    return with_product_columns(ranked, numbers, dimension).select(
        "premium_id", "premium_url", "budget_id", "budget_url",
        F.round("score", SCORE_DECIMALS).alias("cosine_similarity"), F.col("rank").cast("int").alias("rank"),
    )

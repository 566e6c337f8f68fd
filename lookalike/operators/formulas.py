"""Formulas compared: equal ones under several labels, ingredients that go together, and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.functions.ingredients import ingredient_list
from lookalike.functions.text import blank_to_null
from lookalike.operators import similarity
from lookalike.operators.blocks import near_equal_blocks
from lookalike.operators.components import connected_components
from lookalike.operators.ordering import number_rows
from lookalike.schemas import BUDGET, PREMIUM
from lookalike.sources.feeds import Landing
from lookalike.sources.storage import stored


def near_equal_pairs(keyed: DataFrame, least: float = similarity.DEFAULT_CEILING) -> DataFrame:
    """Premium and budget products of any brand whose score is ``least`` or more: ``premium_no``, ``budget_no``."""
    return near_equal_blocks(keyed, least).select("premium_no", "budget_no")


def same_formula_groups(unit: DataFrame, numbers: DataFrame, dimension: DataFrame) -> DataFrame:
    """Products of both catalogs with practically the same formula, in groups named by their smallest premium url.

    Products of one source and url are one thing here, and so are equal ingredient lists of
    one source: only one of them is compared, however many labels carry the formula.
    """
    listed = unit.groupBy("product_id").agg(F.md5(F.to_json(F.array_sort(F.collect_list(F.struct("position", "ingredient"))))).alias("formula"))
    products = stored(listed.join(numbers.select("product_id", "product_no", "source", "url"), "product_id"), "formulas")
    speaker = products.groupBy("source", "formula").agg(F.min("product_no").alias("product_no"))
    pairs = near_equal_pairs(stored(similarity.keyed_vectors(unit, numbers).join(speaker.select("product_no"), "product_no", "left_semi"), "vectors"))
    pairs = stored(pairs, "pairs")

    matched = pairs.select(F.explode(F.array("premium_no", "budget_no")).alias("product_no")).distinct()
    matched = speaker.join(matched, "product_no").withColumnRenamed("product_no", "speaker_no")
    place = F.concat_ws(" ", "source", "url")
    carried = products.join(matched, ["source", "formula"]).select(place.alias("a"), F.col("speaker_no").cast("string").alias("b"))
    links = carried.union(pairs.select(F.col("premium_no").cast("string"), F.col("budget_no").cast("string")))
    groups = connected_components(links).select(F.col("node").alias("place"), "component")
    found = dimension.withColumn("place", place).join(groups, "place")

    def urls(source: str) -> F.Column:
        return F.count_distinct(F.when(F.col("source") == source, F.col("url"))).alias(f"n_{source}_urls")

    # Every component has products of both sources, since only such pairs were linked.
    about = found.groupBy("component").agg(F.min(F.when(F.col("source") == PREMIUM, F.col("url"))).alias("group_url"), urls(PREMIUM), urls(BUDGET))
    return found.join(about, "component").select(
        "group_url", "source", "url", "brand", "product_name", "price_eur", "n_premium_urls", "n_budget_urls"
    )


def ingredient_cooccurrence(silver: DataFrame) -> DataFrame:
    """For every pair of ingredients that occur together, how many products of each catalog contain both.

    Products with the same ingredients are counted first and paired once. A long list is
    split into one row per ingredient and spread over tasks before its pairs are made.
    Ingredients are numbered in the order of their names, so that lists and pairs are small.
    """
    rows = silver.select("source", "product_id", "ingredient")
    numbers = number_rows(rows.select("ingredient").distinct(), [F.col("ingredient")], "ingredient_no")
    lists = rows.join(numbers, "ingredient", "left").groupBy("source", "product_id").agg(F.array_sort(F.collect_set("ingredient_no")).alias("list"))
    counts = {f"n_{source}": F.count_if(F.col("source") == source) for source in (PREMIUM, BUDGET)}
    lists = stored(lists.groupBy("list").agg(*(n.alias(name) for name, n in counts.items())), "ingredient-lists")
    totals = lists.agg(*(F.sum(name).alias(name.replace("n_", "all_")) for name in counts))
    heads = lists.select("*", F.posexplode("list").alias("place", "a"))
    heads = heads.select("a", "place", F.expr("slice(list, place + 2, size(list))").alias("others"), *counts).repartition("a", "place")
    pairs = heads.select("a", F.explode("others").alias("b"), *counts)
    pairs = pairs.groupBy("a", "b").agg(*(F.sum(name).alias(name) for name in counts))
    for side in ("a", "b"):
        pairs = pairs.join(numbers.select(F.col("ingredient_no").alias(side), F.col("ingredient").alias(f"ingredient_{side}")), side)
    # One row of totals.
    found = pairs.crossJoin(F.broadcast(totals))
    shares = {f"{source}_share": F.try_divide(F.col(f"n_{source}").cast("double"), F.col(f"all_{source}")) for source in (PREMIUM, BUDGET)}
    found = found.withColumns(shares).withColumn("share_gap", F.col("premium_share") - F.col("budget_share"))
    return found.select("ingredient_a", "ingredient_b", *counts, *shares, "share_gap")


def reformulations(landing: Landing) -> DataFrame:
    """Ingredients that a product gained or lost between successive scrapes of its page, over all deliveries.

    Scrapes are ordered by when they were made, so late files take their place. Pages without
    ingredients are passed over, and several rows of one scrape are one formula.
    """
    seen = None
    for feed, source in (("premium_detail", PREMIUM), ("budget_detail", BUDGET)):
        times = landing.deliveries.filter(F.col("feed") == feed).select("delivery_id", "delivered_at")
        rows = landing.feed(feed).select("delivery_id", F.lit(source).alias("source"), blank_to_null("url").alias("url"), "ingredients")
        rows = rows.filter("url is not null and ingredients is not null").join(times, "delivery_id").drop("delivery_id").distinct()
        seen = rows if seen is None else seen.unionByName(rows)
    seen = seen.withColumn("tokens", ingredient_list("ingredients")).filter(F.size("tokens") > 0)
    formulas = seen.groupBy("source", "url", "delivered_at").agg(F.array_distinct(F.flatten(F.collect_set("tokens"))).alias("now"))
    in_time = Window.partitionBy("source", "url").orderBy("delivered_at")
    pairs = formulas.withColumn("before", F.lag("now").over(in_time)).withColumn("previous_at", F.lag("delivered_at").over(in_time))
    pairs = pairs.filter("previous_at is not null")
    changes = [
        pairs.select("source", "url", F.col("delivered_at").alias("changed_at"), "previous_at", F.explode(F.array_except(*sides)).alias("ingredient"), F.lit(change).alias("change"))
        for change, sides in (("added", ("now", "before")), ("removed", ("before", "now")))
    ]
    return changes[0].unionByName(changes[1])

import math
import random

import pytest
from pyspark.sql import functions as F

from lookalike.operators import quality, serving, similarity
from test_search import silver_of
from worked_example import PRODUCTS, silver


def test_worked_example_ranks(spark):
    gold = similarity.find_dupes(silver(spark)).collect()
    got = sorted((r.premium_id, r.rank, r.budget_id, r.cosine_similarity) for r in gold)
    assert got == [
        ("P1", 1, "B4", 0.5547), ("P1", 2, "B3", 0.3296), ("P1", 3, "B5", 0.0),
        ("P2", 1, "B1", 0.0), ("P2", 2, "B2", 0.0), ("P2", 3, "B3", 0.0),
    ]


def test_idf_and_sparsity(spark):
    idf = {r.ingredient: r.idf for r in similarity.ingredient_idf(silver(spark)).collect()}
    assert idf["AQUA"] == 0.0
    assert math.isclose(idf["GLYCERIN"], math.log(7 / 4))
    assert math.isclose(idf["UREA"], math.log(7))
    row = quality.matrix_sparsity(similarity.tfidf_weights(silver(spark))).collect()[0]
    assert (row.n_products, row.n_ingredients, row.nonzero_cells) == (7, 5, 10)
    assert round(row.zero_percent, 2) == 71.43


def _dense_scores(rows):
    """All-pairs cosine over dense vectors, the formulas written out directly."""
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product_id, {})[r.ingredient] = r.tfidf
    unit = {}
    for pid, vec in by_product.items():
        norm = math.sqrt(sum(w * w for w in vec.values()))
        unit[pid] = {k: w / (norm + 1e-10) for k, w in vec.items()}
    return unit


def test_pairs_match_dense_computation(spark, data_root):
    from lookalike.operators import catalog
    from lookalike.sources.feeds import Landing

    landing = Landing.from_folder(spark, f"{data_root}/sf0.001")
    s = catalog.build_silver(landing).cache()
    weights = similarity.tfidf_weights(s).collect()
    unit = _dense_scores(weights)
    source = {r.product_id: r.source for r in weights}
    dim = similarity.product_dimension(s)
    numbers = similarity.number_products(dim)
    pairs = similarity.with_product_columns(
        similarity.score_pairs(similarity.keyed_vectors(similarity.unit_vectors(s), numbers)), numbers, dim
    ).collect()
    got = {(r.premium_id, r.budget_id): r.score for r in pairs}
    expected = {}
    for p, pv in unit.items():
        if source[p] != "premium":
            continue
        for b, bv in unit.items():
            if source[b] != "budget":
                continue
            score = sum(w * bv.get(k, 0.0) for k, w in pv.items())
            if score != 0:
                expected[(p, b)] = score
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-12)


def test_gold_properties(spark, data_root):
    from lookalike.operators import catalog
    from lookalike.sources.feeds import Landing

    landing = Landing.from_folder(spark, f"{data_root}/sf0.01")
    s = catalog.build_silver(landing)
    gold = similarity.find_dupes(s).cache()
    # Ranks have no gaps, no pair shares a brand, no score reaches the ceiling.
    bad_ranks = gold.groupBy("premium_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")).filter("m != n")
    assert bad_ranks.count() == 0
    assert gold.filter(F.upper("premium_brand").eqNullSafe(F.upper("budget_brand"))).count() == 0
    assert gold.filter(F.col("cosine_similarity") > 0.9999).count() == 0
    premium = s.filter(F.col("source") == "premium").select("product_id").distinct().count()
    assert gold.select("premium_id").distinct().count() == premium
    # The same plan with another partitioning and the salted join gives the same gold.
    salted = similarity.find_dupes(s.repartition(3), plan=similarity.JoinPlan(strategy="salted", pairs_per_task=50))
    cols = ["premium_id", "budget_id", "rank", "cosine_similarity"]
    assert sorted(gold.select(cols).collect()) == sorted(salted.select(cols).collect())


def test_serving_cases(spark):
    gold = similarity.find_dupes(silver(spark))
    items = serving.items_as_double(serving.nest_matches(gold))
    kpi = serving.catalog_kpis(items).collect()[0]
    assert (kpi.total_products, kpi.total_brands) == (2, 2)
    assert math.isclose(kpi.avg_similarity, 0.27735)
    assert math.isclose(kpi.avg_savings, 37.5)
    summary = serving.match_summary(gold).collect()[0]
    assert (summary.premium_names, summary.pair_rows) == (2, 6)
    assert math.isclose(summary.avg_top_similarity, 0.27735)
    assert [r.premium_product_name for r in serving.search_products(items, "lux").collect()] == ["Name P1"]
    assert serving.search_products(items, "%").count() == 0
    passing = serving.filter_min_similarity(items, 0.5).collect()
    assert [(r.premium_product_name, len(r.top_matches)) for r in passing] == [("Name P1", 3)]
    savings = {(r.premium_product_name, r.rank): r for r in serving.match_savings(items).collect()}
    assert savings[("Name P1", 1)].saving == 68.0 and savings[("Name P1", 1)].match_percent == 55
    assert savings[("Name P1", 1)].saving_label == "Save €68.00"
    assert savings[("Name P1", 2)].saving == 75.5 and savings[("Name P1", 2)].match_percent == 32
    assert savings[("Name P1", 3)].saving is None and savings[("Name P1", 3)].budget_price_label == "—"


def test_shared_name_merges_items(spark):
    gold = similarity.find_dupes(silver(spark, same_name=True))
    items = serving.nest_matches(gold).collect()
    assert len(items) == 1
    item = items[0]
    assert item.premium_url == "https://shop.example/p1"
    assert [m.rank for m in item.top_matches] == [1, 1, 2, 2, 3, 3]
    by_product = serving.nest_by_product(gold).collect()
    assert sorted(len(r.top_matches) for r in by_product) == [3, 3]


@pytest.mark.parametrize("slack", [0.1, 0.7])
def test_bounded_search_loses_no_match(spark, slack):
    pick = random.Random(5)
    names = [f"I{i}" for i in range(60)]
    rows = []
    for source, count in (("premium", 12), ("budget", 150)):
        for n in range(count):
            # Equal positions: many light ingredients together decide the score.
            even = n % 2
            for place, name in enumerate(pick.sample(names, 25), 1):
                rows.append((f"{source}{n}", source, f"u{n:03}", f"N{n}", f"B{n % 7}", 1.0, name, 1 if even else place))
    columns = "product_id string, source string, url string, product_name string, brand string, price_eur double, ingredient string, position int"
    unit = similarity.unit_vectors(spark.createDataFrame(rows, columns)).cache()
    dimension = similarity.product_dimension(unit)
    numbers = similarity.number_products(dimension)
    every_pair = similarity.score_pairs(similarity.keyed_vectors(unit, numbers), other_brand_only=True)
    exact = similarity.top_k_matches(similarity.exclude_trivial_matches(every_pair))
    exact = similarity.attach_product_metadata(exact, numbers, dimension)
    found = similarity.approx_top_matches(unit, numbers, dimension, slack=slack)
    wanted = ["premium_id", "budget_id", "cosine_similarity", "rank"]
    assert sorted(found.select(wanted).collect()) == sorted(exact.select(wanted).collect())


def test_silver_rows_are_not_moved_to_weigh_them(spark):
    products = [(f"p{i}", "budget", f"Brand {i}", f"https://b.example/{i * 7919}", ["X", "Y", "Z"][: 1 + i % 3]) for i in range(3000)]
    silver = similarity.stored(silver_of(spark, products), "silver")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        plan = similarity.tfidf_weights(silver)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

"""The bounded look-alike search and the zero-score fill, compared with scoring every pair. All products are made up."""

import math
import random

import pytest

from lookalike.operators import formulas, similarity
from lookalike.schemas import SILVER


def plain_gold(products, k=3, ceiling=0.9999):
    """Every premium product's matches from the scores of all pairs: (premium id, rank, budget id)."""
    count, frequency = len(products), {}
    for *_, ingredients in products:
        for ingredient in ingredients:
            frequency[ingredient] = frequency.get(ingredient, 0) + 1
    vectors = {}
    for product_id, *_, ingredients in products:
        weights = {x: math.log(count / frequency[x]) / place for place, x in enumerate(ingredients, 1)}
        norm = math.sqrt(sum(w * w for w in weights.values())) + 1e-10
        vectors[product_id] = {x: w / norm for x, w in weights.items() if w}
    rows = []
    for premium_id, source, brand, _, _ in products:
        if source != "premium":
            continue
        others = [p for p in products if p[1] == "budget" and p[2].upper() != brand.upper()]
        scores = {
            p[0]: sum(vectors[premium_id][x] * vectors[p[0]][x] for x in shared)
            for p in others
            if (shared := vectors[premium_id].keys() & vectors[p[0]].keys())
        }
        ranked = sorted((p for p in others if scores.get(p[0], 1) < ceiling), key=lambda p: (-round(scores[p[0]], 9), p[3]))[:k]
        free = sorted((p for p in others if p[0] not in scores), key=lambda p: p[3])[: k - len(ranked)]
        rows += [(premium_id, rank, p[0]) for rank, p in enumerate(ranked + free, 1)]
    return sorted(rows)


def silver_of(spark, products):
    rows = [
        (product_id, source, brand, f"Name {product_id}", 1.0, url, ingredient, place)
        for product_id, source, brand, url, ingredients in products
        for place, ingredient in enumerate(ingredients, 1)
    ]
    return spark.createDataFrame(rows, SILVER)


def found_gold(spark, products):
    return sorted((row.premium_id, row.rank, row.budget_id) for row in similarity.find_dupes(silver_of(spark, products)).collect())


def made_up_products(pick, premium, budget, vocabulary):
    products = []
    for i in range(premium + budget):
        source = "premium" if i < premium else "budget"
        formula = pick.sample(range(vocabulary), pick.randint(1, 7))
        if source == "budget" and pick.random() < 0.5:  # near and exact copies, also under the same brand
            formula = list(pick.choice(products[:premium])[4])
            if pick.random() < 0.6:
                formula[pick.randrange(len(formula))] = vocabulary + pick.randint(0, 3)
        names = list(dict.fromkeys(x if isinstance(x, str) else f"I{x}" for x in formula))
        products.append((f"{source[0]}{i}", source, pick.choice(["Ava", "AVA", "Bo", "Cy"]), f"https://shop.example/{pick.random()}", names))
    return products


@pytest.mark.parametrize("seed", [1, 2])
def test_gold_equals_scoring_every_pair(spark, monkeypatch, seed):
    monkeypatch.setattr(similarity, "FILL_BLOCK", 4)
    products = made_up_products(random.Random(seed), 40, 150, 60)
    assert found_gold(spark, products) == plain_gold(products)


def test_zero_fill_beside_one_formula_under_many_labels(spark, monkeypatch):
    monkeypatch.setattr(similarity, "FILL_BLOCK", 64)
    copies = [(f"b{i}", "budget", "Copy", f"https://shop.example/{i:05}", ["X", "Y"]) for i in range(3000)]
    others = [(f"o{i}", "budget", brand, f"https://shop.example/z{i}", ["Z", "Q"]) for i, brand in enumerate(["LUXA", "Mild", "Pur", "Klar"])]
    products = [("p1", "premium", "Luxa", "https://shop.example/p", ["X", "Y"]), *copies, *others]
    assert found_gold(spark, products) == [("p1", 1, "o1"), ("p1", 2, "o2"), ("p1", 3, "o3")]


def test_few_pairs_are_scored(spark, data_root):
    from lookalike.operators import catalog
    from lookalike.sources.feeds import Landing

    silver = catalog.build_silver(Landing.from_folder(spark, f"{data_root}/sf0.01"))
    numbers = similarity.number_products(similarity.product_dimension(silver))
    keyed = similarity.stored(similarity.keyed_vectors(similarity.unit_vectors(silver), numbers), "vectors")
    assert similarity.contending_pairs(keyed).count() * 4 < similarity.score_pairs(keyed, other_brand_only=True).count()


def test_search_returns_only_pairs_that_can_be_recommended(spark):
    silver = silver_of(spark, made_up_products(random.Random(3), 30, 200, 12))
    numbers = similarity.number_products(similarity.product_dimension(silver))
    keyed = similarity.stored(similarity.keyed_vectors(similarity.unit_vectors(silver), numbers), "vectors")
    every_pair = similarity.stored(similarity.score_pairs(keyed), "every-pair")
    best = similarity.top_k_matches(similarity.exclude_trivial_matches(every_pair))
    assert best.count() == 90
    pairs = ["premium_no", "budget_no"]
    assert sorted(similarity.contending_pairs(keyed).select(pairs).collect()) == sorted(best.select(pairs).collect())
    near = formulas.near_equal_pairs(keyed, 0.9)
    assert sorted(near.collect()) == sorted(every_pair.filter("score >= 0.9").select(pairs).collect()) != []


def test_all_pairs_are_scored_without_moving_them(spark):
    silver = silver_of(spark, made_up_products(random.Random(4), 30, 200, 12))
    dimension = similarity.product_dimension(silver)
    numbers = similarity.stored(similarity.number_products(dimension), "numbers")
    keyed = similarity.stored(similarity.keyed_vectors(similarity.unit_vectors(silver), numbers), "vectors")
    pairs = similarity.score_pairs(keyed)
    joined = similarity.score_pairs(keyed, similarity.JoinPlan(strategy="salted", pairs_per_task=50))
    found, wanted = ({(r.premium_no, r.budget_no): (round(r.score, 9), r.same_brand) for r in rows.collect()} for rows in (pairs, joined))
    assert found == wanted and len(found) == pairs.count() > 1000
    plan = similarity.describe_pairs(pairs, numbers, dimension)._jdf.queryExecution().executedPlan().toString()
    above_scores = plan.split("FlatMapCoGroupsInArrow")[0]
    assert "BroadcastHashJoin" in above_scores and "hashpartitioning(premium_no" not in plan and "hashpartitioning(budget_no" not in plan

"""Formula groups and ingredient pairs, compared with plain versions. All products are made up."""

import math
import random
from collections import Counter
from itertools import combinations

from lookalike.operators import formulas, similarity
from test_search import made_up_products, silver_of


def groups_of(spark, products):
    silver = similarity.stored(silver_of(spark, products), "silver")
    dimension = similarity.product_dimension(silver)
    numbers = similarity.stored(similarity.number_products(dimension), "numbers")
    rows = formulas.same_formula_groups(similarity.unit_vectors(silver), numbers, dimension).collect()
    return sorted((row.group_url, row.source, row.url, row.product_name, row.n_premium_urls, row.n_budget_urls) for row in rows)


def plain_groups(products):
    frequency = Counter(x for *_, ingredients in products for x in ingredients)
    vectors = {}
    for product_id, *_, ingredients in products:
        weights = {x: math.log(len(products) / frequency[x]) / place for place, x in enumerate(ingredients, 1)}
        norm = math.sqrt(sum(w * w for w in weights.values())) + 1e-10
        vectors[product_id] = {x: w / norm for x, w in weights.items()}
    group = {p[0]: p[0] for p in products}

    def join(a, b):
        a, b = group[a], group[b]
        for product in group:
            if group[product] == b:
                group[product] = a

    for a, b in combinations(products, 2):
        near = a[1] != b[1] and sum(w * vectors[b[0]].get(x, 0) for x, w in vectors[a[0]].items()) >= 0.9999
        if near or (a[1], a[3]) == (b[1], b[3]):
            join(a[0], b[0])
    rows = []
    for name in set(group.values()):
        members = [p for p in products if group[p[0]] == name]
        urls = {source: {p[3] for p in members if p[1] == source} for source in ("premium", "budget")}
        if all(urls.values()):
            rows += [(min(urls["premium"]), p[1], p[3], f"Name {p[0]}", len(urls["premium"]), len(urls["budget"])) for p in members]
    return sorted(rows)


def test_groups_equal_a_plain_version(spark):
    products = made_up_products(random.Random(3), 30, 120, 40)
    pick = random.Random(4)
    # Some urls carry several products, which links their formulas.
    products = [(p[0], p[1], p[2], f"https://shop.example/{p[1]}/{pick.randint(0, 60)}", p[4]) for p in products]
    expected = plain_groups(products)
    assert expected and groups_of(spark, products) == expected


def test_one_formula_under_very_many_labels(spark):
    products = [(f"{s}{i}", s, f"Brand {i}", f"{s}/{i:05}", ["X", "Y"]) for s in ("premium", "budget") for i in range(3000)]
    products.append(("other", "budget", "Z", "z", ["Q"]))
    found = groups_of(spark, products)
    assert len(found) == 6000 and {row[0] for row in found} == {"premium/00000"} and found[0][4:] == (3000, 3000)


def test_cooccurrence_equals_counting_pairs(spark):
    products = made_up_products(random.Random(5), 20, 60, 25)
    products.append(("long", "budget", "L", "l", [f"L{i}" for i in range(300)]))
    products += [(f"copy{i}", "premium", "L", "l", ["L1", "L2"]) for i in range(50)]
    counts = {source: Counter(pair for p in products if p[1] == source for pair in combinations(sorted(p[4]), 2)) for source in ("premium", "budget")}
    size = Counter(p[1] for p in products)
    found = {(row.ingredient_a, row.ingredient_b): row for row in formulas.ingredient_cooccurrence(silver_of(spark, products)).collect()}
    assert found.keys() == counts["premium"].keys() | counts["budget"].keys()
    for pair, row in found.items():
        premium, budget = (counts[source][pair] for source in ("premium", "budget"))
        assert (row.n_premium, row.n_budget) == (premium, budget)
        assert math.isclose(row.share_gap, premium / size["premium"] - budget / size["budget"], abs_tol=1e-12)


def test_lists_of_ingredient_pairs_hold_numbers(spark, monkeypatch):
    kept, stored = [], formulas.stored
    monkeypatch.setattr(formulas, "stored", lambda df, name: kept.append(dict(df.dtypes)["list"]) or stored(df, name))
    products = [("p", "premium", "A", "u", ["Z", "X", "Y"]), ("b", "budget", "B", "v", ["Y", "Z"])]
    rows = formulas.ingredient_cooccurrence(silver_of(spark, products)).collect()
    assert sorted((row.ingredient_a, row.ingredient_b, row.n_premium, row.n_budget) for row in rows) == [("X", "Y", 1, 0), ("X", "Z", 1, 0), ("Y", "Z", 1, 1)]
    assert kept == ["array<int>"]

"""Product master, formula changes, savings over time and replacements. All rows are made up for the test."""

from lookalike.operators import catalog, formulas, quality, similarity
from lookalike.plans.workspace import Workspace
from made_landing import START, landing_of, shop


def week(moment):
    return moment and (moment - START).days // 7


def test_tiles_of_one_product_are_linked_through_other_tiles(spark):
    rows = [
        ("1", "a", "x"), ("1", "b", "y"), ("2", " b ", "x"), ("2", None, "x"), ("2", None, "x"),  # one chain
        ("3", None, "x"), (" ", "c", "z"), ("c", "3", "z"),  # a GTIN is never compared with a url
        (None, "", "x"),
    ]
    tiles = spark.createDataFrame(rows, "gtin string, product_url string, subcategory string")
    found = {tuple(map(str, row)) for row in catalog.product_master(tiles).collect()}
    assert found == {
        ("1", "a", "5", "2", "2", "['x', 'y']"), ("3", "None", "1", "1", "0", "['x']"),
        ("None", "c", "1", "0", "1", "['z']"), ("c", "3", "1", "1", "1", "['z']"),
    }
    assert catalog.product_master(tiles.limit(0)).collect() == []


def test_formula_changes_follow_the_time_of_the_scrape(spark):
    deliveries = [(1, "premium_detail", "a", 0), (2, "premium_detail", "a", 2), (3, "premium_detail", "b", 1), (4, "premium_detail", "a", 3), (5, "budget_detail", "c", 4)]
    texts = [(1, "Aqua, Urea"), (2, "Urea, Retinol"), (3, "Urea, Aqua, Urea"), (3, "Betaine"), (4, ""), (4, None), (9, "Talc")]
    landing = landing_of(
        spark, deliveries, premium_detail=[(i, {"url": " u", "ingredients": text}) for i, text in texts],
        budget_detail=[(5, {"url": "u", "ingredients": "Talc"})],
    )
    found = {(week(r.previous_at), week(r.changed_at), r.ingredient, r.change) for r in formulas.reformulations(landing).collect()}
    assert found == {(0, 1, "BETAINE", "added"), (1, 2, "AQUA", "removed"), (1, 2, "BETAINE", "removed"), (1, 2, "RETINOL", "added")}


def test_ingredient_texts_are_split_only_once(spark, capsys):
    silver = catalog.build_silver(shop(spark, {"p1": ("Luxa", "Rose", "Aqua, Urea")}, {"b1": ("Basis", "N1", "Urea, Talc")}))
    assert silver.count() == 4
    silver.explain("extended")
    # Splitting is a chain of replacements; the copies of a product start from its finished list.
    assert "regexp_replace" not in capsys.readouterr().out


def small_shop(spark):
    return shop(spark, {"p1": ("Luxa", "Rose", "Aqua, Urea, Mica")}, {"b1": ("Basis", "N1", "Urea, Talc"), "b2": ("Basis", "N2", "Talc, Mica")})


def test_only_tokens_and_frequencies_of_silver_are_stored(spark, tmp_path):
    landing = small_shop(spark)
    for name, table in {"deliveries": landing.deliveries, **landing.feeds}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    layers = Workspace(spark, str(tmp_path))
    assert layers.unit.count() == layers.silver.count() == 7
    read = layers.unit.inputFiles()
    assert read and all("/distinct-products-" in file or "/frequencies-" in file for file in read)


def test_norms_leave_the_ingredient_rows_where_they_are(spark, capsys):
    similarity.unit_vectors(catalog.build_silver(small_shop(spark))).explain()
    # Products are dealt out on purpose, as one row each; Spark adds no shuffle of its own.
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_cells_are_counted_without_copying_rows(spark, capsys):
    weights = similarity.tfidf_weights(catalog.build_silver(small_shop(spark)))
    quality.matrix_sparsity(weights).explain()
    assert "Expand" not in capsys.readouterr().out
    empty = quality.matrix_sparsity(weights.limit(0)).first()
    assert (empty.n_products, empty.n_ingredients, empty.nonzero_cells, empty.zero_percent) == (0, 0, 0, None)


def test_matches_get_their_product_columns_without_reading_silver_again(spark):
    read = similarity.find_dupes(catalog.build_silver(small_shop(spark))).inputFiles()
    assert read and not any("/distinct-products-" in file for file in read)


def test_only_served_budget_products_are_explained(spark, capsys):
    silver = catalog.build_silver(small_shop(spark))
    explained = similarity.match_explanations(similarity.find_dupes(silver, k=1), similarity.unit_vectors(silver))
    assert [(r.budget_url, r.ingredient) for r in explained.collect()] == [("b1", "UREA")]
    explained.explain()
    assert "LeftSemi" in capsys.readouterr().out

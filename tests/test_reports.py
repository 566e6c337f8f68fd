"""Catalog joins, quality reports and dashboard queries on rows that were made up for the test."""

import pytest

from lookalike.operators import catalog, quality, serving, similarity
from lookalike.schemas import GOLD
from made_landing import landing_of
from worked_example import silver


@pytest.fixture(scope="module")
def landing(spark):
    deliveries = [(1, "premium_listing", "a", 0), (2, "premium_listing", "a", 2), (3, "premium_detail", "b", 0), (4, "budget_tiles", "c", 0), (5, "budget_detail", "d", 1), (6, "budget_detail", "d", 0)]
    return landing_of(
        spark, deliveries,
        premium_listing=[
            (1, {"url": "old", "brand": "Luxa"}), (2, {"url": " p1 ", "brand": " Luxa ", "series": "Rose", "price": "ab 22,00 € statt 30,00 €"}),
            (2, {"url": "p1", "brand": "Luxa", "series": "Rose", "price": "15 €"}), (2, {"url": "p2", "brand": "Ava"}), (2, {"url": " "}),
        ],
        premium_detail=[(3, {"url": "p1", "brand": "Luxa", "ingredients": "Aqua, Urea"}), (3, {"url": "p1", "ingredients": ""}), (3, {"url": "p3", "brand": ""})],
        budget_tiles=[
            (4, {"subcategory": "x", "product_url": "b1", "brand": "Tile", "price": "1,00 €", "rating": "4.5", "review_count": "8"}),
            (4, {"subcategory": "y", "product_url": "b1", "brand": "Basis", "price": "2,00 €"}), (4, {"subcategory": "x", "product_url": "b2"}), (4, {"subcategory": "x", "gtin": "1"}),
        ],
        budget_detail=[(5, {"url": "b2", "brand": "Gone"}), (6, {"url": "b1", "brand": "Mild", "price": "3,00 €"}), (6, {"url": "b1", "brand": "Basis", "price": "2,00 €", "ingredients": "Aqua"})],
    )


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_catalog_joins(landing):
    joined = catalog.join_listing_details(landing.current("premium_listing"), landing.current("premium_detail"))
    assert rows(joined) == sorted([("p1", "Luxa", "Rose", price, text) for price in (22.0, None) for text in ("Aqua, Urea", None)], key=str)
    merged = catalog.merge_tiles_details(landing.current("budget_tiles"), landing.current("budget_detail"))
    assert rows(merged) == sorted([
        ("x", "b1", None, "Basis", None, "2,00 €", "Aqua", "4.5", "8"), ("y", "b1", None, "Basis", None, "2,00 €", "Aqua", None, None),
        ("x", "b2", None, None, None, None, None, None, None), ("x", None, "1", None, None, None, None, None, None),
    ], key=str)
    conformed = catalog.conform_catalog(landing)
    assert rows(conformed.select("source", "url", "price_eur", "rating")) == sorted([
        ("premium", "p1", 22.0, None), ("premium", "p1", None, None), ("premium", "p2", None, None),
        ("budget", "b1", 2.0, 4.5), ("budget", "b1", 2.0, None), ("budget", "b2", None, None),
    ], key=str)


def test_product_ids_do_not_depend_on_partitions(spark):
    copies = [("premium", "u", "B", "N", 1.0, "Aqua")] * 7 + [("premium", "u", "B", "N", None, "Aqua")]
    products = spark.createDataFrame(copies, "source string, url string, brand string, product_name string, price_eur double, ingredients string")
    found = rows(catalog.assign_product_ids(products))
    assert len({row[-1] for row in found}) == 8
    assert rows(catalog.assign_product_ids(products.repartition(5))) == found
    assert rows(catalog.expand_copies(catalog.collapse_copies(products), chunk=3)) == found


def test_quality_reports(landing):
    audit = {r.delivery_id: (r.n_rows, r.is_empty, r.is_current, r.stale_overwrite) for r in quality.audit_deliveries(landing, min_rows=2).collect()}
    assert audit[1] == (1, False, False, False) and audit[2] == (4, False, True, False) and audit[6] == (2, False, True, True)
    assert rows(quality.extraction_report(landing)) == [(3, "premium_detail", 3, 1, 2), (5, "budget_detail", 1, 1, 0), (6, "budget_detail", 2, 2, 0)]
    assert rows(quality.missing_ingredient_report(landing)) == [("budget", 4, 3, 1, 2, 100 / 3), ("premium", 4, 4, 2, 2, 50.0)]
    assert rows(quality.subcategory_counts(landing)) == [("x", 3), ("y", 1)]
    assert rows(quality.missing_detail_pages(landing)) == [("budget", "b2", 1), ("premium", "p2", 1)]
    assert rows(quality.price_parse_quarantine(landing)) == [("premium_listing", 2, "p1", "15 €")]
    with pytest.raises(quality.QualityError):
        quality.require_all_feeds(landing.deliveries.filter("feed != 'budget_tiles'"))


def test_silver_profile_and_vectors(spark):
    table = silver(spark)
    assert rows(quality.silver_profile(table)) == [("all", 17, 7, 5), ("budget", 12, 5, 4), ("premium", 5, 2, 4)]
    vectors = {r.product_id: (r.vector, r.n_nonzero) for r in similarity.product_vectors(similarity.tfidf_weights(table)).collect()}
    assert set(vectors["P2"][0]) == {"AQUA", "RETINOL"} and vectors["P2"][0]["AQUA"] == 0 and vectors["P2"][1] == 1
    dimension = {r.product_id: (r.source, r.brand, r.n_ingredients) for r in similarity.product_dimension(table).collect()}
    assert dimension["B3"] == ("budget", "Mild", 3) and len(dimension) == 7


def test_dashboard_queries(spark):
    def match(name, brand, score, rank=1):
        return (name, name, brand, 9.5, f"u{name}", "b", "Creme", "Basis", 2.5, "ub", score, rank)

    gold = spark.createDataFrame([match("Rose", "Luxa", 0.4), match("Silk", "LUXA", 0.9), match("Silk", "LUXA", 0.2, 2), match("Dew", None, 0.4)], GOLD)
    items = serving.nest_matches(gold)
    assert [r.premium_product_name for r in serving.sort_by_best_match(items).orderBy("row_no").collect()] == ["Silk", "Dew", "Rose"]
    assert rows(serving.filter_by_brand(items, "Luxa").select("premium_product_name")) == [("Rose",)]
    assert [r.premium_product_name for r in serving.browse(items, "lux", None, 0.3).orderBy("row_no").collect()] == ["Silk", "Rose"]
    brands = [(r.brand, r.product_names) for r in serving.brand_index(items).orderBy("brand_order").collect()]
    assert brands == [("LUXA", ["Silk"]), ("Luxa", ["Rose"]), (None, ["Dew"])]
    passed = [serving_rows.passed for stored in (items, items.limit(2)) for serving_rows in quality.verify_load(gold, items, stored).collect()]
    assert passed == [True, False]

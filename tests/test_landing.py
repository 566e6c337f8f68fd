"""Deliveries, bronze files and the jobs that start from them. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from lookalike.functions.ingredients import VOCABULARY
from lookalike.operators import catalog, quality, serving
from lookalike.plans import jobs
from lookalike.schemas import FEEDS, GOLD
from lookalike.sources import storage
from lookalike.sources.feeds import Landing
from made_landing import landing_of, shop

PREMIUM = {"https://p.example/1": ("Luxa", "Rose", "Aqua, Squalane, Retinol"), "https://p.example/2": ("Ava", "Silk", "Aqua, Urea, Betaine")}
BUDGET = {
    "https://b.example/1": ("Basis", "Creme", "Aqua, Squalane, Glycerin"),
    "https://b.example/2": ("Mild", "Balm", "Aqua, Urea"),
    "https://b.example/3": ("Pur", 'The "Gel"', "Aqua, Betaine,\nRetinol"),
    "https://b.example/4": ("Klar", "Oil; light", "Wasser, Jojoba"),
}


def test_each_bronze_file_is_read_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "premium_detail"
    (folder / "delivery_id=1").mkdir(parents=True)
    (folder / "delivery_id=2").mkdir()
    (folder / "delivery_id=1" / "a.csv").write_text('﻿url,brand,product_name,ingredients\nu1,B,"N ""x""","A,\nB"\n', encoding="utf-8")
    (folder / "delivery_id=2" / "b.csv").write_text("ingredients,extra,url,product_name,brand\nC,?,u2,,Ü€\n", encoding="utf-8")
    (folder / "delivery_id=2" / "empty.csv").write_text("")
    found = sorted(map(tuple, storage.read_bronze(spark, str(folder), "premium_detail").collect()))
    assert found == [(1, "u1", "B", 'N "x"', "A,\nB"), (2, "u2", "Ü€", None, "C")]
    (folder / "delivery_id=2" / "c.csv").write_text("url,brand\nu3,B\n")
    with pytest.raises(ValueError, match="lacks columns"):
        storage.read_bronze(spark, str(folder), "premium_detail")
    with pytest.raises(storage.MissingInputError):
        storage.read_bronze(spark, str(tmp_path / "nowhere"), "premium_detail")


def test_layers_from_csv_files_equal_layers_from_tables(spark, tmp_path):
    landing = shop(spark, PREMIUM, BUDGET)
    for feed in FEEDS:
        storage.write_bronze(landing.feed(feed), str(tmp_path / "bronze" / feed), feed)
    from_files = jobs.build_layers(Landing.from_bronze(spark, str(tmp_path / "bronze")), str(tmp_path / "a"))
    from_tables = jobs.build_layers(landing, str(tmp_path / "b"))
    found = {row.premium_product_name: [m.budget_url[-1] for m in row.top_matches] for row in from_files.collect()}
    assert found == {"Rose": ["1", "3", "2"], "Silk": ["2", "3", "1"]}
    assert sorted(map(str, from_files.collect())) == sorted(map(str, from_tables.collect()))


def test_a_crawl_reaches_the_served_table(spark, data_root, tmp_path):
    pages = spark.read.parquet(f"{data_root}/sf0.001/catalog_pages.parquet")
    served = jobs.crawl_to_serving(pages, str(tmp_path)).collect()
    names = storage.read_bronze(spark, str(tmp_path / "bronze" / "premium_listing"), "premium_listing").select("series").distinct()
    assert served and {row.premium_product_name for row in served} <= {row.series for row in names.collect()}


def test_a_failed_check_leaves_the_earlier_items_served(spark, tmp_path):
    row = ("p", "Rose", "Luxa", 9.5, "up", "b", "Creme", "Basis", 2.5, "ub", 0.7, 1)
    items = serving.nest_matches(spark.createDataFrame([row], GOLD))
    storage.publish_serving(items, str(tmp_path))

    def short(stored):
        raise quality.QualityError("too few items")

    with pytest.raises(quality.QualityError):
        storage.publish_serving(items.limit(0), str(tmp_path), short)
    assert storage.read_serving(spark, str(tmp_path)).count() == 1


def test_recovery_returns_to_the_newest_content_with_rows(spark):
    deliveries = [
        (1, "premium_listing", "a", 1), (2, "premium_listing", "a", 3), (3, "premium_listing", "a", 2),  # an older scrape came last
        (4, "premium_listing", "b", 1), (5, "premium_listing", "b", 2),  # the last file is empty
        (6, "premium_listing", "c", 1),  # only ever empty
    ]
    landing = landing_of(spark, deliveries, premium_listing=[(i, {"url": str(i)}) for i in (1, 2, 3, 4)])
    assert {row.url for row in landing.current("premium_listing").collect()} == {"3"}
    assert {row.url for row in landing.recovered().current("premium_listing").collect()} == {"2", "4"}
    assert {row.url for row in landing.before(3).current("premium_listing").collect()} == {"2"}


def test_vocabulary_changes_show_before_they_are_made(spark):
    landing = shop(spark, PREMIUM, BUDGET)
    extended = VOCABULARY.extended({"WASSER": "AQUA", "JOJOBA": "JOJOBA OIL"}, ["squal[ae]n"])
    found = {tuple(row) for row in catalog.vocabulary_impact(landing, extended).collect()}
    assert found == {
        ("budget", "WASSER", 1, 0), ("budget", "AQUA", 3, 4), ("budget", "JOJOBA", 1, 0), ("budget", "JOJOBA OIL", 0, 1),
        ("budget", "SQUALANE", 1, 0), ("premium", "SQUALANE", 1, 0),
    }
    assert catalog.vocabulary_impact(landing, VOCABULARY.extended()).collect() == []
    silver = catalog.build_silver(landing, extended).filter(F.col("source") == "budget")
    assert silver.filter("ingredient = 'AQUA'").count() == 4


def test_match_changes(spark):
    old = spark.createDataFrame([("p", "a", 1), ("p", "b", 2), ("p", "b", 3), ("p", "c", 3)], "premium_url string, budget_url string, rank int")
    new = spark.createDataFrame([("p", "a", 1), ("p", "c", 2), ("p", "d", 3)], "premium_url string, budget_url string, rank int")
    found = {tuple(row) for row in serving.match_changes(old, new).collect()}
    assert found == {("p", "b", 2, None, "dropped"), ("p", "c", 3, 2, "moved"), ("p", "d", None, 3, "added")}
    assert serving.match_changes(old, old).collect() == []


def test_silver_csv_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "CSV_FILE_ROWS", 3)
    silver = catalog.build_silver(shop(spark, PREMIUM, BUDGET)).coalesce(1)
    storage.write_silver(silver, str(tmp_path / "silver"), fmt="csv")
    assert len(storage.data_files(spark, str(tmp_path / "silver" / "source=budget"), ".csv")) > 1
    back = storage.read_silver(spark, str(tmp_path / "silver"), fmt="csv", sources=["premium", "budget"])
    assert sorted(back.select("url", "ingredient", "position").collect()) == sorted(silver.select("url", "ingredient", "position").collect())

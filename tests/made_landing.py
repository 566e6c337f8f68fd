"""A landing area from a few made-up rows."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from lookalike.schemas import DELIVERIES, FEED_COLUMNS, FEEDS, feed_table_schema
from lookalike.sources.feeds import Landing

START = datetime(2026, 1, 5, 7)


def landing_of(spark: SparkSession, deliveries, **feeds) -> Landing:
    """``deliveries`` are (id, feed, path, week); the rows of a feed are (delivery id, {column: text})."""
    manifest = [(i, feed, path, START + timedelta(weeks=week), None) for i, feed, path, week in deliveries]
    tables = {}
    for feed in FEEDS:
        rows = [(i, *(row.get(c) for c in FEED_COLUMNS[feed])) for i, row in feeds.get(feed, [])]
        tables[feed] = spark.createDataFrame(rows, feed_table_schema(feed))
    return Landing(spark.createDataFrame(manifest, DELIVERIES), tables)


def shop(spark: SparkSession, premium, budget) -> Landing:
    """One delivery per feed; products are {url: (brand, name, ingredients)}."""
    return landing_of(
        spark,
        [(i, feed, feed, 0) for i, feed in enumerate(FEEDS)],
        premium_listing=[(0, {"url": url, "brand": b, "series": n, "price": "9,50 €"}) for url, (b, n, _) in premium.items()],
        premium_detail=[(1, {"url": url, "ingredients": i}) for url, (_, _, i) in premium.items()],
        budget_tiles=[(2, {"product_url": url, "subcategory": "Creme"}) for url in budget],
        budget_detail=[(3, {"url": url, "brand": b, "product_name": n, "price": "2,50 €", "ingredients": i}) for url, (b, n, i) in budget.items()],
    )

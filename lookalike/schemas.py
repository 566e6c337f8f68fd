"""Column orders and schemas of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed name -> bronze column order, as each extractor writes it.
FEED_COLUMNS: dict[str, list[str]] = {
    "premium_listing": ["brand", "series", "product_type", "price", "uvp_price", "base_price", "url"],
    "premium_detail": ["url", "brand", "product_name", "ingredients"],
    "budget_tiles": [
        "subcategory", "brand", "name", "price", "base_price", "rating", "review_count",
        "availability", "gtin", "dan", "product_url", "image_url",
    ],
    "budget_detail": [
        "url", "brand", "product_name", "price", "base_price", "rating", "review_count", "ingredients",
    ],
}

# Feed name -> CSV field separator.
FEED_SEPARATORS: dict[str, str] = {
    "premium_listing": ";",
    "premium_detail": ",",
    "budget_tiles": ",",
    "budget_detail": ",",
}

# Feed name -> column holding the product page address.
FEED_URL_COLUMN: dict[str, str] = {
    "premium_listing": "url",
    "premium_detail": "url",
    "budget_tiles": "product_url",
    "budget_detail": "url",
}

FEEDS = list(FEED_COLUMNS)

PREMIUM = "premium"
BUDGET = "budget"


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of string columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def bronze_schema(feed: str) -> T.StructType:
    """All-string schema of one bronze feed, in its fixed column order."""
    return text_schema(FEED_COLUMNS[feed])


def feed_table_schema(feed: str) -> T.StructType:
    """Schema of a feed table: the delivery id, then the bronze columns."""
    return T.StructType([T.StructField("delivery_id", T.LongType(), False)] + bronze_schema(feed).fields)


DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("delivered_at", T.TimestampType(), False),
    T.StructField("declared_rows", T.IntegerType(), True),
])

SILVER = T.StructType([
    T.StructField("product_id", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("price_eur", T.DoubleType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("ingredient", T.StringType(), True),
    T.StructField("position", T.IntegerType(), True),
])

GOLD = T.StructType([
    T.StructField("premium_id", T.StringType(), True),
    T.StructField("premium_product_name", T.StringType(), True),
    T.StructField("premium_brand", T.StringType(), True),
    T.StructField("premium_price_eur", T.DoubleType(), True),
    T.StructField("premium_url", T.StringType(), True),
    T.StructField("budget_id", T.StringType(), True),
    T.StructField("budget_product_name", T.StringType(), True),
    T.StructField("budget_brand", T.StringType(), True),
    T.StructField("budget_price_eur", T.DoubleType(), True),
    T.StructField("budget_url", T.StringType(), True),
    T.StructField("cosine_similarity", T.DoubleType(), True),
    T.StructField("rank", T.IntegerType(), True),
])

DECIMAL4 = T.DecimalType(18, 4)


def match_struct(number_type: T.DataType) -> T.StructType:
    """One served match; prices and scores use ``number_type``."""
    return T.StructType([
        T.StructField("rank", T.IntegerType(), True),
        T.StructField("budget_product_name", T.StringType(), True),
        T.StructField("budget_brand", T.StringType(), True),
        T.StructField("budget_price_eur", number_type, True),
        T.StructField("budget_url", T.StringType(), True),
        T.StructField("cosine_similarity", number_type, True),
    ])


def serving_schema(number_type: T.DataType = DECIMAL4) -> T.StructType:
    """Served items: one header per premium product name with nested matches."""
    return T.StructType([
        T.StructField("premium_product_name", T.StringType(), True),
        T.StructField("premium_brand", T.StringType(), True),
        T.StructField("premium_price_eur", number_type, True),
        T.StructField("premium_url", T.StringType(), True),
        T.StructField("top_matches", T.ArrayType(match_struct(number_type), True), True),
    ])


SERVING = serving_schema(DECIMAL4)
SERVING_DOUBLE = serving_schema(T.DoubleType())
